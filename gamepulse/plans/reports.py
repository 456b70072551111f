"""Audience reports over the stored catalogue, genre bridge and hourly facts.

Every report is one lazy plan from scan to result. Only samples of catalogued
games count, so each report joins the facts to ``game_information``.

Plan shape: the fact table is the only large input, so each report first
aggregates it at the grain the report needs -- (game, date), (game, hour) or
(game) -- and only then joins the much smaller result to the catalogue and the
genre bridge. Aggregates are partial on the map side; joins are left to the
planner, which broadcasts a side only when its measured size is below
``spark.sql.autoBroadcastJoinThreshold`` and otherwise shuffles, with adaptive
execution re-planning from runtime sizes and splitting skewed partitions.
Whole-table shares divide by a one-row total joined back on a constant key,
instead of a window over a single partition.

Conventions:

* the hourly mean is a mean of per-game samples, not of totals across games;
* "average per day" is player-hours per day: the sum of samples divided by
  the number of distinct sampled dates (a partial day counts as a whole one);
* grouping by game name merges ids that share a name; NULL names are
  dropped from per-name reports;
* a game counts in full in each of its genres, and games without genres add
  nothing to genre reports;
* a selection of ``None`` keeps everything, ``[]`` keeps nothing, and a
  ``None`` inside a selection keeps NULL values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gamepulse.functions.calendar import (
    WEEKDAYS_MONDAY_FIRST,
    weekday_name_col,
    weekday_number_col,
)


def selection(col: Column, values: Sequence[str | None] | None) -> Column | None:
    """Filter condition for a selection list; ``None`` means no filter."""
    if values is None:
        return None
    texts = [v for v in values if v is not None]
    cond = col.isin(texts) if texts else F.lit(False)
    if any(v is None for v in values):
        cond = cond | col.isNull()
    return cond


def _catalogue(games: DataFrame, names: Sequence[str | None] | None = None) -> DataFrame:
    dim = games.select("game_id", "name")
    cond = selection(F.col("name"), names)
    return dim if cond is None else dim.where(cond)


def _known(facts: DataFrame, games: DataFrame) -> DataFrame:
    """Facts whose game is catalogued (a semi join; no catalogue column is read)."""
    return facts.join(games.select("game_id"), "game_id", "left_semi")


def _with_total(df: DataFrame, value: str, share: str) -> DataFrame:
    """Add ``share`` = value / sum(value) over all rows, via a one-row total."""
    total = df.agg(F.sum(value).alias("_total")).withColumn("_k", F.lit(1))
    joined = df.withColumn("_k", F.lit(1)).join(F.broadcast(total), "_k")
    return joined.select(
        *[c for c in df.columns], F.try_divide(F.col(value), F.col("_total")).alias(share)
    )


def _weekday_spine(spark: SparkSession) -> DataFrame:
    """The seven weekdays, Monday first, built on the JVM (no Python rows)."""
    names = F.array(*[F.lit(n) for n in WEEKDAYS_MONDAY_FIRST])
    return spark.range(7).select(
        F.col("id").cast("int").alias("weekday_index"),
        F.element_at(names, F.col("id").cast("int") + 1).alias("weekday_name"),
    )


# --- rows behind the game reports ---------------------------------------


def game_samples(facts: DataFrame, games: DataFrame) -> DataFrame:
    """Each stored sample of a catalogued game with the game's name and the
    weekday number of its date (Sunday 0 to Saturday 6)."""
    joined = facts.join(games.select("game_id", "name"), "game_id", "inner")
    return joined.select(
        "name",
        "hour",
        "date",
        weekday_number_col(F.col("date")).alias("weekday"),
        "playercount",
    )


def filter_games(samples: DataFrame, names: Sequence[str | None] | None = None) -> DataFrame:
    """Game samples whose name is selected."""
    cond = selection(F.col("name"), names)
    return samples if cond is None else samples.where(cond)


GAME_SAMPLES_SQL = """
SELECT g.name, p.hour, p.date, CAST(dayofweek(p.date) AS INTEGER) AS weekday, p.playercount
FROM playercount p JOIN game_information g ON g.game_id = p.game_id
"""


# --- the four dashboard reports -------------------------------------------


def hourly_profile(facts: DataFrame, games: DataFrame, names: Sequence[str | None] | None = None) -> DataFrame:
    """Mean sample per hour of the day over all (or the selected) games, by hour."""
    per_game = facts.groupBy("game_id", "hour").agg(
        F.sum("playercount").alias("_sum"), F.count(F.lit(1)).alias("_n")
    )
    chosen = per_game.join(_catalogue(games, names).select("game_id"), "game_id", "left_semi")
    out = chosen.groupBy("hour").agg((F.sum("_sum") / F.sum("_n")).alias("playercount"))
    return out.orderBy("hour")


HOURLY_PROFILE_SQL = """
SELECT p.hour, avg(p.playercount)::DOUBLE AS playercount
FROM playercount p JOIN game_information g ON g.game_id = p.game_id
GROUP BY p.hour ORDER BY p.hour
"""


def _name_day_totals(facts: DataFrame, games: DataFrame, names: Sequence[str | None] | None) -> DataFrame:
    """Player-hours per (name, date) for non-null names."""
    per_day = facts.groupBy("game_id", "date").agg(F.sum("playercount").alias("_sum"))
    dim = _catalogue(games, names).where(F.col("name").isNotNull())
    named = per_day.join(dim, "game_id", "inner")
    return named.groupBy("name", "date").agg(F.sum("_sum").alias("_sum"))


def _daily_average(facts: DataFrame, games: DataFrame, names: Sequence[str | None] | None) -> DataFrame:
    by_day = _name_day_totals(facts, games, names)
    return by_day.groupBy("name").agg(
        F.sum("_sum").alias("playercount"), F.count(F.lit(1)).alias("_days")
    ).select(
        "name",
        F.col("playercount").cast("long").alias("playercount"),
        (F.col("playercount") / F.col("_days")).alias("avg_playercount_per_day"),
    )


def game_daily_share(facts: DataFrame, games: DataFrame, names: Sequence[str | None] | None = None) -> DataFrame:
    """Player-hours per day of each game name and its share of the sum over names."""
    avg = _daily_average(facts, games, names)
    return _with_total(avg, "avg_playercount_per_day", "share").orderBy("name")


GAME_DAILY_SHARE_SQL = """
WITH s AS (
  SELECT g.name, p.date, p.playercount
  FROM playercount p JOIN game_information g ON g.game_id = p.game_id
  WHERE g.name IS NOT NULL
), a AS (
  SELECT name, sum(playercount)::BIGINT AS playercount,
         sum(playercount)::DOUBLE / count(DISTINCT date) AS avg_playercount_per_day
  FROM s GROUP BY name
)
SELECT name, playercount, avg_playercount_per_day,
       avg_playercount_per_day / sum(avg_playercount_per_day) OVER () AS share
FROM a ORDER BY name
"""


def _weekday_totals(facts: DataFrame, games: DataFrame) -> DataFrame:
    per_date = _known(facts, games).groupBy("date").agg(F.sum("playercount").alias("_sum"))
    return per_date.groupBy(weekday_name_col(F.col("date")).alias("weekday_name")).agg(
        F.sum("_sum").cast("long").alias("playercount"), F.count(F.lit(1)).alias("days")
    )


def weekday_profile(facts: DataFrame, games: DataFrame) -> DataFrame:
    """Player-hours per sampled day for each weekday; always seven rows, Monday
    to Sunday, NULL for a weekday without samples."""
    spark = facts.sparkSession
    totals = _weekday_totals(facts, games)
    out = _weekday_spine(spark).join(F.broadcast(totals), "weekday_name", "left")
    return out.orderBy("weekday_index").select(
        "weekday_name",
        "playercount",
        (F.col("playercount") / F.col("days")).alias("pc_average_per_weekday"),
    )


WEEKDAY_PROFILE_SQL = """
WITH s AS (
  SELECT strftime(p.date, '%A') AS weekday_name, p.date, p.playercount
  FROM playercount p JOIN game_information g ON g.game_id = p.game_id
), a AS (
  SELECT weekday_name, sum(playercount)::BIGINT AS playercount,
         sum(playercount)::DOUBLE / count(DISTINCT date) AS pc_average_per_weekday
  FROM s GROUP BY weekday_name
), spine(i, weekday_name) AS (
  VALUES (0, 'Monday'), (1, 'Tuesday'), (2, 'Wednesday'), (3, 'Thursday'),
         (4, 'Friday'), (5, 'Saturday'), (6, 'Sunday')
)
SELECT spine.weekday_name, a.playercount, a.pc_average_per_weekday
FROM spine LEFT JOIN a ON a.weekday_name = spine.weekday_name ORDER BY spine.i
"""


def _genre_game_totals(facts: DataFrame, games: DataFrame, genres: DataFrame, grain: Sequence[str]) -> DataFrame:
    """Fact sums at (game_id, *grain) for catalogued games, fanned out to each genre."""
    per_game = facts.groupBy("game_id", *grain).agg(
        F.sum("playercount").alias("_sum"), F.count(F.lit(1)).alias("_n")
    )
    known = _known(per_game, games)
    bridge = genres.select("game_id", "genre")
    return known.join(bridge, "game_id", "inner")


def genre_totals(
    facts: DataFrame,
    games: DataFrame,
    genres: DataFrame,
    selected: Sequence[str | None] | None = None,
) -> DataFrame:
    """Summed samples of each genre, largest first, ties by genre."""
    bridge = genres
    cond = selection(F.col("genre"), selected)
    if cond is not None:
        bridge = bridge.where(cond)
    fanned = _genre_game_totals(facts, games, bridge, [])
    out = fanned.where(F.col("genre").isNotNull()).groupBy("genre").agg(
        F.sum("_sum").cast("long").alias("playercount")
    )
    return out.orderBy(F.desc("playercount"), F.asc("genre"))


# --- per-game and per-name breakdowns -------------------------------------


def total_per_game(facts: DataFrame, games: DataFrame) -> DataFrame:
    """Sum of the samples of each non-null game name."""
    per_game = facts.groupBy("game_id").agg(F.sum("playercount").alias("_sum"))
    named = per_game.join(_catalogue(games).where(F.col("name").isNotNull()), "game_id", "inner")
    return named.groupBy("name").agg(F.sum("_sum").cast("long").alias("playercount"))


TOTAL_PER_GAME_SQL = """
SELECT g.name, sum(p.playercount)::BIGINT AS playercount
FROM playercount p JOIN game_information g ON g.game_id = p.game_id
WHERE g.name IS NOT NULL GROUP BY g.name
"""


def days_per_game(facts: DataFrame, games: DataFrame) -> DataFrame:
    """Distinct sampled dates of each non-null game name."""
    dates = facts.select("game_id", "date").distinct()
    named = dates.join(_catalogue(games).where(F.col("name").isNotNull()), "game_id", "inner")
    return named.select("name", "date").distinct().groupBy("name").agg(F.count(F.lit(1)).alias("days"))


DAYS_PER_GAME_SQL = """
SELECT g.name, count(DISTINCT p.date) AS days
FROM playercount p JOIN game_information g ON g.game_id = p.game_id
WHERE g.name IS NOT NULL GROUP BY g.name
"""


def distinct_games(facts: DataFrame, games: DataFrame) -> DataFrame:
    """Names of catalogued games with at least one sample (NULL included)."""
    sampled = facts.select("game_id").distinct()
    return games.select("game_id", "name").join(sampled, "game_id", "left_semi").select("name").distinct()


DISTINCT_GAMES_SQL = """
SELECT DISTINCT g.name
FROM playercount p JOIN game_information g ON g.game_id = p.game_id
"""


def game_hourly_profile(facts: DataFrame, games: DataFrame) -> DataFrame:
    """Per game and hour of the day: sample count and mean sample."""
    per_hour = facts.groupBy("game_id", "hour").agg(
        F.count(F.lit(1)).alias("samples"), F.sum("playercount").alias("_sum")
    )
    named = per_hour.join(games.select("game_id", "name"), "game_id", "inner")
    return named.select(
        "game_id", "name", "hour", "samples", (F.col("_sum") / F.col("samples")).alias("playercount")
    )


GAME_HOURLY_PROFILE_SQL = """
SELECT p.game_id, g.name, p.hour, count(*) AS samples, avg(p.playercount)::DOUBLE AS playercount
FROM playercount p JOIN game_information g ON g.game_id = p.game_id
GROUP BY p.game_id, g.name, p.hour
"""


def peak_hour_per_game(facts: DataFrame, games: DataFrame) -> DataFrame:
    """The hour of the day with the highest mean sample of each game, ties by
    the lowest hour."""
    profile = game_hourly_profile(facts, games)
    best = profile.groupBy("game_id").agg(
        F.min(F.struct((-F.col("playercount")).alias("neg"), F.col("hour"))).alias("_b")
    )
    return best.select("game_id", F.col("_b.hour").alias("hour"), (-F.col("_b.neg")).alias("playercount"))


PEAK_HOUR_PER_GAME_SQL = """
WITH h AS (
  SELECT p.game_id, p.hour, avg(p.playercount)::DOUBLE AS playercount
  FROM playercount p JOIN game_information g ON g.game_id = p.game_id
  GROUP BY p.game_id, p.hour
)
SELECT game_id, hour, playercount FROM (
  SELECT *, row_number() OVER (PARTITION BY game_id ORDER BY playercount DESC, hour) AS rn FROM h
) WHERE rn = 1
"""


def top_games_by_daily_average(facts: DataFrame, games: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` game names with the most player-hours per day, ranked from 1.

    The ordering runs as a per-partition top-k merged once, so only ``k``
    rows per partition move.
    """
    avg = _daily_average(facts, games, None)
    top = avg.orderBy(F.desc("avg_playercount_per_day"), F.asc("name")).limit(k)
    ranked = top.select(
        F.row_number()
        .over(_rank_window())
        .cast("int")
        .alias("rank"),
        "name",
        "avg_playercount_per_day",
    )
    return ranked


def _rank_window():
    return Window.orderBy(F.desc("avg_playercount_per_day"), F.asc("name"))


TOP_GAMES_BY_DAILY_AVERAGE_SQL = """
WITH a AS (
  SELECT g.name, sum(p.playercount)::DOUBLE / count(DISTINCT p.date) AS avg_playercount_per_day
  FROM playercount p JOIN game_information g ON g.game_id = p.game_id
  WHERE g.name IS NOT NULL GROUP BY g.name
)
SELECT CAST(row_number() OVER (ORDER BY avg_playercount_per_day DESC, name) AS INTEGER) AS rank,
       name, avg_playercount_per_day
FROM a QUALIFY rank <= 10
"""


def daily_totals_per_game(facts: DataFrame) -> DataFrame:
    """Per game and UTC date: sample count, sum and peak."""
    return facts.groupBy("game_id", "date").agg(
        F.count(F.lit(1)).alias("samples"),
        F.sum("playercount").cast("long").alias("playercount"),
        F.max("playercount").alias("peak"),
    )


DAILY_TOTALS_PER_GAME_SQL = """
SELECT game_id, date, count(*) AS samples, sum(playercount)::BIGINT AS playercount,
       max(playercount) AS peak
FROM playercount GROUP BY game_id, date
"""


def total_players_per_hour(facts: DataFrame, games: DataFrame) -> DataFrame:
    """Total concurrent players across catalogued games for each date and hour."""
    return _known(facts, games).groupBy("date", "hour").agg(
        F.count(F.lit(1)).alias("games"), F.sum("playercount").cast("long").alias("playercount")
    )


TOTAL_PLAYERS_PER_HOUR_SQL = """
SELECT p.date, p.hour, count(*) AS games, sum(p.playercount)::BIGINT AS playercount
FROM playercount p JOIN game_information g ON g.game_id = p.game_id
GROUP BY p.date, p.hour
"""


# --- weekday breakdowns ---------------------------------------------------


def days_per_weekday(facts: DataFrame, games: DataFrame) -> DataFrame:
    """Distinct sampled dates on each weekday that has samples."""
    dates = _known(facts.select("game_id", "date"), games).select("date").distinct()
    return dates.groupBy(weekday_name_col(F.col("date")).alias("weekday_name")).agg(
        F.count(F.lit(1)).alias("days")
    )


DAYS_PER_WEEKDAY_SQL = """
SELECT strftime(p.date, '%A') AS weekday_name, count(DISTINCT p.date) AS days
FROM playercount p JOIN game_information g ON g.game_id = p.game_id
GROUP BY weekday_name
"""


def weekday_spine(facts: DataFrame, games: DataFrame) -> DataFrame:
    """All seven weekdays, Monday first, with their distinct sampled dates;
    NULL for a weekday without samples."""
    spark = facts.sparkSession
    days = days_per_weekday(facts, games)
    out = _weekday_spine(spark).join(F.broadcast(days), "weekday_name", "left")
    return out.orderBy("weekday_index").select("weekday_name", "days")


WEEKDAY_SPINE_SQL = """
WITH a AS (
  SELECT strftime(p.date, '%A') AS weekday_name, count(DISTINCT p.date) AS days
  FROM playercount p JOIN game_information g ON g.game_id = p.game_id
  GROUP BY weekday_name
), spine(i, weekday_name) AS (
  VALUES (0, 'Monday'), (1, 'Tuesday'), (2, 'Wednesday'), (3, 'Thursday'),
         (4, 'Friday'), (5, 'Saturday'), (6, 'Sunday')
)
SELECT spine.weekday_name, a.days FROM spine LEFT JOIN a USING (weekday_name) ORDER BY spine.i
"""


def weekday_hour_heatmap(facts: DataFrame, games: DataFrame) -> DataFrame:
    """Per weekday and hour: sample count, mean sample and distinct dates."""
    per_slot = _known(facts, games).groupBy("date", "hour").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("playercount").alias("_sum")
    )
    grouped = per_slot.groupBy(weekday_name_col(F.col("date")).alias("weekday_name"), "hour").agg(
        F.sum("_n").alias("samples"), F.sum("_sum").alias("_sum"), F.count(F.lit(1)).alias("days")
    )
    return grouped.select(
        "weekday_name",
        "hour",
        F.col("samples").cast("long").alias("samples"),
        (F.col("_sum") / F.col("samples")).alias("playercount"),
        "days",
    )


WEEKDAY_HOUR_HEATMAP_SQL = """
SELECT strftime(p.date, '%A') AS weekday_name, p.hour, count(*) AS samples,
       avg(p.playercount)::DOUBLE AS playercount, count(DISTINCT p.date) AS days
FROM playercount p JOIN game_information g ON g.game_id = p.game_id
GROUP BY weekday_name, p.hour
"""


# --- genre breakdowns -----------------------------------------------------


def genre_timeline(facts: DataFrame, games: DataFrame, genres: DataFrame) -> DataFrame:
    """Every sample once per genre of its game, by genre (NULL last), date, hour."""
    known = _known(facts, games)
    joined = genres.select("game_id", "genre").join(known, "game_id", "inner")
    return joined.select("genre", "date", "hour", "playercount").orderBy(
        F.asc_nulls_last("genre"), F.asc("date"), F.asc("hour")
    )


def filter_genres(
    facts: DataFrame,
    games: DataFrame,
    genres: DataFrame,
    selected: Sequence[str | None] | None = None,
) -> DataFrame:
    """Genre samples whose genre is selected, in genre timeline order."""
    bridge = genres
    cond = selection(F.col("genre"), selected)
    if cond is not None:
        bridge = bridge.where(cond)
    return genre_timeline(facts, games, bridge)


def distinct_genres(facts: DataFrame, games: DataFrame, genres: DataFrame) -> DataFrame:
    """Genres with at least one sample of a catalogued game, ascending, NULL last."""
    sampled = _known(facts.select("game_id").distinct(), games)
    hit = genres.select("game_id", "genre").join(sampled, "game_id", "left_semi")
    return hit.select("genre").distinct().orderBy(F.asc_nulls_last("genre"))


def genre_hourly_profile(facts: DataFrame, games: DataFrame, genres: DataFrame) -> DataFrame:
    """Mean sample of each non-null genre for each hour of the day."""
    fanned = _genre_game_totals(facts, games, genres, ["hour"]).where(F.col("genre").isNotNull())
    out = fanned.groupBy("genre", "hour").agg((F.sum("_sum") / F.sum("_n")).alias("playercount"))
    return out


def genre_daily_average(facts: DataFrame, games: DataFrame, genres: DataFrame) -> DataFrame:
    """Player-hours per sampled day of each non-null genre."""
    fanned = _genre_game_totals(facts, games, genres, ["date"]).where(F.col("genre").isNotNull())
    per_day = fanned.groupBy("genre", "date").agg(F.sum("_sum").alias("_sum"))
    out = per_day.groupBy("genre").agg(
        F.sum("_sum").cast("long").alias("playercount"), F.count(F.lit(1)).alias("days")
    )
    return out.select("genre", "playercount", "days", (F.col("playercount") / F.col("days")).alias("avg_playercount_per_day"))


def genre_share(facts: DataFrame, games: DataFrame, genres: DataFrame) -> DataFrame:
    """Each genre's fraction of the summed genre totals; NULL when the sum is 0."""
    totals = genre_totals(facts, games, genres)
    return _with_total(totals, "playercount", "share").select("genre", "playercount", "share")


def games_per_genre(facts: DataFrame, games: DataFrame, genres: DataFrame) -> DataFrame:
    """Catalogued games of each genre, and how many of them have samples."""
    sampled = facts.select("game_id").distinct().withColumn("_sampled", F.lit(1))
    members = genres.select("game_id", "genre").join(games.select("game_id"), "game_id", "left_semi").distinct()
    flagged = members.join(sampled, "game_id", "left")
    return flagged.groupBy("genre").agg(
        F.count_distinct("game_id").alias("games"),
        F.count_distinct(F.when(F.col("_sampled").isNotNull(), F.col("game_id"))).alias("sampled_games"),
    )


def games_without_genres(games: DataFrame, genres: DataFrame) -> DataFrame:
    """Catalogued games with no genre row, which vanish from genre reports."""
    return games.select("game_id", "name").join(genres.select("game_id"), "game_id", "left_anti")


GAMES_WITHOUT_GENRES_SQL = """
SELECT g.game_id, g.name FROM game_information g
WHERE NOT EXISTS (SELECT 1 FROM game_genres gg WHERE gg.game_id = g.game_id)
"""


# --- growth ---------------------------------------------------------------


def game_weekly_trend(facts: DataFrame, games: DataFrame) -> DataFrame:
    """Per catalogued game and ISO week (starting Monday): player-hours per
    sampled day in that week, the same figure of the week before, and the
    relative change (NULL when the week before has no samples or a figure of 0).

    The window runs per game over at most one row per week, so no partition
    grows with the number of samples.
    """
    per_day = _known(facts, games).groupBy("game_id", "date").agg(F.sum("playercount").alias("_sum"))
    weekly = per_day.groupBy("game_id", F.date_trunc("week", F.col("date")).cast("date").alias("week_start")).agg(
        F.sum("_sum").cast("long").alias("playercount"), F.count(F.lit(1)).alias("days")
    )
    avg = weekly.withColumn("avg_playercount_per_day", F.col("playercount") / F.col("days"))
    by_week = Window.partitionBy("game_id").orderBy("week_start")
    adjacent = F.lag("week_start").over(by_week) == F.date_sub("week_start", 7)
    prev = F.when(adjacent, F.lag("avg_playercount_per_day").over(by_week))
    return avg.select(
        "game_id",
        "week_start",
        "playercount",
        "days",
        "avg_playercount_per_day",
        prev.alias("previous_avg"),
    ).withColumn(
        "change",
        F.try_divide(F.col("avg_playercount_per_day") - F.col("previous_avg"), F.col("previous_avg")),
    )


GAME_WEEKLY_TREND_SQL = """
WITH w AS (
  SELECT p.game_id, CAST(date_trunc('week', p.date) AS DATE) AS week_start,
         sum(p.playercount)::BIGINT AS playercount, count(DISTINCT p.date) AS days
  FROM playercount p JOIN game_information g ON g.game_id = p.game_id
  GROUP BY p.game_id, week_start
), a AS (
  SELECT *, playercount::DOUBLE / days AS avg_playercount_per_day FROM w
), l AS (
  SELECT a.*, b.avg_playercount_per_day AS previous_avg
  FROM a LEFT JOIN a b ON b.game_id = a.game_id AND b.week_start = a.week_start - 7
)
SELECT game_id, week_start, playercount, days, avg_playercount_per_day, previous_avg,
       CASE WHEN previous_avg IS NULL OR previous_avg = 0 THEN NULL
            ELSE (avg_playercount_per_day - previous_avg) / previous_avg END AS change
FROM l
"""


# --- building blocks of the dashboard reports, on their own ---------------


def genre_samples(facts: DataFrame, games: DataFrame, genres: DataFrame) -> DataFrame:
    """Every sample once per genre of its catalogued game (no order)."""
    known = _known(facts, games)
    joined = genres.select("game_id", "genre").join(known, "game_id", "inner")
    return joined.select("genre", "date", "hour", "playercount")


def avg_players_by_hour(samples: DataFrame) -> DataFrame:
    """Mean of the given game samples for each hour of the day (no order)."""
    return samples.groupBy("hour").agg(F.avg("playercount").alias("playercount"))


def avg_per_day_per_game(facts: DataFrame, games: DataFrame) -> DataFrame:
    """Per non-null name: summed samples and player-hours per sampled day."""
    return _daily_average(facts, games, None)


def game_share(facts: DataFrame, games: DataFrame) -> DataFrame:
    """Each name's fraction of the summed player-hours per day over all names."""
    avg = _daily_average(facts, games, None).select("name", "avg_playercount_per_day")
    return _with_total(avg, "avg_playercount_per_day", "share")


def total_per_weekday(facts: DataFrame, games: DataFrame) -> DataFrame:
    """Summed samples of each weekday that has samples."""
    return _weekday_totals(facts, games).select("weekday_name", "playercount")


def avg_per_weekday(facts: DataFrame, games: DataFrame) -> DataFrame:
    """Player-hours per sampled day of each weekday that has samples."""
    return _weekday_totals(facts, games).select(
        "weekday_name",
        "playercount",
        (F.col("playercount") / F.col("days")).alias("pc_average_per_weekday"),
    )


def total_per_genre(facts: DataFrame, games: DataFrame, genres: DataFrame) -> DataFrame:
    """Summed samples of each non-null genre (no order)."""
    fanned = _genre_game_totals(facts, games, genres, []).where(F.col("genre").isNotNull())
    return fanned.groupBy("genre").agg(F.sum("_sum").cast("long").alias("playercount"))

AVG_PLAYERS_BY_HOUR_SQL = """
SELECT p.hour, avg(p.playercount)::DOUBLE AS playercount
FROM playercount p JOIN game_information g ON g.game_id = p.game_id
GROUP BY p.hour
"""

AVG_PER_DAY_PER_GAME_SQL = """
SELECT g.name, sum(p.playercount)::BIGINT AS playercount,
       sum(p.playercount)::DOUBLE / count(DISTINCT p.date) AS avg_playercount_per_day
FROM playercount p JOIN game_information g ON g.game_id = p.game_id
WHERE g.name IS NOT NULL GROUP BY g.name
"""

GAME_SHARE_SQL = f"""
SELECT name, avg_playercount_per_day, avg_playercount_per_day / sum(avg_playercount_per_day) OVER () AS share
FROM ({AVG_PER_DAY_PER_GAME_SQL})
"""

TOTAL_PER_WEEKDAY_SQL = """
SELECT strftime(p.date, '%A') AS weekday_name, sum(p.playercount)::BIGINT AS playercount
FROM playercount p JOIN game_information g ON g.game_id = p.game_id
GROUP BY weekday_name
"""

AVG_PER_WEEKDAY_SQL = """
SELECT strftime(p.date, '%A') AS weekday_name, sum(p.playercount)::BIGINT AS playercount,
       sum(p.playercount)::DOUBLE / count(DISTINCT p.date) AS pc_average_per_weekday
FROM playercount p JOIN game_information g ON g.game_id = p.game_id
GROUP BY weekday_name
"""


# --- price and genre breakdowns -------------------------------------------

# Price bands of the catalogue price in euros: upper bounds (exclusive) and labels.
PRICE_BANDS = [(0.01, "free"), (10.00, "under 10"), (30.00, "10 to 30"), (None, "30 and over")]


def _price_band(price: Column) -> tuple[Column, Column]:
    index = F.lit(len(PRICE_BANDS) - 1)
    label = F.lit(PRICE_BANDS[-1][1])
    for i, (bound, name) in reversed(list(enumerate(PRICE_BANDS[:-1]))):
        index = F.when(price < F.lit(bound), F.lit(i)).otherwise(index)
        label = F.when(price < F.lit(bound), F.lit(name)).otherwise(label)
    return index, label


def price_band_profile(facts: DataFrame, games: DataFrame) -> DataFrame:
    """Per price band of the stored catalogue price: sampled games, summed
    samples and player-hours per sampled day, cheapest band first."""
    index, label = _price_band(F.col("price"))
    bands = games.select("game_id", index.alias("band_index"), label.alias("price_band"))
    per_day = facts.groupBy("game_id", "date").agg(F.sum("playercount").alias("_sum"))
    banded = per_day.join(bands, "game_id", "inner")
    by_day = banded.groupBy("band_index", "price_band", "date").agg(
        F.sum("_sum").alias("_sum"), F.count(F.lit(1)).alias("_games")
    )
    games_per_band = banded.select("band_index", "game_id").distinct().groupBy("band_index").agg(
        F.count(F.lit(1)).alias("games")
    )
    out = by_day.groupBy("band_index", "price_band").agg(
        F.sum("_sum").cast("long").alias("playercount"), F.count(F.lit(1)).alias("_days")
    ).join(games_per_band, "band_index")
    return out.orderBy("band_index").select(
        "price_band",
        "games",
        "playercount",
        (F.col("playercount") / F.col("_days")).alias("avg_playercount_per_day"),
    )


PRICE_BAND_PROFILE_SQL = """
WITH b AS (
  SELECT game_id,
         CASE WHEN price < 0.01 THEN 0 WHEN price < 10.00 THEN 1 WHEN price < 30.00 THEN 2 ELSE 3 END AS i,
         CASE WHEN price < 0.01 THEN 'free' WHEN price < 10.00 THEN 'under 10'
              WHEN price < 30.00 THEN '10 to 30' ELSE '30 and over' END AS price_band
  FROM game_information
)
SELECT b.price_band, count(DISTINCT p.game_id) AS games, sum(p.playercount)::BIGINT AS playercount,
       sum(p.playercount)::DOUBLE / count(DISTINCT p.date) AS avg_playercount_per_day
FROM playercount p JOIN b ON b.game_id = p.game_id
GROUP BY b.i, b.price_band ORDER BY b.i
"""


def genre_weekday_profile(facts: DataFrame, games: DataFrame, genres: DataFrame) -> DataFrame:
    """Per non-null genre and weekday with samples: player-hours per sampled
    day, the genre form of the weekday profile."""
    fanned = _genre_game_totals(facts, games, genres, ["date"]).where(F.col("genre").isNotNull())
    per_day = fanned.groupBy("genre", "date").agg(F.sum("_sum").alias("_sum"))
    out = per_day.groupBy("genre", weekday_name_col(F.col("date")).alias("weekday_name")).agg(
        F.sum("_sum").cast("long").alias("playercount"), F.count(F.lit(1)).alias("days")
    )
    return out.select(
        "genre",
        "weekday_name",
        "playercount",
        "days",
        (F.col("playercount") / F.col("days")).alias("pc_average_per_weekday"),
    )
