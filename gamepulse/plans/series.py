"""Reports on each game's hourly series: the stored samples in order of time.

A game has at most one sample per hour, so its series grows with the calendar and not
with the number of polls; one task can walk it in order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gamepulse.functions.calendar import hour_start

HOUR_SECONDS = 3_600
DAY_SECONDS = 86_400


def hourly_series(facts: DataFrame) -> DataFrame:
    """Stored samples as game_id, hour, t (epoch seconds of the UTC hour's start) and
    playercount as a double. Rows with an hour outside 0 to 23 have no time and are left out."""
    return facts.where(F.col("hour").between(0, 23) & F.col("date").isNotNull()).select(
        "game_id",
        "hour",
        F.unix_seconds(hour_start(F.col("date"), F.col("hour"))).alias("t"),
        F.col("playercount").cast("double").alias("playercount"),
    )


def latest_time(series: DataFrame) -> Column:
    """The latest ``t`` of a whole series, as a scalar subquery."""
    return series.agg(F.max("t")).scalar()


def hourly_series_filled(facts: DataFrame) -> DataFrame:
    """Each game's series from its first to its last sample with no hour missing.

    A missed hour lies on the straight line between the stored hours around it.
    Columns: game_id, at, playercount (double), filled (false for stored hours).
    """
    order = Window.partitionBy("game_id").orderBy("t")
    pairs = hourly_series(facts).select(
        "game_id",
        "t",
        "playercount",
        ((F.lead("t").over(order) - F.col("t")) / F.lit(HOUR_SECONDS)).cast("int").alias("_gap"),
        F.lead("playercount").over(order).alias("_next"),
    )
    # Each stored hour is followed by the missed ones up to the next.
    missed = F.greatest(F.coalesce(F.col("_gap"), F.lit(1)) - F.lit(1), F.lit(0))
    steps = pairs.select("*", F.explode(F.sequence(F.lit(0), missed)).alias("_k"))
    between = F.col("playercount") + (F.col("_next") - F.col("playercount")) * F.col("_k") / F.col("_gap")
    return steps.select(
        "game_id",
        F.timestamp_seconds(F.col("t") + F.col("_k") * F.lit(HOUR_SECONDS)).alias("at"),
        F.when(F.col("_k") == 0, F.col("playercount")).otherwise(between).alias("playercount"),
        (F.col("_k") > 0).alias("filled"),
    )


HOURLY_SERIES_FILLED_SQL = """
WITH s AS (
  SELECT game_id, date::TIMESTAMP + hour * INTERVAL 1 HOUR AS t, playercount::DOUBLE AS y
  FROM playercount WHERE hour BETWEEN 0 AND 23
), spans AS (
  SELECT game_id, unnest(generate_series(min(t), max(t), INTERVAL 1 HOUR)) AS t FROM s GROUP BY game_id
), around AS (
  SELECT spans.game_id, spans.t, lo.t AS a, lo.y AS ya, hi.t AS b, hi.y AS yb
  FROM spans
  ASOF JOIN s AS lo ON lo.game_id = spans.game_id AND lo.t <= spans.t
  ASOF JOIN s AS hi ON hi.game_id = spans.game_id AND hi.t >= spans.t
)
SELECT game_id, t::TIMESTAMPTZ AS "at",
       CASE WHEN a = b THEN ya ELSE ya + (yb - ya) * (epoch(t) - epoch(a)) / (epoch(b) - epoch(a)) END AS playercount,
       a <> t AS filled
FROM around
"""


def player_charts(facts: DataFrame, games: DataFrame) -> DataFrame:
    """Catalogued games by their latest sample, largest first, with their peaks.

    ``peak_24h`` covers the 24 hours that end with the latest sample of any catalogued
    game; it is NULL for a game without samples there. ``peak_at`` is the first time the
    all-time peak was reached.
    """
    series = hourly_series(facts)
    known = series.join(games.select("game_id"), "game_id", "left_semi")
    recent = F.col("t") > latest_time(known) - F.lit(DAY_SECONDS)
    per_game = known.withColumn("_recent", recent).groupBy("game_id").agg(
        F.max(F.struct("t", "playercount")).alias("_now"),
        F.max(F.when(F.col("_recent"), F.col("playercount"))).alias("_peak_24h"),
        F.max(F.struct(F.col("playercount"), (-F.col("t")).alias("_before"))).alias("_peak"),
    )
    named = per_game.join(games.select("game_id", "name"), "game_id")
    return named.select(
        "game_id",
        "name",
        F.col("_now.playercount").cast("int").alias("players"),
        F.timestamp_seconds("_now.t").alias("sampled_at"),
        F.col("_peak_24h").cast("int").alias("peak_24h"),
        F.col("_peak.playercount").cast("int").alias("peak"),
        F.timestamp_seconds(-F.col("_peak._before")).alias("peak_at"),
    ).orderBy(F.desc("players"), "game_id")


PLAYER_CHARTS_SQL = """
WITH s AS (
  SELECT game_id, name, date::TIMESTAMPTZ + hour * INTERVAL 1 HOUR AS t, p.playercount AS players
  FROM playercount p JOIN game_information USING (game_id) WHERE hour BETWEEN 0 AND 23
)
SELECT game_id, any_value(name) AS name, arg_max(players, t) AS players, max(t) AS sampled_at,
       max(players) FILTER (t > (SELECT max(t) FROM s) - INTERVAL 24 HOUR) AS peak_24h,
       max(players) AS peak, min(t) FILTER (players = top) AS peak_at
FROM (SELECT *, max(players) OVER (PARTITION BY game_id) AS top FROM s)
GROUP BY game_id ORDER BY players DESC, game_id
"""
