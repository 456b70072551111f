"""Health and integrity checks over the landed and stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamepulse.functions.calendar import hour_start
from gamepulse.functions import decode_sql
from gamepulse.functions.decode import classify_counts, classify_details
from gamepulse.operators.inserts import game_candidates
from gamepulse.schemas import COUNT_ENDPOINT, DETAILS_ENDPOINT

FACT_KEY = ["game_id", "hour", "date"]
FACT_COLUMNS = ["game_id", "hour", "date", "playercount"]


def fact_integrity_violations(facts: DataFrame, games: DataFrame) -> DataFrame:
    """Stored hourly facts that break the table's rules, once per broken rule:
    ``bad_hour``, ``negative_count``, ``unknown_game`` and ``duplicate_key``
    (every row sharing its key with another is listed)."""
    rows = facts.select(*FACT_COLUMNS)
    bad_hour = rows.where(~F.coalesce(F.col("hour").between(0, 23), F.lit(False))).withColumn(
        "problem", F.lit("bad_hour")
    )
    negative = rows.where(F.col("playercount") < 0).withColumn("problem", F.lit("negative_count"))
    unknown = rows.join(games.select("game_id"), "game_id", "left_anti").select(*FACT_COLUMNS).withColumn(
        "problem", F.lit("unknown_game")
    )
    repeated = rows.groupBy(*FACT_KEY).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    duplicate = (
        rows.join(repeated.select(*FACT_KEY), FACT_KEY, "left_semi")
        .select(*FACT_COLUMNS)
        .withColumn("problem", F.lit("duplicate_key"))
    )
    return bad_hour.unionByName(negative).unionByName(unknown).unionByName(duplicate)


FACT_INTEGRITY_VIOLATIONS_SQL = """
SELECT game_id, hour, date, playercount, 'bad_hour' AS problem FROM playercount
WHERE hour IS NULL OR hour < 0 OR hour > 23
UNION ALL
SELECT game_id, hour, date, playercount, 'negative_count' FROM playercount WHERE playercount < 0
UNION ALL
SELECT game_id, hour, date, playercount, 'unknown_game' FROM playercount p
WHERE NOT EXISTS (SELECT 1 FROM game_information g WHERE g.game_id = p.game_id)
UNION ALL
SELECT game_id, hour, date, playercount, 'duplicate_key' FROM (
  SELECT *, count(*) OVER (PARTITION BY game_id, hour, date) AS n FROM playercount
) WHERE n > 1
"""


def catalogue_price_drift(details: DataFrame, games: DataFrame) -> DataFrame:
    """Stored games whose latest landed store price differs from the catalogue's.

    ``details`` holds decoded details answers; the latest is the highest
    (fetched_at, run_id) among those that normalise to a catalogue row.
    """
    cands = game_candidates(details).join(games.select("game_id"), "game_id", "left_semi")
    latest = cands.groupBy("game_id").agg(F.max(F.struct("fetched_at", "run_id", "price")).alias("_l"))
    joined = latest.join(games.select("game_id", F.col("price").alias("stored_price")), "game_id")
    return joined.where(~F.col("_l.price").eqNullSafe(F.col("stored_price"))).select(
        "game_id",
        "stored_price",
        F.col("_l.price").alias("current_price"),
        F.col("_l.fetched_at").alias("fetched_at"),
    )


def watchlist_status(ids: DataFrame, responses: DataFrame, games: DataFrame, facts: DataFrame) -> DataFrame:
    """For each watched id: catalogued or not, polls of the count API and stored samples."""
    polls = (
        responses.where(F.col("endpoint") == F.lit(COUNT_ENDPOINT))
        .select("appid", "run_id")
        .distinct()
        .groupBy("appid")
        .agg(F.count(F.lit(1)).alias("polls"))
    )
    samples = facts.groupBy(F.col("game_id").alias("appid")).agg(F.count(F.lit(1)).alias("samples"))
    stored = games.select(F.col("game_id").alias("appid"), F.lit(True).alias("_stored"))
    out = ids.select("appid").join(stored, "appid", "left").join(polls, "appid", "left").join(samples, "appid", "left")
    return out.select(
        "appid",
        F.coalesce(F.col("_stored"), F.lit(False)).alias("stored"),
        F.coalesce(F.col("polls"), F.lit(0)).cast("long").alias("polls"),
        F.coalesce(F.col("samples"), F.lit(0)).cast("long").alias("samples"),
    )


def run_health(responses: DataFrame) -> DataFrame:
    """Per poll run: first and last answer, answers per endpoint and how many
    of them were usable, and distinct games.

    Answers are classified row by row first, so response bodies never cross a
    shuffle. A call is one (run, app, endpoint) and its re-delivered copies
    are identical, so per (run, app) the maximum of each endpoint flag counts
    the call once; a per-run sum then gives every column, with two partial
    aggregates and no distinct-count expansion.
    """
    counts = classify_counts(responses).select(
        "run_id", "appid", "fetched_at",
        F.lit(1).alias("_c"), F.col("reason").isNull().cast("int").alias("_vc"),
        F.lit(0).alias("_d"), F.lit(0).alias("_vd"),
    )
    details = classify_details(responses).select(
        "run_id", "appid", "fetched_at",
        F.lit(0).alias("_c"), F.lit(0).alias("_vc"),
        F.lit(1).alias("_d"), F.col("reason").isNull().cast("int").alias("_vd"),
    )
    others = responses.where(
        ~F.col("endpoint").isin(COUNT_ENDPOINT, DETAILS_ENDPOINT) | F.col("endpoint").isNull()
    ).select(
        "run_id", "appid", "fetched_at",
        F.lit(0).alias("_c"), F.lit(0).alias("_vc"), F.lit(0).alias("_d"), F.lit(0).alias("_vd"),
    )
    calls = counts.unionByName(details).unionByName(others)
    per_game = calls.groupBy("run_id", "appid").agg(
        F.min("fetched_at").alias("_first"),
        F.max("fetched_at").alias("_last"),
        *[F.max(c).alias(c) for c in ("_c", "_vc", "_d", "_vd")],
    )
    return per_game.groupBy("run_id").agg(
        F.min("_first").alias("started_at"),
        F.max("_last").alias("finished_at"),
        F.sum("_c").cast("long").alias("counts"),
        F.sum("_vc").cast("long").alias("valid_counts"),
        F.sum("_d").cast("long").alias("details"),
        F.sum("_vd").cast("long").alias("valid_details"),
        F.count(F.lit(1)).alias("games"),
    )


def missing_hours_per_game(facts: DataFrame) -> DataFrame:
    """Gaps in each game's hourly series between its first and last sample."""
    hours = facts.select("game_id", hour_start(F.col("date"), F.col("hour")).alias("_h")).distinct()
    spans = hours.groupBy("game_id").agg(
        F.min("_h").alias("first_hour"),
        F.max("_h").alias("last_hour"),
        F.count(F.lit(1)).alias("present"),
    )
    expected = (
        (F.unix_seconds(F.col("last_hour")) - F.unix_seconds(F.col("first_hour"))) / F.lit(3600)
    ).cast("long") + F.lit(1)
    return spans.select(
        "game_id",
        "first_hour",
        "last_hour",
        expected.alias("expected"),
        "present",
        (expected - F.col("present")).alias("missing"),
    )


MISSING_HOURS_PER_GAME_SQL = """
WITH h AS (
  SELECT DISTINCT game_id, (date::TIMESTAMP + hour * INTERVAL 1 HOUR) AS h FROM playercount
)
SELECT game_id, min(h) AS first_hour, max(h) AS last_hour,
       (epoch(max(h)) - epoch(min(h)))::BIGINT // 3600 + 1 AS expected,
       count(*) AS present,
       (epoch(max(h)) - epoch(min(h)))::BIGINT // 3600 + 1 - count(*) AS missing
FROM h GROUP BY game_id
"""


def reconcile_playercount(accepted: DataFrame, facts: DataFrame) -> DataFrame:
    """Per date, how the stored hourly facts compare with the landed answers.

    ``accepted`` holds the first accepted count of each game and hour. Columns: date, then
    the numbers of keys that are stored with the landed count (``matching``), stored with
    another one (``differing``), landed but not stored (``only_landed``) and stored
    without a landed count (``only_stored``).
    """
    landed = accepted.select("game_id", "date", "hour", F.col("playercount").alias("_landed"))
    stored = facts.select("game_id", "date", "hour", F.col("playercount").alias("_stored"))
    both = landed.join(stored, ["game_id", "date", "hour"], "full")
    same = F.col("_landed") == F.col("_stored")
    return both.groupBy("date").agg(
        F.count_if(same).alias("matching"),
        F.count_if(~same).alias("differing"),
        F.count_if(F.col("_stored").isNull()).alias("only_landed"),
        F.count_if(F.col("_landed").isNull()).alias("only_stored"),
    )


RECONCILE_PLAYERCOUNT_SQL = f"""
SELECT date,
       count(*) FILTER (l.playercount = p.playercount) AS matching,
       count(*) FILTER (l.playercount <> p.playercount) AS differing,
       count(*) FILTER (p.playercount IS NULL) AS only_landed,
       count(*) FILTER (l.playercount IS NULL) AS only_stored
FROM ({decode_sql.ACCEPTED_SAMPLES_SQL}) l FULL JOIN playercount p USING (game_id, date, hour)
GROUP BY date
"""
