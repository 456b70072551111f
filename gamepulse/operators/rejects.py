"""Reason codes for every failed or refused landed answer.

One bad game never stops the others: each failure becomes a row of the
``rejects`` table instead of an exception. Rejects carry only the call's key
and a reason code -- never a request URL, a key or a response body.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamepulse.schemas import COUNT_ENDPOINT, DETAILS_ENDPOINT

REJECT_COLUMNS = ["run_id", "appid", "endpoint", "reason"]


def row_rejects(classified_counts: DataFrame, classified_details: DataFrame) -> DataFrame:
    """Rejects that depend only on the landed row itself (not on the catalogue)."""
    counts = classified_counts.where(F.col("reason").isNotNull()).select(
        "run_id", "appid", F.lit(COUNT_ENDPOINT).alias("endpoint"), "reason"
    )
    return counts.unionByName(details_rejects(classified_details))


def count_rejects(marked_counts: DataFrame) -> DataFrame:
    """Rejects of count answers from one pass over classified, marked counts:
    the row's own reason, else ``unknown_game`` when a valid count's game is
    not known at its run."""
    reason = F.coalesce(F.col("reason"), F.when(~F.col("kept"), F.lit("unknown_game")))
    return marked_counts.select(
        "run_id", "appid", F.lit(COUNT_ENDPOINT).alias("endpoint"), reason.alias("reason")
    ).where(F.col("reason").isNotNull())


def details_rejects(classified_details: DataFrame) -> DataFrame:
    """Rejects of details answers; a decoded answer may carry both
    ``price_overflow`` and ``bad_genre``."""
    return classified_details.select(
        "run_id",
        "appid",
        F.lit(DETAILS_ENDPOINT).alias("endpoint"),
        F.filter(
            F.array(
                F.col("reason"),
                F.when(F.col("price_overflow"), F.lit("price_overflow")),
                F.when(F.col("bad_genre"), F.lit("bad_genre")),
            ),
            lambda r: r.isNotNull(),
        ).alias("_reasons"),
    ).select("run_id", "appid", "endpoint", F.explode("_reasons").alias("reason"))


def ingest_rejects(marked_counts: DataFrame, classified_details: DataFrame) -> DataFrame:
    """All reject rows of a batch, one per (run_id, appid, endpoint, reason).

    ``marked_counts`` holds every classified count answer with ``kept`` (see
    ``inserts.accepted_counts``).
    """
    return count_rejects(marked_counts).unionByName(details_rejects(classified_details)).distinct()


def unknown_game_counts(rejects: DataFrame) -> DataFrame:
    """The calls (run_id, appid) whose count was refused for an unknown game."""
    refused = (F.col("endpoint") == F.lit(COUNT_ENDPOINT)) & (F.col("reason") == F.lit("unknown_game"))
    return rejects.where(refused).select("run_id", "appid")


def reject_summary(rejects: DataFrame) -> DataFrame:
    """Rejected answers per endpoint and reason: distinct calls and distinct games."""
    calls = rejects.select("endpoint", "reason", "run_id", "appid").distinct()
    return calls.groupBy("endpoint", "reason").agg(
        F.count(F.lit(1)).alias("rejects"),
        F.count_distinct("appid").alias("games"),
    )
