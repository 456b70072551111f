"""Approximate reports for very large fact tables or incremental runs.

Distinct sampled dates are estimated with mergeable HyperLogLog sketches
(``hll_sketch_agg`` / ``hll_union_agg``): one small sketch per game, merged per
name, so per-game sketches can be kept and unioned incrementally instead of
rescanning the facts. Medians use Spark's ``percentile_approx`` (a
Greenwald-Khanna summary with map-side partial aggregation).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamepulse.plans.reports import _catalogue, _with_total

# log2 of the sketch buckets: 2^12 buckets give about 1.6% standard error.
SKETCH_LG_K = 12


def date_sketches_per_game(facts: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """One HLL sketch of the sampled dates of each game, plus its sample sum."""
    return facts.groupBy("game_id").agg(
        F.hll_sketch_agg(F.unix_date(F.col("date")), lg_k).alias("date_sketch"),
        F.sum("playercount").alias("_sum"),
    )


def _per_name(facts: DataFrame, games: DataFrame, lg_k: int) -> DataFrame:
    sketches = date_sketches_per_game(facts, lg_k)
    named = sketches.join(_catalogue(games).where(F.col("name").isNotNull()), "game_id", "inner")
    return named.groupBy("name").agg(
        F.hll_sketch_estimate(F.hll_union_agg("date_sketch")).alias("days"),
        F.sum("_sum").cast("long").alias("playercount"),
    )


def approx_days_per_game(facts: DataFrame, games: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Estimated distinct sampled dates of each non-null game name."""
    return _per_name(facts, games, lg_k).select("name", F.col("days").cast("long").alias("days"))


def approx_game_daily_share(facts: DataFrame, games: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """The daily share report with sketch-estimated distinct dates."""
    per_name = _per_name(facts, games, lg_k)
    avg = per_name.select(
        "name",
        "playercount",
        (F.col("playercount") / F.greatest(F.col("days"), F.lit(1))).alias("avg_playercount_per_day"),
    )
    return _with_total(avg, "avg_playercount_per_day", "share").orderBy("name")


def approx_median_players_per_game(facts: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per game: exact sample count and an approximate median sample.

    ``percentile_approx`` returns a sample value whose rank is within
    n / accuracy of the requested rank.
    """
    return facts.groupBy("game_id").agg(
        F.count(F.lit(1)).alias("samples"),
        F.percentile_approx("playercount", 0.5, accuracy).cast("int").alias("median_playercount"),
    )
