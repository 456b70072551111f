"""Key-enforcing operators: the constraints of the stored tables as set operations.

Parquet tables have no primary keys, so the ingest enforces them itself:

* ``dedupe_responses`` -- one landed row per API call;
* ``first_sample_per_hour`` -- the fact table's unique (game, date, hour) key,
  where the earliest valid sample wins;
* ``new_games`` / ``enforce_game_reference`` -- the foreign key from samples
  to the catalogue, as anti and semi joins.

"First" always means the lowest ``(fetched_at, run_id)``. It is taken with a
``min`` over a struct, which Spark aggregates partially on the map side, so a
game polled far more often than the others never lands in a single task
unreduced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gamepulse.functions.calendar import bucket_date, bucket_hour

RESPONSE_KEY = ["run_id", "appid", "endpoint"]

# Parts that each game's counts are split into, by run, for the join with the catalogue.
RUN_SLICES = 8


def one_per_key(rows: DataFrame, key: list[str]) -> DataFrame:
    """Any one row of each key, where few rows are copies.

    Rows are brought together by key before copies are looked for. Looking for them in
    each part of the input first would drop hardly any, yet hold all its keys in memory.
    """
    number = F.row_number().over(Window.partitionBy(*key).orderBy(*key))
    return rows.repartition(*key).withColumn("_copy", number).where("_copy = 1").drop("_copy")


def dedupe_responses(responses: DataFrame) -> DataFrame:
    """One row per (run_id, appid, endpoint): re-delivered copies are identical,
    so any one survives."""
    return one_per_key(responses, RESPONSE_KEY)


def first_sample_per_hour(
    counts: DataFrame, tz: str = "UTC", order: tuple[str, str] = ("fetched_at", "run_id")
) -> DataFrame:
    """The first valid count of each game in each clock hour.

    ``counts`` holds valid count answers (run_id, appid, fetched_at,
    player_count); invalid answers must be filtered out before, so they never
    win an hour. ``order`` decides "first": by fetch time then run (default),
    or by run then fetch time when runs are replayed in order.
    """
    bucketed = counts.select(
        F.col("appid").alias("game_id"),
        bucket_date(F.col("fetched_at"), tz).alias("date"),
        bucket_hour(F.col("fetched_at"), tz).alias("hour"),
        F.struct(*order, "player_count").alias("_s"),
    )
    firsts = bucketed.groupBy("game_id", "date", "hour").agg(F.min("_s").alias("_w"))
    return firsts.select(
        "game_id",
        "date",
        "hour",
        F.col("_w.player_count").alias("playercount"),
        F.col("_w.run_id").alias("run_id"),
        F.col("_w.fetched_at").alias("fetched_at"),
    )


def new_games(responses: DataFrame, games: DataFrame) -> DataFrame:
    """Distinct app ids of landed answers that the catalogue does not hold."""
    ids = responses.select(F.col("appid").alias("game_id")).where(F.col("game_id").isNotNull())
    return ids.distinct().join(games.select("game_id"), "game_id", "left_anti")


def game_references(games: DataFrame, added: DataFrame | None = None) -> DataFrame:
    """Every game a sample may refer to, with the run that adds it.

    Stored games carry a NULL ``added_run`` (known at every run); games added
    by the current batch carry the run of the details answer that adds them.
    """
    stored = games.select("game_id", F.lit(None).cast("long").alias("added_run"))
    if added is None:
        return stored
    fresh = added.select("game_id", F.col("run_id").alias("added_run"))
    return stored.unionByName(fresh)


def mark_known(counts: DataFrame, references: DataFrame) -> DataFrame:
    """Add ``kept``: the sample's game is stored, or added at or before its run.

    One game can hold a large part of all counts. The join key therefore holds a slice
    of the runs beside the game, and each of the narrow references is repeated once per
    slice. As no later grouping can reuse that partitioning, adaptive execution is free
    to split a slice that is still too large.
    """
    slices = F.sequence(F.lit(0), F.lit(RUN_SLICES - 1))
    refs = references.select(F.col("game_id").alias("_gid"), "added_run", F.explode(slices).alias("_slice"))
    run_slice = F.pmod(F.hash(counts["run_id"]), F.lit(RUN_SLICES))
    joined = counts.join(refs, (counts["appid"] == refs["_gid"]) & (run_slice == refs["_slice"]), "left")
    kept = refs["_gid"].isNotNull() & (
        F.col("added_run").isNull() | (F.col("added_run") <= F.col("run_id"))
    )
    return joined.select(*counts.columns, F.coalesce(kept, F.lit(False)).alias("kept"))


def enforce_game_reference(counts: DataFrame, games: DataFrame, added: DataFrame | None = None) -> DataFrame:
    """Split valid counts into kept samples and refusals for an unknown game.

    ``counts`` holds valid count answers; ``added`` the games the same batch
    adds (game_id, run_id). Output: run_id, appid, kept.
    """
    marked = mark_known(counts.select("run_id", "appid"), game_references(games, added))
    return marked.dropDuplicates(["run_id", "appid"])
