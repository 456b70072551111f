"""Batch ingest: landed answers into the catalogue, genre bridge and facts.

One call loads a batch of ``responses`` rows into a warehouse, safely
repeatable:

1. Classify every landed row once (decode or reason code), row by row.
2. Keep the first valid details of each game not yet stored (its game row).
3. Take genres only from those winning answers; a stored game is never
   refreshed, not even its genres.
4. Accept a count only if its game is stored, or added by step 2 from an
   answer whose run is at or before the count's run. Refusal comes before
   step 5, so a refused sample never hides an accepted one.
5. Keep the first accepted count of each game and clock hour whose key is
   not stored yet.
6. Record every failure in ``rejects``.

All outputs are computed against the tables before any write and staged as
Parquet in the session's shared checkpoint folder, which cuts their lineage
from the tables about to change. Genres, samples and rejects are appended
first and games last: a replay after a crash finds the same new games, and
reports, which all join to the catalogue, never see a half-written batch.

Repeating a batch adds nothing: every append is an anti join against what
is stored, and a count once refused for an unknown game stays refused.

The plan assumes one writer at a time.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gamepulse import session
from gamepulse.functions.decode import (
    classify_counts,
    classify_details,
    decoded_counts,
    decoded_details,
)
from gamepulse.operators.inserts import (
    GAME_COLUMNS,
    accepted_counts,
    batch_dates,
    genres_of_winners,
    new_samples,
    winning_details,
)
from gamepulse.operators.rejects import REJECT_COLUMNS, ingest_rejects, unknown_game_counts
from gamepulse.schemas import RESPONSES
from gamepulse.sources import tables

# Orders that decide "first": by time of the answer (a batch of landed rows)
# or by run (runs replayed one after another).
BY_FETCH_TIME = ("fetched_at", "run_id")
BY_RUN = ("run_id", "fetched_at")


@dataclass
class BatchOutputs:
    games: DataFrame
    genres: DataFrame
    samples: DataFrame
    rejects: DataFrame


def plan_batch(
    responses: DataFrame,
    games: DataFrame,
    genres: DataFrame,
    facts: DataFrame,
    rejects: DataFrame,
    order: tuple[str, str] = BY_FETCH_TIME,
    tz: str = "UTC",
    stage=None,
) -> BatchOutputs:
    """The rows one batch appends to each table, as lazy plans.

    ``stage`` (a function DataFrame -> DataFrame) materialises shared
    intermediates; by default nothing is staged.
    """
    stage = stage or (lambda df, label: df)
    counts_c = stage(classify_counts(responses), "counts")
    details_c = stage(classify_details(responses), "details")
    winners = stage(winning_details(decoded_details(details_c), games, order), "winners")
    marked = accepted_counts(counts_c, games, winners.select("game_id", "run_id"), unknown_game_counts(rejects))
    kept = decoded_counts(marked.where("kept"))
    samples = new_samples(kept, facts, tz, batch_dates(responses, tz), order)
    new_genres = genres_of_winners(winners, genres)
    new_rejects = ingest_rejects(marked, details_c).join(
        rejects.select(*REJECT_COLUMNS), REJECT_COLUMNS, "left_anti"
    )
    return BatchOutputs(
        games=winners.select(*GAME_COLUMNS),
        genres=new_genres,
        samples=samples,
        rejects=new_rejects,
    )


def _rejects_of_runs(rejects: DataFrame, responses: DataFrame) -> DataFrame:
    """Stored rejects that can concern this batch: those of its run ids.

    Every prior refusal and every reject the batch could repeat carries one
    of the batch's run ids, so only the batch's run-id range is read. Run ids
    grow with time, so the pushed range filter skips most of the table's row
    groups and the work per batch does not grow with the table.
    """
    lo, hi = responses.agg(F.min("run_id"), F.max("run_id")).first()
    if lo is None:
        return rejects.where(F.lit(False))
    return rejects.where(F.col("run_id").between(lo, hi))


def _stager(spark: SparkSession, folder: str):
    def stage(df: DataFrame, label: str) -> DataFrame:
        path = f"{folder}/{label}.parquet"
        df.write.parquet(path)
        return spark.read.parquet(path)

    return stage


def _delete(spark: SparkSession, path: str) -> None:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)


def apply_batch(
    spark: SparkSession,
    responses: DataFrame,
    warehouse: str,
    order: tuple[str, str] = BY_FETCH_TIME,
    tz: str = "UTC",
    report: bool = False,
) -> dict[str, int] | None:
    """Load one batch into the warehouse.

    With ``report`` the rows appended per table are counted and returned
    (one small extra job per table).
    """
    tables.create_tables(spark, warehouse)
    games = tables.read_table(spark, warehouse, "game_information")
    genres = tables.read_table(spark, warehouse, "game_genres")
    facts = tables.read_table(spark, warehouse, "playercount")
    rejects = _rejects_of_runs(tables.read_table(spark, warehouse, "rejects"), responses)

    folder = session.scratch_path(spark, "ingest-stage")
    stage = _stager(spark, folder)
    try:
        out = plan_batch(responses, games, genres, facts, rejects, order, tz, stage)
        # New games are read from the staged winners already.
        staged = {
            "game_genres": stage(out.genres, "new_genres"),
            "playercount": stage(out.samples, "new_samples"),
            "rejects": stage(out.rejects, "new_rejects"),
            "game_information": out.games,
        }
        counts = {name: df.count() for name, df in staged.items()} if report else None
        # Games go last: reports join to the catalogue, so a batch stays hidden
        # until its games are written, and a replay finds the same new games.
        for name in ("game_genres", "playercount", "rejects", "game_information"):
            tables.append_table(staged[name], warehouse, name)
        return counts
    finally:
        _delete(spark, folder)


def hourly_ingest(
    spark: SparkSession,
    responses: DataFrame,
    warehouse: str,
    tz: str = "UTC",
) -> DataFrame:
    """Load a batch of landed answers and return the whole fact table after it."""
    apply_batch(spark, conform_responses(responses), warehouse, BY_FETCH_TIME, tz)
    return tables.read_table(spark, warehouse, "playercount")


def conform_responses(responses: DataFrame) -> DataFrame:
    """Landed rows in the declared responses schema and column order."""
    return responses.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in RESPONSES.fields])


PROGRESS_TABLE = "ingest_progress"


def _pending(spark: SparkSession, landed: DataFrame, warehouse: str) -> DataFrame:
    """Landed rows of the runs that no earlier call has applied, however late they landed."""
    path = tables.table_path(warehouse, PROGRESS_TABLE)
    if not tables._exists(spark, path):
        return landed
    return landed.join(spark.read.schema("run_id long").parquet(path), "run_id", "left_anti")


def ingest_runs_in_sequence(
    spark: SparkSession,
    responses: DataFrame,
    warehouse: str,
    runs_per_batch: int | None = None,
    tz: str = "UTC",
) -> DataFrame:
    """Replay landed runs in ascending run order, as the hourly schedule would.

    Applying runs one after another is the same as one pass in which "first"
    is decided by run, then by fetch time: a game is added by the first run
    holding details that yield it, and an hour is filled by the first run
    holding an accepted sample for it. So consecutive runs are applied
    together, ``runs_per_batch`` at a time (all pending runs by default),
    each batch against the tables the earlier batches left. After each batch
    its runs are recorded in ``ingest_progress``; a later call applies all runs
    that aren't there, also those that landed late. Returns the whole fact table.
    """
    landed = conform_responses(responses)
    bounds = _run_bounds(_pending(spark, landed, warehouse), runs_per_batch)
    for upper in bounds:
        # Runs up to this bound that earlier batches applied are no longer pending.
        batch = _pending(spark, landed, warehouse).where(F.col("run_id") <= F.lit(upper))
        apply_batch(spark, batch, warehouse, BY_RUN, tz)
        applied = batch.select("run_id").distinct()
        applied.write.mode("append").parquet(tables.table_path(warehouse, PROGRESS_TABLE))
    return tables.read_table(spark, warehouse, "playercount")


def _run_bounds(pending: DataFrame, runs_per_batch: int | None) -> list[int]:
    """Upper run ids of consecutive batches of ``runs_per_batch`` runs.

    One task numbers the runs. Each batch is a job of its own, so their number, and
    with it that of the runs, is small wherever batches are asked for.
    """
    runs = pending.select("run_id").where(F.col("run_id").isNotNull()).distinct()
    top = runs.agg(F.max("run_id")).first()[0]
    if top is None or runs_per_batch is None:
        return [] if top is None else [int(top)]
    numbered = runs.select("run_id", F.row_number().over(Window.orderBy("run_id")).alias("n"))
    cuts = numbered.where(F.col("n") % runs_per_batch == 0).select("run_id").collect()
    return sorted({int(r.run_id) for r in cuts} | {int(top)})
