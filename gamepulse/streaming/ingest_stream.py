"""Structured Streaming forms of the ingest.

* ``stream_ingest`` -- each micro-batch of newly landed responses is loaded
  exactly as the batch ingest loads a batch, against the tables the earlier
  micro-batches left. The tables are the only state; the checkpoint records
  which landed files were processed. Every write is an anti-join append, so a
  micro-batch replayed after a failure adds nothing.
* ``stream_first_sample_per_hour`` -- a streaming aggregation keeps the
  earliest valid count of each game and UTC hour, with no watermark, so a
  late row still wins its hour. Each micro-batch appends the keys whose
  minimum changed to a log table; the first sample of a key is the minimum
  over its log rows.
* ``stream_reject_counts`` -- running counts of row-level rejects by endpoint
  and reason, re-delivered rows counted once.

``trigger`` is ``{"availableNow": True}`` for a catch-up run that ends when
the input is drained, or e.g. ``{"processingTime": "1 hour"}`` to keep
running.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gamepulse import schemas
from gamepulse.functions.decode import classify_counts, classify_details, decoded_counts
from gamepulse.operators.keys import first_sample_per_hour
from gamepulse.operators.rejects import row_rejects
from gamepulse.plans.ingest import BY_FETCH_TIME, apply_batch
from gamepulse.sources import tables

CATCH_UP = {"availableNow": True}


def read_responses_stream(
    spark: SparkSession,
    source: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Landed responses files under folder ``source``, read as a stream with the
    declared schema."""
    reader = spark.readStream.schema(schemas.RESPONSES)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def _run(writer, trigger: dict, await_end: bool):
    query = writer.trigger(**trigger).start()
    if await_end:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    return query


def stream_ingest(
    spark: SparkSession,
    stream: DataFrame,
    warehouse: str,
    checkpoint: str,
    trigger: dict | None = None,
    tz: str = "UTC",
    await_end: bool = True,
):
    """Ingest each micro-batch of landed responses into the warehouse."""

    def load(batch: DataFrame, batch_id: int) -> None:
        apply_batch(batch.sparkSession, batch, warehouse, BY_FETCH_TIME, tz)

    writer = stream.writeStream.foreachBatch(load).option("checkpointLocation", checkpoint)
    return _run(writer, trigger or CATCH_UP, await_end)


FIRST_SAMPLE_LOG = "first_sample_log"


def stream_first_sample_per_hour(
    spark: SparkSession,
    stream: DataFrame,
    log_folder: str,
    checkpoint: str,
    trigger: dict | None = None,
    tz: str = "UTC",
    await_end: bool = True,
):
    """Keep the earliest valid count per game and clock hour as answers land."""
    firsts = first_sample_per_hour(decoded_counts(classify_counts(stream)), tz)
    log_path = tables.table_path(log_folder, FIRST_SAMPLE_LOG)

    def append(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id)).write.mode("append").parquet(log_path)

    writer = (
        firsts.writeStream.outputMode("update")
        .foreachBatch(append)
        .option("checkpointLocation", checkpoint)
    )
    return _run(writer, trigger or CATCH_UP, await_end)


def read_first_samples(spark: SparkSession, log_folder: str) -> DataFrame:
    """Current first sample of each game and hour: the minimum over its log rows."""
    log = spark.read.parquet(tables.table_path(log_folder, FIRST_SAMPLE_LOG))
    best = log.groupBy("game_id", "date", "hour").agg(
        F.min(F.struct("fetched_at", "run_id", "playercount")).alias("_w")
    )
    return best.select(
        "game_id",
        "date",
        "hour",
        F.col("_w.playercount").alias("playercount"),
        F.col("_w.run_id").alias("run_id"),
        F.col("_w.fetched_at").alias("fetched_at"),
    )


REJECT_COUNTS = "reject_counts"


def stream_reject_counts(
    spark: SparkSession,
    stream: DataFrame,
    out_folder: str,
    checkpoint: str,
    trigger: dict | None = None,
    await_end: bool = True,
):
    """Running counts of row-level rejects per endpoint and reason.

    Reject keys are deduplicated in streaming state, so a re-delivered answer
    counts once. Each micro-batch appends the complete, small result tagged
    with its batch id; the current counts are those of the latest batch.
    """
    rejects = row_rejects(classify_counts(stream), classify_details(stream))
    unique = rejects.dropDuplicates(["run_id", "appid", "endpoint", "reason"])
    counts = unique.groupBy("endpoint", "reason").agg(F.count(F.lit(1)).alias("rejects"))
    out_path = tables.table_path(out_folder, REJECT_COUNTS)

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("append").parquet(out_path)

    writer = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
    )
    return _run(writer, trigger or CATCH_UP, await_end)


def read_reject_counts(spark: SparkSession, out_folder: str) -> DataFrame:
    """The counts published by the latest micro-batch.

    A micro-batch replayed after a failure publishes the same rows under the
    same batch id again, so the latest batch's rows are deduplicated.
    """
    published = spark.read.parquet(tables.table_path(out_folder, REJECT_COUNTS))
    latest = published.agg(F.max("batch_id").alias("batch_id"))
    rows = published.join(latest, "batch_id", "left_semi")
    return rows.select("endpoint", "reason", "rejects").distinct()
