"""Alerts for games whose players suddenly exceed twice their peak of the day before.

The stream appends the first samples of each micro-batch to a samples table and judges the
hours that they can change: their own and the 24 after each. Every verdict that differs
from the last one is appended to an alert log, so an alert is there as soon as its sample
has landed, and one that a late row changes or undoes is corrected. Samples and verdicts
can be appended twice without harm, so a micro-batch replayed after a stop changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gamepulse.functions.decode import classify_counts, decoded_counts
from gamepulse.operators.keys import first_sample_per_hour
from gamepulse.plans.gaps import hour_number
from gamepulse.sources import tables
from gamepulse.streaming.ingest_stream import CATCH_UP, _run

FACTOR = 2.0
HOURS_BEFORE = 24
SAMPLES = "game_id long, h long, fetched_at timestamp, run_id long, players int, day int"
ALERTS = "game_id long, h long, players int, peak_before int, surge boolean, batch_id long"


def verdicts(samples: DataFrame, factor: float = FACTOR) -> DataFrame:
    """Each sample with the peak of the hours before it and whether it is a surge."""
    before = Window.partitionBy("game_id").orderBy("h").rangeBetween(-HOURS_BEFORE, -1)
    judged = samples.withColumn("peak_before", F.max("players").over(before))
    surge = (F.col("players") > 0) & (F.col("players") > factor * F.col("peak_before"))
    return judged.withColumn("surge", F.coalesce(surge, F.lit(False)))


def _last_verdicts(alerts: DataFrame) -> DataFrame:
    last = alerts.groupBy("game_id", "h").agg(F.max(F.struct("batch_id", "surge", "players", "peak_before")).alias("l"))
    return last.select("game_id", "h", "l.players", "l.peak_before", "l.surge")


def _read(spark: SparkSession, folder: str, name: str, schema: str) -> DataFrame:
    if not tables.table_exists(spark, folder, name):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(tables.table_path(folder, name))


def judged_hours(fresh: DataFrame, stored: DataFrame, logged: DataFrame, factor: float = FACTOR) -> DataFrame:
    """The verdicts on all hours that ``fresh`` samples can change, each with the ``last`` one logged.

    Samples and logged verdicts are brought together by game once. Whether an hour can
    change is seen from the hours before it, so no sample is repeated for those after it.
    """
    sample = F.struct("fetched_at", "run_id", "players").alias("sample")
    last = F.struct("batch_id", "surge", "players", "peak_before").alias("last")
    known = stored.select("game_id", "h", sample).unionByName(logged.select("game_id", "h", last), allowMissingColumns=True)
    known = known.join(fresh.select("game_id").distinct(), "game_id", "left_semi")
    rows = known.unionByName(fresh.select("game_id", "h", sample, F.lit(True).alias("fresh")), allowMissingColumns=True)
    hours = rows.repartition("game_id").groupBy("game_id", "h").agg(
        F.min("sample").alias("first"), F.max("last").alias("last"), F.max("fresh").alias("fresh")
    )
    within = Window.partitionBy("game_id").orderBy("h").rangeBetween(-HOURS_BEFORE, 0)
    judged = verdicts(hours.select("game_id", "h", "first.players", "last", "fresh"), factor)
    return judged.withColumn("changes", F.max("fresh").over(within)).where("changes AND players IS NOT NULL").drop("fresh", "changes")


def judge_batch(batch: DataFrame, batch_id: int, folder: str, factor: float = FACTOR) -> None:
    """Add the samples of newly landed answers and log the verdicts that they change."""
    spark = batch.sparkSession
    firsts = first_sample_per_hour(decoded_counts(classify_counts(batch)))
    hour = hour_number(F.col("date"), F.col("hour"))
    fresh = firsts.select(
        "game_id", hour.alias("h"), "fetched_at", "run_id", F.col("playercount").alias("players"), F.unix_date("date").alias("day")
    )
    fresh = tables.stage_table(fresh, "fresh-samples")
    low, high = fresh.agg(F.min("day"), F.max("day")).first()
    if low is None:
        return
    # Only the days around the batch, and of them only its games, can matter. The files are
    # listed here, so the samples stored below aren't read again.
    stored = _read(spark, folder, "surge_samples", SAMPLES).where(F.col("day").between(low - 1, high + 2))
    logged = _read(spark, folder, "surge_alerts", ALERTS)
    fresh.write.mode("append").partitionBy("day").parquet(tables.table_path(folder, "surge_samples"))
    now = judged_hours(fresh, stored, logged, factor)
    changed = now.where(
        F.col("surge") & ~F.struct("surge", "players", "peak_before").eqNullSafe(F.struct("last.surge", "last.players", "last.peak_before"))
        | ~F.col("surge") & F.coalesce("last.surge", F.lit(False))
    )
    out = changed.select("game_id", "h", "players", "peak_before", "surge", F.lit(batch_id).cast("long").alias("batch_id"))
    tables.stage_table(out, "verdicts").write.mode("append").parquet(tables.table_path(folder, "surge_alerts"))


def stream_surge_alerts(
    stream: DataFrame, folder: str, checkpoint: str, trigger: dict | None = None, factor: float = FACTOR, await_end: bool = True
):
    """Log surges to ``folder`` as answers land; ``read_alerts`` gives those that hold."""
    writer = stream.writeStream.foreachBatch(lambda batch, batch_id: judge_batch(batch, batch_id, folder, factor))
    return _run(writer.option("checkpointLocation", checkpoint), trigger or CATCH_UP, await_end)


def read_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """The surges that hold after all samples landed so far."""
    held = _last_verdicts(_read(spark, folder, "surge_alerts", ALERTS)).where("surge")
    return held.select("game_id", F.timestamp_seconds(F.col("h") * 3600).alias("surged_at"), "players", "peak_before")
