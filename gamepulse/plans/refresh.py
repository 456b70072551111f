"""Stored dashboard reports that are kept up to date after each ingest.

The reports need only each game's players by day and by hour of the day. These totals are
stored beside the reports, and a refresh adds those of the fact table's new files; earlier
samples are never read again. As the totals are kept for every game, catalogued or not, a
game that is added later brings in all its samples.

Each refresh writes its totals and reports under a new step number and then records the
step with the files that it read. Only recorded steps count, so a refresh that stopped
midway is as if it never ran, and no file is counted twice.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gamepulse import schemas
from gamepulse.plans import reports
from gamepulse.sources import tables

STEPS = "step string, number long, file string"
DAYS = "step string, game_id long, date date, playercount long"
HOURS = "step string, game_id long, hour int, samples long, playercount long"
REPORTS = "step string, report string, label string, value double"


def _read(spark: SparkSession, folder: str, name: str, schema: str) -> DataFrame:
    path = tables.table_path(folder, name)
    return spark.read.schema(schema).parquet(path) if tables.table_exists(spark, folder, name) else spark.createDataFrame([], schema)


def _add(rows: DataFrame, folder: str, name: str, step: str) -> None:
    rows.select(F.lit(step).alias("step"), "*").write.mode("append").parquet(tables.table_path(folder, name))


def dashboard(days: DataFrame, hours: DataFrame, games: DataFrame, genres: DataFrame) -> DataFrame:
    """The rows of the four reports as ``report``, ``label`` and ``value``, from daily and hourly totals."""
    known = hours.join(games.select("game_id"), "game_id", "left_semi")
    by_hour = known.groupBy("hour").agg((F.sum("playercount") / F.sum("samples")).alias("value"))
    parts = {
        "hourly_profile": by_hour.select("hour", "value"),
        "game_daily_share": reports.game_daily_share(days, games).select("name", "avg_playercount_per_day"),
        "weekday_profile": reports.weekday_profile(days, games).select("weekday_name", "pc_average_per_weekday"),
        "genre_totals": reports.genre_totals(days, games, genres).select("genre", "playercount"),
    }
    out = None
    for name, rows in parts.items():
        label, value = rows.columns
        part = rows.select(F.lit(name).alias("report"), F.col(label).cast("string").alias("label"), F.col(value).cast("double").alias("value"))
        out = part if out is None else out.union(part)
    return out


def refresh_reports(spark: SparkSession, warehouse: str, folder: str) -> DataFrame:
    """Bring the reports stored in ``folder`` up to date with the tables, and return them."""
    steps = _read(spark, folder, "steps", STEPS)
    done = steps.collect()  # a name for each file of the fact table, as any scan lists them
    path = tables.table_path(warehouse, "playercount")
    new = sorted(set(spark.read.schema(schemas.PLAYERCOUNT).parquet(path).inputFiles()) - {r.file for r in done})
    step, number = uuid.uuid4().hex, max((r.number for r in done), default=0) + 1
    if new:
        facts = spark.read.schema(schemas.PLAYERCOUNT).option("basePath", path).parquet(*new)
        _add(facts.groupBy("game_id", "date").agg(F.sum("playercount").alias("playercount")), folder, "days", step)
        by_hour = facts.groupBy("game_id", "hour").agg(F.count("*").alias("samples"), F.sum("playercount").alias("playercount"))
        _add(by_hour, folder, "hours", step)
    counted = spark.createDataFrame([(s,) for s in {step, *(r.step for r in done)}], "step string")
    days, hours = (
        _read(spark, folder, name, schema).join(F.broadcast(counted), "step", "left_semi").drop("step")
        for name, schema in (("days", DAYS), ("hours", HOURS))
    )
    games, genres = (tables.read_table(spark, warehouse, name) for name in ("game_information", "game_genres"))
    _add(dashboard(days, hours, games, genres).coalesce(1), folder, "reports", step)
    spark.createDataFrame([(step, number, file) for file in new or [None]], STEPS).coalesce(1).write.mode("append").parquet(
        tables.table_path(folder, "steps")
    )
    return stored_reports(spark, folder)


def stored_reports(spark: SparkSession, folder: str) -> DataFrame:
    """The reports as the last finished refresh left them; nothing else is read."""
    last = _read(spark, folder, "steps", STEPS).orderBy(F.desc("number")).first()
    rows = _read(spark, folder, "reports", REPORTS)
    return rows.where(F.col("step") == (last.step if last else "")).drop("step")
