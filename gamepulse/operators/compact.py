"""Merging the small files that hourly appends leave in the player-count table.

The merged table is written to a new warehouse folder and compared with the old one,
which stays as it is. The other stored tables are copied along. A stop midway therefore loses
and doubles nothing: the unfinished copy is ignored and the next run takes another folder.
Once this job has returned, readers and the ingest can be pointed at the new folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gamepulse import schemas
from gamepulse.plans.ingest import PROGRESS_TABLE
from gamepulse.sources import tables

TABLE = "playercount"


def _by_date(spark: SparkSession, warehouse: str) -> DataFrame:
    """Rows, players, a checksum of all rows and the number of files of each date."""
    rows = tables.read_table(spark, warehouse, TABLE).withColumn("file", F.input_file_name())
    return rows.groupBy("date").agg(
        F.count("*").alias("samples"),
        F.sum("playercount").alias("playercount"),
        F.bit_xor(F.xxhash64(*schemas.PLAYERCOUNT.names)).alias("checksum"),
        F.count_distinct("file").alias("files"),
    )


def compact_playercount(spark: SparkSession, warehouse: str, target: str) -> DataFrame:
    """Write the player counts of ``warehouse`` to the new folder ``target`` in as few files as their size allows.

    Returns a row for each date with its samples, their summed players, and its files
    before and after. Fails when ``target`` has such a table already or when a row differs.
    """
    if tables.table_exists(spark, target, TABLE):
        raise FileExistsError(tables.table_path(target, TABLE))
    for name in schemas.STORED_TABLES:
        if tables.table_exists(spark, warehouse, name):
            tables.copy_table(spark, tables.table_path(warehouse, name), target, name)
    if tables.table_exists(spark, warehouse, PROGRESS_TABLE):
        progress = spark.read.parquet(tables.table_path(warehouse, PROGRESS_TABLE))
        progress.write.parquet(tables.table_path(target, PROGRESS_TABLE))
    before, after = _by_date(spark, warehouse), _by_date(spark, target)
    old, new = before.drop("files"), after.drop("files")
    if not old.exceptAll(new).union(new.exceptAll(old)).isEmpty():
        raise RuntimeError(f"{target} doesn't hold the rows of {warehouse}")
    earlier = before.select(F.col("date").alias("old_date"), F.col("files").alias("files_before"))
    return after.join(earlier, F.col("date").eqNullSafe(F.col("old_date"))).select(
        "date", "samples", "playercount", "files_before", F.col("files").alias("files_after")
    )
