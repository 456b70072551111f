"""Stored tables addressed by path.

A warehouse is a folder holding one Parquet dataset per table, named
``<table>.parquet``. Tables are addressed by path rather than through a
catalog, so partitions appended by any writer are always seen. The hourly fact
table is partitioned by ``date``; every append writes only into the dates its
rows belong to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gamepulse import schemas, session


def table_path(warehouse: str, name: str) -> str:
    return f"{warehouse.rstrip('/')}/{name}.parquet"


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(conf).exists(hpath)


def table_exists(spark: SparkSession, warehouse: str, name: str) -> bool:
    return _exists(spark, table_path(warehouse, name))


def read_table(spark: SparkSession, warehouse: str, name: str) -> DataFrame:
    """Read a table with its declared schema, in its declared column order.

    Partition columns come last in a partitioned Parquet dataset; the final
    ``select`` restores the declared order.
    """
    schema = schemas.ALL_TABLES[name]
    df = spark.read.schema(schema).parquet(table_path(warehouse, name))
    return df.select(*schema.names)


def table_scan(spark: SparkSession, warehouse: str, name: str = "playercount") -> DataFrame:
    """A stored table for analysis: every row unchanged, declared columns and order."""
    return read_table(spark, warehouse, name)


def create_tables(spark: SparkSession, warehouse: str) -> list[str]:
    """Create each stored table that is absent, empty and typed. Returns those created."""
    created = []
    for name, schema in schemas.STORED_TABLES.items():
        if table_exists(spark, warehouse, name):
            continue
        writer = spark.createDataFrame([], schema).write.mode("ignore")
        parts = schemas.PARTITION_COLUMNS.get(name)
        if parts:
            writer = writer.partitionBy(*parts)
        writer.parquet(table_path(warehouse, name))
        created.append(name)
    return created


def append_table(df: DataFrame, warehouse: str, name: str) -> None:
    """Append rows to a stored table, conformed to its declared schema.

    Rows of a partitioned table are brought together by partition. Spark sizes the
    write from the data: a large date is split over several tasks, small ones share one.
    """
    schema = schemas.ALL_TABLES[name]
    out = df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
    parts = schemas.PARTITION_COLUMNS.get(name)
    if parts:
        writer = out.hint("rebalance", *parts).write.mode("append").partitionBy(*parts)
    else:
        writer = out.write.mode("append")
    writer.parquet(table_path(warehouse, name))


def copy_table(spark: SparkSession, source: str, warehouse: str, name: str) -> None:
    """Write the rows of the table at path ``source`` into ``warehouse`` as ``name``."""
    schema = schemas.ALL_TABLES[name]
    df = spark.read.schema(schema).parquet(source).select(*schema.names)
    append_table(df, warehouse, name)


def stage_table(df: DataFrame, label: str) -> DataFrame:
    """Rows written to a fresh folder of the shared checkpoint folder and read back.

    What is used several times is computed once, and a lost executor can't lose it.
    """
    path = session.scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
