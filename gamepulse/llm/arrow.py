"""Shared helpers: Arrow UDFs with a set-up step, and tables staged in the shared folder."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamepulse.session import scratch_path


def batch_udf(start: Callable[[], Callable[[pa.Array], pa.Array]], returns: str):
    """An Arrow UDF of one column. ``start`` runs once per task and gives the batch function.

    It is marked nondeterministic so that the planner evaluates it once per row,
    and does not repeat it inside a filter on its result.
    """

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        work = start()
        for batch in batches:
            yield work(batch)

    return F.arrow_udf(run, returns).asNondeterministic()


def staged(df: DataFrame, label: str) -> DataFrame:
    """``df`` written as Parquet to the shared checkpoint folder and read back.

    This cuts the lineage: a lost executor can't lose the rows, and later steps
    don't compute them again.
    """
    spark = df.sparkSession
    path = scratch_path(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
