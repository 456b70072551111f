"""The watchlist: the app ids to poll, as typed by people in a CSV file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# A decimal integer with an optional sign, after trimming outer white space.
APPID_SHAPE = r"^[+-]?[0-9]+$"


def read_watchlist_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a headed watchlist CSV as text, choosing columns by header name."""
    raw = spark.read.option("header", True).option("inferSchema", False).csv(path)
    desc = F.col("description") if "description" in raw.columns else F.lit(None).cast("string")
    return raw.select(F.col("appid").cast("string").alias("appid"), desc.alias("description"))


def watchlist_scan(watchlist: DataFrame) -> DataFrame:
    """Distinct app ids to poll: values that are signed decimal integers fitting
    in 64 bits once trimmed; NULL, empty and other text are dropped."""
    text = F.regexp_replace(F.col("appid"), r"^\s+|\s+$", "")
    ids = watchlist.select(
        F.when(text.rlike(APPID_SHAPE), text.try_cast("long")).alias("appid")
    )
    return ids.where(F.col("appid").isNotNull()).distinct()
