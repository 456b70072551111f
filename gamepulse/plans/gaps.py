"""Why hours are missing in the games' series.

An hour without a stored sample was either never answered, because the poll didn't run
or didn't ask, or its answer was refused for a reason that the rejects name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gamepulse.functions.calendar import bucket_date, bucket_hour
from gamepulse.schemas import COUNT_ENDPOINT

NO_ANSWER = "no_answer"


def hour_number(date, hour):
    """Hours since 1970 at which hour ``hour`` of day ``date`` starts."""
    return F.unix_date(date).cast("long") * 24 + hour


def missing_hours(facts: DataFrame) -> DataFrame:
    """Each game and whole hour between its first and last sample that has none."""
    present = facts.where(F.col("hour").between(0, 23)).select("game_id", hour_number(F.col("date"), F.col("hour")).alias("h"))
    following = F.lead("h").over(Window.partitionBy("game_id").orderBy("h"))
    gaps = present.distinct().withColumn("next", following).where("next > h + 1")
    return gaps.select("game_id", F.explode(F.sequence(F.col("h") + 1, F.col("next") - 1)).alias("h"))


def missing_hour_reasons(facts: DataFrame, responses: DataFrame, rejects: DataFrame) -> DataFrame:
    """The reason of each missing hour: that of its earliest answer, or ``no_answer``.

    ``rejects`` has the reason codes of refused answers. Answers are reduced to one row
    for each game and hour before the join, so a game polled all the time costs no more.
    """
    calls = responses.where(F.col("endpoint") == COUNT_ENDPOINT).select("appid", "run_id", "fetched_at").distinct()
    hour = hour_number(bucket_date(F.col("fetched_at")), bucket_hour(F.col("fetched_at")))
    answered = calls.groupBy(F.col("appid").alias("game_id"), hour.alias("h")).agg(
        F.count("*").alias("answers"), F.min(F.struct("fetched_at", "run_id")).alias("first")
    )
    found = missing_hours(facts).join(answered, ["game_id", "h"], "left")
    refused = rejects.where(F.col("endpoint") == COUNT_ENDPOINT).select(
        F.col("appid").alias("game_id"), F.col("run_id").alias("_run"), "reason"
    )
    named = found.withColumn("_run", F.col("first.run_id")).join(refused, ["game_id", "_run"], "left")
    return named.select(
        "game_id",
        F.timestamp_seconds(F.col("h") * 3600).alias("at"),
        F.when(F.col("answers").isNull(), NO_ANSWER).otherwise(F.col("reason")).alias("reason"),
        F.coalesce("answers", F.lit(0)).cast("long").alias("answers"),
    )
