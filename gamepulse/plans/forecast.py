"""Player-count forecast for the coming hours of each game, and its measured error.

A seasonal model fitted per game from its stored hourly series, entirely with
built-in aggregates: the forecast for an hour is the game's mean sample at
that hour of the day over its most recent ``history_days`` days, scaled by
the ratio of the game's level over its last ``level_hours`` hours to the
seasonal mean of the same hours (so a game that is growing or fading is
tracked), and clipped at 0.

Forecasts start at the hour after the game's last stored sample and cover
``horizon`` hours. Work is a few grouped aggregates over the fact table and a
generated ``horizon``-row sequence per game; nothing passes through the
driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamepulse.plans.series import DAY_SECONDS, HOUR_SECONDS, hourly_series, latest_time


def _with_forecast(series: DataFrame, targets: DataFrame, history_days: int, level_hours: int) -> DataFrame:
    """Add ``forecast`` to the hours of ``targets`` (game_id, hour, ...), from ``series`` alone.

    Games without a series are left out.
    """
    last = series.groupBy("game_id").agg(F.max("t").alias("_last"))
    recent = series.join(last, "game_id").where(F.col("t") > F.col("_last") - F.lit(history_days * DAY_SECONDS))
    seasonal = recent.groupBy("game_id", "hour").agg(F.avg("playercount").alias("_season"))

    tail = recent.where(F.col("t") > F.col("_last") - F.lit(level_hours * HOUR_SECONDS))
    level = (
        tail.join(seasonal, ["game_id", "hour"])
        .groupBy("game_id")
        .agg(F.try_divide(F.sum("playercount"), F.sum("_season")).alias("_ratio"))
    )
    # An hour of the day without a recent sample takes the game's recent mean.
    mean = recent.groupBy("game_id").agg(F.avg("playercount").alias("_mean"))
    fitted = F.coalesce(F.col("_season"), F.col("_mean")) * F.coalesce(F.col("_ratio"), F.lit(1.0))
    return (
        targets.join(seasonal, ["game_id", "hour"], "left")
        .join(level, "game_id", "left")
        .join(mean, "game_id")
        .select(*[targets[c] for c in targets.columns], F.greatest(fitted, F.lit(0.0)).alias("forecast"))
    )


def player_count_forecast(
    facts: DataFrame,
    horizon: int = 24,
    history_days: int = 7,
    level_hours: int = 24,
) -> DataFrame:
    """Columns: game_id, hour_start (UTC), hour, ahead (1..horizon), forecast."""
    series = hourly_series(facts)
    last = series.groupBy("game_id").agg(F.max("t").alias("_last"))
    future = last.select(
        "game_id", "_last", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("ahead")
    ).select("game_id", "ahead", (F.col("_last") + F.col("ahead") * F.lit(HOUR_SECONDS)).alias("t"))
    hour = F.pmod(F.floor(F.col("t") / F.lit(HOUR_SECONDS)), F.lit(24)).cast("int")
    out = _with_forecast(series, future.withColumn("hour", hour), history_days, level_hours)
    return out.select("game_id", F.timestamp_seconds("t").alias("hour_start"), "hour", "ahead", "forecast")


def forecast_backtest(facts: DataFrame, history_days: int = 7, level_hours: int = 24) -> DataFrame:
    """Mean absolute error of the forecast over the last stored day, per game.

    The day is the 24 hours that end with the latest hour of the whole table; the
    forecast sees only what lies before. ``baseline_error`` is the error of repeating
    the game's latest earlier sample of the same hour of the day, or its latest earlier
    sample when that hour has none. Games without samples on both sides are left out.
    """
    series = hourly_series(facts)
    start = latest_time(series) - F.lit(DAY_SECONDS)
    history = series.where(F.col("t") <= start)
    held = series.where(F.col("t") > start).withColumnRenamed("playercount", "actual")

    newest = F.max(F.struct("t", "playercount"))
    by_hour = history.groupBy("game_id", "hour").agg(newest.alias("_same_hour"))
    overall = by_hour.groupBy("game_id").agg(F.max("_same_hour").alias("_newest"))
    repeated = F.coalesce(F.col("_same_hour.playercount"), F.col("_newest.playercount"))
    scored = (
        _with_forecast(history, held, history_days, level_hours)
        .join(by_hour, ["game_id", "hour"], "left")
        .join(overall, "game_id")
    )
    return scored.groupBy("game_id").agg(
        F.count(F.lit(1)).alias("hours"),
        F.avg(F.abs(F.col("actual") - repeated)).alias("baseline_error"),
        F.avg(F.abs(F.col("actual") - F.col("forecast"))).alias("forecast_error"),
    )
