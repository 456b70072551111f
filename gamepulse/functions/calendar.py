"""Calendar helpers: clock-hour buckets and weekday labels.

Every function is a built-in column expression, so it stays inside whole-stage
code generation. Buckets are computed from the instant itself (epoch
microseconds), never from the session time zone, so a job gives the same
buckets on any cluster.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MICROS_PER_HOUR = 3_600_000_000
_MICROS_PER_DAY = 86_400_000_000

# Full English weekday names, Monday first, the order the weekday reports use.
WEEKDAYS_MONDAY_FIRST = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]


def _wall_clock_micros(ts: Column, tz: str) -> Column:
    """Epoch microseconds of the wall clock that instant ``ts`` shows in ``tz``."""
    if tz.upper() in ("UTC", "Z", "GMT", "+00:00"):
        return F.unix_micros(ts)
    # from_utc_timestamp shifts the raw instant by the zone's offset at that
    # instant, independent of the session time zone.
    return F.unix_micros(F.from_utc_timestamp(ts, tz))


def bucket_date(ts: Column, tz: str = "UTC") -> Column:
    micros = _wall_clock_micros(ts, tz)
    return F.date_from_unix_date(F.floor(micros / F.lit(_MICROS_PER_DAY)).cast("int"))


def bucket_hour(ts: Column, tz: str = "UTC") -> Column:
    micros = _wall_clock_micros(ts, tz)
    return F.pmod(F.floor(micros / F.lit(_MICROS_PER_HOUR)), F.lit(24)).cast("int")


def hour_start(date: Column, hour: Column) -> Column:
    """The UTC instant at which hour ``hour`` of day ``date`` starts."""
    seconds = F.unix_date(date).cast("long") * F.lit(86_400) + hour.cast("long") * F.lit(3_600)
    return F.timestamp_seconds(seconds)


def weekday_number_col(date: Column) -> Column:
    """0 for Sunday, 1 for Monday, up to 6 for Saturday."""
    return (F.dayofweek(date) - F.lit(1)).cast("int")


def weekday_name_col(date: Column) -> Column:
    """Full English weekday name, capitalised."""
    return F.date_format(date, "EEEE")


def hour_bucket(counts: DataFrame, tz: str = "UTC") -> DataFrame:
    """Assign each player-count sample the clock date and hour it belongs to.

    ``counts`` holds decoded count answers (run_id, appid, fetched_at, ...).
    With UTC every hour is distinct; with a local zone the repeated hour when
    daylight saving ends maps two real hours to one bucket.
    """
    return counts.select(
        "run_id",
        "appid",
        bucket_date(F.col("fetched_at"), tz).alias("date"),
        bucket_hour(F.col("fetched_at"), tz).alias("hour"),
    )


def weekday_number(playercount: DataFrame) -> DataFrame:
    """The weekday number of each distinct sampled date, Sunday first."""
    dates = playercount.select("date").distinct()
    return dates.select("date", weekday_number_col(F.col("date")).alias("weekday"))


def weekday_name(playercount: DataFrame) -> DataFrame:
    """The full English weekday name of each distinct sampled date."""
    dates = playercount.select("date").distinct()
    return dates.select("date", weekday_name_col(F.col("date")).alias("weekday_name"))
