"""Declared schemas of every table the package reads or writes.

All ids are 64-bit. Times are instants (``TIMESTAMP``); the hourly fact table
stores the UTC calendar date and hour of its sample.
"""

from pyspark.sql import types as T

# One row per API call, as landed by the poller.
RESPONSES = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("appid", T.LongType()),
        T.StructField("endpoint", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("body", T.StringType()),
        T.StructField("error", T.StringType()),
    ]
)

# Watchlist rows exactly as typed in the CSV file.
WATCHLIST = T.StructType(
    [
        T.StructField("appid", T.StringType()),
        T.StructField("description", T.StringType()),
    ]
)

GAME_INFORMATION = T.StructType(
    [
        T.StructField("game_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("developer", T.StringType()),
        T.StructField("publisher", T.StringType()),
        T.StructField("release_date", T.DateType()),
        T.StructField("price", T.DecimalType(6, 2)),
    ]
)

GAME_GENRES = T.StructType(
    [
        T.StructField("genre_id", T.LongType()),
        T.StructField("game_id", T.LongType()),
        T.StructField("genre", T.StringType()),
    ]
)

PLAYERCOUNT = T.StructType(
    [
        T.StructField("game_id", T.LongType()),
        T.StructField("hour", T.IntegerType()),
        T.StructField("date", T.DateType()),
        T.StructField("playercount", T.IntegerType()),
    ]
)

# Every failed or refused landed answer with its reason code.
REJECTS = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("appid", T.LongType()),
        T.StructField("endpoint", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)

STORED_TABLES = {
    "game_information": GAME_INFORMATION,
    "game_genres": GAME_GENRES,
    "playercount": PLAYERCOUNT,
    "rejects": REJECTS,
}

ALL_TABLES = {
    "responses": RESPONSES,
    "watchlist": WATCHLIST,
    **STORED_TABLES,
}

# Partition column of each stored table written by the ingest, if any.
PARTITION_COLUMNS = {"playercount": ["date"]}

# Endpoint names used in the landing table.
COUNT_ENDPOINT = "count"
DETAILS_ENDPOINT = "details"

# Reason codes of the rejects table.
REASONS = (
    "transport_error",
    "http_error",
    "bad_json",
    "not_found",
    "empty_details",
    "no_count",
    "price_overflow",
    "bad_genre",
    "unknown_game",
)
