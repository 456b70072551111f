"""Field normalisation of decoded store details.

Turns the decoded details fields into the values the catalogue stores:
joined credits, a parsed release date, a price in euros and the genre
identifier. All are built-in column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest price in cents that fits the catalogue's DECIMAL(6,2) column.
MAX_PRICE_CENTS = 999_999

# The one release-date form the store uses, e.g. "9 Jul, 2013": a day of one or
# two digits, a three-letter English month, a comma and a four-digit year.
RELEASE_DATE_SHAPE = r"^([0-9]{1,2}) ([A-Za-z]{3}), ([0-9]{4})$"


def credits_col(names: Column) -> Column:
    """List elements joined by a comma and one space; NULL elements are skipped
    and a missing or empty list gives the empty string."""
    return F.coalesce(F.concat_ws(", ", names), F.lit(""))


def release_date_col(text: Column) -> Column:
    """Parse the store's ``d MMM, yyyy`` release date; any other form gives NULL.

    Outer white space is trimmed and inner runs collapse to one space first.
    The month is matched in any letter case; impossible dates give NULL.
    """
    cleaned = F.regexp_replace(F.regexp_replace(text, r"^\s+|\s+$", ""), r"\s+", " ")
    day = F.regexp_extract(cleaned, RELEASE_DATE_SHAPE, 1)
    month = F.regexp_extract(cleaned, RELEASE_DATE_SHAPE, 2)
    year = F.regexp_extract(cleaned, RELEASE_DATE_SHAPE, 3)
    canonical = F.concat_ws(" ", day, F.concat(F.initcap(F.lower(month)), F.lit(",")), year)
    return F.when(
        cleaned.rlike(RELEASE_DATE_SHAPE),
        F.try_to_timestamp(canonical, F.lit("d MMM, yyyy")).cast("date"),
    )


def price_col(cents: Column) -> Column:
    """Cents to euros as DECIMAL(6,2), exactly; NULL cents give 0.00 and amounts
    that do not fit give NULL."""
    euros = cents.cast("decimal(20,0)") / F.lit(100)
    return F.when(cents.isNull(), F.lit(0).cast("decimal(6,2)")).otherwise(
        F.when(cents <= F.lit(MAX_PRICE_CENTS), euros.try_cast("decimal(6,2)"))
    )


def price_overflow_col(cents: Column) -> Column:
    return F.coalesce(cents > F.lit(MAX_PRICE_CENTS), F.lit(False))


def genre_id_col(game_id: Column, genre: Column) -> Column:
    """SHA-256 of the UTF-8 text ``"{game_id}:{genre}"`` read as an unsigned
    256-bit big-endian integer, modulo 10^9.

    The digest is folded in eight 32-bit chunks, ``acc = (acc * 2^32 + chunk)
    mod 10^9``, which is exact and never leaves the 64-bit range.
    """
    digest = F.sha2(F.concat(game_id.cast("string"), F.lit(":"), genre), 256)
    chunks = F.sequence(F.lit(0), F.lit(7))
    return F.aggregate(
        chunks,
        F.lit(0).cast("long"),
        lambda acc, i: (
            acc * F.lit(4294967296)
            + F.conv(F.substring(digest, i * 8 + 1, 8), 16, 10).cast("long")
        )
        % F.lit(1_000_000_000),
    )


def join_credits(details: DataFrame) -> DataFrame:
    """Developer and publisher lists of each decoded details answer as text."""
    return details.select(
        "run_id",
        "appid",
        credits_col(F.col("developers")).alias("developer"),
        credits_col(F.col("publishers")).alias("publisher"),
    )


def parse_release_date(details: DataFrame) -> DataFrame:
    return details.select(
        "run_id",
        "appid",
        "release_date_text",
        release_date_col(F.col("release_date_text")).alias("release_date"),
    )


def cents_to_price(details: DataFrame) -> DataFrame:
    return details.select(
        "run_id",
        "appid",
        price_col(F.col("price_final")).alias("price"),
        price_overflow_col(F.col("price_final")).alias("overflow"),
    )


def normalize_games(details: DataFrame) -> DataFrame:
    """Flatten decoded details into the six catalogue columns.

    Answers whose price overflows the catalogue column give no row (they are
    ``price_overflow`` rejects). ``run_id`` and ``fetched_at`` identify the
    source answer.
    """
    ok = details.where(~price_overflow_col(F.col("price_final")))
    return ok.select(
        "run_id",
        F.col("appid").alias("game_id"),
        "fetched_at",
        "name",
        credits_col(F.col("developers")).alias("developer"),
        credits_col(F.col("publishers")).alias("publisher"),
        release_date_col(F.col("release_date_text")).alias("release_date"),
        price_col(F.col("price_final")).alias("price"),
    )


def explode_genres(details: DataFrame) -> DataFrame:
    """One row per genre entry of each decoded details answer, with its
    1-based position; entries without a description give a NULL genre."""
    return details.select(
        "run_id",
        F.col("appid").alias("game_id"),
        F.posexplode("genres").alias("pos", "genre"),
    ).select("run_id", "game_id", (F.col("pos") + 1).cast("int").alias("position"), "genre")


def distinct_game_genres(details: DataFrame) -> DataFrame:
    """One row per game and exact genre text found in decoded details."""
    return (
        details.select(F.col("appid").alias("game_id"), F.explode("genres").alias("genre"))
        .where(F.col("genre").isNotNull())
        .distinct()
    )


def genre_id(details: DataFrame) -> DataFrame:
    """The stored genre identifier of each distinct game and genre pair."""
    pairs = distinct_game_genres(details)
    return pairs.select("game_id", "genre", genre_id_col(F.col("game_id"), F.col("genre")).alias("genre_id"))
