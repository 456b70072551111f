"""First-write-wins appends to the three stored tables.

Each function returns the rows to append and never changes a stored row:

* ``insert_games`` -- the first valid store details of each app id that is
  not yet catalogued; a stored game is never refreshed;
* ``insert_genres`` -- the genres of exactly the details answer that added
  each new game, keyed by (game_id, genre);
* ``insert_samples`` -- the first accepted count of each game and clock hour
  whose key is not yet stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamepulse.functions.fields import (
    credits_col,
    genre_id_col,
    price_col,
    price_overflow_col,
    release_date_col,
)
from gamepulse.functions.calendar import bucket_date
from gamepulse.operators.keys import first_sample_per_hour, game_references, mark_known
from gamepulse.schemas import COUNT_ENDPOINT

GAME_COLUMNS = ["game_id", "name", "developer", "publisher", "release_date", "price"]


def game_candidates(details: DataFrame) -> DataFrame:
    """Decoded details that could become a catalogue row, normalised, with
    their genres; price overflows are left out."""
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
        "genres",
    )


def winning_details(
    details: DataFrame, games: DataFrame, order: tuple[str, str] = ("fetched_at", "run_id")
) -> DataFrame:
    """Per app id not in ``games``, its first candidate by ``order``
    (fetch time then run by default; run then fetch time for replayed runs).

    Output: the six catalogue columns plus run_id, fetched_at and genres of
    the winning answer.
    """
    cands = game_candidates(details).join(games.select("game_id"), "game_id", "left_anti")
    packed = cands.select(
        "game_id",
        F.struct(*order, "name", "developer", "publisher", "release_date", "price", "genres").alias("_s"),
    )
    wins = packed.groupBy("game_id").agg(F.min("_s").alias("_w"))
    return wins.select(
        "game_id",
        *[F.col(f"_w.{c}").alias(c) for c in GAME_COLUMNS[1:]],
        F.col("_w.run_id").alias("run_id"),
        F.col("_w.fetched_at").alias("fetched_at"),
        F.col("_w.genres").alias("genres"),
    )


def insert_games(details: DataFrame, games: DataFrame) -> DataFrame:
    """Catalogue rows to append: the first valid details of each new app id."""
    return winning_details(details, games).select(*GAME_COLUMNS)


def genres_of_winners(winners: DataFrame, stored_genres: DataFrame | None = None) -> DataFrame:
    """Genre rows of the winning details answers, minus pairs already stored."""
    pairs = (
        winners.select("game_id", F.explode("genres").alias("genre"))
        .where(F.col("genre").isNotNull())
        .distinct()
    )
    if stored_genres is not None:
        pairs = pairs.join(stored_genres.select("game_id", "genre"), ["game_id", "genre"], "left_anti")
    return pairs.select(
        genre_id_col(F.col("game_id"), F.col("genre")).alias("genre_id"), "game_id", "genre"
    )


def insert_genres(details: DataFrame, games: DataFrame, stored_genres: DataFrame) -> DataFrame:
    """Genre rows to append for the games ``insert_games`` adds."""
    return genres_of_winners(winning_details(details, games), stored_genres)


def accepted_counts(
    counts: DataFrame,
    games: DataFrame,
    added: DataFrame | None,
    refused: DataFrame | None = None,
) -> DataFrame:
    """Valid counts marked ``kept`` when their game is known at their run.

    ``refused`` holds (run_id, appid) pairs already refused for an unknown
    game by an earlier ingest; they stay refused, so replaying a batch after
    its game was stored adds nothing.
    """
    marked = mark_known(counts, game_references(games, added))
    if refused is not None:
        prior = refused.select("run_id", "appid", F.lit(True).alias("_refused")).distinct()
        marked = marked.join(prior, ["run_id", "appid"], "left").select(
            *counts.columns,
            (F.col("kept") & F.col("_refused").isNull()).alias("kept"),
        )
    return marked


def batch_dates(responses: DataFrame, tz: str = "UTC") -> DataFrame:
    """Distinct clock dates of a batch's count answers, valid or not.

    A superset of the dates of its accepted samples, read from ``fetched_at``
    alone (no body is parsed), and bounded by the batch's time span.
    """
    counts = responses.where(F.col("endpoint") == F.lit(COUNT_ENDPOINT))
    return counts.select(bucket_date(F.col("fetched_at"), tz).alias("date")).distinct()


def new_samples(
    kept_counts: DataFrame,
    stored: DataFrame,
    tz: str = "UTC",
    dates: DataFrame | None = None,
    order: tuple[str, str] = ("fetched_at", "run_id"),
) -> DataFrame:
    """First kept sample per game and clock hour whose key is not yet stored.

    Only the stored dates the batch touches are read: the anti join runs
    against the fact table filtered by a semi join on ``dates`` (the batch's
    dates, see ``batch_dates``), which dynamic partition pruning turns into a
    partition filter on the fact table's scan.
    """
    firsts = first_sample_per_hour(kept_counts, tz, order)
    if dates is None:
        dates = firsts.select("date").distinct()
    touched = stored.join(F.broadcast(dates), "date", "left_semi")
    fresh = firsts.join(touched.select("game_id", "date", "hour"), ["game_id", "date", "hour"], "left_anti")
    return fresh.select("game_id", "hour", "date", "playercount")


def insert_samples(
    counts: DataFrame,
    details: DataFrame,
    games: DataFrame,
    stored: DataFrame,
    tz: str = "UTC",
    dates: DataFrame | None = None,
) -> DataFrame:
    """Hourly samples to append: refuse unknown games first, then keep the
    first sample of each game and hour, then drop keys already stored."""
    added = winning_details(details, games).select("game_id", "run_id")
    marked = accepted_counts(counts, games, added)
    return new_samples(marked.where("kept"), stored, tz, dates)
