"""Bringing the stored catalogue up to date with the store's latest details.

The ingest keeps a game as its first valid details described it. This job takes the
latest ones: their price always, other values where they say something. The refreshed
tables are written to a new warehouse folder and the old ones stay as they are, so a stop
midway leaves nothing half changed, and readers can be pointed at the new folder once the
job has returned. A second refresh with the same answers gives the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gamepulse.functions.decode import classify_details, decoded_details
from gamepulse.functions.fields import genre_id_col
from gamepulse.operators.inserts import GAME_COLUMNS, game_candidates
from gamepulse.sources import tables

KEPT_IF_EMPTY = ["name", "developer", "publisher", "release_date"]


def latest_details(details: DataFrame) -> DataFrame:
    """The last usable details of each game, with their genres, ``refreshed_at`` in front."""
    fields = ["fetched_at", "run_id", *GAME_COLUMNS[1:], "genres"]
    last = game_candidates(details).groupBy("game_id").agg(F.max(F.struct(*fields)).alias("_l"))
    return last.select("game_id", F.col("_l.fetched_at").alias("refreshed_at"), *[f"_l.{c}" for c in fields[2:]])


def refreshed_games(latest: DataFrame, games: DataFrame) -> DataFrame:
    """Every stored game once, with the values of its latest details where it has any."""
    new = latest.select("game_id", "refreshed_at", *[F.col(c).alias(f"_{c}") for c in GAME_COLUMNS[1:]])
    known = F.col("refreshed_at").isNotNull()

    def value(name: str):
        said = F.col(f"_{name}")
        if name in KEPT_IF_EMPTY:
            said = F.when(said.cast("string") != "", said)
            return F.coalesce(said, F.col(name)).alias(name)
        return F.when(known, said).otherwise(F.col(name)).alias(name)

    return games.join(new, "game_id", "left").select("game_id", *map(value, GAME_COLUMNS[1:]), "refreshed_at")


def refreshed_genres(latest: DataFrame, games: DataFrame, genres: DataFrame) -> DataFrame:
    """The stored genres, those of refreshed games replaced; details without genres leave them."""
    told = latest.join(games.select("game_id"), "game_id", "left_semi").select("game_id", F.explode("genres").alias("genre"))
    told = told.where("genre IS NOT NULL").distinct()
    left = genres.join(told.select("game_id").distinct(), "game_id", "left_anti").select("genre_id", "game_id", "genre")
    return left.union(told.select(genre_id_col(F.col("game_id"), F.col("genre")), "game_id", "genre"))


def refresh_catalogue(spark: SparkSession, responses: DataFrame, warehouse: str, target: str) -> DataFrame:
    """Write the refreshed catalogue and genres of ``warehouse`` to the new folder ``target``.

    Returns the catalogue with ``refreshed_at``, the time of the details that a game now
    shows, or NULL where there are none.
    """
    for name in ("game_information", "game_genres"):
        if tables.table_exists(spark, target, name):
            raise FileExistsError(tables.table_path(target, name))
    games = tables.read_table(spark, warehouse, "game_information")
    genres = tables.read_table(spark, warehouse, "game_genres")
    latest = tables.stage_table(latest_details(decoded_details(classify_details(responses))), "latest-details")
    catalogue = tables.stage_table(refreshed_games(latest, games), "refreshed-games")
    tables.append_table(refreshed_genres(latest, games, genres), target, "game_genres")
    tables.append_table(catalogue, target, "game_information")
    return catalogue
