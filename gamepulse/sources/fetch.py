"""Fetching API answers for a table of app ids and landing them as responses rows.

Each id is asked once per run. The calls run inside Spark tasks
(``mapInPandas``), so concurrency is bounded by the number of partitions the
ids are spread over; each call has a timeout, and any failure becomes a row
(status NULL and the exception class in ``error``) instead of an exception.
The request URL -- which carries the API key -- is never stored.

Spark may run a task twice, so the landed rows are written to the responses
table once and everything downstream reads them back from there.
"""

from __future__ import annotations

import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator
from datetime import datetime, timezone

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gamepulse import schemas, session
from gamepulse.sources import tables

# (endpoint, appid) -> (status, body, error); status is None on a transport failure.
Transport = Callable[[str, int], tuple]


class HttpTransport:
    """Blocking HTTPS calls with a timeout; failures are returned, not raised.

    ``count_url`` is the current-players endpoint (query ``key`` and
    ``appid``), ``details_url`` the store-details endpoint (query ``appids``).
    ``min_interval`` spaces the calls of one task by at least that many
    seconds, so the total request rate is at most partitions / min_interval.
    """

    def __init__(
        self,
        count_url: str,
        details_url: str,
        api_key: str | None = None,
        timeout: float = 10.0,
        min_interval: float = 0.0,
    ):
        self.count_url = count_url
        self.details_url = details_url
        self.api_key = api_key
        self.timeout = timeout
        self.min_interval = min_interval
        self._last = 0.0

    def request(self, endpoint: str, appid: int) -> urllib.request.Request:
        if endpoint == schemas.COUNT_ENDPOINT:
            query = {"key": self.api_key or "", "appid": appid}
            url = self.count_url
        elif endpoint == schemas.DETAILS_ENDPOINT:
            query = {"appids": appid}
            url = self.details_url
        else:
            raise ValueError(f"unknown endpoint {endpoint!r}")
        return urllib.request.Request(f"{url}?{urllib.parse.urlencode(query)}")

    def _pace(self) -> None:
        if self.min_interval > 0:
            wait = self._last + self.min_interval - time.monotonic()
            if wait > 0:
                time.sleep(wait)
            self._last = time.monotonic()

    def __call__(self, endpoint: str, appid: int) -> tuple:
        self._pace()
        try:
            with urllib.request.urlopen(self.request(endpoint, appid), timeout=self.timeout) as resp:
                return resp.status, resp.read().decode("utf-8", errors="replace"), None
        except urllib.error.HTTPError as err:
            body = err.read().decode("utf-8", errors="replace") if err.fp else None
            return err.code, body, None
        except Exception as err:  # any transport failure becomes a landed row
            return None, None, type(err).__name__


def _caller(endpoint: str, transport: Transport, run_id: int):
    def call(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for appid in batch["appid"]:
                status, body, error = transport(endpoint, int(appid))
                rows.append(
                    {
                        "run_id": run_id,
                        "appid": int(appid),
                        "endpoint": endpoint,
                        "fetched_at": datetime.now(timezone.utc),
                        "status": status,
                        "body": body,
                        "error": error,
                    }
                )
            frame = pd.DataFrame(rows, columns=schemas.RESPONSES.names)
            frame["status"] = frame["status"].astype("Int32")
            yield frame

    return call


def replayed_answers(ids: DataFrame, endpoint: str, landed: DataFrame, run_id: int, at: datetime | None) -> DataFrame:
    """The latest landed answer of each id, as if it were given now; the call fails where there is none.

    The time of the latest answer is found first, without the bodies, so that only answers
    of that time are sorted and not all that ever landed.
    """
    rows = landed.where(F.col("endpoint") == endpoint)
    times = rows.groupBy("appid").agg(F.max("fetched_at").alias("_at")).join(ids, "appid", "left_semi")
    # Stored, their size is known, and the landed answers need no shuffle to meet a small table.
    times = tables.stage_table(times.withColumnRenamed("appid", "_id"), "latest-times")
    newest = rows.join(times, (F.col("appid") == F.col("_id")) & F.col("fetched_at").eqNullSafe(F.col("_at")))
    latest = newest.groupBy("appid").agg(F.max(F.struct("run_id", "status", "body", "error")).alias("_l"))
    missing = F.when(F.col("_l").isNull(), "NoAnswer").otherwise(F.col("_l.error"))
    return ids.join(latest, "appid", "left").select(
        F.lit(run_id).cast("long").alias("run_id"),
        "appid",
        F.lit(endpoint).alias("endpoint"),
        F.lit(at or datetime.now(timezone.utc)).alias("fetched_at"),
        "_l.status",
        "_l.body",
        missing.alias("error"),
    )


def fetch_responses(
    ids: DataFrame,
    endpoint: str,
    transport: Transport | DataFrame,
    run_id: int,
    partitions: int,
    polled_at: datetime | None = None,
) -> DataFrame:
    """Ask ``endpoint`` once for every ``appid`` of ``ids``; one responses row each.

    ``partitions`` is the number of calls that may be open at once. It sets the request
    rate, so each caller chooses it by what the API allows. A ``transport`` that is a frame
    of landed responses answers by replaying them. ``polled_at`` sets the time of all answers.
    """
    ids = ids.select(F.col("appid").cast("long").alias("appid"))
    if isinstance(transport, DataFrame):
        return replayed_answers(ids, endpoint, transport, run_id, polled_at)
    answers = ids.repartition(partitions).mapInPandas(_caller(endpoint, transport, run_id), schemas.RESPONSES)
    return answers if polled_at is None else answers.withColumn("fetched_at", F.lit(polled_at))


def fetch_player_counts(
    ids: DataFrame, transport: Transport | DataFrame, run_id: int, partitions: int, polled_at: datetime | None = None
) -> DataFrame:
    """The current-players answer for every watched id."""
    return fetch_responses(ids, schemas.COUNT_ENDPOINT, transport, run_id, partitions, polled_at)


def fetch_game_details(
    ids: DataFrame,
    games: DataFrame,
    transport: Transport | DataFrame,
    run_id: int,
    partitions: int,
    polled_at: datetime | None = None,
) -> DataFrame:
    """The store-details answer for every watched id not yet catalogued."""
    unknown = ids.select("appid").join(games.select(F.col("game_id").alias("appid")), "appid", "left_anti")
    return fetch_responses(unknown, schemas.DETAILS_ENDPOINT, transport, run_id, partitions, polled_at)


def land(answers: DataFrame, warehouse: str) -> DataFrame:
    """Store answers in the warehouse's responses table, and return them as read back.

    Answers are fetched when a frame is evaluated. Stored once, they can be read as
    often as needed without another call.
    """
    spark = answers.sparkSession
    path = session.scratch_path(spark, "answers")
    answers.write.parquet(path)
    landed = spark.read.schema(schemas.RESPONSES).parquet(path)
    tables.append_table(landed, warehouse, "responses")
    return landed


def new_run_id(start: datetime | None = None) -> int:
    """A run id that grows with the run's start time (epoch milliseconds)."""
    start = start or datetime.now(timezone.utc)
    return int(start.timestamp() * 1000)


def poll_watchlist(
    spark: SparkSession,
    ids: DataFrame,
    warehouse: str,
    transport: Transport | DataFrame,
    partitions: int,
    run_id: int | None = None,
    polled_at: datetime | None = None,
) -> DataFrame:
    """One scheduled run: details for ids not yet stored, then counts for all
    ids, landed in the warehouse's responses table. Returns the run's rows."""
    run_id = new_run_id(polled_at) if run_id is None else run_id
    tables.create_tables(spark, warehouse)
    games = tables.read_table(spark, warehouse, "game_information")
    details = fetch_game_details(ids, games, transport, run_id, partitions, polled_at)
    counts = fetch_player_counts(ids, transport, run_id, partitions, polled_at)
    return land(details, warehouse).union(land(counts, warehouse))

