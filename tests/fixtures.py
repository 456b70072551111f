"""Small hand-built tables whose report results can be checked by hand."""

import datetime as dt
import json
from decimal import Decimal

from gamepulse import schemas

D = dt.date

GAMES = [
    (10, "Alpha", "Studio A, Studio B", "Pub A", D(2012, 8, 21), Decimal("59.99")),
    (20, "Beta", "Studio C", "", None, Decimal("0.00")),
    (30, "Alpha", "Studio D", "Pub B", D(2013, 7, 9), Decimal("9.99")),
    (40, None, "", "", None, Decimal("0.00")),
    (50, "Gamma", "Studio E", "Pub B", D(2024, 11, 20), Decimal("19.99")),
]

GENRES = [
    (910051491, 10, "Action"),
    (798190880, 10, "Free To Play"),
    (134528926, 20, "Action"),
    (497318999, 20, "Strategy"),
    (696380085, 40, "Strategy"),
    (760689115, 50, "RPG"),
]

# The 16th and 23rd are Mondays, the 17th a Tuesday, the 22nd a Sunday.
SAMPLES = [
    (10, 10, D(2024, 12, 16), 100),
    (10, 11, D(2024, 12, 16), 200),
    (10, 10, D(2024, 12, 23), 300),
    (20, 10, D(2024, 12, 16), 50),
    (20, 23, D(2024, 12, 22), 70),
    (30, 11, D(2024, 12, 17), 30),
    (40, 0, D(2024, 12, 22), 8),
]


def frames(spark):
    return (
        spark.createDataFrame(SAMPLES, schemas.PLAYERCOUNT),
        spark.createDataFrame(GAMES, schemas.GAME_INFORMATION),
        spark.createDataFrame(GENRES, schemas.GAME_GENRES),
    )


def ts(text: str) -> dt.datetime:
    """A UTC instant as the naive datetime Spark's UTC session expects."""
    return dt.datetime.fromisoformat(text)


def details_body(appid, **data):
    return json.dumps({str(appid): {"success": True, "data": data}})


def count_body(n):
    return json.dumps({"response": {"player_count": n, "result": 1}})


def response(run_id, appid, endpoint, at, body, status=200, error=None):
    return (run_id, appid, endpoint, ts(at), status, body, error)


def responses_frame(spark, rows):
    return spark.createDataFrame(rows, schemas.RESPONSES)
