"""Answers whose JSON is valid but not of the expected type. All bodies are made up."""

import json

import pytest
from fixtures import count_body, details_body, response, responses_frame

from gamepulse.functions import decode
from gamepulse.plans import forecast, ingest, reports
from gamepulse import schemas
from gamepulse.sources import tables

AT = "2024-11-01 10:00:00"


def details(spark, *bodies):
    rows = responses_frame(spark, [response(k, 7, "details", AT, b) for k, b in enumerate(bodies)])
    return sorted(decode.classify_details(rows).collect(), key=lambda r: r.run_id)


@pytest.mark.parametrize(
    "body, reason, count",
    [
        (count_body(5), None, 5),
        (count_body(5) + " trailing", "bad_json", None),
        (count_body(5) * 2, "bad_json", None),
        ('{"response":{"player_count":4,"player_count":5}}', None, 5),
        ('{"response":{"player_count":"5"}}', "no_count", None),
        ('{"response":{"player_count":5', "bad_json", None),
        ("[]", "no_count", None),
        ("", "bad_json", None),
        (None, "bad_json", None),
        (count_body(5) + "]", "bad_json", None),
        (count_body(5) + "] x", "bad_json", None),
        (count_body(5) + "][", "bad_json", None),
        (count_body(5) + "}", "bad_json", None),
        (count_body(5) + ',"w":1', "bad_json", None),
        (f" {count_body(5)}\n", None, 5),
        ("{'response':{'player_count':5}}", "bad_json", None),
        ('{"response":{"player_count":NaN}}', "bad_json", None),
        ('{"response":{"player_count":5.0}}', "no_count", None),
        ('{"response":{"player_count":2147483648}}', "no_count", None),
    ],
)
def test_count_bodies(spark, body, reason, count):
    (row,) = decode.classify_counts(responses_frame(spark, [response(1, 7, "count", AT, body)])).collect()
    assert (row.reason, row.player_count) == (reason, count)


def test_details_are_read_by_type(spark):
    good = details_body(7, name="A", genres=[{"description": "RPG"}])
    text_data = json.dumps({"7": {"success": True, "data": '{"name": "A"}'}})
    rows = details(
        spark, good, good + "x", text_data, details_body(7, name=12, developers=["D"]),
        details_body(7, name="A", genres=[{"description": "RPG"}, "Action", {"description": 3}, None]),
        details_body(7, name="A", price_overview={"final": 10**20}), details_body(7, name="A", price_overview={"final": "999"}),
        details_body(7), json.dumps({"8": {}}), '{"7":{"success":true,"data":{"name":"old","name":"new"}}}',
    )
    assert [r.reason for r in rows] == [None, "bad_json", "empty_details", None, None, None, None, "empty_details", "not_found", None]
    assert rows[3].name is None and rows[3].developers == ["D"]
    assert rows[4].genres == ["RPG", None, None, None] and rows[4].bad_genre and not rows[0].bad_genre
    assert rows[5].price_overflow and not rows[6].price_overflow and rows[6].price_final is None
    assert rows[9].name == "new"


@pytest.mark.parametrize("tail", ["] x", "][", "}", "x", ' {"7":1}'])
def test_details_with_trailing_text_are_no_json(spark, tail):
    (row,) = details(spark, details_body(7, name="A") + tail)
    assert (row.reason, row.name) == ("bad_json", None)


@pytest.mark.parametrize("body", ["{'7':{'success':true,'data':{'name':'A'}}}", '{"7":{"success":true,"data":{"score":Infinity}}}', "NaN"])
def test_lenient_spellings_are_no_json(spark, body):
    assert [r.reason for r in details(spark, body)] == ["bad_json"]


def test_price_of_any_length_is_too_large(spark, scratch):
    rows = []
    for digits in (7, 18, 19, 20, 38, 39, 46, 400):
        body = details_body(digits, name="A", price_overview={"final": 0}).replace('"final": 0', f'"final": {"9" * digits}')
        rows.append(response(1, digits, "details", AT, body))
    ingest.hourly_ingest(spark, responses_frame(spark, rows), scratch)
    assert tables.read_table(spark, scratch, "game_information").count() == 0
    assert [r.reason for r in tables.read_table(spark, scratch, "rejects").collect()] == ["price_overflow"] * len(rows)


def test_too_large_price_is_never_stored_as_free(spark, scratch):
    rows = [
        response(1, 7, "details", AT, details_body(7, name="A", price_overview={"final": 10**20})),
        response(1, 8, "details", AT, details_body(8, name="B", genres=[{"description": "RPG"}, "Action"])),
    ]
    ingest.hourly_ingest(spark, responses_frame(spark, rows), scratch)
    assert [r.game_id for r in tables.read_table(spark, scratch, "game_information").collect()] == [8]
    assert [r.genre for r in tables.read_table(spark, scratch, "game_genres").collect()] == ["RPG"]
    assert {r.reason for r in tables.read_table(spark, scratch, "rejects").collect()} == {"price_overflow", "bad_genre"}


def test_a_run_that_lands_late_is_applied(spark, scratch):
    one = [response(1, 7, "details", AT, details_body(7, name="A")), response(1, 7, "count", AT, count_body(3))]
    two = [response(2, 8, "details", AT, details_body(8, name="B")), response(2, 8, "count", "2024-11-01 11:00:00", count_body(4)), response(2, 9, "count", AT, None, None)]
    ingest.ingest_runs_in_sequence(spark, responses_frame(spark, two), scratch)
    late = one + [response(1, 9, "count", AT, None, None)]
    got = ingest.ingest_runs_in_sequence(spark, responses_frame(spark, two + late), scratch, runs_per_batch=1)
    assert sorted((r.game_id, r.playercount) for r in got.collect()) == [(7, 3), (8, 4)]
    assert sorted(r.run_id for r in tables.read_table(spark, scratch, "rejects").collect()) == [1, 2]


def samples(spark, rows):
    return spark.createDataFrame(rows, "game_id long, hour int, day string, playercount int").selectExpr(
        "game_id", "hour", "CAST(day AS DATE) AS date", "playercount"
    )


def test_forecast_of_hours_without_samples(spark):
    facts = samples(spark, [(1, 10, "2024-11-01", 200), (1, 11, "2024-11-01", 200)])
    assert {r.forecast for r in forecast.player_count_forecast(facts).collect()} == {200.0}


def test_weekly_trend_compares_adjacent_weeks(spark):
    facts = samples(spark, [(1, 0, "2024-01-01", 10), (1, 0, "2024-01-08", 20), (1, 0, "2024-01-22", 30)])
    games = spark.createDataFrame([(1, "A", "", "", None, None)], schemas.GAME_INFORMATION)
    got = {str(r.week_start): r.change for r in reports.game_weekly_trend(facts, games).collect()}
    assert got == {"2024-01-01": None, "2024-01-08": 1.0, "2024-01-22": None}


@pytest.mark.parametrize("names, expected", [(None, 4), (["A"], 2), ([None], 1), ([], 0), (["A", None], 3)])
def test_selection_of_games(spark, names, expected):
    facts = samples(spark, [(1, 0, "2024-01-01", 1), (1, 1, "2024-01-01", 1), (2, 0, "2024-01-01", 1), (3, 0, "2024-01-01", 1)])
    games = spark.createDataFrame([(1, "A", "", "", None, None), (2, None, "", "", None, None), (3, "C", "", "", None, None)], schemas.GAME_INFORMATION)
    assert reports.filter_games(reports.game_samples(facts, games), names).count() == expected
