"""Hourly series, price periods, the backtest and the reconciliation on hand-made rows."""

import datetime as dt
from decimal import Decimal

from gamepulse import jobs, schemas
from gamepulse.functions import decode
from gamepulse.operators import keys
from gamepulse.plans import forecast, ingest, prices, series
from gamepulse.sources import tables

from fixtures import count_body, details_body, response, responses_frame, ts

DAY = dt.date(2024, 12, 16)


def _facts(spark, rows):
    return spark.createDataFrame(rows, schemas.PLAYERCOUNT)


def test_gaps_are_filled_on_a_line_across_midnight(spark):
    facts = _facts(spark, [(1, 22, DAY, 10), (1, 2, DAY + dt.timedelta(days=1), 30), (1, 24, DAY, 99), (2, 5, DAY, 7)])
    got = sorted(tuple(r) for r in series.hourly_series_filled(facts).collect())
    assert got == [
        (1, ts("2024-12-16 22:00"), 10.0, False),
        (1, ts("2024-12-16 23:00"), 15.0, True),
        (1, ts("2024-12-17 00:00"), 20.0, True),
        (1, ts("2024-12-17 01:00"), 25.0, True),
        (1, ts("2024-12-17 02:00"), 30.0, False),
        (2, ts("2024-12-16 05:00"), 7.0, False),
    ]
    assert series.hourly_series_filled(facts.limit(0)).count() == 0


def test_player_charts_peaks(spark):
    before = DAY - dt.timedelta(days=1)
    facts = _facts(spark, [
        (1, 10, before, 90), (1, 11, before, 90), (1, 10, DAY, 40),  # the peak is older than 24 hours
        (2, 3, before, 60),  # nothing in the last 24 hours
        (9, 23, DAY, 500),  # not catalogued, so it doesn't set the latest hour either
    ])
    games = spark.createDataFrame(
        [(1, "A", "", "", None, Decimal("0.00")), (2, None, "", "", None, Decimal("0.00"))], schemas.GAME_INFORMATION
    )
    assert [tuple(r) for r in series.player_charts(facts, games).collect()] == [
        (2, None, 60, ts("2024-12-15 03:00"), None, 60, ts("2024-12-15 03:00")),
        (1, "A", 40, ts("2024-12-16 10:00"), 90, 90, ts("2024-12-15 10:00")),
    ]


def _priced(run, at, cents):
    return response(run, 7, "details", at, details_body(7, name="G", price_overview={"final": cents}))


# Made-up answers: the price falls for a day, and one answer has none.
PRICES = [
    _priced(1, "2024-12-14 10:00:00", 1000),
    _priced(2, "2024-12-14 12:00:00", 1000),
    _priced(3, "2024-12-15 10:00:00", 1000),
    response(4, 7, "details", "2024-12-15 11:00:00", details_body(7, name="G")),
    _priced(5, "2024-12-15 12:00:00", 500),
    _priced(5, "2024-12-15 12:00:00", 500),
    _priced(6, "2024-12-16 12:00:00", 1000),
    _priced(7, "2024-12-16 13:00:00", 1_000_000),
]


def test_price_periods(spark):
    history = prices.game_price_history(decode.decode_game_details(responses_frame(spark, PRICES)))
    assert sorted(tuple(r) for r in history.collect()) == [
        (7, 1, Decimal("10.00"), ts("2024-12-14 10:00"), ts("2024-12-15 12:00"), 3),
        (7, 2, Decimal("5.00"), ts("2024-12-15 12:00"), ts("2024-12-16 12:00"), 1),
        (7, 3, Decimal("10.00"), ts("2024-12-16 12:00"), None, 1),
    ]


def test_players_around_a_price_change(spark):
    counts = [
        response(20, 7, "count", "2024-12-14 11:59:59", count_body(1000)),  # over 24 hours before
        response(21, 7, "count", "2024-12-14 12:00:00", count_body(10)),  # exactly 24 hours before
        response(22, 7, "count", "2024-12-15 11:00:00", count_body(30)),
        response(23, 7, "count", "2024-12-15 12:00:00", count_body(50)),  # the moment of the change counts as after
    ]
    landed = responses_frame(spark, PRICES + counts)
    history = prices.game_price_history(decode.decode_game_details(landed))
    samples = keys.first_sample_per_hour(decode.decode_player_count(landed))
    got = sorted(tuple(r) for r in prices.price_change_effect(history, samples).collect())
    assert got == [
        (7, 2, ts("2024-12-15 12:00"), Decimal("10.00"), Decimal("5.00"), 20.0, 50.0, 1.5),
        (7, 3, ts("2024-12-16 12:00"), Decimal("5.00"), Decimal("10.00"), 50.0, None, None),
    ]


def test_backtest_repeats_the_day_before(spark):
    days = [DAY - dt.timedelta(days=n) for n in (2, 1, 0)]
    rows = [(1, h, d, 100 + h) for d in days for h in range(24)]
    # Its second held-out hour has no earlier sample, so the latest one is repeated.
    rows += [(2, 5, days[1], 10), (2, 5, DAY, 16), (2, 6, DAY, 12), (3, 1, DAY, 5), (4, 1, days[0], 5)]
    got = {r.game_id: r for r in forecast.forecast_backtest(_facts(spark, rows)).collect()}
    assert sorted(got) == [1, 2]
    assert (got[1].hours, got[1].baseline_error) == (24, 0.0) and got[1].forecast_error < 1e-9
    assert (got[2].hours, got[2].baseline_error) == (2, 4.0)


def test_backtest_stays_near_the_baseline(spark, sf001):
    rows = jobs.forecast_backtest(spark, sf001).collect()
    model = sum(r.forecast_error * r.hours for r in rows)
    assert rows and model <= 1.5 * sum(r.baseline_error * r.hours for r in rows)


def test_nothing_is_missing_after_an_ingest(spark, scratch):
    # Made-up answers: the first count comes before its game is known.
    landed = [
        response(1, 7, "count", "2024-12-16 10:00:00", count_body(5)),
        response(2, 7, "details", "2024-12-16 11:00:00", details_body(7, name="G")),
        response(2, 7, "count", "2024-12-16 11:00:01", count_body(6)),
    ]
    tables.append_table(responses_frame(spark, landed), scratch, "responses")
    tables.create_tables(spark, scratch)
    report = lambda: [tuple(r) for r in jobs.reconcile_playercount(spark, scratch).collect()]
    assert report() == [(DAY, 0, 0, 1, 0)]
    ingest.hourly_ingest(spark, tables.read_table(spark, scratch, "responses"), scratch)
    assert report() == [(DAY, 1, 0, 0, 0)]
