"""Refreshed catalogue and reports, gaps, surges and similar games on small made-up tables."""

import datetime as dt
import random
from decimal import Decimal

import numpy as np
from fixtures import GAMES, GENRES, SAMPLES, count_body, details_body, response, responses_frame, ts

from gamepulse import schemas, session
from gamepulse.operators import compact, refresh
from gamepulse.plans import gaps, ingest, reports, similar
from gamepulse.plans import refresh as stored
from gamepulse.sources import fetch, tables
from gamepulse.streaming import surge


def warehouse(spark, folder, samples=SAMPLES):
    for name, rows in (("playercount", samples), ("game_information", GAMES), ("game_genres", GENRES)):
        tables.append_table(spark.createDataFrame(rows, schemas.ALL_TABLES[name]), folder, name)
    return folder


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_catalogue_takes_the_latest_details(spark, scratch):
    warehouse(spark, scratch)
    answers = [
        response(1, 10, "details", "2024-12-01 00:00:00", details_body(10, name="Old")),
        response(2, 10, "details", "2024-12-02 00:00:00", details_body(
            10, name="New", publishers=["P"], price_overview={"final": 999}, genres=[{"description": "Puzzle"}, {"description": "Puzzle"}])),
        response(2, 20, "details", "2024-12-02 00:00:00", details_body(20, name="", release_date={"date": "soon"})),
        response(3, 10, "details", "2024-12-03 00:00:00", details_body(10, name="Dear", price_overview={"final": 10**7})),
        response(3, 99, "details", "2024-12-03 00:00:00", details_body(99, name="Not stored")),
    ]
    answers = responses_frame(spark, answers + answers[:2])
    first, second = (session.scratch_path(spark, "refreshed") for _ in range(2))
    got = {r.game_id: r for r in refresh.refresh_catalogue(spark, answers, scratch, first).collect()}
    assert got.keys() == {g[0] for g in GAMES}
    assert tuple(got[10])[1:] == ("New", "Studio A, Studio B", "P", dt.date(2012, 8, 21), Decimal("9.99"), ts("2024-12-02 00:00:00"))
    assert tuple(got[20])[1:6] == GAMES[1][1:] and got[20].refreshed_at == ts("2024-12-02 00:00:00")
    assert tuple(got[30])[1:] == (*GAMES[2][1:], None)
    genres = tables.read_table(spark, first, "game_genres")
    assert {(r.game_id, r.genre) for r in genres.collect()} == {(10, "Puzzle"), *((g, t) for _, g, t in GENRES if g != 10)}
    again = refresh.refresh_catalogue(spark, answers, first, second)
    assert rows_of(again) == rows_of(spark.createDataFrame(list(got.values()), again.schema))
    assert rows_of(tables.read_table(spark, second, "game_genres")) == rows_of(genres)


def test_reasons_of_missing_hours(spark):
    day = dt.date(2024, 12, 16)
    facts = [(1, 1, day, 5), (1, 2, day, 5), (1, 6, day, 5), (1, 77, day, 5), (2, 3, day, 5)]
    answers = [
        response(5, 1, "count", "2024-12-16 03:10:00", None, None), response(4, 1, "count", "2024-12-16 03:05:00", "", 503),
        response(4, 1, "count", "2024-12-16 03:05:00", "", 503), response(4, 1, "details", "2024-12-16 04:05:00", "", 503),
        response(6, 1, "count", "2024-12-16 05:00:00", "x"),
    ]
    rejects = [(5, 1, "count", "transport_error"), (4, 1, "count", "http_error"), (4, 1, "details", "http_error"), (6, 1, "count", "bad_json")]
    got = gaps.missing_hour_reasons(
        spark.createDataFrame(facts, schemas.PLAYERCOUNT), responses_frame(spark, answers),
        spark.createDataFrame(rejects, "run_id long, appid long, endpoint string, reason string"),
    )
    assert [(r.game_id, r.at.hour, r.reason, r.answers) for r in got.orderBy("at").collect()] == [
        (1, 3, "http_error", 2), (1, 4, "no_answer", 0), (1, 5, "bad_json", 1)
    ]


def test_partners_equal_those_of_all_pairs(spark):
    rng = np.random.default_rng(4)
    rows = [
        (game, hour, dt.date(2024, 12, day), int(rng.integers(-1, 60)))
        for game in range(40) for day in range(1, 4) for hour in range(24) if rng.random() < 0.8
    ]
    rows += [(90, hour, dt.date(2024, 12, day), 7) for day in (1, 2) for hour in range(24)]  # never moves
    own = {}
    for game, hour, day, n in rows:
        own.setdefault(game, {})[day, hour] = np.log1p(max(n, 0))
    vectors = {}
    for game, points in own.items():
        off = {k: v - np.mean([w for (_, h), w in points.items() if h == k[1]]) for k, v in points.items()}
        length = np.sqrt(sum(d * d for d in off.values()))
        if length >= 1e-4:
            vectors[game] = {k: d / length for k, d in off.items()}
    alike = lambda a, b: round(sum(d * vectors[b].get(k, 0) for k, d in vectors[a].items()), 6)
    want = {a: sorted((-alike(a, b), b) for b in vectors if b != a)[:10] for a in vectors}
    got = {}
    facts = spark.createDataFrame(rows, schemas.PLAYERCOUNT)
    for r in similar.games_moving_together(facts, block=9).orderBy("game_id", "rank").collect():
        got.setdefault(r.game_id, []).append((-r.similarity, r.partner_id))
    assert got == want
    assert similar.games_moving_together(facts.limit(0)).count() == 0


def test_vectors_are_not_sent_more_often_as_games_are_added():
    assert similar.block_count(100_000, 24 * 8) == similar.block_count(20_000, 24 * 8) == similar.BLOCKS
    # A block of long series still fits a task.
    assert 100_000 / similar.block_count(100_000, 24 * 365) * 24 * 365 * 8 <= similar.BLOCK_BYTES


def test_surges_do_not_depend_on_the_landing_order(spark, scratch):
    rng = random.Random(2)
    start = dt.datetime(2024, 12, 16)
    answers = [
        response(run, game, "count", str(start + dt.timedelta(minutes=30 * run)), count_body(rng.choice([0, 1, 3, 9, 30])))
        for run in range(120) for game in (1, 2) if rng.random() < 0.7
    ]
    first = {}
    for r in sorted(answers, key=lambda r: r[0]):
        first.setdefault((r[1], r[0] // 2), int(r[5].split("player_count\": ")[1].split(",")[0]))
    want = set()
    for (game, hour), players in first.items():
        before = [first[game, h] for h in range(hour - 24, hour) if (game, h) in first]
        if before and players > 2 * max(before):
            want.add((game, start + dt.timedelta(hours=hour), players, max(before)))
    rng.shuffle(answers)
    cut = len(answers) // 2
    # The second batch is replayed, as after a stop.
    for number, part in enumerate((answers[:cut], answers[cut:], answers[cut:])):
        surge.judge_batch(responses_frame(spark, part), min(number, 1), scratch)
    assert want and {tuple(r) for r in surge.read_alerts(spark, scratch).collect()} == want


def test_surges_are_judged_without_repeating_samples(spark):
    fresh = spark.createDataFrame([(1, 30, ts("2024-12-16 00:00:00"), 1, 9, 0)], surge.SAMPLES)
    stored = spark.createDataFrame([(1, h, ts("2024-12-16 00:00:00"), 1, 2, 0) for h in (29, 40, 54, 55)], surge.SAMPLES)
    judged = surge.judged_hours(fresh, stored, spark.createDataFrame([], surge.ALERTS))
    assert sorted((r.h, r.surge) for r in judged.collect()) == [(30, True), (40, False), (54, False)]
    plan = judged._jdf.queryExecution().executedPlan().toString()
    assert "Generate" not in plan


def test_refreshed_reports_equal_new_ones(spark, scratch):
    warehouse(spark, scratch, [*SAMPLES, (60, 4, dt.date(2024, 12, 17), 11)])  # game 60 isn't in the catalogue yet
    folder = session.scratch_path(spark, "reports")
    stored.refresh_reports(spark, scratch, folder)
    batch = responses_frame(spark, [
        response(1, 60, "details", "2024-12-24 05:00:00", details_body(60, name="Beta", genres=[{"description": "RPG"}])),
        response(1, 60, "count", "2024-12-24 05:00:00", count_body(8)), response(1, 10, "count", "2024-12-24 05:00:00", count_body(2)),
    ])
    ingest.hourly_ingest(spark, batch, scratch)
    once = rows_of(stored.refresh_reports(spark, scratch, folder))
    assert once == rows_of(stored.refresh_reports(spark, scratch, folder)) == rows_of(stored.stored_reports(spark, folder))
    facts, games, genres = (tables.read_table(spark, scratch, n) for n in ("playercount", "game_information", "game_genres"))
    want = [("hourly_profile", str(r.hour), r.playercount) for r in reports.hourly_profile(facts, games).collect()]
    want += [("game_daily_share", r.name, r.avg_playercount_per_day) for r in reports.game_daily_share(facts, games).collect()]
    want += [("weekday_profile", r.weekday_name, r.pc_average_per_weekday) for r in reports.weekday_profile(facts, games).collect()]
    want += [("genre_totals", r.genre, float(r.playercount)) for r in reports.genre_totals(facts, games, genres).collect()]
    assert once == sorted(want, key=str)


def test_replayed_poll_into_a_merged_warehouse(spark, scratch):
    warehouse(spark, scratch)
    merged = session.scratch_path(spark, "merged")
    compact.compact_playercount(spark, scratch, merged)
    landed = responses_frame(spark, [
        response(1, 10, "count", "2024-12-24 05:00:00", count_body(1)), response(2, 10, "count", "2024-12-24 06:00:00", count_body(2)),
        response(1, 77, "details", "2024-12-24 05:00:00", details_body(77, name="X")), response(1, 77, "count", "2024-12-24 05:00:00", count_body(3)),
    ])
    ids = spark.createDataFrame([(10,), (77,), (78,)], "appid long")
    at = dt.datetime(2024, 12, 25, 7, tzinfo=dt.timezone.utc)
    for _ in range(2):
        answers = fetch.poll_watchlist(spark, ids, merged, landed, 2, polled_at=at)
        facts = ingest.hourly_ingest(spark, answers, merged)
        new = {tuple(r) for r in facts.collect()} - set(SAMPLES)
        assert new == {(10, 7, at.date(), 2), (77, 7, at.date(), 3)} and facts.count() == len(SAMPLES) + 2
    assert {r.error for r in answers.where("appid = 78").collect()} == {"NoAnswer"}
