"""Ingest semantics on hand-built landed answers."""

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from gamepulse.functions import decode, fields
from gamepulse.operators import inserts, keys
from gamepulse.plans import ingest
from gamepulse.sources import tables
from gamepulse.streaming import ingest_stream

from fixtures import count_body, details_body, response, responses_frame

ALPHA = dict(
    name="Alpha",
    developers=["Studio A", "Studio B"],
    publishers=["Pub A"],
    release_date={"date": "21 Aug, 2012"},
    price_overview={"final": 5999},
    genres=[{"description": "Action"}, {"description": "Free To Play"}],
)
BETA = dict(name="Beta", developers=["Studio C"], genres=[{"description": "Strategy"}])

# Three hourly runs on 2024-12-16 (UTC); made up for the test, with a failed
# store answer and a count answer missing its number.
THREE_RUNS = [
    response(1, 10, "details", "2024-12-16 10:00:01", details_body(10, **ALPHA)),
    response(1, 10, "count", "2024-12-16 10:00:02", count_body(100)),
    response(1, 20, "details", "2024-12-16 10:00:03", "<html>error</html>", status=500),
    response(1, 20, "count", "2024-12-16 10:00:04", count_body(40)),
    response(2, 10, "details", "2024-12-16 10:30:01",
             details_body(10, **{**ALPHA, "price_overview": {"final": 2999},
                                 "genres": ALPHA["genres"] + [{"description": "Indie"}]})),
    response(2, 10, "count", "2024-12-16 10:30:02", count_body(150)),
    response(2, 20, "details", "2024-12-16 10:30:03", details_body(20, **BETA)),
    response(2, 20, "count", "2024-12-16 10:30:04", count_body(50)),
    response(3, 10, "details", "2024-12-16 11:00:01", "<html>error</html>", status=500),
    response(3, 10, "count", "2024-12-16 11:00:02", count_body(200)),
    response(3, 20, "details", "2024-12-16 11:00:03", details_body(20, **BETA)),
    response(3, 20, "count", "2024-12-16 11:00:04", '{"response": {"result": 1}}'),
]

FINAL_SAMPLES = [(10, 10, dt.date(2024, 12, 16), 100), (10, 11, dt.date(2024, 12, 16), 200),
                 (20, 10, dt.date(2024, 12, 16), 50)]
FINAL_REJECTS = [(1, 20, "count", "unknown_game"), (1, 20, "details", "http_error"),
                 (3, 10, "details", "http_error"), (3, 20, "count", "no_count")]


def snapshot(spark, wh):
    out = {}
    for name in ("game_information", "game_genres", "playercount", "rejects"):
        out[name] = sorted(tuple(r) for r in tables.read_table(spark, wh, name).collect())
    return out


def check_three_runs(snap):
    assert snap["playercount"] == FINAL_SAMPLES
    assert snap["rejects"] == FINAL_REJECTS
    games = {r[0]: r for r in snap["game_information"]}
    assert games[10][5] == Decimal("59.99") and games[10][4] == dt.date(2012, 8, 21)
    assert games[10][2] == "Studio A, Studio B" and games[20][3] == ""
    assert sorted((r[1], r[2]) for r in snap["game_genres"]) == [
        (10, "Action"), (10, "Free To Play"), (20, "Strategy")]


def test_three_runs_in_one_batch_and_replay(spark, scratch):
    landed = responses_frame(spark, THREE_RUNS)
    ingest.hourly_ingest(spark, landed, scratch)
    first = snapshot(spark, scratch)
    check_three_runs(first)
    ingest.hourly_ingest(spark, landed, scratch)
    assert snapshot(spark, scratch) == first


def test_three_runs_one_batch_each(spark, scratch):
    for run in (1, 2, 3):
        ingest.hourly_ingest(spark, responses_frame(spark, [r for r in THREE_RUNS if r[0] == run]), scratch)
    check_three_runs(snapshot(spark, scratch))


def test_row_order_does_not_matter(spark, scratch):
    ingest.hourly_ingest(spark, responses_frame(spark, list(reversed(THREE_RUNS)) * 2), scratch)
    check_three_runs(snapshot(spark, scratch))


def test_runs_in_sequence_resumes(spark, scratch):
    landed = responses_frame(spark, THREE_RUNS)
    ingest.ingest_runs_in_sequence(spark, landed.where("run_id <= 1"), scratch, runs_per_batch=1)
    ingest.ingest_runs_in_sequence(spark, landed, scratch, runs_per_batch=1)
    check_three_runs(snapshot(spark, scratch))


def test_sequence_prefers_earlier_run_over_earlier_fetch(spark, scratch):
    # Run 2 landed a sample fetched before run 1's sample of the same hour.
    rows = [
        response(1, 10, "details", "2024-12-16 10:00:01", details_body(10, **ALPHA)),
        response(1, 10, "count", "2024-12-16 10:40:00", count_body(111)),
        response(2, 10, "count", "2024-12-16 10:20:00", count_body(222)),
    ]
    got = ingest.ingest_runs_in_sequence(spark, responses_frame(spark, rows), scratch).collect()
    assert [tuple(r) for r in got] == [(10, 10, dt.date(2024, 12, 16), 111)]


def test_replay_after_crash_between_writes_converges(spark, scratch, tmp_path):
    landed = responses_frame(spark, THREE_RUNS)
    tables.create_tables(spark, scratch)
    def read(name):
        return tables.read_table(spark, scratch, name)

    out = ingest.plan_batch(landed, read("game_information"), read("game_genres"),
                            read("playercount"), read("rejects"))
    genres, samples = out.genres.collect(), out.samples.collect()
    # The run stopped after the genre and sample appends, before rejects and games.
    tables.append_table(spark.createDataFrame(genres, out.genres.schema), scratch, "game_genres")
    tables.append_table(spark.createDataFrame(samples, out.samples.schema), scratch, "playercount")
    ingest.hourly_ingest(spark, landed, scratch)
    check_three_runs(snapshot(spark, scratch))


def test_stream_equals_batch_and_resumes(spark, scratch):
    landing = f"{scratch}/landing"
    wh = f"{scratch}/wh"
    ck = f"{scratch}/ck"
    for run in (1, 2):
        responses_frame(spark, [r for r in THREE_RUNS if r[0] == run]).write.mode("append").parquet(landing)
    ingest_stream.stream_ingest(spark, ingest_stream.read_responses_stream(spark, landing), wh, ck)
    # A later landing after a stop: the restarted stream picks up only the new file.
    responses_frame(spark, [r for r in THREE_RUNS if r[0] == 3]).write.mode("append").parquet(landing)
    ingest_stream.stream_ingest(spark, ingest_stream.read_responses_stream(spark, landing), wh, ck)
    ingest_stream.stream_ingest(spark, ingest_stream.read_responses_stream(spark, landing), wh, ck)
    check_three_runs(snapshot(spark, wh))


def test_stream_first_sample_keeps_late_rows(spark, scratch):
    landing, out, ck = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ck"
    later = [response(2, 10, "count", "2024-12-16 10:30:00", count_body(5))]
    earlier = [response(1, 10, "count", "2024-12-16 10:10:00", count_body(7)),
               response(1, 10, "count", "2024-12-16 10:10:00", count_body(7))]
    responses_frame(spark, later).write.mode("append").parquet(landing)
    ingest_stream.stream_first_sample_per_hour(spark, ingest_stream.read_responses_stream(spark, landing), out, ck)
    responses_frame(spark, earlier).write.mode("append").parquet(landing)
    ingest_stream.stream_first_sample_per_hour(spark, ingest_stream.read_responses_stream(spark, landing), out, ck)
    got = [tuple(r)[:5] for r in ingest_stream.read_first_samples(spark, out).collect()]
    assert got == [(10, dt.date(2024, 12, 16), 10, 7, 1)]


def test_stream_reject_counts_count_copies_once(spark, scratch):
    landing, out, ck = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ck"
    # Made-up failed answers: a re-delivered transport failure and a non-JSON body.
    rows = [response(1, 10, "count", "2024-12-16 10:00:00", None, status=None, error="ReadTimeout"),
            response(1, 10, "count", "2024-12-16 10:00:00", None, status=None, error="ReadTimeout"),
            response(1, 11, "count", "2024-12-16 10:00:00", "oops", status=200)]
    responses_frame(spark, rows).write.mode("append").parquet(landing)
    ingest_stream.stream_reject_counts(spark, ingest_stream.read_responses_stream(spark, landing), out, ck)
    got = sorted(tuple(r) for r in ingest_stream.read_reject_counts(spark, out).collect())
    assert got == [("count", "bad_json", 1), ("count", "transport_error", 1)]


# --- row-level edge cases ---------------------------------------------------


def classify(spark, rows):
    df = responses_frame(spark, rows)
    return (
        {(r.run_id, r.appid): r for r in decode.classify_counts(df).collect()},
        {(r.run_id, r.appid): r for r in decode.classify_details(df).collect()},
    )


def test_failure_reasons(spark):
    # Made-up answers, some deliberately broken: HTML, truncated JSON, wrong types.
    rows = [
        response(1, 1, "count", "2024-10-21 00:00:00", None, status=None, error="ConnectTimeout"),
        response(2, 1, "count", "2024-10-21 00:00:00", "<html>oops</html>", status=500),
        response(3, 1, "count", "2024-10-21 00:00:00", "<html>", status=200),
        response(4, 1, "count", "2024-10-21 00:00:00", '{"response":{"player_count":3000000000}}'),
        response(5, 1, "count", "2024-10-21 00:00:00", '{"response":{"player_count":null}}'),
        response(6, 1, "count", "2024-10-21 00:00:00", '{"response":{}}'),
        response(7, 1, "count", "2024-10-21 00:00:00", '{ "response" : { "result":1, "player_count" : 0 } }'),
        response(8, 1, "count", "2024-10-21 00:00:00", '{"response":{"player_count":12.5}}'),
        response(9, 1, "count", "2024-10-21 00:00:00", '{"response":{"player_count":"12"}}'),
        response(10, 1, "count", "2024-10-21 00:00:00", '{"response":{"player_count":4'),
        response(1, 5, "details", "2024-10-21 00:00:00", '{"5": {"success": false}}'),
        response(2, 5, "details", "2024-10-21 00:00:00", details_body(6, name="x")),
        response(3, 5, "details", "2024-10-21 00:00:00", details_body(5)),
        response(4, 5, "details", "2024-10-21 00:00:00", '{"5": {"success": true, "data": []}}'),
        response(5, 5, "details", "2024-10-21 00:00:00", details_body(5, name="x", price_overview={"final": 1000000})),
        response(6, 5, "details", "2024-10-21 00:00:00",
                 details_body(5, name="x", genres=[{"description": "A"}, {"id": "3"}])),
        response(7, 5, "details", "2024-10-21 00:00:00", '{"5": {"success": true, "data": {"na'),
        response(8, 5, "details", "2024-10-21 00:00:00", '[1, 2]'),
    ]
    counts, details = classify(spark, rows)
    assert [counts[(i, 1)].reason for i in range(1, 11)] == [
        "transport_error", "http_error", "bad_json", "no_count", "no_count", "no_count", None,
        "no_count", "no_count", "bad_json"]
    assert counts[(7, 1)].player_count == 0
    assert [details[(i, 5)].reason for i in range(1, 9)] == [
        "not_found", "not_found", "empty_details", "empty_details", None, None, "bad_json", "not_found"]
    assert details[(5, 5)].price_overflow and not details[(5, 5)].bad_genre
    assert details[(6, 5)].bad_genre and details[(6, 5)].genres == ["A", None]


def test_only_a_name_takes_defaults(spark):
    df = responses_frame(spark, [response(1, 7, "details", "2024-10-21 00:00:00",
                                          details_body(7, name="Solo", developers=None, price_overview=None))])
    row = fields.normalize_games(decode.decode_game_details(df)).collect()[0]
    assert (row.developer, row.publisher, row.release_date, row.price) == ("", "", None, Decimal("0.00"))


@pytest.mark.parametrize("text,expected", [
    ("9 Jul, 2013", dt.date(2013, 7, 9)),
    ("09 Jul, 2013", dt.date(2013, 7, 9)),
    ("9 JUL, 2013", dt.date(2013, 7, 9)),
    ("  9   Jul,  2013 ", dt.date(2013, 7, 9)),
    ("29 Feb, 2020", dt.date(2020, 2, 29)),
    ("Aug 21, 2012", None),
    ("9 July, 2013", None),
    ("31 Feb, 2020", None),
    ("Coming soon", None),
    ("", None),
    (None, None),
])
def test_release_date(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(fields.release_date_col(F.col("t"))).first()[0] == expected


def test_prices(spark):
    df = spark.createDataFrame([(999999,), (1000000,), (None,), (5999,), (-150,)], "c long")
    got = [tuple(r) for r in df.select(fields.price_col(F.col("c")), fields.price_overflow_col(F.col("c"))).collect()]
    assert got == [(Decimal("9999.99"), False), (None, True), (Decimal("0.00"), False),
                   (Decimal("59.99"), False), (Decimal("-1.50"), False)]


def test_genre_ids_match_known_values(spark):
    df = spark.createDataFrame([(10, "Stratégie"), (28156, "Action"), (42472, "Action"), (10, "Action")], "g long, s string")
    got = [r[0] for r in df.select(fields.genre_id_col(F.col("g"), F.col("s"))).collect()]
    assert got[:3] == [27785196, 510383718, 510383718]
    assert got[3] == 910051491


def test_genre_id_matches_python_hash(spark):
    import hashlib

    pairs = [(i * 7919 % 100000, g) for i, g in enumerate(["Action", "Ação", "ロールプレイング", "Free To Play", "Indie "] * 40)]
    df = spark.createDataFrame(pairs, "g long, s string")
    got = [r[0] for r in df.select(fields.genre_id_col(F.col("g"), F.col("s"))).collect()]
    want = [int(hashlib.sha256(f"{g}:{s}".encode()).hexdigest(), 16) % 10**9 for g, s in pairs]
    assert got == want


def test_repeated_genre_gives_one_row(spark):
    rows = [response(1, 10, "details", "2024-10-21 00:00:00",
                     details_body(10, name="A", genres=[{"description": "Action"}, {"description": "Action"},
                                                        {"description": "action"}]))]
    details = decode.decode_game_details(responses_frame(spark, rows))
    got = sorted(tuple(r) for r in inserts.insert_genres(details, spark.createDataFrame([], "game_id long"),
                                                          spark.createDataFrame([], "game_id long, genre string")).collect())
    assert sorted(r[1:] for r in got) == [(10, "Action"), (10, "action")]


def test_bucket_in_utc_and_local_zone(spark):
    rows = [response(1, 10, "count", "2024-10-27 00:00:05", count_body(1)),
            response(2, 10, "count", "2024-10-27 01:00:05", count_body(2))]
    counts = decode.decode_player_count(responses_frame(spark, rows))
    utc = sorted(tuple(r)[:4] for r in keys.first_sample_per_hour(counts).collect())
    assert utc == [(10, dt.date(2024, 10, 27), 0, 1), (10, dt.date(2024, 10, 27), 1, 2)]
    local = [tuple(r)[:4] for r in keys.first_sample_per_hour(counts, "Europe/Stockholm").collect()]
    assert local == [(10, dt.date(2024, 10, 27), 2, 1)]


def test_failed_first_call_leaves_hour_to_next_valid(spark):
    rows = [response(1, 10, "count", "2024-10-21 05:00:01", "<html>", status=503),
            response(2, 10, "count", "2024-10-21 05:20:00", count_body(9)),
            response(3, 10, "count", "2024-10-21 05:40:00", count_body(99))]
    counts = decode.decode_player_count(responses_frame(spark, rows))
    assert [r.playercount for r in keys.first_sample_per_hour(counts).collect()] == [9]


def test_rejects_never_hold_bodies_or_urls(spark, scratch):
    rows = [response(1, 1, "count", "2024-10-21 00:00:00", None, status=None, error="ConnectionError")]
    ingest.hourly_ingest(spark, responses_frame(spark, rows), scratch)
    rej = tables.read_table(spark, scratch, "rejects")
    assert rej.columns == ["run_id", "appid", "endpoint", "reason"]
    assert [tuple(r) for r in rej.collect()] == [(1, 1, "count", "transport_error")]


def test_colliding_genre_ids_are_both_kept(spark, scratch):
    rows = [response(1, 28156, "details", "2024-10-21 00:00:00", details_body(28156, name="A", genres=[{"description": "Action"}])),
            response(1, 42472, "details", "2024-10-21 00:00:01", details_body(42472, name="B", genres=[{"description": "Action"}]))]
    ingest.hourly_ingest(spark, responses_frame(spark, rows), scratch)
    got = sorted(tuple(r) for r in tables.read_table(spark, scratch, "game_genres").collect())
    assert got == [(510383718, 28156, "Action"), (510383718, 42472, "Action")]


def test_bad_genre_keeps_game_other_genres_and_sample(spark, scratch):
    body = details_body(10, name="A", genres=[{"description": "Action"}, {"id": "9"}, {"description": "Indie"}])
    rows = [response(1, 10, "details", "2024-10-21 00:00:00", body),
            response(1, 10, "count", "2024-10-21 00:00:01", count_body(5))]
    ingest.hourly_ingest(spark, responses_frame(spark, rows), scratch)
    snap = snapshot(spark, scratch)
    assert [r[0] for r in snap["game_information"]] == [10]
    assert sorted(r[2] for r in snap["game_genres"]) == ["Action", "Indie"]
    assert snap["playercount"] == [(10, 0, dt.date(2024, 10, 21), 5)]
    assert snap["rejects"] == [(1, 10, "details", "bad_genre")]


def test_price_overflow_loses_only_that_answer(spark, scratch):
    rows = [response(1, 10, "details", "2024-10-21 00:00:00", details_body(10, name="A", price_overview={"final": 1000000})),
            response(2, 10, "details", "2024-10-21 01:00:00", details_body(10, name="A", price_overview={"final": 999999}))]
    ingest.hourly_ingest(spark, responses_frame(spark, rows), scratch)
    snap = snapshot(spark, scratch)
    assert snap["game_information"][0][5] == Decimal("9999.99")
    assert snap["rejects"] == [(1, 10, "details", "price_overflow")]


def test_empty_release_date_keeps_game(spark, scratch):
    rows = [response(1, 10, "details", "2024-10-21 00:00:00", details_body(10, name="A", release_date={"date": ""}))]
    ingest.hourly_ingest(spark, responses_frame(spark, rows), scratch)
    assert snapshot(spark, scratch)["game_information"] == [(10, "A", "", "", None, Decimal("0.00"))]


def test_runs_in_batches_equal_one_pass(spark, sf0001, scratch):
    landed = tables.read_table(spark, sf0001, "responses")
    runs = landed.select("run_id").distinct().count()
    whole = sorted(tuple(r) for r in ingest.ingest_runs_in_sequence(spark, landed, f"{scratch}/a").collect())
    split = ingest.ingest_runs_in_sequence(spark, landed, f"{scratch}/b", runs_per_batch=max(1, runs // 3))
    assert sorted(tuple(r) for r in split.collect()) == whole
    progress = spark.read.parquet(f"{scratch}/b/ingest_progress.parquet").count()
    assert progress >= 3
    # Nothing is pending any more: a further call applies no run and changes nothing.
    again = ingest.ingest_runs_in_sequence(spark, landed, f"{scratch}/b", runs_per_batch=max(1, runs // 3))
    assert sorted(tuple(r) for r in again.collect()) == whole


def test_replayed_reject_count_batch_reads_once(spark, scratch):
    out = f"{scratch}/out"
    path = tables.table_path(out, ingest_stream.REJECT_COUNTS)
    published = spark.createDataFrame([("count", "bad_json", 3, 0), ("count", "bad_json", 5, 1)],
                                      "endpoint string, reason string, rejects long, batch_id long")
    published.write.mode("append").parquet(path)
    published.where("batch_id = 1").write.mode("append").parquet(path)  # the same batch published again
    assert [tuple(r) for r in ingest_stream.read_reject_counts(spark, out).collect()] == [("count", "bad_json", 5)]


def test_stream_of_many_files_equals_batches_in_file_order(spark, sf0001, scratch):
    landed = tables.read_table(spark, sf0001, "responses")
    cuts = landed.approxQuantile("run_id", [0.25, 0.5, 0.75], 0.0)
    bounds = [None, *cuts, None]
    landing = f"{scratch}/landing"
    parts = []
    for i in range(4):
        part = landed
        if bounds[i] is not None:
            part = part.where(F.col("run_id") > F.lit(bounds[i]))
        if bounds[i + 1] is not None:
            part = part.where(F.col("run_id") <= F.lit(bounds[i + 1]))
        parts.append(part)
        # One landed file per part, written in run order.
        part.coalesce(1).write.mode("append").parquet(landing)
    stream = ingest_stream.read_responses_stream(spark, landing, max_files_per_trigger=1)
    ingest_stream.stream_ingest(spark, stream, f"{scratch}/streamed", f"{scratch}/ck")
    for part in parts:
        ingest.hourly_ingest(spark, part, f"{scratch}/batched")
    assert snapshot(spark, f"{scratch}/streamed") == snapshot(spark, f"{scratch}/batched")
