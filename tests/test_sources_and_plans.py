"""Sources, table I/O, approximate reports, the forecast and plan properties."""

import datetime as dt
import json
import os
import re

import sys

import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from gamepulse import jobs, schemas
from gamepulse.functions import decode
from gamepulse.plans import approx, forecast, ingest, reports
from gamepulse.sources import fetch, tables, watchlist

import fixtures
from fixtures import count_body, details_body, response, responses_frame

# The fetch tasks run this module's transport on Python workers, which do not
# have the tests folder on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(fixtures)


class MadeUpApi:
    """A made-up stand-in for the two web APIs, for tests without network."""

    def __call__(self, endpoint, appid):
        if appid % 7 == 0:
            return None, None, "ConnectTimeout"
        if endpoint == "count":
            return 200, json.dumps({"response": {"player_count": appid % 100, "result": 1}}), None
        return 200, details_body(appid, name=f"Game {appid}", genres=[{"description": "Action"}]), None


def test_watchlist_csv_and_scan(spark, tmp_path):
    path = tmp_path / "watch.csv"
    # Made-up watchlist rows with the dirt people type.
    path.write_text("appid,description\n730,A\n 570 ,B\n\t440\t,C\n730,A again\nn/a,D\n12a4,E\n,F\n+10,G\n"
                    "99999999999999999999,too big\n")
    ids = watchlist.watchlist_scan(watchlist.read_watchlist_csv(spark, str(path)))
    assert sorted(r.appid for r in ids.collect()) == [10, 440, 570, 730]


def test_fetch_lands_one_row_per_id_and_endpoint(spark, scratch):
    ids = spark.createDataFrame([(i,) for i in range(1, 30)], "appid long")
    landed = fetch.poll_watchlist(spark, ids, scratch, MadeUpApi(), run_id=42, partitions=4)
    rows = landed.collect()
    assert len(rows) == 58
    assert {(r.endpoint, r.appid) for r in rows} == {(e, i) for e in ("count", "details") for i in range(1, 30)}
    failed = [r for r in rows if r.status is None]
    assert all(r.error == "ConnectTimeout" and r.body is None for r in failed)
    assert len(failed) == 8
    # The landed rows feed the ingest end to end.
    ingest.hourly_ingest(spark, landed, f"{scratch}/wh")
    assert tables.read_table(spark, f"{scratch}/wh", "game_information").count() == 25


def test_fetch_details_skips_stored_games(spark):
    ids = spark.createDataFrame([(1,), (2,), (3,)], "appid long")
    games = spark.createDataFrame([(2, "x", "", "", None, None)], schemas.GAME_INFORMATION)
    got = fetch.fetch_game_details(ids, games, MadeUpApi(), run_id=1, partitions=2).collect()
    assert sorted(r.appid for r in got) == [1, 3]


def test_http_transport_builds_requests_without_storing_keys():
    # Made-up endpoints and key, for the test.
    t = fetch.HttpTransport("https://api.example.test/players", "https://store.example.test/details",
                            api_key="made-up-key", timeout=1.0)
    assert t.request("count", 570).full_url == "https://api.example.test/players?key=made-up-key&appid=570"
    assert t.request("details", 570).full_url == "https://store.example.test/details?appids=570"


def test_create_tables_and_scan_keeps_declared_order(spark, scratch):
    created = tables.create_tables(spark, scratch)
    assert set(created) == set(schemas.STORED_TABLES)
    assert tables.create_tables(spark, scratch) == []
    facts = spark.createDataFrame([(1, 5, dt.date(2024, 1, 2), 7)], schemas.PLAYERCOUNT)
    tables.append_table(facts, scratch, "playercount")
    scan = tables.table_scan(spark, scratch)
    assert scan.columns == ["game_id", "hour", "date", "playercount"]
    assert [tuple(r) for r in scan.collect()] == [(1, 5, dt.date(2024, 1, 2), 7)]
    assert os.path.isdir(f"{scratch}/playercount.parquet/date=2024-01-02")


def test_approx_days_within_tolerance(spark, sf001):
    exact = {r.name: r.days for r in jobs.days_per_game(spark, sf001).collect()}
    est = {r.name: r.days for r in jobs.approx_days_per_game(spark, sf001).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_approx_daily_share_within_tolerance(spark, sf001):
    exact = [tuple(r) for r in jobs.game_daily_share(spark, sf001).collect()]
    est = [tuple(r) for r in jobs.approx_game_daily_share(spark, sf001).collect()]
    assert [r[:2] for r in est] == [r[:2] for r in exact]
    for e, x in zip(est, exact):
        assert e[2] == pytest.approx(x[2], rel=0.05)
        assert e[3] == pytest.approx(x[3], rel=0.10)


def test_approx_median_rank(spark, sf001):
    facts = tables.read_table(spark, sf001, "playercount")
    got = {r.game_id: r for r in approx.approx_median_players_per_game(facts).collect()}
    values = {}
    for r in facts.select("game_id", "playercount").collect():
        values.setdefault(r.game_id, []).append(r.playercount)
    for gid, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[gid].samples == n
        m = got[gid].median_playercount
        lo = sum(v < m for v in vals)
        hi = sum(v <= m for v in vals)
        assert lo - 0.01 * n <= n / 2 <= hi + 0.01 * n


def test_forecast_beats_flat_mean_on_held_out_day(spark, sf001):
    facts = tables.read_table(spark, sf001, "playercount")
    last = facts.agg(F.max("date")).first()[0]
    train = facts.where(F.col("date") < F.lit(last - dt.timedelta(days=1)))
    held = facts.where(F.col("date") == F.lit(last - dt.timedelta(days=1)))
    fc = forecast.player_count_forecast(train, horizon=48)
    cutoff = last - dt.timedelta(days=1)
    joined = fc.join(
        held.select("game_id", "hour", F.col("playercount").alias("actual"), "date"),
        ["game_id", "hour"],
    ).where(F.to_date("hour_start") == F.col("date"))
    flat = train.groupBy("game_id").agg(F.avg("playercount").alias("flat"))
    scored = joined.join(flat, "game_id").agg(
        F.avg(F.abs(F.col("forecast") - F.col("actual"))).alias("model"),
        F.avg(F.abs(F.col("flat") - F.col("actual"))).alias("flat"),
    ).first()
    assert scored.model < scored.flat
    assert cutoff is not None


def test_no_python_in_report_and_decode_plans(spark, sf001):
    for name in ("game_daily_share", "genre_totals", "insert_samples", "ingest_rejects", "decode_game_details"):
        plan = getattr(jobs, name)(spark, sf001)._jdf.queryExecution().executedPlan().toString()
        assert "PythonUDF" not in plan and "MapInPandas" not in plan and "BatchEvalPython" not in plan, name


def test_new_samples_read_only_touched_dates(spark, scratch):
    facts = spark.createDataFrame(
        [(1, h, dt.date(2024, 1, d), 1) for d in (1, 2, 3) for h in range(3)], schemas.PLAYERCOUNT
    )
    tables.append_table(facts, scratch, "playercount")
    stored = tables.read_table(spark, scratch, "playercount")
    rows = [response(9, 1, "count", "2024-01-02 05:00:00", count_body(4))]
    counts = decode.decoded_counts(decode.classify_counts(responses_frame(spark, rows))).withColumn("kept", F.lit(True))
    from gamepulse.operators.inserts import new_samples

    plan = new_samples(counts, stored)
    assert [tuple(r) for r in plan.collect()] == [(1, 5, dt.date(2024, 1, 2), 4)]
    assert "dynamicpruning" in plan._jdf.queryExecution().executedPlan().toString().lower()


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_name_selection_reaches_the_catalogue_scan(spark, sf001):
    plan = _plan(jobs.hourly_profile(spark, sf001, names=["A", "B"]))
    assert "In(name, [A,B])" in plan


def test_fact_scans_read_only_needed_columns(spark, sf001):
    plan = _plan(jobs.game_daily_share(spark, sf001))
    assert "ReadSchema: struct<game_id:bigint,date:date,playercount:int>" in plan
    plan = _plan(jobs.genre_totals(spark, sf001))
    assert "ReadSchema: struct<game_id:bigint,playercount:int>" in plan


def test_counts_meet_the_catalogue_in_slices_of_runs(spark, sf001):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        lines = _plan(jobs.insert_samples(spark, sf001)).splitlines()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    # Joins on the game alone hold no counts: they drop stored games from the details.
    on_game = [line for line in lines if re.search(r"MergeJoin \[(appid|game_id)#\d+L\], ", line)]
    assert all("LeftAnti" in line for line in on_game)
    assert any(re.search(r"MergeJoin \[appid#\d+L, pmod\(hash\(run_id", line) for line in lines)


def test_copies_are_looked_for_after_the_shuffle_only(spark, sf001):
    for name in ("decode_player_count", "decode_game_details", "dedupe_responses"):
        before = _plan(getattr(jobs, name)(spark, sf001)).split("Exchange hashpartitioning")[1]
        assert "Aggregate" not in before and "Sort" not in before


def test_replay_sorts_only_answers_of_the_latest_time(spark):
    landed = responses_frame(spark, [
        response(run, 10, "count", at, count_body(n))
        for run, at, n in ((3, "2024-12-01 00:00:00", 1), (1, "2024-12-02 00:00:00", 2), (2, "2024-12-02 00:00:00", 3))
    ])
    ids = spark.createDataFrame([(10,), (11,)], "appid long")
    answers = fetch.replayed_answers(ids, "count", landed, 9, dt.datetime(2024, 12, 3, tzinfo=dt.timezone.utc))
    assert {r.appid: (r.run_id, r.body, r.error) for r in answers.collect()} == {10: (9, count_body(3), None), 11: (9, None, "NoAnswer")}
    assert re.search(r"Join \[[^\n]*fetched_at", _plan(answers))


def test_reports_pre_aggregate_before_the_catalogue_join(spark, sf001):
    plan = _plan(jobs.total_per_game(spark, sf001))
    join_at = plan.find("Join")
    partial_at = plan.rfind("partial_sum(playercount")
    assert join_at != -1 and partial_at > join_at  # the partial sum sits below (after, in text) the join


def test_http_transport_paces_calls(monkeypatch):
    import time as _time

    t = fetch.HttpTransport("https://api.example.test/players", "https://store.example.test/details",
                            min_interval=0.05)
    calls = []

    def offline(*args, **kwargs):
        calls.append(_time.monotonic())
        raise OSError("no network")

    monkeypatch.setattr(fetch.urllib.request, "urlopen", offline)
    for appid in (1, 2, 3):
        assert t("count", appid) == (None, None, "OSError")
    assert len(calls) == 3 and calls[2] - calls[0] >= 0.09


def test_command_line_report(spark, sf0001, tmp_path, capsys):
    from gamepulse.__main__ import main

    out = tmp_path / "share"
    main(["report", "game_daily_share", "--tables", sf0001, "--out", str(out)])
    got = spark.read.parquet(str(out))
    assert got.columns == ["name", "playercount", "avg_playercount_per_day", "share"]
    assert got.count() == jobs.game_daily_share(spark, sf0001).count()


def test_command_line_selection(spark, sf0001, tmp_path):
    from gamepulse.__main__ import main

    name = jobs.distinct_games(spark, sf0001).where("name IS NOT NULL").first().name
    out = tmp_path / "profile"
    main(["report", "hourly_profile", "--tables", sf0001, "--name", name, "--out", str(out)])
    got = sorted(tuple(r) for r in spark.read.parquet(str(out)).collect())
    assert got == sorted(tuple(r) for r in jobs.hourly_profile(spark, sf0001, names=[name]).collect())
