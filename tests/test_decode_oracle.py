"""Decoding, keys, inserts and rejects against the same rules written in DuckDB SQL."""

import os

import pytest

from gamepulse import jobs
from gamepulse.functions import decode_sql as q

from oracle import assert_same_rows, duck, rows_of_spark, rows_of_sql

CASES = [
    ("watchlist_scan", q.WATCHLIST_SCAN_SQL),
    ("dedupe_responses", q.DEDUPE_RESPONSES_SQL),
    ("decode_player_count", q.DECODE_PLAYER_COUNT_SQL),
    ("decode_game_details", q.DECODE_GAME_DETAILS_SQL),
    ("drop_empty_payloads", q.DROP_EMPTY_PAYLOADS_SQL),
    ("normalize_games", q.NORMALIZE_GAMES_SQL),
    ("join_credits", q.JOIN_CREDITS_SQL),
    ("parse_release_date", q.PARSE_RELEASE_DATE_SQL),
    ("cents_to_price", q.CENTS_TO_PRICE_SQL),
    ("explode_genres", q.EXPLODE_GENRES_SQL),
    ("distinct_game_genres", q.DISTINCT_GAME_GENRES_SQL),
    ("genre_id", q.GENRE_ID_SQL),
    ("hour_bucket", q.HOUR_BUCKET_SQL),
    ("first_sample_per_hour", q.FIRST_SAMPLE_PER_HOUR_SQL),
    ("new_games", q.NEW_GAMES_SQL),
    ("enforce_game_reference", q.ENFORCE_GAME_REFERENCE_SQL),
    ("insert_games", q.INSERT_GAMES_SQL),
    ("insert_genres", q.INSERT_GENRES_SQL),
    ("insert_samples", q.INSERT_SAMPLES_SQL),
    ("ingest_rejects", q.INGEST_REJECTS_SQL),
    ("reject_summary", q.REJECT_SUMMARY_SQL),
    ("run_health", q.RUN_HEALTH_SQL),
    ("watchlist_status", q.WATCHLIST_STATUS_SQL),
    ("catalogue_price_drift", q.CATALOGUE_PRICE_DRIFT_SQL),
    ("weekday_number", q.WEEKDAY_NUMBER_SQL),
    ("weekday_name", q.WEEKDAY_NAME_SQL),
    ("table_scan", q.TABLE_SCAN_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_query_matches_sql(spark, data_root, folder, name, sql):
    tables_dir = os.path.join(data_root, folder)
    if not os.path.isdir(tables_dir):
        pytest.skip(f"no {folder} tables")
    got = rows_of_spark(getattr(jobs, name)(spark, tables_dir))
    want = rows_of_sql(duck(tables_dir), sql)
    assert_same_rows(got, want, label=f"{name} on {folder}")
