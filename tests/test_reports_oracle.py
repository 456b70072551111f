"""Every report against the same question asked of DuckDB, on the sf0.01 tables."""

import os

import pytest

from gamepulse import jobs
from gamepulse.operators import quality
from gamepulse.plans import prices, reports, series

from oracle import assert_same_rows, duck, rows_of_spark, rows_of_sql

CASES = [
    ("hourly_profile", reports.HOURLY_PROFILE_SQL, True),
    ("game_daily_share", reports.GAME_DAILY_SHARE_SQL, True),
    ("weekday_profile", reports.WEEKDAY_PROFILE_SQL, True),
    ("total_per_game", reports.TOTAL_PER_GAME_SQL, False),
    ("days_per_game", reports.DAYS_PER_GAME_SQL, False),
    ("days_per_weekday", reports.DAYS_PER_WEEKDAY_SQL, False),
    ("distinct_games", reports.DISTINCT_GAMES_SQL, False),
    ("game_hourly_profile", reports.GAME_HOURLY_PROFILE_SQL, False),
    ("weekday_hour_heatmap", reports.WEEKDAY_HOUR_HEATMAP_SQL, False),
    ("top_games_by_daily_average", reports.TOP_GAMES_BY_DAILY_AVERAGE_SQL, True),
    ("game_samples", reports.GAME_SAMPLES_SQL, False),
    ("filter_games", reports.GAME_SAMPLES_SQL, False),
    ("weekday_spine", reports.WEEKDAY_SPINE_SQL, True),
    ("daily_totals_per_game", reports.DAILY_TOTALS_PER_GAME_SQL, False),
    ("total_players_per_hour", reports.TOTAL_PLAYERS_PER_HOUR_SQL, False),
    ("peak_hour_per_game", reports.PEAK_HOUR_PER_GAME_SQL, False),
    ("games_without_genres", reports.GAMES_WITHOUT_GENRES_SQL, False),
    ("missing_hours_per_game", quality.MISSING_HOURS_PER_GAME_SQL, False),
    ("fact_integrity_violations", quality.FACT_INTEGRITY_VIOLATIONS_SQL, False),
    ("game_weekly_trend", reports.GAME_WEEKLY_TREND_SQL, False),
    ("price_band_profile", reports.PRICE_BAND_PROFILE_SQL, True),
    ("avg_players_by_hour", reports.AVG_PLAYERS_BY_HOUR_SQL, False),
    ("avg_per_day_per_game", reports.AVG_PER_DAY_PER_GAME_SQL, False),
    ("game_share", reports.GAME_SHARE_SQL, False),
    ("total_per_weekday", reports.TOTAL_PER_WEEKDAY_SQL, False),
    ("avg_per_weekday", reports.AVG_PER_WEEKDAY_SQL, False),
    ("reconcile_playercount", quality.RECONCILE_PLAYERCOUNT_SQL, False),
    ("game_price_history", prices.GAME_PRICE_HISTORY_SQL, False),
    ("price_change_effect", prices.PRICE_CHANGE_EFFECT_SQL, False),
    ("hourly_series_filled", series.HOURLY_SERIES_FILLED_SQL, False),
    ("player_charts", series.PLAYER_CHARTS_SQL, True),
]


@pytest.mark.parametrize("name,sql,ordered", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_report_matches_sql(spark, data_root, folder, name, sql, ordered):
    tables_dir = os.path.join(data_root, folder)
    if not os.path.isdir(tables_dir):
        pytest.skip(f"no {folder} tables")
    got = rows_of_spark(getattr(jobs, name)(spark, tables_dir))
    want = rows_of_sql(duck(tables_dir), sql)
    assert_same_rows(got, want, ordered=ordered, label=f"{name} on {folder}")
