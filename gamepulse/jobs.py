"""Runnable jobs: each reads the tables under one folder and returns its result.

A tables folder holds one Parquet dataset per table, ``<name>.parquet``
(``watchlist``, ``responses``, ``game_information``, ``game_genres``,
``playercount``). Every job takes ``(spark, tables_dir)`` and returns a lazy
DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gamepulse import session
from gamepulse.functions import calendar, decode, fields
from gamepulse.operators import inserts, keys, quality, refresh, rejects
from gamepulse.plans import approx, forecast, prices, reports, series, similar
from gamepulse.sources import tables, watchlist


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return tables.read_table(spark, root, name)


def _facts(spark, root):
    return _t(spark, root, "playercount")


def _games(spark, root):
    return _t(spark, root, "game_information")


def _genres(spark, root):
    return _t(spark, root, "game_genres")


def _responses(spark, root):
    return tables.read_table(spark, root, "responses")


# --- stored tables and the watchlist ---------------------------------------


def table_scan(spark: SparkSession, root: str) -> DataFrame:
    return tables.table_scan(spark, root, "playercount")


def watchlist_scan(spark: SparkSession, root: str) -> DataFrame:
    return watchlist.watchlist_scan(_t(spark, root, "watchlist"))


# --- decoding landed answers -------------------------------------------------


def dedupe_responses(spark: SparkSession, root: str) -> DataFrame:
    return keys.dedupe_responses(_responses(spark, root))


def decode_player_count(spark: SparkSession, root: str) -> DataFrame:
    return decode.decode_player_count(_responses(spark, root))


def decode_game_details(spark: SparkSession, root: str) -> DataFrame:
    return decode.decode_game_details(_responses(spark, root))


def drop_empty_payloads(spark: SparkSession, root: str) -> DataFrame:
    return decode.drop_empty_payloads(_responses(spark, root))


def normalize_games(spark: SparkSession, root: str) -> DataFrame:
    return fields.normalize_games(decode.decode_game_details(_responses(spark, root)))


def join_credits(spark: SparkSession, root: str) -> DataFrame:
    return fields.join_credits(decode.decode_game_details(_responses(spark, root)))


def parse_release_date(spark: SparkSession, root: str) -> DataFrame:
    return fields.parse_release_date(decode.decode_game_details(_responses(spark, root)))


def cents_to_price(spark: SparkSession, root: str) -> DataFrame:
    return fields.cents_to_price(decode.decode_game_details(_responses(spark, root)))


def explode_genres(spark: SparkSession, root: str) -> DataFrame:
    return fields.explode_genres(decode.decode_game_details(_responses(spark, root)))


def distinct_game_genres(spark: SparkSession, root: str) -> DataFrame:
    details = decode.decoded_details(decode.classify_details(_responses(spark, root)))
    return fields.distinct_game_genres(details)


def genre_id(spark: SparkSession, root: str) -> DataFrame:
    details = decode.decoded_details(decode.classify_details(_responses(spark, root)))
    return fields.genre_id(details)


def hour_bucket(spark: SparkSession, root: str, tz: str = "UTC") -> DataFrame:
    return calendar.hour_bucket(decode.decode_player_count(_responses(spark, root)), tz)


def first_sample_per_hour(spark: SparkSession, root: str) -> DataFrame:
    counts = decode.decoded_counts(decode.classify_counts(_responses(spark, root)))
    return keys.first_sample_per_hour(counts)


# --- keys, inserts and rejects --------------------------------------------


def new_games(spark: SparkSession, root: str) -> DataFrame:
    return keys.new_games(_responses(spark, root), _games(spark, root))


def _batch_parts(spark: SparkSession, root: str):
    responses = _responses(spark, root)
    counts_c = decode.classify_counts(responses)
    details_c = decode.classify_details(responses)
    return counts_c, details_c, decode.decoded_details(details_c), decode.decoded_counts(counts_c)


def enforce_game_reference(spark: SparkSession, root: str) -> DataFrame:
    _, _, details, counts = _batch_parts(spark, root)
    games = _games(spark, root)
    added = inserts.winning_details(details, games).select("game_id", "run_id")
    return keys.enforce_game_reference(counts, games, added)


def insert_games(spark: SparkSession, root: str) -> DataFrame:
    _, _, details, _ = _batch_parts(spark, root)
    return inserts.insert_games(details, _games(spark, root))


def insert_genres(spark: SparkSession, root: str) -> DataFrame:
    _, _, details, _ = _batch_parts(spark, root)
    return inserts.insert_genres(details, _games(spark, root), _genres(spark, root))


def insert_samples(spark: SparkSession, root: str) -> DataFrame:
    _, _, details, counts = _batch_parts(spark, root)
    dates = inserts.batch_dates(_responses(spark, root))
    return inserts.insert_samples(counts, details, _games(spark, root), _facts(spark, root), dates=dates)


def ingest_rejects(spark: SparkSession, root: str) -> DataFrame:
    """The details are used twice, so they are decoded once and kept in the checkpoint folder."""
    games, responses = _games(spark, root), _responses(spark, root)
    details_c = tables.stage_table(decode.classify_details(responses), "details")
    added = inserts.winning_details(decode.decoded_details(details_c), games).select("game_id", "run_id")
    marked = inserts.accepted_counts(decode.classify_counts(responses), games, added)
    return rejects.ingest_rejects(marked, details_c)


def reject_summary(spark: SparkSession, root: str) -> DataFrame:
    return rejects.reject_summary(ingest_rejects(spark, root))


# --- health and integrity ---------------------------------------------------


def fact_integrity_violations(spark: SparkSession, root: str) -> DataFrame:
    return quality.fact_integrity_violations(_facts(spark, root), _games(spark, root))


def catalogue_price_drift(spark: SparkSession, root: str) -> DataFrame:
    _, _, details, _ = _batch_parts(spark, root)
    return quality.catalogue_price_drift(details, _games(spark, root))


def watchlist_status(spark: SparkSession, root: str) -> DataFrame:
    ids = watchlist.watchlist_scan(_t(spark, root, "watchlist"))
    return quality.watchlist_status(ids, _responses(spark, root), _games(spark, root), _facts(spark, root))


def run_health(spark: SparkSession, root: str) -> DataFrame:
    return quality.run_health(_responses(spark, root))


def missing_hours_per_game(spark: SparkSession, root: str) -> DataFrame:
    return quality.missing_hours_per_game(_facts(spark, root))


def reconcile_playercount(spark: SparkSession, root: str) -> DataFrame:
    """Counts that an earlier ingest refused stay refused, if the folder holds its rejects."""
    _, _, details, counts = _batch_parts(spark, root)
    games = _games(spark, root)
    added = inserts.winning_details(details, games).select("game_id", "run_id")
    refused = None
    if tables.table_exists(spark, root, "rejects"):
        refused = rejects.unknown_game_counts(_t(spark, root, "rejects"))
    marked = inserts.accepted_counts(counts, games, added, refused)
    return quality.reconcile_playercount(keys.first_sample_per_hour(marked.where("kept")), _facts(spark, root))


def refresh_catalogue(spark: SparkSession, root: str) -> DataFrame:
    """The refreshed tables go to a new folder beside the checkpoints."""
    return refresh.refresh_catalogue(spark, _responses(spark, root), root, session.scratch_path(spark, "catalogue"))


# --- prices over time ---------------------------------------------------------


def game_price_history(spark: SparkSession, root: str) -> DataFrame:
    return prices.game_price_history(decode.decode_game_details(_responses(spark, root)))


def price_change_effect(spark: SparkSession, root: str) -> DataFrame:
    return prices.price_change_effect(game_price_history(spark, root), first_sample_per_hour(spark, root))


# --- reports -----------------------------------------------------------------


def game_samples(spark: SparkSession, root: str) -> DataFrame:
    return reports.game_samples(_facts(spark, root), _games(spark, root))


def filter_games(spark: SparkSession, root: str, names=None) -> DataFrame:
    return reports.filter_games(reports.game_samples(_facts(spark, root), _games(spark, root)), names)


def hourly_profile(spark: SparkSession, root: str, names=None) -> DataFrame:
    return reports.hourly_profile(_facts(spark, root), _games(spark, root), names)


def game_daily_share(spark: SparkSession, root: str, names=None) -> DataFrame:
    return reports.game_daily_share(_facts(spark, root), _games(spark, root), names)


def weekday_profile(spark: SparkSession, root: str) -> DataFrame:
    return reports.weekday_profile(_facts(spark, root), _games(spark, root))


def genre_totals(spark: SparkSession, root: str, genres=None) -> DataFrame:
    return reports.genre_totals(_facts(spark, root), _games(spark, root), _genres(spark, root), genres)


def total_per_game(spark: SparkSession, root: str) -> DataFrame:
    return reports.total_per_game(_facts(spark, root), _games(spark, root))


def days_per_game(spark: SparkSession, root: str) -> DataFrame:
    return reports.days_per_game(_facts(spark, root), _games(spark, root))


def distinct_games(spark: SparkSession, root: str) -> DataFrame:
    return reports.distinct_games(_facts(spark, root), _games(spark, root))


def game_hourly_profile(spark: SparkSession, root: str) -> DataFrame:
    return reports.game_hourly_profile(_facts(spark, root), _games(spark, root))


def peak_hour_per_game(spark: SparkSession, root: str) -> DataFrame:
    return reports.peak_hour_per_game(_facts(spark, root), _games(spark, root))


def top_games_by_daily_average(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    return reports.top_games_by_daily_average(_facts(spark, root), _games(spark, root), k)


def daily_totals_per_game(spark: SparkSession, root: str) -> DataFrame:
    return reports.daily_totals_per_game(_facts(spark, root))


def total_players_per_hour(spark: SparkSession, root: str) -> DataFrame:
    return reports.total_players_per_hour(_facts(spark, root), _games(spark, root))


def days_per_weekday(spark: SparkSession, root: str) -> DataFrame:
    return reports.days_per_weekday(_facts(spark, root), _games(spark, root))


def weekday_spine(spark: SparkSession, root: str) -> DataFrame:
    return reports.weekday_spine(_facts(spark, root), _games(spark, root))


def weekday_hour_heatmap(spark: SparkSession, root: str) -> DataFrame:
    return reports.weekday_hour_heatmap(_facts(spark, root), _games(spark, root))


def weekday_number(spark: SparkSession, root: str) -> DataFrame:
    return calendar.weekday_number(_facts(spark, root))


def weekday_name(spark: SparkSession, root: str) -> DataFrame:
    return calendar.weekday_name(_facts(spark, root))


def genre_timeline(spark: SparkSession, root: str) -> DataFrame:
    return reports.genre_timeline(_facts(spark, root), _games(spark, root), _genres(spark, root))


def filter_genres(spark: SparkSession, root: str, genres=None) -> DataFrame:
    return reports.filter_genres(_facts(spark, root), _games(spark, root), _genres(spark, root), genres)


def distinct_genres(spark: SparkSession, root: str) -> DataFrame:
    return reports.distinct_genres(_facts(spark, root), _games(spark, root), _genres(spark, root))


def genre_hourly_profile(spark: SparkSession, root: str) -> DataFrame:
    return reports.genre_hourly_profile(_facts(spark, root), _games(spark, root), _genres(spark, root))


def genre_daily_average(spark: SparkSession, root: str) -> DataFrame:
    return reports.genre_daily_average(_facts(spark, root), _games(spark, root), _genres(spark, root))


def genre_share(spark: SparkSession, root: str) -> DataFrame:
    return reports.genre_share(_facts(spark, root), _games(spark, root), _genres(spark, root))


def games_per_genre(spark: SparkSession, root: str) -> DataFrame:
    return reports.games_per_genre(_facts(spark, root), _games(spark, root), _genres(spark, root))


def games_without_genres(spark: SparkSession, root: str) -> DataFrame:
    return reports.games_without_genres(_games(spark, root), _genres(spark, root))


def game_weekly_trend(spark: SparkSession, root: str) -> DataFrame:
    return reports.game_weekly_trend(_facts(spark, root), _games(spark, root))


def genre_samples(spark: SparkSession, root: str) -> DataFrame:
    return reports.genre_samples(_facts(spark, root), _games(spark, root), _genres(spark, root))


def avg_players_by_hour(spark: SparkSession, root: str) -> DataFrame:
    return reports.avg_players_by_hour(reports.game_samples(_facts(spark, root), _games(spark, root)))


def avg_per_day_per_game(spark: SparkSession, root: str) -> DataFrame:
    return reports.avg_per_day_per_game(_facts(spark, root), _games(spark, root))


def game_share(spark: SparkSession, root: str) -> DataFrame:
    return reports.game_share(_facts(spark, root), _games(spark, root))


def total_per_weekday(spark: SparkSession, root: str) -> DataFrame:
    return reports.total_per_weekday(_facts(spark, root), _games(spark, root))


def avg_per_weekday(spark: SparkSession, root: str) -> DataFrame:
    return reports.avg_per_weekday(_facts(spark, root), _games(spark, root))


def total_per_genre(spark: SparkSession, root: str) -> DataFrame:
    return reports.total_per_genre(_facts(spark, root), _games(spark, root), _genres(spark, root))


def price_band_profile(spark: SparkSession, root: str) -> DataFrame:
    return reports.price_band_profile(_facts(spark, root), _games(spark, root))


def genre_weekday_profile(spark: SparkSession, root: str) -> DataFrame:
    return reports.genre_weekday_profile(_facts(spark, root), _games(spark, root), _genres(spark, root))


def hourly_series_filled(spark: SparkSession, root: str) -> DataFrame:
    return series.hourly_series_filled(_facts(spark, root))


def player_charts(spark: SparkSession, root: str) -> DataFrame:
    return series.player_charts(_facts(spark, root), _games(spark, root))


def games_moving_together(spark: SparkSession, root: str) -> DataFrame:
    return similar.games_moving_together(_facts(spark, root))


# --- approximate and predictive ------------------------------------------------


def approx_days_per_game(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_days_per_game(_facts(spark, root), _games(spark, root))


def approx_game_daily_share(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_game_daily_share(_facts(spark, root), _games(spark, root))


def approx_median_players_per_game(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_median_players_per_game(_facts(spark, root))


def player_count_forecast(spark: SparkSession, root: str, horizon: int = 24) -> DataFrame:
    return forecast.player_count_forecast(_facts(spark, root), horizon)


def forecast_backtest(spark: SparkSession, root: str) -> DataFrame:
    return forecast.forecast_backtest(_facts(spark, root))
