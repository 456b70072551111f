"""The dashboard reports on hand-built tables, row order included."""

import pytest

from gamepulse.plans import reports

from fixtures import frames


@pytest.fixture(scope="module")
def tables(spark):
    return frames(spark)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_hourly_profile_all_games(tables):
    facts, games, _ = tables
    assert rows(reports.hourly_profile(facts, games)) == [(0, 8.0), (10, 150.0), (11, 115.0), (23, 70.0)]


def test_hourly_profile_selected_and_empty(tables):
    facts, games, _ = tables
    assert rows(reports.hourly_profile(facts, games, ["Beta"])) == [(10, 50.0), (23, 70.0)]
    assert rows(reports.hourly_profile(facts, games, [])) == []


def test_hourly_profile_selection_with_null_name(tables):
    facts, games, _ = tables
    assert rows(reports.hourly_profile(facts, games, [None])) == [(0, 8.0)]


def test_game_daily_share(tables):
    facts, games, _ = tables
    got = rows(reports.game_daily_share(facts, games))
    assert [r[:3] for r in got] == [("Alpha", 630, 210.0), ("Beta", 120, 60.0)]
    assert got[0][3] == pytest.approx(7 / 9)
    assert got[1][3] == pytest.approx(2 / 9)


def test_weekday_profile_has_seven_ordered_rows(tables):
    facts, games, _ = tables
    got = rows(reports.weekday_profile(facts, games))
    assert got == [
        ("Monday", 650, 325.0),
        ("Tuesday", 30, 30.0),
        ("Wednesday", None, None),
        ("Thursday", None, None),
        ("Friday", None, None),
        ("Saturday", None, None),
        ("Sunday", 78, 78.0),
    ]


def test_genre_totals_largest_first(tables):
    facts, games, genres = tables
    assert rows(reports.genre_totals(facts, games, genres)) == [
        ("Action", 720),
        ("Free To Play", 600),
        ("Strategy", 128),
    ]


def test_genre_totals_selection(tables):
    facts, games, genres = tables
    assert rows(reports.genre_totals(facts, games, genres, ["Strategy", "RPG"])) == [("Strategy", 128)]
    assert rows(reports.genre_totals(facts, games, genres, [])) == []


def test_genre_share_adds_to_one(tables):
    facts, games, genres = tables
    got = rows(reports.genre_share(facts, games, genres))
    assert sum(r[2] for r in got) == pytest.approx(1.0)
    assert dict((r[0], r[2]) for r in got)["Action"] == pytest.approx(720 / 1448)


def test_weekday_spine_keeps_empty_days(tables):
    facts, games, _ = tables
    assert rows(reports.weekday_spine(facts, games)) == [
        ("Monday", 2), ("Tuesday", 1), ("Wednesday", None), ("Thursday", None),
        ("Friday", None), ("Saturday", None), ("Sunday", 1),
    ]


def test_genre_timeline_order(tables):
    facts, games, genres = tables
    got = rows(reports.genre_timeline(facts, games, genres))
    keys = [(r[0], r[1], r[2]) for r in got]
    assert keys == sorted(keys)
    assert len(got) == 11  # game 10: 3 samples x 2 genres, 20: 2 x 2, 40: 1 x 1, 30 has no genre


def test_distinct_games_includes_null_name(tables):
    facts, games, _ = tables
    assert sorted(rows(reports.distinct_games(facts, games)), key=str) == sorted(
        [("Alpha",), ("Beta",), (None,)], key=str
    )


def test_top_games_rank(tables):
    facts, games, _ = tables
    assert rows(reports.top_games_by_daily_average(facts, games, k=1)) == [(1, "Alpha", 210.0)]


def test_peak_hour_ties_take_lowest_hour(spark, tables):
    _, games, _ = tables
    from gamepulse import schemas
    from fixtures import D

    facts = spark.createDataFrame(
        [(10, 5, D(2024, 1, 1), 7), (10, 3, D(2024, 1, 1), 7), (10, 4, D(2024, 1, 1), 1)],
        schemas.PLAYERCOUNT,
    )
    assert rows(reports.peak_hour_per_game(facts, games)) == [(10, 3, 7.0)]


def test_games_without_genres(tables):
    _, games, genres = tables
    assert rows(reports.games_without_genres(games, genres)) == [(30, "Alpha")]


def test_genre_reports(tables):
    facts, games, genres = tables
    got = {
        name: sorted(rows(getattr(reports, name)(facts, games, genres)))
        for name in ("total_per_genre", "distinct_genres", "genre_hourly_profile", "genre_daily_average", "games_per_genre")
    }
    assert got == {
        "total_per_genre": [("Action", 720), ("Free To Play", 600), ("Strategy", 128)],
        "distinct_genres": [("Action",), ("Free To Play",), ("Strategy",)],
        "genre_hourly_profile": [
            ("Action", 10, 150.0), ("Action", 11, 200.0), ("Action", 23, 70.0), ("Free To Play", 10, 200.0),
            ("Free To Play", 11, 200.0), ("Strategy", 0, 8.0), ("Strategy", 10, 50.0), ("Strategy", 23, 70.0),
        ],
        "genre_daily_average": [("Action", 720, 3, 240.0), ("Free To Play", 600, 2, 300.0), ("Strategy", 128, 2, 64.0)],
        "games_per_genre": [("Action", 2, 2), ("Free To Play", 1, 1), ("RPG", 1, 0), ("Strategy", 2, 2)],
    }
    weekdays = {r[:2]: r[-1] for r in rows(reports.genre_weekday_profile(facts, games, genres))}
    assert weekdays == {
        ("Action", "Monday"): 325.0, ("Action", "Sunday"): 70.0, ("Free To Play", "Monday"): 300.0,
        ("Strategy", "Monday"): 50.0, ("Strategy", "Sunday"): 78.0,
    }


@pytest.mark.parametrize("selected, expected", [(None, 11), (["Strategy"], 3), ([], 0), ([None], 0), (["RPG", "Action"], 5)])
def test_selection_of_genres(tables, selected, expected):
    facts, games, genres = tables
    assert len(rows(reports.filter_genres(facts, games, genres, selected))) == expected
