import datetime

import pytest

from gamepulse import schemas
from gamepulse.operators import compact
from gamepulse.sources import tables

DAYS = [datetime.date(2024, 11, 4), datetime.date(2024, 11, 5)]


def test_small_files_are_merged_and_rows_stay(spark, scratch):
    rows = [(game, hour, day, 100 * game + hour) for day in DAYS for hour in range(4) for game in (1, 2)]
    for hour in range(4):
        own = [r for r in rows if r[1] == hour]
        tables.append_table(spark.createDataFrame(own, schemas.PLAYERCOUNT), scratch, "playercount")
    got = compact.compact_playercount(spark, scratch, f"{scratch}-merged").orderBy("date").collect()
    assert [tuple(r) for r in got] == [(day, 8, 1212, 4, 1) for day in DAYS]
    for warehouse in (scratch, f"{scratch}-merged"):
        assert sorted(map(tuple, tables.read_table(spark, warehouse, "playercount").collect())) == sorted(rows)

    again = compact.compact_playercount(spark, f"{scratch}-merged", f"{scratch}-again").collect()
    assert {(r.samples, r.files_before, r.files_after) for r in again} == {(8, 1, 1)}
    with pytest.raises(FileExistsError):
        compact.compact_playercount(spark, scratch, f"{scratch}-merged")


def test_an_empty_table_gives_no_dates(spark, scratch):
    tables.create_tables(spark, scratch)
    assert compact.compact_playercount(spark, scratch, f"{scratch}-merged").collect() == []
