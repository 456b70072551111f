from fixtures import count_body, details_body

from gamepulse.__main__ import main
from gamepulse.sources import fetch, tables


class Recorder:
    """A made-up store that notes every call in a file, as tasks run in other processes."""

    def __init__(self, path):
        self.path = str(path)

    def __call__(self, endpoint, appid):
        with open(self.path, "a") as f:
            f.write(f"{endpoint}:{appid}\n")
        return 200, count_body(appid) if endpoint == "count" else details_body(appid, name=f"Game {appid}"), None

    def calls(self):
        return sorted(open(self.path).read().split())


def test_landed_answers_are_fetched_once(spark, scratch, tmp_path):
    api = Recorder(tmp_path / "calls")
    ids = spark.createDataFrame([(7,), (8,)], "appid long")
    got = fetch.land(fetch.fetch_player_counts(ids, api, run_id=1, partitions=2), scratch)
    assert got.count() == 2 and len(got.collect()) == 2
    assert api.calls() == ["count:7", "count:8"]
    assert tables.read_table(spark, scratch, "responses").count() == 2


def test_poll_command(spark, scratch, tmp_path):
    api = Recorder(tmp_path / "calls")
    (tmp_path / "watchlist.csv").write_text("appid,description\n7,A\n 8 ,B\nn/a,C\n")
    command = ["poll", "--watchlist", str(tmp_path / "watchlist.csv"), "--warehouse", scratch, "--calls", "2"]
    main(command, transport=api)
    assert api.calls() == ["count:7", "count:8", "details:7", "details:8"]
    facts = tables.read_table(spark, scratch, "playercount").collect()
    assert sorted((r.game_id, r.playercount) for r in facts) == [(7, 7), (8, 8)]
    assert tables.read_table(spark, scratch, "game_information").count() == 2
