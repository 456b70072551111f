import gzip
import hashlib
import random
from pathlib import Path

import pytest

from gamepulse.llm import warc


def test_loser_tree_merges_sorted_runs():
    rng = random.Random(6)
    for k in range(9):
        runs = [sorted((rng.randrange(20), i) for _ in range(rng.randrange(6))) for i in range(k)]
        assert list(warc.merge_runs(runs)) == sorted(row for run in runs for row in run)


def test_url_keys():
    assert warc.url_key("https://Shop.Example.com:80/A?b=1") == "com,example,shop)/a?b=1"
    assert [warc.url_key(u) for u in (None, "", "no url", "http://[x")] == ["", "", "no url", "http://[x"]


@pytest.fixture(scope="module")
def pages():
    long = "<p>é</p>" * 20
    return [
        (9, "http://b.org/", long), (3, "http://b.org/", long), (4, None, None), (5, "http://a.org/x", ""), (6, "x\r\ny", "tiny"),
        (7, "http://a.org/", "tiny"), (8, "http://a.org/", "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n" * 9), (2, "http://c.org", long + "."),
    ]


def test_archives_round_trip(spark, scratch, pages):
    table = spark.createDataFrame([(*p, "z") for p in pages], "page_id long, url string, html string, first string")
    warc.write_archives(table.repartition(3), scratch)
    got = warc.merge_captures(warc.read_captures(spark, scratch), per_range=3).collect()
    assert len(got) == len(pages)
    order = [(r.url_key, r.captured_at, r.page_id) for r in got]
    assert order == sorted(order)
    by_id = {r.page_id: r for r in got}
    for page_id, _, html in pages:
        data = (html or "").encode()
        r = by_id[page_id]
        assert (r.payload_bytes, r.payload_digest) == (len(data), hashlib.sha256(data).hexdigest())
        assert (r.record_type, r.refers_to) == (("revisit", 3) if page_id == 9 else ("response", None))
        content = gzip.decompress((Path(scratch.removeprefix("file:")) / r.archive).read_bytes())
        record = content[r.offset :]
        assert record.startswith(b"WARC/1.1\r\n") and f"<urn:page:{page_id}>".encode() in record[:200]


def test_no_pages(spark, scratch):
    warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), scratch)
    assert warc.merge_captures(warc.read_captures(spark, scratch)).collect() == []
