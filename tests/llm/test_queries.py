"""The queries over stored tables, each column against a plain computation over small made-up rows."""

import hashlib
import re
import zlib
from collections import Counter
from itertools import combinations

import pytest

from gamepulse.llm import decontaminate, passages, quality, sharding, simhash, warc

WORD = re.compile(r"[^\x20\x09-\x0D]+")
STORY = " ".join(f"word{k}" for k in range(70))
BENCHMARK = [("q10", "word3 Word4 word5, word6 word7 word8 word9 word10 word11 word12"), ("q2", "Two  words"), ("q3", None), ("q9", "two words")]
TEXTS = [
    None, "", " \t", "One", "so two WORDS", STORY, STORY, f"Preface {STORY}", STORY.replace("word40", "other"),
    "again and again " * 30, "# a | b\n\n# a | b\nend & $\n" * 2, "é ☕ ünï\x0bcode", f"{'x' * 5000} {STORY[:200]}",
]


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """A folder with small tables; the documents have one column that no query needs."""
    root = str(tmp_path_factory.mktemp("tables"))
    docs = [(7 + 3 * k, text, ("en", None)[k % 2], k) for k, text in enumerate(TEXTS)]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, key int").write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame(BENCHMARK, "item_id string, text string").write.parquet(f"{root}/benchmark.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    long = "<p>" + "é" * 60
    pages = [(5, "http://b.org/x", long), (2, "http://a.b.org/", long), (9, None, None), (4, "http://b.org/x", "short"), (3, "http://b.org/x", "short")]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(f"{root}/pages.parquet")
    return root


def by_id(rows):
    found = {r.doc_id: r for r in rows.collect()}
    assert sorted(found) == [7 + 3 * k for k in range(len(TEXTS))]
    return [found[7 + 3 * k] for k in range(len(TEXTS))]


def test_contamination(spark, tables):
    words = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())
    for text, r in zip(TEXTS, by_id(decontaminate.document_contamination(spark, tables))):
        own, hit, items = words(text), set(), set()
        for item, body in BENCHMARK:
            window = words(body)
            for at in range(len(own)):
                if window and own[at : at + len(window)] == window:
                    hit |= set(range(at, at + len(window)))
                    items.add(item)
        want = len(own), len(hit), len(items), sha256(",".join(sorted(items))), bool(hit)
        assert (r.n_words, r.n_hit, r.n_items, r.items_sha256, r.contaminated) == want, text


def test_near_duplicate_groups(spark, tables):
    rows = by_id(simhash.document_groups(spark, tables))
    prints = [simhash.fingerprint(text) % (1 << 64) for text in TEXTS]
    assert [r.fingerprint for r in rows] == [f"{p:016x}" for p in prints]
    group = list(range(len(TEXTS)))
    for _ in TEXTS:
        for a, b in combinations(range(len(TEXTS)), 2):
            if (prints[a] ^ prints[b]).bit_count() <= 3:
                group[a] = group[b] = min(group[a], group[b])
    assert [r.component_id for r in rows] == [7 + 3 * g for g in group]


def test_quality_counts(spark, tables):
    for text, r in zip(TEXTS, by_id(quality.document_quality(spark, tables))):
        words, lines = WORD.findall(text or ""), (text or "").split("\n")
        windows = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
        often = Counter(windows)
        repeated = {k + i for k, w in enumerate(windows) if often[w] > 1 for i in range(3)}
        want = (
            len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""),
            sum(bool(WORD.search(line)) and line in lines[:k] for k, line in enumerate(lines)), len(repeated),
        )
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want, text
        assert r.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))
        assert r.kept != r.base_failed  # without labels no further cutoff is certified


def test_repeated_words(spark, tables):
    rows = by_id(passages.document_repeats(spark, tables))
    assert [r.n_words for r in rows] == [len((t or "").split()) for t in TEXTS]
    # Three later texts repeat the story. A paragraph that begins with the one word before it is similar too.
    assert {k: r.n_repeated for k, r in enumerate(rows) if r.n_repeated} == {6: 70, 7: 71, 8: 70}
    assert [r.component_id for r in rows] == [7 + 3 * (5 if k in (6, 7, 8) else k) for k in range(len(TEXTS))]


def test_shards(spark, tables):
    rows = by_id(sharding.document_shards(spark, tables))
    data = [(t or "").encode() for t in TEXTS]
    assert [(r.size, r.text_crc32) for r in rows] == [(len(d) + 1, zlib.crc32(d)) for d in data]
    assert {(r.law, r.grown_shard) for r in rows} == {("bytes", None)}
    slots = {s: sorted(r.slot for r in rows if r.shard == s) for s in {r.shard for r in rows}}
    assert set(slots) <= set(range(8)) and all(own == list(range(len(own))) for own in slots.values())
    assert rows[5].shard == rows[6].shard


def test_captures(spark, tables):
    rows = warc.page_captures(spark, tables).collect()
    long = "<p>" + "é" * 60
    payload = {5: long, 2: long, 9: "", 4: "short", 3: "short"}
    assert {r.page_id: (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in rows} == {
        k: (len(p.encode()), sha256(p), *(("revisit", 2) if k == 5 else ("response", None))) for k, p in payload.items()
    }
    assert [r.page_id for r in rows] == [9, 3, 4, 5, 2]
