import re

import numpy as np
import pytest

from gamepulse.llm import decontaminate

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))


def brute_force(text, items, window=10):
    doc, hit, met = words(text), set(), set()
    for item, body in items:
        row = words(body)
        for at in range(max(1, len(row) - window + 1) if row else 0):
            w = row[at : at + window]
            for i in range(len(doc) - len(w) + 1):
                if doc[i : i + len(w)] == w:
                    hit.update(range(i, i + len(w)))
                    met.add(item)
    return len(doc), len(hit), met


def made_up_case(seed):
    rng = np.random.default_rng(seed)
    say = lambda n: " ".join(rng.choice(["a", "B", "c3", "é", "the"], n))
    items = [("q1", say(14)), ("q2", say(30)), ("q3", "The Cat, sat"), ("q4", None), ("q5", "?!"), ("q2", say(11))]
    texts = [None, "", "...", "the cat sat on the cat; sat", say(400)]
    for _ in range(6):
        body = items[rng.integers(0, 2)][1].split()
        cut = int(rng.integers(0, 6))
        texts.append(f"{say(9)} xx {' '.join(body[cut:])}. {say(12)} zz")
    return texts + texts[-1:], items


@pytest.mark.parametrize("block_bytes", [1 << 20, 40])
def test_matches_equal_brute_force(spark, block_bytes):
    texts, items = made_up_case(block_bytes)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(2)
    bench = spark.createDataFrame(items, "item_id string, text string")
    match = decontaminate.benchmark_matches(docs["text"], bench, block_bytes=block_bytes)
    for r in docs.select("doc_id", match.alias("m")).collect():
        assert (r.m.n_words, r.m.n_hit, set(r.m["items"])) == brute_force(texts[r.doc_id], items)


def test_longest_match_and_its_place(spark):
    item = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu"
    docs = spark.createDataFrame([(1, f"so it says {item} end"), (2, "clean")], "doc_id long, text string")
    bench = spark.createDataFrame([("q", item)], "item_id string, text string")
    got = {r[0]: r[1] for r in docs.select("doc_id", decontaminate.benchmark_matches(docs.text, bench)).collect()}
    assert (got[1].longest_match, got[1].longest_at) == (13, 3)
    assert (got[2].longest_match, got[2].longest_at) == (0, None)


def test_affected_documents_go(spark):
    docs = spark.createDataFrame([(1, "one two", "k"), (2, "three", None), (3, None, "k")], "doc_id long, text string, match string")
    bench = spark.createDataFrame([("q", "Two")], "item_id string, text string")
    got = decontaminate.remove_contaminated(docs, bench)
    assert got.columns == docs.columns
    assert sorted(r.doc_id for r in got.collect()) == [2, 3]
    assert decontaminate.remove_contaminated(docs, bench.limit(0)).count() == 3
    assert decontaminate.remove_contaminated(docs.limit(0), bench).count() == 0
