import random
import re
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from gamepulse.llm import simhash
from gamepulse.llm.components import components


def brute_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
    if not words:
        return 0
    hashes = [xxh64_intdigest(" ".join(words[k : k + 3]), 42) for k in range(max(1, len(words) - 2))]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def brute_groups(prints, links):
    group = dict(prints)
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(group[a], group[b])
            changed |= group[a] != low or group[b] != low
            group[a] = group[b] = low
    return group


@pytest.mark.parametrize("text", [None, "", " \t\x0b", "One", "one TWO", "É One two three\nfour", "a b c " * 50])
def test_fingerprint(text):
    assert simhash.fingerprint(text) % (1 << 64) == brute_fingerprint(text)


def test_long_text_in_parts(monkeypatch):
    text = " ".join(random.Random(3).choices("abcdefgh", k=500))
    monkeypatch.setattr(simhash, "HASHES_AT_ONCE", 64)
    assert simhash.fingerprint(text) % (1 << 64) == brute_fingerprint(text)


@pytest.mark.parametrize("crowded", [1000, 3])
def test_close_pairs_equal_brute_force(spark, crowded):
    rng = random.Random(crowded)
    prints = {0, (1 << 64) - 1}
    for _ in range(25):
        center = rng.getrandbits(64)
        prints |= {center ^ sum({1 << rng.randrange(64) for _ in range(rng.randrange(6))}) for _ in range(12)}
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    table = spark.createDataFrame([(p,) for p in signed], "fp long")
    got = {tuple(r) for r in simhash.close_pairs(table, crowded=crowded).collect()}
    want = {(a, b) for a, b in combinations(sorted(signed), 2) if bin((a ^ b) % (1 << 64)).count("1") <= 3}
    assert got == want


def test_components_equal_brute_force(spark):
    rng = random.Random(1)
    links = [(rng.randrange(120), rng.randrange(120)) for _ in range(80)]
    links += [(k, k + 1) for k in range(200, 260)] + [(300, k) for k in range(301, 340)] + [(7, 7), (None, 3)]
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    real = [(a, b) for a, b in links if a is not None and a != b]
    assert got == brute_groups({n: n for link in real for n in link}, real)
    assert components(spark.createDataFrame([], "a long, b long")).collect() == []


def made_up_documents():
    rng = random.Random(8)
    say = lambda n: " ".join("".join(rng.choices("abcdefghij", k=5)) for _ in range(n))
    texts = [None, "", "word", say(300), say(80)]
    for base in (3, 3, 3, 4, 4):
        words = texts[base].split()
        words[rng.randrange(len(words))] = "changed"
        texts.append(" ".join(words))
    return texts + [texts[3], texts[3].upper(), say(300)]


def test_groups_equal_brute_force(spark):
    texts = made_up_documents()
    docs = spark.createDataFrame([(10 + k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, fp string")
    prints = {10 + k: brute_fingerprint(t) for k, t in enumerate(texts)}
    links = [(a, b) for a, b in combinations(prints, 2) if bin(prints[a] ^ prints[b]).count("1") <= 3]
    want = brute_groups({k: k for k in prints}, links)
    got = simhash.near_duplicates(docs).collect()
    assert {r.doc_id: r.component_id for r in got} == want
    kept = simhash.keep_one_of_each(docs.union(docs.limit(4)))
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(want.values()))


def test_rows_without_a_key_stay(spark):
    docs = spark.createDataFrame([(None, "a"), (None, "a"), (1, "b")], "doc_id long, text string")
    assert simhash.keep_one_of_each(docs).count() == 3
    assert simhash.keep_one_of_each(docs.limit(0)).count() == 0
