import itertools
import zlib
from collections import defaultdict

import numpy as np

from gamepulse.llm import sharding


def brute_force_capacity(sizes, shards):
    best = sum(sizes)
    for cuts in itertools.combinations_with_replacement(range(len(sizes) + 1), shards - 1):
        edges = [0, *cuts, len(sizes)]
        best = min(best, max(sum(sizes[a:b]) for a, b in itertools.pairwise(edges)))
    return best


def test_cuts_have_the_least_largest_total():
    rng = np.random.default_rng(5)
    for _ in range(60):
        sizes = rng.integers(0, 30, rng.integers(1, 9))
        shards = int(rng.integers(1, 5))
        cuts = sharding.minimax_cuts(sizes, shards)
        assert cuts[0] == 0 and cuts[-1] == len(sizes) and (np.diff(cuts) >= 0).all()
        totals = [int(sizes[a:b].sum()) for a, b in itertools.pairwise(cuts)]
        assert max(totals) == brute_force_capacity(sizes.tolist(), shards)


def test_an_oversized_group_leaves_no_shard_empty():
    rng = np.random.default_rng(6)
    for _ in range(300):
        sizes = rng.integers(0, 20, rng.integers(1, 12))
        sizes[rng.integers(0, len(sizes))] += rng.integers(0, 300)
        shards = int(rng.integers(1, 7))
        cuts, least = sharding.even_cuts(sizes, shards), sharding.minimax_cuts(sizes, shards)
        total = lambda cuts: max(int(sizes[a:b].sum()) for a, b in itertools.pairwise(cuts))
        assert len(cuts) == shards + 1 and cuts[0] == 0 and cuts[-1] == len(sizes) and (np.diff(cuts) >= 0).all()
        assert total(cuts) == total(least)
    sizes = np.ones(1000, dtype=int)
    sizes[400] = 1800
    rest = [int(sizes[a:b].sum()) for a, b in itertools.pairwise(sharding.even_cuts(sizes, 8))]
    assert sorted(rest)[-1] == 1800 and min(rest) > 125


def test_shards_hold_every_row_once(spark):
    texts = [None, "", "é", *["copied text"] * 40, *(f"text number {i} " * (i % 7 + 1) for i in range(200))]
    rows = spark.createDataFrame(
        [(i, t, 1, "x") for i, t in enumerate(texts)], "doc_id long, text string, shard int, size string"
    ).repartition(5)
    got = sharding.assign_shards(rows, 4).collect()
    assert sorted(r.doc_id for r in got) == list(range(len(texts)))
    by_text, slots, bytes_of = defaultdict(set), defaultdict(list), defaultdict(int)
    for r in got:
        data = (texts[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32) == (len(data) + 1, zlib.crc32(data))
        by_text[data].add(r.shard)
        slots[r.shard].append(r.slot)
        bytes_of[r.shard] += r.size
    assert all(len(s) == 1 for s in by_text.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(bytes_of.values()) < sum(bytes_of.values()) / 4 + 700


def test_empty_table(spark):
    rows = spark.createDataFrame([], "doc_id long, text string")
    assert sharding.assign_shards(rows, 3).collect() == []
