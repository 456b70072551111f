import numpy as np
import pytest

from gamepulse.llm import lattice

SCHEMA = "vec_id long, embedding array<float>, cell long, node string"


def brute_force(rows):
    """Links and components from all pairs of vectors."""
    usable = [(i, np.array(v, dtype=float)) for i, v in rows if v and None not in v and np.isfinite(v).all() and np.any(v)]
    links = {i: set() for i, _ in rows}
    for i, a in usable:
        for j, b in usable:
            if i != j and len(a) == len(b) and a @ b / np.sqrt((a @ a) * (b @ b)) >= lattice.COSINE:
                links[i].add(j)
    out = {}
    for i in links:
        reached, todo = {i}, [i]
        while todo:
            new = links[todo.pop()] - reached
            reached |= new
            todo += new
        out[i] = (len(links[i]), min(reached), i == min(reached))
    return out


def close_to(v, cosine, rng):
    w = rng.normal(size=len(v))
    v = v / np.linalg.norm(v)
    w -= (w @ v) * v
    return cosine * v + np.sqrt(1 - cosine**2) * w / np.linalg.norm(w)


@pytest.mark.parametrize("block", [1024, 7])
def test_links_equal_those_of_all_pairs(spark, block):
    rng = np.random.default_rng(3)
    vectors = list(rng.normal(size=(60, 24)))
    vectors += [close_to(v, 0.97, rng) * 3 for v in vectors[:20]]  # a scaled near copy
    vectors += [close_to(vectors[5], 0.99, rng) for _ in range(40)]  # a large group
    vectors += [close_to(vectors[7], 0.89, rng)]  # just too far
    vectors = [v.astype(np.float32).tolist() for v in vectors] + [vectors[9].astype(np.float32).tolist()] * 12
    nan, inf = float("nan"), float("inf")
    vectors += [None, None, [], [0.0] * 24, [0.0] * 24, [nan] * 24, [inf] + [1.0] * 23, [None] + [1.0] * 23, [1.0, 2.0], [2.0, 4.0]]
    rows = [(k, v) for k, v in enumerate(reversed(vectors))]
    frame = spark.createDataFrame([(*r, None, "x") for r in rows], SCHEMA).repartition(3)
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in lattice.near_duplicates(frame, block=block).collect()}
    assert got == brute_force(rows)


def test_nearest_points_against_all_neighbours():
    rng = np.random.default_rng(1)
    y = rng.normal(size=(500, 8)) * 3
    points = lattice.nearest_points(y)
    assert ((2 * points) % 2).std(axis=1).max() == 0 and (points.sum(axis=1) % 2 == 0).all()
    own = ((y - points) ** 2).sum(axis=1)
    steps = lattice.shortest_steps()
    assert len(np.unique(steps, axis=0)) == 240
    assert (own[:, None] <= ((y[:, None] - points[:, None] - steps) ** 2).sum(axis=2) + 1e-9).all()
    assert own.max() <= 1 + 1e-9  # no place is farther than one from the lattice


@pytest.mark.parametrize("cosine, least", [(0.9, 0.9), (0.95, 0.995)])
def test_close_vectors_share_a_cell(cosine, least):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(1500, 64))
    others = np.array([close_to(v, cosine, rng) for v in vectors])
    hasher = lattice.Hasher(64)
    a, b = (hasher(lattice.unit_rows(v)) for v in (vectors, others))
    shared = (a[0][:, :, None] == b[0][:, None, :]).any(axis=(1, 2))
    alike = np.bitwise_count((a[1] ^ b[1]).view(">u8")) <= lattice.SIGNS
    assert (shared & alike).mean() >= least


def test_rows_without_key_and_empty_table(spark):
    rows = [(None, [1.0, 2.0], 1, None), (4, [1.0, 2.0], 1, None), (4, [-1.0, 2.0], 1, None)]
    got = sorted(map(tuple, lattice.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()), key=str)
    assert got == [(4, 0, 4, True), (4, 1, 4, True), (None, 1, 4, False)]
    assert lattice.near_duplicates(spark.createDataFrame([], SCHEMA)).collect() == []


def test_query(spark, sf0001):
    given = spark.read.parquet(f"{sf0001}/embeddings.parquet").collect()
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in lattice.embedding_groups(spark, sf0001).collect()}
    assert got == brute_force([(r.vec_id, r.embedding) for r in given])
