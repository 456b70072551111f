import math

import numpy as np
import pytest

from gamepulse.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, x string, key string"


def spoilt_rows():
    nan, inf = float("nan"), float("inf")
    vectors = [None, [], [1.0, None, 2.0], [nan, 1.0, 1.0], [inf, 0.0, 1.0], [-inf, 0.0, 1.0], [1e30, 0.0, 0.0], [1.0, 2.0]]
    return [(1000 + k, v, None, "k") for k, v in enumerate(vectors)]


def expected(vectors, components):
    """The definition, in floating point with numpy."""
    x = np.floor(64 * np.array(vectors, dtype=float)).astype(np.int64) + 1_000_000
    fit = np.unique(x, axis=0)
    n, total = len(fit), fit.sum(axis=0)
    variances, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    axes, variances = axes[:, ::-1][:, :components], variances[::-1]
    return n, ((n * x - total) ** 2).sum(axis=1), (x - total / n) @ axes / np.sqrt(variances[:components]), variances


@pytest.mark.parametrize("dims, components", [(5, 5), (20, 16)])
def test_components_follow_the_definition(spark, dims, components):
    rng = np.random.default_rng(dims)
    vectors = (rng.normal(size=(80, dims)) @ rng.normal(size=(dims, dims)) + 5).astype(np.float32).tolist()
    vectors += vectors[:1] * 40 + vectors[3:9]  # repeated vectors count once in the statistics
    rows = [(k, v, "x", None) for k, v in enumerate(vectors)] + spoilt_rows()
    rows += [(None, vectors[0], None, None)]
    got = whitening.whiten(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()
    n, deviations, values, variances = expected(vectors, components)
    assert n == 80 and len(got) == (len(vectors) + 1) * components
    for r in got:
        k, c = r.vec_id or 0, r.component - 1
        assert (r.n, r.deviation) == (n, deviations[k])
        assert abs(abs(r.whitened) - abs(values[k, c])) < 1e-8
        assert math.isclose(r.explained, variances[c] / variances.sum(), rel_tol=1e-9)
        assert r.identity_error < 1e-9
    # One sign of each component holds for all rows.
    signs = {(r.component, np.sign(r.whitened * values[r.vec_id, r.component - 1])) for r in got if r.vec_id is not None}
    assert len(signs) == components


def test_covariance_is_exact_far_from_zero(spark):
    far = float(1 << 33)
    rows = [(k, [far + (k % 7) * 1024, far - (k % 5) * 1024], None, None) for k in range(35)]
    got = whitening.whiten(spark.createDataFrame(rows, SCHEMA)).collect()
    assert got[0].identity_error < 1e-9
    # The two dimensions are independent, with variances 4 and 2.
    assert {round(r.explained, 9) for r in got} == {round(2 / 3, 9), round(1 / 3, 9)}


def test_dimension_without_variance(spark):
    rows = [(k, [float(k), 3.0], None, None) for k in range(4)]
    got = {(r.vec_id, r.component): r.whitened for r in whitening.whiten(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got[0, 1] == -got[3, 1] != 0 and {got[k, 2] for k in range(4)} == {None}


def test_empty_tables(spark):
    assert whitening.whiten(spark.createDataFrame([], SCHEMA)).collect() == []
    assert whitening.whiten(spark.createDataFrame(spoilt_rows()[:3], SCHEMA)).collect() == []


def test_query(spark, sf0001):
    given = spark.read.parquet(f"{sf0001}/embeddings.parquet").orderBy("vec_id").collect()
    got = whitening.whitened_embeddings(spark, sf0001).collect()
    n, deviations, values, _ = expected([r.embedding for r in given], 16)
    found = np.zeros_like(values)
    place = {r.vec_id: k for k, r in enumerate(given)}
    for r in got:
        found[place[r.vec_id], r.component - 1] = r.whitened
        assert (r.n, r.deviation) == (n, deviations[place[r.vec_id]])
    assert np.allclose(np.abs(found), np.abs(values), atol=1e-8) and len(got) == found.size
