import math

import numpy as np
import pytest

from epiframe.llm.whitening import whiten

SCHEMA = "vec_id long, embedding array<float>, x int, weight string, copies string"


def embeddings(spark, vectors):
    return spark.createDataFrame([(i, v, 0, None, None) for i, v in enumerate(vectors)], SCHEMA)


def expected(vectors, by_count):
    """Mean, covariance and whitened coordinates of all vectors by plain formulas."""
    grid = np.floor(np.array(vectors, dtype=np.float32).astype(float) * 256).astype(int)
    fit = grid if by_count else np.unique(grid, axis=0)
    n, total = len(fit), fit.sum(axis=0)
    variances, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    whitened = (grid - total / n) @ axes[:, ::-1][:, :4] / np.sqrt(variances[::-1][:4])
    return n, ((n * grid - total) ** 2).sum(axis=1), whitened, variances[::-1][:4] / variances.sum()


@pytest.mark.parametrize("by_count", [False, True])
def test_equals_plain_formulas(spark, by_count):
    rng = np.random.default_rng(4)
    distinct = rng.normal(size=(1500, 9)) * np.arange(1, 10)
    vectors = [distinct[i].tolist() for i in np.concatenate([np.arange(1500), np.zeros(700, dtype=int), rng.integers(0, 1500, 300)])]
    odd = [None, [], [None] * 9, [math.nan] + [0.0] * 8, [math.inf] + [0.0] * 8]
    n, deviation, whitened, explained = expected(vectors, by_count)
    rows = whiten(embeddings(spark, vectors + odd), by_count=by_count).collect()
    assert len(rows) == 4 * len(vectors)
    found = np.zeros((len(vectors), 4))
    for r in rows:
        found[r["id"], r["component"] - 1] = r["whitened"]
        assert r["n"] == n and r["deviation"] == deviation[r["id"]] and r["identity_error"] < 1e-9
        assert math.isclose(r["explained"], explained[r["component"] - 1], rel_tol=1e-9)
    signs = np.sign((found * whitened).sum(axis=0))
    assert np.allclose(found * signs, whitened, atol=1e-9)


def test_few_or_equal_vectors(spark):
    assert whiten(embeddings(spark, [])).count() == 0
    assert whiten(embeddings(spark, [[1.0, 2.0]] * 5)).count() == 0
    one_axis = whiten(embeddings(spark, [[1.0, 2.0], [3.0, 2.0], [3.0, 2.0]])).collect()
    assert sorted((r["id"], r["component"], abs(round(r["whitened"], 9))) for r in one_axis) == [(0, 1, 1), (1, 1, 1), (2, 1, 1)]


def test_vectors_of_different_lengths_are_refused(spark):
    with pytest.raises(ValueError):
        whiten(embeddings(spark, [[1.0], [1.0, 2.0]]))
