"""Whitening against numpy's eigenvalues on made-up vectors."""

import numpy as np
import pytest

from fundlake.llm import whitening

VECTORS = "vec_id long, vector array<long>, component string"


def _spread(eigenvalues, seed=0):
    q, _ = np.linalg.qr(np.random.default_rng(seed).standard_normal((len(eigenvalues),) * 2))
    a = (q * eigenvalues) @ q.T
    return (a + a.T) / 2


@pytest.mark.parametrize(
    "eigenvalues",
    [[3.0], [5, 4, 3, 2, 1], [2, 2, 2, 1, 1, 0.5], [1.0] * 8, [1 + 1e-9 * i for i in range(8)], [1e6, 1, 1e-3, 0, 0], [0, 0, 0]],
)
def test_leading_eigenpairs(eigenvalues):
    matrix = _spread(eigenvalues)
    want = np.sort(eigenvalues)[::-1]
    values, vectors = whitening.leading_eigenpairs(matrix, 4)
    assert len(values) == min(4, np.count_nonzero(want))
    np.testing.assert_allclose(values, want[: len(values)], rtol=0, atol=1e-13 * max(want[0], 1))
    np.testing.assert_allclose(vectors @ vectors.T, np.eye(len(values)), atol=1e-12)
    for shift in (want[0] + 1, want[-1] - 1, want.mean() + 0.01):
        assert whitening.eigenvalues_above(matrix, shift) == (want > shift).sum()


def test_whitened_vectors_equal_numpy(spark):
    rng = np.random.default_rng(5)
    x = rng.integers(-50, 50, (300, 6)) @ rng.integers(-3, 4, (6, 6)) + 1_000_000
    x[250:] = x[0]  # one vector many times
    rows = [(i, v.tolist(), "x") for i, v in enumerate(x)] + [(900, None, "x"), (901, [], "x"), (902, [1, None, 3, 4, 5, 6], "x"), (None, x[1].tolist(), "x")]
    found = whitening.whiten(spark.createDataFrame(rows, VECTORS).repartition(4), 3).toPandas()
    distinct = np.unique(x, axis=0)
    n, sums = len(distinct), distinct.sum(0)
    values, vectors = np.linalg.eigh(np.cov(distinct.T, bias=True))
    whitened = (x - sums / n) @ vectors[:, ::-1][:, :3] / np.sqrt(values[::-1][:3])
    assert len(found) == 3 * 301 and found.vec_id.isna().sum() == 3 and set(found.n) == {n}
    assert found.identity_error.max() < 1e-10
    table = found.dropna().pivot(index="vec_id", columns="component", values="whitened")
    np.testing.assert_allclose(np.abs(table), np.abs(whitened), atol=1e-9)
    first = found[found.component == 1].dropna().sort_values("vec_id")
    assert [int(d) for d in first.deviation] == ((n * x - sums) ** 2).sum(1).tolist()
    np.testing.assert_allclose(first.explained, values[-1] / values.sum())


def test_vectors_without_spread_and_huge_entries(spark):
    same = spark.createDataFrame([(1, [1, 2], "x"), (2, [1, 2], "x")], VECTORS)
    assert whitening.whiten(same).count() == 0
    assert whitening.whiten(same.filter("false")).count() == 0
    far = [[10**12, 0], [-(10**12), 1], [5, 7]]
    found = whitening.whiten(spark.createDataFrame([(i, v, "x") for i, v in enumerate(far)], VECTORS), 1).orderBy("vec_id").collect()
    sums = [sum(v[d] for v in far) for d in range(2)]
    assert [int(r.deviation) for r in found] == [sum((3 * v[d] - sums[d]) ** 2 for d in range(2)) for v in far]
