"""Whitened vectors against a full eigendecomposition."""

import numpy as np
import pytest

from rivulet.llm.whitening import embedding_whitening, whitened
from tests.conftest import data_root


def check(got, x, wanted=8):
    """Compare with numpy; ``x`` has the vectors by id."""
    ids, rows = sorted(x), np.array([x[i] for i in sorted(x)], object)
    n, sums = len(rows), rows.sum(axis=0)
    c = (rows * n - sums).astype(float) / n
    value, vector = np.linalg.eigh(c.T @ c / n)
    value, vector = value[::-1][:wanted], vector[:, ::-1][:, :wanted]
    k = int((value > 1e-12 * value[0]).sum())
    assert sorted((r.id, r.component) for r in got) == [(i, j + 1) for i in ids for j in range(k)]
    want = c @ vector[:, :k] / np.sqrt(value[:k])
    out = np.zeros((n, k))
    for r in got:
        at = ids.index(r.id)
        out[at, r.component - 1] = r.whitened
        assert r.n == n and int(r.deviation) == sum((rows[at] * n - sums) ** 2)
        assert abs(r.explained - value[r.component - 1] * n / (c**2).sum()) < 1e-9
        assert r.identity_error < 1e-9
    out *= np.sign((out * want).sum(axis=0))
    np.testing.assert_allclose(out, want, atol=1e-7)


def test_whitening_equals_a_full_decomposition(spark):
    draw = np.random.default_rng(3)
    x = {i: [int(v) for v in draw.normal(100_000, 50 + 20 * np.arange(40))] for i in range(400)}
    df = spark.createDataFrame([(i, v, "x") for i, v in x.items()] + [(None, None, "x")], "id BIGINT, v ARRAY<BIGINT>, n STRING")
    check(whitened(df).collect(), x)


def test_few_or_wide_or_large_vectors(spark):
    few = {1: [5, 7, 100], 2: [5, 9, 100], 9: [6, 7, 100]}
    large = {i: [10**15 * (i % 7), -(10**14) * (i % 5), i] for i in range(60)}
    for x in few, large:
        check(whitened(spark.createDataFrame(list(x.items()), "id BIGINT, v ARRAY<BIGINT>"), 2).collect(), x, 2)


@pytest.mark.parametrize("rows", [[], [(1, [4, 5])], [(1, [4, 5]), (2, [4, 5])], [(1, None)], [(1, [])]])
def test_nothing_varies(spark, rows):
    assert whitened(spark.createDataFrame(rows, "id BIGINT, v ARRAY<BIGINT>")).collect() == []


def test_embeddings(spark):
    root = f"{data_root()}/sf0.001"
    x = {r.vec_id: [int(v) + 100_000 for v in np.floor(np.array(r.embedding, float) * 1024)] for r in spark.read.parquet(f"{root}/embeddings.parquet").collect() if r.embedding and np.isfinite(np.array(r.embedding, float)).all()}
    check(embedding_whitening(spark, root).withColumnRenamed("vec_id", "id").collect(), x)
