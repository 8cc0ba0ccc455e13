"""Whitened components are held against a plain eigendecomposition and exact integers."""

import math

import numpy as np
import pytest

from shiprev.llm import jobs
from shiprev.llm.whitening import directions, whitened_components


@pytest.mark.parametrize("seed", range(40))
def test_directions_of_small_whole_numbers(seed):
    # Few values make ties, zeros and missing directions common.
    rng = np.random.default_rng(seed)
    x = rng.integers(-2, 3, rng.integers(2, 30, 2)).astype(float)
    x -= x.mean(axis=0)
    square = np.zeros((x.shape[1], x.shape[1]))
    r = np.linalg.qr(x, mode="r")
    square[: len(r)] = r
    values, along = directions(square, 8)
    exact = np.linalg.svd(x, compute_uv=False) ** 2
    assert values == pytest.approx(exact[exact > 1e-9][:8], rel=1e-9)
    assert along.T @ (x.T @ x) @ along == pytest.approx(np.diag(values), abs=1e-9 * exact[0])
    assert along.T @ along == pytest.approx(np.eye(len(values)), abs=1e-9)


def embeddings(n, seed=1):
    x = np.random.default_rng(seed).normal(size=(n, 12)) * np.linspace(1, 3, 12)
    return [(i, v) for i, v in enumerate(x.tolist())]


def test_job_equals_exact_sums_and_eigenvectors(spark, scratch):
    odd = [None, [None, *[1.0] * 11], [math.nan] * 12, [math.inf] * 12]
    rows = [*embeddings(300), *enumerate(odd, 300), (0, [0.25] * 12)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").repartition(5).write.parquet(f"{scratch}/embeddings.parquet")
    got = jobs.whitened_embeddings(spark, scratch).collect()

    kept = [(i, v) for i, v in rows if i < 300]
    x = np.floor(1024 * np.array([v for _, v in kept], dtype=np.float32).astype(float)).astype(int)
    n, sums = len(x), x.sum(axis=0)
    centred = x - sums / n
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    values, vectors = values[::-1], vectors[:, ::-1]
    want = {}
    for (i, _), row, c in zip(kept, x, centred):
        for k in range(8):
            want.setdefault((i, k + 1), []).append((int(((n * row - sums) ** 2).sum()), abs(c @ vectors[:, k]) / math.sqrt(values[k])))
    assert len(got) == 8 * n and {r.n for r in got} == {n}
    for r in got:
        assert any(r.deviation == d and abs(r.whitened) == pytest.approx(w, abs=1e-8) for d, w in want[r.vec_id, r.component])
        assert r.explained == pytest.approx(values[r.component - 1] / values.sum())
        assert r.identity_error < 1e-9


def test_other_columns_large_entries_and_few_directions(spark):
    schema = "id long, v array<double>, n string, component string"
    rows = [(i, [float(10**9 * (i % 3)), 5.0, float(i % 3)], "x", None) for i in range(9)]
    got = whitened_components(spark.createDataFrame([*rows, (9, [1.0], None, None)], schema), "v").collect()
    assert {r.component for r in got} == {1} and len(got) == 9
    x = [[1024 * 10**9 * (i % 3), 5120, 1024 * (i % 3)] for i in range(9)]
    sums = [sum(c) for c in zip(*x)]
    assert {r.id: int(r.deviation) for r in got} == {i: sum((9 * a - s) ** 2 for a, s in zip(v, sums)) for i, v in enumerate(x)}
    assert whitened_components(spark.createDataFrame([], schema), "v").count() == 0
    assert whitened_components(spark.createDataFrame([(1, [2.0], "", "")] * 3, schema), "v").count() == 0  # nothing varies
