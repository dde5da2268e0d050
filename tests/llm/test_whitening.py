"""Whitening against numpy on all rows at once, on small rows that include odd ones."""

from __future__ import annotations

import numpy as np
import pytest

from touchline.llm import whitening


@pytest.fixture(scope="module")
def points():
    rng = np.random.default_rng(4)
    rows = np.floor(rng.standard_normal((300, 6)) * [9, 7, 5, 3, 2, 40] @ rng.standard_normal((6, 6))).astype(int) + 1_000_000
    return np.concatenate([rows, np.repeat(rows[:3], (400, 5, 1), axis=0)])


@pytest.mark.parametrize("by_count", [False, True])
def test_whitened_vectors_equal_the_plain_computation(spark, points, by_count):
    df = spark.createDataFrame([(k, p.tolist(), "kept") for k, p in enumerate(points)], "vec_id long, x array<long>, key string")
    got, fit = whitening.whiten(df, "x", components=4, by_count=by_count)
    assert got.columns == ["vec_id", "x", "key", "whitened"]
    fitted = points if by_count else np.unique(points, axis=0)
    assert (fit.n, fit.sums.tolist()) == (len(fitted), fitted.sum(0).tolist())
    variances, directions = np.linalg.eigh(np.cov(fitted.T, bias=True))
    want = ((points - fitted.mean(0)) @ directions / np.sqrt(variances))[:, ::-1][:, :4]
    rows = {r.vec_id: r for r in got.collect()}
    assert len(rows) == len(points) and {r.key for r in rows.values()} == {"kept"}
    found = np.array([rows[k].whitened for k in range(len(points))])
    signs = np.sign((found * want).sum(0))
    assert np.abs(found * signs - want).max() < 1e-8
    assert fit.explained == pytest.approx(variances[::-1][:4] / variances.sum(), rel=1e-10)
    assert fit.identity_error < 1e-9


def test_odd_vectors_have_no_whitened_form(spark):
    odd = [None, [], [None, 1.0], [float("nan"), 1.0], [float("inf"), 1.0], [1.0, 2.0, 3.0]]
    good = [[float(k), 5.0] for k in range(8)]  # the second entry has no variance
    df = spark.createDataFrame([(None if k == 9 else k, v, 0.0) for k, v in enumerate(odd + good)],
                               "vec_id long, embedding array<double>, whitened double")
    got, fit = whitening.whiten(df)
    rows = got.collect()
    assert len(rows) == len(odd + good) and fit.n == 8
    assert sorted(r.whitened is None for r in rows) == [False] * 8 + [True] * 6
    assert all(len(r.whitened) == 1 for r in rows if r.whitened is not None)
    for few in (df.limit(0), df.where("vec_id = 0")):
        got, fit = whitening.whiten(few)
        assert got.count() == few.count() and fit.n == 0
    one, fit = whitening.whiten(spark.createDataFrame([(1, [1.0, 2.0])], "vec_id long, embedding array<double>"))
    assert (one.first().whitened, fit.n) == ([], 1)


def test_query_returns_exact_deviations(spark, tmp_path):
    rng = np.random.default_rng(8)
    vectors = [*rng.standard_normal((60, 20)).tolist(), None, [float("nan")] * 20]
    vectors.append(vectors[0])
    spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    rows = whitening.whitened_embeddings(spark, str(tmp_path)).collect()
    x = {k: [int(np.floor(64 * float(np.float32(c)))) + 1_000_000 for c in v]
         for k, v in enumerate(vectors) if v and v[0] == v[0]}
    sums = [sum(column) for column in zip(*{tuple(v) for v in x.values()})]
    assert len(rows) == 61 * 16 and {r.n for r in rows} == {60}
    assert all(r.deviation == sum((60 * a - s) ** 2 for a, s in zip(x[r.vec_id], sums)) for r in rows)
    assert {r.component for r in rows} == set(range(1, 17)) and max(r.identity_error for r in rows) < 1e-8
