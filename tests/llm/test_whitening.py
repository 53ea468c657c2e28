"""Whitened vectors against NumPy's eigenvectors of the covariance, and odd tables."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tarmac.llm.whitening import _squares, fixed_point, whiten


def _table(spark, x):
    return spark.createDataFrame([(i, row) for i, row in enumerate(x.tolist())],
                                 "vec_id long, vector array<long>").repartition(5)


def _result(df, n, k):
    out = np.zeros((n, k))
    rows = df.collect()
    for r in rows:
        out[r.vec_id, r.component - 1] = r.whitened
    return out, rows


@pytest.mark.parametrize("spread", [1.0, 1e6])
def test_equals_eigenvectors_of_the_covariance(spark, spread):
    rng = np.random.default_rng(7)
    mix = rng.normal(size=(10, 10)) * np.geomspace(spread, 1, 10)[:, None]
    x = np.floor(1000 * rng.normal(size=(900, 10)) @ mix).astype(np.int64) + 100_000
    found, rows = _result(whiten(_table(spark, x), components=4), 900, 4)
    centred = x - x.mean(0)
    values, vectors = np.linalg.eigh(centred.T @ centred / 900)
    expected = (centred @ vectors[:, ::-1] / np.sqrt(values[::-1]))[:, :4]
    signs = np.sign((found * expected).sum(0))
    assert np.abs(found - expected * signs).max() < 1e-6
    assert len(rows) == 3600 and {r.n for r in rows} == {900}
    assert max(r.identity_error for r in rows) < 1e-9
    explained = {r.component: r.explained for r in rows}
    assert np.allclose([explained[k] for k in range(1, 5)], values[::-1][:4] / values.sum(), rtol=1e-9)
    gaps = 900 * x - x.sum(0)
    assert all(r.deviation == (None if (s := sum(int(g) ** 2 for g in gaps[r.vec_id])) >= 2**63 else s)
               for r in rows)


def test_vectors_in_few_directions(spark):
    x = np.array([[1, 2, 3], [2, 4, 3], [5, 10, 3], [5, 10, 3]])
    found, rows = _result(whiten(_table(spark, x)), 4, 1)
    assert len(rows) == 4 and abs((found ** 2).mean() - 1) < 1e-9
    assert whiten(_table(spark, np.full((3, 2), 5))).count() == 0


def test_odd_rows(spark):
    rows = [(1, [0.5, 1.0], "a"), (2, None, "b"), (3, [None, 1.0], "c"), (4, [float("nan"), 1.0], "d"),
            (5, [float("inf"), 1.0], "e"), (None, [2.0, -1.0], None), (1, [0.5, 1.0], "a")]
    df = spark.createDataFrame(rows, "vec_id long, v array<float>, component string")
    fixed = df.withColumn("vector", fixed_point("v", 4, 10))
    assert [r.vector for r in fixed.orderBy("component").collect()] == \
        [[18, 6], [12, 14], [12, 14], None, None, None, None]
    assert sorted(str(r.vec_id) for r in whiten(fixed).collect()) == ["1", "1", "None"]
    assert whiten(fixed.filter(F.lit(False))).collect() == []
    with pytest.raises(ValueError):
        whiten(_table(spark, np.ones((2, 2), np.int64)).unionByName(_table(spark, np.ones((1, 3), np.int64)))).count()


def test_squares_beyond_64_bits():
    assert _squares(np.array([[3, 4], [2**31, 2**31]])) == [25, None]
    assert _squares(np.array([[2**31, 1]])) == [2**62 + 1]
