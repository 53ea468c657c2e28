"""Regressors on small made-up design rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tarmac.models import evaluate as E
from tarmac.models.boosting import HistogramBooster
from tarmac.models.linear import MeanBaseline, RidgeRegression
from tarmac.models.trees import find_nodes

KEYS = ["year", "month", "carrier", "airport", "release_id"]


def _design(spark, n=600, seed=0):
    # Made-up design rows for the test: a linear signal plus a step in x2.
    rng = np.random.default_rng(seed)
    x1 = rng.uniform(0, 10, n)
    x2 = rng.integers(0, 3, n).astype(float)
    y = 0.05 * x1 + np.where(x2 == 2, 0.2, 0.0) + rng.normal(0, 0.01, n)
    rows = [(2016, int(i % 12) + 1, f"C{i % 7}", f"A{i}", i, float(a), float(b), float(c))
            for i, (a, b, c) in enumerate(zip(x1, x2, y))]
    return spark.createDataFrame(rows, "year int, month int, carrier string, airport string, "
                                       "release_id bigint, x1 double, x2 double, label double")


def test_ridge_matches_closed_form(spark):
    df = spark.createDataFrame([(0.0, 0.1), (1.0, 0.2), (2.0, 0.3), (3.0, 0.4)],
                               "x double, label double")
    m = RidgeRegression(alpha=1.0, features=["x"]).fit(df)
    assert m.weights[0] == pytest.approx(0.083333, abs=1e-6)
    assert m.intercept == pytest.approx(0.125, abs=1e-6)


def test_ridge_equals_numpy_on_many_features(spark):
    df = _design(spark)
    m = RidgeRegression(alpha=1.0, features=["x1", "x2"]).fit(df)
    pdf = df.toPandas()
    x = pdf[["x1", "x2"]].to_numpy()
    xc, yc = x - x.mean(0), pdf.label.to_numpy() - pdf.label.mean()
    w = np.linalg.solve(xc.T @ xc + np.eye(2), xc.T @ yc)
    assert np.allclose(m.weights, w, atol=1e-9)


def test_clipped_metrics(spark):
    rows = [(0.0, -0.1), (0.2, 0.3), (0.5, 0.3), (1.0, 1.2)]
    df = spark.createDataFrame([(2016, 1, "C", "A", i, a, p) for i, (a, p) in enumerate(rows)],
                               "year int, month int, carrier string, airport string, "
                               "release_id bigint, actual double, raw double")
    preds = df.select(F.lit("m").alias("model"), *KEYS, "actual",
                      E.clip01(F.col("raw")).alias("predicted"))
    r = E.metrics(preds).first()
    assert (r.mae, r.rmse, r.r2) == pytest.approx((0.075, 0.111803, 0.911894), abs=1e-6)
    res = [x.residual for x in E.residual_table(preds).orderBy("release_id").collect()]
    assert res == pytest.approx([0.0, 0.1, -0.2, 0.0], abs=1e-12)


def test_importance_agreement(spark):
    imp = spark.createDataFrame([("a", "f1", 3.0), ("a", "f2", 1.0), ("a", "f3", 0.0),
                                 ("b", "f1", 0.5), ("b", "f2", 0.25), ("b", "f3", 0.25)],
                                "model string, feature string, importance double")
    got = {r.feature: (r.mean_importance, r.std_importance)
           for r in E.importance_consistency(E.importance_matrix(imp)).collect()}
    assert got["f1"] == pytest.approx((0.625, 0.176777), abs=1e-6)
    assert got["f2"] == pytest.approx((0.25, 0.0), abs=1e-9)
    assert got["f3"] == pytest.approx((0.125, 0.176777), abs=1e-6)


@pytest.mark.parametrize("policy,extra", [
    ("depthwise", dict(max_depth=3)),
    ("leafwise", dict(max_depth=4, max_leaves=5, min_child_rows=20.0)),
    ("symmetric", dict(max_depth=3, reg_lambda=3.0)),
])
def test_boosters_learn_and_repeat(spark, policy, extra):
    df = _design(spark)
    spec = HistogramBooster(f"b_{policy}", policy=policy, n_rounds=30, learning_rate=0.3,
                            features=["x1", "x2"], subsample=0.8, colsample=1.0, seed=7,
                            **extra)
    m1, m2 = spec.fit(df), spec.fit(df.repartition(3))
    base = MeanBaseline().fit(df)
    rmse = E.metrics(E.score(m1, df)).first().rmse
    assert rmse < 0.5 * E.metrics(E.score(base, df)).first().rmse
    p1 = [r.prediction for r in m1.transform(df).orderBy("release_id").collect()]
    p2 = [r.prediction for r in m2.transform(df).orderBy("release_id").collect()]
    assert p1 == pytest.approx(p2, abs=1e-9)
    for t in m1.trees:
        inner = np.nonzero(t.feature >= 0)[0]
        depth = max((int(np.log2(i + 1)) + 1 for i in inner), default=0)
        assert depth <= extra["max_depth"]
        if policy == "leafwise":
            assert len(inner) + 1 <= extra["max_leaves"]
        if policy == "symmetric":
            for level in range(depth):
                nodes = [i for i in inner if int(np.log2(i + 1)) == level]
                assert len({(t.feature[i], t.bin[i]) for i in nodes}) == 1


def test_one_round_stump_is_the_split_mean(spark):
    rows = [(2016, 1, "C", "A", i, float(x), y) for i, (x, y) in
            enumerate([(0, 0.0), (0, 0.2), (1, 1.0), (1, 0.8)])]
    df = spark.createDataFrame(rows, "year int, month int, carrier string, airport string, "
                                     "release_id bigint, x1 double, label double")
    m = HistogramBooster("stump", n_rounds=1, learning_rate=1.0, max_depth=1,
                         features=["x1"]).fit(df)
    preds = sorted(r.prediction for r in m.transform(df).collect())
    assert preds == pytest.approx([0.1, 0.1, 0.9, 0.9], abs=1e-12)


def test_trees_do_not_depend_on_how_rows_are_spread(spark):
    df = _design(spark)
    settings = dict(n_rounds=6, max_depth=3, features=["x1", "x2"], subsample=0.8, seed=7)
    one, many = (HistogramBooster("b", rows_per_task=n, **settings) for n in (1000, 100))
    assert many.blocks(df, many.bin_edges(df), 0.0, df.count()).getNumPartitions() == 6
    for a, b in zip(one.fit(df).trees, many.fit(df).trees, strict=True):
        assert (a.feature == b.feature).all() and (a.bin == b.bin).all() and (a.value == b.value).all()


def test_rows_reach_the_node_that_their_splits_lead_to():
    rng = np.random.default_rng(3)
    for depth, top in ((3, 128), (6, 128), (9, 300)):
        size = 2 ** (depth + 1) - 1
        bins = rng.integers(0, top, (4, 200)).astype(np.uint8 if top < 256 else np.uint16)
        feature, split_bin = np.full(size, -1), rng.integers(0, top, size)
        inner = size // 2
        feature[:inner] = rng.integers(-1, 4, inner)  # some splits lie below a leaf
        feature[0] = 2
        expected = []
        for row in bins.T:
            node = 0
            while feature[node] >= 0:
                node = 2 * node + 1 + int(row[feature[node]] > split_bin[node])
            expected.append(node)
        assert find_nodes(feature, split_bin, bins).tolist() == expected


def test_blocks_carry_keys_only_to_draw_rows(spark):
    df = _design(spark)
    for subsample, n_keys in ((1.0, 0), (0.8, 600)):
        spec = HistogramBooster("b", features=["x1", "x2"], subsample=subsample)
        blocks = spec.blocks(df, spec.bin_edges(df), 0.0, 600).collect()
        assert sum(len(b.keys) for b in blocks) == n_keys
