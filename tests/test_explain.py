"""Explanations equal Shapley values taken over all orders of the features."""

from __future__ import annotations

from itertools import permutations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tarmac.models.explain import explain_predictions
from tarmac.models.residual import ResidualBoosting


def test_effects_equal_all_orders(spark):
    features = ["a", "b", "c", "unused"]
    rows = spark.range(60).select(
        (F.col("id") % 7).cast("double").alias("a"), (F.col("id") % 5).cast("int").alias("b"),
        (F.col("id") * 13 % 11).cast("double").alias("c"), F.lit(1.0).alias("unused"))
    train = rows.withColumn("label", F.col("a") * F.col("b") / 30 + (F.col("c") > 4).cast("double") / 5).checkpoint()
    model = ResidualBoosting(rounds=4, learning_rate=0.5, max_depth=3, features=features).fit(train)
    tests = train.limit(6).union(train.limit(1)).checkpoint()
    found = explain_predictions(model, train, tests).toPandas()
    known = train.toPandas()

    def mean_prediction(row, chosen):
        return known[features].assign(**{c: row[c] for c in chosen})

    # All mixtures of training rows and a row's known features, scored in one go.
    mixed, keys = [], []
    for i, row in found.iterrows():
        for order in permutations(features[:3]):
            for n in range(4):
                key = (i, frozenset(order[:n]))
                if key not in keys:
                    keys.append(key)
                    mixed.append(mean_prediction(row, order[:n]).assign(k=len(keys) - 1))
    frame = spark.createDataFrame(pd.concat(mixed).astype({"b": "int32"}))
    means = {keys[r.k]: r.p for r in model.transform(frame, "p").groupBy("k").agg(F.avg("p").alias("p")).collect()}
    for i, row in found.iterrows():
        effects = dict.fromkeys(features, 0.0)
        orders = list(permutations(features[:3]))
        for order in orders:
            for n, c in enumerate(order):
                step = means[i, frozenset(order[:n + 1])] - means[i, frozenset(order[:n])]
                effects[c] += step / len(orders)
        assert [row[f"{c}_effect"] for c in features] == pytest.approx([effects[c] for c in features], abs=1e-12)
    columns = [f"{c}_effect" for c in features]
    assert np.allclose(found.base + found[columns].sum(axis=1), found.predicted, atol=1e-12)
    assert np.allclose(found.base, known.label.mean()) and (found.unused_effect == 0).all()
    assert found[columns].drop_duplicates().shape[0] == 6
    assert explain_predictions(model, train, tests.limit(0)).isEmpty()
