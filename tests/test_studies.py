"""Studies of the models: figures recomputed with NumPy, and nothing learned from later months."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from tarmac.config import FEATURE_COLS
from tarmac.models.registry import mean_baseline, ridge
from tarmac.operators.holdout import year_holdout
from tarmac.operators.prepare import prepare_panel
from tarmac.operators.temporal import airport_months, temporal_features
from tarmac.plans import studies, warning
from tarmac.plans.training import training_run
from tarmac.sources import read_arrivals


@pytest.fixture(scope="module")
def folder(root):
    return os.path.join(root, "sf0.001")


def test_encodings_against_full_matrices(spark, folder):
    found = studies.encoding_comparison(spark, folder).toPandas().set_index("encoding")
    run = training_run(spark, folder, models=["ridge"])
    train, test = run.train_rows().toPandas(), run.test_rows().toPandas()

    def rmse(a, b):
        mean, y = a.mean(axis=0), train.label - train.label.mean()
        w = np.linalg.solve((a - mean).T @ (a - mean) + np.eye(a.shape[1]), (a - mean).T @ y)
        return np.sqrt((((b - mean) @ w + train.label.mean()).clip(0, 1) - test.label).pow(2).mean())

    numbers = [df[studies.NUMBERS].to_numpy(float) for df in (train, test)]
    flags = [np.hstack([df[c].to_numpy()[:, None] == np.array(sorted(set(train[c]))) for c in ("carrier", "airport")])
             for df in (train, test)]
    means = [np.stack([df[c].map(train.groupby(c).label.mean()).fillna(train.label.mean())
                       for c in ("carrier", "airport")], axis=1) for df in (train, test)]
    for name, extra in (("one_hot", flags), ("target", means)):
        want = rmse(*[np.hstack([x, e]) for x, e in zip(numbers, extra)])
        assert found.rmse[name] == pytest.approx(want, rel=1e-7)
    assert found.features.to_dict() == {"codes": 21, "target": 21, "one_hot": 19 + flags[0].shape[1]}
    own = run.table(run.versions["metrics"]).filter("model = 'ridge'").first()
    assert found.rmse["codes"] == pytest.approx(own.rmse, rel=1e-9)
    assert list(found.sort_values("rank").rmse) == sorted(found.rmse)


def test_year_treatments(spark, folder):
    panel = prepare_panel(read_arrivals(spark, folder), cutoff=dt.date(9999, 1, 1))
    features = temporal_features(panel).checkpoint()
    found = studies.compare_year_treatments(features, models=(mean_baseline, ridge)).toPandas()
    own = features.select("year", "delay_rate").toPandas()
    test = own[own.year.between(2021, 2023)].delay_rate
    for r in found.itertuples():
        years = own.year.between(2013, 2019 if r.treatment == "excluded" else 2020)
        assert (r.train_rows, r.test_rows) == (years.sum(), len(test))
        if r.model == "baseline_mean":
            assert r.mae == pytest.approx((test - own[years].delay_rate.mean()).abs().mean())
    assert len(found) == 6
    rmse = found.set_index(["model", "treatment"]).rmse
    assert rmse["baseline_mean", "kept"] == rmse["baseline_mean", "flagged"]
    assert rmse["ridge", "kept"] != rmse["ridge", "flagged"]


def test_explanations_add_up(spark, folder):
    found = studies.prediction_explanations(spark, folder).toPandas()
    run = training_run(spark, folder, models=["gradient_boosting"])
    effects = found[[f"{c}_effect" for c in FEATURE_COLS]]
    assert len(found) == run.test_rows().count()
    assert np.allclose(found.base + effects.sum(axis=1), found.predicted, atol=1e-9)
    assert found.base.nunique() == 1
    assert found.base[0] == pytest.approx(run.train_rows().agg(F.avg("label")).first()[0])


def test_warnings(spark, folder):
    panel = prepare_panel(read_arrivals(spark, folder))
    years = year_holdout(temporal_features(panel)).filter("split IS NOT NULL").select("year", "split").checkpoint()
    months = airport_months(panel).checkpoint()
    found = warning.warn(months, years).toPandas().sort_values(["airport", "flight_date"], ignore_index=True)
    rows = months.select("airport", "flight_date", "year", "delay_rate").toPandas() \
        .sort_values(["airport", "flight_date"])
    rows["last"] = rows.groupby("airport").delay_rate.shift()
    rows = rows[rows.groupby("airport").cumcount() >= 3]
    split = {r.year: r.split for r in years.collect()}
    train, test = (rows[rows.year.map(split) == s] for s in ("train", "test"))
    assert found.threshold[0] == pytest.approx(train.delay_rate.quantile(0.75))
    assert list(zip(found.airport, found.flight_date)) == list(zip(test.airport, test.flight_date))

    def auc(p):
        yes, no = p[found.high].to_numpy()[:, None], p[~found.high].to_numpy()
        return ((yes > no) + (yes == no) / 2).mean()

    assert found.auc[0] == pytest.approx(auc(found.probability))
    assert found.baseline_auc[0] == pytest.approx(auc(test["last"].reset_index(drop=True)))
    assert found.auc[0] > found.baseline_auc[0] and found.probability.between(0, 1).all()

    changed = found.flight_date.sort_values().iloc[len(found) // 2]
    later = months.withColumn("delay_rate", F.when(F.col("flight_date") >= changed, 0.99).otherwise(F.col("delay_rate"))) \
        .withColumn("arr_del15", F.when(F.col("flight_date") >= changed, 0.0).otherwise(F.col("arr_del15")))
    again = warning.warn(later, years).toPandas().sort_values(["airport", "flight_date"], ignore_index=True)
    same = found.flight_date <= changed
    assert np.allclose(found.probability[same], again.probability[same], atol=1e-12)
    assert not np.allclose(found.probability[~same], again.probability[~same])
