"""A training run keeps earlier results readable while more models are fitted."""

from __future__ import annotations

import os

import pytest

from tarmac.plans.training import TrainingRun
from tarmac.session import scratch_path
from tarmac.sources import read_arrivals


def test_later_fits_leave_earlier_results_readable(spark, root):
    run = TrainingRun(spark, read_arrivals(spark, os.path.join(root, "sf0.001")),
                      scratch_path(spark, "training")).prepare()
    first = run.fit(["baseline_mean"]).finish().table("metrics")
    second = run.fit(["ridge"]).finish().table("metrics")
    base = first.first()
    assert first.count() == 1 and second.count() == 2
    rows = {r.model: r for r in second.collect()}
    assert rows["baseline_mean"].rmse == pytest.approx(base.rmse)
    assert rows["ridge"].rmse < base.rmse
    assert all(r.mae <= r.rmse and r.r2 <= 1 for r in rows.values())
    assert run.predictions().groupBy("model").count().select("count").distinct().count() == 1


def test_only_tables_that_are_read_again_are_written(spark, root):
    run = TrainingRun(spark, read_arrivals(spark, os.path.join(root, "sf0.001")), scratch_path(spark, "prepared"))
    run.prepare()
    assert sorted(os.listdir(run.out_dir.removeprefix("file:"))) == ["design", "features"]
