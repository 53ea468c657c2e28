"""Physical plans: pushdown, shuffles and no Python in preparation or reports."""

from __future__ import annotations

import os
import re

import pytest

from tarmac.operators import prepare, reports, temporal
from tarmac.plans import jobs
from tarmac.sources import read_arrivals


def _plan(df) -> str:
    # The formatted explain text, as ``df.explain("formatted")`` prints it.
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


@pytest.fixture(scope="module")
def data_dir(root):
    return os.path.join(root, "sf0.001")


@pytest.mark.parametrize("name", ["prepare_panel", "temporal_features", "global_lags",
                                  "describe_numeric", "yearly_delay_rate",
                                  "carrier_delay_ranking", "cause_mix_by_year",
                                  "numeric_histograms"])
def test_no_python_evaluation(spark, data_dir, name):
    plan = _plan(getattr(jobs, name)(spark, data_dir))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_cutoff_reaches_the_scan(spark, data_dir):
    plan = _plan(prepare.prepare_panel(read_arrivals(spark, data_dir)))
    pushed = re.search(r"PushedFilters: \[([^\]]*)\]", plan).group(1)
    assert "LessThanOrEqual(year,2020)" in pushed
    assert "GreaterThanOrEqual(month,1)" in pushed


def test_temporal_features_shuffle_once_by_airport(spark, data_dir):
    plan = _plan(temporal.temporal_features(prepare.prepare_panel(read_arrivals(spark, data_dir))))
    shuffles = re.findall(
        r"Arguments: (hashpartitioning|rangepartitioning|SinglePartition)\(?([^,)]*)", plan)
    assert len(shuffles) == 1 and shuffles[0][1].startswith("airport")


def test_reports_read_only_needed_columns(spark, data_dir):
    plan = _plan(reports.yearly_delay_rate(read_arrivals(spark, data_dir)))
    schema = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    assert sorted(f.split(":")[0] for f in schema.split(",")) == \
        ["arr_del15", "arr_flights", "year"]
