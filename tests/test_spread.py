"""Queries that group whole tables use more tasks for more rows."""

from __future__ import annotations

import pytest

from tarmac import session
from tarmac.operators import adjusted, profile
from tarmac.sources import read_arrivals
from tests.compare import assert_same

GROUPING = [adjusted.carrier_mix_adjusted_rate, adjusted.delay_change_drivers, profile.volume_delay_sample]


@pytest.mark.parametrize("query", GROUPING, ids=lambda q: q.__name__)
def test_tasks_grow_with_the_table(spark, root, monkeypatch, query):
    rows = read_arrivals(spark, f"{root}/sf0.001") \
        .filter("arr_flights > 0 AND arr_del15 IS NOT NULL AND month BETWEEN 1 AND 12")
    few = query(rows).toPandas()
    monkeypatch.setattr(session, "ROWS_PER_TASK", 100)
    many = query(rows)
    tasks = -(-rows.count() // 100)
    assert f", {tasks}), REPARTITION_BY_NUM" in many._jdf.queryExecution().toString()
    assert_same(many, few)
