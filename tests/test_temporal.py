"""Window features on hand-built panels, and the bucketed sequence against a plain window."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tarmac.operators.prepare import add_ratio_features
from tarmac.operators.sequence import sequence_lags
from tarmac.operators.temporal import temporal_feature_table, temporal_features
from tarmac.sources import ARRIVAL_SCHEMA

COLS = [f.name for f in ARRIVAL_SCHEMA.fields]


def _row(year, month, carrier, airport, flights, delayed, delay, late, release=1):
    # A made-up panel row for the test; unlisted measures are 1.0.
    base = dict.fromkeys(COLS, 1.0)
    base.update(year=year, month=month, carrier=carrier, carrier_name=f"{carrier} Air",
                airport=airport, airport_name="Town, ST: Field", arr_flights=float(flights),
                arr_del15=float(delayed), arr_delay=float(delay),
                late_aircraft_delay=float(late), carrier_delay=float(delay) - float(late),
                release_id=release)
    return tuple(base[c] for c in COLS)


def _panel(spark, rows):
    return add_ratio_features(spark.createDataFrame(rows, ARRIVAL_SCHEMA))


# One airport, April missing, one delay-free row (month 3, BB).
EDGE_ROWS = [
    (1, "AA", 10, 1, 100, 50), (1, "BB", 20, 4, 100, 20),
    (2, "AA", 30, 9, 100, 10), (2, "BB", 40, 16, 100, 40),
    (3, "AA", 50, 25, 100, 30), (3, "BB", 60, 0, 0, 0),
    (5, "AA", 70, 7, 100, 70), (5, "BB", 80, 16, 100, 60),
    (6, "AA", 90, 27, 100, 90), (6, "BB", 100, 40, 100, 80),
]
EXPECTED = {  # (month, carrier): lag1, lag3, rolling arrivals, rolling late-aircraft share
    (1, "AA"): (None, None, None, None), (1, "BB"): (None, None, None, None),
    (2, "AA"): (0.1, None, None, None), (2, "BB"): (0.2, None, 20.0, 0.266667),
    (3, "AA"): (0.3, None, 30.0, 0.233333), (3, "BB"): (0.4, None, 40.0, 0.266667),
    (5, "AA"): (0.5, 0.1, 50.0, None), (5, "BB"): (0.0, 0.2, 60.0, None),
    (6, "AA"): (0.1, 0.3, 70.0, None), (6, "BB"): (0.2, 0.4, 80.0, 0.733333),
}


def _approx(a, b):
    return (a is None and b is None) or (a is not None and b is not None
                                         and abs(a - b) < 1e-6)


def test_window_edge_cases(spark):
    rows = [_row(2016, m, c, "X01", f, d, dl, la) for m, c, f, d, dl, la in EDGE_ROWS]
    out = temporal_feature_table(_panel(spark, rows)).collect()
    assert len(out) == 10
    for r in out:
        want = EXPECTED[(r["month"], r["carrier"])]
        got = (r["lag1_delay"], r["lag3_delay"], r["rolling_arrivals_3"],
               r["rolling_late_aircraft_3"])
        assert all(_approx(g, w) for g, w in zip(got, want)), (r["month"], r["carrier"], got)


def test_complete_cases_keep_only_the_last_row(spark):
    rows = [_row(2016, m, c, "X01", f, d, dl, la) for m, c, f, d, dl, la in EDGE_ROWS]
    out = temporal_features(_panel(spark, rows)).collect()
    assert [(r["month"], r["carrier"]) for r in out] == [(6, "BB")]


def test_later_months_do_not_change_earlier_features(spark):
    rows = [_row(2016, m, c, "X01", f, d, dl, la) for m, c, f, d, dl, la in EDGE_ROWS]
    full = temporal_feature_table(_panel(spark, rows)).filter("month <= 3")
    cut = temporal_feature_table(_panel(spark, [r for r in rows if r[1] <= 3]))
    key = ["month", "carrier"]
    assert sorted(full.collect(), key=lambda r: (r.month, r.carrier)) == \
        sorted(cut.collect(), key=lambda r: (r.month, r.carrier))
    assert full.select(*key).count() == 6


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_sequence_lags_equal_a_single_window(spark, seed):
    rnd = random.Random(seed)
    rows = []
    for i in range(400):
        # Made-up rows: dense dates and few airports give buckets of one or two rows and
        # long runs, NULL values included.
        date = dt.date(2020, 1, 1) + dt.timedelta(days=rnd.randint(0, 40))
        airport = rnd.choice(["A", "B", "C", None])
        value = rnd.choice([None, rnd.random()])
        rows.append((date, airport, f"c{i:04d}", value))
    df = spark.createDataFrame(rows, "d date, airport string, rest string, v double")
    got = sequence_lags(df, ["d", "airport", "rest"], ["v"], 3)
    w = Window.orderBy(F.col("d").asc_nulls_first(), F.col("airport").asc_nulls_first(), "rest")
    want = df.select("rest", *[F.lag("v", k).over(w).alias(f"_lag{k}_v") for k in (1, 2, 3)])
    a = sorted(got.select("rest", "_lag1_v", "_lag2_v", "_lag3_v").collect())
    b = sorted(want.collect())
    assert a == b


@pytest.mark.parametrize("seed", [4, 5])
def test_partitioned_sequence_lags_equal_a_window_per_group(spark, seed):
    rnd = random.Random(seed)
    rows = []
    for i in range(500):
        # Made-up rows: one hot group holds most rows; dates repeat and values may be NULL.
        group = "hot" if rnd.random() < 0.7 else rnd.choice(["g1", "g2", None])
        date = dt.date(2020, 1, 1) + dt.timedelta(days=rnd.randint(0, 20))
        rows.append((group, date, rnd.choice(["a", "b", "c"]), f"r{i:04d}",
                     rnd.choice([None, rnd.random()])))
    df = spark.createDataFrame(rows, "g string, d date, c string, rest string, v double")
    got = sequence_lags(df, ["d", "c", "rest"], ["v"], 3, partition=["g"])
    w = Window.partitionBy("g").orderBy(F.col("d").asc_nulls_first(),
                                        F.col("c").asc_nulls_first(), "rest")
    want = df.select("rest", *[F.lag("v", k).over(w).alias(f"_lag{k}_v") for k in (1, 2, 3)])
    assert sorted(got.select("rest", "_lag1_v", "_lag2_v", "_lag3_v").collect()) == \
        sorted(want.collect())
