"""Publication history, adjusted comparisons and column-driven features on hand-worked rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tarmac.config import TEMPORAL_COLS
from tarmac.operators.adjusted import carrier_mix_adjusted_rate, delay_change_drivers
from tarmac.operators.names import carrier_rename_history
from tarmac.operators.prepare import prepare_panel
from tarmac.operators.publication import point_in_time_lags
from tarmac.operators.temporal import history_features, temporal_feature_table
from tarmac.sources import read_arrivals, read_releases

ROW = "carrier string, airport string, year int, month int, arr_flights double, arr_del15 double"


def test_later_files_change_no_known_value(spark):
    # Made-up files: 1 and 2 are monthly, 3 restates January in mid-March, 4 exactly at a month's start.
    releases = spark.createDataFrame(
        [(i, dt.datetime(2019, m, d)) for i, m, d in [(1, 2, 10), (2, 3, 10), (3, 3, 15), (4, 5, 1)]],
        "release_id long, published_at timestamp_ntz")
    panel = spark.createDataFrame(
        [("AA", "X", 2019, 1, 0.1, 1), ("AA", "X", 2019, 2, 0.2, 2), ("AA", "X", 2019, 1, 0.5, 3),
         ("AA", "X", 2019, 4, 0.4, 4), ("AA", "X", 2019, 5, 0.6, 4), ("AA", "X", 2019, 6, 0.7, 4),
         ("AA", "X", 2019, 6, 0.7, 4), ("AA", "X", 2019, 3, 0.9, 99)],
        "carrier string, airport string, year int, month int, delay_rate double, release_id long")
    cols = ["month", "delay_rate", "known_months", "months_behind", "known1_delay", "known2_delay", "known3_delay"]
    found = {r[0]: tuple(r)[1:] for r in point_in_time_lags(panel, releases).select(*cols).collect()}
    assert found == {
        1: (0.5, 0, None, None, None, None), 2: (0.2, 0, None, None, None, None),
        4: (0.4, 2, 2, 0.2, 0.5, None), 5: (0.6, 2, 3, 0.2, 0.5, None),
        6: (0.7, 4, 1, 0.6, 0.4, 0.2)}
    early = point_in_time_lags(panel.filter("release_id < 4"), releases).filter("month = 2").select(*cols)
    assert tuple(early.first())[1:] == found[2]


def test_carriers_on_equal_terms(spark):
    rows = spark.createDataFrame(
        [("A", "X", 2019, 1, 100.0, 30.0), ("B", "X", 2019, 1, 100.0, 10.0), ("C", "Y", 2019, 1, 50.0, 5.0),
         ("D", "Z", 2019, 1, 50.0, 0.0), ("A", "X", 2019, None, 9.0, 9.0), ("A", "X", 2019, 2, 9.0, None)], ROW)
    found = {r.carrier: (r.expected_delayed, r.ratio) for r in carrier_mix_adjusted_rate(rows).collect()}
    assert found == {"A": (20.0, 1.5), "B": (20.0, 0.5), "C": (5.0, 1.0), "D": (0.0, None)}


def test_effects_add_up_to_the_change(spark, root):
    rows = delay_change_drivers(read_arrivals(spark, f"{root}/sf0.001"))
    effects = sum(F.sum(c) for c in ("rate_effect", "mix_effect", "start_effect", "end_effect"))
    gap = (rows.groupBy("year", "month").agg(effects.alias("all"), F.max("rate_change").alias("change"))
           .agg(F.max(F.abs(F.col("all") - F.col("change"))), F.count(F.lit(1))).first())
    assert gap[0] < 1e-12 and gap[1] > 50


def test_spelling_makes_no_new_name(spark):
    rows = spark.createDataFrame(
        [("A", "Aéro ", 2019, 2), ("A", "AÉRO", 2018, 1), ("A", " aéro", 2019, None), ("B", None, 2019, 1)],
        "carrier string, carrier_name string, year int, month int")
    assert {tuple(r) for r in carrier_rename_history(rows).collect()} == {
        ("A", "aéro", dt.date(2018, 1, 1), dt.date(2019, 2, 1)), ("A", " aéro", None, None)}


@pytest.mark.parametrize("dropped", [[], ["carrier"], ["airport"], ["airport", "carrier"]])
def test_features_follow_the_columns_present(spark, root, dropped):
    panel = prepare_panel(read_arrivals(spark, f"{root}/sf0.001")).dropDuplicates(["year", "month", "carrier", "airport"])
    # The order of equal dates follows the columns that are left, so these make it unique.
    keyed = panel.withColumn("release_id", F.xxhash64("carrier", "airport", "flight_date"))
    got = history_features(keyed.drop(*dropped).withColumnRenamed("flight_date", "date"))
    assert set(TEMPORAL_COLS) <= set(got.columns) and got.count() == keyed.count()
    if not dropped:
        want = temporal_feature_table(keyed).select("release_id", *TEMPORAL_COLS)
        assert got.select("release_id", *TEMPORAL_COLS).exceptAll(want).isEmpty()
    else:
        group = "airport" if "airport" not in dropped else None
        order = ["date"] + [c for c in ("carrier",) if c not in dropped and group is None] + ["release_id"]
        rows = got.select(*([group] if group else []), *order, "delay_rate", "lag1_delay", "lag3_delay").toPandas()
        rows = rows.sort_values(([group] if group else []) + order)
        series = rows.groupby(group)["delay_rate"] if group else rows["delay_rate"]
        for k in (1, 3):
            want = series.shift(k)
            assert ((rows[f"lag{k}_delay"] == want) | (rows[f"lag{k}_delay"].isna() & want.isna())).all()
