"""Small worked cases: cleaning, holdout, histograms, statistics and errors."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tarmac.operators import holdout, prepare, profile, reports
from tarmac.sources import ARRIVAL_SCHEMA

COLS = [f.name for f in ARRIVAL_SCHEMA.fields]


def _raw(spark, overrides: list[dict]):
    # Made-up rows for the test: every field 1.0 unless overridden.
    rows = []
    for o in overrides:
        base = dict.fromkeys(COLS, 1.0)
        base.update(year=2016, month=1, carrier="AA", carrier_name="AA Air", airport="X01",
                    airport_name="Town, ST: Field", release_id=1)
        base.update(o)
        rows.append(tuple(base[c] for c in COLS))
    return spark.createDataFrame(rows, ARRIVAL_SCHEMA)


def test_positive_flights_only(spark):
    df = _raw(spark, [{"arr_flights": v} for v in (5.0, 0.0, -1.0, None)])
    assert [r.arr_flights for r in prepare.prepare_panel(df).collect()] == [5.0]


def test_cutoff_and_invalid_months(spark):
    df = _raw(spark, [{"year": 2020, "month": 2}, {"year": 2020, "month": 3},
                      {"year": 2020, "month": 13}, {"year": 2020, "month": None}])
    kept = prepare.prepare_panel(df).collect()
    assert [(r.year, r.month) for r in kept] == [(2020, 2)]
    counts = prepare.preparation_counts(df).first()
    assert (counts.invalid_month, counts.after_cutoff, counts.kept) == (2, 1, 1)


def test_missing_measures_become_zero(spark):
    df = _raw(spark, [{"arr_del15": None, "arr_delay": None, "carrier_delay": None}])
    r = prepare.prepare_panel(df).first()
    assert (r.arr_del15, r.arr_delay, r.delay_rate, r.carrier_share) == (0.0, 0.0, 0.0, None)


def test_category_codes_follow_training_values(spark):
    rows = []
    for year in (2014, 2015, 2016, 2017):
        for m in range(1, 13):
            carriers = ["DL", "AA", "DL", "UA"] if year < 2016 else ["UA", "B6", "AA"]
            for c in carriers:
                rows.append({"year": year, "month": m, "carrier": c})
    feats = prepare.prepare_panel(_raw(spark, rows))
    codes = {r.value: r.code for r in holdout.category_codes(feats)
             .filter(F.col("column_name") == "carrier").collect()}
    assert codes == {"AA": 0, "DL": 1, "UA": 2}
    design = holdout.holdout_frames(feats.withColumns(
        {c: F.lit(0.0) for c in ["lag1_delay", "lag2_delay", "lag3_delay", "rolling_arrivals_3",
                                 "rolling_late_aircraft_3", "rolling_cancel_rate_3",
                                 "traffic_weather_interaction", "traffic_peak_interaction"]}))
    test = {r.carrier: r.carrier_enc for r in design.filter("split = 'test'").collect()}
    assert test == {"UA": 2, "B6": -1, "AA": 0}


def test_full_years_and_error(spark):
    rows = [{"year": y, "month": m} for y in (2014, 2016, 2017) for m in range(1, 13)]
    rows += [{"year": 2015, "month": m} for m in range(1, 12)]
    split = {r.year: r.split for r in holdout.year_holdout(_raw(spark, rows)).collect()}
    assert split == {2014: "train", 2015: None, 2016: "test", 2017: "test"}
    two = [{"year": y, "month": m} for y in (2016, 2017) for m in range(1, 13)]
    with pytest.raises(PySparkException):
        holdout.year_holdout(_raw(spark, two)).collect()


def test_describe_quartiles(spark):
    df = _raw(spark, [{"arr_flights": v} for v in (1.0, 2.0, 3.0, 4.0, None)])
    r = profile.describe_numeric(df).filter("column_name = 'arr_flights'").first()
    assert (r["count"], r["mean"], r["p25"], r["p50"], r["p75"]) == (4, 2.5, 1.75, 2.5, 3.25)
    assert abs(r["std"] - 1.290994) < 1e-6


def test_duplicate_keys(spark):
    df = _raw(spark, [{"carrier": "AA"}] * 3 + [{"carrier": "BB"}])
    assert profile.duplicate_key_count(df).first().duplicate_rows == 2


def test_histograms(spark):
    df = _raw(spark, [{"arr_del15": v} for v in (0.0, 1.0, 2.0, 3.0, 4.0, None)])
    long = df.select(F.lit("x").alias("column_name"), F.col("arr_del15").alias("value"))
    rows = profile.equal_width_histogram(long, 4).orderBy("bin").collect()
    assert [r.rows for r in rows] == [1, 1, 1, 2]
    same = _raw(spark, [{"arr_del15": 5.0}, {"arr_del15": 5.0}])
    long = same.select(F.lit("x").alias("column_name"), F.col("arr_del15").alias("value"))
    rows = profile.equal_width_histogram(long, 2).orderBy("bin").collect()
    assert (rows[0].lower, rows[-1].upper, [r.rows for r in rows]) == (4.5, 5.5, [0, 2])


def test_correlation_on_pairwise_rows(spark):
    df = spark.createDataFrame([(1.0, 1.0), (2.0, None), (3.0, 2.0), (4.0, 4.0), (None, 3.0)],
                               "a double, b double")
    r = profile.correlation_matrix(df, ["a", "b"]).first()
    assert r.n_rows == 3 and abs(r.corr - 0.928571) < 1e-6


def test_pooled_and_mean_rates(spark):
    df = _raw(spark, [{"arr_flights": 10.0, "arr_del15": 1.0},
                      {"arr_flights": 90.0, "arr_del15": 45.0}])
    assert reports.yearly_delay_rate(df).first().delay_rate == pytest.approx(0.46)
    assert reports.year_month_pivot(df).first().m01 == pytest.approx(0.3)


def test_cutoff_audit_laws(spark):
    rows = [{"year": y, "month": m} for y in (2019, 2020, 2021) for m in (1, 2, 3, 12)]
    rows += [{"year": 2020, "month": None}, {"year": 2020, "month": 4, "arr_flights": 0.0}]
    audit = {r.year: r for r in prepare.cutoff_audit(_raw(spark, rows)).collect()}
    assert (audit[2019].rows, audit[2019].kept_rows) == (4, 4)
    assert (audit[2020].rows, audit[2020].kept_rows) == (4, 2)
    assert str(audit[2020].last_kept_date) == "2020-02-01"
    assert (audit[2021].kept_rows, audit[2021].last_kept_date) == (0, None)
