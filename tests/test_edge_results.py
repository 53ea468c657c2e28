"""Hand-worked results where rounding, missing rows or repeats could mislead (all rows made up)."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tarmac.operators.holdout import year_holdout
from tarmac.operators.profile import (approx_route_cardinality, correlation_matrix,
                                      volume_delay_sample)
from tarmac.sources import read_arrivals_csv


def _correlation(spark, rows):
    df = spark.createDataFrame(rows, "x double, y double")
    return correlation_matrix(df, ["x", "y"]).first()


def test_correlation_of_constant_few_and_far_off_values(spark):
    assert _correlation(spark, [(0.1, 1.0), (0.1, 2.0), (0.1, 4.0)]).corr is None
    assert _correlation(spark, [(1.0, 2.0), (3.0, None), (None, 5.0)]).corr is None
    none = _correlation(spark, [(1.0, None), (2.0, None), (None, 1.0)])
    assert (none.corr, none.n_rows) == (None, 0)
    far = _correlation(spark, [(1e7 + i / 10, float(i)) for i in range(50)])
    assert far.corr == pytest.approx(1.0)


def test_holdout_needs_three_full_years_whatever_is_selected(spark):
    full = [(y, m) for y in (2001, 2002) for m in range(1, 13)]
    for rows in ([], full):
        df = spark.createDataFrame(rows, "year int, month int")
        with pytest.raises(Exception, match="3 full years"):
            year_holdout(df).select("year").collect()


def test_sample_draws_equal_rows_apart(spark):
    rows = [(i // 2, float(i // 2), 1.0) for i in range(2000)]
    df = spark.createDataFrame(rows, "id int, arr_flights double, arr_del15 double")
    drawn = volume_delay_sample(df, 1000)
    assert drawn.count() == 1000
    assert 650 < drawn.distinct().count() < 850  # 750 expected; pairs drawn together give 500


def test_few_routes_are_counted_exactly(spark):
    df = spark.range(99).select(F.lit(2001).alias("year"), F.lit("AA").alias("carrier"),
                                F.col("id").cast("string").alias("airport"))
    assert tuple(approx_route_cardinality(df.union(df)).first()) == (2001, 99, 99)


def test_csv_files_may_order_their_columns_differently(spark, tmp_path):
    (tmp_path / "a.csv").write_text("year,month,carrier,arr_flights\n2001,1,AA,5.0\n")
    (tmp_path / "b.csv").write_text("carrier,arr_flights,month,year\nBB,7.0,2,2002\n")
    rows = read_arrivals_csv(spark, str(tmp_path)).select("year", "month", "carrier", "arr_flights")
    assert sorted(map(tuple, rows.collect())) == [(2001, 1, "AA", 5.0), (2002, 2, "BB", 7.0)]
