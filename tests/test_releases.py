"""The current panel and its features stay right however releases arrive."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tarmac.operators.history import PanelHistory
from tarmac.operators.prepare import audit_panel, prepare_panel
from tarmac.operators.quality import validate_rows, write_validated
from tarmac.operators.revisions import revision_impact
from tarmac.operators.sequence import number_rows
from tarmac.session import ensure_checkpoint_dir, scratch_path
from tarmac.sources import ARRIVAL_SCHEMA


def _row(month, carrier, airport, flights, release, year=2016):
    # A made-up row for the test; all other measures are 1.0.
    base = dict.fromkeys(ARRIVAL_SCHEMA.names, 1.0)
    base.update(year=year, month=month, carrier=carrier, carrier_name="Air", airport=airport,
                airport_name="Field", arr_flights=flights, release_id=release)
    return tuple(base[c] for c in ARRIVAL_SCHEMA.names)


ROWS = [_row(1, "AA", "X", 10.0, 1), _row(1, "BB", "X", 20.0, 1), _row(2, "AA", "X", 30.0, 2),
        _row(1, "AA", "X", 11.0, 3), _row(1, "AA", "X", 11.0, 3), _row(None, "AA", "X", 5.0, 3),
        _row(2, "AA", "X", 31.0, 4)]


def _arrivals(spark, rows=ROWS):
    return spark.createDataFrame(rows, ARRIVAL_SCHEMA)


def _releases(spark, ids=(1, 2, 3, 4)):
    return spark.createDataFrame([(i, dt.datetime(2020, i, 1)) for i in ids],
                                 "release_id long, published_at timestamp_ntz")


def _found(panel):
    return sorted((r.month, r.carrier, r.arr_flights, r.release_id) for r in panel.collect())


def test_all_but_one_copy_is_marked(spark):
    rows = _arrivals(spark, [_row(1, "AA", "X", 10.0, 1)] * 3 + [_row(2, "AA", "X", 10.0, 1)])
    found = validate_rows(rows, spark.createDataFrame([("AA",)], "carrier string"),
                          spark.createDataFrame([("X",)], "airport string"))
    marked = [(r.month, "repeated_row" in r.reasons) for r in found.collect()]
    assert sorted(marked) == [(1, False), (1, True), (1, True), (2, False)]


def test_audit_fails_on_a_late_row_whatever_is_selected(spark):
    rows = _arrivals(spark, [_row(1, "AA", "X", 10.0, 1), _row(4, "AA", "X", 10.0, 1, year=2020)])
    assert audit_panel(rows, prepare_panel(rows)).count() == 2
    late = prepare_panel(rows, cutoff=dt.date(2021, 1, 1))
    with pytest.raises(Exception, match="a kept date is on or after"):
        audit_panel(rows, late).select("year").collect()


def test_row_numbers_follow_the_whole_order(spark):
    df = spark.range(1000).select((F.col("id") * 7919 % 1000).alias("v")).repartition(5)
    assert all(r.place == 1000 - r.v for r in number_rows(df, [F.desc("v")], "place").collect())
    assert number_rows(df.limit(0), [F.desc("v")], "place").isEmpty()


def test_revision_impact_by_hand(spark):
    log = _releases(spark).withColumns({
        "kind": F.when(F.col("release_id") > 2, "revision").otherwise("initial"),
        "file_name": F.concat(F.lit("file-"), F.col("release_id"))})
    got = {r.release_id: r for r in revision_impact(_arrivals(spark), log).collect()}
    assert sorted(got) == [3, 4]
    assert (got[3].rows, got[3].keys_restated, got[3].keys_changed) == (2, 1, 1)
    assert (got[3].rate_before, got[3].rate_after) == pytest.approx((1 / 10, 1 / 11))
    assert (got[4].rate_before, got[4].rate_after) == pytest.approx((1 / 30, 1 / 31))


def _checkpoints(spark):
    """Serialised copies of whole tables, which take several times their Parquet size."""
    return {name for name in os.listdir(ensure_checkpoint_dir(spark).removeprefix("file:")) if name.startswith("rdd-")}


def test_history_keeps_statements_as_they_came(spark):
    before = _checkpoints(spark)
    history = PanelHistory(spark, scratch_path(spark, "statements"))
    history.add(_arrivals(spark), _releases(spark), "all")
    assert spark.read.parquet(f"{history.root}/statements").count() == 6
    assert history.table().filter("month = 1 AND carrier = 'AA'").count() == 2
    assert _checkpoints(spark) == before


def test_validated_rows_are_written_without_a_serialised_copy(spark):
    places = spark.createDataFrame([("AA", "X")], "carrier string, airport string")
    before = _checkpoints(spark)
    found = write_validated(validate_rows(_arrivals(spark), places, places), scratch_path(spark, "validated"))
    assert found == {"invalid_month": 1, "repeated_row": 1, "unknown_carrier": 1, "cause_count_gap": 7}
    assert _checkpoints(spark) == before
