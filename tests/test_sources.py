"""Readers: CSV release files matched to the schema by header, and date resolution."""

from __future__ import annotations

import os

import pandas as pd
import pytest

from tarmac.operators.prepare import drop_invalid_dates, resolve_date
from tarmac.sources import read_arrivals, read_arrivals_csv
from tests.compare import assert_same


def test_csv_columns_follow_the_header(spark, root, tmp_path):
    data_dir = os.path.join(root, "sf0.001")
    pdf = pd.read_parquet(os.path.join(data_dir, "arrival_stats.parquet"))
    shuffled = pdf[list(reversed(pdf.columns))]
    folder = tmp_path / "releases"
    folder.mkdir()
    half = len(shuffled) // 2
    shuffled.iloc[:half].to_csv(folder / "a.csv", index=False)
    shuffled.iloc[half:].to_csv(folder / "b.csv", index=False)
    got = read_arrivals_csv(spark, str(folder))
    assert got.columns == read_arrivals(spark, data_dir).columns
    assert_same(got, read_arrivals(spark, data_dir).toPandas())


def test_folder_without_csv_is_an_error(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_arrivals_csv(spark, str(tmp_path))


def test_resolve_date_prefers_a_date_column(spark):
    df = spark.createDataFrame([("2020-02-29", 2020, 2), ("2020-03-01", 2020, 3),
                                ("junk", 2020, 4), (None, 2020, 5)],
                               "date string, year int, month int")
    dates = resolve_date(df)
    assert [str(r.flight_date) for r in dates.collect()] == \
        ["2020-02-29", "2020-03-01", "None", "None"]
    assert drop_invalid_dates(dates).count() == 2
    built = resolve_date(df.drop("date"))
    assert [str(r.flight_date) for r in built.collect()][:2] == ["2020-02-01", "2020-03-01"]


# Made-up names with everything that a field may hold.
NAMES = ['The ""Big"" Air, Inc'.replace('""', '"'), " lead and trail ", "two\nlines", "a\r\nb", "São Paulo", "NULL", "NaN",
         "NA", "\\N", "'", '"', "tab\t", "back\\slash\\", "#1"]


def test_text_fields_survive(spark, tmp_path):
    import csv
    orders = [["year", "carrier_name", "arr_flights", "release_id"],
              ["release_id", "arr_flights", "carrier_name", "unknown", "year"],
              ["year", "release_id", "arr_flights", "carrier_name"]]
    big = 2**60 + 1
    for i, order in enumerate(orders):
        with open(tmp_path / f"{i}.CSV", "w", newline="", encoding="utf-8") as f:
            rows = [{"year": "2019", "carrier_name": n, "arr_flights": "0.1", "release_id": str(big), "unknown": "x"}
                    for n in [*NAMES, ""]]
            csv.writer(f, lineterminator="\n" if i == 1 else "\r\n").writerows([order, *[[r[c] for c in order] for r in rows]])
    (tmp_path / "notes.txt").write_text("year\n1\n")
    (tmp_path / "empty.csv").write_text("")
    got = read_arrivals_csv(spark, f"file://{tmp_path}").collect()
    assert sorted(str(r.carrier_name) for r in got) == sorted(3 * [*NAMES, "None"])
    assert {(r.year, r.arr_flights, r.release_id, r.month) for r in got} == {(2019, 0.1, big, None)}
