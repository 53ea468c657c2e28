"""Jobs without a fixed answer, checked against brute force on the test tables."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pytest

from tarmac.plans import jobs
from tarmac.sources import read_arrivals


@pytest.fixture(scope="module")
def raw_pdf(root):
    return pd.read_parquet(os.path.join(root, "sf0.01", "arrival_stats.parquet"))


def test_approx_quantiles_stay_within_rank_error(spark, root, raw_pdf):
    got = jobs.approx_delay_rate_quantiles(spark, os.path.join(root, "sf0.01")).toPandas()
    df = raw_pdf[raw_pdf.arr_flights.notna() & (raw_pdf.arr_flights != 0)
                 & raw_pdf.arr_del15.notna()]
    rates = (df.arr_del15 / df.arr_flights).groupby(df.carrier)
    assert len(got) == rates.ngroups
    for row in got.itertuples():
        values = np.sort(rates.get_group(row.carrier).to_numpy())
        n = values.size
        assert row.n_rows == n
        for phi, q in [(0.25, row.q25), (0.5, row.q50), (0.75, row.q75), (0.9, row.q90)]:
            assert q in values
            lo = np.searchsorted(values, q, side="left") + 1
            hi = np.searchsorted(values, q, side="right")
            # Some rank held by q lies within the allowed error of phi * n.
            assert lo - 0.01 * n - 1 <= phi * n <= hi + 0.01 * n + 1
        assert row.q25 <= row.q50 <= row.q75 <= row.q90


def test_route_cardinality_is_close_and_exact_when_small(spark, root, raw_pdf):
    got = jobs.approx_route_cardinality(spark, os.path.join(root, "sf0.01")).toPandas()
    exact = raw_pdf.groupby("year").apply(
        lambda g: pd.Series({"routes": len(g[["carrier", "airport"]].drop_duplicates()),
                             "airports": g.airport.nunique()}), include_groups=False)
    for row in got.itertuples():
        for col in ("routes", "airports"):
            want = exact.loc[row.year, col]
            est = getattr(row, col)
            assert est == want if want < 100 else abs(est - want) <= 0.05 * want


def test_sample_laws(spark, root, raw_pdf):
    data_dir = os.path.join(root, "odd")
    a = jobs.volume_delay_sample(spark, data_dir).toPandas()
    b = jobs.volume_delay_sample(spark, data_dir).toPandas()
    eligible = pd.read_parquet(os.path.join(data_dir, "arrival_stats.parquet"))
    eligible = eligible[eligible.arr_flights.notna() & eligible.arr_del15.notna()]
    assert len(a) == min(3000, len(eligible))
    key = list(a.columns)
    pick = a.astype(str).value_counts(subset=key)
    pool = eligible.astype(str).value_counts(subset=key)
    assert all(pool.get(k, 0) >= v for k, v in pick.items())
    assert a.astype(str).sort_values(key).values.tolist() == \
        b.astype(str).sort_values(key).values.tolist()


def test_table_shape(spark, root):
    data_dir = os.path.join(root, "sf0.01")
    got = jobs.table_shape(spark, data_dir).orderBy("position").collect()
    raw = read_arrivals(spark, data_dir)
    assert [r.column_name for r in got] == raw.columns
    assert {r.row_count for r in got} == {raw.count()}
    assert [r.data_type for r in got][:3] == ["int", "int", "string"]


def test_route_gaps_match_brute_force(spark, root, raw_pdf):
    got = jobs.route_gaps(spark, os.path.join(root, "sf0.01")).toPandas()
    df = raw_pdf[raw_pdf.month.between(1, 12)]
    p = (df.year * 12 + df.month - 1).astype(int)
    periods = pd.DataFrame({"carrier": df.carrier, "airport": df.airport, "p": p}) \
        .drop_duplicates().sort_values("p")
    assert len(got) == periods.groupby(["carrier", "airport"]).ngroups
    want = {}
    for (c, a), g in periods.groupby(["carrier", "airport"]):
        ps = g.p.to_numpy()
        gaps = np.diff(ps) - 1
        want[(c, a)] = (len(ps), int(ps[-1] - ps[0] + 1 - len(ps)),
                        int(gaps.max()) if gaps.size else 0)
    for r in got.itertuples():
        assert (r.months_reported, r.months_skipped, r.longest_gap) == want[(r.carrier, r.airport)]


def test_revision_impact_counts(spark, root):
    data_dir = os.path.join(root, "sf0.01")
    got = jobs.revision_impact(spark, data_dir).toPandas()
    rel = pd.read_parquet(os.path.join(data_dir, "releases.parquet"))
    assert len(got) == (rel.kind == "revision").sum()
    assert (got.keys_changed <= got.keys_restated).all()
    assert (got.keys_restated <= got.rows).all()
