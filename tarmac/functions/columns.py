"""Scalar column expressions.

Everything here is a built-in Spark expression, so it stays inside whole-stage codegen.
Divisions use ``try_divide``-like guards: a zero or missing divisor gives NULL rather than
an error (ANSI mode) or an infinity.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tarmac.config import PEAK_MONTHS


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio(num: str | Column, den: str | Column) -> Column:
    """``num / den``; NULL when either side is NULL or the divisor is 0."""
    d = _col(den)
    return F.when(d != 0, _col(num) / d)


def row_delay_rate(delayed: str = "arr_del15", flights: str = "arr_flights") -> Column:
    """Row-level share of arrivals 15+ minutes late."""
    return ratio(delayed, flights)


def month_start(year: str = "year", month: str = "month") -> Column:
    """First day of the reporting month; NULL for a missing or impossible month."""
    m = _col(month)
    return F.when(m.between(1, 12), F.make_date(_col(year), m, F.lit(1)))


def _month_angle(month: str | Column) -> Column:
    # Evaluated as ((2 · π) · month) / 12, the order the reference SQL uses too.
    return F.lit(2.0) * F.pi() * _col(month) / F.lit(12.0)


def cyclic_month_sin(month: str = "month") -> Column:
    """``sin(2π·month/12)``, month 1-based."""
    return F.sin(_month_angle(month))


def cyclic_month_cos(month: str = "month") -> Column:
    """``cos(2π·month/12)``, month 1-based."""
    return F.cos(_month_angle(month))


def peak_season_flag(month: str = "month") -> Column:
    """1 in a peak month, otherwise 0 (a missing month counts as off-peak)."""
    return F.coalesce(_col(month).isin(PEAK_MONTHS).cast("int"), F.lit(0))
