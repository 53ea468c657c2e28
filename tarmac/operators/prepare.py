"""Cleaning and feature preparation of the raw monthly rows.

``prepare_panel`` keeps rows with positive arrivals, a valid month and a reporting month
before the cutoff, fills missing measures with zero and adds the ratio and season
features. All steps are narrow projections and filters, so they fuse into the scan's
stage; the filter on ``year`` implied by the cutoff is pushed into the Parquet scan.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.config import CUTOFF, ZERO_FILLED_COLS
from tarmac.functions.columns import (cyclic_month_cos, cyclic_month_sin, month_start,
                                      peak_season_flag, ratio)


def add_ratio_features(df: DataFrame) -> DataFrame:
    """Delay, cancel and divert rates, cause shares of delay minutes and season features.

    Shares use ``arr_delay`` as divisor and are NULL when it is 0 or missing; there is no
    security share. ``month_sin``/``month_cos`` place the month on a circle.
    """
    return df.withColumns({
        "delay_rate": ratio("arr_del15", "arr_flights"),
        "flight_date": month_start(),
        "cancel_rate": ratio("arr_cancelled", "arr_flights"),
        "divert_rate": ratio("arr_diverted", "arr_flights"),
        "carrier_share": ratio("carrier_delay", "arr_delay"),
        "weather_share": ratio("weather_delay", "arr_delay"),
        "nas_share": ratio("nas_delay", "arr_delay"),
        "late_aircraft_share": ratio("late_aircraft_delay", "arr_delay"),
        "month_sin": cyclic_month_sin(),
        "month_cos": cyclic_month_cos(),
        "is_peak_season": peak_season_flag(),
    })


def resolve_date(df: DataFrame, out: str = "flight_date") -> DataFrame:
    """The row's period as a DATE column ``out``.

    Uses a ``date`` column when present, else ``flight_date``, parsed leniently (a value
    that is not a date becomes NULL); without either, the first day of year and month.
    """
    for name in ("date", "flight_date"):
        if name in df.columns:
            col = F.col(name)
            parsed = col.cast("date") if dict(df.dtypes)[name] in ("date", "timestamp",
                                                                  "timestamp_ntz") \
                else F.to_date(F.try_to_timestamp(col.cast("string")))
            return df.withColumn(out, parsed)
    return df.withColumn(out, month_start())


def drop_invalid_dates(df: DataFrame, date_col: str = "flight_date") -> DataFrame:
    """Rows whose resolved date is present (missing or unparseable dates dropped)."""
    return df.filter(F.col(date_col).isNotNull())


def valid_rows(df: DataFrame) -> DataFrame:
    """Rows with positive arrivals and a month in 1..12 (any period)."""
    return df.filter((F.col("arr_flights") > 0) & F.col("month").between(1, 12))


def prepare_panel(arrivals: DataFrame, cutoff: _dt.date = CUTOFF) -> DataFrame:
    """The cleaned, featured panel: one row per kept raw row, nothing deduplicated.

    Kept: ``arr_flights > 0``, ``month`` in 1..12 and the first day of the month before
    ``cutoff``. Missing values of the fourteen other measures become 0 before any ratio
    is taken.
    """
    kept = (
        valid_rows(arrivals)
        # Implied by the cutoff and pushed into the scan's row-group statistics.
        .filter(F.col("year") <= F.lit(cutoff.year))
        .filter(month_start() < F.lit(cutoff))
    )
    filled = kept.fillna(0.0, subset=ZERO_FILLED_COLS)
    return add_ratio_features(filled)


def preparation_metrics(cutoff: _dt.date = CUTOFF) -> list[Column]:
    """Counts over the raw rows that explain what ``prepare_panel`` drops.

    ``invalid_month`` counts rows with a missing or out-of-range month, whatever their
    arrivals; ``nonpositive_flights`` rows with NULL or non-positive arrivals;
    ``after_cutoff`` valid rows on or after the cutoff; ``kept`` the panel's rows.
    """
    valid_month = F.col("month").between(1, 12)
    positive = F.col("arr_flights") > 0
    date = month_start()
    return [
        F.count(F.lit(1)).alias("input_rows"),
        F.count_if(~F.coalesce(valid_month, F.lit(False))).alias("invalid_month"),
        F.count_if(~F.coalesce(positive, F.lit(False))).alias("nonpositive_flights"),
        F.count_if(F.coalesce(valid_month & positive & (date >= F.lit(cutoff)), F.lit(False)))
        .alias("after_cutoff"),
        F.count_if(F.coalesce(valid_month & positive & (date < F.lit(cutoff)), F.lit(False)))
        .alias("kept"),
    ]


def preparation_counts(arrivals: DataFrame, cutoff: _dt.date = CUTOFF) -> DataFrame:
    """One row of ``preparation_metrics``."""
    return arrivals.agg(*preparation_metrics(cutoff))


def audit_panel(arrivals: DataFrame, panel: DataFrame, cutoff: _dt.date = CUTOFF) -> DataFrame:
    """Rows and date range per year of the valid rows, and of those that ``panel`` kept.

    Valid rows have positive arrivals and a month in 1..12. The job fails while running, whatever
    columns are selected, if the panel holds a date that is not before the cutoff.
    """
    valid = (valid_rows(arrivals).withColumn("flight_date", month_start()).groupBy("year")
             .agg(F.count(F.lit(1)).alias("rows"), F.min("flight_date").alias("first_date"),
                  F.max("flight_date").alias("last_date")))
    kept = (panel.groupBy(F.col("year").alias("_year"))
            .agg(F.count(F.lit(1)).alias("kept_rows"), F.max("flight_date").alias("last_kept_date")))
    early = F.coalesce(F.col("last_kept_date") < F.lit(cutoff), F.lit(True))
    message = F.lit(f"a kept date is on or after {cutoff.isoformat()}")
    return (valid.join(kept, F.col("year").eqNullSafe(F.col("_year")), "left")
            .filter(F.assert_true(early, message).isNull())
            .select("year", "rows", F.coalesce("kept_rows", F.lit(0)).alias("kept_rows"),
                    "first_date", "last_date", "last_kept_date"))


def cutoff_audit(arrivals: DataFrame) -> DataFrame:
    """The audit of the panel that ``prepare_panel`` makes of these rows."""
    return audit_panel(arrivals, prepare_panel(arrivals))


PREPARE_PANEL_SQL = """
SELECT year, month, carrier, carrier_name, airport, airport_name, arr_flights,
       COALESCE(arr_del15, 0) AS arr_del15, COALESCE(arr_cancelled, 0) AS arr_cancelled,
       COALESCE(arr_diverted, 0) AS arr_diverted, COALESCE(carrier_ct, 0) AS carrier_ct,
       COALESCE(weather_ct, 0) AS weather_ct, COALESCE(nas_ct, 0) AS nas_ct,
       COALESCE(security_ct, 0) AS security_ct, COALESCE(late_aircraft_ct, 0) AS late_aircraft_ct,
       COALESCE(arr_delay, 0) AS arr_delay, COALESCE(carrier_delay, 0) AS carrier_delay,
       COALESCE(weather_delay, 0) AS weather_delay, COALESCE(nas_delay, 0) AS nas_delay,
       COALESCE(security_delay, 0) AS security_delay,
       COALESCE(late_aircraft_delay, 0) AS late_aircraft_delay, release_id,
       COALESCE(arr_del15, 0) / arr_flights AS delay_rate,
       make_date(year, month, 1) AS flight_date,
       COALESCE(arr_cancelled, 0) / arr_flights AS cancel_rate,
       COALESCE(arr_diverted, 0) / arr_flights AS divert_rate,
       CASE WHEN COALESCE(arr_delay, 0) <> 0 THEN COALESCE(carrier_delay, 0) / arr_delay END AS carrier_share,
       CASE WHEN COALESCE(arr_delay, 0) <> 0 THEN COALESCE(weather_delay, 0) / arr_delay END AS weather_share,
       CASE WHEN COALESCE(arr_delay, 0) <> 0 THEN COALESCE(nas_delay, 0) / arr_delay END AS nas_share,
       CASE WHEN COALESCE(arr_delay, 0) <> 0 THEN COALESCE(late_aircraft_delay, 0) / arr_delay END AS late_aircraft_share,
       sin(2.0 * pi() * month / 12.0) AS month_sin,
       cos(2.0 * pi() * month / 12.0) AS month_cos,
       CAST(CASE WHEN month IN (6, 7, 8, 12) THEN 1 ELSE 0 END AS INTEGER) AS is_peak_season
FROM arrival_stats
WHERE arr_flights > 0 AND month BETWEEN 1 AND 12 AND make_date(year, month, 1) < DATE '2020-03-01'
"""

CUTOFF_AUDIT_SQL = """
SELECT year, COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE make_date(year, month, 1) < DATE '2020-03-01') AS kept_rows,
       MIN(make_date(year, month, 1)) AS first_date,
       MAX(make_date(year, month, 1)) AS last_date,
       MAX(CASE WHEN make_date(year, month, 1) < DATE '2020-03-01' THEN make_date(year, month, 1) END) AS last_kept_date
FROM arrival_stats
WHERE arr_flights > 0 AND month BETWEEN 1 AND 12
GROUP BY year
"""
