"""Lag, prior-row mean and interaction features of the panel.

Lags count rows, not months: after a gap, ``lag1_delay`` is the last month observed.
The prior-row means group by airport alone over rows ordered by date and carrier, so at a
shared airport the three rows before a row are mostly other carriers of the same month.

Per-route and per-airport features use plain windows (one shuffle by airport): carriers and
months are few, so an airport's rows have a bound however much the table grows. The sequence of
the whole panel has none and is cut into ranges (``sequence_lags``).

``history_features`` takes its date column and its grouping from the columns a panel has.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from tarmac.config import LAGS, MEASURE_COLS, ROLLING_ROWS, TEMPORAL_COLS
from tarmac.operators.prepare import add_ratio_features, drop_invalid_dates, resolve_date
from tarmac.operators.sequence import sequence_lags

# Rows tied on every sort key (one key published twice in a release) are ordered by their
# figures, so results never depend on how Spark happens to read the files.
TIE_BREAK = list(MEASURE_COLS)

ROLLING_SOURCES = [
    ("rolling_arrivals_3", "arr_flights"),
    ("rolling_late_aircraft_3", "late_aircraft_share"),
    ("rolling_cancel_rate_3", "cancel_rate"),
]

LAG_OUTPUT_COLS = ["year", "month", "carrier", "airport", "release_id", "delay_rate",
                   "lag1_delay", "lag2_delay", "lag3_delay"]
ROLLING_OUTPUT_COLS = ["year", "month", "carrier", "airport", "release_id",
                       "rolling_arrivals_3", "rolling_late_aircraft_3", "rolling_cancel_rate_3"]


def _prior_mean(col: str, frame) -> F.Column:
    # Mean of the frame's values only when it holds ROLLING_ROWS rows, all non-NULL.
    return F.when(F.count(col).over(frame) == ROLLING_ROWS, F.avg(col).over(frame))


def _window_airport_means(panel: DataFrame, tie: list[str]) -> DataFrame:
    frame = (Window.partitionBy("airport")
             .orderBy("flight_date", "carrier", "release_id", *TIE_BREAK, *tie)
             .rowsBetween(-ROLLING_ROWS, -1))
    return panel.withColumns({out: _prior_mean(src, frame) for out, src in ROLLING_SOURCES})


def _window_route_lags(panel: DataFrame, rate: str, tie: list[str]) -> DataFrame:
    w = Window.partitionBy("airport", "carrier").orderBy("flight_date", "release_id",
                                                          *TIE_BREAK, *tie)
    return panel.withColumns({f"lag{k}_delay": F.lag(rate, k).over(w) for k in LAGS})


def add_interactions(df: DataFrame) -> DataFrame:
    """Traffic times weather share and traffic times peak-season flag."""
    return df.withColumns({
        "traffic_weather_interaction": F.col("arr_flights") * F.col("weather_share"),
        "traffic_peak_interaction": F.col("arr_flights") * F.col("is_peak_season"),
    })


def temporal_feature_table(panel: DataFrame) -> DataFrame:
    """All temporal features, before the complete-case filter.

    The airport window's hash partitioning on ``airport`` also serves the route window, so
    the panel is shuffled once.
    """
    # Exact repeats tie on every column; one id per row, fixed before the shuffle, puts
    # them in the same relative order in both windows.
    rows = panel.withColumn("_row", F.monotonically_increasing_id())
    with_means = _window_airport_means(rows, ["_row"])
    out = add_interactions(_window_route_lags(with_means, "delay_rate", ["_row"]))
    return out.select(*panel.columns, *TEMPORAL_COLS)


def temporal_features(panel: DataFrame, observation: Observation | None = None) -> DataFrame:
    """The model feature table: temporal features, then only rows without any NULL.

    Windows run before the filter, so dropped rows still count as earlier rows. Pass an
    ``Observation`` to have the row counts before and after reported by the same job
    that writes or collects the result.
    """
    return complete_rows(temporal_feature_table(panel), observation)


def airport_lags(panel: DataFrame) -> DataFrame:
    """Lagged delay rates per airport across its carriers (panel without a carrier key)."""
    w = Window.partitionBy("airport").orderBy("flight_date", "carrier", "release_id", *TIE_BREAK)
    return panel.withColumns({f"lag{k}_delay": F.lag("delay_rate", k).over(w)
                              for k in LAGS}).select(LAG_OUTPUT_COLS)


_GLOBAL_ORDER = ["flight_date", "airport", "carrier", "release_id", *TIE_BREAK]


def _sequence_means(lagged: DataFrame) -> dict[str, Column]:
    """Means over the preceding rows from their lags; NULL unless all values exist."""
    out = {}
    for name, src in ROLLING_SOURCES:
        # Adding a missing value gives NULL.
        total = sum((F.col(f"_lag{k}_{src}") for k in range(ROLLING_ROWS, 0, -1)), F.lit(0.0))
        out[name] = total / F.lit(float(ROLLING_ROWS))
    return out


def global_lags(panel: DataFrame) -> DataFrame:
    """Lagged delay rates over the whole panel ordered by date, airport, carrier, release."""
    lagged = sequence_lags(panel, order=_GLOBAL_ORDER, value_cols=["delay_rate"], max_lag=max(LAGS))
    return lagged.withColumns({f"lag{k}_delay": F.col(f"_lag{k}_delay_rate")
                               for k in LAGS}).select(LAG_OUTPUT_COLS)


def global_rolling_means(panel: DataFrame) -> DataFrame:
    """Means of the three preceding rows of the whole-panel sequence."""
    sources = [src for _, src in ROLLING_SOURCES]
    lagged = sequence_lags(panel, _GLOBAL_ORDER, sources, ROLLING_ROWS)
    return lagged.withColumns(_sequence_means(lagged)).select(ROLLING_OUTPUT_COLS)


def history_features(panel: DataFrame) -> DataFrame:
    """Lags, prior-row means and interactions of any monthly panel, by the columns that it has.

    The date is taken from ``date``, else from ``flight_date``, else from year and month; rows without
    a valid one are dropped. Lags follow a carrier at an airport, or the whole airport if there is no
    ``carrier`` column; means follow the airport. Without an ``airport`` column both follow the whole
    table. Rows are ordered by date, then airport and carrier. Nothing is dropped for missing values.
    """
    dated = drop_invalid_dates(resolve_date(panel))
    groups = [c for c in ("airport", "carrier") if c in panel.columns]
    ties = [c for c in ("release_id", *TIE_BREAK) if c in panel.columns]
    if "airport" not in groups:
        sources = ["delay_rate", *[src for _, src in ROLLING_SOURCES]]
        lagged = sequence_lags(dated, ["flight_date", *groups, *ties], sources, max(*LAGS, ROLLING_ROWS))
        lags = {f"lag{k}_delay": F.col(f"_lag{k}_delay_rate") for k in LAGS}
        found = lagged.withColumns(lags | _sequence_means(lagged))
    else:
        rows = dated.withColumn("_row", F.monotonically_increasing_id())
        route = Window.partitionBy(*groups).orderBy("flight_date", *ties, "_row")
        before = (Window.partitionBy("airport").orderBy("flight_date", *groups[1:], *ties, "_row")
                  .rowsBetween(-ROLLING_ROWS, -1))
        found = (rows.withColumns({out: _prior_mean(src, before) for out, src in ROLLING_SOURCES})
                 .withColumns({f"lag{k}_delay": F.lag("delay_rate", k).over(route) for k in LAGS}))
    return add_interactions(found).select(*dated.columns, *TEMPORAL_COLS)


AIRPORT_MONTH_COLS = ["airport", "flight_date", "arr_flights", "delay_rate", *TEMPORAL_COLS]


def airport_months(panel: DataFrame) -> DataFrame:
    """The panel without carriers: measures summed per airport and month, with their ratios."""
    sums = panel.groupBy("airport", "year", "month").agg(*[F.sum(c).alias(c) for c in MEASURE_COLS])
    return add_ratio_features(sums)


def complete_rows(df: DataFrame, observation: Observation | None = None) -> DataFrame:
    """Rows without a NULL; an ``Observation`` gets the number of rows before and after, and of columns."""
    if observation is not None:
        complete = reduce(and_, [F.col(c).isNotNull() for c in df.columns])
        df = df.observe(observation, F.count(F.lit(1)).alias("rows_before"),
                        F.count_if(complete).alias("rows_after"), F.lit(len(df.columns)).alias("columns"))
    return df.dropna(how="any")


def airport_month_features(panel: DataFrame, observation: Observation | None = None) -> DataFrame:
    """History features of whole airports: one row per airport and month without missing values."""
    return complete_rows(history_features(airport_months(panel)).select(*AIRPORT_MONTH_COLS), observation)


# Reference SQL over the raw table registered as ``arrival_stats``; ``{panel}`` is the
# cleaned panel query.
def _panel_sql() -> str:
    from tarmac.operators.prepare import PREPARE_PANEL_SQL
    return PREPARE_PANEL_SQL


_TB = ", ".join(f"{c} NULLS FIRST" for c in TIE_BREAK)

TEMPORAL_FEATURES_SQL = f"""
WITH p AS MATERIALIZED (SELECT *, ROW_NUMBER() OVER () AS _row FROM ({_panel_sql()})),
f AS (
  SELECT p.*,
    LAG(delay_rate, 1) OVER r AS lag1_delay,
    LAG(delay_rate, 2) OVER r AS lag2_delay,
    LAG(delay_rate, 3) OVER r AS lag3_delay,
    CASE WHEN COUNT(arr_flights) OVER a = 3 THEN AVG(arr_flights) OVER a END AS rolling_arrivals_3,
    CASE WHEN COUNT(late_aircraft_share) OVER a = 3 THEN AVG(late_aircraft_share) OVER a END
      AS rolling_late_aircraft_3,
    CASE WHEN COUNT(cancel_rate) OVER a = 3 THEN AVG(cancel_rate) OVER a END AS rolling_cancel_rate_3,
    arr_flights * weather_share AS traffic_weather_interaction,
    arr_flights * is_peak_season AS traffic_peak_interaction
  FROM p
  WINDOW r AS (PARTITION BY airport, carrier ORDER BY flight_date, release_id, {_TB}, _row),
         a AS (PARTITION BY airport ORDER BY flight_date, carrier, release_id, {_TB}, _row
               ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING))
SELECT * EXCLUDE (_row) FROM f WHERE COLUMNS(*) IS NOT NULL
"""

AIRPORT_LAGS_SQL = f"""
WITH p AS ({_panel_sql()})
SELECT year, month, carrier, airport, release_id, delay_rate,
  LAG(delay_rate, 1) OVER w AS lag1_delay, LAG(delay_rate, 2) OVER w AS lag2_delay,
  LAG(delay_rate, 3) OVER w AS lag3_delay
FROM p WINDOW w AS (PARTITION BY airport ORDER BY flight_date, carrier, release_id, {_TB})
"""

GLOBAL_LAGS_SQL = f"""
WITH p AS ({_panel_sql()})
SELECT year, month, carrier, airport, release_id, delay_rate,
  LAG(delay_rate, 1) OVER w AS lag1_delay, LAG(delay_rate, 2) OVER w AS lag2_delay,
  LAG(delay_rate, 3) OVER w AS lag3_delay
FROM p WINDOW w AS (ORDER BY flight_date NULLS FIRST, airport NULLS FIRST, carrier NULLS FIRST,
                    release_id NULLS FIRST, {_TB})
"""

GLOBAL_ROLLING_MEANS_SQL = f"""
WITH p AS ({_panel_sql()})
SELECT year, month, carrier, airport, release_id,
  CASE WHEN COUNT(arr_flights) OVER w = 3 THEN AVG(arr_flights) OVER w END AS rolling_arrivals_3,
  CASE WHEN COUNT(late_aircraft_share) OVER w = 3 THEN AVG(late_aircraft_share) OVER w END
    AS rolling_late_aircraft_3,
  CASE WHEN COUNT(cancel_rate) OVER w = 3 THEN AVG(cancel_rate) OVER w END AS rolling_cancel_rate_3
FROM p WINDOW w AS (ORDER BY flight_date NULLS FIRST, airport NULLS FIRST, carrier NULLS FIRST,
                    release_id NULLS FIRST, {_TB} ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING)
"""

AIRPORT_MONTH_FEATURES_SQL = f"""
WITH m AS (
  SELECT airport, flight_date, month, SUM(arr_flights) AS arr_flights, SUM(arr_del15) AS arr_del15,
         SUM(arr_cancelled) AS arr_cancelled, SUM(arr_delay) AS arr_delay, SUM(weather_delay) AS weather_delay,
         SUM(late_aircraft_delay) AS late_aircraft_delay
  FROM ({_panel_sql()}) GROUP BY ALL),
r AS (
  SELECT airport, flight_date, arr_flights, arr_del15 / arr_flights AS delay_rate,
         arr_cancelled / arr_flights AS cancel_rate,
         CASE WHEN arr_delay <> 0 THEN weather_delay / arr_delay END AS weather_share,
         CASE WHEN arr_delay <> 0 THEN late_aircraft_delay / arr_delay END AS late_aircraft_share,
         CASE WHEN month IN (6, 7, 8, 12) THEN 1 ELSE 0 END AS peak
  FROM m),
f AS (
  SELECT airport, flight_date, arr_flights, delay_rate,
    LAG(delay_rate, 1) OVER a AS lag1_delay, LAG(delay_rate, 2) OVER a AS lag2_delay,
    LAG(delay_rate, 3) OVER a AS lag3_delay,
    CASE WHEN COUNT(arr_flights) OVER b = 3 THEN AVG(arr_flights) OVER b END AS rolling_arrivals_3,
    CASE WHEN COUNT(late_aircraft_share) OVER b = 3 THEN AVG(late_aircraft_share) OVER b END
      AS rolling_late_aircraft_3,
    CASE WHEN COUNT(cancel_rate) OVER b = 3 THEN AVG(cancel_rate) OVER b END AS rolling_cancel_rate_3,
    arr_flights * weather_share AS traffic_weather_interaction,
    arr_flights * peak AS traffic_peak_interaction
  FROM r WINDOW a AS (PARTITION BY airport ORDER BY flight_date),
                b AS (PARTITION BY airport ORDER BY flight_date ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING))
SELECT * FROM f WHERE COLUMNS(*) IS NOT NULL
"""
