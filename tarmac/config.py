"""Default configuration of the arrival panel: column names and modelling constants."""

from __future__ import annotations

import datetime as _dt

# Key of a panel row: one carrier at one airport in one reporting month.
KEY_COLS = ["year", "month", "carrier", "airport"]

# Identifying columns carried next to predictions and design rows.
ID_COLS = ["year", "month", "carrier", "airport", "release_id"]

# The fifteen measures of a raw row, in file order.
MEASURE_COLS = [
    "arr_flights", "arr_del15", "arr_cancelled", "arr_diverted",
    "carrier_ct", "weather_ct", "nas_ct", "security_ct", "late_aircraft_ct",
    "arr_delay", "carrier_delay", "weather_delay", "nas_delay", "security_delay",
    "late_aircraft_delay",
]

# Measures other than arr_flights: a missing value in these means zero after cleaning.
ZERO_FILLED_COLS = MEASURE_COLS[1:]

# The five delay causes: display label, delayed-flight count column, delay-minutes column.
CAUSES = [
    ("Carrier", "carrier_ct", "carrier_delay"),
    ("Weather", "weather_ct", "weather_delay"),
    ("NAS", "nas_ct", "nas_delay"),
    ("Security", "security_ct", "security_delay"),
    ("Late Aircraft", "late_aircraft_ct", "late_aircraft_delay"),
]
CAUSE_COUNT_COLS = [c for _, c, _ in CAUSES]
CAUSE_MINUTE_COLS = [m for _, _, m in CAUSES]

# Three-letter month labels, January to December.
MONTH_NAMES = ["Jan", "Feb", "Mar", "Apr", "May", "Jun",
               "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]

# Modelling excludes periods from this date on (pandemic-era traffic), exclusive bound.
CUTOFF = _dt.date(2020, 3, 1)

# Months flagged as peak travel season.
PEAK_MONTHS = [6, 7, 8, 12]

# Lags of the delay rate and length of the prior-row means.
LAGS = [1, 2, 3]
ROLLING_ROWS = 3

# Holdout: the last TEST_YEARS full years are test; at least MIN_FULL_YEARS are required.
TEST_YEARS = 2
MIN_FULL_YEARS = 3

TARGET_COL = "delay_rate"
SEED = 42

# Model inputs, in order.
FEATURE_COLS = [
    "year", "month_sin", "month_cos", "is_peak_season",
    "arr_flights", "cancel_rate", "divert_rate",
    "carrier_share", "weather_share", "nas_share", "late_aircraft_share",
    "lag1_delay", "lag2_delay", "lag3_delay",
    "rolling_arrivals_3", "rolling_late_aircraft_3", "rolling_cancel_rate_3",
    "traffic_weather_interaction", "traffic_peak_interaction",
    "carrier_enc", "airport_enc",
]

# Columns added by the temporal step.
TEMPORAL_COLS = [
    "lag1_delay", "lag2_delay", "lag3_delay",
    "rolling_arrivals_3", "rolling_late_aircraft_3", "rolling_cancel_rate_3",
    "traffic_weather_interaction", "traffic_peak_interaction",
]
