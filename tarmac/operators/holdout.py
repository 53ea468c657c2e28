"""Year holdout and category codes of the feature table.

Full years are years whose rows cover all twelve months, counted after the complete-case
filter over the whole table. The last two full years are test, earlier full years train
and partial years neither. Carrier and airport codes number the distinct training values
0..k-1 in code-point order; a value unseen in training codes as -1, so codes never depend
on test rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.config import FEATURE_COLS, MIN_FULL_YEARS, TARGET_COL, TEST_YEARS
from tarmac.operators.sequence import number_rows

ENCODED_COLS = ["carrier", "airport"]
DESIGN_ID_COLS = ["split", "year", "month", "carrier", "airport", "release_id"]
DESIGN_FEATURES = [c for c in FEATURE_COLS if c != "year"]


def year_holdout(features: DataFrame, test_years: int = TEST_YEARS,
                 min_full_years: int = MIN_FULL_YEARS) -> DataFrame:
    """One row per year: distinct months, whether full, and its split (or NULL).

    The job fails while running when fewer than ``min_full_years`` full years exist. The
    per-year table is bounded by the time span, so its windows are small.
    """
    per_year = (features.filter(F.col("year").isNotNull()).groupBy("year")
                .agg(F.count_distinct("month").alias("months"))
                .withColumn("full", F.col("months") == 12))
    newest_first = F.sum(F.col("full").cast("int")).over(
        Window.orderBy(F.desc("year")).rowsBetween(Window.unboundedPreceding, 0))
    split = (F.when(~F.col("full"), F.lit(None).cast("string"))
             .when(newest_first <= test_years, F.lit("test"))
             .otherwise(F.lit("train")))
    rows = per_year.select("year", F.col("months").cast("long").alias("months"), "full",
                           split.alias("split"))
    # One row that exists for an empty table too; every result row is joined to it, so the
    # check runs whatever columns are selected later.
    enough = (per_year.agg(F.coalesce(F.count_if("full"), F.lit(0)).alias("_n"))
              .filter(F.assert_true(F.col("_n") >= min_full_years,
                                    F.lit(f"need at least {min_full_years} full years to split")).isNull())
              .select(F.lit(1).alias("_one")))
    return (enough.join(rows.withColumn("_one", F.lit(1)), "_one", "left")
            .select("year", "months", "full", "split"))


def dense_codes(values: DataFrame, col: str) -> DataFrame:
    """Number the distinct non-NULL values of ``col`` 0..k-1 in code-point order.

    No task sorts the whole dictionary, see ``number_rows``.
    """
    distinct = values.select(F.col(col).alias("value")).filter(F.col("value").isNotNull()).distinct()
    return number_rows(distinct, [F.asc("value")], "code").select(
        "value", (F.col("code") - 1).cast("int").alias("code"))


def _with_split(features: DataFrame, test_years: int, min_full_years: int) -> DataFrame:
    years = year_holdout(features, test_years, min_full_years) \
        .filter(F.col("split").isNotNull()).select("year", "split")
    # One row per year: bounded by the time span, safe to broadcast.
    return features.join(F.broadcast(years), "year", "inner")


def code_dictionaries(train: DataFrame) -> DataFrame:
    """Codes of the distinct carriers and airports of these rows: column_name, value, code."""
    parts = [dense_codes(train, c).select(F.lit(c).alias("column_name"), "value", "code")
             for c in ENCODED_COLS]
    return parts[0].unionByName(parts[1])


def add_codes(rows: DataFrame, codes: DataFrame) -> DataFrame:
    """Adds ``carrier_enc`` and ``airport_enc``, -1 for values without a code.

    The carrier dictionary is bounded by the carrier list and is broadcast. The airport
    dictionary grows with the data, so its join is left to the planner: adaptive
    execution broadcasts it when its measured size is small and shuffles otherwise.
    """
    for c in ENCODED_COLS:
        d = codes.filter(F.col("column_name") == c).select(
            F.col("value").alias(c), F.col("code").alias("_code"))
        d = F.broadcast(d) if c == "carrier" else d
        rows = (rows.join(d, c, "left")
                .withColumn(f"{c}_enc", F.coalesce("_code", F.lit(-1)).cast("int")).drop("_code"))
    return rows


def category_codes(features: DataFrame, test_years: int = TEST_YEARS,
                   min_full_years: int = MIN_FULL_YEARS) -> DataFrame:
    """Code dictionaries of carrier and airport built from the training rows only."""
    train = _with_split(features, test_years, min_full_years).filter(F.col("split") == "train")
    return code_dictionaries(train)


def design_rows(rows: DataFrame, codes: DataFrame) -> DataFrame:
    """Split, identifiers, 21 features (NULL as 0) and the label of rows that have a ``split``."""
    whole = ("is_peak_season", "carrier_enc", "airport_enc")
    filled = [F.coalesce(F.col(c), F.lit(0)).cast("int" if c in whole else "double").alias(c)
              for c in DESIGN_FEATURES]
    return add_codes(rows, codes).select(*DESIGN_ID_COLS, *filled, F.col(TARGET_COL).alias("label"))


def holdout_frames(features: DataFrame, test_years: int = TEST_YEARS,
                   min_full_years: int = MIN_FULL_YEARS) -> DataFrame:
    """The train and test rows that models are fitted to and scored on."""
    return design_rows(_with_split(features, test_years, min_full_years),
                       category_codes(features, test_years, min_full_years))


def _features_sql() -> str:
    from tarmac.operators.temporal import TEMPORAL_FEATURES_SQL
    return TEMPORAL_FEATURES_SQL


# Reference SQL over the raw table registered as ``arrival_stats``.
YEAR_HOLDOUT_SQL = f"""
WITH f AS ({_features_sql()}),
y AS (SELECT year, CAST(COUNT(DISTINCT month) AS BIGINT) AS months FROM f GROUP BY year),
z AS (SELECT year, months, months = 12 AS "full",
             SUM(CASE WHEN months = 12 THEN 1 ELSE 0 END) OVER (ORDER BY year DESC) AS newer_full
      FROM y)
SELECT year, months, "full",
       CASE WHEN NOT "full" THEN NULL WHEN newer_full <= 2 THEN 'test' ELSE 'train' END AS split
FROM z
"""

_SPLIT_ROWS_SQL = f"""
f AS ({_features_sql()}),
s AS (SELECT year, split FROM ({YEAR_HOLDOUT_SQL}) WHERE split IS NOT NULL),
rows AS (SELECT f.*, s.split FROM f JOIN s USING (year))"""

CATEGORY_CODES_SQL = f"""
WITH {_SPLIT_ROWS_SQL},
v AS (SELECT DISTINCT 'carrier' AS column_name, carrier AS value FROM rows WHERE split = 'train'
      UNION ALL
      SELECT DISTINCT 'airport', airport FROM rows WHERE split = 'train')
SELECT column_name, value,
       CAST(ROW_NUMBER() OVER (PARTITION BY column_name ORDER BY value COLLATE C) - 1 AS INTEGER) AS code
FROM v
"""

HOLDOUT_FRAMES_SQL = f"""
WITH {_SPLIT_ROWS_SQL},
codes AS ({CATEGORY_CODES_SQL.replace("WITH " + _SPLIT_ROWS_SQL + ",", "WITH ")})
SELECT split, year, month, carrier, airport, release_id, month_sin, month_cos, is_peak_season,
       arr_flights, cancel_rate, divert_rate, carrier_share, weather_share, nas_share,
       late_aircraft_share, lag1_delay, lag2_delay, lag3_delay, rolling_arrivals_3,
       rolling_late_aircraft_3, rolling_cancel_rate_3, traffic_weather_interaction,
       traffic_peak_interaction,
       COALESCE(c.code, -1) AS carrier_enc, COALESCE(a.code, -1) AS airport_enc,
       delay_rate AS label
FROM rows
LEFT JOIN (SELECT value, code FROM codes WHERE column_name = 'carrier') c ON rows.carrier = c.value
LEFT JOIN (SELECT value, code FROM codes WHERE column_name = 'airport') a ON rows.airport = a.value
"""
