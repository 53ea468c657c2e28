"""Profile and quality checks of the raw monthly rows.

Each function is one Spark job over the raw table (no cleaning), returning a small
DataFrame. Column-wise statistics are computed in a single aggregation pass and then
reshaped to one row per column; nothing is collected to the driver.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.config import CAUSE_COUNT_COLS, KEY_COLS, MEASURE_COLS, SEED
from tarmac.functions.columns import (cyclic_month_cos, cyclic_month_sin, peak_season_flag,
                                      ratio)
from tarmac.operators.quantiles import exact_quantiles
from tarmac.session import ship_package, spread


def _unpivot(df: DataFrame, cols: list[str], name: str = "column_name",
             value: str = "value", keep: list[str] | None = None) -> DataFrame:
    keep = keep or []
    return df.select(*keep, F.explode(F.array(*[
        F.struct(F.lit(c).alias(name), F.col(c).cast("double").alias(value)) for c in cols
    ])).alias("_kv")).select(*keep, f"_kv.{name}", f"_kv.{value}")


def _rank_by(*order: Column) -> Column:
    # Rank over a small, already aggregated result (one row per column, name or bin).
    return F.row_number().over(Window.orderBy(*order))


# ---------------------------------------------------------------------------- shape
def table_shape(df: DataFrame) -> DataFrame:
    """One row per column: position (1-based), SQL type name and the table's row count."""
    entries = [F.struct(F.lit(f.name).alias("column_name"), F.lit(i + 1).alias("position"),
                        F.lit(f.dataType.simpleString()).alias("data_type"))
               for i, f in enumerate(df.schema.fields)]
    return (df.agg(F.count(F.lit(1)).alias("row_count"))
            .select(F.explode(F.array(*entries)).alias("c"), "row_count")
            .select("c.column_name", "c.position", "c.data_type", "row_count"))


# ----------------------------------------------------------------- summary statistics
SUMMARY_COLUMNS = ["column_name", "count", "mean", "std", "min", "p25", "p50", "p75", "max"]


def summarize_columns(df: DataFrame, cols: list[str]) -> DataFrame:
    """Count, mean, sample std, min, exact quartiles and max of each column.

    Moments come from one aggregation pass; quartiles from ``exact_quantiles`` over the
    unpivoted values. Columns with no value get count 0 and NULL elsewhere.
    """
    moments = df.agg(*[F.struct(
        F.count(c).alias("count"), F.avg(c).alias("mean"),
        F.stddev_samp(c).alias("std"), F.min(c).cast("double").alias("min"),
        F.max(c).cast("double").alias("max")).alias(c) for c in cols])
    rows = moments.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`.*")) for c in cols])).alias("s")
    ).select("s.*")
    quart = exact_quantiles(_unpivot(df, cols), ["column_name"], "value", [0.25, 0.5, 0.75])
    return (rows.join(quart, on="column_name", how="left")
            .select("column_name", "count", "mean", "std", "min",
                    F.col("q0").alias("p25"), F.col("q1").alias("p50"),
                    F.col("q2").alias("p75"), "max"))


DESCRIBE_COLS = ["year", "month"] + MEASURE_COLS


def describe_numeric(df: DataFrame) -> DataFrame:
    """Summary statistics of year, month and the fifteen measures of the raw rows."""
    return summarize_columns(df, DESCRIBE_COLS)


FEATURE_SUMMARY_COLS = ["delay_rate", "cancel_rate", "carrier_share", "weather_share",
                        "month_sin", "month_cos", "is_peak_season"]


def raw_features(df: DataFrame) -> DataFrame:
    """Seven derived features on raw rows: no rows dropped and no fill."""
    return df.select(
        ratio("arr_del15", "arr_flights").alias("delay_rate"),
        ratio("arr_cancelled", "arr_flights").alias("cancel_rate"),
        ratio("carrier_delay", "arr_delay").alias("carrier_share"),
        ratio("weather_delay", "arr_delay").alias("weather_share"),
        cyclic_month_sin().alias("month_sin"),
        cyclic_month_cos().alias("month_cos"),
        peak_season_flag().alias("is_peak_season"),
    )


def feature_summary(df: DataFrame) -> DataFrame:
    """Summary statistics of seven derived features computed on the raw table."""
    return summarize_columns(raw_features(df), FEATURE_SUMMARY_COLS)


# ------------------------------------------------------------------- coverage & counts
def period_coverage(df: DataFrame) -> DataFrame:
    """Distinct years (kind 'year') and distinct months (kind 'month'), NULLs left out."""
    years = df.select(F.lit("year").alias("kind"), F.col("year").alias("value"))
    months = df.select(F.lit("month").alias("kind"), F.col("month").alias("value"))
    return years.unionByName(months).filter(F.col("value").isNotNull()).distinct()


def entity_cardinality(df: DataFrame) -> DataFrame:
    """Distinct non-NULL carrier codes and airport codes."""
    return df.agg(F.count_distinct("carrier").alias("carriers"),
                  F.count_distinct("airport").alias("airports"))


def rows_per_year(df: DataFrame) -> DataFrame:
    """Raw rows per non-NULL year."""
    return (df.filter(F.col("year").isNotNull()).groupBy("year")
            .agg(F.count(F.lit(1)).alias("rows")))


def missing_value_report(df: DataFrame) -> DataFrame:
    """NULL count and percent per column holding any NULL, worst first."""
    counts = df.agg(F.count(F.lit(1)).alias("_total"),
                    *[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns])
    long = counts.select("_total", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("missing"))
        for c in df.columns])).alias("m")).select("m.column_name", "m.missing", "_total")
    found = (long.filter(F.col("missing") > 0)
             .withColumn("pct", F.lit(100.0) * F.col("missing") / F.col("_total")))
    return found.select("column_name", "missing", "pct",
                        _rank_by(F.desc("pct"), F.asc("column_name")).alias("rank"))


def duplicate_key_count(df: DataFrame) -> DataFrame:
    """Rows beyond the first of each (year, month, carrier, airport); NULL keys group."""
    return (df.groupBy(*KEY_COLS).agg(F.count(F.lit(1)).alias("_n"))
            .agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("long")
                 .alias("duplicate_rows")))


def delayed_exceeds_flights(df: DataFrame) -> DataFrame:
    """Rows claiming more delayed arrivals than arrivals, each occurrence kept."""
    return df.filter(F.col("arr_del15") > F.col("arr_flights"))


def cause_count_gap(df: DataFrame) -> Column:
    """|sum of the five cause counts (NULL as 0) − arr_del15|."""
    total = F.lit(0.0)
    for c in CAUSE_COUNT_COLS:
        total = total + F.coalesce(F.col(c), F.lit(0.0))
    return F.abs(total - F.col("arr_del15"))


def cause_count_reconciliation(df: DataFrame) -> DataFrame:
    """Largest gap between the cause counts' sum and arr_del15, and rows checked."""
    return (df.filter(F.col("arr_del15").isNotNull())
            .agg(F.max(cause_count_gap(df)).alias("max_abs_gap"),
                 F.count(F.lit(1)).alias("rows_checked")))


# -------------------------------------------------------------------------- histograms
HISTOGRAM_COLS = ["arr_flights", "arr_del15", "arr_cancelled", "arr_diverted", "arr_delay",
                  "carrier_delay", "weather_delay", "nas_delay", "late_aircraft_delay"]


def equal_width_histogram(long_df: DataFrame, bins: int, group: str = "column_name") -> DataFrame:
    """Equal-width bins per group of (group, value) rows, empty bins included.

    The range is min to max of the group's values (± 0.5 when they are equal); the
    maximum goes to the last bin. The bounds table has one row per group and is joined
    by broadcast; the bin grid is generated from it, so empty bins show 0.
    """
    vals = long_df.filter(F.col("value").isNotNull())
    bounds = (vals.groupBy(group).agg(F.min("value").alias("_lo"), F.max("value").alias("_hi"))
              .select(group,
                      F.when(F.col("_lo") == F.col("_hi"), F.col("_lo") - 0.5)
                      .otherwise(F.col("_lo")).alias("_lo"),
                      F.when(F.col("_lo") == F.col("_hi"), F.col("_hi") + 0.5)
                      .otherwise(F.col("_hi")).alias("_hi"))
              .withColumn("_w", (F.col("_hi") - F.col("_lo")) / F.lit(float(bins))))
    binned = (vals.join(F.broadcast(bounds), on=group, how="inner")
              .select(group, F.least(F.floor((F.col("value") - F.col("_lo")) / F.col("_w")),
                                     F.lit(bins - 1)).cast("int").alias("bin"))
              .groupBy(group, "bin").agg(F.count(F.lit(1)).alias("rows")))
    grid = bounds.select(group, "_lo", "_w",
                         F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    return (grid.join(binned, on=[group, "bin"], how="left")
            .select(group, "bin",
                    (F.col("_lo") + F.col("bin") * F.col("_w")).alias("lower"),
                    (F.col("_lo") + (F.col("bin") + 1) * F.col("_w")).alias("upper"),
                    F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows")))


def _single_histogram(values: DataFrame, bins: int) -> DataFrame:
    long = values.select(F.lit("x").alias("column_name"), F.col("value"))
    return equal_width_histogram(long, bins).drop("column_name")


def delayed_histogram(df: DataFrame, bins: int = 60) -> DataFrame:
    """Equal-width bins of arr_del15."""
    return _single_histogram(df.select(F.col("arr_del15").alias("value")), bins)


def log_delayed_histogram(df: DataFrame, bins: int = 60) -> DataFrame:
    """Equal-width bins of ln(1 + arr_del15) over values above −1."""
    vals = df.filter(F.col("arr_del15") > -1).select(F.log1p("arr_del15").alias("value"))
    return _single_histogram(vals, bins)


def numeric_histograms(df: DataFrame, bins: int = 50) -> DataFrame:
    """Equal-width bins of nine measures, each on its own range."""
    return equal_width_histogram(_unpivot(df, HISTOGRAM_COLS), bins)


def delay_rate_distribution(df: DataFrame, bins: int = 60) -> DataFrame:
    """Equal-width bins of the row-level delay rate, with the exact median on every row."""
    rates = df.select(ratio("arr_del15", "arr_flights").alias("value"))
    hist = _single_histogram(rates, bins)
    med = exact_quantiles(rates.withColumn("_g", F.lit(0)), ["_g"], "value", [0.5])
    # A one-value scalar subquery: the median is attached without any join.
    return hist.withColumn("median", med.select("q0").scalar())


# ------------------------------------------------------------------------- correlation
def _comoment_partials(cols: list[str], centers: list[float]):
    """Per task: pairwise counts, sums, sums of squares, cross-products and ranges as one row.

    Entry [a, b] of each k x k matrix covers the rows where both columns a and b are
    present, so every pair keeps its own rows. Values are taken from their column's center,
    which keeps a large common offset from drowning the spread.
    """
    k = len(cols)

    def partials(batches):
        acc = np.zeros((6, k, k))
        acc[4], acc[5] = np.inf, -np.inf
        for pdf in batches:
            x = pdf[cols].to_numpy(dtype=np.float64, na_value=np.nan) - np.array(centers)
            present = ~np.isnan(x)
            xz = np.where(present, x, 0.0)
            mask = present.astype(np.float64)
            acc[0] += mask.T @ mask
            acc[1] += xz.T @ mask
            acc[2] += (xz * xz).T @ mask
            acc[3] += xz.T @ xz
            for b in range(k):
                own = x[present[:, b]]
                acc[4, :, b] = np.fmin(acc[4, :, b], np.fmin.reduce(own, 0, initial=np.inf))
                acc[5, :, b] = np.fmax(acc[5, :, b], np.fmax.reduce(own, 0, initial=-np.inf))
        yield pd.DataFrame({"stat": [acc.ravel()]})

    return partials


def correlation_matrix(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Pearson correlation of every pair of measures over rows where both are present.

    Each task folds its rows into pairwise co-moment matrices with NumPy (one row per
    task); Spark combines those rows position by position, and the pairs are read off the
    combined vector. A pair with fewer than two rows or a constant column gives NULL.
    """
    cols = cols or MEASURE_COLS
    k = len(cols)
    ship_package(df.sparkSession)
    numbers = df.select(*[F.col(c).cast("double") for c in cols])
    centers = [c or 0.0 for c in numbers.agg(*[F.avg(c) for c in cols]).first()]
    parts = numbers.mapInPandas(_comoment_partials(cols, centers), "stat array<double>")
    # Combined statistics in long form: one row per column pair (a, b) with the count, the
    # sum and the sum of squares of a (over rows where b is present too), the cross-product
    # sum and the range of a.
    cell, stat = F.col("pos") % (k * k), (F.col("pos") / (k * k)).cast("int")
    sums = (parts.select(F.posexplode("stat").alias("pos", "v")).groupBy("pos")
            .agg(F.sum("v").alias("total"), F.min("v").alias("lo"), F.max("v").alias("hi"))
            .withColumn("v", F.when(stat == 4, F.col("lo")).when(stat == 5, F.col("hi"))
                        .otherwise(F.col("total")))
            .groupBy((cell / k).cast("int").alias("a"), (cell % k).cast("int").alias("b"))
            .agg(*[F.max(F.when(stat == m, F.col("v"))).alias(nm)
                   for m, nm in enumerate(["n", "s1", "s2", "sxy", "lo", "hi"])]))
    mine = sums.filter(F.col("a") > F.col("b"))
    other = sums.select(F.col("a").alias("b"), F.col("b").alias("a"), F.col("s1").alias("t1"),
                        F.col("s2").alias("t2"), (F.col("lo") < F.col("hi")).alias("varies"))
    names = F.array(*[F.lit(c) for c in cols])
    spread = lambda squares, x, y: F.col(squares) - F.try_divide(F.col(x) * F.col(y), F.col("n"))
    corr = F.try_divide(spread("sxy", "s1", "t1"),
                        F.sqrt(spread("s2", "s1", "s1") * spread("t2", "t1", "t1")))
    defined = (F.col("n") >= 2) & (F.col("lo") < F.col("hi")) & F.col("varies") & corr.isNotNull()
    return mine.join(other, ["a", "b"]).select(
        F.element_at(names, F.col("a") + 1).alias("column_a"),
        F.element_at(names, F.col("b") + 1).alias("column_b"),
        F.when(defined, F.least(F.greatest(corr, F.lit(-1.0)), F.lit(1.0))).alias("corr"),
        F.col("n").cast("long").alias("n_rows"))


# -------------------------------------------------------------------- approximate stats
def approx_delay_rate_quantiles(df: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Quartiles and 90th percentile of the row delay rate per carrier, from a sketch.

    ``percentile_approx`` keeps a bounded summary per group; with ``accuracy`` a the rank
    error is at most n/a. Each result is a value the carrier actually has.
    """
    rate = ratio("arr_del15", "arr_flights")
    q = F.percentile_approx(rate, [0.25, 0.5, 0.75, 0.9], accuracy)
    return (df.filter(F.col("carrier").isNotNull())
            .groupBy("carrier").agg(F.count(rate).alias("n_rows"), q.alias("_q"))
            .filter(F.col("n_rows") > 0)
            .select("carrier", "n_rows", *[F.col("_q")[i].alias(n) for i, n in
                                          enumerate(["q25", "q50", "q75", "q90"])]))


def approx_route_cardinality(df: DataFrame, log_entries: int = 14) -> DataFrame:
    """Distinct routes (carrier at airport) and airports reporting per year, from sketches.

    A theta sketch keeps up to 2**``log_entries`` hashes: counts below that are exact, larger
    ones have a relative error of about 1%. One pass, a bounded summary per year and task.
    """
    def distinct(c: Column) -> Column:
        return F.theta_sketch_estimate(F.theta_sketch_agg(c, log_entries)).cast("long")

    # The carrier's length tells where it ends, so different pairs never read alike.
    route = F.concat(F.length("carrier").cast("string"), F.lit(":"), "carrier", "airport")
    return (df.filter(F.col("year").isNotNull()).groupBy("year")
            .agg(F.coalesce(distinct(route), F.lit(0)).alias("routes"),
                 F.coalesce(distinct(F.col("airport")), F.lit(0)).alias("airports")))


# ---------------------------------------------------------------------- looks at rows
PREVIEW_ORDER = ["year", "month", "carrier", "airport", "release_id"]


def preview_rows(df: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` raw rows in key order, NULLs first, with their rank."""
    order = [F.col(c).asc_nulls_first() for c in PREVIEW_ORDER]
    top = df.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def volume_delay_sample(df: DataFrame, n: int = 3000, seed: int = SEED) -> DataFrame:
    """A seeded uniform sample of up to ``n`` rows with arrivals and delays present.

    Each row gets a pseudo-random key from a seeded hash of its values and, among equal rows,
    its copy number; the ``n`` smallest keys win. This is a distributed top-k (each task keeps
    at most ``n``), and the same seed and rows give the same sample.
    """
    eligible = df.filter(F.col("arr_flights").isNotNull() & F.col("arr_del15").isNotNull())
    copies = (spread(eligible, *df.columns).groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
              .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_n")))))
    key = F.xxhash64(F.lit(seed), "_copy", *[F.col(c) for c in df.columns])
    return copies.orderBy(key).limit(n).select(*df.columns)


# Reference SQL of the profile checks, over the raw table registered as ``arrival_stats``.
def _summary_sql(exprs: dict[str, str], source: str = "arrival_stats") -> str:
    parts = []
    for name, e in exprs.items():
        parts.append(f"""
SELECT '{name}' AS column_name, COUNT(v) AS count, AVG(v) AS mean, STDDEV_SAMP(v) AS std,
       MIN(v) AS min, QUANTILE_CONT(v, 0.25) AS p25, QUANTILE_CONT(v, 0.5) AS p50,
       QUANTILE_CONT(v, 0.75) AS p75, MAX(v) AS max
FROM (SELECT CAST({e} AS DOUBLE) AS v FROM {source})""")
    return "\nUNION ALL".join(parts)


DESCRIBE_NUMERIC_SQL = _summary_sql({c: c for c in DESCRIBE_COLS})
FEATURE_SUMMARY_SQL = _summary_sql({
    "delay_rate": "CASE WHEN arr_flights <> 0 THEN arr_del15 / arr_flights END",
    "cancel_rate": "CASE WHEN arr_flights <> 0 THEN arr_cancelled / arr_flights END",
    "carrier_share": "CASE WHEN arr_delay <> 0 THEN carrier_delay / arr_delay END",
    "weather_share": "CASE WHEN arr_delay <> 0 THEN weather_delay / arr_delay END",
    "month_sin": "sin(2.0 * pi() * month / 12.0)",
    "month_cos": "cos(2.0 * pi() * month / 12.0)",
    "is_peak_season": "CASE WHEN month IN (6, 7, 8, 12) THEN 1 ELSE 0 END",
})
PERIOD_COVERAGE_SQL = """
SELECT DISTINCT 'year' AS kind, year AS value FROM arrival_stats WHERE year IS NOT NULL
UNION ALL
SELECT DISTINCT 'month', month FROM arrival_stats WHERE month IS NOT NULL
"""
ENTITY_CARDINALITY_SQL = """
SELECT COUNT(DISTINCT carrier) AS carriers, COUNT(DISTINCT airport) AS airports FROM arrival_stats
"""
ROWS_PER_YEAR_SQL = """
SELECT year, COUNT(*) AS rows FROM arrival_stats WHERE year IS NOT NULL GROUP BY year
"""
MISSING_VALUE_REPORT_SQL = """
WITH c AS (
  UNPIVOT (SELECT """ + ", ".join(
    f"COUNT(*) FILTER (WHERE {c} IS NULL) AS {c}" for c in
    ["year", "month", "carrier", "carrier_name", "airport", "airport_name"] + MEASURE_COLS
    + ["release_id"]) + """ FROM arrival_stats)
  ON COLUMNS(*) INTO NAME column_name VALUE missing),
     t AS (SELECT COUNT(*) AS total FROM arrival_stats)
SELECT column_name, missing, 100.0 * missing / total AS pct,
       CAST(ROW_NUMBER() OVER (ORDER BY 100.0 * missing / total DESC, column_name) AS INTEGER) AS rank
FROM c, t WHERE missing > 0
"""
DUPLICATE_KEY_COUNT_SQL = """
SELECT CAST(COALESCE(SUM(n - 1), 0) AS BIGINT) AS duplicate_rows
FROM (SELECT COUNT(*) AS n FROM arrival_stats GROUP BY year, month, carrier, airport)
"""
DELAYED_EXCEEDS_FLIGHTS_SQL = "SELECT * FROM arrival_stats WHERE arr_del15 > arr_flights"
CAUSE_COUNT_RECONCILIATION_SQL = """
SELECT MAX(ABS(COALESCE(carrier_ct, 0) + COALESCE(weather_ct, 0) + COALESCE(nas_ct, 0)
               + COALESCE(security_ct, 0) + COALESCE(late_aircraft_ct, 0) - arr_del15)) AS max_abs_gap,
       COUNT(*) AS rows_checked
FROM arrival_stats WHERE arr_del15 IS NOT NULL
"""


def _histogram_sql(values: str, bins: int, group: str = "'x'") -> str:
    return f"""
WITH v AS ({values}),
     b AS (SELECT g, CASE WHEN MIN(x) = MAX(x) THEN MIN(x) - 0.5 ELSE MIN(x) END AS lo,
                  CASE WHEN MIN(x) = MAX(x) THEN MAX(x) + 0.5 ELSE MAX(x) END AS hi
           FROM v GROUP BY g),
     w AS (SELECT g, lo, (hi - lo) / {bins}.0 AS w FROM b),
     c AS (SELECT v.g, CAST(LEAST(FLOOR((x - lo) / w), {bins - 1}) AS INTEGER) AS bin,
                  COUNT(*) AS rows
           FROM v JOIN w ON v.g = w.g GROUP BY 1, 2),
     grid AS (SELECT g, lo, w, CAST(range AS INTEGER) AS bin FROM w, range({bins}))
SELECT grid.g AS column_name, grid.bin, lo + grid.bin * w AS lower, lo + (grid.bin + 1) * w AS upper,
       CAST(COALESCE(c.rows, 0) AS BIGINT) AS rows
FROM grid LEFT JOIN c ON grid.g = c.g AND grid.bin = c.bin
"""


DELAYED_HISTOGRAM_SQL = ("SELECT bin, lower, upper, rows FROM (" + _histogram_sql(
    "SELECT 'x' AS g, arr_del15 AS x FROM arrival_stats WHERE arr_del15 IS NOT NULL", 60) + ")")
LOG_DELAYED_HISTOGRAM_SQL = ("SELECT bin, lower, upper, rows FROM (" + _histogram_sql(
    "SELECT 'x' AS g, ln(1 + arr_del15) AS x FROM arrival_stats WHERE arr_del15 > -1", 60) + ")")
NUMERIC_HISTOGRAMS_SQL = _histogram_sql(" UNION ALL ".join(
    f"SELECT '{c}' AS g, {c} AS x FROM arrival_stats WHERE {c} IS NOT NULL"
    for c in HISTOGRAM_COLS), 50)
DELAY_RATE_DISTRIBUTION_SQL = ("SELECT bin, lower, upper, rows, (SELECT MEDIAN(arr_del15 / arr_flights) "
                               "FROM arrival_stats WHERE arr_flights <> 0) AS median FROM ("
                               + _histogram_sql(
                                   "SELECT 'x' AS g, arr_del15 / arr_flights AS x FROM arrival_stats "
                                   "WHERE arr_flights <> 0 AND arr_del15 IS NOT NULL", 60) + ")")
CORRELATION_MATRIX_SQL = "\nUNION ALL".join(f"""
SELECT '{a}' AS column_a, '{b}' AS column_b,
       CASE WHEN REGR_COUNT({a}, {b}) >= 2 AND REGR_SXX({a}, {b}) > 0 AND REGR_SYY({a}, {b}) > 0
            THEN GREATEST(-1.0, LEAST(1.0, REGR_SXY({a}, {b}) / SQRT(REGR_SXX({a}, {b}) * REGR_SYY({a}, {b}))))
            END AS corr,
       CAST(REGR_COUNT({a}, {b}) AS BIGINT) AS n_rows
FROM arrival_stats""" for i, a in enumerate(MEASURE_COLS) for b in MEASURE_COLS[:i])
PREVIEW_ROWS_SQL = """
SELECT *, CAST(ROW_NUMBER() OVER (ORDER BY year NULLS FIRST, month NULLS FIRST, carrier NULLS FIRST,
       airport NULLS FIRST, release_id NULLS FIRST) AS INTEGER) AS rank
FROM arrival_stats
ORDER BY year NULLS FIRST, month NULLS FIRST, carrier NULLS FIRST, airport NULLS FIRST,
         release_id NULLS FIRST
LIMIT 5
"""
