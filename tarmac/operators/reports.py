"""Trend, ranking and cause-mix reports over the raw monthly rows.

Pooled rates divide sums (each sum skips NULLs on its own and is 0 when all are NULL);
unweighted rates average row-level ratios. Groups with a NULL key are left out. Every
report is a partial-then-final hash aggregation; rankings order its result, one row per
name, by ranges.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.config import CAUSES, MONTH_NAMES
from tarmac.functions.columns import ratio, row_delay_rate
from tarmac.operators.sequence import number_rows


def _sum0(c: str) -> Column:
    return F.coalesce(F.sum(c), F.lit(0.0))


def _pooled(df: DataFrame, key: str, name: str | None = None) -> DataFrame:
    out = (df.filter(F.col(key).isNotNull()).groupBy(key)
           .agg(_sum0("arr_flights").alias("total_flights"),
                _sum0("arr_del15").alias("total_delayed"))
           .withColumn("delay_rate", ratio("total_delayed", "total_flights")))
    return out.withColumnRenamed(key, name) if name else out


def yearly_delay_rate(df: DataFrame) -> DataFrame:
    """Total arrivals, total delayed and their ratio per year."""
    return _pooled(df, "year")


def monthly_seasonality(df: DataFrame) -> DataFrame:
    """The pooled rate per calendar month over all years, labelled Jan..Dec."""
    names = F.array(*[F.lit(n) for n in MONTH_NAMES])
    out = _pooled(df, "month")
    label = F.when(F.col("month").between(1, 12), F.element_at(names, F.col("month")))
    return out.select("month", label.alias("month_name"), "total_flights", "total_delayed",
                      "delay_rate")


def year_month_pivot(df: DataFrame) -> DataFrame:
    """Mean row-level delay rate per year (rows) and month number (columns m01..m12)."""
    rows = (df.filter(F.col("year").isNotNull() & F.col("month").between(1, 12))
            .withColumn("_rate", row_delay_rate()))
    grid = rows.groupBy("year").pivot("month", list(range(1, 13))).agg(F.avg("_rate"))
    return grid.select("year", *[F.col(str(m)).alias(f"m{m:02d}") for m in range(1, 13)])


def delay_ranking(df: DataFrame, name_col: str, min_flights: float) -> DataFrame:
    """Pooled rate per exact name with more than ``min_flights`` arrivals, worst first."""
    pooled = _pooled(df, name_col, "name").filter(F.col("total_flights") > min_flights)
    order = [F.desc_nulls_last("delay_rate"), F.asc("name")]
    return number_rows(pooled, order, "rank").withColumn("rank", F.col("rank").cast("int"))


def carrier_delay_ranking(df: DataFrame, min_flights: float = 10_000) -> DataFrame:
    """Carriers (exact carrier_name) with more than 10,000 arrivals by pooled rate."""
    return delay_ranking(df, "carrier_name", min_flights)


def airport_delay_ranking(df: DataFrame, min_flights: float = 50_000) -> DataFrame:
    """Airports (exact airport_name) with more than 50,000 arrivals by pooled rate."""
    return delay_ranking(df, "airport_name", min_flights)


def worst_airports(df: DataFrame, k: int = 15, min_flights: float = 50_000) -> DataFrame:
    """The ``k`` highest pooled rates of the airport ranking."""
    pooled = _pooled(df, "airport_name", "name").filter(F.col("total_flights") > min_flights)
    order = [F.desc_nulls_last("delay_rate"), F.asc("name")]
    return pooled.orderBy(*order).limit(k).withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def best_airports(df: DataFrame, k: int = 15, min_flights: float = 50_000) -> DataFrame:
    """The ``k`` lowest pooled rates of the airport ranking, still listed worst first."""
    pooled = _pooled(df, "airport_name", "name").filter(F.col("total_flights") > min_flights)
    tail = pooled.orderBy(F.asc_nulls_first("delay_rate"), F.desc("name")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc_nulls_last("delay_rate"), F.asc("name")))
    return tail.withColumn("rank", rank)


def carrier_vs_median(df: DataFrame, min_flights: float = 10_000) -> DataFrame:
    """Ranked carriers flagged when their pooled rate is above the carriers' median."""
    ranked = carrier_delay_ranking(df, min_flights)
    median = ranked.agg(F.median("delay_rate")).scalar()
    return ranked.select("name", "delay_rate", median.alias("median_rate")).withColumn(
        "above_median", F.coalesce(F.col("delay_rate") > F.col("median_rate"), F.lit(False)))


def _top_names(df: DataFrame, measure: str, k: int) -> DataFrame:
    totals = (df.filter(F.col("carrier_name").isNotNull()).groupBy("carrier_name")
              .agg(_sum0(measure).alias("total")))
    top = totals.orderBy(F.desc("total"), F.asc("carrier_name")).limit(k)
    return top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.desc("total"), F.asc("carrier_name"))))


def top_carriers_by_delays(df: DataFrame, k: int = 15) -> DataFrame:
    """The ``k`` carrier names with the most delayed arrivals."""
    return _top_names(df, "arr_del15", k)


def top_carriers_by_volume(df: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` carrier names with the most arrivals."""
    return _top_names(df, "arr_flights", k)


def top_carrier_trend(df: DataFrame, k: int = 5) -> DataFrame:
    """Yearly unweighted mean row delay rate of the ``k`` busiest carrier names.

    The busiest names are at most ``k`` rows, so they are broadcast to a semi join.
    """
    top = top_carriers_by_volume(df, k).select("carrier_name")
    return (df.filter(F.col("year").isNotNull())
            .join(F.broadcast(top), "carrier_name", "left_semi")
            .groupBy("year", "carrier_name")
            .agg(F.avg(row_delay_rate()).alias("mean_delay_rate")))


def _causes_long(agg_row: DataFrame, keep: list[str]) -> DataFrame:
    return agg_row.select(*keep, F.explode(F.array(*[
        F.struct(F.lit(label).alias("cause"), F.col(minutes).alias("minutes"))
        for label, _, minutes in CAUSES])).alias("c")).select(*keep, "c.cause", "c.minutes")


def cause_totals(df: DataFrame) -> DataFrame:
    """Minutes per cause and each cause's share of the five-cause total."""
    sums = df.agg(*[_sum0(m).alias(m) for _, _, m in CAUSES])
    total = sum((F.col(m) for _, _, m in CAUSES), F.lit(0.0))
    return (_causes_long(sums.withColumn("_total", total), ["_total"])
            .select("cause", "minutes", ratio("minutes", "_total").alias("share")))


def cause_means(df: DataFrame) -> DataFrame:
    """Mean minutes per row for each cause, NULLs skipped."""
    means = df.agg(*[F.avg(m).alias(m) for _, _, m in CAUSES])
    return _causes_long(means, []).withColumnRenamed("minutes", "mean_minutes")


def cause_mix_by_year(df: DataFrame) -> DataFrame:
    """Minutes per cause and year with each cause's share of the year's total."""
    sums = (df.filter(F.col("year").isNotNull()).groupBy("year")
            .agg(*[_sum0(m).alias(m) for _, _, m in CAUSES]))
    total = sum((F.col(m) for _, _, m in CAUSES), F.lit(0.0))
    return (_causes_long(sums.withColumn("_total", total), ["year", "_total"])
            .select("year", "cause", "minutes", ratio("minutes", "_total").alias("share")))


# Reference SQL of the reports, over the raw table registered as ``arrival_stats``.
YEARLY_DELAY_RATE_SQL = """
SELECT year, COALESCE(SUM(arr_flights), 0) AS total_flights,
       COALESCE(SUM(arr_del15), 0) AS total_delayed,
       CASE WHEN COALESCE(SUM(arr_flights), 0) <> 0
            THEN COALESCE(SUM(arr_del15), 0) / COALESCE(SUM(arr_flights), 0) END AS delay_rate
FROM arrival_stats WHERE year IS NOT NULL GROUP BY year
"""

MONTHLY_SEASONALITY_SQL = """
SELECT month,
       CASE WHEN month BETWEEN 1 AND 12 THEN
            ['Jan','Feb','Mar','Apr','May','Jun','Jul','Aug','Sep','Oct','Nov','Dec'][month] END
            AS month_name,
       COALESCE(SUM(arr_flights), 0) AS total_flights,
       COALESCE(SUM(arr_del15), 0) AS total_delayed,
       CASE WHEN COALESCE(SUM(arr_flights), 0) <> 0
            THEN COALESCE(SUM(arr_del15), 0) / COALESCE(SUM(arr_flights), 0) END AS delay_rate
FROM arrival_stats WHERE month IS NOT NULL GROUP BY month
"""

YEAR_MONTH_PIVOT_SQL = """
SELECT year, """ + ",\n       ".join(
    f"AVG(CASE WHEN month = {m} AND arr_flights <> 0 THEN arr_del15 / arr_flights END) AS m{m:02d}"
    for m in range(1, 13)) + """
FROM arrival_stats WHERE year IS NOT NULL AND month BETWEEN 1 AND 12 GROUP BY year
"""


def _ranking_sql(name_col: str, min_flights: int) -> str:
    return f"""
WITH g AS (
  SELECT {name_col} AS name, COALESCE(SUM(arr_flights), 0) AS total_flights,
         COALESCE(SUM(arr_del15), 0) AS total_delayed
  FROM arrival_stats WHERE {name_col} IS NOT NULL GROUP BY {name_col})
SELECT name, total_flights, total_delayed,
       CASE WHEN total_flights <> 0 THEN total_delayed / total_flights END AS delay_rate,
       CAST(ROW_NUMBER() OVER (ORDER BY CASE WHEN total_flights <> 0
            THEN total_delayed / total_flights END DESC NULLS LAST, name) AS INTEGER) AS rank
FROM g WHERE total_flights > {min_flights}
"""


CARRIER_DELAY_RANKING_SQL = _ranking_sql("carrier_name", 10000)
AIRPORT_DELAY_RANKING_SQL = _ranking_sql("airport_name", 50000)
WORST_AIRPORTS_SQL = f"SELECT * FROM ({AIRPORT_DELAY_RANKING_SQL}) WHERE rank <= 15"
BEST_AIRPORTS_SQL = f"""
WITH r AS ({AIRPORT_DELAY_RANKING_SQL}), t AS (
  SELECT * FROM r WHERE rank > (SELECT COUNT(*) FROM r) - 15)
SELECT name, total_flights, total_delayed, delay_rate,
       CAST(ROW_NUMBER() OVER (ORDER BY delay_rate DESC NULLS LAST, name) AS INTEGER) AS rank
FROM t
"""
CARRIER_VS_MEDIAN_SQL = f"""
WITH r AS ({CARRIER_DELAY_RANKING_SQL}), m AS (SELECT MEDIAN(delay_rate) AS median_rate FROM r)
SELECT name, delay_rate, median_rate, COALESCE(delay_rate > median_rate, FALSE) AS above_median
FROM r, m
"""


def _top_names_sql(measure: str, k: int) -> str:
    return f"""
WITH g AS (SELECT carrier_name, COALESCE(SUM({measure}), 0) AS total
           FROM arrival_stats WHERE carrier_name IS NOT NULL GROUP BY carrier_name),
     r AS (SELECT carrier_name, total,
                  CAST(ROW_NUMBER() OVER (ORDER BY total DESC, carrier_name) AS INTEGER) AS rank
           FROM g)
SELECT * FROM r WHERE rank <= {k}
"""


TOP_CARRIERS_BY_DELAYS_SQL = _top_names_sql("arr_del15", 15)
TOP_CARRIERS_BY_VOLUME_SQL = _top_names_sql("arr_flights", 5)
TOP_CARRIER_TREND_SQL = f"""
WITH top AS ({TOP_CARRIERS_BY_VOLUME_SQL})
SELECT year, carrier_name,
       AVG(CASE WHEN arr_flights <> 0 THEN arr_del15 / arr_flights END) AS mean_delay_rate
FROM arrival_stats WHERE year IS NOT NULL AND carrier_name IN (SELECT carrier_name FROM top)
GROUP BY year, carrier_name
"""

_CAUSE_ROWS = """
  SELECT 'Carrier' AS cause, carrier_delay AS m, year FROM arrival_stats UNION ALL
  SELECT 'Weather', weather_delay, year FROM arrival_stats UNION ALL
  SELECT 'NAS', nas_delay, year FROM arrival_stats UNION ALL
  SELECT 'Security', security_delay, year FROM arrival_stats UNION ALL
  SELECT 'Late Aircraft', late_aircraft_delay, year FROM arrival_stats"""

CAUSE_TOTALS_SQL = f"""
WITH c AS ({_CAUSE_ROWS}),
     t AS (SELECT cause, COALESCE(SUM(m), 0) AS minutes FROM c GROUP BY cause)
SELECT cause, minutes,
       CASE WHEN SUM(minutes) OVER () <> 0 THEN minutes / SUM(minutes) OVER () END AS share
FROM t
"""
CAUSE_MEANS_SQL = f"""
WITH c AS ({_CAUSE_ROWS})
SELECT cause, AVG(m) AS mean_minutes FROM c GROUP BY cause
"""
CAUSE_MIX_BY_YEAR_SQL = f"""
WITH c AS ({_CAUSE_ROWS}),
     t AS (SELECT year, cause, COALESCE(SUM(m), 0) AS minutes FROM c
           WHERE year IS NOT NULL GROUP BY year, cause)
SELECT year, cause, minutes,
       CASE WHEN SUM(minutes) OVER (PARTITION BY year) <> 0
            THEN minutes / SUM(minutes) OVER (PARTITION BY year) END AS share
FROM t
"""
