"""The exploration report: profile, quality checks, distributions, trends, rankings and
cause mix of the raw table as one long table (section, item, metric, value)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators import profile, reports
from tarmac.sources import read_arrivals


def _long(df: DataFrame, section: str, item: str | F.Column, metrics: list[str]) -> DataFrame:
    item_col = F.lit(item) if isinstance(item, str) else item
    return df.select(F.lit(section).alias("section"), item_col.cast("string").alias("item"),
                     F.explode(F.array(*[F.struct(F.lit(m).alias("metric"),
                                                  F.col(m).cast("double").alias("value"))
                                         for m in metrics])).alias("kv")) \
        .select("section", "item", "kv.metric", "kv.value")


def exploration_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every exploration result as rows of one table, built from the raw rows."""
    raw = read_arrivals(spark, data_dir)
    parts = [
        _long(profile.table_shape(raw).groupBy("row_count").agg(F.count("*").alias("columns")),
              "shape", "arrival_stats", ["row_count", "columns"]),
        _long(profile.entity_cardinality(raw), "shape", "entities", ["carriers", "airports"]),
        _long(profile.missing_value_report(raw), "quality.missing", F.col("column_name"),
              ["missing", "pct"]),
        _long(profile.duplicate_key_count(raw), "quality.duplicates", "key", ["duplicate_rows"]),
        _long(profile.delayed_exceeds_flights(raw).agg(F.count("*").alias("rows")),
              "quality.delayed_exceeds_flights", "rows", ["rows"]),
        _long(profile.cause_count_reconciliation(raw), "quality.cause_counts", "gap",
              ["max_abs_gap", "rows_checked"]),
        _long(profile.describe_numeric(raw), "describe", F.col("column_name"),
              ["count", "mean", "std", "min", "p25", "p50", "p75", "max"]),
        _long(profile.correlation_matrix(raw), "correlation",
              F.concat_ws("|", "column_a", "column_b"), ["corr", "n_rows"]),
        _long(profile.delay_rate_distribution(raw), "distribution.delay_rate", F.col("bin"),
              ["lower", "upper", "rows", "median"]),
        _long(reports.yearly_delay_rate(raw), "trend.yearly", F.col("year"),
              ["total_flights", "total_delayed", "delay_rate"]),
        _long(reports.monthly_seasonality(raw), "trend.monthly", F.col("month_name"),
              ["total_flights", "total_delayed", "delay_rate"]),
        _long(reports.carrier_delay_ranking(raw), "ranking.carriers", F.col("name"),
              ["delay_rate", "rank"]),
        _long(reports.airport_delay_ranking(raw), "ranking.airports", F.col("name"),
              ["delay_rate", "rank"]),
        _long(reports.cause_totals(raw), "causes.totals", F.col("cause"), ["minutes", "share"]),
        _long(reports.cause_mix_by_year(raw), "causes.by_year",
              F.concat_ws("|", F.col("year").cast("string"), "cause"), ["minutes", "share"]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
