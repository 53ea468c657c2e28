"""One function per job, each taking ``(spark, data_dir)`` and returning a DataFrame.

``data_dir`` holds the tables as ``<name>.parquet``. Raw-table reports read
``arrival_stats`` with its declared schema; modelling jobs share one training run per
session and folder. Jobs that prepare data write their tables under the shared checkpoint
folder, return what was written and log how many rows each step dropped.
"""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tarmac.operators import (adjusted, attrition, holdout, names, prepare, profile, publication,
                              reports, temporal)
from tarmac.operators.history import PanelHistory
from tarmac.operators.releases import current_panel
from tarmac.session import scratch_path
from tarmac.sources import read_arrivals, read_releases
from tarmac.sources.tables import table_path

log = logging.getLogger(__name__)


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_arrivals(spark, data_dir)


def _panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare.prepare_panel(read_arrivals(spark, data_dir))


def _features(spark: SparkSession, data_dir: str) -> DataFrame:
    return temporal.temporal_features(_panel(spark, data_dir))


def _written(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    path = scratch_path(spark, name)
    df.write.parquet(path)
    log.info("%s: written to %s", name, path)
    return spark.read.parquet(path)


# Preparation and features.
def prepare_panel(spark, data_dir):
    """Writes the cleaned panel; the same pass counts the rows that each condition drops."""
    counts = Observation("prepare_panel")
    raw = _raw(spark, data_dir).observe(counts, *prepare.preparation_metrics())
    panel = _written(spark, prepare.prepare_panel(raw), "panel")
    log.info("prepare_panel: %s", counts.get)
    return panel


def cutoff_audit(spark, data_dir):
    raw = _raw(spark, data_dir)
    log.info("cutoff_audit: %s", prepare.preparation_counts(raw).first().asDict())
    return prepare.cutoff_audit(raw)


def temporal_features(spark, data_dir):
    """Writes the feature table and reports its size before and after dropping incomplete rows."""
    counts = Observation("temporal_features")
    table = _written(spark, temporal.temporal_features(_panel(spark, data_dir), counts), "features")
    log.info("temporal_features: %s", counts.get)
    return table


def airport_month_features(spark, data_dir):
    """Writes the history features of whole airports and reports how many rows were incomplete."""
    counts = Observation("airport_month_features")
    features = temporal.airport_month_features(_panel(spark, data_dir), counts)
    table = _written(spark, features, "airport-months")
    log.info("airport_month_features: %s", counts.get)
    return table


def row_attrition(spark, data_dir):
    return attrition.row_attrition(_raw(spark, data_dir), _features(spark, data_dir))


def airport_lags(spark, data_dir):
    return temporal.airport_lags(_panel(spark, data_dir))


def global_lags(spark, data_dir):
    return temporal.global_lags(_panel(spark, data_dir))


def global_rolling_means(spark, data_dir):
    return temporal.global_rolling_means(_panel(spark, data_dir))


def year_holdout(spark, data_dir):
    return holdout.year_holdout(_features(spark, data_dir))


def category_codes(spark, data_dir):
    return holdout.category_codes(temporal_features(spark, data_dir))


def holdout_frames(spark, data_dir):
    """Writes the train and test rows, one folder each."""
    frames = holdout.holdout_frames(temporal_features(spark, data_dir))
    path = scratch_path(spark, "holdout")
    frames.write.partitionBy("split").parquet(path)
    return spark.read.schema(frames.schema).parquet(path).select(*frames.columns)


# Profile and quality checks of the raw table.
def table_shape(spark, data_dir):
    return profile.table_shape(spark.read.parquet(table_path(data_dir, "arrival_stats")))


def describe_numeric(spark, data_dir):
    return profile.describe_numeric(_raw(spark, data_dir))


def feature_summary(spark, data_dir):
    return profile.feature_summary(_raw(spark, data_dir))


def period_coverage(spark, data_dir):
    return profile.period_coverage(_raw(spark, data_dir))


def entity_cardinality(spark, data_dir):
    return profile.entity_cardinality(_raw(spark, data_dir))


def rows_per_year(spark, data_dir):
    return profile.rows_per_year(_raw(spark, data_dir))


def missing_value_report(spark, data_dir):
    return profile.missing_value_report(_raw(spark, data_dir))


def duplicate_key_count(spark, data_dir):
    return profile.duplicate_key_count(_raw(spark, data_dir))


def delayed_exceeds_flights(spark, data_dir):
    return profile.delayed_exceeds_flights(_raw(spark, data_dir))


def cause_count_reconciliation(spark, data_dir):
    return profile.cause_count_reconciliation(_raw(spark, data_dir))


def delayed_histogram(spark, data_dir):
    return profile.delayed_histogram(_raw(spark, data_dir))


def log_delayed_histogram(spark, data_dir):
    return profile.log_delayed_histogram(_raw(spark, data_dir))


def numeric_histograms(spark, data_dir):
    return profile.numeric_histograms(_raw(spark, data_dir))


def delay_rate_distribution(spark, data_dir):
    return profile.delay_rate_distribution(_raw(spark, data_dir))


def correlation_matrix(spark, data_dir):
    return profile.correlation_matrix(_raw(spark, data_dir))


def approx_delay_rate_quantiles(spark, data_dir):
    return profile.approx_delay_rate_quantiles(_raw(spark, data_dir))


def approx_route_cardinality(spark, data_dir):
    return profile.approx_route_cardinality(_raw(spark, data_dir))


def preview_rows(spark, data_dir):
    return profile.preview_rows(_raw(spark, data_dir))


def volume_delay_sample(spark, data_dir):
    return profile.volume_delay_sample(_raw(spark, data_dir))


# Trends, rankings and cause mix.
def yearly_delay_rate(spark, data_dir):
    return reports.yearly_delay_rate(_raw(spark, data_dir))


def monthly_seasonality(spark, data_dir):
    return reports.monthly_seasonality(_raw(spark, data_dir))


def year_month_pivot(spark, data_dir):
    return reports.year_month_pivot(_raw(spark, data_dir))


def carrier_delay_ranking(spark, data_dir):
    return reports.carrier_delay_ranking(_raw(spark, data_dir))


def airport_delay_ranking(spark, data_dir):
    return reports.airport_delay_ranking(_raw(spark, data_dir))


def worst_airports(spark, data_dir):
    return reports.worst_airports(_raw(spark, data_dir))


def best_airports(spark, data_dir):
    return reports.best_airports(_raw(spark, data_dir))


def carrier_vs_median(spark, data_dir):
    return reports.carrier_vs_median(_raw(spark, data_dir))


def top_carriers_by_delays(spark, data_dir):
    return reports.top_carriers_by_delays(_raw(spark, data_dir))


def top_carriers_by_volume(spark, data_dir):
    return reports.top_carriers_by_volume(_raw(spark, data_dir))


def top_carrier_trend(spark, data_dir):
    return reports.top_carrier_trend(_raw(spark, data_dir))


def cause_totals(spark, data_dir):
    return reports.cause_totals(_raw(spark, data_dir))


def cause_means(spark, data_dir):
    return reports.cause_means(_raw(spark, data_dir))


def cause_mix_by_year(spark, data_dir):
    return reports.cause_mix_by_year(_raw(spark, data_dir))


def carrier_mix_adjusted_rate(spark, data_dir):
    return adjusted.carrier_mix_adjusted_rate(_raw(spark, data_dir))


def delay_change_drivers(spark, data_dir):
    return adjusted.delay_change_drivers(_raw(spark, data_dir))


def traffic_recovery(spark, data_dir):
    panel = current_panel(_raw(spark, data_dir), read_releases(spark, data_dir),
                          ["year", "month", "airport", "arr_flights", "arr_del15"])
    return adjusted.traffic_recovery(panel)


def carrier_rename_history(spark, data_dir):
    return names.carrier_rename_history(_raw(spark, data_dir))


# Release maintenance and validation.
def release_upsert(spark, data_dir):
    """Applies every release to a fresh current-panel table and returns that table."""
    from tarmac.operators.releases import ReleaseUpserter
    upserter = ReleaseUpserter(spark, scratch_path(spark, "current-panel"))
    upserter.apply(_raw(spark, data_dir), read_releases(spark, data_dir), "all")
    return upserter.panel()


def panel_history(spark, data_dir):
    """Writes every version of each route's months and returns that table."""
    history = PanelHistory(spark, scratch_path(spark, "panel-history"))
    history.add(_raw(spark, data_dir), read_releases(spark, data_dir), "all")
    return history.table()


def quality_quarantine(spark, data_dir):
    """Validates every raw row, writes the accepted and quarantined tables, returns all rows."""
    from tarmac.operators.quality import validate_rows, write_validated
    from tarmac.sources import read_airports, read_carriers
    out = scratch_path(spark, "quality")
    validated = validate_rows(_raw(spark, data_dir), read_carriers(spark, data_dir),
                              read_airports(spark, data_dir))
    log.info("quality_quarantine: rows per reason: %s", write_validated(validated, out))
    accepted = spark.read.parquet(os.path.join(out, "accepted"))
    quarantined = spark.read.parquet(os.path.join(out, "quarantined"))
    ok = accepted.withColumn("reasons", F.array().cast("array<string>")) \
        .withColumn("status", F.lit("ok"))
    bad = quarantined.withColumn("status", F.lit("quarantined"))
    return ok.unionByName(bad)


# Continuity and revisions.
def point_in_time_lags(spark, data_dir):
    return publication.point_in_time_lags(_panel(spark, data_dir), read_releases(spark, data_dir))


def route_gaps(spark, data_dir):
    from tarmac.operators.revisions import route_gaps as gaps
    return gaps(_raw(spark, data_dir))


def revision_impact(spark, data_dir):
    from tarmac.operators.revisions import revision_impact as impact
    return impact(_raw(spark, data_dir), read_releases(spark, data_dir))


def late_rows(spark, data_dir):
    from tarmac.operators.revisions import late_rows as late
    return late(_raw(spark, data_dir), read_releases(spark, data_dir))
