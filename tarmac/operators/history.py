"""Every version of each (year, month, carrier, airport): what a report would have said at any moment.

A release that holds a key states its figures anew. Statements are ordered by ``published_at``, then
``release_id``; one that differs from the statement before it starts a new version, which is valid until
the next one.
"""

from __future__ import annotations

import datetime as _dt
import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.config import KEY_COLS
from tarmac.operators.releases import PANEL_COLUMNS, admissible, with_publication
from tarmac.session import path_exists
from tarmac.sources import ARRIVAL_SCHEMA

_FIGURES = [c for c in PANEL_COLUMNS if c not in [*KEY_COLS, "release_id", "published_at"]]
_STATEMENTS = T.StructType([*ARRIVAL_SCHEMA.fields, T.StructField("published_at", T.TimestampNTZType())])
_VERSIONS = T.StructType([*ARRIVAL_SCHEMA.fields, T.StructField("version", T.IntegerType()),
                          T.StructField("valid_from", T.TimestampNTZType()),
                          T.StructField("valid_to", T.TimestampNTZType())])


def statements(rows: DataFrame) -> DataFrame:
    """One row per key and release; of differing rows in one release, the one that the current panel takes."""
    figures = F.max(F.struct(*_FIGURES)).alias("_f")
    return (rows.groupBy(*KEY_COLS, "release_id", "published_at").agg(figures)
            .select(*KEY_COLS, "release_id", "published_at", "_f.*").select(*PANEL_COLUMNS))


def versions(stated: DataFrame) -> DataFrame:
    """Numbers the versions of every key and dates them. A key has at most one row per release."""
    in_turn = Window.partitionBy(*KEY_COLS).orderBy("published_at", "release_id")
    figures = F.struct(*_FIGURES)
    changed = stated.withColumn("_same", F.lag(figures).over(in_turn).eqNullSafe(figures)).filter("NOT _same")
    return (changed.withColumn("version", F.row_number().over(in_turn))
            .withColumn("valid_to", F.lead("published_at").over(in_turn))
            .withColumnRenamed("published_at", "valid_from").select(*_VERSIONS.names))


def as_of(history: DataFrame, moment: _dt.datetime) -> DataFrame:
    """The panel as it stood at ``moment``: the version of each key that was valid then."""
    at = F.lit(moment).cast("timestamp_ntz")
    return history.filter((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))


@dataclass
class PanelHistory:
    """The history table under ``root/history``, by year and month.

    ``root/statements`` keeps the rows of each batch as they came, also where it changed nothing: a release that arrives
    late can come between two equal statements. A batch rewrites the history of the months it touches and of
    no others. Its id names its content, so a batch that is added again, or stopped halfway and repeated,
    replaces itself.
    """

    spark: SparkSession
    root: str

    def _read(self, table: str, schema: T.StructType) -> DataFrame:
        path = os.path.join(self.root, table)
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(path).select(*schema.names)

    def _write(self, rows: DataFrame, table: str, *by: str) -> None:
        """Replaces the partitions that ``rows`` has."""
        (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("year", "month", *by)
         .parquet(os.path.join(self.root, table)))

    def table(self) -> DataFrame:
        return self._read("history", _VERSIONS)

    def add(self, arrivals: DataFrame, releases: DataFrame, batch_id: str) -> None:
        """Adds the rows of one or more releases.

        Rows without a month or of a release that ``releases`` does not name are left out; add them again
        once it does.
        """
        stated = admissible(with_publication(arrivals, releases)).withColumn("batch", F.lit(batch_id))
        self._write(stated, "statements", "batch")
        month = F.coalesce("year", F.lit(0)) * 12 + F.col("month")
        touched = [r.m for r in stated.select(month.alias("m")).distinct().collect()]  # bounded by the time span
        # Dealt by month and carrier once, which serves the grouping of statements and of versions and puts a
        # month into few files. Two batches can hold the same release.
        known = (self._read("statements", _STATEMENTS).filter(month.isin(touched))
                 .repartition("year", "month", "carrier"))
        self._write(versions(statements(known)), "history")


PANEL_HISTORY_SQL = f"""
WITH s AS (
  SELECT a.*, r.published_at FROM arrival_stats a JOIN releases r USING (release_id)
  WHERE a.month IS NOT NULL AND r.published_at IS NOT NULL),
one AS (
  SELECT * FROM s QUALIFY ROW_NUMBER() OVER (PARTITION BY {", ".join(KEY_COLS)}, release_id
    ORDER BY {", ".join(f"{c} DESC NULLS LAST" for c in _FIGURES)}) = 1),
before AS (
  SELECT *, ROW({", ".join(_FIGURES)}) AS figures, LAG(ROW({", ".join(_FIGURES)})) OVER w AS earlier,
         ROW_NUMBER() OVER w AS turn
  FROM one WINDOW w AS (PARTITION BY {", ".join(KEY_COLS)} ORDER BY published_at, release_id))
SELECT {", ".join(ARRIVAL_SCHEMA.names)}, CAST(ROW_NUMBER() OVER w AS INTEGER) AS version,
       published_at AS valid_from, LEAD(published_at) OVER w AS valid_to
FROM before WHERE turn = 1 OR figures IS DISTINCT FROM earlier
WINDOW w AS (PARTITION BY {", ".join(KEY_COLS)} ORDER BY published_at, release_id)
"""
