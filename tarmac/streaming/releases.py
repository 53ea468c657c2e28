"""Streaming ingest of release files into the current panel and the yearly rates.

Release files land in a folder; a file stream reads them (a few files per micro-batch) and
``foreachBatch`` merges each batch into the current panel with ``ReleaseUpserter``: rows of
an unknown release or without a month are set aside under the batch id, every other row
competes for its key by (published_at, release_id). The release log is read anew for every
batch, and rows whose release has become known join the next one. The stream's checkpoint
records which files were processed; a batch replayed after a crash replaces its own folders,
so a restart neither loses nor repeats rows.

The yearly rates come from monthly totals. Each batch adds the totals of the months it
touched, and the newest totals of a month count.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tarmac.functions.columns import ratio
from tarmac.operators.releases import ReleaseUpserter
from tarmac.sources import ARRIVAL_SCHEMA


@dataclass
class ReleaseStream:
    """Current panel (and optionally yearly rates) maintained from a landing folder."""

    spark: SparkSession
    landing_dir: str
    releases: Callable[[], DataFrame]
    root: str
    files_per_trigger: int = 4
    yearly: bool = False

    @property
    def upserter(self) -> ReleaseUpserter:
        return ReleaseUpserter(self.spark, os.path.join(self.root, "current"))

    @property
    def monthly_path(self) -> str:
        return os.path.join(self.root, "monthly_totals")

    @property
    def checkpoint_path(self) -> str:
        return os.path.join(self.root, "_stream_checkpoint")

    def _each_batch(self, batch: DataFrame, batch_id: int) -> None:
        touched = self.upserter.apply(batch, self.releases(), str(batch_id), skip_applied=False)
        if self.yearly:
            totals = (self.upserter.months(touched, ["year", "month", "arr_flights", "arr_del15"])
                      .groupBy("year", "month").agg(F.sum("arr_flights").alias("flights"),
                                                    F.sum("arr_del15").alias("delayed")))
            totals.write.mode("overwrite").parquet(f"{self.monthly_path}/batch={batch_id}")

    def start(self, available_now: bool = True) -> StreamingQuery:
        stream = (self.spark.readStream.schema(ARRIVAL_SCHEMA)
                  .option("maxFilesPerTrigger", self.files_per_trigger)
                  .option("recursiveFileLookup", "true")
                  .parquet(self.landing_dir))
        writer = (stream.writeStream.foreachBatch(self._each_batch)
                  .option("checkpointLocation", self.checkpoint_path))
        writer = writer.trigger(availableNow=True) if available_now \
            else writer.trigger(processingTime="1 minute")
        return writer.start()

    def panel(self) -> DataFrame:
        return self.upserter.panel()

    def quarantine(self) -> DataFrame:
        """Rows without a month or whose release is still unknown."""
        known = self.releases().select("release_id")
        waiting = self.upserter.waiting().drop("batch")
        return waiting.filter("month IS NULL").unionByName(
            waiting.filter("month IS NOT NULL").join(known, "release_id", "left_anti"))

    def yearly_rates(self) -> DataFrame:
        """Pooled delay rate per year over the newest totals of every month."""
        months = (self.spark.read.schema("year int, month int, flights double, delayed double, batch long")
                  .parquet(self.monthly_path).groupBy("year", "month")
                  .agg(F.max(F.struct("batch", "flights", "delayed")).alias("newest")))
        return (months.groupBy("year")
                .agg(F.coalesce(F.sum("newest.flights"), F.lit(0.0)).alias("total_flights"),
                     F.coalesce(F.sum("newest.delayed"), F.lit(0.0)).alias("total_delayed"))
                .withColumn("delay_rate", ratio("total_delayed", "total_flights")))


def _yearly_sql() -> str:
    from tarmac.operators.releases import RELEASE_UPSERT_SQL
    return f"""
SELECT year, COALESCE(SUM(arr_flights), 0) AS total_flights,
       COALESCE(SUM(arr_del15), 0) AS total_delayed,
       CASE WHEN COALESCE(SUM(arr_flights), 0) <> 0
            THEN COALESCE(SUM(arr_del15), 0) / COALESCE(SUM(arr_flights), 0) END AS delay_rate
FROM ({RELEASE_UPSERT_SQL}) AS current_panel GROUP BY year
"""


YEARLY_RATE_STREAM_SQL = _yearly_sql()
