"""Where raw rows are lost on their way to the training and test tables."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.config import CUTOFF
from tarmac.functions.columns import month_start
from tarmac.operators.holdout import HOLDOUT_FRAMES_SQL
from tarmac.operators.prepare import PREPARE_PANEL_SQL
from tarmac.operators.temporal import TEMPORAL_FEATURES_SQL

STEPS = ["positive_flights", "valid_month", "before_cutoff", "complete_rows", "full_years"]


def row_attrition(arrivals: DataFrame, features: DataFrame, cutoff: _dt.date = CUTOFF) -> DataFrame:
    """Rows before, lost in and after each step; a row is lost at the first step that it fails.

    ``features`` is the feature table made from ``arrivals``. One pass counts the raw rows, one the
    feature rows per year; the last step keeps years whose rows cover all twelve months.
    """
    positive = F.col("arr_flights") > 0
    valid = positive & F.col("month").between(1, 12)
    kept = [F.lit(True), positive, valid, valid & (month_start() < F.lit(cutoff))]
    raw = arrivals.agg(F.array(*[F.count_if(k) for k in kept]).alias("left"))
    years = features.groupBy("year").agg(F.count(F.lit(1)).alias("n"), F.count_distinct("month").alias("months"))
    total = lambda c: F.coalesce(F.sum(c), F.lit(0))
    later = years.agg(F.array(total("n"), total(F.when(F.col("months") == 12, F.col("n")))).alias("left"))
    rows = (raw.select(F.posexplode("left").alias("step", "rows_out"))
            .unionByName(later.select(F.posexplode("left").alias("step", "rows_out"))
                         .withColumn("step", F.col("step") + len(kept))))
    before = F.lag("rows_out").over(Window.orderBy("step"))  # six rows
    return (rows.withColumn("rows_in", before).filter("step > 0")
            .select("step", F.element_at(F.array(*map(F.lit, STEPS)), F.col("step")).alias("name"), "rows_in",
                    (F.col("rows_in") - F.col("rows_out")).alias("rows_dropped"), "rows_out"))


ROW_ATTRITION_SQL = f"""
WITH n AS (
  SELECT 0 AS step, COUNT(*) AS rows_out FROM arrival_stats
  UNION ALL SELECT 1, COUNT(*) FROM arrival_stats WHERE arr_flights > 0
  UNION ALL SELECT 2, COUNT(*) FROM arrival_stats WHERE arr_flights > 0 AND month BETWEEN 1 AND 12
  UNION ALL SELECT 3, COUNT(*) FROM ({PREPARE_PANEL_SQL})
  UNION ALL SELECT 4, COUNT(*) FROM ({TEMPORAL_FEATURES_SQL})
  UNION ALL SELECT 5, COUNT(*) FROM ({HOLDOUT_FRAMES_SQL})),
s AS (SELECT step, LAG(rows_out) OVER (ORDER BY step) AS rows_in, rows_out FROM n)
SELECT step, ['positive_flights', 'valid_month', 'before_cutoff', 'complete_rows', 'full_years'][step] AS name,
       rows_in, rows_in - rows_out AS rows_dropped, rows_out
FROM s WHERE step > 0
"""
