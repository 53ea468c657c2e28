"""Places and lags in one long order without a single-task window.

A window with no ``partitionBy`` sorts the whole table in one task. Here rows are dealt to tasks by
ranges of the order, whose size depends on nothing but the number of tasks. A row's place is its
place in its range plus the rows of the ranges before. Its earlier rows lie in the same range,
or among the last few rows of the ranges before, which are few enough for every task to know.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def number_rows(df: DataFrame, order: list[Column], name: str) -> DataFrame:
    """Adds ``name``, the place of each row (from 1) in the given order of the whole table.

    Rows are dealt to tasks by ranges of the order and numbered there; each task's numbers
    start after the rows of the ranges before it. The order should have no ties.
    """
    ranges = df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()).checkpoint()
    # One row per task.
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = (ranges.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
              .select("_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start")))
    place = F.row_number().over(Window.partitionBy("_range").orderBy(*order))
    return (ranges.withColumn(name, place).join(F.broadcast(starts), "_range")
            .withColumn(name, F.col(name) + F.col("_start")).drop("_range", "_start"))


def sequence_lags(df: DataFrame, order: list[str], value_cols: list[str], max_lag: int = 3,
                  partition: list[str] | None = None) -> DataFrame:
    """Adds ``_lag{k}_{v}`` (k = 1..max_lag), the value ``v`` of the k-th earlier row of the whole table.

    Rows are ordered by the columns ``order``, ascending with NULLs first; rows tied on all of them
    have an arbitrary but fixed order. The first k rows get NULL. With ``partition`` columns, only rows
    with the same values there count as earlier, and a group may be as large as it likes.
    """
    partition = partition or []
    order = [*partition, *order]
    keys = [F.col(c).asc_nulls_first() for c in order]
    ranges = (df.repartitionByRange(*keys).withColumns(
        {"_range": F.spark_partition_id(), "_row": F.monotonically_increasing_id()}).checkpoint())
    values = F.struct(*dict.fromkeys([*partition, *value_cols]))
    own = Window.partitionBy("_range").orderBy(*keys, "_row")
    back = Window.partitionBy("_range").orderBy(*[F.col(c).desc_nulls_last() for c in order], F.desc("_row"))
    # The last rows of each range, a few per task.
    tails = (ranges.select("_range", values.alias("_v"), F.row_number().over(back).alias("_back"))
             .filter(F.col("_back") <= max_lag))
    earlier = Window.orderBy("_range", F.desc("_back")).rowsBetween(-max_lag, -1)
    before = (tails.withColumn("_before", F.collect_list("_v").over(earlier))
              .groupBy("_range").agg(F.max_by("_before", "_back").alias("_before")))
    ranked = ranges.withColumns({"_rn": F.row_number().over(own), **{
        f"_in{k}": F.lag(values, k).over(own) for k in range(1, max_lag + 1)}})
    joined = ranked.join(F.broadcast(before), "_range", "left")
    out = {}
    for k in range(1, max_lag + 1):
        beyond = F.try_element_at("_before", F.least(F.col("_rn") - k - 1, F.lit(-1)))
        found = F.when(F.col("_rn") > k, F.col(f"_in{k}")).otherwise(beyond)
        same = reduce(and_, [found[c].eqNullSafe(F.col(c)) for c in partition], F.lit(True))
        out |= {f"_lag{k}_{v}": F.when(same, found[v]) for v in value_cols}
    return joined.select(*df.columns, *[c.alias(name) for name, c in out.items()])
