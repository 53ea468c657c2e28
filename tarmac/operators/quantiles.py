"""Exact, linearly interpolated quantiles without holding a column in one task.

``percentile`` keeps every value of a group in one aggregation buffer. Here values are
first counted per distinct value (map-side combined, so a hot value is one row), then
placed in monotone buckets of relative width 2^-10 by a log-scale key. Prefix sums over
the bucket sizes give each bucket's first rank, a window inside each bucket gives each
value's, and the values holding the wanted ranks are picked by one aggregation. The
quantile at probability p sits at 0-based position p·(n − 1); between order statistics it
is interpolated linearly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BUCKETS_PER_OCTAVE = 1024.0


def _order_key(v: Column) -> Column:
    """A bucket number that never decreases as ``v`` grows (NaN-free doubles)."""
    mag = F.floor(F.log2(F.abs(v)) * F.lit(_BUCKETS_PER_OCTAVE))
    return (F.when(v > 0, F.lit(10_000_000) + mag)
            .when(v < 0, -F.lit(10_000_000) - mag)
            .otherwise(F.lit(0))).cast("long")


def exact_quantiles(long_df: DataFrame, group_cols: list[str], value_col: str,
                    probs: list[float]) -> DataFrame:
    """Quantiles of ``value_col`` per group of ``group_cols``: columns ``q0, q1, ...``.

    NULL values are skipped; groups without any value are absent. ``qi`` belongs to
    ``probs[i]``. Every distinct value learns its rank range [start, start + count) from
    the bucket offsets and a window inside its bucket, and checks itself against the
    wanted ranks; one final aggregation per group picks the order statistics.
    """
    v = F.col(value_col).cast("double")
    freq = (long_df.filter(v.isNotNull())
            .groupBy(*group_cols, v.alias("_v"))
            .agg(F.count(F.lit(1)).alias("_c"))
            .withColumn("_b", _order_key(F.col("_v"))))
    gw = Window.partitionBy(*group_cols)
    buckets = (freq.groupBy(*group_cols, "_b").agg(F.sum("_c").alias("_bn"))
               .select(*group_cols, "_b",
                       F.coalesce(F.sum("_bn").over(
                           gw.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)),
                           F.lit(0)).alias("_bstart"),
                       F.sum("_bn").over(gw).alias("_n")))
    ranked = (freq.join(buckets, on=group_cols + ["_b"], how="inner")
              .withColumn("_start", F.col("_bstart") + F.coalesce(F.sum("_c").over(
                  Window.partitionBy(*group_cols, "_b").orderBy("_v")
                  .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))))
    aggs = []
    for i, p in enumerate(probs):
        pos = F.lit(float(p)) * (F.col("_n") - 1)
        for end, r in (("lo", F.floor(pos)), ("hi", F.ceil(pos))):
            inside = (r >= F.col("_start")) & (r < F.col("_start") + F.col("_c"))
            aggs.append(F.max(F.when(inside, F.col("_v"))).alias(f"_{end}{i}"))
    aggs.append(F.max("_n").alias("_n"))
    picked = ranked.groupBy(*group_cols).agg(*aggs)
    out = []
    for i, p in enumerate(probs):
        lo, hi = F.col(f"_lo{i}"), F.col(f"_hi{i}")
        pos = F.lit(float(p)) * (F.col("_n") - 1)
        out.append(F.when(hi == lo, lo).otherwise(lo + (pos - F.floor(pos)) * (hi - lo))
                   .alias(f"q{i}"))
    return picked.select(*group_cols, *out)
