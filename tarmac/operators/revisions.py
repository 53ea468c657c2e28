"""Route continuity and the effect of revision releases.

Lags in the feature table count rows, not months, so a route that skips months gets lags
from further back than one month; ``route_gaps`` measures how often that happens. Revision
files restate earlier rows; ``revision_impact`` shows, per revision release, how many keys
it restated, how many it changed and how it moved their pooled delay rate.

Both jobs window over one key at a time (a route, or a key's versions), whose rows are
bounded by the fixed time span and release log, whatever the table size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.config import KEY_COLS, MEASURE_COLS
from tarmac.functions.columns import ratio
from tarmac.operators.releases import with_publication


def route_gaps(arrivals: DataFrame) -> DataFrame:
    """Per route (carrier, airport): reporting span, months reported and months skipped.

    Months are the distinct valid (year, month) periods with at least one row of the route.
    ``longest_gap`` is the largest number of consecutive missing months inside the span.
    """
    periods = (arrivals.filter(F.col("month").between(1, 12) & F.col("year").isNotNull()
                               & F.col("carrier").isNotNull() & F.col("airport").isNotNull())
               .select("carrier", "airport",
                       (F.col("year") * 12 + F.col("month") - 1).alias("_p"))
               .distinct())
    w = Window.partitionBy("carrier", "airport").orderBy("_p")
    stepped = periods.withColumn("_gap", F.col("_p") - F.lag("_p").over(w) - 1)
    agg = stepped.groupBy("carrier", "airport").agg(
        F.min("_p").alias("_first"), F.max("_p").alias("_last"),
        F.count(F.lit(1)).alias("months_reported"),
        F.coalesce(F.max("_gap"), F.lit(0)).alias("longest_gap"))

    def to_date(p):
        return F.make_date((p / 12).cast("int"), (p % 12 + 1).cast("int"), F.lit(1))

    return agg.select(
        "carrier", "airport", to_date(F.col("_first")).alias("first_month"),
        to_date(F.col("_last")).alias("last_month"),
        F.col("months_reported").cast("long"),
        (F.col("_last") - F.col("_first") + 1 - F.col("months_reported")).cast("long")
        .alias("months_skipped"),
        F.col("longest_gap").cast("long"))


def revision_impact(arrivals: DataFrame, releases: DataFrame) -> DataFrame:
    """Per revision release: rows, keys restated, keys changed and the pooled-rate shift.

    A key's versions are its rows ordered by (published_at, release_id); the version a
    revision row restates is the key's latest row from an earlier release. ``rate_before``
    and ``rate_after`` pool arr_del15 over arr_flights of the restated keys before and after.
    """
    stamped = (with_publication(arrivals, releases)
               .filter(F.col("published_at").isNotNull() & F.col("month").isNotNull()))
    # One row per key and release: the release's own repeats of a key collapse first.
    per_release = (stamped.groupBy(*KEY_COLS, "release_id", "published_at")
                   .agg(F.max(F.struct(*MEASURE_COLS)).alias("_row"))
                   .select(*KEY_COLS, "release_id", "published_at", "_row.*"))
    versions = Window.partitionBy(*KEY_COLS).orderBy("published_at", "release_id")
    prev = per_release.select(
        *KEY_COLS, "release_id",
        F.lag("arr_flights").over(versions).alias("_prev_flights"),
        F.lag("arr_del15").over(versions).alias("_prev_del15"),
        F.lag("release_id").over(versions).alias("_prev_release"),
        *MEASURE_COLS,
        F.lag(F.struct(*MEASURE_COLS)).over(versions).alias("_prev_row"))
    revisions = releases.filter(F.col("kind") == "revision").select("release_id", "file_name")
    rows = stamped.groupBy("release_id").agg(F.count(F.lit(1)).alias("rows"))
    restated = prev.filter(F.col("_prev_release").isNotNull())
    changed = F.col("_prev_row") != F.struct(*MEASURE_COLS)
    impact = restated.groupBy("release_id").agg(
        F.count(F.lit(1)).alias("keys_restated"),
        F.count_if(F.coalesce(changed, F.lit(True))).alias("keys_changed"),
        F.coalesce(F.sum("_prev_flights"), F.lit(0.0)).alias("_fb"),
        F.coalesce(F.sum("_prev_del15"), F.lit(0.0)).alias("_db"),
        F.coalesce(F.sum("arr_flights"), F.lit(0.0)).alias("_fa"),
        F.coalesce(F.sum("arr_del15"), F.lit(0.0)).alias("_da"))
    # The release log is small (one row per published file): broadcast it.
    return (F.broadcast(revisions).join(rows, "release_id", "left")
            .join(impact, "release_id", "left")
            .select("release_id", "file_name",
                    F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
                    F.coalesce("keys_restated", F.lit(0)).cast("long").alias("keys_restated"),
                    F.coalesce("keys_changed", F.lit(0)).cast("long").alias("keys_changed"),
                    ratio("_db", "_fb").alias("rate_before"),
                    ratio("_da", "_fa").alias("rate_after")))


def late_rows(arrivals: DataFrame, releases: DataFrame) -> DataFrame:
    """Per release: its rows, the rows of an earlier period than its own, and how late.

    A row is late when its (year, month) precedes the release's (period_year,
    period_month). ``max_months_late`` is the largest gap in months; ``earliest_month`` the
    first day of the earliest late period. Rows without a valid month
    count as rows but are not judged.
    """
    rel = releases.select("release_id", "file_name", "kind",
                          (F.col("period_year") * 12 + F.col("period_month") - 1)
                          .alias("_rp"))
    rows = (arrivals.filter(F.col("month").between(1, 12))
            .select("release_id", (F.col("year") * 12 + F.col("month") - 1).alias("_p")))
    per = arrivals.groupBy("release_id").agg(F.count(F.lit(1)).alias("_rows"))
    joined = rows.join(F.broadcast(rel.select("release_id", "_rp")), "release_id", "inner")
    late = joined.filter(F.col("_p") < F.col("_rp")).groupBy("release_id").agg(
        F.count(F.lit(1)).alias("_late"), F.max(F.col("_rp") - F.col("_p")).alias("_gap"),
        F.min("_p").alias("_earliest"))
    # The release log is small (one row per published file): broadcast it.
    return (F.broadcast(rel).join(per, "release_id", "left").join(late, "release_id", "left")
            .select("release_id", "file_name", "kind",
                    F.coalesce("_rows", F.lit(0)).cast("long").alias("rows"),
                    F.coalesce("_late", F.lit(0)).cast("long").alias("late_rows"),
                    F.coalesce("_gap", F.lit(0)).cast("long").alias("max_months_late"),
                    F.make_date((F.col("_earliest") / 12).cast("int"),
                                (F.col("_earliest") % 12 + 1).cast("int"), F.lit(1))
                    .alias("earliest_month")))


# Reference SQL over the tables registered as ``arrival_stats`` and ``releases``.
LATE_ROWS_SQL = """
WITH r AS (SELECT release_id, file_name, kind, period_year * 12 + period_month - 1 AS rp
           FROM releases),
a AS (SELECT release_id, year * 12 + month - 1 AS p FROM arrival_stats
      WHERE month BETWEEN 1 AND 12),
per AS (SELECT release_id, COUNT(*) AS n FROM arrival_stats GROUP BY release_id),
late AS (SELECT a.release_id, COUNT(*) AS n, MAX(r.rp - a.p) AS gap, MIN(a.p) AS earliest
         FROM a JOIN r USING (release_id) WHERE a.p < r.rp GROUP BY a.release_id)
SELECT r.release_id, r.file_name, r.kind, CAST(COALESCE(per.n, 0) AS BIGINT) AS rows,
       CAST(COALESCE(late.n, 0) AS BIGINT) AS late_rows,
       CAST(COALESCE(late.gap, 0) AS BIGINT) AS max_months_late,
       make_date(CAST(floor(late.earliest / 12) AS INTEGER),
                 CAST(late.earliest % 12 + 1 AS INTEGER), 1) AS earliest_month
FROM r LEFT JOIN per USING (release_id) LEFT JOIN late USING (release_id)
"""
