"""What was published when: the history known at a month's start, and every version of a row.

Files restate earlier months, so a figure has two times: the month it is for and the moment it was
published. A version of a month's figures is the newest known from the month after its
publication until the next version replaces it. These spans turn "what was known then" into a
comparison of month numbers inside one route, whose size is bounded by the time span and the
number of files, however much the table grows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.config import LAGS
from tarmac.operators.prepare import PREPARE_PANEL_SQL


def _month_number(year: Column, month: Column) -> Column:
    return year * 12 + month - 1


def statements(panel: DataFrame, releases: DataFrame) -> DataFrame:
    """One row per month of a route and release that states it, with the span of months that it informs.

    ``since`` is the first month that began after the publication and after the month itself,
    ``until`` the first one that a newer statement informs (NULL for the newest). Rows of unknown
    releases are left out; of differing rows in one release the higher rate counts.
    """
    published = releases.filter("published_at IS NOT NULL").select("release_id", "published_at")
    period = _month_number(F.col("year"), F.col("month"))
    # The release log is small: a file a month and its revisions.
    rows = (panel.join(F.broadcast(published), "release_id")
            .groupBy("airport", "carrier", period.alias("period"), "published_at", "release_id")
            .agg(F.max("delay_rate").alias("rate")))
    seen = _month_number(F.year("published_at"), F.month("published_at"))
    newer = Window.partitionBy("airport", "carrier", "period").orderBy("published_at", "release_id")
    since = F.greatest(seen, F.col("period")) + 1
    return rows.withColumn("since", since).withColumn("until", F.lead("since").over(newer))


def point_in_time_lags(panel: DataFrame, releases: DataFrame) -> DataFrame:
    """Per route and month, the delay rate and the earlier rates that were published by its first day.

    ``known1_delay`` is the rate of the latest earlier month then known, by its newest version of that
    time; ``known_months`` counts all such months and ``months_behind`` tells how old the latest
    is. Files published later change none of them, so a model trained on these columns sees what it
    would have seen.
    """
    versions = (statements(panel, releases).groupBy("airport", "carrier")
                .agg(F.sort_array(F.collect_list(F.struct("period", "since", "until", "rate")), asc=False)
                     .alias("versions")))
    months = versions.select("airport", "carrier", "versions",
                             F.explode(F.filter("versions", lambda v: v.until.isNull())).alias("own"))
    at = F.col("own.period")
    known = F.filter("versions", lambda v: (v.since <= at) & (v.until.isNull() | (v.until > at)))
    rows = months.select("airport", "carrier", "own", known.alias("known"))
    return rows.select(
        F.floor(at / 12).cast("int").alias("year"), (at % 12 + 1).cast("int").alias("month"),
        "carrier", "airport", F.col("own.rate").alias("delay_rate"),
        F.size("known").cast("long").alias("known_months"),
        (at - F.get("known", F.lit(0)).period).cast("int").alias("months_behind"),
        *[F.get("known", F.lit(k - 1)).rate.alias(f"known{k}_delay") for k in LAGS])


POINT_IN_TIME_LAGS_SQL = f"""
WITH v AS (
  SELECT carrier, airport, make_date(year, month, 1) AS d, published_at, release_id, MAX(delay_rate) AS rate
  FROM ({PREPARE_PANEL_SQL}) JOIN releases USING (release_id)
  WHERE published_at IS NOT NULL GROUP BY ALL),
k AS (SELECT * FROM v QUALIFY ROW_NUMBER() OVER
        (PARTITION BY carrier, airport, d ORDER BY published_at DESC, release_id DESC) = 1),
e AS (
  SELECT k.carrier, k.airport, k.d, v.d AS earlier, v.rate
  FROM k JOIN v ON k.carrier = v.carrier AND k.airport = v.airport AND v.d < k.d AND v.published_at < k.d
  QUALIFY ROW_NUMBER() OVER (PARTITION BY k.carrier, k.airport, k.d, v.d
                             ORDER BY v.published_at DESC, v.release_id DESC) = 1),
h AS (SELECT carrier, airport, d, COUNT(*) AS n, MAX(earlier) AS latest,
             LIST(rate ORDER BY earlier DESC) AS rates FROM e GROUP BY ALL)
SELECT CAST(year(k.d) AS INTEGER) AS year, CAST(month(k.d) AS INTEGER) AS month, k.carrier, k.airport,
       k.rate AS delay_rate, COALESCE(n, 0) AS known_months,
       CAST(date_diff('month', latest, k.d) AS INTEGER) AS months_behind,
       rates[1] AS known1_delay, rates[2] AS known2_delay, rates[3] AS known3_delay
FROM k LEFT JOIN h ON k.carrier = h.carrier AND k.airport = h.airport AND k.d = h.d
"""
