"""Comparisons on equal terms: carriers by where and when they fly, airports by the same month of a base year."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions.columns import month_start, ratio
from tarmac.operators.releases import RELEASE_UPSERT_SQL
from tarmac.session import spread


def comparable_rows(arrivals: DataFrame) -> DataFrame:
    """Rows with arrivals, a delayed count and a valid month."""
    return arrivals.filter((F.col("arr_flights") > 0) & F.col("arr_del15").isNotNull()
                           & F.col("month").between(1, 12))


def carrier_mix_adjusted_rate(arrivals: DataFrame) -> DataFrame:
    """Per carrier, delayed arrivals against those expected from the airports and months it flies in.

    A row's expected delays are its arrivals times the pooled rate of its airport in that month. A
    ``ratio`` above 1 means later than others at the same places and times. Rows are dealt by airport
    and month once, which serves both the pooled rate and the first sum per carrier.
    """
    place = ["airport", "year", "month"]
    routes = (spread(comparable_rows(arrivals), *place).groupBy(*place, "carrier")
              .agg(F.sum("arr_flights").alias("flights"), F.sum("arr_del15").alias("delayed")))
    here = Window.partitionBy(*place)  # the carriers of one airport in one month
    rate = F.sum("delayed").over(here) / F.sum("flights").over(here)
    return (routes.withColumn("expected", F.col("flights") * rate).groupBy("carrier")
            .agg(F.sum("flights").alias("total_flights"), F.sum("delayed").alias("total_delayed"),
                 F.sum("expected").alias("expected_delayed"))
            .withColumn("delay_rate", ratio("total_delayed", "total_flights"))
            .withColumn("ratio", ratio("total_delayed", "expected_delayed")))


def traffic_recovery(panel: DataFrame, base_year: int = 2019,
                     since: _dt.date = _dt.date(2020, 3, 1)) -> DataFrame:
    """Traffic and delay rate of every airport and month against the same month of a base year.

    ``panel`` has one row per route and month. Base figures are NULL for an airport without a row in
    that month of the base year, and so is ``recovery``, also where the base has no arrivals.
    """
    total = lambda c: F.coalesce(F.sum(c), F.lit(0.0))
    monthly = (panel.filter(F.col("month").between(1, 12) & (F.col("year") >= base_year))
               .groupBy("airport", "year", "month")
               .agg(total("arr_flights").alias("flights"), total("arr_del15").alias("delayed"))
               .withColumn("delay_rate", ratio("delayed", "flights")))
    years = Window.partitionBy("airport", "month")
    base = F.max(F.when(F.col("year") == base_year, F.struct("flights", "delay_rate"))).over(years)
    return (monthly.withColumn("base", base).filter(month_start() >= F.lit(since))
            .select("airport", "year", "month", "flights",
                    F.col("base.flights").alias(f"flights_{base_year}"),
                    ratio("flights", "base.flights").alias("recovery"), "delay_rate",
                    F.col("base.delay_rate").alias(f"delay_rate_{base_year}")))


def delay_change_drivers(arrivals: DataFrame) -> DataFrame:
    """Why a month's delay rate differs from a year before, by carrier.

    Per month and carrier: ``rate_effect`` (its routes run later), ``mix_effect`` (traffic moved to later
    routes), ``start_effect`` and ``end_effect`` (routes that began or ended), which add up over all
    carriers to ``rate_change``. Both years of a route meet in one group by counting every row for
    its own month and for the one a year later, so nothing is joined but the monthly totals. Rows are
    dealt by airport, carrier and month once, which serves both groupings.
    """
    route = ["airport", "carrier", "year", "month"]
    sums = [F.sum("arr_flights").alias("flights"), F.sum("arr_del15").alias("delayed")]
    routes = spread(comparable_rows(arrivals), "airport", "carrier", "month").groupBy(*route).agg(*sums)
    months = routes.groupBy("year", "month").agg(F.sum("flights").alias("all"), F.sum("delayed").alias("late"))
    before = months.select((F.col("year") + 1).alias("year"), "month", F.col("all").alias("all0"),
                           F.col("late").alias("late0"))
    months = months.join(before, ["year", "month"])  # a row per month, bounded by the time span
    both = routes.select("airport", "carrier", "month", "flights", "delayed", F.explode(F.array(
        F.struct(F.col("year").alias("year"), F.lit(1).alias("now")),
        F.struct((F.col("year") + 1).alias("year"), F.lit(0).alias("now")))).alias("at"))
    pick = lambda c, now: F.max(F.when(F.col("at.now") == now, F.col(c)))
    pairs = (both.groupBy("airport", "carrier", F.col("at.year").alias("year"), "month")
             .agg(pick("flights", 1).alias("f1"), pick("delayed", 1).alias("d1"),
                  pick("flights", 0).alias("f0"), pick("delayed", 0).alias("d0"))
             .join(F.broadcast(months), ["year", "month"]))
    share1, share0 = F.col("f1") / F.col("all"), F.col("f0") / F.col("all0")
    rate1, rate0 = F.col("d1") / F.col("f1"), F.col("d0") / F.col("f0")
    now, then = F.col("late") / F.col("all"), F.col("late0") / F.col("all0")
    middle = (now + then) / 2
    effects = {"rate_effect": (share1 + share0) / 2 * (rate1 - rate0),
               "mix_effect": (share1 - share0) * ((rate1 + rate0) / 2 - middle),
               "start_effect": F.when(F.col("f0").isNull(), share1 * (rate1 - middle)),
               "end_effect": F.when(F.col("f1").isNull(), -share0 * (rate0 - middle))}
    return (pairs.groupBy("year", "month", "carrier")
            .agg(*[F.coalesce(F.sum(e), F.lit(0.0)).alias(name) for name, e in effects.items()],
                 F.first(now - then).alias("rate_change")))


_COMPARABLE_SQL = "arr_flights > 0 AND arr_del15 IS NOT NULL AND month BETWEEN 1 AND 12"

CARRIER_MIX_ADJUSTED_RATE_SQL = f"""
WITH r AS (SELECT * FROM arrival_stats WHERE {_COMPARABLE_SQL}),
p AS (SELECT airport, year, month, SUM(arr_del15) / SUM(arr_flights) AS rate FROM r GROUP BY ALL),
c AS (SELECT carrier, SUM(arr_flights) AS total_flights, SUM(arr_del15) AS total_delayed,
             SUM(arr_flights * rate) AS expected_delayed
      FROM r JOIN p USING (airport, year, month) GROUP BY carrier)
SELECT *, total_delayed / total_flights AS delay_rate,
       CASE WHEN expected_delayed <> 0 THEN total_delayed / expected_delayed END AS ratio
FROM c
"""

TRAFFIC_RECOVERY_SQL = f"""
WITH m AS (
  SELECT airport, year, month, COALESCE(SUM(arr_flights), 0) AS flights,
         COALESCE(SUM(arr_del15), 0) AS delayed
  FROM ({RELEASE_UPSERT_SQL}) WHERE month BETWEEN 1 AND 12 GROUP BY ALL),
r AS (SELECT *, CASE WHEN flights <> 0 THEN delayed / flights END AS delay_rate FROM m)
SELECT a.airport, a.year, a.month, a.flights, b.flights AS flights_2019,
       CASE WHEN b.flights <> 0 THEN a.flights / b.flights END AS recovery,
       a.delay_rate, b.delay_rate AS delay_rate_2019
FROM r a LEFT JOIN r b ON a.airport = b.airport AND a.month = b.month AND b.year = 2019
WHERE make_date(a.year, a.month, 1) >= DATE '2020-03-01'
"""

DELAY_CHANGE_DRIVERS_SQL = f"""
WITH r AS (SELECT airport, carrier, year, month, SUM(arr_flights) AS f, SUM(arr_del15) / SUM(arr_flights) AS rate
           FROM arrival_stats WHERE {_COMPARABLE_SQL} GROUP BY ALL),
t AS (SELECT year, month, SUM(f) AS f, SUM(f * rate) / SUM(f) AS rate FROM r GROUP BY ALL),
m AS (SELECT a.year, a.month, a.f AS f1, b.f AS f0, a.rate - b.rate AS rate_change, (a.rate + b.rate) / 2 AS mid
      FROM t a JOIN t b ON b.year = a.year - 1 AND b.month = a.month),
x AS (SELECT year, month, carrier, airport, f, rate FROM r SEMI JOIN m USING (year, month)),
y AS (SELECT year + 1 AS year, month, carrier, airport, f AS g, rate AS was FROM r),
j AS (SELECT * FROM x FULL JOIN (FROM y SEMI JOIN m USING (year, month)) USING (year, month, carrier, airport))
SELECT year, month, carrier,
  COALESCE(SUM((f / f1 + g / f0) / 2 * (rate - was)), 0) AS rate_effect,
  COALESCE(SUM((f / f1 - g / f0) * ((rate + was) / 2 - mid)), 0) AS mix_effect,
  COALESCE(SUM(CASE WHEN g IS NULL THEN f / f1 * (rate - mid) END), 0) AS start_effect,
  COALESCE(SUM(CASE WHEN f IS NULL THEN -g / f0 * (was - mid) END), 0) AS end_effect,
  ANY_VALUE(rate_change) AS rate_change
FROM j JOIN m USING (year, month) GROUP BY year, month, carrier
"""
