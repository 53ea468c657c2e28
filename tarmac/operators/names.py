"""Names that carriers have reported under."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.functions.columns import month_start
from tarmac.session import ship_package


def composed(names: pd.Series) -> pd.Series:
    """Names with accents in composed form (Unicode NFC)."""
    return names.map(lambda n: unicodedata.normalize("NFC", n), na_action="ignore")


def carrier_rename_history(arrivals: DataFrame) -> DataFrame:
    """Per carrier and name, the first and last month it was reported under.

    Names that differ only in letter case, trailing spaces or Unicode form are one. Spark has no
    function for the latter, so it is done in Python, on one row per carrier and spelling. Rows
    without a valid month count for the name but not for its months.
    """
    ship_package(arrivals.sparkSession)
    spelled = (arrivals.filter("carrier_name IS NOT NULL").withColumn("period", month_start())
               .groupBy("carrier", "carrier_name")
               .agg(F.min("period").alias("first"), F.max("period").alias("last")))
    name = F.rtrim(F.lower(F.pandas_udf(composed, "string")("carrier_name")))
    return (spelled.groupBy("carrier", name.alias("carrier_name"))
            .agg(F.min("first").alias("first_period"), F.max("last").alias("last_period")))


CARRIER_RENAME_HISTORY_SQL = """
SELECT carrier, rtrim(lower(nfc_normalize(carrier_name)), ' ') AS carrier_name,
       MIN(d) AS first_period, MAX(d) AS last_period
FROM (SELECT *, CASE WHEN month BETWEEN 1 AND 12 THEN make_date(year, month, 1) END AS d FROM arrival_stats)
WHERE carrier_name IS NOT NULL GROUP BY ALL
"""
