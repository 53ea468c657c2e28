"""Row validation: quality checks plus directory lookups, with reasons per row.

Every raw row is kept and gets a sorted list of the checks it fails and a status. Rows that
are equal in every column are counted as one, in each task before the shuffle, checked once
and written out again as often as they occur.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.config import CAUSE_COUNT_COLS
from tarmac.session import stored
from tarmac.sources import ARRIVAL_SCHEMA

REASONS = ["cause_count_gap", "delayed_exceeds_flights", "invalid_month", "nonpositive_flights",
           "null_flights", "repeated_row", "unknown_airport", "unknown_carrier"]


#: Copies that are written out from one array; more copies take more arrays.
_COPIES = 100_000


def _with_copies(groups: DataFrame) -> DataFrame:
    """Each row ``_n`` times; ``_repeat`` is true for all but one of them."""
    block = F.explode(F.sequence(F.lit(0), F.col("_n") - 1, F.lit(_COPIES))).alias("_from")
    last = F.least(F.col("_from") + _COPIES, F.col("_n")) - 1
    return (groups.select("*", block).select("*", F.explode(F.sequence("_from", last)).alias("_copy"))
            .withColumn("_repeat", F.col("_copy") > 0))


def validate_rows(arrivals: DataFrame, carriers: DataFrame, airports: DataFrame,
                  max_cause_gap: float = 1.0) -> DataFrame:
    """Every raw row with ``reasons`` (sorted) and ``status`` ('ok' or 'quarantined').

    The carrier directory is small and fixed, so it is broadcast; the airport directory
    grows with the data and its join is planned at run time.
    """
    cols = arrivals.columns
    flagged = arrivals.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    known_c = carriers.select(F.col("carrier").alias("_kc")).distinct()
    known_a = airports.select(F.col("airport").alias("_ka")).distinct()
    flagged = (flagged.join(F.broadcast(known_c), F.col("carrier") == F.col("_kc"), "left")
               .join(known_a, F.col("airport") == F.col("_ka"), "left"))
    flagged = _with_copies(flagged)
    total = F.lit(0.0)
    for c in CAUSE_COUNT_COLS:
        total = total + F.coalesce(F.col(c), F.lit(0.0))
    checks = {
        "null_flights": F.col("arr_flights").isNull(),
        "nonpositive_flights": F.col("arr_flights") <= 0,
        "invalid_month": F.col("month").isNull() | ~F.col("month").between(1, 12),
        "delayed_exceeds_flights": F.col("arr_del15") > F.col("arr_flights"),
        "cause_count_gap": F.col("arr_del15").isNotNull()
        & (F.abs(total - F.col("arr_del15")) > F.lit(max_cause_gap)),
        "repeated_row": F.col("_repeat"),
        "unknown_carrier": F.col("_kc").isNull(),
        "unknown_airport": F.col("_ka").isNull(),
    }
    # A check whose comparison meets a NULL does not hold.
    reasons = F.array_compact(F.array(*[F.when(F.coalesce(checks[r], F.lit(False)), F.lit(r))
                                        for r in REASONS]))
    return flagged.select(*cols, reasons.alias("reasons")).withColumn(
        "status", F.when(F.size("reasons") == 0, F.lit("ok")).otherwise(F.lit("quarantined")))


def reason_counts(validated: DataFrame) -> DataFrame:
    """Rows per reason (a row with several reasons counts once for each)."""
    return (validated.select(F.explode("reasons").alias("reason")).groupBy("reason")
            .agg(F.count(F.lit(1)).alias("rows")))


def write_validated(validated: DataFrame, out_dir: str) -> dict:
    """Writes ``accepted`` (ok rows) and ``quarantined`` (with reasons); returns counts."""
    validated = stored(validated, "validated")
    validated.filter(F.col("status") == "ok").drop("reasons", "status") \
        .write.mode("overwrite").parquet(os.path.join(out_dir, "accepted"))
    validated.filter(F.col("status") != "ok").drop("status") \
        .write.mode("overwrite").parquet(os.path.join(out_dir, "quarantined"))
    return {r["reason"]: r["rows"] for r in reason_counts(validated).collect()}


QUALITY_QUARANTINE_SQL = """
WITH t AS (
  SELECT a.*,
    ROW_NUMBER() OVER (PARTITION BY """ + ", ".join(f.name for f in ARRIVAL_SCHEMA.fields) + """) AS _copy
  FROM arrival_stats a),
f AS (
  SELECT t.* EXCLUDE (_copy),
    list_filter([
      CASE WHEN arr_del15 IS NOT NULL AND ABS(COALESCE(carrier_ct, 0) + COALESCE(weather_ct, 0)
           + COALESCE(nas_ct, 0) + COALESCE(security_ct, 0) + COALESCE(late_aircraft_ct, 0)
           - arr_del15) > 1 THEN 'cause_count_gap' END,
      CASE WHEN arr_del15 > arr_flights THEN 'delayed_exceeds_flights' END,
      CASE WHEN month IS NULL OR month NOT BETWEEN 1 AND 12 THEN 'invalid_month' END,
      CASE WHEN arr_flights <= 0 THEN 'nonpositive_flights' END,
      CASE WHEN arr_flights IS NULL THEN 'null_flights' END,
      CASE WHEN _copy > 1 THEN 'repeated_row' END,
      CASE WHEN airport NOT IN (SELECT airport FROM airports) THEN 'unknown_airport' END,
      CASE WHEN carrier NOT IN (SELECT carrier FROM carriers) THEN 'unknown_carrier' END
    ], lambda x: x IS NOT NULL) AS reasons
  FROM t)
SELECT *, CASE WHEN len(reasons) = 0 THEN 'ok' ELSE 'quarantined' END AS status FROM f
"""
