"""Scans of the arrival tables.

Every reader declares its schema, so columns are matched by name and typed the same
whatever the files infer. Parquet scans keep Catalyst's column pruning and filter
pushdown: a job that needs two columns reads two columns.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.config import MEASURE_COLS
from tarmac.session import ensure_checkpoint_dir

ARRIVAL_SCHEMA = T.StructType(
    [
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("carrier", T.StringType()),
        T.StructField("carrier_name", T.StringType()),
        T.StructField("airport", T.StringType()),
        T.StructField("airport_name", T.StringType()),
    ]
    + [T.StructField(c, T.DoubleType()) for c in MEASURE_COLS]
    + [T.StructField("release_id", T.LongType())]
)

RELEASES_SCHEMA = T.StructType([
    T.StructField("release_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("published_at", T.TimestampNTZType()),
    T.StructField("period_year", T.IntegerType()),
    T.StructField("period_month", T.IntegerType()),
    T.StructField("kind", T.StringType()),
])

CARRIERS_SCHEMA = T.StructType([
    T.StructField("carrier", T.StringType()),
    T.StructField("airline_id", T.LongType()),
    T.StructField("carrier_name", T.StringType()),
    T.StructField("active_from", T.DateType()),
    T.StructField("active_to", T.DateType()),
])

AIRPORTS_SCHEMA = T.StructType([
    T.StructField("airport", T.StringType()),
    T.StructField("airport_id", T.LongType()),
    T.StructField("airport_name", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("state", T.StringType()),
])


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return os.path.join(data_dir, f"{name}.parquet")


def nan_to_null(df: DataFrame, cols: list[str]) -> DataFrame:
    # Spark orders NaN above every number, so NaN > 0 would pass a positivity filter;
    # NULL is the only missing value inside the library.
    return df.withColumns({c: F.nanvl(F.col(c), F.lit(None).cast("double")) for c in cols})


def read_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw monthly rows (``arrival_stats``) with the declared schema."""
    ensure_checkpoint_dir(spark)
    df = spark.read.schema(ARRIVAL_SCHEMA).parquet(table_path(data_dir, "arrival_stats"))
    return nan_to_null(df, MEASURE_COLS)


def read_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The release log: one row per published file."""
    return spark.read.schema(RELEASES_SCHEMA).parquet(table_path(data_dir, "releases"))


def read_carriers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The carrier directory."""
    return spark.read.schema(CARRIERS_SCHEMA).parquet(table_path(data_dir, "carriers"))


def read_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The airport directory."""
    return spark.read.schema(AIRPORTS_SCHEMA).parquet(table_path(data_dir, "airports"))
