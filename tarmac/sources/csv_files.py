"""Monthly release files as CSV, in whatever column order each file has.

Folders are listed, and header lines read, through Hadoop's file system, so any storage works that
Spark reads. Files with the same header are read together: the plan grows with the number of
different headers, not with the number of files. A quoted field may hold commas, quotes (doubled)
and line breaks, so a file is read by one task; a month's file is small. Fixing the line feed as the
end of a line keeps carriage returns inside fields as they are.
"""

from __future__ import annotations

import csv
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.session import file_system
from tarmac.sources.tables import ARRIVAL_SCHEMA


def csv_files(spark: SparkSession, path: str) -> list[str]:
    """The CSV files of a folder (``*.csv``, hidden ones and subfolders left out), or the one file."""
    files, place = file_system(spark, path)
    if files.getFileStatus(place).isFile():
        return [path]
    listed, found = files.listFiles(place, False), []
    while listed.hasNext():
        file = listed.next().getPath()
        if file.getName().lower().endswith(".csv") and file.getName()[0] not in "._":
            found.append(file.toString())
    return sorted(found)


def header_of(spark: SparkSession, path: str) -> tuple[tuple[str, ...], bool] | None:
    """Column names in a file's first line, and whether its lines end with a carriage return too.

    None for an empty file.
    """
    files, place = file_system(spark, path)
    stream = files.open(place)
    try:
        line = bytes(stream.readNBytes(1 << 16)).partition(b"\n")[0]
    finally:
        stream.close()
    names = next(csv.reader([line.decode("utf-8-sig").rstrip("\r")]), [])
    return (tuple(c.strip() for c in names), line.endswith(b"\r")) if line else None


def _typed(text: Column, kind: T.DataType) -> Column:
    """The value of a field: empty text and NaN are missing, and so is text that is no number."""
    text = F.nullif(text, F.lit(""))
    if isinstance(kind, T.DoubleType):
        return F.nanvl(text.try_cast(kind), F.lit(None).cast(kind))
    if isinstance(kind, T.StringType):
        return text
    # Whole numbers may be written as "6.0".
    return F.coalesce(text.try_cast(kind), text.try_cast("double").try_cast(kind))


def read_arrivals_csv(spark: SparkSession, path: str,
                      schema: T.StructType = ARRIVAL_SCHEMA) -> DataFrame:
    """Every line of a folder of headed CSV files, or of one file, with the columns of ``schema``.

    Columns are matched by name; one that a file lacks is NULL there, others are ignored. Text is
    kept as written, with all its spaces. A folder without CSV files is an error.
    """
    paths = csv_files(spark, path)
    if not paths:
        raise FileNotFoundError(f"no CSV file in {path}")
    with ThreadPoolExecutor(16) as pool:
        headers = list(pool.map(lambda p: header_of(spark, p), paths))
    groups = defaultdict(list)
    for file, header in zip(paths, headers):
        if header is not None:
            groups[header].append(file)

    def read(header: tuple[str, ...], returns: bool, files: list[str]) -> DataFrame:
        text = T.StructType([T.StructField(f"c{i}", T.StringType()) for i in range(len(header))])
        rows = (spark.read.schema(text).options(header=True, enforceSchema=True, multiLine=True, escape='"',
                                                   lineSep="\n").csv(files))
        at = {name: F.col(f"c{i}") for i, name in enumerate(header)}
        if returns:
            at[header[-1]] = F.regexp_replace(at[header[-1]], r"\r\z", "")
        return rows.select(*[_typed(at.get(f.name, F.lit(None).cast("string")), f.dataType).alias(f.name)
                             for f in schema.fields])

    if not groups:
        return spark.createDataFrame([], schema)
    return reduce(DataFrame.unionByName, [read(*h, f) for h, f in groups.items()])
