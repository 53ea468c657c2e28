"""Arrow-batched Python over documents, in the column layout the operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.session import ship_package

#: Rows handed on at once, so that long texts never pile up in one Arrow batch.
ROWS = 2000


def map_arrow(df: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator],
              schema: str) -> DataFrame:
    """``mapInArrow`` with this package importable on the workers."""
    ship_package(df.sparkSession)
    return df.mapInArrow(function, schema)


def slices(batches: Iterator[pa.RecordBatch], rows: int = ROWS) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows``; empty batches are left out."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def utf8(column: pa.Array) -> list[bytes]:
    """UTF-8 bytes of a string column, null as empty."""
    return [b"" if x is None else x for x in column.cast(pa.binary()).to_pylist()]


def record(batch: pa.RecordBatch, keep: list[str], **new: pa.Array) -> pa.RecordBatch:
    """The kept columns of a batch followed by new ones."""
    return pa.RecordBatch.from_arrays([batch.column(c) for c in keep] + list(new.values()),
                                      names=keep + list(new))


def free_names(df: DataFrame, *names: str) -> list[str]:
    """Names for helper columns: underscores go in front until no column of ``df`` has the name."""
    taken = {c.lower() for c in df.columns}
    found = []
    for name in names:
        while name.lower() in taken:
            name = f"_{name}"
        taken.add(name.lower())
        found.append(name)
    return found


#: Blocks of document ids that are told apart when some documents are needed again.
ID_BLOCKS = 1 << 20


def in_blocks(docs: DataFrame, wanted: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Splits ``docs`` into those that ``wanted`` (doc_id) may hold and those that it surely doesn't.

    Ids hash to a fixed number of blocks, so the table of wanted blocks has a bound and can be
    broadcast. It spares most other texts a shuffle while the wanted documents are a small share.
    """
    block = F.pmod(F.xxhash64("doc_id"), F.lit(ID_BLOCKS))
    name, = free_names(docs, "_block")
    blocks = F.broadcast(wanted.select(block.alias(name)).distinct())
    marked = docs.withColumn(name, F.coalesce(block, F.lit(-1)))
    return (marked.join(blocks, name, "left_semi").drop(name),
            marked.join(blocks, name, "left_anti").drop(name))
