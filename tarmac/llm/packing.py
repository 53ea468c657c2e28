"""Best-fit-decreasing packing of tokenised documents into sequences of fixed length.

Documents of one length are interchangeable, so the packing is planned on the number of
pieces per length (at most one number per possible length, whatever the corpus): lengths are
placed in decreasing order, each into the tightest open sequences, which a segment tree over
the remaining capacities finds in logarithmic time. The plan says which ranks of a length go
to which sequences; every piece then finds its own place by its rank among the pieces of its
length. No text, token or piece passes through the driver.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.llm.bpe import encoder_for, text_blocks
from tarmac.llm.workers import map_arrow


class OpenSequences:
    """Open sequences by remaining capacity, with a segment tree that finds the tightest fit."""

    def __init__(self, capacity: int) -> None:
        self.places = 1 << capacity.bit_length()
        self.tree = [0] * (2 * self.places)
        self.groups: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]

    def _count(self, room: int, change: int) -> None:
        node = self.places + room
        while node:
            self.tree[node] += change
            node //= 2

    def put(self, room: int, first: int, count: int) -> None:
        """Opens ``count`` sequences numbered from ``first`` that have ``room`` left."""
        if count and room:
            self.groups[room].append((first, count))
            self._count(room, count)

    def take(self, size: int, most: int) -> tuple[int, int, int] | None:
        """(room, first, count) of up to ``most`` of the tightest sequences that fit ``size``."""
        node, found = self.places + size, 0
        if self.tree[node]:
            found = node
        while not found and node > 1:  # the nearest filled leaf to the right
            if node % 2 == 0 and self.tree[node + 1]:
                found = node + 1
            node //= 2
        if not found:
            return None
        while found < self.places:
            found = 2 * found + (not self.tree[2 * found])
        room = found - self.places
        first, count = self.groups[room].pop()
        used = min(count, most)
        if used < count:
            self.groups[room].append((first + used, count - used))
        self._count(room, -used)
        return room, first, used


def plan_packing(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Best-fit decreasing over ``counts`` (pieces per length).

    Rows (length, from_rank, to_rank, first_sequence, per_sequence, offset): the pieces of that
    length with these ranks (end exclusive) fill sequences from ``first_sequence`` on,
    ``per_sequence`` in each, starting at ``offset``.
    """
    open_, rows, sequences = OpenSequences(capacity), [], 0
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            # A sequence that takes one piece is the tightest fit for the next as long as it has
            # room, so each is filled with as many as fit.
            found = open_.take(length, left)
            if found is None:
                each = capacity // length
                room, first, used = capacity, sequences, -(-left // each)
                sequences += used
            else:
                room, first, used = found
                each = room // length
                needed = -(-left // each)
                if used > needed:
                    open_.put(room, first + needed, used - needed)
                    used = needed
            full = min(used, left // each)
            for n, per in ((full, each), (used - full, left - full * each)):
                if n:
                    rows.append((length, rank, rank + n * per, first, per, capacity - room))
                    open_.put(room - per * length, first, n)
                    first, rank, left = first + n, rank + n * per, left - n * per
    return rows


def cut_pieces(docs: DataFrame, tokenizer_json: str, capacity: int, end_id: int,
               with_tokens: bool = False) -> DataFrame:
    """Tokenised pieces of every document: a longer one is cut so that only its first is short.

    Columns: doc_id, piece, start, length, ids_crc32, then _task and _rank, which number the
    pieces of one length within a task, and token_ids if asked for.
    """
    config = docs.sparkSession.sparkContext.broadcast(open(tokenizer_json, encoding="utf-8").read())
    end = np.uint32(end_id).astype("<u4").tobytes()

    def run(batches):
        encoder, seen = encoder_for(config.value), [0] * (capacity + 1)
        task = TaskContext.get().partitionId()
        for batch, texts in text_blocks(batches, "text"):
            rows = []
            for doc, ids in zip(batch.column("doc_id").to_pylist(),
                                encoder.encode_batch([t or "" for t in texts])):
                ids += end
                total = len(ids) // 4
                cuts = [0, *range((total - 1) % capacity + 1, total + 1, capacity)]
                for k, (a, b) in enumerate(zip(cuts, cuts[1:])):
                    part = ids[4 * a:4 * b]
                    rows.append((doc, k, a, b - a, zlib.crc32(part), task, seen[b - a],
                                 *[part] * with_tokens))
                    seen[b - a] += 1
            columns = list(zip(*rows))
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(),
                     pa.int64(), pa.binary()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds)], names=names)

    schema = ("doc_id long, piece int, start long, length long, ids_crc32 long, _task int, "
              "_rank long" + ", token_ids binary" * with_tokens)
    names = [c.split()[0] for c in schema.split(", ")]
    return map_arrow(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), run, schema)


def pack_documents(docs: DataFrame, tokenizer_json: str, capacity: int = 1024, end_id: int = 2,
                   with_tokens: bool = False) -> DataFrame:
    """Packs all documents (doc_id, text) into as few sequences of ``capacity`` tokens as it can.

    Every document is its tokens followed by ``end_id``; a null or empty text is that id alone.
    One row per piece: doc_id, piece, start (tokens of the document before it), length,
    ids_crc32, sequence_id, offset (place in the sequence, without gaps from 0) and token_ids
    if ``with_tokens``. Repeated rows are packed each; an empty table gives no rows.
    """
    pieces = cut_pieces(docs, tokenizer_json, capacity, end_id, with_tokens).checkpoint()
    by_task = pieces.groupBy("length", "_task").agg(F.count(F.lit(1)).alias("_n")).checkpoint()
    counts = {r.length: r.n for r in by_task.groupBy("length").agg(F.sum("_n").alias("n")).collect()}
    before = Window.partitionBy("length").orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    starts = by_task.select("length", "_task",
                            F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    # The plan has a few rows for each possible length at most, so it can be broadcast.
    plan = docs.sparkSession.createDataFrame(
        plan_packing(counts, capacity),
        "length long, _from long, _to long, _first long, _per long, _at long")
    ranked = (pieces.join(starts, ["length", "_task"])
              .withColumn("_rank", F.col("_rank") + F.col("_before")))
    k = F.col("_rank") - F.col("_from")
    return (ranked.join(F.broadcast(plan), (ranked.length == plan.length)
                        & (F.col("_rank") >= F.col("_from")) & (F.col("_rank") < F.col("_to")))
            .select("doc_id", "piece", "start", ranked.length, "ids_crc32",
                    (F.col("_first") + F.floor(k / F.col("_per"))).alias("sequence_id"),
                    (F.col("_at") + k % F.col("_per") * ranked.length).alias("offset"),
                    *["token_ids"] * with_tokens))
