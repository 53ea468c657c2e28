"""Exact set-similarity join of documents by their word shingles, as groups of linked texts.

Shingles are ordered from rare to frequent. Two sets that are similar enough share a shingle
among their first few in that order, so only those go into inverted lists, each with its
position. The position bounds the overlap that a pair meeting there can have, which skips
most of a list unread.

Answers are derived from similar sets instead of being computed for every pair. In each list
the set with the lowest position, the one with the fewest rare shingles of its own, is
compared with the others. What it links is one group, and pairs within a group need no
comparison. Pairs across groups are compared unless their distances to that same set differ
by more than the allowed distance (the triangle inequality of the Jaccard distance), which
proves that they are not linked. No link between groups is missed, and near copies by the
thousand cost one comparison each.
"""

from __future__ import annotations

import hashlib
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.llm.components import connected_components
from tarmac.llm.words import shingle_set, split_by, word_hashes
from tarmac.llm.workers import in_blocks, map_arrow, record, slices, utf8

#: Counters that tell rare shingles from frequent ones, by the top bits of a shingle's hash. Shingles may
#: share one: any order that all sets follow gives the same links, a truer one gives fewer candidates.
COUNTER_BITS = 22
_BLOCK = 1 << 16
_COUNT_EVERY = 1 << 21


def _sets(batch: pa.RecordBatch, size: int):
    """(doc_id, shingle set) of a batch; texts are lower-cased in A-Z only."""
    words, counts = word_hashes([t.lower() for t in utf8(batch.column("text"))])
    for doc, own in zip(batch.column("doc_id").to_pylist(), split_by(words, counts)):
        yield doc, shingle_set(own, size)


def _digest(own: np.ndarray) -> bytes:
    return hashlib.blake2b(own.tobytes(), digest_size=16).digest()


def _counter(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - COUNTER_BITS)).astype(np.int64)


def measure_sets(docs: DataFrame, words: int) -> DataFrame:
    """Set size of every document, and how many sets hold the shingles of each counter.

    Rows have either (doc_id, n_shingles) or (block, counts), where counts are those of a task. A set
    that occurs several times in a task counts once.
    """
    def run(batches):
        known: set[bytes] = set()
        total = np.zeros(1 << COUNTER_BITS, np.uint32)
        held, n_held = [], 0
        for batch in slices(batches, 512):
            rows = []
            for doc, own in _sets(batch, words):
                rows.append((doc, len(own)))
                if len(own) and (key := _digest(own)) not in known:
                    known.add(key)
                    held.append(_counter(own))
                    n_held += len(own)
            yield pa.RecordBatch.from_arrays(
                [*(pa.array(c, pa.int64()) for c in zip(*rows)), pa.nulls(len(rows), pa.int32()),
                 pa.nulls(len(rows), pa.binary())], names=names)
            if n_held > _COUNT_EVERY:
                total += np.bincount(np.concatenate(held), minlength=len(total)).astype(np.uint32)
                held, n_held = [], 0
        if held:
            total += np.bincount(np.concatenate(held), minlength=len(total)).astype(np.uint32)
        if known:
            blocks = total.reshape(-1, _BLOCK)
            # Most counts of one task are 0 or 1 and shrink well.
            counts = [zlib.compress(b.astype("<u4").tobytes() if b.max() > 255 else b.astype(np.uint8).tobytes(), 1)
                      for b in blocks]
            none = pa.nulls(len(blocks), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [none, none, pa.array(np.arange(len(blocks), dtype=np.int32)), pa.array(counts)], names=names)

    names = ["doc_id", "n_shingles", "block", "counts"]
    return map_arrow(docs, run, "doc_id long, n_shingles long, block int, counts binary")


def shingle_counts(measured: DataFrame) -> np.ndarray:
    """The counters of all tasks added up: a table of fixed size, 16 MB."""
    def run(batches):
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, counts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                data = zlib.decompress(counts)
                own = np.frombuffer(data, np.uint8 if len(data) == _BLOCK else "<u4")
                sums[block] = sums.get(block, np.zeros(_BLOCK, np.uint64)) + own
        if sums:
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(sums), pa.int32()),
                 pa.array([np.minimum(s, 2**32 - 1).astype("<u4").tobytes() for s in sums.values()])],
                names=["block", "counts"])

    parts = measured.filter("block IS NOT NULL").select("block", "counts").repartition("block")
    total = np.zeros((1 << COUNTER_BITS) // _BLOCK * _BLOCK, np.uint32).reshape(-1, _BLOCK)
    for r in map_arrow(parts, run, "block int, counts binary").collect():
        total[r.block] = np.frombuffer(r.counts, "<u4")
    return total.ravel()


def index_entries(docs: DataFrame, words: int, percent: int, counts: np.ndarray) -> DataFrame:
    """Index entries (shingle, doc_id, n, pos) of every set that is new within its task.

    A document whose set the task has had before gives one row instead, with n = 0 and the
    earlier document's id in place of the shingle.
    """
    sent = docs.sparkSession.sparkContext.broadcast(counts)

    def run(batches):
        seen = sent.value
        first: dict[bytes, int] = {}
        for batch in slices(batches, 512):
            out = []
            for doc, own in _sets(batch, words):
                if not len(own) or doc is None:
                    continue
                if (earlier := first.setdefault(_digest(own), doc)) != doc:
                    out.append((doc, 0, np.array([earlier], np.int64).view(np.uint64)))
                    continue
                n = len(own)
                own = own[np.argsort(seen[_counter(own)], kind="stable")]
                out.append((doc, n, own[:n - -(-percent * n // 100) + 1]))
            if out:
                lengths = [len(o) for _, _, o in out]
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.concatenate([o for _, _, o in out]).view(np.int64)),
                    pa.array(np.repeat(np.array([d for d, _, _ in out], np.int64), lengths)),
                    pa.array(np.repeat(np.array([n for _, n, _ in out], np.int32), lengths)),
                    pa.array(np.concatenate([np.arange(k, dtype=np.int32) for k in lengths])),
                ], names=["shingle", "doc_id", "n", "pos"])

    return map_arrow(docs, run, "shingle long, doc_id long, n int, pos int")


def _possible(n1: Column, pos1: Column, n2: Column, pos2: Column, percent: int) -> Column:
    """Whether sets whose first common shingle is at these positions can be similar enough."""
    most = F.least(n1 - pos1, n2 - pos2).cast("long")
    return 100 * most >= percent * (n1.cast("long") + n2 - most)


def compare(docs: DataFrame, pairs: DataFrame, words: int) -> DataFrame:
    """Adds ``both`` and ``either``, intersection and union size, to every pair (a, b)."""
    def run(batches):
        for batch in slices(batches, 256):
            sides = []
            for side in ("_a", "_b"):
                found, counts = word_hashes([t.lower() for t in utf8(batch.column(side))])
                sides.append([shingle_set(w, words) for w in split_by(found, counts)])
            both = [len(np.intersect1d(x, y, assume_unique=True)) for x, y in zip(*sides)]
            either = [len(x) + len(y) - n for x, y, n in zip(*sides, both)]
            yield record(batch, ["a", "b"], both=pa.array(both, pa.int64()),
                         either=pa.array(either, pa.int64()))

    # Texts travel rather than shingle sets, which are larger and do not compress.
    left, right = (in_blocks(docs, pairs.select(F.col(side).alias("doc_id")))[0].select(
        F.col("doc_id").alias(side), F.col("text").alias(f"_{side}")) for side in ("a", "b"))
    joined = pairs.join(right, "b").join(left, "a").select("a", "b", "_a", "_b")
    return map_arrow(joined, run, "a long, b long, both long, either long").dropDuplicates(["a", "b"])


def similar_documents(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: doc_id, n_shingles and component_id.

    Documents link when their sets of distinct ``words``-word shingles have a Jaccard
    similarity of ``percent`` / 100 or more; ``component_id`` is the smallest doc_id that links
    reach. A text with fewer words is one shingle as a whole; null and blank texts have an
    empty set and link with nothing. Rows without a doc_id keep a null component. Letter case
    in A-Z and white space do not matter.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    measured = measure_sets(docs, words).checkpoint()
    counts = shingle_counts(measured)
    listed = Window.partitionBy("shingle", "copy")
    head = F.first(F.struct("doc_id", "n", "pos")).over(listed.orderBy("pos", "n", "doc_id"))
    lists = (index_entries(docs, words, percent, counts).withColumn("copy", F.col("n") == 0)
             .withColumn("entries", F.count(F.lit(1)).over(listed)).withColumn("head", head)
             .filter("entries > 1 OR copy").drop("entries").checkpoint())
    copies = lists.filter("copy").select(F.col("doc_id").alias("a"), F.col("shingle").alias("b"))
    lists = lists.filter("NOT copy")

    n, pos, top = F.col("n"), F.col("pos"), F.col("head")
    pairs = (lists.filter("doc_id <> head.doc_id")
             .filter(_possible(n, pos, top.n, top.pos, percent))
             .select(F.col("head.doc_id").alias("a"), F.col("doc_id").alias("b")).distinct().checkpoint())
    compared = compare(docs, pairs, words).checkpoint()
    linked = 100 * F.col("both") >= percent * F.col("either")
    links = compared.filter(linked).select("a", "b").unionByName(copies)
    groups = connected_components(links)

    # Pairs across groups: one side at least is outside the group of the list's head.
    entry = (lists.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
             .withColumn("grp", F.coalesce("component", "doc_id")))
    mixed = (entry.groupBy("shingle").agg(F.min("grp").alias("lo"), F.max("grp").alias("hi"))
             .filter("lo < hi").select("shingle"))
    far = compared.select(F.col("a").alias("head_id"), F.col("b").alias("doc_id"),
                          (1 - F.col("both") / F.col("either")).alias("far"))
    entry = (entry.join(mixed, "shingle", "left_semi").withColumn("head_id", F.col("head.doc_id"))
             .join(far, ["head_id", "doc_id"], "left")
             .withColumn("far", F.when(F.col("doc_id") == F.col("head_id"), 0.0).otherwise(F.col("far")))
             .select("shingle", "doc_id", "n", "pos", "grp", "far", "head_id").checkpoint())
    home = entry.filter("doc_id = head_id").select("shingle", F.col("grp").alias("home")).distinct()
    x = entry.join(home, "shingle").filter("grp <> home").alias("x")
    y = entry.alias("y")
    apart = F.abs(F.col("x.far") - F.col("y.far")) > 1 - percent / 100 + 1e-9
    across = (x.join(y, F.col("x.shingle") == F.col("y.shingle"))
              .filter((F.col("x.grp") != F.col("y.grp"))
                      & _possible(F.col("x.n"), F.col("x.pos"), F.col("y.n"), F.col("y.pos"), percent)
                      & ~F.coalesce(apart, F.lit(False)))
              .select(F.least("x.doc_id", "y.doc_id").alias("a"),
                      F.greatest("x.doc_id", "y.doc_id").alias("b")).distinct().checkpoint())
    more = compare(docs, across, words).filter(linked).select("a", "b").checkpoint()
    if not more.isEmpty():
        groups = connected_components(links.unionByName(more))
    return (measured.filter("block IS NULL").select("doc_id", "n_shingles")
            .join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")))
