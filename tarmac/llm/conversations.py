"""Prefix trie of conversations: which openings are shared, by how many, and what sharing saves.

Conversations are sorted as sequences of turns, so all that start with the same turns lie side by
side. ``lcp`` holds the number of turns that each has in common with the one before. A prefix
covers the neighbours up to the nearest smaller entry on either side. Every prefix finds these
two ends by itself, by binary search over a sparse table of range minima, and from them its
members, leaves and subtree as differences of running sums. No stack runs over the table.

Each task does this for a range of the order. A prefix whose members reach into the next range
leaves one row a range, and those rows are added up; there are at most as many in a task as its
first and its last conversation have turns. A popular opening is thus spread over many tasks.
"""

from __future__ import annotations

import hashlib
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.llm.workers import map_arrow

#: Bytes of a turn's digest in a sequence.
TURN = 16
NO_ENDS = hashlib.sha256(b"").hexdigest()


def gather_turns(rows: DataFrame, *also: str) -> DataFrame:
    """One row per conversation: conv_id, ``also`` and turns, an array of (role, text).

    ``rows`` has a row per turn (conv_id, turn, role, text). Turns are ordered by ``turn``, null
    first, those with an equal number by role and text. A null role or text becomes empty. ``also``
    names columns with one value in a conversation.
    """
    said = F.struct("turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    return (rows.groupBy(*also, "conv_id").agg(F.sort_array(F.collect_list(said)).alias("_turns"))
            .select("conv_id", *also, F.transform("_turns", lambda t: F.struct(t.role, t.text)).alias("turns")))


def _digest(turn: Column) -> Column:
    role, text = (F.coalesce(turn[c], F.lit("")) for c in ("role", "text"))
    return F.md5(F.concat(F.char_length(role).cast("string"), F.lit(":"), role, text))


def _common(a: bytes, b: bytes) -> int:
    """Turns that two sequences start with alike."""
    n = min(len(a), len(b)) // TURN
    x, y = (np.frombuffer(s, np.uint64, 2 * n).reshape(n, 2) for s in (a, b))
    apart = np.flatnonzero((x != y).any(1))
    return int(apart[0]) if len(apart) else n


def _prefix_keys(sequence: bytes, depth: int) -> list[bytes]:
    """A key for each of the prefixes of 0 to ``depth`` turns."""
    state, keys = hashlib.blake2b(digest_size=16), []
    for d in range(depth + 1):
        keys.append(state.copy().digest())
        state.update(sequence[TURN * d:TURN * (d + 1)])
    return keys


def range_minima(values: np.ndarray) -> np.ndarray:
    """Sparse table: row k holds the minimum of the 2**k values from each place on."""
    table = [values]
    while 2 << (len(table) - 1) <= len(values):
        half, last = 1 << (len(table) - 1), table[-1]
        table.append(np.r_[np.minimum(last[:-half], last[half:]), last[-half:]])
    return np.array(table)


def _reach(table: np.ndarray, start: np.ndarray, depth: np.ndarray, step: int) -> np.ndarray:
    """Farthest row from ``start``, to the right (step 1) or left (-1), that shares ``depth`` turns.

    ``table`` is over lcp, where entry i belongs to rows i - 1 and i.
    """
    at, n = start.copy(), table.shape[1]
    for k in range(len(table) - 1, -1, -1):
        size = 1 << k
        first = at + 1 if step > 0 else at - size + 1
        inside = (first >= 1) & (first + size <= n)
        at = at + step * size * (inside & (table[k, np.where(inside, first, 0)] >= depth))
    return at


def _trie_rows(ids: np.ndarray, sequences: list[bytes], sizes: np.ndarray, before: int, after: int) -> dict:
    """Nodes of a range of sorted conversations, in the order of their first member and depth.

    ``before`` and ``after`` are the turns shared with the neighbouring ranges, -1 without one.
    """
    n, data = len(ids), np.frombuffer(b"".join(sequences), np.uint64).reshape(-1, 2)
    length = np.array([len(s) // TURN for s in sequences], np.int64)
    offset = np.r_[0, np.cumsum(length)]
    both = np.minimum(length[1:], length[:-1])
    row, within = np.repeat(np.arange(n - 1), both), np.arange(both.sum()) - np.repeat(np.cumsum(both) - both, both)
    apart = np.flatnonzero((data[offset[row + 1] + within] != data[offset[row] + within]).any(1))
    np.minimum.at(both, row[apart], within[apart])
    lcp = np.r_[before, both, after]

    # Every prefix that the row before lacks, and in the first row all of them.
    first = np.r_[0, lcp[1:n] + 1]
    base = np.r_[0, np.cumsum(length - first + 1)]
    left = np.repeat(np.arange(n), length - first + 1)
    depth = np.arange(base[-1]) - base[left] + first[left]
    table = range_minima(np.r_[np.int64(0), lcp[1:n]])
    right = _reach(table, left, depth, 1)
    above = _reach(table, left, depth - 1, -1)
    parent = np.where(depth > 0, base[above] + depth - 1 - first[above], -1)

    members = right - left + 1
    level = np.frexp(members)[1] - 1
    least = range_minima(ids)
    new = (left > 0) | (depth > before)
    leaves = np.r_[0, np.cumsum(lcp[1:] < length)]
    said = np.where(depth > 0, np.r_[sizes, 0][np.where(depth > 0, offset[left] + depth - 1, -1)], 0)
    saved = np.r_[0, np.cumsum((members - new) * said)]
    same = (lcp[1:n] == length[1:]) & (lcp[1:n] == length[:-1])
    starts = np.flatnonzero(np.r_[True, ~same])
    run_end = np.r_[starts[1:], n]
    ends = np.where(length[left] == depth, run_end[np.searchsorted(starts, left, "right") - 1], left)
    return {
        "left": left, "depth": depth, "parent": parent, "ends": ends, "n_convs": members,
        "conv_id": np.minimum(least[level, left], least[level, right - (1 << level) + 1]),
        "n_children": np.bincount(parent[new & (depth > 0)], minlength=len(depth)),
        "n_leaves": leaves[right + 1] - leaves[left],
        "saved_tokens": saved[base[right + 1]] - saved[:-1],
        "cut": ((left == 0) & (depth <= before)) | ((right == n - 1) & (depth <= after)),
    }


_SUMS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]


def _range_nodes(ordered: DataFrame) -> DataFrame:
    """Nodes of every range of ``ordered``; those that reach beyond it have a key to be added up by."""
    # One row per task: the sequences at its edges.
    edges = sorted(ordered.groupBy("part").agg(F.min("seq").alias("lo"), F.max("seq").alias("hi")).collect())
    shared = [_common(a.hi, b.lo) for a, b in zip(edges, edges[1:])]
    around = {e.part: (b, a) for e, b, a in zip(edges, [-1, *shared], [*shared, -1])}
    schema = ("key binary, parent_key binary, part int, ends string, conv_id long, depth long, "
              "parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, "
              "ends_sha256 string")

    def run(batches):
        batches = [b for b in batches if b.num_rows]
        if not batches:
            return
        part = batches[0].column(0)[0].as_py()
        before, after = around[part]
        ids = np.concatenate([b.column(1).to_numpy(zero_copy_only=False) for b in batches])
        sequences = [s for b in batches for s in b.column(2).to_pylist()]
        sizes = np.concatenate([b.column(3).flatten().to_numpy(zero_copy_only=False) for b in batches])
        del batches
        t = _trie_rows(ids, sequences, sizes.astype(np.int64), before, after)
        edge = {True: _prefix_keys(sequences[0], max(before, 0)), False: _prefix_keys(sequences[-1], max(after, 0))}
        keys = {i: edge[bool(t["left"][i] == 0 and t["depth"][i] <= before)][t["depth"][i]]
                for i in np.flatnonzero(t["cut"]).tolist()}
        for at in range(0, len(t["left"]), 10_000):
            own = slice(at, at + 10_000)
            nodes = range(at, min(at + 10_000, len(t["left"])))
            texts = [",".join(map(str, ids[a:b].tolist())) for a, b in zip(t["left"][own], t["ends"][own])]
            parents = t["parent"][own].tolist()
            yield pa.RecordBatch.from_arrays([
                pa.array([keys.get(i) for i in nodes], pa.binary()),
                pa.array([keys.get(p) for p in parents], pa.binary()),
                pa.array([part] * len(nodes), pa.int32()),
                pa.array([x if i in keys and x else None for i, x in zip(nodes, texts)], pa.string()),
                pa.array(t["conv_id"][own]), pa.array(t["depth"][own]),
                pa.array([None if p < 0 or p in keys else int(t["conv_id"][p]) for p in parents], pa.int64()),
                *[pa.array(t[c][own].astype(np.int64)) for c in _SUMS],
                pa.array([None if i in keys else hashlib.sha256(x.encode()).hexdigest()
                          for i, x in zip(nodes, texts)], pa.string()),
            ], names=[c.split()[0] for c in schema.split(", ")])

    return map_arrow(ordered.select("part", "conv_id", "seq", "sizes"), run, schema)


def _hash_in_order(ends: DataFrame) -> DataFrame:
    """SHA-256 by key of the joined ``ends`` of all its parts, which are read one after another."""
    def run(batches):
        rows = ((k, e) for b in batches for k, e in zip(b.column(0).to_pylist(), b.column(1).to_pylist()))
        for key, own in groupby(rows, lambda r: r[0]):
            state = hashlib.sha256(next(own)[1].encode())
            for _, text in own:
                state.update(b"," + text.encode())
            yield pa.RecordBatch.from_arrays([pa.array([key], pa.binary()), pa.array([state.hexdigest()])],
                                             names=["key", "found"])

    spread = ends.repartition("key").sortWithinPartitions("key", "part").select("key", "ends")
    return map_arrow(spread, run, "key binary, found string")


def prefix_trie(conversations: DataFrame) -> DataFrame:
    """Every distinct opening of the conversations (conv_id, turns: array of (role, text)).

    One row per node, a sequence of the first ``depth`` turns of some conversation; the root has
    depth 0 and every conversation as a member. Columns: conv_id (the smallest member), depth,
    parent_conv_id (the parent's conv_id, null at the root), n_convs (members), n_children,
    n_leaves (childless nodes in the subtree, which includes its top), saved_tokens (summed over
    the subtree, UTF-8 bytes of a node's last text for every member but one) and ends_sha256
    (SHA-256 of the comma-joined, ascending conv_ids of members that end here).

    A null role or text counts as empty, a conversation without turns (also null ones) is a member
    of the root alone, one without a conv_id is left out, and repeated rows count each. An empty
    table gives no rows.
    """
    turns = F.coalesce("turns", F.array().cast(conversations.schema["turns"].dataType))
    size = lambda t: F.octet_length(F.coalesce(t["text"], F.lit("")))
    ordered = (conversations.filter("conv_id IS NOT NULL")
               .select(F.col("conv_id").cast("long").alias("conv_id"),
                       F.unhex(F.array_join(F.transform(turns, _digest), "")).alias("seq"),
                       F.transform(turns, size).alias("sizes"))
               .repartitionByRange("seq", "conv_id").sortWithinPartitions("seq", "conv_id")
               .withColumn("part", F.spark_partition_id()).checkpoint())
    nodes = _range_nodes(ordered).checkpoint()
    cut = nodes.filter("key IS NOT NULL")
    merged = (cut.groupBy("key").agg(
        F.first("parent_key").alias("parent_key"), F.min("conv_id").alias("conv_id"),
        F.first("depth").alias("depth"), *[F.sum(c).alias(c) for c in _SUMS])
        .join(_hash_in_order(cut.filter("ends IS NOT NULL")), "key", "left")
        .withColumn("ends_sha256", F.coalesce("found", F.lit(NO_ENDS)))
        .withColumn("parent_conv_id", F.lit(None).cast("long")).checkpoint())
    # At most a row for each turn of the two conversations at the edges of a task.
    parents = F.broadcast(merged.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("_parent")))
    columns = ["conv_id", "depth", "parent_conv_id", *_SUMS, "ends_sha256"]
    every = nodes.filter("key IS NULL").select("parent_key", *columns).unionByName(
        merged.select("parent_key", *columns))
    return (every.join(parents, "parent_key", "left")
            .withColumn("parent_conv_id", F.coalesce("parent_conv_id", "_parent")).select(*columns))
