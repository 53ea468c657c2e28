"""Shards on a consistent-hash ring with virtual nodes and bounded loads.

Every document hashes to a cell of the ring and belongs to the shard whose virtual node comes
next clockwise. A shard takes no more than its bound; documents that find it full continue
clockwise to the next shard with room. The bounds of all shards add up to the number of
documents, so the shards end at most one row apart, while only the overflow of full shards
leaves its place on the ring.

Only the number of documents per cell reaches the driver (a fixed number of cells); it plans
there how many of a cell's documents each shard takes. All rows are placed by DataFrame
operations.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.llm.workers import free_names


def ring(shards: int, virtual_nodes: int, cells: int) -> list[tuple[int, int]]:
    """(cell, shard) of every virtual node, clockwise."""
    def place(shard: int, k: int) -> int:
        return int.from_bytes(hashlib.blake2b(f"{shard}/{k}".encode(), digest_size=8).digest())
    return sorted((place(s, k) % cells, s) for s in range(shards) for k in range(virtual_nodes))


def plan_shards(counts: dict[int, int], shards: int, virtual_nodes: int,
                cells: int) -> list[tuple[int, int, int, int, int]]:
    """Rows (cell, from_rank, to_rank, shard, first_slot) that place every document of a cell."""
    total, nodes = sum(counts.values()), ring(shards, virtual_nodes, cells)
    room = [total // shards + (s < total % shards) for s in range(shards)]
    used, rows, over = [0] * shards, [], []

    def take(cell: int, rank: int, shard: int) -> int:
        n = min(counts[cell] - rank, room[shard] - used[shard])
        if n:
            rows.append((cell, rank, rank + n, shard, used[shard]))
            used[shard] += n
        return rank + n

    owner = {c: bisect_left(nodes, (c, -1)) for c in sorted(counts)}
    for cell, at in owner.items():
        rank = take(cell, 0, nodes[at % len(nodes)][1])
        if rank < counts[cell]:
            over.append((cell, at, rank))
    for cell, at, rank in over:  # full shards keep what is theirs before they pass the rest on
        while rank < counts[cell]:
            at += 1
            rank = take(cell, rank, nodes[at % len(nodes)][1])
    return rows


def shard_documents(docs: DataFrame, shards: int = 8, virtual_nodes: int = 64,
                    cells: int = 4096) -> DataFrame:
    """Adds ``shard`` and ``slot`` (place in the shard, without gaps from 0) to every row.

    Rows are placed by ``doc_id`` alone; a null doc_id is a key like any other, and rows that
    share a doc_id lie next to each other on the ring. Other columns stay as they are.
    """
    place = F.xxhash64("doc_id")
    counts = docs.groupBy(F.pmod(place, F.lit(cells)).alias("c")).count().collect()
    keep = [F.col(f"`{c}`") for c in docs.columns if c not in ("shard", "slot")]
    own, hashed, rank, cell, first, last, slot = free_names(docs, "_own", "_hash", "_rank", "_cell", "_from", "_to",
                                                            "_slot")
    plan = docs.sparkSession.createDataFrame(
        plan_shards({r["c"]: r["count"] for r in counts}, shards, virtual_nodes, cells),
        f"{cell} long, {first} long, {last} long, shard int, {slot} long")
    ranked = docs.select(*keep, F.pmod(place, F.lit(cells)).alias(own), place.alias(hashed)).withColumn(
        rank, F.row_number().over(Window.partitionBy(own).orderBy(hashed, "doc_id")) - 1)
    # At most one row per cell and a few per shard: bounded by the ring, not by the data.
    return (ranked.join(F.broadcast(plan), (F.col(own) == F.col(cell)) & (F.col(rank) >= F.col(first))
                        & (F.col(rank) < F.col(last)))
            .select(*keep, "shard", (F.col(slot) + F.col(rank) - F.col(first)).alias("slot")))
