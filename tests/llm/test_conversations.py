"""The prefix trie against one built turn by turn from plain dictionaries. All turns are made up."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from tarmac.llm.conversations import gather_turns, prefix_trie, range_minima

COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
           "ends_sha256"]
SCHEMA = "conv_id long, turns array<struct<role: string, text: string>>"


def brute_force(conversations):
    members = {}
    for c, turns in conversations:
        said = tuple((r or "", t or "") for r, t in turns or [])
        for d in range(len(said) + 1):
            members.setdefault(said[:d], []).append((c, len(said) == d))
    rows = set()
    for node, own in members.items():
        below = [m for m in members if m[:len(node)] == node]
        ends = ",".join(str(c) for c in sorted(c for c, last in own if last))
        rows.add((min(c for c, _ in own), len(node),
                  min(c for c, _ in members[node[:-1]]) if node else None, len(own),
                  sum(len(m) == len(node) + 1 for m in below),
                  sum(not any(o[:-1] == m for o in below if o) for m in below),
                  sum((len(members[m]) - 1) * len(m[-1][1].encode()) for m in below if m),
                  hashlib.sha256(ends.encode()).hexdigest()))
    return rows


def check(spark, conversations, parts=8):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", parts)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = prefix_trie(spark.createDataFrame(conversations, SCHEMA)).select(*COLUMNS).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(found) == len(set(found)) and set(map(tuple, found)) == brute_force(
        [(c, t) for c, t in conversations if c is not None])


@pytest.mark.parametrize("parts", [1, 7, 40])
def test_equals_a_trie_of_dictionaries(spark, parts):
    rng = random.Random(parts)
    openings = [[("user", rng.choice("abü")) for _ in range(rng.randrange(6))] for _ in range(5)]
    conversations = [(i, rng.choice(openings) + [(rng.choice(["user", None]), rng.choice(["x", "é", None, ""]))
                                                 for _ in range(rng.randrange(4))]) for i in range(200)]
    conversations += [(i, openings[0] + [("user", "a popular one")] * 3) for i in range(200, 330)]
    check(spark, conversations, parts)


def test_odd_conversations(spark):
    check(spark, [])
    check(spark, [(5, [])])
    check(spark, [(5, []), (4, None), (5, [])], 3)
    check(spark, [(7, [("user", "a"), ("b", "")]), (7, [("user", "a"), ("b", "")]), (None, [("user", "a")]),
                  (-3, [("usera", "")]), (1, [("user", "word " * 2_000)] * 150)], 3)


def test_turns_are_ordered(spark):
    rows = [(1, 2, "user", "c"), (1, None, None, "a"), (1, 0, "user", None), (2, 1, "x", "b"), (2, 1, "x", "a")]
    found = gather_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    assert {r.conv_id: [tuple(t) for t in r.turns] for r in found.collect()} == {
        1: [("", "a"), ("user", ""), ("user", "c")], 2: [("x", "a"), ("x", "b")]}


def test_range_minima():
    values = np.random.default_rng(1).integers(0, 50, 37)
    table = range_minima(values)
    assert all(table[k, i] == values[i:i + 2**k].min() for k in range(len(table)) for i in range(38 - 2**k))
