"""Removal of repeated passages with a distributed, sparse suffix array.

A passage counts as repeated where a string of ``length`` bytes also starts earlier in the
corpus. Sorting every suffix would move a hundred times the corpus, so suffixes are sampled by
content: of the short grams in any string of that length, the one with the smallest hash is
an anchor. Equal strings have the same anchor at the same place, so comparing what surrounds
equal anchors finds every repeat.

1. Each task lists its anchors; those whose gram occurs once are dropped.
2. Around the others, each task sorts the suffixes (with the text before them, read
   backwards, behind) into runs and front-codes them: only what differs from the suffix
   before is written. Runs are exchanged by gram.
3. Runs are merged with a loser tree that keeps, for every loser, the length of the prefix it
   shares with the last winner. That decides most matches; characters are only compared
   behind the known prefix.
4. In the merged order, neighbours' common prefixes tell which strings are equal, and of equal
   strings all but the earliest are repeats.

A footer that many documents share has different text around it each time, so all its suffixes
would meet in one task. Around grams that are so frequent, the strings themselves are exchanged by
hash instead, of equal ones in a task only the earliest.
"""

from __future__ import annotations

import hashlib
import struct
import zlib
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.llm.words import mix, powers
from tarmac.llm.workers import in_blocks, map_arrow, record, slices, utf8

GRAM = 32
BLOCK = 1 << 20
#: Separates a suffix from the text before it; no UTF-8 text has this byte.
END = b"\xff"
_VALUE = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
_STRING_VALUES = np.random.default_rng(8).integers(1, 2**63, (2, 256), dtype=np.uint64)
_HELD = 1 << 22
#: Occurrences of a gram up to which its suffixes are merged in one task (some 20 MB).
FREQUENT = 1 << 15


def _extreme(values: np.ndarray, width: int, function) -> np.ndarray:
    """function (minimum or maximum) of every run of ``width`` neighbours, by doubling."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = function(values[:-step], values[step:])
        done += step
    return values


def find_anchors(texts: list[bytes], length: int, gram: int = GRAM
                 ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(text number, position, gram hash) arrays of the anchors of all strings of ``length``."""
    windows, parts, held = length - gram + 1, [], 0

    def flush():
        data = np.frombuffer(b"".join(p for _, _, p in parts), np.uint8)
        up, down = powers(len(data) + 1)
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_VALUE[data] * up[:-1], out=sums[1:])
        grams = mix((sums[gram:] - sums[:-gram]) * down[:len(data) - gram + 1]) | np.uint64(1)
        lowest = _extreme(grams, windows, np.minimum)
        ends = np.cumsum([len(p) for _, _, p in parts])
        for e in ends[:-1].tolist():  # strings that would reach into the next text
            lowest[max(0, e - length + 1):e] = 0
        edge = np.zeros(windows - 1, np.uint64)
        at = np.flatnonzero(_extreme(np.r_[edge, lowest, edge], windows, np.maximum) == grams)
        part = np.searchsorted(ends, at, "right")
        start = np.r_[0, ends[:-1]]
        return (np.array([i for i, _, _ in parts])[part],
                at - start[part] + np.array([o for _, o, _ in parts])[part], grams[at])

    for i, text in enumerate(texts):
        for offset in range(0, len(text) - length + 1, BLOCK):
            part = text[offset:offset + BLOCK + length - 1]
            parts.append((i, offset, part))
            held += len(part)
            if held >= BLOCK:
                yield flush()
                parts, held = [], 0
    if parts:
        yield flush()


def _anchor_rows(docs: DataFrame, length: int) -> DataFrame:
    """(gram, doc_id, pos, seen): one row per gram and task with its count, the rest as seen twice.

    Further occurrences of a gram in a task are known to be repeats, so they need not meet the
    others; they get a key of their own, which keeps frequent grams out of a single task.
    """
    def run(batches):
        held, n = [], 0

        def flush():
            doc, pos, gram = (np.concatenate(x) for x in zip(*held))
            order = np.argsort(gram, kind="stable")
            doc, pos, gram = doc[order], pos[order], gram[order]
            same = np.r_[False, gram[1:] == gram[:-1]]
            seen = np.full(len(gram), 2)
            seen[~same] = np.diff(np.r_[np.flatnonzero(~same), len(gram)])
            own = mix(doc.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + pos.astype(np.uint64))
            return pa.RecordBatch.from_arrays(
                [pa.array(np.where(same, own, gram).view(np.int64)), pa.array(doc), pa.array(pos),
                 pa.array(seen, pa.int32())], names=["gram", "doc_id", "pos", "seen"])

        for batch in slices(batches, 512):
            ids = np.array(batch.column("doc_id"), np.int64)
            for owner, pos, gram in find_anchors(utf8(batch.column("text")), length):
                held.append((ids[owner], pos.astype(np.int64), gram))
                n += len(pos)
            if n >= _HELD:
                yield flush()
                held, n = [], 0
        if n:
            yield flush()

    return map_arrow(docs, run, "gram long, doc_id long, pos long, seen int")


def shared_prefix(a: bytes, b: bytes, known: int = 0) -> int:
    """Length of the common prefix of two strings that agree in the first ``known`` bytes."""
    n = min(len(a), len(b))
    x = int.from_bytes(a[known:n]) ^ int.from_bytes(b[known:n])
    return n - (x.bit_length() + 7) // 8


def join_spans(spans: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Joins (doc_id, start, end) spans that overlap or touch."""
    out: list[tuple[int, int, int]] = []
    for doc, start, end in sorted(spans):
        if out and out[-1][0] == doc and start <= out[-1][2]:
            out[-1] = (doc, out[-1][1], max(end, out[-1][2]))
        else:
            out.append((doc, start, end))
    return out


def write_run(entries: list[tuple[bytes, int, int]]) -> bytes:
    """Front-codes sorted (string, doc_id, position) entries."""
    before, shared, tails = b"", [], []
    for text, _, _ in entries:
        n = shared_prefix(before, text)
        shared.append(n)
        tails.append(text[n:])
        before = text
    n = len(entries)
    return zlib.compress(b"".join([struct.pack("<I", n), np.array(shared, "<u4").tobytes(),
                     np.array([len(t) for t in tails], "<u4").tobytes(),
                     np.array([[d, p] for _, d, p in entries], "<i8").tobytes(), *tails]), 1)


def read_run(run: bytes) -> Iterator[tuple[bytes, int, int, int]]:
    """(string, doc_id, position, prefix shared with the string before) of a front-coded run."""
    run = zlib.decompress(run)
    n, = struct.unpack_from("<I", run)
    shared = np.frombuffer(run, "<u4", n, 4).tolist()
    sizes = np.frombuffer(run, "<u4", n, 4 + 4 * n).tolist()
    places = np.frombuffer(run, "<i8", 2 * n, 4 + 8 * n).reshape(n, 2).tolist()
    at, text = 4 + 24 * n, b""
    for k, size, (doc, pos) in zip(shared, sizes, places):
        text = text[:k] + run[at:at + size]
        at += size
        yield text, doc, pos, k


def merge_runs(runs: list[bytes]) -> Iterator[tuple[bytes, int, int, int]]:
    """Merges front-coded runs; the last field is the prefix shared with the string before."""
    streams = [read_run(r) for r in runs]
    places = 1 << max(0, len(streams) - 1).bit_length()
    done = (None, 0, 0, 0)
    heads = [next(s, done) for s in streams] + [done] * (places - len(streams))
    shared = [0] * places  # of each head with the last winner
    losers = [-1] * places

    def play(node: int, one: int, two: int) -> int:
        """Winner of two streams; the loser stays at the node."""
        a, b = heads[one][0], heads[two][0]
        if a is None or b is None:
            first = b is None
        elif shared[one] != shared[two]:
            first = shared[one] > shared[two]
        else:
            n = shared_prefix(a, b, shared[one])
            first = a[n:n + 1] <= b[n:n + 1]
            shared[two if first else one] = n
        losers[node] = two if first else one
        return one if first else two

    def build(node: int) -> int:
        return node - places if node >= places else play(node, build(2 * node), build(2 * node + 1))

    winner = build(1) if places > 1 else 0
    while heads[winner][0] is not None:
        text, doc, pos, _ = heads[winner]
        yield text, doc, pos, shared[winner]
        heads[winner] = next(streams[winner], done)
        shared[winner] = heads[winner][3]
        node = (places + winner) // 2
        while node:
            winner = play(node, winner, losers[node])
            node //= 2


def later_strings(keys: np.ndarray, docs: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, int]:
    """Which strings repeat an earlier one, and the place of the last one's first occurrence.

    Strings are sorted by key (two hashes), document and start.
    """
    new = np.r_[True, (keys[:, 1:] != keys[:, :-1]).any(0)]
    first = np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))
    return (docs != docs[first]) | (starts != starts[first]), int(first[-1])


def hash_strings(parts: list[tuple[int, int, bytes]], length: int
                 ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys, documents and starts of all strings of (doc_id, start, text) parts, sorted."""
    data = np.frombuffer(b"".join(p for _, _, p in parts), np.uint8)
    sizes = np.array([len(p) for _, _, p in parts])
    up, down = powers(len(data) + 1)
    ends = np.cumsum(sizes)
    at = np.arange(len(data) - length + 1)
    part = np.searchsorted(ends, at, "right")
    inside = at + length <= ends[part]
    at, part = at[inside], part[inside]
    keys = []
    for values in _STRING_VALUES:
        sums = np.r_[np.uint64(0), np.cumsum(values[data] * up[:-1])]
        keys.append(mix((sums[at + length] - sums[at]) * down[at]).view(np.int64))
    docs = np.array([d for d, _, _ in parts], np.int64)[part]
    starts = at - (ends - sizes)[part] + np.array([s for _, s, _ in parts], np.int64)[part]
    order = np.lexsort((starts, docs, keys[1], keys[0]))
    return np.array(keys)[:, order], docs[order], starts[order]


def _grams_at(text: bytes, at: np.ndarray) -> np.ndarray:
    """Hashes of the grams at some positions, as ``find_anchors`` gives them."""
    data = np.frombuffer(text, np.uint8)[at[:, None] + np.arange(GRAM)]
    return mix((_VALUE[data] * powers(GRAM)[0]).sum(1, dtype=np.uint64)) | np.uint64(1)


def _around(anchors: list[int], size: int, length: int) -> Iterator[tuple[int, int]]:
    """(start, end) of the parts of a text whose strings hold one of the sorted anchors."""
    spans: list[list[int]] = []
    for a in anchors:
        first, last = max(0, a - length + GRAM), min(a, size - length)
        if spans and first <= spans[-1][1] + 1:
            spans[-1][1] = last
        else:
            spans.append([first, last])
    return ((first, last + length) for first, last in spans)


def _surroundings(docs: DataFrame, length: int, buckets: int, frequent: np.ndarray) -> DataFrame:
    """Front-coded runs of the suffixes at each document's anchors, and repeats found already.

    Rows (bucket, run, doc_id, start, end, high, low) have a run, a repeat, or, around the
    ``frequent`` grams, the place and the key (high, low) of a string.
    """
    def run(batches):
        entries: dict[int, list] = {}
        found, n = [], 0
        parts, held = [], 0

        def strings():
            keys, doc, start = hash_strings(parts, length)
            later, _ = later_strings(keys, doc, start)
            none = pa.nulls(int((~later).sum()))
            own = [keys[1][~later] % buckets, none, doc[~later], start[~later], none, *keys[:, ~later]]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) if c is not none else none.cast(k)
                                              for c, k in zip(own, kinds)], names=names)
            again = join_spans([(d, s, s + length) for d, s in zip(doc[later].tolist(), start[later].tolist())])
            if again:
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(
                    zip(*((d % buckets, None, d, a, b, None, None) for d, a, b in again)), kinds)], names=names)

        def flush():
            rows = []
            for bucket, own in entries.items():
                own.sort()
                new, before = [], None
                for entry in own:
                    text, doc, pos = entry
                    if before is None or text != before[0]:
                        new.append(entry)
                        before = entry
                    elif (doc, pos) != before[1:]:  # all of it occurs earlier in this task
                        right = text.index(END)
                        lo, hi = max(0, length - right), min(len(text) - right - 1, length - GRAM)
                        if lo <= hi:
                            found.append((doc, pos - hi, pos - lo + length))
                rows.append((bucket, write_run(new), None, None, None, None, None))
            rows += [(doc % buckets, None, doc, a, b, None, None) for doc, a, b in join_spans(found)]
            return pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)

        for batch in slices(batches, 256):
            for doc, text, anchors in zip(batch.column("doc_id").to_pylist(),
                                          utf8(batch.column("text")), batch.column("anchors").to_pylist()):
                if len(frequent) and anchors:
                    at = np.sort(np.array(anchors))
                    hot = np.isin(_grams_at(text, at), frequent)
                    anchors = at[~hot].tolist()
                    for start, end in _around(at[hot].tolist(), len(text), length):
                        for lo in range(start, end - length + 1, BLOCK):
                            parts.append((doc, lo, text[lo:min(end, lo + BLOCK + length - 1)]))
                            held += len(parts[-1][2])
                            if held >= BLOCK:
                                yield from strings()
                                parts, held = [], 0
                for a in anchors:
                    right = text[a:a + length]
                    key = int.from_bytes(hashlib.blake2b(right[:GRAM], digest_size=4).digest())
                    entries.setdefault(key % buckets, []).append(
                        (right + END + text[max(0, a - length + GRAM):a][::-1], doc, a))
                n += len(anchors)
            if n >= _HELD // 8:
                yield flush()
                entries, found, n = {}, [], 0
        if n:
            yield flush()
        if parts:
            yield from strings()

    names = ["bucket", "run", "doc_id", "start", "end", "high", "low"]
    kinds = [pa.int64(), pa.binary(), *[pa.int64()] * 5]
    return map_arrow(docs, run, "bucket long, run binary, doc_id long, start long, end long, high long, low long")


def find_repeats(runs: list[bytes], length: int) -> list[tuple[int, int, int]]:
    """(doc_id, start, end) of the bytes around each suffix that strings seen earlier cover."""
    texts, docs, places, shared = zip(*merge_runs(runs))
    docs, places, shared = (np.array(x, np.int64) for x in (docs, places, shared))
    right = np.array([t.index(END) for t in texts])
    left = np.array([len(t) for t in texts]) - right - 1
    order = np.lexsort((places, docs))
    behind = np.zeros((length - GRAM, len(texts)), np.uint8)
    for i, t in enumerate(texts):
        own = np.frombuffer(t, np.uint8, left[i], right[i] + 1)
        behind[:len(own), i] = own
    lo, hi = np.full(len(texts), length), np.full(len(texts), -1)
    before = np.zeros(len(texts), np.uint64)
    for back in range(length - GRAM + 1):  # strings that start so many bytes before the anchor
        if back:
            before = mix(before + _VALUE[behind[back - 1]])
        group = np.cumsum(shared < length - back).astype(np.uint64)
        can = order[(left[order] >= back) & (right[order] >= length - back)]
        key = mix(before[can] + mix(group[can]))
        _, first, of = np.unique(key, return_index=True, return_inverse=True)
        earliest = can[first[of]]
        repeat = can[(docs[earliest] != docs[can]) | (places[earliest] != places[can])]
        lo[repeat] = np.minimum(lo[repeat], back)
        hi[repeat] = back
    found = np.flatnonzero(hi >= 0)
    return list(zip(docs[found].tolist(), (places[found] - hi[found]).tolist(),
                    (places[found] - lo[found] + length).tolist()))


def _merged(runs: DataFrame, length: int) -> DataFrame:
    def run(batches):
        ready = []

        def rows():
            first = np.zeros((4, 0), np.int64)
            for batch in batches:
                other = batch.column("high").is_null()
                own = batch.filter(pc.invert(other))
                if own.num_rows:
                    own = np.c_[first, [np.array(own.column(c)) for c in ("high", "low", "doc_id", "start")]]
                    later, at = later_strings(own[:2], *own[2:])
                    first = own[:, at:at + 1]
                    if later.any():
                        ready.append(out(own[2][later], own[3][later], own[3][later] + length))
                batch = batch.filter(other)
                yield from zip(*(batch.column(c).to_pylist() for c in ("bucket", "run", "doc_id", "start", "end")))

        def out(doc, start, end):
            return pa.RecordBatch.from_arrays(
                [pa.array(x, pa.int64()) for x in (doc, start, end)], names=["doc_id", "start", "end"])

        for _, group in groupby(rows(), key=lambda r: r[0]):
            own, known = [], []
            for _, data, *span in group:
                if data is None:
                    known.append(tuple(span))
                else:
                    own.append(data)
            if own:
                known += find_repeats(own, length)
            if known:
                yield out(*zip(*join_spans(known)))
            yield from ready
            ready.clear()
        yield from ready

    return map_arrow(runs, run, "doc_id long, start long, end long")


def remove_repeats(docs: DataFrame, length: int = 100, frequent: int = FREQUENT,
                   as_text: bool = False) -> DataFrame:
    """Cuts every byte covered by a string of ``length`` bytes that also starts earlier.

    Earlier is a smaller doc_id, or a smaller start in the same document. Strings are judged on
    the input, may overlap and never cross documents. Adds to each row (doc_id, text and any
    others) ``kept`` (BINARY: the remaining bytes, or with ``as_text`` their characters, without those that
    a cut went through), ``n_removed`` and ``n_spans`` (maximal
    removed runs). A null text counts as empty. Repeated rows count as one document; a row
    without doc_id is kept whole and removes nothing elsewhere. Grams that occur more than
    ``frequent`` (2 or more) times are spread over all tasks; that changes the work, not the result.
    """
    own = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    anchors = _anchor_rows(own.filter("doc_id IS NOT NULL"), length)
    repeated = (anchors.withColumn("n", F.sum("seen").over(Window.partitionBy("gram"))).filter("n > 1")
                .groupBy("doc_id").agg(
                    F.collect_set("pos").alias("anchors"),
                    F.collect_set(F.when(F.col("n") > frequent, F.col("gram"))).alias("frequent"))
                .checkpoint())
    # At most one in ``frequent`` anchors, so the list is short.
    often = np.array([r[0] for r in repeated.select(F.explode("frequent")).distinct().collect()],
                     np.int64).view(np.uint64)
    near, _ = in_blocks(own, repeated)
    session = docs.sparkSession
    buckets = 4 * int(session.conf.get("spark.sql.shuffle.partitions"))
    runs = _surroundings(near.join(repeated, "doc_id").select("doc_id", "text", "anchors"),
                         length, buckets, often)
    order = ["bucket", "high", "low", "doc_id", "start"] if len(often) else ["bucket"]
    spans = (_merged(runs.repartition("bucket").sortWithinPartitions(*order), length)
             .groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("_spans"))
             .checkpoint())

    keep = [c for c in docs.columns if c not in ("kept", "n_removed", "n_spans")]

    def cut(batches):
        for batch in slices(batches, 256):
            kept, removed, count = [], [], []
            for text, cuts in zip(utf8(batch.column("text")), batch.column("_spans").to_pylist()):
                at, parts, n = 0, [], 0
                for a, b in sorted((s["start"], s["end"]) for s in cuts or []):
                    if a > at or not n:
                        parts.append(text[at:a])
                        n += 1
                    at = max(at, b)
                parts.append(text[at:])
                removed.append(len(text) - sum(map(len, parts)))
                kept.append("".join(p.decode("utf-8", "ignore") for p in parts) if as_text else b"".join(parts))
                count.append(n)
            yield record(batch, keep, kept=pa.array(kept, pa.string() if as_text else pa.binary()),
                         n_removed=pa.array(removed, pa.int64()), n_spans=pa.array(count, pa.int64()))

    columns = [F.col(f"`{c}`") for c in keep]
    touched, others = in_blocks(docs.select(*columns), spans)
    whole = others.select(*columns, F.coalesce(F.col("text"), F.lit("")).cast(
        "string" if as_text else "binary").alias("kept"),
                          F.lit(0).cast("long").alias("n_removed"), F.lit(0).cast("long").alias("n_spans"))
    cutting = touched.join(spans, "doc_id", "left").select(*columns, "_spans")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in whole.schema.fields)
    return map_arrow(cutting, cut, schema).unionByName(whole)
