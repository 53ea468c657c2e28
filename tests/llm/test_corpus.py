"""Corpus operators against brute force on small rows made up for the tests, odd ones included."""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import Counter, defaultdict
from functools import reduce

import numpy as np
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tarmac.llm import (bpe, fingerprints, jaccard, language, licenses, packing, personal,
                        sharding, suffixes)
from tarmac.llm.components import connected_components
from tarmac.llm.workers import in_blocks

RNG = random.Random(5)
WORDS = ["the", "river", "Über", "naïve", "42", "don't", "runs,", "slowly.", "中文", "a", "<|endoftext|>"]


def _text(n: int) -> str:
    return " ".join(RNG.choice(WORDS) + str(RNG.randint(0, 40)) for _ in range(n))


def _rows() -> list[tuple[int, str | None]]:
    base = _text(120)
    near = [base.replace(" ", "  ", 3), base.upper().lower(), base + " more", base[:-9] + " end"]
    texts = [None, "", " \n\t ", "x", "one two", "z" * 5000, *[_text(RNG.randint(1, 200)) for _ in range(25)],
             base, base, *near, base[50:400] + _text(80), "ab" * 300, "é" * 200]
    return [(7 * i + 3, t) for i, t in enumerate(texts)]


ROWS = _rows()
TEXTS = {k: t or "" for k, t in ROWS}


@pytest.fixture(scope="module")
def docs(spark):
    # An extra column with a name that operators use for their own.
    return spark.createDataFrame([(k, t, None, i) for i, (k, t) in enumerate(ROWS)],
                                 "doc_id long, text string, lang string, shard int").repartition(3)


@pytest.fixture(scope="module")
def empty(docs):
    return docs.limit(0)


@pytest.fixture(scope="module")
def ids():
    own = Tokenizer.from_file(bpe.tokenizer_file())
    return {k: np.array(own.encode(t, add_special_tokens=False).ids, "<u4") for k, t in TEXTS.items()}


def test_encoding_equals_the_tokenizer_and_decodes_back(docs, empty, ids):
    path = bpe.tokenizer_file()
    encoded = bpe.encode_documents(docs, path)
    assert encoded.columns == [*docs.columns, "token_ids"]
    for row in bpe.decode_documents(encoded, path).collect():
        assert row.token_ids == ids[row.doc_id].tobytes()
        assert row.decoded == TEXTS[row.doc_id]
    assert bpe.encode_documents(empty, path).count() == 0


def test_packing_is_gapless_and_complete(docs, empty, ids):
    pieces = packing.pack_documents(docs, bpe.tokenizer_file(), capacity=64).collect()
    sequences, parts = defaultdict(list), defaultdict(list)
    for p in pieces:
        sequences[p.sequence_id].append((p.offset, p.length))
        parts[p.doc_id].append(p)
    for own in sequences.values():
        at = 0
        for offset, length in sorted(own):
            assert offset == at
            at += length
        assert at <= 64
    for doc, own in ids.items():
        own, at = np.r_[own, 2].astype("<u4"), 0
        for k, p in enumerate(sorted(parts[doc], key=lambda p: p.piece)):
            assert (p.piece, p.start) == (k, at) and (k == 0 or p.length == 64)
            assert p.ids_crc32 == zlib.crc32(own[at:at + p.length].tobytes())
            at += p.length
        assert at == len(own)
    assert packing.pack_documents(empty, bpe.tokenizer_file()).count() == 0


def test_packing_plan_equals_best_fit_decreasing_piece_by_piece():
    lengths = [RNG.randint(1, 50) for _ in range(500)]
    rooms: list[int] = []
    for n in sorted(lengths, reverse=True):
        fits = [i for i, r in enumerate(rooms) if r >= n]
        if fits:
            rooms[min(fits, key=lambda i: rooms[i])] -= n
        else:
            rooms.append(50 - n)
    counts = {n: lengths.count(n) for n in set(lengths)}
    plan = packing.plan_packing(counts, 50)
    assert max(first + -(-(b - a) // per) for _, a, b, first, per, _ in plan) == len(rooms)


def test_shards_are_even_and_gapless(docs, empty):
    slots = defaultdict(list)
    for row in sharding.shard_documents(docs, shards=4).collect():
        slots[row.shard].append(row.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert sharding.shard_documents(empty).count() == 0


def _links(words: int, percent: int) -> dict[int, int]:
    sets = {}
    for k, t in TEXTS.items():
        own = t.encode().lower().split()
        sets[k] = {tuple(own[i:i + words]) for i in range(len(own) - words + 1)} or ({tuple(own)} - {()})
    label = {k: k for k in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= percent * len(sets[a] | sets[b]):
                    label[a] = label[b] = min(label[a], label[b])
    return label


@pytest.mark.parametrize("words, percent", [(4, 85), (5, 80), (2, 50)])
def test_similar_documents_equal_all_pairs(docs, words, percent):
    found = {r.doc_id: r.component_id for r in jaccard.similar_documents(docs, words, percent).collect()}
    assert found == _links(words, percent)


def test_components(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(1, 40)] + [(50, 60), (70, 60), (80, 80)],
                                  "a long, b long")
    found = {r.node: r.component for r in connected_components(edges).collect()}
    assert found == {**{i: 1 for i in range(1, 41)}, 50: 50, 60: 50, 70: 50}
    assert connected_components(edges.limit(0)).count() == 0


def test_repeats_equal_brute_force(docs, empty):
    seen: set[bytes] = set()
    expected = {}
    for k, t in sorted(TEXTS.items()):
        own = t.encode()
        cut = np.zeros(len(own), bool)
        for i in range(len(own) - 99):
            if own[i:i + 100] in seen:
                cut[i:i + 100] = True
            seen.add(own[i:i + 100])
        expected[k] = (bytes(np.frombuffer(own, np.uint8)[~cut]), int(cut.sum()))
    found = {r.doc_id: (bytes(r.kept), r.n_removed) for r in suffixes.remove_repeats(docs).collect()}
    assert found == expected
    assert suffixes.remove_repeats(empty).count() == 0


def test_repeats_around_frequent_grams_meet_by_string(spark, docs, monkeypatch):
    # One footer in every text, with other words around it each time.
    footer = "All rights to this page and to its pictures stay with the people who made them. " * 2
    rows = [(i, f"{_text(30)} {footer}{_text(30)}") for i in range(60)]
    pages = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    merged = []
    own = suffixes._merged
    monkeypatch.setattr(suffixes, "_merged", lambda runs, n: merged.append(runs) or own(runs, n))
    for table in (docs, pages):
        usual, spread = ({r.doc_id: (bytes(r.kept), r.n_spans) for r in suffixes.remove_repeats(
            table, frequent=n).collect()} for n in (suffixes.FREQUENT, 2))
        assert usual == spread
    assert all(len(spread[i][0]) <= len(t.encode()) - len(footer) for i, t in rows[1:])

    def most(runs):
        """Suffixes of the gram that has most of them in one task."""
        found = runs.filter("run IS NOT NULL").select("run").collect()
        return max(Counter(s[0][:suffixes.GRAM] for r in found for s in suffixes.read_run(r.run)).values(), default=0)

    assert most(merged[-2]) >= len(rows) and most(merged[-1]) <= 2


def test_merged_runs_are_sorted_with_their_common_prefixes():
    texts = [bytes(RNG.choice(b"ab") for _ in range(RNG.randint(1, 9))) for _ in range(300)]
    runs = [suffixes.write_run(sorted((t, i, 0) for i, t in enumerate(texts[k::7]))) for k in range(7)]
    merged = list(suffixes.merge_runs(runs))
    assert [m[0] for m in merged] == sorted(texts)
    for (a, *_), (b, _, _, n) in zip(merged, merged[1:]):
        assert n == suffixes.shared_prefix(a, b)


def test_personal_data(spark):
    rows = [(1, "mail x@y.com or +1 (377) 555-7713, card 4111 1111 1111 1111 at 10.0.0.255"), (2, None),
            (3, "10.0.0.256 4111111111111112 a@b 😀 c@d.e"), (4, ""), (5, "1" * 4000), (6, "a" * 9000 + "@")]
    found = {r.doc_id: r for r in personal.find_personal_data(
        spark.createDataFrame(rows, "doc_id long, text string"), None).withColumn(
            "s", personal.spans_text(F.col("spans"))).collect()}
    assert found[1].s == "email:5:12,ip:63:73,card:40:59,phone:16:33"
    # The group before the 16 digits belongs to the same run, and all 19 pass the Luhn check.
    assert found[3].s == "email:34:39,card:7:27"
    assert all(found[k].s == "" for k in (2, 4, 5, 6))
    masked = personal.mask(personal.find_personal_data(
        spark.createDataFrame(rows, "doc_id long, text string"), None)).filter("doc_id = 1").first().text
    assert masked == "mail [EMAIL] or [PHONE], card [CARD] at [IP]"


def test_training_reads_every_settled_candidate(spark, monkeypatch):
    # Made-up contacts: each text has an address, a phone number and a card number that fails its check.
    docs = spark.range(9000).select(F.col("id").alias("doc_id"), F.concat(F.lit(
        "u@example.com, +1 415 555 0100, 4111 1111 1111 1112. No. "), F.col("id").cast("string")).alias("text"))
    settled = personal.find_candidates(docs).select(F.explode("_candidates").alias("c")).filter("c.label IS NOT NULL")
    learned = []

    class Watched(personal.GBTClassifier):
        def fit(self, rows):
            learned.append(rows.agg(F.sum(self.getWeightCol())).first()[0])
            return super().fit(rows)

    monkeypatch.setattr(personal, "GBTClassifier", Watched)
    model = personal.train(docs)
    assert learned[0] == pytest.approx(settled.count() * 2 / 3, rel=0.05) and learned[0] > 10_000
    assert personal.KINDS.index("email") in model["thresholds"]


def test_many_matches_in_one_text(spark):
    # Made-up addresses, more than are placed in one go, between characters outside the basic plane.
    text = " ".join(f"\U0001f600 u{i}@example.com 10.0.{i % 300}.1" for i in range(1100))
    found = personal.find_personal_data(spark.createDataFrame([(1, text)], "doc_id long, text string"), None).first()
    want = [(0, *m.span()) for m in re.finditer(r"u\d+@example\.com", text)]
    want += [(1, *m.span()) for m in re.finditer(r"10\.0\.(\d+)\.1", text) if int(m[1]) < 256]
    assert [tuple(s) for s in found.base] == want


def test_columns_named_like_helpers_survive(spark):
    names = ["_own", "_hash", "_rank", "_cell", "_from", "_to", "_slot", "_words", "_all", "_KEPT", "_block"]
    docs = spark.createDataFrame([(1, "mail me@example.com"), (2, None)], "doc_id long, text string") \
        .select("*", *[F.lit(n).alias(n) for n in names])
    wanted = docs.select("doc_id").limit(1)
    for got in (sharding.shard_documents(docs, shards=2), fingerprints.add_sketch(docs),
                reduce(DataFrame.unionByName, in_blocks(docs, wanted))):
        assert {tuple(r[n] for n in names) for r in got.collect()} == {tuple(names)}
        assert got.count() == 2


def test_sketches(docs):
    found = {r.doc_id: r.sketch for r in fingerprints.add_sketch(docs).collect()}
    same = defaultdict(set)
    for k, t in TEXTS.items():
        same[t].add(tuple(found[k]))
        assert bool(found[k]) == bool(t.split())
    assert all(len(s) == 1 for s in same.values())


def test_short_text_within_a_longer_one_is_never_absent(spark):
    long = _text(400).split()
    rows = [(" ".join(long), " ".join(long[i:i + 6])) for i in range(40)] + [("", ""), ("", "one two")]
    pairs = fingerprints.add_sketch(spark.createDataFrame(rows, "text string, part string"))
    found = [r[0] for r in fingerprints.add_sketch(pairs, "part", "own").select(
        fingerprints.containment(F.col("sketch"), F.col("own"))).collect()]
    assert set(found[:40]) == {1.0, None} and found[40:] == [1.0, 0.0]


def test_languages_on_held_out_texts(spark, root):
    docs = spark.read.parquet(f"{root}/sf0.01/documents.parquet")
    held = F.pmod(F.xxhash64("doc_id"), F.lit(5)) == 0
    found = language.identify(docs.filter(held), language.train(docs.filter(~held)))
    assert found.filter("lang_pred = lang").count() >= 0.97 * found.count()
    odd = spark.createDataFrame([(1, None), (2, "12 34 !")], "doc_id long, text string")
    assert {r.lang_pred for r in language.identify(odd, {"languages": ["en"], "machines": {}}).collect()} == {"und"}


def test_languages_are_learned_from_every_text(spark):
    # Made-up texts: each of the last three is the only one with its letters.
    rare = [b"zq zq zq zq", b"xj xj xj xj", b"vk vk vk vk"]
    rows = [("the river runs slowly", "en")] * 900 + [("der Fluss ist breit", "de")] * 9
    common = [(i, *row) for i, row in enumerate(rows)]
    learned, without = (language.train(spark.createDataFrame(own, "doc_id long, text string, lang string"))
                        for own in (common + [(1000 + i, t.decode(), "en") for i, t in enumerate(rare)], common))
    for text in rare:
        said, before = (language.features(text) @ m["machines"]["de", "en"][0] for m in (learned, without))
        assert said < before - 0.001  # below 0 is English


def test_license_notices(spark):
    rows = [(1, "words before. licensed under the APACHE license version 2.0 after"), (2, None), (3, ""),
            (4, "Released under the MIT License.\nThis work is licensed under the GNU General Public "
                "License, version 3."), (5, "under the river license")]
    found = {r.doc_id: [(x.license, x.word) for x in r.licenses] for r in licenses.scan_licenses(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {1: [("Apache-2.0", 2)], 2: [], 3: [], 4: [("MIT", 0), ("GPL-3.0", 5)], 5: []}


def test_license_texts_headers_and_tags(spark):
    texts = dict(licenses.license_texts())
    gpl = ("# This file is part of a tool. This program is free software: you can redistribute it and/or modify it "
           "under the terms of the GNU General Public License as published by the Free Software Foundation, "
           "either version {} of the License, or (at your option) any later version. See <http://www.gnu.org/>.")
    changed = texts["MIT"].replace("charge", "cost").replace("furnished", "given").replace("CLAIM", "DEMAND")
    rows = {1: ("Copyright A. Writer\n" + changed, ["MIT"]), 2: (gpl.format(2), ["GPL-2.0"]),
            3: (gpl.format(3), ["GPL-3.0"]),
            4: ("// SPDX-License-Identifier: (GPL-2.0-or-later WITH Classpath-exception-2.0) OR MIT\nint a;",
                ["GPL-2.0", "MIT"]),
            5: ("Available under the MIT Licence.", ["MIT"]), 6: ("Released under the river License", []),
            7: ("This work is licensed under the GNU General Public License, version 4", [])}
    rows |= {100 + i: (f"before {t} after", [name]) for i, (name, t) in enumerate(texts.items())}
    found = {r.doc_id: [x.license for x in r.licenses] for r in licenses.scan_licenses(spark.createDataFrame(
        [(k, t) for k, (t, _) in rows.items()], "doc_id long, text string")).collect()}
    assert found == {k: names for k, (_, names) in rows.items()}


def test_one_of_repeated_rows_and_of_copies_without_id_stays(spark):
    a, b, c, d = (_text(60) for _ in range(4))
    rows = [(1, a), (1, a), (2, a + " end"), (3, b), (None, b), (None, c), (None, c), (None, c + " end"), (4, d), (5, None)]
    docs = spark.createDataFrame([(k, t, "en", "web", len(t or "")) for k, t in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    kept = [(r.doc_id, r.text) for r in corpus_pipeline.drop_near_copies(spark, docs, "").collect()]
    unnamed = [t for k, t in kept if k is None]
    assert sorted(k for k, _ in kept if k is not None) == [1, 3, 4, 5]
    assert len(unnamed) == 1 and unnamed[0] in (c, c + " end")
