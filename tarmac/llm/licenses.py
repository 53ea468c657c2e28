"""Finds licences in documents: one-line notices, file headers, SPDX tags and licence texts.

Notices and headers are looked up by the word pairs beside the licence's name, one of which stays
if a single other word changes. Every place is then compared word by word.

Licence texts are cut into overlapping windows. MinHash values of a window's word pairs are grouped
into bands, and a document with a window that agrees with one of a text in a whole band is compared
with all of that text. With eight bands of two values, a window that keeps four fifths of its pairs
is retrieved with a probability of 99%, and longer passages have many windows.
"""

from __future__ import annotations

import re
import string
from importlib import resources

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.words import mix, split_by, window_hashes, word_hashes
from tarmac.llm.workers import map_arrow, slices, utf8

_GNU = ("This {0} is free software; you can redistribute it and/or modify it under the terms of the "
        "[GNU {1}General Public License] as published by the Free Software Foundation; either "
        "[version {2}] of the License, or (at your option) any later version")
#: Usual one-line notices and file headers of public licences. Words in brackets name the licence
#: and its version; a notice without them is another licence's.
NOTICES = [
    ("Apache-2.0", "Licensed under the [Apache] License, Version [2.0]"),
    ("Apache-2.0", "Released under the [Apache 2.0] License"),
    ("Apache-2.0", "Licensed under the [Apache] License, Version [2.0] (the \"License\"); you may not use "
                   "this file except in compliance with the License"),
    ("MIT", "Released under the [MIT] License"),
    ("BSD-2-Clause", "Distributed under the [BSD 2-Clause] License"),
    ("BSD-3-Clause", "Distributed under the [BSD 3-Clause] License"),
    ("GPL-2.0", "This work is licensed under the [GNU General Public License], version [2]"),
    ("GPL-3.0", "This work is licensed under the [GNU General Public License], version [3]"),
    ("LGPL-2.0", "This work is licensed under the [GNU Library General Public License], version [2]"),
    ("LGPL-2.1", "This work is licensed under the [GNU Lesser General Public License], version [2.1]"),
    ("LGPL-3.0", "This work is licensed under the [GNU Lesser General Public License], version [3]"),
    ("AGPL-3.0", "This work is licensed under the [GNU Affero General Public License], version [3]"),
    ("GPL-2.0", "under the terms of the [GNU General Public License version 2] as published by the Free "
                "Software Foundation"),
    ("GPL-2.0", _GNU.format("program", "", "2")),
    ("GPL-3.0", _GNU.format("program", "", "3")),
    ("LGPL-2.0", _GNU.format("library", "Library ", "2")),
    ("LGPL-2.1", _GNU.format("library", "Lesser ", "2.1")),
    ("LGPL-3.0", _GNU.format("library", "Lesser ", "3")),
    ("AGPL-3.0", _GNU.format("program", "Affero ", "3")),
    ("MPL-2.0", "This work is subject to the terms of the [Mozilla Public License], version [2.0]"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the [Mozilla Public License], v. [2.0]. If "
                "a copy of the MPL was not distributed with this file, You can obtain one at"),
    ("CC-BY-4.0", "Licensed under [CC BY 4.0]"),
    ("CC-BY-SA-4.0", "Licensed under [CC BY-SA 4.0]"),
    ("CC-BY-NC-4.0", "Licensed under [CC BY-NC 4.0]"),
    ("CC0-1.0", "Released into the public domain under [CC0 1.0]"),
]
BANDS, ROWS = 8, 2
#: Word pairs in a window of a licence text, and from one window to the next.
WIDTH, STEP = 32, 8
_CLEAN = bytes.maketrans(string.punctuation.encode(), b" " * len(string.punctuation))
_SEEDS = np.random.default_rng(11).integers(1, 2**63, BANDS * ROWS, dtype=np.uint64)
_TAG = re.compile(rb"spdx-licen[sc]e-identifier:[ \t]*([a-z0-9.+:() \t-]+)", re.I)
_TAG_PART = re.compile(rb"\b(?:with[ \t]+\S+|and\b|or\b)|([a-z0-9][a-z0-9.+:-]*)", re.I)


def license_texts() -> list[tuple[str, str]]:
    """(license, text) of the licence texts that come with the package."""
    files = resources.files("tarmac.llm").joinpath("license_texts").iterdir()
    return sorted((f.name[:-4], f.read_text("utf-8")) for f in files if f.name.endswith(".txt"))


def _words(text: bytes) -> bytes:
    """Lower-case words between spaces, with one spelling of licence."""
    return text.lower().translate(_CLEAN).replace(b"licence", b"license")


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    done = 1
    while done < width:
        step = min(done, width - done)
        values = np.minimum(values[:-step], values[step:])
        done += step
    return values


def _bands(pairs: np.ndarray):
    """One key per band for every window of word pairs."""
    for k in range(0, BANDS * ROWS, ROWS):
        a, b = (_lowest(mix(pairs ^ s), WIDTH) for s in _SEEDS[k:k + 2])
        yield mix(a * np.uint64(3) + b + np.uint64(k))


class _Known:
    """Finds the few known ones among many hashes."""

    def __init__(self, keys) -> None:
        self.keys = np.unique(np.array(keys, np.uint64))
        self.low = np.zeros(1 << 20, bool)
        self.low[self.keys & np.uint64((1 << 20) - 1)] = True

    def places(self, values: np.ndarray) -> np.ndarray:
        at = np.flatnonzero(self.low[values & np.uint64((1 << 20) - 1)])
        return at[np.isin(values[at], self.keys)]


class _Notice:
    """A short notice: its words, the pairs to look it up by, and what names the licence."""

    def __init__(self, license: str, text: str) -> None:
        parts = re.split(r"[\[\]]", text)
        sizes = [len(_words(p.encode()).split()) for p in parts]
        words = word_hashes([_words(" ".join(parts).encode())])[0]
        ends = np.cumsum(sizes).tolist()
        named = [words[e - n:e] for n, e in zip(sizes[1::2], ends[1::2])]
        pairs = window_hashes(words, 2)
        first, last = ends[0], len(pairs) - 1
        seeds = {first - 1, first} if named and 0 < first <= last else {0, last // 2, last}
        self.license, self.words, self.pairs = license, words.tolist(), set(pairs.tolist())
        self.name = {h for n in named for h in n.tolist()}
        self.name_pairs = {h for n in named for h in window_hashes(n, 2).tolist()}
        self.seeds = [(int(pairs[k]), k) for k in seeds]

    def match(self, words: list[int], pairs: list[int], at: int, least: float):
        """(pairs found, share, start, end) of the best match that starts within a word of ``at``."""
        n, best = len(self.words), None
        for start in (at, at + 1, at - 1):
            for size in (n, n - 1, n + 1):
                own = words[start:start + size] if start >= 0 else []
                if len(own) < size or size < 2:
                    continue
                found = set(pairs[start:start + size - 1])
                if not (self.name <= set(own) and self.name_pairs <= found):
                    continue
                count = len(self.pairs & found)
                if best and count <= best[0]:
                    continue
                room, left, right = min(n, size), 0, 0
                while left < room and own[left] == self.words[left]:
                    left += 1
                while right < room - left and own[-1 - right] == self.words[-1 - right]:
                    right += 1
                if left + right >= max(n, size) - 1 or count >= least * len(self.pairs):
                    best = count, count / len(self.pairs), start, start + size
        return best


def _tags(text: bytes):
    """(license, word, end) of every licence named by an SPDX tag."""
    for tag in _TAG.finditer(text):
        start = len(_words(text[:tag.start()]).split())
        end = start + len(_words(tag[0]).split())
        for part in _TAG_PART.finditer(tag[1]):
            if part[1]:
                yield re.sub(r"(?i)(-only|-or-later|\+)$", "", part[1].decode().rstrip(".:-")), start, end


def _passages(pairs: np.ndarray, text: np.ndarray, least: float):
    """(pairs found, share, start, end) of the passages whose windows are mostly pairs of a text."""
    hit = text[np.minimum(np.searchsorted(text, pairs), len(text) - 1)] == pairs
    sums = np.r_[0, np.cumsum(hit)]
    full = np.flatnonzero(sums[WIDTH:] - sums[:-WIDTH] >= least * WIDTH)
    for own in np.split(full, np.flatnonzero(np.diff(full) > WIDTH) + 1) if len(full) else []:
        inside = np.flatnonzero(hit[own[0]:own[-1] + WIDTH]) + own[0]
        count = len(np.unique(pairs[inside]))
        yield count, count / len(text), int(inside[0]), int(inside[-1]) + 2


def scan_licenses(docs: DataFrame, notices: list[tuple[str, str]] | None = None,
                  texts: list[tuple[str, str]] | None = None, least: float = 0.8) -> DataFrame:
    """(doc_id, licenses): licences found in each whole text, as (license, word, share), in order.

    ``word`` is the place of the find among the text's words (letters and digits; marks and
    letter case do not count) and ``share`` the part of the notice's or licence text's word pairs
    found there. A notice may differ in one word that does not name the licence, or in more while
    ``share`` is at least ``least``. Of a licence text, passages of 40 words or more are found where
    ``least`` of the word pairs are the text's; copies that follow each other directly are one find.
    SPDX tags give each licence they name. Of overlapping finds the one with most word pairs is
    kept. Null and empty texts have no licences and repeated rows are scanned alike. A notice
    has at least two words and a licence text more than 32.
    """
    notices = NOTICES if notices is None else notices
    texts = license_texts() if texts is None else texts

    def run(batches):
        short = [_Notice(*n) for n in notices]
        seeds: dict[int, list] = {}
        for notice in short:
            for pair, k in notice.seeds:
                seeds.setdefault(pair, []).append((notice, k))
        long, windows = [], {}
        for i, (name, text) in enumerate(texts):
            pairs = window_hashes(word_hashes([_words(text.encode())])[0], 2)
            long.append((name, np.unique(pairs)))
            for keys in _bands(pairs):
                for key in {*keys[::STEP].tolist(), int(keys[-1])}:
                    windows.setdefault(key, set()).add(i)
        known_pairs, known_windows = _Known(list(seeds)), _Known(list(windows))

        for batch in slices(batches, 512):
            blobs = utf8(batch.column("text"))
            words, counts = word_hashes([_words(t) for t in blobs])
            pairs, ends = window_hashes(words, 2), np.cumsum(counts)
            found: dict[int, set] = {}
            for at in known_pairs.places(pairs).tolist():
                doc = int(np.searchsorted(ends, at, "right"))
                first, end = int(ends[doc] - counts[doc]), int(ends[doc])
                for notice, k in seeds[int(pairs[at])]:
                    lo = max(first, at - k - 1)
                    hi = min(end, at - k + len(notice.words) + 2)
                    match = notice.match(words[lo:hi].tolist(), pairs[lo:hi - 1].tolist(), at - k - lo, least)
                    if match:
                        count, share, a, b = match
                        found.setdefault(doc, set()).add(
                            (-count, -share, a + lo - first, b + lo - first, notice.license))
            alike = set()
            for keys in _bands(pairs) if len(pairs) >= WIDTH else []:
                at = known_windows.places(keys)
                doc = np.searchsorted(ends, at, "right")
                inside = at + WIDTH < ends[doc]  # not into the next text
                for d, key in set(zip(doc[inside].tolist(), keys[at[inside]].tolist())):
                    alike.update((d, i) for i in windows[key])
            for doc, i in alike:
                name, text = long[i]
                own = pairs[ends[doc] - counts[doc]:ends[doc] - 1]
                for count, share, a, b in _passages(own, text, least):
                    found.setdefault(doc, set()).add((-count, -share, a, b, name))
            rows = []
            for doc, blob in enumerate(blobs):
                taken: list[tuple[int, int, str, float]] = []
                for _, share, a, b, name in sorted(found.get(doc, ())):
                    if all(a >= y or b <= x for x, y, _, _ in taken):
                        taken.append((a, b, name, float(-share)))
                taken += [(a, b, name, 1.0) for name, a, b in _tags(blob)]
                rows.append([{"license": n, "word": a, "share": s} for a, _, n, s in sorted(taken)])
            kind = pa.list_(pa.struct([("license", pa.string()), ("word", pa.int64()), ("share", pa.float64())]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(rows, kind)], names=["doc_id", "licenses"])

    return map_arrow(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), run,
                     "doc_id long, licenses array<struct<license:string,word:long,share:double>>")
