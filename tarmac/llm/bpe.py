"""Byte-level BPE encoding and decoding with segment trees over adjacent pair ranks.

A word's adjacent symbol pairs are the leaves of a segment tree that keeps the lowest merge
rank. The root tells the rank to merge next; walking down, left child first, finds its
leftmost pair. A merge changes at most three leaves, whose paths to the root are updated,
and the word is done when the root holds no mergeable pair. Many words are merged side by
side: their trees are the columns of one array, so every step is a few NumPy operations.

Encoded words are remembered up to a fixed number; the memory only saves time.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterable, Iterator
from functools import cached_property, lru_cache
from itertools import compress, repeat
from operator import is_, not_

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.workers import map_arrow, record, slices

#: White space by Unicode's White_Space property.
SPACE = "\t-\r \x85\xa0  -     　"
#: Split of byte-level BPE vocabularies: contractions, letters, numbers, others, spaces.
WORDS = regex.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACE}\p{{L}}\p{{N}}]+"
    rf"|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
#: Text between places where a word surely ends: before white space that follows another character.
CHUNKS = regex.compile(rf"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
#: White space (one character each) right before a space.
_BEFORE_SPACE = [chr(c) + " " for c in range(0x3001) if chr(c) != "\u200b"
                 and regex.match(rf"[{SPACE}]", chr(c))]
_ASCII_BEFORE_SPACE = [s for s in _BEFORE_SPACE if s.isascii()]
#: Marks that often close a word; a run of them is one word of its own.
CLOSING = ".,;:!?)"
_NONE = np.int32(2**31 - 1)


def tokenizer_file(folder: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """Path of a tokenizer file in ``folder`` (default: the folder TOKENIZER_DIR names)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = [*range(ord("!"), ord("~") + 1), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return [chr(b) if b in set(shown) else chr(256 + hidden.index(b)) for b in range(256)]


class BytePairEncoder:
    """Encodes and decodes with the vocabulary and merges of a tokenizers JSON file."""

    def __init__(self, config: str, remember: int = 1_000_000) -> None:
        spec = json.loads(config)
        vocab, letters = spec["model"]["vocab"], byte_letters()
        byte_of = {c: b for b, c in enumerate(letters)}
        self.byte_id = np.array([vocab[c] for c in letters], np.int32)
        pairs = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        keys = np.array([vocab[a] << 32 | vocab[b] for a, b in pairs], np.int64)
        order = np.argsort(keys, kind="stable")
        self.pair_keys, self.pair_ranks = keys[order], order.astype(np.int32)
        ids = np.r_[self.byte_id, np.int32(-1)]  # the last stands for a word's end
        self.byte_pair_ranks = self._ranks(np.repeat(ids, 257), np.tile(ids, 257))
        self.merged = np.array([vocab[a + b] for a, b in pairs], np.int32)
        self.token_bytes = {i: bytes(byte_of[c] for c in t) for t, i in vocab.items()}
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self.token_bytes |= {i: t.encode() for t, i in self.special.items()}
        self.remember, self.known = remember, {}

    @cached_property
    def _special_split(self):
        names = sorted(self.special, key=len, reverse=True)
        return regex.compile("(" + "|".join(map(regex.escape, names)) + ")") if names else None

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left.astype(np.int64) << 32 | right.astype(np.int64)
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return np.where((self.pair_keys[at] == keys) & (left >= 0) & (right >= 0),
                        self.pair_ranks[at], _NONE)

    def _merge(self, letters: np.ndarray) -> np.ndarray:
        """Merges the columns of ``letters`` (places x words of bytes, 256 behind a word's end)."""
        places, n = letters.shape
        letters = np.vstack([letters, np.full((1, n), 256, np.int32)])  # a neighbour for the last
        symbols = np.r_[self.byte_id, np.int32(-1)][letters]
        after = np.repeat(np.arange(1, places + 2, dtype=np.int32)[:, None], n, axis=1)
        before = after - 2  # -1 is the row behind the last: no neighbour either
        tree = np.full((2 * places, n), _NONE, np.int32)
        tree[places:] = self.byte_pair_ranks[letters[:-1] * 257 + letters[1:]]
        level = places
        while level > 1:
            tree[level // 2:level] = np.minimum(tree[level:2 * level:2], tree[level + 1:2 * level:2])
            level //= 2
        words = np.flatnonzero(tree[1] != _NONE).astype(np.int32)
        # Places are addressed in the flattened arrays: row times n plus column.
        tree, flat, after, before = tree.ravel(), symbols.ravel(), after.ravel(), before.ravel()
        levels, end = places.bit_length() - 1, places * n
        while len(words):
            best, node = tree[n + words], np.full(len(words), n, np.int32)
            for _ in range(levels):
                node *= 2
                node += n * (tree.take(node + words) != best).astype(np.int32)
            here = node - end + words
            there = after.take(here) * n + words
            beyond, prior, new = after.take(there), before.take(here), self.merged.take(best)
            flat[here], flat[there], after[here] = new, -1, beyond
            next_ = np.minimum(beyond, places) * n + words
            before[next_] = (here - words) // n
            has = np.flatnonzero(prior >= 0)
            last, of = prior[has] * n + words[has], words[has]
            ranks = self._ranks(np.concatenate([new, flat.take(last)]),
                                np.concatenate([flat.take(next_), new[has]]))
            tree[end + there], tree[end + here], tree[end + last] = _NONE, ranks[:len(words)], ranks[len(words):]
            column = np.concatenate([words, words, of])
            leaf = (np.concatenate([there, here, last]) - column) // n + places
            for _ in range(levels):
                leaf //= 2
                left = 2 * n * leaf + column
                tree[n * leaf + column] = np.minimum(tree.take(left), tree.take(left + n))
            words = words[tree.take(n + words) != _NONE]
        return symbols[:-1]

    def _merge_long(self, word: bytes) -> bytes:
        """The same for one long word, with plain lists."""
        n, rank_of, merged = len(word), self._rank_of, self.merged
        symbols, none = self.byte_id[list(word)].tolist(), int(_NONE)
        places = 1 << (n - 1).bit_length()
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        tree = [none] * (2 * places)
        tree[places:places + n - 1] = [rank_of.get(p, none) for p in zip(symbols, symbols[1:])]
        for node in range(places - 1, 0, -1):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])

        def put(place: int, rank: int) -> None:
            node = places + place
            tree[node] = rank
            while node > 1:
                node //= 2
                tree[node] = min(tree[2 * node], tree[2 * node + 1])

        while tree[1] != none:
            best, node = tree[1], 1
            while node < places:
                node = 2 * node + (tree[2 * node] != best)
            here = node - places
            there, prior = after[here], before[here]
            beyond = after[there]
            symbols[here], symbols[there], after[here] = int(merged[best]), -1, beyond
            put(there, none)
            if beyond < n:
                before[beyond] = here
                put(here, rank_of.get((symbols[here], symbols[beyond]), none))
            else:
                put(here, none)
            if prior >= 0:
                put(prior, rank_of.get((symbols[prior], symbols[here]), none))
        return np.array([x for x in symbols if x >= 0], "<u4").tobytes()

    @cached_property
    def _rank_of(self) -> dict[tuple[int, int], int]:
        return {(k >> 32, k & 0xFFFFFFFF): r for k, r in zip(self.pair_keys.tolist(),
                                                            self.pair_ranks.tolist())}

    def encode_words(self, words: list[bytes]) -> list[bytes]:
        """Ids of each word (no further splitting), as little-endian 32-bit integers."""
        out: list[bytes] = [b""] * len(words)
        lengths = np.array([len(w) for w in words], np.int64)
        places = 1 << np.ceil(np.log2(np.maximum(lengths, 2))).astype(np.int64)
        for size in np.unique(places).tolist():
            group = np.flatnonzero((places == size) & (lengths > 0))
            if size > 128:  # so few that work side by side does not pay
                for i in group.tolist():
                    out[i] = self._merge_long(words[i])
                continue
            step = (1 << 18) // size
            for at in range(0, len(group), step):
                part = group[at:at + step]
                joined = np.frombuffer(b"".join([words[i] for i in part]), np.uint8)
                inside = np.arange(size)[:, None] < lengths[part]
                letters = np.full((len(part), size), 256, np.int32)
                letters[inside.T] = joined
                merged = self._merge(np.ascontiguousarray(letters.T)).T
                alive = merged >= 0
                data, ends = merged[alive].astype("<u4").tobytes(), 4 * np.cumsum(alive.sum(1))
                for i, a, b in zip(part.tolist(), [0, *ends[:-1].tolist()], ends.tolist()):
                    out[i] = data[a:b]
        return out

    def _encode_distinct(self, words: set[str]) -> dict[str, bytes]:
        names = list(words)
        return dict(zip(names, self.encode_words([w.encode() for w in names])))

    def _encode_chunks(self, chunks: Iterable[str]) -> list[bytes]:
        """Ids of chunks that begin and end where words do."""
        split = [WORDS.findall(c) for c in chunks]
        ids = self._encode_distinct({w for words in split for w in words})
        return [b"".join([ids[w] for w in words]) for words in split]

    def _learn(self, parts: list[str]) -> None:
        """Remembers the ids of distinct new parts, each of which follows a space."""
        known, stems = self.known, [p.rstrip(CLOSING) for p in parts]
        plain = [s.isalpha() for s in stems]
        words = list(set(compress(stems, plain)).difference(known))
        known.update(zip(words, self.encode_words([(" " + w).encode() for w in words])))
        closed = [(p, s, p[len(s):]) for p, s in compress(zip(parts, stems), plain) if len(p) > len(s)]
        tails = self._encode_distinct({t for _, _, t in closed})
        known.update([(p, known[s] + tails[t]) for p, s, t in closed])
        others = list(compress(parts, map(not_, plain)))
        known.update(zip(others, self._encode_chunks([" " + p for p in others])))

    def encode_batch(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers, joined."""
        pieces, owners, marks = [], [], []
        for i, text in enumerate(texts):
            cut = self._special_split.split(text) if self.special and any(
                s in text for s in self.special) else [text]
            pieces += cut[::2]
            marks += [*cut[1::2], None]
            owners += [i] * len(cut[::2])
        # Between a character and a single space a word always ends, so such texts are cut by
        # spaces alone. White space that meets a space goes through the pattern.
        parts = [[] if p[-1:] == " " or any(map(p.__contains__, _ASCII_BEFORE_SPACE if p.isascii()
                                                else _BEFORE_SPACE)) else p.split(" ") for p in pieces]
        if len(self.known) > self.remember:
            self.known.clear()
        found = [list(map(self.known.get, p)) for p in parts]
        gaps = [list(compress(range(len(f)), map(is_, f, repeat(None)))) for f in found]
        # The first part of a text follows no space and is encoded apart.
        new = {p[i] for p, gap in zip(parts, gaps) for i in gap if i}
        if new:
            self._learn(list(new))
        heads = iter(self._encode_chunks([p[0] for p in parts if p]))
        out = [[] for _ in texts]
        for piece, part, ids, gap, owner, mark in zip(pieces, parts, found, gaps, owners, marks):
            if part:
                for i in gap:
                    ids[i] = self.known.get(part[i])
                ids[0] = next(heads)
                out[owner] += ids
            else:
                out[owner] += self._encode_chunks(CHUNKS.findall(piece))
            if mark is not None:
                out[owner].append(np.uint32(self.special[mark]).astype("<u4").tobytes())
        return [b"".join(ids) for ids in out]

    def decode(self, ids: bytes) -> str:
        """Text of joined little-endian 32-bit ids; bytes that are no UTF-8 become U+FFFD."""
        get = self.token_bytes.__getitem__
        return b"".join(map(get, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def encoder_for(config: str) -> BytePairEncoder:
    """The encoder of a configuration, shared by all tasks of a worker with what it remembers."""
    return BytePairEncoder(config)


def text_blocks(batches: Iterator[pa.RecordBatch], column: str,
                most: int = 1 << 21) -> Iterator[tuple[pa.RecordBatch, list]]:
    """Slices of the batches with their texts, about ``most`` characters each."""
    for batch in slices(batches, 256):
        values = batch.column(column).to_pylist()
        at = held = 0
        for i, v in enumerate(values):
            held += len(v or "")
            if held >= most or i == len(values) - 1:
                yield batch.slice(at, i + 1 - at), values[at:i + 1]
                at, held = i + 1, 0


def encode_documents(docs: DataFrame, tokenizer_json: str, text: str = "text",
                     ids: str = "token_ids") -> DataFrame:
    """Adds the token ids of every text as a BINARY column of little-endian 32-bit integers.

    ``tokenizer_json`` is the path of a byte-level BPE file on the driver; its content goes to
    the workers with the job. Special tokens written out in a text get their own ids. A null
    or empty text has no ids; repeated rows are encoded alike; other columns stay as they are
    (one already named ``ids`` is replaced).
    """
    config = docs.sparkSession.sparkContext.broadcast(open(tokenizer_json, encoding="utf-8").read())
    keep = [c for c in docs.columns if c != ids]

    def run(batches):
        encoder = encoder_for(config.value)
        for batch, texts in text_blocks(batches, text):
            found = encoder.encode_batch([t or "" for t in texts])
            yield record(batch, keep, **{ids: pa.array(found, pa.binary())})

    kept = docs.select(*[F.col(f"`{c}`") for c in keep])
    return map_arrow(kept, run, _schema(kept, f"`{ids}` binary"))


def decode_documents(docs: DataFrame, tokenizer_json: str, ids: str = "token_ids",
                     text: str = "decoded") -> DataFrame:
    """Adds the text of joined token ids; null ids give an empty text. See encode_documents."""
    config = docs.sparkSession.sparkContext.broadcast(open(tokenizer_json, encoding="utf-8").read())
    keep = [c for c in docs.columns if c != text]

    def run(batches):
        encoder = encoder_for(config.value)
        for batch in slices(batches, 256):
            found = [encoder.decode(x or b"") for x in batch.column(ids).to_pylist()]
            yield record(batch, keep, **{text: pa.array(found, pa.string())})

    kept = docs.select(*[F.col(f"`{c}`") for c in keep])
    return map_arrow(kept, run, _schema(kept, f"`{text}` string"))


def _schema(df: DataFrame, *more: str) -> str:
    return ", ".join([*[f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields], *more])
