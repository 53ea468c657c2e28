"""Hashing of words and word shingles for many texts at once.

Words are runs of bytes other than ASCII white space (space, tab to carriage return) in
UTF-8. Every word gets a 64-bit polynomial hash of its bytes; a shingle's hash combines the
hashes of its words, so white space between them does not matter. All work is done on
blocks of joined texts with NumPy, which keeps the cost near ten nanoseconds a byte and the
memory bounded by the block, however long a text is.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

BLOCK_BYTES = 1 << 20
SPACES = b" \t\n\v\f\r"
_BASE = 0x9E3779B97F4A7C15 | 1
_STEP = np.uint64(0xD6E8FEB86659FD93)
_RNG = np.random.default_rng(20_240_229)
_BYTE_VALUE = _RNG.integers(1, 2**63, 256, dtype=np.uint64)
_BYTE_VALUE[list(SPACES)] = 0
_IS_WORD = _BYTE_VALUE > 0


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads the bits of 64-bit hashes (a bijection), so that their order looks random."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


class _Powers:
    """Powers of the hash base and of its inverse modulo 2**64, grown on demand."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            inverse = pow(_BASE, -1, 2**64)
            self.up = np.cumprod(np.r_[np.uint64(1), np.full(n, _BASE, np.uint64)], dtype=np.uint64)
            self.down = np.cumprod(np.r_[np.uint64(1), np.full(n, inverse, np.uint64)],
                                   dtype=np.uint64)
        return self.up[:n], self.down


_POWERS = _Powers()


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash base, and at least as many of its inverse."""
    return _POWERS.upto(n)


def _segments(blobs: Sequence[bytes]) -> Iterator[tuple[int, bytes]]:
    """(text number, part) with parts cut only between words, at most a block if possible."""
    for i, blob in enumerate(blobs):
        at = 0
        while len(blob) - at > BLOCK_BYTES:
            cut = at + BLOCK_BYTES
            while cut < len(blob) and blob[cut] not in SPACES:
                cut += 1
            yield i, blob[at:cut]
            at = cut
        yield i, blob[at:] if at else blob


def word_hashes(blobs: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of all texts in order, and the number of words of each text."""
    counts = np.zeros(len(blobs), np.int64)
    found: list[np.ndarray] = []

    def flush(owners: list[int], parts: list[bytes]) -> None:
        data = np.frombuffer(b"\n" + b"\n".join(parts), np.uint8)
        word = _IS_WORD[data]
        starts = np.flatnonzero(word[1:] & ~word[:-1]) + 1
        if not len(starts):
            return
        up, down = _POWERS.upto(len(data))
        sums = np.add.reduceat(_BYTE_VALUE[data] * up, starts)
        found.append(mix(sums * down[starts]))
        ends = np.cumsum([len(p) + 1 for p in parts])
        at = np.searchsorted(starts, ends, "right")
        np.add.at(counts, owners, np.diff(np.r_[0, at]))

    owners, parts, held = [], [], 0
    for i, part in _segments(blobs):
        if held and held + len(part) > BLOCK_BYTES:
            flush(owners, parts)
            owners, parts, held = [], [], 0
        owners.append(i)
        parts.append(part)
        held += len(part) + 1
    if parts:
        flush(owners, parts)
    return (np.concatenate(found) if found else np.zeros(0, np.uint64)), counts


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive words of one text (none if it is shorter)."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    h = np.full(n, size, np.uint64)
    for k in range(size):
        h = h * _STEP + words[k:k + n]
    return mix(h)


def shingle_set(words: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct shingle hashes of one text; a shorter text is one shingle as a whole."""
    if len(words) < size:
        return window_hashes(words, len(words)) if len(words) else np.zeros(0, np.uint64)
    return np.unique(window_hashes(words, size))


def split_by(values: np.ndarray, counts: np.ndarray) -> Iterator[np.ndarray]:
    """The consecutive parts of ``values`` that have the given lengths."""
    at = 0
    for n in counts.tolist():
        yield values[at:at + n]
        at += n
