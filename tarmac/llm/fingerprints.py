"""Threshold-scaled sketches of documents: every shingle hash below a fixed fraction is kept.

Whether a hash is kept depends on the hash alone, so sketches of different texts can be
merged by union and compared for containment even when one text is far longer. A text whose
hashes all lie above the threshold keeps its smallest, so only a text without words has an
empty sketch. Everything is a DataFrame expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.llm.workers import free_names

SHINGLE_WORDS = 5
FRACTION = 1 / 4


def add_sketch(docs: DataFrame, text: str = "text", out: str = "sketch",
               fraction: float = FRACTION, words: int = SHINGLE_WORDS) -> DataFrame:
    """Adds the sorted distinct kept hashes (ARRAY<BIGINT>) of the word shingles of ``text``.

    Words are runs of characters other than ASCII white space. A text with fewer than
    ``words`` words is one shingle as a whole; null, empty and blank texts have an empty
    sketch. Equal texts have equal sketches.
    """
    most = int(-2**63 + fraction * 2**64)
    hashed = F.transform(F.filter(F.split(F.coalesce(F.col(f"`{text}`"), F.lit("")), r"[ \t-\r]+"),
                                  lambda w: w != ""), lambda w: F.xxhash64(w))
    hashes, every, below = free_names(docs, "_words", "_all", "_kept")
    h, n = F.col(hashes), F.size(hashes)
    shingles = F.when(n >= words, F.transform(
        F.sequence(F.lit(0), n - words),
        lambda i: F.xxhash64(*[F.get(h, i + k) for k in range(words)]))
    ).otherwise(F.filter(F.array(F.xxhash64(h)), lambda _: n > 0))
    kept = F.array_sort(F.array_distinct(F.filter(every, lambda x: x < most)))
    smallest = F.filter(F.array(F.array_min(every)), lambda x: x.isNotNull())
    return (docs.withColumn(hashes, hashed).withColumn(every, shingles).withColumn(below, kept)
            .withColumn(out, F.when(F.size(below) > 0, F.col(below)).otherwise(smallest))
            .drop(hashes, every, below))


def containment(a: Column, b: Column, fraction: float = FRACTION) -> Column:
    """Estimated share (0 to 1) of the smaller sketch's shingles that the larger one has.

    Two empty sketches are alike (1), an empty and a filled one are not (0). A short text's only
    hash can lie above the threshold, where the other sketch leaves hashes out. If it is missing
    there, the share is unknown (NULL).
    """
    least, most = F.least(F.size(a), F.size(b)), int(-2**63 + fraction * 2**64)
    common = F.size(F.array_intersect(a, b))
    lone = (F.get(a, F.lit(0)) >= most) | (F.get(b, F.lit(0)) >= most)
    return F.when(least == 0, (F.size(a) == F.size(b)).cast("double")).when(
        (common > 0) | ~lone, common / least)


def merge_sketches(a: Column, b: Column, fraction: float = FRACTION) -> Column:
    """Sketch of two texts' shingles together."""
    both, most = F.array_sort(F.array_union(a, b)), int(-2**63 + fraction * 2**64)
    below = F.filter(both, lambda x: x < most)
    return F.when(F.size(below) > 0, below).otherwise(F.slice(both, 1, 1))


def as_text(sketch: Column) -> Column:
    """The sketch as one string: its hashes in hexadecimal."""
    return F.array_join(F.transform(sketch, lambda h: F.hex(h)), " ")
