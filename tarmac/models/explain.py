"""Shapley values of boosted trees: how far each feature moved a prediction from the average one.

A leaf counts for a row if the row passes the leaf's condition on every feature of its path. With some of
these features known from the row and the others taken from all training rows, the leaf's expected share is
the share of training rows that pass the other conditions. So the effects depend only on which conditions of
a leaf a row passes: one pass over the training rows counts these patterns per leaf, every pattern's effects
follow once, and a row to be explained looks its own up. The result is exact, not sampled.
"""

from __future__ import annotations

from itertools import combinations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.models.boosting import HistogramBoosterModel
from tarmac.models.trees import Tree

#: Rows whose conditions are tested at once; bounds a task's memory.
SLICE = 2048


def _leaves(tree: Tree, edges: list[np.ndarray], node: int, path: dict) -> list[tuple[dict, float]]:
    """(interval by feature, value) of every leaf; a row passes an interval if low < x <= high."""
    feature = int(tree.feature[node])
    if feature < 0:
        return [(path, float(tree.value[node]))]
    cut = edges[feature][tree.bin[node]]
    low, high = path.get(feature, (-np.inf, np.inf))
    return (_leaves(tree, edges, 2 * node + 1, path | {feature: (low, min(high, cut))})
            + _leaves(tree, edges, 2 * node + 2, path | {feature: (max(low, cut), high)}))


class LeafConditions:
    """The conditions of all leaves of a model, ``width`` for each; missing ones always hold."""

    def __init__(self, leaves: list[tuple[dict, float]]):
        self.width = max(1, max(len(path) for path, _ in leaves))
        shape = len(leaves), self.width
        self.used = np.zeros(shape, bool)
        self.feature = np.zeros(shape, int)
        self.low, self.high = np.full(shape, -np.inf), np.full(shape, np.inf)
        self.value = np.array([value for _, value in leaves])
        for i, (path, _) in enumerate(leaves):
            for k, (feature, (low, high)) in enumerate(sorted(path.items())):
                self.used[i, k], self.feature[i, k] = True, feature
                self.low[i, k], self.high[i, k] = low, high

    def patterns(self, x: np.ndarray) -> np.ndarray:
        """Per row and leaf, a bit for each condition that the row passes."""
        found = np.zeros((len(x), len(self.value)), int)
        for k in range(self.width):
            own = x[:, self.feature[:, k]]
            # An unused condition has no bounds; NaN passes it too.
            found |= (((own > self.low[:, k]) & (own <= self.high[:, k])) | ~self.used[:, k]) << k
        return found


def _matrix(rows: pa.Array) -> np.ndarray:
    return rows.flatten().to_numpy(zero_copy_only=False).reshape(len(rows), -1)


def pattern_counts(rows: DataFrame, features: Column, conditions: LeafConditions) -> np.ndarray:
    """How many rows show each pattern at each leaf. Every task sends its sums only."""
    size = 1 << conditions.width

    def count(batches):
        total = np.zeros(len(conditions.value) * size, np.int64)
        first = np.arange(len(conditions.value)) * size
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE):
                found = conditions.patterns(_matrix(batch.column(0).slice(at, SLICE)))
                total += np.bincount((found + first).ravel(), minlength=len(total))
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], names=["place", "n"])

    found = (rows.select(features.alias("x")).mapInArrow(count, "place long, n long")
             .groupBy("place").agg(F.sum("n").alias("n")).collect())  # as many as the model has patterns
    counts = np.zeros(len(conditions.value) * size, np.int64)
    for r in found:
        counts[r.place] = r.n
    return counts.reshape(-1, size)


def pattern_effects(conditions: LeafConditions, counts: np.ndarray) -> tuple[np.ndarray, float]:
    """Effect of each condition by leaf and pattern, and the mean over all counted rows."""
    width, size = conditions.width, 1 << conditions.width
    total = max(1, counts[0].sum())
    masks = np.arange(size)
    # Share of rows that pass at least the conditions of a mask.
    passing = np.stack([counts[:, masks & m == m].sum(axis=1) for m in masks], axis=1) / total

    def expected(known: int) -> np.ndarray:
        """By leaf and pattern: the leaf's share if the conditions in ``known`` are settled by the row."""
        return np.where(masks & known == known, passing[:, [(size - 1) & ~known]], 0.0)

    effects = np.zeros((len(counts), size, width))
    for k in range(width):
        others = [i for i in range(width) if i != k]
        for n in range(width):
            weight = factorial(n) * factorial(width - n - 1) / factorial(width)
            for chosen in combinations(others, n):
                known = sum(1 << i for i in chosen)
                effects[:, :, k] += weight * (expected(known | 1 << k) - expected(known))
    effects *= conditions.value[:, None, None] * conditions.used[:, None, :]
    return effects, float((passing[:, size - 1] * conditions.value).sum())


def explain_predictions(model: HistogramBoosterModel, train: DataFrame, rows: DataFrame) -> DataFrame:
    """Adds ``base``, ``predicted`` and ``<feature>_effect`` to every row of ``rows``.

    ``base`` is the mean prediction over ``train``; with all effects it adds up to ``predicted``, which
    is not clipped. A feature that no tree splits on has effect 0, and rows with equal features have
    equal effects. Without training rows every effect is 0.
    """
    leaves = [leaf for tree in model.trees for leaf in _leaves(tree, model.edges, 0, {})]
    conditions = LeafConditions(leaves)
    features = F.array(*[F.col(c).cast("double") for c in model.features])
    effects, mean = pattern_effects(conditions, pattern_counts(train, features, conditions))

    leaf, slot = np.nonzero(conditions.used)
    order = np.argsort(conditions.feature[leaf, slot], kind="stable")
    leaf, slot = leaf[order], slot[order]
    split_on, starts = np.unique(conditions.feature[leaf, slot], return_index=True)
    sent = rows.sparkSession.sparkContext.broadcast((conditions, effects))  # as large as the model
    n_features = len(model.features)

    def explain(x: pa.Array) -> pa.Array:
        known, table = sent.value
        found = np.zeros((len(x), n_features))
        for at in range(0, len(x), SLICE):
            if len(leaf):
                seen = known.patterns(_matrix(x.slice(at, SLICE)))
                found[at:at + SLICE, split_on] = np.add.reduceat(table[leaf, seen[:, leaf], slot], starts, axis=1)
        return pa.ListArray.from_arrays(np.arange(len(x) + 1, dtype=np.int32) * n_features, found.ravel())

    scored = model.transform(rows, "predicted").withColumn(
        "_effects", F.arrow_udf(explain, "array<double>")(features))
    return scored.withColumns({"base": F.lit(model.base + mean)} | {
        f"{c}_effect": F.get("_effects", F.lit(i)) for i, c in enumerate(model.features)}).drop("_effects")
