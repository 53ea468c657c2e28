"""Histogram gradient boosting of squared error, trained data-parallel on Spark.

Features are cut into quantile bins once (``percentile_approx``, a bounded summary per
feature) and kept as one byte each, in blocks of rows that stay cached on the executors. Every
level of a tree is a Spark job (up to ``rows_per_task`` rows, one task grows all trees): the tasks build gradient and row-count histograms per (node,
feature, bin), and the driver adds them up and picks the splits. Only histograms travel (bounded
by nodes x features x bins), never rows. Gradients are summed as whole multiples of a small unit
and sampling goes by a hash of the row, so the same rows give the same trees however they are
spread over the tasks.

Growth policies:

* ``depthwise``: every node of a level splits on its own best gain (level-wise trees).
* ``leafwise``: best-first: the leaf with the largest gain splits next, up to a leaf
  budget. Each node's best split does not depend on which other nodes split, so the
  candidate splits of all nodes are found level by level (``max_depth`` exchanges) and the
  best-first order is applied to them afterwards.
* ``symmetric``: one split per level shared by all its nodes (oblivious trees).

A leaf scores ``T(G)^2 / (H + lambda)`` with ``T`` soft-thresholding by ``alpha`` and takes
``-rate * T(G) / (H + lambda)``; ``H`` counts rows, the Hessian of squared error.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Iterator
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.config import FEATURE_COLS, SEED
from tarmac.models.trees import BLOCK, Block, GrowthParams, Scale, Tree, apply_tree, count_blocks, grow_tree, \
    next_round, prediction_change
from tarmac.session import ensure_checkpoint_dir, ship_package

#: Rounds between two written states; a lost block is computed again from the last one.
STATE_EVERY = 50

IMPORTANCE_KINDS = ("gain_share", "mean_gain", "split_count", "prediction_change")


@dataclass
class HistogramBooster:
    """Estimator; ``fit(train)`` returns a ``HistogramBoosterModel``.

    ``subsample`` draws rows per round, ``colsample`` features per tree. ``importance``
    picks what ``feature_importances`` reports: ``gain_share`` (total gain, normalised to
    sum 1), ``mean_gain`` (gain per split), ``split_count`` or ``prediction_change``
    (squared change of leaf values per split, normalised to sum 100).
    """

    name: str
    policy: str = "depthwise"
    n_rounds: int = 100
    learning_rate: float = 0.1
    max_depth: int = 3
    max_leaves: int = 0
    min_child_rows: float = 1.0
    subsample: float = 1.0
    colsample: float = 1.0
    reg_alpha: float = 0.0
    reg_lambda: float = 0.0
    max_bins: int = 128
    seed: int = SEED
    importance: str = "gain_share"
    rows_per_task: int = 200_000
    features: list[str] = field(default_factory=lambda: list(FEATURE_COLS))
    label: str = "label"
    key_cols: list[str] = field(default_factory=lambda: ["year", "month", "carrier", "airport",
                                                          "release_id"])

    def bin_edges(self, train: DataFrame) -> list[np.ndarray]:
        """Quantile cut points per feature from one aggregation pass."""
        probs = [i / self.max_bins for i in range(1, self.max_bins)]
        row = train.agg(*[F.percentile_approx(F.col(c).cast("double"), probs, 10_000).alias(c)
                          for c in self.features]).first()
        edges = []
        for c in self.features:
            vals = np.unique(np.asarray([v for v in (row[c] or []) if v is not None], float))
            edges.append(vals)
        return edges

    def blocks(self, train: DataFrame, edges: list[np.ndarray], base: float, n_rows: int) -> RDD:
        """The training rows as ``Block``s, dealt out evenly."""
        slots = train.sparkSession.sparkContext.defaultParallelism
        n_tasks = max(1, min(slots, math.ceil(n_rows / self.rows_per_task)))
        rows = min(BLOCK, math.ceil(n_rows / n_tasks))
        draws = self.subsample < 1.0
        key = F.xxhash64(*[F.col(c) for c in self.key_cols]) if draws else F.lit(0).cast("long")
        data = train.select(*[F.col(c).cast("double").alias(f"x{i}") for i, c in enumerate(self.features)],
                            F.col(self.label).cast("double").alias("y"), key.alias("key"))

        def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for table in _tables(batches, rows):
                *x, y, keys = (c.to_numpy() for c in table.columns)
                keys = keys.view(np.uint64) if draws else np.zeros(0, np.uint64)
                block = Block(_bin(x, edges), keys, base - y, np.ones(len(y), bool))
                yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(block)])], names=["block"])

        return (data.mapInArrow(cut, "block binary").repartition(n_tasks)
                .rdd.map(lambda r: pickle.loads(r.block)))

    def fit(self, train: DataFrame) -> "HistogramBoosterModel":
        ship_package(train.sparkSession)
        ensure_checkpoint_dir(train.sparkSession)
        label = F.col(self.label).cast("double")
        n_rows, base, low, high = train.agg(F.count(label), F.avg(label), F.min(label), F.max(label)).first()
        if not n_rows:
            return HistogramBoosterModel(self.name, list(self.features), [np.zeros(0)] * len(self.features), 0.0, [],
                                         dict.fromkeys(self.features, 0.0))
        edges = self.bin_edges(train)
        n_bins = max(len(e) for e in edges) + 1
        scale = Scale.of(n_rows, high - low)
        blocks = self.blocks(train, edges, base, n_rows)
        if blocks.getNumPartitions() == 1:
            trees = blocks.mapPartitions(lambda own: [self.grow(TaskRows(list(own)), n_bins, scale)]).first()
        else:
            trees = self.grow(SpreadRows(blocks), n_bins, scale)
        return HistogramBoosterModel(self.name, list(self.features), edges, base,
                                     [replace(t, cover=None) for t in trees], self._importances(trees))

    def grow(self, rows: "TaskRows | SpreadRows", n_bins: int, scale: Scale) -> list[Tree]:
        """The trees of all rounds."""
        params = GrowthParams(self.policy, self.max_depth, self.max_leaves,
                              self.min_child_rows, self.reg_alpha, self.reg_lambda)
        trees: list[Tree] = []
        for turn in range(self.n_rounds):
            last = replace(trees[-1], splits=[], cover=None) if trees else None
            rows.advance(last, self.seed, turn, self.subsample)
            columns = np.arange(len(self.features))
            if self.colsample < 1.0:
                k = max(1, int(round(self.colsample * len(columns))))
                columns = np.sort(np.random.default_rng([self.seed, turn]).choice(len(columns), size=k, replace=False))

            def count(feature: np.ndarray, split_bin: np.ndarray, nodes: list[int]) -> np.ndarray:
                total = rows.count(feature, split_bin, nodes, columns, n_bins, scale)
                total[0] *= scale.unit
                return total

            trees.append(grow_tree(count, columns, params, self.learning_rate))
        rows.close()
        return trees

    def _importances(self, trees: list[Tree]) -> dict[str, float]:
        gain, splits, change = np.zeros((3, len(self.features)))
        for tree in trees:
            for _, f, g in tree.splits:
                gain[f] += g
                splits[f] += 1
            if self.importance == "prediction_change":
                for f, v in prediction_change(tree).items():
                    change[f] += v
        found = {"gain_share": gain / (gain.sum() or 1.0),
                 "mean_gain": np.divide(gain, splits, out=np.zeros(len(gain)), where=splits > 0),
                 "split_count": splits, "prediction_change": 100.0 * change / (change.sum() or 1.0)}
        return dict(zip(self.features, map(float, found[self.importance])))


def _tables(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.Table]:
    """The same rows in tables of ``rows``; the last one may be shorter."""
    held, n = [], 0
    for batch in batches:
        held.append(batch)
        n += batch.num_rows
        while n >= rows:
            table = pa.Table.from_batches(held)
            yield table.slice(0, rows)
            held, n = table.slice(rows).to_batches(), n - rows
    if n:
        yield pa.Table.from_batches(held)


class TaskRows:
    """Training rows that are few enough for one task, which grows all trees."""

    def __init__(self, blocks: list[Block]) -> None:
        self.blocks = blocks

    def advance(self, *step) -> None:
        self.blocks = [next_round(block, *step) for block in self.blocks]

    def count(self, *what) -> np.ndarray:
        return count_blocks(self.blocks, *what)

    def close(self) -> None:
        self.blocks = []


class SpreadRows:
    """Training rows cached all over the cluster; every count is a Spark job."""

    def __init__(self, blocks: RDD) -> None:
        self.blocks, self.before, self.turns = blocks, None, 0

    def advance(self, *step) -> None:
        """The new state is computed with the next count, which reads the one before."""
        if self.before is not None:
            self.before.unpersist()
        self.before = self.blocks if self.turns else None
        self.blocks = self.blocks.map(lambda block: next_round(block, *step)).persist(StorageLevel.MEMORY_AND_DISK)
        self.turns += 1
        if self.turns % STATE_EVERY == 0:
            self.blocks.checkpoint()

    def count(self, *what) -> np.ndarray:
        return sum(self.blocks.mapPartitions(lambda own: [count_blocks(own, *what)]).collect())

    def close(self) -> None:
        for state in (self.before, self.blocks):
            if state is not None:
                state.unpersist()


def _bin(x: list[np.ndarray], edges: list[np.ndarray]) -> np.ndarray:
    """Bins by feature and row: the number of cut points below a value (x <= cut goes left)."""
    kind = np.uint8 if max(map(len, edges)) < 256 else np.uint16
    return np.stack([np.searchsorted(e, v, side="left").astype(kind) for e, v in zip(edges, x)])


@dataclass
class HistogramBoosterModel:
    name: str
    features: list[str]
    edges: list
    base: float
    trees: list
    feature_importances: dict

    def transform(self, df: DataFrame, output: str = "prediction") -> DataFrame:
        """Adds the model's prediction; scoring is vectorised per Arrow batch."""
        ship_package(df.sparkSession)
        sc = df.sparkSession.sparkContext
        model = sc.broadcast(pickle.dumps((self.features, self.edges, self.base, self.trees)))
        schema = T.StructType(df.schema.fields + [T.StructField(output, T.DoubleType())])

        def score(batches):
            features, edges, base, trees = pickle.loads(model.value)
            for pdf in batches:
                bins = _bin([pdf[c].to_numpy(dtype=np.float64) for c in features], edges)
                pred = np.full(len(pdf), base)
                for t in trees:
                    pred += apply_tree(t, bins)
                pdf[output] = pred
                yield pdf

        return df.mapInPandas(score, schema)
