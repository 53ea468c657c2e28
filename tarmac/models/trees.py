"""Growing one boosted tree from histograms that Spark sums over all rows.

The training rows lie in blocks of binned features, spread over the tasks. For every level of a
tree, each task counts its rows and adds up their gradients per node, feature and bin; the driver
sums these tables, whose size has a bound, and decides the splits. Rows never leave their tasks.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterable
from dataclasses import dataclass, field, replace

import numpy as np

#: Rows of a block at most.
BLOCK = 1 << 15


@dataclass
class Block:
    """Some training rows: bins by feature and row, gradients, and which rows this round uses.

    ``keys`` decide which rows are drawn; they are empty if every round uses all rows.
    """
    bins: np.ndarray
    keys: np.ndarray
    grad: np.ndarray
    drawn: np.ndarray


@dataclass
class Scale:
    """Gradients as multiples of ``unit``, so that their sums don't depend on the order of rows.

    A row adds ``one`` plus its gradient to a cell, which thus holds the count and the sum.
    """
    unit: float
    one: float
    most: float

    @classmethod
    def of(cls, n_rows: int, spread: float) -> "Scale":
        """For blocks of a table with ``n_rows``, whose labels span ``spread``."""
        places = int(np.ceil(np.log2(min(max(n_rows, 2), BLOCK))))
        most = 2.0 ** (50 - 2 * places)  # count and sum of a block fit the 53 bits of a double
        unit = 2.0 ** np.ceil(np.log2(2 * spread / most)) if spread > 0 else 1.0  # exact in products
        return cls(unit, most * 2.0 ** (places + 2), most)

    def pack(self, grad: np.ndarray) -> np.ndarray:
        return np.clip(np.rint(grad / self.unit), -self.most, self.most) + self.one

    def unpack(self, cells: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sums (in units) and counts."""
        counts = np.rint(cells / self.one)
        return cells - counts * self.one, counts


def row_uniforms(keys: np.ndarray, seed: int, round_: int) -> np.ndarray:
    """Uniform [0, 1) numbers from row keys, seed and round (splitmix64 mixing).

    A row draws the same number whichever task holds it, so sampling does not depend on
    the partitioning.
    """
    with np.errstate(over="ignore"):
        z = keys.astype(np.uint64) ^ np.uint64((seed * 0x9E3779B97F4A7C15) & 0xFFFFFFFFFFFFFFFF)
        z = z + np.uint64((round_ + 1) * 0xBF58476D1CE4E5B9 & 0xFFFFFFFFFFFFFFFF)
        z = (z ^ (z >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        z = (z ^ (z >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        z = z ^ (z >> np.uint64(31))
    return (z >> np.uint64(11)).astype(np.float64) / float(1 << 53)


@dataclass
class GrowthParams:
    policy: str             # "depthwise", "leafwise" or "symmetric"
    max_depth: int
    max_leaves: int         # only for "leafwise"
    min_child_rows: float
    reg_alpha: float
    reg_lambda: float


@dataclass
class Tree:
    """A binary tree in heap layout: node i has children 2i+1 and 2i+2."""
    feature: np.ndarray     # split feature per node, -1 at a leaf
    bin: np.ndarray         # rows with bin <= this go left
    value: np.ndarray       # leaf value (already scaled by the learning rate)
    splits: list = field(default_factory=list)   # (node, feature, gain)
    cover: np.ndarray | None = None              # sampled rows reaching each node


def _soft(g: np.ndarray, alpha: float) -> np.ndarray:
    return np.sign(g) * np.maximum(np.abs(g) - alpha, 0.0)


def _score(g, h, p: GrowthParams):
    with np.errstate(divide="ignore", invalid="ignore"):
        return np.where(h > 0, _soft(g, p.reg_alpha) ** 2 / (h + p.reg_lambda), 0.0)


def _split_gains(hist: np.ndarray, p: GrowthParams) -> np.ndarray:
    """Gain of every (node, feature, bin) split from (2, nodes, F, B) histograms."""
    g, h = hist[0], hist[1]
    gl = np.cumsum(g, axis=2)[:, :, :-1]
    hl = np.cumsum(h, axis=2)[:, :, :-1]
    gt = g.sum(axis=2, keepdims=True)
    ht = h.sum(axis=2, keepdims=True)
    gr, hr = gt - gl, ht - hl
    gain = _score(gl, hl, p) + _score(gr, hr, p) - _score(gt, ht, p)
    ok = (hl >= p.min_child_rows) & (hr >= p.min_child_rows)
    return np.where(ok, gain, -np.inf)


def count_blocks(blocks: Iterable[Block], feature: np.ndarray, split_bin: np.ndarray, nodes: list[int],
                 columns: np.ndarray, n_bins: int, scale: Scale) -> np.ndarray:
    """(2, nodes, columns, bins) gradient sums, in units, and row counts of the drawn rows in ``nodes``.

    ``feature`` and ``split_bin`` are the splits that lead to the nodes.
    """
    slot = np.full(len(feature), -1, dtype=np.int64)
    slot[nodes] = np.arange(len(nodes)) * n_bins
    total = np.zeros((2, len(columns), len(nodes) * n_bins))
    for block in blocks:
        first = slot[find_nodes(feature, split_bin, block.bins)]
        rows = np.flatnonzero((first >= 0) & block.drawn)
        first, packed = first[rows], scale.pack(block.grad[rows])
        total += scale.unpack(np.stack([  # "clip" spares a check of the rows' numbers
            np.bincount(first + block.bins[c].take(rows, mode="clip"), packed, total.shape[2]) for c in columns]))
    return total.reshape(2, len(columns), len(nodes), n_bins).swapaxes(1, 2)


def next_round(block: Block, tree: "Tree | None", seed: int, round_: int, subsample: float) -> Block:
    """The block after ``tree`` joined the model, with the rows that the next round draws."""
    grad = block.grad if tree is None else block.grad + apply_tree(tree, block.bins)
    drawn = row_uniforms(block.keys, seed, round_) < subsample if subsample < 1.0 else block.drawn
    return replace(block, grad=grad, drawn=drawn)


def grow_tree(count: Callable[[np.ndarray, np.ndarray, list[int]], np.ndarray], columns: np.ndarray,
              p: GrowthParams, rate: float) -> Tree:
    """Grow one tree that splits on the features ``columns``.

    ``count(feature, split_bin, nodes)`` gives the histograms of some nodes of the splits so far.
    It is called once a level, for the smaller child of each split; its sibling's histogram is
    the parent's minus the child's.
    """
    size = 2 ** (p.max_depth + 1) - 1
    feature = np.full(size, -1, dtype=np.int64)
    split_bin = np.zeros(size, dtype=np.int64)
    node_g = np.zeros(size)
    node_h = np.zeros(size)
    cand_f, cand_b = feature.copy(), split_bin.copy()   # also splits that the tree may not keep
    splits = []
    active = [0]
    best = {}   # node -> (gain, feature, bin)
    parent_hist = {}
    for depth in range(p.max_depth):
        if not active:
            break
        if depth == 0:
            hist = count(cand_f, cand_b, active)
            # Every row falls in one bin of a feature: the root totals.
            node_g[0], node_h[0] = hist[0, 0, 0].sum(), hist[1, 0, 0].sum()
        else:
            small = [min(n, n + 1, key=lambda c: node_h[c]) for n in active[::2]]
            counted = count(cand_f, cand_b, small)
            where = {n: i for i, n in enumerate(small)}
            hist = np.empty((2, len(active), *counted.shape[2:]))
            for i, n in enumerate(active):
                if n in where:
                    hist[:, i] = counted[:, where[n]]
                else:
                    sibling = n + 1 if n % 2 == 1 else n - 1
                    hist[:, i] = parent_hist[(n - 1) // 2] - counted[:, where[sibling]]
        parent_hist = {n: hist[:, i] for i, n in enumerate(active)}
        gains = _split_gains(hist, p)
        if p.policy == "symmetric":
            # One split shared by the whole level: gains add up over its nodes; a node
            # that cannot use a candidate adds nothing to it.
            valid = np.isfinite(gains).any(axis=0)
            total = np.where(valid, np.where(np.isfinite(gains), gains, 0.0).sum(axis=0), -np.inf)
            if not np.isfinite(total).any():
                break
            f, b = np.unravel_index(np.argmax(total), total.shape)
            chosen = {n: (float(total[f, b]) / len(active), f, b) for n in active}
        else:
            chosen = {}
            for i, n in enumerate(active):
                flat = np.argmax(gains[i])
                f, b = np.unravel_index(flat, gains[i].shape)
                if np.isfinite(gains[i, f, b]) and gains[i, f, b] > 0:
                    chosen[n] = (gains[i, f, b], f, b)
        cum_g = np.cumsum(hist[0], axis=2)
        cum_h = np.cumsum(hist[1], axis=2)
        nxt = []
        for i, n in enumerate(active):
            if n not in chosen:
                continue
            gain, f, b = chosen[n]
            best[n] = (float(gain), int(columns[f]), int(b))
            cand_f[n], cand_b[n] = columns[f], b
            l, r = 2 * n + 1, 2 * n + 2
            node_g[l], node_h[l] = cum_g[i, f, b], cum_h[i, f, b]
            node_g[r], node_h[r] = node_g[n] - node_g[l], node_h[n] - node_h[l]
            nxt += [l, r]
        active = nxt
    # Decide which candidate splits the tree keeps.
    if p.policy == "leafwise":
        kept = set()
        heap = [(-best[0][0], 0)] if 0 in best else []
        leaves = 1
        while heap and leaves < p.max_leaves:
            _, n = heapq.heappop(heap)
            kept.add(n)
            leaves += 1
            for c in (2 * n + 1, 2 * n + 2):
                if c in best:
                    heapq.heappush(heap, (-best[c][0], c))
    else:
        kept = set(best)
    # Keep only splits reachable from the root.
    reachable = set()
    stack = [0]
    while stack:
        n = stack.pop()
        if n in kept:
            reachable.add(n)
            stack += [2 * n + 1, 2 * n + 2]
    value = np.zeros(size)
    for n in sorted(reachable):
        _, f, b = best[n]
        feature[n], split_bin[n] = f, b
        splits.append((n, f, best[n][0]))
    leaf = np.ones(size, dtype=bool)
    leaf[list(reachable)] = False
    with np.errstate(divide="ignore", invalid="ignore"):
        w = np.where(node_h > 0, -_soft(node_g, p.reg_alpha) / (node_h + p.reg_lambda), 0.0)
    value[leaf] = rate * w[leaf]
    return Tree(feature, split_bin, value, splits, node_h)


def find_nodes(feature: np.ndarray, split_bin: np.ndarray, bins: np.ndarray) -> np.ndarray:
    """The lowest node that each row reaches; ``bins`` are by feature and row.

    Each split parts the rows of its node by comparing whole columns, which is far quicker than following every
    row down the tree.
    """
    kind = np.min_scalar_type(len(feature))
    inside = {0: np.ones(bins.shape[1], bool)}
    for node in np.flatnonzero(feature >= 0).tolist():
        if node in inside:  # else a split above it was dropped
            own = inside.pop(node)
            right = (bins[feature[node]] > int(split_bin[node])) & own
            inside[2 * node + 1], inside[2 * node + 2] = own ^ right, right
    found = np.zeros(bins.shape[1], kind)
    for node, own in inside.items():
        found += own * kind.type(node)
    return found


def apply_tree(tree: Tree, bins: np.ndarray) -> np.ndarray:
    """Leaf values of ``tree`` for binned rows, by feature and row."""
    return tree.value[find_nodes(tree.feature, tree.bin, bins)]


def prediction_change(tree: Tree) -> dict[int, float]:
    """Per feature, the squared change of leaf values a split causes, weighted by rows."""
    out: dict[int, float] = {}
    cover = tree.cover
    for n, f, _ in tree.splits:
        leaves_l = _leaves_under(tree, 2 * n + 1)
        leaves_r = _leaves_under(tree, 2 * n + 2)
        cl, cr = cover[leaves_l].sum(), cover[leaves_r].sum()
        if cl <= 0 or cr <= 0:
            continue
        vl = (tree.value[leaves_l] * cover[leaves_l]).sum() / cl
        vr = (tree.value[leaves_r] * cover[leaves_r]).sum() / cr
        avg = (vl * cl + vr * cr) / (cl + cr)
        out[f] = out.get(f, 0.0) + (vl - avg) ** 2 * cl + (vr - avg) ** 2 * cr
    return out


def _leaves_under(tree: Tree, n: int) -> list[int]:
    leaves, stack = [], [n]
    while stack:
        m = stack.pop()
        if tree.feature[m] < 0:
            leaves.append(m)
        else:
            stack += [2 * m + 1, 2 * m + 2]
    return leaves
