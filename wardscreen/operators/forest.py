"""Isolation Forest (Liu, Ting and Zhou, ICDM 2008) grown and applied as Spark tasks.

Fitting never multiplies the data by the number of trees. A sample pool of at most
``trees * sample_size`` rows is taken with the lowest hash of (seed, row key), which Spark
computes as a per-partition top-k; the pool is therefore bounded whatever the table size. Trees
are grown in parallel, one task per range of tree ids, each drawing its sample from the pool with
a generator seeded by (seed, tree id), so the forest does not depend on partitioning or row order.

Scoring broadcasts the forest as dense node arrays (bounded: ``trees * (2^(depth+1) - 1)`` nodes). Each
leaf is a box of the feature space, and a row's leaves are found by bit tables instead of a walk down every tree.

Conventions: a node splits on a random feature that is not constant in the node at a uniform
point between its minimum and maximum, ``x <= split`` going left; it is a leaf at the depth limit
``ceil(log2(sample_size))``, at one row, or when no feature varies. Path length is the leaf depth
plus ``c(rows in leaf)``; ``raw_score = -2^(-mean path / c(sample_size))``.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field
from functools import cached_property

import numpy as np

EULER_GAMMA = 0.5772156649
#: Trees and rows that are scored together, so that their tables stay in a processor's cache.
TREES_AT_ONCE, ROWS_AT_ONCE = 20, 2048


def average_path_length(m):
    """c(m): the mean unsuccessful-search path length of a binary search tree over m rows."""
    m = np.asarray(m, dtype=float)
    out = np.zeros_like(m)
    out[m == 2] = 1.0
    big = m > 2
    out[big] = 2.0 * (np.log(m[big] - 1.0) + EULER_GAMMA) - 2.0 * (m[big] - 1.0) / m[big]
    return out


def depth_limit(sample_size: int) -> int:
    return int(math.ceil(math.log2(max(sample_size, 2))))


def grow_tree(x: np.ndarray, rng: np.random.Generator, max_depth: int) -> dict[str, np.ndarray]:
    """Grow one isolation tree on the rows of ``x``; nodes are numbered in creation order."""
    feature, split, left, right, size, value = [], [], [], [], [], []

    def new_node() -> int:
        for arr in (feature, left, right, size):
            arr.append(-1)
        split.append(0.0)
        value.append(0.0)
        return len(feature) - 1

    root = new_node()
    stack = [(root, np.arange(len(x)), 0)]
    while stack:
        node, idx, depth = stack.pop()
        size[node] = len(idx)
        rows = x[idx]
        if depth >= max_depth or len(idx) <= 1:
            value[node] = depth + float(average_path_length([len(idx)])[0])
            continue
        lo, hi = rows.min(axis=0), rows.max(axis=0)
        candidates = np.flatnonzero(hi > lo)
        if candidates.size == 0:
            value[node] = depth + float(average_path_length([len(idx)])[0])
            continue
        f = int(rng.choice(candidates))
        s = float(rng.uniform(lo[f], hi[f]))
        go_left = rows[:, f] <= s
        feature[node], split[node] = f, s
        left[node], right[node] = new_node(), new_node()
        stack.append((right[node], idx[~go_left], depth + 1))
        stack.append((left[node], idx[go_left], depth + 1))
    return {"feature": np.array(feature, dtype=np.int32), "split": np.array(split),
            "left": np.array(left, dtype=np.int32), "right": np.array(right, dtype=np.int32),
            "size": np.array(size, dtype=np.int64), "value": np.array(value)}


def tree_sample(pool_rows: int, sample_size: int, seed: int, tree_id: int) -> np.ndarray:
    """Row positions of one tree's sample: a draw without replacement from the pool.

    The pool is the whole table, or the ``trees * sample_size`` rows of it with the lowest hashes; the
    rule is the same for both.
    """
    rng = np.random.default_rng([seed, tree_id, 0])
    return np.sort(rng.choice(pool_rows, size=sample_size, replace=False))


def grow_trees(pool: np.ndarray, tree_ids, sample_size: int, trees: int, seed: int):
    """Yield ``(tree_id, node arrays)`` for the given tree ids."""
    max_depth = depth_limit(sample_size)
    for t in tree_ids:
        rows = pool[tree_sample(len(pool), sample_size, seed, int(t))]
        yield int(t), grow_tree(rows, np.random.default_rng([seed, int(t), 1]), max_depth)


@dataclass
class Forest:
    """Dense node arrays, one row per tree, padded with leaves."""
    feature: np.ndarray
    split: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    sample_size: int
    depth: int = field(default=0)

    @classmethod
    def from_nodes(cls, nodes: list[tuple], sample_size: int) -> "Forest":
        """``nodes`` holds ``(tree_id, node_id, feature, split, left, right, value)`` tuples."""
        trees = 1 + max(n[0] for n in nodes)
        width = 1 + max(n[1] for n in nodes)
        feature = np.full((trees, width), -1, dtype=np.int32)
        split = np.zeros((trees, width))
        left = np.zeros((trees, width), dtype=np.int32)
        right = np.zeros((trees, width), dtype=np.int32)
        value = np.zeros((trees, width))
        for t, i, f, s, lft, rgt, v in nodes:
            feature[t, i], split[t, i], left[t, i], right[t, i], value[t, i] = f, s, lft, rgt, v
        return cls(feature, split, left, right, value, sample_size, depth_limit(sample_size))

    def raw_scores(self, x: np.ndarray) -> np.ndarray:
        """``-2^(-mean path length / c(sample_size))`` per row of ``x``; in [-1, 0)."""
        denom = float(average_path_length([self.sample_size])[0])
        if denom == 0.0:
            return np.full(len(x), -0.5)
        x = np.asarray(x, dtype=float) if x.shape[1] else np.zeros((len(x), 1))
        paths = np.zeros(len(x))
        for at in range(0, len(x), ROWS_AT_ONCE):
            rows, total = x[at:at + ROWS_AT_ONCE], paths[at:at + ROWS_AT_ONCE]
            below = [np.searchsorted(cuts, column) for cuts, column in zip(self.splits, rows.T)]
            for boxes in self.boxes:
                boxes.add_paths(below, total)
        return -np.power(2.0, -(paths / len(self.feature)) / denom)

    @cached_property
    def splits(self) -> list[np.ndarray]:
        """Every feature's split points in order."""
        return [np.unique(self.split[self.feature == f]) for f in range(max(1, 1 + int(self.feature.max())))]

    @cached_property
    def boxes(self) -> list["LeafBoxes"]:
        return [LeafBoxes.of(self, range(t, min(t + TREES_AT_ONCE, len(self.feature))))
                for t in range(0, len(self.feature), TREES_AT_ONCE)]


@dataclass
class LeafBoxes:
    """The leaves of some trees as boxes of the feature space, 64 leaves of one tree to a word of bits.

    A row reaches the leaf whose box holds it in every feature. For each feature, ``inside`` has the boxes that are
    open to a value, by the number of these trees' splits below it, which ``rank`` has by that of the whole forest's.
    The words of a row's values have one common bit per tree.
    """
    rank: list[np.ndarray]
    inside: list[np.ndarray]
    value: np.ndarray            # path lengths by word and position of the bit, from 1; 0 stands for no bit

    @classmethod
    def of(cls, forest: Forest, trees: range) -> "LeafBoxes":
        features = len(forest.splits)
        low, high, value = [], [], []
        for t in trees:
            stack = [(0, (-np.inf,) * features, (np.inf,) * features)]
            while stack:
                node, lo, hi = stack.pop()
                f, split = int(forest.feature[t, node]), float(forest.split[t, node])
                if f < 0:
                    low.append(lo), high.append(hi), value.append(forest.value[t, node])
                else:
                    stack.append((int(forest.left[t, node]), lo, (*hi[:f], min(hi[f], split), *hi[f + 1:])))
                    stack.append((int(forest.right[t, node]), (*lo[:f], max(lo[f], split), *lo[f + 1:]), hi))
            spare = -len(value) % 64
            low += [(np.inf,) * features] * spare
            high += [(-np.inf,) * features] * spare
            value += [0.0] * spare
        low, high = np.array(low).T, np.array(high).T
        rank, inside = [], []
        for every, lo, hi in zip(forest.splits, low, high):
            own = np.isin(every, np.concatenate((lo, hi)))
            cuts = every[own]
            rank.append(np.concatenate(([0], np.cumsum(own))))
            below = np.arange(len(cuts) + 1)[:, None]
            first = np.where(lo == -np.inf, 0, np.searchsorted(cuts, lo) + 1)
            last = np.where(hi == -np.inf, -1, np.searchsorted(cuts, hi))
            inside.append(np.packbits((first <= below) & (below <= last), axis=1, bitorder="little").view("<u8"))
        return cls(rank, inside, np.pad(np.reshape(value, (-1, 64)), ((0, 0), (1, 0))))

    def add_paths(self, below: list[np.ndarray], total: np.ndarray) -> None:
        """Add every row's path lengths, tree by tree, to ``total``.

        ``below`` has for each feature how many of the forest's splits lie below each row's value.
        """
        bits = None
        for rank, inside, count in zip(self.rank, self.inside, below):
            words = inside.take(rank.take(count), axis=0)
            bits = words if bits is None else np.bitwise_and(bits, words, out=bits)
        for value, position in zip(self.value, np.frexp(bits.T.astype(float, order="C"))[1]):
            total += value[position]
