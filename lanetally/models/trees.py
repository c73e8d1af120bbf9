"""Isolation tree construction and traversal (Liu, Ting and Zhou, "Isolation Forest", 2008).

Nodes use binary heap indexing: the root is 1, and the children of node k are 2k and 2k + 1.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa


class Node(NamedTuple):
    """A tree node with the min and max of ``feature`` over its sample rows. Leaves have no ``split_value``."""

    node_id: int
    depth: int
    sample_rows: int
    feature: int
    min_value: float
    max_value: float
    split_value: float | None


def build_tree(sample: np.ndarray, rng: np.random.Generator) -> Iterator[Node]:
    """Split ``sample`` at random until rows are isolated or identical, or the depth of a balanced tree is reached."""
    max_depth = math.ceil(math.log2(len(sample)))
    stack = [(1, 0, sample)]
    while stack:
        node_id, depth, rows = stack.pop()
        mins, maxs = rows.min(axis=0), rows.max(axis=0)
        splittable = np.flatnonzero(mins < maxs)
        feature, split = 0, None
        if len(splittable) and depth < max_depth:
            feature = int(splittable[rng.integers(len(splittable))])
            split = min(
                rng.uniform(mins[feature], maxs[feature]),
                np.nextafter(maxs[feature], -np.inf),
            )
            is_right = rows[:, feature] > split
            stack += [
                (2 * node_id, depth + 1, rows[~is_right]),
                (2 * node_id + 1, depth + 1, rows[is_right]),
            ]
        yield Node(
            node_id, depth, len(rows), feature, mins[feature], maxs[feature], split
        )


def average_path_length(size: np.ndarray) -> np.ndarray:
    """Return the expected number of splits needed to isolate one of ``size`` rows."""
    n = np.maximum(size, 3)
    return np.where(
        size > 2, 2 * (np.log(n - 1) + np.euler_gamma) - 2 * (n - 1) / n, size - 1.0
    )


@dataclass(frozen=True, eq=False)
class PackedTrees:
    """A forest stored as arrays indexed by tree and node. Leaf path lengths are normalised by the average one."""

    feature: np.ndarray
    split: np.ndarray
    relative_path: np.ndarray
    depth: int

    @classmethod
    def from_nodes(cls, nodes: pa.Table) -> PackedTrees:
        tree, node, depth, size, feature, split = (
            nodes[name].to_numpy()
            for name in (
                "tree_id",
                "node_id",
                "depth",
                "sample_rows",
                "feature",
                "split_value",
            )
        )
        max_depth = int(depth.max())
        is_leaf = np.isnan(split)
        shape = (tree.max() + 1, 2 ** (max_depth + 1))
        packed = cls(
            np.zeros(shape, np.intp), np.full(shape, np.inf), np.ones(shape), max_depth
        )
        packed.feature[tree, node] = feature
        packed.split[tree[~is_leaf], node[~is_leaf]] = split[~is_leaf]
        # Traversal always goes left below a leaf, so every traversal takes the same number of steps.
        if size.max() > 1:
            path_lengths = (depth + average_path_length(size)) / average_path_length(
                size
            ).max()
            packed.relative_path[
                tree[is_leaf], (node << (max_depth - depth))[is_leaf]
            ] = path_lengths[is_leaf]
        return packed

    def mean_relative_path(self, points: np.ndarray) -> np.ndarray:
        """Return the normalised path length of each row of ``points``, averaged over all trees."""
        row_indices = np.arange(len(points))
        total = np.zeros(len(points))
        for feature, split, relative_path in zip(
            self.feature, self.split, self.relative_path
        ):
            node = np.ones(len(points), np.intp)
            for _ in range(self.depth):
                node = 2 * node + (points[row_indices, feature[node]] > split[node])
            total += relative_path[node]
        return total / len(self.feature)
