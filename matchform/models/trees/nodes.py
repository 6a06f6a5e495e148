"""Array-based binary trees, with their split criteria and stopping rules."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from matchform.functions.hashing import splitmix64

MAX_NUMBERED_DEPTH = 30
UNLIMITED_DEPTH = 2**31 - 1
MAX_DRAWS = 15
LEAF = -1
VOTE_SCALE = 1 << 42
"""Probabilities are summed in fixed point, in units of 1 / ``VOTE_SCALE``, so the result is independent of tree order."""

_EPSILON = 1e-12
_POISSON_THRESHOLDS = np.cumsum(
    [2**53 / math.e / math.factorial(count) for count in range(MAX_DRAWS)]
).astype(np.uint64)
# The top 12 bits of a hash almost always determine its draw count. Ambiguous entries in this lookup table are -1.
_POISSON_LOOKUP = np.searchsorted(
    _POISSON_THRESHOLDS, np.arange(4097, dtype=np.uint64) << 41
)
_POISSON_LOOKUP = np.where(
    np.diff(_POISSON_LOOKUP) == 0, _POISSON_LOOKUP[:-1], -1
).astype(np.int8)


def bootstrap_draws(tree_keys: np.ndarray, row_ids: np.ndarray) -> np.ndarray:
    """Return a deterministic Poisson(1) bootstrap draw count for each (tree key, row ID) pair."""
    hashes = splitmix64(tree_keys + row_ids.astype(np.uint64))
    draws = _POISSON_LOOKUP.take((hashes >> 52).view(np.int64))
    ambiguous = np.flatnonzero(draws < 0)
    draws.put(
        ambiguous, np.searchsorted(_POISSON_THRESHOLDS, hashes.take(ambiguous) >> 11)
    )
    return draws


def child_keys(keys: np.ndarray) -> np.ndarray:
    """Return the keys of both children of each node. A node's key is a hash of its tree's key and its path."""
    return splitmix64(keys[:, None] + np.array([1, 2], np.uint64)).ravel()


@dataclass(frozen=True)
class TreeParams:
    """Split and stopping hyperparameters. A node's ``counts`` are its row count followed by its draw count per class."""

    criterion: str = "gini"
    max_depth: int = MAX_NUMBERED_DEPTH
    min_split: int = 2
    min_leaf: int = 1
    features_per_split: int | None = None
    class_weights: tuple[float, float] = (1.0, 1.0)

    def __post_init__(self):
        if self.criterion not in ("gini", "entropy"):
            raise ValueError(
                f"criterion must be 'gini' or 'entropy', not {self.criterion!r}"
            )

    def _weighed(
        self, n_class0: np.ndarray, n_class1: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        if self.class_weights == (1.0, 1.0):
            return n_class0, n_class1
        return n_class0 * self.class_weights[0], n_class1 * self.class_weights[1]

    def cost(self, n_class0: np.ndarray, n_class1: np.ndarray) -> np.ndarray:
        """Return impurity multiplied by node weight for the given class counts."""
        n_class0, n_class1 = self._weighed(n_class0, n_class1)
        probability = n_class1 / np.maximum(n_class0 + n_class1, _EPSILON)
        if self.criterion == "gini":
            return 2 * n_class0 * probability
        return -(
            n_class1 * np.log(probability + _EPSILON)
            + n_class0 * np.log(1 - probability + _EPSILON)
        )

    def cut_cost(
        self, left: Sequence[np.ndarray], right: Sequence[np.ndarray]
    ) -> np.ndarray:
        """Return the cost used to rank candidate splits, given the per-class draw counts on each side.

        Ties are broken by the fewest rows on the left, then by candidate feature order.
        """
        left_cost, right_cost = (
            self.cost(*(draws.astype(np.float32) for draws in side))
            for side in (left, right)
        )
        return left_cost + right_cost

    def offers(self, keys: np.ndarray, n_features: int) -> list[np.ndarray]:
        """Return the sampled features and the fallbacks tried only if those yield no valid split, one column per node."""
        features = np.arange(n_features, dtype=np.uint64)[:, None]
        if (self.features_per_split or n_features) >= n_features:
            return np.split(
                np.repeat(features.astype(np.int64), len(keys), axis=1), [n_features]
            )
        return np.split(
            splitmix64(keys - features).argsort(axis=0), [self.features_per_split]
        )

    def share(self, counts: np.ndarray) -> np.ndarray:
        """Return each node's predicted class-1 probability."""
        n_class0, n_class1 = self._weighed(counts[..., 1], counts[..., 2])
        return np.where(
            n_class0 + n_class1 > 0,
            n_class1 / np.maximum(n_class0 + n_class1, _EPSILON),
            0.5,
        )

    def may_split(self, depth: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
        has_enough_rows = counts[..., 0] >= max(self.min_split, 2 * self.min_leaf)
        return (
            has_enough_rows
            & (depth < self.max_depth)
            & (counts[..., 1] > 0)
            & (counts[..., 2] > 0)
        )


class Level(NamedTuple):
    """The nodes at one depth, ordered by their parents in the previous level."""

    feature: np.ndarray
    threshold: np.ndarray
    tally: np.ndarray

    @classmethod
    def of_leaves(cls, counts: np.ndarray) -> Level:
        return cls(np.full(len(counts), LEAF, np.int16), np.zeros(len(counts)), counts)


class Nodes(NamedTuple):
    """Trees stored in level order, roots first. Rows with ``feature`` above ``threshold`` go to ``left + 1``."""

    depth: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    tally: np.ndarray
    left: np.ndarray

    @classmethod
    def from_levels(cls, levels: Sequence[Level], root_depth: int = 0) -> Nodes:
        feature, threshold, counts = map(np.concatenate, zip(*levels))
        sizes = [len(level.tally) for level in levels]
        depth = np.repeat(
            np.arange(root_depth, root_depth + len(levels), dtype=np.int32), sizes
        )
        return cls(
            depth,
            feature,
            threshold,
            counts,
            sizes[0] + 2 * np.cumsum(feature != LEAF, dtype=np.int32) - 2,
        )

    @classmethod
    def from_compact(cls, arrays: Sequence[np.ndarray]) -> Nodes:
        (root_depth, *sizes), has_children, feature, threshold, leaf_counts = arrays
        has_children = np.unpackbits(has_children, count=sum(sizes)).view(bool)
        nodes = Level.of_leaves(np.empty((sum(sizes), leaf_counts.shape[1]), np.int32))
        internal = has_children.nonzero()[0]
        nodes.feature[internal], nodes.threshold[internal] = feature, threshold
        nodes.tally[np.flatnonzero(~has_children)] = leaf_counts
        for start, stop in reversed(list(pairwise(np.cumsum(sizes)))):
            parents = internal[(start - sizes[0]) // 2 : (stop - sizes[0]) // 2]
            nodes.tally[parents] = (
                nodes.tally[start:stop:2] + nodes.tally[start + 1 : stop : 2]
            )
        depth = np.arange(root_depth, root_depth + len(sizes), dtype=np.int32).repeat(
            sizes
        )
        return cls(
            depth, *nodes, int(sizes[0]) + 2 * has_children.cumsum(dtype=np.int32) - 2
        )

    def compact(self) -> list[np.ndarray]:
        """Encode as root depth and level sizes, an internal-node bitmask, split features, thresholds and leaf counts."""
        has_children = np.diff(self.left, prepend=self.n_trees - 2) > 0
        leaf_counts = self.tally.compress(~has_children, axis=0)
        feature = self.feature.compress(has_children)
        return [
            np.r_[self.depth[0], np.bincount(self.depth - self.depth[0])],
            np.packbits(has_children),
            feature.astype(np.min_scalar_type(-1 - feature.max(initial=0))),
            self.threshold.compress(has_children),
            leaf_counts.astype(np.min_scalar_type(leaf_counts.max())),
        ]

    @property
    def n_trees(self) -> int:
        return int(np.searchsorted(self.depth, self.depth[0], side="right"))

    def splits_by_depth(self) -> list[np.ndarray]:
        internal = np.flatnonzero(self.feature != LEAF)
        return np.split(internal, np.flatnonzero(np.diff(self.depth[internal])) + 1)

    def ids(self, root_ids: np.ndarray | int = 1) -> np.ndarray:
        """Return heap-style node IDs, where node i has children 2i and 2i + 1. Pruned nodes get 0."""
        if self.depth[-1] > MAX_NUMBERED_DEPTH:
            raise ValueError(
                f"only trees at most {MAX_NUMBERED_DEPTH} deep have node numbers"
            )
        ids = np.zeros(len(self.depth), np.int64)
        ids[: self.n_trees] = root_ids
        for internal in self.splits_by_depth():
            reachable = internal[ids[internal] > 0]
            ids[self.left[reachable]], ids[self.left[reachable] + 1] = (
                2 * ids[reachable],
                2 * ids[reachable] + 1,
            )
        return ids

    def descend(self, x: np.ndarray, rows: np.ndarray, roots: np.ndarray) -> np.ndarray:
        """Return the leaf that each of the ``rows`` of ``x`` reaches from its corresponding root."""
        leaves = roots.astype(np.int64)
        active = np.arange(len(roots))
        current = roots
        offsets = rows * x.shape[1]
        values = x.ravel()
        while len(active):
            feature = self.feature.take(current)
            # Keep finished rows in the active set until there are enough to justify the cost of filtering them out.
            is_internal = feature != LEAF
            if 4 * np.count_nonzero(is_internal) < 3 * len(active):
                leaves[active], remaining = current, np.flatnonzero(is_internal)
                active = active.take(remaining)
                current = current.take(remaining)
                offsets = offsets.take(remaining)
                feature = feature.take(remaining)
                is_internal = True
            children = self.left.take(current) + (
                values.take(offsets + feature) > self.threshold.take(current)
            )
            current = np.where(is_internal, children, current)
        return leaves

    def leaves(self, x: np.ndarray, roots: Sequence[int]) -> np.ndarray:
        """Return the leaf that every row reaches from every root, with shape (n_roots, n_rows)."""
        leaves = self.descend(
            x, np.tile(np.arange(len(x)), len(roots)), np.repeat(roots, len(x))
        )
        return leaves.reshape(len(roots), len(x))

    def collapsed(self, nodes: Sequence[int]) -> Nodes:
        feature = self.feature.copy()
        feature[list(nodes)] = LEAF
        return self._replace(feature=feature)

    def parents(self) -> np.ndarray:
        """Return each node's parent index. A root is its own parent."""
        return np.r_[: self.n_trees, np.repeat(np.flatnonzero(self.feature != LEAF), 2)]

    def ends_under(
        self, params: TreeParams, reached_nodes: np.ndarray, parents: np.ndarray
    ) -> np.ndarray:
        """Map ``reached_nodes`` to the leaves their rows would reach under the stricter stopping rules in ``params``."""
        leaves = reached_nodes.copy()
        active = np.arange(len(reached_nodes))
        while len(active):
            ancestors = parents.take(leaves.take(active))
            is_pruned = ~params.may_split(
                self.depth.take(ancestors), self.tally.take(ancestors, axis=0)
            ) & (ancestors != leaves[active])
            active = active[is_pruned]
            leaves[active] = ancestors[is_pruned]
        return leaves


class BinnedColumns:
    """A feature matrix for threshold comparisons. Uses the one-byte ``bins`` when the threshold is a bin edge."""

    def __init__(
        self,
        x: np.ndarray,
        bins: np.ndarray | None = None,
        bin_edges: Sequence[np.ndarray] = (),
    ):
        self.x, self.bins = x, bins
        self._bin_of = {
            (feature, edge): i
            for feature, edges in enumerate(bin_edges)
            for i, edge in enumerate(edges.tolist())
        }

    def exceed(
        self, feature: int, threshold: float, rows: np.ndarray | slice = slice(None)
    ) -> np.ndarray:
        if (split_bin := self._bin_of.get((feature, threshold))) is None:
            return self.x[:, feature][rows] > threshold
        return self.bins[:, feature][rows] > split_bin


class DecisionPaths:
    """The paths from ``roots`` to the target leaves. Rows are partitioned node by node, which suits large nodes."""

    def __init__(self, nodes: Nodes, targets: np.ndarray):
        self._nodes = nodes
        self._on_the_way = set()
        n_trees = nodes.n_trees
        while len(targets):
            self._on_the_way.update(targets.tolist())
            targets = nodes.left.searchsorted(
                targets[targets >= n_trees].astype(nodes.left.dtype) - 1
            )
        self.roots = sorted(node for node in self._on_the_way if node < n_trees)

    def follow(
        self, x: BinnedColumns, rows: np.ndarray, root: int
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield (leaf, row indices) for each target leaf reached by the ``rows`` of ``x``, from left to right."""
        nodes, stack = self._nodes, [(root, rows)]
        while stack:
            node, rows = stack.pop()
            if not len(rows):
                continue
            if (feature := nodes.feature.item(node)) == LEAF:
                yield node, rows
                continue
            left = nodes.left.item(node)
            goes_right = x.exceed(feature, nodes.threshold.item(node), rows)
            if left + 1 in self._on_the_way:
                stack.append((left + 1, rows.compress(goes_right)))
            if left in self._on_the_way:
                stack.append((left, rows.compress(~goes_right)))

    def follow_all(
        self, x: np.ndarray | BinnedColumns
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Run ``follow`` on all rows for each tree. Until the paths diverge, comparing whole bin columns is cheapest."""
        nodes = self._nodes
        x = x if isinstance(x, BinnedColumns) else BinnedColumns(x)
        for node in self.roots:
            row_mask = np.ones(len(x.x), bool)
            while x.bins is not None and (feature := nodes.feature.item(node)) != LEAF:
                left = nodes.left.item(node)
                if (
                    goes_right := left + 1 in self._on_the_way
                ) and left in self._on_the_way:
                    break
                row_mask &= x.exceed(feature, nodes.threshold.item(node)).view(
                    np.uint8
                ) == int(goes_right)
                node = left + goes_right
            yield from self.follow(x, np.flatnonzero(row_mask), node)


def compute_child_counts(
    parent_counts: np.ndarray, left_counts: np.ndarray
) -> np.ndarray:
    return np.stack([left_counts, parent_counts - left_counts], axis=1).reshape(
        -1, parent_counts.shape[1]
    )


def to_votes(probabilities: np.ndarray) -> np.ndarray:
    return np.rint(probabilities * VOTE_SCALE).astype(np.int64)
