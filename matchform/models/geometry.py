"""Pairwise distances between batches of rows, and a k-d tree for partitioning feature space."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

METRICS = ("euclidean", "manhattan")
_NO_SPLIT = -1
_ROUNDING_TOLERANCE = 1e-12
_MASK_CELLS = 1 << 19
_GRID_LIMIT = np.iinfo(np.int16).max


def _pairwise_distances(x: np.ndarray, y: np.ndarray, term_fn: np.ufunc) -> np.ndarray:
    """Sum ``term_fn`` of the per-feature differences for every pair of rows.

    Unlike a matrix product, accumulating one feature at a time gives identical rows exactly equal distances.
    """
    total, difference = np.zeros((2, len(x), len(y)), x.dtype)
    for x_col, y_col in zip(x.T, np.ascontiguousarray(y.T)):
        total += term_fn(
            np.subtract(x_col[:, None], y_col, out=difference), out=difference
        )
    return total


def squared_distances(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    return _pairwise_distances(x, y, np.square)


def distances(x: np.ndarray, y: np.ndarray, metric: str = "euclidean") -> np.ndarray:
    if metric == "manhattan":
        return _pairwise_distances(x, y, np.abs)
    return np.sqrt(squared_distances(x, y))


def assign_clusters(
    x: np.ndarray, centre_sets: Sequence[np.ndarray]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield, per centre set, an (n_centres, n_rows) membership mask and each row's squared distance to its centre.

    Distances come from a matrix product. Near-ties are recomputed directly, so exact ties go to the first centre.
    """
    origin = x.mean(axis=0)
    x_centred = np.ascontiguousarray((x - origin).T)
    sq_norms = (x_centred * x_centred).sum(axis=0)
    for centres in centre_sets:
        shifted = centres - origin
        partial_dists = (-2 * shifted) @ x_centred
        partial_dists += (shifted * shifted).sum(axis=1)[:, None]
        min_partial = partial_dists.min(axis=0)
        mask = partial_dists <= min_partial + 1e-12 * (sq_norms + abs(min_partial))
        if np.count_nonzero(mask) > len(x):
            ambiguous = np.flatnonzero(mask.sum(axis=0) > 1)
            nearest = squared_distances(centres, x[ambiguous]).argmin(axis=0)
            mask[:, ambiguous] = np.arange(len(centres))[:, None] == nearest
        yield mask, np.maximum(sq_norms + min_partial, 0.0)


def nearest_centres(
    x: np.ndarray, centres: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each row's nearest centre and the squared distance to it.

    Ties go to the first centre. A row's distance does not depend on the other rows in the batch.
    """
    chunks = np.array_split(x, min(len(x), len(x) * len(centres) // _MASK_CELLS + 1))
    nearest = np.concatenate(
        [
            mask.argmax(axis=0)
            for chunk in chunks
            for mask, _ in assign_clusters(chunk, [centres])
        ]
    )
    return nearest, sum(diff * diff for diff in (x - centres[nearest]).T)


def _candidate_pair_mask(
    x: np.ndarray, radii: np.ndarray, y: np.ndarray, metric: str
) -> np.ndarray:
    """Prefilter pairs cheaply by matrix product or int16 quantization. Allows false positives, not false negatives."""
    x, y = x - y[:1], y - y[:1]
    if metric == "manhattan":
        # A feature that is constant in y adds the same distance to every pair for a given row of x.
        is_varying = y.any(axis=0)
        radii = radii * (1 + _ROUNDING_TOLERANCE) - abs(x[:, ~is_varying]).sum(axis=1)
        max_abs = max(abs(x).max(initial=0), abs(y).max(initial=0)) or 1.0
        step = 3 * max_abs / (_GRID_LIMIT // x.shape[1] - 3)
        x_quant, y_quant = (
            np.rint(arr.T[is_varying] / step).astype(np.int16, order="C")
            for arr in (x, y)
        )
        # Using |a - b| = max(2a, 2b) - a - b saves one pass.
        total, maxima = np.empty((2, len(x), len(y)), np.int16)
        total[:] = -y_quant.sum(axis=0, dtype=np.int16)
        for x_col, y_col in zip(2 * x_quant, 2 * y_quant):
            maxima[:] = x_col[:, None]
            total += np.maximum(maxima, y_col, out=maxima)
        thresholds = np.clip(
            np.ceil(radii / step) + len(x_quant) + 1 + x_quant.sum(axis=0),
            -_GRID_LIMIT,
            _GRID_LIMIT,
        )
        return total <= thresholds.astype(np.int16)[:, None]
    x_sq_norms, y_sq_norms = (
        np.einsum("ij,ij->i", arr, arr) * (1 - _ROUNDING_TOLERANCE) for arr in (x, y)
    )
    partial_dists = np.column_stack([-2 * x, np.ones(len(x))]) @ np.vstack(
        [y.T, y_sq_norms]
    )
    return partial_dists <= (radii**2 - x_sq_norms)[:, None]


def find_pairs_within_radius(
    x: np.ndarray, radii: np.ndarray, y: np.ndarray, metric: str
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the ``x`` indices, ``y`` indices and exact distances of all pairs within the ``x`` row's radius."""
    x_idx, y_idx = np.divmod(
        np.flatnonzero(_candidate_pair_mask(x, radii, y, metric)), len(y)
    )
    diffs = x.T.take(x_idx, axis=1) - y.T.take(y_idx, axis=1)
    dists = sum(abs(diffs)) if metric == "manhattan" else np.sqrt(sum(diffs * diffs))
    matches = np.flatnonzero(dists <= radii[x_idx])
    return x_idx[matches], y_idx[matches], dists[matches]


def is_within_radius(diffs: np.ndarray, radii: np.ndarray, metric: str) -> np.ndarray:
    """Check whether the norm of each row of ``diffs`` is at most its radius, allowing for rounding error."""
    return np.linalg.norm(diffs, 1 if metric == "manhattan" else 2, axis=1) <= radii * (
        1 + _ROUNDING_TOLERANCE
    )


def _find_balanced_split(
    points: np.ndarray, min_leaf_size: int
) -> tuple[int, float] | None:
    """Find a high-variance feature and a near-median threshold leaving at least ``min_leaf_size`` points per side."""
    for feature in np.argsort(-points.var(axis=0), kind="stable"):
        values = np.sort(points[:, feature])
        splits = np.flatnonzero(values[:-1] < values[1:])
        splits = splits[
            (splits + 1 >= min_leaf_size) & (len(values) - splits - 1 >= min_leaf_size)
        ]
        if len(splits):
            return feature, values[splits[abs(splits - len(values) / 2).argmin()]]
    return None


class KDTree(NamedTuple):
    """A k-d tree covering all of feature space. An internal node's children are at ``lower_half`` and the next index."""

    low: np.ndarray
    high: np.ndarray
    feature: np.ndarray
    lower_half: np.ndarray

    @classmethod
    def around(cls, points: np.ndarray, leaf_size: int) -> KDTree:
        """Build a tree with at most ``leaf_size`` points per leaf, unless duplicate values prevent a split."""
        unbounded = np.full(points.shape[1], np.inf)
        bounds = [(-unbounded, unbounded)]
        points_by_node = {0: points}
        splits = []
        for node, (low, high) in enumerate(bounds):
            node_points = points_by_node.pop(node)
            split = (
                _find_balanced_split(node_points, leaf_size // 4)
                if len(node_points) > leaf_size
                else None
            )
            splits.append((split[0] if split else _NO_SPLIT, len(bounds)))
            if split:
                is_split_dim = np.arange(len(low)) == split[0]
                is_left = node_points[:, split[0]] <= split[1]
                points_by_node |= {
                    len(bounds): node_points[is_left],
                    len(bounds) + 1: node_points[~is_left],
                }
                bounds += [
                    (low, np.where(is_split_dim, split[1], high)),
                    (np.where(is_split_dim, split[1], low), high),
                ]
        return cls(*map(np.array, (*zip(*bounds), *zip(*splits))))

    @property
    def n_undivided(self) -> int:
        return int((self.feature == _NO_SPLIT).sum())

    def containing(self, x: np.ndarray) -> np.ndarray:
        """Return the index of the leaf containing each row."""
        nodes = np.zeros(len(x), int)
        while len(active := np.flatnonzero(self.feature[nodes] != _NO_SPLIT)):
            feature = self.feature[nodes[active]]
            left = self.lower_half[nodes[active]]
            nodes[active] = left + (x[active, feature] > self.high[left, feature])
        return nodes

    def is_within(
        self, nodes: np.ndarray, x: np.ndarray, radii: np.ndarray, metric: str
    ) -> np.ndarray:
        """Check whether each node's bounding box comes within the radius of the corresponding row."""
        diffs = np.maximum(np.maximum(self.low[nodes] - x, x - self.high[nodes]), 0.0)
        return is_within_radius(diffs, radii, metric)

    def near(
        self, x: np.ndarray, radii: np.ndarray, metric: str
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each leaf with the indices of rows whose radius may reach it. Rounding only causes false positives.

        A split changes the row-to-box distance in only one feature, so only that feature's term is recomputed.
        """
        term_fn = np.abs if metric == "manhattan" else np.square
        columns = np.ascontiguousarray(x.T)
        stack = [(0, np.arange(len(x)), term_fn(radii * (1 + 4 * _ROUNDING_TOLERANCE)))]
        while stack:
            node, row_idx, slack = stack.pop()
            feature = self.feature[node]
            left = self.lower_half[node]
            if feature == _NO_SPLIT:
                yield node, row_idx
                continue
            values = columns[feature].take(row_idx)
            clipped = np.minimum(
                np.maximum(values, self.low[node, feature]), self.high[node, feature]
            )
            slack = slack + term_fn(values - clipped)
            for child, clip in ((left, np.minimum), (left + 1, np.maximum)):
                child_slack = slack - term_fn(
                    values - clip(clipped, self.high[left, feature])
                )
                if len(in_range := (child_slack >= 0).nonzero()[0]):
                    stack.append(
                        (child, row_idx.take(in_range), child_slack.take(in_range))
                    )

    def within(
        self, x: np.ndarray, radii: np.ndarray, metric: str
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the row and leaf indices of all pairs where the leaf comes within the row's radius."""
        pairs = [(np.empty(0, int), np.empty(0, int))]
        for leaf, row_idx in self.near(x, radii, metric):
            row_idx = row_idx[self.is_within(leaf, x[row_idx], radii[row_idx], metric)]
            pairs.append((row_idx, np.full(len(row_idx), leaf)))
        return tuple(map(np.concatenate, zip(*pairs)))
