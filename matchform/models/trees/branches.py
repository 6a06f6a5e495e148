"""Build subtrees locally from the bounded set of rows held by one task.

Nodes are split in small batches, using a compact copy of only their rows. This keeps each step's working set in the
CPU cache, so the per-row cost is independent of the number of rows in the task.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from matchform.models.trees.cuts import (
    N_BINS,
    QuantileBins,
    RangeGrid,
    dense_rank_values,
)
from matchform.models.trees.nodes import (
    LEAF,
    MAX_DRAWS,
    TreeParams,
    Level,
    Nodes,
    child_keys,
    compute_child_counts,
)

_FORBIDDEN = np.float32(1e30)
# Approximate number of feature values evaluated per step, for large and small nodes respectively.
_COUNTED_AT_ONCE = 200_000
_SORTED_AT_ONCE = 50_000
# A sample's tag is its bootstrap count, plus 16 for class 1. _TALLIES maps a tag to what it adds to the node counts.
_MARK_BITS = 5
_TALLIES = np.vstack(
    [
        np.ones(1 << _MARK_BITS, int),
        np.kron(np.eye(2, dtype=int), np.arange(MAX_DRAWS + 1)),
    ]
)
# Three counts of this bit width are packed into one integer and summed together.
_COUNT_BITS = 21
_COUNT_SHIFTS = _COUNT_BITS * np.arange(3)
# Bit width of the node index in the sort key, which limits how many small nodes share one sort.
_NODE_BITS = 5


class NodeSamples(NamedTuple):
    """Each sample's node, row offset in the flattened matrix, and bootstrap count (multiplied by 16 for class 1)."""

    node: np.ndarray
    start: np.ndarray
    draws: np.ndarray


class _Frontier(NamedTuple):
    """Nodes pending a split, at any depth. ``members`` holds their samples, stored contiguously by node."""

    number: np.ndarray
    key: np.ndarray
    depth: np.ndarray
    tally: np.ndarray
    members: np.ndarray

    @classmethod
    def joined(cls, frontiers: Sequence[_Frontier]) -> _Frontier:
        return (
            cls(*map(np.concatenate, zip(*frontiers)))
            if len(frontiers) > 1
            else frontiers[0]
        )

    def take(self, nodes: np.ndarray, members: np.ndarray) -> _Frontier:
        return _Frontier(
            *(field.take(nodes, axis=0) for field in self[:-1]),
            self.members.take(members),
        )

    def where(self, mask: np.ndarray) -> _Frontier:
        return self.take(mask.nonzero()[0], mask.repeat(self.tally[:, 0]).nonzero()[0])


def _pop_frontier(pending: list[_Frontier], n_samples: int) -> _Frontier:
    """Pop nodes from the ``pending`` stack until they hold at least ``n_samples`` samples or the stack is empty."""
    popped = []
    while pending and len(pending[-1].members) <= n_samples:
        popped.append(pending.pop())
        n_samples -= len(popped[-1].members)
    if pending and n_samples:
        *node_fields, members = frontier = pending.pop()
        sizes = frontier.tally[::-1, 0].cumsum()
        n_nodes = sizes.searchsorted(n_samples) + 1
        popped.append(
            _Frontier(
                *(field[-n_nodes:] for field in node_fields),
                members[-sizes[n_nodes - 1] :],
            )
        )
        if n_nodes < len(sizes):
            pending.append(
                _Frontier(
                    *(field[:-n_nodes] for field in node_fields),
                    members[: -sizes[n_nodes - 1]],
                )
            )
    return _Frontier.joined(popped)


class _BestSplits(NamedTuple):
    """Each node's best feature (or ``LEAF``), threshold and left-child counts, and whether each sample goes right."""

    feature: np.ndarray
    threshold: np.ndarray
    left_tally: np.ndarray
    goes_right: np.ndarray


class _PartialTrees:
    """Trees under construction, with node IDs assigned in creation order."""

    def __init__(self, tally: np.ndarray, growth: TreeParams):
        self._growth = growth
        self._tallies = [tally]
        self._splits = []
        self._n_nodes = len(tally)

    def extend(
        self, frontier: _Frontier, splitter: _HistogramSplitter | _SortSplitter
    ) -> list[_Frontier]:
        """Split the frontier nodes and their descendants, and return the nodes too small for ``splitter``."""
        growth = self._growth
        n_features = splitter.n_features
        n_sampled = min(growth.features_per_split or n_features, n_features)
        pending, retries, deferred = [frontier], [], []
        while pending or retries:
            is_retry = not pending
            frontier = _pop_frontier(
                pending or retries,
                splitter.at_once // (n_features - n_sampled if is_retry else n_sampled)
                + 1,
            )
            splits = splitter.best_cuts(
                frontier, growth.offers(frontier.key, n_features)[is_retry], growth
            )
            is_split = splits.feature != LEAF
            if not (is_retry or n_sampled == n_features or is_split.all()):
                retries.append(frontier.where(~is_split))
            children = self._split(frontier, splits, parents := is_split.nonzero()[0])
            can_split = growth.may_split(children.depth, children.tally)
            is_large = children.tally[:, 0] >= splitter.min_rows
            for queue, mask in (pending, can_split & is_large), (
                deferred,
                can_split & ~is_large,
            ):
                if mask.any():
                    # Place all left children before all right children to keep each child's samples contiguous.
                    child_masks = np.zeros((2, len(is_split)), bool)
                    child_masks[0, parents], child_masks[1, parents] = (
                        is_left,
                        is_right,
                    ) = (mask[::2], mask[1::2])
                    left, right = child_masks.repeat(frontier.tally[:, 0], axis=1)
                    members = (left & ~splits.goes_right).nonzero() + (
                        right & splits.goes_right
                    ).nonzero()
                    nodes = 2 * is_left.nonzero()[0], 2 * is_right.nonzero()[0] + 1
                    queue.append(
                        children.take(np.concatenate(nodes), np.concatenate(members))
                    )
        return deferred

    def _split(
        self, frontier: _Frontier, splits: _BestSplits, parents: np.ndarray
    ) -> _Frontier:
        """Record the splits of ``parents`` and return their children, whose samples are not yet partitioned."""
        tally = compute_child_counts(
            frontier.tally.take(parents, axis=0),
            splits.left_tally.take(parents, axis=0),
        )
        node_ids = np.arange(self._n_nodes, self._n_nodes + len(tally))
        self._splits.append(
            (
                frontier.number.take(parents),
                splits.feature.take(parents),
                splits.threshold.take(parents),
            )
        )
        self._tallies.append(tally)
        self._n_nodes += len(tally)
        depth = (frontier.depth.take(parents) + 1).repeat(2)
        return _Frontier(
            node_ids,
            child_keys(frontier.key.take(parents)),
            depth,
            tally,
            frontier.members,
        )

    def nodes(self, depth: int) -> Nodes:
        """Return all nodes in breadth-first order."""
        all_nodes = Level.of_leaves(
            np.concatenate(self._tallies, dtype=self._tallies[0].dtype)
        )
        levels = []
        left_child, node_ids = np.zeros(self._n_nodes, np.int64), np.arange(
            len(self._tallies[0])
        )
        if self._splits:
            parents, all_nodes.feature[parents], all_nodes.threshold[parents] = map(
                np.concatenate, zip(*self._splits)
            )
            left_child[parents] = np.arange(len(node_ids), self._n_nodes, 2)
        while len(node_ids):
            levels.append(Level(*(field.take(node_ids, axis=0) for field in all_nodes)))
            node_ids = left_child.take(
                node_ids.compress(levels[-1].feature != LEAF)
            ).repeat(2)
            node_ids[1::2] += 1
        return Nodes.from_levels(levels, depth)


class TreeBuilder:
    """Builds trees on the feature matrix ``x``, stored as per-feature quantile bins and dense ranks."""

    def __init__(self, x: np.ndarray, quantiles: QuantileBins):
        self.ranks = np.empty(x.shape, np.uint32)
        self.bins = np.empty(x.shape[::-1], np.uint8)
        self.cuts = np.full((x.shape[1], N_BINS), np.inf)
        self.is_mixed = np.zeros((x.shape[1], N_BINS), bool)
        self._values = np.empty(x.size)
        self._firsts = np.zeros(x.shape[1] + 1, np.int64)
        for feature, edges in enumerate(quantiles.cuts):
            distinct, rank = dense_rank_values(x[:, feature])
            offset = self._firsts[feature]
            bins = edges.searchsorted(distinct).astype(np.uint8)
            self.ranks[:, feature], self.bins[feature] = rank, bins.take(rank)
            self.cuts[feature, : len(edges)], self.is_mixed[feature] = (
                edges,
                np.bincount(bins, minlength=N_BINS) > 1,
            )
            self._firsts[feature + 1] = offset + len(distinct)
            self._values[offset : offset + len(distinct)] = distinct

    def values(self, feature: np.ndarray, rank: np.ndarray) -> np.ndarray:
        return self._values.take(self._firsts.take(feature) + rank, mode="clip")

    def grow(
        self,
        members: NodeSamples,
        tally: np.ndarray,
        keys: np.ndarray,
        growth: TreeParams,
        depth: int,
    ) -> Nodes:
        """Grow subtrees from the roots at ``depth`` given by ``tally`` and ``keys``, splitting large nodes first."""
        rows = members.start // len(self.cuts)
        weights = members.draws
        tags = np.where(weights > MAX_DRAWS, weights >> 4 | 16, weights)
        trees = _PartialTrees(tally, growth)
        roots = _Frontier(
            np.arange(len(keys)),
            keys,
            np.full(len(keys), depth),
            tally,
            members.node.argsort(stable=True),
        )
        can_split = growth.may_split(depth, tally)
        is_large = tally[:, 0] > N_BINS
        small_nodes = [roots.where(can_split & ~is_large)]
        if (can_split & is_large).any():
            roots = roots.where(can_split & is_large)
            small_nodes += trees.extend(
                roots, _HistogramSplitter(self, rows, tags, tally.max())
            )
        frontier = _Frontier.joined(small_nodes)
        if len(frontier.members):
            splitter = _SortSplitter(
                self, rows.take(frontier.members), tags.take(frontier.members)
            )
            trees.extend(
                frontier._replace(
                    members=np.arange(len(frontier.members)) * len(self.cuts)
                ),
                splitter,
            )
        return trees.nodes(depth)


class _HistogramSplitter:
    """Finds splits for nodes with more than ``N_BINS`` rows using histograms. Members are indices into ``rows``."""

    min_rows, at_once = N_BINS + 1, _COUNTED_AT_ONCE

    def __init__(
        self, builder: TreeBuilder, rows: np.ndarray, tags: np.ndarray, max_count: int
    ):
        self._grower = builder
        self._rows = rows
        self._bins = builder.bins.take(rows, axis=1)
        self.n_features = len(self._bins)
        self._is_packed = max_count < 1 << _COUNT_BITS
        weights = (
            (_TALLIES << _COUNT_SHIFTS[:, None]).sum(axis=0, keepdims=True)
            if self._is_packed
            else _TALLIES
        )
        self._weights = weights.take(tags, axis=1)

    def _tallies_up_to(
        self, members: np.ndarray, sizes: np.ndarray, bins: np.ndarray
    ) -> np.ndarray:
        """Return cumulative histograms of row counts and class weights, each indexed by ``bins`` row, node and bin."""
        offsets = (N_BINS * np.arange(len(sizes))).repeat(sizes)
        weights = self._weights.take(members, axis=1)
        histograms = np.zeros((len(weights), len(bins), len(sizes), N_BINS), np.int64)
        for stat, candidate in np.ndindex(histograms.shape[:2]):
            np.add.at(
                histograms[stat, candidate].ravel(),
                offsets + bins[candidate],
                weights[stat],
            )
        histograms.cumsum(axis=3, out=histograms)
        if not self._is_packed:
            return histograms
        unpacked = np.empty((3, *histograms.shape[1:]), np.int32)
        for counts, shift in zip(unpacked, _COUNT_SHIFTS):
            np.right_shift(histograms[0], shift, out=counts, casting="unsafe")
        unpacked &= (1 << _COUNT_BITS) - 1
        return unpacked

    def best_cuts(
        self, frontier: _Frontier, features: np.ndarray, growth: TreeParams
    ) -> _BestSplits:
        """Find each node's best split among the candidates in its column of ``features``."""
        builder = self._grower
        members = frontier.members
        sizes = frontier.tally[:, 0].astype(np.int64)
        bins = np.array(
            [
                self._bins.take(offsets.repeat(sizes) + members)
                for offsets in features * len(self._rows)
            ]
        )
        left = self._tallies_up_to(members, sizes, bins)
        grids = []
        probe_bin = bins.take(sizes.cumsum() - 1, axis=1)
        candidates = np.arange(len(features))[:, None]
        nodes = np.arange(len(sizes))
        needs_rebin = (
            left[0, candidates, nodes, probe_bin] == sizes
        ) & builder.is_mixed[features, probe_bin]
        needs_rebin &= (left[0, candidates, nodes, probe_bin - 1] == 0) | (
            probe_bin == 0
        )
        for candidate in needs_rebin.any(axis=1).nonzero()[0]:
            (node_idx,), (sample_idx,) = (
                needs_rebin[candidate].nonzero(),
                needs_rebin[candidate].repeat(sizes).nonzero(),
            )
            grid, grid_bins = self._on_grids(
                members[sample_idx], sizes[node_idx], features[candidate, node_idx]
            )
            left[:, candidate, node_idx] = self._tallies_up_to(
                members[sample_idx], sizes[node_idx], grid_bins[None]
            )[:, 0]
            bins[candidate, sample_idx] = grid_bins
            grids.append((candidate, node_idx, grid))

        right = frontier.tally.T[:, None, :, None] - left
        cost = growth.cut_cost(left[1:], right[1:])
        cost += _FORBIDDEN * (np.minimum(left[0], right[0]) < max(growth.min_leaf, 1))
        best = cost.argmin(axis=2)
        cost = cost[candidates, nodes, best]
        left = left[:, candidates, nodes, best]
        thresholds = builder.cuts[features, best]
        for candidate, node_idx, grid in grids:
            thresholds[candidate, node_idx] = grid.cuts(best[candidate, node_idx])
        candidate = np.where(cost == cost.min(axis=0), left[0], sizes).argmin(axis=0)
        split_bins = np.where(candidates == candidate, best, N_BINS - 1).astype(
            np.uint8
        )
        return _BestSplits(
            np.where(
                cost[candidate, nodes] < _FORBIDDEN, features[candidate, nodes], LEAF
            ),
            thresholds[candidate, nodes],
            left[:, candidate, nodes].T,
            (bins > split_bins.repeat(sizes, axis=1)).any(axis=0),
        )

    def _on_grids(
        self, members: np.ndarray, sizes: np.ndarray, feature: np.ndarray
    ) -> tuple[RangeGrid, np.ndarray]:
        """Return a grid over each node's value range for its ``feature``, and the grid bin of each sample."""
        node = np.arange(len(sizes)).repeat(sizes)
        starts = sizes.cumsum() - sizes
        values = self._grower.values(
            feature[node], self._grower.ranks[self._rows[members], feature[node]]
        )
        grid = RangeGrid.over(
            np.minimum.reduceat(values, starts), np.maximum.reduceat(values, starts)
        )
        return grid, grid.take(node).bins(values)


class _SortSplitter:
    """Finds splits for small nodes by sorting. Members are flat row offsets into a copy of the ranks of ``rows``.

    Each sample's node, rank and tag are packed into one integer, so a single sort orders the rows of many nodes.
    """

    min_rows, at_once = 0, _SORTED_AT_ONCE

    def __init__(self, builder: TreeBuilder, rows: np.ndarray, tags: np.ndarray):
        self._grower = builder
        self.n_features = len(builder.cuts)
        self._node_shift = _MARK_BITS + len(builder.ranks).bit_length()
        dtype = np.uint32 if self._node_shift + _NODE_BITS <= 32 else np.uint64
        self._marked = builder.ranks.take(rows, axis=0).astype(dtype, copy=False)
        self._marked <<= _MARK_BITS
        self._marked |= tags[:, None]

    def best_cuts(
        self, frontier: _Frontier, features: np.ndarray, growth: TreeParams
    ) -> _BestSplits:
        """Find each node's best split among the candidates in its column of ``features``."""
        tally = frontier.tally
        members = frontier.members
        sizes = frontier.tally[:, 0].astype(np.int64)
        nodes = np.arange(len(sizes))
        starts = sizes.cumsum() - sizes
        packed = self._marked.take(features.repeat(sizes, axis=1) + members)
        packed |= (
            ((nodes & (1 << _NODE_BITS) - 1) << self._node_shift)
            .astype(packed.dtype)
            .repeat(sizes)
        )
        for start, end in pairwise(
            [*starts[:: 1 << _NODE_BITS].tolist(), len(members)]
        ):
            packed[:, start:end].sort()

        # Compute the cost of splitting after each row. In a small node, each class's total weight fits in 16 bits.
        totals = (tally[:, 1] | tally[:, 2] << 16).astype(np.int32, copy=False)
        left = (
            ((packed & MAX_DRAWS) << (packed & 16))
            .astype(np.uint32, copy=False)
            .view(np.int32)
        )
        left[:, starts[1:]] -= totals[:-1]
        right = totals.repeat(sizes) - left.cumsum(axis=1, dtype=np.int32, out=left)
        cost = growth.cut_cost(
            (left & 0xFFFF, left >> 16), (right & 0xFFFF, right >> 16)
        )
        cost[:, :-1] += _FORBIDDEN * (packed[:, :-1] ^ packed[:, 1:] < 1 << _MARK_BITS)
        min_cost = cost.min(axis=0)
        min_leaf = max(growth.min_leaf, 1)
        min_cost[starts + np.arange(-min_leaf, min_leaf - 1)[:, None]] = _FORBIDDEN

        best_cost = np.minimum.reduceat(min_cost, starts)
        (ties,) = (min_cost == best_cost.repeat(sizes)).nonzero()
        split_idx = ties.take(ties.searchsorted(starts))
        candidate = cost.take(split_idx, axis=1).argmin(axis=0)
        flat_idx = candidate * len(members) + split_idx
        feature = features[candidate, nodes]
        adjacent = (
            packed.take([flat_idx, flat_idx + 1], mode="clip")
            & (1 << self._node_shift) - 1
        )
        (lower, upper), weights = self._grower.values(
            feature, np.int64(adjacent >> _MARK_BITS)
        ), left.take(flat_idx)
        midpoint = lower / 2 + upper / 2
        return _BestSplits(
            np.where(best_cost < _FORBIDDEN / 2, feature, LEAF),
            np.where((lower <= midpoint) & (midpoint < upper), midpoint, lower),
            np.array(
                [split_idx - starts + 1, weights & 0xFFFF, weights >> 16], tally.dtype
            ).T,
            self._marked.take(feature.repeat(sizes) + members)
            > adjacent[0].repeat(sizes),
        )
