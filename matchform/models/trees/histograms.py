"""Find the best splits for large nodes from class histograms that Spark aggregates over all rows.

A *query* is a (node, feature) pair. One pass over the table evaluates any number of queries, for any number of trees.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from matchform.functions.hashing import DEFAULT_SEED, splitmix64
from matchform.models.training import (
    NO_FOLD,
    Batch,
    TrainingSet,
    from_bytes,
    iter_batches,
    serialize_arrays,
)
from matchform.models.trees.cuts import BIN_BITS, N_BINS, QuantileBins, RangeGrid
from matchform.models.trees.nodes import (
    BinnedColumns,
    TreeParams,
    Nodes,
    DecisionPaths,
    bootstrap_draws,
)
from matchform.session import task_count

FEW_TREES = 128
# Rows per batch routed through the top trees. Large forests need larger batches to amortize the per-node overhead.
_FEW_TREES_ROUTED_ROWS = 100_000
_ROUTED_ROWS = 260_000
_HASH_CHUNK_SIZE = 16_000
_QUERIES_PER_GROUP = 256
# Each accumulator packs the bootstrap draw count into this many low bits and the row count into the high bits.
_DRAW_BITS = 32


class TreeSpec(NamedTuple):
    """Training settings for one tree. ``seed`` and ``number`` determine its feature sampling and bootstrap, if any."""

    growth: TreeParams
    seed: int = DEFAULT_SEED
    number: int = 0
    held_out: int = NO_FOLD
    bootstrap: bool = False


@dataclass(frozen=True)
class TreeSpecs:
    """Training settings for multiple trees, exposed as arrays."""

    each: Sequence[TreeSpec]

    @cached_property
    def growths(self) -> list[TreeParams]:
        return list(dict.fromkeys(tree.growth for tree in self.each))

    @cached_property
    def growth_of(self) -> np.ndarray:
        index_by_params = {params: i for i, params in enumerate(self.growths)}
        return np.array([index_by_params[tree.growth] for tree in self.each])

    @cached_property
    def keys(self) -> np.ndarray:
        seeds, tree_numbers = (
            np.array([(tree.seed, tree.number) for tree in self.each])
            .astype(np.uint64)
            .T
        )
        return splitmix64(splitmix64(seeds + 1) + tree_numbers)

    @cached_property
    def held_out(self) -> np.ndarray:
        return np.array([tree.held_out for tree in self.each])

    @cached_property
    def _bootstrap(self) -> np.ndarray:
        return np.array([tree.bootstrap for tree in self.each])

    def draws(self, trees: np.ndarray, row_ids: np.ndarray) -> np.ndarray:
        """Return the draw count for each (tree, row) pair, without accounting for held-out folds."""
        return np.where(
            self._bootstrap[trees], bootstrap_draws(self.keys[trees], row_ids), 1
        )

    def draws_of(self, tree: int, row_ids: np.ndarray) -> np.ndarray:
        """Return one tree's draw count for each row, hashing in chunks that fit the CPU cache."""
        draws = np.ones(len(row_ids), np.int8)
        if self._bootstrap[tree]:
            for start in range(0, len(draws), _HASH_CHUNK_SIZE):
                chunk = slice(start, start + _HASH_CHUNK_SIZE)
                draws[chunk] = bootstrap_draws(self.keys[tree], row_ids[chunk])
        return draws

    @property
    def routed_rows(self) -> int:
        return _FEW_TREES_ROUTED_ROWS if len(self.each) <= FEW_TREES else _ROUTED_ROWS


class SplitResults(NamedTuple):
    """Per query: the best split's cost (infinite if none is valid), threshold and left counts, and the value range.

    ``left_tally`` ends with the held-out row counts per class. A range spanning several bins may be reported as unbounded.
    """

    cost: np.ndarray
    threshold: np.ndarray
    left_tally: np.ndarray
    low: np.ndarray
    high: np.ndarray


def _serialize_histograms(
    queries: Sequence[int], sums: Sequence[np.ndarray], bounds: Sequence[tuple]
) -> bytes:
    """Serialize the non-empty bins, their counts, and the minima and negated maxima for queries in one group."""
    offsets, sums = np.array(queries) % _QUERIES_PER_GROUP, np.hstack(
        [hist.reshape(4, N_BINS) for hist in sums]
    )
    non_empty = np.flatnonzero(sums.any(axis=0))
    sums, bin_idx = sums.take(non_empty, axis=1), (
        offsets[:, None] * N_BINS + np.arange(N_BINS)
    ).take(non_empty)
    counts = np.vstack(
        [sums[0] + sums[1] >> _DRAW_BITS, sums & (1 << _DRAW_BITS) - 1]
    ).T
    minima = np.full((2, _QUERIES_PER_GROUP), np.inf)
    minima[:, offsets] = (np.array(bounds) * (1, -1)).T
    return serialize_arrays(
        [
            bin_idx.astype(np.uint16),
            counts.astype(np.min_scalar_type(counts.max())),
            minima,
        ]
    )


@dataclass(frozen=True)
class _HistogramPass:
    """A histogram aggregation for one level's queries, sorted by node. Uses ``grid`` bins if set, else quantile bins."""

    names: Sequence[str]
    quantiles: QuantileBins
    trees: TreeSpecs
    nodes: Nodes
    tree: np.ndarray
    node: np.ndarray
    feature: np.ndarray
    grid: RangeGrid | None

    def count(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nodes, starts, sizes = np.unique(
            self.node, return_index=True, return_counts=True
        )
        paths = DecisionPaths(self.nodes, nodes)
        queries_by_node = dict(zip(nodes.tolist(), map(range, starts, starts + sizes)))
        for batch in iter_batches(batches, self.names, self.trees.routed_rows):
            for group, hists in groupby(
                self._count(batch, paths, queries_by_node),
                lambda item: item[0] // _QUERIES_PER_GROUP,
            ):
                yield pa.record_batch(
                    {
                        "group": pa.array([group], pa.int32()),
                        "counted": [_serialize_histograms(*zip(*hists))],
                    }
                )

    def _count(
        self, batch: Batch, paths: DecisionPaths, queries_by_node: dict[int, range]
    ) -> Iterator[tuple[int, np.ndarray, tuple]]:
        """Yield each query with its class histograms (training, then held-out) and its lower and upper value bounds."""
        x = np.asfortranarray(batch.x)
        columns = (
            BinnedColumns(x)
            if self.grid
            else BinnedColumns(x, self.quantiles.bins(x), self.quantiles.cuts)
        )
        bins = None if self.grid else columns.bins.T
        class_offsets = batch.labels.astype(np.int16) << BIN_BITS
        for tree in paths.roots:
            draws = self.trees.draws_of(tree, batch.ids)
            offsets = class_offsets
            if self.trees.held_out[tree] != NO_FOLD:
                is_held_out = batch.folds == self.trees.held_out[tree]
                draws = draws * ~is_held_out + is_held_out
                offsets = class_offsets + np.int16(2 * N_BINS) * is_held_out
            for node, rows in paths.follow(columns, np.flatnonzero(draws > 0), tree):
                row_offsets = offsets.take(rows).astype(np.int64)
                weights = draws.take(rows) | np.int64(1 << _DRAW_BITS)
                for query in queries_by_node[node]:
                    feature = self.feature[query]
                    sums = np.zeros(4 * N_BINS, np.int64)
                    bounds = (-np.inf, np.inf)
                    row_bins = (
                        self.grid.take(query).bins(x[:, feature][rows])
                        if self.grid
                        else bins[feature].take(rows)
                    )
                    np.add.at(sums, row_offsets + row_bins, weights)
                    if np.count_nonzero(sums[:N_BINS] | sums[N_BINS : 2 * N_BINS]) < 2:
                        train_values = x[:, feature][
                            rows.compress(row_offsets < 2 * N_BINS)
                        ]
                        bounds = train_values.min(initial=np.inf), train_values.max(
                            initial=-np.inf
                        )
                    yield query, sums, bounds

    def decide(self, group: int, batches: Iterator[pa.RecordBatch]) -> SplitResults:
        counts = np.zeros((_QUERIES_PER_GROUP * N_BINS, 5), np.int64)
        minima = np.inf
        for payload in (value for batch in batches for value in batch["counted"]):
            bin_idx, partial_counts, partial_minima = from_bytes(payload.as_py())
            counts[bin_idx] += partial_counts
            minima = np.minimum(minima, partial_minima)
        queries = np.arange(len(self.node))[group * _QUERIES_PER_GROUP :][
            :_QUERIES_PER_GROUP
        ]
        left = counts.reshape(-1, N_BINS, 5)[: len(queries)].cumsum(axis=1)
        right = left[:, -1:] - left
        cost = np.empty((len(queries), N_BINS))
        params_ids = self.trees.growth_of[self.tree[queries]]
        for params_id in np.unique(params_ids):
            params, sides = self.trees.growths[params_id], [
                side[params_ids == params_id] for side in (left, right)
            ]
            is_valid = np.minimum(*(side[..., 0] for side in sides)) >= params.min_leaf
            split_costs = params.cut_cost(
                *((side[..., 1], side[..., 2]) for side in sides)
            )
            cost[params_ids == params_id] = np.where(is_valid, split_costs, np.inf)
        best_bins = cost.argmin(axis=1)
        idx = np.arange(len(queries))
        if self.grid:
            threshold = self.grid.take(queries).cuts(best_bins)
        else:
            threshold = np.array(
                [
                    self.quantiles.cuts[feature][i]
                    for feature, i in zip(self.feature[queries], best_bins)
                ]
            )
        return SplitResults(
            cost[idx, best_bins],
            threshold,
            left[idx, best_bins],
            minima[0, idx],
            -minima[1, idx],
        )

    def run(self, training: TrainingSet) -> SplitResults:
        def select_splits(
            key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            yield pa.record_batch(
                {
                    "group": [key[0]],
                    "answers": [serialize_arrays(self.decide(key[0].as_py(), batches))],
                }
            )

        n_tasks = task_count(
            training.spark, len(self.node), _QUERIES_PER_GROUP, 16 * _QUERIES_PER_GROUP
        )
        counts_df = training.rows.mapInArrow(
            self.count, "group int, counted binary"
        ).repartitionById(n_tasks, "group")
        splits = (
            counts_df.groupBy("group")
            .applyInArrow(select_splits, "group int, answers binary")
            .toArrow()
            .sort_by("group")
        )
        return SplitResults(
            *map(np.concatenate, zip(*map(from_bytes, splits["answers"].to_pylist())))
        )


def find_best_splits(
    training: TrainingSet,
    quantiles: QuantileBins,
    trees: TreeSpecs,
    nodes: Nodes,
    queries: Sequence[np.ndarray],
) -> SplitResults:
    """Find the best split per query. ``queries`` holds tree, node and feature arrays for one level, sorted by node.

    A second pass runs only for queries whose values differ but all fall into the same quantile bin.
    """
    results = _HistogramPass(
        training.features, quantiles, trees, nodes, *queries, None
    ).run(training)
    unresolved = np.flatnonzero(np.isinf(results.cost) & (results.low < results.high))
    cuts_and_bounds = (
        (quantiles.cuts[queries[2][i]], [results.low[i], results.high[i]])
        for i in unresolved
    )
    to_refine = unresolved[
        [np.ptp(cuts.searchsorted(bounds)) == 0 for cuts, bounds in cuts_and_bounds]
    ]
    if len(to_refine):
        grid = RangeGrid.over(results.low[to_refine], results.high[to_refine])
        refine_pass = _HistogramPass(
            training.features,
            quantiles,
            trees,
            nodes,
            *(array[to_refine] for array in queries),
            grid,
        )
        for field, refined in zip(results, refine_pass.run(training)):
            field[to_refine] = refined
    return results
