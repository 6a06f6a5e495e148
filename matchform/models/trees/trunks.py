"""Train decision trees on a table of any size in two stages (based on Panda et al., 2009).

A *top tree* consists of the root and all nodes too large for a single task. These are split level by level using counts
aggregated by Spark, in passes shared by all trees. The leaves of a top tree are *cells*, whose rows are shuffled to a
task that builds the *subtrees* below them. Each tree has its own bootstrap and feature sampling from the root down, and
both stages evaluate the same candidate splits, so the result does not depend on where the top trees end.

Cells from many trees often satisfy the same selective split predicate. They share tasks, and the matching rows are sent
to each task only once. In larger tables, overlapping cells share the task of a *region* a few times their size. Overlap
decreases as the table grows, so tasks run in *waves*, with only one wave's rows in the shuffle at a time.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from matchform.models.training import Batch, TrainingSet, iter_batches
from matchform.models.trees.branches import TreeBuilder, NodeSamples
from matchform.models.trees.cuts import N_BINS, QuantileBins
from matchform.models.trees.histograms import (
    FEW_TREES,
    TreeSpec,
    TreeSpecs,
    find_best_splits,
)
from matchform.models.trees.nodes import (
    LEAF,
    MAX_DRAWS,
    BinnedColumns,
    Level,
    Nodes,
    DecisionPaths,
    child_keys,
    compute_child_counts,
)
from matchform.models.trees.regions import NO_CELL, assign_cell_regions
from matchform.session import (
    Setting,
    freeing_shuffles,
    materialize,
    parallelism,
    task_count,
)

_log = logging.getLogger(__name__)

CELL_ROWS = Setting("spark.matchform.treeCellRows", 250_000)
# Cells may exceed CELL_ROWS to stay within this count, which bounds the size of the top trees sent to each task.
MAX_CELLS = 1_000_000
WAVE_ROWS = Setting("spark.matchform.treeWaveRows", 200_000_000)
CELLS_PER_REGION = 4
NO_TASK = -1
ROUTED_ROWS_SCHEMA = "cell int, rows binary"
_BUILD_BATCH_SIZE = 30_000
# Work budgets in (tree, row) pairs: the base budget per task, and the allowance per input row that can raise it.
_WORK_PER_TASK = 1_000_000
_WORK_PER_ROW = 16
# Trees grouped together to form regions, sample rows per region, and the largest table (in regions) that uses them.
_REGION_TREES = 512
_REGION_SAMPLE = 1_024
_MAX_REGIONS = 32
_ROUTED_PAIRS = 16_000_000
# Small ensembles replicate each row only a few times anyway, so they use more, smaller cells and regions.
_FEW_TREES_MAX_REGIONS = 128
_FEW_TREES_CELL_ROWS = 80_000
# Up to this many trees, large regions save too little row replication to justify their memory use.
_NARROW_REGION_TREES = 32
# A node's most selective predicate: of all splits on its path from the root, the one matching the fewest table rows.
_SPLIT_PREDICATE_DTYPE = np.dtype(
    [
        ("feature", np.int16),
        ("is_above", bool),
        ("threshold", float),
        ("n_rows", np.int64),
    ]
)


class Subtrees(NamedTuple):
    """Subtrees rooted at ``cells`` that share the same depth, growth parameters and held-out fold."""

    cells: np.ndarray
    nodes: Nodes


@dataclass(frozen=True)
class TopTrees:
    """The top levels of several trees. Each node's ``tally`` is extended with its held-out row count per class.

    ``visit_of`` maps each cell to its task. The first tasks correspond one-to-one to the split predicates in ``sides``.
    ``visit_rows`` holds the estimated number of training rows per task.
    """

    features: Sequence[str]
    trees: TreeSpecs
    nodes: Nodes
    tree_of: np.ndarray
    keys: np.ndarray
    visit_of: np.ndarray
    sides: np.ndarray
    visit_rows: np.ndarray

    @cached_property
    def ids(self) -> np.ndarray:
        return self.nodes.ids()

    @cached_property
    def parents(self) -> np.ndarray:
        return self.nodes.parents()

    @property
    def row_type(self) -> np.dtype:
        return np.dtype(
            [
                ("id", "i8"),
                ("fold", "i4"),
                ("label", "i4"),
                ("x", "f8", (len(self.features),)),
            ]
        )

    @property
    def n_rows(self) -> int:
        """Approximate number of rows the trees were trained on."""
        return max(int(self.nodes.tally[0, 1:].sum()), 1)

    def tree_above(self, subtrees: Subtrees) -> TreeSpec:
        return self.trees.each[self.tree_of[subtrees.cells[0]]]

    def alike(self, cells: np.ndarray) -> Iterator[np.ndarray]:
        """Group ``cells`` into small batches whose subtrees can be built together."""
        tree_ids = self.tree_of[cells]
        group_keys = zip(
            self.trees.growth_of[tree_ids],
            self.trees.held_out[tree_ids],
            self.nodes.depth[cells],
        )
        for _, group in groupby(sorted(zip(group_keys, cells)), lambda pair: pair[0]):
            group = np.array([cell for _, cell in group])
            batch_ids = (
                np.maximum(
                    self.nodes.tally[group, 0], _BUILD_BATCH_SIZE // 100
                ).cumsum()
                // _BUILD_BATCH_SIZE
            )
            yield from np.split(group, np.flatnonzero(np.diff(batch_ids)) + 1)

    def bare_ends(self) -> list[Subtrees]:
        """Return the leaves with no assigned task (e.g. those with many duplicate rows) as single-node subtrees."""
        leaves = np.flatnonzero(
            (self.nodes.feature == LEAF) & (self.visit_of == NO_TASK)
        )
        return [
            Subtrees(
                group,
                Nodes.from_levels(
                    [Level.of_leaves(self.nodes.tally[group, :3])],
                    self.nodes.depth[group[0]],
                ),
            )
            for group in self.alike(leaves)
        ]

    def members(
        self, cells: np.ndarray, x: np.ndarray | BinnedColumns
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of indices into ``cells`` and ``x``, pairing each cell with the rows it contains."""
        rows_by_cell = dict(DecisionPaths(self.nodes, cells).follow_all(x))
        empty = np.empty(0, np.int64)
        rows = [rows_by_cell.get(cell, empty) for cell in cells.tolist()]
        return np.repeat(np.arange(len(cells)), list(map(len, rows))), np.concatenate(
            rows
        )

    def _routes(
        self, x: np.ndarray, wave: range, quantiles: QuantileBins | None
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each task in the wave with the indices of the rows it needs, possibly in several chunks."""
        for task_id in wave[: max(len(self.sides) - wave.start, 0)]:
            feature, is_above, threshold, _ = self.sides[task_id]
            yield task_id, np.flatnonzero((x[:, feature] > threshold) == is_above)
        if not (tasks := range(max(len(self.sides), wave.start), wave.stop)):
            return
        paths = DecisionPaths(
            self.nodes,
            np.flatnonzero(
                (self.visit_of >= tasks.start) & (self.visit_of < tasks.stop)
            ),
        )
        chunk_size = _ROUTED_PAIRS // len(tasks) + 1
        for offset in range(0, len(x), chunk_size):
            chunk = x[offset : offset + chunk_size]
            is_needed = np.zeros((len(tasks), len(chunk)), bool)
            columns = (
                BinnedColumns(chunk, quantiles.bins(chunk), quantiles.cuts)
                if quantiles
                else chunk
            )
            for cell, rows in paths.follow_all(columns):
                is_needed[self.visit_of[cell] - tasks.start][rows] = True
            for task_id, row_mask in zip(tasks, is_needed):
                yield task_id, offset + np.flatnonzero(row_mask)

    def parcels(
        self, batch: Batch, wave: range, quantiles: QuantileBins | None = None
    ) -> Iterator[pa.RecordBatch]:
        """Yield a wave's shuffle records, each with a task ID (``cell``) and rows serialized as one binary value."""
        rows = np.rec.fromarrays(
            [batch.ids, batch.folds, batch.labels, batch.x], self.row_type
        )
        rows = np.asarray(rows).view(np.uint8).reshape(len(rows), rows.itemsize)
        for task_id, idx in self._routes(np.asfortranarray(batch.x), wave, quantiles):
            if len(idx):
                yield pa.record_batch(
                    {
                        "cell": pa.array([task_id], pa.int32()),
                        "rows": [rows.take(idx, 0).tobytes()],
                    }
                )

    def unpack(self, batches: Iterable[pa.RecordBatch]) -> Batch:
        """Deserialize shuffle records into a single batch, with ``x`` in column-major order."""
        parts = [
            np.frombuffer(blob.as_buffer(), self.row_type)
            for batch in batches
            for blob in batch["rows"]
        ]
        ids, folds, labels = (
            np.concatenate([part[name] for part in parts])
            for name in ("id", "fold", "label")
        )
        x = np.concatenate(
            [part["x"] for part in parts],
            out=np.empty((len(ids), len(self.features)), order="F"),
        )
        return Batch(ids, folds, labels, np.zeros(len(ids)), x)


def _split_level(
    training: TrainingSet,
    quantiles: QuantileBins,
    trees: TreeSpecs,
    levels: Sequence[Level],
    frontier: np.ndarray,
    node_info: tuple,
) -> np.ndarray:
    """Set the best splits on the last level's ``frontier`` nodes and return left-child counts for the whole level."""
    (tree_ids, keys), level, nodes = node_info, levels[-1], Nodes.from_levels(levels)
    left_counts = np.zeros_like(level.tally)
    offset = len(nodes.depth) - len(level.tally)
    for attempt in range(2):
        unsplit = frontier[level.feature[frontier] == LEAF]
        candidates = []
        for growth_idx, growth in enumerate(trees.growths):
            group = unsplit[trees.growth_of[tree_ids[unsplit]] == growth_idx]
            features = growth.offers(keys[group], len(training.features))[attempt]
            candidates.append((np.repeat(group, len(features)), features.T.ravel()))
        node, feature = map(np.concatenate, zip(*candidates))
        if not len(node):
            break
        order = node.argsort(kind="stable")
        node, feature = node[order], feature[order]
        splits = find_best_splits(
            training, quantiles, trees, nodes, (tree_ids[node], offset + node, feature)
        )
        ranking = np.lexsort((splits.left_tally[:, 0], splits.cost, node))
        best = ranking[np.unique(node[ranking], return_index=True)[1]]
        best = best[np.isfinite(splits.cost[best])]
        level.feature[node[best]], level.threshold[node[best]] = (
            feature[best],
            splits.threshold[best],
        )
        left_counts[node[best]] = splits.left_tally[best]
    return left_counts


def _child_predicates(
    quantiles: QuantileBins, level: Level, predicates: np.ndarray
) -> np.ndarray:
    is_split = level.feature != LEAF
    feature = level.feature[is_split]
    threshold = level.threshold[is_split]
    n_rows = quantiles.most_rows_beside(feature, threshold).ravel()
    current = np.rec.fromarrays(
        [feature.repeat(2), np.arange(len(n_rows)) % 2, threshold.repeat(2), n_rows],
        _SPLIT_PREDICATE_DTYPE,
    )
    inherited = predicates[is_split].repeat(2)
    return np.where(n_rows < inherited["n_rows"], current, inherited)


def _assign_tasks_by_predicate(
    trees: TreeSpecs,
    tree_ids: np.ndarray,
    work: np.ndarray,
    predicates: np.ndarray,
    n_cores: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the task ID of each cell and the predicate that selects each task's input rows."""
    task_ids = np.empty(len(work), np.int32)
    least_selective = []
    task_budget = max(
        _WORK_PER_TASK, _WORK_PER_ROW * predicates["n_rows"].max(initial=0)
    )
    task_budget = min(task_budget, work.sum() // (2 * n_cores) + 1)
    order = np.lexsort(
        (predicates["n_rows"], trees.held_out[tree_ids], trees.growth_of[tree_ids])
    )
    directions = 2 * predicates["feature"][order] + predicates["is_above"][order]
    for direction in np.unique(directions):
        group = order[directions == direction]
        for cells in np.split(
            group, np.flatnonzero(np.diff(work[group].cumsum() // task_budget)) + 1
        ):
            task_ids[cells] = len(least_selective)
            least_selective.append(cells[predicates["n_rows"][cells].argmax()])
    return task_ids, predicates[least_selective]


def _assign_tasks_by_region(
    training: TrainingSet,
    nodes: Nodes,
    tree_ids: np.ndarray,
    cells: np.ndarray,
    region_rows: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the task ID of each cell and the estimated number of input rows per task."""
    task_ids = np.argsort(np.argsort(tree_ids[cells], kind="stable"))
    sizes = nodes.tally[cells, 1:].sum(axis=1)
    max_regions = _FEW_TREES_MAX_REGIONS if nodes.n_trees <= FEW_TREES else _MAX_REGIONS
    if (
        sizes.sum() > 2 * training.n_rows
        and training.n_rows <= max_regions * region_rows
    ):
        sample = training.sample(
            _REGION_SAMPLE * training.n_rows // region_rows
        ).toArrow()
        x = Batch.of(sample, training.features).x
        groups = tree_ids[cells] // _REGION_TREES
        n_tasks = 0
        for group in np.unique(groups):
            cell_idx, positions = np.flatnonzero(groups == group), np.full(
                len(tree_ids), NO_CELL, np.int32
            )
            positions[cells[cell_idx]] = np.arange(len(cell_idx))
            trees, tree_idx = np.unique(tree_ids[cells[cell_idx]], return_inverse=True)
            sample_cells = np.vstack(
                [positions[nodes.leaves(x, [tree])] for tree in trees]
            )
            regions = assign_cell_regions(
                sample_cells, tree_idx, len(x) * region_rows // training.n_rows
            )
            for members in np.split(
                cell_idx[np.argsort(regions, kind="stable")],
                np.bincount(regions).cumsum()[:-1],
            ):
                task_offsets = (nodes.tally[cells[members], 0].cumsum() - 1) // (
                    _WORK_PER_ROW * region_rows
                )
                task_ids[members], n_tasks = (
                    n_tasks + task_offsets,
                    n_tasks + task_offsets[-1] + 1,
                )
    return task_ids, np.minimum(np.bincount(task_ids, sizes), region_rows).astype(
        np.int64
    )


def build_top_trees(
    training: TrainingSet, quantiles: QuantileBins, specs: Sequence[TreeSpec]
) -> TopTrees:
    """Split nodes until each fits in a task and, unless the table is tiny, no task receives most of its rows."""
    trees = TreeSpecs(specs)
    n_rows = training.n_rows
    cell_rows = CELL_ROWS.of(training.spark)
    if len(specs) <= FEW_TREES:
        cell_rows = min(cell_rows, _FEW_TREES_CELL_ROWS)
    cell_rows = max(cell_rows, 2 * n_rows * len(specs) // MAX_CELLS)
    predicate_limit = min(cell_rows, max(3 * n_rows // 4, N_BINS))
    node_limit = min(cell_rows, n_rows // 16)
    held_out_counts = np.vstack([training.counts, [0, 0]])[trees.held_out]
    levels = [
        Level.of_leaves(
            np.column_stack([_compute_root_counts(training, trees), held_out_counts])
        )
    ]
    node_info = [
        (
            np.arange(len(specs)),
            trees.keys,
            np.array([(0, False, np.inf, n_rows)] * len(specs), _SPLIT_PREDICATE_DTYPE),
        )
    ]

    def fits_in_task(counts: np.ndarray, predicates: np.ndarray) -> np.ndarray:
        return (
            (predicates["n_rows"] <= predicate_limit)
            | (counts[:, 1:].sum(axis=1) <= node_limit)
            | (counts[:, 0] <= N_BINS)
        )

    while True:
        level, (tree_ids, keys, predicates) = levels[-1], node_info[-1]
        may_split = np.array(
            [growth.may_split(len(levels) - 1, level.tally) for growth in trees.growths]
        )
        may_split = may_split[trees.growth_of[tree_ids], np.arange(len(tree_ids))]
        frontier = np.flatnonzero(may_split & ~fits_in_task(level.tally, predicates))
        if not len(frontier):
            break
        _log.info(
            "splitting %d large nodes at depth %d", len(frontier), len(levels) - 1
        )
        left_counts = _split_level(
            training, quantiles, trees, levels, frontier, (tree_ids, keys)
        )
        is_split = level.feature != LEAF
        levels.append(
            Level.of_leaves(
                compute_child_counts(level.tally[is_split], left_counts[is_split])
            )
        )
        node_info.append(
            (
                tree_ids[is_split].repeat(2),
                child_keys(keys[is_split]),
                _child_predicates(quantiles, level, predicates),
            )
        )

    nodes, (tree_ids, keys, predicates) = Nodes.from_levels(levels), map(
        np.concatenate, zip(*node_info)
    )
    cells = np.flatnonzero(fits_in_task(nodes.tally, predicates))
    task_ids = np.full(len(keys), NO_TASK, np.int32)
    by_predicate = cells[predicates["n_rows"][cells] <= predicate_limit]
    by_region = cells[predicates["n_rows"][cells] > predicate_limit]
    cells_per_region = (
        CELLS_PER_REGION // 2
        if len(specs) <= _NARROW_REGION_TREES
        else CELLS_PER_REGION
    )
    n_cores = parallelism(training.spark)
    region_rows = min(cells_per_region * cell_rows, n_rows // 2 + 1)
    task_ids[by_predicate], task_predicates = _assign_tasks_by_predicate(
        trees,
        tree_ids[by_predicate],
        nodes.tally[by_predicate, 0],
        predicates[by_predicate],
        n_cores,
    )
    region_task_ids, sizes = _assign_tasks_by_region(
        training, nodes, tree_ids, by_region, region_rows
    )
    task_ids[by_region] = len(task_predicates) + region_task_ids
    return TopTrees(
        training.features,
        trees,
        nodes,
        tree_ids,
        keys,
        task_ids,
        task_predicates,
        np.append(task_predicates["n_rows"], sizes),
    )


def _compute_root_counts(training: TrainingSet, trees: TreeSpecs) -> np.ndarray:
    """Count each tree's sampled rows and draws per class. Trees that share a bootstrap sample are counted once."""
    samples = {}
    for i, tree in enumerate(trees.each):
        samples.setdefault((tree.seed, tree.number, tree.bootstrap), (len(samples), i))
    tree_ids = [i for _, i in samples.values()]
    n_groups = 2 * training.n_folds

    def count_batch(batch: Batch) -> np.ndarray:
        draws = np.arange(MAX_DRAWS + 1)
        offsets = (2 * batch.folds + batch.labels).astype(np.int64) * len(draws)
        n_bins = n_groups * len(draws)
        counts = np.array(
            [
                np.bincount(offsets + trees.draws_of(i, batch.ids), minlength=n_bins)
                for i in tree_ids
            ]
        )
        return np.einsum(
            "tgd,kd->tkg",
            counts.reshape(len(tree_ids), n_groups, -1),
            [draws > 0, draws],
        )

    if any(tree.bootstrap for tree in trees.each):
        counts = (
            training.total(count_batch).astype(np.int64).reshape(len(samples), 2, -1, 2)
        )
    else:
        counts = np.broadcast_to(
            training.counts, (len(samples), 2, training.n_folds, 2)
        )
    counts = counts[
        [samples[tree.seed, tree.number, tree.bootstrap][0] for tree in trees.each]
    ]
    is_train_fold = np.arange(training.n_folds) != trees.held_out[:, None]
    rows, draws = np.einsum("tkfc,tf->ktc", counts, is_train_fold)
    return np.column_stack([rows.sum(axis=1), draws])


def _build_subtrees(
    top_trees: TopTrees, quantiles: QuantileBins, task_id: int, batch: Batch
) -> Iterator[Subtrees]:
    builder = TreeBuilder(batch.x, quantiles)
    columns = BinnedColumns(batch.x, builder.bins.T, quantiles.cuts)
    for cells in top_trees.alike(np.flatnonzero(top_trees.visit_of == task_id)):
        tree = top_trees.trees.each[top_trees.tree_of[cells[0]]]
        cell, row = top_trees.members(cells, columns)
        draws = top_trees.trees.draws(
            top_trees.tree_of[cells][cell], batch.ids[row]
        ) * (batch.folds[row] != tree.held_out)
        in_bag = np.flatnonzero(draws)
        cell, row = cell[in_bag], row[in_bag]
        samples = NodeSamples(
            cell,
            row * batch.x.shape[1],
            (draws[in_bag] << 4 * batch.labels[row]).astype(np.uint8),
        )
        counts = top_trees.nodes.tally[cells, :3].astype(np.int32)
        depth = int(top_trees.nodes.depth[cells[0]])
        yield Subtrees(
            cells,
            builder.grow(samples, counts, top_trees.keys[cells], tree.growth, depth),
        )


def chunk_by_size(sizes: np.ndarray, limit: int) -> list[range]:
    """Split ``sizes`` into one or more index ranges, each totalling less than ``limit`` excluding its first item."""
    boundaries = np.flatnonzero(np.diff(sizes.cumsum() // limit)) + 1
    return [
        range(*bounds) for bounds in pairwise([0, *boundaries.tolist(), len(sizes)])
    ]


def run_in_waves(
    spark: SparkSession, waves: Sequence[range], run_wave: Callable[[range], DataFrame]
) -> DataFrame:
    """Union the results of ``run_wave`` for all waves, materializing each wave before starting the next."""
    if len(waves) == 1:
        return run_wave(waves[0])
    with freeing_shuffles(spark):
        return reduce(DataFrame.union, (materialize(run_wave(wave)) for wave in waves))


SubtreeVisitor = Callable[[Batch, Iterable[Subtrees]], pa.Table]


def map_subtrees(
    training: TrainingSet,
    quantiles: QuantileBins,
    top_trees: TopTrees,
    visitor: SubtreeVisitor,
    schema: str,
) -> DataFrame:
    """Shuffle the training rows to their tasks and call ``visitor`` with each task's rows and the subtrees it builds."""

    def run_task(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        rows = top_trees.unpack(batches)
        yield from visitor(
            rows, _build_subtrees(top_trees, quantiles, key[0].as_py(), rows)
        ).to_batches()

    def run_wave(wave: range) -> DataFrame:
        def route_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in iter_batches(
                batches, top_trees.features, top_trees.trees.routed_rows
            ):
                yield from top_trees.parcels(
                    batch,
                    wave,
                    quantiles if top_trees.nodes.n_trees > FEW_TREES else None,
                )

        work = int(
            top_trees.nodes.tally[
                (top_trees.visit_of >= wave.start) & (top_trees.visit_of < wave.stop),
                1:,
            ].sum()
        )
        n_partitions = min(
            task_count(training.spark, work, 1, 4 * _WORK_PER_TASK), len(wave)
        )
        routed_df = training.rows.mapInArrow(
            route_rows, ROUTED_ROWS_SCHEMA
        ).repartitionById(max(n_partitions, 1), "cell")
        return routed_df.groupBy("cell").applyInArrow(run_task, schema)

    waves = chunk_by_size(
        top_trees.visit_rows, max(WAVE_ROWS.of(training.spark), training.n_rows)
    )
    return run_in_waves(training.spark, waves, run_wave)


def map_subtrees_and_leaves(
    training: TrainingSet,
    quantiles: QuantileBins,
    top_trees: TopTrees,
    visitor: SubtreeVisitor,
    schema: str,
) -> DataFrame:
    """Like ``map_subtrees``, but also visit leaves with no task. Their size is unbounded, so they skip the shuffle."""
    subtrees_df = map_subtrees(training, quantiles, top_trees, visitor, schema)
    leaves = top_trees.bare_ends()

    def visit_leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_batches(batches, top_trees.features):
            yield from visitor(batch, leaves).to_batches()

    return (
        subtrees_df.union(training.rows.mapInArrow(visit_leaves, schema))
        if leaves
        else subtrees_df
    )
