"""A fitted forest whose subtrees are stored in a DataFrame. A single tree is represented as a forest of one.

Scoring broadcasts the subtrees in size-bounded batches, with one pass per batch. If that would take more passes than
the number of copies a row needs to reach all its cells (top-tree leaves), the rows are shuffled in waves instead.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import asdict, dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    expr,
    length,
    lit,
    spark_partition_id,
    try_divide,
)

from matchform.functions.hashing import DEFAULT_SEED
from matchform.functions.literals import quoted
from matchform.models.training import (
    Batch,
    TrainingSet,
    as_matrix,
    from_bytes,
    iter_batches,
    serialize_arrays,
)
from matchform.models.trees.cuts import QuantileBins
from matchform.models.trees.grafts import CompactSubtrees
from matchform.models.trees.histograms import TreeSpec, TreeSpecs
from matchform.models.trees.nodes import LEAF, VOTE_SCALE, TreeParams, Nodes, to_votes
from matchform.models.trees.trunks import (
    NO_TASK,
    ROUTED_ROWS_SCHEMA,
    WAVE_ROWS,
    Subtrees,
    TopTrees,
    build_top_trees,
    run_in_waves,
    chunk_by_size,
    map_subtrees,
)
from matchform.operators.joins import cogroup_cells
from matchform.session import Setting, materialize, parallelism, create_small_df
from matchform.sources.stored import StoredTable

BATCH_BYTES = Setting("spark.matchform.treeBatchBytes", 32 << 20)
_SUBTREE_SCHEMA = "cell int, arrays binary"
_VOTE_COLUMNS = ("_votes", "_unseen_votes", "_n_unseen")
_VOTE_SCHEMA = ", ".join(f"{name} long" for name in _VOTE_COLUMNS)


def _deserialize_subtrees(
    subtree_table: pa.Table | pa.RecordBatch,
) -> Iterator[Subtrees]:
    for payload in subtree_table["arrays"]:
        cells, *nodes = from_bytes(payload.as_py())
        # Older saved forests store the full node arrays, with the feature array in place of the compact format's bitmask.
        yield Subtrees(
            cells,
            Nodes.from_compact(nodes) if nodes[1].dtype == np.uint8 else Nodes(*nodes),
        )


def split_gains(nodes: Nodes, params: TreeParams) -> np.ndarray:
    """Return the weighted impurity decrease of each node's split, or 0 for leaves."""
    cost = params.cost(nodes.tally[:, 1], nodes.tally[:, 2])
    internal = np.flatnonzero(nodes.feature != LEAF)
    gains = np.zeros(len(cost))
    gains[internal] = (
        cost[internal] - cost[nodes.left[internal]] - cost[nodes.left[internal] + 1]
    )
    return np.where(gains > 1e-14 * cost, gains, 0.0)


def _gain_by_feature(top_trees: TopTrees, nodes: Nodes) -> np.ndarray:
    gains = split_gains(nodes, top_trees.trees.growths[0])
    return np.bincount(
        nodes.feature.clip(min=0), gains, minlength=len(top_trees.features)
    )


def _nodes_to_table(
    top_trees: TopTrees, nodes: Nodes, node_ids: np.ndarray
) -> pa.Table:
    """Convert the nodes with a nonzero ID to a human-readable Arrow table."""
    idx = np.flatnonzero(node_ids)
    feature, (n_rows, n_class0, n_class1) = (
        nodes.feature[idx],
        nodes.tally[idx, :3].astype(np.int64).T,
    )
    return pa.table(
        {
            "node_id": pa.array(node_ids[idx], pa.int32()),
            "depth": pa.array(nodes.depth[idx], pa.int32()),
            "feature": pa.array(
                np.array(top_trees.features)[feature], pa.string(), mask=feature == LEAF
            ),
            "threshold": pa.array(nodes.threshold[idx], mask=feature == LEAF),
            "n_class0": n_class0,
            "n_class1": n_class1,
            "impurity": top_trees.trees.growths[0].cost(n_class0, n_class1).clip(min=0)
            / n_rows,
        }
    )


def _votes(
    top_trees: TopTrees, batch: Batch, subtree_groups: Iterable[Subtrees]
) -> pa.Table:
    """Sum the given subtrees' votes for each row, both overall and for its out-of-bag trees."""
    compact = CompactSubtrees.joined(
        CompactSubtrees.of(top_trees, subtrees) for subtrees in subtree_groups
    )
    return pa.table(
        [
            batch.ids,
            *compact.votes(top_trees, np.ascontiguousarray(batch.x), batch.ids),
        ],
        names=["id", *_VOTE_COLUMNS],
    )


def _broadcast_vote_sums(
    top_trees: TopTrees, subtrees_bc: Broadcast, *key_cols: Column
) -> Column:
    """Return a struct of vote sums for the broadcast subtrees. Out-of-bag sums are skipped without a key column."""
    n_features = len(top_trees.features)

    def sum_votes(*columns: pa.Array) -> pa.Array:
        row_ids = (column.to_numpy() for column in columns[n_features:])
        sums = CompactSubtrees(*subtrees_bc.value).votes(
            top_trees, as_matrix(columns[:n_features]), *row_ids
        )
        return pa.StructArray.from_arrays(list(sums), _VOTE_COLUMNS)

    # Mark the UDF as nondeterministic so that Spark does not re-evaluate it for a downstream filter.
    return arrow_udf(sum_votes, _VOTE_SCHEMA).asNondeterministic()(
        *top_trees.features, *key_cols
    )


@dataclass(frozen=True)
class Forest:
    """An ensemble of trees with the same hyperparameters. Rows to be scored need a unique integer in ``key``."""

    trunks: TopTrees
    branches: DataFrame
    key: str

    @classmethod
    def grow(
        cls,
        training: TrainingSet,
        trees: Sequence[TreeSpec],
        quantiles: QuantileBins | None = None,
        prune: Callable[[Nodes], Nodes] = lambda nodes: nodes,
    ) -> Forest:
        quantiles = quantiles or QuantileBins.fit(training)
        top_trees = build_top_trees(training, quantiles, trees)

        def serialize(_: Batch, subtrees: Iterable[Subtrees]) -> pa.Table:
            rows = (
                (
                    top_trees.visit_of[cells[0]],
                    serialize_arrays([cells, *prune(nodes).compact()]),
                )
                for cells, nodes in subtrees
            )
            return pa.table(list(map(pa.array, zip(*rows))), names=["cell", "arrays"])

        return cls(
            top_trees,
            materialize(
                map_subtrees(training, quantiles, top_trees, serialize, _SUBTREE_SCHEMA)
            ),
            training.key,
        )

    def save(self, table: StoredTable) -> None:
        """Write the subtrees, plus one metadata row with the top trees, settings and feature names."""
        top_trees = self.trunks
        trees = [
            tree._asdict() | {"growth": asdict(tree.growth)}
            for tree in top_trees.trees.each
        ]
        settings = json.dumps(
            {"key": self.key, "features": top_trees.features, "trees": trees}
        )
        routing = [
            top_trees.tree_of,
            top_trees.keys,
            top_trees.visit_of,
            top_trees.sides,
            top_trees.visit_rows,
        ]
        payload = serialize_arrays([*routing, *top_trees.nodes])
        metadata_df = create_small_df(
            table.spark,
            [(NO_TASK, payload, settings)],
            f"{_SUBTREE_SCHEMA}, settings string",
        )
        table.replace(metadata_df.unionByName(self.branches, allowMissingColumns=True))

    @classmethod
    def load(cls, table: StoredTable) -> Forest:
        model_df = table.read()
        (metadata,) = model_df.where(f"cell = {NO_TASK}").collect()
        settings = json.loads(metadata.settings)
        arrays = from_bytes(metadata.arrays)
        trees = []
        for tree in settings["trees"]:
            params = TreeParams(
                **tree["growth"]
                | {"class_weights": tuple(tree["growth"]["class_weights"])}
            )
            trees.append(TreeSpec(**tree | {"growth": params}))
        top_trees = TopTrees(
            settings["features"], TreeSpecs(trees), Nodes(*arrays[5:]), *arrays[:5]
        )
        return cls(
            top_trees,
            model_df.where(f"cell != {NO_TASK}").drop("settings"),
            settings["key"],
        )

    def collapsed(self, top_nodes: Sequence[int]) -> Forest:
        return replace(
            self,
            trunks=replace(self.trunks, nodes=self.trunks.nodes.collapsed(top_nodes)),
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``probability``, the mean class-1 probability of the leaves that a row reaches."""
        return self._scored(df, out_of_bag=False)

    def transform_out_of_bag(self, df: DataFrame) -> DataFrame:
        """Like ``transform``, but also add each row's number of out-of-bag trees and their mean probability.

        A tree is out-of-bag if its bootstrap would not sample the row's key, so it was never trained on that row.
        """
        return self._scored(df, out_of_bag=True)

    def _scored(self, df: DataFrame, out_of_bag: bool) -> DataFrame:
        batches = self._batches()
        replication_factor = self.trunks.visit_rows.sum() / self.trunks.n_rows
        if len(batches) <= max(replication_factor, 1):
            votes_df = self._bring_branches(df, batches, out_of_bag)
        else:
            votes_df = self._send_rows(df)
        votes, oob_votes, n_oob = map(col, _VOTE_COLUMNS)
        score_cols = {"probability": votes / (VOTE_SCALE * len(self.trunks.trees.each))}
        if out_of_bag:
            score_cols |= {
                "oob_trees": n_oob.cast("int"),
                "oob_probability": try_divide(oob_votes, VOTE_SCALE * n_oob),
            }
        return votes_df.withColumns(score_cols).drop(*_VOTE_COLUMNS)

    def _batches(self) -> list[range]:
        """Split the tasks into ranges whose serialized subtrees exceed ``BATCH_BYTES`` by at most one task's size."""
        sizes = np.zeros(len(self.trunks.visit_rows), np.int64)
        task_ids, n_bytes = (
            self.branches.groupBy("cell").agg(F.sum(length("arrays"))).toArrow().columns
        )
        sizes[task_ids.to_numpy()] = n_bytes.to_numpy()
        return chunk_by_size(sizes, BATCH_BYTES.of(self.branches.sparkSession))

    def _branches_of(self, task_ids: range) -> DataFrame:
        return self.branches.where(
            col("cell").between(task_ids.start, task_ids.stop - 1)
        )

    def _broadcast(self, task_ids: range) -> Broadcast:
        """Broadcast the tasks' subtrees as one ``CompactSubtrees``. Cells without a subtree are included with task 0."""
        top_trees = self.trunks

        def compact_subtrees(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                compact = CompactSubtrees.joined(
                    CompactSubtrees.of(top_trees, subtrees)
                    for subtrees in _deserialize_subtrees(batch)
                )
                yield pa.record_batch({"arrays": [serialize_arrays(compact)]})

        payloads = (
            self._branches_of(task_ids)
            .mapInArrow(compact_subtrees, "arrays binary")
            .toArrow()["arrays"]
        )
        parts = [CompactSubtrees(*from_bytes(payload.as_py())) for payload in payloads]
        if not task_ids.start:
            parts += [
                CompactSubtrees.of(top_trees, leaves)
                for leaves in top_trees.bare_ends()
            ]
        return self.branches.sparkSession.sparkContext.broadcast(
            tuple(CompactSubtrees.joined(parts))
        )

    def _bring_branches(
        self, df: DataFrame, batches: Sequence[range], out_of_bag: bool
    ) -> DataFrame:
        """Add vote sums in one pass per broadcast batch, materializing the rows and running totals between passes."""
        key_cols = [col(self.key).cast("long")] if out_of_bag else []
        n_cores = parallelism(df.sparkSession)
        if len(self.trunks.trees.each) > 1 and df.rdd.getNumPartitions() < n_cores:
            df = df.repartition(n_cores, self.key)
        votes_df = df.withColumns(dict.fromkeys(_VOTE_COLUMNS, lit(0)))
        for batch in batches:
            subtrees_bc = self._broadcast(batch)
            votes_df = votes_df.withColumn(
                "_added", _broadcast_vote_sums(self.trunks, subtrees_bc, *key_cols)
            )
            votes_df = votes_df.withColumns(
                {name: col(name) + col("_added")[name] for name in _VOTE_COLUMNS}
            ).drop("_added")
            if batch is not batches[-1]:
                votes_df = materialize(votes_df)
                subtrees_bc.destroy()
        return votes_df

    def _send_rows(self, df: DataFrame) -> DataFrame:
        """Add vote sums by replicating the rows and shuffling them to the subtrees of their cells."""
        spark = df.sparkSession
        top_trees = self.trunks
        terminal_cells = self.trunks.bare_ends()
        schema = f"id long, {_VOTE_SCHEMA}"
        placeholder_cols = (lit(0).alias(name) for name in ("fold", "label", "draw"))
        features_df = materialize(
            df.select(
                col(self.key).cast("long").alias("id"),
                *placeholder_cols,
                *top_trees.features,
            )
        )
        sum_exprs = [F.sum(name).alias(name) for name in _VOTE_COLUMNS]

        def score_group(subtree_table: pa.Table, routed_rows: pa.Table) -> pa.Table:
            return _votes(
                top_trees,
                top_trees.unpack(routed_rows.to_batches()),
                _deserialize_subtrees(subtree_table),
            )

        def score_terminal_cells(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in iter_batches(batches, top_trees.features):
                yield from _votes(top_trees, batch, terminal_cells).to_batches()

        def score_wave(wave: range) -> DataFrame:
            def route_rows(
                batches: Iterator[pa.RecordBatch],
            ) -> Iterator[pa.RecordBatch]:
                for batch in iter_batches(batches, top_trees.features):
                    yield from top_trees.parcels(batch, wave)

            routed_df = features_df.mapInArrow(
                route_rows, ROUTED_ROWS_SCHEMA
            ).withColumn("sender", spark_partition_id())
            n_rows = expr(f"length(rows) DIV {top_trees.row_type.itemsize}")
            votes_df = cogroup_cells(
                self._branches_of(wave),
                routed_df,
                "sender",
                score_group,
                schema,
                n_rows,
            )
            return votes_df.groupBy("id").agg(*sum_exprs)

        copies_per_wave = max(WAVE_ROWS.of(spark) // max(features_df.count(), 1), 1)
        votes_df = run_in_waves(
            spark,
            chunk_by_size(top_trees.visit_rows, copies_per_wave * top_trees.n_rows),
            score_wave,
        )
        if terminal_cells:
            votes_df = votes_df.union(
                features_df.mapInArrow(score_terminal_cells, schema)
            )
        totals_df = votes_df.groupBy(col("id").alias(self.key)).agg(*sum_exprs)
        return df.join(totals_df, self.key).select(
            *map(quoted, df.columns), *_VOTE_COLUMNS
        )

    def importances(self) -> DataFrame:
        """Rank the features by their share of the forest's total impurity decrease."""
        top_trees = self.trunks

        def compute_gains(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                batch_gains = sum(
                    _gain_by_feature(top_trees, nodes)
                    for _, nodes in _deserialize_subtrees(batch)
                )
                yield pa.record_batch(
                    {"feature": top_trees.features, "gain": batch_gains}
                )

        subtree_gains = (
            self.branches.mapInArrow(compute_gains, "feature string, gain double")
            .groupBy("feature")
            .sum("gain")
        )
        subtree_gains = dict(subtree_gains.collect())
        totals = _gain_by_feature(top_trees, top_trees.nodes) + [
            subtree_gains.get(name, 0.0) for name in top_trees.features
        ]
        ranking = np.argsort(-totals, kind="stable")
        rows = [
            (rank, top_trees.features[i], totals[i] / (totals.sum() or 1))
            for rank, i in enumerate(ranking, 1)
        ]
        return create_small_df(
            self.branches.sparkSession,
            rows,
            "place int, feature string, importance double",
        )

    def node_table(self) -> DataFrame:
        """Return a single tree's splits, class counts and impurities. Node i routes values <= ``threshold`` to node 2i."""
        top_trees = self.trunks
        if len(top_trees.trees.each) != 1:
            raise ValueError("only a single tree has a node table")
        top_nodes = _nodes_to_table(
            top_trees, top_trees.nodes, top_trees.ids * (top_trees.visit_of == NO_TASK)
        )
        top_nodes = self.branches.sparkSession.createDataFrame(top_nodes)

        def list_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for cells, nodes in (
                subtrees
                for batch in batches
                for subtrees in _deserialize_subtrees(batch)
            ):
                yield from _nodes_to_table(
                    top_trees, nodes, nodes.ids(top_trees.ids[cells])
                ).to_batches()

        return top_nodes.unionByName(
            self.branches.mapInArrow(list_nodes, top_nodes.schema)
        )


def fit_tree(
    training: TrainingSet,
    params: TreeParams,
    seed: int = DEFAULT_SEED,
    quantiles: QuantileBins | None = None,
) -> Forest:
    """Fit a single decision tree on all training rows."""
    return Forest.grow(training, [TreeSpec(params, seed)], quantiles)


def fit_forest(
    training: TrainingSet,
    params: TreeParams,
    n_trees: int,
    seed: int = DEFAULT_SEED,
    quantiles: QuantileBins | None = None,
) -> Forest:
    """Fit ``n_trees`` trees, each on its own bootstrap sample of the training rows."""
    return Forest.grow(
        training,
        [TreeSpec(params, seed, i, bootstrap=True) for i in range(n_trees)],
        quantiles,
    )


def balanced_class_weights(training: TrainingSet) -> list[float | None]:
    """Return the per-row weights that give both classes equal total weight, with None for an empty class."""
    return [
        training.n_rows / (2 * int(count)) if count else None
        for count in training.counts.sum(axis=0)
    ]


def fit_balanced_forest(
    training: TrainingSet, n_trees: int = 300, seed: int = DEFAULT_SEED
) -> Forest:
    """Fit the untuned baseline: deep Gini trees with balanced class weights and sqrt(n_features) features per split."""
    params = TreeParams(
        min_split=5,
        min_leaf=3,
        features_per_split=int(np.sqrt(len(training.features))),
        class_weights=tuple(
            weight or 1.0 for weight in balanced_class_weights(training)
        ),
    )
    return fit_forest(training, params, n_trees, seed)
