"""Tests for trees and forests against a recursive reference tree, with shallow and deep top trees."""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pytest

from matchform.models.search import grid, predict
from matchform.models.trees.cuts import QuantileBins
from matchform.models.trees.forest import (
    BATCH_BYTES,
    Forest,
    fit_balanced_forest,
    fit_forest,
    fit_tree,
)
from matchform.models.trees.histograms import TreeSpec
from matchform.models.trees.nodes import TreeParams
from matchform.models.trees.trunks import (
    CELL_ROWS,
    CELLS_PER_REGION,
    WAVE_ROWS,
    build_top_trees,
    map_subtrees,
)
from matchform.plans import tuning
from matchform.sources.stored import StoredTable
from tests.building import make_feature_df, model_table, make_rings, make_training_set
from tests.comparing import assert_tables_equal, frame


def cost(labels, criterion="gini"):
    proportions = np.unique(labels, return_counts=True)[1] / len(labels)
    return len(labels) * (
        1 - proportions @ proportions
        if criterion == "gini"
        else -proportions @ np.log(proportions)
    )


@dataclass
class ReferenceTree:
    labels: np.ndarray
    feature: int = 0
    threshold: float = 0.0
    children: tuple = ()

    @classmethod
    def grow(cls, x, labels, criterion="gini", max_depth=30, min_split=2, min_leaf=1):
        splits = [
            (
                cost(labels[is_left], criterion) + cost(labels[~is_left], criterion),
                feature,
                threshold,
            )
            for feature, values in enumerate(x.T)
            for threshold in np.unique(values)
            if min((is_left := values <= threshold).sum(), (~is_left).sum()) >= min_leaf
        ]
        if (
            not splits
            or max_depth == 0
            or len(labels) < min_split
            or len(set(labels)) == 1
        ):
            return cls(labels)
        _, feature, threshold = min(splits)
        child_masks = (x[:, feature] <= threshold, x[:, feature] > threshold)
        children = tuple(
            cls.grow(
                x[mask], labels[mask], criterion, max_depth - 1, min_split, min_leaf
            )
            for mask in child_masks
        )
        return cls(labels, feature, threshold, children)

    def leaves(self):
        return [leaf for child in self.children for leaf in child.leaves()] or [self]

    def pruned(self, alpha):
        """Return the smallest subtree that minimizes cost-complexity with a penalty of ``alpha`` per leaf."""
        subtree = ReferenceTree(
            self.labels,
            self.feature,
            self.threshold,
            tuple(child.pruned(alpha) for child in self.children),
        )
        is_better = (
            sum(cost(leaf.labels) + alpha for leaf in subtree.leaves())
            < cost(self.labels) + alpha - 1e-9
        )
        return subtree if is_better else ReferenceTree(self.labels)

    def shares(self, x):
        if not self.children:
            return np.full(len(x), self.labels.mean())
        return np.where(
            x[:, self.feature] <= self.threshold,
            *(child.shares(x) for child in self.children),
        )


@pytest.fixture(scope="module")
def lattice():
    """Generate many rows over a few distinct points to avoid tied splits.

    One point accounts for a third of the rows and has both labels.
    """
    rng = np.random.default_rng(5)
    x = np.where(rng.random((4_500, 1)) < 1 / 3, 1.0, rng.integers(0, 4, (4_500, 3)))
    return x, (
        rng.random(4_500) < 0.2 + 0.15 * x[:, 0] + 0.2 * (x[:, 1] == x[:, 2])
    ).astype(int)


@pytest.fixture(params=[100_000, 500], ids=["large cells", "small cells"])
def any_cell_size(request, configure):
    configure(CELL_ROWS, request.param)


def test_validation_curve_covers_pruning_path_except_last_alpha(spark, crowded_dir):
    path = frame(tuning.tree_pruning_path(spark, crowded_dir))
    assert list(
        frame(tuning.pruning_validation_curve(spark, crowded_dir)).alpha
    ) == sorted(set(path.alpha[:-1]))


@pytest.mark.usefixtures("any_cell_size")
def test_node_table_has_exact_row_counts_per_node(spark, medium_dir):
    rows_by_node = {1: model_table(medium_dir)[0]}
    for node in sorted(tuning.tree_node_table(spark, medium_dir).collect()):
        node_rows = rows_by_node.pop(node.node_id)
        assert node.depth == node.node_id.bit_length() - 1 <= 5
        assert [node.n_class0, node.n_class1] == [
            (node_rows.log_target == label).sum() for label in (0, 1)
        ]
        assert node.impurity == pytest.approx(
            cost(node_rows.log_target) / len(node_rows)
        )
        assert len(node_rows) >= (20 if node.feature else 10)
        if node.feature:
            is_left = node_rows[node.feature] <= node.threshold
            rows_by_node |= {
                2 * node.node_id: node_rows[is_left],
                2 * node.node_id + 1: node_rows[~is_left],
            }
    assert not rows_by_node


def test_balanced_forest_gives_minority_class_half_the_weight(spark):
    x = np.zeros((2_000, 1))
    labels = np.arange(2_000) < 200
    with make_training_set(spark, x, labels) as training:
        forests = fit_balanced_forest(training, n_trees=40), fit_forest(
            training, TreeParams(), n_trees=40
        )
    probabilities = [
        forest.transform(make_feature_df(spark, x[:1], [0])).first().probability
        for forest in forests
    ]
    assert probabilities == pytest.approx([0.5, 0.1], abs=0.02)


def test_tree_is_independent_of_partitioning(spark):
    x, labels = make_rings(600, seed=2)
    node_tables = []
    for n_partitions in (2, 7):
        training = make_training_set(spark, x, labels)
        training.rows, training.n_partitions = (
            training.rows.repartition(n_partitions),
            n_partitions,
        )
        node_tables.append(
            sorted(
                fit_tree(training, TreeParams(features_per_split=1))
                .node_table()
                .collect()
            )
        )
    assert node_tables[0] == node_tables[1]


def test_no_task_receives_nearly_all_rows(spark):
    with make_training_set(spark, *make_rings(2_000, seed=0)) as training:
        top_trees = fit_forest(
            training, TreeParams(max_depth=6, features_per_split=1), n_trees=10
        ).trunks
    assert (top_trees.nodes.feature[:10] >= 0).all() and top_trees.sides[
        "n_rows"
    ].max() <= 1_500
    assert len({tuple(root_counts) for root_counts in top_trees.nodes.tally[:10]}) == 10


def test_overlapping_cells_share_rows_and_wave_size_does_not_affect_results(
    spark, configure
):
    rng = np.random.default_rng(0)
    x = rng.normal(size=(6_000, 4))
    labels = (x[:, :2].sum(axis=1) > rng.normal(size=len(x))).astype(int)
    params = TreeParams(min_leaf=100)
    configure(CELL_ROWS, 500)
    with make_training_set(spark, x, labels) as training:
        quantiles = QuantileBins.fit(training)
        trees = [
            TreeSpec(replace(params, features_per_split=2), number=i, bootstrap=True)
            for i in range(100)
        ]
        top_trees = build_top_trees(training, quantiles, trees)

        def compute_task_stats(batch, subtree_batches):
            n_nodes = sum(len(subtrees.nodes.depth) for subtrees in subtree_batches)
            return pa.table(
                {
                    "n_rows": [len(batch.ids)],
                    "n_ids": [len(set(batch.ids))],
                    "n_nodes": [n_nodes],
                }
            )

        single_wave_df = map_subtrees(
            training,
            quantiles,
            top_trees,
            compute_task_stats,
            "n_rows long, n_ids long, n_nodes long",
        )
        task_stats = frame(single_wave_df)
        configure(WAVE_ROWS, top_trees.visit_rows.sum() // 3)
        assert_tables_equal(
            map_subtrees(
                training,
                quantiles,
                top_trees,
                compute_task_stats,
                single_wave_df.schema,
            ),
            single_wave_df,
        )
    assert (
        task_stats.n_rows.equals(task_stats.n_ids)
        and task_stats.n_rows.max() < 1.2 * CELLS_PER_REGION * 500
    )
    assert task_stats.n_rows.sum() < 15 * len(x)


def test_scoring_broadcasts_subtrees_when_cheaper_than_shuffling_rows(spark, configure):
    """Subtrees are broadcast as long as that needs fewer passes than a shuffle needs copies of each row.

    A third of the rows are identical, so some top-tree leaves have no subtree.
    """
    rng = np.random.default_rng(0)
    x = rng.normal(size=(3_000, 3))
    labels = rng.integers(0, 2, 3_000)
    x[:1_000] = 9
    configure(CELL_ROWS, 400)
    with make_training_set(spark, x, labels) as training:
        forest = fit_forest(
            training, TreeParams(max_depth=7, features_per_split=1), n_trees=20
        )
    features_df = make_feature_df(spark, x, labels)
    n_bytes = forest.branches.selectExpr("sum(length(arrays))").first()[0]
    configure(WAVE_ROWS, forest.trunks.visit_rows.sum() * 2 // 3)
    scored_dfs = []
    for batch_bytes in (2 * n_bytes, n_bytes * 2 // 3, 1):
        configure(BATCH_BYTES, batch_bytes)
        scored_dfs.append(forest.transform_out_of_bag(features_df))
    plans = [df._jdf.queryExecution().optimizedPlan().toString() for df in scored_dfs]
    assert forest.trunks.bare_ends() and ["Join" in plan for plan in plans] == [
        False,
        False,
        True,
    ]
    single_batch, multi_batch, shuffled = map(frame, scored_dfs)
    assert (
        single_batch.equals(multi_batch)
        and single_batch.equals(shuffled)
        and len(single_batch) == len(x)
    )


def test_reloaded_forest_preserves_predictions_and_out_of_bag_membership(
    spark, tmp_path
):
    rng = np.random.default_rng(0)
    x = rng.normal(size=(600, 3))
    labels = rng.integers(0, 2, 600)
    with make_training_set(spark, x, labels) as training:
        forest = fit_forest(training, TreeParams(), n_trees=60)
    forest.save(StoredTable(spark, str(tmp_path)))
    features_df = make_feature_df(spark, x, labels)
    scored = frame(
        Forest.load(StoredTable(spark, str(tmp_path))).transform_out_of_bag(features_df)
    )
    assert (
        scored.probability == frame(forest.transform(features_df)).probability
    ).all()
    assert scored.oob_trees.mean() == pytest.approx(60 / np.e, rel=0.05)
    # A fully grown tree fits its in-bag rows exactly. The labels are random, so out-of-bag accuracy is at chance level.
    in_bag_votes = 60 * scored.probability - scored.oob_trees * scored.oob_probability
    assert np.isclose(in_bag_votes, (60 - scored.oob_trees) * labels).mean() > 0.95
    assert ((scored.oob_probability > 0.5) == labels).mean() < 0.58
