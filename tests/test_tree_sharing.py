"""Tests for sharing and routing the rows of a large table across many trees."""

import numpy as np

from matchform.models.trees.cuts import QuantileBins
from matchform.models.trees.histograms import TreeSpec, TreeSpecs
from matchform.models.trees.nodes import (
    BinnedColumns,
    TreeParams,
    Level,
    Nodes,
    DecisionPaths,
)
from matchform.models.trees.trunks import CELL_ROWS, CELLS_PER_REGION, build_top_trees
from tests.building import make_training_set


def test_many_trees_share_rows_in_a_table_with_nineteen_regions(spark, configure):
    rng = np.random.default_rng(0)
    x = rng.integers(0, 2, (19 * CELLS_PER_REGION * 300, 8)).astype(float)
    trees = [
        TreeSpec(TreeParams(features_per_split=3), number=i, bootstrap=True)
        for i in range(130)
    ]
    configure(CELL_ROWS, 300)
    with make_training_set(
        spark, x, x @ 0.5 ** np.arange(8) > 2 * rng.random(len(x))
    ) as training:
        top_trees = build_top_trees(training, QuantileBins.fit(training), trees)
    assert len(x) < top_trees.visit_rows.sum() < len(trees) * len(x) / 2


def test_binned_and_raw_features_route_rows_to_the_same_leaves():
    """Cover thresholds on and off bin edges, and values equal to a threshold."""
    x = np.random.default_rng(0).integers(-4, 5, (2_000, 2)) / 2
    quantiles = QuantileBins([np.r_[-1, 0, np.inf]] * 2, None)
    levels = [Level.of_leaves(np.zeros((size, 5))) for size in (1, 2, 4)]
    levels[0].feature[:], levels[1].feature[:], levels[1].threshold[:] = 0, 1, (-1, 0.5)
    nodes = Nodes.from_levels(levels)
    columns = BinnedColumns(x, quantiles.bins(x), quantiles.cuts)
    for leaf_ids in ([3], [6], [5, 6], [3, 4, 5, 6]):
        rows_by_leaf = {
            leaf: rows.tolist()
            for leaf, rows in DecisionPaths(nodes, np.array(leaf_ids)).follow_all(
                columns
            )
        }
        assert rows_by_leaf == {
            leaf: np.flatnonzero(nodes.leaves(x, [0]) == leaf).tolist()
            for leaf in leaf_ids
        }


def test_chunked_sampling_matches_unchunked_sampling():
    trees = TreeSpecs([TreeSpec(TreeParams(), bootstrap=True), TreeSpec(TreeParams())])
    ids = np.arange(-20_000, 20_000)
    for tree_id in range(2):
        assert (
            trees.draws_of(tree_id, ids) == trees.draws(np.array([tree_id]), ids)
        ).all()
