"""Tests for per-task row counts when training a small number of trees."""

import numpy as np

from matchform.models.trees.forest import fit_tree
from matchform.models.trees.nodes import TreeParams
from tests.building import make_training_set


def test_single_tree_is_trained_in_small_partitions(spark):
    x = np.random.default_rng(0).normal(size=(200_000, 1))
    with make_training_set(
        spark, x, (x[:, 0] > 0) ^ (np.arange(len(x)) % 5 == 0)
    ) as training:
        trunks = fit_tree(training, TreeParams(max_depth=2, min_leaf=30_000)).trunks
    assert 0 < trunks.visit_rows.max() <= 80_000
