"""Tests for per-task memory use in a single tree's hyperparameter search as the table grows."""

import tracemalloc

import numpy as np
import pyarrow as pa

from matchform.models.trees.cuts import QuantileBins
from matchform.models.trees.histograms import TreeSpec, TreeSpecs, _HistogramPass
from matchform.models.trees.nodes import TreeParams, Level, Nodes
from matchform.models.trees.trunks import CELL_ROWS, build_top_trees, map_subtrees
from tests.building import make_training_set


def test_batch_histograms_are_aggregated_incrementally():
    x = np.random.default_rng(0).random(5_000)
    ids = np.arange(5_000)
    tree_ids = np.arange(100)
    batch = pa.record_batch(
        {"id": ids, "fold": 0 * ids, "label": np.int32(x > 0.5), "draw": x, "x": x}
    )
    trees = TreeSpecs([TreeSpec(TreeParams())] * 100)
    roots = Nodes.from_levels([Level.of_leaves(np.zeros((100, 5)))])
    quantiles = QuantileBins([np.r_[np.arange(1, 256) / 256, np.inf]], None)
    histogram_pass = _HistogramPass(
        ["x"], quantiles, trees, roots, tree_ids, tree_ids, 0 * tree_ids, None
    )
    histograms = pa.concat_batches(list(histogram_pass.count([batch])) * 200)
    tracemalloc.start()
    splits, (_, peak_bytes) = (
        histogram_pass.decide(0, [histograms]),
        tracemalloc.get_traced_memory(),
    )
    tracemalloc.stop()
    assert (splits.threshold == 0.5).all() and (
        splits.left_tally[:, 0] == 200 * (x <= 0.5).sum()
    ).all()
    assert peak_bytes < histograms.nbytes / 2


def test_cross_validation_task_size_is_limited_to_about_two_cells(spark, configure):
    rng = np.random.default_rng(0)
    x = rng.integers(0, 2, (12_000, 6)).astype(float)
    labels = rng.integers(0, 2, 12_000)
    configure(CELL_ROWS, 500)
    with make_training_set(spark, x, labels, n_folds=5) as training:
        quantiles = QuantileBins.fit(training)
        top_trees = build_top_trees(
            training,
            quantiles,
            [TreeSpec(TreeParams(), held_out=fold) for fold in range(5)],
        )
        task_sizes_df = map_subtrees(
            training,
            quantiles,
            top_trees,
            lambda batch, _: pa.table({"n": [len(batch.ids)]}),
            "n long",
        )
        assert 500 < max(task.n for task in task_sizes_df.collect()) < 1.2 * 2 * 500
