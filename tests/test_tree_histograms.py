"""Tests for per-task histogram aggregation over the large nodes of multiple trees."""

import tracemalloc

import numpy as np
import pyarrow as pa

from matchform.models.trees.cuts import QuantileBins, RangeGrid
from matchform.models.trees.histograms import TreeSpec, TreeSpecs, _HistogramPass
from matchform.models.trees.nodes import TreeParams, Level, Nodes


def test_histogram_pass_memory_is_bounded_relative_to_input_size():
    x = np.random.default_rng(0).normal(size=(50_000, 9))
    names = list("abcdefghi")
    ids = np.arange(len(x))
    labels = np.int32(x[:, 4] > 0)
    batch = pa.record_batch(
        {
            "id": ids,
            "fold": ids % 2,
            "label": labels,
            "draw": ids * 0.0,
            **dict(zip(names, x.T)),
        }
    )
    trees = TreeSpecs([TreeSpec(TreeParams(), held_out=0)] * 3)
    roots = Nodes.from_levels([Level.of_leaves(np.zeros((3, 5)))])
    quantiles = QuantileBins([np.array([-1, 0, 1, np.inf])] * 9, None)
    tree_ids = np.arange(27) // 9
    histogram_pass = _HistogramPass(
        names, quantiles, trees, roots, tree_ids, tree_ids, np.arange(27) % 9, None
    )
    tracemalloc.start()
    counts, (_, peak_bytes) = (
        list(histogram_pass.count([batch])),
        tracemalloc.get_traced_memory(),
    )
    tracemalloc.stop()
    splits, (n_holdout, n_train) = histogram_pass.decide(0, counts), np.bincount(
        ids[labels == 0] % 2
    )
    assert splits.threshold[4] == 0 and splits.left_tally[4].tolist() == [
        n_train,
        n_train,
        0,
        n_holdout,
        0,
    ]
    assert peak_bytes < 6 * x.nbytes


def test_out_of_range_values_are_clamped_to_edge_bins():
    grid = RangeGrid.over(np.array([1.0]), np.array([1.5]))
    assert grid.bins(np.array([-3.0, 0.5, 1.0, 1.5, 9.0])).tolist() == [
        0,
        0,
        0,
        128,
        255,
    ]
