"""Tests for building subtrees in batches of nodes and serializing them."""

import numpy as np
import pyarrow as pa
import pytest

from matchform.models.training import serialize_arrays
from matchform.models.trees import branches, cuts
from matchform.models.trees.forest import _deserialize_subtrees
from matchform.models.trees.nodes import TreeParams, bootstrap_draws

GROWTH = TreeParams(
    min_split=5, min_leaf=3, features_per_split=2, class_weights=(0.9, 1.1)
)


def grow_sample_tree(n_rows):
    """Fit a bootstrapped tree on random data and return its nodes and in-bag rows.

    One feature is binary, and the others have so few bin edges that nodes need their own binning grids.
    """
    rng = np.random.default_rng(0)
    key = np.ones(1, np.uint64)
    x = rng.normal(size=(n_rows, 4))
    labels = rng.integers(0, 2, n_rows)
    x[:, 0], sample_counts = x[:, 0] > 0, bootstrap_draws(key, np.arange(n_rows))
    builder = branches.TreeBuilder(
        x, cuts.QuantileBins([np.array([-1, 0, 1, np.inf])] * 4, None)
    )
    rows = np.flatnonzero(sample_counts)
    samples = branches.NodeSamples(
        0 * rows, 4 * rows, np.uint8(sample_counts[rows] << 4 * labels[rows])
    )
    nodes = builder.grow(
        samples,
        np.array([[len(rows), *np.bincount(labels, sample_counts)]], np.int32),
        key,
        GROWTH,
        0,
    )
    return nodes, x[rows]


def assert_nodes_equal(actual_nodes, expected_nodes):
    for actual, expected in zip(actual_nodes, expected_nodes, strict=True):
        np.testing.assert_array_equal(actual, expected, strict=True)


def test_candidate_splits_per_step_do_not_scale_with_tree_size(monkeypatch):
    cut_cost = TreeParams.cut_cost
    candidate_counts = []
    max_counts = []
    monkeypatch.setattr(
        TreeParams,
        "cut_cost",
        lambda *args: candidate_counts.append(args[1][0].size) or cut_cost(*args),
    )
    for n_rows in (300_000, 900_000):
        grow_sample_tree(n_rows)
        max_counts.append(max(candidate_counts))
    assert max_counts[1] < 1.5 * max_counts[0]


def test_leaf_counts_are_correct_regardless_of_batch_size_and_bit_width(monkeypatch):
    nodes, x = grow_sample_tree(8_000)
    leaves, sizes = np.unique(nodes.leaves(x, [0]), return_counts=True)
    assert (
        leaves.tolist() == np.flatnonzero(nodes.feature < 0).tolist()
        and (nodes.tally[leaves, 0] == sizes).all()
    )
    monkeypatch.setattr(branches._HistogramSplitter, "at_once", 1_500)
    monkeypatch.setattr(branches._SortSplitter, "at_once", 300)
    monkeypatch.setattr(branches, "_COUNT_BITS", 1)
    monkeypatch.setattr(branches, "_NODE_BITS", 30)
    assert_nodes_equal(grow_sample_tree(8_000)[0], nodes)


@pytest.mark.parametrize("collapsed", [[], [2, 9]])
def test_serialized_subtrees_are_compact_and_round_trip(collapsed):
    nodes = grow_sample_tree(20_000)[0].collapsed(collapsed)
    compact_bytes, full_bytes = (
        serialize_arrays([np.zeros(1, int), *arrays])
        for arrays in (nodes.compact(), nodes)
    )
    assert len(compact_bytes) < len(full_bytes) / 3
    for _, restored in _deserialize_subtrees(
        pa.table({"arrays": [compact_bytes, full_bytes]})
    ):
        assert_nodes_equal(restored, nodes)


@pytest.mark.parametrize("n_distinct", [3, 100_000])
def test_dense_rank_distinguishes_adjacent_doubles_but_not_signed_zeros(n_distinct):
    ulp_offsets = np.random.default_rng(0).integers(0, n_distinct, 5_000)
    values = np.r_[
        0.0,
        -0.0,
        np.inf,
        -np.inf,
        1 + ulp_offsets * 2.0**-52,
        -1 - ulp_offsets * 2.0**-52,
    ]
    for actual, expected in zip(
        cuts.dense_rank_values(values), np.unique(values, return_inverse=True)
    ):
        assert actual.tolist() == expected.tolist()
