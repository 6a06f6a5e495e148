"""Tests for building subtrees within a single task."""

import tracemalloc

import numpy as np

from matchform.models.trees.branches import TreeBuilder, NodeSamples
from matchform.models.trees.cuts import QuantileBins
from matchform.models.trees.nodes import TreeParams


def test_large_node_evaluates_splits_per_bin_with_bounded_memory():
    x = np.random.default_rng(0).normal(size=(50_000, 9))
    labels = x[:, 4] > 0
    builder = TreeBuilder(x, QuantileBins([np.array([-1, 0, 1, np.inf])] * 9, None))
    samples = NodeSamples(
        np.zeros(len(x), int), 9 * np.arange(len(x)), np.uint8(1 << 4 * labels)
    )
    (n_negative, n_positive), key = np.bincount(labels), np.zeros(1, np.uint64)
    tracemalloc.start()
    nodes = builder.grow(
        samples,
        np.array([[len(x), n_negative, n_positive]], np.int32),
        key,
        TreeParams(),
        0,
    )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert (nodes.feature[0], nodes.threshold[0]) == (4, 0)
    assert nodes.tally[1:].tolist() == [
        [n_negative, n_negative, 0],
        [n_positive, 0, n_positive],
    ]
    assert peak_bytes < 3 * x.nbytes
