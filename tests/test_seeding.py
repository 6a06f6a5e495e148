"""Tests for sampling initial centroids from the full dataset, with a k-means++ reference implementation."""

import numpy as np
import pytest
from matchform.models.seeding import CentroidCandidates
from matchform.sources.tables import load
from tests.building import make_training_set


def reference_inertia(x, k, rng):
    dist_sq = np.full(len(x), np.inf)
    for i in range(k):
        dist_sq = np.minimum(
            dist_sq,
            ((x - rng.choice(x, p=dist_sq / dist_sq.sum() if i else None)) ** 2).sum(
                axis=1
            ),
        )
    return dist_sq.sum()


def test_seeding_selects_outliers_across_scales_regardless_of_partitioning(spark):
    """A third of the rows are duplicates of one outlier, which must not exhaust the sampling budget."""
    rng = np.random.default_rng(0)
    x = rng.normal(size=(60_000, 4))
    x[:150] *= np.logspace(3, 9, 150)[:, None]
    x[150:20_000] = 1e7
    selected = []
    for n_partitions in (2, 7):
        training = make_training_set(spark, x, np.zeros(len(x)))
        training.rows, training.n_partitions = (
            training.rows.repartition(n_partitions),
            n_partitions,
        )
        with training:
            candidates = CentroidCandidates.draw(training, 200, seed=1)
        selected.append(
            candidates.ids[candidates.spread_out(200, np.random.default_rng(1))]
        )
    assert (selected[0] == selected[1]).all() and set(range(150)) < set(selected[0])
    assert np.count_nonzero(
        (selected[0] >= 150) & (selected[0] < 20_000)
    ) == 1 and candidates.weights.sum() == len(x)
