"""Tests for nearest-neighbour search within a single hash bucket, using synthetic vectors."""

import numpy as np

from matchform.models.hash_tables import NeighbourPairs, Points


def test_search_radius_prunes_candidates_without_changing_top_k():
    points = Points(
        np.arange(600), np.random.default_rng(0).normal(size=(600, 16)).round()
    )
    top_k = points.nearest_among(points.take(slice(540)), 10)
    bucket = points.take(slice(530, None))
    unpruned, pruned = (
        points.nearest_among(bucket, 10, radii)
        for radii in (np.inf, top_k.distance[9::10])
    )
    assert len(pruned.query) < len(unpruned.query) / 5
    assert np.array_equal(
        NeighbourPairs.best([top_k, pruned], 10),
        NeighbourPairs.best([top_k, unpruned], 10),
    )
