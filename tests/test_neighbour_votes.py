"""Test vectorized distance calculations and voting over neighbour lists."""

import numpy as np
import pyarrow as pa
import pytest

from matchform.models.geometry import METRICS, distances, find_pairs_within_radius
from matchform.models.neighbours import vote_shares


def test_vote_shares_computes_every_k_from_one_neighbour_list_per_query():
    neighbours = [
        [(1.0, 1), (2.0, 0), (2.0, 0)],
        [(0.0, 0), (0.0, 1), (0.5, 1)],
        [(4.0, 1)],
    ]
    neighbours = pa.array(
        neighbours,
        pa.list_(pa.struct({"distance": pa.float64(), "neighbour_label": pa.int32()})),
    )
    assert vote_shares(neighbours, [1, 3], "uniform").tolist() == [
        [1, 1 / 3],
        [0, 2 / 3],
        [1, 1],
    ]
    assert vote_shares(neighbours, [1, 5], "distance").tolist() == [
        [1, 0.5],
        [0, 0.5],
        [1, 1],
    ]


@pytest.mark.parametrize("metric", METRICS)
@pytest.mark.parametrize("scale", [1e-9, 1, 1e9])
def test_radius_prefilter_keeps_boundary_pairs(metric, scale):
    queries, points = np.random.default_rng(0).standard_t(2, (2, 200, 9)) * scale
    points[:, 6:] = scale
    dists = distances(queries, points, metric)
    radii = np.sort(dists)[:, 24]
    query_indices, point_indices, _ = find_pairs_within_radius(
        queries, radii, points, metric
    )
    assert np.array_equal(
        [query_indices, point_indices], np.nonzero(dists <= radii[:, None])
    )
