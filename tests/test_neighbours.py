"""Test nearest-neighbour search against a brute-force reference."""

import numpy as np
import pytest

from matchform.models.neighbours import CELL_ROWS, NeighbourIndex, tune_knn
from matchform.models.search import grid
from matchform.plans import tuning
from tests.building import (
    make_feature_df,
    get_feature_matrix,
    model_table,
    make_training_set,
)
from tests.comparing import assert_close, frame


@pytest.fixture
def tighten_early(monkeypatch):
    """Lower the cell threshold so a few dozen cells trigger the radius tightening used for large tables."""
    monkeypatch.setattr("matchform.models.neighbours._MANY_CELLS", 16)


def brute_force_neighbours(queries, points, metric):
    """Return all point indices and distances for each query, sorted by distance with ties broken by index."""
    abs_diffs = abs(queries[:, None] - points).transpose(2, 0, 1)
    dists = sum(abs_diffs) if metric == "manhattan" else np.sqrt(sum(abs_diffs**2))
    order = dists.argsort(axis=1, kind="stable")
    return order, np.take_along_axis(dists, order, axis=1)


def reference_knn_vote(queries, train, metric, k, weighting):
    order, dists = (
        part[:, :k]
        for part in brute_force_neighbours(
            get_feature_matrix(queries), get_feature_matrix(train), metric
        )
    )
    weights = np.ones_like(dists)
    if weighting == "distance":
        weights = np.where(
            dists[:, :1] == 0, dists == 0, 1 / np.where(dists > 0, dists, 1)
        )
    return np.average(train.log_target.to_numpy()[order], weights=weights, axis=1)


@pytest.mark.parametrize(
    ("metric", "cell_rows"),
    [("euclidean", 100), ("manhattan", 100), ("euclidean", 100_000)],
)
def test_search_is_exact_with_ties_duplicates_and_outliers(
    spark, configure, tighten_early, metric, cell_rows
):
    configure(CELL_ROWS, cell_rows)
    rng = np.random.default_rng(0)
    x = (
        (rng.standard_t(2, (3_300, 3)) * 4).round()
        / 4
        * (rng.random((3_300, 1)) > 1 / 3)
    )
    points = x[:3_000]
    queries = np.vstack([x[3_000:], [[500.0, -500.0, 0.0]]])
    index = NeighbourIndex(make_training_set(spark, points, np.zeros(3_000)), k=7)
    knn_df = index.nearest_to_new(
        make_feature_df(spark, queries, np.zeros(301)), metric
    )
    actual, (order, dists) = frame(
        knn_df, "match_id", "neighbour_no"
    ), brute_force_neighbours(queries, points, metric)
    assert actual.neighbour_id.tolist() == order[:, :7].ravel().tolist()
    assert_close(actual.distance, dists[:, :7].ravel())


def test_knn_uses_all_rows_when_k_exceeds_row_count(spark):
    x, labels = np.arange(4.0)[:, None], [1, 1, 1, 0]
    with make_training_set(spark, x, labels, n_folds=5) as training:
        model = tune_knn(
            training, grid(metric=["euclidean"], k=[9], weighting=["uniform"])
        ).best_model
    assert (
        list(frame(model.transform(make_feature_df(spark, x, labels))).probability)
        == [0.75] * 4
    )


def test_approximate_search_has_high_recall(
    spark, medium_dir, configure, tighten_early
):
    configure(CELL_ROWS, 100)
    train, test = (split.sort_values("match_id") for split in model_table(medium_dir))
    actual = frame(
        tuning.approx_nearest_matches(spark, medium_dir), "match_id", "neighbour_no"
    )
    _, dists = brute_force_neighbours(
        get_feature_matrix(test), get_feature_matrix(train), "euclidean"
    )
    assert not actual.duplicated(["match_id", "neighbour_id"]).any()
    assert (
        actual.distance.to_numpy().reshape(-1, 25) <= dists[:, 24:25] + 1e-12
    ).mean() > 0.95
