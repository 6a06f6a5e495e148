"""Tests for high-dimensional neighbour search and PCA against NumPy. The vectors generated here are synthetic."""

import math

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from matchform.models.hash_tables import NEIGHBOUR_LIST_SCHEMA
from matchform.models.vector_search import find_neighbours
from matchform.operators.tiles import TILE_WIDTH, TiledScatter
from matchform.operators.vectors import get_valid_vectors
from matchform.plans import vectors
from matchform.session import BROADCAST_ROWS
from tests.comparing import assert_close, assert_tables_equal, frame, stored


def write_vectors(data_dir, x, labels=None):
    """Write the rows of ``x`` as embeddings with IDs from 0, followed by invalid vectors that jobs must ignore."""
    invalid_vectors = [
        None,
        [],
        *([value] * x.shape[1] for value in (None, math.nan, math.inf)),
    ]
    embeddings = [
        *x.tolist(),
        *invalid_vectors,
        *[[1.0] * (x.shape[1] + 1)] * min(len(x), 1),
    ]
    labels = [
        *([None] * len(x) if labels is None else labels),
        *[0] * (len(embeddings) - len(x)),
    ]
    columns = {
        "vec_id": range(len(embeddings)),
        "embedding": embeddings,
        "label": pa.array(labels, pa.int32()),
    }
    pq.write_table(pa.table(columns), data_dir / "embeddings.parquet")
    return str(data_dir)


def read_sample_vectors(data_dir):
    table = pd.read_parquet(f"{data_dir}/embeddings.parquet").sort_values("vec_id")
    assert list(table.vec_id) == list(range(len(table)))
    return np.stack(table.embedding).astype(float), table.label.to_numpy()


def compute_recall(neighbours, x, k):
    """Return recall@k for each vector.

    Also assert that each vector has ``k`` distinct neighbours other than itself, with exact distances, in sorted order.
    """
    ids, ranks, neighbour_ids, distances = (
        neighbours[name].to_numpy().reshape(len(x), k)
        for name in neighbours.columns[:4]
    )
    distance_matrix = np.array([np.linalg.norm(x - row, axis=1) for row in x])
    np.fill_diagonal(distance_matrix, np.inf)
    assert (ids.T == np.arange(len(x))).all() and (ranks == np.arange(1, k + 1)).all()
    assert_close(
        distances, np.take_along_axis(distance_matrix, neighbour_ids, axis=1), 1e-12
    )
    assert (
        (np.diff(distances) > 0)
        | (np.diff(distances) == 0) & (np.diff(neighbour_ids) > 0)
    ).all()
    return (distances <= np.sort(distance_matrix)[:, k - 1 : k] * (1 + 1e-12)).mean(
        axis=1
    )


def test_recall_and_predicted_labels_on_sample_embeddings(spark, medium_dir, tmp_path):
    (x, labels), job = read_sample_vectors(medium_dir), vectors.approx_vector_neighbours
    neighbours = frame(job(spark, medium_dir, str(tmp_path)), "vec_id", "neighbour_no")
    recall = compute_recall(neighbours, x, 25).mean()
    assert recall >= 0.9 and recall == pytest.approx(
        stored(spark, tmp_path, "search").first().audited_recall, abs=0.03
    )
    majority_labels = [
        np.bincount(votes).argmax()
        for votes in labels[neighbours.neighbour_id].reshape(-1, 25)
    ]
    assert list(neighbours.predicted_label) == list(np.repeat(majority_labels, 25))


def test_search_splits_skewed_buckets_and_covers_outliers_with_few_comparisons(
    spark, configure, monkeypatch
):
    """A quarter of the vectors are duplicates, a third are near-duplicates, and a few are outliers."""
    configure(BROADCAST_ROWS, 0)
    rng = np.random.default_rng(0)
    x = (
        rng.normal(size=(120, 32)).repeat(25, axis=0)
        + rng.normal(size=(3_000, 32)) / 20
    )
    x[:750], x[-5:] = x[0], 1e4 * x[-5:]
    x[750:1_750] = x[750] + rng.normal(size=(1_000, 3)) @ rng.normal(size=(3, 32)) / 1e7
    df = spark.createDataFrame(pa.table({"key": range(len(x)), "v": list(x)}))
    grouped_data_cls = type(df.groupBy())
    bucket_sizes = []
    original_apply = grouped_data_cls.applyInArrow

    def record_bucket_sizes(grouped, func, schema):
        if schema == NEIGHBOUR_LIST_SCHEMA and "is_member" in grouped._df.columns:
            bucket_sizes.extend(
                grouped.agg({"*": "count", "is_member": "count_if"})
                .drop("bucket")
                .collect()
            )
        return original_apply(grouped, func, schema)

    monkeypatch.setattr(grouped_data_cls, "applyInArrow", record_bucket_sizes)
    neighbours = frame(
        find_neighbours(get_valid_vectors(df, "v"), "key", 10).links,
        "id",
        "neighbour_no",
    )
    recall = compute_recall(neighbours, x, 10)
    assert (
        recall[:750].min() == 1
        and recall[750:1_750].mean() >= 0.9
        and recall[1_750:].mean() >= 0.9
    )
    assert (
        np.min(bucket_sizes, axis=1).max() < 300
        and np.prod(bucket_sizes, axis=1).sum() < len(x) ** 2 / 4
    )


def test_neighbours_are_independent_of_partitioning(spark):
    df = spark.createDataFrame(
        pa.table(
            {"key": range(400), "v": list(np.random.default_rng(1).random((400, 6)))}
        )
    )
    assert_tables_equal(
        *(
            find_neighbours(get_valid_vectors(df.repartition(n), "v"), "key", 3).links
            for n in (1, 5)
        )
    )


@pytest.mark.parametrize("n_rows", [1, 4])
def test_small_input_returns_all_other_vectors_as_neighbours(spark, tmp_path, n_rows):
    x = np.arange(n_rows, dtype=float)[:, None]
    neighbours = vectors.approx_vector_neighbours(
        spark, write_vectors(tmp_path, x, [7, 3, None, None][:n_rows])
    )
    neighbours = frame(neighbours, "vec_id", "neighbour_no")
    assert len(neighbours) == n_rows * (n_rows - 1)
    if len(neighbours):
        assert compute_recall(neighbours, x, 3).min() == 1 and list(
            neighbours.predicted_label[::3]
        ) == [3, 7, 3, 3]


def check_components(spark, data_dir, output_dir, x):
    actual = frame(
        vectors.wide_principal_components(spark, data_dir, str(output_dir)),
        "component",
        "position",
    )
    is_constant = np.ptp(x, axis=0) == 0
    scaled = np.where(is_constant, 0, x - x.mean(axis=0)) / np.where(
        is_constant, 1, x.std(axis=0)
    )
    _, singular_values, axes = np.linalg.svd(scaled, full_matrices=False)
    cumulative_variance_ratio = (
        np.cumsum(singular_values**2) / (singular_values**2).sum()
    )
    axes = axes[: np.argmax(cumulative_variance_ratio >= 0.95) + 1]
    axes *= np.sign(axes[np.arange(len(axes)), abs(axes).argmax(axis=1)])[:, None]
    assert_close(actual.loading, axes.ravel(), 1e-6)
    spectrum = np.column_stack(
        [singular_values**2 / (len(x) - 1), singular_values, cumulative_variance_ratio]
    )[: len(axes)]
    assert_close(actual.iloc[:: x.shape[1], 3:], spectrum)
    assert_close(
        np.stack(frame(stored(spark, output_dir, "scores")).scores),
        scaled @ axes.T,
        1e-5,
    )
    covariances = frame(
        stored(spark, output_dir, "covariances"), "position_i", "position_j"
    )
    correlation = np.where(
        is_constant | is_constant[:, None], np.nan, scaled.T @ scaled / len(x)
    )
    assert_close(
        covariances.iloc[:, 2:].T,
        [matrix.ravel() for matrix in (np.cov(x.T), np.cov(scaled.T), correlation)],
    )


def test_pca_on_sample_embeddings_with_uneven_tiles(
    spark, medium_dir, tmp_path, configure
):
    configure(TILE_WIDTH, 27)
    check_components(spark, medium_dir, tmp_path, read_sample_vectors(medium_dir)[0])


def test_pca_block_width_stays_small_for_a_thousand_dimensions(
    spark, tmp_path, monkeypatch
):
    rng = np.random.default_rng(0)
    widths = []
    original_times = TiledScatter.times
    x = (
        1e3
        + rng.normal(size=(400, 40)) @ rng.normal(size=(40, 1_000))
        + rng.normal(size=(400, 1_000)) / 9
    )
    x[:, 5], x[-1] = 0.1, x[0]
    monkeypatch.setattr(
        TiledScatter,
        "times",
        lambda self, block: widths.append(block.shape[1])
        or original_times(self, block),
    )
    check_components(spark, write_vectors(tmp_path, x), tmp_path, x)
    assert max(widths) == 64


@pytest.mark.parametrize("n_rows", [0, 1, 3])
def test_pca_returns_no_components_for_zero_variance(spark, tmp_path, n_rows):
    assert (
        vectors.wide_principal_components(
            spark, write_vectors(tmp_path, np.full((n_rows, 2), 0.1))
        ).count()
        == 0
    )
