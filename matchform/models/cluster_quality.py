"""Clustering evaluation metrics. Each takes several sets of centres and returns one row per set."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction
from functools import partial
from math import comb

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame

from matchform.models.geometry import distances, assign_clusters
from matchform.models.kmeans import CentreSet
from matchform.models.training import Batch, TrainingSet
from matchform.session import create_small_df

MAX_EXACT_SILHOUETTE_ROWS = 50_000
_BATCH_ROWS = 256


class _ClusterAssignment:
    """Indexes clusters globally across all centre sets, so a single array can cover every cluster."""

    def __init__(self, centre_sets: Sequence[CentreSet]):
        self.sets = centre_sets
        self.starts = np.cumsum([0, *(len(cs.ids) for cs in centre_sets)])
        self.n_clusters = int(self.starts[-1])

    def clusters(self, x: np.ndarray) -> np.ndarray:
        """Return each row's global cluster index in each centre set, with shape (n_sets, n_rows)."""
        nearest = [
            mask.argmax(axis=0)
            for mask, _ in assign_clusters(x, [cs.centres for cs in self.sets])
        ]
        return (
            np.reshape(nearest, (len(self.sets), len(x))).astype(int)
            + self.starts[:-1, None]
        )

    def total(
        self, clusters: np.ndarray, values: np.ndarray | float = 1.0
    ) -> np.ndarray:
        return np.bincount(
            clusters.ravel(),
            np.broadcast_to(values, clusters.shape).ravel(),
            self.n_clusters,
        )

    def occupied(self, sizes: np.ndarray) -> list[tuple[int, np.ndarray]]:
        """Return each centre set's k and the global indices of its non-empty clusters."""
        spans = zip(self.sets, self.starts, self.starts[1:])
        return [
            (cs.k, start + np.flatnonzero(sizes[start:end])) for cs, start, end in spans
        ]


def separation_scores(
    dataset: TrainingSet, centre_sets: Sequence[CentreSet]
) -> DataFrame:
    """Compute the Davies-Bouldin (lower is better) and Calinski-Harabasz indices from the empirical cluster means."""
    assignment = _ClusterAssignment(centre_sets)

    def sum_by_cluster(batch: Batch) -> np.ndarray:
        clusters = assignment.clusters(batch.x)
        return np.column_stack(
            [assignment.total(clusters, values) for values in (1.0, *batch.x.T)]
        )

    totals = dataset.total(sum_by_cluster)
    sizes = totals[:, 0]
    means = totals[:, 1:] / np.maximum(totals[:, :1], 1)

    def sum_dispersion(batch: Batch) -> np.ndarray:
        clusters = assignment.clusters(batch.x)
        deviations = batch.x - means[clusters]
        # The mean of identical rows can differ from them by rounding error, which must not count as dispersion.
        squares = np.where(
            abs(deviations) > 1e-12 * abs(batch.x), deviations * deviations, 0.0
        ).sum(axis=2)
        return np.array(
            [
                assignment.total(clusters, np.sqrt(squares)),
                assignment.total(clusters, squares),
            ]
        )

    summed_distances, summed_squares = dataset.total(sum_dispersion)

    def compute_scores(ids: np.ndarray) -> tuple[float | None, float | None]:
        if len(ids) < 2:
            return None, None
        radii = summed_distances[ids] / sizes[ids]
        centre_dists = distances(means[ids], means[ids])
        davies_bouldin = (
            (
                (radii[:, None] + radii)
                / np.where(centre_dists > 0, centre_dists, np.inf)
            )
            .max(axis=1)
            .mean()
        )
        between = sizes[ids] @ (
            (means[ids] - sizes[ids] @ means[ids] / dataset.n_rows) ** 2
        ).sum(axis=1)
        within = summed_squares[ids].sum()
        return davies_bouldin, (
            between / within * (dataset.n_rows - len(ids)) / (len(ids) - 1)
            if within
            else 1.0
        )

    rows = [
        (k, len(ids), *compute_scores(ids)) for k, ids in assignment.occupied(sizes)
    ]
    return create_small_df(
        dataset.spark,
        rows,
        "k int, n_clusters int, davies_bouldin double, calinski_harabasz double",
    )


def _mutual_information(counts: np.ndarray) -> float:
    joint = counts / counts.sum()
    independent = np.outer(joint.sum(axis=1), joint.sum(axis=0))
    return max(
        joint[joint > 0] @ np.log(joint[joint > 0] / independent[joint > 0]), 0.0
    )


def _adjusted_rand(counts: np.ndarray) -> float:
    """Compute the adjusted Rand index. Pair counts use Python ints because they overflow 64 bits on large tables."""
    same_both, same_cluster, same_label, total_pairs = (
        sum(comb(int(size), 2) for size in np.ravel(sizes))
        for sizes in (counts, counts.sum(axis=1), counts.sum(axis=0), counts.sum())
    )
    expected = Fraction(same_cluster * same_label, total_pairs or 1)
    denominator = Fraction(same_cluster + same_label, 2) - expected
    return float((same_both - expected) / denominator) if denominator else 1.0


def label_agreement(
    dataset: TrainingSet, centre_sets: Sequence[CentreSet]
) -> DataFrame:
    """Compute the mutual information (in nats) and adjusted Rand index between clusters and labels."""
    assignment = _ClusterAssignment(centre_sets)

    def build_contingency_table(batch: Batch) -> np.ndarray:
        clusters = assignment.clusters(batch.x)
        return np.column_stack(
            [assignment.total(clusters, batch.labels == label) for label in (0, 1)]
        )

    counts = dataset.total(build_contingency_table)
    rows = [
        (
            k,
            dataset.n_rows,
            _mutual_information(counts[ids]),
            _adjusted_rand(counts[ids]),
        )
        for k, ids in assignment.occupied(counts.sum(axis=1))
    ]
    return create_small_df(
        dataset.spark,
        rows,
        "k int, n_rows bigint, mutual_info double, adjusted_rand double",
    )


def _silhouette_sums(
    assignment: _ClusterAssignment, sizes: np.ndarray, peers: Broadcast, batch: Batch
) -> np.ndarray:
    """Sum a batch's silhouette scores per centre set.

    ``peers`` holds the reference points with their cluster index and sample weight in each set.
    """
    points, peer_clusters, peer_weights = peers.value
    weights = np.zeros((len(points), assignment.n_clusters))
    np.put_along_axis(weights, peer_clusters, peer_weights, axis=1)
    weights /= np.maximum(weights.sum(axis=0), 1.0)
    sums = np.zeros(len(assignment.sets))
    clusters = assignment.clusters(batch.x).T
    for start in range(0, len(batch.x), _BATCH_ROWS):
        x, ids = (
            batch.x[start : start + _BATCH_ROWS],
            clusters[start : start + _BATCH_ROWS],
        )
        mean_distances = sum(
            distances(x, points[i : i + _BATCH_ROWS]) @ weights[i : i + _BATCH_ROWS]
            for i in range(0, len(points), _BATCH_ROWS)
        )
        intra_dist = (
            np.take_along_axis(mean_distances, ids, axis=1)
            * sizes[ids]
            / np.maximum(sizes[ids] - 1, 1)
        )
        np.put_along_axis(mean_distances, ids, np.inf, axis=1)
        inter_dist = np.minimum.reduceat(
            np.where(sizes > 0, mean_distances, np.inf), assignment.starts[:-1], axis=1
        )
        max_dist = np.maximum(intra_dist, inter_dist)
        is_valid = (sizes[ids] > 1) & (max_dist > 0) & np.isfinite(max_dist)
        sums += np.divide(
            inter_dist - intra_dist,
            max_dist,
            out=np.zeros_like(max_dist),
            where=is_valid,
        ).sum(axis=0)
    return sums


def silhouette(
    dataset: TrainingSet,
    centre_sets: Sequence[CentreSet],
    n_peers: int | None = None,
    min_peers_per_cluster: int = 128,
) -> DataFrame:
    """Compute the mean silhouette coefficient using Euclidean distance.

    The exact score needs all pairwise distances, so it is limited to ``MAX_EXACT_SILHOUETTE_ROWS`` rows. Setting
    ``n_peers`` removes the limit by comparing each row with about that many reference points per centre set. These are
    importance-sampled per cluster, favouring outlying rows, and weighted by inverse probability (Altieri et al., 2021).
    """
    if n_peers is None and dataset.n_rows > MAX_EXACT_SILHOUETTE_ROWS:
        raise ValueError(
            f"the exact silhouette takes at most {MAX_EXACT_SILHOUETTE_ROWS} rows; pass n_peers"
        )
    assignment = _ClusterAssignment(centre_sets)
    centres = np.reshape(
        [centre for cs in centre_sets for centre in cs.centres],
        (-1, len(dataset.features)),
    )

    def assign_with_distances(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        clusters = assignment.clusters(x)
        return clusters, np.linalg.norm(x - centres[clusters], axis=2)

    def compute_cluster_stats(batch: Batch) -> np.ndarray:
        clusters, dists = assign_with_distances(batch.x)
        return np.array([assignment.total(clusters), assignment.total(clusters, dists)])

    sizes, summed_distances = dataset.total(compute_cluster_stats)
    # A target of twice the cluster size samples every row with probability 1, which gives the exact score.
    target_sizes = (
        2 * sizes
        if n_peers is None
        else np.maximum(n_peers * sizes / dataset.n_rows, min_peers_per_cluster)
    )

    def sample_peers(batch: Batch) -> list[tuple[np.ndarray, ...]]:
        clusters, dists = assign_with_distances(batch.x)
        dist_fractions = dists / np.maximum(
            summed_distances[clusters], np.finfo(float).tiny
        )
        sample_probs = np.minimum(
            target_sizes[clusters] * (1 / sizes[clusters] + dist_fractions) / 2, 1.0
        )
        weights = ((batch.draws < sample_probs) / sample_probs).T.astype(np.float32)
        sampled = weights.any(axis=1)
        return (
            [(batch.x[sampled], clusters.T[sampled].astype(np.int32), weights[sampled])]
            if sampled.any()
            else []
        )

    sums = np.zeros(0)
    if centre_sets:
        peers = dataset.spark.sparkContext.broadcast(
            tuple(map(np.concatenate, zip(*dataset.total(sample_peers))))
        )
        sums = dataset.total(partial(_silhouette_sums, assignment, sizes, peers))
        peers.unpersist()
    rows = [
        (k, dataset.n_rows, len(ids), total / dataset.n_rows if len(ids) > 1 else None)
        for (k, ids), total in zip(assignment.occupied(sizes), sums)
    ]
    return create_small_df(
        dataset.spark, rows, "k int, n_rows bigint, n_clusters int, silhouette double"
    )
