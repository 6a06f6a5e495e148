"""K-means|| centroid initialization over the full training set (Bahmani et al., 2012).

Each round samples many rows, weighted by squared distance to the nearest existing candidate, so even a tiny cluster is
sampled if it is far enough away. The candidates are then weighted by cluster size and reduced on the driver.

Weighted sampling uses exponential sort keys: a row's key is an exponential variate hashed from its id, divided by its
squared distance. The smallest keys give a fixed-size sample that is independent of row order and partitioning.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from matchform.functions.hashing import splitmix64
from matchform.models.geometry import nearest_centres, squared_distances
from matchform.models.training import Batch, TrainingSet, iter_batches
from matchform.operators.vectors import from_matrix, to_matrix

_log = logging.getLogger(__name__)

MAX_DRAWS = 200_000
_MIN_DRAWS = 100
_MIN_ROUNDS = 4
_MAX_ROUNDS = 40


def compute_cluster_stats(
    training: TrainingSet, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row count and sum of squared distances for each centroid's cluster."""

    def summarize_batch(batch: Batch) -> tuple[np.ndarray, np.ndarray]:
        nearest, sq_dists = nearest_centres(batch.x, centroids)
        return np.bincount(nearest, minlength=len(centroids)), np.bincount(
            nearest, sq_dists, len(centroids)
        )

    return training.total(summarize_batch)


def _sample_batch(
    drawn: np.ndarray, lot: np.ndarray, size: int, batch: Batch
) -> pa.RecordBatch:
    """Sample up to ``size`` distinct points that are not already in ``drawn``, using ``lot`` as the hash salt."""
    sq_dists = (
        nearest_centres(batch.x, drawn)[1] if len(drawn) else np.ones(len(batch.x))
    )
    batch = batch.where(sq_dists > 0)
    sq_dists = sq_dists[sq_dists > 0]
    uniform = (
        (splitmix64(splitmix64(batch.ids.astype(np.uint64)) + lot) >> 12) + 0.5
    ) / 2**52
    keys = -np.log(uniform) / sq_dists
    order = np.argsort(keys)
    for candidates in (order[: 2 * size], order):
        sampled = candidates[
            np.sort(np.unique(batch.x[candidates], axis=0, return_index=True)[1])[:size]
        ]
        if len(sampled) == size:
            break
    return pa.record_batch(
        {
            "time": keys[sampled],
            "id": batch.ids[sampled],
            "point": from_matrix(batch.x[sampled]),
        }
    )


def _sample_distinct_points(
    training: TrainingSet, drawn: np.ndarray, lot: np.ndarray, size: int
) -> pa.Table:
    features = training.features
    sample_batch = partial(_sample_batch, drawn, lot, size)

    def sample_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return map(
            sample_batch, iter_batches(record_batches, features, min_rows=100_000)
        )

    grouped = training.rows.mapInArrow(
        sample_partition, "time double, id long, point array<double>"
    ).groupBy("point")
    deduplicated = grouped.agg(F.min(struct("time", "id")).alias("first")).select(
        "first.*", "point"
    )
    return deduplicated.orderBy("time", "id").limit(size).toArrow()


class CentroidCandidates(NamedTuple):
    """Distinct candidate centroids, each weighted by the number of training rows nearest to it."""

    ids: np.ndarray
    points: np.ndarray
    weights: np.ndarray

    @classmethod
    def draw(cls, training: TrainingSet, k: int, seed: int) -> CentroidCandidates:
        """Sample ``2 * k`` rows per round until a round no longer halves the sum of squared distances.

        The sum is approximately the sample size divided by the largest sampled sort key, so it needs no extra pass.
        """
        if not 1 <= 2 * k <= MAX_DRAWS:
            raise ValueError(
                f"the number of centres must be from 1 to {MAX_DRAWS // 2}"
            )
        size = max(2 * k, _MIN_DRAWS)
        points = np.zeros((0, len(training.features)))
        ids = []
        prev_max_key = 0.0
        salts = np.random.default_rng(seed).integers(
            0, 2**64, (_MAX_ROUNDS, 1), np.uint64
        )
        for n_rounds, salt in enumerate(salts, 1):
            if len(sampled := _sample_distinct_points(training, points, salt, size)):
                points = np.vstack([points, to_matrix(sampled["point"])])
                ids = ids + sampled["id"].to_pylist()
            _log.info("%d candidate centres after %d rounds", len(ids), n_rounds)
            if len(sampled) < size or (
                n_rounds >= _MIN_ROUNDS
                and sampled["time"][-1].as_py() < 2 * prev_max_key
            ):
                break
            prev_max_key = sampled["time"][-1].as_py()
        return cls(np.array(ids), points, compute_cluster_stats(training, points)[0])

    def spread_out(self, n_centroids: int, rng: np.random.Generator) -> np.ndarray:
        """Select ``n_centroids`` candidate indices using greedy k-means++ (Arthur and Vassilvitskii, 2007).

        For any k, the first k indices initialize k clusters. Indices repeat only after all candidates are selected.
        """
        points, weights = self.points, self.weights
        selected = [rng.choice(len(points), p=weights / weights.sum())]
        (sq_dists,) = squared_distances(points[selected], points)
        while len(selected) < n_centroids:
            scores = weights * sq_dists if sq_dists.any() else weights
            trials = rng.choice(
                len(points), 2 + int(2 * np.log(n_centroids)), p=scores / scores.sum()
            )
            trial_sq_dists = np.minimum(
                sq_dists, squared_distances(points[trials], points)
            )
            best = (trial_sq_dists @ weights).argmin()
            selected.append(trials[best])
            sq_dists = trial_sq_dists[best]
        return np.array(selected)
