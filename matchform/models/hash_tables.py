"""Multi-probe random-projection LSH (Charikar, 2002; Lv et al., 2007) and exact neighbour search within a bucket.

A vector's hash code has one bit per random direction, set when its projection exceeds a threshold near the median.
A query probes its own bucket and the buckets reached by flipping the bits with the smallest margins.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa

MAX_PROBES = 64
MAX_BITS = 40
NEIGHBOUR_LIST_SCHEMA = "id long, neighbours array<long>, distances array<double>"
_FLIPPED_BITS = 8
_TUNING_TABLES = 48
_VALUES_PER_CHUNK = 1 << 22


class Hyperplanes(NamedTuple):
    """Random hyperplanes for one hash table at a given bucket split ``level``."""

    seed: int
    table: int
    level: int
    n_bits: int

    def project(self, x: np.ndarray) -> np.ndarray:
        directions = np.random.default_rng(self).normal(size=(x.shape[1], self.n_bits))
        return x @ (directions / np.linalg.norm(directions, axis=0))

    def thresholds(self, sample: np.ndarray) -> np.ndarray:
        """Return random quantiles near the median, so tables differ even when their directions are similar."""
        quantiles = np.random.default_rng([*self, 1]).uniform(0.4, 0.6, self.n_bits)
        return np.array(
            [
                np.quantile(projection, q)
                for projection, q in zip(self.project(sample).T, quantiles)
            ]
        )

    def codes(self, x: np.ndarray, thresholds: np.ndarray, n_probes: int) -> np.ndarray:
        """Return each row's hash code, then its other probes ordered by the summed squared margins of flipped bits."""
        margins = self.project(x) - thresholds
        base_codes = (margins > 0) @ (1 << np.arange(self.n_bits))
        flip_bits = np.argsort(abs(margins), axis=1)[
            :, : min(n_probes - 1, _FLIPPED_BITS)
        ]
        subsets = (
            np.arange(1 << flip_bits.shape[1]) >> np.arange(flip_bits.shape[1])[:, None]
            & 1
        )
        costs = np.take_along_axis(margins, flip_bits, axis=1) ** 2 @ subsets
        probe_order = np.argsort(costs, axis=1, kind="stable")[:, :n_probes]
        return base_codes[:, None] ^ np.take_along_axis(
            (1 << flip_bits) @ subsets, probe_order, axis=1
        )


class ProbeConfig(NamedTuple):
    n_tables: int
    n_probes: int


def tune_probe_config(
    queries: np.ndarray, neighbours: np.ndarray, n_bits: int, seed: int, recall: float
) -> ProbeConfig:
    """Return the config with the fewest total probes that reaches the target ``recall`` on ``queries``.

    ``neighbours`` holds the known neighbours, with shape (n_queries, n_neighbours, n_features). If no config reaches
    the target, the largest one is returned.
    """
    first_hit = np.full(neighbours.shape[:2], MAX_PROBES)
    recalls = []
    for table in range(_TUNING_TABLES):
        planes = Hyperplanes(seed, table, 0, n_bits)
        thresholds = planes.thresholds(queries)
        neighbour_codes = planes.codes(
            np.concatenate(neighbours), thresholds, 1
        ).reshape(*first_hit.shape, 1)
        is_probed = (
            neighbour_codes == planes.codes(queries, thresholds, MAX_PROBES)[:, None]
        )
        first_hit = np.minimum(
            first_hit,
            np.where(is_probed.any(axis=2), is_probed.argmax(axis=2), MAX_PROBES),
        )
        recalls.append(
            np.bincount(first_hit.ravel(), minlength=MAX_PROBES)[:MAX_PROBES].cumsum()
            / first_hit.size
        )
    valid_configs = [
        ProbeConfig(*counts)
        for counts in (np.argwhere(np.array(recalls) >= recall) + 1).tolist()
    ]
    return min(
        valid_configs, key=np.prod, default=ProbeConfig(_TUNING_TABLES, MAX_PROBES)
    )


class NeighbourPairs(NamedTuple):
    """Query and neighbour id pairs with their distances. ``best`` sorts them by query, distance and neighbour."""

    query: np.ndarray
    distance: np.ndarray
    neighbour: np.ndarray

    @classmethod
    def best(cls, parts: Iterable[NeighbourPairs], k: int) -> NeighbourPairs:
        """Return each query's ``k`` nearest distinct neighbours. Duplicate pairs must have identical distances."""
        columns = [np.concatenate(arrays) for arrays in zip(*parts)]
        order = np.lexsort(columns[::-1])
        query = columns[0][order]
        neighbour = columns[2][order]
        is_first = np.ones(len(order), bool)
        is_first[1:] = (query[1:] != query[:-1]) | (neighbour[1:] != neighbour[:-1])
        order, query = order[is_first], query[is_first]
        top_k = order[np.arange(len(query)) - np.searchsorted(query, query) < k]
        return cls(*(column[top_k] for column in columns))

    @classmethod
    def from_lists(cls, table: pa.Table) -> NeighbourPairs:
        distances, neighbours = (
            table[name].combine_chunks() for name in ("distances", "neighbours")
        )
        query = np.repeat(table["id"].to_numpy(), neighbours.value_lengths().to_numpy())
        return cls(
            query, distances.flatten().to_numpy(), neighbours.flatten().to_numpy()
        )

    def to_lists(self) -> pa.Table:
        ids, starts = np.unique(self.query, return_index=True)
        offsets = np.append(starts, len(self.query)).astype(np.int32)
        neighbours, distances = (
            pa.ListArray.from_arrays(offsets, array)
            for array in (self.neighbour, self.distance)
        )
        return pa.table({"id": ids, "neighbours": neighbours, "distances": distances})


class Points(NamedTuple):
    ids: np.ndarray
    x: np.ndarray

    def take(self, indices: np.ndarray | slice) -> Points:
        return Points(self.ids[indices], self.x[indices])

    def nearest_among(
        self, candidates: Points, k: int, radii: np.ndarray | float = np.inf
    ) -> NeighbourPairs:
        """Return each point's exact ``k`` nearest candidates within ``radii``, excluding the point itself."""
        chunk_size, radii = _VALUES_PER_CHUNK // len(
            candidates.ids
        ) + 1, np.broadcast_to(radii, len(self.ids))
        chunks = (
            slice(start, start + chunk_size)
            for start in range(0, len(self.ids), chunk_size)
        )
        results = (
            self.take(chunk)._nearest(candidates, k, radii[chunk]) for chunk in chunks
        )
        return NeighbourPairs(*map(np.concatenate, zip(*results)))

    def _nearest(self, candidates: Points, k: int, radii: np.ndarray) -> NeighbourPairs:
        """Prefilter pairs with a matrix product, allowing for rounding error, then compute their exact distances."""
        query_x = self.x - candidates.x[0]
        candidate_x = candidates.x - candidates.x[0]
        candidate_sq_norms = (candidate_x * candidate_x).sum(axis=1)
        scores = (-2 * query_x) @ candidate_x.T + candidate_sq_norms
        kth = min(k, len(candidate_x) - 1)
        query_sq_norms = (query_x * query_x).sum(axis=1)
        cutoff = np.minimum(
            np.partition(scores, kth, axis=1)[:, kth], radii * radii - query_sq_norms
        )
        tolerance = 1e-11 * (query_sq_norms + abs(cutoff))
        row, col = np.nonzero(
            (scores <= (cutoff + tolerance)[:, None])
            & (self.ids[:, None] != candidates.ids)
        )
        chunks = np.array_split(
            np.arange(len(row)), len(row) * query_x.shape[1] // _VALUES_PER_CHUNK + 1
        )
        dists = np.concatenate(
            [
                np.linalg.norm(self.x[row[idx]] - candidates.x[col[idx]], axis=1)
                for idx in chunks
            ]
        )
        mask = dists <= radii[row]
        return NeighbourPairs.best(
            [
                NeighbourPairs(
                    self.ids[row[mask]], dists[mask], candidates.ids[col[mask]]
                )
            ],
            k,
        )
