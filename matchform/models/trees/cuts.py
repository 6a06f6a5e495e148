"""Candidate split thresholds. A node's candidates depend only on its rows, never on how the work is partitioned.

A node with up to ``N_BINS`` rows can split between any two of its values. Larger nodes split at the global quantiles,
falling back to a grid over the node's own range when all its values for a feature lie in one quantile bin. A node
therefore evaluates at most ``N_BINS`` thresholds per feature, and any two distinct rows can still be separated.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, expr, lead, posexplode

from matchform.models.training import TrainingSet
from matchform.operators.selection import INITIAL_BUCKET_SQL

BIN_BITS = 8
N_BINS = 1 << BIN_BITS
_SIGN_BIT = np.uint64(1 << 63)
_CARDINALITY_SAMPLE_SIZE = 16_384


class QuantileBins(NamedTuple):
    """Per-feature ascending bin edges (``cuts``) ending in infinity, and the cumulative row count at each edge."""

    cuts: Sequence[np.ndarray]
    rows_up_to: Sequence[np.ndarray]

    @classmethod
    def fit(cls, training: TrainingSet) -> QuantileBins:
        """Count rows in narrow, fixed buckets, merging them into equal-frequency bins if there are over ``N_BINS``."""
        values = training.rows.select(
            posexplode(array(*training.features)).alias("at", "value")
        )
        buckets = values.groupBy("at", expr(INITIAL_BUCKET_SQL).alias("cell")).agg(
            F.min("value").alias("low"),
            F.max("value").alias("high"),
            count("*").alias("count"),
        )
        feature_window = Window.partitionBy("at")
        ranked = buckets.withColumns(
            {
                "above": lead("low").over(feature_window.orderBy("low")),
                "rank": F.sum("count").over(feature_window.orderBy("low")),
                "n_cells": count("*").over(feature_window),
            }
        )
        is_bin_edge = f"rank * {N_BINS} DIV {training.n_rows} > (rank - count) * {N_BINS} DIV {training.n_rows}"
        edge_buckets = ranked.where(f"n_cells <= {N_BINS} OR {is_bin_edge}")
        edges = sorted(
            edge_buckets.selectExpr(
                "at", "coalesce(high / 2 + above / 2, double('inf'))", "rank"
            ).collect()
        )
        per_feature = (
            zip(*(row[1:] for row in edges if row.at == idx))
            for idx in range(len(training.features))
        )
        return cls(*zip(*(map(np.array, columns) for columns in per_feature)))

    def bins(self, x: np.ndarray) -> np.ndarray:
        """Return each value's bin index, such that ``value <= cuts[b]`` if and only if ``bin <= b``."""
        return np.array(
            [
                np.searchsorted(edges, values).astype(np.uint8)
                for edges, values in zip(self.cuts, x.T)
            ]
        ).T

    def most_rows_beside(
        self, features: np.ndarray, thresholds: np.ndarray
    ) -> np.ndarray:
        """Return upper bounds on the number of training rows at or below, and above, each threshold."""
        counts = np.zeros((len(features), 2), np.int64)
        for feature, (edges, cum_counts) in enumerate(zip(*self)):
            mask = features == feature
            counts[mask, 0] = cum_counts[np.searchsorted(edges, thresholds[mask])]
            counts[mask, 1] = (
                cum_counts[-1]
                - np.r_[0, cum_counts][
                    np.searchsorted(edges, thresholds[mask], "right")
                ]
            )
        return counts


def _to_sortable_ints(values: np.ndarray) -> np.ndarray:
    """Map doubles to unsigned integers with the same sort order."""
    bits = (np.asarray(values, np.float64) + 0.0).view(np.uint64)
    return np.where(bits >= _SIGN_BIT, ~bits, bits | _SIGN_BIT)


def dense_rank_values(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values and each value's dense rank. Low-cardinality input is deduplicated first."""
    sample = values[:_CARDINALITY_SAMPLE_SIZE]
    if 2 * len(np.unique(sample)) < len(sample):
        codes, distinct = pd.factorize(values, use_na_sentinel=False)
        distinct, ranks = np.unique(distinct, return_inverse=True)
        return distinct, ranks.take(codes)
    # Sorting the high bits with the index packed into the low bits is faster than argsort, and nearly sorts the values.
    index_mask = np.uint64((1 << len(values).bit_length()) - 1)
    order = (
        np.sort(
            _to_sortable_ints(values) & ~index_mask
            | np.arange(len(values), dtype=np.uint64)
        )
        & index_mask
    ).view(np.int64)
    values = values.take(order)
    values = values.take(refined_order := values.argsort(stable=True))
    is_new = np.ones(len(values), bool)
    ranks = np.empty(len(values), np.int32)
    is_new[1:] = values[1:] != values[:-1]
    ranks[order.take(refined_order)] = is_new.cumsum(dtype=np.int32) - 1
    return values.compress(is_new), ranks


class RangeGrid(NamedTuple):
    """``N_BINS`` bins per range, each spanning equally many doubles. A range's endpoints never share a bin."""

    first: np.ndarray
    shift: np.ndarray

    @classmethod
    def over(cls, low: np.ndarray, high: np.ndarray) -> RangeGrid:
        diff_mask = _to_sortable_ints(low) ^ _to_sortable_ints(high)
        for step in (1, 2, 4, 8, 16, 32):
            diff_mask = diff_mask | diff_mask >> step
        diff_mask = diff_mask | N_BINS - 1
        return cls(
            _to_sortable_ints(low) & ~diff_mask,
            np.bitwise_count(diff_mask).astype(np.uint64) - BIN_BITS,
        )

    def take(self, indices: np.ndarray) -> RangeGrid:
        return RangeGrid(self.first[indices], self.shift[indices])

    def bins(self, values: np.ndarray) -> np.ndarray:
        """Return each value's bin index, clipping out-of-range values (e.g. from held-out rows) to the nearest bin."""
        unclipped_bins = (
            np.maximum(_to_sortable_ints(values), self.first) - self.first >> self.shift
        )
        return np.minimum(unclipped_bins, N_BINS - 1).astype(np.int64)

    def cuts(self, bins: np.ndarray) -> np.ndarray:
        """Return the inclusive upper edge of each bin."""
        ordinals = (
            self.first
            + (bins.astype(np.uint64) << self.shift)
            + ((1 << self.shift) - 1)
        )
        return np.where(
            ordinals >= _SIGN_BIT,
            ordinals ^ _SIGN_BIT,
            ~np.minimum(ordinals, _SIGN_BIT - 2),
        ).view(np.float64)
