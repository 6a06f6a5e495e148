"""Exact order statistics without sorting or shuffling the table.

The first scan builds a histogram with fixed buckets that widen with magnitude. Each further scan subdivides only the
buckets that contain a target rank, so a trillion rows need about four scans. Only per-bucket aggregates are shuffled,
and the number of buckets is bounded, whereas Spark's exact ``percentile`` collects every distinct value in one buffer.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from matchform.functions.literals import number, quoted
from matchform.session import TASK_ROWS, run_concurrently

# The sixteenth root gives bucket widths of about 0.2% of the value, similar to a logarithm but much cheaper.
INITIAL_BUCKET_SQL = """if(abs(double(value)) = double('inf'), value,
    signum(value) * rint(8192 * sqrt(sqrt(sqrt(sqrt(least(abs(double(value)), 1e19)))))))"""
_N_SUB_BUCKETS = 4096
_MAX_SORTED_ROWS = 10_000


class _Bucket(NamedTuple):
    """A closed range of one column containing ``size`` values. ``rank`` is the target rank within the bucket."""

    column: str
    low: float
    high: float
    size: int
    rank: int

    @property
    def is_settled(self) -> bool:
        return self.low == self.high or self.rank in (0, self.size - 1)

    @property
    def value(self) -> float:
        return self.low if self.rank == 0 else self.high


class _Histogram(NamedTuple):
    column: str
    lows: np.ndarray
    highs: np.ndarray
    sizes: np.ndarray

    @property
    def n_values(self) -> int:
        return int(self.sizes.sum())

    def locate(self, rank: int) -> _Bucket:
        cum_counts = np.cumsum(self.sizes)
        i = np.searchsorted(cum_counts, rank, side="right")
        size = int(self.sizes[i])
        return _Bucket(
            self.column,
            self.lows[i].item(),
            self.highs[i].item(),
            size,
            rank - int(cum_counts[i]) + size,
        )


def _build_histograms(
    df: DataFrame, columns: Sequence[str], values: Sequence[str], bucket_sql: str
) -> list[_Histogram]:
    stacked = df.selectExpr(f"posexplode(array({', '.join(values)})) AS (slot, value)")
    bucketed = stacked.where("value IS NOT NULL AND NOT isnan(value)").selectExpr(
        "*", f"{bucket_sql} AS cell"
    )
    counts = (
        bucketed.groupBy("slot", "cell")
        .agg(F.min("value").alias("low"), F.max("value"), count("*"))
        .drop("cell")
    )
    table = counts.toArrow().sort_by("low")
    slots, *stats = (column.to_numpy() for column in table.columns)
    return [
        _Histogram(name, *(stat[slots == slot] for stat in stats))
        for slot, name in enumerate(columns)
    ]


def _build_initial_histograms(
    df: DataFrame, columns: Sequence[str]
) -> list[_Histogram]:
    return _build_histograms(
        df, columns, [quoted(name) for name in columns], INITIAL_BUCKET_SQL
    )


def _bucket_filter_sql(cell: _Bucket) -> str:
    return f"{quoted(cell.column)} BETWEEN {number(cell.low)} AND {number(cell.high)}"


def _refine_buckets(df: DataFrame, buckets: Sequence[_Bucket]) -> list[_Bucket]:
    lows = ", ".join(number(bucket.low) for bucket in buckets)
    widths = ", ".join(number(float(bucket.high - bucket.low)) for bucket in buckets)
    histograms = _build_histograms(
        df.where(" OR ".join(map(_bucket_filter_sql, buckets))),
        [bucket.column for bucket in buckets],
        [
            f"if({_bucket_filter_sql(bucket)}, {quoted(bucket.column)}, NULL)"
            for bucket in buckets
        ],
        f"floor((value - array({lows})[slot]) / array({widths})[slot] * {_N_SUB_BUCKETS})",
    )
    return [
        histogram.locate(bucket.rank) for histogram, bucket in zip(histograms, buckets)
    ]


def exact_quantiles(
    df: DataFrame, probabilities: Mapping[str, Sequence[float]]
) -> dict[str, list[float | None]]:
    """Compute linearly interpolated quantiles for several columns, ignoring nulls and NaN. Empty columns give None."""
    if not probabilities:
        return {}
    df = df.selectExpr(
        *(f"double({quoted(name)}) AS {quoted(name)}" for name in probabilities)
    )
    histograms = {
        hist.column: hist
        for hist in _build_initial_histograms(df, list(probabilities))
        if hist.n_values
    }
    positions = {
        name: [p * (hist.n_values - 1) for p in probabilities[name]]
        for name, hist in histograms.items()
    }
    buckets = {
        (name, rank): histograms[name].locate(rank)
        for name in positions
        for position in positions[name]
        for rank in (math.floor(position), math.ceil(position))
    }
    while unresolved := [
        target for target, bucket in buckets.items() if not bucket.is_settled
    ]:
        buckets.update(
            zip(
                unresolved,
                _refine_buckets(df, [buckets[target] for target in unresolved]),
            )
        )

    def interpolate(name: str, position: float) -> float:
        lower = buckets[name, math.floor(position)].value
        upper = buckets[name, math.ceil(position)].value
        return lower if lower == upper else lower + (upper - lower) * (position % 1)

    return {
        name: (
            [interpolate(name, pos) for pos in positions[name]]
            if name in positions
            else [None] * len(column_probs)
        )
        for name, column_probs in probabilities.items()
    }


def keys_at_ranks(
    df: DataFrame, order: Sequence[str], ranks_fn: Callable[[int], Sequence[int]]
) -> tuple[int, dict[int, tuple[int, ...]]]:
    """Return the row count n and the sort key at each zero-based rank in ``ranks_fn(n)``.

    ``order`` must name non-null integer columns that together form a unique key.
    """
    df = df.selectExpr(*(f"bigint({quoted(name)}) AS {quoted(name)}" for name in order))
    (histogram,) = _build_initial_histograms(df, order[:1])
    ranks = sorted(set(ranks_fn(histogram.n_values)))
    keys = run_concurrently(
        df.sparkSession,
        (partial(_find_key_in_bucket, df, histogram.locate(rank)) for rank in ranks),
    )
    return histogram.n_values, dict(zip(ranks, keys))


def _find_key_in_bucket(keys: DataFrame, cell: _Bucket) -> tuple[int, ...]:
    """Find the target key by refining the bucket until it is small enough to sort, breaking ties on later columns."""
    max_sort_rows = min(_MAX_SORTED_ROWS, TASK_ROWS.of(keys.sparkSession))
    tie_breakers = keys.columns[1:]
    keys = keys.where(_bucket_filter_sql(cell))
    while cell.size > max_sort_rows:
        if cell.low < cell.high:
            (cell,) = _refine_buckets(keys, [cell])
        elif tie_breakers:
            cell = _build_initial_histograms(keys, [tie_breakers.pop(0)])[0].locate(
                cell.rank
            )
        else:
            raise ValueError(
                f"{cell.size} rows are equal in {keys.columns}, so they have no order"
            )
        keys = keys.where(_bucket_filter_sql(cell))
    return tuple(keys.orderBy(*keys.columns).offset(cell.rank).first())
