"""A cached, partitioned feature table and the aggregation passes used to fit models on it.

Each pass sends every task the current parameters of all models being fitted (all candidates, folds and restarts), and
merges the resulting model-sized summaries. A full search therefore needs only as many scans as its slowest fit.
"""

from __future__ import annotations

import io
import math
import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cached_property, reduce
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, expr, lit

from matchform.functions.hashing import uniform
from matchform.operators.moments import Moments, grouped_moments
from matchform.operators.splits import with_stratified_folds
from matchform.session import task_count

NO_FOLD = -1
"""Sentinel for the held-out fold that means: fit on all training rows."""

_MIN_PARTITION_ROWS = 2_000
_MAX_PARTITION_ROWS = 250_000
_FAN_IN = 32
_SUMMARY_SCHEMA = "part int, summary binary"


class Batch(NamedTuple):
    """A batch of training rows. ``draws`` holds a deterministic uniform random value per row."""

    ids: np.ndarray
    folds: np.ndarray
    labels: np.ndarray
    draws: np.ndarray
    x: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table, features: Sequence[str]) -> Batch:
        metadata = (rows[name].to_numpy() for name in ("id", "fold", "label", "draw"))
        return cls(*metadata, as_matrix(rows.select(features).columns))

    def where(self, mask: np.ndarray) -> Batch:
        return Batch(*(field[mask] for field in self))


def as_matrix(columns: Iterable[pa.Array | pa.ChunkedArray]) -> np.ndarray:
    """Stack Arrow feature columns into a NumPy matrix."""
    return np.column_stack(
        [column.to_numpy(zero_copy_only=False) for column in columns]
    )


def serialize_arrays(arrays: Iterable[np.ndarray]) -> bytes:
    """Serialize arrays consecutively in ``.npy`` format, which unlike pickle is safe to load from storage."""
    stream = io.BytesIO()
    for array in arrays:
        np.save(stream, array, allow_pickle=False)
    return stream.getvalue()


def from_bytes(content: bytes) -> list[np.ndarray]:
    stream, arrays = io.BytesIO(content), []
    while stream.tell() < len(content):
        arrays.append(np.load(stream))
    return arrays


def iter_batches(
    batches: Iterator[pa.RecordBatch], features: Sequence[str], min_rows: int = 1
) -> Iterator[Batch]:
    """Yield a partition as ``Batch`` objects; all but the last have at least ``min_rows`` rows."""
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= min_rows:
            yield Batch.of(pa.Table.from_batches(buffer), features)
            buffer = []
    if sum(map(len, buffer)):
        yield Batch.of(pa.Table.from_batches(buffer), features)


def apply_vectorized_udf(
    function: Callable[[np.ndarray], np.ndarray], features: Sequence[str]
) -> Column:
    """Compute a double column from the feature matrix with an Arrow UDF, for models too large for a SQL expression."""

    def apply(*columns: pa.Array) -> pa.Array:
        return pa.array(function(as_matrix(columns)), pa.float64(), from_pandas=True)

    return arrow_udf(apply, "double")(*features)


def _merge_summaries(first: Any, second: Any) -> Any:
    """Merge two summaries: add numbers and arrays, merge tuples by position and dicts by key, and concatenate lists."""
    if isinstance(first, tuple):
        return tuple(map(_merge_summaries, first, second))
    if isinstance(first, dict):
        return first | {
            key: _merge_summaries(first[key], value) if key in first else value
            for key, value in second.items()
        }
    return first + second


def _total(summaries: pa.Table) -> Any:
    return reduce(
        _merge_summaries,
        (
            pickle.loads(blob.as_buffer())
            for blob in summaries.sort_by("part")["summary"]
        ),
    )


def _serialize_summary(partition_id: int, summary: Any) -> pa.Table:
    return pa.table(
        {
            "part": pa.array([partition_id], pa.int32()),
            "summary": [pickle.dumps(summary)],
        }
    )


def sum_over_partitions(
    rows: DataFrame,
    n_partitions: int,
    summarize: Callable[[Iterator[pa.RecordBatch]], Iterator[Any]],
) -> Any:
    """Sum the summaries that ``summarize`` yields for each partition.

    Uses tree aggregation in a fixed order, which bounds the fan-in of each step and keeps results deterministic.
    """

    def summarize_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        summaries = summarize(record_batches)
        for first in summaries:
            yield from _serialize_summary(
                TaskContext.get().partitionId(),
                reduce(_merge_summaries, summaries, first),
            ).to_batches()

    def merge_group(summaries: pa.Table) -> pa.Table:
        return _serialize_summary(
            summaries["part"][0].as_py() // _FAN_IN, _total(summaries)
        )

    summaries = rows.mapInArrow(summarize_partition, _SUMMARY_SCHEMA)
    while n_partitions > _FAN_IN:
        n_partitions = math.ceil(n_partitions / _FAN_IN)
        grouped = summaries.withColumn("parent", expr(f"int(part DIV {_FAN_IN})"))
        grouped = grouped.repartitionById(n_partitions, "parent").groupBy("parent")
        summaries = grouped.applyInArrow(merge_group, _SUMMARY_SCHEMA)
    return _total(summaries.toArrow())


class TrainingSet:
    """Rows with no missing ``features``, cached for repeated passes within a ``with`` block.

    Given a binary ``label``, rows are also assigned to stratified folds. Rows are hash-partitioned and sorted by key,
    so partitions are balanced and a lost partition is recomputed identically. The shuffle is not worthwhile for only
    one or two passes; set ``in_place`` to keep the input partitioning.
    """

    def __init__(
        self,
        rows: DataFrame,
        features: Sequence[str],
        label: str | None = None,
        n_folds: int = 1,
        key: str = "match_id",
        n_rows: int | None = None,
        in_place: bool = False,
    ):
        self.spark = rows.sparkSession
        self.features = tuple(features)
        self.key = key
        self.n_folds = n_folds
        self.n_rows = rows.count() if n_rows is None else n_rows
        if not self.n_rows:
            raise ValueError("there are no training rows")
        if n_folds > 1:
            rows = with_stratified_folds(
                rows.select(key, label, *features),
                label,
                n_folds,
                key,
                n_rows=self.n_rows,
            )
        metadata_columns = [
            col(key).alias("id"),
            (col("fold") if n_folds > 1 else lit(0)).alias("fold"),
            (col(label) if label else lit(0)).alias("label"),
            uniform(key).alias("draw"),
        ]
        self.rows = rows.select(*metadata_columns, *features)
        if in_place:
            self.n_partitions = self.rows.rdd.getNumPartitions()
        else:
            self.n_partitions = task_count(
                self.spark, self.n_rows, _MIN_PARTITION_ROWS, _MAX_PARTITION_ROWS
            )
            self.rows = self.rows.repartition(
                self.n_partitions, "id"
            ).sortWithinPartitions("id")

    def __enter__(self) -> TrainingSet:
        self.rows.persist()
        return self

    def __exit__(self, *_) -> None:
        self.rows.unpersist()

    def total(self, summarize: Callable[[Batch], Any]) -> Any:
        """Sum ``summarize`` over all batches in a single pass."""
        features = self.features
        return sum_over_partitions(
            self.rows,
            self.n_partitions,
            lambda record_batches: map(
                summarize, iter_batches(record_batches, features)
            ),
        )

    def sample(self, size: int) -> DataFrame:
        """Return a deterministic sample of approximately ``size`` rows for landmark selection."""
        return self.rows.where(col("draw") < size / self.n_rows)

    @cached_property
    def counts(self) -> np.ndarray:
        """Row counts by fold and label."""
        counts = np.zeros((self.n_folds, 2), np.int64)
        for fold, label, count in self.rows.groupBy("fold", "label").count().collect():
            counts[fold, label] = count
        return counts

    @cached_property
    def _moments(self) -> dict[tuple, Moments]:
        return grouped_moments(self.rows, self.features, ["fold", "label"])

    def moments(self, label: int | None = None, held_out: int = NO_FOLD) -> Moments:
        """Return moments for one or both classes, excluding the ``held_out`` fold. All calls share one aggregation."""
        groups = (
            stats
            for (fold, class_), stats in self._moments.items()
            if fold != held_out and label in (None, class_)
        )
        return Moments.pooled(self.features, groups)
