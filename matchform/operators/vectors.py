"""Validate numeric array columns and convert between Arrow list arrays and NumPy matrices within tasks."""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_contains, array_max, array_min, col, desc, size

from matchform.functions.literals import quoted


class VectorDataset(NamedTuple):
    """A DataFrame whose ``column`` holds arrays of ``length`` finite numbers."""

    rows: DataFrame
    column: str
    n_rows: int
    length: int

    @property
    def values(self) -> Column:
        return as_doubles(self.column)


def as_doubles(column: str) -> Column:
    return col(quoted(column)).cast("array<double>")


def is_finite_vector(column: str) -> Column:
    """Return true for a non-empty array with no null, infinite or NaN elements, and false or null otherwise."""
    values = as_doubles(column)
    # array_contains returns null rather than false if an element is null; the min and max of an empty array are null.
    return (
        ~array_contains(values, math.nan)
        & (array_min(values) > -math.inf)
        & (array_max(values) < math.inf)
    )


def filter_by_length(df: DataFrame, column: str, length: int) -> DataFrame:
    """Return the rows with a finite vector of the given length."""
    return df.where((size(quoted(column)) == length) & is_finite_vector(column))


def get_valid_vectors(df: DataFrame, column: str) -> VectorDataset:
    """Filter to finite vectors, then keep those of the most common length. Ties go to the shorter length."""
    length_counts_df = (
        df.where(is_finite_vector(column))
        .groupBy(size(quoted(column)).alias("length"))
        .count()
    )
    length, n_rows = length_counts_df.orderBy(desc("count"), "length").first() or (0, 0)
    return VectorDataset(filter_by_length(df, column, length), column, n_rows, length)


def to_matrix(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow array of equal-length lists to a matrix with one row per list."""
    combined = (
        list_array.combine_chunks()
        if isinstance(list_array, pa.ChunkedArray)
        else list_array
    )
    return combined.flatten().to_numpy(zero_copy_only=False).reshape(len(combined), -1)


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )
