"""Utilities for NumPy and Arrow ragged arrays, and for processing them in size-bounded chunks within tasks.

A ragged array is a flat array of values plus ``offsets``: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

CHUNK_BYTES = 4 << 20
_ROW_BYTES = 64


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(lengths)), lengths)


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def sort_with_indices(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Stable-sort uint64 keys in ascending order, returning the sorted keys and their original indices.

    Sorting the high bits packed with the indices is several times faster than ``argsort``, which is only used as a
    fallback for the rare keys that differ in their low bits alone.
    """
    index_bits = len(keys).bit_length()
    dropped_bits = max(int(keys.max(initial=0)).bit_length() + index_bits - 64, 0)
    packed = keys >> dropped_bits << index_bits | np.arange(len(keys), dtype=np.uint64)
    packed.sort()
    order = (packed & (1 << index_bits) - 1).view(np.int64)
    sorted_keys = keys.take(order) if dropped_bits else packed >> index_bits
    if (sorted_keys[1:] >= sorted_keys[:-1]).all():
        return sorted_keys, order
    fallback_order = np.argsort(sorted_keys, kind="stable")
    return sorted_keys[fallback_order], order[fallback_order]


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Convert a ragged array to an Arrow binary array with one element per row."""
    buffers = [
        None,
        pa.py_buffer(offsets * values.itemsize),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def from_binary(
    column: pa.Array, dtype: np.dtype | type | str
) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of a binary or string column. Nulls become empty rows."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def to_lists(values: pa.Array, row_indices: np.ndarray, n_rows: int) -> pa.Array:
    """Group values into ``n_rows`` lists by row index. ``row_indices`` must be in ascending order."""
    return pa.ListArray.from_arrays(
        lengths_to_offsets(np.bincount(row_indices, minlength=n_rows)).astype(np.int32),
        values,
    )


def numbered(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode the values, returning the indices and the dictionary of distinct values."""
    encoded = pa.array(values).dictionary_encode()
    return encoded.indices.to_numpy().astype(np.intp), encoded.dictionary.to_numpy()


def index_in(values: pa.Array, value_set: pa.Array) -> np.ndarray:
    """Return the index of each value's first occurrence in ``value_set``, or -1 if not found."""
    return (
        pc.index_in(values, value_set=value_set.cast(values.type))
        .fill_null(-1)
        .to_numpy()
    )


def _row_byte_sizes(column: pa.Array) -> np.ndarray:
    """Return the size in bytes of each row of a string, binary or numeric list column."""
    if pa.types.is_list(column.type):
        return pc.list_value_length(column).fill_null(0).to_numpy() * np.int64(
            column.type.value_type.byte_width
        )
    return pc.binary_length(column).fill_null(0).to_numpy()


def iter_chunks(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield batch slices with at most ``max_bytes`` of data in ``column``. An oversized row gets its own chunk."""
    for batch in batches:
        byte_offsets = lengths_to_offsets(_row_byte_sizes(batch[column]) + _ROW_BYTES)
        start = 0
        while start < len(batch):
            end = max(
                start + 1,
                np.searchsorted(byte_offsets, byte_offsets[start] + max_bytes, "right")
                - 1,
            )
            yield batch.slice(start, end - start)
            start = end


def with_arrow_columns(
    df: DataFrame,
    source_col: str,
    compute: Callable[[pa.RecordBatch], Sequence[pa.Array | np.ndarray | list]],
    new_columns_ddl: str,
    drop: Sequence[str] = (),
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add the columns declared in ``new_columns_ddl`` by applying ``compute`` to chunks sized by ``source_col``.

    New columns replace existing ones with the same name. Columns in ``drop`` are removed, and all others pass through.
    """
    fields = StructType.fromDDL(new_columns_ddl).fields
    arrow_types = [to_arrow_type(field.dataType) for field in fields]
    excluded_names = {
        name.lower() for name in (*drop, *(field.name for field in fields))
    }
    passthrough_indices = [
        i for i, name in enumerate(df.columns) if name.lower() not in excluded_names
    ]
    schema = StructType([*(df.schema[i] for i in passthrough_indices), *fields])
    names = schema.names

    def append_columns(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, source_col, chunk_bytes):
            new_columns = [
                pa.array(values, dtype)
                for values, dtype in zip(compute(chunk), arrow_types, strict=True)
            ]
            yield pa.record_batch(
                [*(chunk.column(i) for i in passthrough_indices), *new_columns],
                names=names,
            )

    # PySpark resolves input columns by name, which fails for names with dots or backticks.
    safe_names = (
        name if name.isidentifier() else f"column {i}"
        for i, name in enumerate(df.columns)
    )
    return df.toDF(*safe_names).mapInArrow(append_columns, schema)
