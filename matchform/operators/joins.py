"""Skew-resistant joins."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    collect_set,
    count,
    explode,
    expr,
    lit,
    pmod,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from matchform.session import BROADCAST_ROWS, TASK_ROWS, materialize, task_count

N_SALT_BUCKETS = 1024
_SALT_COLUMN = "_salt"
_MIN_COGROUP_ROWS = 1_000
_NARROW_ROW_BYTES = 64
_MAX_BITMAP_WORDS = 1_000_000


def _is_broadcastable(df: DataFrame, extra_bytes: Column | None) -> bool:
    if extra_bytes is None:
        return df.count() <= BROADCAST_ROWS.of(df.sparkSession)
    n_rows, n_bytes = df.agg(count("*"), F.sum(extra_bytes)).first()
    return n_rows + (n_bytes or 0) // _NARROW_ROW_BYTES <= BROADCAST_ROWS.of(
        df.sparkSession
    )


def with_join_hint(df: DataFrame, n_rows: int) -> DataFrame:
    """Hint a broadcast join for a narrow table if ``n_rows`` is within the threshold, otherwise a sort-merge join."""
    return (
        broadcast(df)
        if n_rows <= BROADCAST_ROWS.of(df.sparkSession)
        else df.hint("merge")
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize the narrow table ``df`` and mark it for broadcast only if its row count is within the threshold."""
    df = materialize(df)
    return with_join_hint(df, df.count())


class KeySet:
    """A single-column table of keys, used to filter larger tables with a semi join.

    Small key sets are broadcast. Large ones are joined in ``n_tasks`` tasks, after a broadcast bitmap of the key
    hashes prefilters the rows, so that the rest of a wide table is not shuffled.
    """

    def __init__(self, keys: DataFrame, n_tasks: int):
        (self._key,), self._bitmap, keys = keys.columns, None, materialize(keys)
        if (n_keys := keys.count()) <= BROADCAST_ROWS.of(keys.sparkSession):
            self.keys = broadcast(keys)
            return
        self.keys, hash_sql = (
            keys.repartition(n_tasks, self._key).hint("merge"),
            f"xxhash64(string({self._key}))",
        )
        self._word = expr(
            f"pmod(shiftright({hash_sql}, 6), {min(n_keys // 4 + 1, _MAX_BITMAP_WORDS)})"
        )
        self._bit = expr(f"shiftleft(1L, int({hash_sql} & 63))")
        self._bitmap = materialize(
            keys.groupBy(self._word.alias("_word")).agg(
                bit_or(self._bit).alias("_bits")
            )
        )

    def roughly_in(self, df: DataFrame) -> DataFrame:
        """Filter ``df`` to rows whose key is in the set, without a shuffle. May include false positives."""
        if self._bitmap is None:
            return df.join(self.keys, self._key, "left_semi")
        is_bit_set = (self._word == col("_word")) & (
            self._bit.bitwiseAND(col("_bits")) != 0
        )
        return df.join(broadcast(self._bitmap), is_bit_set, "left_semi")

    def exactly_in(self, df: DataFrame) -> DataFrame:
        """Filter ``df`` to rows whose key is in the set, with no false positives."""
        candidates = self.roughly_in(df)
        return (
            candidates
            if self._bitmap is None
            else candidates.join(self.keys, self._key, "left_semi")
        )


def make_lookup_join(
    lookup_df: DataFrame, key: str, row_id: str, extra_bytes: Column | None = None
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that left-joins to ``lookup_df``: a broadcast join if it is small, otherwise a salted join.

    ``lookup_df`` must have one narrow row per ``key``. ``extra_bytes`` gives the per-row size of any strings or arrays
    that may be large.
    """
    lookup_df = materialize(lookup_df)
    if _is_broadcastable(lookup_df, extra_bytes):
        return lambda df: df.join(broadcast(lookup_df), key, "left")
    return lambda df: with_group_aggregates(
        df, [key], row_id, [], lambda groups: groups.join(lookup_df, key)
    )


def with_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    row_id: str,
    aggregates: Sequence[Column],
    transform: Callable[[DataFrame], DataFrame] = lambda groups: groups,
) -> DataFrame:
    """Add per-group values to each row, like a window partitioned by ``keys``.

    ``aggregates`` reduce each group to one row; ``transform`` may then add columns to that table or filter it, and
    must pass through columns it does not use. The join back is salted by ``row_id``. A group is replicated only for
    the salts present in its rows, so small groups add no overhead and a hot key is spread over many tasks.
    """
    salted = df.withColumn(_SALT_COLUMN, pmod(F.hash(row_id), lit(N_SALT_BUCKETS)))
    groups = transform(
        salted.groupBy(*keys).agg(
            *aggregates, collect_set(_SALT_COLUMN).alias(_SALT_COLUMN)
        )
    )
    return salted.join(
        groups.withColumn(_SALT_COLUMN, explode(_SALT_COLUMN)),
        [*keys, _SALT_COLUMN],
        "left",
    ).drop(_SALT_COLUMN)


def cogroup_cells(
    build_df: DataFrame,
    probe_df: DataFrame,
    probe_id: Column | str,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
    probe_weight: Column | None = None,
) -> DataFrame:
    """Cogroup both tables by ``cell`` and call ``func(build, probe)`` on each group that has probe rows.

    The caller must bound the number of cells and the build rows per cell. The probe side may be skewed, so a cell with
    too many probes for one task is salted: each call receives all of its build rows and a subset of its probes.
    ``probe_weight`` is the number of rows a probe represents. Probes are often replicated rows, so they are computed
    twice, once to count and once to shuffle, rather than materialized.
    """
    replicated, salted, n_tasks = _salt_cells(
        build_df, probe_df, probe_id, probe_weight
    )
    replicated, salted = (
        df.repartitionById(n_tasks, "_visit").groupBy("_visit")
        for df in (replicated, salted)
    )
    empty_result = to_arrow_schema(StructType.fromDDL(schema)).empty_table()
    return replicated.cogroup(salted).applyInArrow(
        lambda build, probe: func(build, probe) if len(probe) else empty_result, schema
    )


def cogroup_cells_iter(
    build_df: DataFrame,
    probe_df: DataFrame,
    probe_id: Column | str,
    func: Callable[[pa.Table, pa.Table], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Like ``cogroup_cells``, but ``func`` yields record batches, for output much larger than the probe input.

    Columns of the same name must have the same type in both tables.
    """
    replicated, salted, n_tasks = _salt_cells(build_df, probe_df, probe_id, None)
    combined = replicated.unionByName(
        salted.withColumn("_is_probe", lit(True)), allowMissingColumns=True
    )
    build_columns = build_df.columns
    probe_columns = probe_df.columns

    def process_group(
        _: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        build_batches, probe_batches = [], []
        for batch in batches:
            build_batches.append(
                batch.select(build_columns).filter(batch["_is_probe"].is_null())
            )
            probe_batches.append(
                batch.select(probe_columns).filter(batch["_is_probe"].is_valid())
            )
        if any(map(len, probe_batches)):
            yield from func(
                pa.Table.from_batches(build_batches),
                pa.Table.from_batches(probe_batches),
            )

    return (
        combined.repartitionById(n_tasks, "_visit")
        .groupBy("_visit")
        .applyInArrow(process_group, schema)
    )


def _salt_cells(
    build_df: DataFrame,
    probe_df: DataFrame,
    probe_id: Column | str,
    probe_weight: Column | None,
) -> tuple[DataFrame, DataFrame, int]:
    """Split each cell into salt buckets, identified by ``_visit``.

    Return the build rows replicated to every bucket of their cell, the probe rows with one bucket each, and the
    number of tasks.
    """
    spark = probe_df.sparkSession
    load = count("*") if probe_weight is None else F.sum(probe_weight)
    cell_stats = (
        probe_df.groupBy("cell")
        .agg(count("*").alias("count"), load.alias("load"))
        .toArrow()
    )
    cells, counts, loads = (column.to_numpy() for column in cell_stats.columns)
    n_rows = int(loads.sum())
    n_tasks = task_count(spark, n_rows, _MIN_COGROUP_ROWS, TASK_ROWS.of(spark))
    bucket_counts = np.minimum(
        np.ceil(loads * (n_tasks / max(n_rows, 1))).astype(np.int64), counts
    )
    salt_plan = pa.table(
        {
            "cell": cells,
            "_first": bucket_counts.cumsum() - bucket_counts,
            "_visits": bucket_counts,
        }
    )
    salt_plan = with_join_hint(spark.createDataFrame(salt_plan), len(salt_plan))

    def with_bucket_id(df: DataFrame, offset: Column) -> DataFrame:
        joined = df.join(salt_plan, "cell").withColumn("_offset", offset)
        return joined.selectExpr(*df.columns, "int(_first + _offset) AS _visit")

    replicated = with_bucket_id(build_df, expr("explode(sequence(0L, _visits - 1))"))
    return (
        replicated,
        with_bucket_id(probe_df, pmod(xxhash64(probe_id), "_visits")),
        n_tasks,
    )
