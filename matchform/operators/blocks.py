"""Skew-resistant ordered window operations.

A plain window sends all rows of a key to one task. Here a hot key is split into consecutive blocks of about equal
size, the window runs per block, and each block receives only what it needs from the others: their totals for a
running sum, or their boundary rows for ``lag`` and ``lead``. Results match the plain window regardless of where the
boundaries fall. Small keys are not split and add no overhead.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate, groupby

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    desc,
    expr,
    lead,
    lit,
    row_number,
    spark_partition_id,
)
from pyspark.sql.types import StructType

from matchform.functions.hashing import uniform
from matchform.functions.literals import array_literal_sql, quoted
from matchform.session import TASK_ROWS, parallelism

BLOCK_COLUMN = "_block"
# These cap the sample used to choose block boundaries, regardless of table size.
MAX_BLOCKS = 50_000
SAMPLES_PER_BLOCK = 20
_BOUNDARIES_PER_TASK = 500
_MIN_BLOCK_ROWS = 10_000
_UNSPLIT_BLOCK = -1


def _struct_sql(columns: Sequence[str]) -> str:
    return f"struct({', '.join(map(quoted, columns)) or '0 AS whole_table'})"


def _select_boundaries(sample: DataFrame, stride: int, n_partitions: int) -> list[dict]:
    """Return every ``stride``-th sampled row per range partition, if the row ``stride`` earlier has the same key."""
    partitioned = sample.repartitionByRange(n_partitions, "key", "at").withColumn(
        "range", spark_partition_id()
    )
    sorted_samples = partitioned.groupBy("range").agg(
        expr("sort_array(collect_list(struct(key, at))) AS sample")
    )
    is_boundary = f"i % {stride} = 0 AND p.key <=> get(sample, i - {stride}).key"
    selected = sorted_samples.selectExpr(
        "range", f"to_json(filter(sample, (p, i) -> {is_boundary}))"
    ).collect()
    return [
        boundary
        for _, boundaries_json in sorted(selected)
        for boundary in json.loads(boundaries_json)
    ]


@dataclass(frozen=True)
class RangeBlocks:
    """Block boundaries for the hot keys of a table. ``order`` is ascending and must be unique within a key.

    ``starts`` lists the lower bound of every block of a split key, and ``spans`` the block ids of each such key.
    """

    keys: Sequence[str]
    order: Sequence[str]
    starts: list[dict]
    spans: list[range]
    place_type: StructType
    min_rows: int

    @classmethod
    def plan(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        n_rows: int | None = None,
        block_rows: int | None = None,
        min_rows: int = 1,
    ) -> RangeBlocks:
        """Choose boundaries from a hash sample. They are value-based, so a recomputed row stays in the same block.

        By default a key is split when it exceeds one task's share of the table. Every block except a key's last has
        at least ``min_rows`` rows.
        """
        spark = df.sparkSession
        n_rows = df.count() if n_rows is None else n_rows
        rows_per_task = max(n_rows // (2 * parallelism(spark)), _MIN_BLOCK_ROWS)
        stride = max(SAMPLES_PER_BLOCK, min_rows)
        block_rows = max(
            block_rows or min(rows_per_task, TASK_ROWS.of(spark)),
            n_rows // MAX_BLOCKS,
            stride,
        )
        sort_keys = df.selectExpr(
            f"{_struct_sql(keys)} AS key", f"{_struct_sql(order)} AS at"
        )
        boundaries = []
        if n_rows > block_rows:
            sample = sort_keys.where(uniform("key", "at") < stride / block_rows)
            boundaries = _select_boundaries(
                sample, stride, n_rows // block_rows // _BOUNDARIES_PER_TASK + 1
            )
        starts, spans = [], []
        for key, key_boundaries in groupby(
            boundaries, lambda boundary: boundary["key"]
        ):
            first_block = len(starts)
            starts += [{"key": key, "at": None}, *key_boundaries]
            spans.append(range(first_block, len(starts)))
        return cls(keys, order, starts, spans, sort_keys.schema, stride)

    @property
    def window(self) -> WindowSpec:
        return Window.partitionBy(*self.keys, BLOCK_COLUMN).orderBy(*self.order)

    def tag(self, df: DataFrame) -> DataFrame:
        """Add the block id column if missing, using a binary search for the last start at or before each row."""
        if BLOCK_COLUMN in df.columns:
            return df
        columns = list(map(quoted, df.columns))
        data_type = self.place_type.simpleString()
        block_sql = str(_UNSPLIT_BLOCK)
        if self.starts:
            sort_key_sql = f"struct({_struct_sql(self.keys)} AS key, {_struct_sql(self.order)} AS at)"
            df = df.selectExpr("*", f"{sort_key_sql} AS _place", "0 AS _passed")
            for power in reversed(range(len(self.starts).bit_length())):
                pivots = array_literal_sql(
                    self.starts[(1 << power) - 1 :: 2 << power], data_type
                )
                df = df.withColumn(
                    "_passed",
                    expr(f"2 * _passed + if(get({pivots}, _passed) <= _place, 1, 0)"),
                )
            block_sql = f"if(get({array_literal_sql(self.starts, data_type)}, _passed - 1).key = _place.key, _passed - 1, {_UNSPLIT_BLOCK})"
        # The generator blocks predicate pushdown. A pushed-down filter would double in size at each search step.
        return df.selectExpr(*columns, f"explode(array({block_sql})) AS {BLOCK_COLUMN}")

    def separate(
        self, df: DataFrame, index_column: str, rank_column: str
    ) -> tuple[DataFrame, DataFrame]:
        """Return the rows of unsplit keys, and the rows of split keys with ``index_column`` and ``rank_column`` added.

        These hold the block's index within its key and the key's rank by descending block count, both zero-based.
        """
        tagged = self.tag(df)
        ranks = {
            span: i for i, span in enumerate(sorted(self.spans, key=len, reverse=True))
        }
        new_columns = {
            index_column: expr(
                _block_lookup_sql(
                    [block - span.start for span in self.spans for block in span], "int"
                )
            ),
            rank_column: expr(
                _block_lookup_sql(
                    [ranks[span] for span in self.spans for _ in span], "int"
                )
            ),
        }
        split_rows = tagged.where(f"{BLOCK_COLUMN} != {_UNSPLIT_BLOCK}").withColumns(
            new_columns
        )
        return tagged.where(f"{BLOCK_COLUMN} = {_UNSPLIT_BLOCK}").drop(
            BLOCK_COLUMN
        ), split_rows.drop(BLOCK_COLUMN)

    def running_totals(self, df: DataFrame, values: Mapping[str, Column]) -> DataFrame:
        """Add each value's running sum, including the current row, as ``<name>`` and its key total as ``<name>_total``.

        Values must not be null.
        """
        df = self.tag(df)
        sums = [F.sum(value).alias(name) for name, value in values.items()]
        block_totals = (
            df.where(f"{BLOCK_COLUMN} != {_UNSPLIT_BLOCK}")
            .groupBy(BLOCK_COLUMN)
            .agg(*sums)
        )
        totals_by_block = (
            {row[BLOCK_COLUMN]: row for row in block_totals.collect()}
            if self.spans
            else {}
        )
        running_frame = self.window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        full_frame = self.window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        columns = {}
        for (name, value), (_, data_type) in zip(
            values.items(), block_totals.dtypes[1:]
        ):
            running_offsets, total_offsets = [], []
            for span in self.spans:
                subtotals = [
                    totals_by_block[block][name] if block in totals_by_block else 0
                    for block in span
                ]
                *prefix_sums, total = accumulate(subtotals, initial=0)
                running_offsets += prefix_sums
                total_offsets += [total - subtotal for subtotal in subtotals]
            for column, frame, offsets in (
                (name, running_frame, running_offsets),
                (f"{name}_total", full_frame, total_offsets),
            ):
                columns[column] = F.sum(value).over(frame) + expr(
                    f"coalesce({_block_lookup_sql(offsets, data_type)}, 0)"
                )
        return df.withColumns(columns)

    def with_neighbours(
        self,
        df: DataFrame,
        columns: Mapping[str, Column],
        before: int = 0,
        after: int = 0,
    ) -> DataFrame:
        """Add ``columns``: expressions over ``window`` that look at most ``before`` rows back and ``after`` ahead."""
        df = self.tag(df)
        padded = df.withColumn("_borrowed", lit(False))
        for count, step in ((before, 1), (after, -1)):
            if count and self.spans:
                padded = padded.unionByName(
                    self.edge_rows(df, count, step).withColumn("_borrowed", lit(True))
                )
        return (
            padded.withColumns(dict(columns)).where("NOT _borrowed").drop("_borrowed")
        )

    def edge_rows(self, df: DataFrame, count: int, step: int = 1) -> DataFrame:
        """Return each block's last ``count`` rows, reassigned to the key's next block.

        With a ``step`` of -1, return its first ``count`` rows, reassigned to the previous block.
        """
        if count > self.min_rows:
            raise ValueError(f"plan the blocks with min_rows={count} to look that far")
        has_adjacent = [block + step in span for span in self.spans for block in span]
        edge_window = Window.partitionBy(BLOCK_COLUMN).orderBy(
            *map(desc if step > 0 else asc, self.order)
        )
        return (
            self.tag(df)
            .where(_block_lookup_sql(has_adjacent, "boolean"))
            .withColumn("_from_edge", row_number().over(edge_window))
            .where(f"_from_edge <= {count}")
            .drop("_from_edge")
            .withColumn(BLOCK_COLUMN, col(BLOCK_COLUMN) + step)
        )

    @property
    def last_of_key(self) -> str:
        """SQL for the last block id of a row's key; null for an unsplit key."""
        return _block_lookup_sql([span[-1] for span in self.spans for _ in span], "int")

    def earlier_totals(
        self,
        df: DataFrame,
        group_by: Sequence[str],
        sum_columns: Sequence[str],
        last_block_sql: str,
    ) -> DataFrame:
        """Return one row per block and ``group_by`` value, with totals over the key's preceding blocks.

        ``df`` must already have block ids. ``last_block_sql`` gives the last block that needs a ``group_by`` value.
        """
        totals = df.groupBy(*self.keys, BLOCK_COLUMN, *group_by).agg(
            *(F.sum(name).alias(name) for name in sum_columns)
        )
        window = Window.partitionBy(*self.keys, *group_by).orderBy(BLOCK_COLUMN)
        valid_until = coalesce(lead(BLOCK_COLUMN).over(window), expr(last_block_sql))
        cumulative = totals.withColumns(
            {
                **{name: F.sum(name).over(window) for name in sum_columns},
                "_until": valid_until,
            }
        )
        target_blocks = expr(f"explode(sequence({BLOCK_COLUMN} + 1, _until))")
        return (
            cumulative.where(f"_until > {BLOCK_COLUMN}")
            .withColumn(BLOCK_COLUMN, target_blocks)
            .drop("_until")
        )


def _block_lookup_sql(values: Sequence, data_type: str) -> str:
    return f"get({array_literal_sql(values, data_type)}, {BLOCK_COLUMN})"


def with_row_index(
    df: DataFrame,
    order: Sequence[str],
    keys: Sequence[str] = (),
    name: str = "position",
    n_rows: int | None = None,
) -> DataFrame:
    """Add a zero-based row index per key, or over the whole table. ``order`` is ascending and must be unique."""
    numbered = RangeBlocks.plan(df, keys, order, n_rows).running_totals(
        df, {name: lit(1)}
    )
    return numbered.withColumn(name, col(name) - 1).drop(BLOCK_COLUMN, f"{name}_total")
