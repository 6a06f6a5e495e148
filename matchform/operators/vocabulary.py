"""Sparse one-hot encoding for high-cardinality columns. Categories stay in a table; rows store only active indices."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import cached_property, partial, reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    expr,
    lit,
    octet_length,
)
from pyspark.sql.types import DoubleType, FloatType

from matchform.functions.literals import quoted
from matchform.operators.blocks import with_row_index
from matchform.operators.joins import make_lookup_join
from matchform.session import run_concurrently, materialize


def _category_as_string(df: DataFrame, name: str) -> Column:
    """Cast a categorical column to string. Adding zero normalizes -0.0 to 0.0 in floating-point columns."""
    is_floating = isinstance(df.schema[name].dataType, DoubleType | FloatType)
    return expr(f"string({quoted(name)}{' + 0' * is_floating})")


def _index_categories(df: DataFrame, name: str) -> tuple[DataFrame, int]:
    """Return a column's distinct values except the smallest, each with a one-based ``position``, and their count."""
    values_df = materialize(
        df.select(col(quoted(name)).alias("value"))
        .where("value IS NOT NULL")
        .distinct()
    )
    n_values = values_df.count()
    ranked_df = with_row_index(values_df, ["value"], n_rows=n_values).where(
        "position > 0"
    )
    index_df = ranked_df.select(
        lit(name).alias("column_name"),
        _category_as_string(values_df, "value").alias("value"),
        "position",
    )
    return index_df, max(n_values - 1, 0)


class Vocabulary:
    """A lookup ``table`` mapping each ``column_name`` and string ``value`` to its indicator index, ``number``."""

    def __init__(self, table: DataFrame):
        self.table = table

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> Vocabulary:
        """Index categories from 0, by column and then by native value order, dropping each column's first category."""
        index_dfs, sizes = zip(
            *run_concurrently(
                df.sparkSession,
                (partial(_index_categories, df, name) for name in columns),
            )
        )
        offset_dfs = (
            index_df.selectExpr(
                "column_name", "value", f"position - 1 + {offset} AS number"
            )
            for index_df, offset in zip(index_dfs, accumulate(sizes, initial=0))
        )
        return cls(materialize(reduce(DataFrame.union, offset_dfs)))

    @cached_property
    def sizes(self) -> dict[str, int]:
        """The indicator count per column, in index order. Columns without indicators are omitted."""
        column_stats = (
            self.table.groupBy("column_name")
            .agg(F.min("number").alias("first"), count("*"))
            .collect()
        )
        return {
            name: size
            for name, _, size in sorted(column_stats, key=lambda row: row.first)
        }

    @property
    def n_indicators(self) -> int:
        return sum(self.sizes.values())

    def _lookup(self, name: str, id_col: str) -> Callable[[DataFrame], DataFrame]:
        lookup_df = self.table.where(col("column_name") == name).selectExpr(
            "value AS _value", "number AS _number"
        )
        return make_lookup_join(lookup_df, "_value", id_col, octet_length("_value"))

    def encode(
        self, df: DataFrame, id_col: str, output_col: str = "active"
    ) -> DataFrame:
        """Add each row's active indicator indices in ascending order. Null, dropped and unseen values are omitted.

        A column's lookup table is broadcast if its measured size allows. Otherwise the join is salted by ``id_col``,
        so a skewed join key is still spread over many tasks.
        """
        lookups = run_concurrently(
            df.sparkSession,
            (partial(self._lookup, name, id_col) for name in self.sizes),
        )
        index_cols = [f"_number{i}" for i in range(len(lookups))]
        encoded_df = df
        for name, join_lookup, index_col in zip(self.sizes, lookups, index_cols):
            encoded_df = join_lookup(
                encoded_df.withColumn("_value", _category_as_string(df, name))
            ).withColumnRenamed("_number", index_col)
        active_indices = array_compact(array(*index_cols).cast("array<bigint>"))
        return encoded_df.withColumn(output_col, active_indices).drop(
            "_value", *index_cols
        )
