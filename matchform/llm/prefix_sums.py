"""Global running totals, computed from per-partition totals using only DataFrame operations."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    monotonically_increasing_id,
    spark_partition_id,
)

from matchform.llm.columns import unique_column_name
from matchform.llm.staging import StagedTable
from matchform.session import TASK_ROWS, task_count

_MIN_TASK_ROWS = 10_000


def with_row_keys(df: DataFrame) -> tuple[DataFrame, str]:
    """Materialise ``df`` with a surrogate key that is unique even for duplicate rows. Return it and the key's name."""
    row_key = unique_column_name(df, "row")
    return (
        StagedTable(
            df.withColumn(row_key, monotonically_increasing_id()), "keyed-rows"
        ).rows,
        row_key,
    )


def prefix_sums(
    df: DataFrame, key: str, order_by: Sequence[Column], values: Mapping[str, Column]
) -> DataFrame:
    """Compute prefix sums of non-null integer ``values``, ascending by ``order_by``. The unique ``key`` breaks ties.

    Returns ``key`` and, for each name, the row's value, ``<name>_before`` over the preceding rows and ``<name>_total``.
    Rows are range-partitioned and materialised, because Spark resamples the boundaries on each run. A partition then
    only needs the totals of the others, so just one row per task is collected or broadcast.
    """
    spark = df.sparkSession
    sort_keys = {
        f"place_{index}": column for index, column in enumerate([*order_by, col(key)])
    }
    projected = df.select(
        *(column.alias(name) for name, column in {**sort_keys, **values}.items())
    )
    n_partitions = task_count(spark, df.count(), _MIN_TASK_ROWS, TASK_ROWS.of(spark))
    partitioned = projected.repartitionByRange(n_partitions, *sort_keys).withColumn(
        "range", spark_partition_id()
    )
    partitioned = StagedTable(partitioned, "ranges").rows

    def sum_preceding(name: str, window: Window) -> Column:
        return F.sum(name).over(
            window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        ) - col(name)

    global_window = Window.orderBy("range")
    unbounded_window = global_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    partition_totals = partitioned.groupBy("range").agg(
        *(F.sum(name).alias(name) for name in values)
    )
    offsets = partition_totals.select(
        "range",
        *(
            sum_preceding(name, global_window).alias(f"{name}_offset")
            for name in values
        ),
        *(F.sum(name).over(unbounded_window).alias(f"{name}_total") for name in values),
    )
    local_window = Window.partitionBy("range").orderBy(*sort_keys)
    return partitioned.join(broadcast(offsets), "range").select(
        col(f"place_{len(order_by)}").alias(key),
        *values,
        *(
            (col(f"{name}_offset") + sum_preceding(name, local_window)).alias(
                f"{name}_before"
            )
            for name in values
        ),
        *(f"{name}_total" for name in values),
    )
