"""Split documents into contiguous shards of nearly equal byte size, using only DataFrame operations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, lit, octet_length, xxhash64

from matchform.llm.columns import doc_id_nulls_last, text_or_empty
from matchform.llm.prefix_sums import prefix_sums, with_row_keys
from matchform.operators.joins import broadcast_if_small

RECORD_OVERHEAD = 16


def record_size() -> Column:
    """Return the UTF-8 byte length of ``text`` (0 if null) plus a fixed overhead."""
    return octet_length(text_or_empty()).cast("long") + RECORD_OVERHEAD


def assign_shards(
    docs: DataFrame,
    n_shards: int,
    size: Column | None = None,
    order: Sequence[Column] | None = None,
) -> DataFrame:
    """Add or overwrite the zero-based columns ``shard`` and ``slot``, the row's position within its shard.

    Rows are sorted by ``order``, their cumulative byte range is split into ``n_shards`` equal intervals, and each row
    is assigned to the interval containing its midpoint. A shard's size therefore differs from the mean by at most the
    size of the largest row, and a shard can only be empty if a row exceeds that mean.

    ``size`` defaults to ``record_size``; nulls and values below 1 count as 1. The default order is by ``doc_id``, nulls
    last, and then by text hash. Duplicate rows each get their own slot. An empty input gives an empty result.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    size = greatest((record_size() if size is None else size).cast("long"), lit(1))
    order = [doc_id_nulls_last(), xxhash64("text")] if order is None else order
    docs, row_key = with_row_keys(docs)
    shard = expr(
        f"int((2 * cast(bytes_before AS decimal(20)) + bytes) * {int(n_shards)} div (2 * bytes_total))"
    )
    sharded = prefix_sums(
        docs, row_key, order, {"bytes": size, "rows": lit(1)}
    ).withColumn("shard", shard)
    shard_starts = broadcast_if_small(
        sharded.groupBy("shard").agg(F.min("rows_before").alias("first"))
    )
    slots = sharded.join(shard_starts, "shard").select(
        row_key, "shard", (col("rows_before") - col("first")).alias("slot")
    )
    return docs.drop("shard", "slot").join(slots, row_key).drop(row_key)


def write_shards(docs: DataFrame, path: str, n_shards: int) -> None:
    """Write the documents to a new Parquet directory with one file per shard, sorted by slot."""
    sharded = assign_shards(docs, n_shards).repartitionById(n_shards, "shard")
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
