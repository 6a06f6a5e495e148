"""Materialize intermediate tables in shared storage so that they survive executor loss."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from matchform.session import ScratchDirectory, freeing_shuffles
from matchform.sources.files import escaped

_WRITE_OPTIONS = {
    "parquet.compression.codec.zstd.level": 1,
    "parquet.block.size": 32 << 20,
}


class StagedTable:
    """A DataFrame materialized once in a new scratch directory. ``rows`` reads it back with its lineage truncated."""

    def __init__(
        self,
        rows: DataFrame,
        label: str,
        partition_by: Sequence[str] = (),
        compression: str = "zstd",
    ):
        spark = rows.sparkSession
        self._folder = ScratchDirectory(spark, label)
        with freeing_shuffles(spark):
            writer = rows.write.options(compression=compression, **_WRITE_OPTIONS)
            writer.partitionBy(*partition_by).parquet(self._folder.path)
        self.rows = spark.read.schema(rows.schema).parquet(escaped(self._folder.path))

    def discard(self) -> None:
        """Delete the scratch directory. Call this only once nothing will read ``rows`` again."""
        self._folder.remove()
