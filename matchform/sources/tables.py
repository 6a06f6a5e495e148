"""Load an input table from a directory and validate it against its declared schema."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from matchform.sources.csv_files import read_csv
from matchform.sources.files import escaped, exists
from matchform.sources.schemas import Table
from matchform.sources.stored import StoredTable


def holds(spark: SparkSession, data_dir: str, table: Table) -> bool:
    """Return whether ``load`` would find the table in ``data_dir``."""
    return any(
        exists(spark, f"{data_dir.rstrip('/')}/{table.name}{suffix}")
        for suffix in (".parquet", ".csv", "")
    )


def load(
    spark: SparkSession, data_dir: str, table: Table, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Read ``<name>.parquet`` or ``<name>.csv`` (a file or directory), or the table another job stored as ``<name>``.

    ``extra_columns`` are selected in addition to the declared ones. CSV files are untyped, so they cannot provide any.
    """
    base_path = f"{data_dir.rstrip('/')}/{table.name}"
    if exists(spark, f"{base_path}.parquet"):
        return table.check(
            spark.read.parquet(escaped(f"{base_path}.parquet")), extra_columns
        )
    if exists(spark, f"{base_path}.csv"):
        return table.check(read_csv(spark, f"{base_path}.csv", table), extra_columns)
    return table.check(StoredTable(spark, base_path).read(), extra_columns)
