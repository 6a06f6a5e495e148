"""Helpers for comparing results regardless of row order and running SQL on a directory of Parquet tables."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from matchform.sources.stored import StoredTable


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return pa.table(connection.sql(sql))


def _in_order(table: pa.Table) -> pa.Table:
    scalar_fields = (
        field for field in table.schema if not pa.types.is_list(field.type)
    )
    sort_fields = sorted(
        scalar_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def assert_tables_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order and floating-point rounding."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    for name, col, expected_col in zip(
        actual.column_names, _in_order(actual).columns, _in_order(expected).columns
    ):
        if pa.types.is_timestamp(expected_col.type):
            col = col.cast(pa.int64())
            expected_col = expected_col.cast(pa.int64())
        if pa.types.is_list(expected_col.type):
            col = col.cast(pa.list_(col.type.value_type))
        assert col.type == expected_col.type, name
        assert col.is_null().equals(expected_col.is_null()), name
        if pa.types.is_floating(expected_col.type):
            np.testing.assert_allclose(
                col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=1e-9,
                err_msg=name,
            )
        else:
            assert col.to_pylist() == expected_col.to_pylist(), name


def assert_close(actual, expected, tolerance: float = 1e-9) -> None:
    np.testing.assert_allclose(
        np.asarray(actual, float), expected, rtol=tolerance, atol=tolerance
    )


def frame(df: DataFrame, *order: str) -> pd.DataFrame:
    return (
        df.toArrow()
        .to_pandas()
        .sort_values(list(order or df.columns[:1]), ignore_index=True)
    )


def rows(df: DataFrame) -> list[tuple]:
    return sorted(
        map(tuple, df.collect()),
        key=lambda row: [(value is None, value) for value in row],
    )


def stored(spark, output: Path | str, name: str) -> DataFrame:
    return StoredTable(spark, f"{output}/{name}").read()
