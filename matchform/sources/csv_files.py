"""Read and write well-formed CSV files with headers, and parse raw lines that may be malformed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    transform,
    when,
)

from matchform.functions.literals import quoted
from matchform.operators.blocks import with_row_index
from matchform.session import materialize
from matchform.sources.files import escaped
from matchform.sources.schemas import SchemaError, Table
from matchform.sources.stored import Versions, get_success_marker_writer

# Strings treated as null in input files.
NULL_VALUES = ("", "NA", "N/A", "n/a", "#N/A", "NULL", "null", "NaN", "nan", "None")

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# A field ends at the next unquoted comma. Possessive quantifiers prevent backtracking, so matching takes linear time.
_FIELD_PATTERN = r'(?:[^",]++|"[^"]*+")*+'
NUMBER_PATTERN = r"\A *[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)? *\z"


def _build_cast_expr(
    field_expr: str, name: str, dtype: str, missing: Sequence[str]
) -> str:
    """Build a SQL expression that casts a raw field to ``dtype``, mapping missing or invalid values to null."""
    if dtype == "string":
        null_literals = ", ".join(f"'{value}'" for value in missing)
        return f"if({field_expr} IN ({null_literals}), NULL, {field_expr}) AS {quoted(name)}"
    if dtype in ("int", "bigint", "double"):
        # Validate first: failed casts are slow, and a cast alone would accept strings such as "Infinity".
        field_expr = f"if({field_expr} RLIKE r'{NUMBER_PATTERN}', {field_expr}, NULL)"
    return f"try_cast({field_expr} AS {dtype}) AS {quoted(name)}"


def read_csv(
    spark: SparkSession,
    path: str,
    table: Table,
    missing: Sequence[str] = NULL_VALUES,
    multi_line: bool = False,
) -> DataFrame:
    """Read CSV files into the schema of ``table``, matching columns by header name regardless of order or case.

    Files with missing columns or inconsistent headers are rejected. Values that cannot be cast become null.
    ``multi_line`` allows line breaks in quoted fields but limits parallelism to one task per file.
    """
    raw_df = spark.read.options(
        **_CSV_OPTIONS, multiLine=multi_line, enforceSchema=False
    ).csv(escaped(path))
    exprs = {name.lower(): quoted(name) for name in raw_df.columns}
    if missing_cols := [name for name in table.columns if name not in exprs]:
        raise SchemaError(f"{path} lacks the columns {', '.join(missing_cols)}")
    # Tools without nullable integers write 5 as 5.0 in any column that contains nulls.
    integer_cols = [
        name for name, dtype in table.columns.items() if dtype in ("int", "bigint")
    ]
    exprs |= {
        name: f"regexp_replace({exprs[name]}, '[.]0+$', '')" for name in integer_cols
    }
    return raw_df.selectExpr(
        *(
            _build_cast_expr(exprs[name], name, dtype, missing)
            for name, dtype in table.columns.items()
        )
    )


def export_csv(df: DataFrame, path: str, max_rows_per_file: int = 500_000) -> str:
    """Write ``df`` as CSV with headers to a new version under ``path`` and return the version's directory.

    Fields may contain line breaks, which makes files unsplittable, so each is capped at ``max_rows_per_file`` rows.
    """
    version_dir = Versions(df.sparkSession, path).following().path
    get_success_marker_writer(df).options(
        **_CSV_OPTIONS, emptyValue="", maxRecordsPerFile=max_rows_per_file
    ).csv(version_dir)
    return version_dir


def read_export(spark: SparkSession, path: str, table: Table) -> DataFrame:
    """Read the latest completed export. Only empty fields count as missing, so a player name like ``NA`` is kept."""
    versions = Versions(spark, path).current()
    if not versions:
        raise FileNotFoundError(f"no finished export under {path}")
    return read_csv(spark, versions[-1].path, table, missing=[""], multi_line=True)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``*.csv`` files under ``path`` as raw lines, each with an ID, file name and 1-based line number."""
    lines = materialize(
        spark.read.text(escaped(path), lineSep="\n", pathGlobFilter="*.csv").selectExpr(
            "monotonically_increasing_id() AS line_id",
            "_metadata.file_name",
            "_metadata.file_block_start",
            "value AS line",
        )
    )
    indexed_lines = with_row_index(
        lines, ["file_block_start", "line_id"], keys=["file_name"]
    )
    return indexed_lines.selectExpr(
        "line_id", "file_name", "int(position + 1) AS line_no", "line"
    )


def split_fields(line: Column, field_pattern: str = _FIELD_PATTERN) -> Column:
    """Split a CSV line into an array of unquoted fields, or return null if its quotes are unbalanced."""

    def unquote(field: Column) -> Column:
        stripped = regexp_replace(field, r'\A"((?:[^"]++|"")*+)"', "$1")
        return when(
            field.startswith('"'), replace(stripped, lit('""'), lit('"'))
        ).otherwise(field)

    has_balanced_quotes = line.rlike(rf"\A{field_pattern}(?:,{field_pattern})*+\z")
    fields = regexp_extract_all(concat(line, lit(",")), lit(f"({field_pattern}),"), 1)
    return when(~line.contains('"'), split(line, ",")).when(
        has_balanced_quotes, transform(fields, unquote)
    )


def parse_lines(
    lines: DataFrame, table: Table, missing: Sequence[str] = NULL_VALUES
) -> DataFrame:
    """Parse each ``line``, adding a ``status`` and the typed columns of ``table``. Headers and blank lines are skipped.

    A line is ``ok`` if it has balanced quotes and one field per column; otherwise it is ``rejected`` with null values.
    Lines are parsed independently, so an unclosed quote cannot corrupt subsequent lines.
    """
    stripped_line = regexp_replace("line", r"\r\z", "")
    header_prefix = f"{next(iter(table.columns))},"
    data_lines = lines.where(
        ~col("line").isin("", "\r") & ~col("line").startswith(header_prefix)
    )
    is_valid = f"size(_fields) = {len(table.columns)}"
    cast_exprs = [
        _build_cast_expr(
            f"if({is_valid}, _fields[{index}], NULL)", name, dtype, missing
        )
        for index, (name, dtype) in enumerate(table.columns.items())
    ]
    return data_lines.withColumn("_fields", split_fields(stripped_line)).selectExpr(
        *map(quoted, lines.columns),
        f"if({is_valid}, 'ok', 'rejected') AS status",
        *cast_exprs,
    )
