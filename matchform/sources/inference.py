"""Read CSV files with headers, inferring each column's type from all of its values.

Files may differ in their columns and column order. Files with the same header share a ``layout`` (the header's hash).
One scan aggregates the fields per layout and position, and only those aggregates are joined to the column names, so
lines are shuffled only if there are too many files to broadcast one row per file.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import cached_property
from itertools import count

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    col,
    explode,
    expr,
    lit,
    md5,
    min_by,
    octet_length,
    posexplode,
    regexp_replace,
    size,
    struct,
    unhex,
    when,
)

from matchform.functions.literals import array_literal_sql
from matchform.operators.joins import make_lookup_join
from matchform.session import materialize, create_small_df
from matchform.sources.csv_files import (
    NULL_VALUES,
    NUMBER_PATTERN,
    read_lines,
    split_fields,
)

MAX_COLUMNS = 20_000
# A quote opens a quoted field only at the start of the field. Anywhere else it is a literal character.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|(?!"))[^,]*+'
_INTEGER_PATTERN = r"\A *[+-]?[0-9]+ *\z"
_COUNT_COLUMNS = ("n_fields", "n_values", "n_numbers", "n_whole", "n_truths")
_REPORT_SCHEMA = (
    "column_name string, inferred_type string, n_values bigint, n_missing bigint, n_non_numeric bigint,"
    " min_value double, max_value double, stored_as string"
)


def _get_header_lines(lines: DataFrame) -> DataFrame:
    """Return the ``text`` of each file's first line, pre-filtering by line number so that few lines are compared."""
    first_line_numbers = lines.groupBy("file_name").agg(
        F.min("line_no").alias("line_no")
    )
    candidates = lines.where(
        col("line_no") <= lit(first_line_numbers.agg(F.max("line_no")).first()[0])
    )
    return candidates.groupBy("file_name").agg(
        min_by("text", struct("line_no", "line_id")).alias("text")
    )


def _deduplicate_column_names(names: Iterable[str]) -> list[str]:
    """Add a numeric suffix to later duplicates, as Spark cannot write column names that differ only in case."""
    names = list(names)
    reserved = {name.lower() for name in names}
    seen = set()
    unique_names = []
    for name in names:
        if name.lower() in seen:
            candidates = (f"{name}_{suffix}" for suffix in count(2))
            name = next(
                candidate
                for candidate in candidates
                if candidate.lower() not in reserved | seen
            )
        seen.add(name.lower())
        unique_names.append(name)
    return unique_names


class InferredCsv:
    """Schema inference for CSV ``lines`` with the columns ``line_id``, ``file_name``, ``line_no`` and ``line``.

    Each file's first line is its header, and column names are matched exactly across files. Blank lines and repeated
    headers are skipped. A column gets the first type that fits all its values, ignoring those in ``missing``:
    ``bigint``, ``double``, ``boolean`` or ``string``. A column with no values defaults to ``double``.
    """

    def __init__(self, lines: DataFrame, missing: Sequence[str] = NULL_VALUES):
        self._spark = lines.sparkSession
        self._missing = list(missing)
        lines = lines.withColumn("text", regexp_replace("line", r"\r\z", ""))
        line_hash = unhex(md5("text"))
        names = col("names")
        is_valid_header = (
            size(array_distinct(names)) == size(names)
        ) & ~array_contains(names, "")
        headers = _get_header_lines(lines).withColumns(
            {"layout": line_hash, "names": split_fields(col("text"), _FIELD_PATTERN)}
        )
        headers = materialize(headers.where(is_valid_header).drop("text"))
        self._layouts = headers.select("layout", "names").distinct()
        file_layouts = headers.select(
            "file_name", "layout", size(names).alias("n_columns")
        )
        lines_with_layout = make_lookup_join(
            file_layouts, "file_name", "line_id", octet_length("file_name")
        )(lines)
        data = lines_with_layout.where(
            (col("text") != "") & ~line_hash.eqNullSafe(col("layout"))
        )
        # Using explode stops Spark from re-evaluating the split for every reference to the fields.
        self._lines = data.withColumn(
            "fields", explode(array(split_fields(col("text"), _FIELD_PATTERN)))
        ).selectExpr(
            "*",
            """CASE WHEN layout IS NULL THEN 'unusable_header' WHEN fields IS NULL THEN 'open_quote'
                WHEN size(fields) != n_columns THEN 'field_count' END AS problem""",
        )

    @classmethod
    def from_files(
        cls, spark: SparkSession, path: str, missing: Sequence[str] = NULL_VALUES
    ) -> InferredCsv:
        """Read a single CSV file, or all ``*.csv`` files in a directory."""
        return cls(read_lines(spark, path), missing)

    def _unless_missing(self, field: Column) -> Column:
        return when(~field.isin(self._missing), field)

    def _counts_by_place(self) -> DataFrame:
        fields = self._lines.where("problem IS NULL").select(
            "layout", posexplode("fields")
        )
        values = fields.withColumn("value", self._unless_missing(col("col")))
        parsed = values.selectExpr(
            "*", f"if(value RLIKE r'{NUMBER_PATTERN}', double(value), NULL) AS number"
        )
        return parsed.groupBy("layout", "pos").agg(
            expr("count(*) AS n_fields"),
            expr("count(value) AS n_values"),
            expr("count(number) AS n_numbers"),
            expr(
                f"count(if(value RLIKE r'{_INTEGER_PATTERN}', try_cast(value AS bigint), NULL)) AS n_whole"
            ),
            expr(
                "count_if(octet_length(value) IN (4, 5) AND lower(value) IN ('true', 'false')) AS n_truths"
            ),
            expr("min(number) AS min_value"),
            expr("max(number) AS max_value"),
        )

    @cached_property
    def _columns(self) -> list[Row]:
        """Inferred type and statistics per column, ordered by the column's lowest position in any file."""
        positions = self._layouts.select(
            "layout", posexplode("names").alias("pos", "column_name")
        )
        column_stats = (
            positions.join(self._counts_by_place(), ["layout", "pos"], "left")
            .groupBy("column_name")
            .agg(
                *(
                    expr(f"coalesce(sum({name}), 0) AS {name}")
                    for name in _COUNT_COLUMNS
                ),
                *map(
                    expr,
                    (
                        "min(pos) AS pos",
                        "min(min_value) AS min_value",
                        "max(max_value) AS max_value",
                    ),
                ),
            )
        )
        report = column_stats.orderBy("pos", "column_name").limit(MAX_COLUMNS + 1)
        columns = report.selectExpr(
            "column_name",
            """CASE n_values WHEN 0 THEN 'double' WHEN n_whole THEN 'bigint' WHEN n_numbers THEN 'double'
                WHEN n_truths THEN 'boolean' ELSE 'string' END AS inferred_type""",
            "n_values",
            "n_fields - n_values",
            "n_values - n_numbers",
            "min_value",
            "max_value",
        ).collect()
        if len(columns) > MAX_COLUMNS:
            raise ValueError(
                f"the headers name more than {MAX_COLUMNS} columns, which are too many for one table"
            )
        return columns

    @cached_property
    def _stored_names(self) -> list[str]:
        return _deduplicate_column_names(column.column_name for column in self._columns)

    def report(self) -> DataFrame:
        """Return each column's inferred type, counts, numeric min and max, and output name in ``rows``."""
        report_rows = (
            (*column, name) for column, name in zip(self._columns, self._stored_names)
        )
        is_numeric = col("n_non_numeric") == 0
        min_max_columns = {
            name: when(is_numeric, col(name)) for name in ("min_value", "max_value")
        }
        return create_small_df(self._spark, report_rows, _REPORT_SCHEMA).withColumns(
            min_max_columns
        )

    def rows(self) -> DataFrame:
        """Return the valid rows cast to the inferred types. Columns absent from a row's source file are null."""
        all_names = array_literal_sql(
            [column.column_name for column in self._columns], "string"
        )
        indices = expr(
            f"transform({all_names}, name -> int(array_position(names, name)) - 1)"
        ).alias("places")
        join_indices = make_lookup_join(
            self._layouts.select("layout", indices),
            "layout",
            "line_id",
            4 * size("places"),
        )
        return join_indices(self._lines.where("problem IS NULL")).select(
            *(
                self._unless_missing(expr(f"get(fields, places[{i}])"))
                .cast(column.inferred_type)
                .alias(name)
                for i, (column, name) in enumerate(
                    zip(self._columns, self._stored_names)
                )
            )
        )

    def rejected(self) -> DataFrame:
        """Return the rejected lines with their ``problem``: ``unusable_header``, ``open_quote`` or ``field_count``.

        A header is valid if its column names are unique and non-empty. Otherwise the whole file is rejected.
        """
        return self._lines.where("problem IS NOT NULL").select(
            "line_id", "file_name", "line_no", "line", "problem"
        )
