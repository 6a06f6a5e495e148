"""Test CSV schema inference. All input files, including the malformed ones, are synthetic."""

import pyarrow as pa
import pytest

from matchform.plans import matches, matches_sql
from matchform.session import BROADCAST_ROWS
from matchform.sources.inference import InferredCsv
from tests.building import write_tables
from tests.comparing import assert_tables_equal, rows, run_sql, stored


def make_line_rows(**files):
    records = [
        (name, line_no, line)
        for name, lines in files.items()
        for line_no, line in enumerate(lines, 3)
    ]
    return [
        dict(zip(("line_id", "file_name", "line_no", "line"), (-i, *record)))
        for i, record in enumerate(records)
    ]


def test_infers_first_type_compatible_with_all_column_values(spark, tmp_path):
    columns = {
        "whole": (
            ["+1", " -9223372036854775808 ", '"007"'],
            "bigint",
            [1, -(2**63), 7],
        ),
        "too long": (
            ["1", "9223372036854775808", "NA"],
            "double",
            [1.0, 2.0**63, None],
        ),
        "decimal": (["1.", ".5", "-2E+3"], "double", [1.0, 0.5, -2000.0]),
        "truth": (["TRUE", "false", ""], "boolean", [True, False, None]),
        "padded truth": (["true", " true", "null"], "string", ["true", " true", None]),
        "truth.or`1": (["true", "1", "None"], "string", ["true", "1", None]),
        "no numbers": (["Infinity", "0x1F", "١"], "string", ["Infinity", "0x1F", "١"]),
        "quotes": (['5"11', '"a,""b"""', 'x"y"'], "string", ['5"11', 'a,"b"', 'x"y"']),
        "nothing": (["", "NaN", '""'], "double", [None] * 3),
    }
    lines = [
        ",".join(columns),
        *map(",".join, zip(*(fields for fields, _, _ in columns.values()))),
    ]
    path = write_tables(tmp_path, match_csv_lines=make_line_rows(only=lines))
    assert_tables_equal(
        matches.infer_csv_types(spark, path, path),
        run_sql(path, matches_sql.INFERRED_COLUMN_TYPES),
    )
    typed_df = stored(spark, path, "typed_rows")
    assert typed_df.dtypes == [
        (name, data_type) for name, (_, data_type, _) in columns.items()
    ]
    assert rows(typed_df) == sorted(zip(*(values for _, _, values in columns.values())))


@pytest.mark.parametrize("broadcast_rows", [0, 1_000])
def test_merges_files_by_exact_column_name_and_rejects_malformed_lines(
    spark, tmp_path, configure, broadcast_rows
):
    configure(BROADCAST_ROWS, broadcast_rows)
    lines = make_line_rows(
        first=[
            "id,size\r",
            "1,10\r",
            "",
            None,
            "id,size",
            "2,20,extra",
            '3,"open',
            "1,10",
        ],
        second=['size,"ID",id', "2.5,x,4"],
        bare=["unused"],
        twice=["id,id", "5,6"],
        gap=["id,", "7,8"],
        headless=[None, "id"],
    )
    path = write_tables(tmp_path, match_csv_lines=lines[::-1])
    report_df = matches.infer_csv_types(spark, path, path)
    assert rows(report_df) == [
        ("ID", "string", 1, 0, 1, None, None),
        ("id", "bigint", 3, 0, 0, 1, 4),
        ("size", "double", 3, 0, 0, 2.5, 10),
        ("unused", "double", 0, 0, 0, None, None),
    ]
    assert_tables_equal(report_df, run_sql(path, matches_sql.INFERRED_COLUMN_TYPES))
    typed_df = stored(spark, path, "typed_rows").select("id", "size", "ID_2")
    assert rows(typed_df) == [(1, 10, None), (1, 10, None), (4, 2.5, "x")]
    assert rows(
        stored(spark, path, "rejected_lines").select("file_name", "line_no", "problem")
    ) == [
        ("first", 8, "field_count"),
        ("first", 9, "open_quote"),
        *(
            (name, n, "unusable_header")
            for name, n in [("gap", 3), ("gap", 4), ("headless", 4), ("twice", 3)]
        ),
        ("twice", 4, "unusable_header"),
    ]


def test_last_row_can_widen_inferred_type(spark):
    lines = ["a,b,c", *(f"{i},{i},-1" for i in range(50_000)), "0.5,x,7"]
    line_numbers = pa.array(range(len(lines)))
    table = pa.table(
        {
            "line_id": line_numbers,
            "file_name": ["f"] * len(lines),
            "line_no": line_numbers,
            "line": lines,
        }
    )
    typed_df = InferredCsv(
        spark.createDataFrame(table).repartition(4), missing=["-1"]
    ).rows()
    assert typed_df.dtypes == [("a", "double"), ("b", "string"), ("c", "bigint")]
    assert typed_df.selectExpr("count(*)", "count(c)").first() == (50_001, 1)


def test_loading_csv_directory_overwrites_previous_output(spark, tmp_path):
    for name, content, expected in (
        ("good", "﻿town,n\r\nÅs,2\r\n", [("Ås", 2)]),
        ("bad", "n,n\n1,2\n", []),
    ):
        (tmp_path / name).mkdir()
        (tmp_path / name / "a.csv").write_text(content, "utf-8", newline="")
        report_df = matches.infer_csv_types(
            spark, str(tmp_path / name), str(tmp_path / "out")
        )
        assert rows(stored(spark, tmp_path / "out", "typed_rows")) == expected
        assert rows(report_df.select("column_name")) == [("n",), ("town",)] * len(
            expected
        )
