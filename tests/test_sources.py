"""Tests for schemas, CSV files and stored tables. All CSV lines, including malformed ones, are synthetic."""

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from matchform.plans import matches, preparation, regression
from matchform.sources import stored as stored_module
from matchform.sources.csv_files import export_csv, read_csv, read_export
from matchform.sources.schemas import RAW_MATCHES, REDUCED_ROWS, SchemaError, Table
from matchform.sources.stored import StoredTable
from matchform.sources.tables import load
from tests.comparing import assert_close, assert_tables_equal, frame, rows, stored

PEOPLE = Table("people", {"id": "bigint", "name": "string", "age": "double"})


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (matches.validate_matches, "raw_matches"),
        (matches.merge_result_feed, "raw_matches"),
        (preparation.prepare_model_table, "feature_rows"),
        (regression.regression_study, "reduced_rows"),
    ],
)
def test_schema_error_lists_missing_and_mistyped_columns(
    spark, small_dir, tmp_path, job, table
):
    valid = pq.read_table(f"{small_dir}/{table}.parquet")
    invalid = valid.drop_columns(["match_num", "minutes"]).append_column(
        "match_num", valid["match_num"].cast("string")
    )
    pq.write_table(invalid, tmp_path / f"{table}.parquet")
    with pytest.raises(
        SchemaError, match="match_num is string, expected int; minutes is missing"
    ):
        job(spark, str(tmp_path))


def test_csv_columns_are_resolved_by_name(spark, tmp_path):
    lines = [
        "Age,unused,ID,name",
        '30.5,x,1.0,"Made, Up"',
        "NaN,x,2,N/A",
        "7x,x,three, pad ",
    ]
    (tmp_path / "people.csv").write_text("\r\n".join(lines))
    assert rows(load(spark, str(tmp_path), PEOPLE)) == [
        (1, "Made, Up", 30.5),
        (2, None, None),
        (None, " pad ", None),
    ]


def test_csv_files_with_mismatched_headers_are_rejected(spark, tmp_path):
    (tmp_path / "a.csv").write_text("id,name,age\n1,Madeup,30\n")
    (tmp_path / "b.csv").write_text("id,age,name\n2,40,Other\n")
    with pytest.raises(Exception, match="header|FAILED_READ_FILE"):
        read_csv(spark, str(tmp_path), PEOPLE).collect()


def test_export_overwrites_previous_output_and_read_requires_all_columns(
    spark, crowded_dir, tmp_path
):
    first_export = preparation.model_table_csv_handoff(
        spark, crowded_dir, str(tmp_path)
    ).toArrow()
    assert_tables_equal(
        preparation.model_table_csv_handoff(spark, crowded_dir, str(tmp_path)),
        first_export,
    )
    export_csv(
        load(spark, crowded_dir, REDUCED_ROWS).drop("pc2", "log_target"),
        str(tmp_path / "reduced_rows_csv"),
    )
    with pytest.raises(SchemaError, match="pc2, log_target"):
        read_export(spark, str(tmp_path / "reduced_rows_csv"), REDUCED_ROWS)


def test_csv_ingestion_loads_valid_lines_and_rejects_malformed_lines(spark, tmp_path):
    header = ",".join(RAW_MATCHES.columns)
    padding = "," * 44
    files = {
        "a.csv": [
            header,
            f'1,1,2019-1,"Made ""Up"", Cup"{padding}',
            f'2,1,"2019-1,open{padding}',
            "",
            f"3,x,NA,{padding}",
        ],
        "b.csv": [header + "\r", f"4,1,2019-2,Other{padding}\r", header, "5,1,cut"],
    }
    for name, lines in files.items():
        (tmp_path / name).write_text("\n".join(lines) + "\n", newline="")
    for _ in range(2):
        parsed_df = matches.ingest_match_csv(
            spark, str(tmp_path), str(tmp_path / "out")
        )
    assert parsed_df.select("line_id").distinct().count() == 5
    assert rows(
        load(spark, str(tmp_path / "out"), RAW_MATCHES).select(
            *list(RAW_MATCHES.columns)[:4]
        )
    ) == [
        (1, 1, "2019-1", 'Made "Up", Cup'),
        (3, None, None, None),
        (4, 1, "2019-2", "Other"),
    ]
    rejected_df = stored(spark, tmp_path / "out", "rejected_lines").drop("line_id")
    assert rows(rejected_df) == [
        ("a.csv", 3, files["a.csv"][2]),
        ("b.csv", 4, "5,1,cut"),
    ]


def test_archive_import_assigns_missing_ids(spark, small_dir, tmp_path):
    archive = pd.read_parquet(f"{small_dir}/raw_matches.parquet").drop(
        columns=["match_id", "pool_id"]
    )
    archive.iloc[:, ::-1].rename(columns=str.upper).assign(draw_size=32).to_csv(
        tmp_path / "old.csv", index=False
    )
    imported = frame(
        matches.import_archive(
            spark, str(tmp_path / "old.csv"), str(tmp_path / "out"), pool_id=7
        )
    )
    assert imported.match_id.is_unique and set(imported.pool_id) == {7}
    expected_numeric = archive.select_dtypes("number")
    assert_close(imported[expected_numeric.columns], expected_numeric)
    assert load(spark, str(tmp_path / "out"), RAW_MATCHES).count() == len(archive)


def test_validation_stores_every_row_exactly_once(spark, crowded_dir, tmp_path):
    matches.validate_matches(spark, crowded_dir, str(tmp_path))
    actual = stored(spark, tmp_path, "raw_matches").unionByName(
        stored(spark, tmp_path, "quarantine").drop("problems")
    )
    assert_tables_equal(actual, load(spark, crowded_dir, RAW_MATCHES))


def test_upserts_replace_all_rows_for_key_and_survive_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(stored_module, "MAX_CHANGE_SETS", 3)
    path, expected = str(tmp_path / "odd [name]"), {}
    StoredTable(spark, path).replace(
        spark.createDataFrame([], "id long, letter string")
    )
    table = StoredTable(spark, path, key=["id"])
    updates = [
        ({1: "ab", 2: "c"}, []),
        ({1: "d"}, [2]),
        ({2: "ef"}, [9]),
        ({3: "g"}, [1]),
        ({}, [3]),
    ]
    for step, (upserts, deleted_keys) in enumerate(updates):
        values = [
            (key, letter) for key, letters in upserts.items() for letter in letters
        ]
        deletes_df = spark.createDataFrame([(key,) for key in deleted_keys], "id long")
        table.upsert(
            spark.createDataFrame(values, "id long, letter string"),
            deletes_df,
            progress=step,
        )
        expected = {
            key: letters
            for key, letters in (expected | upserts).items()
            if key not in deleted_keys
        }
        reloaded_df = StoredTable(spark, path).read()
        assert rows(reloaded_df) == [
            (key, letter) for key in sorted(expected) for letter in expected[key]
        ]
        assert table.has_reached(step) and not table.has_reached(step + 1)
    assert (len(table.versions.current()), len(table.versions.superseded())) == (3, 4)


def test_partition_pruning_applies_to_compacted_data_and_change_sets(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(stored_module, "MAX_CHANGE_SETS", 3)
    table = StoredTable(spark, str(tmp_path), key=["id"], part=col("id") % 4)
    table.replace(spark.range(20_000).selectExpr("id", "xxhash64(id) AS value"))
    for step in range(5):
        upserts_df = spark.range(step, step + 2).selectExpr("id", f"{step}L AS value")
        table.upsert(upserts_df, deleted=spark.range(10 + step, 11 + step))
    assert [version.number for version in table.versions.current()] == [5, 6, 7]
    reloaded_df = StoredTable(spark, str(tmp_path)).read()
    assert rows(reloaded_df.where("id < 6")) == [
        (0, 0),
        (1, 1),
        (2, 2),
        (3, 3),
        (4, 4),
        (5, 4),
    ]
    assert reloaded_df.count() == 19_995
    expected = rows(reloaded_df.where("id % 4 = 1"))
    for file in tmp_path.glob("*/*=[023]/*.parquet"):
        file.write_text("deliberately corrupted for the test")
    assert rows(table.read(col(stored_module.PART) == 1)) == expected


def test_uncommitted_write_is_not_visible_to_readers(
    spark, tmp_path, crash_while_writing
):
    table = StoredTable(spark, str(tmp_path))
    with crash_while_writing("v0"):
        table.replace(spark.range(3))
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(spark.range(2))
    with crash_while_writing("v0"):
        table.replace(spark.range(5))
    assert table.read().count() == 2
