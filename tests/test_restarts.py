"""Tests that jobs which persist tables are idempotent across failures and reruns."""

import pytest
from pyspark import TaskContext

from matchform.plans import matches, matches_sql, tuning
from matchform.plans.end_to_end import predict_winners_from_raw
from matchform.session import TASK_ROWS
from tests.building import make_delivery, result, write_tables
from tests.comparing import assert_tables_equal, rows, run_sql, stored


@pytest.mark.parametrize(
    "job", [tuning.logistic_coefficient_path, tuning.tree_pruning_path]
)
def test_task_retry_after_partial_output_gives_same_result(
    spark, crowded_dir, configure, monkeypatch, job
):
    configure(TASK_ROWS, 100)
    baseline_df = job(spark, crowded_dir)
    expected = baseline_df.toArrow()
    original_map_in_arrow = type(baseline_df).mapInArrow

    def fail_first_attempt(df, task, schema):
        def run(batches):
            for batch in task(batches):
                yield batch
                if TaskContext.get().attemptNumber() == 0:
                    raise OSError("simulated crash")

        return original_map_in_arrow(df, run, schema)

    monkeypatch.setattr(type(baseline_df), "mapInArrow", fail_first_attempt)
    assert_tables_equal(job(spark, crowded_dir), expected)


def test_interrupted_merge_preserves_previous_table(
    spark, crowded_dir, tmp_path, crash_while_writing
):
    with crash_while_writing("changes"):
        matches.merge_result_feed(spark, crowded_dir, str(tmp_path))
    assert_tables_equal(
        stored(spark, tmp_path, "raw_matches"), run_sql(crowded_dir, "FROM raw_matches")
    )
    expected = run_sql(crowded_dir, matches_sql.MERGED_MATCHES)
    assert_tables_equal(
        matches.merge_result_feed(spark, crowded_dir, str(tmp_path)), expected
    )
    matches.merge_result_feed(spark, crowded_dir, str(tmp_path))
    assert_tables_equal(
        stored(spark, tmp_path, "raw_matches"), expected.drop_columns("origin")
    )


def test_merge_ignores_stale_delivery_in_later_feed(spark, tmp_path):
    def merge(hour, score, withdrawn):
        feed = [
            make_delivery(hour, hour, result(1, 1, 2, score=score)),
            make_delivery(-hour, hour, result(2, 1, 2), withdrawn),
        ]
        existing_matches = [result(1, 1, 2), result(2, 1, 2)]
        data_dir = write_tables(
            tmp_path / f"feed{hour}", raw_matches=existing_matches, result_feed=feed
        )
        merged_df = matches.merge_result_feed(spark, data_dir, str(tmp_path / "out"))
        return rows(merged_df.select("match_id", "score", "origin"))

    assert merge(5, "6-0", withdrawn=True) == [(1, "6-0", "updated")]
    assert merge(1, "6-1", withdrawn=False) == [(1, "6-0", "kept")]
    assert merge(9, "6-2", withdrawn=False) == [
        (1, "6-2", "updated"),
        (2, None, "inserted"),
    ]


def test_stages_are_recomputed_when_input_changes(
    spark, small_dir, crowded_dir, tmp_path
):
    first_count = predict_winners_from_raw(spark, small_dir, str(tmp_path)).count()
    assert (
        predict_winners_from_raw(spark, crowded_dir, str(tmp_path)).count()
        != first_count
    )
    assert stored(spark, tmp_path, "feature_rows").count() == 600
