"""Tests that streaming results match batch results regardless of arrival order, restarts and crashes."""

import time
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameReader

from matchform.plans.matches import ingest_match_csv
from matchform.sources.schemas import SERVE_COLUMNS
from matchform.sources.stored import StoredTable
from matchform.streaming import feeds, players, players_sql
from matchform.streaming.runner import STATE_PARTITIONS
from tests.building import to_arrow_table, make_delivery, result
from tests.comparing import assert_tables_equal, rows, run_sql, stored


def add_input_file(base_dir, name, table):
    table_dir = base_dir / "in" / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(table, base_dir / "incoming.parquet")
    (base_dir / "incoming.parquet").rename(
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    )


def shuffle_and_split(source_dir, name, n_splits):
    table = pq.read_table(f"{source_dir}/{name}.parquet")
    return [
        table.take(idx)
        for idx in np.array_split(
            np.random.default_rng(0).permutation(len(table)), n_splits
        )
    ]


def run(job, spark, base_dir):
    return job(spark, str(base_dir / "in"), str(base_dir / "out"), files_per_batch=1)


def test_polling_stream_ingests_files_until_stopped(spark, tmp_path):
    spells = StoredTable(spark, str(tmp_path / "out" / "spells"))

    def wait_for_batch(batch_id):
        deadline = time.monotonic() + 300
        while not (
            spells.has_reached(batch_id) or future.done() or time.monotonic() > deadline
        ):
            time.sleep(0.2)

    add_input_file(
        tmp_path, "raw_matches", to_arrow_table("raw_matches", [result(1, 1, 2)])
    )
    with ThreadPoolExecutor(1) as pool:
        io_dirs = str(tmp_path / "in"), str(tmp_path / "out")
        future = pool.submit(
            players.stream_active_spells, spark, *io_dirs, poll_seconds=1
        )
        try:
            wait_for_batch(0)
            add_input_file(
                tmp_path,
                "raw_matches",
                to_arrow_table("raw_matches", [result(2, 1, 2)]),
            )
            wait_for_batch(1)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert rows(future.result().select("player_id", "n_wins")) == [(1, 2), (2, 0)]


def test_late_match_merges_two_active_spells(spark, tmp_path):
    for days, expected in (
        (["20190101", "20190501"], [(1,), (1,)]),
        (["20190302"], [(3,)]),
    ):
        add_input_file(
            tmp_path,
            "raw_matches",
            to_arrow_table(
                "raw_matches", [result(int(day), 1, 2, day) for day in days]
            ),
        )
        spells_df = run(players.stream_active_spells, spark, tmp_path)
        assert rows(spells_df.where("player_id = 1").select("n_wins")) == expected


def test_deleted_match_is_restored_only_by_newer_version(spark, tmp_path):
    for i, (hour, withdrawn, expected) in enumerate(
        [(5, True, []), (1, False, []), (9, False, [(2,)])]
    ):
        add_input_file(
            tmp_path,
            "result_feed",
            to_arrow_table(
                "result_feed", [make_delivery(i, hour, result(1, 1, 2), withdrawn)]
            ),
        )
        assert (
            rows(run(feeds.stream_feed_upsert, spark, tmp_path).select("delivery_id"))
            == expected
        )


def test_in_order_matches_do_not_trigger_replay(spark, tmp_path):
    for match_id, day in enumerate(["20190101", "20190301", "20190401", "20190201"]):
        add_input_file(
            tmp_path,
            "raw_matches",
            to_arrow_table("raw_matches", [result(match_id, 1, 2, day)]),
        )
        run(players.stream_ratings, spark, tmp_path)
    row_counts = [
        pq.read_table(path).num_rows
        for path in sorted((tmp_path / "out" / "ledger").iterdir())
    ]
    assert row_counts == [1, 1, 1, 3]


def corrupt_files(files):
    """Overwrite files with invalid data so that any job that reads them fails."""
    for file in files:
        file.write_text("deliberately corrupted for the test")


@pytest.mark.parametrize(
    ("job", "product"),
    [
        (players.stream_trailing_workload, "workload"),
        (players.stream_active_spells, "spells"),
    ],
)
def test_large_micro_batch_does_not_read_stored_tables(
    spark, tmp_path, monkeypatch, job, product
):
    def make_matches(count, day):
        stats = dict.fromkeys(SERVE_COLUMNS, 1)
        return to_arrow_table(
            "raw_matches",
            [result(int(day) * 10_000 + i, i, ~i, day, **stats) for i in range(count)],
        )

    def read_unless_streaming(reader, *paths, **options):
        assert not spark.streams.active
        return original_read(reader, *paths, **options)

    original_read = DataFrameReader.parquet
    monkeypatch.setattr(DataFrameReader, "parquet", read_unless_streaming)
    for count, day in ((800, "20190101"), (500, "20190201")):
        add_input_file(tmp_path, "raw_matches", make_matches(count, day))
        run(job, spark, tmp_path)
    assert [
        len(pq.read_table(path))
        for path in sorted((tmp_path / "out" / product).iterdir())
    ] == [1_600, 1_000]


def test_large_in_order_batch_reads_only_affected_ratings_partition(
    spark, tmp_path, configure
):
    configure(STATE_PARTITIONS, 16)
    first_batch = [result(i, i, ~i, pool_id=max(i - 500, 0)) for i in range(700)]
    add_input_file(tmp_path, "raw_matches", to_arrow_table("raw_matches", first_batch))
    run(players.stream_ratings, spark, tmp_path)
    nonempty_files = [
        file
        for file in (tmp_path / "out" / "ratings").glob("*/*/*.parquet")
        if len(pq.read_table(file))
    ]
    other_pool_files = [
        file
        for file in nonempty_files
        if 0 not in pq.read_table(file)["pool_id"].to_pylist()
    ]
    assert len(other_pool_files) == 15
    corrupt_files(
        [*other_pool_files, *(tmp_path / "out" / "ledger").glob("*/*/*.parquet")]
    )
    second_batch = [result(-i, i, ~i, "20190201", pool_id=0) for i in range(1, 501)]
    add_input_file(tmp_path, "raw_matches", to_arrow_table("raw_matches", second_batch))
    run(players.stream_ratings, spark, tmp_path)
    assert (
        pq.read_table(max((tmp_path / "out" / "ratings").iterdir()))[
            "n_matches"
        ].to_pylist()
        == [2] * 1_000
    )


def test_stream_consumes_upstream_job_output(spark, small_dir, tmp_path):
    ingest_match_csv(spark, small_dir, str(tmp_path / "in"))
    # An unparseable match_num is null and sorts first within its day, whereas DuckDB sorts nulls last.
    filled_df = stored(spark, tmp_path / "in", "raw_matches").fillna(-1, "match_num")
    filled_df.write.parquet(str(tmp_path / "raw_matches.parquet"))
    assert_tables_equal(
        players.stream_ratings(spark, str(tmp_path / "in")),
        run_sql(tmp_path, players_sql.CURRENT_RATINGS),
    )


def test_stream_rejects_missing_or_non_append_only_source(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="raw_matches"):
        run(players.stream_active_spells, spark, tmp_path)
    source = StoredTable(spark, str(tmp_path / "in" / "raw_matches"), ["match_id"])
    match_df = spark.createDataFrame(to_arrow_table("raw_matches", [result(1, 1, 2)]))
    source.replace(match_df)
    run(players.stream_active_spells, spark, tmp_path)
    for modify_source, expected_error in (
        (source.upsert, "replaced or deleted"),
        (source.replace, "a new output"),
    ):
        modify_source(match_df)
        with pytest.raises(ValueError, match=expected_error):
            run(players.stream_active_spells, spark, tmp_path)


@pytest.mark.parametrize(
    ("job", "name", "row"),
    [
        (players.stream_ratings, "raw_matches", result(1, 1, 2)),
        (feeds.stream_feed_upsert, "result_feed", make_delivery(1, 1, result(1, 1, 2))),
    ],
)
def test_stream_with_empty_source_returns_empty_table_and_resumes(
    spark, tmp_path, job, name, row
):
    (tmp_path / "in" / f"{name}.parquet").mkdir(parents=True)
    assert run(job, spark, tmp_path).count() == 0
    add_input_file(tmp_path, name, to_arrow_table(name, [row]))
    assert run(job, spark, tmp_path).count() > 0


def test_new_rows_are_scored_exactly_once_with_initial_model(
    spark, crowded_dir, tmp_path
):
    first, second = shuffle_and_split(crowded_dir, "reduced_rows", 2)
    add_input_file(tmp_path, "reduced_rows", first)
    initial_scores = rows(run(feeds.stream_match_scoring, spark, tmp_path))
    model = rows(stored(spark, tmp_path / "out", "model"))
    add_input_file(tmp_path, "reduced_rows", second)
    scores = rows(run(feeds.stream_match_scoring, spark, tmp_path))
    assert [row[0] for row in scores] == sorted(
        first["match_id"].to_pylist() + second["match_id"].to_pylist()
    )
    assert (
        set(initial_scores) < set(scores)
        and rows(stored(spark, tmp_path / "out", "model")) == model
    )
