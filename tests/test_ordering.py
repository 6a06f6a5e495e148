"""Test that range blocks, order statistics and splits match a full sort while spreading hot keys across tasks."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lead

from matchform.operators.blocks import BLOCK_COLUMN, RangeBlocks, with_row_index
from matchform.operators.joins import cogroup_cells
from matchform.operators.selection import exact_quantiles, keys_at_ranks
from matchform.operators.splits import sample_exact, split_by_time
from matchform.session import TASK_ROWS
from tests.comparing import assert_tables_equal, rows


@pytest.fixture
def skewed(spark, configure):
    """Return a DataFrame where key 0 and the null key each hold a third of the rows, half of them on the same day."""
    configure(TASK_ROWS, 200)
    return spark.range(6_000).selectExpr(
        "id",
        "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id % 200 + 1 END AS key",
        "if(id % 2 = 0, 50, nullif(id * 7919 % 100, 7)) AS day",
        "id % 13 / 4 AS value",
    )


def test_block_size_is_bounded_under_skew(skewed):
    blocks = RangeBlocks.plan(skewed, ["key"], ["day", "id"])
    assert len(blocks.spans) == 2
    assert (
        blocks.tag(skewed)
        .groupBy("key", BLOCK_COLUMN)
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 500
    )


def test_running_totals_lag_and_lead_match_native_window(skewed):
    blocks = RangeBlocks.plan(skewed, ["key"], ["day", "id"])
    by_key = Window.partitionBy("key").orderBy("day", "id")

    def build_lag_lead(window):
        return {
            "before": lag("id", 3).over(window),
            "after": lead("id", 2).over(window),
        }

    totals_df = blocks.running_totals(skewed, {"sum": col("value")})
    total_exprs = {
        "sum": F.sum("value").over(by_key),
        "sum_total": F.sum("value").over(Window.partitionBy("key")),
    }
    assert_tables_equal(
        blocks.with_neighbours(
            totals_df, build_lag_lead(blocks.window), before=3, after=2
        ).drop(BLOCK_COLUMN),
        skewed.withColumns(total_exprs | build_lag_lead(by_key)),
    )


def test_row_index_is_independent_of_partitioning(skewed):
    expected = sorted(
        skewed.collect(), key=lambda row: (row.day is not None, row.day, row.id)
    )
    indexed_df = with_row_index(skewed.repartition(13), ["day", "id"])
    assert rows(indexed_df.select("position", "id")) == [
        (i, row.id) for i, row in enumerate(expected)
    ]


def test_edge_rows_rejects_offset_beyond_planned_min_rows(skewed):
    with pytest.raises(ValueError, match="min_rows"):
        RangeBlocks.plan(skewed, ["key"], ["day", "id"]).edge_rows(skewed, 100)


def test_quantiles_are_exact_across_distributions(spark):
    rng = np.random.default_rng(0)
    probabilities = [0.0, 0.25, 0.5, 0.75, 1.0]
    columns = {
        "normal": rng.normal(size=20_000),
        "narrow": 1e9 + rng.normal(size=20_000) * 1e-3,
        "wide": np.exp(rng.normal(size=20_000) * 40) * rng.choice([-1, 1], 20_000),
        "mostly_zero": rng.normal(size=20_000) * (rng.random(20_000) < 0.4),
        "gaps": np.where(rng.random(20_000) < 0.3, np.nan, rng.integers(0, 9, 20_000)),
    }
    df = spark.createDataFrame(
        pa.table({**columns, "empty": pa.nulls(20_000, pa.float64())})
    )
    actual = exact_quantiles(df, dict.fromkeys(df.columns, probabilities))
    assert actual.pop("empty") == [None] * 5
    for name, values in columns.items():
        np.testing.assert_allclose(
            actual[name],
            np.nanquantile(values, probabilities),
            rtol=1e-14,
            err_msg=name,
        )


def test_quantiles_handle_infinite_values(spark):
    values = [-np.inf, -1e300, -1e200, -1e100, 1e100, 1e200, 1e300, np.inf, np.inf]
    actual = exact_quantiles(
        spark.createDataFrame(pa.table({"x": values})), {"x": [i / 8 for i in range(9)]}
    )
    assert actual["x"] == values


def test_keys_at_ranks_handles_ties_and_values_beyond_double_precision(
    spark, configure
):
    configure(TASK_ROWS, 10)
    keys_df = spark.range(3_000).selectExpr(
        "if(id < 500, id, 777) AS day", "id % 2 AS number", f"{2**62} - id AS id"
    )
    sorted_keys = rows(keys_df)
    n, actual = keys_at_ranks(
        keys_df, keys_df.columns, lambda n: [0, 300, n // 2, n - 1]
    )
    assert (n, actual) == (
        3_000,
        {rank: sorted_keys[rank] for rank in (0, 300, 1_500, 2_999)},
    )


@pytest.mark.parametrize(
    ("n", "sizes"), [(0, (0, 0, 0)), (1, (0, 0, 1)), (7, (0, 5, 2)), (50, (3, 37, 10))]
)
def test_time_split_rounds_sizes_down_and_sorts_null_dates_last(spark, n, sizes):
    matches_df = spark.range(n).selectExpr(
        "id AS match_id",
        "1 AS match_num",
        f"if(id = {n - 1}, NULL, DATE '2020-01-01') AS pseudo_date",
    )
    split = split_by_time(matches_df, warmup=3)
    assert (split.n_warmup, split.n_train, split.n_test) == sizes
    expected = [
        split_name
        for split_name, size in zip(("warmup", "train", "test"), sizes)
        for _ in range(size)
    ]
    assert rows(split.rows.select("match_id", "split")) == list(enumerate(expected))


def test_sample_has_exact_size_and_is_independent_of_partitioning(spark):
    matches_df = spark.range(1_000).withColumnRenamed("id", "match_id")
    sample = rows(sample_exact(matches_df, 40))
    assert sorted(row_number for _, row_number in sample) == list(range(1, 41))
    assert rows(sample_exact(matches_df.repartition(7), 40)) == sample
    assert rows(sample_exact(matches_df, 40, n_rows=10**9)) == sample


def test_cogroup_splits_probes_of_skewed_cell(spark, configure):
    configure(TASK_ROWS, 500)
    contents_df = spark.range(30).selectExpr("int(id % 10) AS cell")
    probes_df = spark.range(6_000).selectExpr(
        "id", "int(if(id % 2 = 0, 0, id % 7)) AS cell"
    )

    def count_rows(cell_rows, probe_rows):
        return pa.table({"contents": [len(cell_rows)], "probes": [len(probe_rows)]})

    groups = cogroup_cells(
        contents_df, probes_df, "id", count_rows, "contents long, probes long"
    ).collect()
    assert {group.contents for group in groups} == {3}
    assert sum(group.probes for group in groups) == 6_000
    assert max(group.probes for group in groups) < 600
