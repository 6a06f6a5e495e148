"""Test cleaning, history features and ratings against hand-computed results."""

from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from matchform.operators.blocks import BLOCK_COLUMN, RangeBlocks
from matchform.operators.history import Timeline, inactivity_flag, trailing_sum
from matchform.operators.sides import to_player_ab, pairs, with_side_differences
from matchform.plans import matches
from matchform.session import create_small_df
from tests.building import result, write_tables
from tests.comparing import assert_tables_equal, frame, rows


def collect_player_rows(df, *columns, player_id=1):
    return frame(df.where(col("player_id") == player_id), "match_id")[
        list(columns)
    ].to_numpy()


def test_missing_values_are_imputed_per_column(spark, tmp_path):
    values = [
        ("5", "180", "Hard", "R"),
        ("NR", "185", "Clay", "U"),
        ("120", None, None, "U"),
        (None, "?", None, None),
    ]
    raw_matches = [
        result(
            i,
            1,
            2,
            winner_rank=rank,
            winner_ht=height,
            surface=surface,
            winner_hand=hand,
        )
        for i, (rank, height, surface, hand) in enumerate(values)
    ]
    cleaned = frame(
        matches.clean_matches(spark, write_tables(tmp_path, raw_matches=raw_matches))
    )
    assert list(cleaned.winner_rank) == [5, 120, 120, 120]
    assert list(cleaned.winner_ht) == [180, 185, 182, 182]
    assert list(cleaned.surface) == ["Hard", "Clay", "Clay", "Clay"]
    assert list(cleaned.winner_hand) == ["R", "U", "U", "U"]
    assert set(cleaned.loser_seed) == {"N/A"}
    assert cleaned[["minutes", "loser_rank", "round"]].isna().all(axis=None)


def test_swapping_players_negates_difference_features(spark):
    schema = "winner_id long, loser_id long, winner_age double, loser_age double, game_diff long"
    match_df = create_small_df(spark, [(1, 2, 30.0, 21.0, 5)], schema)
    for a_won, expected in ((True, (1, 9.0, 5)), (False, (0, -9.0, -5))):
        oriented_df = with_side_differences(
            to_player_ab(match_df, pairs("age"), lit(a_won)), ["age"]
        )
        assert rows(oriented_df.select("log_target", "age_diff", "game_diff")) == [
            expected
        ]


def test_timeline_supports_custom_keys_and_columns(spark):
    records = [
        ("Madeup FC", date(2020, 1, day), day, km)
        for day, km in ((1, 5), (8, 7), (14, 1), (16, 2))
    ]
    games_df = create_small_df(
        spark, records, "team string, day date, game_id int, km int"
    )
    timeline = Timeline(keys=["team"], order=["day", "game_id"])
    features = {"travel_14d": trailing_sum("km", 14), "rested": inactivity_flag(6)}
    features_df = timeline.before_events(games_df, features)
    assert rows(features_df.select("game_id", *features)) == [
        (1, 0, 1),
        (8, 5, 1),
        (14, 12, 0),
        (16, 8, 0),
    ]
    assert_tables_equal(
        timeline.as_of(games_df, "game_id", games_df, features), features_df
    )


def test_earlier_totals_returns_one_row_per_block_and_group(spark):
    events_df = spark.range(4_000).selectExpr(
        "0 AS team", "id", "id % 2 AS parity", "1L AS amount"
    )
    blocks = RangeBlocks.plan(events_df, ["team"], ["id"], block_rows=100)
    totals = frame(
        blocks.earlier_totals(
            blocks.tag(events_df), ["parity"], ["amount"], blocks.last_of_key
        )
    )
    assert len(totals) == 2 * (len(blocks.starts) - 1) > 50
    assert list(totals.groupby(BLOCK_COLUMN).amount.sum()) == [
        start["at"]["id"] for start in blocks.starts[1:]
    ]
