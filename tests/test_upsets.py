"""Tests for favourite features against hand-computed values, and for upset and margin models against NumPy."""

import numpy as np
import pytest

from matchform.operators.favourites import FAVOURITE_FEATURES
from matchform.plans import upsets, upsets_sql
from tests.building import result, write_tables
from tests.comparing import assert_close, frame, rows, run_sql, stored


def test_favourite_features_match_hand_computed_values(spark, tmp_path):
    raw_matches = [
        result(
            1,
            7,
            8,
            "20190101",
            winner_rank="9",
            loser_rank="2",
            surface="Clay",
            score="6-4 6-3",
        ),
        result(
            2,
            7,
            8,
            "20190102",
            winner_rank="5",
            loser_rank="5",
            surface="Clay",
            score="6-0 6-0",
        ),
        result(3, 8, 7, "20190103", winner_rank="1", loser_rank="4", surface="clay"),
    ]
    features_df = upsets.favourite_features(
        spark, write_tables(tmp_path, raw_matches=raw_matches)
    )
    columns = [
        "match_id",
        "favourite_id",
        "rank_diff",
        *FAVOURITE_FEATURES[3:6],
        "favourite_won",
        "game_margin",
    ]
    assert rows(features_df.select(columns)) == [
        (1, 8, -7, 0.5, 0.5, 1 / 2, 0, -5),
        (2, 7, 0, 1.0, 0.0, 2 / 3, 1, 12),
        (3, 8, -3, 0.5, 0.5, 1 / 4, 1, None),
    ]


def test_upset_and_margin_models_converge_to_numpy_solutions(
    spark, small_dir, tmp_path
):
    table = (
        run_sql(small_dir, upsets_sql.FAVOURITES)
        .to_pandas()
        .dropna(subset=FAVOURITE_FEATURES)
    )
    table = table.sort_values(["pseudo_date", "match_num", "match_id"])[
        len(table) // 10 :
    ]
    train = table[: len(table) * 4 // 5]
    test = table[len(table) * 4 // 5 :].sort_values("match_id")
    train_features = train[list(FAVOURITE_FEATURES)]
    scaled = (
        (split[train_features.columns] - train_features.mean())
        / train_features.std(ddof=0).replace(0, 1)
        for split in (train, test)
    )
    x_train, x_test = (
        np.column_stack([np.ones(len(split)), split]) for split in scaled
    )
    weights = np.zeros(10)
    l2_penalty = np.diag([0.0] + [1.0] * 9)
    for _ in range(20):
        probabilities = 1 / (1 + np.exp(-x_train @ weights))
        gradient = (
            x_train.T @ (probabilities - train.favourite_won) + l2_penalty @ weights
        )
        weights -= np.linalg.solve(
            x_train.T * (probabilities * (1 - probabilities)) @ x_train + l2_penalty,
            gradient,
        )
    margin_weights = np.linalg.lstsq(
        x_train[train.game_margin.notna()], train.game_margin.dropna()
    )[0]

    predictions = frame(
        upsets.predict_upsets_and_margins(spark, small_dir, str(tmp_path))
    )
    assert list(predictions.match_id) == list(test.match_id)
    assert_close(
        predictions.upset_probability, 1 / (1 + np.exp(x_test @ weights)), 1e-4
    )
    assert_close(predictions.predicted_margin, x_test @ margin_weights)
    coefficients = frame(stored(spark, tmp_path, "coefficients")).set_index("feature")
    assert_close(
        coefficients.loc[["intercept", *FAVOURITE_FEATURES]].T,
        [weights, margin_weights],
        1e-4,
    )
    metrics = stored(spark, tmp_path, "metrics").first()
    assert metrics.accuracy == pytest.approx(
        ((x_test @ weights > 0) == test.favourite_won).mean()
    )
    assert metrics.favourite_accuracy == pytest.approx(test.favourite_won.mean())
    assert metrics.margin_mse == pytest.approx(
        ((x_test @ margin_weights - test.game_margin) ** 2).mean()
    )
