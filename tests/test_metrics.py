"""Test classification metrics on hand-written cases, and approximate AUC against exact pairwise AUC."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from matchform.operators.metrics import (
    RocAnalysis,
    approximate_auc,
    confusion_counts,
    with_binary_metrics,
)
from matchform.plans.forecasts import approx_forecast_auc
from tests.comparing import frame, rows


def share_of_ordered_pairs(scored):
    positives, negatives = (
        np.sort(scored.score[scored.log_target == label]) for label in (1, 0)
    )
    twice_u_statistic = sum(
        np.searchsorted(negatives, positives, side).sum() for side in ("left", "right")
    )
    return (
        twice_u_statistic / (2 * len(positives) * len(negatives))
        if len(positives) and len(negatives)
        else np.nan
    )


def test_precision_is_zero_without_positive_predictions(spark):
    df = spark.createDataFrame(
        pa.table({"log_target": [0, 0, 1, None, 1], "predicted": [0, 0, 0, 1, None]})
    )
    assert rows(with_binary_metrics(confusion_counts(df, []))) == [
        (0, 0, 1, 2, 2 / 3, 0, 0, 1, 0)
    ]


def test_auc_gives_tied_scores_half_weight(spark):
    scored_df = spark.createDataFrame(
        pa.table({"log_target": [0, 0, 1, 1], "score": [-1.0, 0.0, -0.0, 0.9]})
    )
    roc = RocAnalysis(scored_df, [])
    assert rows(roc.areas()) == [(2, 2, 0.875)]
    assert rows(roc.curves().select("point_no", "fpr", "tpr")) == [
        (0, 0, 0),
        (1, 0, 0.5),
        (2, 0.5, 1),
        (3, 1, 1),
    ]


@pytest.mark.parametrize("folder", ["medium_dir", "crowded_dir"])
def test_monthly_auc_is_within_error_bound(spark, request, folder):
    folder = request.getfixturevalue(folder)
    scored = (
        pd.read_parquet(f"{folder}/forecasts.parquet")
        .drop_duplicates()
        .dropna(subset=["score", "log_target"])
    )
    monthly_groups = [
        group
        for _, group in scored.groupby(
            ["model_name", scored.scored_at.dt.strftime("%Y-%m")]
        )
    ]
    actual = frame(approx_forecast_auc(spark, folder), "model_name", "month_start")
    assert list(actual.n_positive + actual.n_negative) == list(map(len, monthly_groups))
    np.testing.assert_allclose(
        actual.auc,
        list(map(share_of_ordered_pairs, monthly_groups)),
        rtol=0,
        atol=0.003,
    )


def test_auc_error_bound_holds_for_large_input_with_ties_and_heavy_tails(spark):
    rng = np.random.default_rng(0)
    labels = (rng.random(200_000) < 0.2).astype(int)
    scores = np.where(
        rng.random(200_000) < 1 / 3, 1.0, np.exp(60 * rng.normal(labels, 1))
    )
    scored = pd.DataFrame({"model": "one", "log_target": labels, "score": scores})
    actual = approximate_auc(
        spark.createDataFrame(pa.table(scored)).repartition(16), ["model"]
    ).first()
    assert actual.auc == pytest.approx(share_of_ordered_pairs(scored), abs=0.003)
