"""Tests for jobs that refit, save and reload models, against a NumPy reference implementation."""

from datetime import date

import numpy as np
import pandas as pd
import pytest

from matchform.plans import experiments, styles
from matchform.sources.schemas import NUMERIC_FEATURES
from tests.building import reference_folds
from tests.comparing import assert_close, frame, stored
from tests.test_linear_models import discriminant_posterior

NUMERIC = list(NUMERIC_FEATURES)
COVARIANCES = ["unbiased", "plain", "auto", "0.1", "0.5", "0.9"]


def drop_warmup_rows(features):
    complete = features.dropna(subset=["pseudo_date", *NUMERIC]).sort_values(
        ["pseudo_date", "match_num", "match_id"]
    )
    return complete[min(3_000, len(complete) // 10) :]


def clipped(rows, fit_rows):
    q1, q3 = np.quantile(fit_rows[NUMERIC], [0.25, 0.75], axis=0)
    return rows[NUMERIC].to_numpy().clip(q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1))


def indicators(rows):
    return np.column_stack(
        [rows.rusty_diff == 0, rows.rusty_diff == 1, rows.best_of == 5]
    )


def tuned_posterior(train, test, clip_fit_rows):
    """Apply PCA, select a covariance estimator by five-fold CV, and return its name and the test posteriors."""
    arr = clipped(train, clip_fit_rows)
    axes = np.linalg.svd(
        (arr - arr.mean(axis=0)) / np.where(arr.std(axis=0) > 0, arr.std(axis=0), 1),
        False,
    )[2][:6]
    axes *= np.sign(axes[range(6), abs(axes).argmax(axis=1)])[:, None]

    def transform(rows):
        scaled = (clipped(rows, clip_fit_rows) - arr.mean(axis=0)) / np.where(
            arr.std(axis=0) > 0, arr.std(axis=0), 1
        )
        return np.column_stack([scaled @ axes.T, indicators(rows)])

    x = transform(train)
    labels = train.log_target.to_numpy()
    folds = reference_folds(train)

    def cross_validate(covariance):
        holdout_masks = (folds == fold for fold in range(5))
        fits = (
            (mask, discriminant_posterior(x[~mask], labels[~mask], covariance, x[mask]))
            for mask in holdout_masks
        )
        return round(
            np.mean(
                [((posterior > 0.5) == labels[mask]).mean() for mask, posterior in fits]
            ),
            12,
        )

    best_covariance = max(COVARIANCES, key=cross_validate)
    return best_covariance, discriminant_posterior(
        x, labels, best_covariance, transform(test)
    )


def quality(probability, labels):
    pairwise_diffs = probability[labels == 1, None] - probability[labels == 0]
    accuracy = ((probability > 0.5) == labels).mean()
    auc = (np.sign(pairwise_diffs).mean() + 1) / 2
    return [accuracy, auc, ((probability - labels) ** 2).mean()]


def test_walk_forward_backtest_trains_only_on_prior_years(spark, medium_dir, tmp_path):
    actual = frame(
        experiments.walk_forward_backtest(
            spark, medium_dir, str(tmp_path), min_train=2_000
        )
    )
    rows = drop_warmup_rows(pd.read_parquet(f"{medium_dir}/feature_rows.parquet"))
    years = np.array([day.year for day in rows.pseudo_date])
    assert (
        list(actual.test_year)
        == [year for year in sorted(set(years)) if (years < year).sum() >= 2_000]
        != []
    )
    for row in actual.itertuples(index=False):
        train = rows[years < row.test_year]
        test = rows[years == row.test_year]
        (best_covariance, probability), labels = (
            tuned_posterior(train, test, train),
            test.log_target.to_numpy(),
        )
        assert row[1:4] == (len(train), len(test), best_covariance)
        assert_close(
            row[4:],
            [
                *quality(probability, labels),
                ((test.combined_elo_diff > 0) == labels).mean(),
            ],
        )
    assert stored(spark, tmp_path, "predictions").count() == actual.n_test.sum()
    assert (
        experiments.walk_forward_backtest(spark, medium_dir, min_train=10**9).count()
        == 0
    )


def test_style_clusters_converge_on_standardized_profiles(spark, medium_dir):
    actual = frame(styles.play_style_clusters(spark, medium_dir))
    rates = actual[list(styles.PROFILE_RATES)]
    scaled = (rates - rates.mean()) / rates.std(ddof=0)
    expected_inertia = (
        ((scaled - scaled.groupby(actual.cluster_no).transform("mean")) ** 2)
        .to_numpy()
        .sum()
    )
    assert actual.squared_distance.sum() == pytest.approx(expected_inertia, rel=0.01)
    assert set(actual.cluster_no) == set(range(8)) and actual.n_matches.min() == 5
