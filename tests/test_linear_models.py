"""Test Gaussian, logistic, kernel and neural network classifiers against reference results and synthetic patterns."""

import numpy as np
import pytest

from matchform.models.gaussian import search_discriminant
from matchform.models.linear import OptimizationProblem, minimize
from matchform.models.search import draw, grid, predict
from matchform.models.training import sum_over_partitions
from matchform.plans import tuning
from matchform.sources.schemas import MODEL_FEATURES
from matchform.streaming.feeds import stream_match_scoring
from tests.building import (
    make_feature_df,
    get_feature_matrix,
    model_table,
    make_rings,
    make_training_set,
)
from tests.comparing import assert_close, frame


def sigmoid(log_odds):
    return 1 / (1 + np.exp(-log_odds))


def ledoit_wolf(x):
    """Compute the Ledoit-Wolf covariance estimate from per-row outer products, as defined in the paper."""
    z = (x - x.mean(axis=0)) / x.std(axis=0)
    sample_cov = z.T @ z / len(z)
    target = np.eye(len(sample_cov)) * np.trace(sample_cov) / len(sample_cov)
    sampling_variance = (
        sum(((np.outer(row, row) - sample_cov) ** 2).sum() for row in z) / len(z) ** 2
    )
    shrinkage = min(sampling_variance / ((sample_cov - target) ** 2).sum(), 1)
    return (shrinkage * target + (1 - shrinkage) * sample_cov) * np.outer(
        x.std(axis=0), x.std(axis=0)
    )


def discriminant_posterior(x, labels, cov_estimator, x_test):
    classes = [x[labels == label] for label in (0, 1)]
    covariance = sum(
        len(x_class) * np.cov(x_class.T, bias=True) for x_class in classes
    ) / len(x)
    if cov_estimator == "unbiased":
        covariance *= len(x) / (len(x) - 2)
    elif cov_estimator == "auto":
        covariance = sum(
            len(x_class) * ledoit_wolf(x_class) for x_class in classes
        ) / len(x)
    elif cov_estimator != "plain":
        covariance += float(cov_estimator) * (
            np.eye(9) * np.trace(covariance) / 9 - covariance
        )
    offsets = [x_test - x_class.mean(axis=0) for x_class in classes]
    sq_dist_0, sq_dist_1 = (
        (offset @ np.linalg.inv(covariance) * offset).sum(axis=1) for offset in offsets
    )
    return sigmoid(
        (sq_dist_0 - sq_dist_1) / 2 + np.log(len(classes[1]) / len(classes[0]))
    )


def naive_bayes_posterior(x, labels, smoothing, x_test):
    def log_joint(x_class):
        var = x_class.var(axis=0) + smoothing * x.var(axis=0).max()
        return (
            np.log(len(x_class))
            - ((x_test - x_class.mean(axis=0)) ** 2 / var + np.log(var)).sum(axis=1) / 2
        )

    return sigmoid(log_joint(x[labels == 1]) - log_joint(x[labels == 0]))


def test_minimize_raises_when_not_converged(spark):
    with pytest.raises(RuntimeError, match="had not settled"):
        minimize(
            make_training_set(spark, *make_rings(50, seed=0)),
            [OptimizationProblem(c=1.0)],
            max_passes=1,
        )


def test_auto_shrinkage_matches_ledoit_wolf(spark):
    rng = np.random.default_rng(0)
    x = rng.normal(size=(80, 9)) @ rng.normal(size=(9, 9))
    labels = (rng.random(80) < 0.3).astype(int)
    with make_training_set(spark, x, labels, n_folds=2) as training:
        model = search_discriminant(training, grid(covariance=["auto"])).best_model
    assert_close(
        sigmoid(x @ model.weights + model.intercept),
        discriminant_posterior(x, labels, "auto", x),
    )


def test_coefficient_path_satisfies_optimality_conditions(spark, crowded_dir):
    train, _ = model_table(crowded_dir)
    x = get_feature_matrix(train)
    labels = train.log_target.to_numpy()
    path = tuning.logistic_coefficient_path(spark, crowded_dir).collect()
    assert {(row.penalty, row.log10_c) for row in path} == {
        (p, c) for p in ("l1", "l2") for c in range(-3, 2)
    }
    for row in path:
        weights, c = np.array([row[name] for name in MODEL_FEATURES]), 10.0**row.log10_c
        log_odds = x @ weights + row.intercept
        residuals = labels - sigmoid(log_odds)
        neg_grad = c * residuals @ x
        tol = 1e-5 * c * len(x)
        penalty = abs(weights).sum() if row.penalty == "l1" else weights @ weights / 2
        assert row.objective == pytest.approx(
            c * (np.logaddexp(0, log_odds) - labels * log_odds).sum() + penalty
        )
        assert abs(residuals.mean()) < 1e-5
        if row.penalty == "l2":
            assert neg_grad == pytest.approx(weights, abs=tol)
        else:
            assert neg_grad == pytest.approx(
                np.where(weights != 0, np.sign(weights), neg_grad.clip(-1, 1)), abs=tol
            )


def assert_separates_new_rings(spark, model):
    x, labels = make_rings(300, seed=4)
    scored = frame(
        predict(
            model,
            make_feature_df(
                spark, np.vstack([x, x[::-1]]), np.r_[labels, labels[::-1]]
            ),
        )
    )
    assert (scored.predicted == scored.label).mean() > 0.95
    assert scored.probability.between(0, 1).all()
    assert list(scored.probability) == list(scored.probability[::-1])


def test_random_search_samples_distinct_candidates_deterministically():
    candidates = grid(a=range(10), b="wxyz")
    sampled = draw(candidates, 15)
    assert len({tuple(candidate.values()) for candidate in sampled}) == 15
    assert sampled == draw(candidates, 15) != draw(candidates, 15, seed=1)
    assert draw(candidates, 50) == candidates


def test_tree_aggregation_sums_many_partition_summaries(spark):
    def summarize(batches):
        for batch in batches:
            yield {
                "rows": len(batch),
                "sums": (batch["id"].to_numpy().sum(), np.ones(2) * len(batch)),
            }

    total = sum_over_partitions(spark.range(0, 60, 1, 70), 70, summarize)
    assert (total["rows"], total["sums"][0], list(total["sums"][1])) == (
        60,
        1_770,
        [60, 60],
    )
