"""Classifiers with one Gaussian per class: linear discriminant analysis (LDA) and naive Bayes.

Both are fitted from per-class moments. A single aggregation computes the moments for all folds, and one more pass
scores every candidate on the held-out folds.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

import numpy as np
from pyspark.sql.functions import expr

from matchform.functions.arithmetic import sigmoid
from matchform.functions.literals import number, quoted
from matchform.models.linear import LinearClassifier
from matchform.models.search import Candidate, ColumnClassifier, GridSearch, grid
from matchform.models.training import NO_FOLD, Batch, TrainingSet
from matchform.operators.moments import Moments

# Pooled covariance estimators: divide by n - 2, divide by n, Ledoit-Wolf shrinkage, or fixed shrinkage.
DISCRIMINANT_CANDIDATES = grid(
    covariance=["unbiased", "plain", "auto", "0.1", "0.5", "0.9"]
)
# Variance smoothing: the fraction of the largest feature variance added to every variance, from 1 down to 1e-9.
NAIVE_BAYES_CANDIDATES = grid(smoothing=[10 ** (-9 * step / 99) for step in range(100)])

ClassMoments = tuple[Moments, Moments]


def class_moments(training: TrainingSet, held_out: int = NO_FOLD) -> ClassMoments:
    return training.moments(0, held_out), training.moments(1, held_out)


def _prior_log_odds(classes: ClassMoments) -> float:
    if not (classes[0].n and classes[1].n):
        return np.inf if classes[1].n else -np.inf
    return np.log(classes[1].n / classes[0].n)


def _count_held_out_correct(
    training: TrainingSet,
    log_odds_by_fold: Sequence[Callable[[np.ndarray], np.ndarray]],
) -> np.ndarray:
    """Count correct out-of-fold predictions per candidate and fold.

    Each function in ``log_odds_by_fold`` maps its fold's rows to the log-odds of all candidates fitted without them.
    """

    def count_correct(batch: Batch) -> np.ndarray:
        folds = (
            batch.where(batch.folds == fold) for fold in range(len(log_odds_by_fold))
        )
        correct = (
            (log_odds(rows.x) > 0) == rows.labels[:, None]
            for log_odds, rows in zip(log_odds_by_fold, folds)
        )
        return np.column_stack([mask.sum(axis=0) for mask in correct])

    return training.total(count_correct)


def _shrink_covariance(covariance: np.ndarray, shrinkage: float) -> np.ndarray:
    return (
        1 - shrinkage
    ) * covariance + shrinkage * covariance.diagonal().mean() * np.eye(len(covariance))


def _ledoit_wolf(stats: Moments, fourth_powers: float) -> np.ndarray:
    """Estimate the covariance with Ledoit-Wolf (2004) shrinkage, computed on standardized features."""
    correlation = stats.standardized().scatter / stats.n
    sampling_error = (fourth_powers / stats.n - (correlation**2).sum()) / stats.n
    target_distance = ((correlation - _shrink_covariance(correlation, 1.0)) ** 2).sum()
    shrinkage = (
        np.clip(sampling_error / target_distance, 0.0, 1.0)
        if target_distance > 0
        else 0.0
    )
    return _shrink_covariance(correlation, shrinkage) * np.outer(
        stats.scale, stats.scale
    )


def _sum_fourth_powers(
    training: TrainingSet, moments_by_fold: dict[int, ClassMoments]
) -> dict[int, np.ndarray]:
    """Sum the fourth powers of the standardized training rows' L2 norms, per held-out fold and class."""

    def sum_batch(batch: Batch) -> dict[int, np.ndarray]:
        sums = {held_out: np.zeros(2) for held_out in moments_by_fold}
        for held_out, classes in moments_by_fold.items():
            for label, stats in enumerate(classes):
                scaled = (
                    batch.x[(batch.folds != held_out) & (batch.labels == label)]
                    - stats.mean
                ) / stats.scale
                sums[held_out][label] = ((scaled**2).sum(axis=1) ** 2).sum()
        return sums

    return training.total(sum_batch)


def fit_discriminant(
    classes: ClassMoments,
    covariance: str | float = "unbiased",
    fourth_powers: Sequence[float] = (),
) -> LinearClassifier:
    """Fit a binary LDA classifier with a pooled covariance, using the class proportions as priors."""
    neg, pos = classes
    n = max(neg.n + pos.n, 1)
    within_scatter = neg.scatter + pos.scatter
    if covariance == "unbiased":
        pooled_cov = within_scatter / max(n - 2, 1)
    elif covariance == "auto":
        estimates = (
            m.n * _ledoit_wolf(m, sums)
            for m, sums in zip(classes, fourth_powers, strict=True)
            if m.n
        )
        pooled_cov = sum(estimates, np.zeros_like(within_scatter)) / n
    else:
        pooled_cov = _shrink_covariance(
            within_scatter / n, 0.0 if covariance == "plain" else float(covariance)
        )
    scale = np.sqrt(np.where(pooled_cov.diagonal() > 0, pooled_cov.diagonal(), 1.0))
    precision = np.linalg.pinv(
        pooled_cov / np.outer(scale, scale), rcond=1e-14, hermitian=True
    )
    weights = precision @ ((pos.mean - neg.mean) / scale) / scale
    return LinearClassifier(
        neg.columns,
        weights,
        _prior_log_odds(classes) - weights @ (neg.mean + pos.mean) / 2,
    )


def search_discriminant(
    training: TrainingSet, candidates: Sequence[Candidate] = DISCRIMINANT_CANDIDATES
) -> GridSearch:
    """Cross-validate LDA over the candidate pooled covariance estimators."""
    folds = range(training.n_folds)
    moments_by_fold = {
        held_out: class_moments(training, held_out) for held_out in (*folds, NO_FOLD)
    }
    covariances = [candidate["covariance"] for candidate in candidates]
    fourth_powers = (
        _sum_fourth_powers(training, moments_by_fold) if "auto" in covariances else {}
    )

    def fit(index: int, held_out: int = NO_FOLD) -> LinearClassifier:
        return fit_discriminant(
            moments_by_fold[held_out],
            covariances[index],
            fourth_powers.get(held_out, ()),
        )

    def make_log_odds_fn(fold: int) -> Callable[[np.ndarray], np.ndarray]:
        models = [fit(i, fold) for i in range(len(candidates))]
        weights = np.array([m.weights for m in models])
        intercepts = np.array([m.intercept for m in models])
        return lambda x: x @ weights.T + intercepts

    return GridSearch(
        training,
        candidates,
        _count_held_out_correct(training, [make_log_odds_fn(fold) for fold in folds]),
        fit,
    )


def _naive_bayes_terms(
    classes: ClassMoments, smoothings: np.ndarray
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return the log-odds intercept and per-class coefficients of the squared deviations for each smoothing value."""
    epsilon = smoothings[:, None] * ((classes[0] + classes[1]).variance.max() or 1.0)
    neg_var, pos_var = (stats.variance + epsilon for stats in classes)
    return _prior_log_odds(classes) + np.log(neg_var / pos_var).sum(axis=1) / 2, [
        0.5 / neg_var,
        -0.5 / pos_var,
    ]


def _naive_bayes_log_odds(
    classes: ClassMoments, smoothings: np.ndarray, x: np.ndarray
) -> np.ndarray:
    intercepts, class_coefs = _naive_bayes_terms(classes, smoothings)
    return intercepts + sum(
        (x - stats.mean) ** 2 @ coefs.T for stats, coefs in zip(classes, class_coefs)
    )


def fit_naive_bayes(classes: ClassMoments, smoothing: float) -> ColumnClassifier:
    """Fit a Gaussian naive Bayes classifier from per-class moments."""
    (intercept,), class_coefs = _naive_bayes_terms(classes, np.array([smoothing]))
    terms = [
        f"{number(weight)} * pow({quoted(name)} - {number(mean)}, 2)"
        for stats, (coefs,) in zip(classes, class_coefs)
        for name, mean, weight in zip(stats.columns, stats.mean, coefs)
    ]
    return ColumnClassifier(sigmoid(expr(" + ".join([number(intercept), *terms]))))


def search_naive_bayes(
    training: TrainingSet, candidates: Sequence[Candidate] = NAIVE_BAYES_CANDIDATES
) -> GridSearch:
    """Cross-validate naive Bayes over the candidate variance smoothing values."""
    smoothings = np.array([candidate["smoothing"] for candidate in candidates])
    moments_by_fold = (
        class_moments(training, fold) for fold in range(training.n_folds)
    )
    n_correct = _count_held_out_correct(
        training,
        [
            partial(_naive_bayes_log_odds, classes, smoothings)
            for classes in moments_by_fold
        ],
    )
    return GridSearch(
        training,
        candidates,
        n_correct,
        lambda i: fit_naive_bayes(class_moments(training), smoothings[i]),
    )
