"""Fit multiple regularised linear classifiers together using a proximal quasi-Newton method.

Each pass returns only a loss and a gradient per model. The Hessian estimate is initialised from the feature Gram matrix
and refined by BFGS updates, so a well-posed problem converges in about ten passes regardless of row count.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession

from matchform.functions.arithmetic import sigmoid
from matchform.functions.literals import linear_combination
from matchform.models.training import NO_FOLD, Batch, TrainingSet
from matchform.session import create_small_df

_log = logging.getLogger(__name__)

Basis = Callable[[Batch], np.ndarray]
"""Maps a batch to the feature matrix of a linear model."""


@dataclass(frozen=True)
class LinearClassifier:
    """Binary classifier that models the log-odds of class 1 as a linear function of the features."""

    features: Sequence[str]
    weights: np.ndarray
    intercept: float

    def probability(self) -> Column:
        return sigmoid(linear_combination(self.features, self.weights, self.intercept))

    def transform(self, df: DataFrame) -> DataFrame:
        return df.withColumn("probability", self.probability())

    def to_table(self, spark: SparkSession) -> DataFrame:
        row = (list(self.features), self.weights, self.intercept)
        return create_small_df(
            spark,
            [row],
            "features array<string>, weights array<double>, intercept double",
        )

    @classmethod
    def from_table(cls, df: DataFrame) -> LinearClassifier:
        (row,) = df.collect()
        return cls(row.features, np.array(row.weights), row.intercept)


class Loss(NamedTuple):
    """``at`` returns the loss and its derivative at signed margins; ``curvature`` is its typical second derivative."""

    at: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]
    curvature: float


def _log_loss(margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    loss = np.maximum(-margins, 0.0) + np.log1p(np.exp(-abs(margins)))
    return loss, np.expm1(-loss)


LOG_LOSS = Loss(_log_loss, 0.25)


class OptimizationProblem(NamedTuple):
    """Minimise ``c`` times the total loss excluding the ``held_out`` fold, plus an ``l1`` or ``l2`` penalty."""

    c: float
    penalty: str = "l2"
    held_out: int = NO_FOLD
    basis: int = 0


def _solve_lasso(
    hessian: np.ndarray, rhs: np.ndarray, initial: np.ndarray, max_iter: int = 1_000
) -> np.ndarray:
    """Minimise w'Hw / 2 - rhs'w + |w[1:]|. Find the signs by coordinate descent, then solve on the active set."""
    weights = initial.copy()
    penalties = np.r_[0.0, np.ones(len(initial) - 1)]
    for _ in range(max_iter):
        for i, row in enumerate(hessian):
            partial_residual = rhs[i] - row @ weights + row[i] * weights[i]
            weights[i] = (
                np.sign(partial_residual)
                * max(abs(partial_residual) - penalties[i], 0.0)
                / row[i]
            )
        active = (weights != 0) | (penalties == 0)
        solution = np.zeros_like(weights)
        solution[active] = np.linalg.solve(
            hessian[np.ix_(active, active)],
            (rhs - penalties * np.sign(weights))[active],
        )
        if (np.sign(solution) == np.sign(weights))[1:].all() and (
            abs(rhs - hessian @ solution)[~active] <= 1
        ).all():
            return solution
    return weights


class SolverState:
    """Solver state for one optimisation problem. ``weights[0]`` is the intercept, which is not penalised."""

    def __init__(
        self, problem: OptimizationProblem, curvature: np.ndarray, tolerance: float
    ):
        if problem.penalty not in ("l1", "l2"):
            raise ValueError(f"penalty must be 'l1' or 'l2', not {problem.penalty!r}")
        self.problem, self._tolerance = problem, tolerance
        self._hessian = problem.c * (
            curvature + np.diag(1e-9 * curvature.diagonal() + 1e-12)
        )
        self.weights = self.trial = np.zeros(len(curvature))
        self._gradient = np.zeros(len(curvature))
        self.objective = np.inf
        self.hits = 0
        self.is_done = False
        self._stride = 1.0

    def _penalty(self, weights: np.ndarray) -> float:
        return (
            abs(weights[1:]).sum()
            if self.problem.penalty == "l1"
            else weights[1:] @ weights[1:] / 2
        )

    def _best_guess(self) -> np.ndarray:
        """Return the weights that minimise the penalty plus the quadratic approximation of the loss."""
        rhs = self._hessian @ self.weights - self._gradient
        if self.problem.penalty == "l1":
            return _solve_lasso(self._hessian, rhs, self.weights)
        return np.linalg.solve(
            self._hessian + np.diag(np.r_[0.0, np.ones(len(rhs) - 1)]), rhs
        )

    def advance(self, loss: float, gradient: np.ndarray, n_correct: int) -> None:
        """Update the state from the metrics at ``trial``, accept it if it is no worse, and choose the next trial."""
        objective = self.problem.c * loss + self._penalty(self.trial)
        gradient = self.problem.c * gradient
        step = self.trial - self.weights
        grad_diff = gradient - self._gradient
        h_step = self._hessian @ step
        if step @ grad_diff > 1e-8 * (step @ h_step) > 0:
            self._hessian += np.outer(
                grad_diff, grad_diff / (step @ grad_diff)
            ) - np.outer(h_step, h_step / (step @ h_step))
        if objective <= self.objective:
            self.weights, self._gradient, self.objective, self.hits = (
                self.trial,
                gradient,
                objective,
                n_correct,
            )
            self._stride = 1.0
        else:
            self._stride /= 2
        target = self._best_guess()
        predicted_decrease = (
            self._gradient @ (self.weights - target)
            + self._penalty(self.weights)
            - self._penalty(target)
        )
        self.is_done = self._stride * predicted_decrease <= self._tolerance * max(
            self.objective, self.problem.c
        )
        self.trial = (
            target
            if self._stride == 1
            else self.weights + self._stride * (target - self.weights)
        )


def _design_matrix(basis: Basis, batch: Batch) -> np.ndarray:
    return np.column_stack([np.ones(len(batch.x)), basis(batch)])


def _gram_matrices(bases: Sequence[Basis], batch: Batch) -> tuple[np.ndarray, ...]:
    return tuple(
        design.T @ design
        for design in (_design_matrix(basis, batch) for basis in bases)
    )


def _evaluate_batch(
    trials: Sequence[tuple[Basis, np.ndarray, np.ndarray]], loss: Loss, batch: Batch
) -> tuple:
    """Compute each model's training loss, gradient and number of correct held-out predictions, vectorised per basis."""
    signs = 2.0 * batch.labels[:, None] - 1.0
    metrics = []
    for basis, weights, held_out in trials:
        design = _design_matrix(basis, batch)
        margins = design @ weights.T
        is_train = batch.folds[:, None] != held_out
        losses, grads = loss.at(signs * margins)
        correct = ((margins > 0) == (signs > 0)) & ~is_train
        metrics.append(
            (
                (losses * is_train).sum(axis=0),
                (grads * signs * is_train).T @ design,
                correct.sum(axis=0),
            )
        )
    return tuple(metrics)


def minimize(
    training: TrainingSet,
    problems: Sequence[OptimizationProblem],
    loss: Loss = LOG_LOSS,
    bases: Sequence[Basis] = (lambda batch: batch.x,),
    tolerance: float = 1e-10,
    max_passes: int = 2_000,
) -> list[SolverState]:
    """Solve all problems in shared passes, each until its predicted relative improvement is within ``tolerance``.

    Raises ``RuntimeError`` if any problem has not converged after ``max_passes``, so no unconverged fit is published.
    """
    grams = training.total(partial(_gram_matrices, bases))
    train_fraction = {True: 1.0, False: 1.0 - 1.0 / max(training.n_folds, 2)}
    states = [
        SolverState(
            problem,
            loss.curvature
            * train_fraction[problem.held_out == NO_FOLD]
            * grams[problem.basis],
            tolerance,
        )
        for problem in problems
    ]
    for _ in range(max_passes):
        by_basis = {}
        for state in states:
            if not state.is_done:
                by_basis.setdefault(state.problem.basis, []).append(state)
        if not by_basis:
            break
        _log.info(
            "%d of %d linear fits are still improving",
            sum(map(len, by_basis.values())),
            len(states),
        )
        trials = [
            (
                bases[i],
                np.array([state.trial for state in group]),
                np.array([state.problem.held_out for state in group]),
            )
            for i, group in by_basis.items()
        ]
        for group, group_metrics in zip(
            by_basis.values(), training.total(partial(_evaluate_batch, trials, loss))
        ):
            for state, *metrics in zip(group, *group_metrics):
                state.advance(*metrics)
    if n_unconverged := sum(not state.is_done for state in states):
        raise RuntimeError(
            f"{n_unconverged} of {len(states)} fits had not settled after {max_passes} passes"
        )
    return states


def cross_validate(
    training: TrainingSet, problems: Sequence[OptimizationProblem], **options
) -> list[list[SolverState]]:
    """For each problem, return one fit per held-out fold followed by a fit on all rows."""
    held_out = [*range(training.n_folds), NO_FOLD]
    fits = minimize(
        training,
        [problem._replace(held_out=fold) for problem in problems for fold in held_out],
        **options,
    )
    return [
        fits[start : start + len(held_out)]
        for start in range(0, len(fits), len(held_out))
    ]


def validation_correct_counts(fits: Sequence[Sequence[SolverState]]) -> np.ndarray:
    return np.array([[fit.hits for fit in problem_fits[:-1]] for problem_fits in fits])
