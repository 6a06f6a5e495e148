"""Hyperparameter grids and model selection by cross-validated accuracy."""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import product
from typing import Any, Protocol

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from matchform.functions.hashing import DEFAULT_SEED
from matchform.models.training import TrainingSet
from matchform.session import create_small_df

Candidate = Mapping[str, Any]
TIE_TOLERANCE = 1e-12
"""Accuracies within this tolerance are tied, so rounding error never determines the best candidate."""


def grid(**choices: Sequence[Any]) -> list[Candidate]:
    """Return the Cartesian product of the choices, the last varying fastest. Concatenate grids with ``+``."""
    return [dict(zip(choices, values)) for values in product(*choices.values())]


def candidate_to_json(candidate: Candidate) -> str:
    return json.dumps(dict(candidate))


def draw(
    candidates: Sequence[Candidate], count: int, seed: int = DEFAULT_SEED
) -> list[Candidate]:
    """Deterministically sample up to ``count`` candidates without replacement, preserving their order."""
    hashes = [
        hashlib.sha256(f"{seed}:{candidate_to_json(candidate)}".encode()).digest()
        for candidate in candidates
    ]
    sampled_idx = sorted(range(len(candidates)), key=hashes.__getitem__)[:count]
    return [candidates[i] for i in sorted(sampled_idx)]


class Classifier(Protocol):
    def transform(self, df: DataFrame) -> DataFrame:
        """Add the ``probability`` of class 1."""


@dataclass(frozen=True)
class ColumnClassifier:
    """Classifier that scores each row independently with a column expression."""

    probability: Column

    def transform(self, df: DataFrame) -> DataFrame:
        return df.withColumn("probability", self.probability)


def predict(model: Classifier, df: DataFrame) -> DataFrame:
    """Add the ``probability`` of class 1 and a ``predicted`` label, which is 1 when the probability exceeds 0.5."""
    return model.transform(df).withColumn("predicted", expr("int(probability > 0.5)"))


class TuningResult(Protocol):
    """Result of hyperparameter tuning for one classifier type."""

    best_params: Candidate
    best_model: Classifier

    def table(self) -> DataFrame:
        """Return the mean cross-validation accuracy of each candidate."""


@dataclass
class GridSearch:
    """``hits`` counts correct held-out predictions by candidate and fold; ``fit`` returns a candidate's final model."""

    training: TrainingSet
    candidates: Sequence[Candidate]
    hits: np.ndarray
    fit: Callable[[int], Classifier]

    @cached_property
    def fold_sizes(self) -> np.ndarray:
        return self.training.counts.sum(axis=1)

    @cached_property
    def fold_accuracy(self) -> np.ndarray:
        return self.hits / np.where(self.fold_sizes > 0, self.fold_sizes, np.nan)

    @cached_property
    def accuracy(self) -> np.ndarray:
        """Each candidate's unweighted mean accuracy over non-empty folds."""
        return np.nanmean(self.fold_accuracy, axis=1)

    @cached_property
    def best(self) -> int:
        """Index of the most accurate candidate, taking the first if tied."""
        return int(np.argmax(self.accuracy >= self.accuracy.max() - TIE_TOLERANCE))

    @property
    def best_params(self) -> Candidate:
        return self.candidates[self.best]

    @cached_property
    def best_model(self) -> Classifier:
        """The best candidate, fitted on all training rows."""
        return self.fit(self.best)

    def table(self, **param_types: str) -> DataFrame:
        """Return one row per candidate. ``param_types`` maps the hyperparameters to include as columns to SQL types."""
        rows = []
        for i, candidate in enumerate(self.candidates):
            folds = list(
                zip(
                    range(self.training.n_folds), self.fold_sizes, self.fold_accuracy[i]
                )
            )
            param_values = map(candidate.get, param_types)
            rows.append(
                (
                    i,
                    candidate_to_json(candidate),
                    *param_values,
                    self.accuracy[i],
                    i == self.best,
                    folds,
                )
            )
        param_schema = "".join(
            f"{name} {sql_type}, " for name, sql_type in param_types.items()
        )
        return create_small_df(
            self.training.spark,
            rows,
            f"candidate_no int, params string, {param_schema}cv_accuracy double, is_best boolean,"
            " folds array<struct<fold: int, n_rows: bigint, accuracy: double>>",
        )

    def curve(self, param_name: str, sql_type: str) -> DataFrame:
        """Return the validation curve for one hyperparameter, with all others fixed at their best values."""
        rows = [
            (candidate[param_name], accuracy)
            for candidate, accuracy in zip(self.candidates, self.accuracy)
            if {**candidate, param_name: None} == {**self.best_params, param_name: None}
        ]
        return create_small_df(
            self.training.spark, rows, f"{param_name} {sql_type}, cv_accuracy double"
        )
