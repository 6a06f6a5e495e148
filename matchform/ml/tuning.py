"""Cross-validate any Spark ML classifier together with its preprocessing, refitting both in every fold.

Spark's ``CrossValidator`` fits a whole pipeline per candidate and fold. Here, candidates with a common pipeline prefix
share its fitted stages, each stage's param maps go to a single ``fitMultiple`` call, and classifiers with the same
preprocessing are scored in one scan. Folds are stratified and run concurrently on one cached DataFrame.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from threading import BoundedSemaphore
from typing import Any, NamedTuple

import numpy as np
from pyspark.ml import Estimator, PipelineModel, Transformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, lit, ln, struct, when

from matchform.functions.literals import quoted
from matchform.models.search import TIE_TOLERANCE, Candidate
from matchform.operators.splits import with_stratified_folds
from matchform.session import TASK_ROWS, run_concurrently, create_small_df, task_count

Steps = Mapping[str, Estimator | Transformer]
"""Pipeline stages keyed by name. The last stage is the classifier."""

_MIN_TASK_ROWS = 20_000
# Probability floor that keeps the log loss finite when a model assigns probability 0 to the true class.
_MIN_PROBABILITY = 1e-15


def with_predictions(
    model: Transformer, df: DataFrame, output_col: str = "call"
) -> DataFrame:
    """Add a struct column with the ``predicted`` class and the ``probability`` of class 1 (null if unavailable)."""
    scored_df = model.transform(df)
    classifier = model.stages[-1] if isinstance(model, PipelineModel) else model

    def get_col_name(kind: str) -> str:
        return (
            classifier.getOrDefault(f"{kind}Col")
            if classifier.hasParam(f"{kind}Col")
            else kind
        )

    probability = lit(None)
    dtypes = dict(scored_df.dtypes)
    if (prob_col := get_col_name("probability")) in dtypes:
        probability = (
            vector_to_array(col(prob_col))[1]
            if dtypes[prob_col] == "vector"
            else col(prob_col)
        )
    predicted = col(get_col_name("prediction")).cast("int").alias("predicted")
    prediction = struct(probability.cast("double").alias("probability"), predicted)
    return scored_df.select(*map(quoted, df.columns), prediction.alias(output_col))


def _group_params_by_step(steps: Steps, candidate: Candidate) -> list[dict[str, Any]]:
    """Group a candidate's params by step. Names are ``step.parameter``, or ``parameter`` if only one step has it."""
    params_by_step = {step: {} for step in steps}
    for name, value in candidate.items():
        step_name, _, param_name = name.rpartition(".")
        owners = [
            step
            for step, stage in steps.items()
            if step_name in ("", step) and stage.hasParam(param_name)
        ]
        if len(owners) != 1:
            raise ValueError(
                f"the setting {name!r} must belong to exactly one step, but belongs to {owners}"
            )
        params_by_step[owners[0]][param_name] = value
    return list(params_by_step.values())


class _CandidateGroup(NamedTuple):
    """Fitted preprocessing stages and the classifiers that share them, keyed by candidate index."""

    preparation: list[Transformer]
    classifiers: dict[int, Transformer]

    def measure(self, df: DataFrame, label_col: str) -> dict[int, tuple]:
        """Return the row count, accuracy and mean log loss for each candidate."""
        scored_df = PipelineModel(self.preparation).transform(df)
        label = col(quoted(label_col))
        for i, model in self.classifiers.items():
            scored_df = with_predictions(model, scored_df, f"_call{i}")

        def build_metrics(prediction: Column) -> Column:
            label_prob = when(label == 1, prediction.probability).otherwise(
                1 - prediction.probability
            )
            loss = -ln(
                when(label_prob < _MIN_PROBABILITY, _MIN_PROBABILITY).otherwise(
                    label_prob
                )
            )
            return struct(
                count("*"), avg((prediction.predicted == label).cast("int")), avg(loss)
            )

        metrics = scored_df.agg(
            *(build_metrics(col(f"_call{i}")) for i in self.classifiers)
        ).first()
        return dict(zip(self.classifiers, map(tuple, metrics)))


class _CandidateFitter:
    def __init__(
        self, steps: Steps, candidates: Sequence[Candidate], parallel_fits: int
    ):
        self._stages = list(steps.values())
        self._slots = BoundedSemaphore(parallel_fits)
        self._settings = [
            _group_params_by_step(steps, candidate) for candidate in candidates
        ]

    def _variants(
        self, depth: int, df: DataFrame, indices: Sequence[int]
    ) -> list[Transformer]:
        """Fit the stage at ``depth`` with the params of each candidate in ``indices``."""
        stage = self._stages[depth]
        param_maps = [
            {
                stage.getParam(name): value
                for name, value in self._settings[i][depth].items()
            }
            for i in indices
        ]
        if not isinstance(stage, Estimator):
            return [stage.copy(param_map) for param_map in param_maps]
        with self._slots:
            model_iter = stage.fitMultiple(df, param_maps)

        def fit_next() -> tuple[int, Transformer]:
            with self._slots:
                return next(model_iter)

        models = dict(run_concurrently(df.sparkSession, [fit_next] * len(param_maps)))
        return [models[i] for i in range(len(param_maps))]

    def fit(
        self, df: DataFrame, indices: Iterable[int], depth: int = 0
    ) -> list[_CandidateGroup]:
        """Fit the stages from ``depth`` onward for the candidates in ``indices``, which share all earlier stages."""
        indices_by_params = {}
        for i in indices:
            indices_by_params.setdefault(
                repr(sorted(self._settings[i][depth].items())), []
            ).append(i)
        groups = list(indices_by_params.values())
        models = self._variants(depth, df, [group[0] for group in groups])
        if depth + 1 == len(self._stages):
            return [
                _CandidateGroup(
                    [],
                    {i: model for model, group in zip(models, groups) for i in group},
                )
            ]
        fit_tasks = (
            partial(self.fit, model.transform(df), group, depth + 1)
            for model, group in zip(models, groups)
        )
        return [
            _CandidateGroup([model, *subgroup.preparation], subgroup.classifiers)
            for model, subgroups in zip(
                models, run_concurrently(df.sparkSession, fit_tasks)
            )
            for subgroup in subgroups
        ]


def _coerce_param_values(values: Sequence[Any]) -> tuple[str, Sequence[Any]]:
    """Infer a common SQL type for a param's values and return it with the values, JSON-encoded where needed."""
    types = {type(value) for value in values if value is not None}
    fits_int32 = types == {int} and all(abs(value or 0) < 2**31 for value in values)
    for dtype, allowed in (
        ("boolean", {bool}),
        ("int" if fits_int32 else "bigint", {int}),
        ("double", {int, float}),
    ):
        if types <= allowed:
            return dtype, values
    return "string", [
        v if v is None or isinstance(v, str) else json.dumps(v, default=str)
        for v in values
    ]


@dataclass(frozen=True)
class PipelineSearch:
    """Search results. ``scores`` holds the validation row count, accuracy and mean log loss per candidate and fold."""

    candidates: Sequence[Candidate]
    scores: np.ndarray
    best: int
    best_model: PipelineModel

    def table(self, spark: SparkSession) -> DataFrame:
        """Return one row per candidate and fold, with a column per param (null if the candidate does not set it)."""
        names = dict.fromkeys(
            name for candidate in self.candidates for name in candidate
        )
        params = {
            name: _coerce_param_values(
                [candidate.get(name) for candidate in self.candidates]
            )
            for name in names
        }
        accuracy = np.nanmean(self.scores[..., 1], axis=1)
        rows = [
            (
                *(values[i] for _, values in params.values()),
                fold,
                int(n_rows),
                *metrics,
                accuracy[i],
                i == self.best,
            )
            for i, fold_scores in enumerate(self.scores)
            for fold, (n_rows, *metrics) in enumerate(fold_scores)
        ]
        param_ddl = "".join(
            f"{quoted(name.replace('.', '_'))} {dtype}, "
            for name, (dtype, _) in params.items()
        )
        metric_ddl = "fold int, n_rows bigint, accuracy double, log_loss double, cv_accuracy double, is_best boolean"
        return create_small_df(spark, rows, param_ddl + metric_ddl)


def search_pipeline(
    train_df: DataFrame,
    steps: Steps,
    candidates: Sequence[Candidate],
    label_col: str,
    key_col: str = "match_id",
    n_folds: int = 5,
    parallel_fits: int = 10,
    n_rows: int | None = None,
) -> PipelineSearch:
    """Cross-validate every candidate and refit the most accurate on all of ``train_df``. Ties go to the first.

    ``label_col`` must be 0 or 1 and ``key_col`` must be unique. All columns are cached, so drop unused ones first.
    """
    spark = train_df.sparkSession
    fitter = _CandidateFitter(steps, candidates, parallel_fits)
    indices = range(len(candidates))
    n_rows = train_df.count() if n_rows is None else n_rows
    if not (n_rows and candidates):
        raise ValueError("a search needs training rows and at least one candidate")
    folds_df = with_stratified_folds(
        train_df, label_col, n_folds, key_col, n_rows=n_rows
    )
    n_partitions = task_count(
        spark, n_rows, _MIN_TASK_ROWS, max(TASK_ROWS.of(spark), _MIN_TASK_ROWS)
    )
    folds_df = (
        folds_df.repartition(n_partitions, key_col)
        .sortWithinPartitions(key_col)
        .persist()
    )

    def score_fold(fold: int) -> list[tuple]:
        validation_df, metrics = folds_df.where(f"fold = {fold}"), {}
        for group in fitter.fit(folds_df.where(f"fold != {fold}"), indices):
            metrics |= group.measure(validation_df, label_col)
        return [metrics[i] for i in indices]

    try:
        fold_scores = run_concurrently(
            spark, (partial(score_fold, fold) for fold in range(n_folds))
        )
        scores = np.array(fold_scores, float).swapaxes(0, 1)
        accuracy = np.nanmean(scores[..., 1], axis=1)
        best = int(np.argmax(accuracy >= accuracy.max() - TIE_TOLERANCE))
        (refit,) = fitter.fit(folds_df, [best])
    finally:
        folds_df.unpersist()
    return PipelineSearch(
        candidates,
        scores,
        best,
        PipelineModel([*refit.preparation, refit.classifiers[best]]),
    )
