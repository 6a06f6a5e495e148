"""The library's logistic regression as a stage on dense vectors."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.param.shared import (
    HasFeaturesCol,
    HasLabelCol,
    HasPredictionCol,
    HasProbabilityCol,
)
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from matchform.functions.arithmetic import sigmoid
from matchform.functions.literals import number
from matchform.ml.base import PersistableStage, make_param, vector_size
from matchform.models.linear import OptimizationProblem, minimize
from matchform.models.training import TrainingSet


class LogisticModel(
    PersistableStage, Model, HasFeaturesCol, HasPredictionCol, HasProbabilityCol
):
    """Adds the vector of both classes' probabilities, and the prediction: 1 where that of class 1 exceeds one half."""

    weights = make_param("weights", "the intercept and then the weight of each entry")

    def __init__(self, featuresCol: str = "features", weights: Sequence[float] = ()):
        super().__init__(featuresCol=featuresCol, weights=weights)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        intercept, *weights = map(number, self.getOrDefault(self.weights))
        log_odds = expr(
            " + ".join(
                [
                    intercept,
                    *(f"{weight} * _x[{at}]" for at, weight in enumerate(weights)),
                ]
            )
        )
        scored = dataset.withColumn(
            "_x", vector_to_array(self.getFeaturesCol())
        ).withColumn("_x", sigmoid(log_odds))
        outputs = {
            self.getProbabilityCol(): array_to_vector(expr("array(1 - _x, _x)")),
            self.getPredictionCol(): expr("double(nanvl(_x, NULL) > 0.5)"),
        }
        return scored.withColumns(outputs).drop("_x")


class PenalizedLogistic(PersistableStage, Estimator, HasFeaturesCol, HasLabelCol):
    """Minimises C times the summed log loss plus a penalty on the weights, but not on the intercept."""

    penalty = make_param(
        "penalty",
        "l1 for the sum of absolute weights, or l2 for half the sum of their squares",
    )
    log10_c = make_param("log10_c", "the decimal logarithm of C")

    def __init__(
        self,
        featuresCol: str = "features",
        labelCol: str = "label",
        penalty: str = "l2",
        log10_c: float = 0,
    ):
        super().__init__(
            featuresCol=featuresCol, labelCol=labelCol, penalty=penalty, log10_c=log10_c
        )

    def fitMultiple(
        self, dataset: DataFrame, paramMaps: Sequence[Mapping]
    ) -> Iterator[tuple[int, LogisticModel]]:
        """All penalties are solved in the same passes over the rows."""
        variants = list(map(self.copy, paramMaps))
        columns = (self.getFeaturesCol(), self.getLabelCol())
        if any(
            (own.getFeaturesCol(), own.getLabelCol()) != columns for own in variants
        ):
            return super().fitMultiple(dataset, paramMaps)
        problems = [
            OptimizationProblem(
                10.0 ** own.getOrDefault("log10_c"), own.getOrDefault("penalty")
            )
            for own in variants
        ]
        entries = [f"x{at}" for at in range(vector_size(dataset, columns[0]))]
        rows = dataset.select(
            vector_to_array(columns[0]).alias("x"),
            col(columns[1]).cast("int").alias("label"),
        )
        rows = rows.selectExpr(
            "0L AS id",
            "label",
            *(f"x[{at}] AS {name}" for at, name in enumerate(entries)),
        )
        with TrainingSet(rows, entries, "label", key="id", in_place=True) as training:
            fits = minimize(training, problems)
        return enumerate(
            [LogisticModel(columns[0], fit.weights.tolist()) for fit in fits]
        )

    def _fit(self, dataset: DataFrame) -> LogisticModel:
        return next(self.fitMultiple(dataset, [{}]))[1]
