"""A stage that applies an explicit kernel feature map to each row, for use by a downstream linear model."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param.shared import HasInputCols, HasOutputCol, HasSeed
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from matchform.functions.hashing import DEFAULT_SEED
from matchform.functions.literals import quoted
from matchform.ml.base import PersistableStage, make_param, alias_with_size
from matchform.models.kernels import (
    FOURIER_TERMS,
    FeatureMap,
    FourierMap,
    PolynomialMap,
    usual_gamma,
)
from matchform.models.training import as_matrix
from matchform.operators.moments import moments
from matchform.operators.vectors import from_matrix


class _KernelSettings(PersistableStage, HasInputCols, HasOutputCol, HasSeed):
    kernel = make_param(
        "kernel", "poly for (gamma x·y) ** degree, or rbf for exp(-gamma |x - y|²)"
    )
    gamma = make_param(
        "gamma", "a number, or scale to derive it from the variance of the fitted rows"
    )
    degree = make_param("degree", "that of a polynomial kernel")
    n_terms = make_param("n_terms", "the number of features of a radial kernel")

    def __init__(
        self,
        inputCols: Sequence[str] = (),
        outputCol: str = "kernel_features",
        kernel: str = "rbf",
        gamma: float | str = "scale",
        degree: int = 3,
        n_terms: int = FOURIER_TERMS,
        seed: int = DEFAULT_SEED,
    ):
        column_params = {"inputCols": inputCols, "outputCol": outputCol}
        super().__init__(
            **column_params,
            kernel=kernel,
            gamma=gamma,
            degree=degree,
            n_terms=n_terms,
            seed=seed,
        )


class KernelModel(_KernelSettings, Model):
    """Applies a kernel feature map. No fitting is needed if ``gamma`` is numeric.

    The params fully determine the map, so nothing else is persisted.
    """

    def feature_map(self) -> FeatureMap:
        kernel, gamma, degree, n_terms = map(
            self.getOrDefault, ("kernel", "gamma", "degree", "n_terms")
        )
        if kernel == "poly":
            return PolynomialMap(len(self.getInputCols()), gamma, degree)
        if kernel == "rbf":
            return FourierMap(len(self.getInputCols()), gamma, n_terms, self.getSeed())
        raise ValueError(f"kernel must be 'poly' or 'rbf', not {kernel!r}")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        feature_map = self.feature_map()
        output_col = self.getOutputCol()

        def expand_features(*columns: pa.Array) -> pa.Array:
            return from_matrix(feature_map(as_matrix(columns).astype(float)))

        vector = array_to_vector(
            arrow_udf(expand_features, "array<double>")(
                *map(quoted, self.getInputCols())
            )
        )
        return dataset.drop(output_col).select(
            "*", alias_with_size(vector, output_col, feature_map.n_terms)
        )


class KernelMapper(_KernelSettings, Estimator):
    def with_scale(self, scale: float) -> KernelModel:
        """Build the model, using ``scale`` as gamma if the ``gamma`` param is set to "scale"."""
        params = {param.name: value for param, value in self.extractParamMap().items()}
        return KernelModel(
            **params | ({"gamma": scale} if params["gamma"] == "scale" else {})
        )

    def _fit(self, dataset: DataFrame) -> KernelModel:
        needs_scale = self.getOrDefault(self.gamma) == "scale"
        return self.with_scale(
            usual_gamma(moments(dataset, self.getInputCols())) if needs_scale else 1.0
        )
