"""Preprocessing stages that convert feature columns into feature vectors.

The built-in Spark ML stages give different results: they use approximate quantiles, scale by the sample standard
deviation, neither centre nor sign-normalize PCA components, and drop the last category when encoding. Each fitted stage
here uses only row-wise column expressions, so a fitted pipeline also runs on streaming DataFrames.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.param.shared import HasInputCols, HasOutputCol
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from matchform.functions.literals import linear_combination, number, quoted
from matchform.ml.base import PersistableStage, make_param
from matchform.operators.moments import moments
from matchform.operators.transforms import Clipper, OneHotEncoder, PrincipalComponents

COMPONENT_SCORES = "component_scores"
"""``FeatureAssembler`` group name for the PCA score columns added by ``ProjectorModel``."""

_GROUP_METADATA_KEY = "stands_for"


def _with_column_group(
    df: DataFrame, group: str, columns: Mapping[str, Column]
) -> DataFrame:
    """Add columns tagged with group metadata so an assembler can find them; their count is only known after fitting."""
    tagged_cols = (
        column.alias(name, metadata={_GROUP_METADATA_KEY: group})
        for name, column in columns.items()
    )
    return df.select(
        *(quoted(name) for name in df.columns if name not in columns), *tagged_cols
    )


class ClipperModel(PersistableStage, Model):
    fences = make_param("fences", "the lowest and highest value of each column")

    def __init__(self, fences: Mapping[str, Sequence[float]] | None = None):
        super().__init__(fences=dict(fences or {}))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return Clipper(self.getOrDefault(self.fences)).transform(dataset)


class QuartileClipper(PersistableStage, Estimator, HasInputCols):
    """Clips outliers in the input columns, in place, to IQR fences computed from exact quartiles."""

    reach = make_param(
        "reach", "how many interquartile ranges the fences lie beyond the quartiles"
    )

    def __init__(self, inputCols: Sequence[str] = (), reach: float = 1.5):
        super().__init__(inputCols=inputCols, reach=reach)

    def _fit(self, dataset: DataFrame) -> ClipperModel:
        return ClipperModel(
            Clipper.fit(
                dataset, self.getInputCols(), self.getOrDefault(self.reach)
            ).fences
        )


class StandardizerModel(PersistableStage, Model):
    scales = make_param("scales", "the mean and the divisor of each column")

    def __init__(self, scales: Mapping[str, Sequence[float]] | None = None):
        super().__init__(scales=dict(scales or {}))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumns(
            {
                name: expr(f"({quoted(name)} - {number(mean)}) / {number(scale)}")
                for name, (mean, scale) in self.getOrDefault(self.scales).items()
            }
        )


class Standardizer(PersistableStage, Estimator, HasInputCols):
    """Centres the input columns in place and scales them by the population standard deviation (1 if it is 0)."""

    def __init__(self, inputCols: Sequence[str] = ()):
        super().__init__(inputCols=inputCols)

    def _fit(self, dataset: DataFrame) -> StandardizerModel:
        stats = moments(dataset, self.getInputCols())
        return StandardizerModel(
            dict(zip(stats.columns, zip(stats.mean.tolist(), stats.scale.tolist())))
        )


class ProjectorModel(PersistableStage, Model, HasInputCols):
    axes = make_param("axes", "for each component its offset and then its loadings")

    def __init__(
        self, inputCols: Sequence[str] = (), axes: Sequence[Sequence[float]] = ()
    ):
        super().__init__(inputCols=inputCols, axes=axes)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        scores = {
            f"pc{i}": linear_combination(self.getInputCols(), loadings, offset)
            for i, (offset, *loadings) in enumerate(self.getOrDefault(self.axes), 1)
        }
        return _with_column_group(dataset, COMPONENT_SCORES, scores)


class ComponentProjector(PersistableStage, Estimator, HasInputCols):
    """Adds centred, unwhitened PCA scores as ``pc1``, ``pc2``, etc. Each component's largest loading is positive."""

    n_components = make_param(
        "n_components", "how many components to keep, as far as there are columns"
    )

    def __init__(self, inputCols: Sequence[str] = (), n_components: int = 7):
        super().__init__(inputCols=inputCols, n_components=n_components)

    def _fit(self, dataset: DataFrame) -> ProjectorModel:
        stats = moments(dataset, self.getInputCols())
        components = PrincipalComponents.fit(stats).loadings[
            : self.getOrDefault(self.n_components)
        ]
        return ProjectorModel(
            stats.columns,
            [[float(-axis @ stats.mean), *axis.tolist()] for axis in components],
        )


class IndicatorModel(PersistableStage, Model):
    """Adds a 0/1 column ``<column>_<value>`` per listed value. Nulls and unlisted values are encoded as all zeros."""

    values = make_param("values", "the values of each column that have an indicator")

    def __init__(self, values: Mapping[str, Sequence[Any]] | None = None):
        super().__init__(values=dict(values or {}))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        for column, categories in self.getOrDefault(self.values).items():
            flags = OneHotEncoder({column: categories}).flags()
            dataset = _with_column_group(
                dataset,
                column,
                {name: flag.cast("double") for name, flag in flags.items()},
            )
        return dataset


class IndicatorEncoder(PersistableStage, Estimator, HasInputCols):
    """One-hot encodes each input column, dropping its smallest value. Use ``SparseEncoder`` for high cardinality."""

    def __init__(self, inputCols: Sequence[str] = ()):
        super().__init__(inputCols=inputCols)

    def _fit(self, dataset: DataFrame) -> IndicatorModel:
        return IndicatorModel(
            OneHotEncoder.fit(dataset, self.getInputCols()).values
            if self.getInputCols()
            else {}
        )


class FeatureAssembler(PersistableStage, Estimator, HasInputCols, HasOutputCol):
    """Builds a ``VectorAssembler`` from the output schema of the fitted upstream stages, without scanning the data.

    The vector contains the input columns followed by the columns in ``groups``. Nulls become NaN.
    """

    groups = make_param(
        "groups", "the component scores, and the categories whose indicators are wanted"
    )

    def __init__(
        self,
        inputCols: Sequence[str] = (),
        groups: Sequence[str] = (),
        outputCol: str = "features",
    ):
        super().__init__(inputCols=inputCols, groups=groups, outputCol=outputCol)

    def _fit(self, dataset: DataFrame) -> VectorAssembler:
        names = list(self.getInputCols())
        for group in self.getOrDefault(self.groups):
            names += [
                field.name
                for field in dataset.schema
                if field.metadata.get(_GROUP_METADATA_KEY) == group
            ]
        input_cols = [
            quoted(name) if {".", "`"} & set(name) else name for name in names
        ]
        return VectorAssembler(
            inputCols=input_cols, outputCol=self.getOutputCol(), handleInvalid="keep"
        )


def build_preprocessing_steps(
    numeric_cols: Sequence[str], categorical_cols: Sequence[str], n_components: int = 7
) -> dict[str, Estimator | Transformer]:
    """Return the unfitted preprocessing stages, keyed by name, which add two vector columns.

    ``features`` holds the clipped and standardized numeric columns, and ``reduced_features`` holds their PCA scores.
    Both end with the one-hot encoded categorical columns.
    """
    return {
        "clip": QuartileClipper(numeric_cols),
        "scale": Standardizer(numeric_cols),
        "encode": IndicatorEncoder(categorical_cols),
        "project": ComponentProjector(numeric_cols, n_components),
        "assemble": FeatureAssembler(numeric_cols, categorical_cols, "features"),
        "assemble_reduced": FeatureAssembler(
            (), [COMPONENT_SCORES, *categorical_cols], "reduced_features"
        ),
    }
