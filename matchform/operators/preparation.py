"""Preprocessing steps that transform the feature table into model inputs."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
from pyspark.sql import DataFrame

from matchform.operators.moments import Moments, moments, moments_by_class
from matchform.operators.splits import DatasetSplit, split_by_time
from matchform.operators.transforms import (
    Clipper,
    OneHotEncoder,
    PrincipalComponents,
    discriminant_score,
    standardize,
)
from matchform.sources.schemas import (
    COMPONENTS,
    INDICATED_VALUES,
    LABEL,
    NUMERIC_FEATURES,
)


@dataclass(frozen=True)
class FittedPreprocessor:
    """Fitted transforms that produce model features for any match: clipping, one-hot encoding, scaling and PCA."""

    clipper: Clipper
    indicators: OneHotEncoder
    clipped: Moments
    components: PrincipalComponents
    names: Sequence[str] = COMPONENTS

    @classmethod
    def fit(cls, train: DataFrame) -> FittedPreprocessor:
        """Fit every step, including the clipping bounds, on ``train`` only."""
        clipper = Clipper.fit(train, NUMERIC_FEATURES)
        stats = moments(clipper.transform(train), NUMERIC_FEATURES)
        return cls(
            clipper,
            OneHotEncoder(INDICATED_VALUES),
            stats,
            PrincipalComponents.fit(stats.standardized()),
        )

    def transform(self, df: DataFrame) -> DataFrame:
        encoded = self.indicators.transform(self.clipper.transform(df))
        return self.components.transform(standardize(encoded, self.clipped), self.names)

    def to_json(self) -> str:
        params = {
            "fences": self.clipper.fences,
            "indicators": self.indicators.values,
            "features": self.clipped.columns,
            "n_rows": self.clipped.n,
            "mean": self.clipped.mean,
            "scatter": self.clipped.scatter,
            "loadings": self.components.loadings,
            "sums_of_squares": self.components.sums_of_squares,
            "components": self.names,
        }
        return json.dumps(params, default=np.ndarray.tolist)

    @classmethod
    def from_json(cls, text: str) -> FittedPreprocessor:
        params = json.loads(text)
        stats = Moments(
            tuple(params["features"]),
            params["n_rows"],
            np.array(params["mean"]),
            np.array(params["scatter"]),
        )
        pca = PrincipalComponents(
            stats.standardized(),
            np.array(params["loadings"]),
            np.array(params["sums_of_squares"]),
        )
        return cls(
            Clipper(params["fences"]),
            OneHotEncoder(params["indicators"]),
            stats,
            pca,
            params["components"],
        )


@dataclass
class PreprocessingPipeline:
    """Lazily fitted preprocessing steps. All transforms are column expressions over one scan, with no shuffle.

    The first ``warmup`` matches are excluded because ratings and histories have not yet stabilized.
    """

    features: DataFrame
    numeric: Sequence[str] = NUMERIC_FEATURES
    indicators: OneHotEncoder = OneHotEncoder(INDICATED_VALUES)
    component_names: Sequence[str] = COMPONENTS
    warmup: int = 3_000
    train_share: float = 0.8

    @cached_property
    def split(self) -> DatasetSplit:
        """The warm-up/train/test split, excluding rows with a missing date or numeric feature."""
        complete = self.features.dropna(subset=["pseudo_date", *self.numeric])
        return split_by_time(complete, self.train_share, self.warmup)

    @cached_property
    def _clipper(self) -> Clipper:
        return Clipper.fit(self.split.drop_warmup().rows, self.numeric)

    @cached_property
    def clipped(self) -> DatasetSplit:
        """Training and test rows after outlier clipping and one-hot encoding. The bounds are fitted on both sets."""
        train_test = self.split.drop_warmup()
        return train_test.with_rows(
            self.indicators.transform(self._clipper.transform(train_test.rows))
        )

    @cached_property
    def _class_moments(self) -> tuple[Moments, Moments]:
        return moments_by_class(
            self.clipped.train, [*self.numeric, *self.indicators.flags()], LABEL
        )

    @cached_property
    def _clipped_moments(self) -> Moments:
        return Moments.pooled(
            self.numeric, (stats.select(self.numeric) for stats in self._class_moments)
        )

    @cached_property
    def scaled_moments(self) -> Moments:
        """The moments of the standardized numeric features in the training set."""
        return self._clipped_moments.standardized()

    @cached_property
    def components(self) -> PrincipalComponents:
        return PrincipalComponents.fit(self.scaled_moments)

    @cached_property
    def reduction(self) -> FittedPreprocessor:
        """The fitted preprocessor, for transforming unseen matches."""
        return FittedPreprocessor(
            self._clipper,
            self.indicators,
            self._clipped_moments,
            self.components,
            self.component_names,
        )

    @cached_property
    def projected(self) -> DatasetSplit:
        """The rows with standardized features, principal component scores and the discriminant ``score``."""
        scored = self.clipped.rows.withColumn(
            "score", discriminant_score(*self._class_moments)
        )
        scaled = standardize(scored, self._clipped_moments)
        return self.clipped.with_rows(
            self.components.transform(scaled, self.component_names)
        )
