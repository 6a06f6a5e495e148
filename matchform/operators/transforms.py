"""Feature transforms. Each fits a small set of parameters and is then applied as native column expressions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, expr, inline, lit, struct

from matchform.functions.literals import linear_combination, number, quoted
from matchform.operators.moments import Moments
from matchform.operators.selection import exact_quantiles

MAX_INDICATORS = 1_000


@dataclass(frozen=True)
class Clipper:
    """Clips outliers to each column's Tukey fences. Nulls are preserved."""

    fences: Mapping[str, tuple[float, float]]

    @classmethod
    def fit(
        cls, df: DataFrame, columns: Sequence[str], iqr_factor: float = 1.5
    ) -> Clipper:
        """Compute fences ``iqr_factor`` interquartile ranges beyond the exact first and third quartiles."""
        quartiles = exact_quantiles(df, dict.fromkeys(columns, (0.25, 0.75)))
        non_null = (
            (name, q1, q3) for name, (q1, q3) in quartiles.items() if q1 is not None
        )
        return cls(
            {
                name: (q1 - iqr_factor * (q3 - q1), q3 + iqr_factor * (q3 - q1))
                for name, q1, q3 in non_null
            }
        )

    def transform(self, df: DataFrame) -> DataFrame:
        def clip(value: str, low: str, high: str) -> Column:
            return expr(
                f"CASE WHEN {value} < {low} THEN {low} WHEN {value} > {high} THEN {high} ELSE {value} END"
            )

        return df.withColumns(
            {
                name: clip(quoted(name), *map(number, bounds))
                for name, bounds in self.fences.items()
            }
        )


def approximate_fences(
    df: DataFrame,
    columns: Sequence[str],
    iqr_factor: float = 1.5,
    accuracy: int = 5_000,
) -> DataFrame:
    """Estimate each column's quartiles and Tukey fences in one scan, with relative rank error up to 1/``accuracy``."""
    summaries = [
        struct(
            lit(name).alias("feature"),
            count(name).alias("n_values"),
            expr(
                f"percentile_approx({quoted(name)}, array(0.25D, 0.5D, 0.75D), {accuracy}) AS quartiles"
            ),
        )
        for name in columns
    ]
    margin = f"{number(float(iqr_factor))} * (q3 - q1)"
    return (
        df.agg(array(*summaries).alias("summaries"))
        .select(inline("summaries"))
        .selectExpr(
            "feature",
            "n_values",
            "quartiles[0] AS q1",
            "quartiles[1] AS median",
            "quartiles[2] AS q3",
        )
        .selectExpr(
            "*", f"q1 - {margin} AS lower_fence", f"q3 + {margin} AS upper_fence"
        )
    )


def standardize(df: DataFrame, moments: Moments) -> DataFrame:
    """Standardize the columns in ``moments`` using its means and population standard deviations."""
    return df.withColumns(
        {
            name: expr(f"({quoted(name)} - {number(mean)}) / {number(scale)}")
            for name, mean, scale in zip(moments.columns, moments.mean, moments.scale)
        }
    )


@dataclass(frozen=True)
class OneHotEncoder:
    """Adds a 0/1 column ``<column>_<value>`` per listed category. Null and unlisted values encode as all zeros."""

    values: Mapping[str, Sequence[Any]]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> OneHotEncoder:
        """Collect each column's distinct values, dropping the smallest as the all-zeros reference category."""
        counts_df = df.groupingSets([[name] for name in columns], *columns).count()
        categories = counts_df.orderBy(*columns).limit(MAX_INDICATORS + 1).collect()
        if len(categories) > MAX_INDICATORS:
            raise ValueError(
                f"{', '.join(columns)} hold more than {MAX_INDICATORS} categories"
            )
        return cls(
            {
                name: [row[name] for row in categories if row[name] is not None][1:]
                for name in columns
            }
        )

    def flags(self) -> dict[str, Column]:
        def normalize_category(value: Any) -> Any:
            return (
                int(value) if isinstance(value, float) and value.is_integer() else value
            )

        return {
            f"{name}_{normalize_category(value)}": col(name).eqNullSafe(value)
            for name, values in self.values.items()
            for value in values
        }

    def transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns(
            {name: flag.cast("double") for name, flag in self.flags().items()}
        )

    def stacked(self, df: DataFrame) -> DataFrame:
        """Encode in long format, one ``flag`` per input row and ``indicator``, so the schema is data-independent."""
        entries = array(
            *(struct(lit(name), flag) for name, flag in self.flags().items())
        )
        return df.select(
            "*", inline(entries.cast("array<struct<indicator: string, flag: int>>"))
        )


def normalize_loading_signs(loadings: np.ndarray) -> np.ndarray:
    """Resolve sign ambiguity by making each row's largest-magnitude loading positive, using the first on ties."""
    max_idx = np.isclose(
        abs(loadings), abs(loadings).max(axis=1, keepdims=True), rtol=1e-12, atol=0
    ).argmax(axis=1)
    return loadings * np.sign(loadings[np.arange(len(loadings)), max_idx])[:, None]


@dataclass(frozen=True)
class PrincipalComponents:
    """A fitted PCA, with one component per row of ``loadings`` and the sum of squared scores for each."""

    fitted_on: Moments
    loadings: np.ndarray
    sums_of_squares: np.ndarray

    @classmethod
    def fit(cls, moments: Moments) -> PrincipalComponents:
        eigenvalues, eigenvectors = np.linalg.eigh(moments.scatter)
        return cls(
            moments,
            normalize_loading_signs(eigenvectors.T[::-1]),
            np.maximum(eigenvalues[::-1], 0.0),
        )

    def singular_values(self, rtol: float = 1e-6) -> np.ndarray:
        """Return the centred data's singular values, zeroing rounding noise below ``rtol`` times the largest."""
        values = np.sqrt(self.sums_of_squares)
        return np.where(values < rtol * values[0], 0.0, values)

    def transform(self, df: DataFrame, output_cols: Sequence[str]) -> DataFrame:
        """Add the centred, unwhitened scores of the leading components as ``output_cols``."""
        columns = self.fitted_on.columns
        mean = self.fitted_on.mean
        return df.withColumns(
            {
                name: linear_combination(columns, axis, -axis @ mean)
                for name, axis in zip(output_cols, self.loadings)
            }
        )


def discriminant_score(class0: Moments, class1: Moments) -> Column:
    """Return Fisher's linear discriminant score for two classes, or null if either class is empty.

    The score is centred, has unit pooled within-class variance, and is higher for class 1. Constant columns get zero
    weight.
    """
    total = class0 + class1
    within_scatter = class0.scatter + class1.scatter
    precision = np.linalg.pinv(
        within_scatter / np.outer(total.scale, total.scale), rcond=1e-12, hermitian=True
    )
    direction = precision @ ((class1.mean - class0.mean) / total.scale) / total.scale
    projected_scatter = direction @ within_scatter @ direction
    if not (class0.n and class1.n and projected_scatter > 0):
        return lit(None).cast("double")
    direction /= np.sqrt(projected_scatter / (total.n - 2))
    return linear_combination(total.columns, direction, -direction @ total.mean)
