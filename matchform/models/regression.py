"""Ordinary least squares regression with classical inference.

A single aggregation computes the moments of the features and target. Fitting a feature subset only needs a submatrix
of those moments, so backward elimination requires no more table scans than a single fit.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lag

from matchform.functions.literals import linear_combination
from matchform.models.distributions import (
    f_survival,
    omnibus_statistic,
    t_critical,
    t_two_sided_p_value,
)
from matchform.operators.blocks import RangeBlocks
from matchform.operators.moments import Moments, moments
from matchform.session import create_small_df

_MIN_REPORTED_P_VALUE = 1e-9


def _zero_small_p_value(p_value: float) -> float:
    return 0.0 if p_value < _MIN_REPORTED_P_VALUE else p_value


def _safe_divide(numerator: float, denominator: float) -> float:
    return numerator / denominator if denominator > 0 else math.nan


class FitStatistics(NamedTuple):
    n_rows: int
    df_model: int
    df_resid: int
    r2: float
    adj_r2: float
    f_value: float
    f_p_value: float
    log_likelihood: float
    aic: float
    bic: float


class LeastSquares:
    """Linear regression with an intercept. Uses the minimum-norm solution when features are collinear."""

    def __init__(self, summary: Moments, features: Sequence[str], target: str):
        self.summary = summary
        self.features = tuple(features)
        self.target = target
        self._inputs = summary.select(features)
        joint_moments = summary.select([*features, target])
        scaling = np.outer(self._inputs.scale, self._inputs.scale)
        self._inverse = (
            np.linalg.pinv(self._inputs.scatter / scaling, rcond=1e-12, hermitian=True)
            / scaling
        )
        cross_products = joint_moments.scatter[:-1, -1]
        self.weights = self._inverse @ cross_products
        self.intercept = joint_moments.mean[-1] - self.weights @ self._inputs.mean
        self.total_squares = float(joint_moments.scatter[-1, -1])
        self.residual_squares = max(
            self.total_squares - float(self.weights @ cross_products), 0.0
        )
        self.df_resid = summary.n - len(features) - 1

    @classmethod
    def fit(cls, df: DataFrame, features: Sequence[str], target: str) -> LeastSquares:
        """Fit on rows with no missing target or feature values."""
        return cls(moments(df, [*features, target]), features, target)

    def without(self, feature: str) -> LeastSquares:
        return LeastSquares(
            self.summary,
            [name for name in self.features if name != feature],
            self.target,
        )

    @property
    def prediction(self) -> Column:
        return linear_combination(self.features, self.weights, self.intercept)

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``actual``, ``predicted`` and ``squared_error`` columns."""
        scored_df = df.withColumns(
            {"actual": col(self.target), "predicted": self.prediction}
        )
        return scored_df.withColumn("squared_error", expr("pow(actual - predicted, 2)"))

    @property
    def adjusted_r2(self) -> float:
        return 1 - _safe_divide(
            self.residual_squares, self.total_squares
        ) * _safe_divide(self.summary.n - 1, self.df_resid)

    def statistics(self) -> FitStatistics:
        """Return goodness-of-fit statistics. AIC and BIC count the intercept and weights, but not the error variance."""
        n, df_model = self.summary.n, len(self.features)
        explained_squares = self.total_squares - self.residual_squares
        f_value = _safe_divide(
            explained_squares / df_model,
            _safe_divide(self.residual_squares, self.df_resid),
        )
        log_likelihood = (
            -n
            / 2
            * (
                math.log(
                    2 * math.pi * (_safe_divide(self.residual_squares, n) or math.nan)
                )
                + 1
            )
        )
        return FitStatistics(
            n_rows=n,
            df_model=df_model,
            df_resid=self.df_resid,
            r2=_safe_divide(explained_squares, self.total_squares),
            adj_r2=self.adjusted_r2,
            f_value=f_value,
            f_p_value=_zero_small_p_value(f_survival(f_value, df_model, self.df_resid)),
            log_likelihood=log_likelihood,
            aic=2 * (df_model + 1) - 2 * log_likelihood,
            bic=math.log(n or math.nan) * (df_model + 1) - 2 * log_likelihood,
        )

    def statistics_table(self, spark: SparkSession) -> DataFrame:
        count_types = {"n_rows": "bigint", "df_model": "int", "df_resid": "bigint"}
        schema = ", ".join(
            f"{name} {count_types.get(name, 'double')}"
            for name in FitStatistics._fields
        )
        return create_small_df(spark, [self.statistics()], schema)

    def coefficient_table(self, spark: SparkSession, alpha: float = 0.05) -> DataFrame:
        """Return each term's estimate, standard error, two-sided t-test and confidence interval."""
        means = self._inputs.mean
        intercept_factor = (
            _safe_divide(1, self.summary.n) + means @ self._inverse @ means
        )
        variances = np.array(
            [intercept_factor, *self._inverse.diagonal()]
        ) * _safe_divide(self.residual_squares, self.df_resid)
        t_crit = t_critical(alpha, self.df_resid)
        rows = []
        for term, estimate, variance in zip(
            ("intercept", *self.features), (self.intercept, *self.weights), variances
        ):
            se = math.sqrt(abs(variance))
            t_value = _safe_divide(float(estimate), se)
            p_value = _zero_small_p_value(t_two_sided_p_value(t_value, self.df_resid))
            rows.append(
                (
                    term,
                    estimate,
                    se,
                    t_value,
                    p_value,
                    estimate - t_crit * se,
                    estimate + t_crit * se,
                )
            )
        stat_columns = (
            "estimate",
            "std_error",
            "t_value",
            "p_value",
            "ci_lower",
            "ci_upper",
        )
        return create_small_df(
            spark,
            rows,
            "term string, " + ", ".join(f"{name} double" for name in stat_columns),
        )

    def condition_number(self) -> float:
        """Return the condition number of the uncentred design matrix, including the intercept column."""
        means = np.array([1.0, *self._inputs.mean])
        eigvals = np.linalg.eigvalsh(
            self.summary.n * np.outer(means, means)
            + np.pad(self._inputs.scatter, (1, 0))
        )
        return math.sqrt(_safe_divide(eigvals[-1], eigvals[0]))

    def residual_diagnostics(self, df: DataFrame, order_by: Sequence[str]) -> DataFrame:
        """Return residual normality tests and the Durbin-Watson statistic for autocorrelation along ``order_by``."""
        residual = (col(self.target) - self.prediction).alias("residual")
        residuals_df = df.dropna(subset=[*self.features, self.target]).select(
            *order_by, residual
        )
        blocks = RangeBlocks.plan(residuals_df, [], order_by, n_rows=self.summary.n)
        residual_diff = col("residual") - lag("residual").over(blocks.window)
        n, *stats = (
            blocks.with_neighbours(residuals_df, {"change": residual_diff}, before=1)
            .selectExpr(
                "count(*)",
                "skewness(residual)",
                "kurtosis(residual) + 3",
                "try_divide(sum(change * change), sum(residual * residual))",
            )
            .first()
        )
        skew, kurtosis, durbin_watson = (
            math.nan if value is None else value for value in stats
        )
        jarque_bera = n / 6 * (skew**2 + (kurtosis - 3) ** 2 / 4)
        omnibus = omnibus_statistic(skew, kurtosis, n)
        diagnostics = {
            "skew": skew,
            "kurtosis": kurtosis,
            "jarque_bera": jarque_bera,
            "jarque_bera_p": _zero_small_p_value(math.exp(-jarque_bera / 2)),
            "omnibus": omnibus,
            "omnibus_p": _zero_small_p_value(math.exp(-omnibus / 2)),
            "durbin_watson": durbin_watson,
            "condition_number": self.condition_number(),
        }
        return create_small_df(
            df.sparkSession,
            [diagnostics.values()],
            ", ".join(f"{name} double" for name in diagnostics),
        )


class EliminationResult(NamedTuple):
    """The final model from backward elimination, plus the removed feature and resulting model at each step."""

    final: LeastSquares
    steps: list[tuple[str, LeastSquares]]

    def table(self, spark: SparkSession) -> DataFrame:
        rows = [
            (i + 1, name, len(model.features), model.adjusted_r2)
            for i, (name, model) in enumerate(self.steps)
        ]
        return create_small_df(
            spark, rows, "step_no int, removed string, features_left int, adj_r2 double"
        )


def eliminate_backward(
    model: LeastSquares, compare_full: bool = False
) -> EliminationResult:
    """Repeatedly drop the feature whose removal gives the best adjusted R-squared, while that strictly improves.

    The first removal is unconditional unless ``compare_full`` is set, in which case it must improve on the full model.
    """
    steps = []
    while len(model.features) > 1:
        removed, reduced = max(
            ((name, model.without(name)) for name in model.features),
            key=lambda s: s[1].adjusted_r2,
        )
        if (steps or compare_full) and not reduced.adjusted_r2 > model.adjusted_r2:
            break
        steps.append((removed, reduced))
        model = reduced
    return EliminationResult(model, steps)
