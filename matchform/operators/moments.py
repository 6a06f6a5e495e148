"""Column means and cross-products, computed in a single aggregation.

These are sufficient statistics for scaling, correlation, PCA, discriminant analysis and least squares, so none of
those needs another scan of the data.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from matchform.functions.literals import number, quoted

_MIN_UNEXPLAINED_VARIANCE = 1e-10


@dataclass(frozen=True)
class Moments:
    """Row count, column means and ``scatter`` matrix (sums of products of deviations from the means)."""

    columns: tuple[str, ...]
    n: int
    mean: np.ndarray
    scatter: np.ndarray

    @classmethod
    def empty(cls, columns: Sequence[str]) -> Moments:
        return cls(
            tuple(columns),
            0,
            np.zeros(len(columns)),
            np.zeros((len(columns), len(columns))),
        )

    @classmethod
    def pooled(cls, columns: Sequence[str], parts: Iterable[Moments]) -> Moments:
        return reduce(cls.__add__, parts, cls.empty(columns))

    def __add__(self, other: Moments) -> Moments:
        """Merge the moments of two sets of rows."""
        if not (self.n and other.n):
            return self if self.n else other
        n = self.n + other.n
        delta = other.mean - self.mean
        correction = np.outer(delta, delta) * (self.n * other.n / n)
        return Moments(
            self.columns,
            n,
            self.mean + delta * (other.n / n),
            self.scatter + other.scatter + correction,
        )

    def select(self, columns: Sequence[str]) -> Moments:
        indices = [self.columns.index(name) for name in columns]
        return Moments(
            tuple(columns),
            self.n,
            self.mean[indices],
            self.scatter[np.ix_(indices, indices)],
        )

    @property
    def variance(self) -> np.ndarray:
        """Each column's population variance."""
        return np.maximum(self.scatter.diagonal(), 0.0) / max(self.n, 1)

    @property
    def scale(self) -> np.ndarray:
        """Each column's population standard deviation, or 1 for a constant column."""
        return np.where(self.variance > 0, np.sqrt(self.variance), 1.0)

    def standardized(self) -> Moments:
        """Return the moments of the data after centring and dividing by ``scale``."""
        return Moments(
            self.columns,
            self.n,
            np.zeros_like(self.mean),
            self.scatter / np.outer(self.scale, self.scale),
        )

    def covariance(self) -> np.ndarray:
        """Return the sample covariance matrix, which is all NaN with fewer than two rows."""
        return (
            self.scatter / (self.n - 1)
            if self.n > 1
            else np.full_like(self.scatter, np.nan)
        )

    def correlation(self) -> np.ndarray:
        """Return the Pearson correlation matrix, with NaN for constant columns."""
        varies = self.variance > 0
        return np.where(
            np.outer(varies, varies),
            self.standardized().scatter / max(self.n, 1),
            np.nan,
        ).clip(-1, 1)

    def variance_inflation(self) -> np.ndarray:
        """Return each column's variance inflation factor (VIF): 1 / (1 - R^2) when regressed on the other columns.

        Constant and perfectly collinear columns get NaN.
        """
        corr = np.nan_to_num(self.correlation())
        factors = np.full(len(self.columns), np.nan)
        for i in np.flatnonzero(self.variance > 0):
            others = np.delete(np.arange(len(self.columns)), i)
            target_corr = corr[others, i]
            unexplained = (
                1.0
                - target_corr
                @ np.linalg.lstsq(
                    corr[np.ix_(others, others)], target_corr, rcond=1e-13
                )[0]
            )
            if unexplained >= _MIN_UNEXPLAINED_VARIANCE:
                factors[i] = max(1.0 / unexplained, 1.0)
        return factors


def grouped_moments(
    df: DataFrame, columns: Sequence[str], by: Sequence[str]
) -> dict[tuple, Moments]:
    """Compute moments per group, skipping incomplete rows. Intended for low-cardinality keys such as class or fold."""
    complete = df.dropna(subset=list(columns))
    # Shifting by an actual row avoids catastrophic cancellation and makes the sums of a constant column exactly zero.
    origin = complete.selectExpr(
        *(f"double({quoted(name)})" for name in columns)
    ).first()
    if origin is None:
        return {}
    offsets = [
        f"{quoted(name)} - {number(value)} AS _x{i}"
        for i, (name, value) in enumerate(zip(columns, origin))
    ]
    upper = np.triu_indices(len(columns))
    sums = ", ".join(f"sum(_x{i})" for i in range(len(columns)))
    products = ", ".join(f"sum(_x{i} * _x{j})" for i, j in zip(*upper))
    totals = expr(f"struct(count(*), array({sums}), array({products}))")
    by_group = {}
    for *key, (n, group_sums, group_products) in (
        complete.selectExpr(*by, *offsets).groupBy(*by).agg(totals).collect()
    ):
        shift = np.array(group_sums) / n
        gram = np.zeros((len(columns), len(columns)))
        gram[upper] = gram.T[upper] = group_products
        by_group[tuple(key)] = Moments(
            tuple(columns),
            n,
            np.array(origin) + shift,
            gram - n * np.outer(shift, shift),
        )
    return dict(sorted(by_group.items()))


def moments(df: DataFrame, columns: Sequence[str]) -> Moments:
    """Compute the moments of all rows that have no nulls in ``columns``."""
    return Moments.pooled(columns, grouped_moments(df, columns, []).values())


def moments_by_class(
    df: DataFrame, columns: Sequence[str], label: str
) -> tuple[Moments, Moments]:
    """Compute the moments of class 0 and class 1 separately."""
    by_class = grouped_moments(df, columns, [label])
    return by_class.get((0,), Moments.empty(columns)), by_class.get(
        (1,), Moments.empty(columns)
    )
