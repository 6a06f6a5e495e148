"""Tail probabilities and test statistics for regression inference."""

from __future__ import annotations

import math

# Cap on degrees of freedom. Above it, changes in tail probability are smaller than the rounding error.
_LIMITING_DF = 10_000_000


def _incomplete_beta(a: float, b: float, x: float, one_minus_x: float) -> float:
    """Evaluate the regularised incomplete beta function at ``x`` using its continued fraction (DLMF 8.17.22)."""
    if x <= 0:
        return 0.0
    if x > (a + 1) / (a + b + 2):
        return 1.0 - _incomplete_beta(b, a, one_minus_x, x)
    fraction = 1.0
    for m in reversed(range(200 + 4 * math.isqrt(math.ceil(min(a, b))))):
        even = (m + 1) * (b - m - 1) * x / ((a + 2 * m + 1) * (a + 2 * m + 2))
        odd = -(a + m) * (a + b + m) * x / ((a + 2 * m) * (a + 2 * m + 1))
        fraction = 1.0 + odd / (1.0 + even / fraction)
    log_beta = math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b)
    return math.exp(a * math.log(x) + b * math.log(one_minus_x) - log_beta) / (
        a * fraction
    )


def f_survival(value: float, df_model: int, df_resid: int) -> float:
    """Return the probability that an F statistic exceeds ``value``."""
    if not (value >= 0 and df_model > 0 and df_resid > 0):
        return math.nan
    df_resid = min(df_resid, _LIMITING_DF)
    total = df_resid + df_model * value
    return _incomplete_beta(
        df_resid / 2, df_model / 2, df_resid / total, df_model * value / total
    )


def t_two_sided_p_value(value: float, df: int) -> float:
    """Return the two-sided p-value of a Student's t statistic."""
    return f_survival(value * value, 1, df)


def t_critical(alpha: float, df: int) -> float:
    """Return the two-sided critical value of Student's t at significance level ``alpha``."""
    if df <= 0:
        return math.nan
    low, high = 0.0, 1.0
    while t_two_sided_p_value(high, df) > alpha:
        low, high = high, 2 * high
    while high - low > 1e-13 * high:
        middle = (low + high) / 2
        low, high = (
            (middle, high) if t_two_sided_p_value(middle, df) > alpha else (low, middle)
        )
    return high


def omnibus_statistic(skew: float, kurtosis: float, n: int) -> float:
    """Compute the D'Agostino-Pearson K-squared normality statistic.

    This is the sum of the squared z-scores of skewness and kurtosis (D'Agostino et al., 1990).
    """
    if n < 8:
        return math.nan
    beta2 = (
        3
        * (n * n + 27 * n - 70)
        * (n + 1)
        * (n + 3)
        / ((n - 2) * (n + 5) * (n + 7) * (n + 9))
    )
    w_squared = math.sqrt(2 * (beta2 - 1)) - 1
    scaled_skew = skew * math.sqrt((n + 1) * (n + 3) / (6 * (n - 2)))
    z_skew = math.asinh(scaled_skew * math.sqrt((w_squared - 1) / 2)) / math.sqrt(
        math.log(w_squared) / 2
    )

    kurtosis_std = math.sqrt(
        24 * n * (n - 2) * (n - 3) / ((n + 1) ** 2 * (n + 3) * (n + 5))
    )
    scaled_kurtosis = (kurtosis - 3 * (n - 1) / (n + 1)) / kurtosis_std
    sqrt_beta1 = (
        6
        * (n * n - 5 * n + 2)
        / ((n + 7) * (n + 9))
        * math.sqrt(6 * (n + 3) * (n + 5) / (n * (n - 2) * (n - 3)))
    )
    shape = 6 + 8 / sqrt_beta1 * (2 / sqrt_beta1 + math.sqrt(1 + 4 / sqrt_beta1**2))
    root = math.cbrt(
        (1 - 2 / shape) / (1 + scaled_kurtosis * math.sqrt(2 / (shape - 4)))
    )
    z_kurtosis = (1 - 2 / (9 * shape) - root) / math.sqrt(2 / (9 * shape))
    return z_skew**2 + z_kurtosis**2
