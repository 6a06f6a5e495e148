"""Ratios and win probabilities."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import exp, expr, rint, try_divide

from matchform.functions.literals import number, quoted
from matchform.functions.parsing import as_column


def expected_score(
    rating: Column | str, opponent_rating: Column | str, scale: float = 400.0
) -> Column:
    """Return the win probability implied by two Elo ratings. A lead of ``scale`` points means 10:1 odds."""
    return 1.0 / (
        1.0 + F.pow(10.0, (as_column(opponent_rating) - as_column(rating)) / scale)
    )


def sigmoid(log_odds: Column) -> Column:
    return 1.0 / (1.0 + exp(-log_odds))


def rounded_ratio(
    numerator: Column | str, denominator: Column | str, decimals: int
) -> Column:
    """Divide two counts with half-even rounding, returning null if the denominator is zero.

    Scaling before dividing preserves exact ties.
    """
    scale = 10.0**decimals
    return rint(try_divide(as_column(numerator) * scale, denominator)) / scale


def weighted_ratio(
    array_col: str,
    numerator: str,
    denominator: str,
    length: int,
    default: float,
    favour: str = "newest",
) -> Column:
    """Divide the weighted sums of two fields over an array of at most ``length`` structs, ordered newest first.

    For m entries, weights increase linearly from 1 to m towards the end given by ``favour`` (``newest`` or
    ``oldest``). Returns ``default`` if the weighted denominator is not positive.
    """
    if favour not in ("newest", "oldest"):
        raise ValueError(f"favour must be 'newest' or 'oldest', not {favour!r}")
    array_sql = quoted(array_col)
    weights = [
        f"(size({array_sql}) - {i})" if favour == "newest" else i + 1
        for i in range(length)
    ]

    def weighted_sum_sql(field: str) -> str:
        values = (
            f"coalesce(get({array_sql}, {i}).{quoted(field)}, 0D)"
            for i in range(length)
        )
        return " + ".join(
            f"{weight} * {value}" for weight, value in zip(weights, values)
        )

    return expr(
        f"coalesce(try_divide({weighted_sum_sql(numerator)}, greatest({weighted_sum_sql(denominator)}, 0D)), {number(default)})"
    )
