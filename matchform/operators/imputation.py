"""Impute missing and unparseable values using column statistics."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    expr,
    lit,
    posexplode,
    when,
)

from matchform.functions.literals import quoted
from matchform.operators.selection import exact_quantiles
from matchform.session import run_concurrently, create_small_df

ColumnParser = Callable[[str], Column]
_QUANTILE_BY_STATISTIC = {"median": 0.5, "max": 1.0}


@dataclass(frozen=True)
class FillRule:
    """Imputation rule for a column: the fill statistic, a parser (null on invalid input) and a post-processing step."""

    statistic: str
    read: ColumnParser
    finish: Callable[[Column], Column] = lambda imputed: imputed


def _as_double(name: str) -> Column:
    return expr(f"try_cast({quoted(name)} AS double)")


def fill_with_max(parser: ColumnParser = _as_double) -> FillRule:
    return FillRule("max", parser)


def fill_with_median(
    parser: ColumnParser = _as_double, truncate: bool = False
) -> FillRule:
    """Impute with the exact interpolated median; ``truncate`` then drops the fractional part of every value."""
    return FillRule(
        "median",
        parser,
        lambda imputed: imputed - imputed % 1.0 if truncate else imputed,
    )


def fill_with_mode(allowed: Sequence[str] | None = None) -> FillRule:
    """Impute strings with the most frequent raw value. Values outside ``allowed``, if given, also count as missing."""
    return FillRule(
        "mode",
        (
            col
            if allowed is None
            else lambda name: when(col(name).isin(*allowed), col(name))
        ),
    )


def compute_modes(df: DataFrame, columns: Sequence[str]) -> dict[str, str | None]:
    """Return the most frequent non-null string in each column, breaking ties by the smallest value."""
    if not columns:
        return {}
    unpivoted = df.select(posexplode(array(*columns)).alias("slot", "value")).where(
        "value IS NOT NULL"
    )
    counts = unpivoted.groupBy("slot", "value").count()
    modes = dict(
        counts.groupBy("slot").agg(expr("min(struct(-count, value)).value")).collect()
    )
    return {name: modes.get(i) for i, name in enumerate(columns)}


def fit_fill_values(df: DataFrame, rules: Mapping[str, FillRule]) -> dict[str, Any]:
    """Compute each column's fill value, or None if it has no parseable values. Numeric columns are scanned together."""
    probabilities = {
        name: [_QUANTILE_BY_STATISTIC[rule.statistic]]
        for name, rule in rules.items()
        if rule.statistic != "mode"
    }
    parsed = df.withColumns({name: rules[name].read(name) for name in probabilities})
    quantiles, modes = run_concurrently(
        df.sparkSession,
        [
            lambda: exact_quantiles(parsed, probabilities),
            lambda: compute_modes(
                df, [name for name in rules if name not in probabilities]
            ),
        ],
    )
    return {
        name: quantiles[name][0] if name in probabilities else modes[name]
        for name in rules
    }


def impute(
    df: DataFrame,
    rules: Mapping[str, FillRule],
    fill_values: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Parse and impute the columns in ``rules``. If ``fill_values`` is not given, fit them on ``df``."""
    fill_values = fit_fill_values(df, rules) if fill_values is None else fill_values
    return df.withColumns(
        {
            name: rule.finish(coalesce(rule.read(name), lit(fill_values[name])))
            for name, rule in rules.items()
        }
    )


def fill_report(df: DataFrame, rules: Mapping[str, FillRule]) -> DataFrame:
    """Report each column's null count, count of unparseable non-null values, and fill value."""
    non_null_agg = array(*(count(name) for name in rules))
    parsed_agg = array(*(count(rule.read(name)) for name, rule in rules.items()))
    fill_values, (n_rows, non_null_counts, parsed_counts) = run_concurrently(
        df.sparkSession,
        [
            lambda: fit_fill_values(df, rules),
            df.agg(count("*"), non_null_agg, parsed_agg).first,
        ],
    )
    rows = []
    for (name, rule), n_non_null, n_parsed in zip(
        rules.items(), non_null_counts, parsed_counts
    ):
        fill_fields = (
            (None, fill_values[name])
            if rule.statistic == "mode"
            else (fill_values[name], None)
        )
        rows.append(
            (
                name,
                rule.statistic,
                n_rows - n_non_null,
                n_non_null - n_parsed,
                *fill_fields,
            )
        )
    counts_ddl = "n_null bigint, n_unreadable bigint"
    return create_small_df(
        df.sparkSession,
        rows,
        f"column_name string, fill_rule string, {counts_ddl}, fill_number double, fill_text string",
    )
