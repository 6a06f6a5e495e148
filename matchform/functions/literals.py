"""Helpers for embedding fitted values in SQL expressions as literals.

Wide expressions are built as SQL strings, which takes one JVM call instead of one per term.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import expr


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def number(value: float | None) -> str:
    """Format a number as a lossless SQL literal: bigint for a Python int, double otherwise."""
    if value is None:
        return "double(NULL)"
    if isinstance(value, int):
        return f"({value}L)"
    return (
        f"({float(value)!r}D)" if math.isfinite(value) else f"double('{float(value)}')"
    )


def array_literal_sql(values: Sequence[Any], element_type: str) -> str:
    """Build the SQL for a constant array of any length. Spark evaluates it once, during query planning."""
    escaped_json = (
        json.dumps(list(values)).replace("'", r"\u0027").replace("$", r"\u0024")
    )
    return f"from_json(r'{escaped_json}', 'array<{element_type}>')"


def linear_combination(
    columns: Sequence[str], weights: Sequence[float], intercept: float = 0.0
) -> Column:
    """Return ``intercept`` plus the weighted sum of ``columns``."""
    terms = [
        f"{number(float(weight))} * {quoted(name)}"
        for name, weight in zip(columns, weights, strict=True)
    ]
    return expr(" + ".join([number(float(intercept)), *terms]))
