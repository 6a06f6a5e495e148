"""Column expressions and naming helpers shared by the operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    regexp_replace,
    transform,
    trim,
)

from matchform.session import parallelism

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
NULL_ID_SENTINEL = 2**63 - 1
_SCAN_BYTES_PER_CORE = 4 << 20


def text_or_empty(name: str = "text") -> Column:
    return coalesce(col(name).cast("string"), lit(""))


def decodable_text(name: str = "text") -> Column:
    """Like ``text_or_empty``, but replace invalid UTF-8, which Spark tolerates but Python does not, with U+FFFD."""
    return make_valid_utf8(text_or_empty(name))


def doc_id_nulls_last() -> Column:
    """Return ``doc_id`` as a sort and join key, replacing null with a sentinel that sorts last."""
    return coalesce(col("doc_id").cast("long"), lit(NULL_ID_SENTINEL))


def split_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def normalize_whitespace(text: Column) -> Column:
    """Collapse whitespace runs to one space and trim. The pattern skips runs that are already a single space."""
    return trim(regexp_replace(text, r"\s(?:\s+|(?<! ))", " "))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once no matter where or how often ``body`` references it."""
    return transform(array(value), lambda x: body(x))[0]


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    name = f"_{name}"
    while name in existing_names:
        name = f"_{name}"
    return name


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition to one partition per core if the input is too small for its scan to use all cores."""
    n_cores = parallelism(df.sparkSession)
    estimated_bytes = int(
        df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    )
    return (
        df.repartition(n_cores)
        if estimated_bytes < n_cores * _SCAN_BYTES_PER_CORE
        else df
    )
