"""Parse dates, numbers and scores from manually entered text. Malformed input returns null instead of raising."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    concat_ws,
    date_from_unix_date,
    floor,
    lit,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    replace,
    rlike,
    substring,
    substring_index,
    unix_seconds,
    upper,
    when,
)

_SPACE = r"\p{IsWhite_Space}"
_COMPACT_DATE = r"\A(?!0000)[0-9]{8}\z"
_PLAIN_DECIMAL = r"\A *+[+-]?[0-9]++(?:\.[0-9]++)? *+\z"
# Annotations to strip from scores: tie-break points in parentheses, and words such as RET.
_SCORE_ANNOTATIONS = r"\([^)]*+\)|[A-Z]++"
_SET_SCORE = rf"(?<![^{_SPACE}])[0-9]{{1,9}}-[0-9]{{1,9}}(?![^{_SPACE}])"


def as_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def parse_compact_date(text: Column | str) -> Column:
    """Parse a valid calendar date in YYYYMMDD format."""
    text = as_column(text).cast("string")
    iso_date = concat_ws(
        "-", substring(text, 1, 4), substring(text, 5, 2), substring(text, 7, 2)
    )
    return when(text.rlike(_COMPACT_DATE), iso_date.try_cast("date"))


def parse_decimal(text: Column | str) -> Column:
    """Parse a plain decimal with optional sign and space padding. ``95 min``, ``1e3`` and ``NaN`` return null."""
    return when(rlike(text, lit(_PLAIN_DECIMAL)), as_column(text)).cast("double")


def extract_number(text: Column | str) -> Column:
    """Extract the first digit sequence after removing commas and slashes: ``1,85`` and ``185.5 cm`` both return 185."""
    cleaned = replace(replace(text, lit(",")), lit("/"))
    return regexp_substr(cleaned, lit("[0-9]+")).cast("double")


def finite(value: Column | str) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(value) < float("inf"), as_column(value))


def parse_season(tournament_id: Column | str) -> Column:
    """Extract the season prefix of a tournament id as a string."""
    return substring(tournament_id, 1, 4)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return date_from_unix_date(floor(unix_seconds(timestamp) / 86_400).cast("int"))


def normalize_score(score: Column | str) -> Column:
    """Strip words, tie-break points and surrounding whitespace from a score. Null becomes an empty string."""
    cleaned = regexp_replace(upper(coalesce(score, lit(""))), _SCORE_ANNOTATIONS, "")
    return regexp_replace(cleaned, rf"\A{_SPACE}++|(?<!{_SPACE}){_SPACE}++\z", "")


def score_margin(normalized_score: Column | str) -> Column:
    """Return games won minus games lost over the well-formed sets of a normalized score, or null if it is empty."""

    def add_set_margin(acc: Column, set_score: Column) -> Column:
        return (
            acc
            + substring_index(set_score, "-", 1).cast("long")
            - substring_index(set_score, "-", -1).cast("long")
        )

    set_scores = regexp_extract_all(normalized_score, lit(_SET_SCORE), 0)
    return when(
        as_column(normalized_score) != "",
        aggregate(set_scores, lit(0).cast("long"), add_set_margin),
    )
