"""Parse, impute and validate raw match results."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, col, count, expr, when

from matchform.functions.parsing import (
    extract_number,
    finite,
    normalize_score,
    parse_compact_date,
    parse_decimal,
    score_margin,
)
from matchform.operators.imputation import (
    FillRule,
    fill_with_max,
    fill_with_median,
    fill_with_mode,
    impute,
)
from matchform.operators.joins import broadcast_if_small, with_group_aggregates
from matchform.sources.schemas import SERVE_COLUMNS, SERVE_COUNTS


def _winner_loser_columns(*fields: str) -> list[str]:
    return [f"{side}_{field}" for field in fields for side in ("winner", "loser")]


# Imputation rule for each raw column. Unranked players are assigned the worst rank.
FILL_RULES: dict[str, FillRule] = {
    **dict.fromkeys(_winner_loser_columns("rank"), fill_with_max(parse_decimal)),
    "minutes": fill_with_median(parse_decimal),
    **dict.fromkeys(
        _winner_loser_columns("ht"), fill_with_median(extract_number, truncate=True)
    ),
    **dict.fromkeys(_winner_loser_columns("age"), fill_with_median(finite)),
    **dict.fromkeys(SERVE_COLUMNS, fill_with_median()),
    **dict.fromkeys(["surface", "round"], fill_with_mode()),
    **dict.fromkeys(_winner_loser_columns("hand"), fill_with_mode(allowed=["R", "L"])),
}
CONSTANT_FILLS = dict.fromkeys(
    _winner_loser_columns("seed", "entry", "rank_points"), "N/A"
)

# Player histories only include matches with a date and two distinct, non-null player ids.
IS_VALID_MATCH = "tourney_date IS NOT NULL AND winner_id != loser_id"
RESULT_ORDER = ("tourney_date", "match_num", "match_id")


def clean(
    raw_df: DataFrame,
    columns: Iterable[str] | None = None,
    fill_values: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Parse ``tourney_date`` and impute missing values, restricted to ``columns`` if given."""
    if columns is None:
        raw_df, columns = raw_df.fillna(CONSTANT_FILLS), FILL_RULES
    imputed = impute(raw_df, {name: FILL_RULES[name] for name in columns}, fill_values)
    return imputed.withColumn("tourney_date", parse_compact_date("tourney_date"))


def get_valid_matches(
    raw_df: DataFrame, impute_columns: Iterable[str] = ()
) -> DataFrame:
    """Return the matches valid for player histories, imputing ``impute_columns`` from the unfiltered table."""
    return clean(raw_df, impute_columns).where(IS_VALID_MATCH)


def mark_unknown_hands(matches: DataFrame) -> DataFrame:
    """Replace null and ``N`` in the hand columns with ``U``."""
    hand_columns = _winner_loser_columns("hand")
    return matches.fillna("U", hand_columns).replace("N", "U", hand_columns)


def with_parsed_score(matches: DataFrame) -> DataFrame:
    """Add ``clean_score`` and ``game_diff``, the winner's margin in games."""
    normalized = matches.withColumn("clean_score", normalize_score("score"))
    return normalized.withColumn("game_diff", score_margin("clean_score"))


def _invalid_serve_counts_sql(side: str) -> str:
    count_columns = ", ".join(f"{side}_{stat}" for stat in SERVE_COUNTS)
    return (
        f"least({count_columns}) < 0 OR {side}_1stwon > {side}_1stin OR {side}_1stin > {side}_svpt"
        f" OR {side}_2ndwon > bigint({side}_svpt) - {side}_1stin"
    )


def with_validation_errors(raw_df: DataFrame) -> DataFrame:
    """Validate raw rows against the feature job's assumptions and list the failed checks in ``problems``."""
    checks = {
        "bad_date": parse_compact_date("tourney_date").isNull(),
        "missing_player": expr("winner_id IS NULL OR loser_id IS NULL"),
        "self_match": expr("winner_id = loser_id"),
        "repeated_result": col("_is_repeat"),
        "no_points": expr("bigint(w_svpt) + l_svpt = 0"),
        "bad_serve_counts": expr(
            f"{_invalid_serve_counts_sql('w')} OR {_invalid_serve_counts_sql('l')}"
        ),
    }
    with_first_match_id = with_group_aggregates(
        raw_df.select("tourney_id", "match_num", "match_id"),
        ["tourney_id", "match_num"],
        "match_id",
        [F.min("match_id").alias("_first_copy"), count("*").alias("_copies")],
        lambda groups: groups.where("_copies > 1"),
    )
    duplicates = with_first_match_id.where("match_id > _first_copy").selectExpr(
        "match_id", "TRUE AS _is_repeat"
    )
    errors = array_compact(
        array(*(when(is_invalid, name) for name, is_invalid in checks.items()))
    )
    flagged = raw_df.join(broadcast_if_small(duplicates), "match_id", "left")
    return flagged.withColumn("problems", errors).select(*raw_df.columns, "problems")
