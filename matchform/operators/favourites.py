"""Match features from the better-ranked player's perspective, for predicting upsets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from matchform.operators.cleaning import get_valid_matches, with_parsed_score
from matchform.operators.form import HeadToHead
from matchform.operators.history import PLAYING_ORDER, Timeline, with_prior_rate
from matchform.operators.playing_days import with_playing_days
from matchform.operators.sides import (
    PLAYER_ATTRIBUTES,
    to_player_ab,
    pairs,
    to_appearances,
    to_match_rows,
    with_side_differences,
)
from matchform.session import materialize
from matchform.sources.schemas import LABEL

# SQL expression for each feature, with the favourite as player A.
_FEATURES = {
    "rank_diff": "rank_diff",
    "height_diff": "height_diff",
    "age_diff": "age_diff",
    "favourite_surface_win_pct": "playera_surface_win_pct",
    "underdog_surface_win_pct": "playerb_surface_win_pct",
    "h2h_win_pct": "playera_h2h_win_pct",
    "favourite_left": "int(playera_hand <=> 'L')",
    "underdog_left": "int(playerb_hand <=> 'L')",
    "best_of_5": "int(best_of <=> 5)",
}
FAVOURITE_FEATURES = tuple(_FEATURES)
_COMPARED_ATTRIBUTES = {
    name: PLAYER_ATTRIBUTES[name] for name in ("rank", "height", "age")
}
_WIN_RATE_COLUMNS = ("surface_win_pct", "h2h_win_pct")
_WINNER_IS_FAVOURITE = (
    "if(winner_rank != loser_rank, winner_rank < loser_rank, winner_id < loser_id)"
)


def _prior_win_rates(dated_matches: DataFrame) -> DataFrame:
    """Return both players' prior surface and head-to-head win rates for each match."""
    surface_timeline = Timeline(keys=("player_id", "surface"))
    appearances = to_appearances(dated_matches, [*PLAYING_ORDER, "surface"])
    surface_rates = with_prior_rate(
        appearances, "surface_win_pct", col("won") == 1, 0.5, surface_timeline
    )
    win_rates = surface_rates.unionByName(
        HeadToHead().before_matches(dated_matches), allowMissingColumns=True
    )
    return to_match_rows(win_rates, _WIN_RATE_COLUMNS)


def build_favourite_features(raw_df: DataFrame) -> DataFrame:
    """Return each valid match with its ``FAVOURITE_FEATURES``, whether the favourite won, and their margin in games.

    The favourite has the lower rank number, or the lower id if ranks are tied or null. Missing values are imputed as
    in ``clean``.
    """
    impute_columns = [
        "surface",
        *(
            column
            for pair in (_COMPARED_ATTRIBUTES | pairs("hand")).values()
            for column in pair
        ),
    ]
    matches = with_parsed_score(get_valid_matches(raw_df, impute_columns))
    dated_matches = materialize(
        with_playing_days(matches, [*impute_columns, "best_of", "game_diff"])
    )
    enriched = dated_matches.join(
        _prior_win_rates(dated_matches).hint("merge"), "match_id"
    )
    oriented = to_player_ab(
        enriched,
        _COMPARED_ATTRIBUTES | pairs("id", "hand", *_WIN_RATE_COLUMNS),
        F.expr(_WINNER_IS_FAVOURITE),
    )
    return with_side_differences(oriented, _COMPARED_ATTRIBUTES).selectExpr(
        "match_id",
        "pseudo_date",
        "match_num",
        "playera_id AS favourite_id",
        "playerb_id AS underdog_id",
        *(f"{expr} AS {name}" for name, expr in _FEATURES.items()),
        f"{LABEL} AS favourite_won",
        "game_diff AS game_margin",
    )
