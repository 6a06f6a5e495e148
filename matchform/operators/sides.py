"""Reshape matches between three layouts: winner/loser, player A/B, and one row per player."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import coalesce, expr, lag, lead

from matchform.functions.arithmetic import rounded_ratio
from matchform.functions.hashing import fair_coin
from matchform.sources.schemas import LABEL, SERVE_COUNTS

ColumnPairs = Mapping[str, tuple[str, str]]
"""Maps a name to the SQL expressions for the winner's value and the loser's value."""


def pairs(*names: str) -> ColumnPairs:
    """Map each name to its ``winner_<name>`` and ``loser_<name>`` columns."""
    return {name: (f"winner_{name}", f"loser_{name}") for name in names}


def serve_pairs(**templates: str) -> ColumnPairs:
    """Build column pairs from serve-count SQL templates. ``{own}`` and ``{other}`` are the player/opponent prefixes."""
    return {
        name: (sql.format(own="w", other="l"), sql.format(own="l", other="w"))
        for name, sql in templates.items()
    }


PLAYER_ATTRIBUTES: ColumnPairs = {
    **pairs("id", "name", "rank", "age"),
    "height": ("winner_ht", "loser_ht"),
    **{count: (f"w_{count}", f"l_{count}") for count in SERVE_COUNTS},
}
SERVE_MEASURES = serve_pairs(
    serve_points="{own}_svpt",
    serve_won="{own}_1stwon + {own}_2ndwon",
    return_points="{other}_svpt",
    return_won="{other}_svpt - {other}_1stwon - {other}_2ndwon",
    first_serves_in="{own}_1stin",
    aces="{own}_ace",
)


def to_appearances(
    matches: DataFrame,
    shared_columns: Sequence[str],
    column_pairs: ColumnPairs | None = None,
) -> DataFrame:
    """Unpivot each match into one row per player, in a single scan.

    Each row has ``shared_columns``, ``won``, ``player_id``, ``opponent_id`` and the player's ``column_pairs`` values.
    """
    column_pairs = {
        "won": ("1", "0"),
        "player_id": ("winner_id", "loser_id"),
        "opponent_id": ("loser_id", "winner_id"),
        **(column_pairs or {}),
    }
    side_fields = (
        ", ".join(f"{exprs[side]} AS {name}" for name, exprs in column_pairs.items())
        for side in (0, 1)
    )
    return matches.selectExpr(
        *shared_columns, "inline(array(struct({}), struct({})))".format(*side_fields)
    )


def to_match_rows(
    appearances: DataFrame, features: Iterable[str], shared_columns: Sequence[str] = ()
) -> DataFrame:
    """Pivot to one row per match, with ``winner_<feature>`` and ``loser_<feature>``. Inverse of ``to_appearances``."""
    agg_exprs = [
        expr(f"max({name}) FILTER (WHERE won = {won}) AS {side}_{name}")
        for name in features
        for side, won in (("winner", 1), ("loser", 0))
    ]
    return appearances.groupBy("match_id", *shared_columns).agg(*agg_exprs)


def opponent_value(feature: str) -> Column:
    """Return the opponent's value of ``feature`` for the same match in an appearances table."""
    match_window = Window.partitionBy("match_id").orderBy("won")
    return coalesce(lead(feature).over(match_window), lag(feature).over(match_window))


def to_player_ab(
    matches: DataFrame,
    column_pairs: ColumnPairs = PLAYER_ATTRIBUTES,
    a_is_winner: Column | None = None,
) -> DataFrame:
    """Add the ``playera_*`` and ``playerb_*`` columns and a label indicating whether A won.

    Keeping the winner in the same columns would make the label constant, so player A is chosen by an unbiased hash of
    the match id unless ``a_is_winner`` is given. If present, ``game_diff`` is converted to A's perspective.
    """
    columns = {LABEL: expr("if(_a_won OR winner_id = loser_id, 1, 0)")}
    for name, (winner, loser) in column_pairs.items():
        columns[f"playera_{name}"] = expr(f"if(_a_won, {winner}, {loser})")
        columns[f"playerb_{name}"] = expr(f"if(_a_won, {loser}, {winner})")
    assigned = matches.withColumn(
        "_a_won", fair_coin("match_id") if a_is_winner is None else a_is_winner
    )
    ab_matches = assigned.withColumns(columns).drop("_a_won")
    if "game_diff" in ab_matches.columns:
        return ab_matches.withColumn(
            "game_diff", expr(f"if({LABEL} = 1, game_diff, -game_diff)")
        )
    return ab_matches


def to_winner_loser(
    ab_matches: DataFrame, shared_columns: Sequence[str], names: Iterable[str]
) -> DataFrame:
    """Invert ``to_player_ab``, returning ``shared_columns`` plus ``winner_<name>`` and ``loser_<name>``."""
    side_exprs = [
        f"if({LABEL} = {a_won}, playera_{name}, playerb_{name}) AS {side}_{name}"
        for name in names
        for side, a_won in (("winner", 1), ("loser", 0))
    ]
    return ab_matches.selectExpr(*shared_columns, *side_exprs)


def side_columns(names: Iterable[str]) -> list[str]:
    """Return all of player A's column names, followed by player B's."""
    names = list(names)
    return [f"{side}_{name}" for side in ("playera", "playerb") for name in names]


def with_side_differences(
    ab_matches: DataFrame, features: Iterable[str], prefix: str = ""
) -> DataFrame:
    """Add ``<prefix><feature>_diff``, player A's value minus player B's."""
    return ab_matches.withColumns(
        {
            f"{prefix}{name}_diff": expr(f"playera_{name} - playerb_{name}")
            for name in features
        }
    )


def with_points_share(ab_matches: DataFrame, decimals: int = 4) -> DataFrame:
    """Add player A's points won (serve plus return), total points played, and the fraction won by each player."""
    points_won = "playera_1stwon + playera_2ndwon + (playerb_svpt - playerb_1stwon - playerb_2ndwon)"
    points = {
        "playera_points_won": expr(points_won),
        "total_points": expr("playera_svpt + playerb_svpt"),
    }
    share = rounded_ratio("playera_points_won", "total_points", decimals)
    shares = {"playera_points_won_pct": share, "playerb_points_won_pct": 1.0 - share}
    return ab_matches.withColumns(points).withColumns(shares)
