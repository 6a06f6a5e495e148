"""DuckDB reference SQL for the feature table before and after merging the feed."""

from matchform.plans.history_sql import player_history_sql
from matchform.plans.matches_sql import (
    DISTANCES_FROM_PRIME,
    MERGED_MATCHES,
    with_points,
)
from matchform.plans.ratings_sql import select_player_ratings
from matchform.sources.schemas import CATEGORIES, NUMERIC_FEATURES, TARGETS

_PER_SIDE_FEATURES = {
    **{
        name: f"rated_{{side}}.{name}"
        for name in ("global_elo", "surface_elo", "combined_elo")
    },
    **{
        name: f"past_{{side}}.{name}::DOUBLE"
        for name in ("last_minutes", "fatigue_10d", "year_fatigue", "rusty")
    },
    **{
        name: f"past_{{side}}.{name}"
        for name in ("service_advantage", "first_serve_pct", "ace_pct")
    },
    **{
        f"prime_{name}": f"abs(player{{side}}_{name} - (SELECT {name} FROM means))"
        for name in ("age", "height")
    },
}


def _features_sql(source: str) -> str:
    side_cols = ", ".join(
        f"{sql.format(side=s)} AS player{s}_{name}"
        for s in "ab"
        for name, sql in _PER_SIDE_FEATURES.items()
    )
    diff_cols = ", ".join(
        f"playera_{name} - playerb_{name} AS {name}_diff" for name in _PER_SIDE_FEATURES
    )
    joins = " ".join(
        f"LEFT JOIN {table} {table}_{s} ON {table}_{s}.match_id = m.match_id AND {table}_{s}.player_id = player{s}_id"
        for table in ("rated", "past")
        for s in "ab"
    )
    return f"""
WITH rated AS MATERIALIZED {select_player_ratings(source)}, past AS MATERIALIZED {player_history_sql(source)},
means AS MATERIALIZED (SELECT avg(age) AS age, avg(height) AS height FROM ({DISTANCES_FROM_PRIME}))
SELECT *, {diff_cols}, playera_age - playerb_age AS raw_age_diff, playera_height - playerb_height AS raw_height_diff
FROM (SELECT m.*, past_a.pseudo_date, {side_cols} FROM ({with_points(source)}) m {joins})"""


MATCH_FEATURES = _features_sql("raw_matches")
MATCH_FEATURES_AFTER_FEED = f"""
SELECT match_id, playera_id, playerb_id, pseudo_date, match_num, {", ".join([*NUMERIC_FEATURES, *CATEGORIES, *TARGETS])}
FROM ({_features_sql(f"({MERGED_MATCHES})")})"""
