"""DuckDB SQL equivalent of the favourite features job, using plain window functions partitioned by player."""

from matchform.plans.history_sql import dated_matches_sql
from matchform.plans.matches_sql import select_parsed_scores

_SIDES = ", ".join(
    f"unnest([winner_{name}, loser_{name}]) AS {name}"
    for name in ("id", "rank", "ht", "age", "hand")
)

FAVOURITES = f"""
WITH sides AS (
    SELECT match_id, pseudo_date, match_num, surface, best_of, game_diff, unnest([1, 0]) AS won, {_SIDES},
        unnest([loser_id, winner_id]) AS opponent
    FROM ({select_parsed_scores(dated_matches_sql("raw_matches"))})),
known AS MATERIALIZED (
    SELECT *, coalesce(avg(won) OVER career, 0.5) AS on_surface,
        (coalesce(sum(won) OVER rivalry, 0) + 1) / (count(*) OVER rivalry + 2) AS h2h_win_pct,
        if(hand = 'L', 1, 0) AS is_left
    FROM sides
    WINDOW career AS (PARTITION BY id, surface ORDER BY pseudo_date, match_num, match_id
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
        rivalry AS (PARTITION BY id, opponent ORDER BY pseudo_date, match_num, match_id
            ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING))
SELECT match_id, f.pseudo_date, f.match_num, f.id AS favourite_id, u.id AS underdog_id, f.rank - u.rank AS rank_diff,
    f.ht - u.ht AS height_diff, f.age - u.age AS age_diff, f.on_surface AS favourite_surface_win_pct,
    u.on_surface AS underdog_surface_win_pct, f.h2h_win_pct, f.is_left AS favourite_left, u.is_left AS underdog_left,
    if(f.best_of = 5, 1, 0) AS best_of_5, f.won AS favourite_won, f.game_diff * (2 * f.won - 1) AS game_margin
FROM known f JOIN known u USING (match_id)
WHERE f.rank < u.rank OR (coalesce(f.rank = u.rank, TRUE) AND f.id < u.id)"""
