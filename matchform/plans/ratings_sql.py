"""DuckDB SQL equivalents of the Elo rating jobs."""

from matchform.plans.matches_sql import MERGED_MATCHES, fill_value, select_valid_matches


def select_player_ratings(source: str) -> str:
    """Build SQL for pre- and post-match ratings, with one row per player in each valid match.

    Each step of the recursive CTE processes one match per pool.
    """
    return f"""(
WITH RECURSIVE numbered AS (
    SELECT pool_id, match_id, tourney_date, surface, [winner_id, loser_id] AS players,
        row_number() OVER (PARTITION BY pool_id ORDER BY tourney_date, match_num, match_id) AS step
    FROM ({select_valid_matches(source)})),
sides AS MATERIALIZED (
    SELECT *, dense_rank() OVER (PARTITION BY pool_id ORDER BY player_id) AS slot,
        dense_rank() OVER (PARTITION BY pool_id ORDER BY player_id, surface) AS surface_slot,
        row_number() OVER (PARTITION BY pool_id, player_id, surface ORDER BY step) AS surface_matches
    FROM (SELECT * EXCLUDE (players), unnest(players) AS player_id, unnest([1, 0]) AS won FROM numbered)),
steps AS MATERIALIZED (
    SELECT pool_id, step, w.slot AS w, l.slot AS l, w.surface_slot AS ws, l.surface_slot AS ls,
        w.surface_matches > 3 AS w_settled, l.surface_matches > 3 AS l_settled
    FROM sides w JOIN sides l USING (pool_id, step) WHERE w.won = 1 AND l.won = 0),
replay(pool_id, step, brought, overall, by_surface) AS (
    SELECT pool_id, 0::BIGINT, []::DOUBLE[], repeat([1500::DOUBLE], max(slot)), repeat([0::DOUBLE], max(surface_slot))
    FROM sides GROUP BY pool_id
    UNION ALL
    SELECT pool_id, step, [l_all, w_all, l_here, w_here],
        list_transform(overall, lambda r, i: CASE i WHEN w THEN r + gain WHEN l THEN r - gain ELSE r END),
        list_transform(by_surface,
            lambda r, i: CASE i WHEN ws THEN w_here + gain_here WHEN ls THEN l_here - gain_here ELSE r END)
    FROM (
        SELECT steps.*, overall, by_surface, overall[w] AS w_all, overall[l] AS l_all,
            if(w_settled, by_surface[ws], w_all) AS w_here, if(l_settled, by_surface[ls], l_all) AS l_here,
            32 * (1 - 1 / (1 + pow(10, (l_all - w_all) / 400))) AS gain,
            24 * (1 - 1 / (1 + pow(10, (l_here - w_here) / 400))) AS gain_here
        FROM replay JOIN steps ON steps.pool_id = replay.pool_id AND steps.step = replay.step + 1))
SELECT sides.*, brought[1 + won] AS global_elo, brought[3 + won] AS surface_elo,
    0.7 * surface_elo + 0.3 * global_elo AS combined_elo,
    overall[slot] AS global_after, by_surface[surface_slot] AS surface_after
FROM sides JOIN replay USING (pool_id, step))"""


def select_final_ratings(source: str) -> str:
    return f"""
SELECT pool_id, player_id, arg_max(global_after, step) AS rating, count(*) AS n_matches, max(tourney_date) AS last_date
FROM {select_player_ratings(source)} GROUP BY ALL"""


_RATED = select_player_ratings("raw_matches")

OVERALL_RATINGS = f"""
WITH rated AS MATERIALIZED {_RATED}
SELECT match_id, w.pool_id, w.player_id AS winner_id, l.player_id AS loser_id, w.global_elo AS winner_elo,
    l.global_elo AS loser_elo, 1 / (1 + pow(10, (loser_elo - winner_elo) / 400)) AS winner_expected
FROM rated w JOIN rated l USING (match_id) WHERE w.won = 1 AND l.won = 0"""

SURFACE_RATINGS = f"SELECT match_id, player_id, pool_id, surface, global_elo, surface_elo, combined_elo FROM {_RATED}"

YEAR_END_LEADERS = f"""
SELECT pool_id, match_year,
    (row_number() OVER (PARTITION BY pool_id, match_year ORDER BY round(rating, 6) DESC, player_id))::INT AS place,
    player_id, rating, n_matches
FROM (
    SELECT pool_id, year(tourney_date)::INT AS match_year, player_id, arg_max(global_after, step) AS rating,
        count(*) AS n_matches
    FROM {_RATED} GROUP BY ALL)
QUALIFY place <= 10"""

RATING_ACCURACY = f"""
WITH rated AS MATERIALIZED {_RATED},
leads AS (
    SELECT year(w.tourney_date)::INT AS match_year, w.surface, unnest(['global', 'surface', 'combined']) AS rating_kind,
        unnest([w.global_elo - l.global_elo, w.surface_elo - l.surface_elo, w.combined_elo - l.combined_elo]) AS lead
    FROM rated w JOIN rated l USING (match_id) WHERE w.won = 1 AND l.won = 0)
SELECT match_year, surface, rating_kind, count(*) AS n_matches,
    avg(if(abs(lead) < 1e-9, 0.5, (lead > 0)::DOUBLE)) AS accuracy,
    avg(pow(1 - 1 / (1 + pow(10, -lead / 400)), 2)) AS mean_squared_error
FROM leads GROUP BY ALL"""

STORED_SURFACE_RATINGS = f"""
SELECT pool_id, player_id, surface, count(*) AS surface_matches, arg_max(surface_after, step) AS stored_surface_elo,
    arg_max(arg_max(global_after, step), max(step)) OVER (PARTITION BY pool_id, player_id) AS global_elo
FROM {_RATED} GROUP BY pool_id, player_id, surface"""

RATINGS_BEFORE_AND_AFTER_FEED = f"""
SELECT pool_id, player_id, coalesce(b.rating, 1500) AS rating_before, coalesce(b.n_matches, 0) AS matches_before,
    coalesce(a.rating, 1500) AS rating_after, coalesce(a.n_matches, 0) AS matches_after
FROM ({select_final_ratings("raw_matches")}) b
    FULL JOIN ({select_final_ratings(f"({MERGED_MATCHES})")}) a USING (pool_id, player_id)"""

PAIRING_ODDS = f"""
WITH asked AS (
    SELECT pairing_id, pool_id, match_date, coalesce(surface, {fill_value("surface")}) AS surface,
        unnest([playera_id, playerb_id]) AS player_id, unnest(['a', 'b']) AS side
    FROM upcoming_matches WHERE match_date IS NOT NULL AND playera_id <> playerb_id),
brought AS (
    SELECT pairing_id, side, coalesce(arg_max(global_after, step), 1500) AS overall,
        if(count(*) FILTER (r.surface = asked.surface) >= 3,
            arg_max(surface_after, step) FILTER (r.surface = asked.surface), overall) AS here
    FROM asked LEFT JOIN {_RATED} r
        ON r.pool_id = asked.pool_id AND r.player_id = asked.player_id AND r.tourney_date < asked.match_date
    GROUP BY pairing_id, side)
SELECT pairing_id, max(0.7 * here + 0.3 * overall) FILTER (side = 'a') AS playera_elo,
    max(0.7 * here + 0.3 * overall) FILTER (side = 'b') AS playerb_elo,
    1 / (1 + pow(10, (playerb_elo - playera_elo) / 400)) AS playera_win_prob
FROM upcoming_matches LEFT JOIN brought USING (pairing_id) GROUP BY pairing_id"""
