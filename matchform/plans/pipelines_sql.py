"""DuckDB reference query for the sparse one-hot encoding of players and tournaments."""

from matchform.plans.history_sql import dated_matches_sql
from matchform.plans.matches_sql import ORIENTED_MATCHES

ACTIVE_INDICATORS = f"""
WITH matches AS MATERIALIZED (
    SELECT match_id, playera_id, playerb_id, dated.tourney_name,
        if(row_number() OVER (ORDER BY pseudo_date, dated.match_num, match_id) <= count(*) OVER () * 4 // 5,
            'train', 'test') AS split
    FROM {dated_matches_sql("raw_matches")} dated JOIN ({ORIENTED_MATCHES}) USING (match_id)),
cells AS MATERIALIZED (
    SELECT match_id, split, unnest([0, 1, 2]) AS place, unnest([playera_id, playerb_id, 0]) AS id,
        unnest(['', '', tourney_name]) AS name
    FROM matches),
vocabulary AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY place, id, name) - 1 AS number
    FROM (
        SELECT place, id, name FROM cells WHERE split = 'train' AND name IS NOT NULL GROUP BY place, id, name
        QUALIFY row_number() OVER (PARTITION BY place ORDER BY id, name) > 1))
SELECT match_id, split, (SELECT count(*) FROM vocabulary) AS n_indicators,
    coalesce(list(number ORDER BY number) FILTER (number IS NOT NULL), []) AS active
FROM cells LEFT JOIN vocabulary USING (place, id, name) GROUP BY match_id, split"""
