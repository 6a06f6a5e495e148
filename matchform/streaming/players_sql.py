"""DuckDB reference queries for the output of the per-player streams once all matches are processed."""

from matchform.plans.matches_sql import PARSED_DATE, parse_decimal
from matchform.plans.ratings_sql import select_final_ratings
from matchform.sources.schemas import SERVE_COLUMNS

_APPEARANCES = f"""(
SELECT * REPLACE ({PARSED_DATE} AS tourney_date), unnest([winner_id, loser_id]) AS player_id, unnest([1, 0]) AS won
FROM raw_matches WHERE {PARSED_DATE} IS NOT NULL AND winner_id <> loser_id)"""

CURRENT_RATINGS = select_final_ratings("raw_matches")

DAILY_WORKLOAD = f"""
SELECT *, coalesce(sum(day_minutes) OVER (PARTITION BY player_id ORDER BY tourney_date
    RANGE BETWEEN INTERVAL 10 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING), 0) AS minutes_10d
FROM (
    SELECT player_id, tourney_date, count(*) AS n_matches, coalesce(sum({parse_decimal("minutes")}), 0) AS day_minutes
    FROM {_APPEARANCES} GROUP BY ALL)"""

ACTIVITY_SESSIONS = f"""
WITH gaps AS (
    SELECT *, tourney_date - lag(tourney_date) OVER (PARTITION BY player_id ORDER BY tourney_date) AS days_off
    FROM {_APPEARANCES}),
spells AS (
    SELECT *, count(*) FILTER (days_off > 60) OVER (PARTITION BY player_id ORDER BY tourney_date) AS spell FROM gaps)
SELECT player_id, min(tourney_date) AS first_date, max(tourney_date) AS last_date, count(*) AS n_matches,
    sum(won)::BIGINT AS n_wins
FROM spells GROUP BY player_id, spell"""


def _rate(numerator: str, denominator: str, default: float) -> str:
    numerator_sum, denominator_sum = (
        f"sum(weight * if(won = 1, {template.format(own='w', other='l')}, {template.format(own='l', other='w')}))"
        for template in (numerator, denominator)
    )
    return f"if({denominator_sum} > 0, {numerator_sum} / {denominator_sum}, {default})"


CURRENT_SERVE_FORM = f"""
WITH recent AS (
    SELECT *, row_number() OVER (PARTITION BY player_id ORDER BY (tourney_date, match_num, match_id) DESC) AS age,
        least(count(*) OVER (PARTITION BY player_id), 5) + 1 - age AS weight
    FROM {_APPEARANCES} WHERE {" AND ".join(f"{name} IS NOT NULL" for name in SERVE_COLUMNS)} QUALIFY age <= 5)
SELECT player_id, count(*)::INT AS n_recent,
    {_rate("{own}_1stwon::BIGINT + {own}_2ndwon", "{own}_svpt", 0.5)} AS serve_win_pct,
    {_rate("{other}_svpt::BIGINT - {other}_1stwon - {other}_2ndwon", "{other}_svpt", 0.5)} AS return_win_pct,
    {_rate("{own}_1stin", "{own}_svpt", 0.65)} AS first_serve_pct, {_rate("{own}_ace", "{own}_svpt", 0.05)} AS ace_pct
FROM recent GROUP BY player_id"""
