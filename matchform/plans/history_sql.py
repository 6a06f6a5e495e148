"""DuckDB reference queries for the player history jobs, using plain windows partitioned by player."""

from matchform.plans.matches_sql import select_valid_matches


def dated_matches_sql(source: str) -> str:
    """Build SQL for valid matches with depth and pseudo-date. Each recursion step adds one match per tournament."""
    return f"""(
WITH RECURSIVE drawn AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY tourney_id ORDER BY tourney_date, match_num, match_id) AS step
    FROM ({select_valid_matches(source)})),
progress(tourney_id, step, depth, played) AS (
    SELECT DISTINCT tourney_id, 0::BIGINT, 0, []::STRUCT(player BIGINT, depth INT)[] FROM drawn
    UNION ALL
    SELECT tourney_id, step, own_depth, played || [(winner_id, own_depth), (loser_id, own_depth)]
    FROM (
        SELECT drawn.tourney_id, drawn.step, winner_id, loser_id, played,
            coalesce(list_max([p.depth + 1 FOR p IN played IF p.player IN (winner_id, loser_id)]), 0) AS own_depth
        FROM progress JOIN drawn ON drawn.tourney_id = progress.tourney_id AND drawn.step = progress.step + 1))
SELECT drawn.*, depth, tourney_date
    + depth * if(tourney_name IN ('Australian Open', 'Roland Garros', 'Wimbledon', 'US Open'), 2, 1) AS pseudo_date
FROM drawn JOIN progress USING (tourney_id, step))"""


def _appearances_sql(source: str) -> str:
    return f"""(
SELECT match_id, pseudo_date, match_num, tourney_id[:4] AS season, minutes, surface, round, tourney_level,
    unnest([1, 0]) AS won, unnest([winner_id, loser_id]) AS player_id, unnest([loser_id, winner_id]) AS opponent_id,
    unnest([
        {{served: w_svpt, held: w_1stwon + w_2ndwon, first_in: w_1stin, aces: w_ace,
            faced: l_svpt, broken: l_svpt - l_1stwon - l_2ndwon}},
        {{served: l_svpt, held: l_1stwon + l_2ndwon, first_in: l_1stin, aces: l_ace,
            faced: w_svpt, broken: w_svpt - w_1stwon - w_2ndwon}}]) AS points
FROM {dated_matches_sql(source)})"""


def _serve_rates_sql(weight: str = "i") -> str:
    """Build SQL for weighted serve rates over ``recent``, a list of matches ordered oldest first."""

    def weighted_rate(numerator: str, denominator: str, default: float) -> str:
        num_sql, denom_sql = (
            f"list_sum(list_transform(recent, lambda m, i: ({weight}) * m.{f}))"
            for f in (numerator, denominator)
        )
        return f"if({denom_sql} > 0, {num_sql} / {denom_sql}, {default})"

    return f"""{weighted_rate("held", "served", 0.5)} AS serve_rate, {weighted_rate("broken", "faced", 0.5)} AS return_rate,
        {weighted_rate("first_in", "served", 0.65)} AS first_serve_pct, {weighted_rate("aces", "served", 0.05)} AS ace_pct"""


def player_history_sql(source: str, weight: str = "i") -> str:
    """Build SQL for every appearance with the player's pre-match history features."""
    return f"""(
WITH appearances AS MATERIALIZED {_appearances_sql(source)},
looked_back AS (
    SELECT *, pseudo_date - lag(pseudo_date) OVER career AS days_off,
        if(days_off BETWEEN 1 AND 3, lag(minutes) OVER career, 0) AS last_minutes,
        coalesce(days_off > 60, TRUE)::INT AS rusty,
        coalesce(sum(minutes) OVER (PARTITION BY player_id ORDER BY pseudo_date
            RANGE BETWEEN INTERVAL 10 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING), 0) AS fatigue_10d,
        (SELECT coalesce(sum(e.minutes), 0) FROM appearances e WHERE e.player_id = a.player_id
            AND year(e.pseudo_date)::VARCHAR = a.season AND e.pseudo_date < a.pseudo_date) AS year_fatigue,
        list(points) OVER (career ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS recent,
        (count(*) OVER rivalry)::INT AS meetings, coalesce(sum(won) OVER rivalry, 0)::INT AS wins,
        coalesce(bool_or(won = 1 AND round = 'F' AND tourney_level = 'G')
            OVER (career ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), FALSE)::INT AS grand_slam
    FROM appearances a
    WINDOW career AS (PARTITION BY player_id ORDER BY pseudo_date, match_num, match_id),
        rivalry AS (PARTITION BY player_id, opponent_id ORDER BY pseudo_date, match_num, match_id
            ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING)),
with_rates AS MATERIALIZED (SELECT *, {_serve_rates_sql(weight)} FROM looked_back)
SELECT own.*, own.serve_rate - other.return_rate AS service_advantage,
    own.grand_slam - other.grand_slam AS grand_slam_diff, other.fatigue_10d AS opponent_fatigue
FROM with_rates own JOIN with_rates other ON other.match_id = own.match_id AND other.won <> own.won)"""


_PLAYER_HISTORY = player_history_sql("raw_matches")

MATCH_PSEUDO_DATES = f"SELECT match_id, tourney_id, depth, pseudo_date FROM {dated_matches_sql('raw_matches')}"
RECENT_WORKLOAD = f"SELECT match_id, player_id, pseudo_date, last_minutes, fatigue_10d, rusty FROM {_PLAYER_HISTORY}"
SEASON_WORKLOAD = f"SELECT match_id, player_id, pseudo_date, season, year_fatigue FROM {_PLAYER_HISTORY}"
SERVE_FORM = f"SELECT match_id, player_id, service_advantage, first_serve_pct, ace_pct FROM {_PLAYER_HISTORY}"
SERVE_FORM_OLDEST_FIRST = f"""
SELECT match_id, player_id, service_advantage, first_serve_pct FROM {player_history_sql("raw_matches", "len(recent) + 1 - i")}"""
MAJOR_CHAMPIONS = (
    f"SELECT match_id, player_id, grand_slam, grand_slam_diff FROM {_PLAYER_HISTORY}"
)
HEAD_TO_HEAD_RECORDS = f"""
SELECT match_id, player_id, opponent_id, meetings, wins, (wins + 1) / (meetings + 2) AS h2h_win_pct FROM {_PLAYER_HISTORY}"""

BUSIER_PLAYER_WIN_RATE = f"""
SELECT surface, count(*) AS n_matches, count(*) FILTER (fatigue_10d <> opponent_fatigue) AS n_unequal,
    count(*) FILTER (fatigue_10d > opponent_fatigue) AS busier_wins,
    busier_wins / nullif(n_unequal, 0) AS busier_win_rate
FROM {_PLAYER_HISTORY} WHERE won = 1 GROUP BY surface"""

PAIRING_FORM = f"""
WITH asked AS (
    SELECT pairing_id, match_date, unnest(['a', 'b']) AS side, unnest([playera_id, playerb_id]) AS player,
        unnest([playerb_id, playera_id]) AS opponent
    FROM upcoming_matches WHERE match_date IS NOT NULL AND playera_id <> playerb_id),
known AS (
    SELECT pairing_id, side, coalesce(sum(minutes) FILTER (match_date - pseudo_date <= 10), 0) AS fatigue,
        coalesce(min(match_date - pseudo_date) > 60, TRUE)::INT AS rusty,
        list_reverse((list(points ORDER BY (pseudo_date, match_num, match_id) DESC) FILTER (won >= 0))[:5]) AS recent,
        (list(won ORDER BY (pseudo_date, match_num, match_id) DESC) FILTER (opponent_id = opponent))[:10] AS met
    FROM asked LEFT JOIN {_appearances_sql("raw_matches")} ON player_id = player AND pseudo_date < match_date
    GROUP BY pairing_id, side),
form AS MATERIALIZED (SELECT *, {_serve_rates_sql()}, coalesce((list_sum(met) + 1) / (len(met) + 2), 0.5) AS h2h FROM known)
SELECT u.pairing_id, a.fatigue - b.fatigue AS fatigue_10d_diff, a.rusty - b.rusty AS rusty_diff,
    (a.serve_rate - b.return_rate) - (b.serve_rate - a.return_rate) AS service_advantage_diff,
    a.ace_pct - b.ace_pct AS ace_pct_diff, a.h2h - b.h2h AS h2h_diff
FROM upcoming_matches u
    LEFT JOIN form a ON a.pairing_id = u.pairing_id AND a.side = 'a'
    LEFT JOIN form b ON b.pairing_id = u.pairing_id AND b.side = 'b'"""
