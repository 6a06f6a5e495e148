"""DuckDB reference queries for the match-level jobs."""

from matchform.sources.schemas import RAW_MATCHES, SERVE_COLUMNS, SERVE_COUNTS

_SIDES = ("winner", "loser")
_MATCH_COLUMNS = ", ".join(RAW_MATCHES.columns)

PARSED_DATE = """CASE WHEN regexp_full_match(tourney_date, '[0-9]{8}') AND tourney_date >= '0001'
    THEN try_strptime(tourney_date, '%Y%m%d')::DATE END"""


def parse_decimal(column: str) -> str:
    return rf"CASE WHEN regexp_full_match({column}, ' *[+-]?[0-9]+(\.[0-9]+)? *') THEN trim({column})::DOUBLE END"


def _extract_digits(column: str) -> str:
    return f"TRY_CAST(regexp_extract(regexp_replace({column}, '[,/]', '', 'g'), '[0-9]+') AS DOUBLE)"


_FILL_RULES = {
    **{f"{side}_rank": ("max", parse_decimal(f"{side}_rank")) for side in _SIDES},
    "minutes": ("median", parse_decimal("minutes")),
    **{f"{side}_ht": ("median", _extract_digits(f"{side}_ht")) for side in _SIDES},
    **{
        f"{side}_age": ("median", f"if(isfinite({side}_age), {side}_age, NULL)")
        for side in _SIDES
    },
    **{name: ("median", f"{name}::DOUBLE") for name in SERVE_COLUMNS},
    "surface": ("mode", "surface"),
    "round": ("mode", "round"),
    **{
        f"{side}_hand": ("mode", f"if({side}_hand IN ('R', 'L'), {side}_hand, NULL)")
        for side in _SIDES
    },
}


def fill_value(column: str) -> str:
    statistic, parse_expr = _FILL_RULES[column]
    if statistic == "mode":
        return f"(SELECT {column} FROM raw_matches WHERE {column} IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)"
    return f"(SELECT {statistic}({parse_expr}) FROM raw_matches)"


def _clean_column(column: str) -> str:
    if column in _FILL_RULES:
        imputed_expr = f"coalesce({_FILL_RULES[column][1]}, {fill_value(column)})"
        return f"trunc({imputed_expr})" if column.endswith("_ht") else imputed_expr
    if column.endswith(("_seed", "_entry", "_rank_points")):
        return f"coalesce({column}, 'N/A')"
    return PARSED_DATE if column == "tourney_date" else column


def select_cleaned_matches(source: str) -> str:
    """Build SQL that cleans ``source``, imputing missing values with statistics from ``raw_matches``."""
    return f"SELECT {', '.join(f'{_clean_column(name)} AS {name}' for name in RAW_MATCHES.columns)} FROM {source}"


def select_valid_matches(source: str) -> str:
    return f"FROM ({select_cleaned_matches(source)}) WHERE tourney_date IS NOT NULL AND winner_id <> loser_id"


def select_parsed_scores(source: str) -> str:
    whitespace = r"[\pZ\t\n\x0B\f\r\x85]"
    return rf"""
SELECT *, CASE WHEN clean_score <> '' THEN coalesce(list_sum([
        split_part(token, '-', 1)::BIGINT - split_part(token, '-', 2)::BIGINT
        FOR token IN regexp_split_to_array(clean_score, '{whitespace}+')
        IF regexp_full_match(token, '[0-9]{{1,9}}-[0-9]{{1,9}}')]), 0)::BIGINT END AS game_diff
FROM (
    SELECT *, regexp_replace(regexp_replace(regexp_replace(upper(coalesce(score, '')), '\([^)]*\)', '', 'g'),
        '[A-Z]', '', 'g'), '^{whitespace}+|{whitespace}+$', '', 'g') AS clean_score
    FROM {source})"""


def select_oriented_matches(source: str) -> str:
    attributes = {
        name: (f"winner_{name}", f"loser_{name}")
        for name in ("id", "name", "rank", "age")
    }
    attributes |= {"height": ("winner_ht", "loser_ht")} | {
        name: (f"w_{name}", f"l_{name}") for name in SERVE_COUNTS
    }
    side_a = ", ".join(
        f"if(heads, {winner_col}, {loser_col}) AS playera_{name}"
        for name, (winner_col, loser_col) in attributes.items()
    )
    side_b = ", ".join(
        f"if(heads, {loser_col}, {winner_col}) AS playerb_{name}"
        for name, (winner_col, loser_col) in attributes.items()
    )
    return f"""
SELECT match_id, pool_id, tourney_id, tourney_name, tourney_date, tourney_level, best_of, round, surface, match_num,
    minutes, clean_score, {side_a}, {side_b}, if(heads OR winner_id = loser_id, 1, 0) AS log_target,
    game_diff * (2 * log_target - 1) AS game_diff
FROM (
    SELECT *, md5('42:' || match_id)[8] IN ('0', '2', '4', '6', '8', 'a', 'c', 'e') AS heads
    FROM ({select_parsed_scores(f"({select_cleaned_matches(source)})")}))"""


def with_points(source: str) -> str:
    """Build SQL that adds points shares. Counts are multiples of 0.5, so doubling gives integers for exact rounding."""
    return f"""
SELECT * EXCLUDE (scaled, divisor, units, sign), 1 - playera_points_won_pct AS playerb_points_won_pct
FROM (
    SELECT *,
        playera_1stwon + playera_2ndwon + playerb_svpt - playerb_1stwon - playerb_2ndwon AS playera_points_won,
        playera_svpt + playerb_svpt AS total_points,
        sign(playera_points_won) * sign(total_points) AS sign,
        abs(playera_points_won * 20000)::BIGINT AS scaled,
        nullif(abs(total_points * 2)::BIGINT, 0) AS divisor,
        scaled // divisor AS units,
        sign * (units + ((scaled - units * divisor) * 2 + (units & 1) > divisor)::INT) / 1e4 AS playera_points_won_pct
    FROM ({select_oriented_matches(source)}))"""


CLEANED_MATCHES = select_cleaned_matches("raw_matches")
PARSED_SCORES = f"SELECT match_id, clean_score, game_diff FROM ({select_parsed_scores('raw_matches')})"
ORIENTED_MATCHES = select_oriented_matches("raw_matches")
POINTS_SHARES = f"""
SELECT match_id, playera_points_won, total_points, playera_points_won_pct, playerb_points_won_pct
FROM ({with_points("raw_matches")})"""

FILL_VALUES = " UNION ALL ".join(f"""
SELECT '{name}' AS column_name, '{statistic}' AS fill_rule, count(*) - count({name}) AS n_null,
    count({name}) - count({parse_expr}) AS n_unreadable,
    {"NULL" if statistic == "mode" else fill_value(name)}::DOUBLE AS fill_number,
    {fill_value(name) if statistic == "mode" else "NULL"}::VARCHAR AS fill_text
FROM raw_matches""" for name, (statistic, parse_expr) in _FILL_RULES.items())

APPEARANCES = " UNION ALL ".join(
    f"""
SELECT match_id, {won} AS won, pool_id, {player}_id AS player_id, {opponent}_id AS opponent_id, tourney_id[:4] AS season,
    {PARSED_DATE} AS tourney_date, coalesce(nullif({player}_hand, 'N'), 'U') AS hand,
    {player[0]}_svpt::BIGINT AS serve_points, {player[0]}_1stwon::BIGINT + {player[0]}_2ndwon AS serve_won,
    {opponent[0]}_svpt::BIGINT AS return_points, return_points - {opponent[0]}_1stwon - {opponent[0]}_2ndwon AS return_won
FROM raw_matches"""
    for won, player, opponent in ((1, "winner", "loser"), (0, "loser", "winner"))
)

DISTANCES_FROM_PRIME = f"""
SELECT *, abs(age - avg(age) OVER ()) AS prime_age, abs(height - avg(height) OVER ()) AS prime_height
FROM (
    SELECT match_id, unnest([1, 0]) AS won, unnest([winner_age, loser_age]) AS age,
        unnest([winner_ht, loser_ht]) AS height
    FROM ({CLEANED_MATCHES}))"""

_INVALID_COUNTS_CONDITION = " OR ".join(
    [f"{name} < 0" for name in SERVE_COLUMNS]
    + [
        f"{s}_1stwon > {s}_1stin OR {s}_1stin > {s}_svpt OR {s}_2ndwon > {s}_svpt::BIGINT - {s}_1stin"
        for s in "wl"
    ]
)
MATCH_QUALITY_ISSUES = " UNION ALL ".join(
    f"SELECT match_id, '{issue}' AS problem, pool_id, tourney_id FROM raw_matches {condition}"
    for issue, condition in {
        "bad_date": f"WHERE {PARSED_DATE} IS NULL",
        "missing_player": "WHERE winner_id IS NULL OR loser_id IS NULL",
        "self_match": "WHERE winner_id = loser_id",
        "repeated_result": "QUALIFY row_number() OVER (PARTITION BY tourney_id, match_num ORDER BY match_id) > 1",
        "no_points": "WHERE w_svpt::BIGINT + l_svpt = 0",
        "bad_serve_counts": f"WHERE {_INVALID_COUNTS_CONDITION}",
    }.items()
)

LATEST_DELIVERIES = """
FROM result_feed QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY sent_at DESC, delivery_id DESC) = 1"""
MERGED_MATCHES = f"""
SELECT {_MATCH_COLUMNS}, 'kept' AS origin FROM raw_matches WHERE match_id NOT IN (SELECT match_id FROM result_feed)
UNION ALL
SELECT {_MATCH_COLUMNS}, if(match_id IN (SELECT match_id FROM raw_matches), 'updated', 'inserted')
FROM ({LATEST_DELIVERIES}) WHERE NOT withdrawn"""


def _parse_csv_field(position: int, dtype: str) -> str:
    field_expr = f"fields[{position}]"
    if dtype == "string":
        return f"if({field_expr} IN ('', 'NA', 'N/A', 'n/a', '#N/A', 'NULL', 'null', 'NaN', 'nan', 'None'), NULL, {field_expr})"
    number_pattern = (
        r"([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
        if dtype == "double"
        else "[0-9]+"
    )
    return f"if(regexp_full_match({field_expr}, ' *[+-]?{number_pattern} *'), TRY_CAST({field_expr} AS {dtype}), NULL)"


PARSED_CSV_LINES = rf"""
WITH lines AS (SELECT line_id, file_name, regexp_replace(line, '\r$', '') AS line FROM match_csv_lines),
split AS (
    SELECT *, [
        if(field LIKE '"%', replace(regexp_replace(field, '^"((?:[^"]|"")*)"', '\1'), '""', '"'), field)
        FOR field IN regexp_extract_all(line || ',', '((?:[^",]|"[^"]*")*),', 1)] AS found
    FROM lines WHERE line <> '' AND NOT starts_with(line, 'match_id,')),
checked AS (
    SELECT *, if(len(found) = 48 AND regexp_full_match(line, '([^"]|"[^"]*")*'), found, NULL) AS fields FROM split)
SELECT line_id, file_name, if(fields IS NULL, 'rejected', 'ok') AS status,
    {", ".join(f"{_parse_csv_field(position, dtype)} AS {name}" for position, (name, dtype) in enumerate(RAW_MATCHES.columns.items(), 1))}
FROM checked"""

_FIELD_PATTERN = '"(?:[^"]|"")*"(?:[^",][^,]*)?|[^",][^,]*|'
INFERRED_COLUMN_TYPES = rf"""
WITH lines AS (SELECT * REPLACE (regexp_replace(line, '\r$', '') AS line) FROM match_csv_lines),
split AS MATERIALIZED (
    SELECT *, CASE WHEN regexp_full_match(line || ',', '(?:(?:{_FIELD_PATTERN}),)*') THEN [
        if(field LIKE '"%', replace(regexp_replace(field, '^"((?:[^"]|"")*)"', '\1'), '""', '"'), field)
        FOR field IN regexp_extract_all(line || ',', '({_FIELD_PATTERN}),', 1)] END AS fields
    FROM lines),
headers AS MATERIALIZED (
    SELECT file_name, line AS header, fields AS names
    FROM (FROM split QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY line_no, line_id) = 1)
    WHERE len(list_distinct(fields)) = len(fields) AND NOT list_contains(fields, '')),
cells AS (
    SELECT unnest(names) AS column_name, unnest(fields) AS field FROM split JOIN headers USING (file_name)
    WHERE line NOT IN ('', header) AND len(fields) = len(names)
    UNION ALL SELECT unnest(names), NULL FROM headers),
read AS (
    SELECT *, if(field IN ('', 'NA', 'N/A', 'n/a', '#N/A', 'NULL', 'null', 'NaN', 'nan', 'None'), NULL, field) AS text,
        if(regexp_full_match(text, ' *[+-]?[0-9]+ *'), TRY_CAST(text AS BIGINT), NULL) AS whole,
        if(regexp_full_match(text, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *'), text, NULL)::DOUBLE AS x
    FROM cells)
SELECT column_name,
    CASE WHEN count(text) = 0 THEN 'double' WHEN count(whole) = count(text) THEN 'bigint'
        WHEN count(x) = count(text) THEN 'double' WHEN bool_and(lower(text) IN ('true', 'false')) THEN 'boolean'
        ELSE 'string' END AS inferred_type,
    count(text) AS n_values, count(field) - n_values AS n_missing, n_values - count(x) AS n_non_numeric,
    if(n_non_numeric = 0, min(x), NULL) AS min_value, if(n_non_numeric = 0, max(x), NULL) AS max_value
FROM read GROUP BY column_name"""
