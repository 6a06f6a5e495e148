"""DuckDB reference queries for the preprocessing jobs that do not require matrix algebra."""

from matchform.sources.schemas import CATEGORIES, NUMERIC_FEATURES, TARGETS


def _format_per_feature(template: str, separator: str = ", ") -> str:
    return separator.join(template.format(name) for name in NUMERIC_FEATURES)


_SPLIT = f"""(
SELECT *, row_number() OVER (ORDER BY pseudo_date, match_num, match_id) - 1 AS row_pos, count(*) OVER () AS n,
    least(3000, n // 10) AS n_warmup,
    CASE WHEN row_pos < n_warmup THEN 'warmup' WHEN row_pos < n_warmup + (n - n_warmup) * 4 // 5 THEN 'train'
        ELSE 'test' END AS split
FROM feature_rows WHERE pseudo_date IS NOT NULL AND {_format_per_feature("{} IS NOT NULL", " AND ")})"""

_CLIPPED = f"""(
SELECT * REPLACE ({_format_per_feature(
    "least(greatest({0}, {0}_q[1] - 1.5 * ({0}_q[2] - {0}_q[1])), {0}_q[2] + 1.5 * ({0}_q[2] - {0}_q[1])) AS {0}"
)})
FROM (SELECT *, {_format_per_feature("quantile_cont({0}, [0.25, 0.75]) OVER () AS {0}_q")}
    FROM {_SPLIT} WHERE split <> 'warmup'))"""

MODEL_TABLE = """(
SELECT *, if(row_number() OVER (ORDER BY pseudo_date NULLS LAST, match_num, match_id) <= count(*) OVER () * 4 // 5,
    'train', 'test') AS split
FROM reduced_rows)"""
TRAINING_ROWS = f"(FROM {MODEL_TABLE} WHERE split = 'train')"

NUMBERED_SPLIT = f"SELECT match_id, pseudo_date, row_pos, split FROM {_SPLIT}"
CLIPPED_FEATURES = f"SELECT match_id, {', '.join([*NUMERIC_FEATURES, *CATEGORIES, *TARGETS])} FROM {_CLIPPED}"

STANDARDIZED_FEATURES = f"""
SELECT match_id, split, {_format_per_feature(
    "({0} - avg({0}) FILTER (split = 'train') OVER ())"
    " / coalesce(nullif(stddev_pop({0}) FILTER (split = 'train') OVER (), 0), 1) AS {0}"
)}
FROM {_CLIPPED}"""

FEATURE_COVARIANCES = f"""
WITH cells AS MATERIALIZED (
    SELECT match_id, unnest([{_format_per_feature("'{}'")}]) AS feature, unnest([{_format_per_feature("{}")}]) AS x
    FROM ({STANDARDIZED_FEATURES}) WHERE split = 'train')
SELECT i.feature AS feature_i, j.feature AS feature_j, covar_samp(i.x, j.x) AS covariance,
    covariance / nullif(stddev_samp(i.x) * stddev_samp(j.x), 0) AS correlation
FROM cells i JOIN cells j USING (match_id) GROUP BY i.feature, j.feature"""

CATEGORY_INDICATORS = f"""
WITH cells AS (
    SELECT match_id, split, unnest(['rusty_diff', 'best_of']) AS category,
        unnest([rusty_diff, best_of])::BIGINT AS value
    FROM {_SPLIT} WHERE split <> 'warmup'),
learned AS (
    SELECT category, value FROM cells WHERE split = 'train' AND value IS NOT NULL GROUP BY category, value
    QUALIFY value > min(value) OVER (PARTITION BY category))
SELECT match_id, category || '_' || learned.value AS indicator, split, if(cells.value = learned.value, 1, 0) AS flag
FROM cells JOIN learned USING (category)"""

MODEL_TABLE_AFTER_CSV = f"""
SELECT * REPLACE (nullif(playera_name, '') AS playera_name, nullif(playerb_name, '') AS playerb_name)
FROM {MODEL_TABLE}"""
