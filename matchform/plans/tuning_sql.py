"""DuckDB SQL equivalents of the stratified fold assignment and the naive Bayes grid search."""

from matchform.plans.preparation_sql import TRAINING_ROWS
from matchform.sources.schemas import MODEL_FEATURES

_ROWS_WITH_FOLDS = f"""(
SELECT *, mod(row_number() OVER (PARTITION BY log_target ORDER BY md5('42:' || match_id), match_id) - 1, 5)::INT AS fold
FROM {TRAINING_ROWS})"""


def unpivot_features(source: str) -> str:
    unnest_exprs = f"unnest({list(MODEL_FEATURES)}) AS feature, unnest([{', '.join(MODEL_FEATURES)}]) AS x"
    return f"(SELECT *, {unnest_exprs} FROM {source})"


NAIVE_BAYES_PARAMETERS = """
    ln(count(*) FILTER (log_target = 1) / count(*) FILTER (log_target = 0)) AS prior, var_pop(x) AS spread,
    avg(x) FILTER (log_target = 0) AS mean0, var_pop(x) FILTER (log_target = 0) AS variance0,
    avg(x) FILTER (log_target = 1) AS mean1, var_pop(x) FILTER (log_target = 1) AS variance1"""
NAIVE_BAYES_LOG_ODDS = """max(prior) + sum(
    ln((variance0 + smoothing * widest) / (variance1 + smoothing * widest))
    + pow(x - mean0, 2) / (variance0 + smoothing * widest)
    - pow(x - mean1, 2) / (variance1 + smoothing * widest)) / 2"""

STRATIFIED_FOLDS = f"SELECT match_id, log_target, fold FROM {_ROWS_WITH_FOLDS}"

SMOOTHING_ACCURACY = f"""
WITH cells AS MATERIALIZED {unpivot_features(_ROWS_WITH_FOLDS)},
fits AS (
    SELECT *, max(spread) OVER (PARTITION BY fold) AS widest
    FROM (
        SELECT held_out AS fold, feature, {NAIVE_BAYES_PARAMETERS}
        FROM (SELECT *, unnest(range(5)) AS held_out FROM cells) WHERE fold <> held_out GROUP BY held_out, feature)),
candidates AS (
    SELECT *, pow(10, -9 * candidate_no / 99) AS smoothing
    FROM (SELECT *, unnest(range(100))::INT AS candidate_no FROM fits)),
calls AS (
    SELECT candidate_no, smoothing, fold, ({NAIVE_BAYES_LOG_ODDS} > 0)::INT = log_target AS is_right
    FROM cells JOIN candidates USING (fold, feature) GROUP BY candidate_no, smoothing, fold, match_id, log_target),
scores AS (
    SELECT candidate_no, smoothing, avg(accuracy) AS cv_accuracy, max(avg(accuracy)) OVER () AS highest
    FROM (SELECT candidate_no, smoothing, fold, avg(is_right::INT) AS accuracy FROM calls GROUP BY ALL)
    GROUP BY candidate_no, smoothing)
SELECT candidate_no, smoothing, cv_accuracy,
    candidate_no = min(candidate_no) FILTER (cv_accuracy >= highest - 1e-12) OVER () AS is_best
FROM scores"""
