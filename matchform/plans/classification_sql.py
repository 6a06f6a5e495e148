"""DuckDB reference SQL for the tuned naive Bayes predictions."""

from matchform.plans.preparation_sql import MODEL_TABLE
from matchform.plans.tuning_sql import (
    NAIVE_BAYES_LOG_ODDS,
    NAIVE_BAYES_PARAMETERS,
    SMOOTHING_ACCURACY,
    unpivot_features,
)

NAIVE_BAYES_PREDICTIONS = f"""
WITH all_cells AS MATERIALIZED {unpivot_features(MODEL_TABLE)},
final_fit AS (
    SELECT *, max(spread) OVER () AS widest, (SELECT smoothing FROM ({SMOOTHING_ACCURACY}) WHERE is_best) AS smoothing
    FROM (SELECT feature, {NAIVE_BAYES_PARAMETERS} FROM all_cells WHERE split = 'train' GROUP BY feature))
SELECT match_id, log_target, 1 / (1 + exp(-({NAIVE_BAYES_LOG_ODDS}))) AS probability,
    (probability > 0.5)::INT AS predicted, smoothing
FROM all_cells JOIN final_fit USING (feature) WHERE split = 'test' GROUP BY match_id, log_target, smoothing"""
