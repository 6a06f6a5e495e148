"""DuckDB reference SQL for the training sample and the clustering metrics of given centroids."""

from matchform.plans.preparation_sql import TRAINING_ROWS
from matchform.sources.schemas import MODEL_FEATURES

_FEATURES = ", ".join(MODEL_FEATURES)
_MEAN_POINT = "[" + ", ".join(f"avg({name})" for name in MODEL_FEATURES) + "]"


def _cluster_assignment_sql(source: str, centroids: str = "start_centroids") -> str:
    squared_distance = " + ".join(
        f"pow({name} - c.point[{i}], 2)" for i, name in enumerate(MODEL_FEATURES, 1)
    )
    return f"""(
SELECT * EXCLUDE (centre_set), centre_set.k AS k, [{_FEATURES}] AS point, unnest(list_min(
    [{{squared_distance: {squared_distance}, centroid_id: c.centroid_id}} FOR c IN centre_set.centres]))
FROM (
    SELECT *, unnest((
        SELECT list({{k: k, centres: centres}})
        FROM (SELECT k, list({{centroid_id: centroid_id, point: [{_FEATURES}]}}) AS centres FROM {centroids} GROUP BY k)
    )) AS centre_set
    FROM {source}))"""


TRAINING_SAMPLE = f"""
SELECT match_id, (row_number() OVER (ORDER BY md5('42:' || match_id), match_id))::INT AS sample_no, {_FEATURES},
    log_target
FROM {TRAINING_ROWS} QUALIFY sample_no <= 10000"""

NEAREST_CENTRES = f"""
SELECT match_id, centroid_id, squared_distance
FROM {_cluster_assignment_sql("reduced_rows", "(FROM start_centroids WHERE k = 12)")}"""

SEPARATION_INDICES = f"""
WITH assigned AS MATERIALIZED {_cluster_assignment_sql(TRAINING_ROWS)},
means AS (SELECT k, centroid_id, {_MEAN_POINT} AS mean FROM assigned GROUP BY k, centroid_id),
clusters AS MATERIALIZED (
    SELECT k, centroid_id, mean, count(*) AS size, avg(list_distance(point, mean)) AS radius,
        sum(pow(list_distance(point, mean), 2)) AS inside,
        size * pow(list_distance(mean, (SELECT {_MEAN_POINT} FROM {TRAINING_ROWS})), 2) AS outside
    FROM assigned JOIN means USING (k, centroid_id) GROUP BY k, centroid_id, mean),
compared AS (
    SELECT *, (SELECT max((own.radius + other.radius) / list_distance(own.mean, other.mean)) FROM clusters other
        WHERE other.k = own.k AND other.centroid_id <> own.centroid_id) AS worst
    FROM clusters own)
SELECT k, count(*)::INT AS n_clusters, avg(worst) AS davies_bouldin,
    CASE WHEN n_clusters < 2 THEN NULL WHEN sum(inside) = 0 THEN 1
        ELSE sum(outside) / sum(inside) * (sum(size) - n_clusters) / (n_clusters - 1) END AS calinski_harabasz
FROM compared GROUP BY k"""

LABEL_AGREEMENT = f"""
WITH counted AS (
    SELECT k, count(*) OVER (PARTITION BY k) AS n, count(*) OVER (PARTITION BY k, centroid_id) AS in_cluster,
        count(*) OVER (PARTITION BY k, log_target) AS in_class,
        count(*) OVER (PARTITION BY k, centroid_id, log_target) AS in_both
    FROM {_cluster_assignment_sql(TRAINING_ROWS)}),
pairs AS (
    SELECT k, count(*) AS n_rows, avg(ln(n * in_both / (in_cluster * in_class))) AS mutual_info,
        sum(in_cluster - 1) / 2 AS a, sum(in_class - 1) / 2 AS b, sum(in_both - 1) / 2 AS shared,
        a * b / (sum(n - 1) / 2) AS expected
    FROM counted GROUP BY k)
SELECT k, n_rows, mutual_info, coalesce((shared - expected) / nullif((a + b) / 2 - expected, 0), 1) AS adjusted_rand
FROM pairs"""
