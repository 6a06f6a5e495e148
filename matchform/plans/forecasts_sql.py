"""DuckDB reference SQL for the forecast evaluation jobs."""

DISTINCT_PREDICTIONS = "(SELECT DISTINCT * FROM forecasts WHERE predicted IS NOT NULL AND log_target IS NOT NULL)"
CONFUSION_CELLS = """
    count(*) FILTER (predicted = 1 AND log_target = 1) AS tp, count(*) FILTER (predicted = 1 AND log_target = 0) AS fp,
    count(*) FILTER (predicted = 0 AND log_target = 1) AS fn, count(*) FILTER (predicted = 0 AND log_target = 0) AS tn,
    (tp + tn) / count(*) AS accuracy"""
_DISTINCT_SCORES = "(SELECT DISTINCT * FROM forecasts WHERE score IS NOT NULL AND log_target IS NOT NULL)"

MODEL_METRICS = f"""
SELECT model_name, {CONFUSION_CELLS}, tp / greatest(tp + fp, 1) AS precision, tp / greatest(tp + fn, 1) AS recall,
    tn / greatest(tn + fp, 1) AS specificity, 2 * tp / greatest(2 * tp + fp + fn, 1) AS f1
FROM {DISTINCT_PREDICTIONS} GROUP BY model_name"""

CLASS_REPORTS = f"""
WITH classes AS (
    SELECT model_name, class::VARCHAR AS report_row,
        coalesce(avg((log_target = class)::INT) FILTER (predicted = class), 0) AS precision,
        coalesce(avg((predicted = class)::INT) FILTER (log_target = class), 0) AS recall,
        if(precision + recall > 0, 2 * precision * recall / (precision + recall), 0) AS f1,
        count(*) FILTER (log_target = class) AS support, avg((predicted = log_target)::INT) AS accuracy
    FROM (SELECT *, unnest([0, 1]) AS class FROM {DISTINCT_PREDICTIONS}) GROUP BY model_name, class)
FROM classes
UNION ALL
SELECT model_name, 'macro', avg(precision), avg(recall), avg(f1), sum(support)::BIGINT, max(accuracy)
FROM classes GROUP BY model_name
UNION ALL
SELECT model_name, 'weighted', weighted_avg(precision, support), weighted_avg(recall, support),
    weighted_avg(f1, support), sum(support)::BIGINT, max(accuracy)
FROM classes GROUP BY model_name"""

ROC_CURVES = f"""
WITH points AS (
    SELECT model_name, score AS threshold, (sum(sum(log_target)) OVER falling)::BIGINT AS tp,
        (sum(sum(1 - log_target)) OVER falling)::BIGINT AS fp
    FROM {_DISTINCT_SCORES} GROUP BY model_name, score WINDOW falling AS (PARTITION BY model_name ORDER BY score DESC)),
corners AS (
    SELECT *, max(tp) OVER model AS positives, max(fp) OVER model AS negatives FROM points
    WINDOW model AS (PARTITION BY model_name), falling AS (PARTITION BY model_name ORDER BY threshold DESC)
    QUALIFY positives > 0 AND negatives > 0 AND coalesce(
        lag(tp) OVER falling + lead(tp) OVER falling <> 2 * tp
        OR lag(fp) OVER falling + lead(fp) OVER falling <> 2 * fp, TRUE))
SELECT model_name, row_number() OVER (PARTITION BY model_name ORDER BY threshold DESC) AS point_no, threshold, tp, fp,
    tp / positives AS tpr, fp / negatives AS fpr
FROM corners
UNION ALL
SELECT DISTINCT model_name, 0, NULL, 0, 0, 0, 0 FROM corners"""

AUC_RANKING = f"""
WITH ranked AS (
    SELECT *, rank() OVER (PARTITION BY model_name ORDER BY score)
        + (count(*) OVER (PARTITION BY model_name, score) - 1) / 2 AS mid_rank
    FROM {_DISTINCT_SCORES}),
areas AS (
    SELECT model_name, count(*) FILTER (log_target = 1) AS n_positive, count(*) FILTER (log_target = 0) AS n_negative,
        (sum(mid_rank * log_target) - n_positive * (n_positive + 1) / 2) / nullif(n_positive * n_negative, 0) AS auc
    FROM ranked GROUP BY model_name)
SELECT *, if(auc IS NULL, NULL, row_number() OVER (ORDER BY auc DESC NULLS LAST, model_name))::INT AS place
FROM areas"""
