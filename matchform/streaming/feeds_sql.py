"""DuckDB reference queries for the output of the delivery and forecast streams once all rows are processed."""

from matchform.plans.forecasts_sql import CONFUSION_CELLS, DISTINCT_PREDICTIONS
from matchform.plans.matches_sql import LATEST_DELIVERIES
from matchform.sources.schemas import RAW_MATCHES

CURRENT_RESULTS = f"""
SELECT {", ".join(RAW_MATCHES.columns)}, delivery_id, sent_at FROM ({LATEST_DELIVERIES}) WHERE NOT withdrawn"""

DAILY_CONFUSION_COUNTS = f"""
SELECT model_name, make_timestamp(epoch_us(scored_at))::DATE AS score_date, {CONFUSION_CELLS}
FROM {DISTINCT_PREDICTIONS} GROUP BY model_name, score_date"""
