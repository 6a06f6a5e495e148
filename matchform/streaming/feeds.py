"""Streaming jobs for feed deliveries, forecasts and match scoring. ``pace`` options are passed to ``StreamRun``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matchform.functions.parsing import utc_date
from matchform.models.gaussian import fit_discriminant
from matchform.models.linear import LinearClassifier
from matchform.models.search import predict
from matchform.operators.feed import latest_deliveries
from matchform.operators.metrics import confusion_counts, with_accuracy
from matchform.operators.moments import moments_by_class
from matchform.plans.forecasts import deduplicate_forecasts
from matchform.plans.model_table import load_model_table
from matchform.sources.schemas import (
    FORECASTS,
    LABEL,
    MODEL_FEATURES,
    RAW_MATCHES,
    REDUCED_ROWS,
    RESULT_FEED,
)
from matchform.streaming.runner import StreamRun


def stream_feed_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None, **pace
) -> DataFrame:
    """Upsert the latest version of each match result into ``current_results``.

    Withdrawn matches are deleted from the table but remain in the streaming state, so a late-arriving older version
    cannot reinsert them.
    """
    stream = StreamRun(spark, data_dir, output, **pace)
    latest = latest_deliveries(stream.read(RESULT_FEED))
    current_results = stream.mirror(
        latest, "current_results", key=["match_id"], is_deleted="withdrawn"
    )
    return current_results.selectExpr(*RAW_MATCHES.columns, "delivery_id", "sent_at")


def stream_forecast_metrics(
    spark: SparkSession, data_dir: str, output: str | None = None, **pace
) -> DataFrame:
    """Maintain confusion matrix counts and accuracy per model and UTC day in ``daily_metrics``."""
    stream = StreamRun(spark, data_dir, output, **pace)
    key = ["model_name", "score_date"]
    forecasts = stream.read(FORECASTS).withColumn("score_date", utc_date("scored_at"))
    counts = confusion_counts(
        deduplicate_forecasts(forecasts, "score_date", "predicted"), key
    )
    return stream.mirror(with_accuracy(counts), "daily_metrics", key)


def stream_match_scoring(
    spark: SparkSession, data_dir: str, output: str | None = None, **pace
) -> DataFrame:
    """Append a win probability for each incoming match to ``scores``.

    The first run fits a linear discriminant on the available training data and saves it as ``model``; all runs score
    with that saved model.
    """
    stream = StreamRun(spark, data_dir, output, **pace)
    stored_model = stream.results.table("model")
    if not stored_model.exists():
        class_moments = moments_by_class(
            load_model_table(spark, data_dir).train, MODEL_FEATURES, LABEL
        )
        stored_model.replace(fit_discriminant(class_moments).to_table(spark))
    model = LinearClassifier.from_table(stored_model.read())
    scores = predict(model, stream.read(REDUCED_ROWS)).select(
        "match_id", "probability", "predicted"
    )
    stream.run(
        scores.writeStream.format("parquet").option(
            "path", stream.results.path("scores")
        )
    )
    return spark.read.schema(scores.schema).parquet(stream.results.path("scores"))
