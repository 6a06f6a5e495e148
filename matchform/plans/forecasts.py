"""Jobs that evaluate the predicted labels and scores of external models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, trunc

from matchform.functions.parsing import utc_date
from matchform.operators.blocks import with_row_index
from matchform.operators.metrics import (
    RocAnalysis,
    approximate_auc,
    class_report,
    confusion_counts,
    with_binary_metrics,
)
from matchform.session import materialize
from matchform.sources.schemas import FORECASTS, LABEL
from matchform.sources.tables import load

_MODEL_KEYS = ["model_name"]


def deduplicate_forecasts(forecasts_df: DataFrame, *required_cols: str) -> DataFrame:
    """Deduplicate redelivered forecasts, dropping rows with nulls in the keys, label or ``required_cols``."""
    return (
        forecasts_df.select("forecast_id", *_MODEL_KEYS, LABEL, *required_cols)
        .dropna()
        .distinct()
    )


def _counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return confusion_counts(
        deduplicate_forecasts(load(spark, data_dir, FORECASTS), "predicted"),
        _MODEL_KEYS,
    )


def _load_roc_analysis(spark: SparkSession, data_dir: str) -> RocAnalysis:
    return RocAnalysis(
        deduplicate_forecasts(load(spark, data_dir, FORECASTS), "score"), _MODEL_KEYS
    )


def forecast_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's confusion matrix, accuracy, precision, recall, specificity and F1."""
    return with_binary_metrics(_counts(spark, data_dir))


def forecast_class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each model's precision, recall, F1 and support by class, with macro and weighted averages."""
    return class_report(_counts(spark, data_dir), _MODEL_KEYS)


def forecast_roc_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC curve of each model whose labels include both classes, dropping redundant points."""
    return _load_roc_analysis(spark, data_dir).curves()


def forecast_auc_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank models by exact ROC AUC. Models whose labels include only one class get a null ``place``."""
    auc_df = materialize(_load_roc_analysis(spark, data_dir).areas())
    ranked_df = with_row_index(
        auc_df.withColumn("_shortfall", expr("coalesce(-auc, 1D)")),
        ["_shortfall", *_MODEL_KEYS],
    )
    return ranked_df.selectExpr(
        *auc_df.columns, "if(auc IS NULL, NULL, int(position + 1)) AS place"
    )


def approx_forecast_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's monthly ROC AUC to within 0.003."""
    forecasts_df = load(spark, data_dir, FORECASTS).withColumn(
        "month_start", trunc(utc_date("scored_at"), "month")
    )
    return approximate_auc(
        deduplicate_forecasts(forecasts_df, "month_start", "score"),
        [*_MODEL_KEYS, "month_start"],
    )
