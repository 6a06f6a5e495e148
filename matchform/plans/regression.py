"""Linear regression jobs that explain and predict player A's share of points."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, lit

from matchform.models.regression import LeastSquares, eliminate_backward
from matchform.operators.splits import TIME_ORDER, DatasetSplit
from matchform.plans.model_table import load_model_table
from matchform.session import run_concurrently
from matchform.sources.schemas import MODEL_FEATURES, POINTS_SHARE
from matchform.sources.stored import Output


def _fit_full_model(split: DatasetSplit) -> LeastSquares:
    return LeastSquares.fit(split.train, MODEL_FEATURES, POINTS_SHARE)


def _get_boundary_rows(
    split: DatasetSplit, model: LeastSquares, count: int = 500
) -> DataFrame:
    predictions = model.transform(split.around_boundary(count))
    return predictions.selectExpr(
        "row_offset",
        "match_id",
        "split",
        "actual",
        "if(split = 'test', predicted, NULL) AS predicted",
    )


def ols_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the full OLS model and return its coefficients with significance tests and confidence intervals."""
    return _fit_full_model(load_model_table(spark, data_dir)).coefficient_table(spark)


def ols_fit_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full model's goodness of fit: R-squared, F-test, likelihood and information criteria."""
    return _fit_full_model(load_model_table(spark, data_dir)).statistics_table(spark)


def ols_residual_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test the full model's residuals for non-normality and autocorrelation."""
    split = load_model_table(spark, data_dir)
    return _fit_full_model(split).residual_diagnostics(split.train, TIME_ORDER)


def backward_elimination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop features one at a time while adjusted R-squared improves, and return the elimination steps."""
    return eliminate_backward(_fit_full_model(load_model_table(spark, data_dir))).table(
        spark
    )


def predict_points_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the share of points in each test match using the model selected by backward elimination."""
    split = load_model_table(spark, data_dir)
    predictions = eliminate_backward(_fit_full_model(split)).final.transform(split.test)
    return predictions.select("match_id", "actual", "predicted", "squared_error")


def split_boundary_rows(
    spark: SparkSession, data_dir: str, *, count: int = 500
) -> DataFrame:
    """Return the targets of the last training rows and first test rows, with predictions for the test rows."""
    split = load_model_table(spark, data_dir)
    return _get_boundary_rows(
        split, eliminate_backward(_fit_full_model(split)).final, count
    )


def regression_study(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit the full model, run backward elimination, and write coefficients, diagnostics and test predictions.

    Returns the final model's coefficients, with its training fit statistics and test MSE on every row.
    """
    split = load_model_table(spark, data_dir)
    full_model = _fit_full_model(split)
    elimination = eliminate_backward(full_model)
    final_model = elimination.final
    full_residuals, final_residuals, (test_mse,) = run_concurrently(
        spark,
        [
            partial(full_model.residual_diagnostics, split.train, TIME_ORDER),
            partial(final_model.residual_diagnostics, split.train, TIME_ORDER),
            final_model.transform(split.test).agg(avg("squared_error")).first,
        ],
    )
    stats = final_model.statistics()
    metrics = {
        "r2": stats.r2,
        "adj_r2": stats.adj_r2,
        "aic": stats.aic,
        "bic": stats.bic,
        "test_mse": test_mse,
    }
    return Output(spark, output, "regression").publish(
        final_coefficients=final_model.coefficient_table(spark).withColumns(
            {name: lit(value).cast("double") for name, value in metrics.items()}
        ),
        final_residuals=final_residuals,
        full_coefficients=full_model.coefficient_table(spark),
        full_fit=full_model.statistics_table(spark),
        full_residuals=full_residuals,
        elimination=elimination.table(spark),
        boundary_rows=_get_boundary_rows(split, final_model),
    )
