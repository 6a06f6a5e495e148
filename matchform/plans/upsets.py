"""Jobs that predict upsets (losses by the better-ranked player) and game margins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr

from matchform.models.linear import LinearClassifier, OptimizationProblem, minimize
from matchform.models.regression import LeastSquares
from matchform.models.training import TrainingSet
from matchform.operators.favourites import FAVOURITE_FEATURES, build_favourite_features
from matchform.operators.moments import moments
from matchform.operators.preparation import PreprocessingPipeline
from matchform.operators.transforms import standardize
from matchform.session import materialize, create_small_df
from matchform.sources.schemas import RAW_MATCHES
from matchform.sources.stored import Output
from matchform.sources.tables import load


def favourite_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build features from the favourite's perspective, including surface win rates, handedness and head-to-head."""
    return build_favourite_features(load(spark, data_dir, RAW_MATCHES))


def predict_upsets_and_margins(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict the upset probability and the favourite's game margin for the latest matches.

    Fits L2-regularized logistic regression and OLS models on the standardized features of the earlier matches.
    Writes and returns ``predictions``. Also writes both models' weights to ``coefficients`` and their test scores to
    ``metrics``, alongside baselines that always predict the favourite and the mean training margin.
    """
    split = PreprocessingPipeline(
        materialize(favourite_features(spark, data_dir)), FAVOURITE_FEATURES
    ).split
    split = split.with_rows(
        standardize(split.rows, moments(split.train, FAVOURITE_FEATURES))
    )
    with TrainingSet(
        split.train, FAVOURITE_FEATURES, "favourite_won", n_rows=split.n_train
    ) as training:
        (win_fit,) = minimize(training, [OptimizationProblem(c=1.0)])
    upset_model = LinearClassifier(
        FAVOURITE_FEATURES, -win_fit.weights[1:], -win_fit.weights[0]
    )
    margin_model = LeastSquares.fit(split.train, FAVOURITE_FEATURES, "game_margin")
    weights = zip(
        ["intercept", *FAVOURITE_FEATURES],
        win_fit.weights,
        [margin_model.intercept, *margin_model.weights],
    )
    outcome_cols = [
        "match_id",
        "favourite_id",
        "underdog_id",
        "favourite_won",
        "game_margin",
    ]
    prediction_cols = [
        upset_model.probability().alias("upset_probability"),
        margin_model.prediction.alias("predicted_margin"),
    ]
    writer = Output(spark, output, "upsets")
    predictions = writer.publish(
        predictions=split.test.select(*outcome_cols, *prediction_cols),
        coefficients=create_small_df(
            spark,
            weights,
            "feature string, favourite_log_odds double, game_margin double",
        ),
    )
    metrics = predictions.agg(
        expr("count(*) AS n_rows"),
        expr("avg(int(int(upset_probability <= 0.5) = favourite_won)) AS accuracy"),
        expr("avg(favourite_won) AS favourite_accuracy"),
        expr("avg(pow(game_margin - predicted_margin, 2)) AS margin_mse"),
        avg(F.pow(col("game_margin") - float(margin_model.summary.mean[-1]), 2)).alias(
            "mean_margin_mse"
        ),
    )
    writer.publish(metrics=metrics)
    return predictions
