"""Walk-forward backtesting and feature ablation jobs for the match winner model."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, expr, inline, lit, struct

from matchform.models.gaussian import fit_discriminant, search_discriminant
from matchform.models.training import TrainingSet
from matchform.operators.metrics import evaluate_probabilities
from matchform.operators.moments import moments_by_class
from matchform.operators.preparation import PreprocessingPipeline, FittedPreprocessor
from matchform.operators.splits import DatasetSplit
from matchform.plans.features import store_features
from matchform.plans.history import head_to_head, major_champion_flag
from matchform.plans.model_table import N_FOLDS
from matchform.plans.preparation import load_preparation
from matchform.session import run_concurrently, materialize, create_small_df
from matchform.sources.schemas import (
    CATEGORIES,
    INDICATED_VALUES,
    LABEL,
    MODEL_FEATURES,
    NUMERIC_FEATURES,
    RAW_MATCHES,
)
from matchform.sources.stored import Output
from matchform.sources.tables import load

# Features that are available before a match but not used by the baseline model.
UNUSED_FEATURES = (
    "global_elo_diff",
    "last_minutes_diff",
    "first_serve_pct_diff",
    "raw_height_diff",
    "rank_diff",
    "h2h_diff",
    "grand_slam_diff",
)
_PER_PLAYER_FEATURES = {
    "h2h_diff": (head_to_head, "2 * h2h_win_pct - 1"),
    "grand_slam_diff": (major_champion_flag, "grand_slam_diff"),
}
_BACKTEST_SCHEMA = (
    f"test_year int, match_id bigint, {LABEL} int, probability double, rating_call int"
)


def walk_forward_backtest(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    min_train: int = 100,
) -> DataFrame:
    """For each year, refit the preprocessor and discriminant model on earlier matches only and evaluate on that year.

    Skips years with fewer than ``min_train`` earlier matches. Writes each test match's probability to ``predictions``.
    Also writes and returns ``yearly_quality``, which includes the accuracy of an Elo-only baseline.
    """
    df = load_preparation(spark, data_dir).split.drop_warmup().rows
    df = df.withColumns(
        {
            "test_year": F.year("pseudo_date"),
            "rating_call": expr("int(combined_elo_diff > 0)"),
        }
    )
    year_counts = sorted(df.groupBy("test_year").count().collect())
    train_sizes = accumulate((n for _, n in year_counts), initial=0)
    windows = [
        (year, n_train, n)
        for (year, n), n_train in zip(year_counts, train_sizes)
        if n_train >= max(min_train, 1)
    ]
    empty_df = create_small_df(spark, [], _BACKTEST_SCHEMA)

    def backtest_year(year: int, n_train: int, n_test: int) -> tuple[DataFrame, tuple]:
        train_df = df.where(f"pseudo_date < make_date({year}, 1, 1)")
        preprocessor = FittedPreprocessor.fit(train_df)
        with TrainingSet(
            preprocessor.transform(train_df),
            MODEL_FEATURES,
            LABEL,
            N_FOLDS,
            n_rows=n_train,
        ) as training_set:
            search = search_discriminant(training_set)
        test_df = df.where(
            f"pseudo_date BETWEEN make_date({year}, 1, 1) AND make_date({year}, 12, 31)"
        )
        scored_df = search.best_model.transform(preprocessor.transform(test_df)).select(
            *empty_df.columns
        )
        return scored_df, (year, n_train, n_test, search.best_params["covariance"])

    runs = run_concurrently(
        spark, (partial(backtest_year, *window) for window in windows)
    )
    results = Output(spark, output, "backtest")
    predictions_df = results.publish(
        predictions=reduce(
            DataFrame.union, (scored_df for scored_df, _ in runs), empty_df
        )
    )
    summaries = [summary for _, summary in runs]
    summaries = create_small_df(
        spark,
        summaries,
        "test_year int, n_train bigint, n_test bigint, best_candidate string",
    )
    baseline_df = predictions_df.groupBy("test_year").agg(
        expr(f"avg(int(rating_call = {LABEL})) AS rating_accuracy")
    )
    metrics_df = evaluate_probabilities(predictions_df, ["test_year"]).join(
        baseline_df, "test_year"
    )
    return results.publish(yearly_quality=summaries.join(metrics_df, "test_year"))


def _of_side_a(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Compute one of the ``_PER_PLAYER_FEATURES``, keyed by ``match_id`` and ``playera_id`` for joining to side A."""
    job, value_sql = _PER_PLAYER_FEATURES[name]
    return materialize(
        job(spark, data_dir).selectExpr(
            "match_id", "player_id AS playera_id", f"{value_sql} AS {name}"
        )
    )


def _with_extra_features(
    features: DataFrame, player_dfs: Sequence[DataFrame], added: Sequence[str]
) -> DataFrame:
    """Add ``rank_diff`` and the per-player features, then cast the ``added`` columns to double, filling nulls with 0."""
    features = features.withColumn("rank_diff", expr("playera_rank - playerb_rank"))
    for player_df in player_dfs:
        features = features.join(
            player_df.hint("merge"), ["match_id", "playera_id"], "left"
        )
    return features.withColumns(
        {name: coalesce(col(name).cast("double"), lit(0.0)) for name in added}
    )


def _model_columns(features: Sequence[str]) -> list[str]:
    """Return the model input columns, expanding each categorical feature into its one-hot columns."""
    expanded = (
        [f"{name}_{value}" for value in INDICATED_VALUES.get(name, ())] or [name]
        for name in features
    )
    return [column for columns in expanded for column in columns]


def feature_ablation_study(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    baseline: Sequence[str] = (*NUMERIC_FEATURES, *CATEGORIES),
    added: Sequence[str] = UNUSED_FEATURES,
) -> DataFrame:
    """Evaluate a discriminant model on the ``baseline`` features, without each one, and with each ``added`` feature.

    All trials are fitted from one aggregation of the training set and scored in one scan of the test set. Writes
    ``feature_rows`` and ``trials`` and returns the latter, where a negative ``error_change`` is an improvement.
    """
    results = Output(spark, output, "ablation")
    all_features = list(dict.fromkeys([*baseline, *added]))
    extra_features = [
        name for name in all_features if name not in (*NUMERIC_FEATURES, *CATEGORIES)
    ]

    def prepare_split() -> DatasetSplit:
        return PreprocessingPipeline(
            store_features(load(spark, data_dir, RAW_MATCHES), results)
        ).clipped

    # Run the extra history jobs concurrently to use cores left idle while a large pool is rated in sequential batches.
    history_jobs = [
        partial(_of_side_a, spark, data_dir, name)
        for name in _PER_PLAYER_FEATURES
        if name in extra_features
    ]
    split, *player_dfs = run_concurrently(spark, [prepare_split, *history_jobs])
    df = _with_extra_features(split.rows, player_dfs, extra_features).select(
        "split", LABEL, *_model_columns(all_features)
    )
    split = split.with_rows(materialize(df))

    trials = {"baseline": baseline}
    trials |= {
        f"without:{name}": [other for other in baseline if other != name]
        for name in baseline
    }
    trials |= {f"with:{name}": list(dict.fromkeys([*baseline, name])) for name in added}
    class_moments = moments_by_class(split.train, _model_columns(all_features), LABEL)
    scores = []
    for trial, features in trials.items():
        model = fit_discriminant(
            tuple(moments.select(_model_columns(features)) for moments in class_moments)
        )
        scores.append(
            struct(lit(trial).alias("trial"), model.probability().alias("probability"))
        )
    metrics_df = evaluate_probabilities(
        split.test.select(LABEL, inline(array(*scores))), ["trial"]
    )
    metrics = {trial: values for trial, *values in metrics_df.collect()}

    def build_trial_row(trial: str) -> tuple:
        values = (
            [*metrics[trial], metrics[trial][-1] - metrics["baseline"][-1]]
            if metrics
            else [None] * 4
        )
        return trial, split.n_train, split.n_test, *values

    metrics_schema = (
        "accuracy double, auc double, mean_squared_error double, error_change double"
    )
    trials_df = create_small_df(
        spark,
        map(build_trial_row, trials),
        f"trial string, n_train bigint, n_test bigint, {metrics_schema}",
    )
    return results.publish(trials=trials_df)
