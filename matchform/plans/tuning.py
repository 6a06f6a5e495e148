"""Model selection diagnostics: folds, cross-validation, regularization and pruning paths, and nearest neighbours."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from matchform.models.gaussian import search_discriminant, search_naive_bayes
from matchform.models.logistic import coefficient_path
from matchform.models.neighbours import NeighbourIndex, tune_knn
from matchform.models.search import Candidate
from matchform.models.trees.forest import fit_tree
from matchform.models.trees.nodes import TreeParams
from matchform.models.trees.pruning import PrunedTreeSearch, pruning_path
from matchform.models.trees.tuning import FOREST_CANDIDATES, search_forest
from matchform.operators.splits import with_stratified_folds
from matchform.plans.model_table import (
    N_FOLDS,
    build_cv_training_set,
    load_model_table,
    build_training_set,
)
from matchform.session import create_small_df
from matchform.sources.schemas import LABEL, MODEL_FEATURES


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the training rows to five shuffled folds, stratified by label."""
    split = load_model_table(spark, data_dir)
    return with_stratified_folds(
        split.train.select("match_id", LABEL), LABEL, N_FOLDS, n_rows=split.n_train
    )


def lda_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate six covariance estimators for linear discriminant analysis and return per-fold results."""
    with build_cv_training_set(load_model_table(spark, data_dir)) as training:
        cv_results = search_discriminant(training).table(covariance="string")
    return cv_results.selectExpr(
        "covariance AS candidate", "inline(folds)", "cv_accuracy", "is_best"
    )


def naive_bayes_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate 100 variance smoothing values for Gaussian naive Bayes and flag the best."""
    with build_cv_training_set(load_model_table(spark, data_dir)) as training:
        return (
            search_naive_bayes(training)
            .table(smoothing="double")
            .drop("params", "folds")
        )


def knn_validation_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate k-nearest neighbours over values of k for each distance metric and weighting scheme."""
    with build_cv_training_set(load_model_table(spark, data_dir)) as training:
        cv_results = tune_knn(training).table(
            metric="string", k="int", weighting="string"
        )
    return cv_results.drop("candidate_no", "params", "folds")


def forest_random_search(
    spark: SparkSession,
    data_dir: str,
    *,
    candidates: Sequence[Candidate] = FOREST_CANDIDATES,
) -> DataFrame:
    """Cross-validate random forest hyperparameters, by default a reproducible sample of 50 of 576 combinations.

    A null ``max_depth`` means unlimited depth.
    """
    with build_cv_training_set(load_model_table(spark, data_dir)) as training:
        cv_results = search_forest(training, candidates).table(
            n_trees="int",
            max_features="string",
            max_depth="int",
            min_split="int",
            min_leaf="int",
            criterion="string",
        )
    return cv_results.drop("params", "folds")


def logistic_coefficient_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return logistic regression coefficients along the L1 and L2 regularization paths."""
    with build_training_set(load_model_table(spark, data_dir)) as training:
        fits = coefficient_path(training)
    rows = [
        (
            fit.problem.penalty,
            round(math.log10(fit.problem.c)),
            fit.objective,
            *fit.weights,
        )
        for fit in fits
    ]
    weights_ddl = ", ".join(f"{name} double" for name in ("intercept", *MODEL_FEATURES))
    return create_small_df(
        spark, rows, f"penalty string, log10_c int, objective double, {weights_ddl}"
    )


def tree_node_table(
    spark: SparkSession, data_dir: str, *, max_depth: int = 5
) -> DataFrame:
    """Fit a shallow, interpretable decision tree and return its splits, class counts and impurities."""
    with build_training_set(load_model_table(spark, data_dir)) as training:
        return fit_tree(
            training, TreeParams(max_depth=max_depth, min_split=20, min_leaf=10)
        ).node_table()


def tree_pruning_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cost-complexity pruning path of a fully grown decision tree."""
    with build_training_set(load_model_table(spark, data_dir)) as training:
        return pruning_path(training)


def pruning_validation_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate a fully grown tree at each alpha on its pruning path to show where it stops overfitting."""
    with build_cv_training_set(load_model_table(spark, data_dir)) as training:
        return PrunedTreeSearch(training).table()


def approx_nearest_matches(
    spark: SparkSession, data_dir: str, *, k: int = 25, reach: float = 0.6
) -> DataFrame:
    """Find the approximate ``k`` nearest training matches for each test match, searching only nearby index cells."""
    split = load_model_table(spark, data_dir)
    neighbours = NeighbourIndex(
        build_training_set(split, in_place=True), k
    ).nearest_to_new(split.test, reach=reach)
    return neighbours.select(
        "match_id", "neighbour_no", "neighbour_id", "neighbour_label", "distance"
    )
