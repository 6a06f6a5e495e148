"""Shared helpers for loading the reduced table and building training sets in model jobs."""

from __future__ import annotations

from pyspark.sql import SparkSession

from matchform.models.training import TrainingSet
from matchform.operators.splits import DatasetSplit, split_by_time
from matchform.sources.schemas import LABEL, MODEL_FEATURES, REDUCED_ROWS
from matchform.sources.tables import load

N_FOLDS = 5
PREDICTION_COLUMNS = ("match_id", LABEL, "probability", "predicted")


def load_model_table(spark: SparkSession, data_dir: str) -> DatasetSplit:
    """Load the reduced table and split it chronologically: the earliest 80% for training, the rest for testing."""
    return split_by_time(load(spark, data_dir, REDUCED_ROWS))


def build_cv_training_set(split: DatasetSplit) -> TrainingSet:
    """Build a training set with the cross-validation folds shared by all classifiers."""
    return TrainingSet(
        split.train, MODEL_FEATURES, LABEL, N_FOLDS, n_rows=split.n_train
    )


def build_training_set(split: DatasetSplit, in_place: bool = False) -> TrainingSet:
    """Build a training set without cross-validation folds."""
    return TrainingSet(
        split.train, MODEL_FEATURES, LABEL, n_rows=split.n_train, in_place=in_place
    )
