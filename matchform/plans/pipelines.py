"""Jobs that fit and save preprocessing and model pipelines for use with any Spark ML model.

A ``classifier`` is a Spark ML estimator or the name of a class in ``pyspark.ml.classification``. The job sets its
label and features columns.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.ml import Estimator, Pipeline, PipelineModel, classification
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from matchform.functions.hashing import DEFAULT_SEED
from matchform.functions.literals import quoted
from matchform.ml.base import (
    PipelineCheckpoint,
    get_feature_names,
    indicator_vector,
    alias_with_size,
)
from matchform.ml.kernels import KernelMapper
from matchform.ml.logistic import PenalizedLogistic
from matchform.ml.preparation import IndicatorModel, build_preprocessing_steps
from matchform.ml.tuning import search_pipeline, with_predictions
from matchform.models.kernels import FOURIER_TERMS, ClassEmbeddings, usual_gamma
from matchform.models.search import candidate_to_json, draw, grid
from matchform.operators.cleaning import get_valid_matches
from matchform.operators.history import PLAYING_ORDER
from matchform.operators.metrics import (
    class_report,
    confusion_counts,
    with_binary_metrics,
)
from matchform.operators.playing_days import PASSTHROUGH_COLUMNS, with_playing_days
from matchform.operators.preparation import PreprocessingPipeline
from matchform.operators.sides import to_player_ab, pairs
from matchform.operators.splits import DatasetSplit, split_by_time
from matchform.operators.vocabulary import Vocabulary
from matchform.plans.model_table import load_model_table, build_training_set
from matchform.session import TASK_ROWS, materialize, create_small_df, task_count
from matchform.sources.schemas import (
    CATEGORIES,
    FEATURE_ROWS,
    INDICATED_VALUES,
    LABEL,
    MODEL_FEATURES,
    NUMERIC_FEATURES,
    RAW_MATCHES,
)
from matchform.sources.stored import Output
from matchform.sources.tables import load

Grid = Mapping[str, Sequence[Any]]

VECTOR_COLUMNS = ("features", "reduced_features")
# Number of components, penalty type, and log10 of the inverse regularization strength C.
LOGISTIC_GRID = {
    "n_components": [6, 7],
    "penalty": ["l1", "l2"],
    "log10_c": [-3, -2, -1, 0, 1],
}
HIGH_CARDINALITY_COLUMNS = ("playera_id", "playerb_id", "tourney_name")
# Candidate kernels for SVM tuning, keyed by name.
KERNELS = {
    f"poly{degree}": {"kernel": "poly", "degree": degree} for degree in (2, 3, 4)
} | {
    f"rbf_{gamma}": {"kernel": "rbf", "gamma": gamma}
    for gamma in (1, 0.1, 0.01, "scale")
}


def _load_feature_split(
    spark: SparkSession,
    data_dir: str,
    numeric: Sequence[str],
    categorical: Sequence[str],
) -> DatasetSplit:
    split = PreprocessingPipeline(
        load(spark, data_dir, FEATURE_ROWS, [*numeric, *categorical]), numeric
    ).split.drop_warmup()
    return split.with_rows(
        split.rows.select(
            "match_id", "split", LABEL, *map(quoted, [*numeric, *categorical])
        )
    )


def _configure_classifier(classifier: Estimator | str, features_col: str) -> Estimator:
    stage = (
        getattr(classification, classifier)()
        if isinstance(classifier, str)
        else classifier
    )
    column_params = {"featuresCol": features_col, "labelCol": LABEL}
    return stage.copy(
        {
            stage.getParam(name): column
            for name, column in column_params.items()
            if stage.hasParam(name)
        }
    )


def assemble_feature_vectors(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    numeric: Sequence[str] = NUMERIC_FEATURES,
    categorical: Sequence[str] = CATEGORIES,
    n_components: int = 7,
    classifier: Estimator | str | None = None,
    classify: str = "reduced_features",
) -> DataFrame:
    """Fit a Spark ML preprocessing pipeline, save it as ``model``, and build feature vectors for every match.

    Clipping bounds are fitted on training and test rows, all other stages on training rows only. An optional
    ``classifier`` is appended as the last stage, with ``classify`` as its features column. The reloaded pipeline
    produces the ``vectors`` table, and ``vector_entries`` maps positions to feature names. Returns vectors as arrays.
    """
    sink = Output(spark, output, "feature-vectors")
    split = _load_feature_split(spark, data_dir, numeric, categorical)
    steps = build_preprocessing_steps(numeric, categorical, n_components)
    steps["clip"] = steps["clip"].fit(split.rows)
    if classifier is not None:
        steps["classify"] = _configure_classifier(classifier, classify)
    checkpoint = PipelineCheckpoint(spark, sink.path("model"))
    checkpoint.save(Pipeline(stages=list(steps.values())).fit(split.train))
    assembled_df = checkpoint.load().transform(split.rows)
    entries = [
        (column, *entry)
        for column in VECTOR_COLUMNS
        for entry in enumerate(get_feature_names(assembled_df, column))
    ]
    vectors_df = sink.publish(
        vectors=assembled_df.select("match_id", "split", LABEL, *VECTOR_COLUMNS),
        vector_entries=create_small_df(
            spark, entries, "vector string, position int, name string"
        ),
    )
    return vectors_df.withColumns(
        {column: vector_to_array(col(column)) for column in VECTOR_COLUMNS}
    )


def _predict(model: PipelineModel, df: DataFrame) -> DataFrame:
    return with_predictions(model, df).select("match_id", LABEL, "call.*")


def tune_any_classifier(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    classifier: Estimator | str | None = None,
    grids: Grid | Sequence[Grid] | None = None,
    n_drawn: int | None = None,
    classify: str = "reduced_features",
) -> DataFrame:
    """Tune a classifier and its preprocessing together, refitting both in every fold, and save the best pipeline.

    ``grids`` is one grid or a union of grids over classifier and preprocessing parameters, such as ``reach`` and
    ``n_components``; ``n_drawn`` limits the search to that many sampled candidates. The default is logistic regression
    over ``LOGISTIC_GRID``. The best candidate is refitted on all training rows and saved as ``model``, with its test
    ``predictions``, ``metrics`` and ``class_report``. Returns the stored ``fold_scores``.
    """
    sink = Output(spark, output, "tuning")
    split = _load_feature_split(spark, data_dir, NUMERIC_FEATURES, CATEGORIES)
    if grids is None:
        grids = LOGISTIC_GRID if classifier is None else {}
    candidates = [
        params
        for param_grid in ([grids] if isinstance(grids, Mapping) else grids)
        for params in grid(**param_grid)
    ]
    steps = build_preprocessing_steps(NUMERIC_FEATURES, CATEGORIES) | {
        "encode": IndicatorModel(INDICATED_VALUES),
        "classify": _configure_classifier(
            PenalizedLogistic() if classifier is None else classifier, classify
        ),
    }
    sampled_candidates = draw(candidates, n_drawn or len(candidates))
    search = search_pipeline(
        split.train, steps, sampled_candidates, LABEL, n_rows=split.n_train
    )
    PipelineCheckpoint(spark, sink.path("model")).save(search.best_model)
    confusion_df = confusion_counts(
        sink.publish(predictions=_predict(search.best_model, split.test)), []
    )
    return sink.publish(
        fold_scores=search.table(spark),
        metrics=with_binary_metrics(confusion_df).withColumn(
            "best_params", lit(candidate_to_json(sampled_candidates[search.best]))
        ),
        class_report=class_report(confusion_df, []),
    )


def _build_oriented_split(raw_df: DataFrame, columns: Sequence[str]) -> DatasetSplit:
    """Split valid matches by pseudo-date without imputing ``columns``. Player columns start with playera_ or playerb_."""
    prefixes, column_pairs = ("playera_", "playerb_"), {}
    for name in columns:
        column_pairs |= (
            pairs(name.partition("_")[2]) if name.startswith(prefixes) else {}
        )
    input_columns = [
        *(name for name in columns if not name.startswith(prefixes)),
        *(column for pair in column_pairs.values() for column in pair),
    ]
    dated_df = with_playing_days(
        get_valid_matches(raw_df),
        [name for name in input_columns if name not in PASSTHROUGH_COLUMNS],
    )
    return split_by_time(
        materialize(
            to_player_ab(dated_df, column_pairs).select(
                *dict.fromkeys([*PLAYING_ORDER, *columns])
            )
        )
    )


def encode_high_cardinality_columns(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    columns: Sequence[str] = HIGH_CARDINALITY_COLUMNS,
    model: str | None = None,
) -> DataFrame:
    """One-hot encode high-cardinality columns, such as players and tournaments, as sparse vectors.

    The ``vocabulary`` is fitted on the earliest 80% of matches and saved. If ``model`` points to the output directory
    of an earlier run, that vocabulary is reused without refitting. ``encoded_matches`` stores each match's encoding
    both as an array of active indices, which is returned, and as the Spark ML vector ``indicators``.
    """
    sink = Output(spark, output, "categories")
    split = _build_oriented_split(load(spark, data_dir, RAW_MATCHES), columns)
    vocabulary_table = Output(spark, model or sink.location, "categories").table(
        "vocabulary"
    )
    if model is None:
        vocabulary_table.replace(Vocabulary.fit(split.train, columns).table)
    vocabulary = Vocabulary(vocabulary_table.read())
    size = vocabulary.n_indicators
    vector_col = alias_with_size(
        indicator_vector(col("active"), size), "indicators", size
    )
    encoded_df = vocabulary.encode(split.rows, "match_id").withColumn(
        "n_indicators", lit(size).cast("long")
    )
    output_columns = ["match_id", "split", "n_indicators", "active"]
    return sink.publish(
        encoded_matches=encoded_df.select(*output_columns, vector_col)
    ).select(*output_columns)


def kernel_feature_maps(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    n_terms: int = FOURIER_TERMS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Compute each test match's mean similarity to training wins and losses under seven explicit kernel feature maps.

    Avoids pairwise comparisons. Returns the stored ``similarities``. ``errors`` holds each map's approximation error,
    and ``model`` is a pipeline that adds one vector column per kernel. RBF maps have ``n_terms`` features.
    """
    sink = Output(spark, output, "kernel-maps")
    split = load_model_table(spark, data_dir)
    mappers = (
        KernelMapper(MODEL_FEATURES, name, n_terms=n_terms, seed=seed, **params)
        for name, params in KERNELS.items()
    )
    with build_training_set(split) as training_set:
        stages = [
            mapper.with_scale(usual_gamma(training_set.moments())) for mapper in mappers
        ]
        embeddings = ClassEmbeddings(
            training_set,
            {stage.getOutputCol(): stage.feature_map() for stage in stages},
        )
    PipelineCheckpoint(spark, sink.path("model")).save(PipelineModel(stages))
    test_df = split.test.repartition(
        task_count(spark, split.n_test, 1_000, TASK_ROWS.of(spark)), "match_id"
    )
    renames = {
        "class1_similarity": "win_similarity",
        "class0_similarity": "loss_similarity",
    }
    return sink.publish(
        similarities=embeddings.similarities(test_df).withColumnsRenamed(renames),
        errors=embeddings.errors(),
    )
