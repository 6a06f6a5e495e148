"""Feature preprocessing jobs: splitting, clipping, scaling, dimensionality reduction and diagnostics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matchform.operators.diagnostics import (
    class_histogram,
    covariance_table,
    vif_table,
    loadings_table,
    spectrum_table,
)
from matchform.operators.moments import moments
from matchform.operators.preparation import PreprocessingPipeline
from matchform.operators.splits import split_by_time
from matchform.operators.transforms import OneHotEncoder, approximate_fences
from matchform.sources.csv_files import export_csv, read_export
from matchform.sources.schemas import (
    CATEGORIES,
    COMPONENTS,
    FEATURE_ROWS,
    LABEL,
    NUMERIC_FEATURES,
    REDUCED_ROWS,
    TARGETS,
)
from matchform.sources.stored import Output
from matchform.sources.tables import load

_CLIPPED_COLUMNS = ("match_id", *NUMERIC_FEATURES, *CATEGORIES, *TARGETS)


def load_preparation(spark: SparkSession, data_dir: str) -> PreprocessingPipeline:
    return PreprocessingPipeline(load(spark, data_dir, FEATURE_ROWS))


def store_model_tables(
    pipeline: PreprocessingPipeline, sink: Output, progress: int | None = None
) -> DataFrame:
    """Write the clipped table and diagnostics first, then the reduced table."""
    spark = sink.spark
    scaled_moments = pipeline.scaled_moments
    sink.publish(
        clipped_rows=pipeline.clipped.rows.select(*_CLIPPED_COLUMNS),
        singular_spectrum=spectrum_table(spark, pipeline.components),
        principal_components=loadings_table(spark, pipeline.components),
        variance_inflation=vif_table(spark, scaled_moments),
        feature_covariance=covariance_table(spark, scaled_moments),
        component_covariance=covariance_table(
            spark, moments(pipeline.projected.train, COMPONENTS)
        ),
    )
    reduced_table = sink.table(REDUCED_ROWS.name)
    reduced_table.replace(
        pipeline.projected.rows.select(*REDUCED_ROWS.columns, "split"), progress
    )
    return reduced_table.read()


def prepare_model_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write ``clipped_rows``, ``reduced_rows`` and collinearity diagnostics from the feature table."""
    return store_model_tables(
        load_preparation(spark, data_dir), Output(spark, output, "model-table")
    )


def model_table_csv_handoff(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the reduced table as CSV with a header, read it back with its schema, and split it chronologically."""
    path = Output(spark, output, "handoff").path("reduced_rows_csv")
    export_csv(load(spark, data_dir, REDUCED_ROWS), path)
    return split_by_time(read_export(spark, path, REDUCED_ROWS)).rows.select(
        *REDUCED_ROWS.columns, "split"
    )


def chronological_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number matches with complete features chronologically and split them into warm-up, training and test sets."""
    numbered_df = load_preparation(spark, data_dir).split.numbered("row_pos")
    return numbered_df.select("match_id", "pseudo_date", "row_pos", "split")


def clip_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clip feature values to [Q1 - 1.5 * IQR, Q3 + 1.5 * IQR], using exact quartiles."""
    return load_preparation(spark, data_dir).clipped.rows.select(*_CLIPPED_COLUMNS)


def approx_clip_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each numeric feature's quartiles and clipping bounds in a single scan."""
    return approximate_fences(load(spark, data_dir, FEATURE_ROWS), NUMERIC_FEATURES)


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the clipped numeric features of all rows using the training mean and standard deviation."""
    return load_preparation(spark, data_dir).projected.rows.select(
        "match_id", "split", *NUMERIC_FEATURES
    )


def encode_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode the categories seen in training, returning one row per match and indicator."""
    split = load_preparation(spark, data_dir).split.drop_warmup()
    return (
        OneHotEncoder.fit(split.train, CATEGORIES)
        .stacked(split.rows)
        .select("match_id", "indicator", "split", "flag")
    )


def feature_covariance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the covariances and correlations of the scaled training features."""
    return covariance_table(spark, load_preparation(spark, data_dir).scaled_moments)


def variance_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the variance inflation factor (VIF) of each numeric feature."""
    return vif_table(spark, load_preparation(spark, data_dir).scaled_moments)


def singular_spectrum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report singular values, explained variance, the condition number, and the component count for 95% variance."""
    return spectrum_table(spark, load_preparation(spark, data_dir).components)


def principal_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the principal component loadings of the scaled training features."""
    return loadings_table(spark, load_preparation(spark, data_dir).components)


def discriminant_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project every match onto the linear discriminant that best separates wins from losses."""
    return load_preparation(spark, data_dir).projected.rows.select(
        "match_id", "split", LABEL, "score"
    )


def discriminant_histogram(
    spark: SparkSession, data_dir: str, *, bins: int = 10
) -> DataFrame:
    """Compute a histogram of training discriminant scores for each class (win or loss)."""
    return class_histogram(
        load_preparation(spark, data_dir).projected.train, "score", LABEL, bins
    )
