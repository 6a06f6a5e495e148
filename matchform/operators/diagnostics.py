"""Diagnostic tables for feature distributions and multicollinearity."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from matchform.functions.literals import number, quoted
from matchform.operators.moments import Moments
from matchform.operators.transforms import PrincipalComponents
from matchform.session import create_small_df


def covariance_table(spark: SparkSession, moments: Moments) -> DataFrame:
    """Return the sample covariance and correlation of every ordered pair of columns."""
    covariance = moments.covariance()
    correlation = moments.correlation()
    rows = [
        (moments.columns[i], moments.columns[j], value, correlation[i, j])
        for (i, j), value in np.ndenumerate(covariance)
    ]
    return create_small_df(
        spark,
        rows,
        "feature_i string, feature_j string, covariance double, correlation double",
    )


def vif_table(spark: SparkSession, moments: Moments) -> DataFrame:
    return create_small_df(
        spark,
        zip(moments.columns, moments.variance_inflation()),
        "feature string, vif double",
    )


def spectrum_table(
    spark: SparkSession,
    components: PrincipalComponents,
    variance_threshold: float = 0.95,
) -> DataFrame:
    """Return each component's singular value and explained variance ratio.

    Every row also has the number of components needed to reach ``variance_threshold``, and the condition number.
    """
    singular_values = components.singular_values()
    ratios = singular_values**2 / ((singular_values**2).sum() or np.nan)
    n_needed = next(
        (
            i + 1
            for i, cumulative in enumerate(ratios.cumsum())
            if cumulative >= variance_threshold
        ),
        None,
    )
    condition_number = (
        singular_values[0] / singular_values[-1]
        if singular_values[-1] and len(singular_values) > 1
        else None
    )
    rows = [
        (i + 1, *row, n_needed, condition_number)
        for i, row in enumerate(zip(singular_values, ratios, ratios.cumsum()))
    ]
    return create_small_df(
        spark,
        rows,
        "component int, singular_value double, variance_share double, cumulative_share double,"
        " components_needed int, condition_number double",
    )


def loadings_table(spark: SparkSession, components: PrincipalComponents) -> DataFrame:
    """Return each component's feature loadings and explained sample variance."""
    moments = components.fitted_on
    rows = [
        (
            i + 1,
            feature,
            loading,
            sum_of_squares / (moments.n - 1) if moments.n > 1 else None,
        )
        for i, (loadings, sum_of_squares) in enumerate(
            zip(components.loadings, components.sums_of_squares)
        )
        for feature, loading in zip(moments.columns, loadings)
    ]
    return create_small_df(
        spark,
        rows,
        "component int, feature string, loading double, explained_variance double",
    )


def class_histogram(
    df: DataFrame,
    value_column: str,
    label_column: str,
    bins: int = 10,
    shared_bins: bool = False,
) -> DataFrame:
    """Return counts and densities of ``value_column`` in equal-width bins for classes 0 and 1, including empty bins.

    Bins cover each class's own range, or the combined range with ``shared_bins``. Only the last bin is right-inclusive.
    """
    labelled = df.selectExpr(
        f"{quoted(label_column)} AS label", f"{quoted(value_column)} AS value"
    )
    labelled = labelled.where("label IN (0, 1) AND value IS NOT NULL")
    ranges = sorted(
        labelled.groupBy("label").agg(F.min("value"), F.max("value")).collect()
    )
    edges = {}
    for label, low, high in ranges:
        if shared_bins:
            low = min(row[1] for row in ranges)
            high = max(row[2] for row in ranges)
        edges[label] = np.linspace(
            *((low, high) if low < high else (low - 0.5, high + 0.5)), bins + 1
        )

    def bin_index_sql(label: int) -> str:
        return " + ".join(
            [
                "0",
                *(
                    f"int(value >= {number(edge)})"
                    for edge in edges.get(label, [])[1:-1]
                ),
            ]
        )

    counts = {label: np.zeros(bins, int) for label in edges}
    for label, i, count in (
        labelled.groupBy(
            "label", expr(f"if(label = 0, {bin_index_sql(0)}, {bin_index_sql(1)})")
        )
        .count()
        .collect()
    ):
        counts[label][i] = count
    rows = [
        (
            label,
            i,
            bin_edges[i],
            bin_edges[i + 1],
            count,
            count * bins / (counts[label].sum() * (bin_edges[-1] - bin_edges[0])),
        )
        for label, bin_edges in edges.items()
        for i, count in enumerate(counts[label])
    ]
    schema = f"{quoted(label_column)} int, bin_no int, bin_start double, bin_end double, n_rows bigint, density double"
    return create_small_df(df.sparkSession, rows, schema)
