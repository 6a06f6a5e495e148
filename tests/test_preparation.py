"""Tests for dimensionality reduction and diagnostics against a NumPy reference implementation."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from matchform.operators.diagnostics import class_histogram, vif_table, spectrum_table
from matchform.operators.moments import moments
from matchform.operators.transforms import (
    Clipper,
    OneHotEncoder,
    PrincipalComponents,
    standardize,
)
from matchform.plans import preparation
from matchform.sources.schemas import COMPONENTS, NUMERIC_FEATURES
from tests.comparing import assert_close, frame, rows, stored

NUMERIC = list(NUMERIC_FEATURES)


class ReferencePreparation:
    """Reference preprocessing of a directory's feature table, with rows in chronological order."""

    def __init__(self, folder):
        table = pd.read_parquet(f"{folder}/feature_rows.parquet").dropna(
            subset=["pseudo_date", *NUMERIC]
        )
        self.folder = folder
        self.rows = table.sort_values(["pseudo_date", "match_num", "match_id"])[
            len(table) // 10 :
        ]
        self.n_train = len(self.rows) * 4 // 5
        q1, q3 = np.quantile(self.rows[NUMERIC], [0.25, 0.75], axis=0)
        clipped = (
            self.rows[NUMERIC].to_numpy().clip(2.5 * q1 - 1.5 * q3, 2.5 * q3 - 1.5 * q1)
        )
        self.scaled = (clipped - clipped[: self.n_train].mean(axis=0)) / clipped[
            : self.n_train
        ].std(axis=0)
        self.train = self.scaled[: self.n_train]
        _, self.singular_values, axes = np.linalg.svd(self.train, full_matrices=False)
        self.axes = np.array(
            [axis * np.sign(axis[abs(axis).argmax()]) for axis in axes]
        )

    def in_time_order(self, df):
        return frame(df).set_index("match_id").loc[self.rows.match_id]


@pytest.fixture(scope="module", params=["small_dir", "crowded_dir"])
def direct(request):
    return ReferencePreparation(request.getfixturevalue(request.param))


def test_model_table_contains_pca_scores(spark, direct, tmp_path):
    for _ in range(2):
        reduced = direct.in_time_order(
            preparation.prepare_model_table(spark, direct.folder, str(tmp_path))
        )
    assert_close(reduced[list(COMPONENTS)], direct.scaled @ direct.axes[:7].T)
    assert list(reduced.split == "train") == [
        i < direct.n_train for i in range(len(reduced))
    ]
    assert_close(reduced.best_of_5, direct.rows.best_of == 5)
    assert stored(spark, tmp_path, "clipped_rows").count() == len(direct.rows)
    correlations = frame(
        stored(spark, tmp_path, "component_covariance"), "feature_i", "feature_j"
    ).correlation
    assert_close(correlations, np.eye(7).ravel())


def test_spectrum_and_loadings_match_reference(spark, direct):
    spectrum = frame(preparation.singular_spectrum(spark, direct.folder))
    variance_ratios = direct.singular_values**2 / direct.train.size
    assert_close(spectrum.singular_value, direct.singular_values)
    assert_close(spectrum.cumulative_share, variance_ratios.cumsum())
    assert_close(spectrum.condition_number, np.linalg.cond(direct.train))
    assert set(spectrum.components_needed) == {
        1 + np.searchsorted(variance_ratios.cumsum(), 0.95)
    }
    loadings = frame(preparation.principal_components(spark, direct.folder))
    assert_close(
        loadings.pivot(index="component", columns="feature", values="loading")[NUMERIC],
        direct.axes,
    )
    assert_close(
        loadings.explained_variance[::8],
        direct.singular_values**2 / (direct.n_train - 1),
    )


def test_variance_inflation_matches_reference(spark, direct):
    actual = (
        frame(preparation.variance_inflation(spark, direct.folder))
        .set_index("feature")
        .vif[NUMERIC]
    )
    residuals = [
        np.linalg.lstsq(np.delete(direct.train, i, 1), direct.train[:, i])[1][0]
        for i in range(8)
    ]
    assert_close(actual, direct.n_train / np.array(residuals))


def test_discriminant_scores_and_histogram_match_reference(spark, direct):
    table = direct.rows
    x = np.column_stack(
        [
            direct.scaled,
            table.rusty_diff == 0,
            table.rusty_diff == 1,
            table.best_of == 5,
        ]
    )
    x = x - x[: direct.n_train].mean(axis=0)
    labels = table.log_target.to_numpy()[: direct.n_train]
    # With two classes, the least-squares coefficients are proportional to Fisher's discriminant direction.
    scores = x @ np.linalg.lstsq(x[: direct.n_train], labels)[0]
    class_scores = [scores[: direct.n_train][labels == label] for label in (0, 1)]
    pooled_std = np.sqrt(
        sum(group.var() * len(group) for group in class_scores) / (direct.n_train - 2)
    )
    assert_close(
        direct.in_time_order(
            preparation.discriminant_scores(spark, direct.folder)
        ).score,
        scores / pooled_std,
    )
    histogram = frame(
        preparation.discriminant_histogram(spark, direct.folder), "log_target", "bin_no"
    )
    for label, bins in histogram.groupby("log_target"):
        density, edges = np.histogram(class_scores[label] / pooled_std, density=True)
        assert_close(
            bins[["bin_start", "bin_end", "density"]],
            np.column_stack([edges[:-1], edges[1:], density]),
        )
        assert bins.n_rows.sum() == len(class_scores[label])


def test_approx_quartiles_are_within_rank_tolerance(spark, medium_dir):
    table = pd.read_parquet(f"{medium_dir}/feature_rows.parquet")
    for row in preparation.approx_clip_bounds(spark, medium_dir).collect():
        values = table[row.feature].dropna()
        assert row.n_values == len(values)
        assert row.upper_fence == pytest.approx(row.q3 + 1.5 * (row.q3 - row.q1))
        for quantile, estimate in ((0.25, row.q1), (0.5, row.median), (0.75, row.q3)):
            assert (
                (values < estimate).mean() - 0.001
                <= quantile
                <= (values <= estimate).mean() + 0.001
            )


def test_diagnostics_detect_constant_and_collinear_columns(spark):
    a, b = np.random.default_rng(0).normal(size=(2, 50))
    df = spark.createDataFrame(
        pa.table({"a": a, "b": b + 1e8, "constant": np.full(50, 0.1), "twice_a": 2 * a})
    )
    summary = moments(df, df.columns)
    assert_close(summary.variance, [a.var(), b.var(), 0, 4 * a.var()], tolerance=1e-7)
    assert [vif is None for _, vif in rows(vif_table(spark, summary))] == [
        True,
        False,
        True,
        True,
    ]
    spectrum = frame(
        spectrum_table(spark, PrincipalComponents.fit(summary.standardized()))
    )
    assert list(spectrum.singular_value[2:]) == [0, 0]
    assert spectrum.condition_number.isna().all()
    assert rows(standardize(df, summary).select("constant").distinct()) == [(0.0,)]


def test_clipping_preserves_nulls(spark):
    df = spark.createDataFrame(pa.table({"x": [1.0, 2.0, 3.0, 4.0, 100.0, None]}))
    assert rows(Clipper.fit(df, ["x"]).transform(df)) == [
        (1,),
        (2,),
        (3,),
        (4,),
        (7,),
        (None,),
    ]


def test_first_and_unseen_categories_encode_as_zeros(spark):
    df = spark.createDataFrame(pa.table({"x": [-1.0, 0.0, 1.0, 2.0, None]}))
    encoded_df = OneHotEncoder.fit(df.where("x IS DISTINCT FROM 2"), ["x"]).transform(
        df
    )
    assert encoded_df.columns == ["x", "x_0", "x_1"]
    assert rows(encoded_df) == [
        (-1, 0, 0),
        (0, 1, 0),
        (1, 0, 1),
        (2, 0, 0),
        (None, 0, 0),
    ]
    assert OneHotEncoder.fit(df.where("x = 0"), ["x"]).stacked(df).count() == 0


def test_histogram_uses_unit_range_for_single_valued_class(spark):
    df = spark.createDataFrame(
        pa.table({"score": [3.0, 3.0, None], "label": [1, 1, 0]})
    )
    assert rows(class_histogram(df, "score", "label", bins=2)) == [
        (1, 0, 2.5, 3, 0, 0),
        (1, 1, 3, 3.5, 2, 2),
    ]
