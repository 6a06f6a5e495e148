"""Test whitening against a dense eigendecomposition. Vectors built in this module are synthetic."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from matchform.llm import jobs
from matchform.llm.chebyshev import leading_eigenpairs
from matchform.llm.whitening import fit_whitening
from tests.comparing import assert_close, frame
from tests.llm.corpus import read_sample_table

SPECTRA = {
    "flat": np.linspace(1.3, 1.0, 200),
    "falling": 1 / np.arange(1.0, 201) ** 2,
    "one giant": np.r_[1e7, np.linspace(2, 1, 199)],
    "low rank": np.r_[5.0, 4, 3, np.zeros(197)],
    "ties": np.r_[np.full(12, 2.0), np.linspace(1, 0, 188)],
    "a few far below": np.r_[np.linspace(1.01, 1.0, 198), 0, 0],
    "wide cluster": np.r_[np.linspace(1 + 1e-5, 1, 60), np.linspace(0.5, 0, 140)],
    "nothing": np.zeros(200),
}


def solve_eigenpairs(spectrum):
    basis = np.linalg.qr(np.random.default_rng(1).normal(size=(len(spectrum),) * 2)).Q
    matrix = basis * spectrum @ basis.T
    block_widths = []

    def multiply(block):
        block_widths.append(block.shape[1])
        return matrix @ block

    return (
        matrix,
        leading_eigenpairs(multiply, len(spectrum), 8, 1e-12, seed=0),
        block_widths,
    )


@pytest.mark.parametrize("name", SPECTRA)
def test_solver_returns_leading_eigenpairs_within_tolerance(name):
    (matrix, pairs, block_widths), scale = (
        solve_eigenpairs(SPECTRA[name]),
        SPECTRA[name][0] or 1,
    )
    assert_close(pairs.values / scale, SPECTRA[name][:8] / scale, 1e-12)
    assert_close(pairs.vectors.T @ pairs.vectors, np.eye(8), 1e-12)
    assert (
        np.linalg.norm(
            matrix @ pairs.vectors - pairs.vectors * pairs.values, axis=0
        ).max()
        <= 1.1e-12 * scale
    )
    # The block only needs the full dimension when nearly all eigenvalues cluster at one end of the spectrum.
    assert (
        max(block_widths) < len(matrix) and len(block_widths) < 120
    ) or name == "a few far below"


def test_chebyshev_filter_needs_10x_fewer_matmuls_than_subspace_iteration():
    baseline_matmuls = math.log(1e-12) / math.log(
        SPECTRA["flat"][32] / SPECTRA["flat"][7]
    )
    assert len(solve_eigenpairs(SPECTRA["flat"])[2]) < baseline_matmuls / 10


def check_report(report, embeddings):
    ids, points = zip(
        *(
            (vec_id, [math.floor(1024 * x) + 100_000 for x in vector])
            for vec_id, vector in embeddings
        )
    )
    n = len(points)
    sums = [sum(column) for column in zip(*points)]
    centred = np.array(points) - np.array(sums) / n
    eigvals, eigvecs = (
        part[..., ::-1] for part in np.linalg.eigh(centred.T @ centred / n)
    )
    width = min(8, np.linalg.matrix_rank(centred, 1e-6))
    report = frame(report, "component", "vec_id")
    order = np.argsort(ids, kind="stable")
    assert list(report.vec_id) == sorted(ids) * width and set(report.n) == {n}
    deviations = [
        sum((n * x - total) ** 2 for x, total in zip(points[i], sums)) for i in order
    ]
    assert list(report.deviation) == deviations * width
    actual = report.whitened.to_numpy().reshape(width, n).T
    expected = centred[order] @ eigvecs[:, :width]
    assert_close(
        actual * np.sign((actual * expected).sum(axis=0)),
        expected / np.sqrt(eigvals[:width]),
        1e-8,
    )
    assert_close(report.explained, np.repeat(eigvals[:width] / eigvals.sum(), n))
    assert report.identity_error.nunique() == 1 and report.identity_error[0] < 1e-10


def test_report_matches_reference_on_sample_embeddings(spark, medium_dir):
    embeddings = read_sample_table(medium_dir, "embeddings", "vec_id", "embedding")
    check_report(jobs.whitening_report(spark, medium_dir), embeddings)


def test_report_drops_invalid_vectors_and_keeps_duplicates(spark, tmp_path):
    valid_rows = [
        *enumerate(np.random.default_rng(0).normal(size=(5, 40)).tolist())
    ] * 2
    invalid_vectors = [
        None,
        [],
        [1.0],
        *([value] + [0.0] * 39 for value in (None, math.nan, math.inf, -math.inf)),
    ]
    ids, vectors = zip(*valid_rows, *enumerate(invalid_vectors, 100))
    pq.write_table(
        pa.table({"vec_id": ids, "embedding": vectors, "point": ids}),
        tmp_path / "embeddings.parquet",
    )
    check_report(jobs.whitening_report(spark, str(tmp_path)), valid_rows)


def test_whitens_high_dimensional_vectors_with_large_mean_and_preserves_extra_columns(
    spark,
):
    rng = np.random.default_rng(0)
    x = (
        1e6
        + rng.normal(size=(300, 4)) @ rng.normal(size=(4, 3_000))
        + rng.normal(size=(300, 3_000)) / 10
    )
    extra_columns = dict.fromkeys(
        ["values", "slab", "length", "count", "odd.name", "WHITENED"], ["x"] * 300
    )
    df = spark.createDataFrame(
        pa.table({"vec_id": [None, *range(299)], "embedding": list(x), **extra_columns})
    )
    model = fit_whitening(df.repartition(3), n_components=3)
    assert_close(model.variances, np.linalg.svdvals(x - x.mean(axis=0))[:3] ** 2 / 300)
    result = model.transform(df).drop("embedding").toArrow()
    assert_close(
        np.cov(np.array(result["whitened"].to_pylist()).T, bias=True), np.eye(3), 1e-8
    )
    assert (
        model.residual <= 1e-12
        and result["odd.name"].to_pylist() == result["slab"].to_pylist() == ["x"] * 300
    )


@pytest.mark.parametrize("n_rows", [0, 1, 7])
def test_zero_variance_yields_no_components(spark, tmp_path, n_rows):
    df = spark.range(n_rows).selectExpr(
        "id AS vec_id", "array(0.1D, 0.7D) AS embedding"
    )
    assert [row.whitened for row in fit_whitening(df).transform(df).collect()] == [
        []
    ] * n_rows
    df.write.parquet(str(tmp_path / "embeddings.parquet"))
    assert jobs.whitening_report(spark, str(tmp_path)).collect() == []
