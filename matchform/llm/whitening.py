"""PCA whitening: centre embeddings, project them onto their top principal components and scale to unit variance.

The covariance matrix is never materialized. Each pass multiplies it by a tall, skinny matrix Q by summing X'(XQ) across
tasks, where X is centred, so the tasks and driver hold only a few dozen vectors' worth of state. No vector is shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from matchform.functions.hashing import DEFAULT_SEED
from matchform.llm.chebyshev import leading_eigenpairs
from matchform.models.training import sum_over_partitions
from matchform.operators.vectors import (
    VectorDataset,
    as_doubles,
    from_matrix,
    filter_by_length,
    to_matrix,
    get_valid_vectors,
)
from matchform.session import task_count

# Sizes are in vector elements.
_BLOCK_VALUES = 1 << 17
_MIN_TASK_VALUES = 1 << 21
_MAX_TASK_VALUES = 1 << 24
# Rounding noise thresholds: variance relative to the largest variance, and standard deviation relative to the mean.
_NOISE_VARIANCE = 1e-11
_NOISE_DEVIATION = 1e-14


@dataclass(frozen=True)
class Whitening:
    """A fitted whitening transform and its diagnostics.

    ``components`` has unit-norm columns, and ``variances`` holds their population variances in descending order.
    ``residual`` is the largest eigenpair residual norm |Vv - ev|, relative to the first variance. ``identity_error`` is
    the largest absolute difference between the whitened training covariance and the identity, from a separate pass.
    """

    n_rows: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float = 0.0
    residual: float = 0.0
    identity_error: float = 0.0

    @property
    def explained(self) -> np.ndarray:
        return self.variances / (self.total_variance or 1.0)

    def transform(
        self, df: DataFrame, input_col: str = "embedding", output_col: str = "whitened"
    ) -> DataFrame:
        """Keep rows with a finite vector of the fitted length and add the whitened vector as ``output_col``.

        An existing ``output_col`` is overwritten. Other columns pass through and may contain nulls or duplicates.
        """
        mean = self.sums / max(self.n_rows, 1)
        projection = self.components / np.sqrt(self.variances)

        def whiten(vectors: pa.Array) -> pa.Array:
            # Unlike a BLAS product, ``einsum`` computes every row the same way, so equal vectors stay equal.
            return from_matrix(
                np.einsum("ij,jk->ik", to_matrix(vectors) - mean, projection)
            )

        whitened = arrow_udf(whiten, "array<double>")(as_doubles(input_col))
        return filter_by_length(df, input_col, len(mean)).withColumn(
            output_col, whitened
        )


class _CachedMatrixBlocks:
    """Vectors cached as matrix blocks, far cheaper to send to Python than arrays. Lost blocks are recomputed."""

    def __init__(self, vectors: VectorDataset):
        self._length = vectors.length
        block_rows = _BLOCK_VALUES // vectors.length + 1

        def pack_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start in range(0, len(batch), block_rows):
                    yield pa.record_batch(
                        {
                            "slab": [
                                to_matrix(
                                    batch["values"].slice(start, block_rows)
                                ).tobytes()
                            ]
                        }
                    )

        values_df = vectors.rows.select(vectors.values.alias("values"))
        n_values = vectors.n_rows * vectors.length
        self._n_partitions = task_count(
            values_df.sparkSession, n_values, _MIN_TASK_VALUES, _MAX_TASK_VALUES
        )
        self._slabs = values_df.coalesce(self._n_partitions).mapInArrow(
            pack_blocks, "slab binary"
        )

    def __enter__(self) -> _CachedMatrixBlocks:
        self._slabs.persist()
        return self

    def __exit__(self, *_) -> None:
        self._slabs.unpersist()

    def total(
        self, summarize: Callable[[np.ndarray], Any], centre: np.ndarray | float = 0.0
    ) -> Any:
        """Sum ``summarize(block - centre)`` over all blocks in a single pass."""
        length = self._length

        def summarize_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[Any]:
            for batch in batches:
                for block in batch["slab"]:
                    yield summarize(
                        np.frombuffer(block.as_buffer()).reshape(-1, length) - centre
                    )

        return sum_over_partitions(self._slabs, self._n_partitions, summarize_partition)


def fit_whitening(
    df: DataFrame,
    input_col: str = "embedding",
    n_components: int = 8,
    tolerance: float = 1e-12,
    seed: int = DEFAULT_SEED,
) -> Whitening:
    """Fit the top ``n_components`` principal components of ``input_col`` to a ``residual`` of at most ``tolerance``.

    Vectors are skipped if they are null or empty, contain a null or non-finite element, or differ from the most common
    length. All others are used, regardless of norm and including duplicates. Other columns are ignored.
    Each component's largest-magnitude element is positive, and components with equal variance form an arbitrary
    orthonormal basis. Zero-variance directions cannot be whitened, so fewer components may be returned: none if the
    input is empty or all vectors are identical.
    """
    if n_components < 1:
        raise ValueError("at least one component must be asked for")
    vectors = get_valid_vectors(df, input_col)
    n_rows = vectors.n_rows
    if not n_rows:
        return Whitening(0, np.zeros(0), np.zeros((0, 0)), np.zeros(0))
    with _CachedMatrixBlocks(vectors) as blocks:
        sums = blocks.total(lambda x: x.sum(axis=0))
        mean = sums / n_rows

        def multiply_by_covariance(basis: np.ndarray) -> np.ndarray:
            return blocks.total(lambda x: x.T @ (x @ basis), mean) / n_rows

        eigenpairs = leading_eigenpairs(
            multiply_by_covariance, vectors.length, n_components, tolerance, seed
        )
        noise_floor = _NOISE_VARIANCE * eigenpairs.values[0] + _NOISE_DEVIATION**2 * (
            mean @ mean
        )
        variances, components, _ = eigenpairs.first(
            np.count_nonzero(eigenpairs.values > noise_floor)
        )
        components = components * np.sign(
            components[abs(components).argmax(axis=0), np.arange(len(variances))]
        )

        def compute_fit_stats(x: np.ndarray) -> tuple[float, np.ndarray]:
            whitened = x @ (components / np.sqrt(variances))
            return np.vdot(x, x), whitened.T @ whitened

        sum_squares, gram_matrix = blocks.total(compute_fit_stats, mean)
    error = abs(gram_matrix / n_rows - np.eye(len(variances))).max(initial=0.0)
    return Whitening(
        n_rows,
        sums,
        components,
        variances,
        sum_squares / n_rows,
        eigenpairs.residuals.max(),
        float(error),
    )
