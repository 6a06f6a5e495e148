"""PCA for high-dimensional vectors, using subspace iteration on a tiled scatter matrix.

The driver holds only a block of roughly as many vectors as there are retained components. That number is not known in
advance, so the block starts small and grows until it covers the target variance with enough margin to converge quickly.
"""

from __future__ import annotations

import logging
import math
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from matchform.functions.hashing import DEFAULT_SEED
from matchform.operators.tiles import TiledScatter
from matchform.operators.transforms import normalize_loading_signs
from matchform.operators.vectors import from_matrix, to_matrix

_log = logging.getLogger(__name__)

MAX_LOADINGS = 1 << 25
_INITIAL_BLOCK_WIDTH = 32
# Each iteration scales the error by roughly the ratio of the block's smallest eigenvalue to the smallest retained one.
_SLOWEST_RATE = 0.3


def _required_block_width(
    variances: np.ndarray, n_components: int, target_variance: float
) -> int:
    """Estimate the width needed to reach the target variance, given that extra components add at most ``variances[-1]``."""
    width = len(variances)
    if n_components > width:
        return max(
            2 * width,
            width
            + math.ceil((target_variance - variances.sum()) / max(variances[-1], 1e-3)),
        )
    return (
        2 * width
        if variances[-1] > _SLOWEST_RATE * variances[n_components - 1]
        else width
    )


@dataclass(frozen=True)
class WideComponents:
    """A PCA model with unit-norm ``loadings`` columns and the standardized data's sample ``variances`` along them."""

    n_rows: int
    mean: np.ndarray
    scale: np.ndarray
    loadings: np.ndarray
    variances: np.ndarray
    total_variance: float

    @classmethod
    def fit(
        cls,
        scatter: TiledScatter,
        variance_ratio: float = 0.95,
        tolerance: float = 1e-8,
    ) -> WideComponents:
        """Fit the fewest components that explain ``variance_ratio`` of the variance, or none if the data is constant.

        Each has a residual of at most ``tolerance`` times the largest variance, and its largest loading is positive.
        """
        if not 0 < variance_ratio <= 1:
            raise ValueError(
                "the wanted share of the variance must be above 0 and at most 1"
            )
        n_rows = scatter.n_rows
        scale = scatter.scale
        n_dims = len(scatter.mean)
        if not scatter.variance.any():
            return cls(
                n_rows, scatter.mean, scale, np.zeros((n_dims, 0)), np.zeros(0), 0.0
            )
        total_variance = np.count_nonzero(scatter.variance) * n_rows / (n_rows - 1)
        target_variance = (variance_ratio - 1e-12) * total_variance
        rng = np.random.default_rng(DEFAULT_SEED)
        cov_product, width = np.zeros((n_dims, 0)), min(n_dims, _INITIAL_BLOCK_WIDTH)
        for step in count(1):
            if n_dims * width > MAX_LOADINGS:
                raise ValueError(
                    f"{width} components of {n_dims} loadings are too many; ask for a smaller share"
                )
            basis = np.linalg.qr(
                np.hstack(
                    [
                        cov_product,
                        rng.normal(size=(n_dims, width - cov_product.shape[1])),
                    ]
                )
            ).Q
            has_new_vectors = width > cov_product.shape[1]
            cov_product = scatter.times(basis / scale[:, None]) / (
                scale[:, None] * (n_rows - 1)
            )
            variances, rotation = (
                part[..., ::-1] for part in np.linalg.eigh(basis.T @ cov_product)
            )
            loadings, cov_product = basis @ rotation, cov_product @ rotation
            n_components = np.count_nonzero(variances.cumsum() < target_variance) + 1
            residual = (
                np.linalg.norm(cov_product - loadings * variances, axis=0)[
                    :n_components
                ].max()
                / variances[0]
            )
            _log.info(
                "step %d with %d vectors leaves a residual of %.1e",
                step,
                width,
                residual,
            )
            if width == n_dims or (n_components <= width and residual <= tolerance):
                components = normalize_loading_signs(loadings.T[:n_components]).T
                return cls(
                    n_rows,
                    scatter.mean,
                    scale,
                    components,
                    np.maximum(variances[:n_components], 0.0),
                    total_variance,
                )
            if not has_new_vectors:
                width = min(
                    n_dims,
                    _required_block_width(variances, n_components, target_variance),
                )

    def scores(self, spark: SparkSession, vector_col: Column) -> Column:
        """Return an array of unwhitened scores per row. Vectors must be finite and match the fitted dimension."""
        broadcast_params = spark.sparkContext.broadcast(
            (self.mean, self.loadings / self.scale[:, None])
        )

        def project(vectors: pa.Array) -> pa.Array:
            mean, weights = broadcast_params.value
            return from_matrix((to_matrix(vectors) - mean) @ weights)

        return arrow_udf(project, "array<double>")(vector_col)

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return the loadings and variance statistics, with one row per component and vector position."""
        component, position = (
            axis.ravel() for axis in np.indices(self.loadings.T.shape, np.int32)
        )
        columns = {
            "component": component + 1,
            "position": position,
            "loading": self.loadings.T.ravel(),
            "explained_variance": self.variances[component],
            "singular_value": np.sqrt((self.n_rows - 1) * self.variances)[component],
            "cumulative_share": self.variances.cumsum()[component]
            / self.total_variance,
        }
        return spark.createDataFrame(pa.table(columns))
