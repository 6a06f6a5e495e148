"""Matrix-free solver for the leading eigenpairs of a covariance matrix, using only products with blocks of vectors.

Implements Chebyshev-filtered subspace iteration (Zhou and Saad, 2007). A polynomial that damps the unwanted
eigenvalues and grows rapidly beyond them is applied to the block via its three-term recurrence, at one matrix product
per degree. Each filter is followed by a QR factorization and a Rayleigh-Ritz step, until the requested pairs converge.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from itertools import count
from typing import NamedTuple

import numpy as np

MatMulFn = Callable[[np.ndarray], np.ndarray]

_MIN_GUARD_VECTORS = 24
_MAX_DEGREE = 8
# Maximum amplification of the first direction relative to the last, so the last keeps half its significant digits.
_MAX_GROWTH = 1e8
_FILTERS_PER_WIDTH = 6


class RitzPairs(NamedTuple):
    """Approximate eigenpairs in descending order of eigenvalue.

    ``vectors`` has orthonormal columns, and ``images`` is the product of the matrix with ``vectors``.
    """

    values: np.ndarray
    vectors: np.ndarray
    images: np.ndarray

    @classmethod
    def within(cls, block: np.ndarray, matmul: MatMulFn) -> RitzPairs:
        """Compute the Ritz pairs for the span of ``block`` (Rayleigh-Ritz projection)."""
        basis = np.linalg.qr(block).Q
        images = matmul(basis)
        values, rotation = np.linalg.eigh(basis.T @ images)
        return cls(values[::-1], basis @ rotation[:, ::-1], images @ rotation[:, ::-1])

    @property
    def residuals(self) -> np.ndarray:
        """Residual norm (backward error) of each pair, relative to the largest Ritz value."""
        return np.linalg.norm(self.images - self.vectors * self.values, axis=0) / (
            self.values[0] or 1.0
        )

    def first(self, n_pairs: int) -> RitzPairs:
        return RitzPairs(
            self.values[:n_pairs], self.vectors[:, :n_pairs], self.images[:, :n_pairs]
        )


def _apply_chebyshev_filter(
    pairs: RitzPairs,
    matmul: MatMulFn,
    lower_bound: float,
    n_pairs: int,
    tolerance: float,
) -> np.ndarray:
    """Damp eigenvalues between ``lower_bound`` and the smallest Ritz value. Converged leading vectors are locked."""
    residual_ratios = pairs.residuals[:n_pairs] / tolerance
    n_locked = int(np.argmax(residual_ratios > 1))
    locked = pairs.vectors[:, :n_locked]
    centre = (lower_bound + pairs.values[-1]) / 2
    radius = max(pairs.values[-1] - centre, np.finfo(float).eps * pairs.values[0])
    growth_rates = np.arccosh(
        np.maximum((pairs.values[:n_pairs] - centre) / radius, 1 + 1e-9)
    )
    required_degree = math.ceil(
        (np.arccosh(np.maximum(2 * residual_ratios, 1)) / growth_rates).max()
    )
    degree = min(
        required_degree,
        _MAX_DEGREE,
        int(math.log(_MAX_GROWTH) / growth_rates[n_locked]),
    )

    def shift_and_deflate(block: np.ndarray, images: np.ndarray) -> np.ndarray:
        shifted = (images - centre * block) / radius
        return shifted - locked @ (locked.T @ shifted)

    previous = pairs.vectors[:, n_locked:]
    current = shift_and_deflate(previous, pairs.images[:, n_locked:])
    for _ in range(degree - 1):
        previous, current = (
            current,
            2 * shift_and_deflate(current, matmul(current)) - previous,
        )
    return np.hstack([locked, current])


def leading_eigenpairs(
    matmul: MatMulFn, dim: int, n_pairs: int, tolerance: float, seed: int
) -> RitzPairs:
    """Compute the top ``n_pairs`` eigenpairs of a positive semi-definite matrix, with residuals within ``tolerance``.

    The block includes guard vectors, because the convergence rate depends on the gap to the first eigenvalue outside
    it. If the requested eigenvalues lie in a cluster wider than the block, the block size is doubled.
    """
    rng = np.random.default_rng(seed)
    block_size = min(dim, n_pairs + max(n_pairs, _MIN_GUARD_VECTORS))
    pairs = RitzPairs.within(rng.normal(size=(dim, block_size)), matmul)
    lower_bound = max(pairs.values[-1] - 2 * pairs.residuals[-1] * pairs.values[0], 0.0)
    for iteration in count(1):
        max_residual = pairs.residuals[:n_pairs].max()
        if max_residual <= tolerance:
            return pairs.first(n_pairs)
        if block_size == dim:
            raise ArithmeticError(
                f"rounding leaves a residual of {max_residual:.1e}, above the tolerance of {tolerance:.1e}"
            )
        block = _apply_chebyshev_filter(pairs, matmul, lower_bound, n_pairs, tolerance)
        if iteration % _FILTERS_PER_WIDTH == 0:
            block_size = min(dim, 2 * block_size)
            block = np.hstack(
                [block, rng.normal(size=(dim, block_size - block.shape[1]))]
            )
        next_pairs = RitzPairs.within(block, matmul)
        # The bound is an estimate. A Ritz value below it means the filter also amplified the low end of the spectrum.
        if next_pairs.values[-1] < lower_bound and lower_bound > 0:
            lower_bound = 0.0
            next_pairs = pairs if len(pairs.values) == block_size else next_pairs
        pairs = next_pairs
