"""Compute the leading eigenpairs of a covariance matrix using only its products with small blocks of vectors.

Uses Chebyshev-filtered subspace iteration (Zhou, Saad, Tiago and Chelikowsky, 2006). Each product costs a pass over
the data, and among polynomials of a given degree bounded on an interval, Chebyshev's grow fastest outside it.
The interval is therefore chosen to cover the unwanted eigenvalues. Nothing here depends on the number of rows.
"""

import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

# Left-multiplies a matrix by the covariance matrix.
MatMulFn = Callable[[np.ndarray], np.ndarray]

# Residual attributable to rounding error, relative to the largest eigenvalue.
ROUNDING_TOLERANCE = 64 * np.finfo(float).eps

_OVERSAMPLING_COLUMNS = 16
_FIRST_DEGREE, _MAX_DEGREE = 3, 16
# Amplifying one direction by much more than this would make all columns numerically parallel.
_MAX_GROWTH = 1e8


class Eigenpairs(NamedTuple):
    """Descending eigenvalues, their unit eigenvectors as columns, and residual norms that bound each value's error."""

    values: np.ndarray
    vectors: np.ndarray
    residuals: np.ndarray
    n_passes: int


class _CovarianceOperator:
    """Multiplies by the covariance, adding a Lanczos vector to each product to estimate the smallest eigenvalue."""

    def __init__(self, matmul: MatMulFn, start: np.ndarray):
        self._product = matmul
        self._steps = start / np.linalg.norm(start)
        self._images = start[:, :0]
        self.count = 0

    def __call__(self, vectors: np.ndarray) -> np.ndarray:
        products = self._product(np.hstack([vectors, self._steps[:, -1:]]))
        self.count += 1
        if self.count < len(vectors):
            self._images = np.hstack([self._images, products[:, -1:]])
            lanczos_vector = _orthonormalize(
                np.hstack([self._steps, products[:, -1:]])
            )[:, -1:]
            self._steps = np.hstack([self._steps, lanczos_vector])
        return products[:, :-1]

    def floor(self) -> float:
        """Estimate a lower bound on the eigenvalues. Embeddings can have a flat spectrum, where 0 is far too loose."""
        if self.count <= _FIRST_DEGREE:
            return 0.0
        values, _, _, residuals = _rayleigh_ritz(self._steps[:, :-1], self._images)
        return max(0.0, values[-1] - residuals[-1])


def leading_eigenpairs(
    matmul: MatMulFn, dimension: int, k: int, tolerance: float, seed: int
) -> Eigenpairs:
    """Return the top `k` eigenpairs, iterating until each residual is within relative `tolerance` or rounding error.

    A cluster of nearly equal eigenvalues larger than the subspace would stall convergence. In that case the subspace
    size doubles, so the iteration terminates at the latest when it spans all dimensions.
    """
    rng = np.random.default_rng(seed)
    k = min(k, dimension)
    operator = _CovarianceOperator(matmul, rng.standard_normal((dimension, 1)))
    vectors = rng.standard_normal((dimension, 2 * k + _OVERSAMPLING_COLUMNS))
    prev_error = np.inf
    while True:
        basis = _orthonormalize(vectors)
        values, basis, products, residuals = _rayleigh_ritz(basis, operator(basis))
        scaled_errors = (
            residuals / np.maximum(tolerance * values, ROUNDING_TOLERANCE * values[0])
        )[:k]
        if scaled_errors.max() <= 1 or basis.shape[1] == dimension:
            return Eigenpairs(values[:k], basis[:, :k], residuals[:k], operator.count)

        n_locked, kth_value = np.argmax(scaled_errors > 1), max(
            values[k - 1], ROUNDING_TOLERANCE * values[0]
        )
        low = min(operator.floor(), values[-1], (1 - tolerance) * kth_value)
        high = low + (kth_value - low) * np.clip(
            (values[-1] - low) / (kth_value - low), 0.01, 0.95
        )
        max_rate, min_rate = (
            math.acosh(2 * (x - low) / (high - low) - 1)
            for x in (max(values[n_locked], kth_value), kth_value)
        )
        degree_limit = min(
            math.log(_MAX_GROWTH) / max_rate,
            _FIRST_DEGREE * operator.count,
            _MAX_DEGREE,
        )
        degree = max(
            1, int(min(1 + math.log(4 * scaled_errors.max()) / min_rate, degree_limit))
        )

        filtered = chebyshev_filter(
            operator,
            basis[:, n_locked:],
            products[:, n_locked:],
            (low, high),
            degree,
            basis[:, :n_locked],
        )
        vectors = np.hstack([basis[:, :n_locked], filtered])
        if (
            degree == _MAX_DEGREE
            and scaled_errors.max() > prev_error / 10
            or scaled_errors.max() > prev_error / 2
        ):
            vectors = np.hstack([vectors, rng.standard_normal(vectors.shape)])
        prev_error = (
            scaled_errors.max() if operator.count > 1 + _FIRST_DEGREE else np.inf
        )


def chebyshev_filter(
    matmul: MatMulFn,
    vectors: np.ndarray,
    products: np.ndarray,
    interval: tuple[float, float],
    degree: int,
    locked: np.ndarray,
) -> np.ndarray:
    """Apply the Chebyshev polynomial bounded by 1 on `interval` to `vectors`, given their precomputed `products`.

    The `locked` vectors have converged. They are projected out because they would otherwise grow fastest.
    """
    centre = (interval[1] + interval[0]) / 2
    radius = (interval[1] - interval[0]) / 2
    previous = vectors
    current = (products - centre * vectors) / radius
    for _ in range(degree - 1):
        current = current - locked @ (locked.T @ current)
        previous, current = (
            current,
            2 * (matmul(current) - centre * current) / radius - previous,
        )
    return current


def _orthonormalize(vectors: np.ndarray) -> np.ndarray:
    return np.linalg.qr(vectors).Q


def _rayleigh_ritz(basis: np.ndarray, products: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return a subspace's Ritz values in descending order, with their vectors, matrix products and residual norms."""
    projected = basis.T @ products
    values, rotation = np.linalg.eigh((projected + projected.T) / 2)
    values = values[::-1]
    basis = basis @ rotation[:, ::-1]
    products = products @ rotation[:, ::-1]
    return values, basis, products, np.linalg.norm(products - basis * values, axis=0)
