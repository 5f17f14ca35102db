"""Eigenvectors of a covariance matrix by spectral divide and conquer with QDWH polar decompositions.

The polar factor of a shifted symmetric matrix is +1 on the eigenvectors above the shift and -1 on those below, so it
gives the projector onto each invariant subspace. Projecting onto the two subspaces yields two smaller matrices, which
are split recursively. See Nakatsukasa and Higham, "Stable and Efficient Spectral Divide and Conquer Algorithms for the
Symmetric Eigenvalue Decomposition and the SVD" (2013).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

EPSILON = np.finfo(float).eps

# Eigenvalues below this fraction of the matrix norm are rounding noise rather than variance.
NOISE_TOLERANCE = 1e-12
MAX_SHIFT_ATTEMPTS = 64


def eigenpairs(covariance: np.ndarray) -> Iterator[tuple[float, np.ndarray]]:
    """Yield the positive eigenvalues in descending order, each with its unit eigenvector.

    Subspaces are split lazily, so consuming only the first few pairs skips most of the work. Each vector's sign is
    chosen so that its largest-magnitude entry is positive.
    """
    noise_floor = NOISE_TOLERANCE * np.linalg.norm(covariance)
    stack = [(covariance, np.eye(len(covariance)))]
    while stack:
        block, basis = stack.pop()
        if np.linalg.norm(block) <= noise_floor:
            return
        diagonal = np.diag(block)
        if _is_negligible(block - np.diag(diagonal), block):
            for idx in np.argsort(-diagonal, kind="stable")[
                : np.count_nonzero(diagonal > noise_floor)
            ]:
                vector = basis[:, idx]
                yield float(diagonal[idx]), vector * np.sign(
                    vector[np.abs(vector).argmax()]
                )
        else:
            stack += [
                (_symmetrize(subspace.T @ block @ subspace), basis @ subspace)
                for subspace in reversed(split_spectrum(block))
            ]


def split_spectrum(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return orthonormal bases of the invariant subspaces above and below a shift.

    The median of the diagonal is tried first because it bisects most spectra. If it is an eigenvalue or lies outside
    the spectrum, random shifts are tried instead.
    """
    size, rng = len(matrix), np.random.default_rng(0)
    identity = np.eye(size)
    mean = np.trace(matrix) / size
    centred = matrix - mean * identity
    spread = np.linalg.norm(centred) / np.sqrt(size)
    for shift in [
        np.median(np.diag(centred)),
        *rng.uniform(-spread, spread, MAX_SHIFT_ATTEMPTS),
    ]:
        projector = (polar_factor(centred - shift * identity) + identity) / 2
        rank = round(np.trace(projector))
        basis = rng.standard_normal((size, size))
        for _ in range(2):
            basis = np.linalg.qr(projector @ basis[:, :rank], "complete").Q
        upper_basis = basis[:, :rank]
        lower_basis = basis[:, rank:]
        if 0 < rank < size and _is_negligible(
            lower_basis.T @ matrix @ upper_basis, matrix
        ):
            return upper_basis, lower_basis
    raise ArithmeticError(
        "no shift splits the spectrum; the matrix must be finite and symmetric"
    )


def polar_factor(matrix: np.ndarray) -> np.ndarray:
    """Compute the orthogonal polar factor of a symmetric matrix by QR-based dynamically weighted Halley iteration.

    The lower bound on the singular values converges to 1 in six iterations, and no matrix inversion is needed.
    """
    size = len(matrix)
    factor = matrix / np.linalg.norm(matrix)
    lower_bound = EPSILON
    while 1 - lower_bound > 10 * EPSILON:
        a, b, c = _halley_weights(lower_bound)
        q = np.linalg.qr(np.vstack([np.sqrt(c) * factor, np.eye(size)])).Q
        factor = _symmetrize(
            b / c * factor + (a - b / c) / np.sqrt(c) * q[:size] @ q[size:].T
        )
        lower_bound *= (a + b * lower_bound**2) / (1 + c * lower_bound**2)
    return factor


def _halley_weights(least: float) -> tuple[float, float, float]:
    """Return the weights a, b and c for which x (a + b x^2) / (1 + c x^2) maps [`least`, 1] closest to 1."""
    gamma = np.cbrt(4 * (1 - least**2) / least**4)
    a = (
        np.sqrt(1 + gamma)
        + np.sqrt(8 - 4 * gamma + 8 * (2 - least**2) / (least**2 * np.sqrt(1 + gamma)))
        / 2
    )
    b = (a - 1) ** 2 / 4
    return a, b, a + b - 1


def _is_negligible(part: np.ndarray, whole: np.ndarray) -> bool:
    return np.linalg.norm(part) <= 10 * EPSILON * np.sqrt(len(whole)) * np.linalg.norm(
        whole
    )


def _symmetrize(matrix: np.ndarray) -> np.ndarray:
    return (matrix + matrix.T) / 2
