"""Symmetric eigendecomposition by spectral divide and conquer (Nakatsukasa and Higham, 2013).

The orthogonal polar factor U of ``A - shift * I`` is +1 on the eigenspaces above the shift and -1 on
those below, so ``(U + I) / 2`` projects onto the former. In a basis of that subspace and its complement,
A decouples into two blocks, which are split recursively until they are diagonal. Polar factors are
computed with the QR-based dynamically weighted Halley iteration (QDWH), which converges in at most six
iterations in double precision.
"""

import math

import numpy as np

EPSILON = float(np.finfo(float).eps)

_MAX_SHIFT_ATTEMPTS = 20


def polar_factor(matrix: np.ndarray) -> np.ndarray:
    """Return the orthogonal factor U of the polar decomposition ``matrix = U @ H``.

    The matrix must be square with a condition number below ``1 / EPSILON``.
    """
    size = len(matrix)
    # The iterate's singular values lie in [lower_bound, 1]. Each step picks weights that maximise the next bound.
    iterate = matrix / np.linalg.norm(matrix)
    lower_bound = EPSILON / math.sqrt(size)
    while 1 - lower_bound > 4 * EPSILON:
        gamma = math.cbrt(4 * (1 - lower_bound**2) / lower_bound**4)
        root = math.sqrt(1 + gamma)
        a = root + math.sqrt(
            2 - gamma + 2 * (2 - lower_bound**2) / (lower_bound**2 * root)
        )
        b = (a - 1) ** 2 / 4
        c = a + b - 1
        basis, _ = np.linalg.qr(np.vstack([math.sqrt(c) * iterate, np.eye(size)]))
        iterate = (
            b / c * iterate + (a - b / c) / math.sqrt(c) * basis[:size] @ basis[size:].T
        )
        lower_bound *= (a + b * lower_bound**2) / (1 + c * lower_bound**2)
    return iterate


def _rounding_tolerance(matrix: np.ndarray) -> float:
    return 8 * math.sqrt(len(matrix)) * EPSILON * np.linalg.norm(matrix)


def split_spectrum(
    matrix: np.ndarray, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Return orthonormal bases for a non-diagonal matrix's invariant subspaces above and below a shift.

    The first shift is the median of the diagonal, which usually bisects the spectrum. If it coincides
    with an eigenvalue or falls outside the spectrum, retry with random shifts around the mean eigenvalue,
    within a lower bound on the distance to the extreme eigenvalues.
    """
    size, identity = len(matrix), np.eye(len(matrix))
    centred = matrix - np.trace(matrix) / size * identity
    max_shift = np.linalg.norm(centred) / size
    for shift in (
        np.median(np.diag(centred)),
        *rng.uniform(-max_shift, max_shift, _MAX_SHIFT_ATTEMPTS),
    ):
        # Without pivoting, QDWH is stable only if no leading columns are nearly dependent. A random basis ensures this.
        rotation, _ = np.linalg.qr(rng.standard_normal((size, size)))
        projector = (
            polar_factor(rotation.T @ centred @ rotation - shift * identity) + identity
        ) / 2
        rank, basis = round(np.trace(projector)), identity
        for _ in range(2):
            basis, _ = np.linalg.qr(projector @ basis[:, :rank], mode="complete")
        upper_basis, lower_basis = np.hsplit(rotation @ basis, [rank])
        if 0 < rank < size and np.linalg.norm(
            lower_basis.T @ centred @ upper_basis
        ) <= _rounding_tolerance(matrix):
            return upper_basis, lower_basis
    raise ArithmeticError("No shift splits the spectrum. Is the matrix symmetric?")


def symmetric_eigen(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the eigenvalues in descending order and the corresponding unit eigenvectors as columns.

    Signs are normalised so that the largest-magnitude entry of each eigenvector is positive.
    """
    if not matrix.size:
        return np.zeros(0), matrix
    rng = np.random.default_rng(0)
    stack = [(matrix, np.eye(len(matrix)))]
    eigenvalues = []
    eigenvectors = []
    while stack:
        block, subspace = stack.pop()
        block = (block + block.T) / 2
        if np.linalg.norm(block - np.diag(np.diag(block))) <= _rounding_tolerance(
            block
        ):
            eigenvalues.append(np.diag(block))
            eigenvectors.append(subspace)
        else:
            stack += [
                (basis.T @ block @ basis, subspace @ basis)
                for basis in split_spectrum(block, rng)
            ]
    order = np.argsort(-np.concatenate(eigenvalues), kind="stable")
    sorted_vectors = np.hstack(eigenvectors)[:, order]
    return np.concatenate(eigenvalues)[order], sorted_vectors * np.sign(
        sorted_vectors[np.abs(sorted_vectors).argmax(axis=0), np.arange(len(order))]
    )
