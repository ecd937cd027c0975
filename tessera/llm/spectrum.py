"""Leading eigenpairs of a symmetric matrix by spectrum slicing.

The number of eigenvalues above a shift equals the number of positive pivots in the LDL^T
factors of the shifted matrix.  Reflections first bring the matrix to tridiagonal form, which
keeps its eigenvalues and makes each count one short recurrence.  Halving intervals by their
counts isolates an eigenvalue; Rayleigh quotient iteration then converges to it cubically,
and counts on both sides of the result confirm its number.
"""

from __future__ import annotations

import numpy as np


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and squared off-diagonal of a tridiagonal matrix with the same eigenvalues."""
    a = np.array(matrix, float)
    for k in range(len(a) - 2):
        mirror = a[k + 1:, k].copy()
        mirror[0] += np.copysign(np.linalg.norm(mirror), mirror[0])
        size = mirror @ mirror
        if size > 0:
            a[k + 1:, k:] -= np.outer(mirror, 2 / size * (mirror @ a[k + 1:, k:]))
            a[k:, k + 1:] -= np.outer(a[k:, k + 1:] @ mirror, 2 / size * mirror)
    return np.diag(a).copy(), np.diag(a, -1) ** 2


def count_above(diagonal: np.ndarray, squares: np.ndarray, shift: float) -> int:
    """How many eigenvalues exceed ``shift``: the positive pivots of LDL^T."""
    pivot, positive = 1.0, 0
    smallest = np.finfo(float).tiny * max(1.0, float(squares.max(initial=0)))
    for d, square in zip((diagonal - shift).tolist(), [0.0, *squares.tolist()]):
        pivot = d - square / pivot
        if abs(pivot) < smallest:
            pivot = -smallest
        positive += pivot > 0
    return positive


def _refined(matrix: np.ndarray, found: np.ndarray, shift: float, rounding: float) -> tuple[float, np.ndarray]:
    """The eigenpair that Rayleigh quotient iteration reaches from ``shift``, apart from those found."""
    vector = np.random.default_rng(len(found)).standard_normal(len(matrix))
    value, best = shift, np.inf
    pair = (shift, vector)
    for turn in range(30):
        shifted = matrix - value * np.eye(len(matrix))
        try:
            vector = np.linalg.solve(shifted, vector)
        except np.linalg.LinAlgError:  # the shift is an eigenvalue to the last bit
            vector = np.linalg.solve(shifted + rounding * np.eye(len(matrix)), vector)
        vector /= np.abs(vector).max()
        for _ in range(2):
            vector /= np.linalg.norm(vector)
            vector -= found.T @ (found @ vector)
        vector /= np.linalg.norm(vector)
        quotient = float(vector @ matrix @ vector)
        left = float(np.linalg.norm(matrix @ vector - quotient * vector))
        if left < best:
            best, pair = left, (quotient, vector)
        elif turn > 3:
            break
        if turn > 1:  # the first steps keep the shift, so that the nearest eigenvector prevails
            value = quotient
    return pair


def leading_eigenpairs(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``most`` positive eigenvalues, falling, and their unit vectors as rows.

    Eigenvalues that are zero but for rounding are left out.  Equal eigenvalues get
    orthogonal vectors of their common space.
    """
    norm = float(np.abs(matrix).sum(axis=1).max(initial=0))
    rounding = 4 * len(matrix) * np.finfo(float).eps * norm
    diagonal, squares = tridiagonal(matrix) if len(matrix) else (np.zeros(0), np.zeros(0))
    counts = {-norm - rounding: len(matrix), norm + rounding: 0}

    def above(shift: float) -> int:
        if shift not in counts:
            counts[shift] = count_above(diagonal, squares, shift)
        return counts[shift]

    values, vectors = [], np.zeros((0, len(matrix)))
    for number in range(1, min(most, len(matrix)) + 1 if norm else 1):
        while True:
            low = max(s for s, n in counts.items() if n >= number)
            high = min(s for s, n in counts.items() if n < number and s > low)
            middle = (low + high) / 2
            narrow = high - low <= rounding
            if counts[low] - counts[high] == 1 or narrow:
                value, vector = _refined(matrix, vectors, middle, rounding)
                if narrow or (above(value - rounding) >= number > above(value + rounding)):
                    break
            above(middle)
        if value <= 4 * rounding:
            break
        values.append(value)
        vectors = np.vstack([vectors, vector])
    order = np.argsort(-np.array(values), kind="stable")
    return np.array(values)[order], vectors[order]
