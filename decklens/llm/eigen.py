"""Leading eigenvectors of a symmetric matrix: tridiagonal form, bisection, inverse iteration."""

from __future__ import annotations

import numpy as np

#: Neighbouring eigenvalues closer than this part of the largest one form a cluster.
CLUSTER = 1e-3


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``diagonal, beside, turned`` with ``matrix = turned @ T @ turned.T``, by Householder reflections."""
    a, n = matrix.astype(np.float64).copy(), len(matrix)
    turned = np.eye(n)
    for k in range(n - 2):
        v = a[k + 1 :, k].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        length = np.linalg.norm(v)
        if length == 0:
            continue
        v /= length
        below = a[k + 1 :, k:]
        below -= 2 * np.outer(v, v @ below)
        right = a[k:, k + 1 :]
        right -= 2 * np.outer(right @ v, v)
        turned[:, k + 1 :] -= 2 * np.outer(turned[:, k + 1 :] @ v, v)
    return a.diagonal().copy(), a.diagonal(-1).copy(), turned


def count_below(diagonal: np.ndarray, beside: np.ndarray, values: np.ndarray) -> np.ndarray:
    """How many eigenvalues lie below each value: the negative pivots of its Sturm sequence."""
    tiny = np.finfo(float).tiny / np.finfo(float).eps * max(1.0, float((beside**2).max(initial=0)))
    pivots = diagonal[0] - values
    below = (pivots < 0).astype(int)
    for d, e in zip(diagonal[1:], beside):
        pivots = np.where(np.abs(pivots) < tiny, -tiny, pivots)
        pivots = d - values - e * e / pivots
        below += pivots < 0
    return below


def leading_values(diagonal: np.ndarray, beside: np.ndarray, most: int) -> np.ndarray:
    """The ``most`` largest eigenvalues in falling order, halving an interval around each until no double lies between."""
    n = len(diagonal)
    reach = np.append(np.abs(beside), 0) + np.append(0, np.abs(beside))
    places = np.arange(n - 1, n - 1 - min(most, n), -1)
    low, high = np.full(len(places), (diagonal - reach).min()), np.full(len(places), (diagonal + reach).max())
    high += np.abs(high) * 1e-15 + np.finfo(float).tiny
    while True:
        middle = (low + high) / 2
        open_ = (middle > low) & (middle < high)
        if not open_.any():
            return middle
        above = count_below(diagonal, beside, middle) <= places
        low, high = np.where(open_ & above, middle, low), np.where(open_ & ~above, middle, high)


def _solve(diagonal: np.ndarray, beside: np.ndarray, value: float, right: np.ndarray, scale: float) -> np.ndarray:
    """Solves (T - value) x = right by elimination with row exchange; a pivot of zero counts as one of rounding size."""
    n, tiny = len(diagonal), np.finfo(float).eps * scale
    x = right.copy()
    main, upper, second = diagonal - value, np.append(beside, 0), np.zeros(n)
    for k in range(n - 1):
        lower = beside[k]
        if abs(lower) > abs(main[k]):
            factor = main[k] / lower
            main[k], upper[k], main[k + 1], second[k], upper[k + 1] = (
                lower, main[k + 1], upper[k] - factor * main[k + 1], upper[k + 1], -factor * upper[k + 1])
            x[k], x[k + 1] = x[k + 1], x[k] - factor * x[k + 1]
        else:
            factor = lower / (main[k] if abs(main[k]) > tiny else tiny)
            main[k + 1] -= factor * upper[k]
            x[k + 1] -= factor * x[k]
    for k in range(n - 1, -1, -1):
        rest = x[k] - (upper[k] * x[k + 1] if k + 1 < n else 0) - (second[k] * x[k + 2] if k + 2 < n else 0)
        x[k] = rest / (main[k] if abs(main[k]) > tiny else tiny)
    return x


def leading_eigenpairs(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``most`` largest eigenvalues in falling order and their unit eigenvectors as columns.

    Vectors of a cluster of near values are made orthogonal to each other in every step of the iteration, so
    repeated eigenvalues get as many directions as they have places. Of a zero matrix, any directions are right.
    """
    diagonal, beside, turned = tridiagonal(matrix)
    scale = float(np.abs(diagonal).max(initial=0) + np.abs(beside).max(initial=0)) or 1.0
    values = leading_values(diagonal, beside, most)
    random, vectors, first = np.random.default_rng(0), np.zeros((len(diagonal), len(values))), 0
    for i, value in enumerate(values):
        if i and values[i - 1] - value > CLUSTER * scale:
            first = i
        x = random.normal(size=len(diagonal))
        for _ in range(5):
            x = _solve(diagonal, beside, value, x / np.linalg.norm(x), scale)
            x /= np.abs(x).max()
            for _ in range(2):
                x -= vectors[:, first:i] @ (vectors[:, first:i].T @ x)
        vectors[:, i] = x / np.linalg.norm(x)
    return values, turned @ vectors
