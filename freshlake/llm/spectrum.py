"""The spread of points as eigenvalues and eigenvectors that follow each new point.

``Spectrum`` holds the number of points, their mean, and the eigenvalues and eigenvectors of the sum of
(x - mean)(x - mean)^T. A new point changes that sum by one outer product, and the new eigenvalues are the
roots of a secular equation, one between every two old ones. Directions that the product doesn't touch,
and all but one of those with equal eigenvalues, are set aside first (deflation) and stay as they are.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_EPS = np.finfo(float).eps


def secular_roots(poles: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Roots x of 1 + sum(weights / (poles - x)) = 0 for ascending poles and positive weights, and the
    differences poles - x (one root a row), which are accurate even where a root touches a pole."""
    n = len(poles)
    upper = np.append(poles[1:], poles[-1] + weights.sum())
    half, last = (upper - poles) / 2, np.arange(n) == n - 1
    # Every root is sought as an offset from the nearer end of its interval.
    middle = 1 + (weights / (poles - (poles + half)[:, None])).sum(axis=1)
    right = (middle < 0) & ~last
    origin = np.where(right, upper, poles)
    distance, above = poles - origin[:, None], upper - origin
    low, high = np.where(right, -half, 0.0), np.where(right, 0.0, np.where(last, 2 * half, half))
    offset, below = (low + high) / 2, np.tri(n, dtype=bool)
    for _ in range(60):
        gap = distance - offset[:, None]
        terms = weights / gap
        slopes = terms / gap
        value = 1 + terms.sum(axis=1)
        found = np.abs(value) <= 4 * _EPS * (1 + np.abs(terms).sum(axis=1))
        if found.all():
            break
        low, high = np.where(value < 0, offset, low), np.where(value < 0, high, offset)
        # The terms of the poles on either side are replaced by one term each, with the same value and slope.
        left, rest = (slopes * below).sum(axis=1), (slopes * ~below).sum(axis=1)
        p, q = gap.diagonal(), above - offset
        a, b, c = (p + q) * value - p * q * (left + rest), p * q * value, value - p * left - q * rest
        root = np.sqrt(np.maximum(a * a - 4 * b * c, 0))
        with np.errstate(all="ignore"):
            step = np.where(last, p + p * p * left / c, np.where(a <= 0, (a - root) / (2 * c), 2 * b / (a + root)))
        new = offset + step
        offset = np.where(found, offset, np.where((new > low) & (new < high), new, (low + high) / 2))
    return origin + offset, distance - offset[:, None]


@dataclass
class Spectrum:
    """``values`` ascend; the columns of ``vectors`` belong to them."""

    n: int
    mean: np.ndarray
    values: np.ndarray
    vectors: np.ndarray

    @classmethod
    def empty(cls, size: int) -> Spectrum:
        return cls(0, np.zeros(size), np.zeros(size), np.eye(size))

    def add(self, point: np.ndarray) -> None:
        """Takes up one point."""
        away = point - self.mean
        self._add_product(away, self.n / (self.n + 1))
        self.n += 1
        self.mean = self.mean + away / self.n

    def merge(self, other: Spectrum) -> None:
        """Takes up the points of another spectrum, one of its directions after the other."""
        if not other.n:
            return
        n = self.n + other.n
        away = other.mean - self.mean
        for value, vector in zip(other.values, other.vectors.T):
            self._add_product(vector, value)
        self._add_product(away, self.n * other.n / n)
        self.mean = self.mean + away * (other.n / n)
        self.n = n

    def _add_product(self, v: np.ndarray, factor: float) -> None:
        """Adds ``factor`` * v v^T to the sum."""
        share = np.sqrt(max(factor, 0.0)) * (self.vectors.T @ v)
        whole = share @ share
        least = 8 * _EPS * max(abs(self.values[-1]), whole)
        same = np.flatnonzero(np.diff(self.values) <= least)
        if len(same):
            share = self._gather_equal(share, same)
        moved = np.abs(share) * np.sqrt(whole) > least
        if not moved.any():
            return
        poles, z = self.values[moved], share[moved]
        roots, gaps = secular_roots(poles, z * z)
        # Shares for which the roots are exact keep the new vectors orthogonal.
        between = poles[:, None] - poles
        np.fill_diagonal(between, 1.0)
        exact = np.sqrt(np.abs(gaps / between).prod(axis=0)) * np.sign(z)
        turn = exact / gaps
        turn /= np.sqrt((turn * turn).sum(axis=1))[:, None]
        values, vectors = self.values.copy(), self.vectors.copy()
        values[moved], vectors[:, moved] = roots, self.vectors[:, moved] @ turn.T
        order = np.argsort(values, kind="stable")
        self.values, self.vectors = values[order], vectors[:, order]

    def _gather_equal(self, share: np.ndarray, same: np.ndarray) -> np.ndarray:
        """Turns the vectors of equal eigenvalues so that only the last of them has a share."""
        share, vectors = share.copy(), self.vectors.copy()
        for run in np.split(same, np.flatnonzero(np.diff(same) > 1) + 1):
            k = slice(run[0], run[-1] + 2)
            w, size = share[k].copy(), np.linalg.norm(share[k])
            if size == 0:
                continue
            sign = 1.0 if w[-1] >= 0 else -1.0
            w[-1] += sign * size
            vectors[:, k] -= np.outer(vectors[:, k] @ w, w) * (2 / (w @ w))
            share[k] = 0.0
            share[k.stop - 1] = -sign * size
        self.vectors = vectors
        return share
