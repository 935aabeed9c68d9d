"""Singular values and right singular vectors of a small square matrix, to high relative accuracy.

The matrix is made bidiagonal, the dqds iteration finds the singular values, and each
vector comes from a twisted factorisation at its value.
"""

from __future__ import annotations

import numpy as np

_EPS = np.finfo(float).eps


def bidiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, upper diagonal and right factor V of ``matrix = U B V'``, by Householder reflections."""
    a = matrix.astype(float).copy()
    n = len(a)
    right = np.eye(n)

    def reflector(x: np.ndarray) -> np.ndarray | None:
        largest = np.abs(x).max(initial=0)
        if not largest:
            return None
        v = x / largest
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        return v / np.linalg.norm(v)

    for k in range(n):
        if (v := reflector(a[k:, k])) is not None:
            a[k:, k:] -= 2 * np.outer(v, v @ a[k:, k:])
        if k + 1 < n and (v := reflector(a[k, k + 1 :])) is not None:
            a[k:, k + 1 :] -= 2 * np.outer(a[k:, k + 1 :] @ v, v)
            right[:, k + 1 :] -= 2 * np.outer(right[:, k + 1 :] @ v, v)
    return np.diag(a).copy(), np.diag(a, 1).copy(), right


def _step(q: np.ndarray, e: np.ndarray, shift: float) -> tuple[np.ndarray, np.ndarray, float]:
    """One differential quotient-difference transform, and the least pivot met; below zero the shift was too large."""
    new_q, new_e = np.empty_like(q), np.empty_like(e)
    d = least = q[0] - shift
    for i in range(len(e)):
        new_q[i] = d + e[i]
        if new_q[i] > 0:
            ratio = q[i + 1] / new_q[i]
            new_e[i], d = e[i] * ratio, d * ratio - shift
        else:  # nothing couples the rest to this part
            new_e[i], d = 0.0, q[i + 1] - shift
        least = min(least, d)
        if least < 0:
            break
    new_q[-1] = d
    return new_q, new_e, least


def singular_values(diagonal: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """Singular values of an upper bidiagonal matrix, largest first."""
    scale = max(np.abs(diagonal).max(initial=0), np.abs(upper).max(initial=0))
    if not scale:
        return np.zeros(len(diagonal))
    found = []
    parts = [((diagonal / scale) ** 2, (upper / scale) ** 2, 0.0)]
    while parts:
        q, e, moved = parts.pop()
        guess = 0.0
        while len(q) > 1:
            small = np.flatnonzero(e <= _EPS**2 * (q[:-1] + moved))
            if len(small):  # the matrix falls apart here
                cut = small[-1] + 1
                parts.append((q[:cut], e[: cut - 1], moved))
                q, e = q[cut:], e[cut:]
                continue
            new_q, new_e, least = _step(q, e, guess)
            if least < 0:
                guess = guess / 4 if guess > _EPS * q[-1] else 0.0
                continue
            q, e, moved = new_q, new_e, moved + guess
            # Just below the least pivot, which is never below the least value and soon meets it.
            guess = max(0.0, least - np.sqrt(e[-1] * q[-1]) - e[-1]) * (1 - 4 * _EPS)
        found += [q[0] + moved] if len(q) else []
    return scale * np.sqrt(np.sort(np.maximum(found, 0))[::-1])


def _twisted(diagonal: np.ndarray, upper: np.ndarray, value: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Factors of B'B - value**2 from the top and from the bottom, and how far each twist is from singular."""
    n, shift = len(diagonal), value * value
    square, ratio = diagonal**2, upper / diagonal[:-1]
    tiny = _EPS * _EPS * max(square.max(), shift)
    safe = lambda x: x if abs(x) > tiny else tiny
    down, up = np.zeros(n - 1), np.zeros(n - 1)
    s, p = np.empty(n), np.empty(n)
    s[0], p[-1] = -shift, square[-1] - shift
    for i in range(n - 1):
        down[i] = square[i] * ratio[i] / safe(s[i] + square[i])
        s[i + 1] = down[i] * ratio[i] * s[i] - shift
    for i in range(n - 2, -1, -1):
        part = square[i] / safe(square[i] * ratio[i] ** 2 + p[i + 1])
        up[i], p[i] = ratio[i] * part, p[i + 1] * part - shift
    return down, up, np.abs(s + p + shift)


def right_vectors(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """All singular values, largest first, and the right singular vectors of up to ``most`` of them, as columns.

    Values that are zero within rounding have no vectors here.
    """
    diagonal, upper, right = bidiagonal(matrix)
    values = singular_values(diagonal, upper)
    n, largest = len(values), values.max(initial=0)
    kept = min(most, int((values > 4 * n * _EPS * largest).sum()))
    diagonal = np.where(np.abs(diagonal) > _EPS**2 * largest, diagonal, _EPS**2 * largest)
    vectors = np.zeros((n, kept))
    for j in range(kept):
        down, up, gap = _twisted(diagonal, upper, values[j])
        # Vectors of nearly equal values must be parted by hand; another twist gives another mix of them.
        near = vectors[:, :j][:, values[:j] - values[j] <= 1e-3 * values[j]]
        best, most_left = None, 0.0
        for twist in np.argsort(gap, kind="stable"):
            z = np.zeros(n)
            z[twist] = 1
            for i in range(twist - 1, -1, -1):
                z[i] = -down[i] * z[i + 1]
            for i in range(twist, n - 1):
                z[i + 1] = -up[i] * z[i]
            z /= np.linalg.norm(z)
            for _ in range(2):
                z -= near @ (near.T @ z)
            left = np.linalg.norm(z)
            if left > most_left:
                best, most_left = z / left, left
            if most_left > 0.1:
                break
        vectors[:, j] = best - near @ (near.T @ best)
        vectors[:, j] /= np.linalg.norm(vectors[:, j])
    return values, right @ vectors
