"""Embedding columns as whole-number matrices in Python workers."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd

# Components are held within this size, so that products of whole vectors fit 64 bits.
LARGEST = 2.0**28


def whole_matrices(vectors: pd.Series, scale: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """``(positions, matrix)`` for each vector length: the components x as floor(scale * x).

    Null vectors, and those that hold a null or a number that is not finite, are left out.
    """
    lengths = vectors.map(lambda v: -1 if v is None else len(v)).to_numpy(np.int64)
    for length in np.unique(lengths[lengths >= 0]):
        at = np.flatnonzero(lengths == length)
        values = np.array([np.asarray(v, float) for v in vectors.iloc[at]], float).reshape(len(at), length)
        usable = np.isfinite(values).all(axis=1)
        yield at[usable], np.clip(np.floor(scale * values[usable]), -LARGEST, LARGEST).astype(np.int64)


def products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Exact inner products of the rows of two whole-number matrices."""
    largest = float(np.abs(left).max(initial=0)) * float(np.abs(right).max(initial=0)) * left.shape[1]
    if largest < 2**53:  # every partial sum is exact
        return (left.astype(float) @ right.T.astype(float)).astype(np.int64)
    return left @ right.T
