"""Whitening of embeddings: uncorrelated components of variance one.

The covariance matrix is never formed, since squaring would lose the small
components. Each task reduces its centred rows to one triangular factor by QR
decompositions, the factors are reduced to one in the same way, and its singular
values and vectors give the variances and directions.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from hearth.llm.joins import written
from hearth.llm.singular import right_vectors
from hearth.llm.vectors import whole_matrices

# Triangular factors that one task, or the driver, holds at a time.
FACTORS = 32


def _packed(vectors: DataFrame, scale: float) -> DataFrame:
    """``(id, size, x)``: usable vectors as little-endian whole numbers of 4 bytes each."""

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at, matrix in whole_matrices(batch["vector"], scale):
                rows = [row.tobytes() for row in matrix.astype("<i4")]
                yield pd.DataFrame({"id": batch["id"].iloc[at], "size": matrix.shape[1], "x": rows})

    return vectors.mapInPandas(pack, "id long, size int, x binary")


def _matrix(column: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(column), "<i4").reshape(len(column), -1).astype(np.int64)


def _sums(parts: DataFrame) -> np.ndarray:
    """Sum of the arrays ``part``, place by place; adding them up leaves one number for each place."""
    places = parts.select(F.posexplode("part")).groupBy("pos").agg(F.sum("col").alias("sum")).orderBy("pos").toPandas()
    return places["sum"].to_numpy()


def _triangle(fit: DataFrame, n: int, sums: np.ndarray) -> np.ndarray:
    """The triangular factor of all centred rows."""
    size = len(sums)

    def reduced(matrices: Iterator[np.ndarray]) -> pd.DataFrame:
        factor = np.zeros((0, size))
        for matrix in matrices:
            factor = np.linalg.qr(np.vstack((factor, matrix)), mode="r")
        return pd.DataFrame({"factor": [factor.astype("<f8").tobytes()] if len(factor) else []})

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        yield reduced((n * _matrix(batch["x"]) - sums) / n for batch in batches if len(batch))

    def read(factors: pd.Series) -> np.ndarray:
        return np.frombuffer(b"".join(factors), "<f8").reshape(-1, size)

    def merge(group: pd.DataFrame) -> pd.DataFrame:
        return reduced(iter([read(group["factor"])]))

    factors = written(fit.mapInPandas(rows, "factor binary"))
    while (left := factors.count()) > FACTORS:
        groups = factors.groupBy(F.pmod(F.xxhash64("factor"), F.lit(2 * left // FACTORS)))
        factors = written(groups.applyInPandas(merge, "factor binary"))
    triangle = np.zeros((size, size))
    whole = np.linalg.qr(read(factors.toPandas()["factor"]), mode="r")
    triangle[: len(whole)] = whole
    return triangle


def whiten(vectors: DataFrame, components: int = 16, scale: float = 64, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``(id_col, component, n, deviation, whitened, explained, identity_error)`` for each row and component.

    Each component c of a vector becomes x = floor(scale * c). Mean and covariance are those of the
    ``n`` distinct vectors x, so repeated rows do not weigh more. Directions are unit eigenvectors of
    the covariance, numbered from 1 by falling variance; ``whitened`` is the centred x along one,
    divided by its standard deviation, and ``explained`` that direction's share of all variance.
    ``deviation`` is the sum of (n * x - sum)**2 over the components of x: how far a row lies from the
    mean, exactly (null beyond 64 bits). ``identity_error`` is the largest difference between the covariance of the
    whitened vectors and the identity matrix.

    Vectors that are null, or hold a null or a number that is not finite, are left out, as are those
    of another length than most. Directions without variance are left out too, so a table of equal
    vectors gives no rows. Other columns are ignored.
    """
    packed = _packed(vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector")), scale)
    schema = f"{id_col} long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    usual = packed.groupBy("size").count().where("size > 0").orderBy(F.desc("count"), F.desc("size")).first()
    if usual is None:
        return vectors.sparkSession.createDataFrame([], schema)
    packed = packed.where(F.col("size") == usual["size"])
    fit = written(packed.select("x").distinct())
    n = fit.count()

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"part": [_matrix(batch["x"]).sum(axis=0)] if len(batch) else []})

    sums = _sums(fit.mapInPandas(add, "part array<long>")).astype(np.int64)
    values, directions = right_vectors(_triangle(fit, n, sums), components)
    kept = directions.shape[1]
    if not kept:
        return vectors.sparkSession.createDataFrame([], schema)
    explained = values[:kept] ** 2 / np.sum(values**2)
    factor = directions / (values[:kept] / np.sqrt(n))

    def moments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            white = (n * _matrix(batch["x"]) - sums) / n @ factor
            yield pd.DataFrame({"part": [np.concatenate((white.sum(axis=0), (white.T @ white).ravel()))]})

    total = _sums(fit.mapInPandas(moments, "part array<double>")) / n
    covariance = total[kept:].reshape(kept, kept) - np.outer(total[:kept], total[:kept])
    error = float(np.abs(covariance - np.eye(kept)).max())

    def project(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            apart = n * _matrix(batch["x"]) - sums
            if float(np.abs(apart).max(initial=0)) ** 2 * len(sums) < 2**63:
                squares = (apart * apart).sum(axis=1)
            else:
                squares = [s if s < 2**63 else None for s in (apart.astype(object) ** 2).sum(axis=1)]
            yield pd.DataFrame({
                id_col: np.repeat(batch["id"].to_numpy(), kept),
                "component": np.tile(np.arange(1, kept + 1), len(batch)),
                "n": n,
                "deviation": pd.array(squares, "Int64").repeat(kept),
                "whitened": (apart / n @ factor).ravel(),
                "explained": np.tile(explained, len(batch)),
                "identity_error": error,
            })

    return packed.mapInPandas(project, schema)
