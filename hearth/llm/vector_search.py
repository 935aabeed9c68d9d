"""Exact search for the vectors with the largest inner product.

Vectors are cut into buckets of similar length, longest first. Against each bucket a
query carries the score that a candidate must reach, which gives the least cosine
that can matter there. Where that is above one the bucket is skipped; where it is
high, the candidates' value in the query's largest coordinate rules most of them out;
otherwise their length does. What is left is scored exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.window import Window

BUCKET = 4096
QUERIES = 512
COORDINATE_FROM = 0.7
_BLOCK = "dim int, longest double, ids binary, vectors binary"


def whole_vectors(vectors: DataFrame, scale: int, id_col: str, vector_col: str) -> DataFrame:
    """``(id, vector, length)`` with each component x as floor(scale * x).

    Rows whose vector is null, or holds a null or a number that is not finite, are left out.
    """
    x = F.col(vector_col)
    odd = F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    whole = F.transform(x, lambda v: F.floor(v.cast("double") * scale))
    rows = vectors.where(x.isNotNull() & ~odd).select(F.col(id_col).cast("long").alias("id"), whole.alias("vector"))
    square = F.aggregate("vector", F.lit(0.0), lambda total, v: total + v.cast("double") * v.cast("double"))
    return rows.withColumn("length", F.sqrt(square))


def _blocks(rows: DataFrame, size: int) -> DataFrame:
    """Rows of alike length put together, ``size`` to a block, as little-endian bytes."""

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            dims = batch["vector"].map(len)
            for dim, part in batch.groupby(dims, sort=False):
                for at in range(0, len(part), size):
                    block = part.iloc[at : at + size]
                    values = np.stack(block["vector"].to_numpy()).astype("<i8") if dim else np.zeros((len(block), 0), "<i8")
                    ids = block["id"].to_numpy("<i8")
                    yield pd.DataFrame([(dim, block["length"].max(), ids.tobytes(), values.tobytes())], columns=["dim", "longest", "ids", "vectors"])

    parts = max(1, -(-rows.count() // size))
    # Ids part vectors of the same length, so that a frequent one fills many buckets.
    dealt = rows.repartitionByRange(parts, F.desc("length"), "id").sortWithinPartitions(F.desc("length"))
    return dealt.mapInPandas(pack, _BLOCK)


def _scores(queries: np.ndarray, found: np.ndarray, bound: float) -> np.ndarray:
    if bound < 2**52:  # every partial sum is exact
        return (queries.astype(float) @ found.T.astype(float)).astype(np.int64)
    return queries @ found.T


class _Best:
    """The best ``k`` candidates so far of each query of a block."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int):
        self.ids, self.vectors, self.k = ids, vectors, k
        self.lengths = np.sqrt((vectors.astype(float) ** 2).sum(axis=1))
        self.found = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in ids]

    def least(self) -> np.ndarray:
        """The score that a new candidate must reach, for each query."""
        return np.array([s[-1] if len(s) == self.k else -np.inf for s, _ in self.found], float)

    def add(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        lengths = np.sqrt((vectors.astype(float) ** 2).sum(axis=1))
        longest, least = lengths.max(), self.least()
        reach = self.lengths * longest * (1 + 1e-9)
        with np.errstate(divide="ignore", invalid="ignore"):
            cosine = np.where(reach > 0, least / reach, np.where(least > 0, 2.0, -1.0))
        open_queries = np.flatnonzero(cosine <= 1)
        if not len(open_queries):
            return
        if np.median(cosine[open_queries]) >= COORDINATE_FROM:
            units = vectors / np.maximum(lengths, 1e-300)[:, None]
            for q in open_queries:
                own = self.vectors[q] / max(self.lengths[q], 1e-300)
                focus = int(np.argmax(np.abs(own)))
                side = abs(own[focus])
                # No vector within the threshold's angle has less in the query's largest coordinate.
                low = side * cosine[q] - np.sqrt(max(0.0, 1 - cosine[q] ** 2) * max(0.0, 1 - side**2)) if cosine[q] > 0 else -1
                near = np.flatnonzero(units[:, focus] * np.sign(own[focus] or 1) >= low - 1e-9)
                self._merge(q, ids[near], _scores(self.vectors[q : q + 1], vectors[near], reach[q])[0])
            return
        with np.errstate(divide="ignore", invalid="ignore"):
            needed = np.where(least > 0, least / self.lengths, 0)[open_queries].min() * (1 - 1e-9)
        long_enough = lengths >= needed
        ids, vectors = ids[long_enough], vectors[long_enough]
        if len(ids):
            scores = _scores(self.vectors[open_queries], vectors, reach.max())
            for q, row in zip(open_queries, scores):
                self._merge(q, ids, row)

    def _merge(self, q: int, ids: np.ndarray, scores: np.ndarray) -> None:
        other = ids != self.ids[q]
        ids, scores = ids[other], scores[other]
        if len(ids) > self.k:
            high = scores >= np.partition(scores, -self.k)[-self.k]
            ids, scores = ids[high], scores[high]
        scores, ids = np.concatenate((self.found[q][0], scores)), np.concatenate((self.found[q][1], ids))
        order = np.lexsort((ids, -scores))[: self.k]
        self.found[q] = scores[order], ids[order]


def largest_products(vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``(query_id, rank, id_col, score)``: the ``k`` best other rows for each row that ``is_query`` picks.

    Scores are inner products of the whole-number vectors of ``whole_vectors``; ties go to the
    smaller id. A query with fewer candidates gets them all. Vectors meet only those of their
    own dimension. ``is_query`` is a condition on ``id``.
    """
    rows = whole_vectors(vectors, scale, id_col, vector_col)
    buckets = _blocks(rows, BUCKET).withColumn("slice", F.pmod(F.monotonically_increasing_id(), F.lit(16)))
    queries = _blocks(rows.where(is_query), QUERIES).withColumn("block", F.monotonically_increasing_id())
    queries = queries.select("block", "dim", F.col("ids").alias("q_ids"), F.col("vectors").alias("q_vectors"), F.explode(F.sequence(F.lit(0).cast("long"), F.lit(15).cast("long"))).alias("slice"))
    pairs = queries.join(buckets, ["dim", "slice"]).repartition("block", "slice").sortWithinPartitions("block", "slice", F.desc("longest"))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def result(best: _Best | None) -> pd.DataFrame:
            rows = [(q, i, s) for q, (scores, ids) in zip(best.ids, best.found) for s, i in zip(scores, ids)] if best else []
            return pd.DataFrame(rows, columns=["query_id", "id", "score"])

        at, best = None, None
        for batch in batches:
            for row in batch.itertuples():
                if at != (row.block, row.slice):
                    yield result(best)
                    at, best = (row.block, row.slice), _Best(*_read(row.q_ids, row.q_vectors), k)
                best.add(*_read(row.ids, row.vectors))
        yield result(best)

    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (
        pairs.mapInPandas(search, "query_id long, id long, score long")
        .withColumn("rank", F.row_number().over(ranked))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", F.col("id").alias(id_col), "score")
    )


def _read(ids: bytes, vectors: bytes) -> tuple[np.ndarray, np.ndarray]:
    own = np.frombuffer(ids, "<i8")
    return own, np.frombuffer(vectors, "<i8").reshape(len(own), -1)
