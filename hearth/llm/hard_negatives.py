"""Hard negatives for contrastive training.

For an anchor, the best rows of its own label are its positives. A row of another
label is a hard negative if it scores nearly as high as a positive, but not so high
that it is likely a positive with a wrong label.

All rows are read where they lie and scored against the anchors, a bounded number of
anchors at a time. Only scores that can count are shuffled: they are sorted by anchor,
falling score and id, and read as a stream. A positive opens a window of scores, and
the next rows of other labels fill it, so no anchor's rows are ever held together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.window import Window

from hearth.llm.joins import written
from hearth.llm.vectors import products, whole_matrices

# Anchors that are sent to every task at a time.
ANCHORS = 32_768
# Scores that a task holds at a time: anchors times rows.
SCORES = 4_000_000
_LOWEST = np.iinfo(np.int64).min


class _Ranges:
    """The best ``k`` rows of each range of scores, among the rows seen so far."""

    def __init__(self, low: np.ndarray, high: np.ndarray, k: int):
        self.low, self.high, self.k = low.copy(), high, k
        self.at, self.ids, self.scores = (np.zeros(0, np.int64) for _ in range(3))

    def add(self, scores: np.ndarray, ids: np.ndarray, allowed: np.ndarray) -> None:
        """Take in one score for each range and id where ``allowed``."""
        fits = allowed & (scores >= self.low[:, None]) & (scores <= self.high[:, None])
        if fits.sum() > 4 * self.k * len(fits) and scores.shape[1] > self.k and len(np.unique(ids)) == len(ids):
            # Many fit at first: only those up to the k-th best of these rows can stay.
            ranked = np.where(fits, scores, _LOWEST)
            fits &= scores >= np.partition(ranked, -self.k, axis=1)[:, -self.k][:, None]
        at, found = np.nonzero(fits)
        at = np.concatenate((self.at, at))
        ids, scores = np.concatenate((self.ids, ids[found])), np.concatenate((self.scores, scores[fits]))
        order = np.lexsort((ids, -scores, at))
        at, ids, scores = at[order], ids[order], scores[order]
        new = np.ones(len(at), bool)
        new[1:] = (np.diff(at) != 0) | (np.diff(ids) != 0) | (np.diff(scores) != 0)
        at, ids, scores = at[new], ids[new], scores[new]
        rank = np.arange(len(at)) - np.searchsorted(at, at)
        full = rank == self.k - 1
        self.low[at[full]] = scores[full]  # later rows must reach the k-th best
        self.at, self.ids, self.scores = at[rank < self.k], ids[rank < self.k], scores[rank < self.k]


def _best(rows: DataFrame, anchors: pd.DataFrame, same_label: bool, k: int, scale: float) -> DataFrame:
    """``(anchor, id, score)``: what each task finds best in each range of ``anchors``.

    ``anchors`` holds one row for each range: anchor, label, vector, low and high.
    """
    shared = rows.sparkSession.sparkContext.broadcast(anchors)

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts, ranges = {}, shared.value
        for at, matrix in whole_matrices(ranges["vector"], 1):
            own = ranges.iloc[at]
            ids, first, of = np.unique(own["anchor"].to_numpy(), return_index=True, return_inverse=True)
            best = _Ranges(own["low"].to_numpy(), own["high"].to_numpy(), k)
            parts[matrix.shape[1]] = ids, own["label"].to_numpy()[first], matrix[first], of, best
        for batch in batches:
            labels, all_ids = batch["label"].to_numpy(), batch["id"].to_numpy()
            for at, matrix in whole_matrices(batch["vector"], scale):
                if matrix.shape[1] not in parts:
                    continue
                anchor_ids, anchor_labels, anchor_matrix, of, best = parts[matrix.shape[1]]
                step = max(1, SCORES // len(of))
                for start in range(0, len(at), step):
                    now = at[start : start + step]
                    ids, scores = all_ids[now], products(anchor_matrix, matrix[start : start + step])
                    alike = anchor_labels[:, None] == labels[now][None, :]
                    allowed = (alike if same_label else ~alike) & (anchor_ids[:, None] != ids[None, :])
                    best.add(scores[of], ids, allowed[of])
        for ids, _, _, of, best in parts.values():
            yield pd.DataFrame({"anchor": ids[of[best.at]], "id": best.ids, "score": best.scores})

    return rows.mapInPandas(search, "anchor long, id long, score long")


def _windows(rows: DataFrame, negatives: int, least: int, most: int) -> DataFrame:
    """Fill each positive's window from rows sorted by anchor and falling score."""

    def stream(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        anchor, windows = None, []
        for batch in batches:
            out = []
            for row in batch.itertuples(index=False):
                if row.anchor != anchor:
                    anchor, windows = row.anchor, []
                if row.positive:
                    windows.append([row.id, row.score, 0])
                    continue
                for window in windows:
                    positive, score, taken = window
                    if taken < negatives and least * score <= 100 * row.score <= most * score:
                        window[2] += 1
                        out.append((anchor, positive, taken + 1, row.id, score, row.score))
            yield pd.DataFrame(out, columns=["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"])

    return rows.mapInPandas(
        stream, "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    )


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 10,
    least: int = 30,
    most: int = 90,
    scale: float = 256,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)``.

    Anchors are the rows that ``is_anchor``, a condition on ``id``, picks. A score is the inner
    product of two vectors with each component x as floor(scale * x); ties go to the smaller id.
    An anchor's ``positives`` best other rows of its label are its positives. For each of them, the
    ``negatives`` best rows of other labels follow whose score is ``least`` to ``most`` percent of
    the positive's. Fewer are returned where there are no more.

    Rows without an id or a label take no part, nor do vectors that are null or hold a null or a
    number that is not finite. Vectors meet only those of their own length. Of anchors that share an
    id one is taken; other rows that share an id count once for each score. Other columns are ignored.
    """
    rows = vectors.select(
        F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"), F.col(vector_col).alias("vector")
    ).where("id is not null and label is not null")

    def whole(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at, matrix in whole_matrices(batch["vector"], scale):
                yield batch.iloc[at][["id", "label"]].assign(vector=list(matrix))

    chosen = rows.where(is_anchor).mapInPandas(whole, "id long, label long, vector array<long>")
    chosen = written(chosen.groupBy(F.col("id").alias("anchor")).agg(F.min(F.struct("label", "vector")).alias("row")).select("anchor", "row.*"))
    turns = -(-chosen.count() // ANCHORS)
    ranked = Window.partitionBy("anchor").orderBy(F.desc("score"), "id")
    found = rows.sparkSession.createDataFrame([], "anchor long, id long, score long, positive boolean")
    for turn in range(turns):
        anchors = chosen.where(F.pmod(F.xxhash64("anchor"), F.lit(turns)) == turn).toPandas()
        if not len(anchors):
            continue
        every = anchors.assign(low=_LOWEST + 1, high=np.iinfo(np.int64).max)
        best = _best(rows, every, True, positives, scale).distinct().withColumn("rank", F.row_number().over(ranked))
        best = written(best.where(F.col("rank") <= positives).drop("rank"))
        # A negative score has no window: its upper bound lies below the lower one.
        windows = best.where("score >= 0").select("anchor", "score").distinct().toPandas()
        windows["low"], windows["high"] = -(-least * windows["score"] // 100), most * windows["score"] // 100
        near = _best(rows, anchors.merge(windows, on="anchor"), False, negatives, scale)
        found = found.unionByName(best.withColumn("positive", F.lit(True)))
        found = found.unionByName(near.distinct().withColumn("positive", F.lit(False)))
    key = ["anchor", F.desc("score"), F.desc("positive"), "id"]
    return _windows(found.repartition("anchor").sortWithinPartitions(*key), negatives, least, most)
