"""Ordinal quality classifier on graded documents.

Grades are ordered, so one set of weights serves all of them: a document's score is
the sum of its features' weights, and thresholds in rising order cut the scores into
grades (a cumulative-link model with a logistic link). Features are hashed: words,
word beginnings, the shape of words (letter case and trailing marks) and immediate
repeats. Each counts once per document, so a telling word weighs the same in a long
text as in a short one. Weights only ever lower a score: a text is taken for good until
something speaks against it, so neither length nor rare words count as faults.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

BITS = 21
_SHAPES = ((re.compile(r"[^\W\d_a-zß-öø-ÿ]+"), "A"), (re.compile(r"[^\W\d_A]+"), "a"), (re.compile(r"\d+"), "9"))


class _WordFeatures(dict):
    """Feature numbers of a word, remembered while the table stays small."""

    def __missing__(self, word: str) -> tuple[int, ...]:
        low, shape = word.lower().strip(".,;:!?"), word
        for pattern, mark in _SHAPES:
            shape = pattern.sub(mark, shape)
        names = {f"w{low}", f"s{shape[:8]}", *(f"p{low[:k]}" for k in (4, 5, 6) if len(low) > k)}
        found = tuple(zlib.crc32(x.encode("utf-8", "surrogatepass")) >> (32 - BITS) for x in names)
        if len(self) > 100_000:
            self.clear()
        self[word] = found
        return found


_features = _WordFeatures()
_REPEAT = zlib.crc32(b"repeat") >> (32 - BITS)


def text_features(text: str | None) -> np.ndarray:
    """Sorted distinct feature numbers of a text; none for a null or blank one."""
    words = (text or "").split()
    found = {f for word in set(words) for f in _features[word]}
    if sum(map(str.__eq__, words, words[1:])) > len(words) // 10:
        found.add(_REPEAT)
    return np.fromiter(sorted(found), np.int32, len(found))


@dataclass(frozen=True)
class OrdinalModel:
    """``weights`` per hashed feature and rising ``thresholds``, one fewer than there are grades."""

    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, text: str | None) -> np.ndarray:
        """The chance of each grade above the lowest or a higher one."""
        score = float(self.weights[text_features(text)].sum())
        return 1 / (1 + np.exp(np.clip(self.thresholds - score, -40, 40)))


def fit_ordinal(rows: list[np.ndarray], grades: np.ndarray, levels: int, rounds: int = 150, least_docs: int = 4, l1: float = 2e-4) -> OrdinalModel:
    """Fit by proximal gradient steps of adaptive length.

    A feature weighs something only if it is in ``least_docs`` rows or more, and at least twice
    as frequent in some lower grade as in the highest, by three standard errors.
    Grades run from 0 to ``levels`` - 1. With fewer than two different grades to learn
    from, the model takes every text for the highest one.
    """
    if len(np.unique(grades)) < 2:
        return OrdinalModel(np.zeros(1 << BITS, np.float32), np.full(levels - 1, -20.0))
    flat = np.concatenate(rows)
    owner = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    number = np.maximum(np.bincount(grades, minlength=levels), 1)
    share = np.array([(np.bincount(flat[grades[owner] == k], minlength=1 << BITS) + (k == levels - 1)) / number[k] for k in range(levels)])
    spread = np.sqrt((share * np.maximum(1 - share, 0) + 1 / number[:, None]) / number[:, None])
    apart = share[:-1] - share[-1] >= 3 * np.hypot(spread[:-1], spread[-1])
    telling = (apart & (share[:-1] >= 2 * share[-1])).any(axis=0)
    used = np.flatnonzero(telling & (np.bincount(flat, minlength=1 << BITS) >= least_docs))
    place = np.full(1 << BITS, -1)
    place[used] = np.arange(len(used))
    keep = place[flat] >= 0
    flat, owner = place[flat[keep]], owner[keep]
    weights, slopes = np.zeros(len(used)), np.full(len(used), 1e-8)
    cuts = 3.0 * np.arange(1 - levels, 0)  # a text without faults starts in the highest grade
    cut_slopes = np.full(levels - 1, 1e-8)
    balance = 1 / number[grades]
    balance /= balance.sum()
    edge = lambda at, c: np.concatenate(([-np.inf], c, [np.inf]))[at]
    logistic = lambda x: 1 / (1 + np.exp(-np.clip(x, -40, 40)))
    for _ in range(rounds):
        scores = np.bincount(owner, weights[flat], len(rows))
        high, low = logistic(edge(grades + 1, cuts) - scores), logistic(edge(grades, cuts) - scores)
        chance = np.maximum(high - low, 1e-9)
        up, down = high * (1 - high) / chance * balance, low * (1 - low) / chance * balance
        slope = np.bincount(flat, ((1 - high - low) * balance)[owner], len(used))
        slopes += slope**2
        step = 1.0 / np.sqrt(slopes)
        weights -= step * slope
        weights = np.minimum(weights + step * l1, 0)
        slope = np.array([down[grades == k + 1].sum() - up[grades == k].sum() for k in range(levels - 1)])
        cut_slopes = 0.8 * cut_slopes + 0.2 * slope**2  # forgets, since weights start far from where they end
        cuts = np.maximum.accumulate(cuts - 0.05 * slope / np.sqrt(cut_slopes))
    out = np.zeros(1 << BITS, np.float32)
    out[used] = weights
    return OrdinalModel(out, cuts)


def graded_sample(docs: DataFrame, grades: DataFrame, levels: int, per_grade: int, id_col: str = "doc_id", text_col: str = "text") -> tuple[list[np.ndarray], np.ndarray]:
    """Features and grades of at most ``per_grade`` documents of each grade of ``grades(id_col, grade)``."""
    known = grades.groupBy(F.col(id_col).alias("id")).agg(F.min("grade").alias("grade")).where("id is not null")
    picked = None
    for grade in range(levels):
        part = known.where(F.col("grade") == grade).orderBy(F.xxhash64("id"), "id").limit(per_grade)
        picked = part if picked is None else picked.unionByName(part)

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"grade": batch["grade"], "features": [text_features(t) for t in batch["text"]]})

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    # The sample holds at most levels * per_grade ids, so it is safe to send to every task.
    rows = texts.join(F.broadcast(picked), "id").mapInPandas(features, "grade int, features array<int>").toPandas()
    return list(rows["features"]), rows["grade"].to_numpy(np.int64)


def grade_documents(docs: DataFrame, model: OrdinalModel, text_col: str = "text") -> DataFrame:
    """``docs`` with ``expected_grade`` and ``top_grade_chance``.

    Every row keeps its columns. A null or empty text has no features and gets what the
    thresholds alone say.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("expected double, top double")
    def grade(texts: pd.Series) -> pd.DataFrame:
        tails = np.array([shared.value.tails(t) for t in texts]).reshape(len(texts), -1)
        return pd.DataFrame({"expected": tails.sum(axis=1), "top": tails[:, -1]})

    graded = docs.withColumn("__grade", grade(text_col))
    return graded.withColumns({"expected_grade": F.col("__grade.expected"), "top_grade_chance": F.col("__grade.top")}).drop("__grade")
