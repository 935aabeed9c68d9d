"""The ordinal classifier on held-out documents."""

import random

import numpy as np

from hearth.llm.quality import fit_ordinal, grade_documents, graded_sample, text_features
from tests.llm.corpus import odd_texts, prose

DOCS = "doc_id long, text string, grade string, expected_grade int"
RUDE = ["dimwit", "dimwits", "blockhead", "nitwit"]


def graded(rnd, grade):
    text = prose(rnd, rnd.randint(20, 400))
    if grade == 0:
        return " ".join(w.upper() + "!!" for w in text.split()) if rnd.random() < 0.5 else " ".join(f"{w} " * 9 for w in text.split()[:30])
    if grade == 1:
        words = text.split(" ")
        for _ in range(4):
            words.insert(rnd.randrange(len(words)), rnd.choice(RUDE))
        return " ".join(words)
    return text


def test_held_out_accuracy(spark):
    rnd = random.Random(1)
    grades = [k % 3 for k in range(900)]
    docs = spark.createDataFrame([(i, graded(rnd, g), "x", 1) for i, g in enumerate(grades)], DOCS)
    labels = spark.createDataFrame([(i, g) for i, g in enumerate(grades[:600])] + [(None, 1), (5000, 2)], "doc_id long, grade int")
    model = fit_ordinal(*graded_sample(docs, labels, 3, 150), 3)
    assert (np.diff(model.thresholds) >= 0).all()
    rows = [r for r in grade_documents(docs, model).collect() if r.doc_id >= 600]
    right = sum(round(r.expected_grade) == grades[r.doc_id] for r in rows)
    assert right >= 0.95 * len(rows)
    kept = [r.top_grade_chance >= 0.5 for r in rows if grades[r.doc_id] == 2]
    assert sum(kept) >= 0.97 * len(kept)


def test_nothing_to_learn_from_keeps_all(spark):
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(odd_texts())], DOCS)
    model = fit_ordinal(*graded_sample(docs, spark.createDataFrame([], "doc_id long, grade int"), 3, 10), 3)
    rows = grade_documents(docs, model).collect()
    assert len(rows) == len(odd_texts()) and all(r.top_grade_chance > 0.99 for r in rows)
    assert text_features(None).size == text_features("").size == 0
