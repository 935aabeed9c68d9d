"""Every stage of the corpus pipeline on small tables made up for the test."""

import os
import random

import pytest

import corpus_pipeline as pipeline
from tests.llm.corpus import edited, prose

# Extra columns carry the names that stages use for their own.
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, keep string, removed_lines string, document int"
EXTRA = ("kept as it is", "x", 7)


def documents(spark, texts):
    return spark.createDataFrame([(i, t, "en", "s", len(t or ""), *EXTRA) for i, t in texts], SCHEMA)


def texts_of(stage, docs, rows):
    assert rows.columns == docs.columns, stage
    found = rows.collect()
    assert all(tuple(r)[5:] == EXTRA for r in found)
    assert all(r.n_chars == len(r.text or "") for r in found)
    return {r.doc_id: r.text for r in found}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """A corpus with clean, junk and toxic documents, their labels, and a benchmark."""
    rnd, path = random.Random(9), str(tmp_path_factory.mktemp("corpus"))
    kinds = {i: i % 3 for i in range(300)}
    junk = lambda: " ".join(rnd.choice(["$$$", "buy!!", "http", "##"]) for _ in range(80))
    texts = {i: junk() if k == 0 else prose(rnd, 80) + " vile hateful slur" * 8 if k == 1 else prose(rnd, 120) for i, k in kinds.items()}
    texts |= {1000: None, 1001: "", 1002: texts[2], 1003: edited(rnd, texts[5], 0.01)}
    leak = prose(rnd, 40)
    texts[1004] = f"{prose(rnd, 60)} {leak} {prose(rnd, 60)}"
    spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in texts.items()], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, int(k != 0), int(k == 1)) for i, k in kinds.items()], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path, texts, kinds, leak


def test_quality_filter(spark, folder):
    path, texts, kinds, _ = folder
    docs = documents(spark, texts.items())
    kept = texts_of("quality", docs, pipeline.quality_filter(spark, docs, path))
    clean = [i for i, k in kinds.items() if k == 2]
    assert sum(i in kept for i in clean) >= 0.95 * len(clean)
    assert sum(i in kept for i, k in kinds.items() if k != 2) <= 0.05 * 200
    assert all(texts[i] == t for i, t in kept.items())


def test_repeated_passage_removal(spark, folder):
    rnd = random.Random(10)
    passage, start, end = prose(rnd, 70), prose(rnd, 30), prose(rnd, 30)
    docs = documents(spark, [(1, f"{start}\n{passage}"), (2, f"{passage}\n{end}"), (3, passage), (4, None), (5, ""), (6, end)])
    kept = texts_of("lines", docs, pipeline.repeated_passage_removal(spark, docs, ""))
    assert kept[1] == f"{start}\n{passage}" and kept[2].strip() == end and 3 not in kept
    assert (kept[4], kept[5], kept[6]) == (None, "", end)
    bare = docs.select("doc_id", "text")
    assert pipeline.repeated_passage_removal(spark, bare, "").columns == ["doc_id", "text"]


def test_near_duplicate_removal(spark, folder):
    rnd = random.Random(11)
    base, other = prose(rnd, 200), prose(rnd, 200)
    docs = documents(spark, [(4, base), (2, edited(rnd, base, 0.01)), (9, base), (5, other), (6, None), (7, ""), (8, None)])
    assert sorted(texts_of("copies", docs, pipeline.near_duplicate_removal(spark, docs, ""))) == [2, 5, 6, 7, 8]


def test_benchmark_removal(spark, folder):
    path, texts, _, leak = folder
    docs = documents(spark, [(1, f"{texts[2]} {leak}"), (2, texts[5]), (3, None), (4, "")])
    assert sorted(texts_of("benchmark", docs, pipeline.benchmark_removal(spark, docs, path))) == [2, 3, 4]


def test_whole_run_and_its_continuation(spark, folder, tmp_path, monkeypatch):
    path, texts, _, _ = folder
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    out, stages = str(tmp_path / "run"), list(pipeline.STAGES)

    def fail(*_):
        raise RuntimeError("lost")

    monkeypatch.setattr(pipeline, "STAGES", [*stages[:2], ("failing", fail)])
    with pytest.raises(RuntimeError):
        pipeline.run(spark, path, out)
    monkeypatch.setattr(pipeline, "STAGES", [("done", fail), ("done", fail), *stages[2:]])
    rows = pipeline.run(spark, path, out).collect()
    assert {r.doc_id for r in rows} <= set(texts) - {1002, 1004}
    assert all(len(r.ids) == r.length for r in rows)
