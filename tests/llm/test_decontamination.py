"""Leaked benchmark items: planted copies with and without edits are found, other text is left alone."""

import random

import numpy as np

from hearth.llm.decontamination import ItemIndex, leaked_items
from tests.llm.corpus import odd_texts, prose

DOCS, ITEMS = "doc_id long, text string, item_id int, start string", "item_id long, text string, id string"


def with_typos(rnd, text, count):
    for _ in range(count):
        k = rnd.randrange(1, len(text) - 1)
        text = text[:k] + rnd.choice(["", "x", "xy"]) + text[k + 1 :]
    return text


def test_planted_passages(spark):
    rnd = random.Random(9)
    items = [(i, prose(rnd, rnd.randint(15, 60))) for i in range(30)]
    docs, want = [], {}
    for k in range(120):
        before, after = prose(rnd, rnd.randint(0, 80)), prose(rnd, rnd.randint(0, 80))
        if k % 3:
            item, text = rnd.choice(items)
            changed = with_typos(rnd, text, len(text) // 50) if k % 3 == 2 else text.upper().replace(" ", "\n")
            want[k] = (item, len(before) + 1, changed)
            docs.append((k, f"{before} {changed} {after}"))
        else:
            docs.append((k, f"{before} {after}"))
    docs += list(enumerate(odd_texts(), 1000))
    more = [(100, None), (101, ""), (102, "short"), (None, "x" * 50)]
    found = leaked_items(spark.createDataFrame([(i, t, 1, "x") for i, t in docs], DOCS), spark.createDataFrame([(i, t, "x") for i, t in items + more], ITEMS), block_chars=3000).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(k, v[0]) for k, v in want.items()}
    for row in found:
        _, start, changed = want[row.doc_id]
        assert abs(row.start - start) <= 3 and abs(row.end - start - len(changed)) <= 3


def test_alignment_matches_full_table():
    rnd = random.Random(2)
    item = prose(rnd, 20)
    index = ItemIndex([(1, item)], 0.05)
    own, budget = item.lower().replace("\n", " "), int(index.edits[0])
    for typos in range(budget + 3):
        text = "lorem ipsum " + with_typos(rnd, own, typos) + " dolor sit"
        row = np.zeros(len(text) + 1, int)
        for i, c in enumerate(own, 1):
            new = np.full(len(text) + 1, i)
            for j, d in enumerate(text, 1):
                new[j] = min(row[j - 1] + (c != d), row[j] + 1, new[j - 1] + 1)
            row = new
        found = [edits for *_, edits in index.leaks(text)]
        assert found == ([row.min()] if row.min() <= budget else [])


def test_no_rows(spark):
    docs, items = spark.createDataFrame([], DOCS), spark.createDataFrame([], ITEMS)
    assert leaked_items(docs, items).collect() == []
    assert leaked_items(spark.createDataFrame([(1, "text", 1, "x")], DOCS), items).collect() == []


def test_only_the_scans_use_python_workers(spark):
    docs, items = spark.range(3).selectExpr("id doc_id", "'some text' text"), spark.range(1).selectExpr("id item_id", "'a benchmark item' text")
    plan = leaked_items(docs, items)._jdf.queryExecution().analyzed().toString()
    assert plan.count("MapInPandas") == 1 and "RDD" not in plan
    assert leaked_items(docs, items.where("false")).collect() == []
