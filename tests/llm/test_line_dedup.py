"""Removal of repeated passages against a direct search for repeated runs of words."""

import random
import re

from hearth.llm.line_dedup import cut_lines, drop_repeated_passages
from tests.llm.corpus import edited, odd_texts, prose, word

SCHEMA = "doc_id long, text string, removed_lines string, names int"


def expected(docs, least):
    """Text left of each document: every word of a run of ``least`` words that stands earlier is gone."""
    first, out = {}, {}
    for i, text in sorted(docs):
        parts = re.findall(r"\S+\s*", text or "", re.ASCII)
        words = [x.encode().lower().strip() for x in parts]
        gone = set()
        for a in range(len(words) - least + 1):
            at = first.setdefault(tuple(words[a : a + least]), (i, a))
            if at[0] != i or a - at[1] >= least:
                gone |= set(range(a, a + least))
        out[i] = "".join(x for k, x in enumerate(parts) if k not in gone)
    return out


def test_later_copies_go_and_first_ones_stay(spark):
    rnd = random.Random(6)
    passages = [prose(rnd, n) for n in (55, 60, 120, 30, 49, 50)]
    docs = [prose(rnd, rnd.randint(1, 90)) for _ in range(30)]
    for _ in range(40):
        middle = rnd.choice(passages)
        docs.append(" ".join([prose(rnd, 30), middle, prose(rnd, 20).lower()]))
    docs += [docs[3], docs[4] + "\n" + docs[4], edited(rnd, docs[5], 0.02)]
    docs = list(enumerate(docs))
    rows = drop_repeated_passages(spark.createDataFrame([(i, t, "x", 1) for i, t in docs], SCHEMA)).collect()
    want = expected(docs, 50)
    assert len(rows) == len(docs)
    for row in rows:
        assert row.text.strip() == want[row.doc_id].strip(), row.doc_id
    for passage in passages[:3]:
        assert sum(passage in r.text for r in rows) == 1


def test_passages_begin_and_end_inside_lines(spark):
    rnd = random.Random(7)
    plain = lambda n: " ".join(word(rnd) + str(k) for k in range(n))
    passage, short, refrain = plain(50), plain(49), plain(20)
    docs = [f"{plain(30)} {x} {plain(30)}" for x in (passage, short, passage, short, passage)]
    docs += [" ".join([refrain] * 9), "ha " * 130, docs[0].upper()]
    docs = list(enumerate(docs))
    rows = drop_repeated_passages(spark.createDataFrame([(i, t, "x", 1) for i, t in docs], SCHEMA)).collect()
    want = expected(docs, 50)
    assert {r.doc_id: r.text.strip() for r in rows} == {i: t.strip() for i, t in want.items()}
    assert [i for i, t in docs if passage in want[i]] == [0] and [i for i, t in docs if short in want[i]] == [1, 3]
    assert want[5].split() == refrain.split() * 3 and want[6].split() == ["ha"] * 50 and want[7] == ""
    assert {r.doc_id: r.removed_lines for r in rows} == {0: 0, 1: 0, 2: 1, 3: 0, 4: 1, 5: 1, 6: 1, 7: 1}


def test_odd_rows(spark):
    docs = [(i, t, "x", 1) for i, t in enumerate(odd_texts())]
    rows = {r.doc_id: r.text for r in drop_repeated_passages(spark.createDataFrame(docs, SCHEMA)).collect()}
    longs = [i for i, t, _, _ in docs if t and len(t) > 1000]
    # The long text says the same 997 words again and again.
    assert rows[longs[0]].split() == docs[longs[0]][1].split()[:997] and rows[longs[1]] == ""
    assert all(rows[i] == t for i, t, _, _ in docs if i not in longs)
    assert drop_repeated_passages(spark.createDataFrame([], SCHEMA)).collect() == []


def test_lines_cover_the_text():
    text = " One two. Three Four\n\nfive? six  Ünd so WORDS!! IN!! capitals"
    assert b"".join(cut_lines(text)).decode() == text
    assert [x.decode() for x in cut_lines(text)] == [" One two. ", "Three ", "Four\n\n", "five? ", "six  ", "Ünd so WORDS!! IN!! capitals"]
    assert cut_lines(" \n ") == [b" \n "]


def test_a_filter_on_the_result_does_not_cut_texts_again(spark):
    passage = prose(random.Random(8), 60)
    docs = spark.createDataFrame([(1, passage), (2, f"{passage} and more"), (3, passage)], "doc_id long, text string")
    left = drop_repeated_passages(docs).where("removed_lines = 0 or text != ''")
    assert left._jdf.queryExecution().optimizedPlan().toString().count("ArrowEvalPython") == 1
    assert {r.doc_id: r.text for r in left.collect()} == {1: passage, 2: "and more"}
