"""Personal data against the plain patterns, and the model on lines that it has not seen.

All addresses and numbers here are made up for the test.
"""

import hashlib
import random
import re

import numpy as np

from hearth.llm import personal_data as pii
from tests.llm.corpus import odd_texts, prose

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
SCHEMA = "doc_id long, text string, id string, spans int"


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def checked(kind, found):
    digits = re.sub(r"\D", "", found)
    if kind == "ip":
        return all(int(p[:-3].strip("0") == "" and p[-3:] or 999) <= 255 for p in found.split("."))
    if kind == "card":
        return 14 <= len(digits) <= 19 and luhn(digits)
    return kind == "email" or 10 <= len(digits) <= 15


def expected(text):
    out = [(m.start(), k, m.end()) for k, (kind, p) in enumerate(PATTERNS.items()) for m in re.finditer(p, text or "") if checked(kind, m[0])]
    return [(pii.KINDS[k], s, e) for s, k, e in sorted(out)]


def card(rnd):
    digits = "".join(rnd.choice("0123456789") for _ in range(15))
    return next(digits + c for c in "0123456789" if luhn(digits + c))


def item(rnd, kind):
    number = lambda n: "".join(rnd.choice("0123456789") for _ in range(n))
    if kind == "email":
        return f"{rnd.choice(['ana', 'b.lee'])}.{number(2)}@mail{number(1)}.example.com"
    if kind == "ip":
        return ".".join(str(rnd.randrange(256)) for _ in range(4))
    return card(rnd) if kind == "card" else f"+1 ({number(3)}) 555-{number(4)}"


def texts(rnd, count):
    out = []
    for i in range(count):
        words = prose(rnd, 40).split(" ")
        for kind in rnd.sample(pii.KINDS, 2):
            words.insert(rnd.randrange(len(words)), item(rnd, kind))
        words.insert(rnd.randrange(len(words)), str(rnd.randrange(10**6)))
        out.append(" ".join(words))
    return out


ODD = [
    "a@b.c@d.e@f.g_x@y.z", "@b.c@d.e", "x@@y.z a@b a@b. <a@b.cc>,", "1.2.3.4.5.6.7.8 1.2.3 999.1.1.1 0001.2.3.4", "1" * 5000 + ".1.1.1",
    "+1 555 0100 200 +12 +1 (((((9 +", "4111 1111 1111 1111 4111-1111-1111-1111 4111  1111", "1 " * 3000, "+" * 3000, "é 1.1.1.1 😀 a@b.cc", "a" * 50_000 + "@",
]


def test_patterns_match_plain_search():
    rnd = random.Random(2)
    near = ["".join(rnd.choice("a@.1+ -(") for _ in range(rnd.randint(1, 40))) for _ in range(4000)]
    for text in ODD + near + texts(rnd, 50):
        order = lambda found: sorted((s, pii.KINDS.index(k), e) for s, e, k in found)
        assert order(m for m in pii.pattern_matches(text) if pii.passes_check(m[2], text[m[0] : m[1]])) == [
            (s, pii.KINDS.index(k), e) for k, s, e in expected(text)], text


def test_report_keeps_every_match(spark):
    docs = list(enumerate(texts(random.Random(3), 200) + ODD + odd_texts() + ["same 1.2.3.4"] * 2))
    rows = pii.personal_data_report(spark.createDataFrame([(i, t, "x", 1) for i, t in docs], SCHEMA)).collect()
    assert len(rows) == len(docs)
    for row in rows:
        found = expected(docs[row.doc_id][1])
        joined = ",".join(f"{k}:{s}:{e}" for k, s, e in found)
        assert [row[f"n_{k}"] for k in pii.KINDS] == [sum(f[0] == k for f in found) for k in pii.KINDS]
        assert row.base_sha256 == hashlib.sha256(joined.encode()).hexdigest()
        assert set(joined.split(",")) - {""} <= set(row.spans.split(","))


def test_model_finds_other_spellings(spark):
    rnd = random.Random(4)
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts(rnd, 600))], SCHEMA)
    model = pii.learn_personal_data(pii.labelled_lines(docs, per_kind=150).toPandas())
    held_out, planted = [], []
    for i in range(200):
        kind = pii.KINDS[i % 4]
        found = pii._respelt(kind, item(rnd, kind), i // 4)
        before = prose(rnd, 20) + " "
        held_out.append((i, f"{before}{found} {prose(rnd, 20)}", "x", 1))
        planted.append((len(before), len(before) + len(found), kind))
    plain = [(1000 + i, f"{prose(rnd, 20)} {rnd.randrange(10**6)} {prose(rnd, 5)} 2024-05-{i % 28 + 1:02} {prose(rnd, 5)}", "x", 1) for i in range(200)]
    rows = {r.doc_id: [(s.start, s.end, s.kind) for s in r.spans] for r in pii.find_personal_data(spark.createDataFrame(held_out + plain, SCHEMA), model).collect()}
    assert sum(span in rows[i] for i, span in enumerate(planted)) >= 180
    assert sum(len(rows[i]) for i, *_ in plain) <= 2


def test_every_word_is_looked_at(spark, monkeypatch):
    rnd = random.Random(5)
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts(rnd, 300))], SCHEMA)
    model = pii.learn_personal_data(pii.labelled_lines(docs, per_kind=100).toPandas())
    address = "b.lee [at] mail.example.com"
    held_out = [f"{prose(rnd, 30)} {address} {prose(rnd, 30)}" for _ in range(40)] + ["", " \n"] + texts(rnd, 40)
    found = list(pii._learned_spans(held_out, model))
    assert sum(held_out[i][start:end] == address for i, start, end, _ in found) >= 36
    monkeypatch.setattr(pii, "_PART", 100)  # the same finds wherever texts are parted
    assert list(pii._learned_spans(held_out, model)) == found
    monkeypatch.setattr(pii.ChainModel, "undecided", lambda self, scores: np.ones(len(scores), bool))
    assert list(pii._learned_spans(held_out, model)) == found


def test_empty_table(spark):
    assert pii.personal_data_report(spark.createDataFrame([], SCHEMA)).collect() == []
