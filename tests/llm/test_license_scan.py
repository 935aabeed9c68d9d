"""Licence phrases against a direct search, templates on known notices."""

import random

from hearth.llm.license_scan import PHRASES, TemplateAutomaton, license_report, words_of
from tests.llm.corpus import odd_texts, prose

SCHEMA = "doc_id long, text string, label string, n_words int"


def direct(text):
    words, found = words_of(text), []
    for label, phrase in PHRASES.items():
        own = phrase.split()
        found += [(k, label) for k in range(len(words)) if words[k : k + len(own)] == own]
    return len(words), len(found), min(found)[0] if found else None, max(found)[0] if found else None, ",".join(sorted({x for _, x in found}))


def test_phrases_match_direct_search(spark):
    rnd = random.Random(3)
    notices = ["Licensed under CC BY-NC 4.0.", "GNU General\nPublic-License, version 3.", "ALL rights, reserved", "general public general public license", "cc cc by by", "all rights all rights reserved reserved", "cc éby"]
    texts = odd_texts() + notices + [" ".join(prose(rnd, 9) + " " + rnd.choice(notices) for _ in range(5)) for _ in range(40)]
    rows = license_report(spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], SCHEMA)).collect()
    for row in rows:
        assert (row.n_words, row.n_base, row.first_word, row.last_word, row.base_labels) == direct(texts[row.doc_id])
        assert 0 <= row.score <= 1
        assert set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
    assert len(rows) == len(texts)


def test_templates_survive_small_changes(spark):
    text = "x y Permission is hereby granted, free of charge, to any human obtaining a copy of this software and associated documentation files, to deal in the Software without restriction z"
    row = license_report(spark.createDataFrame([(1, text), (2, "a copy of this")], "doc_id long, text string")).orderBy("doc_id").collect()
    assert row[0].labels == "mit" and 0.75 <= row[0].score < 1
    assert row[1].labels == "" and row[1].score == 0


def test_longest_runs_match_brute_force():
    rnd = random.Random(5)
    templates = {str(k): " ".join(rnd.choice("abc") for _ in range(12)) for k in range(4)}
    automaton = TemplateAutomaton(templates, {"p": "a b"})
    for _ in range(50):
        words = [rnd.choice("abcd") for _ in range(30)]
        found = {end: size for end, size, _ in automaton.matches(words)}
        for end in range(1, 31):
            runs = [n for n in range(1, end + 1) if any(f" {' '.join(words[end - n : end])} " in f" {t} " for t in [*templates.values(), "a b"])]
            assert found.get(end, 0) == max(runs, default=0)
