"""Licence texts and notices in documents, found with a suffix automaton of known wording.

All templates go into one automaton over words. Streaming a document's words through
it gives, at every word, the longest run ending there that some template contains.
Long runs are then chained into the stretch of each template that a document covers.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping

import pandas as pd
from pyspark.sql import DataFrame, functions as F

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

# Short phrases that mark a licence wherever they stand, with their labels.
PHRASES = {"cc-by": "cc by", "gpl": "general public license", "reserved": "all rights reserved"}

# Opening or identifying wording of common public licences.
TEMPLATES = {
    "apache-2.0": "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in "
    "compliance with the License. You may obtain a copy of the License at",
    "apache-2.0-notice": "Licensed under the Apache License, Version 2.0",
    "mit": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    "documentation files (the Software), to deal in the Software without restriction",
    "mit-notice": "Released under the MIT License",
    "gpl-header": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
    "General Public License as published by the Free Software Foundation",
    "gpl-3.0-notice": "licensed under the GNU General Public License, version 3",
    "bsd": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
    "the following conditions are met",
    "mpl-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "cc-by-nc-4.0-notice": "Licensed under CC BY-NC 4.0",
    "cc-by-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License",
}


def words_of(text: str | None) -> list[str]:
    """Words of a text: letters, digits and anything beyond ASCII, with A-Z lower-cased."""
    return WORD.findall((text or "").encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass"))


class TemplateAutomaton:
    """Generalised suffix automaton of templates' words."""

    def __init__(self, templates: Mapping[str, str], phrases: Mapping[str, str]):
        self.next: list[dict[str, int]] = [{}]
        self.link, self.size = [-1], [0]
        self.ends: list[set[tuple[str, int]]] = [set()]  # templates and positions where a state's runs end
        self.sizes = {name: len(words_of(text)) for name, text in [*templates.items(), *phrases.items()]}
        self.phrases = {name: len(words_of(text)) for name, text in phrases.items()}
        for name, text in [*templates.items(), *phrases.items()]:
            last = 0
            for at, word in enumerate(words_of(text)):
                last = self._extend(last, word)
                self.ends[last].add((name, at + 1))
        for state in sorted(range(1, len(self.size)), key=self.size.__getitem__, reverse=True):
            self.ends[self.link[state]] |= self.ends[state]
        self.ends[0] = set()
        self.whole: list[list[tuple[str, int]]] = []  # phrases that a state's runs end with
        full = {self._walk(words_of(text)): name for name, text in phrases.items()}
        for state in range(len(self.size)):
            found, at = [], state
            while at > 0:
                if at in full:
                    found.append((full[at], self.phrases[full[at]]))
                at = self.link[at]
            self.whole.append(found)

    def _walk(self, words: list[str]) -> int:
        state = 0
        for word in words:
            state = self.next[state][word]
        return state

    def _state(self, size: int, link: int, follow: dict[str, int]) -> int:
        self.next.append(follow)
        self.size.append(size)
        self.link.append(link)
        self.ends.append(set())
        return len(self.size) - 1

    def _split(self, state: int, word: str) -> int:
        """The state for the run of ``state`` and ``word`` alone, parted from longer runs if need be."""
        target = self.next[state][word]
        if self.size[target] == self.size[state] + 1:
            return target
        copy = self._state(self.size[state] + 1, self.link[target], dict(self.next[target]))
        self.link[target] = copy
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def _extend(self, last: int, word: str) -> int:
        if word in self.next[last]:
            return self._split(last, word)
        new = self._state(self.size[last] + 1, 0, {})
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, word)
        return new

    def matches(self, words: list[str]) -> Iterator[tuple[int, int, int]]:
        """End, length and state of the longest known run at each word that ends one."""
        state = size = 0
        follow, link, lengths, first = self.next, self.link, self.size, self.next[0]
        for end, word in enumerate(words, 1):
            if not state and word not in first:
                continue
            while state and word not in follow[state]:
                state = link[state]
                size = lengths[state]
            if word in follow[state]:
                state, size = follow[state][word], size + 1
                yield end, size, state

    def scan(self, words: list[str], least_run: int, least_cover: float) -> tuple[list[tuple[str, int, int]], list[tuple[str, int, int, float]]]:
        """Places of whole phrases, and template spans as name, start, end and covered share."""
        places, runs = [], []
        for end, size, state in self.matches(words):
            places += [(name, end - n, end) for name, n in self.whole[state] if n <= size]
            if size >= least_run:
                if runs and runs[-1][0] == end - 1 and runs[-1][1] == size - 1:
                    runs.pop()  # the same run, one word longer
                runs.append((end, size, state))
        chains: dict[str, list[tuple[int, int, int, int]]] = {}
        spans: dict[tuple[str, int], tuple[str, int, int, float]] = {}
        for end, size, state in runs:
            for name in {n for n, _ in self.ends[state] if n not in self.phrases}:
                start, covered, last_end, at = chains.get(name, (end - size, 0, end - size, 0))
                # The next run of a template goes on behind the last one, in the text and in the template.
                later = [p for n, p in self.ends[state] if n == name and p - size >= at - 1]
                if not later or end - size - last_end > self.sizes[name]:
                    start, covered, last_end = end - size, 0, end - size
                    later = [p for n, p in self.ends[state] if n == name]
                covered = covered + end - max(last_end, end - size)
                chains[name] = (start, covered, end, min(later))
                if covered >= least_cover * self.sizes[name]:
                    spans.pop((name, start), None)  # the same stretch, one run longer
                    spans[name, start] = (name, start, end, min(1.0, covered / self.sizes[name]))
        return places, list(spans.values())


def scan_licenses(docs: DataFrame, templates: Mapping[str, str] = TEMPLATES, phrases: Mapping[str, str] = PHRASES, least_run: int = 3, least_cover: float = 0.75, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: ``id_col``, ``n_words``, ``phrases`` and ``templates`` found, each with its span in words.

    ``phrases`` has a struct (label, start, end) for each place where a phrase stands whole;
    ``templates`` has (label, start, end, covered) where chained runs of ``least_run`` or more
    words cover ``least_cover`` of a template. Spans count words from 0, end exclusive. A
    null or empty text has no words and two empty lists.
    """
    shared = docs.sparkSession.sparkContext.broadcast(TemplateAutomaton(templates, phrases))

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for key, text in zip(batch["id"], batch["text"]):
                words = words_of(text)
                places, spans = shared.value.scan(words, least_run, least_cover)
                rows.append((key, len(words), [dict(zip(("label", "start", "end"), p)) for p in places], [dict(zip(("label", "start", "end", "covered"), s)) for s in spans]))
            yield pd.DataFrame(rows, columns=["id", "n_words", "phrases", "templates"])

    return (
        docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
        .mapInPandas(
            scan,
            "id long, n_words long, phrases array<struct<label: string, start: long, end: long>>, "
            "templates array<struct<label: string, start: long, end: long, covered: double>>",
        )
        .withColumnRenamed("id", id_col)
    )


def license_report(docs: DataFrame) -> DataFrame:
    """Licence phrases and labels of every document.

    ``n_base`` counts the places of phrases, ``first_word`` and ``last_word`` are the least and
    greatest start among them; ``labels`` adds the templates' labels; ``score`` is the largest
    share of a template that the document covers, 1 for a whole phrase and 0 without either.
    """
    joined = lambda *lists: F.array_join(F.array_sort(F.array_distinct(F.concat(*lists))), ",")
    return scan_licenses(docs).select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.start").alias("first_word"),
        F.array_max("phrases.start").alias("last_word"),
        joined("phrases.label").alias("base_labels"),
        joined("phrases.label", "templates.label").alias("labels"),
        F.when(F.size("phrases") > 0, 1.0).otherwise(F.coalesce(F.array_max("templates.covered"), F.lit(0.0))).alias("score"),
        "templates",
    )
