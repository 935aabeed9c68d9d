"""Removal of passages that an earlier document already holds.

A passage counts as repeated from its first to its last equal word, wherever it begins
or ends in a line, sentence or paragraph. All its runs of ``min_words`` words then have
the name of an earlier run. To name few of them, each run is first represented by the
smallest fingerprint of the shorter runs inside it. Equal runs have equal
representatives, and neighbouring runs mostly share theirs, so a text has one for every
dozen words. Neighbouring runs with one representative form a stretch; only those whose
representative occurs again are looked at. Stretches are compared as a whole, and run by
run only where the first copies of different stretches share a representative.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from hearth.llm.hashing import mix, powers, word_hashes, word_spans
from hearth.llm.joins import join_ids, written
from hearth.session import checkpointed

_STEP = 0xD6E8FEB86659FD93
_UNSTEP = pow(_STEP, -1, 1 << 64)
_ENDS_SENTENCE = np.isin(np.arange(256), list(b".!?"))


def line_starts(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The words that begin a line, from a text's UTF-8 bytes and word spans.

    A line begins behind a line break, behind a sentence, and at a capitalised word.
    """
    first, second = data[starts], data[np.minimum(starts + 1, len(data) - 1)]
    lower = (second >= 97) & (second <= 122) | (second >= 128)
    capital = (first >= 65) & (first <= 90) & lower | (first == 0xC3) & (second < 0x9F)
    last, before = data[ends - 1], data[np.maximum(ends - 2, 0)]
    begins = capital
    begins[1:] |= (_ENDS_SENTENCE[last] & ~_ENDS_SENTENCE[before])[:-1]
    begins[np.searchsorted(starts, np.flatnonzero(data == 10)) % len(starts)] = True
    begins[0] = True
    return np.flatnonzero(begins)


def cut_lines(text: str) -> list[bytes]:
    """The lines of a text with the white space behind them; together they are the text."""
    raw = text.encode("utf-8", "surrogatepass")
    data = np.frombuffer(raw, np.uint8)
    starts, ends = word_spans(data)
    if not len(starts):
        return [raw]
    at = starts[line_starts(data, starts, ends)]
    return [raw[a:b] for a, b in zip([0, *at[1:].tolist()], [*at[1:].tolist(), len(raw)])]


def _names(words: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A fingerprint of the words in each span, from those of the words."""
    sums = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * powers(_STEP, len(words)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * powers(_UNSTEP, len(words))[starts])


def _run_names(words: np.ndarray, size: int) -> np.ndarray:
    """A fingerprint of each run of ``size`` words."""
    starts = np.arange(len(words) - size + 1)
    return _names(words, starts, starts + size)


def _representatives(words: np.ndarray, min_words: int) -> tuple[np.ndarray, int]:
    """The smallest name of a shorter run in each run of ``min_words`` words, and how many shorter runs one has."""
    short = (min_words + 1) // 2
    least, width, span = _run_names(words, short), min_words - short + 1, 1
    while span < width:
        step = min(span, width - span)
        least, span = np.minimum(least[:-step], least[step:]), span + step
    return least, width


def _stretches(least: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First run and number of runs of each stretch with one representative."""
    at = np.flatnonzero(np.concatenate(([True], least[1:] != least[:-1])))
    return at, np.diff(np.append(at, len(least)))


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = 50) -> DataFrame:
    """``(id_col, first_word, end_word)``: passages that stand earlier in the corpus, end exclusive.

    Earlier means in a document with a smaller id, or further up in the same one without
    overlap. Passages have ``min_words`` or more words and may overlap; together they cover
    every repeated one. Rows with a null id or without ``min_words`` words give none.
    """

    def represent(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for text in batch["text"]:
                words, names = word_hashes(text), np.zeros(0, np.uint64)
                if len(words) >= min_words:
                    least, width = _representatives(words, min_words)
                    at, runs = _stretches(least)
                    # What represents more runs than can hold it stands there more than once.
                    names = least[np.concatenate((at, at[runs > width]))]
                found.append(names.view(np.int64))
            yield pd.DataFrame({"id": batch["id"], "names": found})

    def name(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for key, text, shared in zip(batch["id"], batch["text"], batch["shared"]):
                words = word_hashes(text)
                if len(words) < min_words:  # an id may repeat with a shorter text
                    continue
                least, width = _representatives(words, min_words)
                names = _run_names(words, min_words)
                at, runs = _stretches(least)
                whole = mix(_names(words, at, at + runs + (min_words - 1)) + runs.astype(np.uint64)).view(np.int64)
                least, names = least.view(np.int64), names.view(np.int64)
                for k in np.flatnonzero(np.isin(least[at], shared)).tolist():
                    a, n = int(at[k]), int(runs[k])
                    rows.append((key, least[a], whole[k], a, n, n > width, names[a : a + n]))
            yield pd.DataFrame(rows, columns=["id", "name", "whole", "start", "runs", "again", "names"])

    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("id is not null")
    rows = checkpointed(texts.mapInPandas(represent, "id long, names array<long>")).select("id", F.explode("names").alias("name"))
    shared = rows.groupBy("name").count().where("count > 1").select("name")
    shared = checkpointed(rows.join(shared, "name").groupBy("id").agg(F.collect_set("name").alias("shared")))
    texts = join_ids(texts, shared.select("id"), "id", "left_semi").join(shared, "id")
    rows = written(texts.mapInPandas(name, "id long, name long, whole long, start int, runs int, again boolean, names array<long>"))
    # A passage may stand in much of the corpus: its first copy is found by partial minima, and the join can split it.
    place = F.struct("id", "start")
    first = written(rows.groupBy("name", "whole").agg(F.min(place).alias("first")))
    mixed = first.groupBy("name").agg((F.min("whole") != F.max("whole")).alias("mixed"))
    rows = rows.join(first.join(mixed, "name"), ["name", "whole"])
    later = (F.col("id") != F.col("first.id")) | (F.col("start") - F.col("first.start") >= min_words)
    rows = written(
        rows.withColumn("later", later)
        .where("later or mixed or again")
        .select("id", "start", "runs", "later", F.when(~F.col("later"), F.col("names")).alias("names"))
    )
    single = rows.where("not later").select("id", F.col("start").alias("base"), F.posexplode("names").alias("k", "name"))
    single = single.select("id", "name", (F.col("base") + F.col("k")).alias("start"), F.lit(1).alias("runs"))
    first = single.groupBy("name").agg(F.min(place).alias("first"), F.count("*").alias("copies")).where("copies > 1")
    copies = rows.where("later").select("id", "start", "runs").unionByName(
        single.join(first, "name").where(later).select("id", "start", "runs")
    )
    return copies.select(
        F.col("id").alias(id_col), F.col("start").alias("first_word"), (F.col("start") + F.col("runs") + (min_words - 1)).alias("end_word")
    )


def drop_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = 50) -> DataFrame:
    """``docs`` with each passage of ``min_words`` or more words kept only where it stands first.

    Adds ``removed_lines``, the number of lines that lost words. All rows and
    columns stay, but for one of that name; a text that was all copied becomes empty,
    null stays null. Ids are whole numbers that name one text each: a row whose id
    repeats is a copy of the first and loses the same passages.
    """
    docs = docs.drop("removed_lines").withColumn("__id", F.col(id_col).cast("long"))
    spans = repeated_passages(docs, id_col, text_col, min_words)
    spans = checkpointed(
        spans.groupBy(F.col(id_col).alias("__id")).agg(F.collect_set(F.struct("first_word", "end_word")).alias("__runs"))
    )
    hit = spans.select("__id")

    @F.pandas_udf("text string, removed long")
    def cut(texts: pd.Series, firsts: pd.Series, ends: pd.Series) -> pd.DataFrame:
        out = []
        for text, first, end in zip(texts, firsts, ends):
            raw = (text or "").encode("utf-8", "surrogatepass")
            starts, _ = word_spans(np.frombuffer(raw, np.uint8))
            first, end = first[end <= len(starts)], end[end <= len(starts)]
            change = np.zeros(len(starts) + 1, np.int64)
            np.add.at(change, first, 1)
            np.add.at(change, end, -1)
            gone = np.cumsum(change[:-1]) > 0
            if not gone.any():  # an id may repeat with a shorter text
                out.append((text, 0))
                continue
            # Kept words with the white space behind them, in stretches between the deleted ones.
            edges = np.concatenate(([0], starts[1:], [len(raw)]))
            turns = edges[np.flatnonzero(np.diff(np.concatenate(([True], gone, [True])).view(np.int8)))].tolist()
            left = b"".join(raw[a:b] for a, b in zip(turns[::2], turns[1::2])).rstrip()
            words = [len(line.split()) for line in cut_lines(text)]
            lines = np.repeat(np.arange(len(words)), words)[gone]
            out.append((left.decode("utf-8", "surrogatepass"), len(np.unique(lines))))
        return pd.DataFrame(out, columns=["text", "removed"])

    changed = join_ids(docs, hit, "__id", "left_semi").join(spans, "__id")
    # Else a filter on the result would cut every text a second time, in a second worker process for each task.
    once = cut.asNondeterministic()
    changed = changed.withColumn("__cut", once(F.col(text_col), "__runs.first_word", "__runs.end_word"))
    changed = changed.withColumns({text_col: F.col("__cut.text"), "removed_lines": F.col("__cut.removed")})
    rest = join_ids(docs, hit, "__id", "left_anti").withColumn("removed_lines", F.lit(0).cast("long"))
    columns = [c for c in rest.columns if c != "__id"]
    return changed.select(columns).unionByName(rest.select(columns))
