"""Personal data in texts: strict patterns, and a sequence model for what is written in other ways.

E-mail and network addresses, card and phone numbers are found by patterns. A linear-chain
conditional random field learns from a small labelled table what such data looks like
from the shapes of words (``a.9@a9.a.a``), and finds it where it is spelt in a way that the
patterns miss. Both kinds of finds must pass the same checks, such as a card's checksum.
"""

from __future__ import annotations

import re
from bisect import bisect
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.window import Window

from hearth.llm.chains import ChainModel, fit_chains
from hearth.llm.hashing import mix, span_hashes

KINDS = ("email", "ip", "card", "phone")
# Labelled lines of each kind, and of none, that the model learns from at most.
LINES_PER_KIND = 400
# Characters around a find that a labelled line holds.
_AROUND = 60
# Characters that are made into words at a time.
_PART = 1 << 20

_AT = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_USER = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
# A run of digits is read once, whether or not an address starts there.
_IP = re.compile(r"[0-9]++((?:\.[0-9]++){3})?")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_MARK = re.compile(r"[0-9@]")
_DIGITS = re.compile(r"[0-9]+")
_NUMBER = re.compile(r"(?<=[A-Za-z])[._+-]?[0-9]+(?![A-Za-z0-9])")
_SPACE = re.compile(r"[\t-\r ]")

# Letters and digits by their kind, white space as one, other ASCII characters as they are.
_SHAPE = np.arange(129, dtype=np.uint8)
for _first, _last, _as in (("A", "Z", "A"), ("a", "z", "a"), ("0", "9", "9"), ("\t", "\r", " "), ("\x80", "\x80", "a")):
    _SHAPE[ord(_first) : ord(_last) + 1] = ord(_as)
_BEFORE, _AFTER = np.zeros(129, bool), np.zeros(129, bool)
_BEFORE[[ord(c) for c in "\"'<[{,;:"]] = True
_AFTER[[ord(c) for c in "\"'>]}),;:.!?"]] = True


def passes_check(kind: str, found: str) -> bool:
    """Whether text that looks like ``kind`` can be one, by its digits."""
    parts = _DIGITS.findall(found)
    digits = "".join(parts)
    if kind == "email":
        return "@" in found or "at" in found
    if kind == "ip":
        return len(parts) == 4 and all(len(p.lstrip("0")) < 4 and int(p.lstrip("0") or 0) <= 255 for p in parts)
    if kind == "phone":
        return 10 <= len(digits) <= 15
    doubled = [int(d) * 2 for d in digits[-2::-2]] if 14 <= len(digits) <= 19 else [1]
    return (sum(d - 9 * (d > 9) for d in doubled) + sum(int(d) for d in digits[::-2])) % 10 == 0 and doubled != [1]


def pattern_matches(text: str) -> Iterator[tuple[int, int, str]]:
    """``(start, end, kind)`` of each pattern's leftmost matches that do not overlap, kind by kind, unchecked."""
    least = last_at = 0
    for m in _AT.finditer(text):
        at = m.start()
        user = text[max(least, last_at) : at]
        last_at = at + 1
        if length := len(user) - len(user.rstrip(_USER)):
            least = m.end()
            yield at - length, m.end(), "email"
    for m in _IP.finditer(text):
        if m[1]:
            yield *m.span(), "ip"
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 14:
            yield *m.span(), "card"
    for m in _PHONE.finditer(text):
        yield *m.span(), "phone"


def _shapes(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words of a text, and fingerprints of their shapes, in brief and letter by letter."""
    codes = np.minimum(np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4"), 128).astype(np.uint8)
    shape = _SHAPE[codes]
    edges = np.flatnonzero(np.diff(np.concatenate(([True], shape == 32, [True])).view(np.int8)))
    starts, ends = edges[::2], edges[1::2].copy()
    plain = (ends - starts != 4) | (codes[starts] != ord("[")) | (codes[ends - 1] != ord("]"))  # not "[at]"
    for _ in range(3):  # quotes, brackets and full stops around a word
        starts += _BEFORE[codes[starts]] & (ends - starts > 1) & plain
        ends -= _AFTER[codes[ends - 1]] & (ends - starts > 1) & plain
    new = np.ones(len(shape), bool)
    new[1:] = shape[1:] != shape[:-1]
    new[starts] = True
    short = np.concatenate(([0], np.cumsum(new)))
    return starts, ends, span_hashes(shape[new], short[starts], short[ends]), span_hashes(shape, starts, ends)


def _words(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Text number, start, end and features of every word of ``texts``, in order and some at a time."""
    sizes = np.array([len(text) + 1 for text in texts])
    group = np.cumsum(sizes) // _PART
    for own in np.split(np.arange(len(texts)), np.flatnonzero(np.diff(group)) + 1):
        joined, offsets = "\n".join(texts[i] for i in own), np.cumsum(sizes[own]) - sizes[own]
        parts, at = [], 0
        while at < len(joined):
            gap = _SPACE.search(joined, at + _PART)
            end = gap.start() if gap else len(joined)
            starts, ends, *shapes = _shapes(joined[at:end])
            parts.append((starts + at, ends + at, *shapes))
            at = end
        if not parts:
            continue
        starts, ends, brief, whole = map(np.concatenate, zip(*parts))
        text_of = np.searchsorted(offsets, starts, "right") - 1
        follows = np.concatenate(([False], text_of[1:] == text_of[:-1], [False]))
        for first in range(0, len(starts), _PART // 8):
            now = slice(first, min(first + _PART // 8, len(starts)))
            places = np.arange(now.start, now.stop)
            before = np.where(follows[places], brief[places - 1], 0)
            after = np.where(follows[places + 1], brief[np.minimum(places + 1, len(brief) - 1)], 0)
            looks = [np.zeros_like(before), brief[now], whole[now], before, after, mix(before) + brief[now], mix(after) ^ brief[now]]
            features = np.stack([mix(x + np.uint64(1000003 * k)) for k, x in enumerate(looks)], axis=1)
            shift = offsets[text_of[now]]
            yield own[text_of[now]], starts[now] - shift, ends[now] - shift, features


def _label(starts: np.ndarray, ends: np.ndarray, spans: list) -> np.ndarray:
    """0 for words outside all spans; a kind has one label for its first word and one for the others."""
    labels = np.zeros(len(starts), np.int64)
    for start, end, kind in spans:
        inside = np.flatnonzero((starts < end) & (ends > start))
        labels[inside] = 2 + 2 * KINDS.index(kind)
        labels[inside[:1]] -= 1
    return labels


def _respelt(kind: str, found: str, turn: int) -> str:
    """The same data in a form that the patterns do not know."""
    parts = _DIGITS.findall(found)
    if kind == "email":
        if turn // 3 % 2:  # many addresses hold no number
            found = _NUMBER.sub("", found)
        return found.replace("@", (" [at] ", "(at)", " @ ")[turn % 3])
    if kind == "ip":
        return ("-", "[.]", " . ")[turn % 3].join(parts)
    if kind == "card":
        digits = "".join(parts)
        return "./_"[turn % 3].join(digits[i : i + 4] for i in range(0, len(digits), 4))
    return ("00" + " ".join(parts), "-".join(parts), ".".join(parts[-3:]), "-".join(parts[-3:]))[turn % 4]


def learn_personal_data(labelled: pd.DataFrame) -> ChainModel:
    """Fit the model to ``labelled(text, spans)``, whose spans ``(start, end, kind)`` do not overlap.

    Each line is also learned with its data respelt. No lines give a model that finds nothing.
    """
    lines, found = [], []
    for turn, (text, spans) in enumerate(zip(labelled["text"], labelled["spans"])):
        spans = sorted((s["start"], s["end"], s["kind"]) for s in spans)
        other, moved, last = "", [], 0
        for start, end, kind in spans:
            other += text[last:start]
            new = _respelt(kind, text[start:end], turn)
            moved.append((len(other), len(other) + len(new), kind))
            other, last = other + new, end
        lines += [text, other + text[last:]][: 1 + bool(spans)]
        found += [spans, moved][: 1 + bool(spans)]
    none = np.zeros(0, np.int64)
    line_of, starts, ends, features = map(np.concatenate, zip((none, none, none, np.zeros((0, 7), np.uint64)), *_words(lines)))
    edges = np.searchsorted(line_of, np.arange(len(lines) + 1))
    labels = [_label(starts[a:b], ends[a:b], spans) for a, b, spans in zip(edges, edges[1:], found)]
    lengths = np.diff(edges)
    return fit_chains(features, np.concatenate([none, *labels]), lengths[lengths > 0], 1 + 2 * len(KINDS))


def labelled_lines(docs: DataFrame, per_kind: int = LINES_PER_KIND, text_col: str = "text") -> DataFrame:
    """``(text, spans)``: lines of ``docs`` in which the patterns find data, and some with other numbers.

    At most ``per_kind`` lines of each kind and of none; each document offers one of each.
    Lines with a match that fails its check are left out, since it may hide real data.
    """

    def lines(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for text in batch["text"]:
                if text is None or not _MARK.search(text):
                    continue
                matches = sorted(pattern_matches(text))
                places, offered = [m[0] for m in matches], set()
                plain = ((*m.span(), "none") for m in _DIGITS.finditer(text))
                for source in (matches, plain):
                    for start, end, kind in source:
                        if kind in offered:
                            continue
                        first, last = max(0, start - _AROUND), min(len(text), end + _AROUND)
                        near = matches[max(0, bisect(places, first) - 1) : bisect(places, last)]
                        near = [m for m in near if m[1] > first]
                        whole = all(passes_check(k, text[s:e]) and s >= first and e <= last for s, e, k in near)
                        apart = all(a[1] <= b[0] for a, b in zip(near, near[1:]))
                        if whole and apart and bool(near) == (kind != "none"):
                            offered.add(kind)
                            spans = [{"start": s - first, "end": e - first, "kind": k} for s, e, k in near]
                            out.append((kind, text[first:last], spans))
                        if len(offered) > len(KINDS) or kind == "none" and kind in offered:
                            break
            yield pd.DataFrame(out, columns=["kind", "text", "spans"])

    found = docs.select(F.col(text_col).alias("text")).mapInPandas(
        lines, "kind string, text string, spans array<struct<start: int, end: int, kind: string>>"
    )
    ranked = Window.partitionBy("kind").orderBy(F.xxhash64("text"), "text")
    return found.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= per_kind).select("text", "spans")


def _learned_spans(texts: list[str], model: ChainModel) -> Iterator[tuple[int, int, int, str]]:
    """``(text, start, end, kind)`` of what the model finds and the checks pass."""
    kept, count = [], 0
    for text_of, starts, ends, features in _words(texts if len(model.names) else []):
        scores = model.scores(features)
        # The words that no neighbours can make part of a find need no path, but the nearest to others end it.
        near = np.concatenate(([True], model.undecided(scores), [True]))
        near = np.flatnonzero(near[:-2] | near[1:-1] | near[2:])
        kept.append((text_of[near], starts[near], ends[near], near + count, scores[near]))
        count += len(scores)
    if not kept:
        return
    text_of, starts, ends, places, scores = map(np.concatenate, zip(*kept))
    breaks = np.flatnonzero(np.concatenate(([True], (np.diff(places) > 1) | (np.diff(text_of) > 0), [True])))
    lengths = np.diff(breaks)
    chain = np.repeat(np.arange(len(lengths)), lengths)
    labels = model.best_path(scores, lengths)
    inside = np.flatnonzero(labels)
    new = np.ones(len(inside), bool)
    if len(inside):
        now, before = inside[1:], inside[:-1]
        new[1:] = (now - before > 1) | (chain[now] != chain[before]) | (labels[now] % 2 == 1) | ((labels[now] - 1) // 2 != (labels[before] - 1) // 2)
    for _, run in groupby(zip(np.cumsum(new), inside), key=lambda x: x[0]):
        words = [w for _, w in run]
        i, start, end = int(text_of[words[0]]), int(starts[words[0]]), int(ends[words[-1]])
        kind = KINDS[(labels[words[0]] - 1) // 2]
        if passes_check(kind, texts[i][start:end]):
            yield i, start, end, kind


def find_personal_data(docs: DataFrame, model: ChainModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, spans)`` for every row: structs (start, end, kind, learned) by start, then in the order of KINDS.

    Matches of the patterns that pass their check all count. What the model finds (``learned``) is added
    where it overlaps none of them. Positions are code points, end exclusive. Null and empty texts have an
    empty list; rows that repeat an id are each searched in full. Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [text or "" for text in batch["text"]]
            spans = []
            for text in texts:
                found = pattern_matches(text) if _MARK.search(text) else ()
                spans.append(sorted((s, e, KINDS.index(k), False) for s, e, k in found if passes_check(k, text[s:e])))
            places = [[s[0] for s in own] for own in spans]
            furthest = [np.maximum.accumulate([s[1] for s in own]) if own else own for own in spans]
            more: dict[int, list] = {}
            for i, start, end, kind in _learned_spans(texts, shared.value):
                before = bisect(places[i], end - 1)  # patterns' finds that start before this one ends
                if not before or furthest[i][before - 1] <= start:
                    more.setdefault(i, []).append((start, end, KINDS.index(kind), True))
            listed = [
                [{"start": s, "end": e, "kind": KINDS[k], "learned": x} for s, e, k, x in sorted(own + more.get(i, []), key=lambda x: (x[0], x[2]))]
                for i, own in enumerate(spans)
            ]
            yield pd.DataFrame({"id": batch["id"], "spans": listed})

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    out = rows.mapInPandas(find, f"id {id_type}, spans array<struct<start: int, end: int, kind: string, learned: boolean>>")
    return out.withColumnRenamed("id", id_col)


def personal_data_report(docs: DataFrame) -> DataFrame:
    """Counts and places of personal data in every document, with a model learned from the same documents.

    ``n_email``, ``n_ip``, ``n_card`` and ``n_phone`` count the patterns' matches, and ``base_sha256`` is
    the digest of their list; ``spans`` lists all finds as kind:start:end, joined by commas.
    """
    model = learn_personal_data(labelled_lines(docs).toPandas())
    listed = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    base = F.filter("spans", lambda x: ~x["learned"])
    count = lambda kind: F.size(F.filter(base, lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return find_personal_data(docs, model).select("doc_id", *map(count, KINDS), F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
