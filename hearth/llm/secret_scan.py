"""Secrets in documents, found by way of a trigram index.

Most rules can only match a text that holds certain runs of three characters. Those
runs are derived from each rule's pattern as a Boolean query. An inverted index lists
the documents of every such trigram; intersecting its lists leaves few candidates, and
only they are searched with the pattern. Rules without a mandatory trigram read every
document. All of it runs as built-in column functions.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import reduce
from itertools import product
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, functions as F

from hearth.llm.joins import SENT_IDS
from hearth.session import checkpointed


class Rule(NamedTuple):
    """A kind of secret: its pattern, and the least length of one of the pattern's groups."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


ASSIGN = Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12)
ACCESS = Rule("access", r"AKIA[A-Z0-9]{14,}")
HEX = Rule("hex", r"[0-9a-f]{16,}")
BASE_RULES = (ASSIGN, ACCESS, HEX)
# Formats of issued credentials that carry a fixed mark.
ISSUED_RULES = (
    Rule("github", r"gh[opsur]_[A-Za-z0-9]{36,}"),
    Rule("google", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]+"),
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
)
_MOST_VARIANTS = 64
_STEP = 256


def _variants(item) -> set[str] | None:
    """All texts that one element of a parsed pattern can match, or none if there are too many."""
    kind, value = str(item[0]), item[1]
    if kind == "LITERAL":
        return {chr(value).lower()}
    if kind == "IN":
        found = {chr(v).lower() for k, v in value if str(k) == "LITERAL"}
        return found if len(found) == len(value) <= 8 else None
    if kind == "SUBPATTERN":
        return _joined(value[-1])
    if kind == "BRANCH":
        found = [_joined(part) for part in value[1]]
        return None if None in found else set().union(*found)
    if kind == "MAX_REPEAT" and value[:2] == (0, 1):
        found = _joined(value[2])
        return None if found is None else found | {""}
    return None


def _joined(items) -> set[str] | None:
    out = {""}
    for item in items:
        found = _variants(item)
        if found is None or len(out) * len(found) > _MOST_VARIANTS:
            return None
        out = {a + b for a, b in product(out, found)}
    return out


def trigram_query(pattern: str) -> list[list[set[str]]]:
    """What a text must hold, in lower case, for ``pattern`` to match: all clauses, of each one set of trigrams.

    An empty list says that any text may match.
    """
    clauses: list[list[set[str]]] = []
    run = {""}

    def end_run() -> None:
        if min(map(len, run)) >= 3:
            clauses.append([{text[i : i + 3] for i in range(len(text) - 2)} for text in sorted(run)])

    for item in re._parser.parse(pattern):
        found = _variants(item)
        if found is None:
            end_run()
            run = {""}
        elif len(run) * len(found) > _MOST_VARIANTS:
            end_run()
            run = found
        elif min(map(len, run)) >= 3 and "" in found:
            end_run()
            run = {""}
        else:
            run = {a + b for a, b in product(run, found)}
    end_run()
    return clauses


def candidates(docs: DataFrame, rules: Sequence[Rule], id_col: str, text_col: str) -> DataFrame:
    """``(id, rules)``: for each document, the rules whose trigram queries the index satisfies, as bits in their order."""
    queries = {rule.kind: trigram_query(rule.pattern) for rule in rules}
    wanted = sorted({gram for clauses in queries.values() for clause in clauses for grams in clause for gram in grams})
    texts = docs.select(F.col(id_col).alias("id"), F.lower(text_col).alias("low"))
    held = F.array_compact(F.array(*[F.when(F.contains("low", F.lit(gram)), F.lit(gram)) for gram in wanted]))
    postings = texts.select("id", F.explode(held).alias("gram"))
    document = postings.groupBy("id").agg(F.collect_set("gram").alias("grams"))

    def satisfied(clauses: list[list[set[str]]]) -> Column:
        every = lambda grams: F.size(F.array_except(F.array(*map(F.lit, sorted(grams))), "grams")) == 0
        return reduce(Column.__and__, [reduce(Column.__or__, map(every, clause)) for clause in clauses])

    met = [F.when(satisfied(c), F.lit(1 << bit)).otherwise(0) for bit, c in enumerate(queries.values()) if c]
    return document.select("id", reduce(Column.bitwiseOR, met, F.lit(0)).alias("rules")).where("rules != 0")


def _spans(text: Column, rule: Rule, order: int) -> Column:
    """Structs (start, order, kind, end, value) of a rule's matches that are long enough, in code points.

    Matches are placed one after the other, ``_STEP`` at a time: adding to a list copies
    it, so lists stay short until they are joined.
    """
    pattern = F.lit(rule.pattern)
    parts = F.arrays_zip(
        F.transform(F.split(text, rule.pattern, -1), F.length).alias("gap"),
        F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), F.length).alias("match"),
        F.transform(F.regexp_extract_all(text, pattern, F.lit(rule.group)), F.length).alias("value"),
    )
    spans = "array<struct<start: bigint, order: int, kind: string, end: bigint, value: int>>"
    begin = lambda at, found: F.struct(at.alias("at"), F.array().cast(found).alias("found"))

    def place(at: Column, part: Column) -> Column:
        start = at["at"] + part["gap"]
        end = start + part["match"]
        span = F.struct(start.alias("start"), F.lit(order).alias("order"), F.lit(rule.kind).alias("kind"), end.alias("end"), part["value"].alias("value"))
        return F.when(part["match"].isNull(), at).otherwise(F.struct(end.alias("at"), F.concat(at["found"], F.array(span)).alias("found")))

    def place_step(at: Column, step: Column) -> Column:
        placed = F.aggregate(step, begin(at["at"], spans), place)
        joined = lambda x: F.struct(x["at"].alias("at"), F.concat(at["found"], F.array(x["found"])).alias("found"))
        return F.transform(F.array(placed), joined)[0]

    firsts = lambda x: F.sequence(F.lit(1), F.size(x), F.lit(_STEP))
    steps = F.transform(F.array(parts), lambda x: F.transform(firsts(x), lambda first: F.slice(x, first, _STEP)))[0]
    walked = F.aggregate(steps, begin(F.lit(0).cast("long"), f"array<{spans}>"), place_step, lambda at: F.flatten(at["found"]))
    return F.filter(walked, lambda x: x["value"] >= rule.least)


def scan_secrets(docs: DataFrame, rules: Sequence[Rule] = BASE_RULES + ISSUED_RULES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, spans)`` for every row: structs (start, order, kind, end, value) sorted by start, then by rule.

    A rule's matches are the leftmost ones that do not overlap; those whose group is too
    short are dropped afterwards. Positions are code points, end exclusive. A null or
    empty text has an empty list. Rows that repeat an id are each searched in full.
    """
    found = checkpointed(candidates(docs, rules, id_col, text_col).withColumnRenamed("id", "__id"))
    found = F.broadcast(found) if found.count() <= SENT_IDS else found  # a short list leaves the texts where they are
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    rows = rows.join(found, F.col("id").eqNullSafe(F.col("__id")), "left")
    lists = []
    for order, rule in enumerate(rules):
        listed = F.col("rules").bitwiseAND(1 << order) != 0 if trigram_query(rule.pattern) else F.lit(True)
        hit = listed & F.col("text").rlike(rule.pattern)
        lists.append(F.when(hit, _spans(F.col("text"), rule, order)).otherwise(F.array()))
    return rows.select(F.col("id").alias(id_col), F.array_sort(F.concat(*lists)).alias("spans"))


def secret_report(docs: DataFrame) -> DataFrame:
    """Counts and places of secrets in every document.

    ``n_assign``, ``n_access`` and ``n_hex`` count the matches of the base rules, and
    ``base_sha256`` is the digest of their list; ``spans`` lists the matches of all rules as
    kind:start:end, joined by commas.
    """
    listed = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    count = lambda rule: F.size(F.filter("spans", lambda x: x["kind"] == rule.kind)).cast("long")
    base = F.filter("spans", lambda x: x["order"] < len(BASE_RULES))
    return scan_secrets(docs).select(
        "doc_id",
        count(ASSIGN).alias("n_assign"),
        count(ACCESS).alias("n_access"),
        count(HEX).alias("n_hex"),
        F.sha2(listed(base), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )
