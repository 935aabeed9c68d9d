"""Similarity join of documents on the Jaccard similarity of their word shingles.

Every document's shingles are put in one global order, rare ones first. Two
documents whose sets overlap enough must share ``m`` of their first
``n - needed + m`` shingles, for any ``m``. Each document picks its own ``m``: a
longer prefix costs more index rows but asks for more shared shingles, which
pays where a document's prefix holds frequent ones. The overlap needed grows with
both sizes, so each pair only looks at the part of the prefixes that it needs: edits
of a text fill that part with shingles of its own, and two edited copies that are too
different meet in no list. Pairs that share enough are
then verified on the whole sets, unless short sketches already show that the sets
differ too much.

Equal sets are joined once, through a representative. In a set of similar texts
most links only repeat that its members are connected, so members are first tied
to a central one, and after that only pairs across different components are
made. No link between components is lost.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.window import Window

from hearth.llm.components import components
from hearth.llm.hashing import mix, shingle_hashes
from hearth.llm.joins import join_ids, written

# Longest list of frequent shingles handed to every task (16 bytes each). It only orders
# shingles, so its length changes the cost of the join and never its result.
FREQUENT_SHINGLES = 500_000
# Shared shingles that a document may ask for. More would part fewer pairs than they cost: copies with
# many edits of one text share the frequent shingles that a longer prefix adds.
MATCHES = (1, 2)
# Bits of a set's sketch: each tells whether an odd number of its shingles fall there.
SKETCH_BITS = 1024


def _frequent(texts: DataFrame, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent shingles with their counts, sorted by shingle.

    Each task counts its own rows and passes on what it met more than once.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def repeated(parts: list[np.ndarray]) -> pd.DataFrame:
            found, counts = np.unique(np.concatenate(parts), return_counts=True)
            keep = counts > 1
            return pd.DataFrame({"shingle": found[keep].view(np.int64), "n": counts[keep]})

        parts, held = [], 0
        for batch in batches:
            for text in batch["text"]:
                parts.append(shingle_hashes(text, size))
                held += len(parts[-1])
                if held > 4_000_000:
                    yield repeated(parts)
                    parts, held = [], 0
        if parts:
            yield repeated(parts)

    rows = (
        texts.select("text")
        .mapInPandas(count, "shingle long, n long")
        .groupBy("shingle")
        .agg(F.sum("n").alias("n"))
        .where("n > 4")
        .orderBy(F.desc("n"), "shingle")
        .limit(FREQUENT_SHINGLES)
        .toPandas()
    )
    shingles = rows["shingle"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(shingles)
    return shingles[order], rows["n"].to_numpy(np.int64)[order]


def _prefix(shingles: np.ndarray, percent: int, frequent: np.ndarray, counts: np.ndarray) -> tuple[int, int, int, np.ndarray]:
    """How many shared shingles to ask for, how many shingles are not frequent, in the prefix and per 1000, and the prefix."""
    n = len(shingles)
    weight = np.ones(n, np.int64)
    if len(frequent):
        at = np.minimum(np.searchsorted(frequent, shingles), len(frequent) - 1)
        known = frequent[at] == shingles
        weight[known] = counts[at[known]]
    order = np.lexsort((shingles, weight))
    spare = n - (n * percent + 99) // 100
    cost = np.cumsum(weight[order] - 1)
    # An index row costs 1, a row met in its list 1, a pair to verify as much as 50 of them.
    best = min(
        (m for m in MATCHES if m == 1 or spare + m <= n),
        key=lambda m: spare + m + cost[min(spare + m, n) - 1] * (1 + 50 / m),
    )
    rare = int(np.sum(weight == 1))
    return best, rare, 1000 * rare // max(n, 1), shingles[order[: spare + best]]


def _marks(texts: DataFrame, size: int) -> DataFrame:
    """Per row of ``texts(id, text)``: set size, two fingerprints of the whole set, and its sketch."""

    def marks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                found = shingle_hashes(text, size)
                odd = np.bincount((found % np.uint64(SKETCH_BITS)).view(np.int64), minlength=SKETCH_BITS) & 1
                sketch = np.packbits(odd.astype(np.uint8)).view(np.int64)
                rows.append((len(found), found.sum().view(np.int64), mix(found ^ np.uint64(0xA5A5)).sum().view(np.int64), sketch))
            yield pd.DataFrame(rows, columns=["n", "mark1", "mark2", "sketch"]).assign(id=batch["id"])

    return texts.mapInPandas(marks, "id long, n long, mark1 long, mark2 long, sketch array<long>")


def _postings(texts: DataFrame, percent: int, size: int) -> DataFrame:
    """``(id, n, matches, own, at, shingle)`` for each shingle of each row's prefix that another row may share.

    ``at`` is the shingle's place in the row's order. ``own`` is the share of the row's shingles that are not frequent, per 1000.
    """
    shared = texts.sparkSession.sparkContext.broadcast(_frequent(texts, size))

    def prefixes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                found = shingle_hashes(text, size)
                matches, rare, own, prefix = _prefix(found, percent, *shared.value)
                rows.append((len(found), matches, rare, own, prefix.view(np.int64)))
            yield pd.DataFrame(rows, columns=["n", "matches", "rare", "own", "prefix"]).assign(id=batch["id"])

    rows = texts.mapInPandas(prefixes, "id long, n int, matches int, rare int, own int, prefix array<long>")
    rows = rows.select("id", "n", "matches", "own", "rare", F.posexplode("prefix").alias("at", "shingle"))
    # Frequent shingles end the prefix. They are shared for certain, so only the short lists of the others are counted.
    frequent = F.col("at") >= F.col("rare")
    group = Window.partitionBy("shingle", F.when(frequent, F.col("id")))
    rows = rows.select("id", "n", "matches", "own", "at", "shingle", (frequent | (F.count("*").over(group) > 1)).alias("shared"))
    return rows.where("shared").drop("shared")


def _verified(pairs: DataFrame, sketches: DataFrame, texts: DataFrame, percent: int, size: int) -> DataFrame:
    """The pairs ``(a, b)`` whose whole shingle sets are similar enough.

    Sketches differ in at most as many bits as the sets differ in shingles, so pairs
    with too many different bits are dropped before any set is moved.
    """

    def whole(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [shingle_hashes(text, size).view(np.int64) for text in batch["text"]]
            yield pd.DataFrame({"id": batch["id"], "shingles": found})

    def sets(side: str, name: str) -> DataFrame:
        ids = written(pairs.select(F.col(side).alias("id")).distinct())
        found = join_ids(texts, ids, "id", "left_semi").mapInPandas(whole, "id long, shingles array<long>")
        return found.select(F.col("id").alias(side), F.col("shingles").alias(name))

    left = sketches.select(F.col("id").alias("a"), F.col("n").alias("an"), F.col("sketch").alias("x"))
    right = sketches.select(F.col("id").alias("b"), F.col("n").alias("bn"), F.col("sketch").alias("y"))
    bits = F.expr("aggregate(zip_with(x, y, (p, q) -> bit_count(p ^ q)), 0, (sum, n) -> sum + n)")
    near = bits * (100 + percent) <= (F.col("an") + F.col("bn")) * (100 - percent)
    pairs = written(pairs.select("a", "b").join(left, "a").join(right, "b").where(near).select("a", "b"))
    both = F.size(F.array_intersect("x", "y"))
    return (
        pairs.join(sets("a", "x"), "a")
        .join(sets("b", "y"), "b")
        .where(both * 100 >= percent * (F.size("x") + F.size("y") - both))
        .select("a", "b")
    )


# What a list needs to know of its members.
MEMBER = ("id", "n", "matches", "at")


def _may_link(percent: int, a: str, b: str) -> Column:
    """Whether the shingle that two members of a list share stands early enough in both to count for them as a pair."""
    size = F.col(f"{a}.n") + F.col(f"{b}.n")
    spare = F.least(f"{a}.matches", f"{b}.matches") - F.ceil(percent * size / (100 + percent)).cast("int")
    return (F.col(f"{a}.at") < F.col(f"{a}.n") + spare) & (F.col(f"{b}.at") < F.col(f"{b}.n") + spare)


def _ties(members: DataFrame, partners: DataFrame, percent: int) -> DataFrame:
    """For each of ``members``, the partner ``top`` of its lists that it shares most of them with, if any may be similar."""
    return (
        members.select("shingle", F.struct(*MEMBER).alias("own"))
        .join(partners, "shingle")
        .where("own.id != top.id")
        .where(_may_link(percent, "own", "top"))
        .groupBy(F.col("own.id").alias("a"), F.col("top.id").alias("b"))
        .agg(F.count("*").alias("count"))
        .groupBy("a")
        .agg(F.max_by("b", F.struct("count", "b")).alias("b"))
    )


def _mixed_lists(postings: DataFrame, tied: DataFrame) -> DataFrame:
    """The lists whose members are not all connected yet, with each member's component and the list's largest one."""
    members = postings.join(tied.withColumnRenamed("node", "id"), "id", "left")
    members = members.withColumn("component", F.coalesce("component", "id"))
    sizes = members.groupBy("shingle", "component").agg(F.count("*").alias("size"))
    largest = sizes.groupBy("shingle").agg(
        F.max_by("component", F.struct("size", "component")).alias("largest"), F.count("*").alias("parts")
    )
    return written(members.join(largest.where("parts > 1"), "shingle"))


def _pairs_left(mixed: DataFrame, percent: int) -> int:
    """About how many pairs the members outside their lists' largest components would make, by what counts between equal sizes."""
    counting = F.col("at") < F.col("n") + F.col("matches") - F.ceil(2 * percent * F.col("n") / (100 + percent))
    lists = mixed.where(counting).groupBy("shingle").agg(F.count("*").alias("size"), F.count_if(F.col("component") != F.col("largest")).alias("outside"))
    return lists.agg(F.sum(F.col("size") * F.col("outside"))).first()[0] or 0


def similar_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 80, size: int = 5) -> DataFrame:
    """``(id_col, n_shingles, component_id)`` for every row of ``docs``.

    A document's set holds its distinct runs of ``size`` words: words are parted by
    ASCII white space, A-Z lower-cased. With fewer words, the whole sequence is the
    only member. Two documents are linked when the shared shingles make up at least
    ``percent`` of their union; ``component_id`` is the least id that links reach,
    the document's own id included. Null, empty and blank texts have no shingles and
    no links. Ids are whole numbers; rows with a null id get a null component. Other
    columns of ``docs`` are ignored, whatever their names.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    marks = ["n", "mark1", "mark2"]
    marked = written(_marks(texts, size))
    sketches = marked.select("id", "n", "sketch")
    first = marked.where("n > 0 and id is not null").groupBy(*marks).agg(F.min("id").alias("first"))
    rows = written(marked.drop("sketch").join(first, marks, "left").select("id", "n", "first"))

    copies = rows.where("first is null or first != id").select("id").distinct()
    postings = written(_postings(join_ids(texts.where("id is not null"), copies, "id", "left_anti"), percent, size))

    # Tie each document to the member of its lists with the fewest shingles of its own: the likely original.
    member = F.struct(*MEMBER)
    central = postings.groupBy("shingle").agg(F.min_by(member, F.struct("own", "id")).alias("top"))
    links = written(_verified(_ties(postings, central, percent), sketches, texts, percent, size))
    mixed = _mixed_lists(postings, components(links))
    enough, before, left, turn = postings.count(), math.inf, _pairs_left(mixed, percent), 0
    while enough < left < before / 2:
        # Those left outside try other members of their lists' largest components, as long as that halves the pairs.
        inside = mixed.where("component = largest").groupBy("shingle")
        partner = inside.agg(F.min_by(member, F.xxhash64("id", F.lit(turn))).alias("top"))
        ties = _ties(mixed.where("component != largest"), partner, percent)
        links = written(links.unionByName(_verified(ties, sketches, texts, percent, size)))
        mixed = _mixed_lists(postings, components(links))
        before, left, turn = left, _pairs_left(mixed, percent), turn + 1

    # What remains: in each list, members outside its largest component against all members.
    outside = mixed.where("component != largest").select("shingle", "largest", member.alias("p"), F.col("component").alias("pc"))
    other = mixed.select("shingle", member.alias("q"), F.col("component").alias("qc"))
    pairs = (
        outside.join(other, "shingle")
        .where("pc != qc and (qc = largest or p.id < q.id)")
        .where(_may_link(percent, "p", "q"))
        .groupBy(F.least("p.id", "q.id").alias("a"), F.greatest("p.id", "q.id").alias("b"))
        .agg(F.count("*").alias("count"), F.min(F.least("p.matches", "q.matches")).alias("needed"))
        .where("count >= needed")
    )
    linked = components(written(links.unionByName(_verified(pairs, sketches, texts, percent, size))))

    linked = linked.select(F.col("node").alias("first"), F.col("component").alias("component_id"))
    return rows.join(linked, "first", "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("component_id", "first", "id").alias("component_id")
    )
