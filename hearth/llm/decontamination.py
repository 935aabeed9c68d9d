"""Finding benchmark items that leaked into documents, small edits included.

A passage with at most ``e`` edits of an item of ``m`` characters still shares
``m + 1 - q * (e + 1)`` of its runs of ``q`` characters with it, and all of those
lie within ``e`` diagonals of each other. Documents are scanned for such runs,
counted in overlapping bands of diagonals; only regions that reach the bound are
aligned with the item.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from hearth.llm.hashing import mix

GRAM = 10
_SHARED_RUNS = 1 << 20
_STEP = 0x9E3779B97F4A7C15
_FOLD = np.arange(1 << 16, dtype=np.uint32)
_FOLD[65:91] += 32
_FOLD[[9, 10, 11, 12, 13, 160]] = 32


def _codes(text: str) -> np.ndarray:
    """Code points with A-Z lower-cased and any white space as a blank; positions stay those of the text."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    return np.where(codes < 1 << 16, _FOLD[codes & 0xFFFF], codes)


def _grams(codes: np.ndarray, q: int) -> np.ndarray:
    """A fingerprint of the ``q`` characters from each position on, from runs of doubled length."""
    run, size, out, done = codes.astype(np.uint64), 1, None, 0
    while True:
        if q & size:
            if out is None:
                out = run
            else:
                n = len(run) - done
                out = out[: max(n, 0)] + run[done:] * np.uint64(pow(_STEP, done, 1 << 64))
            done += size
        if done == q:
            return mix(out[: max(len(codes) - q + 1, 0)])
        run = run[: max(len(run) - size, 0)] + run[size:] * np.uint64(pow(_STEP, size, 1 << 64))
        size *= 2


class ItemIndex:
    """Character runs of a block of benchmark items, for lookup by fingerprint."""

    def __init__(self, items: list[tuple[int, str]], error_rate: float, q: int = GRAM):
        self.q, self.ids = q, [i for i, _ in items]
        self.codes = [_codes(text.strip()) for _, text in items]
        sizes = np.array([len(c) for c in self.codes], np.int64)
        # The edit budget is the error rate's share of an item, less where the bound would be lost.
        self.edits = np.minimum((sizes * error_rate).astype(np.int64), sizes // (q + 2) - 1)
        self.bound = sizes + 1 - q * (self.edits + 1)
        usable = self.edits >= 0
        self.longest = int(sizes.max(initial=0))
        grams = [_grams(c, q) if ok else np.zeros(0, np.uint64) for c, ok in zip(self.codes, usable)]
        keys = np.concatenate([np.zeros(0, np.uint64), *grams])
        order = np.argsort(keys, kind="stable")
        self.keys = keys[order]
        self.item = np.repeat(np.arange(len(items)), [len(g) for g in grams])[order]
        self.at = np.concatenate([np.zeros(0, np.int64), *(np.arange(len(g)) for g in grams)])[order]
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[self.keys & np.uint64((1 << 20) - 1)] = True

    def _bands(self, spots: np.ndarray, low: np.ndarray, count: np.ndarray) -> np.ndarray:
        """Item and band of each run shared at ``spots``, whose entries begin at ``low``; twice, as bands overlap."""
        entry = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
        item, diagonal = self.item[entry], np.repeat(spots, count) - self.at[entry]
        # Bands are 2e + 2 diagonals wide and start every e + 1, so any e + 1 neighbours share one.
        band = (diagonal + self.longest) // (self.edits[item] + 1) + 1
        keys = (item << 40) + band
        return np.concatenate((keys, keys - 1))

    def regions(self, codes: np.ndarray) -> list[tuple[int, int]]:
        """Item and first diagonal of each band with enough shared runs."""
        grams = _grams(codes, self.q)
        spots = np.flatnonzero(self.maybe[(grams & np.uint64((1 << 20) - 1)).astype(np.int64)])
        low = np.searchsorted(self.keys, grams[spots])
        count = np.searchsorted(self.keys, grams[spots], "right") - low
        if not count.sum():
            return []
        # Texts and items that repeat themselves share very many runs, so they are counted a part at a time.
        ends = np.cumsum(count)
        cuts = np.unique(np.searchsorted(ends, np.arange(_SHARED_RUNS, ends[-1], _SHARED_RUNS)))
        keys, hits = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for part in np.split(np.arange(len(spots)), cuts):
            more, counts = np.unique(self._bands(spots[part], low[part], count[part]), return_counts=True)
            keys, place = np.unique(np.concatenate((keys, more)), return_inverse=True)
            hits = np.bincount(place, np.concatenate((hits, counts)), len(keys)).astype(np.int64)
        item, band = keys >> 40, keys & ((1 << 40) - 1)
        full = hits >= self.bound[item]
        item, band = item[full], band[full]
        return list(zip(item.tolist(), ((band - 1) * (self.edits[item] + 1) - self.longest).tolist()))

    def leaks(self, text: str) -> Iterator[tuple[int, int, int, int]]:
        """Item id, start, end and edits of each passage; of overlapping finds of an item, the closest."""
        codes, taken = _codes(text), []
        found = [(hit, item) for item, diagonal in self.regions(codes) if (hit := self.align(codes, item, diagonal))]
        for (edits, start, end), item in sorted(found):
            if not any(i == item and start < e and s < end for i, s, e in taken):
                taken.append((item, start, end))
                yield self.ids[item], start, end, edits

    def align(self, codes: np.ndarray, item: int, diagonal: int) -> tuple[int, int, int] | None:
        """Fewest edits, start and end of the item in the band from ``diagonal`` on; none above the budget."""
        own, edits = self.codes[item], int(self.edits[item])
        for at in range(max(diagonal, 0), diagonal + 2 * edits + 2):
            if np.array_equal(codes[at : at + len(own)], own):
                return 0, at, at + len(own)
        width = 3 * edits + 3
        start = diagonal - edits - 1
        # Column j of row i stands for the document position start + i + j.
        cost, origin = np.zeros(width + 1, np.int64), start + np.arange(width + 1)
        off = (origin < 0) | (origin > len(codes))
        cost[off] = len(own) + 1
        steps = np.arange(width + 1)
        for i, code in enumerate(own):
            spot = start + i + steps
            inside = (spot >= 0) & (spot < len(codes))
            same = inside & (codes[np.clip(spot, 0, max(len(codes) - 1, 0))] == code)
            match = np.where(inside, cost + ~same, len(own) + 1)
            skip = np.append(cost[1:] + 1, len(own) + 1)
            take = skip < match
            cost, origin = np.where(take, skip, match), np.where(take, np.append(origin[1:], 0), origin)
            reach = np.minimum.accumulate((cost - steps) * (width + 1) + steps)
            source = reach % (width + 1)
            cost, origin = cost[source] + steps - source, origin[source]
        best = int(np.argmin(cost))
        if cost[best] > edits:
            return None
        return int(cost[best]), max(int(origin[best]), 0), min(start + len(own) + best, len(codes))


def _blocks(items: DataFrame, most_chars: int) -> Iterator[list[tuple[int, str]]]:
    block, held = [], 0
    for row in items.toLocalIterator():
        if row["text"] and row["id"] is not None:
            if block and held + len(row["text"]) > most_chars:
                yield block
                block, held = [], 0
            block.append((row["id"], row["text"]))
            held += len(row["text"])
    if block:
        yield block


def leaked_items(docs: DataFrame, benchmark: DataFrame, error_rate: float = 0.05, id_col: str = "doc_id", text_col: str = "text", item_id_col: str = "item_id", item_text_col: str = "text", block_chars: int = 2_000_000) -> DataFrame:
    """``(id_col, item_id_col, start, end, edits)``: where a whole benchmark item stands in a document.

    Positions are code points, end exclusive. Letter case of A-Z and the kind of white space
    do not matter; otherwise up to ``error_rate`` of an item's characters may be edited. An
    item found twice in a document gives two rows. The benchmark is read in blocks of at
    most ``block_chars`` characters, each held by every task for one scan of the documents.
    Null and empty texts on either side, and items below twelve characters, match nothing.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("text is not null")
    items = benchmark.select(F.col(item_id_col).cast("long").alias("id"), F.col(item_text_col).alias("text"))
    schema = "id long, item long, start long, end long, edits long"
    # No rows yet. A local list would become an RDD with Python workers of its own.
    out = docs.sparkSession.range(0).select("id", *[F.col("id").alias(c) for c in ("item", "start", "end", "edits")])
    for block in _blocks(items, block_chars):
        shared = docs.sparkSession.sparkContext.broadcast(ItemIndex(block, error_rate))

        def scan(batches: Iterator[pd.DataFrame], shared=shared) -> Iterator[pd.DataFrame]:
            index = shared.value
            for batch in batches:
                rows = [(key, *leak) for key, text in zip(batch["id"], batch["text"]) for leak in index.leaks(text)]
                yield pd.DataFrame(rows, columns=["id", "item", "start", "end", "edits"])

        out = out.unionByName(texts.mapInPandas(scan, schema))
    return out.withColumnsRenamed({"id": id_col, "item": item_id_col})
