"""Packing of tokenised documents into training sequences of a fixed length.

Documents longer than a sequence are cut; nothing else is. Pieces are dealt to
groups of bounded size, and each group packs its own with best-fit decreasing. A
lower bound from dual feasible functions tells which groups need no better
packing. The others give up the pieces of their least filled sequences, which
are exchanged between groups and packed again.
"""

from __future__ import annotations

import base64
import json
import os
import re
import zlib
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from hearth.session import checkpointed

# How byte-level BPE vocabularies of this family part a text before merging.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
GROUP_PIECES = 20_000
_encoders: dict = {}


def encoder(vocabulary: str) -> Callable[[str], list[int]]:
    """A function from text to token ids, loaded once per process.

    ``vocabulary`` is the path of two files without their endings: ``.json`` defines the
    encoding, and ``.tiktoken`` holds the same merges for a faster encoder. Texts that name a
    special token, or with white space too long for the faster one, take the first, which is
    only loaded for them: each worker process would hold it.
    """
    if vocabulary not in _encoders:
        import tiktoken

        with open(f"{vocabulary}.json", encoding="utf-8") as file:
            special = [re.escape(token["content"]) for token in json.load(file)["added_tokens"]]
        exact = re.compile("|".join([*special, r"\s{1000}"]))
        with open(f"{vocabulary}.tiktoken", "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        fast = tiktoken.Encoding("bpe", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={}).encode_ordinary

        @cache
        def whole():
            from tokenizers import Tokenizer

            return Tokenizer.from_file(f"{vocabulary}.json")

        _encoders[vocabulary] = lambda text: whole().encode(text, add_special_tokens=False).ids if exact.search(text) else fast(text)
    return _encoders[vocabulary]


def token_pieces(docs: DataFrame, vocabulary: str, length: int, end_id: int = 0, id_col: str = "doc_id", text_col: str = "text", ids: bool = True) -> DataFrame:
    """``(id_col, piece, start, length, ids_crc32[, ids])``: each document's tokens and an end token, cut to ``length``.

    Only documents above ``length`` are cut; their first piece takes the remainder, the
    others are full. A null text counts as empty and holds the end token alone. ``vocabulary``
    is the path for ``encoder`` on every machine. ``ids=False`` leaves the token ids out.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = encoder(vocabulary)
        columns = ["id", "piece", "start", "length", "ids_crc32", *["ids"] * ids]
        for batch in batches:
            rows = []
            for key, text in zip(batch["id"], batch["text"]):
                tokens = np.array([*encode(text or ""), end_id], np.dtype("<u4"))
                edges = [0, *range((len(tokens) - 1) % length + 1, len(tokens) + 1, length)]
                for k, (a, b) in enumerate(zip(edges, edges[1:])):
                    rows.append((key, k, a, b - a, zlib.crc32(tokens[a:b].tobytes()), *[tokens[a:b].astype(np.int32)] * ids))
            yield pd.DataFrame(rows, columns=columns)

    schema = "id long, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * ids
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return texts.mapInPandas(cut, schema).withColumnRenamed("id", id_col)


def least_bins(counts: np.ndarray, capacity: int) -> int:
    """A lower bound on the bins that pieces need; ``counts[s]`` is the number of pieces of size ``s``.

    The largest over two families of dual feasible functions. For a threshold t, the first
    counts sizes above capacity - t as whole bins and leaves out those below t; t = 0 gives
    the volume. The second rounds sizes to multiples of t, down up to half the capacity and
    up above it: with t over a third of the capacity, pieces from t on count as half a bin.
    """
    sizes = np.arange(len(counts))
    volume = np.concatenate((np.cumsum((counts * sizes)[::-1])[::-1], [0]))
    number = np.concatenate((np.cumsum(counts[::-1])[::-1], [0]))
    t = np.arange(capacity // 2 + 1)
    large = np.minimum(capacity - t + 1, len(counts))
    low = np.minimum(t, large)
    whole = number[large] - (-(volume[low] - volume[large]) // capacity)

    number = np.pad(number, (0, max(capacity + 2 - len(number), 0)))
    below, half, above = (capacity - 1) // 2, number[(capacity + 1) // 2], number[capacity // 2 + 1]
    units = capacity // t[1:]
    total = units * (half + above)  # in half units: 2 * units fill a bin
    for k in range(1, below + 1):
        edge = k * t[1 : below // k + 1]
        total[: len(edge)] += 2 * (number[edge] - half - above + number[capacity - edge + 1])
    rounded = -(-total // (2 * units))
    return int(max(whole.max(), rounded.max(initial=0)))


def best_fit(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each piece: largest first, each into the fullest bin that still takes it."""
    bins, offsets = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    open_bins: list[list[int]] = [[] for _ in range(capacity + 1)]  # by free room
    rooms = 0  # bit r is set while a bin with r free exists
    made = 0
    for k in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[k])
        fits = rooms >> size
        if fits:
            room = size + (fits & -fits).bit_length() - 1
            to = open_bins[room].pop()
            if not open_bins[room]:
                rooms ^= 1 << room
        else:
            room, to, made = capacity, made, made + 1
        bins[k], offsets[k] = to, capacity - room
        if room > size:
            open_bins[room - size].append(to)
            rooms |= 1 << (room - size)
    return bins, offsets


def _pack(pieces: DataFrame, capacity: int, last: bool) -> DataFrame:
    """Pack each ``group``; ``settled`` is false for pieces given up for exchange."""

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        sizes = group["length"].to_numpy(np.int64)
        bins, offsets = best_fit(sizes, capacity)
        filled = np.bincount(bins, weights=sizes)
        settled = np.ones(len(filled), bool)
        if not last:
            # Packed as well as its sizes allow, a group still offers its emptiest sequences to the others.
            # It keeps the fuller half in any case, so the exchange ends where the bound is weak, too.
            gap = len(filled) - least_bins(np.bincount(sizes, minlength=capacity + 1), capacity)
            worst = np.argsort(filled, kind="stable")[: min(32 * (gap + 1), len(filled) // 2)]
            settled[worst[filled[worst] < capacity]] = False
        return group.assign(bin=bins, offset=offsets, settled=settled[bins])

    return pieces.groupBy("group").applyInPandas(pack, "row long, length long, group long, bin long, offset long, settled boolean")


def pack_pieces(pieces: DataFrame, capacity: int, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, from their column ``length`` of 1 to ``capacity``.

    A sequence holds at most ``capacity`` tokens, without gaps from offset 0; its id is a
    number with no further meaning. Groups hold about ``group_pieces`` pieces each,
    however many there are. An empty table gives an empty result.
    """
    rows = checkpointed(pieces.withColumn("__row", F.monotonically_increasing_id()))
    left = rows.where(F.col("length") < capacity).select(F.col("__row").alias("row"), F.col("length").cast("long").alias("length"))
    size, turn, placed = left.count(), 0, None
    while size:
        groups, turn = -(-size // group_pieces), turn + 1
        dealt = left.select("row", "length", F.pmod(F.xxhash64("row", F.lit(turn)), F.lit(groups)).alias("group"))
        packed = checkpointed(_pack(dealt, capacity, groups == 1))
        # Numbers of the turns, groups and full sequences never meet: row numbers stay below 2**56.
        sequence = F.lit(turn << 56) + F.shiftleft("group", 24) + F.col("bin")
        now = packed.where("settled").select(F.col("row").alias("__row"), sequence.alias("sequence_id"), "offset")
        placed = now if placed is None else placed.unionByName(now)
        left = packed.where("not settled").select("row", "length")
        size = left.count()
    full = rows.where(F.col("length") == capacity).withColumns(
        {"sequence_id": F.col("__row"), "offset": F.lit(0).cast("long")}
    )
    out = full if placed is None else full.unionByName(rows.where(F.col("length") < capacity).join(placed, "__row"), allowMissingColumns=True)
    return out.drop("__row")


def pack_documents(docs: DataFrame, vocabulary: str | None = None, capacity: int = 2048, id_col: str = "doc_id", text_col: str = "text", ids: bool = False) -> DataFrame:
    """Tokenised pieces of ``docs`` with their place: the columns of ``token_pieces``, ``sequence_id`` and ``offset``.

    ``vocabulary`` defaults to ``byte_bpe_50k`` in the folder that TOKENIZER_DIR names.
    """
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k")
    return pack_pieces(token_pieces(docs, vocabulary, capacity, id_col=id_col, text_col=text_col, ids=ids), capacity)
