"""Packing: exact round trip of tokens, capacity, gapless offsets and the bound."""

import os
import random
import zlib

import numpy as np
import pytest

from hearth.llm import packing
from hearth.llm.packing import best_fit, least_bins, pack_documents, pack_pieces
from tests.llm.corpus import odd_texts, prose

SCHEMA = "doc_id long, text string, piece int, length string, offset int"


@pytest.fixture(scope="module")
def tokenizer():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    from tokenizers import Tokenizer

    return Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))


def check_sequences(rows, capacity):
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= capacity
    return len(sequences)


def test_tokens_round_trip(spark, tokenizer):
    rnd = random.Random(1)
    texts = odd_texts() + ["<|endoftext|> it's", "a b  c\u0085"] + [prose(rnd, rnd.randint(1, 900)) for _ in range(80)]
    docs = spark.createDataFrame([(i, t, 1, "x", 2) for i, t in enumerate(texts)], SCHEMA)
    rows = pack_documents(docs, ids=True).collect()
    check_sequences(rows, 2048)
    for i, text in enumerate(texts):
        pieces = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        assert [x for p in pieces for x in p.ids] == ids
        assert [p.piece for p in pieces] == list(range(len(pieces)))
        assert [p.start for p in pieces] == [sum(q.length for q in pieces[:k]) for k in range(len(pieces))]
        assert all(p.length == 2048 for p in pieces[1:]) and (len(ids) > 2048) == (len(pieces) > 1)
        assert all(p.ids_crc32 == zlib.crc32(np.array(p.ids, "<u4").tobytes()) for p in pieces)


def test_groups_exchange_what_they_cannot_fill(spark):
    rnd = random.Random(8)
    sizes = [rnd.choice([rnd.randint(1, 100), rnd.randint(300, 700), 1000]) for _ in range(3000)]
    rows = pack_pieces(spark.createDataFrame([(s,) for s in sizes], "length int"), 1000, group_pieces=200).collect()
    assert sorted(r.length for r in rows) == sorted(sizes)
    assert check_sequences(rows, 1000) <= 1.01 * least_bins(np.bincount(sizes, minlength=1001), 1000) + 1


def test_exchange_ends_where_sequences_cannot_be_filled(spark, monkeypatch):
    rnd = random.Random(9)
    sizes = [375] * 401 + [rnd.randint(350, 500) for _ in range(400)]
    frame = spark.createDataFrame([(s,) for s in sizes], "length int")
    turns = []
    monkeypatch.setattr(packing, "_pack", lambda *a, pack=packing._pack: turns.append(1) or len(turns) < 12 and pack(*a))
    for bound in (least_bins, lambda counts, capacity: 0):
        turns.clear()
        monkeypatch.setattr(packing, "least_bins", bound)
        rows = pack_pieces(frame, 1024, group_pieces=200).collect()
        assert sorted(r.length for r in rows) == sorted(sizes)
        assert check_sequences(rows, 1024) <= 401 + 5


def test_empty_table(spark):
    assert pack_documents(spark.createDataFrame([], SCHEMA)).collect() == []


def test_bound_holds_and_best_fit_fits():
    rnd = random.Random(3)
    for _ in range(200):
        sizes = np.array([rnd.randint(1, 20) for _ in range(rnd.randint(1, 30))])
        bins, offsets = best_fit(sizes, 20)
        filled = np.bincount(bins, weights=sizes)
        assert filled.max() <= 20 and sorted(offsets[bins == 0])[0] == 0
        assert least_bins(np.bincount(sizes, minlength=21), 20) <= len(filled)
    assert least_bins(np.bincount([11, 11, 11, 9], minlength=21), 20) == 3
    assert least_bins(np.bincount([7] * 9, minlength=21), 20) == 5
    assert least_bins(np.bincount([6] * 9 + [16], minlength=24), 23) == 4


def test_plain_texts_do_not_load_the_slower_encoder(tokenizer, monkeypatch):
    import tokenizers

    loaded = []

    class Watched:
        @staticmethod
        def from_file(path):
            loaded.append(path)
            return tokenizer

    monkeypatch.setattr(tokenizers, "Tokenizer", Watched)
    monkeypatch.setattr(packing, "_encoders", {})
    encode = packing.encoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k"))
    texts = ["Plain words, 12 of them.", "", "a<|endoftext|>b", "x" + " " * 1000, "<|endoftext|>"]
    for k, text in enumerate(texts):
        assert list(encode(text)) == tokenizer.encode(text, add_special_tokens=False).ids
        assert len(loaded) == (k > 1)
