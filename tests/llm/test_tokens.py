"""Encoding, packing and token index files against the tokenizer's own output."""

from __future__ import annotations

import os
import random
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from runway.llm.encoding import Encoder
from runway.llm.packing import pack_documents
from runway.llm.token_index import WaveletMatrix, read_token_files, write_token_files

BYTES, WORDS = (os.path.join(os.environ["TOKENIZER_DIR"], f"{n}.json") for n in ("byte_bpe_50k", "word_bpe_49k"))

# Made up for the test: parts that tokenizers treat in special ways.
PARTS = [
    "a", "bc", "É", "Σ", "ß", "don't", "'s", " ", " ", " ", "  ", "\n", "\t", "\r\n", " ", "　", " ", "\x1c",
    "\x85", "1", "23", "!", "...", "é", "日本", "😀", "‍", "<|endoftext|>", "\x00", "﻿", "İ",
]


def made_up_texts(n: int) -> list[str | None]:
    draw = random.Random(3)
    texts: list[str | None] = ["".join(draw.choices(PARTS, k=draw.randrange(15))) for _ in range(n)]
    return [*texts, None, "", " ", "long text " * 4000]


@pytest.mark.parametrize(("path", "keeps_spaces"), [(BYTES, True), (WORDS, False)])
def test_encoder_gives_the_tokenizers_ids(path, keeps_spaces):
    texts = made_up_texts(5000)
    ids, starts = Encoder(path, keeps_spaces).encode(pa.array(texts, pa.string()))
    for text, a, b in zip(texts, starts, starts[1:]):
        assert ids[a:b].tolist() == tokenizer_of(path).encode(text or "", add_special_tokens=False).ids, repr(text)


@lru_cache
def tokenizer_of(path: str) -> Tokenizer:
    return Tokenizer.from_file(path)


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "x") for i, t in enumerate(made_up_texts(300))] + [(5, "again", "x"), (5, "again", "x"), (None, "no id", "x")]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(3)


def test_pieces_cover_every_document_once(docs):
    texts = {i: t for i, t in enumerate(made_up_texts(300))}
    pieces = pack_documents(docs, BYTES, length=64, windows=4).collect()
    assert sum(p.length for p in pieces if p.doc_id == 5) == pieces[[p.doc_id for p in pieces].index(5)].doc_tokens + 4
    for doc_id, text in texts.items():
        if doc_id == 5:
            continue
        own = sorted((p.start, p) for p in pieces if p.doc_id == doc_id)
        want = [*tokenizer_of(BYTES).encode(text or "", add_special_tokens=False).ids, 0]
        assert [i for _, p in own for i in p.ids] == want
        assert all(p.ids_crc32 == crc32(np.array(p.ids, "<u4")) and p.doc_tokens == len(want) for _, p in own)
    sequences: dict[int, list] = {}
    for p in pieces:
        sequences.setdefault(p.sequence_id, []).append(p)
    padding = 0
    for parts in sequences.values():
        parts.sort(key=lambda p: p.offset)
        ends = np.cumsum([p.length for p in parts])
        assert [p.offset for p in parts] == [0, *ends[:-1]] and ends[-1] <= 64
        padding += 0 if ends[-1] & (ends[-1] - 1) == 0 else 64 - ends[-1]
    assert padding < 0.05 * sum(p.length for p in pieces)


def test_token_files_round_trip(docs):
    texts = {i: t for i, t in enumerate(made_up_texts(300))}
    rows = read_token_files(write_token_files(docs, WORDS)).orderBy("start").collect()
    assert [r.doc_id for r in rows] == sorted([*texts, 5, 5, None], key=lambda i: (i is not None, i or 0))
    assert [r.start for r in rows] == [0, *np.cumsum([r.n_tokens for r in rows])[:-1]]
    for r in rows:
        if r.doc_id not in (5, None):
            want = [*tokenizer_of(WORDS).encode(texts[r.doc_id] or "", add_special_tokens=False).ids, 1]
            assert (r.n_tokens, r.ids_crc32) == (len(want), crc32(np.array(want, "<u4")))


def test_empty_tables(docs):
    assert pack_documents(docs.limit(0), BYTES).collect() == []
    assert read_token_files(write_token_files(docs.limit(0), WORDS)).collect() == []


@pytest.mark.parametrize("size", [0, 1, 5000])
def test_wavelet_matrix_answers(size):
    ids = np.random.default_rng(0).zipf(1.3, size) % 49408
    index = WaveletMatrix.from_bytes(WaveletMatrix.build(ids, 16).to_bytes())
    assert index.ids().tolist() == ids.tolist()
    assert [index.access(i) for i in range(0, size, 37)] == ids[::37].tolist()
    for token in (1, 2, 40_000, 70_000):
        places = np.flatnonzero(ids == token)
        assert index.count(token) == len(places)
        assert index.count(token, size // 5, size // 2) == np.count_nonzero((places >= size // 5) & (places < size // 2))
        assert [index.find(token, i) for i in range(min(len(places), 40))] == places[:40].tolist()


def test_ids_that_do_not_fit_are_refused():
    with pytest.raises(ValueError, match="does not fit"):
        WaveletMatrix.build(np.array([1, 70_000]), 16)
    index = WaveletMatrix.build(np.array([1, 70_000]), 17)
    assert index.access(1) == 70_000 and index.find(70_000, 0) == 1
