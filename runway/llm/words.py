"""Words of many texts as flat arrays, for counting and comparing word sequences.

A word is a run of characters other than the six ASCII white-space characters
(space and U+0009 to U+000D). The functions work on one Arrow batch at a time
inside a Spark task: the words of all its texts lie one after another in one
array, and ``starts`` tells where each text's words begin. Every distinct word
is hashed once per batch, so repeated words cost an array lookup.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

# Odd multipliers that spread sums and products over all 64 bits.
STEP = np.uint64(0x9E3779B97F4A7C15)
SPREAD = np.uint64(0xBF58476D1CE4E5B9)

SLICE_BYTES = 4 << 20


def text_slices(batch: pa.RecordBatch, column: str, max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows holding about ``max_bytes`` of text each (one row at least)."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    run = np.cumsum(sizes.astype(np.int64)) // max_bytes
    edges = [0, *(np.flatnonzero(np.diff(run)) + 1).tolist(), batch.num_rows]
    for start, end in zip(edges, edges[1:]):
        if end > start:
            yield batch.slice(start, end - start)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of the texts in order, and the index of each text's first word.

    ``starts`` has one more entry than there are texts. A null text has no words.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    lists = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    words = lists.flatten()
    offsets = lists.offsets.to_numpy().astype(np.int64)
    offsets -= offsets[0]
    filled = np.greater(pc.binary_length(words).to_numpy(zero_copy_only=False), 0)
    before = np.concatenate([[0], np.cumsum(filled)])
    return words.filter(pa.array(filled)), before[offsets]


def hash_strings(values: pa.Array) -> np.ndarray:
    """A stable 64-bit hash of each string, computed once per distinct string."""
    encoded = values.dictionary_encode()
    if not len(encoded.dictionary):
        return np.zeros(0, np.uint64)
    hashed = pd.util.hash_array(encoded.dictionary.to_numpy(zero_copy_only=False), categorize=False)
    return hashed[encoded.indices.to_numpy()]


def word_codes(texts: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order and each text's start; ``lower`` folds A-Z first."""
    words, starts = split_words(pc.ascii_lower(texts) if lower else texts)
    return hash_strings(words), starts


def scramble(codes: np.ndarray) -> np.ndarray:
    """Spread codes evenly over the 64-bit range (a one-to-one mapping)."""
    codes = codes ^ (codes >> np.uint64(32))
    codes = codes * SPREAD
    return codes ^ (codes >> np.uint64(29))


def window_codes(codes: np.ndarray, width: int) -> np.ndarray:
    """One code per run of ``width`` neighbouring words, ignoring text borders."""
    count = max(len(codes) - width + 1, 0)
    total = np.full(count, np.uint64(width))
    for i in range(width):
        total = total * STEP + codes[i : i + count]
    return scramble(total)


def text_of(starts: np.ndarray) -> np.ndarray:
    """For every word, the number of the text it belongs to."""
    return np.repeat(np.arange(len(starts) - 1), np.diff(starts))


def windows_within(starts: np.ndarray, width: int) -> np.ndarray:
    """Whether the window starting at each word stays inside its text (last ``width - 1`` cut off)."""
    ends = np.repeat(starts[1:], np.diff(starts))
    inside = np.arange(len(ends)) + width <= ends
    return inside[: max(len(ends) - width + 1, 0)]
