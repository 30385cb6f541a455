"""Token ids of many texts, with every distinct piece of text encoded once.

Tokenizers first cut a text into pieces and then encode each piece on its own.
Where a cut is certain, texts can be split beforehand, and a piece that was met
before needs no second encoding. The ids are those of the tokenizer itself.
"""

from __future__ import annotations

import os
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from runway.llm.words import split_words

CACHED_PIECES = 300_000

# Words are encoded this many at a time, with a mark between them that no word holds.
GROUPED_WORDS, MARK = 200, "~"

# A space after another separator or control character may share a piece with
# it, so such texts are encoded whole.
SPACE_AFTER_SPACE = r"[\pZ\pC] "


class Encoder:
    """A tokenizer file with a bounded memory of encoded pieces.

    ``keeps_spaces`` tells whether the tokenizer encodes spaces (byte-level
    tokenizers do, at the start of a word) or drops them.
    """

    def __init__(self, path: str, keeps_spaces: bool):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.keeps_spaces = keeps_spaces
        mark = self.tokenizer.encode(MARK, add_special_tokens=False).ids
        self.mark = mark[0] if len(mark) == 1 and not keeps_spaces else None
        # Pieces met before, their ids one after another and how many each has.
        self.known = pa.array([], pa.string())
        self.known_ids, self.known_sizes = np.zeros(0, np.uint32), np.zeros(0, np.int64)

    def _pieces(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Pieces of all texts in order, and the index of each text's first piece."""
        if not self.keeps_spaces:
            return split_words(texts)
        whole = pc.match_substring_regex(texts, SPACE_AFTER_SPACE)
        lists = pc.split_pattern(pc.if_else(whole, "", texts), " ")
        words, offsets = lists.flatten(), lists.offsets.to_numpy().astype(np.int64)
        offsets -= offsets[0]
        first = np.zeros(len(words), bool)
        first[offsets[:-1]] = True
        pieces = pc.if_else(pa.array(first), words, pc.binary_join_element_wise("", words, " "))
        if pc.any(whole).as_py():
            # An encoded-whole text has one piece, which so far is empty.
            slots = np.zeros(len(words), bool)
            slots[offsets[:-1][whole.to_numpy(zero_copy_only=False)]] = True
            pieces = pc.replace_with_mask(pieces, pa.array(slots), texts.filter(whole))
        return pieces, offsets

    def _encode_each(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the pieces one after another, and how many each has."""
        lists = [r.ids for r in self.tokenizer.encode_batch_fast(pieces.to_pylist(), add_special_tokens=False)]
        sizes = np.fromiter(map(len, lists), np.int64, len(lists))
        return np.fromiter(chain.from_iterable(lists), np.uint32, sizes.sum()), sizes

    def _encode_pieces(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """As ``_encode_each`` for pieces without ``MARK``; words go in groups with marks to tell them apart again."""
        if self.mark is None or not len(pieces):
            return self._encode_each(pieces)
        edges = np.append(np.arange(0, len(pieces), GROUPED_WORDS), len(pieces))
        groups = pc.binary_join(pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pieces), f" {MARK} ")
        ids, _ = self._encode_each(pc.binary_join_element_wise(groups, MARK, " "))
        is_mark = ids == self.mark
        ends = np.flatnonzero(is_mark)
        if len(ends) != len(pieces):
            return self._encode_each(pieces)
        return ids[~is_mark], np.diff(ends, prepend=-1) - 1

    def _remember(self, pieces: pa.Array, ids: np.ndarray, sizes: np.ndarray) -> None:
        """Keep the first of the short pieces while there is room."""
        short = pc.less(pc.binary_length(pieces), 64).to_numpy(zero_copy_only=False)
        room = CACHED_PIECES - len(self.known)
        short &= np.cumsum(short) <= room
        if short.any():
            self.known = pa.concat_arrays([self.known, pieces.filter(pa.array(short))])
            self.known_ids = np.concatenate([self.known_ids, ids[np.repeat(short, sizes)]])
            self.known_sizes = np.concatenate([self.known_sizes, sizes[short]])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after another, and each text's start (one entry more than texts)."""
        texts = pc.fill_null(texts, "")
        pieces, starts = self._pieces(texts)
        encoded = pieces.dictionary_encode()
        found = pc.index_in(encoded.dictionary, self.known)
        unknown = pc.is_null(found)
        new = encoded.dictionary.filter(unknown)
        marked = pc.match_substring(new, MARK)
        new = pa.concat_arrays([new.filter(marked), new.filter(pc.invert(marked))])
        n_marked = pc.sum(marked).as_py() or 0
        parts = [self._encode_each(new[:n_marked]), self._encode_pieces(new[n_marked:])]
        new_ids, new_sizes = (np.concatenate(p) for p in zip(*parts))

        # All pieces in one row: those met before, then the new ones.
        joined = np.concatenate([self.known_ids, new_ids])
        sizes = np.concatenate([self.known_sizes, new_sizes])
        begins = np.cumsum(sizes) - sizes
        place = pc.fill_null(found, 0).to_numpy(zero_copy_only=False).astype(np.int64)
        fresh, is_marked = np.flatnonzero(unknown), marked.to_numpy(zero_copy_only=False)
        place[np.concatenate([fresh[is_marked], fresh[~is_marked]])] = len(self.known) + np.arange(len(new))
        places = place[encoded.indices.to_numpy()]
        self._remember(new, new_ids, new_sizes)

        lengths = sizes[places]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        gather = np.repeat(begins[places] - ends[:-1], lengths) + np.arange(ends[-1])
        return joined[gather], ends[starts]


@lru_cache(maxsize=2)
def encoder(path: str, keeps_spaces: bool) -> Encoder:
    """The encoder of a tokenizer file, loaded once per Python worker."""
    return Encoder(path, keeps_spaces)


def encode_with_end(texts: pa.Array, tokenizer: Encoder, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """As ``Encoder.encode``, with ``end_id`` after the ids of each text."""
    ids, starts = tokenizer.encode(texts)
    return np.insert(ids, starts[1:], end_id), starts + np.arange(len(starts))
