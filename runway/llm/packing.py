"""Pack tokenised documents into fixed-length sequences in bounded memory.

Each partition keeps a fixed number of open windows. A document's full windows
are cut off first; its rest goes to the open window that it fills best. When
none has room, the fullest window is topped up with the start of the rest and
emitted. What the windows hold at the end is merged, first within and then
across partitions, so that almost no sequence needs padding.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runway.llm.encoding import encode_with_end, encoder
from runway.llm.words import text_slices
from runway.workspace import cut_lineage

PIECE_FIELDS = [
    ("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64()),
    ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64()), ("ids", pa.list_(pa.int32())),
]
PIECES = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
    "sequence_id long, offset long, ids array<int>"
)

# Partitions whose last, partly filled windows are merged together.
MERGED_PARTITIONS = 512


@dataclass
class Piece:
    """A run of one document's ids."""

    doc_id: int | None
    start: int
    ids: np.ndarray
    doc_tokens: int

    def cut(self, size: int) -> tuple[Piece, Piece]:
        return (
            Piece(self.doc_id, self.start, self.ids[:size], self.doc_tokens),
            Piece(self.doc_id, self.start + size, self.ids[size:], self.doc_tokens),
        )


class Packer:
    """Online best-fit packing with at most ``windows`` open windows.

    ``smallest_cut`` keeps crumbs out of the sequences: a gap smaller than
    that is padded instead of being filled by a cut.
    """

    def __init__(self, length: int, windows: int = 64, smallest_cut: int = 8):
        self.length, self.windows, self.smallest_cut = length, windows, smallest_cut
        self.free: list[tuple[int, int]] = []
        self.held: dict[int, list[Piece]] = {}
        self.opened = 0

    def add(self, piece: Piece) -> Iterator[list[Piece]]:
        """Place a piece; yields the sequences that this completes."""
        while len(piece.ids) >= self.length:
            full, piece = piece.cut(self.length)
            yield [full]
        while len(piece.ids):
            place = bisect_left(self.free, (len(piece.ids), -1))
            if place < len(self.free):
                room, window = self.free.pop(place)
                self.held[window].append(piece)
                room -= len(piece.ids)
                if room:
                    insort(self.free, (room, window))
                else:
                    yield self.held.pop(window)
                return
            if len(self.free) < self.windows:
                self.held[self.opened] = [piece]
                insort(self.free, (self.length - len(piece.ids), self.opened))
                self.opened += 1
                return
            room, window = self.free.pop(0)
            if room >= self.smallest_cut:
                filler, piece = piece.cut(room)
                self.held[window].append(filler)
            yield self.held.pop(window)

    def finish(self) -> Iterator[list[Piece]]:
        """Merge the open windows, emptiest into fullest; only the last sequence yielded can be short."""
        pieces = [p for _, window in self.free for p in self.held[window]]
        sequence, room = [], self.length
        for piece in pieces:
            while len(piece.ids) >= room:
                filler, piece = piece.cut(room)
                yield [*sequence, filler]
                sequence, room = [], self.length
            if len(piece.ids):
                sequence.append(piece)
                room -= len(piece.ids)
        self.free, self.held = [], {}
        if sequence:
            yield sequence


def powers_of_two(sequence: list[Piece]) -> Iterator[list[Piece]]:
    """Cut a short sequence into sequences whose lengths are powers of two, which need no padding."""
    left, part, room = sum(len(p.ids) for p in sequence), [], 0
    for piece in sequence:
        while len(piece.ids):
            if not room:
                room = 1 << (left.bit_length() - 1)
            filler, piece = piece.cut(min(room, len(piece.ids)))
            part.append(filler)
            room -= len(filler.ids)
            left -= len(filler.ids)
            if not room:
                yield part
                part = []


def _piece_rows(sequences: list[tuple[int | None, list[Piece]]], keep_ids: bool) -> pa.RecordBatch:
    """Rows of the sequences; ids are always kept for sequences without a number, which are still open."""
    columns: list[list] = [[] for _ in PIECE_FIELDS]
    for number, sequence in sequences:
        offset = 0
        for p in sequence:
            ids = p.ids.astype("<u4")
            row = (
                p.doc_id, p.start, len(ids), crc32(ids), p.doc_tokens, number, offset,
                ids.astype(np.int32) if keep_ids or number is None else None,
            )
            for column, value in zip(columns, row):
                column.append(value)
            offset += len(ids)
    return pa.record_batch([pa.array(c, t) for c, (_, t) in zip(columns, PIECE_FIELDS)], [n for n, _ in PIECE_FIELDS])


def pack_documents(
    docs: DataFrame, tokenizer_path: str, end_id: int = 0, length: int = 1024, windows: int = 64, keep_ids: bool = True
) -> DataFrame:
    """Pieces of all documents and their places in sequences of ``length`` ids.

    Returns doc_id, start (the document's ids before the piece), length,
    ids_crc32, doc_tokens, sequence_id, offset and ids (null unless
    ``keep_ids``). Every id lies in exactly one piece, ``end_id`` closes every
    document, null and empty texts have that id alone, and repeated rows are
    packed like different documents. Sequences shorter than ``length`` are to
    be padded, unless their length is a power of two.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = encoder(tokenizer_path, True)
        packer = Packer(length, windows)
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for part in text_slices(batch, "text"):
                ids, starts = encode_with_end(part.column("text"), tokenizer, end_id)
                done = []
                for doc_id, start, end in zip(part.column("doc_id").to_pylist(), starts, starts[1:]):
                    for sequence in packer.add(Piece(doc_id, 0, ids[start:end], int(end - start))):
                        done.append((number, sequence))
                        number += 1
                yield _piece_rows(done, keep_ids)
        for sequence in packer.finish():
            full = sum(len(p.ids) for p in sequence) == length
            yield _piece_rows([(number if full else None, sequence)], keep_ids)
            number += 1

    def merge(rows: pa.Table) -> pa.Table:
        packer = Packer(length, windows)
        rows = rows.sort_by([("_partition", "ascending"), ("offset", "ascending")])
        number = (1 << 62) + ((rows["_partition"][0].as_py() // MERGED_PARTITIONS) << 32)
        sequences = []
        for row in rows.select(["doc_id", "start", "ids", "doc_tokens"]).to_pylist():
            piece = Piece(row["doc_id"], row["start"], np.array(row["ids"], np.uint32), row["doc_tokens"])
            sequences += packer.add(piece)
        for sequence in packer.finish():
            full = sum(len(p.ids) for p in sequence) == length
            sequences += [sequence] if full else powers_of_two(sequence)
        numbered = [(number + i, s) for i, s in enumerate(sequences)]
        return pa.Table.from_batches([_piece_rows(numbered, keep_ids)])

    packed = cut_lineage(
        docs.select("doc_id", "text").mapInArrow(pack, PIECES).withColumn("_partition", F.spark_partition_id())
    )
    short = packed.where("sequence_id is null")
    merged = short.groupBy((F.col("_partition") / MERGED_PARTITIONS).cast("int").alias("_group")).applyInArrow(merge, PIECES)
    return packed.where("sequence_id is not null").drop("_partition").unionByName(merged)
