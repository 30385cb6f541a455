"""Token ids of a corpus in compact files that can be searched without unpacking.

A file holds one run of ids as a wavelet matrix: one plane of bits per binary
digit of the ids, each plane ordered by the digits above it. With counts of the
set bits, the planes answer three questions in a few steps: which id stands at
a place, how often an id occurs in a range, and where it occurs.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from runway.llm.encoding import encode_with_end, encoder
from runway.llm.words import text_slices
from runway.workspace import cut_lineage

MAGIC = b"WMX2"

# Each plane carries the number of set bits before every block of this many bytes.
BLOCK = 512
FILE_TOKENS = 4 << 20


class WaveletMatrix:
    """A run of ids below ``2 ** digits`` as bit-planes with rank and select."""

    def __init__(self, size: int, planes: list[np.ndarray], counts: list[np.ndarray]):
        self.size, self.digits = size, len(planes)
        self.planes, self.counts = planes, counts

    @classmethod
    def build(cls, ids: np.ndarray, digits: int) -> WaveletMatrix:
        if len(ids) and int(ids.max()) >> digits:
            raise ValueError(f"id {ids.max()} does not fit into {digits} binary digits")
        planes, order = [], ids.astype(np.uint16 if digits <= 16 else np.uint32)
        for digit in reversed(range(digits)):
            bits = (order >> digit) & 1 == 1
            planes.append(np.packbits(bits, bitorder="little"))
            # Taking listed places is much faster than taking masked ones.
            order = np.concatenate([order.take(np.flatnonzero(~bits)), order.take(np.flatnonzero(bits))])
        return cls(len(ids), planes, [cls._block_counts(plane) for plane in planes])

    @staticmethod
    def _block_counts(plane: np.ndarray) -> np.ndarray:
        """Set bits before each block, and in the whole plane."""
        if not len(plane):
            return np.zeros(1, np.uint64)
        ones = np.add.reduceat(np.bitwise_count(plane), np.arange(0, len(plane), BLOCK), dtype=np.uint64)
        return np.concatenate([np.zeros(1, np.uint64), np.cumsum(ones)])

    def _bits(self, level: int) -> np.ndarray:
        return np.unpackbits(self.planes[level], count=self.size, bitorder="little").view(bool)

    def ids(self) -> np.ndarray:
        """All ids in order."""
        values = np.zeros(self.size, np.uint16 if self.digits <= 16 else np.uint32)
        for level in reversed(range(self.digits)):
            bits = self._bits(level)
            ones, zeros = np.flatnonzero(bits), np.flatnonzero(~bits)
            above = np.empty_like(values)
            above[zeros] = values[: len(zeros)]
            above[ones] = values[len(zeros) :] | values.dtype.type(1 << (self.digits - 1 - level))
            values = above
        return values.astype(np.uint32)

    def _rank(self, level: int, place: int) -> int:
        """Set bits of a plane before ``place``."""
        whole, rest = divmod(place, 8)
        block = whole // BLOCK
        inside = int(np.bitwise_count(self.planes[level][block * BLOCK : whole]).sum(dtype=np.int64))
        last = int(self.planes[level][whole]) & ((1 << rest) - 1) if rest else 0
        return int(self.counts[level][block]) + inside + last.bit_count()

    def _select(self, level: int, nth: int, bit: int) -> int:
        """Place of the ``nth`` (from 0) bit equal to ``bit`` in a plane."""
        ones = self.counts[level].astype(np.int64)
        before = ones if bit else np.arange(len(ones)) * BLOCK * 8 - ones
        # The last entry counts the whole plane and begins no block.
        block = int(np.searchsorted(before[:-1], nth, side="right")) - 1
        bits = np.unpackbits(self.planes[level][block * BLOCK : (block + 1) * BLOCK], bitorder="little")
        return block * BLOCK * 8 + int(np.flatnonzero(bits == bit)[nth - before[block]])

    def _zeros(self, level: int) -> int:
        return self.size - int(self.counts[level][-1])

    def access(self, place: int) -> int:
        """The id at ``place``."""
        value = 0
        for level in range(self.digits):
            bit = (int(self.planes[level][place // 8]) >> (place % 8)) & 1
            ones = self._rank(level, place)
            place = self._zeros(level) + ones if bit else place - ones
            value = value << 1 | bit
        return value

    def _range(self, token: int, start: int, end: int) -> tuple[int, int]:
        """Where the occurrences of ``token`` in start..end lie after the last plane."""
        for level in range(self.digits):
            low, high = self._rank(level, start), self._rank(level, end)
            if (token >> (self.digits - 1 - level)) & 1:
                start, end = self._zeros(level) + low, self._zeros(level) + high
            else:
                start, end = start - low, end - high
        return start, end

    def count(self, token: int, start: int = 0, end: int | None = None) -> int:
        """Occurrences of ``token`` from ``start`` up to ``end``."""
        if token >> self.digits:
            return 0
        low, high = self._range(token, start, self.size if end is None else end)
        return high - low

    def find(self, token: int, nth: int) -> int:
        """Place of the ``nth`` (from 0) occurrence of ``token``."""
        if not 0 <= nth < self.count(token):
            raise IndexError(nth)
        place = self._range(token, 0, self.size)[0] + nth
        for level in reversed(range(self.digits)):
            bit = (token >> (self.digits - 1 - level)) & 1
            place = self._select(level, place - self._zeros(level) if bit else place, bit)
        return place

    def to_bytes(self) -> bytes:
        """The file: magic, size and digits, then each plane's block counts, and its compressed bits behind their length."""
        parts = [MAGIC, struct.pack("<QB", self.size, self.digits)]
        for plane, counts in zip(self.planes, self.counts):
            packed = pa.compress(plane, codec="zstd", asbytes=True)
            parts += [counts.astype("<u8").tobytes(), struct.pack("<Q", len(packed)), packed]
        return b"".join(parts)

    @classmethod
    def from_bytes(cls, data: bytes) -> WaveletMatrix:
        if data[:4] != MAGIC:
            raise ValueError("not a token index file")
        size, digits = struct.unpack_from("<QB", data, 4)
        planes, counts, at = [], [], 13
        blocks = -(-size // (8 * BLOCK)) + 1
        for _ in range(digits):
            counts.append(np.frombuffer(data, "<u8", blocks, at))
            at += 8 * blocks
            (length,) = struct.unpack_from("<Q", data, at)
            plane = pa.decompress(data[at + 8 : at + 8 + length], -(-size // 8), codec="zstd", asbytes=True)
            planes.append(np.frombuffer(plane, np.uint8))
            at += 8 + length
        return cls(size, planes, counts)


FILE_COLUMNS = "range_start long, doc_ids array<long>, doc_tokens array<long>, file binary"
FILE_FIELDS = ["range_start", "doc_ids", "doc_tokens", "file"]
FILE_TYPES = [pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()]


def write_token_files(docs: DataFrame, tokenizer_path: str, end_id: int = 1) -> DataFrame:
    """Encode all documents in ascending doc_id order into token index files.

    Returns the written table, one row per file: _range (files of lower ranges
    come first), range_start (ids of the range before the file), the doc_ids
    and token counts of its documents, and the file. ``end_id`` closes every
    document; null and empty texts have that id alone; null ids come first;
    rows that repeat an id lie next to each other.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = encoder(tokenizer_path, False)
        digits = max(tokenizer.tokenizer.get_vocab_size() - 1, end_id).bit_length()
        written, held, doc_ids, lengths = 0, [], [], []

        def file() -> pa.RecordBatch:
            ids = np.concatenate(held)
            row = [written, doc_ids, lengths, WaveletMatrix.build(ids, digits).to_bytes()]
            return pa.record_batch([pa.array([v], t) for v, t in zip(row, FILE_TYPES)], FILE_FIELDS)

        for batch in batches:
            for part in text_slices(batch, "text"):
                ids, starts = encode_with_end(part.column("text"), tokenizer, end_id)
                held.append(ids)
                doc_ids += part.column("doc_id").to_pylist()
                lengths += np.diff(starts).tolist()
                if sum(map(len, held)) >= FILE_TOKENS:
                    yield file()
                    written += sum(map(len, held))
                    held, doc_ids, lengths = [], [], []
        if held:
            yield file()

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return cut_lineage(ordered.mapInArrow(encode, FILE_COLUMNS).withColumn("_range", F.spark_partition_id()))


def read_token_files(files: DataFrame) -> DataFrame:
    """Read token index files back: per document its doc_id, start, n_tokens and ids_crc32.

    ``start`` counts the ids of all documents before it in the corpus.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = WaveletMatrix.from_bytes(row["file"]).ids().astype("<u4")
                lengths = np.array(row["doc_tokens"], np.int64)
                ends = np.cumsum(lengths)
                checks = [crc32(ids[a:b]) for a, b in zip(ends - lengths, ends)]
                yield pa.record_batch(
                    [
                        pa.array([row["_range"]] * len(ends), pa.int32()), pa.array(row["doc_ids"], pa.int64()),
                        pa.array(row["range_start"] + ends - lengths), pa.array(lengths), pa.array(checks, pa.int64()),
                    ],
                    ["_range", "doc_id", "start", "n_tokens", "ids_crc32"],
                )

    docs = files.select("_range", *FILE_FIELDS).mapInArrow(
        decode, "_range int, doc_id long, start long, n_tokens long, ids_crc32 long"
    )
    # One row per range, of which there are as many as shuffle partitions.
    sizes = files.groupBy(F.col("_range").alias("_of")).agg(
        F.sum(F.aggregate("doc_tokens", F.lit(0).cast("long"), lambda a, b: a + b)).alias("_size")
    )
    earlier = Window.orderBy("_of").rowsBetween(Window.unboundedPreceding, -1)
    shifts = cut_lineage(sizes.select("_of", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_shift")))
    return docs.join(shifts, F.col("_range") == F.col("_of")).select(
        "doc_id", (F.col("start") + F.col("_shift")).alias("start"), "n_tokens", "ids_crc32"
    )
