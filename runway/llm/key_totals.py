"""Corpus-wide totals of word-sequence keys, delivered to every block that asks.

A corpus has more distinct word sequences than any one machine can hold, and
sending them as rows costs far more than the keys themselves. Here documents
are stored in blocks of a few megabytes. Each block sends every distinct key
once, packed by key range; the task of a range adds up the amounts of all
blocks and answers each block in the order in which it asked. No key, however
common, is sent more than once per block.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from runway.workspace import shared_dir

BLOCK_BYTES = 8 << 20
REQUESTS = "_block long, _part int, keys binary, amounts binary"
ANSWERS = "_block long, _part int, totals binary, spread array<long>"

# Per key range, ``spread`` holds how many keys have a total of 1, 2, ... up to
# this, then how many have any total at all, then the sum of all totals.
SPREAD_TO = 6

# Key bits sent besides the range number: with it they tell 2^53 keys apart
# in the smallest setting, and more as ranges are added.
KEY_BITS = 48

# How many numbers were packed, and how many bytes each takes.
HEADER = struct.Struct("<IB")


def _partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def text_blocks(docs: DataFrame) -> DataFrame:
    """Store ``docs`` (with a column ``text``) in blocks, numbered by a new column _block.

    The table is bucketed by block, so work per block needs no further shuffle.
    """

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, filled = TaskContext.get().partitionId() << 32, 0
        for batch in batches:
            if batch.num_rows:
                sizes = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False)
                ends = filled + np.cumsum(sizes.astype(np.int64) + 8)
                filled = int(ends[-1])
                yield batch.append_column("_block", pa.array(first + ends // BLOCK_BYTES))

    schema = T.StructType([*docs.schema.fields, T.StructField("_block", T.LongType())])
    name = f"text_blocks_{uuid.uuid4().hex}"
    (
        docs.mapInArrow(deal, schema)
        .write.bucketBy(_partitions(docs), "_block")
        .option("path", f"{shared_dir(docs.sparkSession)}/runway/{name}")
        .option("compression", "zstd")
        .saveAsTable(name)
    )
    blocks = docs.sparkSession.table(name)
    # The files stay; only the name was needed, to tell Spark about the buckets.
    docs.sparkSession.sql(f"DROP TABLE {name}")
    return blocks


def range_bits(docs: DataFrame) -> int:
    """Leading key bits that number the key ranges: at least 32 ranges, and one per shuffle partition."""
    return max(5, (_partitions(docs) - 1).bit_length())


def pack(numbers: np.ndarray) -> bytes:
    """Whole numbers, compressed with all their lowest bytes first, then all second ones, and so on."""
    width = max(1, (int(numbers.max(initial=0)).bit_length() + 7) // 8)
    planes = numbers.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].T
    return HEADER.pack(len(numbers), width) + pa.compress(planes.tobytes(), "zstd", asbytes=True)


def unpack(packed: bytes) -> np.ndarray:
    count, width = HEADER.unpack_from(packed)
    planes = pa.decompress(packed[HEADER.size :], count * width, "zstd")
    wide = np.zeros((count, 8), np.uint8)
    wide[:, :width] = np.frombuffer(planes, np.uint8).reshape(width, count).T
    return wide.view("<u8").ravel()


def pack_keys(keys: np.ndarray, bits: int) -> bytes:
    """Ascending keys of one range: the steps between what their range number does not tell."""
    rest = (keys << np.uint64(bits)) >> np.uint64(64 - KEY_BITS)
    return pack(np.diff(rest, prepend=np.uint64(0)))


def unpack_keys(packed: bytes) -> np.ndarray:
    """Keys within their range, as numbers."""
    return np.cumsum(unpack(packed), dtype=np.uint64)


def range_edges(keys: np.ndarray, bits: int) -> tuple[np.ndarray, list[int]]:
    """The ranges that ascending keys fall into, and where each begins (and the last ends)."""
    ranges = (keys >> np.uint64(64 - bits)).astype(np.int32)
    starts = np.flatnonzero(np.diff(ranges, prepend=-1))
    return ranges[starts], [*starts.tolist(), len(keys)]


def request(
    block: int, keys: np.ndarray, amounts: np.ndarray, bits: int, family: int = 0, marks: np.ndarray | None = None
) -> pa.Table:
    """Rows that ask for the totals of a block's keys (distinct and ascending) and add its own amounts.

    Keys of different families are totalled apart. All blocks that ask for a
    key learn whether any of them marked it.
    """
    ranges, edges = range_edges(keys, bits)
    sent = amounts.astype(np.uint64) << np.uint64(1)
    if marks is not None:
        sent |= marks.astype(np.uint64)
    return pa.table(
        {
            "_block": pa.array([block] * len(ranges), pa.int64()),
            "_part": pa.array(ranges + (family << bits), pa.int32()),
            "keys": pa.array([pack_keys(keys[a:b], bits) for a, b in zip(edges, edges[1:])], pa.binary()),
            "amounts": pa.array([pack(sent[a:b]) for a, b in zip(edges, edges[1:])], pa.binary()),
        }
    )


def _add_up(rows: pa.Table) -> pa.Table:
    keys = [unpack_keys(k) for k in rows["keys"].to_pylist()]
    edges = np.cumsum([0, *map(len, keys)])
    values = np.concatenate(keys)
    order = np.argsort(values, kind="stable")
    values = values[order]
    first = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]]))
    amounts = np.concatenate([unpack(a) for a in rows["amounts"].to_pylist()]).astype(np.int64)[order]
    sums = np.add.reduceat(amounts >> 1, first)
    marked = np.bitwise_or.reduceat(amounts & 1, first)
    answers = np.empty(len(values), np.int64)
    answers[order] = np.repeat(sums << 2 | marked << 1, np.diff(np.append(first, len(values))))
    # One block per key with a total is told to stand for it.
    answers[order[first]] |= sums > 0
    spread = [*np.bincount(sums[sums <= SPREAD_TO], minlength=SPREAD_TO + 1)[1:], np.count_nonzero(sums), sums.sum()]
    return pa.table(
        {
            "_block": rows["_block"],
            "_part": rows["_part"],
            "totals": pa.array([pack(answers[a:b]) for a, b in zip(edges, edges[1:])], pa.binary()),
            "spread": pa.array([spread] + [None] * (len(keys) - 1), pa.list_(pa.int64())),
        }
    )


def totals_of(requests: DataFrame) -> DataFrame:
    """Answer the requests of all blocks: one row per request, totals in the order of its keys."""
    return requests.groupBy("_part").applyInArrow(_add_up, ANSWERS)


def read_totals(
    answers: pa.Table, keys: np.ndarray, bits: int, family: int = 0
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Totals of a block's keys (as given to ``request``), for which the block stands, and which are marked.

    Exactly one of the blocks that ask for a key with a total stands for it.
    """
    wanted = set((range_edges(keys, bits)[0] + (family << bits)).tolist())
    found = [np.zeros(0, np.uint64)]
    for row in answers.select(["_part", "totals"]).sort_by("_part").to_pylist():
        if row["_part"] in wanted and row["totals"] is not None:
            found.append(unpack(row["totals"]))
    joined = np.concatenate(found).astype(np.int64)
    return joined >> 2, joined & 1 > 0, joined & 2 > 0
