"""Spread documents over shards by jump consistent hashing.

The shard of a document follows from its key and the number of shards alone:
no ring or lookup table is kept, shards get near-equal shares of the keys, and
when a shard is appended only the rows that it takes over move.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runway.llm.running_totals import number_rows


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """The shard (0 to ``shards - 1``) of each unsigned 64-bit key.

    Each key jumps forward through ever larger shard counts, to the next count
    at which it would move, until the next jump leaves the given range.
    """
    state = keys.astype(np.uint64)
    shard = np.zeros(len(state), np.int64)
    moving = np.arange(len(state))
    while len(moving):
        state[moving] = state[moving] * np.uint64(2862933555777941757) + np.uint64(1)
        draw = (state[moving] >> np.uint64(33)).astype(np.float64) + 1
        landing = ((shard[moving] + 1) * (float(1 << 31) / draw)).astype(np.int64)
        stays = landing < shards
        moving = moving[stays]
        shard[moving] = landing[stays]
    return shard


def shard_of(key: Column, shards: int) -> Column:
    """Shard number of a key column; equal keys, null included, share a shard."""

    @F.pandas_udf("int")
    def jump(hashed: pd.Series) -> pd.Series:
        return pd.Series(jump_hash(hashed.to_numpy().view(np.uint64), shards).astype(np.int32))

    return jump(F.xxhash64(key))


def assign_shards(docs: DataFrame, shards: int = 16) -> DataFrame:
    """Shard, place within the shard and next shard of every document.

    Returns doc_id, size (UTF-8 bytes of the text plus 1; 1 for a null text),
    text_crc32 (a null text counts as empty), law (``key``: the document's id
    decides), shard, slot (0, 1, ... within the shard, by doc_id) and
    grown_shard (the shard if there were one more). Rows that repeat a doc_id
    share its shard and get slots of their own; a null id is a key like any
    other. Only ``doc_id`` and ``text`` are read.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        shard_of(F.col("doc_id"), shards).alias("shard"),
        shard_of(F.col("doc_id"), shards + 1).alias("grown_shard"),
    )
    return number_rows(rows, "shard", ["doc_id"], "slot").select(
        "doc_id", "size", "text_crc32", "law", "shard", F.col("slot").cast("long"), "grown_shard"
    )
