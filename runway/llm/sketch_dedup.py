"""Near copies found through bottom-k sketches of word shingles.

One hash function orders all shingles, and a document's sketch is its k
smallest ones. Sketches of similar documents share most of their values, so an
inverted list per retained value brings candidates together. Of two sketches,
the k smallest values of the union are a fair sample of all shingles in either
document: the share found in both estimates the similarity and drops most
wrong candidates. The rest are compared on their full shingle sets.

Only the rarest retained values need lists: if at least m of k values are
shared, one of the k - m + 1 rarest is. A passage that many documents quote
therefore makes no long lists. The number of shingles that a set has alone
bounds what it can share, which rules out most variants of one template.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runway.llm.components import connected_components
from runway.llm.hot_keys import join_per_key
from runway.llm.shingle_join import shingle_sets
from runway.llm.words import STEP, scramble, text_of, text_slices
from runway.workspace import cut_lineage

SKETCH_VALUES = 64

# How often a linked pair may be missed by its sketches.
MISSED = 1e-9

SKETCHES = "doc_id long, row_key long, n_shingles long, set_id binary, sketch array<long>"
FULL_SETS = "set_id binary, shingles array<long>"


def least_shared(percent: int, values: int = SKETCH_VALUES) -> int:
    """Fewest of the union's ``values`` smallest shingles that documents this similar share.

    Fewer occur in less than one of ``1 / MISSED`` linked pairs.
    """
    share, below = percent / 100, 0.0
    for count in range(values + 1):
        below += comb(values, count) * share**count * (1 - share) ** (values - count)
        if below > MISSED:
            return count
    return values


def _ordered_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Shingles of each text in ascending order, each text's start, and a 16-byte id per set."""
    keys, starts = shingle_sets(texts, width)
    sums = []
    for codes in (scramble(keys), scramble(keys ^ STEP)):
        sums.append(np.diff(np.concatenate([np.zeros(1, np.uint64), np.cumsum(codes, dtype=np.uint64)])[starts]))
    packed = np.column_stack(sums).astype("<u8").tobytes()
    shingles = (keys >> np.uint64(1)).astype(np.int64)
    shingles = shingles[np.lexsort((shingles, text_of(starts)))]
    return shingles, starts, pa.array([packed[i : i + 16] for i in range(0, len(packed), 16)], pa.binary())


def document_sketches(docs: DataFrame, width: int) -> DataFrame:
    """One row per document: size and id of its shingle set, and its sketch in ascending order."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                shingles, starts, set_ids = _ordered_sets(part.column("text"), width)
                sizes = np.diff(starts)
                place = np.arange(len(shingles)) - np.repeat(starts[:-1], sizes)
                ends = np.concatenate([[0], np.cumsum(np.minimum(sizes, SKETCH_VALUES))])
                sketches = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(shingles[place < SKETCH_VALUES]))
                columns = [part.column("doc_id"), part.column("row_key"), pa.array(sizes), set_ids, sketches]
                yield pa.record_batch(columns, ["doc_id", "row_key", "n_shingles", "set_id", "sketch"])

    return cut_lineage(_keyed(docs).mapInArrow(sketch, SKETCHES))


def _keyed(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("doc_id", "text").alias("row_key"))


def full_sets(docs: DataFrame, wanted: DataFrame, width: int) -> DataFrame:
    """All shingles of the sets whose row_key is in ``wanted``, one row per set."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                shingles, starts, set_ids = _ordered_sets(part.column("text"), width)
                lists = pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(shingles))
                yield pa.record_batch([set_ids, lists], ["set_id", "shingles"])

    texts = _keyed(docs).join(wanted.select("row_key"), "row_key", "left_semi").dropDuplicates(["row_key"])
    return cut_lineage(texts.select("text").mapInArrow(read, FULL_SETS))


def linkable(index: DataFrame, full: DataFrame, percent: int) -> DataFrame:
    """The list entries of sets that other listed sets have enough shingles in common with.

    Adds ``common``, the number of a set's shingles that any other listed set has.
    """
    listed = full.join(index.select("set_id").distinct(), "set_id", "left_semi")
    holders = listed.select("set_id", F.explode("shingles").alias("shingle")).groupBy("shingle")
    alone = holders.agg(F.count("*").alias("holders"), F.min("set_id").alias("set_id")).where("holders = 1")
    counted = index.join(alone.groupBy("set_id").agg(F.count("*").alias("_alone")), "set_id", "left")
    common = F.col("n_shingles") - F.coalesce("_alone", F.lit(0))
    return cut_lineage(
        counted.withColumn("common", common).where(100 * common >= percent * F.col("n_shingles")).drop("_alone")
    )


def _looked_up(length: Column, percent: int) -> Column:
    """How many of a sketch's rarest values to look at so that every linked sketch shares one.

    A sketch with fewer than ``SKETCH_VALUES`` values is the whole set, and a
    linked set can lack no more than a fixed share of it.
    """
    whole = F.greatest(F.ceil(length * (2 * percent - 100) / percent), F.lit(1))
    return length - F.when(length < SKETCH_VALUES, whole).otherwise(least_shared(percent)) + 1


def rare_value_lists(sets: DataFrame, percent: int) -> DataFrame:
    """The inverted lists: one row per set and looked-up value that other sets have retained too."""
    values = cut_lineage(sets.select("set_id", F.explode("sketch").alias("value")))
    holders = cut_lineage(values.groupBy("value").agg(F.count("*").alias("holders")).where("holders > 1"))
    shared = (
        join_per_key(values, holders, "value")
        .groupBy("set_id")
        .agg(F.array_sort(F.collect_list(F.struct("holders", "value"))).alias("shared"))
        .join(sets.select("set_id", "n_shingles", F.size("sketch").alias("length")), "set_id")
        .withColumn("own", F.col("length") - F.size("shared"))
    )
    rarest = F.slice("shared", 1, F.greatest(_looked_up(F.col("length"), percent) - F.col("own"), F.lit(0)).cast("int"))
    return cut_lineage(
        shared.select("set_id", "n_shingles", F.explode(rarest.getField("value")).alias("value"))
    )


def _estimated(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose union sketch leaves room for a link."""
    sketches = sets.select("set_id", "sketch")
    both = join_per_key(
        cut_lineage(pairs.join(sketches.toDF("a", "_a"), "a")), sketches.toDF("b", "_b"), "b"
    )
    union = F.slice(F.array_sort(F.array_union("_a", "_b")), 1, SKETCH_VALUES)
    found = both.select("a", "b", union.alias("_union"), F.array_intersect("_a", "_b").alias("_both")).select(
        "a", "b", F.size("_union").alias("_seen"), F.size(F.array_intersect("_union", "_both")).alias("_shared")
    )
    least = F.when(F.col("_seen") < SKETCH_VALUES, F.col("_seen") * percent / 100).otherwise(least_shared(percent))
    return cut_lineage(found.where(F.col("_shared") >= least).select("a", "b"))


def _verified(pairs: DataFrame, full: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full shingle sets reach the similarity."""
    both = join_per_key(cut_lineage(pairs.join(full.toDF("a", "_a"), "a")), full.toDF("b", "_b"), "b")
    common = F.size(F.array_intersect("_a", "_b"))
    return cut_lineage(
        both.where(100 * common >= percent * (F.size("_a") + F.size("_b") - common)).select("a", "b")
    )


def linked_sets(docs: DataFrame, sets: DataFrame, width: int, percent: int, leader_turns: int = 3) -> DataFrame:
    """node and root for every set that is linked to another, directly or through others.

    In the first turns each list compares its sets with one leader only, and
    sets that are already connected are never compared. Once leaders find no
    more links, what is still apart is compared pair by pair.
    """
    index = rare_value_lists(sets, percent)
    wanted = sets.join(index.select("set_id").distinct(), "set_id", "left_semi")
    full = full_sets(docs, wanted, width)
    index = linkable(index, full, percent)
    links: list[DataFrame] = []
    roots, turn, last = None, 0, False
    while True:
        label = F.col("set_id").alias("label")
        entries = index.select("*", label)
        if roots is not None:
            named = roots.toDF("set_id", "_root")
            entries = index.join(named, "set_id", "left").select(index["*"], F.coalesce("_root", "set_id").alias("label"))
        entries = cut_lineage(entries)
        # The set with fewest shingles of its own is what a group was copied from, if that is there.
        rank = F.col("n_shingles") - F.col("common") if turn == 0 else F.xxhash64("set_id", F.lit(turn))
        lead = F.min(F.struct(rank.alias("rank"), "set_id", "n_shingles", "common", "label"))
        lists = entries.groupBy("value").agg(lead.alias("lead"), F.min("label").alias("_low"), F.max("label").alias("_high"))
        lists = cut_lineage(lists.where("_low != _high").select("value", "lead"))
        if lists.isEmpty():
            break
        # Two sets share no more shingles than either has in common with any set.
        most = F.least("common", "lead.common")
        near = 100 * most >= percent * (F.col("n_shingles") + F.col("lead.n_shingles") - most)
        if not last:
            met = join_per_key(entries, lists, "value")
        else:
            still_open = linkable(entries.join(lists.select("value"), "value", "left_semi").drop("common"), full, percent)
            listed = still_open.groupBy("set_id").agg(F.collect_list("value").alias("values"))
            still_open = cut_lineage(still_open.join(listed, "set_id"))
            other = still_open.select("value", F.struct("set_id", "n_shingles", "common", "label", "values").alias("lead"))
            # Each pair is met once, in the list of the smallest value that both are listed under.
            first = F.array_min(F.array_intersect("values", "lead.values")) == F.col("value")
            met = still_open.join(other, "value").where("label < lead.label").where(first)
        pairs = met.where((F.col("label") != F.col("lead.label")) & near)
        pairs = pairs.select(F.col("set_id").alias("a"), F.col("lead.set_id").alias("b")).distinct()
        found = _verified(_estimated(pairs, sets, percent), full, percent)
        none_found = found.isEmpty()
        if not none_found:
            links.append(found)
            roots = cut_lineage(connected_components(reduce(DataFrame.union, links)))
        if last:
            break
        turn += 1
        last = none_found or turn == leader_turns
    return roots if roots is not None else sets.select(F.col("set_id").alias("node"), F.col("set_id").alias("root")).limit(0)


def find_near_copies(docs: DataFrame, width: int = 5, percent: int = 85) -> DataFrame:
    """Every document's group of near copies, and whether it is the one to keep.

    Documents link when the Jaccard similarity of their sets of ``width``-word
    shingles reaches ``percent``. Returns doc_id, n_shingles, component_id (the
    smallest doc_id reachable by links) and kept, true for that document.
    Documents without words (null, empty or white-space texts) have an empty
    set, link to nothing and are kept. Rows that repeat an id and its text have
    the same group; documents without an id link others but are never kept
    over them, and are kept (component_id null) when no linked one has an id.
    Columns other than doc_id and text are not read.
    """
    rows = document_sketches(docs, width)
    filled = rows.where("n_shingles > 0")
    sets = cut_lineage(
        filled.groupBy("set_id").agg(
            F.min("doc_id").alias("first_id"), F.min("row_key").alias("row_key"),
            F.first("n_shingles").alias("n_shingles"), F.first("sketch").alias("sketch"),
        )
    )
    roots = linked_sets(docs, sets, width, percent)
    named = sets.select("set_id", "first_id").join(roots.toDF("set_id", "_root"), "set_id", "left")
    named = cut_lineage(named.select("set_id", "first_id", F.coalesce("_root", "set_id").alias("label")))
    smallest = named.groupBy("label").agg(F.min("first_id").alias("component_id"))
    component = cut_lineage(named.join(smallest, "label").select("set_id", "component_id"))
    plain = rows.select("doc_id", "n_shingles", "set_id")
    linked = join_per_key(plain.where("n_shingles > 0"), component, "set_id")
    alone = plain.where("n_shingles = 0").withColumn("component_id", F.col("doc_id"))
    return linked.unionByName(alone).select(
        "doc_id", "n_shingles", "component_id",
        F.coalesce(F.col("doc_id") == F.col("component_id"), F.col("component_id").isNull()).alias("kept"),
    )
