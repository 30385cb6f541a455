"""Exact similarity join of documents on their sets of word shingles.

Two documents link when the Jaccard similarity of their shingle sets reaches a
threshold. Sets are ordered from rare to common shingles; linked sets must
share one of their first few. Relations between sets then save most of the
work on the resulting index lists. Equal sets are one set. Members of a list
are first compared with a leading set of another component only: what links to
the leader joins its component, and pairs within a component are not compared.
The pairs still open after that are compared one by one. For these, lists are
split into blocks by size, and a set meets only the blocks that its own size
and the shared shingle's position in it leave room for.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runway.llm.components import connected_components
from runway.llm.key_totals import REQUESTS, range_bits, read_totals, request, text_blocks, totals_of
from runway.llm.words import STEP, scramble, text_of, window_codes, windows_within, word_codes
from runway.workspace import cut_lineage

SETS = "doc_id long, text_key long, n_shingles long, set_id binary, common array<long>"


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of all texts, one text after another, and each text's start.

    Words are lower-cased (A-Z). A text with fewer words than ``width`` has its
    whole word sequence as its only shingle; one without words has none.
    """
    codes, starts = word_codes(texts, lower=True)
    inside = np.flatnonzero(windows_within(starts, width))
    keys, owner = [window_codes(codes, width)[inside]], [text_of(starts)[inside]]
    lengths = np.diff(starts)
    for short in range(1, width):
        texts_here = np.flatnonzero(lengths == short)
        if len(texts_here):
            keys.append(window_codes(codes, short)[starts[texts_here]])
            owner.append(texts_here)
    keys, owner = np.concatenate(keys), np.concatenate(owner)
    distinct = np.unique(scramble(keys + owner.astype(np.uint64) * STEP), return_index=True)[1]
    distinct = distinct[np.argsort(owner[distinct], kind="stable")]
    counts = np.bincount(owner[distinct], minlength=len(lengths))
    return keys[distinct], np.concatenate([[0], np.cumsum(counts)])


def _needed_prefix(sizes: np.ndarray, percent: int) -> np.ndarray:
    """How many of a set's rarest shingles to look at so that every linked set shares one."""
    return sizes - -(-sizes * percent // 100) + 1


def _sum_per_text(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)])[starts])


def document_sets(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """One row per document: text_key (a hash of the text), set size, set_id (equal for equal sets) and common.

    ``common`` lists the shingles that other documents have too, rarest first.
    It is left empty where the set has so many shingles of its own that it
    cannot link to any other set.
    """
    bits = range_bits(docs)
    blocks = text_blocks(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("text_key")))

    def ask(rows: pa.Table) -> pa.Table:
        keys, _ = shingle_sets(rows["text"], width)
        return request(rows["_block"][0].as_py(), *np.unique(keys, return_counts=True), bits)

    def order(rows: pa.Table, answers: pa.Table) -> pa.Table:
        keys, starts = shingle_sets(rows["text"], width)
        distinct, places = np.unique(keys, return_inverse=True)
        holders = read_totals(answers, distinct, bits)[0][places]
        sizes = np.diff(starts)
        owner = text_of(starts)
        shared = np.bincount(owner[holders > 1], minlength=len(sizes))
        linkable = sizes - shared < _needed_prefix(sizes, percent)
        kept = np.flatnonzero((holders > 1) & linkable[owner])
        kept = kept[np.lexsort((keys[kept], holders[kept], owner[kept]))]
        ends = np.cumsum(np.where(linkable, shared, 0))
        one, two = _sum_per_text(scramble(keys), starts), _sum_per_text(scramble(keys ^ STEP), starts)
        set_ids = np.column_stack([one, two]).astype("<u8").tobytes()
        return pa.table(
            {
                "doc_id": rows["doc_id"],
                "text_key": rows["text_key"],
                "n_shingles": pa.array(sizes),
                "set_id": pa.array([set_ids[i : i + 16] for i in range(0, len(set_ids), 16)], pa.binary()),
                "common": pa.ListArray.from_arrays(
                    pa.array(np.concatenate([[0], ends]), pa.int32()), pa.array(keys[kept].view(np.int64))
                ),
            }
        )

    answers = totals_of(blocks.groupBy("_block").applyInArrow(ask, REQUESTS))
    return cut_lineage(blocks.groupBy("_block").cogroup(answers.groupBy("_block")).applyInArrow(order, SETS))


def _may_link(a: Callable[[str], Column], b: Callable[[str], Column], percent: int) -> Column:
    """Whether sizes and places of a shared shingle leave room for enough common ones, were it the first."""
    sizes = 100 * F.least(a("size"), b("size")) >= percent * F.greatest(a("size"), b("size"))
    most = F.least(a("size") - a("place"), b("size") - b("place"))
    return sizes & ((100 + percent) * most >= percent * (a("size") + b("size")))


def _size_band(size: Column, percent: int) -> Column:
    """The block of an index list that sets of this size are in; two blocks span one threshold."""
    return F.floor(2 * F.log(size) / F.lit(float(-np.log(percent / 100))))


def with_partner_bands(entries: DataFrame, percent: int) -> DataFrame:
    """One row per index entry and block (column band) that may hold sets linked to the entry's.

    The later a shared shingle's position, the fewer shingles are left to have
    in common, and the smaller a linked set must be.
    """
    least = F.ceil(F.col("size") * percent / 100)
    most = F.floor((100 + percent) * (F.col("size") - F.col("place")) / percent) - F.col("size")
    bands = F.sequence(_size_band(least, percent), _size_band(most, percent))
    return entries.where(most >= least).withColumn("band", F.explode(bands))


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) of set ids whose similarity reaches the threshold."""
    left = sets.select(F.col("set_id").alias("a"), F.col("size").alias("_size_a"), F.col("common").alias("_a"))
    right = sets.select(F.col("set_id").alias("b"), F.col("size").alias("_size_b"), F.col("common").alias("_b"))
    both = F.size(F.array_intersect("_a", "_b"))
    return (
        pairs.join(left, "a").join(right, "b")
        .where(100 * both >= percent * (F.col("_size_a") + F.col("_size_b") - both))
        .select("a", "b")
    )


def set_components(sets: DataFrame, percent: int, leader_turns: int = 3) -> DataFrame:
    """set_id and label for every set; linked sets, directly or through others, share a label.

    ``sets`` has one row per distinct set: set_id, size and common.
    """
    labels = sets.select("set_id", F.col("set_id").alias("label"))
    own = F.col("size") - F.size("common")
    prefix = F.col("size") - F.ceil(F.col("size") * percent / 100) + 1
    index = cut_lineage(
        sets.select("set_id", "size", own.alias("own"), F.posexplode(F.slice("common", 1, F.greatest(prefix - own, F.lit(0)).cast("int"))))
        .select("set_id", "size", "own", (F.col("own") + F.col("pos")).alias("place"), F.col("col").alias("shingle"))
    )

    def open_lists(labels: DataFrame, turn: int) -> tuple[DataFrame, DataFrame]:
        """Index entries with labels, and the lists that still hold several labels with two leaders each.

        At first the set with the fewest shingles of its own leads: the text
        that a group was copied from, if it is there. Later, sets drawn at
        random from two components lead.
        """
        entries = index.join(labels, "set_id")
        if turn == 0:
            low = high = F.min(F.struct("own", "set_id", "size", "place", "label"))
        else:
            drawn = F.struct("label", F.xxhash64("set_id", F.lit(turn)).alias("draw"), "set_id", "size", "place")
            low, high = F.min(drawn), F.max(drawn)
        lists = entries.groupBy("shingle").agg(
            low.alias("low"), high.alias("high"), F.min("label").alias("_least"), F.max("label").alias("_most")
        )
        return entries, lists.where("_least != _most").drop("_least", "_most")

    for turn in range(leader_turns):
        entries, lists = open_lists(labels, turn)
        leader = F.when(F.col("label") != F.col("high.label"), F.col("high")).otherwise(F.col("low"))
        pairs = (
            entries.join(lists, "shingle")
            .withColumn("lead", leader)
            .where(F.col("label") != F.col("lead.label"))
            .where(_may_link(lambda c: F.col(c), lambda c: F.col(f"lead.{c}"), percent))
            .select(F.col("set_id").alias("a"), F.col("lead.set_id").alias("b"))
            .distinct()
        )
        labels, merged = _merge(labels, _linked(pairs, sets, percent))
        if not merged:
            break
    entries, lists = open_lists(labels, leader_turns)
    rest = cut_lineage(entries.join(lists.select("shingle"), "shingle", "left_semi"))
    blocks = rest.withColumn("band", _size_band(F.col("size"), percent))
    pairs = (
        blocks.alias("x").join(with_partner_bands(rest, percent).alias("y"), ["shingle", "band"])
        .where("x.label < y.label")
        .where(_may_link(lambda c: F.col(f"x.{c}"), lambda c: F.col(f"y.{c}"), percent))
        .select(F.col("x.set_id").alias("a"), F.col("y.set_id").alias("b"))
        .distinct()
    )
    return _merge(labels, _linked(pairs, sets, percent))[0]


def _merge(labels: DataFrame, links: DataFrame) -> tuple[DataFrame, bool]:
    """Labels after joining the components that the links connect, and whether there were any links."""
    found = cut_lineage(links)
    if found.isEmpty():
        return labels, False
    between = (
        found.join(labels.select(F.col("set_id").alias("a"), F.col("label").alias("_a")), "a")
        .join(labels.select(F.col("set_id").alias("b"), F.col("label").alias("_b")), "b")
        .select(F.col("_a").alias("a"), F.col("_b").alias("b"))
    )
    roots = connected_components(between)
    merged = labels.join(roots, labels.label == roots.node, "left").select("set_id", F.coalesce("root", "label").alias("label"))
    return cut_lineage(merged), True


def _with_first(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """doc_id, text_key and n_shingles of each document, and ``first``: the smallest id and text_key of its component.

    ``first`` is null for documents without words and where no document of the component has an id.
    """
    rows = document_sets(docs, width, percent)
    filled = rows.where("n_shingles > 0")
    named_row = F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", "text_key"))
    sets = cut_lineage(
        filled.groupBy("set_id").agg(
            F.min(named_row).alias("first_row"), F.first("n_shingles").alias("size"), F.first("common").alias("common")
        )
    )
    labels = set_components(sets.where(F.size("common") > 0), percent)
    named = sets.select("set_id", "first_row").join(labels, "set_id")
    smallest = named.groupBy("label").agg(F.min("first_row").alias("_smallest"))
    linked = named.join(smallest, "label").select("set_id", "_smallest")
    components = sets.join(linked, "set_id", "left").select("set_id", F.coalesce("_smallest", "first_row").alias("first"))
    return rows.join(components, (rows.set_id == components.set_id) & (rows.n_shingles > 0), "left").select(
        "doc_id", "text_key", "n_shingles", "first"
    )


def join_similar(docs: DataFrame, width: int = 4, percent: int = 85) -> DataFrame:
    """Size of each document's shingle set and the component of links it belongs to.

    Returns doc_id, n_shingles and component_id, the smallest doc_id reachable
    by links, the document's own included. Documents without words (null,
    empty or white-space texts) have an empty set and link to nothing. Rows
    that repeat an id count as documents of their own.
    """
    return _with_first(docs, width, percent).select(
        "doc_id", "n_shingles", F.coalesce("first.doc_id", "doc_id").alias("component_id")
    )


def keep_one_of_each(docs: DataFrame, width: int = 4, percent: int = 85) -> DataFrame:
    """The rows of ``docs`` without near copies: of each component the row with the smallest doc_id stays.

    Columns are unchanged. Documents without words and documents without an id
    all stay; of rows that repeat both id and text, one stays. Different texts
    under one id are judged apart.
    """
    copies = (
        _with_first(docs, width, percent)
        .where("doc_id != first.doc_id or (doc_id = first.doc_id and text_key != first.text_key)")
        .select(F.col("doc_id").alias("_copy_id"), F.col("text_key").alias("_copy_key"))
    )
    rows = docs.withColumn("_text_key", F.xxhash64("text")).dropDuplicates(["doc_id", "_text_key"])
    is_copy = (F.col("doc_id") == F.col("_copy_id")) & (F.col("_text_key") == F.col("_copy_key"))
    return rows.join(copies, is_copy, "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])
