"""Bringing a copied table up to date by comparing checksums of id ranges.

An import that only asks for new dates misses rows that were inserted late,
corrected or deleted. Here source and copy are summed up per range of ids and,
within a range, per part of a few hundred ids. Parts with equal sums are left
alone, and only the others are read again from the source. The copy is
partitioned by range; a range with a differing part is written anew from the
parts read again and the copy's own rows for the rest. So a large table needs
few partitions, and still little of it is read again.
"""

from __future__ import annotations

from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runway.sources import tables
from runway.workspace import cut_lineage

RANGE = "id_range"
PART = "_part"
# Ids per part.
STEP = 500
# Most spans of ids named in one read of the source: each is tested on every row.
MAX_SPANS = 16


def range_width(rows: DataFrame, ranges: int = 200) -> int:
    """Ids per range with which ``rows`` fill at most ``ranges`` + 1 ranges, however many rows there are."""
    low, high = rows.agg(F.min("id"), F.max("id")).first()
    return STEP if low is None else max(STEP, -(-(high - low + 1) // ranges))


def with_range(rows: DataFrame, width: int) -> DataFrame:
    """``rows`` with the number of the id range, ``width`` ids long, that each belongs to."""
    return rows.withColumn(RANGE, F.floor(F.col("id") / width).cast("long"))


def with_part(rows: DataFrame, step: int) -> DataFrame:
    """``rows`` with the number of the part, ``step`` ids long, that each belongs to."""
    return rows.withColumn(PART, F.floor(F.col("id") / step).cast("long"))


def checksums(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Row count, checksum, first and last id per range or part. Repeated rows count each time; their order does not matter."""
    columns = [c for c in rows.columns if c not in (RANGE, PART)]
    # Hashing skips nulls, so which columns are null is hashed as well.
    nulls = F.array(*[F.col(c).isNull() for c in columns])
    row_hash = F.xxhash64(*columns, nulls).cast("decimal(38,0)")
    return rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"), F.sum(row_hash).alias("checksum"), F.min("id").alias("first_id"), F.max("id").alias("last_id")
    )


def differing(source: DataFrame, copy: DataFrame, keys: list[str]) -> DataFrame:
    """Ranges or parts whose checksums differ, with the first and last id that the source has there."""
    theirs = checksums(copy, keys).select(*keys, F.col("rows").alias("_rows"), F.col("checksum").alias("_checksum"))
    same = F.col("rows").eqNullSafe(F.col("_rows")) & F.col("checksum").eqNullSafe(F.col("_checksum"))
    return checksums(source, keys).join(theirs, keys, "full_outer").where(~same).select(*keys, "first_id", "last_id")


def differing_ranges(source: DataFrame, copy: DataFrame) -> list[int]:
    """Ranges whose checksums differ, in order: at most one number per range of the table."""
    return sorted(r[0] for r in differing(source, copy, [RANGE]).select(RANGE).collect())


def _within(spans: list[tuple[int, int]]) -> Column:
    """Whether an id lies in one of the spans (first and last id), as a condition that reaches the scan.

    Beyond ``MAX_SPANS``, spans are joined across the smallest gaps, so the
    condition may let other ids through.
    """
    spans = sorted(spans)
    gaps = sorted(range(1, len(spans)), key=lambda i: spans[i - 1][1] - spans[i][0])
    starts = [0, *sorted(gaps[: MAX_SPANS - 1]), len(spans)] if spans else []
    joined = [(spans[i][0], spans[j - 1][1]) for i, j in pairwise(starts)]
    return reduce(Column.__or__, [F.col("id").between(first, last) for first, last in joined], F.lit(False))


def changed_ids(source: DataFrame, copy: DataFrame) -> DataFrame:
    """Every id whose rows differ between two tables with the same columns.

    Rows are compared as a multiset: null equals null, and repeated rows count
    each time. Returns id, change (inserted, deleted or changed), source_rows and copy_rows.
    """
    columns = source.columns
    both = source.withColumn("_side", F.lit(1)).unionByName(copy.select(*columns).withColumn("_side", F.lit(0)))
    rows = both.groupBy(*columns).agg(
        F.count_if(F.col("_side") == 1).alias("source_rows"), F.count_if(F.col("_side") == 0).alias("copy_rows")
    )
    ids = rows.groupBy("id").agg(
        F.bool_or(F.col("source_rows") != F.col("copy_rows")).alias("_differs"),
        F.sum("source_rows").alias("source_rows"), F.sum("copy_rows").alias("copy_rows"),
    )
    change = F.when(F.col("copy_rows") == 0, "inserted").when(F.col("source_rows") == 0, "deleted").otherwise("changed")
    return ids.where("_differs").select("id", change.alias("change"), "source_rows", "copy_rows")


def create_copy(rows: DataFrame, table: str, location: str, width: int) -> None:
    """Store ``rows`` as a table partitioned by id range."""
    ranged = with_range(rows, width)
    tables.create_table(rows.sparkSession, table, ranged.schema, location, [RANGE])
    tables.load(ranged, table, mode="overwrite")


def update_copy(source: DataFrame, table: str, width: int, step: int = STEP) -> DataFrame:
    """Make the copy in ``table`` equal to ``source``, reading again only the parts of ``step`` ids that differ.

    ``table`` was made by ``create_copy`` with the same ``width``; ids are never
    null. Only ranges with a differing part are replaced. Returns the ids that
    differed before, as ``changed_ids`` does. An update that was cut off is
    completed by the next one.
    """
    keys = [RANGE, PART]
    source = with_part(with_range(source, width), step)
    copy = with_part(source.sparkSession.table(table), step)
    parts = cut_lineage(differing(source, copy, keys))
    # One row per range of the table.
    ranges = parts.groupBy(RANGE).agg(F.min("first_id"), F.max("last_id")).collect()
    spans = [(first, last) for _, first, last in ranges if first is not None]
    again = cut_lineage(source.where(_within(spans)).join(parts.select(*keys), keys, "left_semi"))
    before = copy.where(F.col(RANGE).isin([r[0] for r in ranges]))
    changes = cut_lineage(changed_ids(again.drop(*keys), before.join(parts.select(*keys), keys, "left_semi")))
    if ranges:
        kept = before.join(parts.select(*keys), keys, "left_anti")
        tables.replace_units(cut_lineage(again.unionByName(kept).drop(PART)), table, RANGE, [str(r[0]) for r in ranges])
    return changes
