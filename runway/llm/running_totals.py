"""Row numbers within groups that may hold any share of the rows.

A window over a group puts the whole group into one task. Here the rows are
dealt into ranges of (group, order), each range is numbered on its own, and a
table with one row per range and group shifts the numbers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from runway.workspace import cut_lineage


def number_rows(rows: DataFrame, group: str, order: list[str], name: str) -> DataFrame:
    """Add ``name``: 0, 1, 2, ... within each value of ``group`` in the order of ``order``.

    ``rows`` should be narrow and cheap to read twice; nulls form a group of
    their own. Rows that tie in ``order`` are numbered in any order.
    """
    ranges = cut_lineage(
        rows.repartitionByRange(group, *order).withColumn("_range", F.spark_partition_id())
    )
    sizes = ranges.groupBy(group, "_range").agg(F.count("*").alias("_size"))
    earlier = Window.partitionBy(group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    shifts = sizes.select(
        F.col(group).alias("_group"),
        F.col("_range").alias("_shift_range"),
        F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_shift"),
    )
    within = Window.partitionBy("_range", group).orderBy(*order)
    return (
        ranges.withColumn("_place", F.row_number().over(within) - 1)
        .join(shifts, (F.col("_range") == F.col("_shift_range")) & F.col(group).eqNullSafe(F.col("_group")))
        .withColumn(name, F.col("_shift") + F.col("_place"))
        .drop("_range", "_place", "_group", "_shift_range", "_shift")
    )
