"""Joins that stay balanced when one key holds a large share of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHARES = 200


def join_per_key(rows: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """``rows`` joined with ``table``, which has at most one row per key.

    A key with more than one of ``SHARES`` equal shares of the rows is dealt
    over as many tasks as it has shares, each with its own copy of the table's
    row. At most ``SHARES`` keys can be that frequent, so their list is small.
    ``rows`` is read twice and should be a written table.
    """
    counts = rows.groupBy(key).count()
    total = rows.count()
    hot = counts.where(F.col("count") * SHARES > total).collect()
    if not hot:
        return rows.join(table, key)
    spark = rows.sparkSession
    parts = F.broadcast(
        spark.createDataFrame(
            [(r[key], -(-r["count"] * SHARES // total)) for r in hot],
            f"{key} {rows.schema[key].dataType.simpleString()}, _parts long",
        )
    )
    dealt = rows.join(parts, key, "left").withColumn(
        "_part", F.coalesce(F.pmod(F.xxhash64(*rows.columns), "_parts"), F.lit(0))
    )
    last = F.coalesce(F.col("_parts"), F.lit(1)) - 1
    copies = table.join(parts, key, "left").withColumn("_part", F.explode(F.sequence(F.lit(0).cast("long"), last)))
    return dealt.drop("_parts").join(copies.drop("_parts"), [key, "_part"]).drop("_part")
