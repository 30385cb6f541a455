"""Products that visitors add to cart together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runway.functions.visits import utc_date
from runway.workspace import cut_lineage


def carted_together(visits: DataFrame) -> DataFrame:
    """Pairs of products that share a cart, with how much more often than chance they do.

    A cart holds the different products that one address added on one UTC
    date; visits without product, address or time belong to none. ``lift`` is
    above 1 for products that are carted together more often than chance.
    """
    lines = cut_lineage(
        visits.where("pid is not null and ip_address is not null and date_time is not null")
        .select("ip_address", utc_date(F.col("date_time")).alias("cart_date"), "pid")
        .distinct()
    )
    carts = lines.select("ip_address", "cart_date").distinct().agg(F.count("*").alias("carts"))
    held = lines.groupBy("pid").agg(F.count("*").alias("n"))
    pairs = (
        lines.withColumnRenamed("pid", "pid_a")
        .join(lines.withColumnRenamed("pid", "pid_b"), ["ip_address", "cart_date"])
        .where("pid_a < pid_b")
        .groupBy("pid_a", "pid_b").agg(F.count("*").alias("carts_together"))
    )
    return (
        pairs.join(held.withColumnsRenamed({"pid": "pid_a", "n": "carts_a"}), "pid_a")
        .join(held.withColumnsRenamed({"pid": "pid_b", "n": "carts_b"}), "pid_b")
        .join(F.broadcast(carts))
        .select(
            "pid_a", "pid_b", "carts_together", "carts_a", "carts_b",
            (F.col("carts_together").cast("double") * F.col("carts") / (F.col("carts_a").cast("double") * F.col("carts_b")))
            .alias("lift"),
        )
    )
