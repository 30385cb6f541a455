"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runway.workspace import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node of each linked node's component.

    ``links`` has columns a and b. Returns node and root for every node with a
    link to another. Each turn ties all neighbours of a node to the smallest
    one among them, first those above the node, then those below, until
    only stars are left. A node with very many neighbours stays many rows.
    """
    edges = cut_lineage(
        links.where("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct()
    )
    while True:
        both = edges.union(edges.select("root", "node"))
        least = both.groupBy("node").agg(F.least(F.min("root"), F.col("node")).alias("_least"))
        large = cut_lineage(
            both.join(least, "node")
            .where("root > node")
            .select(F.col("root").alias("node"), F.col("_least").alias("root"))
            .distinct()
        )
        least = large.groupBy("node").agg(F.min("root").alias("_least"))
        small = (
            large.join(least, "node")
            .select(F.explode(F.array("node", "root")).alias("node"), F.col("_least").alias("root"))
            .where("node != root")
            .distinct()
        )
        new = cut_lineage(small)
        # A star forest: no node has two roots, and no root has a root.
        if not new.groupBy("node").count().where("count > 1").limit(1).count() and not (
            new.join(new.select(F.col("node").alias("_inner")).distinct(), F.col("root") == F.col("_inner"), "left_semi")
            .limit(1)
            .count()
        ):
            return new
        edges = new
