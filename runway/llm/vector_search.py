"""Exact top-k search by inner product with ball trees.

Vectors are dealt into shards, and each shard is split into nested balls. The
inner product of a query with anything inside a ball is at most its product
with the centre plus its own length times the radius, so whole balls are left
out once k better vectors are known. Every query first searches one shard; its
k-th score there is then shared with all other shards, which start out knowing
what to beat.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runway.workspace import cut_lineage

LEAF_ROWS = 128
BLOCKS = "size int, block long, ids binary, vectors binary, floors binary"
FOUND = "query_id long, vec_id long, score long"


@dataclass
class Ball:
    """Rows ``start`` to ``end`` of a tree's vectors, all within ``radius`` of ``centre``."""

    start: int
    end: int
    centre: np.ndarray
    radius: float
    parts: tuple[Ball, Ball] | None = None


class BallTree:
    """Vectors ordered so that every ball is one run of rows."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.order = np.arange(len(ids))
        self.vectors = vectors
        self.root = self._split(0, len(ids))
        self.ids, self.vectors = ids[self.order], vectors[self.order]

    def _split(self, start: int, end: int) -> Ball:
        rows = self.vectors[self.order[start:end]]
        centre = rows.mean(axis=0)
        distance = np.sqrt(((rows - centre) ** 2).sum(axis=1))
        ball = Ball(start, end, centre, float(distance.max()))
        if end - start > LEAF_ROWS and ball.radius > 0:
            # Halve the rows along the line through the two outermost ones.
            far = rows[int(distance.argmax())]
            other = rows[int(((rows - far) ** 2).sum(axis=1).argmax())]
            middle = (end - start) // 2
            self.order[start:end] = self.order[start:end][np.argpartition(rows @ (other - far), middle)]
            ball.parts = self._split(start, start + middle), self._split(start + middle, end)
        return ball

    def search(self, query_ids: np.ndarray, queries: np.ndarray, floors: np.ndarray, k: int) -> list[list[tuple[int, int]]]:
        """Up to ``k`` (score, id) per query that reach the query's floor, best first.

        Ties go to the smaller id; a query's own id is left out.
        """
        best: list[list[tuple[int, int]]] = [[] for _ in query_ids]
        floors, lengths = floors.copy(), np.sqrt((queries**2).sum(axis=1))

        def visit(ball: Ball, active: np.ndarray, most: np.ndarray) -> None:
            # The margin covers rounding in centres and radii.
            active = active[most[active] * (1 + 1e-9) + 1e-3 + abs(most[active]) * 1e-9 >= floors[active]]
            if not len(active):
                return
            if ball.parts:
                bounds = [self._bound(part, active, queries, lengths) for part in ball.parts]
                first = int(bounds[1][active].sum() > bounds[0][active].sum())
                for i in (first, 1 - first):
                    visit(ball.parts[i], active, bounds[i])
                return
            ids = self.ids[ball.start : ball.end]
            scores = queries[active] @ self.vectors[ball.start : ball.end].T
            hits = (scores >= floors[active, None]) & (ids != query_ids[active, None])
            for row in np.flatnonzero(hits.any(axis=1)):
                query, found = active[row], np.flatnonzero(hits[row])
                merged = best[query] + [(int(s), int(i)) for s, i in zip(scores[row, found], ids[found])]
                best[query] = sorted(merged, key=lambda x: (-x[0], x[1]))[:k]
                if len(best[query]) == k:
                    floors[query] = max(floors[query], best[query][-1][0])

        everyone = np.arange(len(query_ids))
        visit(self.root, everyone, self._bound(self.root, everyone, queries, lengths))
        return best

    @staticmethod
    def _bound(ball: Ball, active: np.ndarray, queries: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        bound = np.empty(len(queries))
        bound[active] = queries[active] @ ball.centre + lengths[active] * ball.radius
        return bound


def whole_vectors(rows: DataFrame, scale: int = 256) -> DataFrame:
    """vec_id, vector (``floor(scale * x)`` of each component) and size of every usable row.

    Rows whose vector is null or empty, or holds a null or non-finite
    component, are left out, as are rows without an id.
    """
    usable = F.forall(
        "embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))
    )
    return rows.where(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & usable).select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double")).alias("vector"),
        F.size("embedding").alias("size"),
    )


def _packed(rows: DataFrame, blocks: int) -> DataFrame:
    """The vectors of each block and size as one row; ``rows`` may carry a floor per vector."""

    def pack(group: pa.Table) -> pa.Table:
        values = group["vector"].combine_chunks()
        return pa.table(
            {
                "size": pa.array([group["size"][0].as_py()], pa.int32()),
                "block": pa.array([group["block"][0].as_py()], pa.int64()),
                "ids": pa.array([group["vec_id"].to_numpy().tobytes()], pa.binary()),
                "vectors": pa.array([values.flatten().to_numpy().tobytes()], pa.binary()),
                "floors": pa.array([group["floor"].to_numpy().tobytes()], pa.binary()),
            }
        )

    block = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias("block")
    return rows.select("vec_id", "vector", "size", "floor", block).groupBy("size", "block").applyInArrow(pack, BLOCKS)


def _search(shards: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Search each shard for the query blocks sent to it (column ``shard``)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree, place = None, None
        for batch in batches:
            for row in batch.to_pylist():
                ids = np.frombuffer(row["ids"], np.int64)
                vectors = np.frombuffer(row["vectors"], np.float64).reshape(len(ids), -1)
                if not row["is_query"]:
                    tree, place = BallTree(ids, vectors), (row["size"], row["shard"])
                elif place == (row["size"], row["shard"]):
                    found = tree.search(ids, vectors, np.frombuffer(row["floors"], np.float64), k)
                    rows = [(int(q), i, s) for q, answers in zip(ids, found) for s, i in answers]
                    columns = list(zip(*rows)) or [(), (), ()]
                    yield pa.record_batch([pa.array(c, pa.int64()) for c in columns], ["query_id", "vec_id", "score"])

    # The shard comes first, so its tree is built when its queries arrive.
    trees = shards.withColumn("shard", F.col("block")).withColumn("is_query", F.lit(False))
    return (
        trees.unionByName(queries.withColumn("is_query", F.lit(True)))
        .repartition("size", "shard")
        .sortWithinPartitions("size", "shard", "is_query")
        .mapInArrow(run, FOUND)
    )


def top_matches(
    candidates: DataFrame, queries: DataFrame, k: int = 5, shard_rows: int = 16_384, query_rows: int = 2_048
) -> DataFrame:
    """The ``k`` candidates with the highest inner product for each query.

    Both tables have vec_id and vector, and size, the number of components;
    only vectors of equal size are compared. Returns query_id, rank (from 1),
    vec_id and score. Ties go to the smaller vec_id, candidates with the
    query's own id are left out, and a query with fewer than ``k`` candidates
    gets all of them. Repeated queries are answered once; different vectors
    under one query id share its ``k`` ranks. Products are exact for whole
    components whose products sum to less than 2**53.
    """
    queries = queries.dropDuplicates(["vec_id", "vector"])
    no_floor = F.lit(float("-inf")).alias("floor")
    shards = max(1, -(-candidates.count() // shard_rows))
    groups = max(1, -(-queries.count() // query_rows))
    trees = cut_lineage(_packed(candidates.select("*", no_floor), shards))
    home = F.pmod(F.col("block"), F.lit(shards))
    first = cut_lineage(_search(trees, _packed(queries.select("*", no_floor), groups).withColumn("shard", home), k))
    # What a query must reach elsewhere: its k-th score at home.
    floors = first.groupBy("query_id").agg(F.min("score").alias("_score"), F.count("*").alias("_found"))
    informed = queries.join(floors.where(F.col("_found") >= k), queries.vec_id == floors.query_id, "left").select(
        "vec_id", "vector", "size", F.coalesce(F.col("_score").cast("double"), F.lit(float("-inf"))).alias("floor")
    )
    elsewhere = (
        _packed(informed, groups)
        .withColumn("shard", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))))
        .where(F.col("shard") != home)
    )
    found = first.union(_search(trees, elsewhere, k)) if shards > 1 else first
    best = F.slice(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("below"), "vec_id"))), 1, k)
    return (
        found.groupBy("query_id")
        .agg(best.alias("best"))
        .select("query_id", F.posexplode("best"))
        .select("query_id", (F.col("pos") + 1).alias("rank"), "col.vec_id", (-F.col("col.below")).alias("score"))
    )
