"""Mix sources to target weights by systematic sampling.

Every source has a target number of words. A document's expected number of
copies is its source's target over its source's size. Within a source the
expected copies are summed up in order of document size, one random offset is
added, and a document is emitted once for every whole number that its step
crosses. So each document gets its expected copies rounded down or up, and the
source as a whole comes within about one document of its target.
"""

from __future__ import annotations

import random
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runway.llm.running_totals import number_rows
from runway.workspace import cut_lineage

WORD = r"[^\x20\x09-\x0D]+"


def source_targets(
    sizes: dict[str | None, int], weights: Sequence[float], max_copies: int
) -> dict[str | None, float]:
    """Words each source should supply; together as many as the sources hold.

    Sources take the weights in turn, by code point and null last. A target
    stops at ``max_copies`` times its source's size; the rest is shared among
    the others by weight until no target is above its limit.
    """
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    total = sum(sizes.values())
    targets: dict[str | None, float] = {}
    open_sources = list(names)
    while open_sources:
        left = total - sum(targets.values())
        share = left / sum(weight[s] for s in open_sources)
        full = [s for s in open_sources if weight[s] * share >= max_copies * sizes[s]]
        if not full:
            return targets | {s: weight[s] * share for s in open_sources}
        targets |= {s: float(max_copies * sizes[s]) for s in full}
        open_sources = [s for s in open_sources if s not in targets]
    return targets


def planned_copies(
    docs: DataFrame, weights: Sequence[float] = (5, 2, 1), max_copies: int = 3, seed: int = 17
) -> DataFrame:
    """How often the mix takes each document.

    Returns doc_id, text_key (hash of the text), source, size (words; 0 for a
    null text), source_size, target and copies. Only one row per source is
    brought to the driver. The same rows and seed give the same copies. A
    document without words adds nothing to its source but is sampled alike;
    an empty table gives an empty result.
    """
    rows = cut_lineage(
        docs.select(
            "doc_id",
            F.xxhash64("text").alias("text_key"),
            F.col("source").cast("string").alias("source"),
            F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        )
    )
    sizes = {r.source: r.size for r in rows.groupBy("source").agg(F.sum("size").alias("size")).collect()}
    targets = source_targets(sizes, weights, max_copies)
    draw = random.Random(seed)
    plan = docs.sparkSession.createDataFrame(
        [
            (s, sizes[s], targets[s], targets[s] / sizes[s] if sizes[s] else 0.0, draw.randrange(1024) / 1024)
            for s in sorted(sizes, key=lambda s: (s is None, s or ""))
        ],
        "mix_source string, source_size long, target double, expected double, offset double",
    )
    numbered = number_rows(rows, "source", ["size", "doc_id", "text_key"], "place")
    step = F.col("expected") * F.col("place") + F.col("offset")
    next_step = F.col("expected") * (F.col("place") + 1) + F.col("offset")
    return numbered.join(F.broadcast(plan), F.col("source").eqNullSafe(F.col("mix_source"))).select(
        "doc_id", "text_key", "source", "size", "source_size", "target",
        (F.floor(next_step) - F.floor(step)).cast("long").alias("copies"),
    )


def mix_sources(
    docs: DataFrame, weights: Sequence[float] = (5, 2, 1), max_copies: int = 3, seed: int = 17
) -> DataFrame:
    """The mixed corpus: each document's row as often as ``planned_copies`` says.

    Columns stay as they are. Rows that repeat both id and text are one
    document whose copies add up.
    """
    plan = (
        planned_copies(docs, weights, max_copies, seed)
        .groupBy(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"))
        .agg(F.sum("copies").alias("_copies"))
        .where("_copies > 0")
    )
    rows = docs.withColumn("_text_key", F.xxhash64("text")).dropDuplicates(["doc_id", "_text_key"])
    matched = rows.join(plan, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_text_key") == F.col("_key")))
    return matched.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select(
        *[F.col(f"`{c}`") for c in docs.columns]
    )
