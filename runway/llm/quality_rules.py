"""Quality rules whose limits follow the documents' own language and source.

Three measures of every text are summarised by quantile sketches per language
and source. Sketches merge, so partial ones are built where the rows are, and
those of a language and of the whole corpus steady the groups with few texts.
A document is rejected if a measure lies far from what is usual in its group:
what is normal for one source need not be normal for another. How far is too
far follows from the sketches alone. Poor pages come in numbers, often as
copies of each other, so copies weigh as one text and the spread is taken from
the side of the median that poor pages leave alone.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runway.llm.words import (
    STEP, hash_strings, scramble, split_words, text_of, text_slices, window_codes, windows_within,
)
from runway.workspace import cut_lineage

SYMBOLS = "[#*$%&|<>]"
REPEAT_WIDTH = 5
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

# Measure: whether unusually low values are suspicious too.
MEASURES: dict[str, bool] = {"symbols_per_word": False, "dup_line_share": False, "word_length": True}


def _sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0], np.cumsum(values, dtype=np.int64)])[starts])


def _repeated_words(codes: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per text, the words that lie in a window found at least twice in that text, and its sample.

    The sample is the text's window with the smallest hash (0 without
    windows), which copies and most near copies have in common.
    """
    texts = text_of(starts)
    places = np.flatnonzero(windows_within(starts, REPEAT_WIDTH))
    windows = window_codes(codes, REPEAT_WIDTH)[places]
    samples = np.zeros(len(starts) - 1, np.uint64)
    if len(places):
        filled, first = np.unique(texts[places], return_index=True)
        samples[filled] = np.minimum.reduceat(scramble(windows), first)
    own = scramble(windows + texts[places].astype(np.uint64) * STEP)
    order = np.argsort(own)
    same = own[order][1:] == own[order][:-1]
    twice = np.zeros(len(own), bool)
    twice[order[1:]] |= same
    twice[order[:-1]] |= same
    edges = np.zeros(len(codes) + REPEAT_WIDTH + 1, np.int64)
    edges[places[twice]] += 1
    edges[places[twice] + REPEAT_WIDTH] -= 1
    return _sums(np.cumsum(edges)[: len(codes)] > 0, starts), samples.view(np.int64)


def _repeated_lines(texts: pa.Array) -> np.ndarray:
    """Per text, the lines holding a word that equal an earlier line."""
    lists = pc.split_pattern(texts, "\n")
    lines = lists.flatten()
    offsets = lists.offsets.to_numpy().astype(np.int64)
    owner = text_of(offsets - offsets[0])
    filled = np.flatnonzero(
        pc.match_substring_regex(lines, r"[^\x20\x09-\x0D]").to_numpy(zero_copy_only=False)
    )
    own = scramble(hash_strings(lines.take(pa.array(filled))) + owner[filled].astype(np.uint64) * STEP)
    first = np.unique(own, return_index=True)[1]
    count = np.bincount(owner[filled], minlength=len(texts))
    return count - np.bincount(owner[filled][first], minlength=len(texts))


def count_text(texts: pa.Array) -> dict[str, np.ndarray]:
    """The counts named in ``COUNTS`` and the sample of each text; null texts count as empty."""
    texts = pc.fill_null(texts, "")
    words, starts = split_words(texts)
    repeated, samples = _repeated_words(hash_strings(words), starts)
    return {
        "n_words": np.diff(starts),
        "word_chars": _sums(pc.utf8_length(words).to_numpy(zero_copy_only=False), starts),
        "n_symbols": pc.count_substring_regex(texts, SYMBOLS).to_numpy(zero_copy_only=False).astype(np.int64),
        "n_dup_lines": _repeated_lines(texts),
        "n_repeat_words": repeated,
        "sample": samples,
    }


def _count_batch(texts: pa.Array) -> pa.Array:
    fields, parts = [*COUNTS, "sample"], []
    for piece in text_slices(pa.record_batch({"text": texts}), "text"):
        counts = count_text(piece.column("text"))
        parts.append(pa.StructArray.from_arrays([pa.array(counts[c], pa.int64()) for c in fields], fields))
    return pa.concat_arrays(parts) if parts else pa.array([], pa.struct([(c, pa.int64()) for c in fields]))


def text_counts(text: Column) -> Column:
    """The counts and the sample of a text column as one struct.

    Declared non-deterministic so that the optimizer never copies the call
    into each expression that reads one of the counts.
    """
    return F.arrow_udf(_count_batch, ", ".join(f"{c} long" for c in [*COUNTS, "sample"])).asNondeterministic()(text)


def _measures(counts: str, doubt: int) -> dict[str, Column]:
    """The measures of a text if it had ``doubt`` more symbols and repeated lines (fewer, if negative).

    A text without symbols shows only that its source has fewer than one in so
    many words. The sketches therefore take one more than was found, and the
    verdict one less: a single symbol condemns no text, however short.
    """

    def doubted(count: str) -> Column:
        return F.greatest(F.col(f"{counts}.{count}") + doubt, F.lit(0))

    # Ten words of five letters are added, so that few words weigh little.
    words = F.col(f"{counts}.n_words") + 10
    return {
        "symbols_per_word": doubted("n_symbols") / words,
        "dup_line_share": doubted("n_dup_lines") / F.sqrt(words),
        "word_length": (F.col(f"{counts}.word_chars") + 50) / words,
    }


def base_failed(counts: str) -> Column:
    """Too few words, or more than a fifth of them in repeated windows."""
    words, repeated = F.col(f"{counts}.n_words"), F.col(f"{counts}.n_repeat_words")
    return (words < 10) | (100 * repeated > 20 * words)


def group_limits(counted: DataFrame, reach: float = 12.0, steadying: int = 30) -> DataFrame:
    """Lowest and highest accepted value of each measure per language and source.

    ``counted`` has _lang, _source and _counts. Documents failing the base
    rules are left out of the sketches, and those of a group with the same
    sample count as one text. Limits lie ``reach`` times the spread from the
    middle. The spread is twice the distance from the median to the nearer
    quartile, as poor pages pull the other one away once they are a quarter of
    the texts, and at least the average spread of all groups. The middle is
    the group's median, averaged with its language's as if that were
    ``steadying`` more texts, and the language's with the corpus's likewise.
    """
    measured = (
        counted.where(~base_failed("_counts"))
        .groupBy("_lang", "_source", F.col("_counts.sample").alias("_sample"))
        .agg(*[F.min(m).alias(name) for name, m in _measures("_counts", doubt=1).items()])
    )
    groups = cut_lineage(
        measured.groupBy("_lang", "_source").agg(
            F.count("*").alias("_rows"),
            *[F.kll_sketch_agg_double(name).alias(name) for name in MEASURES],
        )
    )
    merged = [F.sum("_rows").alias("_rows"), *[F.kll_merge_agg_double(name).alias(name) for name in MEASURES]]

    def summary(sketches: DataFrame, level: str) -> DataFrame:
        """Median and spread of each measure, and the number of texts."""
        columns = [F.col("_rows").alias(f"{level}_rows")]
        for name in MEASURES:
            low, middle, high = (
                F.when(F.col("_rows") > 0, F.kll_sketch_get_quantile_double(name, F.lit(q))) for q in (0.25, 0.5, 0.75)
            )
            columns += [middle.alias(f"{level}_{name}"), (2 * F.least(middle - low, high - middle)).alias(f"{level}_{name}_spread")]
        keys = [c for c in ("_lang", "_source") if c in sketches.columns]
        return sketches.select(*[F.col(c).alias(f"{level}{c}") for c in keys], *columns)

    own = summary(groups, "own")
    languages = summary(groups.groupBy("_lang").agg(*merged), "language")
    corpus = summary(groups.agg(*merged), "corpus")
    usual = own.agg(
        *[(F.sum(F.col(f"own_{m}_spread") * F.col("own_rows")) / F.sum("own_rows")).alias(f"usual_{m}") for m in MEASURES]
    )
    joined = (
        counted.select("_lang", "_source").distinct()
        .join(own, F.col("_lang").eqNullSafe(F.col("own_lang")) & F.col("_source").eqNullSafe(F.col("own_source")), "left")
        .join(languages, F.col("_lang").eqNullSafe(F.col("language_lang")), "left")
        .join(F.broadcast(corpus), F.lit(True), "left")
        .join(F.broadcast(usual), F.lit(True), "left")
    )

    def steadied(level: str, name: str, wider: Column) -> Column:
        rows = F.col(f"{level}_rows")
        return F.coalesce((F.col(f"{level}_{name}") * rows + wider * steadying) / (rows + steadying), wider)

    limits = []
    for name, both_sides in MEASURES.items():
        middle = steadied("own", name, steadied("language", name, F.col(f"corpus_{name}")))
        # Rounding must not reject texts that are all alike.
        width = reach * F.greatest(f"own_{name}_spread", f"usual_{name}") + 1e-9
        low = middle - width if both_sides else F.lit(0.0)
        limits.append(F.struct(low.alias("low"), (middle + width).alias("high")).alias(name))
    return joined.select(
        F.col("_lang").alias("_limit_lang"), F.col("_source").alias("_limit_source"), F.struct(*limits).alias("_limits")
    )


def _with_counts(docs: DataFrame) -> DataFrame:
    return docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row"),
        F.col("lang").cast("string").alias("_lang"),
        F.col("source").cast("string").alias("_source"),
        text_counts(F.col("text")).alias("_counts"),
    )


def _with_verdict(counted: DataFrame, limits: DataFrame) -> DataFrame:
    """Add _kept. The limits are few rows in a written table, so their size is known to the planner."""
    matched = counted.join(
        limits,
        F.col("_lang").eqNullSafe(F.col("_limit_lang")) & F.col("_source").eqNullSafe(F.col("_limit_source")),
        "left",
    )
    within = F.lit(True)
    for name, value in _measures("_counts", doubt=-1).items():
        inside = value.between(F.col(f"_limits.{name}.low"), F.col(f"_limits.{name}.high"))
        within = within & F.coalesce(inside, F.lit(True))
    return matched.withColumn("_kept", ~base_failed("_counts") & within)


def judge_documents(docs: DataFrame) -> DataFrame:
    """Counts and verdict of every document.

    Returns doc_id, the counts, base_failed and kept. A null or empty text
    has no words and fails; null languages and sources are groups of their
    own; repeated rows are judged alike; an empty table gives an empty result.
    """
    counted = cut_lineage(
        _with_counts(docs.select("doc_id", "text", "lang", "source")).withColumn("doc_id", F.col("_row.doc_id")).drop("_row")
    )
    judged = _with_verdict(counted, cut_lineage(group_limits(counted)))
    return judged.select(
        "doc_id", *[F.col(f"_counts.{c}").alias(c) for c in COUNTS],
        base_failed("_counts").alias("base_failed"), F.col("_kept").alias("kept"),
    )


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the rules keep, with their columns unchanged."""
    counted = _with_counts(docs)
    limits = cut_lineage(group_limits(cut_lineage(counted.drop("_row"))))
    return _with_verdict(counted, limits).where("_kept").select("_row.*")
