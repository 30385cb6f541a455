"""Score text quality by a generalised additive model with pairwise terms.

The model is a sum of lookup tables, one per feature and one per chosen pair
of features. Each table is built up by boosting very small trees in a cycle
over the features, so that no feature takes the credit of another. Scoring a
document means finding its bins and adding their entries; every table can be
read and plotted on its own.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runway.llm.quality_rules import count_text
from runway.llm.words import STEP, hash_strings, scramble, split_words, text_of, text_slices
from runway.workspace import cut_lineage

FEATURES = [
    "log_words", "word_length", "symbols", "upper", "digits", "exclamations", "punctuation",
    "distinct_words", "same_as_before", "repeat_share", "dup_lines", "line_words", "short_words",
]


def text_features(texts: pa.Array) -> np.ndarray:
    """One row of ``FEATURES`` per text, from the whole text alone."""
    texts = pc.fill_null(texts, "")
    counts = count_text(texts)
    words, starts = split_words(texts)
    codes, owner, size = hash_strings(words), text_of(starts), len(texts)

    def per_text(places: np.ndarray) -> np.ndarray:
        return np.bincount(owner[places], minlength=size)

    def matches(pattern: str) -> np.ndarray:
        return pc.count_substring_regex(texts, pattern).to_numpy(zero_copy_only=False).astype(float)

    n = np.maximum(counts["n_words"], 1)
    chars = np.maximum(counts["word_chars"], 1)
    distinct = np.unique(scramble(codes + owner.astype(np.uint64) * STEP), return_index=True)[1]
    again = np.flatnonzero((codes[1:] == codes[:-1]) & (owner[1:] == owner[:-1])) + 1
    short = np.flatnonzero(np.less(pc.utf8_length(words).to_numpy(zero_copy_only=False), 3))
    columns = {
        "log_words": np.log1p(counts["n_words"]),
        "word_length": counts["word_chars"] / n,
        "symbols": counts["n_symbols"] / n,
        "upper": matches(r"\p{Lu}") / chars,
        "digits": matches(r"[0-9]") / chars,
        "exclamations": matches(r"[!?]") / n,
        "punctuation": matches(r"[.,;:]") / n,
        "distinct_words": per_text(distinct) / np.sqrt(n),
        "same_as_before": per_text(again) / n,
        "repeat_share": counts["n_repeat_words"] / n,
        "dup_lines": counts["n_dup_lines"] / np.sqrt(n),
        "line_words": np.log1p(n / (1 + matches("\n"))),
        "short_words": per_text(short) / n,
    }
    return np.column_stack([columns[f] for f in FEATURES]).astype(np.float32)


def _feature_batch(texts: pa.Array) -> pa.Array:
    pieces = [text_features(p.column("text")) for p in text_slices(pa.record_batch({"text": texts}), "text")]
    values = np.concatenate(pieces) if pieces else np.zeros((0, len(FEATURES)), np.float32)
    offsets = np.arange(len(values) + 1, dtype=np.int32) * len(FEATURES)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.ravel()))


@dataclass
class AdditiveModel:
    """Intercept, bin borders per feature, and one table of log-odds per feature and per pair."""

    intercept: float = 0.0
    borders: list[np.ndarray] = field(default_factory=list)
    tables: list[np.ndarray] = field(default_factory=list)
    pair_borders: list[np.ndarray] = field(default_factory=list)
    pair_tables: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        total = np.full(len(x), self.intercept)
        for j, (border, table) in enumerate(zip(self.borders, self.tables)):
            total += table[np.searchsorted(border, x[:, j], side="right")]
        for (i, j), table in self.pair_tables.items():
            total += table[
                np.searchsorted(self.pair_borders[i], x[:, i], side="right"),
                np.searchsorted(self.pair_borders[j], x[:, j], side="right"),
            ]
        return total

    def score(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-self.log_odds(x)))


def _borders(values: np.ndarray, bins: int) -> np.ndarray:
    return np.unique(np.quantile(values, np.arange(1, bins) / bins, method="higher"))


def _best_cut(gradient: np.ndarray, weight: np.ndarray, smooth: float) -> tuple[float, int]:
    """Gain and place of the best cut of a row of bins into two parts."""
    left_g, left_w = np.cumsum(gradient)[:-1], np.cumsum(weight)[:-1]
    all_g, all_w = gradient.sum(), weight.sum()
    if not len(left_g):
        return 0.0, 0
    gain = left_g**2 / (left_w + smooth) + (all_g - left_g) ** 2 / (all_w - left_w + smooth)
    cut = int(np.argmax(gain))
    return float(gain[cut] - all_g**2 / (all_w + smooth)), cut + 1


def _tree(gradient: np.ndarray, weight: np.ndarray, depth: int, smooth: float) -> np.ndarray:
    """Values per bin of a tree of at most ``depth`` levels of cuts."""
    gain, cut = _best_cut(gradient, weight, smooth) if depth else (0.0, 0)
    if gain <= 1e-9:
        return np.full(len(gradient), gradient.sum() / (weight.sum() + smooth))
    return np.concatenate(
        [_tree(gradient[s], weight[s], depth - 1, smooth) for s in (slice(None, cut), slice(cut, None))]
    )


def _pair_tree(gradient: np.ndarray, weight: np.ndarray, smooth: float) -> tuple[float, np.ndarray]:
    """Gain and values of the best tree that cuts one feature and then, on each side, the other."""
    best = (0.0, np.zeros_like(gradient))
    for turned in (False, True):
        g, w = (gradient.T, weight.T) if turned else (gradient, weight)
        for cut in range(1, len(g)):
            gain, parts = 0.0, []
            for side in (slice(None, cut), slice(cut, None)):
                row_g, row_w = g[side].sum(axis=0), w[side].sum(axis=0)
                side_gain, _ = _best_cut(row_g, row_w, smooth)
                gain += side_gain + row_g.sum() ** 2 / (row_w.sum() + smooth)
                parts.append(np.tile(_tree(row_g, row_w, 1, smooth), (len(g[side]), 1)))
            gain -= g.sum() ** 2 / (w.sum() + smooth)
            if gain > best[0] + 1e-12:
                values = np.concatenate(parts)
                best = (gain, values.T if turned else values)
    return best


def fit_model(
    x: np.ndarray, y: np.ndarray, rounds: int = 150, pairs: int = 5, rate: float = 0.15,
    bins: int = 32, pair_bins: int = 8, smooth: float = 5.0,
) -> AdditiveModel:
    """Boost the tables on rows ``x`` with labels ``y`` (0 or 1).

    First the single features take turns, then the pairs that explain most of
    what is left. With no rows every score is 0.5; with one label only, the
    tables stay near flat.
    """
    model = AdditiveModel()
    if not len(x):
        return model
    share = (y.sum() + 1) / (len(y) + 2)
    model.intercept = float(np.log(share / (1 - share)))
    model.borders = [_borders(c, bins) for c in x.T]
    model.tables = [np.zeros(len(b) + 1) for b in model.borders]
    placed = [np.searchsorted(b, c, side="right") for b, c in zip(model.borders, x.T)]
    total = np.full(len(x), model.intercept)

    def slopes() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return y - p, p * (1 - p)

    for _ in range(rounds):
        for place, table in zip(placed, model.tables):
            g, w = slopes()
            step = rate * _tree(
                np.bincount(place, g, len(table)), np.bincount(place, w, len(table)), 2, smooth
            )
            table += step
            total += step[place]

    model.pair_borders = [_borders(c, pair_bins) for c in x.T]
    coarse = [np.searchsorted(b, c, side="right") for b, c in zip(model.pair_borders, x.T)]

    def grid(i: int, j: int, values: np.ndarray) -> np.ndarray:
        shape = len(model.pair_borders[i]) + 1, len(model.pair_borders[j]) + 1
        return np.bincount(coarse[i] * shape[1] + coarse[j], values, shape[0] * shape[1]).reshape(shape)

    g, w = slopes()
    gains = {(i, j): _pair_tree(grid(i, j, g), grid(i, j, w), smooth)[0] for i, j in combinations(range(x.shape[1]), 2)}
    chosen = sorted(gains, key=gains.get, reverse=True)[:pairs]
    model.pair_tables = {(i, j): np.zeros_like(grid(i, j, g)) for i, j in chosen}
    for _ in range(rounds // 5):
        for (i, j), table in model.pair_tables.items():
            g, w = slopes()
            step = rate * _pair_tree(grid(i, j, g), grid(i, j, w), smooth)[1]
            table += step
            total += step[coarse[i], coarse[j]]
    return model


def score_quality(
    docs: DataFrame, labels: DataFrame, held_out: Column, threshold: float = 0.3, max_training_rows: int = 20_000
) -> DataFrame:
    """Quality score of every document.

    Returns doc_id, held_out, score (0 to 1) and predicted (1 from ``threshold``
    on). Learns from labelled documents where ``held_out`` is false: all of
    them, or the ``max_training_rows`` with the smallest hashed ids. Null and
    empty texts are scored like any text without words; documents without a
    label, or with a null one, are scored but not learned from; repeated rows
    get equal scores.
    """
    scored = cut_lineage(docs.select("doc_id", held_out.alias("held_out"), F.arrow_udf(_feature_batch, "array<float>")(F.col("text")).alias("features")))
    known = labels.where("quality in (0, 1)").select(F.col("doc_id").alias("_id"), F.col("quality").alias("_label"))
    labelled = cut_lineage(
        scored.where("not held_out")
        .join(known, F.col("doc_id") == F.col("_id"))
        .select(F.xxhash64("doc_id").alias("_draw"), "doc_id", "features", "_label")
    )
    # Hashes are spread evenly, so those below this share of their range are few more than wanted.
    share = 1.2 * max_training_rows / max(labelled.count(), 1)
    drawn = labelled.where(F.col("_draw") <= -(2.0**63) + share * 2.0**64) if share < 1 else labelled
    training = cut_lineage(drawn.orderBy("_draw", "doc_id", "_label").limit(max_training_rows)).select("features", "_label").toPandas()
    x = np.stack(training["features"]).astype(np.float64) if len(training) else np.zeros((0, len(FEATURES)))
    model = fit_model(x, training["_label"].to_numpy(np.float64))

    @F.pandas_udf("double")
    def score(features: pd.Series) -> pd.Series:
        if not len(features):
            return pd.Series([], dtype="float64")
        return pd.Series(model.score(np.stack(features).astype(np.float64)))

    return scored.select("doc_id", "held_out", score("features").alias("score")).withColumn(
        "predicted", (F.col("score") >= threshold).cast("int")
    )
