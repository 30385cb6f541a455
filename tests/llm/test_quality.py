"""Counts against plain Python, adaptive limits, and the additive model on held-out rows."""

from __future__ import annotations

import collections
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from runway.llm.quality_model import fit_model, score_quality
from runway.llm.quality_rules import group_limits, judge_documents, keep_good_documents, text_counts
from tests.llm.texts import ODD_TEXTS, made_up_words, words_of

SCHEMA = "doc_id long, text string, lang string, source string, n_words string"


def plain_counts(text: str | None) -> tuple[int, ...]:
    words, seen, repeated_lines = words_of(text), set(), 0
    for line in (text or "").split("\n"):
        if words_of(line):
            repeated_lines += line in seen
            seen.add(line)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = collections.Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(5)}
    symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return len(words), sum(map(len, words)), symbols, repeated_lines, len(covered)


def corpus(n: int) -> list[tuple]:
    """Clean texts in two sources; one in ten is laced with symbols. Source "code" uses symbols everywhere."""
    draw, rows = random.Random(1), []
    for i in range(n):
        words = made_up_words(draw.randrange(30, 90), seed=i)
        poor = i % 10 == 0
        source = "code" if i % 3 == 0 else "web"
        if poor or source == "code":
            words = [w + ("&&&&" if poor else "$") for w in words]
        rows.append((i, " ".join(words), "en", source, "x"))
    return rows


def test_counts_of_odd_texts(spark):
    texts = [*ODD_TEXTS, "a b c d e a b c d e f", "p q p q p q p q p q"]
    rows = judge_documents(spark.createDataFrame([(i, t, None, None, "x") for i, t in enumerate(texts)], SCHEMA)).collect()
    assert len(rows) == len(texts)
    for r in rows:
        counts = plain_counts(texts[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == counts
        assert r.base_failed == (counts[0] < 10 or 100 * counts[4] > 20 * counts[0])
        assert not (r.base_failed and r.kept)


def test_limits_follow_the_source(spark):
    docs = spark.createDataFrame(corpus(900), SCHEMA)
    kept = {r.doc_id for r in judge_documents(docs).where("kept").collect()}
    assert kept == {i for i in range(900) if i % 10}
    stage = keep_good_documents(docs)
    assert stage.columns == docs.columns and {r.doc_id for r in stage.collect()} == kept
    assert keep_good_documents(docs.limit(0)).collect() == []


@pytest.mark.parametrize(("n_poor", "n_copies"), [(130, 0), (20, 400)])
def test_many_poor_pages_do_not_widen_the_limits(spark, n_poor, n_copies):
    # Made up for the test: poor pages have symbols in every word; the copies differ in one word.
    texts = [" ".join(made_up_words(60, seed=i)) for i in range(300)]
    poor = [[w + "&&&&" for w in made_up_words(60, seed=1000 + i)] for i in range(n_poor)]
    copies = [[*poor[0][: i % 60], f"&&&&{i}", *poor[0][i % 60 + 1 :]] for i in range(n_copies)]
    texts += [" ".join(words) for words in poor + copies]
    docs = spark.createDataFrame([(i, t, "en", "web", "x") for i, t in enumerate(texts)], SCHEMA)
    assert {r.doc_id for r in judge_documents(docs).where("kept").collect()} == set(range(300))


def test_widths_follow_the_data(spark):
    # Made up for the test: word lengths vary little in one source and much in the other.
    def text(i: int, source: str) -> str:
        extra = i % 5 if source == "even" else 8 * (i % 5)
        return " ".join([f"w{i}x{k}".ljust(8, "y") for k in range(40)] + ["z" * 8 + "y" * extra] * 4)

    rows = [(i, text(i, source), "en", source, "x") for source in ("even", "mixed") for i in range(200)]
    counted = spark.createDataFrame(rows, SCHEMA).select(
        F.col("lang").alias("_lang"), F.col("source").alias("_source"), text_counts(F.col("text")).alias("_counts")
    )
    widths = {
        r._limit_source: r._limits.word_length.high - r._limits.word_length.low for r in group_limits(counted).collect()
    }
    lengths = {s: [(len(t.replace(" ", "")) + 50) / 54 for _, t, _, source, _ in rows if source == s] for s in widths}
    spreads = {}
    for source, values in lengths.items():
        low, middle, high = np.quantile(values, [0.25, 0.5, 0.75], method="inverted_cdf")
        spreads[source] = 2 * min(middle - low, high - middle)
    usual = np.mean(list(spreads.values()))
    assert widths == {s: pytest.approx(24 * max(spread, usual), rel=0.01) for s, spread in spreads.items()}
    assert widths["mixed"] > 1.5 * widths["even"]


def test_additive_model_learns_an_interaction():
    x = np.random.default_rng(0).random((4000, 3))
    y = ((x[:, 0] > 0.5) != (x[:, 1] > 0.5)).astype(float)
    model = fit_model(x[:3000], y[:3000])
    assert (0, 1) in model.pair_tables
    assert np.mean((model.score(x[3000:]) > 0.5) == y[3000:]) > 0.95


def test_quality_scores_on_held_out_rows(spark):
    rows = corpus(600) + [(1000 + i, t, None, None, "x") for i, t in enumerate(ODD_TEXTS)]
    docs = spark.createDataFrame(rows, SCHEMA)
    labels = spark.createDataFrame([(i, int(i % 10 > 0)) for i in range(600)] + [(1000, None)], "doc_id long, quality int")
    scores = score_quality(docs, labels, F.col("doc_id") % 7 == 0).collect()
    assert len(scores) == len(rows) and all(0 <= r.score <= 1 for r in scores)
    held_out = [r for r in scores if r.held_out and r.doc_id < 600]
    assert np.mean([r.predicted == (r.doc_id % 10 > 0) for r in held_out]) > 0.95
    unlearned = score_quality(docs, labels.limit(0), F.lit(False)).collect()
    assert {r.score for r in unlearned} == {0.5}
    assert score_quality(docs.limit(0), labels, F.lit(False)).collect() == []


@pytest.mark.parametrize("labels", [[0] * 50, [1] * 50])
def test_one_label_only(labels):
    model = fit_model(np.arange(50.0)[:, None] * [1, 2], np.array(labels, float))
    assert np.all((model.score(np.array([[3.0, 6.0]])) > 0.5) == bool(labels[0]))
