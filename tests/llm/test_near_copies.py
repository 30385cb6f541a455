"""Sketch-based near copies against comparing all pairs of full shingle sets."""

from __future__ import annotations

from itertools import combinations

import pytest
from pyspark.sql import functions as F

from runway.llm import hot_keys
from runway.llm.sketch_dedup import find_near_copies, least_shared
from tests.llm.test_shingle_join import near_copies, smallest_reachable
from tests.llm.texts import ODD_TEXTS, made_up_words, words_of


def shingles(text: str | None, width: int) -> set[tuple[str, ...]]:
    words = ["".join(c.lower() if c.isascii() else c for c in w) for w in words_of(text)]
    return {tuple(words[k : k + width]) for k in range(max(1, len(words) - width + 1))} if words else set()


@pytest.mark.parametrize(("width", "percent"), [(5, 85), (3, 70)])
def test_every_link_is_found(spark, width, percent):
    shared = " ".join(made_up_words(60, 77))
    quoting = [f"{' '.join(made_up_words(90, 500 + i))} {shared}" for i in range(30)]
    long = made_up_words(900, 3)
    edited = [" ".join([*long[:i], "changed", *long[i + 1 :]]) for i in range(0, 900, 90)]
    texts = [*ODD_TEXTS, *near_copies(12, 12), *near_copies(4, 2), *quoting, *edited]
    docs = spark.createDataFrame([(i * 3, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, sketch string")
    sets = {i * 3: shingles(t, width) for i, t in enumerate(texts)}
    links = [
        (a, b) for a, b in combinations(sets, 2)
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    ]
    want = smallest_reachable(sets, links)
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in find_near_copies(docs, width, percent).collect()}
    assert got == {d: (len(s), want[d], want[d] == d) for d, s in sets.items()}


def test_repeated_rows_missing_ids_and_empty_tables(spark):
    rows = [(4, "a b c d e f"), (4, "a b c d e f"), (None, "A b c d e f"), (None, "something else"), (9, "a b c d e f"), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(map(tuple, find_near_copies(docs).collect()), key=repr)
    assert got == sorted(
        [(4, 2, 4, True), (4, 2, 4, True), (None, 2, 4, False), (9, 2, 4, False), (None, 1, None, True), (None, 0, None, True)],
        key=repr,
    )
    assert find_near_copies(docs.limit(0)).collect() == []


def test_fewest_shared_values():
    assert 30 <= least_shared(85) < least_shared(90) < 54
    assert least_shared(100) == 64


def test_join_deals_frequent_keys_over_tasks(spark, monkeypatch):
    monkeypatch.setattr(hot_keys, "SHARES", 10)
    rows = spark.range(1000).select(F.when(F.col("id") < 700, 0).otherwise(F.col("id")).alias("key"), "id")
    table = spark.range(900).select(F.col("id").alias("key"), (F.col("id") * 2).alias("double"))
    joined = hot_keys.join_per_key(rows, table, "key")
    assert joined.columns == ["key", "id", "double"]
    want = [(k, i, 2 * k) for i in range(900) for k in [0 if i < 700 else i]]
    assert sorted(map(tuple, joined.collect())) == want
