"""The join against comparing all pairs, and component labels against union-find."""

from __future__ import annotations

import math
import random
from itertools import combinations, product

import pytest

from runway.llm.components import connected_components
from runway.llm.shingle_join import join_similar, keep_one_of_each, with_partner_bands
from tests.llm.texts import ODD_TEXTS, made_up_words, words_of


def smallest_reachable(nodes, links):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            root[n] = root[root[n]]
            n = root[n]
        return n

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def test_components_of_chains_stars_and_rings(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, n) for n in range(101, 130)] + [(200, 201), (201, 202), (202, 200)]
    links += [(7, 7), (300, 301), (301, 300)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    want = smallest_reachable({n for pair in links for n in pair}, links)
    assert got == {n: r for n, r in want.items() if n != r}
    assert connected_components(spark.createDataFrame([], "a long, b long")).collect() == []


def near_copies(groups: int, copies: int, seed: int = 2) -> list[str]:
    """Groups of texts that differ from a shared one in a few words; the shared one itself may be missing."""
    draw, texts = random.Random(seed), []
    for g in range(groups):
        base = made_up_words(draw.randrange(30, 120), seed=seed + g)
        for c in range(copies):
            words = list(base)
            for _ in range(draw.randrange(0 if g % 2 else 1, 4)):
                words[draw.randrange(len(words))] = f"new{draw.randrange(9)}"
            texts.append(" ".join(words))
    return texts


@pytest.mark.parametrize(("width", "percent"), [(4, 85), (5, 80)])
def test_join_finds_every_link(spark, width, percent):
    texts = [*ODD_TEXTS, *near_copies(12, 12), *near_copies(3, 2), "shared passage of many words " * 3]
    docs = spark.createDataFrame([(i * 3, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, size string")
    sets = {}
    for i, text in enumerate(texts):
        words = ["".join(c.lower() if c.isascii() else c for c in w) for w in words_of(text)]
        sets[i * 3] = {tuple(words[k : k + width]) for k in range(max(1, len(words) - width + 1))} if words else set()
    links = [
        (a, b) for a, b in combinations(sets, 2)
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    ]
    want = smallest_reachable(sets, links)
    got = join_similar(docs, width, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {d: (len(s), want[d]) for d, s in sets.items()}
    kept = keep_one_of_each(docs, width, percent)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(d for d in sets if want[d] == d)


def test_late_positions_skip_blocks_of_larger_sets(spark):
    percent, sizes = 80, range(1, 121)
    entries = [(size, place) for size in sizes for place in range(size - -(-size * percent // 100) + 1)]
    rows = with_partner_bands(spark.createDataFrame(entries, "size long, place long"), percent).collect()
    met = {}
    for r in rows:
        met.setdefault((r.size, r.place), set()).add(r.band)
    band = {size: int(2 * math.log(size) / -math.log(percent / 100)) for size in sizes}
    for (size, place), other in product(entries, sizes):
        # The shared shingle is the other set's rarest.
        most = min(size - place, other)
        if 100 * most >= percent * (size + other - most):
            assert band[other] in met[size, place]
    assert max(met[100, 0]) > max(met[100, 10]) > max(met[100, 20])


def test_repeated_rows_and_missing_ids(spark):
    rows = [(4, "a b c d e"), (4, "a b c d e"), (None, "a b c d e"), (None, "something else entirely here"), (9, "a b c d e")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(map(tuple, join_similar(docs).collect()), key=repr)
    assert got == sorted([(4, 2, 4), (4, 2, 4), (None, 2, 4), (9, 2, 4), (None, 1, None)], key=repr)
    assert sorted(map(repr, (r.doc_id for r in keep_one_of_each(docs).collect()))) == ["4", "None", "None"]
    assert join_similar(docs.limit(0)).collect() == []


def test_different_texts_under_one_id_are_judged_apart(spark):
    rows = [(1, "a b c d e"), (5, "a b c d e"), (5, "v w x y z"), (9, "v w x y z"), (7, "k l m n o"), (7, "K L M N O")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [(r.doc_id, r.text.lower()) for r in keep_one_of_each(docs).collect()]
    assert sorted(kept) == [(1, "a b c d e"), (5, "v w x y z"), (7, "k l m n o")]
