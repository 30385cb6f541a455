"""The distributed model against one that keeps all counts in dictionaries."""

from __future__ import annotations

import collections
import math
import random
import re

import pytest
from pyspark.sql import functions as F

from runway.llm.ngram_model import LARGE_COUNT_DISCOUNT, LARGEST_DISCOUNTED, OrderStats, score_texts

# Made up for the test: few words, so that contexts repeat, and odd texts.
WORDS = "a b c d e Straße é x.".split()


def made_up_texts(n: int, seed: int = 5) -> list[str | None]:
    draw = random.Random(seed)
    texts: list[str | None] = [" ".join(draw.choices(WORDS, range(1, 9), k=draw.randrange(12))) for _ in range(n)]
    return texts + [None, "", " \n ", "UNSEEN words here", "a b c a b c", "a b c a b c", "w " * 3000]


class PlainModel:
    def __init__(self, texts, order):
        self.order = order
        self.counts = [collections.Counter() for _ in range(order + 1)]
        self.contexts = [collections.Counter() for _ in range(order + 1)]
        for text in texts:
            words = ["<s>"] * (order - 1) + self.tokens(text)
            for i in range(order - 1, len(words)):
                for n in range(1, order + 1):
                    self.counts[n][tuple(words[i - n + 1 : i + 1])] += 1
                    self.contexts[n][tuple(words[i - n + 1 : i])] += 1
        self.stats = [None]
        for n in range(1, order + 1):
            c = collections.Counter(self.counts[n].values())
            spread = [c[r] for r in range(1, 7)] + [len(self.counts[n]), sum(self.counts[n].values())]
            self.stats.append(OrderStats.from_spread(spread))

    @staticmethod
    def tokens(text):
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        return re.findall(r"[^\x20\x09-\x0D]+", lower) + ["</s>"]

    def kept(self, n, count):
        freed = LARGE_COUNT_DISCOUNT if count > LARGEST_DISCOUNTED else self.stats[n].freed[count]
        return count - freed

    def p(self, context, word):
        n = len(context) + 1
        count = self.counts[n][(*context, word)]
        if count:
            return self.kept(n, count) / self.contexts[n][context]
        if n == 1:
            return 1 - sum(self.kept(1, c) for c in self.counts[1].values()) / self.stats[1].tokens
        if not self.contexts[n][context]:
            return self.p(context[1:], word)
        seen = [g[-1] for g in self.counts[n] if g[:-1] == context]
        free = 1 - sum(self.p(context, w) for w in seen)
        return free / (1 - sum(self.p(context[1:], w) for w in seen)) * self.p(context[1:], word)

    def score(self, text):
        words = ["<s>"] * (self.order - 1) + self.tokens(text)
        n = self.order
        return sum(math.log10(self.p(tuple(words[i - n + 1 : i]), words[i])) for i in range(n - 1, len(words)))


@pytest.mark.parametrize("order", [1, 2, 3])
def test_scores_equal_plain_model(spark, order):
    texts = made_up_texts(80)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = score_texts(docs, F.col("doc_id") % 5 == 2, order).collect()
    assert len(rows) == len(texts)
    learned = [t for i, t in enumerate(texts) if i % 5 != 2]
    plain = PlainModel(learned, order)
    n, kinds = plain.stats[1].tokens, len(plain.counts[1])
    for row in rows:
        tokens = plain.tokens(texts[row.doc_id])
        counts = [plain.counts[1][(w,)] for w in tokens]
        assert (row.held_out, row.n_tokens, row.train_tokens) == (row.doc_id % 5 == 2, len(tokens), n)
        assert row.n_known == sum(c > 0 for c in counts)
        assert row.base_score == pytest.approx(sum(math.log10((c + 1) / (n + kinds + 1)) for c in counts))
        assert row.score == pytest.approx(plain.score(texts[row.doc_id]), rel=1e-5)


def test_two_words_of_context_count(spark):
    texts = ["a b c", "x b d"] * 8 + ["a b c", "a b d"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    scores = {r.doc_id: r.score for r in score_texts(docs, F.col("doc_id") >= 16).collect()}
    assert scores[16] > scores[17] + 1


def test_probabilities_add_up_to_one():
    plain = PlainModel(made_up_texts(60), 3)
    words = [w for (w,) in plain.counts[1]] + ["never seen"]
    for context in [("a",), ("<s>", "<s>"), ("a", "b"), ("b", "never seen")]:
        assert sum(plain.p(context, w) for w in words) == pytest.approx(1)


def test_empty_table_and_nothing_to_learn(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert score_texts(docs.limit(0), F.lit(False)).collect() == []
    (row,) = score_texts(docs, F.lit(True)).collect()
    assert (row.n_known, row.train_tokens, row.base_score, row.score) == (0, 0, 0, 0)
