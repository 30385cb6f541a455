"""Score texts by a Katz backoff model of word sequences counted over the whole corpus.

Counts of seen sequences are discounted by Good-Turing estimates. What that
frees in a context goes to the words not seen there, in proportion to their
probability one order lower, with a weight that makes each context's
probabilities add up to one. Neither counts nor weights are ever in one place:
they are stored in tables partitioned by key range, and each block of
documents gets just the ones it needs.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runway.llm.key_totals import (
    REQUESTS, SPREAD_TO, pack_keys, range_bits, range_edges, read_totals, request, text_blocks, totals_of, unpack_keys,
)
from runway.llm.words import window_codes, word_codes
from runway.workspace import cut_lineage

START, END = np.uint64(0x5851F42D4C957F2D), np.uint64(0x14057B7EF767814F)
LARGEST_DISCOUNTED = SPREAD_TO - 1

# Larger counts are taken as they are but for this part of one occurrence, so
# that every context leaves something for unseen words.
LARGE_COUNT_DISCOUNT = 0.001

SCORES = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"


@dataclass
class OrderStats:
    """What one order's counts look like over the whole corpus."""

    kinds: int = 0
    tokens: int = 0
    freed: np.ndarray | None = None
    freed_total: float = 0.0

    @classmethod
    def from_spread(cls, spread: list[int]) -> OrderStats:
        """``freed[r]``: occurrences that a sequence counted r times gives up (index 0 unused)."""
        n, kinds, tokens = [0, *spread[:SPREAD_TO]], spread[-2], spread[-1]
        freed = np.zeros(LARGEST_DISCOUNTED + 1)
        last = SPREAD_TO * n[SPREAD_TO] / n[1] if n[1] else 1.0
        for r in range(1, LARGEST_DISCOUNTED + 1):
            kept = 0.0
            if last < 1 and n[r]:
                kept = ((r + 1) * n[r + 1] / (r * n[r]) - last) / (1 - last)
            # Small or odd corpora can give no usable estimate; half an occurrence is freed then.
            freed[r] = r * (1 - kept) if 0 < kept < 1 else 0.5
        large = kinds - sum(n[1 : LARGEST_DISCOUNTED + 1])
        total = sum(freed[r] * n[r] for r in range(1, LARGEST_DISCOUNTED + 1)) + large * LARGE_COUNT_DISCOUNT
        return cls(kinds, tokens, freed, float(total))

    def freed_by(self, counts: np.ndarray) -> np.ndarray:
        small = self.freed[np.minimum(counts, LARGEST_DISCOUNTED)]
        return np.where(counts > LARGEST_DISCOUNTED, LARGE_COUNT_DISCOUNT, small)


class Block:
    """The word sequences of one block of documents, up to ``order`` words long."""

    def __init__(self, rows: pa.Table, order: int):
        codes, starts = word_codes(rows["text"], lower=True)
        lengths = np.diff(starts)
        # Every text gets order - 1 start marks before it and one end mark after it.
        self.lengths = lengths + 1
        self.places = np.arange(self.lengths.sum()) + np.repeat(np.arange(1, len(lengths) + 1) * (order - 1), self.lengths)
        self.marks = np.full(len(self.places) + len(lengths) * (order - 1), START)
        self.marks[self.places] = np.insert(codes, starts[1:], END)
        self.learned = np.repeat(rows["learn"].to_numpy().astype(bool), self.lengths)

    def sequences(self, length: int, back: int = 0) -> np.ndarray:
        """For each token, the code of the ``length`` words that end ``back`` words before it or at it."""
        return window_codes(self.marks, length)[self.places - back - length + 1]

    def per_text(self, values: np.ndarray) -> np.ndarray:
        starts = np.cumsum(self.lengths) - self.lengths
        return np.add.reduceat(values, starts)


@dataclass
class Counted:
    """Corpus counts of a block's sequences of one length."""

    counts: np.ndarray  # per token, of the sequence that ends there
    awaited: np.ndarray  # per token, whether a text that is not learned from has that sequence too
    own: np.ndarray  # one token for each distinct sequence that this block stands for


def _counts(block: Block, answers: pa.Table, length: int, bits: int) -> Counted:
    keys, first, places = np.unique(block.sequences(length), return_index=True, return_inverse=True)
    totals, stands, marked = read_totals(answers, keys, bits, length)
    return Counted(totals[places], marked[places], first[stands])


def _before(block: Block, values: np.ndarray, at_start: int | bool) -> np.ndarray:
    """For each token the value of the one before it, and ``at_start`` for the first of each text.

    Turns what is known of the sequence ending at a token into what is known
    of the next token's context. Further start marks in front change nothing.
    """
    before = np.roll(values, 1)
    before[np.cumsum(block.lengths) - block.lengths] = at_start
    return before


def _packed_rows(block: int, keys: np.ndarray, length: int, bits: int, *values: np.ndarray) -> pa.Table:
    """Contexts (distinct and ascending) by key range, with what the block gives to their weights, or nothing to ask for them."""
    ranges, edges = range_edges(keys, bits)
    columns = [pa.array([pack_keys(keys[a:b], bits) for a, b in zip(edges, edges[1:])], pa.binary())]
    columns += [pa.array([c[a:b].tobytes() for a, b in zip(edges, edges[1:])], pa.binary()) for c in values]
    columns += [pa.nulls(len(ranges), pa.binary())] * (3 - len(columns))
    numbers = [pa.array([block] * len(ranges), pa.int64()), pa.array(ranges + (length << bits), pa.int32())]
    return pa.table(numbers + columns, ["_block", "_part", "keys", "freed", "seen"])


def _weights(rows: pa.Table) -> pa.Table:
    """For each asked context, the log of its freed occurrences over the lower-order share of its unseen words."""
    given = rows.filter(pc.is_valid(rows["freed"]))
    asked = rows.filter(pc.is_null(rows["freed"]))
    parts = [np.zeros(0, np.uint64), *map(unpack_keys, given["keys"].to_pylist())]
    keys, places = np.unique(np.concatenate(parts), return_inverse=True)
    freed = np.bincount(places, np.frombuffer(b"".join(given["freed"].to_pylist()), "<f4"), len(keys))
    seen = np.bincount(places, np.frombuffer(b"".join(given["seen"].to_pylist()), "<f4"), len(keys))
    weight = np.log10(freed) - np.log10(np.maximum(1 - seen, 1e-12))
    answers = [weight[np.searchsorted(keys, unpack_keys(k))].astype("<f8").tobytes() for k in asked["keys"].to_pylist()]
    return pa.table({"_block": asked["_block"], "_part": asked["_part"], "weights": pa.array(answers, pa.binary())})


class Scorer:
    """Evaluates the model on a block, one order after another."""

    def __init__(self, order: int, bits: int, stats: list[OrderStats], texts: int):
        self.order, self.bits, self.stats, self.texts = order, bits, stats, texts

    def run(self, block: Block, answers: pa.Table, upto: int) -> tuple[np.ndarray, dict]:
        """Log10 probability of each token by sequences of up to ``upto`` words.

        The second result holds, for the next order, what the block gives to
        and asks of that order's context weights. Only texts that are not
        learned from have unseen sequences, so only their contexts need weights.
        """
        one = self.stats[1]
        found = _counts(block, answers, 1, self.bits)
        counts = found.counts
        kept = np.where(counts > 0, counts - one.freed_by(counts), one.freed_total)
        log_p = np.log10(kept / one.tokens) if one.tokens else np.zeros(len(counts))
        for length in range(2, upto + 2):
            if length > self.order:
                return log_p, {}
            context = _before(block, counts, self.texts)
            awaited = _before(block, found.awaited, True)
            found = _counts(block, answers, length, self.bits)
            counts = found.counts
            stats = self.stats[length]
            contexts = block.sequences(length - 1, back=1)
            unseen = (counts == 0) & (context > 0)
            asked = np.unique(contexts[unseen])
            if length == upto + 1:
                own = found.own[awaited[found.own]]
                keys, places = np.unique(contexts[own], return_inverse=True)
                return log_p, {
                    "keys": keys,
                    "freed": np.bincount(places, stats.freed_by(counts[own]), len(keys)),
                    "seen": np.bincount(places, 10 ** log_p[own], len(keys)),
                    "asked": asked,
                }
            weights = self._read_weights(answers, asked, length)
            lower = log_p
            log_p = log_p.copy()
            seen = counts > 0
            log_p[seen] = np.log10((counts[seen] - stats.freed_by(counts[seen])) / context[seen])
            log_p[unseen] = (
                lower[unseen] + weights[np.searchsorted(asked, contexts[unseen])] - np.log10(context[unseen])
            )
        return log_p, {}

    def _read_weights(self, answers: pa.Table, asked: np.ndarray, length: int) -> np.ndarray:
        wanted = (range_edges(asked, self.bits)[0] + (length << self.bits)).tolist()
        found = {r["_part"]: r["weights"] for r in answers.select(["_part", "weights"]).to_pylist() if r["weights"] is not None}
        return np.frombuffer(b"".join(found[part] for part in wanted), "<f8")


def score_texts(docs: DataFrame, held_out: Column, order: int = 3) -> DataFrame:
    """Log10 probability of every text under a model learned from those not held out.

    Tokens are the words, A-Z lower-cased, and one end per text. Returns
    doc_id, held_out, n_tokens, n_known (tokens seen in training), train_tokens,
    base_score (the same texts under add-one smoothed word frequencies) and
    score. All unknown words are one outcome. Null and empty texts consist of
    the end alone; repeated rows are counted and scored each; with nothing to
    learn from, every score is 0.
    """
    bits = range_bits(docs)
    blocks = text_blocks(
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", (~F.coalesce(held_out, F.lit(False))).alias("learn"))
    )

    def ask(rows: pa.Table) -> pa.Table:
        block, number = Block(rows, order), rows["_block"][0].as_py()
        tables = []
        for length in range(1, order + 1):
            keys, places = np.unique(block.sequences(length), return_inverse=True)
            learned = np.bincount(places, block.learned, len(keys))
            awaited = np.bincount(places, ~block.learned, len(keys)) > 0
            tables.append(request(number, keys, learned, bits, length, awaited))
        return pa.concat_tables(tables)

    counts = cut_lineage(totals_of(blocks.groupBy("_block").applyInArrow(ask, REQUESTS)))
    spreads = (
        counts.where("spread is not null")
        .select(F.shiftright("_part", bits).alias("length"), F.posexplode("spread"))
        .groupBy("length", "pos").agg(F.sum("col").alias("n")).collect()
    )
    stats = [OrderStats.from_spread([0] * (SPREAD_TO + 2)) for _ in range(order + 1)]
    for length in range(1, order + 1):
        found = {r.pos: r.n for r in spreads if r.length == length}
        stats[length] = OrderStats.from_spread([found.get(i, 0) for i in range(SPREAD_TO + 2)])
    texts = blocks.where("learn").count()
    scorer = Scorer(order, bits, stats, texts)
    answers = counts.select("_block", "_part", "totals", F.lit(None).cast("binary").alias("weights"))

    def giver(length: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
        def give(rows: pa.Table, known: pa.Table) -> pa.Table:
            number, (_, share) = rows["_block"][0].as_py(), scorer.run(Block(rows, order), known, length - 1)
            freed, seen = (share[name].astype("<f4") for name in ("freed", "seen"))
            given = _packed_rows(number, share["keys"], length, bits, freed, seen)
            return pa.concat_tables([given, _packed_rows(number, share["asked"], length, bits)])

        return give

    for length in range(2, order + 1):
        shares = blocks.groupBy("_block").cogroup(answers.groupBy("_block")).applyInArrow(
            giver(length), "_block long, _part int, keys binary, freed binary, seen binary"
        )
        weights = cut_lineage(shares.groupBy("_part").applyInArrow(_weights, "_block long, _part int, weights binary"))
        answers = answers.unionByName(weights, allowMissingColumns=True)

    def score(rows: pa.Table, known: pa.Table) -> pa.Table:
        block = Block(rows, order)
        log_p, _ = scorer.run(block, known, order)
        seen = _counts(block, known, 1, bits).counts
        one = stats[1]
        base = np.log10((seen + 1) / (one.tokens + one.kinds + 1))
        return pa.table(
            {
                "doc_id": rows["doc_id"],
                "held_out": pc.invert(rows["learn"]),
                "n_tokens": pa.array(block.lengths, pa.int64()),
                "n_known": pa.array(block.per_text((seen > 0).astype(np.int64))),
                "train_tokens": pa.array([one.tokens] * len(rows), pa.int64()),
                "base_score": pa.array(block.per_text(base)),
                "score": pa.array(block.per_text(log_p)),
            }
        )

    return blocks.groupBy("_block").cogroup(answers.groupBy("_block")).applyInArrow(score, SCORES)
