"""Cheapest repair of conversations whose turns are missing, repeated, cut off or out of order.

A sound conversation may open with a system turn and then alternates between
user and assistant, ending with the assistant. The repair keeps, reroles or
deletes each turn and inserts empty ones. Its audit lists these edits by their
initials: K, R, D and I. Rows are read in order, and for each role that the
repaired part may end with, only the best audit so far is kept.

Audits share their beginnings: each edit is a node that points to the one
before it. To see which of two equally cheap audits comes first, their first
difference is looked up through hashes of whole beginnings and pointers to
ancestors 1, 2, 4, ... edits back.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

REROLE, DELETE, INSERT, CUT_OFF = 2, 3, 2, 1
WHITE_SPACE = " \t\n\x0b\f\r"
PRIME, BASE = (1 << 61) - 1, 1_000_003

# Role that the repaired part ends with: none yet, system, user or assistant.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
BEFORE = {"s": (NOTHING,), "u": (NOTHING, SYSTEM, ASSISTANT), "a": (USER,)}
AFTER = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
SOUND_PAIRS = {"su", "ua", "au"}

# Edits held per conversation before the ones that all audits share are written out.
HELD_EDITS = 4096


class Edit:
    """The last edit of an audit, linked to the audit before it."""

    __slots__ = ("letter", "parent", "depth", "hash", "ancestors")

    def __init__(self, letter: str, parent: Edit | None):
        self.letter, self.parent = letter, parent
        if parent is None:
            self.depth, self.hash, self.ancestors = 0, 0, ()
            return
        self.depth = parent.depth + 1
        self.hash = (parent.hash * BASE + ord(letter)) % PRIME
        ancestors, level = [parent], 0
        while len(ancestors[level].ancestors) > level:
            ancestors.append(ancestors[level].ancestors[level])
            level += 1
        self.ancestors = tuple(ancestors)

    def at(self, depth: int) -> Edit:
        """The ancestor at ``depth``."""
        node = self
        while node.depth > depth:
            node = node.ancestors[(node.depth - depth).bit_length() - 1]
        return node


def comes_first(a: Edit, b: Edit) -> bool:
    """Whether the audit ending in ``a`` is ASCII-less than the one ending in ``b``."""
    depth = min(a.depth, b.depth)
    x, y = a.at(depth), b.at(depth)
    differ = None
    if x.hash != y.hash:
        for level in reversed(range(len(x.ancestors))):
            if level < len(x.ancestors) and x.ancestors[level].hash != y.ancestors[level].hash:
                x, y = x.ancestors[level], y.ancestors[level]
        differ = x.letter, y.letter
        x, y = x.parent, y.parent
    # Equal hashes may belong to different beginnings, so these are compared up to where they join.
    while x is not y:
        if x.letter != y.letter:
            differ = x.letter, y.letter
        x, y = x.parent, y.parent
    return differ[0] < differ[1] if differ else a.depth < b.depth


def shared_beginning(nodes: list[Edit]) -> Edit:
    """The last edit that all audits have in common."""
    first, *others = nodes
    for other in others:
        depth = min(first.depth, other.depth)
        first, other = first.at(depth), other.at(depth)
        for level in reversed(range(len(first.ancestors))):
            if level < len(first.ancestors) and first.ancestors[level] is not other.ancestors[level]:
                first, other = first.ancestors[level], other.ancestors[level]
        if first is not other:
            first = first.parent
    return first


def letters_between(above: Edit, node: Edit) -> str:
    """The edits after ``above`` up to ``node``."""
    letters = []
    while node is not above:
        letters.append(node.letter)
        node = node.parent
    return "".join(reversed(letters))


class Repair:
    """The best audits of one conversation, row by row.

    ``best`` holds, per role the repaired part may end with, the cost, the last
    edit and the hash of the repaired text.
    """

    def __init__(self, conv_id):
        self.conv_id = conv_id
        self.settled: list[str] = []
        self.best = [(0, Edit("", None), sha256()), None, None, None]
        self.faults = [0, 0, 0, 0]
        self.first_turn = self.last_turn = None
        self.turns = self.illegal = 0
        self.initial = None
        self.room = HELD_EDITS
        self._insert(self.best)

    def _offer(self, best: list, state: int, cost: int, letter: str, before: tuple, ending: int, turn: str | None) -> None:
        """Take an edit into account; ``ending`` is the role before it, ``turn`` what it adds."""
        held = best[state]
        if held is not None and held[0] < cost:
            return
        node = Edit(letter, before[1])
        if held is None or held[0] > cost or comes_first(node, held[1]):
            digest = before[2]
            if turn is not None:
                digest = digest.copy()
                digest.update((turn if ending == NOTHING else "\n" + turn).encode())
            best[state] = cost, node, digest

    def _insert(self, best: list) -> None:
        for ending, state, turn in (
            (NOTHING, USER, "user:"), (SYSTEM, USER, "user:"), (ASSISTANT, USER, "user:"), (USER, ASSISTANT, "assistant:"),
        ):
            if best[ending] is not None:
                self._offer(best, state, best[ending][0] + INSERT, "I", best[ending], ending, turn)

    def read(self, turn: int | None, role: str, text: str, fault: int) -> None:
        """The next row; ``fault`` is 1 if blank, 2 if repeated, 3 if cut off and 0 otherwise."""
        self.faults[fault] += 1
        if turn is not None and turn != self.last_turn:
            self.turns += 1
            self.first_turn = turn if self.first_turn is None else self.first_turn
            self.last_turn = turn
        initial = role[:1]
        if self.initial is not None and self.initial + initial not in SOUND_PAIRS:
            self.illegal += 1
        self.initial = initial

        best: list = [None, None, None, None]
        for ending, before in enumerate(self.best):
            if before is None:
                continue
            self._offer(best, ending, before[0] + DELETE, "D", before, ending, None)
            if fault in (1, 2):
                continue
            cost = before[0] + (CUT_OFF if fault == 3 else 0)
            if ending in BEFORE.get(initial, ()):
                self._offer(best, AFTER[initial], cost, "K", before, ending, f"{role}:{text}")
            state, new_role = (ASSISTANT, "assistant") if ending == USER else (USER, "user")
            self._offer(best, state, cost + REROLE, "R", before, ending, f"{new_role}:{text}")
        self._insert(best)
        self.best = best
        if max(b[1].depth for b in best if b) > self.room:
            self._settle()

    def _settle(self) -> None:
        """Write out the edits that all audits share, and hold only those after them."""
        shared = shared_beginning([b[1] for b in self.best if b])
        top = shared.at(0)
        self.settled.append(letters_between(top, shared))
        moved = {shared: Edit("", None)}

        def move(node: Edit) -> Edit:
            path = []
            while node not in moved:
                path.append(node)
                node = node.parent
            for old in reversed(path):
                moved[old] = Edit(old.letter, moved[old.parent])
            return moved[path[0]] if path else moved[node]

        self.best = [b and (b[0], move(b[1]), b[2]) for b in self.best]
        self.room = HELD_EDITS + 2 * max(b[1].depth for b in self.best if b)

    def result(self) -> tuple:
        ends = [b for b in (self.best[NOTHING], self.best[ASSISTANT]) if b]
        end = min(ends, key=lambda b: b[0])
        if len(ends) == 2 and ends[0][0] == ends[1][0]:
            end = ends[0] if comes_first(ends[0][1], ends[1][1]) else ends[1]
        cost, node, digest = end
        audit = "".join([*self.settled, letters_between(node.at(0), node)])
        gaps = 0 if self.last_turn is None else self.last_turn - self.first_turn + 1 - self.turns
        return self.conv_id, gaps, *self.faults[1:], self.illegal, cost, audit, digest.hexdigest()


def _in_order(turns: DataFrame) -> DataFrame:
    """Each conversation's rows in one partition, in order, with the first fault of each."""
    trimmed = F.rtrim("text", F.lit(WHITE_SPACE))
    copy = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy(F.col("turn").asc_nulls_first()))
    fault = (
        F.when(trimmed == "", 1).when(copy > 1, 2).when(~F.right(trimmed, F.lit(1)).isin(".", "!", "?"), 3).otherwise(0)
    )
    filled = [F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")]
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), *filled).repartition("conv_id")
    return rows.withColumn("fault", fault).sortWithinPartitions(
        "conv_id", F.col("turn").asc_nulls_first(), "role", "text"
    )


def audit_conversations(turns: DataFrame, conv_ids: DataFrame | None = None) -> DataFrame:
    """What is wrong with each conversation, and its cheapest repair.

    ``turns`` has conv_id, turn, role and text. Rows are taken by turn (nulls
    first), then role and text; a null role or text counts as one space. A
    row's first fault counts: blank, duplicate (same role and text as an
    earlier row) or truncated (no full stop, exclamation or question mark at
    the end). Blank and duplicate rows must be deleted.

    Returns per conversation: conv_id; gaps, the turn numbers missing between
    the first and the last; blank, duplicate and truncated rows; illegal
    neighbours (first letters of roles other than su, ua and au); the cost of
    the repair (rerole 2, delete 3, insert 2, and 1 for each truncated row that
    stays); its audit, the ASCII-least of the cheapest; and repaired_sha256,
    the hash of the repaired ``role:text`` lines. With ``conv_ids``, its ids are
    returned too where they have no rows: zeros, an empty audit and the hash of
    an empty text.
    """
    schema = T.StructType([
        turns.schema["conv_id"],
        *[T.StructField(c, T.LongType()) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")],
        T.StructField("audit", T.StringType()), T.StructField("repaired_sha256", T.StringType()),
    ])
    names = schema.names

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, done = None, []
        types = None

        def results() -> pa.RecordBatch:
            return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*done), types)], names)

        for batch in batches:
            types = [batch.schema.field("conv_id").type, *[pa.int64()] * 6, pa.string(), pa.string()]
            for conv_id, *row in zip(*[batch.column(c).to_pylist() for c in ("conv_id", "turn", "role", "text", "fault")]):
                if current is None or conv_id != current.conv_id:
                    if current is not None:
                        done.append(current.result())
                    current = Repair(conv_id)
                current.read(*row)
            if done:
                yield results()
                done = []
        if current is not None:
            done.append(current.result())
            yield results()

    audits = _in_order(turns).mapInArrow(repair, schema)
    if conv_ids is None:
        return audits
    ids = conv_ids.select(F.col("conv_id").alias("_id")).distinct()
    zeros = {c: F.lit(0) for c in names[1:7]} | {"audit": F.lit(""), "repaired_sha256": F.lit(sha256().hexdigest())}
    return ids.join(audits, F.col("_id").eqNullSafe(F.col("conv_id")), "left").select(
        F.col("_id").alias("conv_id"), *[F.coalesce(c, value).alias(c) for c, value in zeros.items()]
    )


def repaired_turns(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """The repaired conversations: conv_id, turn (from 0 without gaps), role and text.

    ``audits`` is what ``audit_conversations`` returns for ``turns``.
    """
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    rows = _in_order(turns).select(
        F.col("conv_id").alias("_conv"), F.row_number().over(order).alias("_row"), F.col("role").alias("_role"), "text"
    )
    edits = audits.where("audit != ''").select("conv_id", F.posexplode(F.split("audit", "")).alias("_at", "_edit"))
    so_far = Window.partitionBy("conv_id").orderBy("_at").rowsBetween(Window.unboundedPreceding, 0)
    numbered = edits.select(
        "conv_id", "_edit", F.count(F.when(F.col("_edit") != "I", 1)).over(so_far).alias("_nth"),
        (F.count(F.when(F.col("_edit") != "D", 1)).over(so_far) - 1).alias("turn"),
    ).where("_edit != 'D'")
    same = F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("_nth") == F.col("_row")) & (F.col("_edit") != "I")
    joined = numbered.join(rows, same, "left")
    opening = Window.partitionBy("conv_id").orderBy("turn").rowsBetween(Window.unboundedPreceding, 0)
    has_system = F.first(F.coalesce(F.substring("_role", 1, 1) == "s", F.lit(False)) & (F.col("_edit") == "K")).over(opening)
    place = F.col("turn") - F.when(has_system, 1).otherwise(0)
    new_role = F.when(place % 2 == 0, "user").otherwise("assistant")
    return joined.select(
        "conv_id", "turn", F.when(F.col("_edit") == "K", F.col("_role")).otherwise(new_role).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
