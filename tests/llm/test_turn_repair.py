"""The repair against trying all edits with whole audits as text. All turns are made up for the tests."""

from __future__ import annotations

import random
import re
from hashlib import sha256

import pytest

from runway.llm import turn_repair
from runway.llm.turn_repair import Edit, Repair, audit_conversations, comes_first, repaired_turns

TURNS = "conv_id long, turn long, role string, text string, audit string"


def fault_of(role, text, seen):
    words = re.sub(r"[\x20\x09-\x0D]+", "", text)
    if not words:
        return 1
    return 2 if (role, text) in seen else 0 if words[-1] in ".!?" else 3


def plain_repair(rows):
    """Faults, cost, audit and repaired lines; keeps the best whole audit per sequence end."""
    best, seen, faults = {"": (0, "", [])}, set(), []

    def insert(found):
        for _ in range(2):
            for end, (cost, audit, lines) in list(found.items()):
                role = "assistant" if end == "u" else "user"
                offer(found, role[0], cost + 2, audit + "I", [*lines, f"{role}:"])

    def offer(found, end, cost, audit, lines):
        if end not in found or (cost, audit) < found[end][:2]:
            found[end] = cost, audit, lines

    insert(best)
    for role, text in rows:
        fault = fault_of(role, text, seen)
        seen.add((role, text))
        faults.append(fault)
        found = {}
        for end, (cost, audit, lines) in best.items():
            offer(found, end, cost + 3, audit + "D", lines)
            if fault in (0, 3):
                cut = cost + (fault == 3)
                if role and end + role[:1] in ("s", "u", "su", "ua", "au"):
                    offer(found, role[:1], cut, audit + "K", [*lines, f"{role}:{text}"])
                new = "assistant" if end == "u" else "user"
                offer(found, new[0], cut + 2, audit + "R", [*lines, f"{new}:{text}"])
        insert(found)
        best = found
    cost, audit, lines = min((best[end] for end in ("", "a") if end in best), key=lambda b: b[:2])
    return faults, cost, audit, lines


def made_up_turns(seed, longest=9):
    draw = random.Random(seed)
    roles = ["user", "assistant", "user", "assistant", "system", "tool", ""]
    texts = ["Fine.", "Why?", "cut off", "", " \n", "Ünd so weiter!", "one.\t", "two"]
    return [(draw.choice(roles), draw.choice(texts) + draw.choice(["", "", " Yes."])) for _ in range(draw.randrange(longest))]


@pytest.mark.parametrize("held", [4096, 3])
def test_repairs_match_plain_audits(monkeypatch, held):
    monkeypatch.setattr(turn_repair, "HELD_EDITS", held)
    for seed in range(600):
        rows = made_up_turns(seed, 9 if seed % 10 else 80)
        repair = Repair(seed)
        faults, cost, audit, lines = plain_repair(rows)
        for turn, (row, fault) in enumerate(zip(rows, faults)):
            repair.read(turn, *row, fault)
        result = repair.result()
        assert result[-3:] == (cost, audit, sha256("\n".join(lines).encode()).hexdigest())
        assert re.fullmatch("(s?(ua)+)?", "".join(line[0] for line in lines))


def test_colliding_hashes_do_not_change_the_order(monkeypatch):
    monkeypatch.setattr(turn_repair, "PRIME", 3)
    draw = random.Random(1)
    for _ in range(2000):
        words, nodes = [], []
        for _ in range(2):
            word = "".join(draw.choice("DK") for _ in range(draw.randrange(12)))
            node = Edit("", None) if not nodes else nodes[0].at(0)
            for letter in word:
                node = Edit(letter, node)
            words.append(word)
            nodes.append(node)
        assert comes_first(*nodes) == (words[0] < words[1])


def test_conversations_as_tables(spark):
    conversations = {c: made_up_turns(1000 + c) for c in range(60)}
    rows = [(c, t, role or None, text, "x") for c, turns in conversations.items() for t, (role, text) in enumerate(turns)]
    rows += [(100, None, "user", "Hi.", "x"), (100, 7, "assistant", "Yes.", "x"), (100, 3, "user", None, "x"), (101, None, "system", "Be kind.", "x")]
    turns = spark.createDataFrame(rows, TURNS).repartition(7)
    ids = spark.createDataFrame([(c,) for c in [*conversations, 100, 101, 200, 200]], "conv_id long")
    audits = audit_conversations(turns, ids)
    got = {r.conv_id: r for r in audits.collect()}
    assert sorted(got) == sorted([*conversations, 100, 101, 200])
    for c, plain in conversations.items():
        faults, cost, audit, lines = plain_repair([(role or " ", text) for role, text in plain])
        assert got[c][2:5] == tuple(faults.count(f) for f in (1, 2, 3)) and got[c][6:8] == (cost, audit), c
        initials = [(role or " ")[0] for role, _ in plain]
        assert got[c].illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
        assert got[c].repaired_sha256 == sha256("\n".join(lines).encode()).hexdigest()
    assert got[100][1:8] == (3, 1, 0, 0, 1, 3, "KDK")
    assert got[101][1:8] == (0, 0, 0, 0, 0, 3, "D")
    assert got[200][1:] == (0, 0, 0, 0, 0, 0, "", sha256(b"").hexdigest())

    repaired: dict[int, list] = {}
    for r in repaired_turns(turns, audits).orderBy("conv_id", "turn").collect():
        assert r.turn == len(repaired.setdefault(r.conv_id, []))
        repaired[r.conv_id].append(f"{r.role}:{r.text}")
    for c, row in got.items():
        assert sha256("\n".join(repaired.get(c, [])).encode()).hexdigest() == row.repaired_sha256
    assert audit_conversations(turns.limit(0)).collect() == []
