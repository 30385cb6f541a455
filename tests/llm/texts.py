"""Small odd texts and plain versions of shared rules, for the operator tests."""

from __future__ import annotations

import random
import re

WORD = re.compile(r"[^\x20\x09-\x0D]+")
VOWELS, CONSONANTS = "aeiouéü", "bdfgklmnprst"

# Made up for the tests.
ODD_TEXTS = [
    None, "", " \n\t ", "x", "Two words", "One two three four", "ONE two THREE four", "nul\x00 byte", "a\xa0b c d",
    "same line here\nsame line here\n\nsame line here", "word " * 5000, "w" * 30_000, "😀 日本 語 é", "#$% && || <<>> ***",
]


def made_up_words(n: int, seed: int) -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choice(CONSONANTS) + draw.choice(VOWELS) for _ in range(draw.randrange(1, 4))) for _ in range(n)]


def words_of(text: str | None) -> list[str]:
    return WORD.findall(text or "")
