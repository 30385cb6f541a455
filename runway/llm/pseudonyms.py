"""Replace personal data by format-preserving pseudonyms.

Every value is permuted, under a secret key, among all values of its own
format: a card number stays a valid card number, a date a date, an address an
address. The permutation is a Feistel network, so different values never share
a pseudonym and equal values stay linked across documents. Whoever holds the
key can undo it; nobody else can.

Replaced are e-mail and IPv4 addresses, phone numbers, payment card numbers
and IBANs with a right checksum, US social security numbers, calendar dates,
and access keys and passwords. Digits that fail validation stay as they are.
"""

from __future__ import annotations

import datetime
import os
import re
import string
import warnings
from collections.abc import Callable
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROUNDS = 8
FIRST_DAY = datetime.date(1900, 1, 1).toordinal()
LAST_DAY = datetime.date(2099, 12, 31).toordinal()


class Permuter:
    """Keyed permutations of whole numbers and of strings."""

    def __init__(self, key: bytes):
        self.key = key

    def _draw(self, label: str, turn: int, half: int) -> int:
        data = f"{label}:{turn}:{half}".encode()
        return int.from_bytes(blake2b(data, key=self.key, digest_size=32).digest(), "big")

    def pair(self, left: int, right: int, lefts: int, rights: int, label: str) -> tuple[int, int]:
        """Permute the pairs (0..lefts-1, 0..rights-1): each half in turn is shifted by a keyed hash of the other."""
        for turn in range(0, ROUNDS, 2):
            left = (left + self._draw(label, turn, right)) % lefts
            right = (right + self._draw(label, turn + 1, left)) % rights
        return left, right

    def number(self, value: int, size: int, label: str) -> int:
        """Permute 0..size-1: permute a slightly larger square until the result is in range."""
        side = int(size**0.5) + 1
        while True:
            left, right = self.pair(value // side, value % side, side, side, label)
            value = left * side + right
            if value < size:
                return value

    def characters(self, text: str, label: str) -> str:
        """Permute the ASCII letters and digits of ``text``; each keeps its kind, the rest stays in place.

        Long hexadecimal strings stay hexadecimal.
        """
        places, alphabets = [], []
        hexadecimal = re.fullmatch("[0-9a-f]{16,}", text)
        for i, c in enumerate(text):
            for alphabet in (string.digits, "abcdef" if hexadecimal else string.ascii_lowercase, string.ascii_uppercase):
                if c in alphabet:
                    places.append(i)
                    alphabets.append(alphabet)
        middle = len(places) // 2
        values, sizes = [0, 0], [1, 1]
        for n, (i, alphabet) in enumerate(zip(places, alphabets)):
            half = int(n >= middle)
            values[half] = values[half] * len(alphabet) + alphabet.index(text[i])
            sizes[half] *= len(alphabet)
        shape = "".join(a[-1] for a in alphabets)
        values = list(self.pair(*values, *sizes, f"{label}/{shape}"))
        result = list(text)
        for n in range(len(places) - 1, -1, -1):
            half = int(n >= middle)
            values[half], digit = divmod(values[half], len(alphabets[n]))
            result[places[n]] = alphabets[n][digit]
        return "".join(result)


def luhn_digit(payload: str) -> str:
    """The check digit that makes ``payload`` plus it a valid card number."""
    total = 0
    for i, c in enumerate(reversed(payload)):
        digit = int(c) * (2 if i % 2 == 0 else 1)
        total += digit - 9 if digit > 9 else digit
    return str(-total % 10)


def iban_check(country: str, account: str) -> str:
    """The two check digits of an IBAN."""
    number = "".join(str(int(c, 36)) for c in account + country + "00")
    return f"{98 - int(number) % 97:02d}"


KEY_VARIABLE = "PSEUDONYM_KEY"


def key_from_environment() -> bytes:
    """The secret key named by the environment variable; without it an example key that protects nothing."""
    key = os.environ.get(KEY_VARIABLE)
    if key is None:
        warnings.warn(f"{KEY_VARIABLE} is not set: the pseudonyms can be undone by anyone", stacklevel=2)
    return (key or "public example key").encode()


def _fill(shape: str, digits: str) -> str:
    """``shape`` with its digits replaced in order by ``digits``."""
    left = iter(digits)
    return "".join(next(left) if c.isdigit() else c for c in shape)


def _email(p: Permuter, m: re.Match) -> str:
    name, _, ending = m.group().rpartition(".")
    return f"{p.characters(name, 'email')}.{ending}"


def _secret(p: Permuter, m: re.Match) -> str:
    return m.group(1) + p.characters(m.group(2), "secret")


def _iban(p: Permuter, m: re.Match) -> str:
    plain = m.group().replace(" ", "")
    country, check, account = plain[:2], plain[2:4], plain[4:]
    if not 11 <= len(account) <= 30 or iban_check(country, account) != check:
        return m.group()
    changed = p.characters(account, f"iban/{country}")
    left = iter(country + iban_check(country, changed) + changed)
    return "".join(c if c == " " else next(left) for c in m.group())


def _ip(p: Permuter, m: re.Match) -> str:
    parts = [int(x) for x in m.group().split(".")]
    if max(parts) > 255:
        return m.group()
    value = p.number(int.from_bytes(bytes(parts), "big"), 1 << 32, "ip")
    return ".".join(map(str, value.to_bytes(4, "big")))


def _date(p: Permuter, m: re.Match) -> str:
    parts = re.split(r"\D", m.group())
    mark = m.group()[len(parts[0])]
    year_first = len(parts[0]) == 4
    year, month, day = parts if year_first else reversed(parts)
    # A date such as 12/31/2020 puts the month first.
    month_first = not year_first and int(month) > 12
    if month_first:
        month, day = day, month
    try:
        value = datetime.date(int(year), int(month), int(day)).toordinal()
    except ValueError:
        return m.group()
    if not FIRST_DAY <= value <= LAST_DAY:
        return m.group()
    new = datetime.date.fromordinal(FIRST_DAY + p.number(value - FIRST_DAY, LAST_DAY - FIRST_DAY + 1, "date"))
    if year_first:
        return new.strftime(mark.join(("%Y", "%m", "%d")))
    return new.strftime(mark.join(("%m", "%d", "%Y") if month_first else ("%d", "%m", "%Y")))


def _phone(p: Permuter, m: re.Match) -> str:
    digits = re.sub(r"\D", "", m.group())
    country, number = digits[:-10], digits[-10:]
    return _fill(m.group(), country + p.characters(number, f"phone/{country}"))


def _social(p: Permuter, m: re.Match) -> str:
    digits = m.group().replace("-", "")

    def valid(d: str) -> bool:
        return d[:3] not in ("000", "666") and d[0] != "9" and d[3:5] != "00" and d[5:] != "0000"

    if not valid(digits):
        return m.group()
    while True:
        digits = p.characters(digits, "social")
        if valid(digits):
            return _fill(m.group(), digits)


def _card(p: Permuter, m: re.Match) -> str:
    digits = re.sub(r"\D", "", m.group())
    if not 13 <= len(digits) <= 19 or luhn_digit(digits[:-1]) != digits[-1] or not int(digits):
        return m.group()
    payload = digits[0] + p.characters(digits[1:-1], f"card/{digits[0]}")
    return _fill(m.group(), payload + luhn_digit(payload))


Change = Callable[[Permuter, re.Match], str]

# Values with a telling mark: the mark, the pattern and the replacement.
MARKED: list[tuple[str, re.Pattern, Change]] = [
    ("@", re.compile(r"[A-Za-z0-9][A-Za-z0-9._%+-]{0,63}@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}"), _email),
    ("AKIA", re.compile(r"(?<![A-Za-z0-9])(AKIA)([0-9A-Z]{16})(?![A-Za-z0-9])"), _secret),
    (
        "=",
        re.compile(r"""((?:password|passwd|token|secret|api_key)\s?=\s?["']?)([A-Za-z0-9_+/-]{8,})""", re.I),
        _secret,
    ),
]

# Values made of digits, looked for in this order inside runs of digits.
NUMBERS: list[tuple[re.Pattern, Change]] = [
    (re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])"), _iban),
    (re.compile(r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?!\d|\.\d)"), _ip),
    (
        re.compile(
            r"(?<![\d/.-])(?:\d{4}-\d\d-\d\d|\d{4}/\d\d/\d\d|\d\d/\d\d/\d{4}|\d\d\.\d\d\.\d{4})(?!\d|[/-]\d)"
        ),
        _date,
    ),
    (re.compile(r"(?<![\d+])(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\d|-\d)"), _phone),
    (re.compile(r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])"), _social),
    (re.compile(r"(?<![\d.])(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3})(?!\d|\.\d)"), _card),
]
DIGIT_RUN = re.compile(r"\d[\dA-Z ().:/+-]*")
SHORTEST_RUN = 7


def pseudonymise(text: str, permuter: Permuter) -> tuple[str, int]:
    """The text with its personal data replaced, and the number of replacements.

    All values are found in the original text first, and each is replaced once.
    """
    found: list[tuple[int, int, str]] = []

    def without(pattern: re.Pattern, change: Change, piece: str, start: int) -> str:
        """``piece`` with the pattern's values noted and blotted out, so that no other pattern takes them."""

        def note(m: re.Match) -> str:
            new = change(permuter, m)
            if new == m.group():
                return new
            found.append((start + m.start(), start + m.end(), new))
            return "x" * len(new)

        return pattern.sub(note, piece)

    rest = text
    for mark, pattern, change in MARKED:
        if mark in rest:
            rest = without(pattern, change, rest, 0)
    done = 0
    for run in DIGIT_RUN.finditer(rest):
        if run.end() - run.start() < SHORTEST_RUN:
            continue
        # Up to three characters before the run (a country code, "+" or "(")
        # and the one after it belong to the value or tell that it is none.
        start, end = max(done, run.start() - 3), min(run.end() + 1, len(rest))
        piece = rest[start:end]
        for pattern, change in NUMBERS:
            piece = without(pattern, change, piece, start)
        done = end
    pieces, done = [], 0
    for start, end, new in sorted(found):
        pieces += [text[done:start], new]
        done = end
    return "".join(pieces) + text[done:], len(found)


def pseudonymised(docs: DataFrame, key: bytes) -> DataFrame:
    """``docs`` with the personal data of ``text`` replaced, and the column _replaced (how many values).

    A null text stays null, with 0 replaced; an empty one stays empty. All
    other columns and all rows, repeated ones too, are kept as they are.
    """

    def replace(texts: pa.Array) -> pa.Array:
        permuter = Permuter(key)
        changed, counts = [], []
        for text in texts:
            value = text.as_py()
            new, count = (None, 0) if value is None else pseudonymise(value, permuter)
            changed.append(new)
            counts.append(count)
        return pa.StructArray.from_arrays(
            [pa.array(changed, pa.string()), pa.array(counts, pa.int64())], ["text", "replaced"]
        )

    # Non-deterministic to the optimizer, which then never copies the call.
    replaced = F.arrow_udf(replace, "text string, replaced long").asNondeterministic()
    others = [F.col(f"`{c}`") for c in docs.columns]
    changed = docs.select(*others, replaced(F.col("text")).alias("_changed"))
    columns = [F.col("_changed.text").alias("text") if c == "text" else F.col(f"`{c}`") for c in docs.columns]
    return changed.select(*columns, F.col("_changed.replaced").alias("_replaced"))
