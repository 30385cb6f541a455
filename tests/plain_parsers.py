"""Plain-Python statements of the parsing rules, used as brute-force checks.

Each function applies the rule to one value with the standard library, the
slow way, so Spark results can be compared row by row.
"""

from __future__ import annotations

import datetime as dt
import json
import re

FLIGHT_FIELDS = [
    "flight_date", "airline_code", "flight_num", "source_airport", "destination_airport",
    "departure_time", "departure_delay", "arrival_time", "arrival_delay", "airtime", "distance", "id",
]
TEXT = {"airline_code", "source_airport", "destination_airport"}


def _reject_constant(name):
    raise ValueError(name)


def strict_object(text: str | None):
    """The parsed object when ``text`` is exactly one JSON object, else None."""
    if text is None:
        return None
    try:
        value = json.loads(
            text.strip(" \t\r\n"),
            parse_constant=_reject_constant,
            object_pairs_hook=_no_duplicates,
        )
    except (ValueError, RecursionError):
        return None
    return value if isinstance(value, dict) else None


def _no_duplicates(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise ValueError("duplicate key")
    return dict(pairs)


def _is_int64(v) -> bool:
    return type(v) is int and -(2**63) <= v < 2**63


def _date(v):
    if not isinstance(v, str) or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", v):
        return None
    try:
        return dt.date.fromisoformat(v)
    except ValueError:
        return None


def flight_line(text: str) -> tuple[dict, str]:
    """Typed fields and verdict of one flight line."""
    obj = strict_object(text)
    if obj is None:
        return {f: None for f in FLIGHT_FIELDS}, "malformed"
    typed = {}
    for f in FLIGHT_FIELDS:
        v = obj.get(f)
        if f == "flight_date":
            typed[f] = _date(v)
        elif f in TEXT:
            typed[f] = v if isinstance(v, str) else None
        else:
            typed[f] = v if _is_int64(v) else None
    if any(obj.get(f) is None for f in FLIGHT_FIELDS):
        verdict = "missing"
    elif any(typed[f] is None for f in FLIGHT_FIELDS):
        verdict = "bad_type"
    elif set(obj) - set(FLIGHT_FIELDS):
        verdict = "unknown_key"
    else:
        verdict = "ok"
    return typed, verdict


def visit_payload(payload: bytes | None) -> dict:
    """The seven visit fields of one message payload."""
    empty = dict.fromkeys(
        ["category", "date_time", "type", "pid", "state", "sub_category", "ip_address"]
    )
    if payload is None:
        return empty
    try:
        text = bytes(payload).decode("utf-8")
    except UnicodeDecodeError:
        return empty
    obj = strict_object(text)
    if obj is None:
        return empty

    def s(k):
        v = obj.get(k)
        return v if isinstance(v, str) else None

    out = dict(empty)
    for k in ["category", "type", "state", "ip_address"]:
        out[k] = s(k)
    sub = obj.get("sub_cat")
    out["sub_category"] = s("sub_category") if sub is None else s("sub_cat")
    pid = obj.get("pid")
    out["pid"] = pid if type(pid) is int and -(2**31) <= pid < 2**31 else None
    t = s("date_time")
    if t is not None and re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}", t):
        try:
            out["date_time"] = dt.datetime.strptime(t, "%Y-%m-%d %H:%M:%S")
        except ValueError:
            out["date_time"] = None
    return out


def visit_url(uri: str) -> tuple:
    """(category, sub_category, type, pid) of one request path."""
    parts = [p for p in uri.split("/") if p != ""]

    def part(i):
        return parts[i] if i < len(parts) else None

    pid = None
    if len(parts) == 4 and "pid=" in parts[3]:
        tail = parts[3][parts[3].index("pid=") + 4:]
        if re.fullmatch(r"[+-]?[0-9]+", tail):
            value = int(tail)
            pid = value if -(2**31) <= value < 2**31 else None
    return part(0), part(1), part(2), pid
