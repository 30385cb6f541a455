"""Repair and layout of the visit archive, and the account of delivered messages; visits are made up for the tests."""

from __future__ import annotations

import collections
import datetime as dt

import pytest

from runway import schemas
from runway.operators import archive_care
from runway.operators.delivery_audit import messages_by_fate
from runway.plans import archive_upkeep

DAY = dt.datetime(2026, 5, 1, 12, tzinfo=dt.timezone.utc)


def _visit(category="products", day=0, kind="boots", pid=1, state="Bern", sub="footwear", address="10.0.0.1"):
    return (category, None if day is None else DAY + dt.timedelta(days=day), kind, pid, state, sub, address)


def test_repair_restores_values_and_changes_nothing_twice(spark):
    rows = [
        _visit(), _visit(sub=None), _visit(sub="sale"), _visit(sub="sale"), _visit(sub="footwear"),
        _visit(kind="hats", sub=None), _visit(kind=None, sub=None), (None,) * 7,
        _visit(state=" BERN "), _visit(state="bérn"), _visit(state=None), _visit(state="uri"), _visit(state="Uri"),
    ]
    fixed = archive_care.repaired_visits(spark.createDataFrame(rows, schemas.VISIT_SCHEMA))
    got = collections.Counter((r.type, r.state, r.sub_category) for r in fixed.collect())
    assert got == {
        ("boots", "Bern", "footwear"): 4, ("boots", "Bern", "sale"): 2, ("hats", "Bern", None): 1, (None, "Bern", None): 1,
        ("boots", "bérn", "footwear"): 1, ("boots", None, "footwear"): 1, ("boots", "Uri", "footwear"): 2,
    }
    again = archive_care.repaired_visits(fixed)
    assert collections.Counter(again.collect()) == collections.Counter(fixed.collect())


def _uneven_visits(n: int) -> list[tuple]:
    """A third of the rows on one date, a third in one region and a tenth empty."""
    return [
        (None,) * 7 if i % 10 == 9 else _visit(day=3 if i % 3 == 0 else i % 31, state="Bern" if i % 3 == 1 else f"r{i * 7 % 41}")
        for i in range(n)
    ]


@pytest.mark.parametrize("n", [0, 1, 40, 64, 65, 500, 20_000])
def test_compaction_keeps_rows_in_even_files(spark, scratch, n):
    rows = _uneven_visits(n)
    visits = spark.createDataFrame(rows, schemas.VISIT_SCHEMA)
    stored = archive_upkeep.compact_archive(visits, f"{scratch}/archive", 64)
    assert collections.Counter(map(repr, stored.collect())) == collections.Counter(map(repr, visits.collect()))
    sizes = [r["count"] for r in stored.groupBy("_metadata.file_path").count().collect()]
    assert len(sizes) == min(n, 64)
    assert not sizes or max(sizes) <= 2 * n / len(sizes)

    found = archive_care.files_needed(stored, {"state": stored.state}).collect()
    ranges = collections.defaultdict(list)
    for r in stored.select("state", "_metadata.file_path").collect():
        ranges[r.file_path].append(r.state)
    known = [[s.encode() for s in states if s is not None] for states in ranges.values()]
    for r in found:
        assert r.matching_rows == sum(v[4] == r.filter_value for v in rows)
        assert r.total_files == len(sizes)
        assert r.files_needed == sum(bool(k) and min(k) <= r.filter_value.encode() <= max(k) for k in known)
    assert {r.filter_value for r in found} == {v[4] for v in rows} - {None}


@pytest.mark.parametrize("table", ["odd", "sf0.001", "sf0.01"])
def test_filters_skip_most_files(spark, data_root, table):
    needed = collections.defaultdict(list)
    for r in archive_upkeep.archive_compaction(spark, f"{data_root}/{table}").collect():
        needed[r.filter_column].append(r.files_needed)
    for counts in needed.values():
        assert len(counts) < 20 or sum(counts) / len(counts) <= 22


def test_every_message_counts_once(spark):
    def visit(time: str | None, pid: int | None) -> bytes:
        return f'{{"date_time": {f'"2026-05-01 {time}"' if time else "null"}, "pid": {pid or "null"}}}'.encode()

    cart, late = visit("10:30:00", 5), visit("10:00:00", 6)
    # Minutes after ten, and the payload; a null time has an hour of its own.
    sent = [
        (1, cart), (2, cart), (3, b"[1]"), (4, visit(None, None)),
        (61, cart), (62, late), (63, late), (64, visit("11:02:00", None)), (None, b"\xff"), (None, visit(None, 7)),
    ]
    ten = dt.datetime(2026, 5, 1, 10, tzinfo=dt.timezone.utc)
    rows = [(i, 0, i, None if m is None else ten + dt.timedelta(minutes=m), p) for i, (m, p) in enumerate(sent)]
    got = messages_by_fate(spark.createDataFrame(rows, schemas.MESSAGE_SCHEMA)).orderBy("delivery_hour").collect()
    assert [tuple(r)[1:] for r in got] == [(2, 1, 0, 0, 1, 1, 0), (4, 1, 1, 1, 1, 1, 0), (4, 0, 2, 1, 1, 0, 2)]
    assert got[0].delivery_hour is None
