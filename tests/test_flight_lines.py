"""Strict parsing and validation of daily flight lines."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from runway import schemas
from runway.functions.flights import parse_flight_fields, parse_flight_lines
from runway.plans import flight_files as ff
from runway.sources import tables_dir as src
from tests import plain_parsers as ref

GOOD = (
    '{"flight_date": "2026-04-29", "airline_code": "AA", "flight_num": 1, "source_airport": "JFK", '
    '"destination_airport": "LAX", "departure_time": 900, "departure_delay": -3, "arrival_time": 1200, '
    '"arrival_delay": 5, "airtime": 300, "distance": 2475, "id": 7}'
)


def _with(**changes):
    import json

    obj = json.loads(GOOD)
    for k, v in changes.items():
        if v is ...:
            obj.pop(k)
        else:
            obj[k] = v
    return json.dumps(obj)


EDGE_LINES = [
    GOOD,
    GOOD + "\r",
    "  " + GOOD + " \t",
    GOOD + " junk",
    GOOD + GOOD,
    "[" + GOOD + "]",
    "",
    "   ",
    "null",
    GOOD[:40],
    GOOD.replace('"AA"', "'AA'"),
    GOOD.replace('"flight_num": 1', '"flight_num": 01'),
    GOOD.replace('"flight_num": 1', '"flight_num": NaN'),
    GOOD.replace('"flight_num": 1,', '"flight_num": 1, "flight_num": 2,'),
    _with(distance="2475"),
    _with(distance=2475.5),
    _with(distance=2475.0),
    GOOD.replace('"distance": 2475', '"distance": 2.475e3'),
    _with(distance=2**63),
    _with(distance=-(2**63)),
    _with(flight_date="2026-02-30"),
    _with(flight_date="2026-4-29"),
    _with(flight_date=20260429),
    _with(airline_code=7),
    _with(airline_code="aa "),
    _with(arrival_delay=None),
    _with(arrival_delay=...),
    _with(tail_mark="ZX-1"),
    _with(tail_mark="ZX-1", distance="1"),
    _with(arrival_delay=None, distance="1"),
    _with(airline_code=True),
    _with(airline_code={"a": 1}),
]


def _compare(spark, texts):
    df = spark.createDataFrame([(i, "2026-04-29.json", t) for i, t in enumerate(texts)],
                               "line_id bigint, file_name string, line string")
    got = {r["line_id"]: r for r in parse_flight_lines(df).collect()}
    for i, text in enumerate(texts):
        typed, verdict = ref.flight_line(text)
        row = got[i]
        assert row["verdict"] == verdict, (text, row["verdict"], verdict)
        for f in ref.FLIGHT_FIELDS:
            assert row[f] == typed[f], (text, f, row[f], typed[f])


def test_edge_lines_match_plain_python(spark):
    _compare(spark, EDGE_LINES)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_all_lines_match_plain_python(spark, data_root, folder):
    lines = src.flight_lines(spark, f"{data_root}/{folder}")
    texts = [(r["line_id"], r["line"]) for r in lines.select("line_id", "line").collect()]
    got = {r["line_id"]: r for r in parse_flight_lines(lines).collect()}
    for line_id, text in texts:
        typed, verdict = ref.flight_line(text)
        row = got[line_id]
        assert row["verdict"] == verdict, text
        assert all(row[f] == typed[f] for f in ref.FLIGHT_FIELDS), text


def test_rows_skip_only_malformed_lines(spark):
    df = spark.createDataFrame([(1, "f", GOOD), (2, "f", "{bad"), (3, "f", GOOD), (4, "f", _with(distance="x"))],
                               "line_id bigint, file_name string, line string")
    rows = parse_flight_fields(df, schemas.FLIGHT_COLUMNS).collect()
    assert len(rows) == 3
    assert sorted(r["distance"] is None for r in rows) == [False, False, True]


def test_day_scan_reads_only_its_file(spark, sf001):
    df = ff.daily_json_scan(spark, sf001, "2026-04-29")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(file_name), EqualTo(file_name,2026-04-29.json)]" in plan
    lines = src.flight_lines(spark, sf001).where(F.col("file_name") == "2026-04-29.json").collect()
    want = [ref.flight_line(r["line"]) for r in lines]
    want_rows = sorted((t["id"], t["flight_date"]) for t, v in want if v != "malformed")
    assert sorted((r["id"], r["flight_date"]) for r in df.collect()) == want_rows


def test_validation_quarantines_failing_lines(spark, sf001):
    from runway.workspace import new_run

    run = new_run(spark, "test-quarantine")
    parsed = ff.line_verdicts(src.flight_lines(spark, sf001))
    result = ff.write_quarantine(parsed, run.table("q"), run.path("q"))
    bad = parsed.where("verdict != 'ok'").count()
    assert result.rows_loaded == bad == result.table_rows
    again = ff.write_quarantine(parsed, run.table("q"), run.path("q"))
    assert again.table_rows == bad
    stored = spark.table(run.table("q"))
    assert set(stored.columns) == {"line_id", "verdict", "line", "file_name"}
    assert stored.where("verdict = 'ok'").count() == 0


def test_quarantine_query_holds_every_failing_line(spark, sf001):
    got = {r["line_id"]: (r["verdict"], r["line"]) for r in ff.flight_line_quarantine(spark, sf001).collect()}
    lines = src.flight_lines(spark, sf001).collect()
    want = {}
    for r in lines:
        verdict = ref.flight_line(r["line"])[1]
        if verdict != "ok":
            want[r["line_id"]] = (verdict, r["line"])
    assert got == want and want
