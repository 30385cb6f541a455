"""Flight file jobs: exports, report tables, ingest, strict backfill, imports."""

from __future__ import annotations

import collections
import os

import pytest
from pyspark.sql import functions as F

from runway import schemas
from runway.operators import flights as ops
from runway.plans import flight_files as ff
from runway.plans import table_import as ti
from runway.sources import files, source_db, tables
from runway.sources import tables_dir as src
from runway.workspace import new_run
from tests import plain_parsers as ref


def _day_rows(spark, d, day):
    return files.daily_rows_from_lines(src.flight_lines(spark, d), day)


def test_report_export_writes_one_file_and_refuses_to_overwrite(spark, sf001, scratch):
    df = ff.report_json_export(spark, sf001, "2026-04-29", out_root=scratch)
    folder = f"{scratch}/2026-04-29_delay_by_airline"
    parts = [f for f in os.listdir(folder) if f.startswith("part-")]
    assert len(parts) == 1
    want = ops.delay_by_airline(_day_rows(spark, sf001, "2026-04-29"))
    assert sorted(map(tuple, df.collect())) == sorted(map(tuple, want.collect()))
    before = sorted(os.listdir(folder))
    with pytest.raises(Exception):
        ff.report_json_export(spark, sf001, "2026-04-29", out_root=scratch)
    assert sorted(os.listdir(folder)) == before


def test_distance_export_is_sorted(spark, sf001, scratch):
    folder = ff.export_report(_day_rows(spark, sf001, "2026-04-29"), "delay_by_distance", scratch, "2026-04-29")
    rows = ff.read_report(spark, folder, "delay_by_distance").collect()
    keys = [(r["distance_category"] is not None, r["distance_category"] or 0, r["flight_date"]) for r in rows]
    assert keys == sorted(keys) and len(keys) > 1


def test_report_day_rerun_replaces_its_rows(spark, sf001):
    run = new_run(spark, "test-day")
    lines = src.flight_lines(spark, sf001)
    ff.flight_report_run(spark, lines, "2026-04-29", run)
    ff.flight_report_run(spark, lines, "2026-04-30", run)
    first = sorted(map(tuple, ff.report_groups(spark, run).collect()))
    ff.flight_report_run(spark, lines, "2026-04-29", run)
    assert sorted(map(tuple, ff.report_groups(spark, run).collect())) == first
    day = _day_rows(spark, sf001, "2026-04-29")
    want = ops.delay_by_route(day).groupBy("flight_date").count().collect()
    got = ff.report_groups(spark, run, "2026-04-29").where("report = 'delay_by_route'").collect()
    assert {r["flight_date"]: r["groups"] for r in got} == {r[0]: r[1] for r in want}
    assert len(want) == 2


def test_backfill_equals_one_run_per_file(spark, sf001):
    lines = src.flight_lines(spark, sf001).where(F.col("file_name") <= "2026-03-08.json")
    batched = new_run(spark, "test-backfill-a")
    ff.flight_report_backfill_run(spark, lines, batched)
    sequential = new_run(spark, "test-backfill-b")
    ff.flight_report_backfill_run(spark, lines, sequential, sequential=True)
    for report in ff.REPORTS:
        a = sorted(map(repr, spark.table(batched.table(report)).collect()))
        b = sorted(map(repr, spark.table(sequential.table(report)).collect()))
        assert a == b and a
    ff.flight_report_backfill_run(spark, lines, batched)
    for report in ff.REPORTS:
        b = sorted(map(repr, spark.table(sequential.table(report)).collect()))
        assert sorted(map(repr, spark.table(batched.table(report)).collect())) == b


def test_route_report_load_replaces_a_reloaded_run(spark, sf001):
    run = new_run(spark, "test-route-load")
    lines = src.flight_lines(spark, sf001).where(F.col("file_name") <= "2026-03-10.json")
    ff.export_all_runs(lines, "delay_by_route", run.path("exports"))
    first = ff.load_route_reports(spark, run.path("exports"), run)
    second = ff.load_route_reports(spark, run.path("exports"), run)
    assert first.table_rows == second.table_rows == first.rows_loaded
    want = ff.all_run_reports(lines, "delay_by_route").drop("run_date")
    got = spark.table(run.table("route_delay_reports")).select(*want.columns)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_route_report_load_fails_whole_on_a_bad_record(spark, sf001, scratch):
    run = new_run(spark, "test-route-bad")
    lines = src.flight_lines(spark, sf001).where(F.col("file_name") <= "2026-03-04.json")
    ff.export_all_runs(lines, "delay_by_route", run.path("exports"))
    bad = f"{run.path('exports')}/delay_by_route/run_date=2026-03-05"
    os.makedirs(bad)
    with open(f"{bad}/part-bad.json", "w") as fh:
        fh.write('{"flight_date": "2026-03-05", "source_airport": "X"\n')  # made-up truncated record
    with pytest.raises(Exception):
        ff.load_route_reports(spark, run.path("exports"), run)
    table = run.table("route_delay_reports")
    assert not spark.catalog.tableExists(table.replace("`", "")) or spark.table(table).count() == 0


def test_ingest_quarantines_and_reingest_replaces(spark, sf001):
    run = new_run(spark, "test-ingest")
    lines = src.flight_lines(spark, sf001)
    loaded, quarantined = ff.ingest_flight_files(lines, run)
    verdicts = collections.Counter(ref.flight_line(r["line"])[1] for r in lines.collect())
    assert loaded.rows_loaded == verdicts["ok"] == loaded.table_rows
    assert quarantined.rows_loaded == sum(verdicts.values()) - verdicts["ok"]
    one = lines.where(F.col("file_name") == "2026-03-05.json")
    again, _ = ff.ingest_flight_files(one, run)
    assert again.table_rows == verdicts["ok"]


def test_strict_backfill_statuses(spark, sf001):
    run = new_run(spark, "test-strict")
    lines = src.flight_lines(spark, sf001)
    status = {r["file_name"]: (r["status"], r["rows_loaded"])
              for r in ff.strict_backfill(lines, run.table("f"), run.path("f")).collect()}
    per_file = collections.defaultdict(list)
    for r in lines.collect():
        per_file[r["file_name"]].append(ref.flight_line(r["line"])[1])
    want, stopped = {}, False
    for name in sorted(per_file):
        if stopped:
            want[name] = ("skipped", 0)
        elif all(v == "ok" for v in per_file[name]):
            want[name] = ("loaded", len(per_file[name]))
        else:
            want[name] = ("rejected", 0)
            stopped = True
    assert status == want
    table = spark.table(run.table("f"))
    assert table.count() == sum(n for s, n in want.values() if s == "loaded")
    assert [f.name for f in table.schema.fields][-1] == "flight_date"


def test_range_predicates_cover_every_value(spark):
    df = spark.createDataFrame([(i,) for i in [None, 1, 2, 3, 10, 11, 12, 13, 97]], "id bigint")
    preds = source_db.range_predicates("id", 1, 97, 4)
    assert len(preds) == 4
    counts = [df.where(p).count() for p in preds]
    assert sum(counts) == df.count()
    split = source_db.FrameSource(lambda: df).rows(spark, "id", 4)
    assert sorted(map(repr, split.collect())) == sorted(map(repr, df.collect()))


@pytest.mark.parametrize(("url", "mark"), [("jdbc:mysql://host/db", "`"), ("jdbc:postgresql://host/db", '"')])
def test_database_does_the_filtering(url, mark):
    source = source_db.JdbcSource(url, "flights", {})
    assert source.bounds_query("id") == f"SELECT MIN({mark}id{mark}) AS low, MAX({mark}id{mark}) AS high FROM flights"
    assert source.bounds_query("id", "a > 1").endswith("FROM flights WHERE a > 1")
    options = source.range_options("id", 3, 90, 4, "a > 1")
    assert options == {
        "dbtable": "(SELECT * FROM flights WHERE a > 1) AS wanted", "partitionColumn": "id", "lowerBound": "3",
        "upperBound": "91", "numPartitions": "4",
    }


def _corrected(lines):
    """One day's file without its late rows and without its failing lines (made up for the test)."""
    day = lines.where(F.col("file_name") == "2026-04-29.json")
    ok = ff.line_verdicts(day).where("verdict = 'ok' AND flight_date = DATE'2026-04-29'").select("line_id")
    return day.join(ok, "line_id").select("line_id", "file_name", "line")


def _with_late_and_bad(spark, sf001):
    lines = src.flight_lines(spark, sf001).where("file_name IN ('2026-04-28.json', '2026-04-29.json')")
    extra = [
        (-1, "2026-04-29.json", "{broken"),
        (-2, "2026-04-29.json", '{"flight_date": "2026-04-20", "airline_code": "ZZ", "flight_num": 1, "source_airport": "A",'
         ' "destination_airport": "B", "departure_time": 1, "departure_delay": 1, "arrival_time": 1, "arrival_delay": 1,'
         ' "airtime": 1, "distance": 100, "id": 1}'),
    ]
    return lines.unionByName(spark.createDataFrame(extra, lines.schema))


def test_ingesting_a_corrected_file_leaves_no_old_rows(spark, sf001):
    run, lines = new_run(spark, "test-corrected"), _with_late_and_bad(spark, sf001)
    ff.ingest_flight_files(lines, run)
    flights, quarantine = spark.table(run.table("flights")), spark.table(run.table("flight_line_quarantine"))
    assert flights.where("flight_date = DATE'2026-04-20'").count() == 1
    assert quarantine.where("line_id = -1").count() == 1
    fixed = _corrected(lines)
    ff.ingest_flight_files(fixed, run)
    flights, quarantine = spark.table(run.table("flights")), spark.table(run.table("flight_line_quarantine"))
    assert flights.where("file_name = '2026-04-29.json'").count() == fixed.count()
    assert flights.where("flight_date = DATE'2026-04-20'").count() == 0
    assert quarantine.where("file_name = '2026-04-29.json'").count() == 0
    assert flights.where("file_name = '2026-04-28.json'").count() > 0


@pytest.mark.parametrize("backfill", [False, True])
def test_reports_of_a_corrected_file_leave_no_old_groups(spark, sf001, backfill):
    run, lines = new_run(spark, "test-restated"), _with_late_and_bad(spark, sf001)

    def load(rows):
        if backfill:
            ff.flight_report_backfill_run(spark, rows, run)
        else:
            ff.flight_report_run(spark, rows, "2026-04-29", run)
        return {str(r.flight_date) for r in ff.report_groups(spark, run, "2026-04-29").collect()}

    assert "2026-04-20" in load(lines)
    assert load(_corrected(lines)) == {"2026-04-29"}


def test_unknown_columns_and_differing_counts(spark, scratch):
    rows = spark.createDataFrame([(1, "a")], "id long, extra string")
    rows.write.parquet(f"{scratch}/in")
    run, schema = new_run(spark, "test-unknown"), rows.select("id").schema
    result = tables.load_parquet(spark, f"{scratch}/in", run.table("t"), run.path("t"), schema)
    assert result.table_rows == 1 and spark.table(run.table("t")).columns == ["id"]
    with pytest.raises(ValueError, match="extra"):
        tables.load_parquet(spark, f"{scratch}/in", run.table("t"), run.path("t"), schema, ignore_unknown=False)
    counts = "SELECT DATE'2026-04-0{}' AS flight_date, {}L AS flight_count"
    both = ti.reconcile_counts(spark.sql(counts.format(1, 5)), spark.sql(counts.format(1, 4) + " UNION ALL " + counts.format(2, 1)))
    assert sorted(map(tuple, both.drop("flight_date").collect())) == [(0, 1, False), (5, 4, False)]


def test_full_import_rerun_replaces(spark, sf001):
    run = new_run(spark, "test-import")
    source = ti._source(spark, sf001)
    first = ti.import_table(spark, source, run)
    second = ti.import_table(spark, source, run)
    n = src.flight_rows(spark, sf001).count()
    assert first.table_rows == second.table_rows == n
    assert spark.table(run.table("flights")).columns == schemas.FLIGHT_TABLE_COLUMNS


def test_incremental_import_cursor(spark, sf001, scratch):
    source = ti._source(spark, sf001)
    rows, new_last = ti.incremental_import(spark, source, "2026-05-20", f"{scratch}/landing")
    flights = src.flight_rows(spark, sf001)
    assert rows.count() == flights.where("flight_date > DATE'2026-05-20'").count()
    assert new_last == str(flights.agg(F.max("flight_date")).first()[0])
    imported = sorted(map(repr, rows.collect()))
    retried, _ = ti.incremental_import(spark, source, "2026-05-20", f"{scratch}/landing")
    assert sorted(map(repr, retried.collect())) == imported
    again, same = ti.incremental_import(spark, source, new_last, f"{scratch}/landing")
    assert again.count() == 0 and same == new_last


def test_text_lines_quote_nothing_and_spell_nulls(spark, scratch):
    df = spark.createDataFrame([(1, "a b ", None), (-2, 'x,"y"', 3)], "id bigint, code string, n bigint")
    files.write_delimited(df, f"{scratch}/t")
    assert sorted(r[0] for r in spark.read.text(f"{scratch}/t").collect()) == ['-2,x,"y",3', "1,a b ,null"]


def test_daily_json_file_read_with_declared_schema(spark, sf001, scratch):
    lines = src.flight_lines(spark, sf001).where(F.col("file_name") == "2026-04-29.json")
    texts = [r["line"] for r in lines.orderBy("line_id").collect()]
    with open(f"{scratch}/2026-04-29.json", "w") as fh:
        fh.write("\n".join(texts) + "\n")
    got = files.read_daily_json(spark, scratch, "2026-04-29")
    assert got.columns == schemas.FLIGHT_COLUMNS
    want = [ref.flight_line(t) for t in texts]
    assert sorted((r["id"], r["distance"]) for r in got.collect()) == sorted(
        (t["id"], t["distance"]) for t, v in want if v != "malformed")


def test_wildcard_read_and_view(spark, scratch):
    from runway.sources.tables import register_view

    spark.createDataFrame([(1, "a")], "n int, s string").write.json(f"{scratch}/2026-01-01_r")
    spark.createDataFrame([(2, "b")], "n int, s string").write.json(f"{scratch}/2026-01-02_r")
    df = files.read_files(spark, f"{scratch}/*_r", "json", glob="*.json")
    register_view(df, "wildcard_rows")
    assert sorted(r[0] for r in spark.sql("SELECT n FROM wildcard_rows").collect()) == [1, 2]
