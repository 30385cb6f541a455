"""Tables and archives that outlast one run: restarts, repeated deliveries, corrections and required fields.

Rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from runway import schemas
from runway.operators import visits as ops
from runway.plans import range_sync, report_refresh, visit_tables, window_pipeline
from runway.sources import tables
from runway.streaming import visit_streams
from runway.workspace import new_run

UTC = dt.timezone.utc


def visit(minute: int, pid: int | None = None, **other) -> bytes:
    time = f"2026-05-25 {minute // 60:02d}:{minute % 60:02d}:00"
    return json.dumps({"date_time": time, "state": "Here", "category": "products", "type": "hats", "pid": pid} | other).encode()


def land(spark, folder, rows):
    """Messages as one new file of the topic folder."""
    at = dt.datetime(2026, 5, 25, tzinfo=UTC)
    full = [(i, 0, i, at, payload) for i, payload in rows]
    spark.createDataFrame(full, schemas.MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def test_copies_in_later_batches_are_not_archived_again(spark, scratch):
    run, topic = new_run(spark, "clean"), f"{scratch}/topic"

    def process():
        messages = spark.readStream.schema(schemas.MESSAGE_SCHEMA).parquet(topic)
        visits, rejected = visit_streams.run_clean_archive(spark, messages, run)
        return sorted(r.msg_id for r in visits.collect()), sorted(r.msg_id for r in rejected.collect())

    undated = b'{"pid": 7}'
    land(spark, topic, [(3, visit(1)), (1, visit(1)), (2, b"broken"), (4, visit(2)), (5, undated)])
    assert process() == ([1, 4, 5], [2])
    land(spark, topic, [(6, visit(1)), (7, visit(1, extra=1)), (8, b"broken"), (9, None)])
    land(spark, topic, [(10, undated), (11, visit(2)), (12, visit(3))])
    assert process() == ([1, 4, 5, 7, 12], [2, 8, 9])
    assert process() == ([1, 4, 5, 7, 12], [2, 8, 9])


def carts(spark, rows):
    """Cart visits from (hour of delivery, minute of the visit, product)."""
    day = dt.datetime(2026, 5, 25, tzinfo=UTC)
    full = [(day + dt.timedelta(hours=h), day + dt.timedelta(minutes=m), "products", "hats", "Here", pid) for h, m, pid in rows]
    return spark.createDataFrame(full, "broker_time timestamp, date_time timestamp, category string, type string, state string, pid int")


def test_window_pipeline_goes_on_where_it_stopped(spark):
    first = [(0, 1, 5), (0, 10, 6), (1, 2, 7), (1, 70, 8)]
    later = [(2, 75, 9), (2, 130, 1), (3, 131, 2), (4, 300, 3)]
    run = new_run(spark, "pipeline")

    def table(rows, run):
        got = window_pipeline.run_window_pipeline(carts(spark, rows), run).collect()
        return sorted((r.window_start_time.minute + 60 * r.window_start_time.hour, r.pids_incart, r.closed_by.hour, r.table_rows) for r in got)

    half = table(first, run)
    # Minute 2 comes an hour late; minute 10 is closed by the delivery of hour 1.
    assert [(m, pids, hour, rows) for m, pids, hour, rows in half] == [(1, [5], 0, 1), (10, [6], 1, 2)]
    whole = table(first + later, run)
    assert whole == [(1, [5], 0, 1), (10, [6], 1, 2), (70, [8], 2, 4), (75, [9], 2, 4), (130, [1], 4, 6), (131, [2], 4, 6)]
    assert table(first + later, run) == whole
    assert table(first + later, new_run(spark, "pipeline-at-once")) == whole


@pytest.mark.parametrize("mode", tables.LOAD_MODES)
def test_required_fields_refuse_nulls(spark, mode):
    run = new_run(spark, "required")
    fields = [{"name": "day", "type": "DATE", "mode": "REQUIRED"}, {"name": "n", "type": "INTEGER", "mode": "REQUIRED"}]
    table = run.table("strict")
    tables.create_table_from_fields(spark, table, fields, run.path("strict"), ["day"])
    day = dt.date(2026, 5, 1)
    tables.load(spark.createDataFrame([(day, 1)], "day date, n long"), table, mode)
    for bad in ([(day, 2), (day, None)], [(None, 3)]):
        with pytest.raises(Exception, match="null in required column"):
            tables.load(spark.createDataFrame(bad, "day date, n long"), table, mode)
    assert [tuple(r) for r in spark.table(table).select("day", "n").collect()] == [(day, 1)]


def test_only_differing_id_ranges_are_replaced(spark):
    run = new_run(spark, "sync")
    source = spark.range(1000).select("id", (F.col("id") % 7).alias("a"), F.lit(None).cast("long").alias("b"))
    source = source.where("id != 950").union(source.where("id = 20"))
    moved = F.col("id") == 101
    copy = source.where("id not in (20, 555)").select(
        "id", F.when(~moved, F.col("a")).alias("a"), F.when(moved, F.col("a")).otherwise(F.col("b")).alias("b")
    )
    copy = copy.union(source.where("id = 20").limit(1)).union(spark.createDataFrame([(950, 5, None), (2001, 1, 1)], "id long, a long, b long"))
    table = run.table("copy")
    range_sync.create_copy(copy, table, run.path("copy"), width=50)
    before = {r[0] for r in spark.table(table).where("id_range = 3").select(F.input_file_name()).collect()}
    assert range_sync.differing_ranges(range_sync.with_range(source, 50), spark.table(table)) == [0, 2, 11, 19, 40]
    got = sorted(map(tuple, range_sync.update_copy(source, table, 50).collect()))
    assert got == [(20, "changed", 2, 1), (101, "changed", 1, 1), (555, "inserted", 1, 0), (950, "deleted", 0, 1), (2001, "deleted", 0, 1)]
    after = spark.table(table)
    assert {r[0] for r in after.where("id_range = 3").select(F.input_file_name()).collect()} == before
    assert after.drop("id_range").exceptAll(source).isEmpty() and source.exceptAll(after.drop("id_range")).isEmpty()
    assert range_sync.update_copy(source, table, 50).isEmpty()


def test_wide_ranges_are_read_again_only_in_part(spark, monkeypatch):
    source = spark.range(100_000).select((F.col("id") * 500 - 7_000_000).alias("id"), (F.col("id") % 7).alias("a"))
    width = range_sync.range_width(source, ranges=20)
    assert range_sync.range_width(source.limit(0)) == range_sync.range_width(source.limit(1)) == range_sync.STEP
    # Every 4,000th row was changed; the first rows were deleted and the last are new.
    number = (F.col("id") + 7_000_000) / 500
    copy = source.where(number < 90_000).withColumn("a", F.when(number % 4000 != 9, F.col("a")))
    source = source.where(number >= 1000)
    run = new_run(spark, "wide")
    table = run.table("copy")
    range_sync.create_copy(copy, table, run.path("copy"), width)
    assert len(tables.table_partitions(spark, table)) <= 21
    read = []
    changed_ids = range_sync.changed_ids
    monkeypatch.setattr(range_sync, "changed_ids", lambda again, before: read.append(again.count()) or changed_ids(again, before))
    changes = range_sync.update_copy(source, table, width)
    assert {r.change: r["count"] for r in changes.groupBy("change").count().collect()} == {"changed": 22, "inserted": 10_000, "deleted": 1000}
    assert read == [10_022]
    after = spark.table(table).drop("id_range")
    assert after.exceptAll(source).isEmpty() and source.exceptAll(after).isEmpty()
    assert range_sync.update_copy(source, table, width).isEmpty()


def flight(airline: str, delay: int, day: str = "2026-03-02") -> str:
    fields = {"flight_date": day, "airline_code": airline, "source_airport": "AAA", "destination_airport": "BBB"}
    return json.dumps(fields | {"distance": 100, "arrival_delay": delay, "departure_delay": None})


def test_corrected_files_change_only_their_share(spark):
    run = new_run(spark, "refresh")
    files = {"1.json": [flight("X", 10), flight("X", 20), flight("Y", 1)], "2.json": [flight("X", 60), flight("Z", 5, "2026-03-03")]}

    def lines(of):
        return spark.createDataFrame([(f, line) for f, rows in of.items() for line in rows or [None]], "file_name string, line string")

    report_refresh.load_files(lines(files), run)
    fixed = {"1.json": [flight("X", 10)], "2.json": []}
    changes = report_refresh.apply_corrections(lines(fixed), run)
    got = changes.where("report = 'delay_by_airline'").orderBy("file_name", "airline_code").select(
        "file_name", "airline_code", "old_lines", "new_lines", "old_avg_arrival_delay", "new_avg_arrival_delay"
    )
    assert [tuple(r) for r in got.collect()] == [
        ("1.json", "X", 3, 2, 30.0, 35.0), ("1.json", "Y", 1, 0, 1.0, None),
        ("2.json", "X", 2, 1, 35.0, 10.0), ("2.json", "Z", 1, 0, 5.0, None),
    ]
    table = spark.table(run.table("delay_by_airline"))
    assert [(r.airline_code, r.avg_arrival_delay) for r in table.collect()] == [("X", 10.0)]
    assert report_refresh.apply_corrections(lines(fixed), run).isEmpty()
    # A correction of figures alone keeps the number of lines but still reaches the reports.
    assert report_refresh.apply_corrections(lines({"1.json": [flight("X", 12)]}), run).isEmpty()
    spark.catalog.refreshTable(run.table("delay_by_airline").replace("`", ""))
    assert [r.avg_arrival_delay for r in spark.table(run.table("delay_by_airline")).collect()] == [12.0]


def test_visitors_of_any_range_come_from_daily_sketches(spark):
    day = dt.datetime(2026, 4, 20, 12, tzinfo=UTC)
    # Every address comes on three neighbouring days of eleven.
    visits = spark.range(6000).select(
        F.concat(F.lit("10.0."), "id").alias("ip_address"), F.explode(F.array(*[F.lit(i) for i in (0, 1, 2, 2)])).alias("n"),
        (F.col("id") % 9).cast("int").alias("first"),
    )
    seconds = F.lit(int(day.timestamp())) + (F.col("first") + F.col("n")) * 86400
    visits = visits.select("ip_address", F.timestamp_seconds(seconds).alias("date_time"))
    run = new_run(spark, "sketches")
    stored = visit_tables.store_visitor_sketches(visits, run.table("daily"), run.path("daily"))
    got = {((r.from_date - day.date()).days, (r.to_date - day.date()).days): r.visitors for r in ops.visitors_between(stored).collect()}
    assert len(got) == 66
    for (first, last), visitors in got.items():
        exact = sum(6000 // 9 + (start < 6000 % 9) for start in range(9) if start <= last and start + 2 >= first)
        assert abs(visitors - exact) <= 0.05 * exact
    assert ops.visitors_between(stored.limit(0)).collect() == []
