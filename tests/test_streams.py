"""Streaming jobs: same results as batch, restarts from checkpoints, watermark modes."""

from __future__ import annotations

import datetime as dt
import json
import os
import time

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from runway import schemas
from runway.operators import visits as ops
from runway.plans import visit_tables as vt
from runway.streaming import sinks, visit_streams as vs
from runway.streaming.topic import read_message_folder
from runway.workspace import new_run


def _bag(df):
    return sorted(repr(tuple(r)) for r in df.collect())


def test_stream_jobs_equal_batch(spark, sf001):
    parsed = vt.parsed_messages(spark, sf001)
    assert _bag(vs.cart_windows(spark, sf001)) == _bag(ops.cart_windows(parsed))
    assert _bag(vs.running_cart_counts(spark, sf001)) == _bag(ops.running_cart_counts(parsed))
    assert _bag(vs.daily_browse_counts_stream(spark, sf001)) == _bag(ops.daily_browse_counts(parsed))
    assert _bag(vs.visit_stream_archive(spark, sf001)) == _bag(parsed.drop("msg_id"))


MESSAGE_ARROW = pa.schema([("msg_id", pa.int64()), ("msg_partition", pa.int32()), ("msg_offset", pa.int64()),
                           ("broker_time", pa.timestamp("us", tz="UTC")), ("payload", pa.binary())])


def _land(folder, name, rows):
    """Write message rows as one Parquet file, arriving after the files before it."""
    table = pa.Table.from_pylist(rows, schema=MESSAGE_ARROW)
    tmp = os.path.join(folder, f".{name}.tmp")
    pq.write_table(table, tmp)
    os.replace(tmp, os.path.join(folder, f"{name}.parquet"))
    time.sleep(1.1)


def _cart(msg_id, when, pid=7):
    # A made-up add-to-cart payload for the test.
    payload = {"date_time": when, "state": "Ohio", "ip_address": "192.0.2.1", "category": "products",
               "sub_cat": "men", "type": "bags", "pid": pid}
    return {"msg_id": msg_id, "msg_partition": 0, "msg_offset": msg_id,
            "broker_time": dt.datetime(2021, 2, 13, tzinfo=dt.timezone.utc), "payload": json.dumps(payload).encode()}


def test_restart_continues_without_loss_or_repeats(spark, sf001, scratch):
    incoming = os.path.join(scratch, "incoming")
    os.makedirs(incoming)
    rows = sorted(spark.read.parquet(f"{sf001}/visit_messages.parquet").collect(), key=lambda r: r["msg_id"])
    half = len(rows) // 2
    _land(incoming, "messages-000", [r.asDict() for r in rows[:half // 2]])
    _land(incoming, "messages-001", [r.asDict() for r in rows[half // 2:half]])
    run = new_run(spark, "test-restart")
    archive, result, counts = run.path("archive"), run.path("windows"), run.path("counts")
    daily = run.path("daily")

    def run_all():
        stream = read_message_folder(spark, incoming, max_files_per_trigger=1)
        vs._finish(vs.start_archive(stream, archive, run.path("cp-archive"), sinks.AVAILABLE_NOW))
        stream = read_message_folder(spark, incoming, max_files_per_trigger=1)
        vs._finish(vs.start_cart_windows(stream, result, run.path("cp-windows"), sinks.AVAILABLE_NOW))
        stream = read_message_folder(spark, incoming, max_files_per_trigger=1)
        vs._finish(vs.start_running_cart_counts(stream, counts, run.path("cp-counts"), sinks.AVAILABLE_NOW))
        stream = read_message_folder(spark, incoming, max_files_per_trigger=1)
        vs._finish(vs.start_daily_browse_counts(stream, daily, run.path("cp-daily"), sinks.AVAILABLE_NOW))

    run_all()
    run_all()
    _land(incoming, "messages-002", [r.asDict() for r in rows[half:]])
    run_all()
    batch = vt.parsed_messages(spark, sf001)
    assert _bag(spark.read.schema(schemas.VISIT_SCHEMA).parquet(archive)) == _bag(batch.drop("msg_id"))
    assert _bag(sinks.read_latest_result(spark, result, schemas.CART_WINDOW_SCHEMA)) == _bag(ops.cart_windows(batch))
    assert _bag(sinks.read_latest_result(spark, counts, vs.RUNNING_COUNT_SCHEMA)) == _bag(ops.running_cart_counts(batch))
    assert _bag(sinks.read_latest_result(spark, daily, schemas.DAILY_BROWSE_SCHEMA)) == _bag(ops.daily_browse_counts(batch))


def _late_data_folder(scratch):
    folder = os.path.join(scratch, "late")
    os.makedirs(folder)
    for i, t in enumerate(["2021-02-13 10:00:05", "2021-02-13 10:10:00", "2021-02-13 10:10:10",
                           "2021-02-13 10:00:10"]):
        _land(folder, f"m{i}", [_cart(i, t)])
    return folder


def _first_window(rows):
    return [r for r in rows if r["window_start_time"] == dt.datetime(2021, 2, 13, 10, 0, 0)]


def test_watermark_modes(spark, scratch):
    folder = _late_data_folder(scratch)
    run = new_run(spark, "test-late")

    stream = read_message_folder(spark, folder, max_files_per_trigger=1)
    vs._finish(vs.start_cart_windows(stream, run.path("complete"), run.path("cp-c"), sinks.AVAILABLE_NOW))
    complete = sinks.read_latest_result(spark, run.path("complete"), schemas.CART_WINDOW_SCHEMA).collect()
    assert [r["product_count"] for r in _first_window(complete)] == [2]

    stream = read_message_folder(spark, folder, max_files_per_trigger=1)
    updated = vs.run_updated_cart_windows(spark, stream, run).collect()
    assert [r["product_count"] for r in _first_window(updated)] == [1]

    stream = read_message_folder(spark, folder, max_files_per_trigger=1)
    closed = vs.run_closed_cart_windows(spark, stream, run).collect()
    assert [r["product_count"] for r in _first_window(closed)] == [1]
    assert all(r["window_start_time"] != dt.datetime(2021, 2, 13, 10, 10, 0) for r in closed)


def test_load_on_arrival_loads_each_file_once(spark, sf001, scratch):
    from runway.sources.files import AVRO

    run = new_run(spark, "test-arrival")
    windows = ops.cart_windows(vt.parsed_messages(spark, sf001)).withColumn("batch_id", F.lit(1))
    incoming = run.path("incoming")
    first, second = windows.randomSplit([0.5, 0.5], seed=3)
    first.repartition(1).write.format(AVRO).save(incoming)
    one = vs.load_arrived_files(spark, incoming, run)
    assert one.rows_loaded == one.table_rows == first.count() > 0
    second.repartition(1).write.format(AVRO).mode("append").save(incoming)
    two = vs.load_arrived_files(spark, incoming, run)
    assert (two.rows_loaded, two.table_rows) == (second.count(), windows.count())
    assert vs.load_arrived_files(spark, incoming, run).rows_loaded == 0
    again = spark.table(run.table("visits_by_categories"))
    assert _bag(again) == _bag(windows.drop("batch_id"))
    assert "batch_id" not in again.columns


def test_clickstream_jobs_start_together(spark, sf001):
    from runway.sources import tables_dir as src

    run = new_run(spark, "test-clickstream")
    queries = vs.start_clickstream(spark, lambda: src.message_stream(spark, sf001), run,
                                   sinks.AVAILABLE_NOW, sinks.AVAILABLE_NOW, sinks.AVAILABLE_NOW)
    for q in queries.values():
        vs._finish(q)
    parsed = vt.parsed_messages(spark, sf001)
    assert spark.read.parquet(run.path("archive")).count() == parsed.count()
    assert _bag(sinks.read_latest_result(spark, run.path("cart_windows"), schemas.CART_WINDOW_SCHEMA)) == _bag(
        ops.cart_windows(parsed))
    assert vs.read_window_files(spark, run.path("cart_windows_avro")).count() > 0
    assert _bag(sinks.read_latest_result(spark, run.path("running_cart_counts"), vs.RUNNING_COUNT_SCHEMA)) == _bag(
        ops.running_cart_counts(parsed))


def test_batch_preview_prints_whole_rows(spark, sf001, capsys):
    from runway.sources import tables_dir as src

    run = new_run(spark, "test-preview")
    query = vs.start_batch_preview(src.message_stream(spark, sf001), run.path("cp"), sinks.AVAILABLE_NOW)
    vs._finish(query)
    out = capsys.readouterr().out
    assert "Batch: 0" in out and "only showing top 10 rows" in out
    assert "..." not in out.split("Batch: 0")[1].splitlines()[3]


def test_streams_read_a_folder_of_part_files_and_nothing_beside_it(spark, sf001, scratch):
    messages = spark.read.parquet(f"{sf001}/visit_messages.parquet")
    messages.repartition(4).write.parquet(f"{scratch}/visit_messages.parquet")
    messages.limit(50).coalesce(1).write.parquet(f"{scratch}/visit_messages_old.parquet")
    parsed = vt.parsed_messages(spark, sf001)
    assert vs.visit_stream_archive(spark, scratch).count() == messages.count()
    assert _bag(vs.running_cart_counts(spark, scratch)) == _bag(ops.running_cart_counts(parsed))
    assert _bag(vs.cart_windows(spark, scratch)) == _bag(ops.cart_windows(parsed))
    assert vs.cart_windows_closed(spark, scratch).count() > 0


def test_failed_batch_leaves_the_result_before_it(spark, scratch):
    write = sinks.keep_latest_result(f"{scratch}/result")
    write(spark.range(3), 0)
    write(spark.range(4), 1)
    failing = spark.range(5).select(F.when(F.col("id") < 4, F.col("id")).otherwise(F.raise_error("made to fail")).cast("long").alias("id"))
    with pytest.raises(Exception, match="made to fail"):
        write(failing, 2)
    assert sinks.read_latest_result(spark, f"{scratch}/result", spark.range(1).schema).count() == 4
    write(spark.range(5), 2)
    assert sinks.read_latest_result(spark, f"{scratch}/result", spark.range(1).schema).count() == 5


def test_running_counts_are_printed_whole(spark, capsys):
    sinks.print_result(spark.range(57).select(F.concat(F.lit("group "), "id").alias("type")), 3)
    lines = capsys.readouterr().out.splitlines()
    assert lines[:2] == ["Batch: 3", "type"] and sorted(lines[2:]) == sorted(f"group {i}" for i in range(57))
