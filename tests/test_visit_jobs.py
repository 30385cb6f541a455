"""Clickstream batch jobs: watermark lateness, windows, archive rewrites and loads."""

from __future__ import annotations

import collections
import datetime as dt
import os

from pyspark.sql import functions as F

from runway import schemas
from runway.operators import visits as ops
from runway.plans import visit_tables as vt
from runway.sources import tables_dir as src
from tests import plain_parsers as ref


def test_late_visits_match_a_running_maximum(spark, sf001):
    msgs = sorted(src.visit_messages(spark, sf001).collect(), key=lambda r: r["msg_id"])
    want = {}
    high = None
    for m in msgs:
        v = ref.visit_payload(m["payload"])
        if v["pid"] is None or v["date_time"] is None:
            continue
        if high is not None and v["date_time"] < high - dt.timedelta(minutes=2):
            want[m["msg_id"]] = (v["date_time"], high - dt.timedelta(minutes=2))
        high = v["date_time"] if high is None else max(high, v["date_time"])
    got = {r["msg_id"]: (r["date_time"], r["watermark_time"]) for r in vt.late_visit_events(spark, sf001).collect()}
    assert got == want and want


def test_late_visits_hand_made(spark):
    times = ["10:00:05", "10:10:00", "10:10:10", "10:00:10", "10:08:30", "10:07:59"]
    rows = [(i, dt.datetime.fromisoformat(f"2021-02-13 {t}"), 7) for i, t in enumerate(times)]
    rows.append((99, None, 7))
    df = spark.createDataFrame(rows, "msg_id bigint, date_time timestamp, pid int")
    got = {r["msg_id"] for r in ops.late_cart_visits(df).collect()}
    assert got == {3, 5}


def test_replayed_windows_keep_visits_without_broker_time(spark):
    rows = [("10:00:05", "10:01", 1), ("12:00:05", None, 2), ("11:00:05", "11:01", 3), ("10:30:00", "12:01", 4)]
    day = "2021-02-13 "
    visits = spark.createDataFrame(
        [(day + t, broker and day + broker, pid, "c", "t", "s") for t, broker, pid in rows],
        "date_time string, broker_time string, pid int, category string, type string, state string",
    ).withColumns({c: F.col(c).cast("timestamp") for c in ("date_time", "broker_time")})
    got = ops.replayed_cart_windows(visits).collect()
    # The last visit is late; the one without a broker time does not make the third late.
    assert sorted(r.pids_incart for r in got) == [[1], [2], [3]]


def test_cart_windows_history_matches_brute_force(spark, sf001):
    archive = src.visit_archive(spark, sf001).collect()
    groups = collections.defaultdict(list)
    for r in archive:
        if r["pid"] is None or r["date_time"] is None:
            continue
        epoch = int(r["date_time"].replace(tzinfo=dt.timezone.utc).timestamp())
        start = dt.datetime.fromtimestamp(epoch - epoch % 30, dt.timezone.utc).replace(tzinfo=None)
        groups[(start, r["category"], r["type"], r["state"])].append(r["pid"])
    got = {(r[0], r[2], r[3], r[4]): (r[1], list(r[5]), r[6]) for r in vt.cart_windows_history(spark, sf001).collect()}
    assert set(got) == set(groups)
    for k, pids in groups.items():
        assert got[k] == (k[0] + dt.timedelta(seconds=30), sorted(pids), len(pids))


def test_hand_made_windows_and_counts(spark):
    # Made-up visits for the test, on the 30-second window edges.
    rows = [
        ("products", dt.datetime(2021, 2, 13, 10, 0, 5), "bags", 7, "Ohio"),
        ("products", dt.datetime(2021, 2, 13, 10, 0, 29), "bags", 7, "Ohio"),
        ("products", dt.datetime(2021, 2, 13, 10, 0, 30), "bags", 9, "Ohio"),
        ("women", dt.datetime(2021, 2, 13, 10, 0, 31), "perfumes", None, "Ohio"),
        ("products", None, "bags", 3, "Ohio"),
    ]
    df = spark.createDataFrame(rows, "category string, date_time timestamp, type string, pid int, state string")
    df = df.withColumn("sub_category", F.lit(None).cast("string")).withColumn("ip_address", F.lit(None).cast("string"))
    windows = sorted((r["window_start_time"].second, list(r["pids_incart"]), r["product_count"])
                     for r in ops.cart_windows(df).collect())
    assert windows == [(0, [7, 7], 2), (30, [9], 1)]
    counts = {(r[0], r[1], r[2]): r[3] for r in ops.running_cart_counts(df).collect()}
    assert counts == {("products", "bags", "Ohio"): 4}
    daily = ops.daily_browse_counts(df).collect()
    assert [(str(r[0]), r[1], r[2], r[3], r[4]) for r in daily] == [("2021-02-13", "perfumes", "Ohio", "women", 1)]


def test_event_date_ignores_session_zone(spark):
    df = spark.createDataFrame([(dt.datetime(2026, 5, 25, 23, 30),)], "date_time timestamp")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        got = ops.with_event_date(df).first()["event_date"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == dt.date(2026, 5, 25)


def test_archive_rewrite_by_date(spark, sf001, scratch):
    folder = vt.partition_by_event_date(src.visit_archive(spark, sf001), f"{scratch}/by_date")
    parts = sorted(os.listdir(folder))
    assert "event_date=__HIVE_DEFAULT_PARTITION__" in parts
    one = vt.read_dated_archive(spark, folder).where(F.col("event_date") == dt.date(2026, 5, 1))
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(event_date" in plan
    want = [r for r in src.visit_archive(spark, sf001).collect()
            if r["date_time"] is not None and r["date_time"].date() == dt.date(2026, 5, 1)]
    assert sorted(map(repr, one.drop("event_date").collect())) == sorted(map(repr, want))
    nulls = vt.read_dated_archive(spark, folder).where(F.col("event_date").isNull()).count()
    assert nulls == sum(1 for r in src.visit_archive(spark, sf001).collect() if r["date_time"] is None)


def test_browse_summary_rerun_keeps_the_same_table(spark, sf001):
    from runway.sources import tables
    from runway.workspace import new_run

    run = new_run(spark, "test-browse")
    archive = tables.register_external_table(spark, run.table("archive"), schemas.VISIT_SCHEMA,
                                             src.table_path(sf001, "visit_archive"))
    table = run.table("visits_by_day")
    first = vt.browse_summary_run(spark, archive, run.path("snap"), table, run.path("t"), "1")
    rows1 = sorted(map(repr, spark.table(table).collect()))
    second = vt.browse_summary_run(spark, archive, run.path("snap"), table, run.path("t"), "2")
    rows2 = sorted(map(repr, spark.table(table).collect()))
    assert rows1 == rows2
    assert first.table_rows == second.table_rows == first.rows_loaded
    assert first.rows_loaded == ops.daily_browse_counts(archive).count()
    snaps = sorted(os.listdir(run.path("snap")))
    assert len(snaps) == 2
    assert len([f for f in os.listdir(f"{run.path('snap')}/{snaps[0]}") if f.endswith(".parquet")]) == 1


def test_load_audit_counts_the_written_table(spark, sf001):
    rows = vt.table_load_audit(spark, sf001).orderBy("load_no").collect()
    n = src.visit_archive(spark, sf001).count()
    assert [tuple(r) for r in rows] == [(1, n, n), (2, n, 2 * n)]


def test_preview_rows_are_whole_parsed_messages(spark, sf001):
    preview = vt.batch_preview(spark, sf001).collect()
    full = {r["msg_id"]: r for r in vt.visit_payload_parse(spark, sf001).collect()}
    assert len(preview) == 10 and len({r["msg_id"] for r in preview}) == 10
    assert all(full[r["msg_id"]] == r for r in preview)
