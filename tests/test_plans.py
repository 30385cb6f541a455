"""Shapes of the physical plans the jobs rely on at scale."""

from __future__ import annotations

from runway.plans import flight_files as ff
from runway.plans import visit_tables as vt
from runway.operators import visits as ops
from runway.sources import tables_dir as src


def _plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_three_reports_share_one_parse_and_one_exchange(spark, sf001):
    plan = _plan(ff.all_reports_of_all_runs(src.flight_lines(spark, sf001)))
    assert plan.count("Expand") == 1
    assert plan.count("ENSURE_REQUIREMENTS") == 1
    assert plan.count("FileScan parquet") == 1
    assert "partial_sum" in plan


def test_daily_counts_aggregate_before_the_shuffle(spark, sf001):
    plan = _plan(ops.daily_browse_counts(src.visit_archive(spark, sf001)))
    assert "partial_count" in plan
    assert plan.count("Exchange hashpartitioning") == 1
    assert "ReadSchema: struct<category:string,date_time:timestamp,type:string,pid:int,state:string>" in plan


def test_lateness_broadcasts_only_the_slice_table(spark, sf001):
    plan = _plan(vt.late_visit_events(spark, sf001))
    assert plan.count("BroadcastExchange") == 1
    broadcast_side = plan.split("BroadcastExchange")[1]
    assert "HashAggregate(keys=[slice" in broadcast_side
    assert "rangepartitioning(msg_id" in plan


def test_day_scan_reads_two_columns_of_one_file(spark, sf001):
    plan = _plan(ff.daily_json_scan(spark, sf001, "2026-04-29"))
    assert "ReadSchema: struct<file_name:string,line:string>" in plan
    assert "EqualTo(file_name,2026-04-29.json)" in plan
