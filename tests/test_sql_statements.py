"""Every job that plain SQL can state, compared with its SQL over the odd-row tables."""

from __future__ import annotations

import pytest

from runway.plans import archive_upkeep as au
from runway.plans import flight_files as ff
from runway.plans import flight_tables as ft
from runway.plans import table_import as ti
from runway.plans import visit_tables as vt
from runway.plans import window_pipeline as wp
from runway.streaming import visit_streams as vs
from tests.sql_check import assert_same_rows

CASES = [
    (ft.delay_by_airline_report, ft.DELAY_BY_AIRLINE_SQL),
    (ft.delay_by_route_report, ft.DELAY_BY_ROUTE_SQL),
    (ft.distance_band_rows, ft.DISTANCE_BANDS_SQL),
    (ft.delay_by_distance_report, ft.DELAY_BY_DISTANCE_SQL),
    (ft.flights_per_day_check, ft.FLIGHTS_PER_DAY_SQL),
    (ti.flight_table_import, ti.FLIGHT_TABLE_IMPORT_SQL),
    (ti.flight_text_import, ti.FLIGHT_TEXT_IMPORT_SQL),
    (ti.flight_incremental_import, ti.FLIGHT_INCREMENTAL_IMPORT_SQL),
    (ti.flight_import_reconcile, ti.FLIGHT_IMPORT_RECONCILE_SQL),
    (ff.daily_json_scan, ff.DAILY_JSON_SCAN_SQL),
    (ff.flight_line_validation, ff.FLIGHT_LINE_VALIDATION_SQL),
    (ff.flight_line_quarantine, ff.FLIGHT_LINE_QUARANTINE_SQL),
    (ff.flight_files_ingest, ff.FLIGHT_FILES_INGEST_SQL),
    (ff.report_json_export, ff.REPORT_JSON_EXPORT_SQL),
    (ff.flight_backfill_strict, ff.FLIGHT_BACKFILL_STRICT_SQL),
    (ff.flight_report_day, ff.FLIGHT_REPORT_DAY_SQL),
    (ff.flight_report_backfill, ff.FLIGHT_REPORT_BACKFILL_SQL),
    (ff.report_table_load, ff.REPORT_TABLE_LOAD_SQL),
    (ff.flight_report_restate, ff.FLIGHT_REPORT_RESTATE_SQL),
    (ff.flight_table_create, ff.FLIGHT_TABLE_CREATE_SQL),
    (ft.airline_delay_trend, ft.AIRLINE_DELAY_TREND_SQL),
    (vt.cart_windows_closed_rows, vt.CART_WINDOWS_CLOSED_ROWS_SQL),
    (vt.cart_windows_update_rows, vt.CART_WINDOWS_UPDATE_ROWS_SQL),
    (vt.daily_top_products, vt.DAILY_TOP_PRODUCTS_SQL),
    (vt.carted_together, vt.CARTED_TOGETHER_SQL),
    (vt.visitor_sessions, vt.VISITOR_SESSIONS_SQL),
    (vt.visit_url_parse, vt.VISIT_URL_PARSE_SQL),
    (vt.visit_event_encode, vt.VISIT_EVENT_ENCODE_SQL),
    (vt.visit_event_publish, vt.VISIT_EVENT_PUBLISH_SQL),
    (vt.visit_payload_parse, vt.VISIT_PAYLOAD_PARSE_SQL),
    (vt.malformed_visit_messages, vt.MALFORMED_VISIT_MESSAGES_SQL),
    (vt.cart_events, vt.CART_EVENTS_SQL),
    (vt.late_visit_events, vt.LATE_VISIT_EVENTS_SQL),
    (vt.visit_archive_partitioned, vt.VISIT_ARCHIVE_PARTITIONED_SQL),
    (vt.archive_row_count, vt.ARCHIVE_ROW_COUNT_SQL),
    (vt.table_load_audit, vt.TABLE_LOAD_AUDIT_SQL),
    (vt.browse_events, vt.BROWSE_EVENTS_SQL),
    (vt.daily_browse_counts, vt.DAILY_BROWSE_COUNTS_SQL),
    (vt.daily_browse_counts_clean, vt.DAILY_BROWSE_COUNTS_CLEAN_SQL),
    (vt.browse_summary_load, vt.BROWSE_SUMMARY_LOAD_SQL),
    (vt.cart_windows_history, vt.CART_WINDOWS_HISTORY_SQL),
    (vs.cart_windows, vs.CART_WINDOWS_SQL),
    (vs.running_cart_counts, vs.RUNNING_CART_COUNTS_SQL),
    (vs.daily_browse_counts_stream, vs.DAILY_BROWSE_COUNTS_STREAM_SQL),
    (vs.visit_stream_archive, vs.VISIT_STREAM_ARCHIVE_SQL),
    (vs.busiest_products_stream, vs.BUSIEST_PRODUCTS_SQL),
    (vs.visit_dedup_archive, vs.VISIT_DEDUP_ARCHIVE_SQL),
    (wp.cart_window_pipeline, wp.CART_WINDOW_PIPELINE_SQL),
    (ft.knock_on_delays, ft.KNOCK_ON_DELAYS_SQL),
    (vt.clickstream_audit, vt.CLICKSTREAM_AUDIT_SQL),
    (au.archive_repair, au.ARCHIVE_REPAIR_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_its_sql(spark, data_root, job, sql):
    tables = f"{data_root}/odd"
    assert_same_rows(job(spark, tables), tables, sql)
