"""Delay reports that stay right when corrected daily files replace earlier ones.

For every file the sums and counts that it adds to each report group are kept.
A correction reads its own lines only: what the file's first version added is
taken back, what the new one adds goes in, and the averages of the touched
groups follow from the sums.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from runway.functions.flights import mean2_of, parse_flight_fields
from runway.operators import flights as ops
from runway.plans.flight_files import REPORT_FIELDS, REPORT_KEYS, REPORT_SCHEMAS, REPORTS, report_of_set
from runway.sources import tables
from runway.workspace import RunSpace, cut_lineage

KEYS = ["flight_date", "airline_code", "source_airport", "destination_airport", "distance_category"]
DELAYS = ["arrival_delay", "departure_delay"]
PARTS = ["lines", *[f"{d}_{part}" for d in DELAYS for part in ("sum", "count")]]
GROUP = ["report", *KEYS]
TABLE = "report_parts"


def file_parts(lines: DataFrame) -> DataFrame:
    """What each file adds to each group of the three reports: its lines, and sum and count of both delays."""
    flights = parse_flight_fields(lines.select("file_name", "line"), REPORT_FIELDS).withColumn(
        "distance_category", ops.distance_category("distance")
    )
    sums = [f(d).alias(f"{d}_{part}") for d in DELAYS for part, f in (("sum", F.sum), ("count", F.count))]
    sets = [["file_name", "flight_date", *REPORT_KEYS[r]] for r in REPORTS]
    grouped = flights.groupingSets(sets, "file_name", *KEYS).agg(
        report_of_set(F.grouping_id()).alias("report"), F.count(F.lit(1)).alias("lines"), *sums
    )
    filled = [F.coalesce(p, F.lit(0)).alias(p) for p in PARTS]
    return grouped.select("file_name", *GROUP, *filled)


def load_files(lines: DataFrame, run: RunSpace) -> None:
    """Take in every file in ``lines``, in place of its earlier version, and publish the reports of its dates."""
    spark, table = lines.sparkSession, run.table(TABLE)
    parts = cut_lineage(file_parts(lines))
    if not tables.table_exists(spark, table):
        tables.create_table(spark, table, parts.schema, run.path("tables", TABLE), ["file_name"])
    names = [r[0] for r in lines.select("file_name").distinct().collect()]
    earlier = spark.table(table).where(F.col("file_name").isin(names)).select("flight_date")
    dates = [r[0] for r in earlier.union(parts.select("flight_date")).distinct().collect()]
    tables.replace_units(parts, table, "file_name", names)
    publish_reports(spark, run, dates)


def publish_reports(spark: SparkSession, run: RunSpace, dates: list[dt.date | None]) -> None:
    """Replace the given flight dates in the three report tables by the current figures."""
    on_dates = F.lit(False)
    for date in dates:
        on_dates = on_dates | F.col("flight_date").eqNullSafe(F.lit(date).cast("date"))
    current = cut_lineage(current_reports(spark, run).where(on_dates))
    for report in REPORTS:
        rows = current.where(F.col("report") == report).select(*REPORT_SCHEMAS[report].names)
        name = run.table(report)
        tables.create_table(spark, name, rows.schema, run.path("tables", report), ["flight_date"])
        tables.replace_units(rows, name, "flight_date", [tables.NULL_PARTITION if d is None else str(d) for d in dates])


def _averages(prefix: str, total: dict[str, Column]) -> list[Column]:
    return [mean2_of(total[f"{d}_sum"], total[f"{d}_count"]).alias(f"{prefix}avg_{d}") for d in DELAYS]


def current_reports(spark: SparkSession, run: RunSpace) -> DataFrame:
    """The three reports over the newest versions of all files, one row per group that has lines."""
    totals = spark.table(run.table(TABLE)).groupBy(*GROUP).agg(*[F.sum(p).alias(p) for p in PARTS])
    return totals.where("lines > 0").select(*GROUP, "lines", *_averages("", {p: F.col(p) for p in PARTS}))


def apply_corrections(lines: DataFrame, run: RunSpace) -> DataFrame:
    """Replace the files in ``lines`` by these versions, in file_name order, and list what each one changed.

    Every file is given whole; one that lost all its lines is given as a row
    with a null line. Returns a row per file and report group whose number of
    lines the correction changed: file_name, the group, old and new lines and
    averages over all files. A group left without lines has null averages. A
    correction that is applied again changes nothing.
    """
    spark = lines.sparkSession
    held = spark.table(run.table(TABLE))
    names = F.broadcast(lines.select("file_name").distinct())
    taken_back = held.join(names, "file_name", "left_semi").select(
        "file_name", *GROUP, *[(-F.col(p)).alias(p) for p in PARTS]
    )
    changes = (
        taken_back.unionByName(file_parts(lines)).groupBy("file_name", *GROUP).agg(*[F.sum(p).alias(p) for p in PARTS])
    )
    changes = cut_lineage(changes.where(" or ".join(f"{p} != 0" for p in PARTS)))
    # Totals before any of the corrections, for the touched groups only.
    touched = changes.select(*[F.col(g).alias(f"_{g}") for g in GROUP]).distinct()
    same = F.lit(True)
    for g in GROUP:
        same = same & F.col(g).eqNullSafe(F.col(f"_{g}"))
    before = held.join(touched, same, "left_semi").withColumn("file_name", F.lit(None).cast("string"))
    before = before.groupBy("file_name", *GROUP).agg(*[F.sum(p).alias(p) for p in PARTS])
    # One row per correction of a group, after the one with its total so far.
    in_turn = Window.partitionBy(*GROUP).orderBy(F.asc_nulls_first("file_name")).rowsBetween(Window.unboundedPreceding, 0)
    totals = before.select("file_name", *GROUP, *PARTS).unionByName(changes)
    running = totals.select("*", *[F.sum(p).over(in_turn).alias(f"new_{p}") for p in PARTS])
    new = {p: F.col(f"new_{p}") for p in PARTS}
    old = {p: F.col(f"new_{p}") - F.col(p) for p in PARTS}
    arrival, departure = (list(pair) for pair in zip(_averages("old_", old), _averages("new_", new)))
    listed = running.where("file_name is not null and lines != 0").select(
        "file_name", *GROUP, old["lines"].alias("old_lines"), new["lines"].alias("new_lines"), *arrival, *departure
    )
    result = cut_lineage(listed)
    load_files(lines, run)
    return result
