"""Jobs over the daily flight files: scan, validation, reports, loads and backfills.

The daily files arrive as lines of text (``flight_lines``: line_id,
file_name, line). Every job parses lines with the declared twelve-field
schema (``parse_flight_lines``); nothing is inferred.

Report tables are partitioned by ``flight_date`` and, below it, by the run
date that produced the rows. A file may hold late lines for the day before,
so two runs can report the same flight date; keeping the run date in the
partition lets a rerun replace exactly its own rows.
"""

from __future__ import annotations

import datetime as dt
import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from runway import schemas
from runway.functions.flights import mean2_of, parse_flight_fields, parse_flight_lines
from runway.operators import flights as ops
from runway.sources import files, tables
from runway.sources import tables_dir as src
from runway.workspace import RunSpace, cut_lineage, new_run

# The run date the single-day jobs use when none is given.
DEFAULT_RUN_DATE = "2026-04-29"

REPORTS = {
    "delay_by_airline": ops.delay_by_airline,
    "delay_by_route": ops.delay_by_route,
    "delay_by_distance": ops.delay_by_distance,
}

# The flight fields that the reports read.
REPORT_FIELDS = [
    "flight_date", "airline_code", "source_airport", "destination_airport", "distance", "arrival_delay", "departure_delay",
]

_MEASURES = [
    T.StructField("avg_arrival_delay", T.DoubleType()),
    T.StructField("avg_departure_delay", T.DoubleType()),
]
REPORT_SCHEMAS = {
    "delay_by_airline": T.StructType(
        [T.StructField("flight_date", T.DateType()), T.StructField("airline_code", T.StringType())]
        + _MEASURES
    ),
    "delay_by_route": T.StructType(
        [
            T.StructField("flight_date", T.DateType()),
            T.StructField("source_airport", T.StringType()),
            T.StructField("destination_airport", T.StringType()),
        ]
        + _MEASURES
    ),
    "delay_by_distance": T.StructType(
        [T.StructField("flight_date", T.DateType()), T.StructField("distance_category", T.IntegerType())]
        + _MEASURES
    ),
}


def _report_order(report: str) -> list | None:
    """Sort order of an exported report: the distance report by band, unbanded first."""
    if report == "delay_by_distance":
        return [F.asc_nulls_first("distance_category"), F.col("flight_date")]
    return None


def _attempt_id() -> str:
    """A new folder name for one attempt's exports (UTC time, then a random suffix)."""
    return f"{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:6]}"


def _run_date_of(file_name_col: str = "file_name"):
    """The run date of a daily file, from its ``yyyy-MM-dd.json`` name."""
    return F.to_date(F.regexp_extract(F.col(file_name_col), r"^(\d{4}-\d{2}-\d{2})\.json$", 1))


# ---------------------------------------------------------------- day scan


def daily_json_scan(spark: SparkSession, tables_dir: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """Typed flight rows of one run date's daily file, read with the declared schema."""
    return files.daily_rows_from_lines(src.flight_lines(spark, tables_dir), run_date)


# -------------------------------------------------------------- validation


def line_verdicts(lines: DataFrame) -> DataFrame:
    """Each line with its verdict (see ``parse_flight_lines``)."""
    return parse_flight_lines(lines)


def judged_lines(lines: DataFrame) -> DataFrame:
    """line_id, file_name and verdict of every line, with the text of failing ones, written once."""
    bad_text = F.when(F.col("verdict") != "ok", F.col("line")).alias("line")
    return cut_lineage(line_verdicts(lines).select("line_id", "file_name", "verdict", bad_text))


def file_names(rows: DataFrame) -> list[str]:
    """The daily files that rows come from, one name per day."""
    return [r[0] for r in rows.select("file_name").distinct().collect()]


def write_quarantine(parsed: DataFrame, table: str, location: str) -> tables.LoadResult:
    """Keep the lines that are not ``ok``, with verdict and text, in a quarantine table.

    The table is partitioned by file name; writing a file's lines again
    replaces its earlier quarantine rows, also when no line fails any more.
    ``parsed`` is read more than once, so it should be a written result.
    """
    spark = parsed.sparkSession
    bad = parsed.where(F.col("verdict") != "ok").select("line_id", "verdict", "line", "file_name")
    if not tables.table_exists(spark, table):
        tables.create_table(spark, table, bad.schema, location, partition_by=["file_name"])
    return tables.replace_units(bad, table, "file_name", file_names(parsed))


def flight_line_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict of every line of the daily files; failing lines go to a quarantine table."""
    run = new_run(spark, "line-validation")
    parsed = judged_lines(src.flight_lines(spark, tables_dir))
    write_quarantine(parsed, run.table("flight_line_quarantine"), run.path("quarantine"))
    return parsed.select("line_id", "file_name", "verdict")


def flight_line_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quarantine after validating every daily file: failing lines with verdict and text."""
    run = new_run(spark, "line-quarantine")
    parsed = judged_lines(src.flight_lines(spark, tables_dir))
    table = run.table("flight_line_quarantine")
    write_quarantine(parsed, table, run.path("quarantine"))
    return spark.table(table).select("line_id", "file_name", "verdict", "line")


# ----------------------------------------------------------- report export


def export_report(
    flights: DataFrame, report: str, root: str, run_date: str, files_per_report: int = 1
) -> str:
    """Compute one report over ``flights`` and export it as JSON; returns the folder."""
    df = REPORTS[report](flights)
    return files.write_report(
        df, root, run_date, report, files=files_per_report, order_by=_report_order(report)
    )


def read_report(spark: SparkSession, folder: str, report: str) -> DataFrame:
    """Rows of an exported report folder, with the report's column types."""
    return spark.read.schema(REPORT_SCHEMAS[report]).option("dateFormat", "yyyy-MM-dd").json(folder)


def report_json_export(
    spark: SparkSession, tables_dir: str, run_date: str = DEFAULT_RUN_DATE, out_root: str | None = None
) -> DataFrame:
    """Export one run date's airline report as a single JSON file; return it read back.

    The folder is ``<out root>/<run date>_delay_by_airline``; the job fails,
    leaving it unchanged, when it already exists.
    """
    root = out_root or new_run(spark, "report-export").path("reports")
    flights = files.daily_rows_from_lines(src.flight_lines(spark, tables_dir), run_date)
    folder = export_report(flights, "delay_by_airline", root, run_date)
    return read_report(spark, folder, "delay_by_airline")


# ------------------------------------------------------------ report tables


def _report_table_schema(report: str) -> T.StructType:
    return T.StructType(REPORT_SCHEMAS[report].fields + [T.StructField("run_date", T.DateType())])


def ensure_report_tables(spark: SparkSession, run: RunSpace) -> dict[str, str]:
    """Create the three report tables when missing; returns report -> table name."""
    names = {}
    for report in REPORTS:
        name = run.table(report)
        tables.create_table(
            spark, name, _report_table_schema(report), run.path("tables", report),
            partition_by=["flight_date", "run_date"],
        )
        names[report] = name
    return names


def flight_report_run(
    spark: SparkSession, lines: DataFrame, run_date: str, run: RunSpace
) -> dict[str, tables.LoadResult]:
    """The daily report job for one run date.

    Parses that day's file once, computes the three reports in one
    grouping-sets aggregation (saved once in the run folder), exports each
    as JSON to ``<exports>/<attempt>/<run date>_<report>`` and loads the
    exported files into the report tables, replacing that run's earlier
    rows. Every attempt exports into a new folder, since an export never
    overwrites one.
    """
    day = lines.where(F.col("file_name") == files.daily_file_name(run_date))
    combined = cut_lineage(all_reports_of_all_runs(day))
    report_tables = ensure_report_tables(spark, run)
    exports = run.path("exports", _attempt_id())
    results = {}
    for report in REPORTS:
        rows = rows_of_report(combined, report).drop("run_date")
        folder = files.write_report(rows, exports, run_date, report, order_by=_report_order(report))
        results[report] = tables.load_json(
            spark, folder, report_tables[report], run.path("tables", report),
            partition_by=["flight_date", "run_date"], schema=REPORT_SCHEMAS[report],
            extra_columns={"run_date": F.lit(run_date).cast("date")}, unit="run_date", unit_values=[run_date],
        )
    return results


def report_groups(spark: SparkSession, run: RunSpace, run_date: str | None = None) -> DataFrame:
    """Rows per run date, report and flight date in the report tables."""
    parts = []
    for report in REPORTS:
        t = spark.table(run.table(report))
        if run_date is not None:
            t = t.where(F.col("run_date") == F.lit(run_date).cast("date"))
        parts.append(t.groupBy("run_date", "flight_date").agg(F.count(F.lit(1)).alias("groups"))
                     .withColumn("report", F.lit(report)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("run_date", "report", "flight_date", "groups")


def flight_report_day(
    spark: SparkSession, tables_dir: str, run_date: str = DEFAULT_RUN_DATE, run: RunSpace | None = None
) -> DataFrame:
    """Run the daily report job for ``run_date``; rows per report and flight date loaded."""
    run = run or new_run(spark, "report-day")
    flight_report_run(spark, src.flight_lines(spark, tables_dir), run_date, run)
    return report_groups(spark, run, run_date).drop("run_date")


def all_run_reports(lines: DataFrame, report: str) -> DataFrame:
    """One report for every daily file at once, keyed by the file's run date.

    Grouping by run date as well gives every run's report in a single
    aggregation: each run sees only its own file's lines.
    """
    parsed = parse_flight_fields(lines.select("file_name", "line"), REPORT_FIELDS)
    flights = parsed.withColumn("run_date", _run_date_of())
    keys = [f.name for f in REPORT_SCHEMAS[report].fields if not f.name.startswith("avg_")]
    if report == "delay_by_distance":
        flights = flights.withColumn("distance_category", ops.distance_category("distance"))
    measures = [ops.mean2(src_col).alias(name) for name, src_col in ops.DELAY_MEASURES.items()]
    return flights.groupBy("run_date", *keys).agg(*measures)


def export_all_runs(lines: DataFrame, report: str, root: str) -> str:
    """Export every run's report as JSON, one folder per run date, in one job."""
    return export_run_reports(all_run_reports(lines, report), report, root)


def export_run_reports(reports: DataFrame, report: str, root: str) -> str:
    """Write per-run report rows as JSON into ``<root>/<report>/run_date=<date>/``."""
    folder = f"{root.rstrip('/')}/{report}"
    out = tables.clustered_for_write(reports, ["run_date"])
    if _report_order(report):
        out = out.sortWithinPartitions("run_date", *_report_order(report))
    out.write.mode("errorifexists").partitionBy("run_date").json(folder)
    return folder


# Grouping keys of each report beyond run date and flight date.
REPORT_KEYS = {
    "delay_by_airline": ["airline_code"],
    "delay_by_route": ["source_airport", "destination_airport"],
    "delay_by_distance": ["distance_category"],
}
_ALL_KEYS = ["run_date", "flight_date", "airline_code", "source_airport", "destination_airport",
             "distance_category"]


def _set_id(report: str) -> int:
    """``grouping_id()`` of a report's grouping set: one bit per key it leaves out."""
    used = {"run_date", "flight_date", *REPORT_KEYS[report]}
    n = len(_ALL_KEYS)
    return sum(1 << (n - 1 - i) for i, k in enumerate(_ALL_KEYS) if k not in used)


def report_of_set(grouping_id: Column) -> Column:
    """The report that a ``grouping_id()`` over a file or run and the flight date and keys stands for."""
    return F.element_at(F.create_map(*[F.lit(v) for r in REPORTS for v in (_set_id(r), r)]), grouping_id.cast("int"))


def all_reports_of_all_runs(lines: DataFrame) -> DataFrame:
    """The three reports of every run in one aggregation over grouping sets.

    One parse and one shuffle serve all three reports: each row is expanded
    once per report and aggregated partially before the exchange. ``report_set``
    tells the reports apart; a key's own nulls stay distinct from the keys a
    report does not use.
    """
    parsed = parse_flight_fields(lines.select("file_name", "line"), REPORT_FIELDS)
    flights = parsed.withColumn("run_date", _run_date_of()).withColumn(
        "distance_category", ops.distance_category("distance")
    )
    sets = [["run_date", "flight_date", *REPORT_KEYS[r]] for r in REPORTS]
    measures = [ops.mean2(src_col).alias(name) for name, src_col in ops.DELAY_MEASURES.items()]
    return flights.groupingSets(sets, *_ALL_KEYS).agg(*measures, F.grouping_id().alias("report_set"))


def rows_of_report(all_reports: DataFrame, report: str) -> DataFrame:
    cols = [f.name for f in REPORT_SCHEMAS[report].fields] + ["run_date"]
    return all_reports.where(F.col("report_set") == _set_id(report)).select(*cols)


def flight_report_backfill_run(
    spark: SparkSession, lines: DataFrame, run: RunSpace, sequential: bool = False
) -> None:
    """Run the report job for every daily file, filling the three report tables.

    With ``sequential`` the daily job runs once per file in date order. By
    default all runs and all three reports are computed in one aggregation
    over grouping sets (keyed by run date), saved once in the shared folder,
    exported into one folder per run date and loaded with one partition
    replace per report: the same rows, without one Spark job per day and
    report and with a single pass over the lines.
    Either way every run's rows are loaded once, and a repeated backfill
    replaces them.
    """
    if sequential:
        run_dates = [
            r[0] for r in lines.select(_run_date_of().alias("d")).distinct().orderBy("d").collect()
        ]
        for d in run_dates:
            flight_report_run(spark, lines, d.isoformat(), run)
        return
    report_tables = ensure_report_tables(spark, run)
    exports = run.path("exports", f"backfill-{_attempt_id()}")
    combined = cut_lineage(all_reports_of_all_runs(lines))
    run_dates = [name.removesuffix(".json") for name in file_names(lines)]
    for report in REPORTS:
        folder = export_run_reports(rows_of_report(combined, report), report, exports)
        schema = T.StructType(REPORT_SCHEMAS[report].fields + [T.StructField("run_date", T.DateType())])
        tables.load_json(
            spark, folder, report_tables[report], run.path("tables", report),
            partition_by=["flight_date", "run_date"], schema=schema, unit="run_date", unit_values=run_dates,
        )


def flight_report_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report runs for every daily file; rows per run date, report and flight date."""
    run = new_run(spark, "report-backfill")
    flight_report_backfill_run(spark, src.flight_lines(spark, tables_dir), run)
    return report_groups(spark, run)


# -------------------------------------------------------------- report load


def load_route_reports(spark: SparkSession, export_root: str, run: RunSpace) -> tables.LoadResult:
    """Load every exported route report through one wildcard path.

    Columns come from the files; ``flight_date`` becomes a date; the run
    date is taken from each file's folder, so loading a run again replaces
    its rows. Any unreadable record fails the whole load.
    """
    table = run.table("route_delay_reports")
    pattern = f"{export_root.rstrip('/')}/delay_by_route/run_date=*/*.json"
    run_of_file = F.to_date(
        F.regexp_extract(F.col("_metadata.file_path"), r"run_date=(\d{4}-\d{2}-\d{2})", 1)
    )
    exported = spark.read.format("binaryFile").load(pattern).select(run_of_file.cast("string")).distinct()
    return tables.load_json(
        spark, pattern, table, run.path("tables", "route_delay_reports"),
        partition_by=["flight_date", "run_date"], extra_columns={"run_date": run_of_file},
        unit="run_date", unit_values=[r[0] for r in exported.collect()],
    )


def report_table_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Route reports of every daily file, exported as JSON, loaded into one table."""
    run = new_run(spark, "report-load")
    export_root = run.path("exports")
    export_all_runs(src.flight_lines(spark, tables_dir), "delay_by_route", export_root)
    load_route_reports(spark, export_root, run)
    cols = [f.name for f in REPORT_SCHEMAS["delay_by_route"].fields]
    return spark.table(run.table("route_delay_reports")).select(*cols)


# ------------------------------------------------------------------ ingest


def ingest_flight_files(lines: DataFrame, run: RunSpace) -> tuple[tables.LoadResult, tables.LoadResult]:
    """Validate every line; load ok lines into the flights table, quarantine the rest.

    The flights table is partitioned by flight date and source file, so
    ingesting a file again replaces exactly that file's rows.
    """
    spark = lines.sparkSession
    parsed = cut_lineage(line_verdicts(lines).withColumn("line", F.when(F.col("verdict") != "ok", F.col("line"))))
    quarantined = write_quarantine(parsed, run.table("flight_line_quarantine"), run.path("quarantine"))
    good = parsed.where(F.col("verdict") == "ok").select(*schemas.FLIGHT_COLUMNS, "file_name")
    table = run.table("flights")
    if not tables.table_exists(spark, table):
        tables.create_table(spark, table, good.schema, run.path("tables", "flights"),
                            partition_by=["flight_date", "file_name"])
    loaded = tables.replace_units(good, table, "file_name", file_names(parsed))
    return loaded, quarantined


def flight_files_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the day-partitioned flights table after ingesting all daily files."""
    run = new_run(spark, "files-ingest")
    ingest_flight_files(src.flight_lines(spark, tables_dir), run)
    return spark.table(run.table("flights")).select(*schemas.FLIGHT_COLUMNS, "file_name")


# --------------------------------------------------------- strict backfill


def strict_backfill(lines: DataFrame, table: str, location: str) -> DataFrame:
    """Load daily files in file-name order, each all or nothing, stopping at the first failure.

    A file loads only when every one of its lines is ``ok``; the first file
    with any other verdict is rejected and every later file is skipped. The
    lines are parsed once and written down, the verdicts of all files are
    settled, and then the loaded files are appended in one write, so a failure part-way adds nothing.
    Returns one row per file: file_name, status and rows_loaded.
    """
    spark = lines.sparkSession
    tables.create_table_from_fields(spark, table, schemas.FLIGHT_FIELDS, location, ["flight_date"])
    parsed = cut_lineage(line_verdicts(lines).drop("line", "line_id"))
    per_file = parsed.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.when(F.col("verdict") != "ok", 1).otherwise(0)).alias("failing"),
    )
    first_bad = per_file.where(F.col("failing") > 0).agg(F.min("file_name")).first()[0]
    fname = F.col("file_name")
    if first_bad is None:
        status = F.lit("loaded")
        keep = F.lit(True)
    else:
        status = F.when(fname < first_bad, "loaded").when(fname == first_bad, "rejected").otherwise("skipped")
        keep = fname < F.lit(first_bad)
    rows = parsed.where(keep & (F.col("verdict") == "ok")).select(*schemas.FLIGHT_COLUMNS)
    tables.write_table(rows, table, mode="append")
    return per_file.select(
        "file_name",
        status.alias("status"),
        F.when(status == "loaded", F.col("lines")).otherwise(0).cast("bigint").alias("rows_loaded"),
    )


def flight_backfill_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strict backfill of all daily files into a new flight_date-partitioned table."""
    run = new_run(spark, "strict-backfill")
    return strict_backfill(
        src.flight_lines(spark, tables_dir), run.table("flights"), run.path("tables", "flights")
    )


# ------------------------------------------------------------ table creation


def create_flights_table(
    spark: SparkSession, lines: DataFrame, run: RunSpace, fields: list[dict[str, str]] = schemas.FLIGHT_FIELDS
) -> DataFrame:
    """Create an empty flights table from a warehouse field list, partitioned by flight date.

    Returns one row per field with its type in the table and how many lines of
    the daily files it would refuse: lines whose value is absent, null or of
    the wrong kind. No line is loaded.
    """
    schema = tables.create_table_from_fields(spark, run.table("flights"), fields, run.path("tables", "flights"), ["flight_date"])
    values = parse_flight_fields(lines.select("line"), schema.fieldNames())
    refused = values.agg(*[F.count_if(F.col(f.name).isNull()).alias(f.name) for f in schema.fields])
    rows = [
        F.struct(
            F.lit(i).alias("position"), F.lit(f.name).alias("field_name"), F.lit(f.dataType.simpleString()).alias("field_type"),
            F.lit(not f.nullable).alias("required"), F.lit(f.name == "flight_date").alias("is_partition"),
            F.col(f.name).alias("refused_lines"),
        )
        for i, f in enumerate(schema.fields, start=1)
    ]
    return refused.select(F.inline(F.array(*rows)))


def flight_table_create(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fields of a newly created flights table, with the lines each would refuse."""
    return create_flights_table(spark, src.flight_lines(spark, tables_dir), new_run(spark, "table-create"))


# -------------------------------------------------------------- restatement

RESTATED = ["first_avg_arrival_delay", "first_avg_departure_delay", "avg_arrival_delay", "avg_departure_delay"]


def restated_reports(lines: DataFrame) -> DataFrame:
    """The three delay reports over the lines of all files, beside the averages first published.

    Late lines join the groups of their own flight date. One parse and one
    aggregation by file serve all reports; the second aggregation works on one
    row per group and file.
    """
    flights = parse_flight_fields(lines.select("file_name", "line"), REPORT_FIELDS).withColumn(
        "distance_category", ops.distance_category("distance")
    )
    keys = [k for k in _ALL_KEYS if k != "run_date"]
    delays = ["arrival_delay", "departure_delay"]
    sums = [f(d).alias(f"{d}_{name}") for d in delays for name, f in (("sum", F.sum), ("count", F.count))]
    sets = [["file_name", "flight_date", *REPORT_KEYS[r]] for r in REPORTS]
    by_file = flights.groupingSets(sets, "file_name", *keys).agg(F.grouping_id().alias("report_set"), *sums)
    report = report_of_set(F.col("report_set"))
    parts = [f"{d}_{name}" for d in delays for name in ("sum", "count")]
    groups = by_file.groupBy(report.alias("report"), *keys).agg(
        F.min("file_name").alias("first_file"), F.max("file_name").alias("last_file"),
        F.min_by(F.struct(*parts), "file_name").alias("first"), *[F.sum(p).alias(p) for p in parts],
    )
    means = [mean2_of(F.col(f"{at}{d}_sum"), F.col(f"{at}{d}_count")) for at in ("first.", "") for d in delays]
    return groups.select("report", *keys, "first_file", "last_file", *[m.alias(n) for m, n in zip(means, RESTATED)])


def restate_reports(lines: DataFrame, run: RunSpace) -> dict[str, str]:
    """Fill three tables with the restated reports, one row per group; a rerun replaces them."""
    spark, rows, names = lines.sparkSession, cut_lineage(restated_reports(lines)), {}
    for report in REPORTS:
        own = ["flight_date", *REPORT_KEYS[report], "first_file", "last_file", *RESTATED]
        mine = rows.where(F.col("report") == report).select(*own)
        names[report] = run.table(f"restated_{report}")
        tables.create_table(spark, names[report], mine.schema, run.path("tables", f"restated_{report}"), ["flight_date"])
        tables.load(mine, names[report], mode="overwrite")
    return names


def flight_report_restate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The restated reports of all daily files, read from their tables."""
    names = restate_reports(src.flight_lines(spark, tables_dir), new_run(spark, "restate"))
    reports = [spark.table(t).withColumn("report", F.lit(r)) for r, t in names.items()]
    everything = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), reports)
    keys = [k for k in _ALL_KEYS if k != "run_date"]
    return everything.select("report", *keys, "first_file", "last_file", *RESTATED)


# ------------------------------------------------------------ SQL statements
# The same results stated in plain SQL over a ``flight_lines`` view, for tests.


def _parsed_lines_sql() -> str:
    text = {"flight_date", *schemas.FLIGHT_STRING_COLUMNS}
    kinds, typed = [], []
    for n in schemas.FLIGHT_COLUMNS:
        kinds.append(f"CASE WHEN is_obj THEN json_type(j, '$.{n}') END AS k_{n}")
        kinds.append(f"CASE WHEN is_obj THEN j->>'$.{n}' END AS v_{n}")
        if n == "flight_date":
            typed.append(
                f"CASE WHEN k_{n} = 'VARCHAR' AND regexp_full_match(v_{n}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
                f"THEN TRY_CAST(v_{n} AS DATE) END AS {n}"
            )
        elif n in text:
            typed.append(f"CASE WHEN k_{n} = 'VARCHAR' THEN v_{n} END AS {n}")
        else:
            typed.append(f"CASE WHEN k_{n} IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(v_{n} AS BIGINT) END AS {n}")
    missing = " OR ".join(f"k_{n} IS NULL OR k_{n} = 'NULL'" for n in schemas.FLIGHT_COLUMNS)
    bad = " OR ".join(f"{n} IS NULL" for n in schemas.FLIGHT_COLUMNS)
    return f"""
parsed_lines AS (
  SELECT *, CASE WHEN NOT is_obj THEN 'malformed' WHEN {missing} THEN 'missing'
                 WHEN {bad} THEN 'bad_type' WHEN len(json_keys(j)) > {len(schemas.FLIGHT_COLUMNS)} THEN 'unknown_key'
                 ELSE 'ok' END AS verdict
  FROM (
    SELECT line_id, file_name, line, j, is_obj, {', '.join(typed)}, {', '.join('k_' + n for n in schemas.FLIGHT_COLUMNS)}
    FROM (
      SELECT *, {', '.join(kinds)}
      FROM (
        SELECT *, COALESCE(json_valid(j) AND CASE WHEN json_valid(j) THEN json_type(j) = 'OBJECT'
                  AND len(json_keys(j)) = len(list_distinct(json_keys(j))) END, FALSE) AS is_obj
        FROM (SELECT line_id, file_name, line, trim(line, ' ' || chr(9) || chr(13) || chr(10)) AS j FROM flight_lines)
      )
    )
  )
)"""


PARSED_LINES_CTE = _parsed_lines_sql()
_FLIGHT_COLS = ", ".join(schemas.FLIGHT_COLUMNS)
_RUN_DATE = "CAST(regexp_extract(file_name, '^([0-9]{4}-[0-9]{2}-[0-9]{2})[.]json$', 1) AS DATE)"


def mean2_sql(x: str) -> str:
    return (
        f"CASE WHEN count({x}) > 0 THEN CAST(sign(sum({x})) * "
        f"((200 * abs(sum({x})) + count({x})) // (2 * count({x}))) AS DOUBLE) / 100 END"
    )


_MEASURES_SQL = f"{mean2_sql('arrival_delay')} AS avg_arrival_delay, {mean2_sql('departure_delay')} AS avg_departure_delay"
BAND_SQL = (
    "CASE WHEN distance BETWEEN 0 AND 5000 AND (distance <= 500 OR distance >= "
    "(CAST(ceil(distance / 500) AS INTEGER) - 1) * 500 + 1) "
    "THEN CAST(greatest(1, ceil(distance / 500)) AS INTEGER) END"
)

DAILY_JSON_SCAN_SQL = f"""WITH {PARSED_LINES_CTE}
SELECT {_FLIGHT_COLS} FROM parsed_lines
WHERE file_name = '{DEFAULT_RUN_DATE}.json' AND verdict <> 'malformed'"""

FLIGHT_LINE_VALIDATION_SQL = f"""WITH {PARSED_LINES_CTE}
SELECT line_id, file_name, verdict FROM parsed_lines"""

FLIGHT_LINE_QUARANTINE_SQL = f"""WITH {PARSED_LINES_CTE}
SELECT line_id, file_name, verdict, line FROM parsed_lines WHERE verdict <> 'ok'"""

FLIGHT_FILES_INGEST_SQL = f"""WITH {PARSED_LINES_CTE}
SELECT {_FLIGHT_COLS}, file_name FROM parsed_lines WHERE verdict = 'ok'"""

REPORT_JSON_EXPORT_SQL = f"""WITH {PARSED_LINES_CTE}
SELECT flight_date, airline_code, {_MEASURES_SQL}
FROM parsed_lines WHERE file_name = '{DEFAULT_RUN_DATE}.json' AND verdict <> 'malformed'
GROUP BY flight_date, airline_code"""

FLIGHT_BACKFILL_STRICT_SQL = f"""WITH {PARSED_LINES_CTE},
per_file AS (
  SELECT file_name, CAST(COUNT(*) AS BIGINT) AS n, SUM(CASE WHEN verdict <> 'ok' THEN 1 ELSE 0 END) AS failing
  FROM parsed_lines GROUP BY file_name
), first_bad AS (SELECT min(file_name) AS f FROM per_file WHERE failing > 0)
SELECT file_name,
       CASE WHEN f IS NULL OR file_name < f THEN 'loaded' WHEN file_name = f THEN 'rejected' ELSE 'skipped' END AS status,
       CAST(CASE WHEN f IS NULL OR file_name < f THEN n ELSE 0 END AS BIGINT) AS rows_loaded
FROM per_file, first_bad"""

_RUN_REPORT_GROUPS = f"""
flights AS (SELECT *, {_RUN_DATE} AS run_date, {BAND_SQL} AS distance_category
            FROM parsed_lines WHERE verdict <> 'malformed'),
reports AS (
  SELECT run_date, 'delay_by_airline' AS report, flight_date FROM flights
    GROUP BY run_date, flight_date, airline_code
  UNION ALL
  SELECT run_date, 'delay_by_route', flight_date FROM flights
    GROUP BY run_date, flight_date, source_airport, destination_airport
  UNION ALL
  SELECT run_date, 'delay_by_distance', flight_date FROM flights
    GROUP BY run_date, flight_date, distance_category
)"""

FLIGHT_REPORT_DAY_SQL = f"""WITH {PARSED_LINES_CTE}, {_RUN_REPORT_GROUPS}
SELECT report, flight_date, CAST(COUNT(*) AS BIGINT) AS groups FROM reports
WHERE run_date = DATE '{DEFAULT_RUN_DATE}' GROUP BY report, flight_date"""

FLIGHT_REPORT_BACKFILL_SQL = f"""WITH {PARSED_LINES_CTE}, {_RUN_REPORT_GROUPS}
SELECT run_date, report, flight_date, CAST(COUNT(*) AS BIGINT) AS groups FROM reports
GROUP BY run_date, report, flight_date"""

REPORT_TABLE_LOAD_SQL = f"""WITH {PARSED_LINES_CTE}
SELECT flight_date, source_airport, destination_airport, {_MEASURES_SQL}
FROM (SELECT *, {_RUN_DATE} AS run_date FROM parsed_lines WHERE verdict <> 'malformed')
GROUP BY run_date, flight_date, source_airport, destination_airport"""


def _restated_sql(report: str) -> str:
    own = ", ".join(["flight_date", *REPORT_KEYS[report]])
    keys = ", ".join(k if k in own else f"NULL AS {k}" for k in _ALL_KEYS if k != "run_date")
    first = "CASE WHEN file_name = first_file THEN {} END"
    means = [mean2_sql(e.format(d)) for e in (first, "{}") for d in ("arrival_delay", "departure_delay")]
    return f"""SELECT '{report}' AS report, {keys}, first_file, max(file_name) AS last_file,
  {", ".join(f"{m} AS {n}" for m, n in zip(means, RESTATED))}
FROM (SELECT *, min(file_name) OVER (PARTITION BY {own}) AS first_file FROM banded) GROUP BY {own}, first_file"""


FLIGHT_REPORT_RESTATE_SQL = f"""WITH {PARSED_LINES_CTE},
banded AS (SELECT *, {BAND_SQL} AS distance_category FROM parsed_lines WHERE verdict <> 'malformed')
{" UNION ALL ".join(_restated_sql(r) for r in REPORTS)}"""

_REFUSED_SQL = " UNION ALL ".join(
    f"SELECT {i} AS position, '{f['name']}' AS field_name, '{schemas.FLIGHT_SCHEMA[f['name']].dataType.simpleString()}' "
    f"AS field_type, TRUE AS required, {f['name'] == 'flight_date'} AS is_partition, count(*) FILTER ({f['name']} IS NULL) AS refused_lines "
    "FROM parsed_lines WHERE verdict <> 'malformed'"
    for i, f in enumerate(schemas.FLIGHT_FIELDS, start=1)
)
FLIGHT_TABLE_CREATE_SQL = f"WITH {PARSED_LINES_CTE} {_REFUSED_SQL}"
