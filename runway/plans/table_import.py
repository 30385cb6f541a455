"""Importing the operational flights table into the warehouse.

Full import: read the source in four id ranges, land the rows as Avro, load
the landed files into the warehouse table (a rerun replaces it). Text
import: the same read, landed as comma-separated lines. Incremental import:
only rows whose flight date is after the last imported value, landed in a
folder of their own; returns the new last value.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runway import schemas
from runway.operators import flights as flight_ops
from runway.sources import files, source_db, tables
from runway.sources import tables_dir as src
from runway.workspace import RunSpace, new_run

# The last imported flight date the incremental job starts from when none is given.
DEFAULT_LAST_VALUE = "2026-05-20"


def _source(spark: SparkSession, tables_dir: str) -> source_db.FrameSource:
    return source_db.FrameSource(lambda: src.flight_rows(spark, tables_dir).select(*schemas.FLIGHT_TABLE_COLUMNS))


def import_table(
    spark: SparkSession, source: source_db.Source, run: RunSpace, table: str = "flights"
) -> tables.LoadResult:
    """Full import: split read, Avro landing, warehouse load replacing the table."""
    rows = source.rows(spark, split_by="id", parts=4)
    landing = files.write_avro(rows, run.path("landing"), mode="overwrite", table=table)
    return tables.load_avro(
        spark, landing, run.table(table), run.path("warehouse-tables", table),
        mode="overwrite", schema=files.FLIGHT_TABLE_SCHEMA,
    )


def flight_table_import(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the warehouse table after a full import of the flights table."""
    run = new_run(spark, "table-import")
    import_table(spark, _source(spark, tables_dir), run)
    return spark.table(run.table("flights"))


FLIGHT_TABLE_IMPORT_SQL = """
SELECT id, flight_date, airline_code, flight_num, source_airport, destination_airport,
       departure_time, departure_delay, arrival_time, arrival_delay, airtime, distance
FROM flight_rows
"""


def flight_text_import(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flights table imported as comma-separated text, one line per row."""
    target = new_run(spark, "text-import").path("landing", "flights")
    rows = _source(spark, tables_dir).rows(spark, split_by="id", parts=4)
    files.write_delimited(rows, target, columns=schemas.FLIGHT_TABLE_COLUMNS)
    return spark.read.text(target).select(F.col("value").alias("line"))


def _text(c: str) -> str:
    return f"COALESCE(CAST({c} AS VARCHAR), 'null')"


FLIGHT_TEXT_IMPORT_SQL = (
    "SELECT "
    + " || ',' || ".join(_text(c) for c in schemas.FLIGHT_TABLE_COLUMNS)
    + " AS line FROM flight_rows"
)


def incremental_import(
    spark: SparkSession, source: source_db.Source, last_value: str, landing: str
) -> tuple[DataFrame, str]:
    """Land rows whose flight date is after ``last_value`` as Avro.

    The upper bound is the source's greatest flight date when the import
    starts, so rows arriving during the import wait for the next run. Rows
    inserted late for a date on or before ``last_value`` are not imported.
    Every import lands in a folder of ``landing`` named by the last value it
    starts after, which a retry from the same value overwrites. Returns the
    imported rows and the new last value (unchanged when nothing qualifies).
    """
    current = source.bounds(spark, "flight_date")[1]
    if current is None or current <= dt.date.fromisoformat(last_value):
        return spark.createDataFrame([], files.FLIGHT_TABLE_SCHEMA), last_value
    window = f"flight_date > DATE '{last_value}' AND flight_date <= DATE '{current.isoformat()}'"
    folder = f"{landing.rstrip('/')}/after={last_value}"
    files.write_avro(source.rows(spark, split_by="id", parts=4, where=window), folder, mode="overwrite")
    return files.restore_types(files.read_avro(spark, folder), files.FLIGHT_TABLE_SCHEMA), current.isoformat()


def flight_incremental_import(
    spark: SparkSession, tables_dir: str, last_value: str = DEFAULT_LAST_VALUE
) -> DataFrame:
    """Rows imported by one incremental run after ``last_value``, read from the landing folder."""
    landing = new_run(spark, "incremental-import").path("landing", "flights")
    rows, _ = incremental_import(spark, _source(spark, tables_dir), last_value, landing)
    return rows


FLIGHT_INCREMENTAL_IMPORT_SQL = FLIGHT_TABLE_IMPORT_SQL + " WHERE flight_date > DATE '2026-05-20'"


def reconcile_counts(source_counts: DataFrame, table_counts: DataFrame) -> DataFrame:
    """Per-date row counts of source and table side by side, 0 where a side lacks the date."""
    s = source_counts.select("flight_date", F.col("flight_count").alias("source_count"))
    t = table_counts.select("flight_date", F.col("flight_count").alias("table_count"))
    both = s.join(t, "flight_date", "full_outer")
    return both.select(
        "flight_date",
        F.coalesce("source_count", F.lit(0)).cast("bigint").alias("source_count"),
        F.coalesce("table_count", F.lit(0)).cast("bigint").alias("table_count"),
    ).withColumn("matches", F.col("source_count") == F.col("table_count"))


def flight_import_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full import, then per-date row counts of source and loaded table compared."""
    run = new_run(spark, "import-reconcile")
    import_table(spark, _source(spark, tables_dir), run)
    view = "source_flight_rows"
    src.flight_rows(spark, tables_dir).createOrReplaceTempView(view)
    source_counts = spark.sql(flight_ops.FLIGHTS_PER_DAY_SOURCE_SQL.format(table=view))
    table_counts = flight_ops.flights_per_day(spark.table(run.table("flights")))
    return reconcile_counts(source_counts, table_counts)


FLIGHT_IMPORT_RECONCILE_SQL = """
SELECT flight_date, CAST(COUNT(*) AS BIGINT) AS source_count, CAST(COUNT(*) AS BIGINT) AS table_count,
       TRUE AS matches
FROM flight_rows GROUP BY flight_date
"""
