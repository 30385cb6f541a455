"""File sources and sinks: daily JSON files, report exports, snapshots, landings.

Writers never force a computation into one task: a single output file is
made by shuffling the (small) final result into one partition, so the work
before it keeps its parallelism.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from runway import schemas
from runway.functions.flights import parse_flight_fields

# Spark's Avro file format, addressed by class name.
AVRO = "org.apache.spark.sql.avro.AvroFileFormat"


def daily_file_name(run_date: str) -> str:
    """Name of the daily flight file of a run date (``yyyy-MM-dd.json``)."""
    return f"{run_date}.json"


def read_daily_json(spark: SparkSession, root: str, run_date: str) -> DataFrame:
    """Typed flight rows of ``<root>/<run date>.json``, read with the declared schema.

    Each line is read as strict JSON; lines that are not JSON objects give
    no row, and a field of the wrong kind is null (see ``parse_flight_lines``).
    """
    lines = spark.read.text(f"{root.rstrip('/')}/{daily_file_name(run_date)}")
    return parse_flight_fields(lines, schemas.FLIGHT_COLUMNS, line_col="value")


def daily_rows_from_lines(lines: DataFrame, run_date: str) -> DataFrame:
    """Typed flight rows of one run date's file held as a lines table."""
    day = lines.where(F.col("file_name") == daily_file_name(run_date))
    return parse_flight_fields(day.select("line"), schemas.FLIGHT_COLUMNS)


def read_files(
    spark: SparkSession,
    path: str,
    fmt: str,
    glob: str | None = None,
    schema: T.StructType | None = None,
    recursive: bool = False,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Read many files as one input; the schema is detected when not given."""
    reader = spark.read.format(AVRO if fmt == "avro" else fmt)
    if schema is not None:
        reader = reader.schema(schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return reader.load(path)


def report_folder(root: str, run_date: str, report: str) -> str:
    return f"{root.rstrip('/')}/{run_date}_{report}"


def write_report(
    df: DataFrame,
    root: str,
    run_date: str,
    report: str,
    files: int = 1,
    order_by: list | None = None,
) -> str:
    """Export a report as newline-delimited JSON into ``<root>/<run date>_<report>``.

    Writes ``files`` part files (one by default) and fails, writing nothing,
    when the folder already exists. With ``order_by`` each file is sorted.
    Returns the folder.
    """
    folder = report_folder(root, run_date, report)
    out = df.repartition(files)
    if order_by:
        out = out.sortWithinPartitions(*order_by)
    out.write.mode("errorifexists").option("dateFormat", "yyyy-MM-dd").json(folder)
    return folder


def write_snapshot(df: DataFrame, root: str, run_id: str, files: int = 1) -> str:
    """Write ``df`` as Parquet into the new folder ``<root>/<run id>``; returns it."""
    folder = f"{root.rstrip('/')}/{run_id}"
    df.repartition(files).write.mode("errorifexists").parquet(folder)
    return folder


def delimited_lines(
    df: DataFrame, columns: list[str], sep: str = ",", null_text: str = "null"
) -> DataFrame:
    """Each row as one text line: values joined by ``sep``, no quoting, nulls as ``null_text``.

    Integers are plain decimals, dates ``yyyy-MM-dd`` and text is kept as
    stored, trailing spaces included.
    """
    values = [F.coalesce(F.col(c).cast("string"), F.lit(null_text)) for c in columns]
    return df.select(F.concat_ws(sep, *values).alias("line"))


def write_delimited(
    df: DataFrame, target_dir: str, columns: list[str] | None = None, mode: str = "errorifexists"
) -> str:
    """Land rows as comma-separated text files with no header (see ``delimited_lines``)."""
    delimited_lines(df, columns or df.columns).write.mode(mode).text(target_dir)
    return target_dir


def write_avro(
    df: DataFrame, target_dir: str, mode: str = "errorifexists", table: str | None = None
) -> str:
    """Land rows as Avro files in ``target_dir``, or ``<target_dir>/<table>`` when named."""
    path = f"{target_dir.rstrip('/')}/{table}" if table else target_dir
    df.write.format(AVRO).mode(mode).save(path)
    return path


def read_avro(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    reader = spark.read.format(AVRO)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def restore_types(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Cast columns back to ``schema`` after a format that stores dates as text or ints."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


# The operational flights table, id first, every column nullable.
FLIGHT_TABLE_SCHEMA = T.StructType(
    [T.StructField(c, schemas.FLIGHT_SCHEMA[c].dataType) for c in schemas.FLIGHT_TABLE_COLUMNS]
)
