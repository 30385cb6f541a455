"""Reading the raw input tables of the jobs from a folder of Parquet files.

A tables folder holds one ``<name>.parquet`` per table: ``flight_rows``,
``flight_lines``, ``visit_messages``, ``visit_archive`` and ``page_hits``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from runway import schemas


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One raw table of the folder, read with its stored schema."""
    return spark.read.parquet(table_path(tables_dir, name))


def flight_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The operational flights table, one row per flight leg."""
    return read_table(spark, tables_dir, "flight_rows")


def flight_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily flight files, one row per line of text."""
    return read_table(spark, tables_dir, "flight_lines")


def visit_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The delivered clickstream messages."""
    return read_table(spark, tables_dir, "visit_messages")


def visit_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed visits archived earlier."""
    return read_table(spark, tables_dir, "visit_archive").select(*schemas.VISIT_COLUMNS)


def page_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Web server requests."""
    return read_table(spark, tables_dir, "page_hits")


def message_stream(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The clickstream messages of a tables folder as a streaming DataFrame.

    Streams exactly the ``visit_messages`` table, whether it is one file or a
    folder of part files; part files that land later join later
    micro-batches. ``max_files_per_trigger`` limits a micro-batch's size.
    """
    reader = spark.readStream.schema(schemas.MESSAGE_SCHEMA)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # A stream must start from a folder or a pattern; this pattern matches only the table's own path.
    return reader.parquet(table_path(tables_dir, "visit_messages").removesuffix("t") + "[t]")
