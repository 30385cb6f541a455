"""Catalog tables: creation, loads and audits.

Tables are Parquet tables at explicit locations. Loads offer three modes:

- ``append``: add the rows (a rerun adds them again);
- ``overwrite``: replace the whole table;
- ``replace_partitions``: replace only the partitions present in the new
  rows, so rerunning a load for the same keys never duplicates rows.

``replace_units`` also removes what an earlier run of the same unit wrote to
partitions that the new rows no longer fill.

Writes go through ``insertInto`` so the catalog's partition list stays in
step with the files.
"""

from __future__ import annotations

import uuid
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from runway import schemas
from runway.session import session_conf
from runway.sources.files import AVRO

# Table property that names the columns taking no nulls; Spark itself does not check them for files.
REQUIRED = "required_columns"

LOAD_MODES = ("append", "overwrite", "replace_partitions")


def table_exists(spark: SparkSession, table: str) -> bool:
    return spark.catalog.tableExists(table.replace("`", ""))


def create_table(
    spark: SparkSession,
    table: str,
    schema: T.StructType,
    location: str,
    partition_by: list[str] | tuple[str, ...] = (),
    fmt: str = "parquet",
) -> None:
    """Create a table at ``location`` unless it exists; partition columns go last.

    Columns that the schema declares not nullable are required: ``write_table``
    refuses rows with a null in one.
    """
    parts = list(partition_by)
    data = [f for f in schema.fields if f.name not in parts]
    keys = [schema[p] for p in parts]
    columns = schemas.ddl(T.StructType(data + keys))
    partitioned = f" PARTITIONED BY ({', '.join(f'`{p}`' for p in parts)})" if parts else ""
    required = ",".join(f.name for f in schema.fields if not f.nullable)
    properties = f" TBLPROPERTIES ('{REQUIRED}' = '{required}')" if required else ""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({columns}) USING {fmt}{partitioned} "
        f"LOCATION '{location}'{properties}"
    )


def create_table_from_fields(
    spark: SparkSession,
    table: str,
    fields: list[dict[str, str]],
    location: str,
    partition_by: list[str] | tuple[str, ...] = (),
) -> T.StructType:
    """Create a table from a warehouse field list of ``{name, type, mode}``."""
    schema = schemas.struct_from_fields(fields)
    create_table(spark, table, schema, location, partition_by)
    return schema


def register_external_table(
    spark: SparkSession, table: str, schema: T.StructType, location: str, fmt: str = "parquet"
) -> DataFrame:
    """Declare a table over an existing folder; columns bind to the files by name."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({schemas.ddl(schema)}) USING {fmt} LOCATION '{location}'")
    spark.catalog.refreshTable(table.replace("`", ""))
    return spark.table(table)


def register_view(df: DataFrame, name: str) -> DataFrame:
    """Expose a table or a derived result to later SQL under ``name``."""
    df.createOrReplaceTempView(name)
    return df


def _aligned(df: DataFrame, target: T.StructType) -> DataFrame:
    """Columns of ``df`` in the table's order and types; columns it lacks are null."""
    have = set(df.columns)
    cols: list[Column] = []
    for f in target.fields:
        value = F.col(f.name) if f.name in have else F.lit(None)
        cols.append(value.cast(f.dataType).alias(f.name))
    return df.select(*cols)


def partition_columns(spark: SparkSession, table: str) -> list[str]:
    """Partition columns of a catalog table, in order."""
    name = table.replace("`", "")
    return [c.name for c in spark.catalog.listColumns(name) if c.isPartition]


def required_columns(spark: SparkSession, table: str) -> list[str]:
    """Columns of a catalog table that take no nulls."""
    properties = {r[0]: r[1] for r in spark.sql(f"SHOW TBLPROPERTIES {table}").collect()}
    return properties[REQUIRED].split(",") if REQUIRED in properties else []


def _checked(df: DataFrame, table: str, required: list[str]) -> DataFrame:
    """``df``, failing when it is computed if a required column holds a null."""
    columns = {
        c: F.coalesce(c, F.raise_error(F.lit(f"null in required column {c} of {table}")).cast(df.schema[c].dataType))
        for c in required
    }
    return df.withColumns(columns) if columns else df


def clustered_for_write(df: DataFrame, partition_by: list[str]) -> DataFrame:
    """Group rows by their output partition before a partitioned write.

    Without it every task writes a file into every partition it holds rows
    for. The rebalance hint lets adaptive execution cluster rows by
    partition values while still splitting a skewed partition over several
    tasks and merging small ones, so a hot date cannot end up in one task.
    """
    return df.hint("rebalance", *partition_by) if partition_by else df


def write_table(
    df: DataFrame, table: str, mode: str = "append", observation: Observation | None = None
) -> None:
    """Write ``df`` into an existing table by column name, in one of ``LOAD_MODES``.

    With ``observation``, the rows written are counted on the write itself. A
    null in a required column fails the write and leaves the table unchanged.
    """
    if mode not in LOAD_MODES:
        raise ValueError(f"mode must be one of {LOAD_MODES}, not {mode!r}")
    spark = df.sparkSession
    target = spark.table(table).schema
    required = required_columns(spark, table)
    rows = _aligned(df, target)
    if mode == "overwrite" and required:
        # Overwriting removes the old rows first, so the new ones are checked before that.
        _checked(rows.select(*required), table, required).write.format("noop").mode("overwrite").save()
    aligned = clustered_for_write(_checked(rows, table, required), partition_columns(spark, table))
    if observation is not None:
        aligned = aligned.observe(observation, F.count(F.lit(1)).alias("rows"))
    if mode == "append":
        aligned.write.insertInto(table, overwrite=False)
    elif mode == "overwrite":
        with session_conf(spark, {"spark.sql.sources.partitionOverwriteMode": "static"}):
            aligned.write.insertInto(table, overwrite=True)
    else:
        with session_conf(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
            aligned.write.insertInto(table, overwrite=True)


class LoadResult:
    """Rows one load wrote, and the destination table's row count right after it.

    The table count runs when first read, so pipelines that do not report
    it skip the extra scan.
    """

    def __init__(self, rows_loaded: int, spark: SparkSession, table: str) -> None:
        self.rows_loaded = rows_loaded
        self._spark = spark
        self._table = table
        self._table_rows: int | None = None

    @property
    def table_rows(self) -> int:
        if self._table_rows is None:
            self._table_rows = table_row_count(self._spark, self._table)
        return self._table_rows

    def __repr__(self) -> str:
        return f"LoadResult(rows_loaded={self.rows_loaded}, table={self._table})"


def load(df: DataFrame, table: str, mode: str = "append") -> LoadResult:
    """Write ``df`` into ``table`` and report rows written and the table's size after.

    Rows written are counted on the write itself (one pass); the size is the
    row count of the destination table.
    """
    obs = Observation(f"load_{uuid.uuid4().hex}")
    write_table(df, table, mode, observation=obs)
    written = int(obs.get["rows"])
    df.sparkSession.catalog.refreshTable(table.replace("`", ""))
    return LoadResult(written, df.sparkSession, table)


NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def table_partitions(spark: SparkSession, table: str) -> list[dict[str, str]]:
    """Partition values of a table as text, from the catalog's list."""
    rows = spark.sql(f"SHOW PARTITIONS {table}").collect()
    return [{k: unquote(v) for k, v in (part.split("=", 1) for part in r[0].split("/"))} for r in rows]


def clear_partition(spark: SparkSession, table: str, values: dict[str, str]) -> None:
    """Remove one partition's rows and files, then the partition itself."""
    quoted = {k: "NULL" if v == NULL_PARTITION else "'" + v.replace("'", "\\'") + "'" for k, v in values.items()}
    spec = ", ".join(f"`{k}` = {v}" for k, v in quoted.items())
    data = [f for f in spark.table(table).schema.fields if f.name not in values]
    nothing = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in data)
    spark.sql(f"INSERT OVERWRITE {table} PARTITION ({spec}) SELECT {nothing} WHERE false")
    spark.sql(f"ALTER TABLE {table} DROP IF EXISTS PARTITION ({spec})")


def replace_units(df: DataFrame, table: str, unit: str, values: list[str]) -> LoadResult:
    """Load ``df`` in place of everything the same units wrote before.

    A unit is whatever one run loads as a whole, such as a source file or a
    run date; ``unit`` names the partition column that holds it and ``values``
    the units being loaded, with or without rows in ``df``. Partitions that a
    unit filled earlier and no longer fills are removed too. ``df`` is read
    twice, so it should be a written result.
    """
    spark = df.sparkSession
    keys = partition_columns(spark, table)
    earlier = [p for p in table_partitions(spark, table) if p[unit] in set(values)]
    result = load(df, table, mode="replace_partitions")
    if earlier:
        texts = [F.coalesce(F.col(k).cast("string"), F.lit(NULL_PARTITION)).alias(k) for k in keys]
        filled = {tuple(r) for r in df.select(*texts).distinct().collect()}
        for partition in earlier:
            if tuple(partition[k] for k in keys) not in filled:
                clear_partition(spark, table, partition)
        spark.catalog.refreshTable(table.replace("`", ""))
    return result


def table_row_count(spark: SparkSession, table: str) -> int:
    """Row count of a table (answered from Parquet footers where possible)."""
    return int(spark.table(table).count())


def row_count(df: DataFrame) -> DataFrame:
    """Global count of rows, as a one-row DataFrame with ``row_count``."""
    return df.agg(F.count(F.lit(1)).alias("row_count"))


def load_json(
    spark: SparkSession,
    path: str,
    table: str,
    location: str,
    partition_by: list[str] | tuple[str, ...] = (),
    schema: T.StructType | None = None,
    mode: str = "append",
    date_columns: tuple[str, ...] = ("flight_date",),
    extra_columns: dict[str, Column] | None = None,
    unit: str | None = None,
    unit_values: list[str] | None = None,
) -> LoadResult:
    """Load newline-delimited JSON files into a table, allowing no bad record.

    ``path`` may hold wildcards. Columns come from the files when no schema
    is given. Any record that cannot be read fails the whole load before the
    table changes. Date columns are converted from ``yyyy-MM-dd`` text. The
    table is created when missing, partitioned by ``partition_by``.
    ``extra_columns`` adds derived columns, such as the load unit a file
    belongs to, that make reruns exact. With ``unit``, the load replaces all
    that the units ``unit_values`` wrote before (see ``replace_units``).
    """
    reader = spark.read.option("mode", "FAILFAST").option("dateFormat", "yyyy-MM-dd")
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("samplingRatio", "1.0")
    df = reader.json(path)
    for name in date_columns:
        if name in df.columns:
            df = df.withColumn(name, F.to_date(F.col(name), "yyyy-MM-dd"))
    for name, value in (extra_columns or {}).items():
        df = df.withColumn(name, value)
    if not table_exists(spark, table):
        create_table(spark, table, df.schema, location, partition_by)
    if unit is not None:
        return replace_units(df, table, unit, unit_values or [])
    return load(df, table, mode)


def load_avro(
    spark: SparkSession,
    path: str,
    table: str,
    location: str,
    mode: str = "append",
    partition_by: list[str] | tuple[str, ...] = (),
    schema: T.StructType | None = None,
) -> LoadResult:
    """Load Avro files into a table, created when missing."""
    reader = spark.read.format(AVRO)
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.load(path)
    if schema is not None:
        df = df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
    if not table_exists(spark, table):
        create_table(spark, table, df.schema, location, partition_by)
    return load(df, table, mode)


def load_parquet(
    spark: SparkSession,
    path: str,
    table: str,
    location: str,
    schema: T.StructType,
    mode: str = "append",
    partition_by: list[str] | tuple[str, ...] = (),
    ignore_unknown: bool = True,
) -> LoadResult:
    """Load Parquet files into a table, created from ``schema`` when missing.

    With ``ignore_unknown`` columns the table lacks are dropped; otherwise
    they fail the load.
    """
    df = spark.read.parquet(path)
    if not table_exists(spark, table):
        create_table(spark, table, schema, location, partition_by)
    target = spark.table(table).schema
    unknown = [c for c in df.columns if c not in target.fieldNames()]
    if unknown and not ignore_unknown:
        raise ValueError(f"columns not in {table}: {unknown}")
    return load(df.drop(*unknown), table, mode)
