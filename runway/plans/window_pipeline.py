"""Cart windows from the topic to the window table, one file per hourly delivery.

The first half writes the windows that each delivery closes as one Avro file;
the second loads every file that has newly arrived. Either half can be run
again at any time: deliveries that have their file are not written twice, and
the loader's checkpoint remembers the files it has loaded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from runway import schemas
from runway.operators import visits as ops
from runway.plans.visit_tables import CART_WINDOWS_UPDATE_ROWS_SQL, PARSED_MESSAGES_CTE, timed_carts
from runway.sources.files import AVRO
from runway.streaming.visit_streams import load_arrived_files
from runway.workspace import RunSpace, cut_lineage, new_run

TABLE = "visits_by_categories"
FILE_SCHEMA = T.StructType([*schemas.CART_WINDOW_SCHEMA.fields, T.StructField("closed_by", T.TimestampType())])


def write_closed_windows(visits: DataFrame, folder: str) -> None:
    """Write the windows closed by each delivery as one Avro file, unless that delivery has one.

    Files lie in ``<folder>/delivery=<hour>``, hours counted since 1970. A
    file holds the windows that one hour of messages closes.
    """
    spark = visits.sparkSession
    hour = F.floor(F.unix_seconds("closed_by") / 3600).cast("long")
    closed = cut_lineage(ops.closed_windows_by_delivery(visits).withColumn("delivery", hour))
    # Writing no rows makes the folder, so that a first run can read it too.
    closed.limit(0).write.format(AVRO).mode("append").partitionBy("delivery").save(folder)
    stored = T.StructType([*FILE_SCHEMA.fields, T.StructField("delivery", T.LongType())])
    written = spark.read.format(AVRO).schema(stored).load(folder).select("delivery").distinct()
    new = closed.join(F.broadcast(written), "delivery", "left_anti")
    new.repartition("delivery").write.format(AVRO).mode("append").partitionBy("delivery").save(folder)


def with_table_rows(table: DataFrame) -> DataFrame:
    """The window table's rows with ``table_rows``, its row count right after the load of their delivery."""
    # One row per delivery.
    loads = table.groupBy("closed_by").agg(F.count(F.lit(1)).alias("loaded"))
    so_far = Window.orderBy("closed_by").rowsBetween(Window.unboundedPreceding, 0)
    sizes = loads.select("closed_by", F.sum("loaded").over(so_far).alias("table_rows"))
    return table.join(F.broadcast(sizes), "closed_by").select(*FILE_SCHEMA.names, "table_rows")


def run_window_pipeline(visits: DataFrame, run: RunSpace) -> DataFrame:
    """Write the closed windows of all deliveries, load the new files and return the table with its growth."""
    spark, folder = visits.sparkSession, run.path("cart_windows_avro")
    write_closed_windows(visits, folder)
    load_arrived_files(spark, folder, run, TABLE, FILE_SCHEMA)
    return with_table_rows(spark.table(run.table(TABLE)))


def cart_window_pipeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The window table after the last delivery of the message table."""
    return run_window_pipeline(timed_carts(spark, tables_dir), new_run(spark, "window-pipeline"))


CART_WINDOW_PIPELINE_SQL = f"""WITH {PARSED_MESSAGES_CTE},
m AS (SELECT delivery, max(latest) OVER (ORDER BY delivery) - INTERVAL 2 MINUTE AS reached
      FROM (SELECT date_trunc('hour', broker_time) AS delivery, max(date_time) AS latest
            FROM parsed_messages WHERE pid IS NOT NULL AND date_time IS NOT NULL GROUP BY 1)),
w AS (SELECT w.*, (SELECT min(delivery) FROM m WHERE reached >= w.window_end_time) AS closed_by
      FROM ({CART_WINDOWS_UPDATE_ROWS_SQL}) w)
SELECT *, count(*) OVER (ORDER BY closed_by) AS table_rows FROM w WHERE closed_by IS NOT NULL"""
