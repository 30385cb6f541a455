"""Streaming clickstream jobs: archive, cart windows, running counts, daily views, loads.

Every job reads the topic as a stream, parses each message once and keeps a
checkpoint. The job functions that take a tables folder stream the landed
message files of that folder and run until everything that has arrived is
processed (an available-now trigger); the building blocks take the trigger
as an argument for continuous runs.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from runway import schemas
from runway.functions.visits import is_json_object_payload, parse_visit_payload
from runway.operators import visits as ops
from runway.plans.visit_tables import PARSED_MESSAGES_CTE
from runway.session import session_conf
from runway.sources import tables
from runway.sources import tables_dir as src
from runway.sources.files import AVRO
from runway.streaming import sinks
from runway.workspace import RunSpace, new_run

CART_DELAY = "2 minutes"

# The visit columns that the window and count jobs read.
CART_COLUMNS = ["category", "type", "state", "pid"]
TIMED_COLUMNS = ["date_time", *CART_COLUMNS]


def parsed_stream(messages: DataFrame, columns: list[str] = schemas.VISIT_COLUMNS) -> DataFrame:
    """The wanted visit columns of each message's payload."""
    return parse_visit_payload(messages, columns=columns).select(*columns)


def _finish(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"stream {query.name or query.id} failed: {query.exception()}")


# ---------------------------------------------------------------- archive


def start_archive(messages: DataFrame, archive: str, checkpoint: str, trigger: str | None = "60 seconds") -> StreamingQuery:
    """Append every parsed message to the Parquet archive (exactly once)."""
    visits = parsed_stream(messages)
    return sinks.archive_events(visits, archive, checkpoint, trigger)


def visit_stream_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive the whole message stream as Parquet; the archive rows read back."""
    run = new_run(spark, "stream-archive")
    archive = run.path("archive")
    query = start_archive(src.message_stream(spark, tables_dir), archive, run.path("checkpoints", "archive"),
                          trigger=sinks.AVAILABLE_NOW)
    _finish(query)
    return spark.read.schema(schemas.VISIT_SCHEMA).parquet(archive)


# Keys of past messages outgrow memory, so this store keeps them on disk.
ON_DISK_STATE = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
}


def start_clean_archive(
    messages: DataFrame, archive: str, quarantine: str, checkpoint: str, trigger: str | None = "60 seconds"
) -> list[StreamingQuery]:
    """Archive each visit once, by event date, and keep malformed messages in a quarantine.

    Messages with the same payload, byte for byte, are one visit delivered
    again. The stream's state holds every payload with the times of its first
    and its latest batch; a payload whose first batch is the current one is
    new, and its smallest msg_id is archived. A batch that is repeated after a
    failure finds the same state and replaces its own files.
    """
    is_visit = is_json_object_payload(F.col("payload"))
    timed = messages.where(is_visit).withColumn("batch", F.current_timestamp())
    visits = timed.groupBy("payload").agg(
        F.min("msg_id").alias("msg_id"), F.min("batch").alias("first_batch"), F.max("batch").alias("latest_batch")
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        new = parse_visit_payload(batch.where("first_batch = latest_batch").select("msg_id", "payload"))
        dated = tables.clustered_for_write(ops.with_event_date(new), ["event_date"])
        dated.write.mode("overwrite").partitionBy("event_date").parquet(f"{archive}/batch_id={batch_id}")

    with session_conf(messages.sparkSession, ON_DISK_STATE):
        kept = sinks.for_each_batch(visits, write, f"{checkpoint}/archive", "update", trigger)
    rejected = sinks.archive_events(messages.where(~is_visit), quarantine, f"{checkpoint}/quarantine", trigger)
    return [kept, rejected]


CLEAN_ARCHIVE_SCHEMA = T.StructType([
    T.StructField("msg_id", T.LongType()), *schemas.VISIT_SCHEMA.fields, T.StructField("event_date", T.DateType())
])


def run_clean_archive(spark: SparkSession, messages: DataFrame, run: RunSpace) -> tuple[DataFrame, DataFrame]:
    """Process what has arrived; the archive and the quarantine of the run so far."""
    archive, quarantine = run.path("clean_archive"), run.path("quarantine")
    for query in start_clean_archive(messages, archive, quarantine, run.path("checkpoints", "clean"), sinks.AVAILABLE_NOW):
        _finish(query)
    stored = T.StructType([*CLEAN_ARCHIVE_SCHEMA.fields, T.StructField("batch_id", T.LongType())])
    visits = spark.read.schema(stored).parquet(archive).select(*CLEAN_ARCHIVE_SCHEMA.names)
    return visits, spark.read.schema(schemas.MESSAGE_SCHEMA).parquet(quarantine)


def visit_dedup_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct visit of the message stream once, from an archive partitioned by event date."""
    run = new_run(spark, "clean-archive")
    return run_clean_archive(spark, src.message_stream(spark, tables_dir), run)[0]


def start_batch_preview(
    messages: DataFrame, checkpoint: str, trigger: str | None = "60 seconds", rows: int = 10
) -> StreamingQuery:
    """Print ``rows`` parsed messages of each micro-batch, values whole (any rows, not a top-k)."""
    visits = parsed_stream(messages)
    return sinks.for_each_batch(visits, sinks.print_batch(rows), checkpoint, "append", trigger)


# ------------------------------------------------------------ cart windows


def start_cart_windows(
    messages: DataFrame, result: str, checkpoint: str, trigger: str | None = "30 seconds"
) -> StreamingQuery:
    """Complete cart-window result after each trigger, handed to a per-batch callback.

    The watermark is declared as in the clickstream's continuous job, but
    complete mode keeps every window, so late visits still count.
    """
    windows = ops.cart_windows(parsed_stream(messages, TIMED_COLUMNS), watermark=CART_DELAY)
    return sinks.for_each_batch(windows, sinks.keep_latest_result(result), checkpoint, "complete", trigger)


def cart_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cart windows once the whole stream is consumed."""
    run = new_run(spark, "cart-windows")
    result = run.path("cart_windows")
    _finish(start_cart_windows(src.message_stream(spark, tables_dir), result,
                               run.path("checkpoints", "cart_windows"), trigger=sinks.AVAILABLE_NOW))
    return sinks.read_latest_result(spark, result, schemas.CART_WINDOW_SCHEMA)


def start_closed_cart_windows(
    messages: DataFrame, path: str, checkpoint: str, trigger: str | None = "30 seconds"
) -> StreamingQuery:
    """Each cart window written once to Avro when the 2-minute watermark closes it.

    Visits behind the watermark are dropped and state is evicted, so memory
    stays bounded however long the stream runs.
    """
    windows = ops.cart_windows(parsed_stream(messages, TIMED_COLUMNS), watermark=CART_DELAY)
    return sinks.write_cart_windows(windows, path, checkpoint, trigger)


def read_window_files(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.format(AVRO).schema(schemas.CART_WINDOW_SCHEMA).load(path)


def run_closed_cart_windows(spark: SparkSession, messages: DataFrame, run: RunSpace) -> DataFrame:
    path = run.path("cart_windows_avro")
    _finish(start_closed_cart_windows(messages, path, run.path("checkpoints", "closed"), sinks.AVAILABLE_NOW))
    return read_window_files(spark, path)


def cart_windows_closed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Closed cart windows of the stream, as written to Avro for loading."""
    run = new_run(spark, "cart-windows-closed")
    return run_closed_cart_windows(spark, src.message_stream(spark, tables_dir), run)


def start_updated_cart_windows(
    messages: DataFrame, changes: str, checkpoint: str, trigger: str | None = "30 seconds"
) -> StreamingQuery:
    """Cart windows in update mode: each batch emits the windows it changed."""
    windows = ops.cart_windows(parsed_stream(messages, TIMED_COLUMNS), watermark=CART_DELAY)
    return sinks.for_each_batch(windows, sinks.changes_by_batch(changes), checkpoint, "update", trigger)


def latest_versions(changes: DataFrame, keys: list[str]) -> DataFrame:
    """The last emitted version of each window: highest batch id per key."""
    best = F.max_by(F.struct(*[c for c in changes.columns if c not in keys and c != "batch_id"]), "batch_id")
    return changes.groupBy(*keys).agg(best.alias("v")).select(*keys, "v.*")


def run_updated_cart_windows(spark: SparkSession, messages: DataFrame, run: RunSpace) -> DataFrame:
    changes = run.path("cart_window_changes")
    _finish(start_updated_cart_windows(messages, changes, run.path("checkpoints", "update"), sinks.AVAILABLE_NOW))
    emitted = spark.read.schema(
        T.StructType(schemas.CART_WINDOW_SCHEMA.fields + [T.StructField("batch_id", T.LongType())])
    ).parquet(changes)
    keys = ["window_start_time", "category", "type", "state"]
    latest = latest_versions(emitted, keys)
    return latest.select(*[f.name for f in schemas.CART_WINDOW_SCHEMA.fields])


def cart_windows_update(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest emitted version of every cart window kept in update mode."""
    run = new_run(spark, "cart-windows-update")
    return run_updated_cart_windows(spark, src.message_stream(spark, tables_dir), run)


# ------------------------------------------------------------ running counts

RUNNING_COUNT_SCHEMA = T.StructType(
    [
        T.StructField("category", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("count", T.LongType()),
    ]
)


def start_running_cart_counts(
    messages: DataFrame, result: str, checkpoint: str, trigger: str | None = None
) -> StreamingQuery:
    """Running cart counts kept as stream state; the complete table printed and stored each trigger."""
    counts = ops.running_cart_counts(parsed_stream(messages, CART_COLUMNS))
    callback = sinks.both(sinks.print_result, sinks.keep_latest_result(result))
    return sinks.for_each_batch(counts, callback, checkpoint, "complete", trigger)


def running_cart_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running cart counts once the whole stream is consumed."""
    run = new_run(spark, "running-counts")
    result = run.path("running_cart_counts")
    _finish(start_running_cart_counts(src.message_stream(spark, tables_dir), result,
                                      run.path("checkpoints", "running"), trigger=sinks.AVAILABLE_NOW))
    return sinks.read_latest_result(spark, result, RUNNING_COUNT_SCHEMA)


# -------------------------------------------------------- daily view counts


def start_daily_browse_counts(
    messages: DataFrame, result: str, checkpoint: str, trigger: str | None = "60 seconds"
) -> StreamingQuery:
    """Daily listing-view counts maintained from the stream instead of rescanning the archive."""
    counts = ops.daily_browse_counts(parsed_stream(messages, TIMED_COLUMNS))
    return sinks.for_each_batch(counts, sinks.keep_latest_result(result), checkpoint, "complete", trigger)


def daily_browse_counts_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily listing-view counts once the whole stream is consumed."""
    run = new_run(spark, "browse-stream")
    result = run.path("daily_browse_counts")
    _finish(start_daily_browse_counts(src.message_stream(spark, tables_dir), result,
                                      run.path("checkpoints", "browse"), trigger=sinks.AVAILABLE_NOW))
    return sinks.read_latest_result(spark, result, schemas.DAILY_BROWSE_SCHEMA)


# ------------------------------------------------------------ load on arrival


def start_load_on_arrival(
    spark: SparkSession,
    folder: str,
    table_location: str,
    checkpoint: str,
    schema: T.StructType = schemas.CART_WINDOW_SCHEMA,
    fmt: str = AVRO,
    trigger: str | None = None,
) -> StreamingQuery:
    """Append each new file of ``folder`` once to the table stored at ``table_location``.

    Files are read with the table's schema, so fields the table lacks are
    ignored. The file source remembers loaded files in the checkpoint and
    the Parquet sink commits each batch once, so a restart or a file
    reported twice adds no rows.
    """
    arrivals = spark.readStream.format(fmt).schema(schema).load(folder).select(*schema.names)
    writer = (
        arrivals.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .option("path", table_location)
    )
    return sinks.with_trigger(writer, trigger).start()


def load_arrived_files(
    spark: SparkSession, folder: str, run: RunSpace, table: str = "visits_by_categories",
    schema: T.StructType = schemas.CART_WINDOW_SCHEMA,
) -> tables.LoadResult:
    """Load every file that has newly arrived in ``folder`` into a catalog table of the run.

    The table is created when missing and outlasts the job. Returns the rows
    this load added and the table's own row count after it.
    """
    location, name = run.path("tables", table), run.table(table)
    before = tables.table_row_count(spark, name) if tables.table_exists(spark, name) else 0
    _finish(start_load_on_arrival(spark, folder, location, run.path("checkpoints", table), schema,
                                  trigger=sinks.AVAILABLE_NOW))
    tables.register_external_table(spark, name, schema, location)
    after = tables.table_row_count(spark, name)
    return tables.LoadResult(after - before, spark, name)


# -------------------------------------------------------------- clickstream


def start_clickstream(
    spark: SparkSession,
    read_messages,
    run: RunSpace,
    archive_trigger: str | None = "60 seconds",
    window_trigger: str | None = "30 seconds",
    counts_trigger: str | None = None,
) -> dict[str, StreamingQuery]:
    """Start the clickstream jobs on one topic, each with its own checkpoint.

    ``read_messages()`` returns a fresh message stream (Kafka through
    ``topic.read_topic`` or landed files). Started: the Parquet archive, the
    complete cart-window result with a ten-row preview of each batch, the
    closed cart windows as Avro for the window table, and the running cart
    counts printed each trigger. Returns the queries by name.
    """
    windows_path = run.path("cart_windows")
    windows = ops.cart_windows(parsed_stream(read_messages(), TIMED_COLUMNS), watermark=CART_DELAY)
    preview_and_store = sinks.both(sinks.print_batch(10), sinks.keep_latest_result(windows_path))
    return {
        "archive": start_archive(read_messages(), run.path("archive"), run.path("checkpoints", "archive"),
                                 archive_trigger),
        "cart_windows": sinks.for_each_batch(windows, preview_and_store, run.path("checkpoints", "cart_windows"),
                                             "complete", window_trigger),
        "closed_windows": start_closed_cart_windows(read_messages(), run.path("cart_windows_avro"),
                                                    run.path("checkpoints", "closed"), window_trigger),
        "running_counts": start_running_cart_counts(read_messages(), run.path("running_cart_counts"),
                                                    run.path("checkpoints", "running"), counts_trigger),
    }


# ------------------------------------------------------------ SQL statements
# Final results of the stream jobs stated in plain SQL over ``visit_messages``.

_PARSED = PARSED_MESSAGES_CTE

CART_WINDOWS_SQL = f"""WITH {_PARSED},
c AS (SELECT to_timestamp(floor(epoch(date_time) / 30) * 30) AS window_start_time, *
      FROM parsed_messages WHERE pid IS NOT NULL AND date_time IS NOT NULL)
SELECT window_start_time, window_start_time + INTERVAL 30 SECOND AS window_end_time,
       category, "type", state, list_sort(list(pid)) AS pids_incart, CAST(COUNT(pid) AS BIGINT) AS product_count
FROM c GROUP BY window_start_time, category, "type", state"""

RUNNING_CART_COUNTS_SQL = f"""WITH {_PARSED}
SELECT category, "type", state, CAST(COUNT(*) AS BIGINT) AS count
FROM parsed_messages WHERE pid IS NOT NULL GROUP BY category, "type", state"""

DAILY_BROWSE_COUNTS_STREAM_SQL = f"""WITH {_PARSED}
SELECT CAST(timezone('UTC', date_time) AS DATE) AS event_date, "type", state, category,
       CAST(COUNT(*) AS BIGINT) AS visit_count
FROM parsed_messages WHERE pid IS NULL GROUP BY ALL"""

VISIT_STREAM_ARCHIVE_SQL = f"""WITH {_PARSED}
SELECT category, date_time, "type", pid, state, sub_category, ip_address FROM parsed_messages"""


# --------------------------------------------------------- busiest products

# The products so far: a summary of fixed size, and the number of add-to-carts in it.
PRODUCT_SUMMARY_SCHEMA = (
    "sketch struct<sketch: binary, maxItemsTracked: int, itemDataType: int, itemDataTypeDDL: string>, carts bigint"
)


def products_to_track(share: float) -> int:
    """Products that a summary must track to miss none with ``share`` of all add-to-carts.

    A summary of m slots is off by at most 3.5 / m of all add-to-carts, lists
    each product above twice that, and fills three quarters of its slots.
    """
    return 3 * 2 ** math.ceil(math.log2(7 / share)) // 4


def start_busiest_products(
    messages: DataFrame, result: str, checkpoint: str, share: float = 0.001, trigger: str | None = "30 seconds"
) -> StreamingQuery:
    """Keep a summary of the products added to cart, whose size doesn't grow with the stream or its products.

    Each batch adds its own summary to the one that the batch before left. A
    batch that is repeated after a failure starts from that same one again.
    """
    tracked, keep = products_to_track(share), sinks.keep_latest_result(result)

    def write(batch: DataFrame, batch_id: int) -> None:
        total = batch.agg(F.expr(f"approx_top_k_accumulate(pid, {tracked})").alias("sketch"), F.count("pid").alias("carts"))
        if batch_id > 0:
            before = sinks.read_latest_result(batch.sparkSession, result, PRODUCT_SUMMARY_SCHEMA, before=batch_id)
            total = total.union(before).agg(
                F.expr(f"approx_top_k_combine(sketch, {tracked})").alias("sketch"), F.sum("carts").alias("carts")
            )
        keep(total, batch_id)

    carts = ops.cart_events(parsed_stream(messages, ["pid"]))
    return sinks.for_each_batch(carts, write, checkpoint, "append", trigger)


def busiest_products(spark: SparkSession, result: str, share: float = 0.001) -> DataFrame:
    """Products with at least ``share`` of all add-to-carts so far: pid, cart_count and carts.

    No such product is missing. ``cart_count`` is exact while there are no more
    products than the summary tracks; beyond that it is too high by at most half
    of ``share`` of all add-to-carts.
    """
    summary = sinks.read_latest_result(spark, result, PRODUCT_SUMMARY_SCHEMA)
    listed = F.expr(f"inline(approx_top_k_estimate(sketch, {products_to_track(share)}))").alias("pid", "cart_count")
    return summary.select(listed, "carts").where(F.col("cart_count") >= F.col("carts") * share)


def busiest_products_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products with at least a thousandth of all add-to-carts, once the whole stream is consumed."""
    run = new_run(spark, "busiest-products")
    result = run.path("products")
    _finish(start_busiest_products(src.message_stream(spark, tables_dir), result,
                                   run.path("checkpoints", "products"), trigger=sinks.AVAILABLE_NOW))
    return busiest_products(spark, result)


# Exact counts: the same while the products are no more than the summary tracks.
BUSIEST_PRODUCTS_SQL = f"""WITH {_PARSED}, c AS (SELECT pid, count(*) AS cart_count FROM parsed_messages WHERE pid IS NOT NULL GROUP BY pid)
SELECT pid, cart_count, CAST((SELECT sum(cart_count) FROM c) AS BIGINT) AS carts FROM c
WHERE cart_count >= (SELECT sum(cart_count) FROM c) * 0.001"""

VISIT_DEDUP_ARCHIVE_SQL = f"""WITH {_PARSED}
SELECT msg_id, category, date_time, "type", pid, state, sub_category, ip_address,
       CAST(timezone('UTC', date_time) AS DATE) AS event_date
FROM parsed_messages WHERE is_obj QUALIFY row_number() OVER (PARTITION BY payload ORDER BY msg_id) = 1"""
