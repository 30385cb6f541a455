"""Stream sinks: the Parquet archive, Avro window files, per-batch callbacks.

Every sink keeps its progress in a checkpoint folder, so a stopped query
restarts where it stopped. File sinks are exactly-once through their
metadata log; callbacks are at-least-once, so the callbacks here key their
output on the batch id or overwrite it, and a replayed batch writes nothing
twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from runway.sources.files import AVRO

AVAILABLE_NOW = "available-now"


def with_trigger(writer: DataStreamWriter, trigger: str | None) -> DataStreamWriter:
    """Apply a trigger: a processing interval such as ``"60 seconds"``, or
    ``"available-now"`` to process what has arrived and stop; ``None`` runs
    micro-batches as fast as possible."""
    if trigger is None:
        return writer
    if trigger == AVAILABLE_NOW:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=trigger)


def archive_events(
    visits: DataFrame, path: str, checkpoint: str, trigger: str | None = "60 seconds"
) -> StreamingQuery:
    """Append every parsed visit to a Parquet archive folder, one set of files per batch."""
    writer = (
        visits.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .option("path", path)
    )
    return with_trigger(writer, trigger).start()


def write_cart_windows(
    windows: DataFrame, path: str, checkpoint: str, trigger: str | None = "30 seconds"
) -> StreamingQuery:
    """Append each closed cart window once to Avro files (append mode needs a watermark)."""
    writer = (
        windows.writeStream.format(AVRO)
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .option("path", path)
    )
    return with_trigger(writer, trigger).start()


def for_each_batch(
    stream: DataFrame,
    fn: Callable[[DataFrame, int], None],
    checkpoint: str,
    mode: str = "append",
    trigger: str | None = None,
) -> StreamingQuery:
    """Run ``fn(batch, batch_id)`` on each micro-batch."""
    writer = stream.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(fn)
    return with_trigger(writer, trigger).start()


def keep_latest_result(path: str) -> Callable[[DataFrame, int], None]:
    """Callback that stores the complete result of each batch, never touching the last finished one.

    Batches take turns in two folders, and a marker written after the rows
    tells which batch a folder holds. A reader (``read_latest_result``)
    follows the newest marker, so a batch that fails half-way leaves the
    result before it readable; replaying the batch rewrites the same folder.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        turn = batch_id % 2
        batch.write.mode("overwrite").parquet(f"{path}/rows_{turn}")
        marker = batch.sparkSession.range(1).select(F.lit(batch_id).cast("long").alias("batch_id"))
        marker.write.mode("overwrite").parquet(f"{path}/finished/turn={turn}")

    return write


def read_latest_result(
    spark: SparkSession, path: str, schema: T.StructType | str, before: int | None = None
) -> DataFrame:
    """The complete result of the newest finished batch under ``path``, or of the newest one ``before`` a batch."""
    finished = spark.read.schema("batch_id long, turn int").parquet(f"{path}/finished")
    if before is not None:
        finished = finished.where(F.col("batch_id") < before)
    newest = finished.orderBy(F.desc("batch_id")).first()
    return spark.read.schema(schema).parquet(f"{path}/rows_{newest.turn}")


def changes_by_batch(path: str) -> Callable[[DataFrame, int], None]:
    """Callback that stores each batch's rows under ``<path>/batch_id=<id>``.

    Meant for update mode: a replayed batch overwrites its own folder.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    return write


def print_batch(rows: int) -> Callable[[DataFrame, int], None]:
    """Callback that prints any ``rows`` rows of a batch, values whole, for a quick look."""

    def show(batch: DataFrame, batch_id: int) -> None:
        print(f"Batch: {batch_id}")
        batch.show(rows, truncate=False)

    return show


def print_result(batch: DataFrame, batch_id: int) -> None:
    """Callback that prints every row of a batch, tab-separated.

    Rows are fetched one partition at a time, so the job never holds the
    whole result in one place.
    """
    print(f"Batch: {batch_id}")
    print("\t".join(batch.columns))
    for row in batch.toLocalIterator():
        print("\t".join(str(v) for v in row))


def both(*fns: Callable[[DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
    """Callback running several callbacks on the same batch, persisted once."""

    def run(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            for fn in fns:
                fn(batch, batch_id)
        finally:
            batch.unpersist()

    return run
