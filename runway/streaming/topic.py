"""The clickstream topic: subscribing, replaying landed messages and publishing.

Online the topic lives in Kafka. Offline, delivered messages are landed as
Parquet files with the message layout (``msg_id``, ``msg_partition``,
``msg_offset``, ``broker_time``, ``payload``) and streamed from their folder;
published messages are written as lines of text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runway import schemas


def read_topic(
    spark: SparkSession,
    servers: str,
    topic: str,
    fail_on_data_loss: bool = True,
    starting_offsets: str = "latest",
) -> DataFrame:
    """Subscribe to one Kafka topic; rows carry the message layout of this package."""
    raw = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .option("failOnDataLoss", str(fail_on_data_loss).lower())
        .load()
    )
    return from_kafka(raw)


def from_kafka(raw: DataFrame) -> DataFrame:
    """Kafka source rows in the message layout (no message id: offsets identify messages)."""
    return raw.select(
        F.col("partition").alias("msg_partition"),
        F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("broker_time"),
        F.col("value").alias("payload"),
    )


def read_message_folder(
    spark: SparkSession, folder: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream landed message files from a folder, oldest first; a limit bounds the files per batch."""
    reader = spark.readStream.schema(schemas.MESSAGE_SCHEMA)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def publish_events(payloads: DataFrame, servers: str, topic: str) -> None:
    """Send each payload to a Kafka topic as one UTF-8 message with no key."""
    (
        payloads.select(F.col("payload").cast("binary").alias("value"))
        .write.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("topic", topic)
        .save()
    )
