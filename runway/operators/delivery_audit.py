"""What became of every delivered clickstream message."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runway.functions.visits import is_json_object_payload, parse_visit_payload
from runway.operators.visits import CART_WINDOW, cart_events, delivery_watermarks
from runway.workspace import cut_lineage


def messages_by_fate(messages: DataFrame, delay_seconds: int = 120) -> DataFrame:
    """Messages of each UTC hour of delivery, split by what became of them.

    ``malformed``, ``copies``, ``listing_views`` and ``cart_adds`` add up to
    ``messages``: a payload delivered again is a copy in its own hour, and only
    its first message is archived as a view or an add-to-cart. ``undated`` counts
    archived messages without a time. ``late_carts`` counts the add-to-carts,
    copies included, that came after the watermark had closed their window.
    Messages without a ``broker_time`` share a null hour.

    Payloads are parsed once and only their digests are shuffled, so a payload
    delivered very often costs one row per task.
    """
    judged = messages.select(
        "msg_id", "payload",
        F.floor(F.unix_seconds("broker_time") / 3600).alias("delivery"),
        is_json_object_payload(F.col("payload")).alias("is_visit"),
        F.sha2("payload", 256).alias("digest"),
    )
    seen = cut_lineage(parse_visit_payload(judged, columns=["date_time", "pid"]))

    marks = delivery_watermarks(cart_events(seen).where("date_time is not null"), delay_seconds)
    is_late = F.col("pid").isNotNull() & (F.window("date_time", CART_WINDOW)["end"] <= F.col("watermark"))
    late = (
        cart_events(seen).where("date_time is not null")
        # One row per hour of the stream.
        .join(F.broadcast(marks), F.col("delivery") == F.col("_delivery"))
        .where(is_late)
        .select("delivery", F.lit(1).alias("late_carts"))
    )
    arrived = seen.select(
        "delivery", F.lit(1).alias("messages"), F.when(~F.col("is_visit"), 1).alias("malformed")
    )
    first = F.min(F.struct("msg_id", "delivery", "pid", "date_time")).alias("first")
    archived = seen.where("is_visit").groupBy("digest").agg(first).select(
        "first.delivery",
        F.when(F.col("first.pid").isNull(), 1).alias("listing_views"),
        F.when(F.col("first.pid").isNotNull(), 1).alias("cart_adds"),
        F.when(F.col("first.date_time").isNull(), 1).alias("undated"),
    )
    counts = ["messages", "malformed", "listing_views", "cart_adds", "undated", "late_carts"]
    every = arrived.unionByName(archived, allowMissingColumns=True).unionByName(late, allowMissingColumns=True)
    totals = every.groupBy("delivery").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in counts])
    copies = F.expr("messages - malformed - listing_views - cart_adds").alias("copies")
    return totals.select(
        F.timestamp_seconds(F.col("delivery") * 3600).alias("delivery_hour"),
        "messages", "malformed", copies, "listing_views", "cart_adds", "undated", "late_carts",
    )
