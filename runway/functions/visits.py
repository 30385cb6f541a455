"""Clickstream expressions: payload parsing, request-path parsing and event encoding."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runway import schemas
from runway.functions import json_fields as J

EVENT_TIME_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
EVENT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

def utc_time_from_text(text: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text read as a UTC instant, whatever the session zone."""
    zoned = F.concat(text, F.lit("Z"))
    return F.when(text.rlike(EVENT_TIME_TEXT), F.try_to_timestamp(zoned, F.lit(EVENT_TIME_FORMAT + "X")))


def utc_date(ts: Column) -> Column:
    """UTC calendar date of an instant, whatever the session zone; NULL for NULL."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


# Payload keys that each visit column is read from.
PAYLOAD_KEYS = {c: [c] for c in schemas.VISIT_COLUMNS} | {"sub_category": ["sub_cat", "sub_category"]}


def parse_visit_payload(
    messages: DataFrame, payload_col: str = "payload", columns: list[str] = schemas.VISIT_COLUMNS
) -> DataFrame:
    """Decode and parse each message payload into the seven visit columns.

    The payload is UTF-8 JSON. When it is not valid UTF-8 or not exactly one
    JSON object, all seven fields are NULL and the row is kept. Otherwise
    fields are read by key (extra keys are ignored): the text fields must be
    JSON strings and are kept as stored; ``sub_category`` is ``sub_cat``, or
    ``sub_category`` when ``sub_cat`` is absent or null; ``pid`` is a JSON
    integer within 32 bits; ``date_time`` is ``yyyy-MM-dd HH:mm:ss`` text in
    UTC. A missing key, a JSON null or a value of another form makes only
    that field NULL. Other columns of ``messages`` are kept. Only the keys of
    the wanted visit ``columns`` are read.
    """
    obj = "__visit_obj"
    text = F.col(payload_col).cast("string")
    decoded = F.when(F.is_valid_utf8(text), text)
    staged = J.with_json_object(messages, decoded, obj)
    v = F.col(obj)
    keys = [k for c in columns for k in PAYLOAD_KEYS[c]]
    read = staged.select(
        "*",
        *[J.kind(v, k).alias(f"__kind_{k}") for k in keys],
        *[
            J.typed_field(v, k, "bigint" if k == "pid" else "string").alias(f"__raw_{k}")
            for k in keys
        ],
    )

    def text_of(k: str) -> Column:
        return F.when(F.col(f"__kind_{k}") == "STRING", F.col(f"__raw_{k}"))

    sub_cat_kind = F.col("__kind_sub_cat")
    pid = F.col("__raw_pid")
    fields = {
        "category": text_of("category"),
        "date_time": utc_time_from_text(text_of("date_time")),
        "type": text_of("type"),
        "pid": F.when(
            (F.col("__kind_pid") == "BIGINT") & pid.between(-(2**31), 2**31 - 1), pid.cast("int")
        ),
        "state": text_of("state"),
        "sub_category": F.when(
            sub_cat_kind.isNull() | (sub_cat_kind == "VOID"), text_of("sub_category")
        ).otherwise(text_of("sub_cat")),
        "ip_address": text_of("ip_address"),
    }
    keep = [c for c in messages.columns if c != payload_col and c not in fields]
    out = [F.col(c) for c in keep] + [fields[c].alias(c) for c in columns]
    return J.emit_once(read, out)


def is_json_object_payload(payload: Column) -> Column:
    """True when a payload is valid UTF-8 holding exactly one JSON object."""
    text = payload.cast("string")
    return F.coalesce(F.is_valid_utf8(text) & J.is_json_object(text), F.lit(False))


def parse_visit_urls(df: DataFrame, uri_col: str = "uri") -> DataFrame:
    """Category, sub-category, type and product id of each request path.

    The path is split on ``/`` and empty parts are dropped; query text stays
    inside its part. Parts 1 to 3 are category, sub_category and type (NULL
    when absent, kept as stored). ``pid`` is set only when there are exactly
    four parts: it is the text after the first ``pid=`` in the fourth part,
    when that text is an optional sign and digits that fit in 32 bits.
    Never raises.
    """
    parts = F.filter(F.split(F.col(uri_col), "/"), lambda p: p != "")
    fourth = F.get(parts, 3)
    tail = F.when(
        F.locate("pid=", fourth) > 0, F.substring(fourth, F.locate("pid=", fourth) + 4, 1 << 30)
    )
    pid = F.when((F.size(parts) == 4) & tail.rlike(r"^[+-]?[0-9]+\z"), tail.try_cast("int"))
    return df.withColumns(
        {
            "category": F.get(parts, 0),
            "sub_category": F.get(parts, 1),
            "type": F.get(parts, 2),
            "pid": pid,
        }
    )


def visit_payload() -> Column:
    """The JSON visit payload of each row: every key written, nulls as JSON null.

    ``date_time`` is written as ``yyyy-MM-dd HH:mm:ss`` in UTC, ``pid`` as a
    JSON integer, ``sub_cat`` holds ``sub_category``.
    """
    body = F.struct(
        F.col("date_time").alias("date_time"),
        F.col("state").alias("state"),
        F.col("ip_address").alias("ip_address"),
        F.col("category").alias("category"),
        F.col("sub_category").alias("sub_cat"),
        F.col("type").alias("type"),
        F.col("pid").cast("int").alias("pid"),
    )
    return F.to_json(
        body,
        {"ignoreNullFields": "false", "timestampFormat": EVENT_TIME_FORMAT, "timeZone": "UTC"},
    )
