"""Record layouts shared by the batch and streaming jobs."""

from __future__ import annotations

from pyspark.sql import types as T

# The warehouse field list of the flights table: name, type and mode, in
# declaration order. Warehouse INTEGER is a 64-bit integer.
FLIGHT_FIELDS: list[dict[str, str]] = [
    {"name": "flight_date", "type": "DATE", "mode": "REQUIRED"},
    {"name": "airline_code", "type": "STRING", "mode": "REQUIRED"},
    {"name": "flight_num", "type": "INTEGER", "mode": "REQUIRED"},
    {"name": "source_airport", "type": "STRING", "mode": "REQUIRED"},
    {"name": "destination_airport", "type": "STRING", "mode": "REQUIRED"},
    {"name": "departure_time", "type": "INTEGER", "mode": "REQUIRED"},
    {"name": "departure_delay", "type": "INTEGER", "mode": "REQUIRED"},
    {"name": "arrival_time", "type": "INTEGER", "mode": "REQUIRED"},
    {"name": "arrival_delay", "type": "INTEGER", "mode": "REQUIRED"},
    {"name": "airtime", "type": "INTEGER", "mode": "REQUIRED"},
    {"name": "distance", "type": "INTEGER", "mode": "REQUIRED"},
    {"name": "id", "type": "INTEGER", "mode": "REQUIRED"},
]

# Warehouse type names and the Spark types that hold them.
WAREHOUSE_TYPES: dict[str, T.DataType] = {
    "STRING": T.StringType(),
    "INTEGER": T.LongType(),
    "INT64": T.LongType(),
    "FLOAT": T.DoubleType(),
    "FLOAT64": T.DoubleType(),
    "NUMERIC": T.DecimalType(38, 9),
    "BOOLEAN": T.BooleanType(),
    "BOOL": T.BooleanType(),
    "DATE": T.DateType(),
    "TIMESTAMP": T.TimestampType(),
    "BYTES": T.BinaryType(),
}


def struct_from_fields(fields: list[dict[str, str]]) -> T.StructType:
    """Turn a warehouse field list of ``{name, type, mode}`` into a StructType.

    ``REQUIRED`` fields become non-nullable. File sources do not enforce
    nullability, so loaders check required fields themselves.
    """
    out = []
    for f in fields:
        kind = f["type"].upper()
        if kind not in WAREHOUSE_TYPES:
            raise ValueError(f"unsupported warehouse type {f['type']!r} for {f['name']!r}")
        required = f.get("mode", "NULLABLE").upper() == "REQUIRED"
        out.append(T.StructField(f["name"], WAREHOUSE_TYPES[kind], not required))
    return T.StructType(out)


FLIGHT_SCHEMA = struct_from_fields(FLIGHT_FIELDS)
FLIGHT_COLUMNS = [f["name"] for f in FLIGHT_FIELDS]
FLIGHT_STRING_COLUMNS = ["airline_code", "source_airport", "destination_airport"]

# Column order of the operational flights table (id first).
FLIGHT_TABLE_COLUMNS = ["id"] + [c for c in FLIGHT_COLUMNS if c != "id"]

# One parsed clickstream visit, in archive column order.
VISIT_SCHEMA = T.StructType(
    [
        T.StructField("category", T.StringType()),
        T.StructField("date_time", T.TimestampType()),
        T.StructField("type", T.StringType()),
        T.StructField("pid", T.IntegerType()),
        T.StructField("state", T.StringType()),
        T.StructField("sub_category", T.StringType()),
        T.StructField("ip_address", T.StringType()),
    ]
)
VISIT_COLUMNS = [f.name for f in VISIT_SCHEMA.fields]

# A delivered clickstream message.
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("msg_id", T.LongType()),
        T.StructField("msg_partition", T.IntegerType()),
        T.StructField("msg_offset", T.LongType()),
        T.StructField("broker_time", T.TimestampType()),
        T.StructField("payload", T.BinaryType()),
    ]
)

# A cart window as the window table stores it.
CART_WINDOW_SCHEMA = T.StructType(
    [
        T.StructField("window_start_time", T.TimestampType()),
        T.StructField("window_end_time", T.TimestampType()),
        T.StructField("category", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("pids_incart", T.ArrayType(T.IntegerType())),
        T.StructField("product_count", T.LongType()),
    ]
)

DAILY_BROWSE_SCHEMA = T.StructType(
    [
        T.StructField("event_date", T.DateType()),
        T.StructField("type", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("visit_count", T.LongType()),
    ]
)


def ddl(schema: T.StructType) -> str:
    """Column list of a schema as SQL DDL, names quoted."""
    parts = []
    for f in schema.fields:
        null = "" if f.nullable else " NOT NULL"
        parts.append(f"`{f.name}` {f.dataType.simpleString()}{null}")
    return ", ".join(parts)
