"""Batch jobs over the clickstream tables: messages, the visit archive and web requests.

Each job takes a session and a tables folder. The SQL constants state the
results of the jobs that plain SQL can express, over views named after the
tables; the tests compare both.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from runway import schemas
from runway.functions.visits import is_json_object_payload, parse_visit_payload, parse_visit_urls, visit_payload
from runway.operators import baskets, delivery_audit
from runway.operators import visits as ops
from runway.sources import files, tables
from runway.sources import tables_dir as src
from runway.workspace import new_run

MESSAGE_VISIT_COLUMNS = ["msg_id", *schemas.VISIT_COLUMNS]

# ------------------------------------------------------------- web requests


def visit_url_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category, sub-category, type and product id of every request path."""
    hits = src.page_hits(spark, tables_dir)
    return parse_visit_urls(hits).select("hit_id", "category", "sub_category", "type", "pid")


def _url_parts_sql(extra: str = "") -> str:
    """Request paths split into parts, in SQL; ``extra`` carries more columns along."""
    return f"""
WITH p AS (
  SELECT hit_id{extra}, list_filter(string_split(uri, '/'), lambda x: x <> '') AS g FROM page_hits
), q AS (
  SELECT *, CASE WHEN len(g) = 4 AND position('pid=' IN g[4]) > 0
                 THEN substr(g[4], position('pid=' IN g[4]) + 4) END AS tail
  FROM p
)
SELECT hit_id{extra}, g[1] AS category, g[2] AS sub_category, g[3] AS "type",
       CASE WHEN regexp_full_match(tail, '[+-]?[0-9]+') THEN TRY_CAST(tail AS INTEGER) END AS pid
FROM q
"""


VISIT_URL_PARSE_SQL = _url_parts_sql()


def hits_as_visits(hits: DataFrame) -> DataFrame:
    """Requests as visits: the path parsed, the request time as event time."""
    parsed = parse_visit_urls(hits)
    return parsed.select("hit_id", F.col("hit_time").alias("date_time"), "state", "ip_address",
                         "category", "sub_category", "type", "pid")


def visit_event_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every request encoded as the clickstream JSON visit payload."""
    visits = hits_as_visits(src.page_hits(spark, tables_dir))
    return visits.select("hit_id", visit_payload().alias("payload"))


def publish_to_folder(payloads: DataFrame, folder: str) -> str:
    """Publish payload text offline: one UTF-8 message per line of text files."""
    payloads.select(F.col("payload").alias("value")).write.mode("errorifexists").text(folder)
    return folder


def read_published(spark: SparkSession, folder: str) -> DataFrame:
    """Messages published offline, as ``value`` bytes."""
    return spark.read.text(folder).select(F.col("value").cast("binary").alias("value"))


def visit_event_publish(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Publish every request as a visit message; the messages read back as bytes."""
    target = folder or new_run(spark, "publish").path("topic", "visits")
    publish_to_folder(visit_event_encode(spark, tables_dir), target)
    return read_published(spark, target)


# ---------------------------------------------------------------- messages


def parsed_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_visit_payload(src.visit_messages(spark, tables_dir)).select(*MESSAGE_VISIT_COLUMNS)


def visit_payload_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message with its payload parsed into the seven visit fields."""
    return parsed_messages(spark, tables_dir)


def malformed_visit_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages whose payload is not valid UTF-8 or not a JSON object."""
    messages = src.visit_messages(spark, tables_dir)
    return messages.where(~is_json_object_payload(F.col("payload")))


def cart_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Add-to-cart visits of the parsed messages, one row per message."""
    return ops.cart_events(parsed_messages(spark, tables_dir))


def late_visit_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cart visits arriving behind a 2-minute event-time watermark, in message order."""
    messages = src.visit_messages(spark, tables_dir).select("msg_id", "payload")
    return ops.late_cart_visits(parse_visit_payload(messages, columns=["date_time", "pid"]), delay_seconds=120)


def batch_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten parsed messages, values whole (any ten, not a top-k)."""
    return ops.preview(parsed_messages(spark, tables_dir), 10)


# ------------------------------------------------------------------ archive

ARCHIVE_TABLE = "visit_archive"


def archive_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The visit archive through a table declared over its files, columns bound by name."""
    run = new_run(spark, "archive")
    return tables.register_external_table(
        spark, run.table(ARCHIVE_TABLE), schemas.VISIT_SCHEMA, src.table_path(tables_dir, "visit_archive")
    )


def archive_row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count of the visit archive, all-null and repeated rows included."""
    return tables.row_count(archive_table(spark, tables_dir))


ARCHIVE_ROW_COUNT_SQL = "SELECT CAST(COUNT(*) AS BIGINT) AS row_count FROM visit_archive"


def browse_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listing-view visits of the archive, all-null rows included."""
    return ops.browse_events(src.visit_archive(spark, tables_dir))


BROWSE_EVENTS_SQL = """
SELECT category, date_time, "type", pid, state, sub_category, ip_address
FROM visit_archive WHERE pid IS NULL
"""


def daily_browse_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily listing-view counts per type, region and category over the whole archive."""
    return ops.daily_browse_counts(archive_table(spark, tables_dir))


_DAILY_BROWSE_BODY = """
SELECT CAST(timezone('UTC', date_time) AS DATE) AS event_date, "type", state, category,
       CAST(COUNT(*) AS BIGINT) AS visit_count
FROM visit_archive WHERE pid IS NULL {extra}
GROUP BY ALL
"""
DAILY_BROWSE_COUNTS_SQL = _DAILY_BROWSE_BODY.format(extra="")


def daily_browse_counts_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily listing-view counts, ignoring archive rows that hold no data at all."""
    return ops.daily_browse_counts(src.visit_archive(spark, tables_dir), skip_empty_rows=True)


DAILY_BROWSE_COUNTS_CLEAN_SQL = _DAILY_BROWSE_BODY.format(
    extra="AND NOT (category IS NULL AND date_time IS NULL AND \"type\" IS NULL AND state IS NULL "
    "AND sub_category IS NULL AND ip_address IS NULL)"
)


def cart_windows_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cart activity per 30-second window, category, type and region over the archive."""
    return ops.cart_windows(src.visit_archive(spark, tables_dir))


CART_WINDOWS_HISTORY_SQL = """
WITH c AS (
  SELECT to_timestamp(floor(epoch(date_time) / 30) * 30) AS window_start_time, *
  FROM visit_archive WHERE pid IS NOT NULL AND date_time IS NOT NULL
)
SELECT window_start_time, window_start_time + INTERVAL 30 SECOND AS window_end_time,
       category, "type", state, list_sort(list(pid)) AS pids_incart,
       CAST(COUNT(pid) AS BIGINT) AS product_count
FROM c GROUP BY window_start_time, category, "type", state
"""


def partition_by_event_date(visits: DataFrame, folder: str) -> str:
    """Rewrite visits partitioned by UTC event date; null times go to the null partition."""
    dated = tables.clustered_for_write(ops.with_event_date(visits), ["event_date"])
    dated.write.mode("errorifexists").partitionBy("event_date").parquet(folder)
    return folder


DATED_VISIT_SCHEMA = T.StructType(schemas.VISIT_SCHEMA.fields + [T.StructField("event_date", T.DateType())])


def read_dated_archive(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(DATED_VISIT_SCHEMA).parquet(folder)


def visit_archive_partitioned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The archive rewritten partitioned by event date, read back."""
    folder = new_run(spark, "archive-by-date").path("visit_archive")
    partition_by_event_date(src.visit_archive(spark, tables_dir), folder)
    return read_dated_archive(spark, folder)


VISIT_ARCHIVE_PARTITIONED_SQL = """
SELECT category, date_time, "type", pid, state, sub_category, ip_address,
       CAST(timezone('UTC', date_time) AS DATE) AS event_date
FROM visit_archive
"""


def table_load_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows written and destination size for two successive appends of the archive."""
    run = new_run(spark, "load-audit")
    table = run.table("visits")
    tables.create_table(spark, table, schemas.VISIT_SCHEMA, run.path("tables", "visits"))
    archive = src.visit_archive(spark, tables_dir)
    rows = []
    for load_no in (1, 2):
        result = tables.load(archive, table, mode="append")
        rows.append((load_no, result.rows_loaded, result.table_rows))
    return spark.createDataFrame(rows, "load_no int, rows_loaded bigint, table_rows bigint")


TABLE_LOAD_AUDIT_SQL = """
SELECT 1 AS load_no, CAST(COUNT(*) AS BIGINT) AS rows_loaded, CAST(COUNT(*) AS BIGINT) AS table_rows
FROM visit_archive
UNION ALL
SELECT 2, CAST(COUNT(*) AS BIGINT), CAST(2 * COUNT(*) AS BIGINT) FROM visit_archive
"""


# ------------------------------------------------------------ window replays


def timed_carts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What cart windows need of each message, with the time the broker received it."""
    messages = src.visit_messages(spark, tables_dir).select("broker_time", "payload")
    return parse_visit_payload(messages, columns=["date_time", "category", "type", "state", "pid"])


def cart_windows_closed_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cart windows that a 2-minute watermark has closed after all hourly deliveries."""
    return ops.replayed_cart_windows(timed_carts(spark, tables_dir), only_closed=True)


def cart_windows_update_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The last version of every cart window after all hourly deliveries, late visits dropped."""
    return ops.replayed_cart_windows(timed_carts(spark, tables_dir))


def clickstream_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What became of the messages of each hour: why topic, archive and cart windows hold different numbers."""
    return delivery_audit.messages_by_fate(src.visit_messages(spark, tables_dir))


# ----------------------------------------------------------- visitor reports


def daily_top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten products most often added to cart on each day of the archive."""
    return ops.top_products(src.visit_archive(spark, tables_dir))


DAILY_TOP_PRODUCTS_SQL = """
WITH c AS (SELECT CAST(timezone('UTC', date_time) AS DATE) AS event_date, pid, count(*) AS n
           FROM visit_archive WHERE pid IS NOT NULL AND date_time IS NOT NULL GROUP BY ALL)
SELECT c.event_date, CAST(row_number() OVER (PARTITION BY c.event_date ORDER BY c.n DESC, c.pid) AS INTEGER) AS product_rank,
       c.pid, c.n AS cart_count, COALESCE(p.n, 0) AS previous_count
FROM c LEFT JOIN c p ON p.pid = c.pid AND p.event_date = c.event_date - 1
QUALIFY product_rank <= 10
"""


def carted_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products that archived visitors added to cart on the same day, for recommendations."""
    return baskets.carted_together(src.visit_archive(spark, tables_dir))


CARTED_TOGETHER_SQL = """
WITH l AS (SELECT DISTINCT ip_address, CAST(date_time AS DATE) AS day, pid FROM visit_archive
           WHERE pid IS NOT NULL AND ip_address IS NOT NULL AND date_time IS NOT NULL),
n AS (SELECT pid, count(*) AS carts FROM l GROUP BY pid),
p AS (SELECT a.pid AS pid_a, b.pid AS pid_b, count(*) AS carts_together
      FROM l a JOIN l b ON a.ip_address = b.ip_address AND a.day = b.day AND a.pid < b.pid GROUP BY ALL)
SELECT pid_a, pid_b, carts_together, a.carts AS carts_a, b.carts AS carts_b,
       carts_together::DOUBLE * (SELECT count(*) FROM (SELECT DISTINCT ip_address, day FROM l))
       / (a.carts::DOUBLE * b.carts) AS lift
FROM p JOIN n a ON a.pid = pid_a JOIN n b ON b.pid = pid_b
"""


def visitor_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions of each archived address, with the browsing before the first add-to-cart."""
    return ops.visitor_sessions(src.visit_archive(spark, tables_dir))


VISITOR_SESSIONS_SQL = """
WITH v AS (SELECT ip_address, date_time, pid, lag(date_time) OVER (PARTITION BY ip_address ORDER BY date_time) AS prior
           FROM visit_archive WHERE ip_address IS NOT NULL AND date_time IS NOT NULL),
s AS (SELECT *, sum(CASE WHEN prior IS NULL OR date_time - prior >= INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
                OVER (PARTITION BY ip_address ORDER BY date_time) AS session FROM v),
f AS (SELECT *, min(CASE WHEN pid IS NOT NULL THEN date_time END) OVER (PARTITION BY ip_address, session) AS first_cart
      FROM s)
SELECT ip_address, min(date_time) AS session_start, max(date_time) AS session_end,
       count(*) - count(pid) AS listing_views, count(pid) AS cart_adds, first_cart AS first_cart_time,
       CASE WHEN first_cart IS NOT NULL THEN count(*) FILTER (pid IS NULL AND date_time < first_cart) END AS views_before_cart
FROM f GROUP BY ip_address, session, first_cart
"""


def store_visitor_sketches(visits: DataFrame, table: str, location: str) -> DataFrame:
    """Store one visitor sketch per date of ``visits``, replacing those dates only; the whole table."""
    spark, sketches = visits.sparkSession, ops.daily_visitor_sketches(visits)
    if not tables.table_exists(spark, table):
        tables.create_table(spark, table, sketches.schema, location, ["event_date"])
    tables.load(sketches, table, mode="replace_partitions")
    return spark.table(table)


def visitors_between(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Different visitors between any two dates of the archive, from one stored sketch per date."""
    run = new_run(spark, "visitor-sketches")
    archive = src.visit_archive(spark, tables_dir)
    return ops.visitors_between(store_visitor_sketches(archive, run.table("daily_visitors"), run.path("tables", "daily_visitors")))


# ------------------------------------------------------------ browse summary


def browse_summary_run(
    spark: SparkSession, archive: DataFrame, snapshot_root: str, table: str, location: str, run_id: str
) -> tables.LoadResult:
    """Count daily listing views, snapshot them and load the snapshot by date.

    The snapshot is one Parquet file in a new folder named by ``run_id``,
    such as the run's start in epoch milliseconds. The summary table is partitioned by event date; the
    snapshot's dates (the null date included) replace the table's rows for
    those dates, and other dates stay, so a rerun never doubles counts.
    Returns the rows loaded and the table's own row count.
    """
    counts = ops.daily_browse_counts(archive)
    snapshot = files.write_snapshot(counts, snapshot_root, run_id)
    return tables.load_parquet(
        spark, snapshot, table, location, schemas.DAILY_BROWSE_SCHEMA,
        mode="replace_partitions", partition_by=["event_date"],
    )


def browse_summary_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The summary table after one browse summary run on an empty table."""
    run = new_run(spark, "browse-summary")
    archive = tables.register_external_table(
        spark, run.table(ARCHIVE_TABLE), schemas.VISIT_SCHEMA, src.table_path(tables_dir, "visit_archive")
    )
    table = run.table("visits_by_day")
    started = str(int(time.time() * 1000))
    browse_summary_run(spark, archive, run.path("snapshots"), table, run.path("tables", "visits_by_day"), started)
    return spark.table(table).select(*[f.name for f in schemas.DAILY_BROWSE_SCHEMA.fields])


BROWSE_SUMMARY_LOAD_SQL = DAILY_BROWSE_COUNTS_SQL


# ---------------------------------------------------- parsed-message SQL
# The payload parse stated in plain SQL over a ``visit_messages`` view, for tests.


def _parsed_messages_sql() -> str:
    keys = ["category", "date_time", "type", "pid", "state", "sub_cat", "sub_category", "ip_address"]
    reads = ", ".join(
        f"CASE WHEN is_obj THEN json_type(s, '$.{k}') END AS k_{k}, CASE WHEN is_obj THEN s->>'$.{k}' END AS v_{k}"
        for k in keys
    )

    def text(k: str) -> str:
        return f"CASE WHEN k_{k} = 'VARCHAR' THEN v_{k} END"

    return f"""
parsed_messages AS (
  SELECT msg_id, msg_partition, msg_offset, broker_time, payload,
         {text('category')} AS category,
         CASE WHEN k_date_time = 'VARCHAR'
                   AND regexp_full_match(v_date_time, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
              THEN timezone('UTC', TRY_STRPTIME(v_date_time, '%Y-%m-%d %H:%M:%S')) END AS date_time,
         {text('type')} AS "type",
         CASE WHEN k_pid IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(v_pid AS INTEGER) END AS pid,
         {text('state')} AS state,
         CASE WHEN k_sub_cat IS NULL OR k_sub_cat = 'NULL' THEN {text('sub_category')} ELSE {text('sub_cat')} END
           AS sub_category,
         {text('ip_address')} AS ip_address,
         is_obj
  FROM (
    SELECT *, {reads}
    FROM (
      SELECT *, COALESCE(s IS NOT NULL AND json_valid(s) AND CASE WHEN json_valid(s) THEN json_type(s) = 'OBJECT'
                AND len(json_keys(s)) = len(list_distinct(json_keys(s))) END, FALSE) AS is_obj
      FROM (SELECT *, try(decode(payload)) AS s FROM visit_messages)
    )
  )
)"""


PARSED_MESSAGES_CTE = _parsed_messages_sql()
_MESSAGE_VISIT_SQL = 'msg_id, category, date_time, "type", pid, state, sub_category, ip_address'

VISIT_PAYLOAD_PARSE_SQL = f"WITH {PARSED_MESSAGES_CTE}\nSELECT {_MESSAGE_VISIT_SQL} FROM parsed_messages"

MALFORMED_VISIT_MESSAGES_SQL = f"""WITH {PARSED_MESSAGES_CTE}
SELECT msg_id, msg_partition, msg_offset, broker_time, payload FROM parsed_messages WHERE NOT is_obj"""

CART_EVENTS_SQL = f"WITH {PARSED_MESSAGES_CTE}\nSELECT {_MESSAGE_VISIT_SQL} FROM parsed_messages WHERE pid IS NOT NULL"

LATE_VISIT_EVENTS_SQL = f"""WITH {PARSED_MESSAGES_CTE},
carts AS (
  SELECT msg_id, date_time,
         max(date_time) OVER (ORDER BY msg_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
           - INTERVAL 2 MINUTE AS watermark_time
  FROM parsed_messages WHERE pid IS NOT NULL AND date_time IS NOT NULL
)
SELECT msg_id, date_time, watermark_time FROM carts WHERE date_time < watermark_time"""

_PAYLOAD_SQL = """json_object('date_time', strftime(timezone('UTC', hit_time), '%Y-%m-%d %H:%M:%S'), 'state', state,
                   'ip_address', ip_address, 'category', category, 'sub_cat', sub_category, 'type', "type",
                   'pid', pid)"""

VISIT_EVENT_ENCODE_SQL = f"""WITH u AS ({_url_parts_sql(", hit_time, state, ip_address")})
SELECT hit_id, CAST({_PAYLOAD_SQL} AS VARCHAR) AS payload FROM u"""

VISIT_EVENT_PUBLISH_SQL = f"""WITH e AS ({VISIT_EVENT_ENCODE_SQL})
SELECT encode(payload) AS value FROM e"""


CART_WINDOWS_UPDATE_ROWS_SQL = f"""WITH {PARSED_MESSAGES_CTE},
c AS (SELECT *, date_trunc('hour', timezone('UTC', broker_time)) AS delivery,
             to_timestamp(floor(epoch(date_time) / 30) * 30) AS window_start_time
      FROM parsed_messages WHERE pid IS NOT NULL AND date_time IS NOT NULL),
k AS (SELECT * FROM c WHERE window_start_time + INTERVAL 30 SECOND > COALESCE(
        (SELECT max(date_time) FROM c e WHERE e.delivery < c.delivery) - INTERVAL 2 MINUTE, TIMESTAMPTZ '1970-01-01 00:00:00+00'))
SELECT window_start_time, window_start_time + INTERVAL 30 SECOND AS window_end_time, category, "type", state,
       list_sort(list(pid)) AS pids_incart, count(pid) AS product_count
FROM k GROUP BY window_start_time, category, "type", state"""

CART_WINDOWS_CLOSED_ROWS_SQL = f"""SELECT w.* FROM ({CART_WINDOWS_UPDATE_ROWS_SQL}) w
WHERE window_end_time <= (WITH {PARSED_MESSAGES_CTE} SELECT max(date_time) - INTERVAL 2 MINUTE
                          FROM parsed_messages WHERE pid IS NOT NULL)"""

CLICKSTREAM_AUDIT_SQL = f"""WITH {PARSED_MESSAGES_CTE},
m AS (SELECT *, date_trunc('hour', timezone('UTC', broker_time)) AS delivery,
             is_obj AND row_number() OVER (PARTITION BY payload ORDER BY msg_id) = 1 AS archived FROM parsed_messages),
w AS (SELECT d.delivery, (SELECT max(date_time) FROM m e WHERE e.pid IS NOT NULL AND e.delivery < d.delivery)
                         - INTERVAL 2 MINUTE AS watermark FROM (SELECT DISTINCT delivery FROM m) d)
SELECT timezone('UTC', delivery) AS delivery_hour, count(*) AS messages, count(*) FILTER (NOT is_obj) AS malformed,
       count(*) FILTER (is_obj AND NOT archived) AS copies, count(*) FILTER (archived AND pid IS NULL) AS listing_views,
       count(*) FILTER (archived AND pid IS NOT NULL) AS cart_adds,
       count(*) FILTER (archived AND date_time IS NULL) AS undated,
       count(*) FILTER (pid IS NOT NULL AND to_timestamp(floor(epoch(date_time) / 30) * 30 + 30) <= watermark) AS late_carts
FROM m JOIN w USING (delivery) GROUP BY delivery"""
