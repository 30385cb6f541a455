"""Clickstream operators: filters, daily counts, cart windows and watermarks.

Each operator is a DataFrame -> DataFrame function over parsed visits (the
seven visit columns), so the same definition runs on a batch table and on a
stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from runway import schemas
from runway.functions.visits import utc_date
from runway.workspace import cut_lineage

CART_WINDOW = "30 seconds"
CART_KEYS = ["category", "type", "state"]
BROWSE_KEYS = ["event_date", "type", "state", "category"]


def cart_events(visits: DataFrame) -> DataFrame:
    """Add-to-cart visits: those with a product id."""
    return visits.where(F.col("pid").isNotNull())


def browse_events(visits: DataFrame) -> DataFrame:
    """Listing views: visits with no product id, all-null rows included."""
    return visits.where(F.col("pid").isNull())


def drop_empty_rows(visits: DataFrame) -> DataFrame:
    """Drop rows whose seven visit columns are all null (undecodable messages)."""
    has_data = F.lit(False)
    for c in schemas.VISIT_COLUMNS:
        has_data = has_data | F.col(c).isNotNull()
    return visits.where(has_data)


def with_event_date(visits: DataFrame) -> DataFrame:
    """Add ``event_date``, the UTC calendar date of ``date_time``."""
    return visits.withColumn("event_date", utc_date(F.col("date_time")))


def daily_browse_counts(visits: DataFrame, skip_empty_rows: bool = False) -> DataFrame:
    """Listing views per UTC date, type, region and category.

    Nulls group together; text is compared as stored. With
    ``skip_empty_rows`` rows holding no data at all are not counted. The
    count aggregates partially on the map side, so a hot group costs one
    row per task in the shuffle.
    """
    rows = drop_empty_rows(visits) if skip_empty_rows else visits
    browse = with_event_date(browse_events(rows))
    return browse.groupBy(*BROWSE_KEYS).agg(F.count(F.lit(1)).alias("visit_count"))


def _cart_window_aggregate(grouped) -> DataFrame:
    return grouped.agg(
        F.sort_array(F.collect_list("pid")).alias("pids_incart"),
        F.count("pid").alias("product_count"),
    )


def flatten_window(df: DataFrame) -> DataFrame:
    """Replace the ``window`` struct with ``window_start_time`` and ``window_end_time``."""
    return df.select(
        F.col("window.start").alias("window_start_time"),
        F.col("window.end").alias("window_end_time"),
        *[c for c in df.columns if c != "window"],
    )


def cart_windows(visits: DataFrame, size: str = CART_WINDOW, watermark: str | None = None) -> DataFrame:
    """Products added to cart per tumbling window, category, type and region.

    Cart visits with a null time are dropped. Windows are ``[start, start +
    size)`` with starts at whole multiples of ``size`` since the epoch.
    ``pids_incart`` is the sorted list of product ids, duplicates kept;
    ``product_count`` is its length. With ``watermark`` (streams only)
    state is bounded by event time.
    """
    carts = cart_events(visits).where(F.col("date_time").isNotNull())
    if watermark:
        carts = carts.withWatermark("date_time", watermark)
    grouped = carts.groupBy(F.window("date_time", size), *CART_KEYS)
    return flatten_window(_cart_window_aggregate(grouped)).select(
        *[f.name for f in schemas.CART_WINDOW_SCHEMA.fields]
    )


def delivered_carts(visits: DataFrame) -> DataFrame:
    """Cart visits with a time and ``delivery``, the UTC hour of ``broker_time`` in hours since 1970; written once."""
    hour = F.floor(F.unix_seconds("broker_time") / 3600)
    carts = cart_events(visits).where(F.col("date_time").isNotNull())
    return cut_lineage(carts.select("date_time", "pid", *CART_KEYS, hour.alias("delivery")))


def delivery_watermarks(carts: DataFrame, delay_seconds: int) -> DataFrame:
    """The watermark during and after each delivery: the greatest cart time so far minus the delay.

    One row per hour of the stream: _delivery, watermark (null for the first) and reached.
    """
    latest = carts.where("delivery is not null").groupBy(F.col("delivery").alias("_delivery"))
    so_far = Window.orderBy("_delivery").rowsBetween(Window.unboundedPreceding, 0)
    delay = F.make_dt_interval(secs=F.lit(delay_seconds))
    reached = latest.agg(F.max("date_time").alias("latest")).select(
        "_delivery", (F.max("latest").over(so_far) - delay).alias("reached")
    )
    return reached.withColumn("watermark", F.lag("reached").over(Window.orderBy("_delivery")))


def _windows_in_time(carts: DataFrame, marks: DataFrame) -> DataFrame:
    """Cart windows without the visits that came after their window had closed."""
    in_time = F.coalesce(F.window("date_time", CART_WINDOW)["end"] > F.col("watermark"), F.lit(True))
    kept = carts.join(F.broadcast(marks), F.col("delivery") == F.col("_delivery"), "left").where(in_time)
    return cart_windows(kept.select("date_time", "pid", *CART_KEYS))


def replayed_cart_windows(visits: DataFrame, delay_seconds: int = 120, only_closed: bool = False) -> DataFrame:
    """Cart windows as a stream with a watermark keeps them, recomputed from landed messages.

    ``visits`` has ``broker_time``; the messages of one UTC hour of it form one
    delivery. The watermark during a delivery is the greatest cart time of all
    earlier deliveries minus the delay, and a visit whose window has ended by
    then is dropped. Visits without a ``broker_time`` count as in time and move
    no watermark. With ``only_closed``, windows that the last watermark has
    not passed are left out. A backfill, or a check of what the continuous
    job wrote, thus needs one pass instead of one micro-batch per hour.
    """
    carts = delivered_carts(visits)
    windows = _windows_in_time(carts, delivery_watermarks(carts, delay_seconds))
    if not only_closed:
        return windows
    last = carts.agg((F.max("date_time") - F.make_dt_interval(secs=F.lit(delay_seconds))).alias("last_mark"))
    return windows.join(F.broadcast(last), F.col("window_end_time") <= F.col("last_mark")).drop("last_mark")


def closed_windows_by_delivery(visits: DataFrame, delay_seconds: int = 120) -> DataFrame:
    """The closed windows of ``replayed_cart_windows`` with ``closed_by``, the hour of the delivery that closed them.

    That is the first delivery after which the watermark had reached the
    window's end.
    """
    carts = delivered_carts(visits)
    marks = cut_lineage(delivery_watermarks(carts, delay_seconds))
    rises = marks.where("watermark is null or reached > watermark").select(
        F.timestamp_seconds(F.col("_delivery") * 3600).alias("closed_by"), "watermark", "reached"
    )
    passed = (F.col("window_end_time") <= F.col("reached")) & (
        F.col("watermark").isNull() | (F.col("window_end_time") > F.col("watermark"))
    )
    return _windows_in_time(carts, marks).join(F.broadcast(rises), passed).drop("watermark", "reached")


def running_cart_counts(visits: DataFrame) -> DataFrame:
    """Number of add-to-cart visits per category, type and region, no window."""
    return cart_events(visits).groupBy(*CART_KEYS).agg(F.count(F.lit(1)).alias("count"))


def late_cart_visits(visits: DataFrame, delay_seconds: int = 120, order_col: str = "msg_id") -> DataFrame:
    """Cart visits that arrive behind an event-time watermark.

    In ``order_col`` order, the watermark before a cart visit is the
    greatest ``date_time`` of all earlier cart visits minus ``delay``; a
    visit is late when its time is strictly earlier. Returns the late
    visits with ``watermark_time``.

    The running maximum is distributed: rows are range-partitioned on the
    order column (equal-sized, contiguous slices), each slice's maximum is
    computed, the few slice maxima are turned into prefix maxima, and each
    slice then only scans its own rows. No step puts all rows in one task.
    The two narrow columns needed are written once to the shared folder, so
    the input is parsed once although two branches read it.
    """
    carts = cut_lineage(
        cart_events(visits).where(F.col("date_time").isNotNull()).select(order_col, "date_time")
    )
    n = int(visits.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    sliced = carts.repartitionByRange(n, order_col).withColumn("slice", F.spark_partition_id())
    slice_max = sliced.groupBy("slice").agg(F.max("date_time").alias("slice_max"))
    before = slice_max.select(
        "slice",
        F.max("slice_max").over(
            Window.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
        ).alias("prior_max"),
    )
    in_slice = Window.partitionBy("slice").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    local = sliced.withColumn("local_max", F.max("date_time").over(in_slice))
    joined = local.join(F.broadcast(before), "slice", "left")
    high = F.greatest(F.col("local_max"), F.col("prior_max"))
    watermark = high - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(delay_seconds))
    return (
        joined.withColumn("watermark_time", watermark)
        .where(F.col("date_time") < F.col("watermark_time"))
        .select(order_col, "date_time", "watermark_time")
    )


def top_products(visits: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` products most often added to cart on each UTC date, with their count on the day before.

    Equal counts are ordered by the lower product id, also at the cut.
    """
    carts = with_event_date(cart_events(visits).where(F.col("date_time").isNotNull()))
    counts = carts.groupBy("event_date", "pid").agg(F.count(F.lit(1)).alias("cart_count"))
    history = Window.partitionBy("pid").orderBy("event_date")
    day_before = F.lag("event_date").over(history) == F.date_sub("event_date", 1)
    previous = F.when(day_before, F.lag("cart_count").over(history)).otherwise(0)
    rank = F.row_number().over(Window.partitionBy("event_date").orderBy(F.desc("cart_count"), "pid"))
    return (
        counts.withColumn("previous_count", previous)
        .withColumn("product_rank", rank)
        .where(F.col("product_rank") <= n)
        .select("event_date", "product_rank", "pid", "cart_count", "previous_count")
    )


def visitor_sessions(visits: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Sessions of each address: visits less than ``gap_seconds`` after the one before.

    ``views_before_cart`` counts the listing views before the session's first
    add-to-cart. Visits of one address at one instant are counted together
    before anything is sorted, so even a very busy address brings no more rows
    into its window than there are instants in the history.
    """
    known = visits.where(F.col("ip_address").isNotNull() & F.col("date_time").isNotNull())
    instants = known.groupBy("ip_address", "date_time").agg(
        F.count_if(F.col("pid").isNull()).alias("views"), F.count("pid").alias("carts")
    )
    in_time = Window.partitionBy("ip_address").orderBy("date_time")
    earlier = in_time.rowsBetween(Window.unboundedPreceding, -1)
    pause = F.unix_micros("date_time") - F.unix_micros(F.lag("date_time").over(in_time))
    starts = F.coalesce(pause >= gap_seconds * 1_000_000, F.lit(True)).cast("int")
    numbered = (
        instants.withColumn("starts", starts)
        .withColumn("session", F.sum("starts").over(in_time))
        .withColumn("views_so_far", F.coalesce(F.sum("views").over(earlier), F.lit(0)))
    )
    cart_time = F.when(F.col("carts") > 0, F.col("date_time"))
    return (
        numbered.groupBy("ip_address", "session")
        .agg(
            F.min("date_time").alias("session_start"), F.max("date_time").alias("session_end"),
            F.sum("views").alias("listing_views"), F.sum("carts").alias("cart_adds"),
            F.min(cart_time).alias("first_cart_time"),
            (F.min(F.when(F.col("carts") > 0, F.col("views_so_far"))) - F.min("views_so_far")).alias("views_before_cart"),
        )
        .drop("session")
    )


# Sketches of 2^14 counters: counts are within 0.7% for two dates in three, and 5% is never reached in practice.
SKETCH_BITS = 14


def daily_visitor_sketches(visits: DataFrame) -> DataFrame:
    """One distinct-count sketch of fixed size per UTC date: event_date and visitors."""
    known = with_event_date(visits.where(F.col("ip_address").isNotNull() & F.col("date_time").isNotNull()))
    return known.groupBy("event_date").agg(F.hll_sketch_agg("ip_address", SKETCH_BITS).alias("visitors"))


def visitors_between(sketches: DataFrame) -> DataFrame:
    """Different visitors between any two dates of ``daily_visitor_sketches``: from_date, to_date and visitors.

    Sketches of 2, 4, 8, ... neighbouring dates are merged step by step. Any
    range is covered by two of these, which may overlap: a visitor in both
    still counts once. So each range costs one merge, however long it is.
    """
    # One row per date of the history.
    numbered = sketches.withColumn("first", F.row_number().over(Window.orderBy("event_date")))
    dates = cut_lineage(numbered)
    history = dates.count()
    runs = [dates.select("first", "visitors", F.lit(1).alias("length"))]
    while 2 ** len(runs) <= history:
        half = runs[-1]
        second = half.select((F.col("first") - 2 ** (len(runs) - 1)).alias("first"), F.col("visitors").alias("_second"))
        merged = half.join(second, "first").select(
            "first", F.hll_union("visitors", "_second").alias("visitors"), F.lit(2 ** len(runs)).alias("length")
        )
        runs.append(cut_lineage(merged))
    blocks = runs[0]
    for longer in runs[1:]:
        blocks = blocks.union(longer)
    start = dates.select(F.col("event_date").alias("from_date"), F.col("first").alias("_from"))
    end = dates.select(F.col("event_date").alias("to_date"), F.col("first").alias("_to"))
    # The largest power of two that fits into the range.
    days = F.greatest(F.col("_to") - F.col("_from") + 1, F.lit(1))
    length = F.call_function("shiftleft", F.lit(1), F.length(F.bin(days)) - 1)
    ranges = start.join(end, F.col("_from") <= F.col("_to")).withColumn("length", length)
    left = blocks.select(F.col("first").alias("_from"), "length", F.col("visitors").alias("_left"))
    right = blocks.select(F.col("first").alias("_begin"), "length", F.col("visitors").alias("_right"))
    return (
        ranges.withColumn("_begin", F.col("_to") - F.col("length") + 1)
        .join(left, ["_from", "length"])
        .join(right, ["_begin", "length"])
        .select("from_date", "to_date", F.hll_sketch_estimate(F.hll_union("_left", "_right")).cast("double").alias("visitors"))
    )


def preview(df: DataFrame, n: int = 10) -> DataFrame:
    """Any ``n`` rows of ``df`` (not a top-k), for a quick look."""
    return df.limit(n)
