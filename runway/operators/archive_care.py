"""Keeping the visit archive right and quick to filter: repair, and a layout in few files."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runway import schemas
from runway.functions.visits import utc_date
from runway.operators.visits import drop_empty_rows


def most_frequent(rows: DataFrame, keys: list[str], value: str, name: str) -> DataFrame:
    """The most frequent non-null ``value`` of each key, as ``name``; ties go to the first by code points."""
    counts = rows.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count("*").alias("n"))
    first = F.min(F.struct(-F.col("n"), F.col(value).alias("value")))["value"]
    return counts.groupBy(*keys).agg(first.alias(name))


def repaired_visits(visits: DataFrame) -> DataFrame:
    """Visits without empty rows, with lost sub-categories restored and one spelling per region.

    A null ``sub_category`` becomes the most frequent one of its category and
    type, if there is any. Region names that differ only in case or in spaces
    at their ends are one region and take its most frequent spelling. Repairing
    the result again changes nothing.
    """
    rows = drop_empty_rows(visits.select(*schemas.VISIT_COLUMNS)).withColumn("region", F.lower(F.trim("state")))
    usual = most_frequent(rows, ["category", "type"], "sub_category", "usual_sub_category")
    spellings = most_frequent(rows, ["region"], "state", "spelling")
    repaired = {"sub_category": F.coalesce("sub_category", "usual_sub_category"), "state": F.col("spelling")}
    return (
        rows.join(usual, ["category", "type"], "left")
        .join(spellings, "region", "left")
        .select(*[repaired.get(c, F.col(c)).alias(c) for c in schemas.VISIT_COLUMNS])
    )


def laid_out_by_date_and_region(visits: DataFrame, files: int) -> DataFrame:
    """Visits in ``files`` partitions of about equal size, each with few dates and few regions.

    The history is cut into about as many spans of dates as each span gets
    partitions. Within a span rows are ordered by region, forwards and backwards
    by turns, so that a partition on the border of two spans holds the same end
    of the alphabet in both. Rows of a very busy date or region spread over
    several partitions.
    """
    spans = max(math.isqrt(files), 1)
    dated = visits.withColumn("_date", utc_date(F.col("date_time")))
    # One row per date and one per region name.
    by_date = dated.where("_date is not null").groupBy("_date").agg(F.count("*").alias("n"))
    so_far = F.sum("n").over(Window.orderBy("_date").rowsBetween(Window.unboundedPreceding, 0))
    middle = (so_far - F.col("n") / 2) / F.sum("n").over(Window.partitionBy())
    date_spans = by_date.select("_date", F.floor(middle * spans).alias("_span"))
    regions = visits.where("state is not null").select("state").distinct()
    places = regions.select("state", F.row_number().over(Window.orderBy("state")).alias("_place"))
    span, place = F.coalesce("_span", F.lit(-1)), F.coalesce("_place", F.lit(0))
    return (
        # The row number lets equal rows part at a border.
        dated.withColumn("_row", F.monotonically_increasing_id())
        .join(date_spans, "_date", "left")
        .join(places, "state", "left")
        .withColumn("_turn", F.when(span % 2 == 0, place).otherwise(-place))
        .repartitionByRange(files, span, "_turn", "_row")
        .sortWithinPartitions("date_time", "state")
        .select(*visits.columns)
    )


def files_needed(stored: DataFrame, filters: dict[str, Column]) -> DataFrame:
    """How many files a reader must open for each value that it can filter on.

    ``stored`` is read from files; ``filters`` names each filter and its text.
    A file is needed when its least and greatest value enclose the filter's
    value. Returns filter_column, filter_value, matching_rows, total_files and
    files_needed.
    """
    pairs = F.explode(F.array(*[
        F.struct(F.lit(name).alias("filter_column"), text.alias("filter_value")) for name, text in filters.items()
    ]))
    per_file = (
        stored.select(F.col("_metadata.file_path").alias("file"), pairs.alias("filter"))
        .select("file", "filter.*")
        .groupBy("file", "filter_column", "filter_value").agg(F.count("*").alias("n"))
    )
    ranges = per_file.groupBy("file", "filter_column").agg(
        F.min("filter_value").alias("least"), F.max("filter_value").alias("greatest")
    )
    # One row per filter, with the range of each file.
    by_filter = ranges.groupBy("filter_column").agg(
        F.count("*").cast("int").alias("total_files"), F.collect_list(F.struct("least", "greatest")).alias("ranges")
    )
    encloses = F.size(F.filter("ranges", lambda r: F.col("filter_value").between(r["least"], r["greatest"])))
    values = per_file.where("filter_value is not null").groupBy("filter_column", "filter_value")
    return (
        values.agg(F.sum("n").alias("matching_rows"))
        .join(by_filter, "filter_column")
        .select("filter_column", "filter_value", "matching_rows", "total_files", encloses.alias("files_needed"))
    )
