"""Reading the operational flights table from its source, split into id ranges.

A source is a table of a database (``JdbcSource``) or one that Spark reads
itself (``FrameSource``). Reads are split on an integer column into
contiguous ranges read in parallel, one task group per range; bounds come
from one ``min``/``max`` query run at the source. Rows whose split value is
null go to the first range so no row is lost.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def range_predicates(split_by: str, low: int, high: int, parts: int) -> list[Column]:
    """``parts`` contiguous ranges covering ``[low, high]``; nulls join the first."""
    c = F.col(split_by)
    step = max(1, -(-(high - low + 1) // parts))
    preds = []
    for i in range(parts):
        lo = low + i * step
        hi = low + (i + 1) * step
        if lo > high:
            break
        last = i == parts - 1 or hi > high
        cond = (c >= lo) & (c <= high) if last else (c >= lo) & (c < hi)
        if i == 0:
            cond = cond | c.isNull()
        preds.append(cond)
        if last:
            break
    return preds


@dataclass(frozen=True)
class FrameSource:
    """A source table that Spark reads itself; ``read`` returns a fresh DataFrame of it."""

    read: Callable[[], DataFrame]

    def bounds(self, spark: SparkSession, column: str, where: str | None = None) -> tuple:
        """Smallest and largest value of a column among the rows that match ``where``."""
        rows = self.read() if where is None else self.read().where(where)
        return tuple(rows.agg(F.min(column), F.max(column)).first())

    def rows(self, spark: SparkSession, split_by: str = "id", parts: int = 4, where: str | None = None) -> DataFrame:
        """The matching rows as ``parts`` ranges; each range is a filter that reaches the scan."""
        rows = self.read() if where is None else self.read().where(where)
        low, high = self.bounds(spark, split_by, where)
        if low is None:
            return rows
        ranges = [rows.where(p) for p in range_predicates(split_by, int(low), int(high), parts)]
        return reduce(DataFrame.unionByName, ranges)


@dataclass(frozen=True)
class JdbcSource:
    """A table of a source database. Bounds and filters run there as SQL; only wanted rows travel."""

    url: str
    table: str
    properties: dict[str, str]

    def quoted(self, name: str) -> str:
        """A column name quoted as the database of the URL expects it."""
        mark = "`" if self.url.startswith(("jdbc:mysql:", "jdbc:mariadb:")) else '"'
        return f"{mark}{name}{mark}"

    def bounds_query(self, column: str, where: str | None = None) -> str:
        name = self.quoted(column)
        condition = f" WHERE {where}" if where else ""
        return f"SELECT MIN({name}) AS low, MAX({name}) AS high FROM {self.table}{condition}"

    def range_options(self, split_by: str, low: int, high: int, parts: int, where: str | None = None) -> dict[str, str]:
        """Reader options for ``parts`` parallel ranges; null split values go to the first."""
        table = f"(SELECT * FROM {self.table} WHERE {where}) AS wanted" if where else self.table
        return {
            "dbtable": table, "partitionColumn": split_by, "lowerBound": str(low), "upperBound": str(high + 1),
            "numPartitions": str(parts),
        }

    def query(self, spark: SparkSession, sql: str) -> DataFrame:
        """Rows of a query run inside the source database."""
        return self._reader(spark).option("query", sql).load()

    def bounds(self, spark: SparkSession, column: str, where: str | None = None) -> tuple:
        return tuple(self.query(spark, self.bounds_query(column, where)).first())

    def rows(self, spark: SparkSession, split_by: str = "id", parts: int = 4, where: str | None = None) -> DataFrame:
        low, high = self.bounds(spark, split_by, where)
        if low is None:
            low = high = 0
        return self._reader(spark).options(**self.range_options(split_by, int(low), int(high), parts, where)).load()

    def _reader(self, spark: SparkSession):
        return spark.read.format("jdbc").option("url", self.url).options(**self.properties)


Source = FrameSource | JdbcSource
