"""Flight delay reports: grouping, banding and ordering of flight rows.

Each report is one ``groupBy`` over the flights with two ``mean2``
measures. Sum and count aggregate partially on the map side, so even a
carrier holding a large share of all rows sends one row per group and task
through the shuffle; no salting is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runway.functions.flights import distance_category, mean2, mean2_of

DELAY_MEASURES = {
    "avg_arrival_delay": "arrival_delay",
    "avg_departure_delay": "departure_delay",
}


def _delay_report(flights: DataFrame, keys: list[str]) -> DataFrame:
    measures = [mean2(src).alias(name) for name, src in DELAY_MEASURES.items()]
    return flights.groupBy(*keys).agg(*measures)


def delay_by_airline(flights: DataFrame) -> DataFrame:
    """Average arrival and departure delay per flight date and airline code.

    Codes are compared as stored: case and trailing spaces make different
    airlines. Repeated rows count each time.
    """
    return _delay_report(flights, ["flight_date", "airline_code"])


def delay_by_route(flights: DataFrame) -> DataFrame:
    """Average delays per flight date and directed route (A to B differs from B to A)."""
    return _delay_report(flights, ["flight_date", "source_airport", "destination_airport"])


def distance_bands(flights: DataFrame) -> DataFrame:
    """Every flight row with its 500-mile ``distance_category`` attached."""
    return flights.select(
        "id", "flight_date", "distance", distance_category("distance").alias("distance_category")
    )


def delay_by_distance(flights: DataFrame) -> DataFrame:
    """Average delays per flight date and distance band, ordered by band.

    Rows without a band form their own group per date and sort first. The
    sort runs on the small aggregated result only.
    """
    banded = flights.withColumn("distance_category", distance_category("distance"))
    report = _delay_report(banded, ["flight_date", "distance_category"])
    return report.orderBy(F.asc_nulls_first("distance_category"), "flight_date")


def flights_per_day(flights: DataFrame) -> DataFrame:
    """Number of rows per flight date, repeated rows and null measures included."""
    return flights.groupBy("flight_date").agg(F.count(F.lit(1)).alias("flight_count"))


# SQL of the source-side check query, run where the flights table lives.
FLIGHTS_PER_DAY_SOURCE_SQL = (
    "SELECT flight_date, COUNT(*) AS flight_count FROM {table} GROUP BY flight_date"
)


def weekly_delay_trend(flights: DataFrame) -> DataFrame:
    """Arrival delay over the trailing seven days per airline and flight date.

    ``week_avg_delay`` covers the date and the six calendar days before it,
    ``previous_avg_delay`` the seven before those; every flight weighs the
    same. ``delay_rank`` is 1 plus the number of airlines with a lower average
    on the date. The windows run over one row per airline and date, so they
    stay small however many flights there are.
    """
    days = flights.groupBy("flight_date", "airline_code").agg(
        F.sum("arrival_delay").alias("total"), F.count("arrival_delay").alias("flights")
    )
    by_day = Window.partitionBy("airline_code").orderBy(F.unix_date("flight_date"))

    def average(first: int, last: int) -> Column:
        week = by_day.rangeBetween(first, last)
        return mean2_of(F.sum("total").over(week), F.coalesce(F.sum("flights").over(week), F.lit(0)))

    trend = days.select(
        "flight_date", "airline_code", average(-6, 0).alias("week_avg_delay"), average(-13, -7).alias("previous_avg_delay")
    )
    rank = F.rank().over(Window.partitionBy("flight_date").orderBy(F.asc_nulls_last("week_avg_delay")))
    return trend.withColumn("delay_rank", F.when(F.col("week_avg_delay").isNotNull(), rank))
