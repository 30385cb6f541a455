"""Delay reports over the whole operational flights table.

Each function takes a session and a tables folder and returns the report as
a lazy DataFrame. The SQL constants state the same results in plain SQL over
a ``flight_rows`` view; the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from runway.operators import flights as ops
from runway.operators.knock_on import knock_on_delays as late_arrivals_before
from runway.sources import tables_dir as src


def _mean2_sql(x: str) -> str:
    return (
        f"CASE WHEN count({x}) > 0 THEN CAST(sign(sum({x})) * "
        f"((200 * abs(sum({x})) + count({x})) // (2 * count({x}))) AS DOUBLE) / 100 END"
    )


def delay_by_airline_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average arrival and departure delay per airline per flight date."""
    return ops.delay_by_airline(src.flight_rows(spark, tables_dir))


DELAY_BY_AIRLINE_SQL = f"""
SELECT flight_date, airline_code,
       {_mean2_sql('arrival_delay')} AS avg_arrival_delay,
       {_mean2_sql('departure_delay')} AS avg_departure_delay
FROM flight_rows GROUP BY flight_date, airline_code
"""


def delay_by_route_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average delays per directed route per flight date."""
    return ops.delay_by_route(src.flight_rows(spark, tables_dir))


DELAY_BY_ROUTE_SQL = f"""
SELECT flight_date, source_airport, destination_airport,
       {_mean2_sql('arrival_delay')} AS avg_arrival_delay,
       {_mean2_sql('departure_delay')} AS avg_departure_delay
FROM flight_rows GROUP BY flight_date, source_airport, destination_airport
"""


def distance_band_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every flight row with its 500-mile distance band."""
    return ops.distance_bands(src.flight_rows(spark, tables_dir))


_BAND_CASE = "CASE WHEN distance BETWEEN 0 AND 5000 THEN greatest(1, ceil(distance / 500.0)) END"

DISTANCE_BANDS_SQL = f"""
SELECT id, flight_date, distance, CAST({_BAND_CASE} AS INTEGER) AS distance_category
FROM flight_rows
"""


def delay_by_distance_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average delays per flight date and distance band, unbanded group first."""
    return ops.delay_by_distance(src.flight_rows(spark, tables_dir))


DELAY_BY_DISTANCE_SQL = f"""
SELECT flight_date, distance_category,
       {_mean2_sql('arrival_delay')} AS avg_arrival_delay,
       {_mean2_sql('departure_delay')} AS avg_departure_delay
FROM (SELECT *, CAST({_BAND_CASE} AS INTEGER) AS distance_category FROM flight_rows)
GROUP BY flight_date, distance_category
ORDER BY distance_category NULLS FIRST, flight_date
"""


def flights_per_day_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per flight date, run as the source-side check query.

    The query text is the one a source database would run; here the source
    is the flights table registered as a view.
    """
    view = "source_flight_rows"
    src.flight_rows(spark, tables_dir).createOrReplaceTempView(view)
    return spark.sql(ops.FLIGHTS_PER_DAY_SOURCE_SQL.format(table=view))


FLIGHTS_PER_DAY_SQL = """
SELECT flight_date, CAST(COUNT(*) AS BIGINT) AS flight_count FROM flight_rows GROUP BY flight_date
"""


def airline_delay_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trailing week of arrival delay per airline and date, with the week before and the airline's rank."""
    return ops.weekly_delay_trend(src.flight_rows(spark, tables_dir))


_WEEK_SUM = "sum({x}) OVER (PARTITION BY airline_code ORDER BY flight_date RANGE BETWEEN {week})"
_WEEKS = {
    "week_avg_delay": "INTERVAL 6 DAY PRECEDING AND CURRENT ROW",
    "previous_avg_delay": "INTERVAL 13 DAY PRECEDING AND INTERVAL 7 DAY PRECEDING",
}


def _week_mean_sql(week: str) -> str:
    total, n = (f"CAST({_WEEK_SUM.format(x=x, week=week)} AS HUGEINT)" for x in ("s", "n"))
    return f"CASE WHEN {n} > 0 THEN CAST(sign({total}) * ((200 * abs({total}) + {n}) // (2 * {n})) AS DOUBLE) / 100 END"


AIRLINE_DELAY_TREND_SQL = f"""
WITH days AS (SELECT flight_date, airline_code, sum(arrival_delay) AS s, count(arrival_delay) AS n
              FROM flight_rows GROUP BY flight_date, airline_code),
weeks AS (SELECT flight_date, airline_code,
                 {", ".join(f"{_week_mean_sql(w)} AS {name}" for name, w in _WEEKS.items())} FROM days)
SELECT *, CASE WHEN week_avg_delay IS NOT NULL THEN CAST(1 + (
         SELECT count(*) FROM weeks o WHERE o.flight_date = w.flight_date AND o.week_avg_delay < w.week_avg_delay
       ) AS INTEGER) END AS delay_rank
FROM weeks w
"""


def knock_on_delays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every late departure with the late arrivals at its airport in the two hours before it."""
    return late_arrivals_before(src.flight_rows(spark, tables_dir))


KNOCK_ON_DELAYS_SQL = """
WITH c AS (SELECT *, CASE WHEN departure_time BETWEEN 0 AND 2359 AND departure_time % 100 < 60
                          THEN departure_time // 100 * 60 + departure_time % 100 END AS dep,
                  CASE WHEN arrival_time BETWEEN 0 AND 2359 AND arrival_time % 100 < 60
                       THEN arrival_time // 100 * 60 + arrival_time % 100 END AS arr,
                  date_diff('day', DATE '1970-01-01', flight_date) * 1440 + departure_delay AS base
           FROM flight_rows),
t AS (SELECT *, base + ((dep - base) % 1440 + 1440) % 1440 AS departs FROM c WHERE dep IS NOT NULL AND base IS NOT NULL),
a AS (SELECT destination_airport, arrival_delay, departs + ((arr - departs) % 1440 + 1440) % 1440 AS arrives
      FROM t WHERE arrival_delay > 0),
d AS (SELECT row_number() OVER () AS n, * FROM t WHERE departure_delay > 0)
SELECT any_value(id) AS id, any_value(flight_date) AS flight_date, any_value(source_airport) AS source_airport,
       any_value(d.departure_delay) AS departure_delay, count(a.arrival_delay) AS late_arrivals,
       max(a.arrival_delay) AS largest_arrival_delay
FROM d LEFT JOIN a ON a.destination_airport = d.source_airport AND arrives BETWEEN departs - 120 AND departs GROUP BY n
"""
