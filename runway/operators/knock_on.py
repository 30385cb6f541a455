"""Late departures beside the late arrivals at the same airport shortly before."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DAY = 1440


def clock_minute(hhmm: Column) -> Column:
    """Minute of the day of a clock reading such as 1435; NULL for one that no clock shows."""
    hour, minute = F.floor(hhmm / 100), hhmm % 100
    return F.when((hhmm >= 0) & (hour < 24) & (minute < 60), hour * 60 + minute)


def next_reading(start: Column, clock: Column) -> Column:
    """The first minute from ``start`` on at which a clock shows ``clock``; minutes count from 1970."""
    return start + F.pmod(clock - start, F.lit(DAY))


def knock_on_delays(flights: DataFrame, before_minutes: int = 120) -> DataFrame:
    """Every late departure with the late arrivals at its airport up to ``before_minutes`` earlier.

    A flight departs at the minute whose clock reads ``departure_time`` and
    which, less the delay, falls on ``flight_date``; it arrives when a clock
    next reads ``arrival_time``. Flights without a departure time or delay take
    no part. Returns the departure's id, flight_date, source_airport and
    departure_delay, the number of late arrivals and the largest of their delays.

    Arrivals are summed up per airport and minute first. Sliding windows then
    run over one airport and day at a time, with the last minutes of the day
    before, so no window holds more rows than that has minutes, however busy
    the airport is.
    """
    scheduled = F.unix_date("flight_date").cast("long") * DAY + F.col("departure_delay")
    timed = flights.withColumn("departs", next_reading(scheduled, clock_minute(F.col("departure_time")))).where(
        "departs is not null"
    )
    late = timed.where("departure_delay > 0").select(
        "id", "flight_date", "source_airport", "departure_delay", F.col("departs").alias("minute")
    )
    arrives = next_reading(F.col("departs"), clock_minute(F.col("arrival_time")))
    arrivals = (
        timed.where("arrival_delay > 0 and destination_airport is not null")
        .select(F.col("destination_airport").alias("airport"), arrives.alias("minute"), "arrival_delay")
        .where("minute is not null")
        .groupBy("airport", "minute")
        .agg(F.count(F.lit(1)).alias("arrived"), F.max("arrival_delay").alias("largest"))
    )
    day = F.floor(F.col("minute") / DAY)
    last_day = F.floor((F.col("minute") + before_minutes) / DAY)
    arrived = arrivals.withColumn("day", F.explode(F.sequence(day, last_day)))
    asked = late.select(F.col("source_airport").alias("airport"), "minute").where("airport is not null").distinct()
    minutes = arrived.unionByName(asked.withColumn("day", day), allowMissingColumns=True)
    reach = Window.partitionBy("airport", "day").orderBy("minute").rangeBetween(-before_minutes, 0)
    found = (
        minutes.withColumn("late_arrivals", F.sum("arrived").over(reach))
        .withColumn("largest_arrival_delay", F.max("largest").over(reach))
        .where("arrived is null")
        .select(F.col("airport").alias("source_airport"), "minute", "late_arrivals", "largest_arrival_delay")
    )
    return late.join(found, ["source_airport", "minute"], "left").select(
        "id", "flight_date", "source_airport", "departure_delay",
        F.coalesce("late_arrivals", F.lit(0)).cast("long").alias("late_arrivals"), "largest_arrival_delay",
    )
