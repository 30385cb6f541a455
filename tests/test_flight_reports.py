"""Delay reports over the flights table, checked against plain SQL and hand-made rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from runway import schemas
from runway.operators import flights as ops
from runway.plans import flight_tables as ft

def _flights(spark, rows):
    cols = ["id", "flight_date", "airline_code", "source_airport", "destination_airport",
            "departure_delay", "arrival_delay", "distance"]
    df = spark.createDataFrame(rows, cols)
    return df.select(
        F.col("id").cast("bigint"), F.col("flight_date").cast("date"), "airline_code",
        F.lit(1).cast("bigint").alias("flight_num"), "source_airport", "destination_airport",
        F.lit(900).cast("bigint").alias("departure_time"),
        F.col("departure_delay").cast("bigint"), F.lit(1000).cast("bigint").alias("arrival_time"),
        F.col("arrival_delay").cast("bigint"), F.lit(60).cast("bigint").alias("airtime"),
        F.col("distance").cast("bigint"),
    )


HAND_ROWS = [
    (1, "2021-02-06", "AA", "JFK", "LAX", 10, 5, 0),
    (2, "2021-02-06", "AA", "JFK", "LAX", -3, -10, 500),
    (3, "2021-02-06", "AA", "LAX", "JFK", 0, 7, 501),
    (4, "2021-02-06", "DL", "JFK", "LAX", 20, None, 5000),
    (5, "2021-02-07", "DL", "ATL", "HNL", 4, 8, 5001),
    (6, "2021-02-07", "DL", "ATL", "HNL", 1, 1, -1),
    (7, "2021-02-07", "dl ", "ATL", "HNL", 1, 1, None),
]


def test_hand_made_airline_report(spark):
    got = {(str(r[0]), r[1]): (r[2], r[3])
           for r in ops.delay_by_airline(_flights(spark, HAND_ROWS)).collect()}
    assert got == {
        ("2021-02-06", "AA"): (0.67, 2.33),
        ("2021-02-06", "DL"): (None, 20.0),
        ("2021-02-07", "DL"): (4.5, 2.5),
        ("2021-02-07", "dl "): (1.0, 1.0),
    }


def test_hand_made_route_report(spark):
    got = {(str(r[0]), r[1], r[2]): (r[3], r[4])
           for r in ops.delay_by_route(_flights(spark, HAND_ROWS[:6])).collect()}
    assert got == {
        ("2021-02-06", "JFK", "LAX"): (-2.5, 9.0),
        ("2021-02-06", "LAX", "JFK"): (7.0, 0.0),
        ("2021-02-07", "ATL", "HNL"): (4.5, 2.5),
    }


def test_distance_report_order_and_bands(spark):
    rows = ops.delay_by_distance(_flights(spark, HAND_ROWS[:6])).collect()
    assert [r["distance_category"] for r in rows] == [None, 1, 2, 10]
    assert [(r[2], r[3]) for r in rows] == [(4.5, 2.5), (-2.5, 3.5), (7.0, 0.0), (None, 20.0)]


def test_band_edges(spark):
    values = [None, -1, 0, 1, 500, 501, 1000, 1001, 4500, 4501, 5000, 5001]
    df = spark.createDataFrame([(v,) for v in values], "distance bigint")
    got = [r[0] for r in df.select(ops.distance_category("distance")).collect()]
    assert got == [None, None, 1, 1, 1, 2, 2, 3, 9, 10, 10, None]


def test_fractional_distance_between_bands_is_null(spark):
    df = spark.createDataFrame([(500.5,), (500.0,), (501.0,)], "distance double")
    got = [r[0] for r in df.select(ops.distance_category("distance")).collect()]
    assert got == [None, 1, 2]


def test_rounding_halves_away_from_zero(spark):
    # 41 minutes over 40 rows is 1.025 exactly, which rounds to 1.03.
    rows = [(i, "2021-02-06", "AA", "X", "Y", 1, -1, 10) for i in range(1, 40)]
    rows.append((40, "2021-02-06", "AA", "X", "Y", 2, -2, 10))
    df = _flights(spark, rows)
    r = ops.delay_by_airline(df).collect()[0]
    assert r["avg_departure_delay"] == 1.03
    assert sum(x[6] for x in rows) == -41
    assert r["avg_arrival_delay"] == -1.03


def test_report_plan_has_one_exchange_and_pruned_scan(spark, sf001):
    df = ft.delay_by_airline_report(spark, sf001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
    assert "partial_sum" in plan
    scan = df._jdf.queryExecution().sparkPlan().toString()
    assert "distance" not in scan.split("ReadSchema")[-1]


def test_flight_schema_from_field_list():
    s = schemas.struct_from_fields(schemas.FLIGHT_FIELDS)
    assert [f.name for f in s.fields][0] == "flight_date"
    assert all(not f.nullable for f in s.fields)
    assert s["distance"].dataType.simpleString() == "bigint"
    assert s["flight_date"].dataType.simpleString() == "date"
