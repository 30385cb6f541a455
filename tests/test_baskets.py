"""Carts made up for the test."""

from __future__ import annotations

from runway.operators.baskets import carted_together


def test_pairs_of_small_carts(spark):
    rows = [
        ("x", "2026-01-01 00:00:00", 1), ("x", "2026-01-01 23:59:59", 2), ("x", "2026-01-01 12:00:00", 2),
        ("x", "2026-01-02 00:00:00", 3), ("y", "2026-01-01 10:00:00", 2), ("y", "2026-01-01 11:00:00", 1),
        ("y", "2026-01-01 12:00:00", 3), ("z", "2026-01-01 12:00:00", 1), ("z", "2026-01-01 12:00:00", None),
        (None, "2026-01-01 12:00:00", 1), (None, "2026-01-01 12:00:00", 2), ("z", None, 2),
    ]
    visits = spark.createDataFrame(rows, "ip_address string, date_time string, pid int").selectExpr(
        "ip_address", "to_timestamp(date_time) AS date_time", "pid"
    )
    found = {tuple(r) for r in carted_together(visits).collect()}
    # Four carts: x on two days, y and z.
    assert found == {(1, 2, 2, 3, 2, 8 / 6), (1, 3, 1, 3, 2, 4 / 6), (2, 3, 1, 2, 2, 4 / 4)}
    assert carted_together(visits.limit(0)).collect() == []
