"""The summary of busiest products over several deliveries; the visits are made up for the test."""

from __future__ import annotations

import collections

from runway import schemas
from runway.streaming import sinks, topic
from runway.streaming import visit_streams as vs

SHARE = 0.05


def test_no_busy_product_is_missed_after_restarts(spark, scratch):
    sent = collections.Counter()
    for delivery in range(3):
        # Two busy products among far more others than the summary tracks.
        pids = [1] * 300 + [2] * (250 if delivery == 2 else 50) + list(range(1000 * delivery + 10, 1000 * delivery + 1010))
        sent.update(pids)
        rows = [(i, 0, i, None, f'{{"pid": {p}}}'.encode()) for i, p in enumerate([*pids, "null"])]
        spark.createDataFrame(rows, schemas.MESSAGE_SCHEMA).write.mode("append").parquet(f"{scratch}/messages")
        stream = topic.read_message_folder(spark, f"{scratch}/messages", max_files_per_trigger=3)
        vs.start_busiest_products(stream, f"{scratch}/result", f"{scratch}/checkpoint", SHARE, sinks.AVAILABLE_NOW).awaitTermination()
    assert len(sent) > vs.products_to_track(SHARE)
    found = {r.pid: r for r in vs.busiest_products(spark, f"{scratch}/result", SHARE).collect()}
    total = sum(sent.values())
    assert {p for p, n in sent.items() if n >= SHARE * total} <= set(found)
    assert all(r.carts == total and sent[p] <= r.cart_count <= sent[p] + SHARE / 2 * total for p, r in found.items())
