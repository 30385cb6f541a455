"""Clickstream payload and request-path parsing, and event encoding."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from runway.functions.visits import is_json_object_payload, parse_visit_payload, parse_visit_urls, visit_payload
from runway.plans import visit_tables as vt
from runway.sources import tables_dir as src
from tests import plain_parsers as ref

VISIT_COLS = ["category", "date_time", "type", "pid", "state", "sub_category", "ip_address"]


def _messages(spark, payloads):
    rows = [(i, 0, i, dt.datetime(2026, 5, 25), p) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, "msg_id bigint, msg_partition int, msg_offset bigint, "
                                       "broker_time timestamp, payload binary")


# Made-up payloads for the test, including deliberately broken ones.
EDGE_PAYLOADS = [
    b'{"date_time":"2021-02-13 10:00:05","state":"Ohio","ip_address":"192.0.2.1","category":"products",'
    b'"sub_cat":"men","type":"bags","pid":7}',
    b'{"date_time":"2021-02-13 10:00:31","state":"Ohio","category":"women","sub_category":"list",'
    b'"type":"perfumes","pid":null}',
    b'{"date_time":"2021-02-13 10:00:31","sub_cat":null,"sub_category":"list","pid":2147483648}',
    b'{"date_time":"2021-02-13 10:00:31","sub_cat":5,"sub_category":"list","pid":"7"}',
    b'{"date_time":"2021-02-30 10:00:31","state":"\\u00c9lan","pid":-2147483648}',
    b'{"date_time":"2021-02-13T10:00:31","state":" Ohio","pid":1.0,"agent":"x"}',
    b"{bad",
    b"",
    b"null",
    b"[]",
    b"{'pid': 5}",
    b'\xff\xfe{"state": 1}',
    '{"state": "Élan"}'.encode(),
    b'{"state": "Ohio"} trailing',
    None,
]


def test_edge_payloads_match_plain_python(spark):
    rows = parse_visit_payload(_messages(spark, EDGE_PAYLOADS)).collect()
    assert len(rows) == len(EDGE_PAYLOADS)
    for row in rows:
        want = ref.visit_payload(EDGE_PAYLOADS[row["msg_id"]])
        assert {c: row[c] for c in VISIT_COLS} == want, EDGE_PAYLOADS[row["msg_id"]]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_all_messages_match_plain_python(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    raw = {r["msg_id"]: r["payload"] for r in src.visit_messages(spark, d).collect()}
    parsed = vt.visit_payload_parse(spark, d).collect()
    assert len(parsed) == len(raw)
    for row in parsed:
        assert {c: row[c] for c in VISIT_COLS} == ref.visit_payload(raw[row["msg_id"]])


def test_malformed_messages_are_exactly_the_non_objects(spark, sf001):
    raw = src.visit_messages(spark, sf001).collect()
    want = {r["msg_id"] for r in raw if ref.strict_object(_decode(r["payload"])) is None}
    got = {r["msg_id"] for r in vt.malformed_visit_messages(spark, sf001).collect()}
    assert got == want and want


def _decode(payload):
    try:
        return bytes(payload).decode("utf-8")
    except UnicodeDecodeError:
        return None


URL_CASES = [
    ("/products/footwear/boots/cart.jsp?pid=42", ("products", "footwear", "boots", 42)),
    ("/products/footwear/boots/cart.jsp?pid=42\n", ("products", "footwear", "boots", None)),
    ("/beauty/list/lipsticks/", ("beauty", "list", "lipsticks", None)),
    ("/products/footwear/boots/cart.jsp?pid=", ("products", "footwear", "boots", None)),
    ("/a/b/c/d/cart.jsp?pid=1", ("a", "b", "c", None)),
    ("/women", ("women", None, None, None)),
    ("/", (None, None, None, None)),
    ("///products//footwear//boots//cart.jsp?pid=7", ("products", "footwear", "boots", 7)),
    ("/p/m/b/cart.jsp?pid=42&src=mail", ("p", "m", "b", None)),
    ("/p/m/b/cart.jsp?pid=-5", ("p", "m", "b", -5)),
    ("/p/m/b/cart.jsp?pid=99999999999", ("p", "m", "b", None)),
    ("/p/m/b/x?a=1&pid=3", ("p", "m", "b", 3)),
    ("/p/m/b/pid=1pid=2", ("p", "m", "b", None)),
    ("/Été/list/bags-été/", ("Été", "list", "bags-été", None)),
]


def test_url_cases(spark):
    df = spark.createDataFrame([(u,) for u, _ in URL_CASES], "uri string")
    got = [tuple(r[1:]) for r in parse_visit_urls(df).select("uri", "category", "sub_category", "type", "pid").collect()]
    assert got == [w for _, w in URL_CASES]
    assert [ref.visit_url(u) for u, _ in URL_CASES] == [w for _, w in URL_CASES]


def test_all_request_paths_match_plain_python(spark, sf001):
    hits = {r["hit_id"]: r["uri"] for r in src.page_hits(spark, sf001).collect()}
    for r in vt.visit_url_parse(spark, sf001).collect():
        assert (r["category"], r["sub_category"], r["type"], r["pid"]) == ref.visit_url(hits[r["hit_id"]])


def test_encoded_payload_parses_back_to_the_visit(spark, sf001):
    encoded = {r["hit_id"]: r["payload"] for r in vt.visit_event_encode(spark, sf001).collect()}
    hits = src.page_hits(spark, sf001).collect()
    for h in hits:
        obj = json.loads(encoded[h["hit_id"]])
        assert set(obj) == {"date_time", "state", "ip_address", "category", "sub_cat", "type", "pid"}
        cat, sub, typ, pid = ref.visit_url(h["uri"])
        assert obj["date_time"] == h["hit_time"].strftime("%Y-%m-%d %H:%M:%S")
        assert (obj["category"], obj["sub_cat"], obj["type"], obj["pid"]) == (cat, sub, typ, pid)
        assert (obj["state"], obj["ip_address"]) == (h["state"], h["ip_address"])


def test_publish_round_trip(spark, sf001, scratch):
    published = vt.visit_event_publish(spark, sf001, folder=f"{scratch}/topic")
    messages = published.select(F.lit(1).cast("bigint").alias("msg_id"), F.col("value").alias("payload"))
    parsed = parse_visit_payload(messages).drop("msg_id")
    want = vt.hits_as_visits(src.page_hits(spark, sf001)).drop("hit_id")
    assert sorted(map(tuple, parsed.select(*VISIT_COLS).collect()), key=repr) == sorted(
        map(tuple, want.select(*VISIT_COLS).collect()), key=repr
    )


def test_payload_encoding_ignores_session_zone(spark):
    df = spark.createDataFrame([(dt.datetime(2026, 5, 25, 23, 30, 0),)], "date_time timestamp")
    df = df.select("date_time", *[F.lit(None).cast("string").alias(c)
                                  for c in ["state", "ip_address", "category", "sub_category", "type"]],
                   F.lit(None).cast("int").alias("pid"))
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        payload = json.loads(df.select(visit_payload()).first()[0])
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert payload["date_time"] == "2026-05-25 23:30:00"
    assert payload["pid"] is None and "sub_cat" in payload


def test_object_check_is_false_for_nulls(spark):
    df = spark.createDataFrame([(None,), (bytearray(b"{}"),)], "payload binary")
    assert [r[0] for r in df.select(is_json_object_payload(F.col("payload"))).collect()] == [False, True]
