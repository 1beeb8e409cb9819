"""JSON mapping rules: the reference SQL over the JSON log, and hand-made edge cases."""

from __future__ import annotations

from compare import assert_same_rows
from eventide.plans import jsonevents


def test_decode_matches_reference_sql(spark, sf001, duck):
    assert_same_rows(jsonevents.decode_json_events_job(spark, sf001), duck, jsonevents.DECODE_JSON_EVENTS_SQL)


def test_edge_cases(spark):
    # made-up messages covering each rule
    msgs = [
        ("buy_events_json", 1, b'{"event":"buy","sessionId":"7","price":"3","quantity":3.7}'),
        ("buy_events_json", 2, b' null\n'),
        ("buy_events_json", 3, b''),
        ("buy_events_json", 4, None),
        ("buy_events_json", 5, b'{"event":"buy","coupon":"X"}'),
        ("buy_events_json", 6, b'[1, 2]'),
        ("buy_events_json", 7, b'{"sessionId": "\\u00e9", "price": null}'),
        ("buy_events_json", 8, b'{"sessionId": "1", "price": -3.9, "quantity": 99999999999}'),
        ("buy_events_json", 9, b'{"sessionId": "1", "price": {"x": 1}}'),
        ("click_events_json", 10, b'{\n  "itemId": "5",\n  "category": "S"\n}'),
        ("click_events_json", 11, b'{"itemId": "5", "price": 3}'),
        ("buy_events_json", 12, b'{"sessionId": "1", "price'),
        ("buy_events_json", 13, b"{'sessionId': '1'}"),
        ("buy_events_json", 14, b'{"sessionId": "1\n2"}'),
        ("buy_events_json", 15, b'{"sessionId": "1", "price": "3.7"}'),
        ("buy_events_json", 16, b'{"sessionId": "1", "price": ""}'),
        ("buy_events_json", 17, b'{"sessionId":"1"} trailing'),
        ("buy_events_json", 18, b'{"sessionId":"1","sessionId":"2"}'),
        ("buy_events_json", 19, b'{"sessionId":"1"}] x'),
        ("buy_events_json", 20, b'{"sessionId":"1"}} x'),
        ("buy_events_json", 21, b'{"sessionId":"1"},{"sessionId":"2"}'),
        ("buy_events_json", 22, b'{"sessionId":NaN}'),
        ("buy_events_json", 23, b'{"sessionId":"]}","price":"x","price":1e3}\n'),
    ]
    df = spark.createDataFrame(msgs, "topic string, offset long, value binary") \
        .selectExpr("topic", "0 AS partition", "offset", "value")
    got = {r.offset: r for r in jsonevents.decode_json(df).collect()}
    assert (got[1].status, got[1].price, got[1].quantity) == ("ok", 3, 3)
    assert got[2].status == "null_literal"
    assert got[3].status == "bad" and got[4].status == "bad" and got[5].status == "bad"
    assert got[6].status == "bad"
    assert (got[7].status, got[7].sessionId, got[7].price, got[7].quantity) == ("ok", "é", 0, 0)
    assert got[8].status == "bad"
    assert got[9].status == "bad"
    assert (got[10].status, got[10].itemId, got[10].category, got[10].price) == ("ok", "5", "S", None)
    assert got[11].status == "bad"
    assert [got[i].status for i in (12, 13, 14, 15)] == ["bad"] * 4
    assert (got[16].status, got[16].price) == ("ok", 0)
    assert [got[i].status for i in (17, 19, 20, 21, 22)] == ["bad"] * 5
    assert (got[18].status, got[18].sessionId) == ("ok", "2")
    assert (got[23].status, got[23].sessionId, got[23].price) == ("ok", "]}", 1000)
