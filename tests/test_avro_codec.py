"""The Avro codec: known byte vectors, a brute-force check over a real log, round trips."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from avro_reference import decode as reference_decode
from eventide.functions import avro
from eventide.plans import messages
from eventide.schemas import BUY, CLICK

VECTORS = {
    # (hex, kind, decoded fields or None when it must fail)
    "b1": ("000000000102066275790202370228323032342d30332d30315431303a30353a30305a020c313030303031f40304",
           "buy", ("buy", "7", "2024-03-01T10:05:00Z", "100001", 250, 2)),
    "b2": ("00000000010002023700000000", "buy", (None, "7", None, None, 0, 0)),
    "b3": ("00000000010206627579020237020002000202", "buy", ("buy", "7", "", "", 1, 1)),
    "b4": ("000000000102066275790000000202", "buy", ("buy", None, None, None, 1, 1)),
    "b5": ("00000000010206627579020000000202", "buy", ("buy", "", None, None, 1, 1)),
    "b6": ("0000000001020a636c69636b02022002086a756e6b0204c3a9ffffffff0ffeffffff0f", "buy",
           ("click", " ", "junk", "é", -2147483648, 2147483647)),
    "c1": ("0000000002020a636c69636b0202370228323032342d30332d30315431303a30353a30305a020253020c313030303031",
           "click", ("click", "7", "2024-03-01T10:05:00Z", "S", "100001")),
    "c2": ("0000000002020a636c69636b02023000020000", "click", ("click", "0", None, "", None)),
    "c3": ("00000000020000000000", "click", (None, None, None, None, None)),
    "header_only": ("0000000001", "buy", None),
    "b1_cut": ("000000000102066275790202370228323032342d30332d30315431303a30353a30305a020c313030303031f403",
               "buy", None),
    "union_index_2": ("000000000104", "buy", None),
    "b1_trailing": ("000000000102066275790202370228323032342d30332d30315431303a30353a30305a020c313030303031f40304ffff",
                    "buy", ("buy", "7", "2024-03-01T10:05:00Z", "100001", 250, 2)),
    "c1_as_buy": ("0000000002020a636c69636b0202370228323032342d30332d30315431303a30353a30305a020253020c313030303031",
                  "buy", ("click", "7", "2024-03-01T10:05:00Z", "S", 1, 6)),
    "b1_as_click": ("000000000102066275790202370228323032342d30332d30315431303a30353a30305a020c313030303031f40304",
                    "click", None),
}


def test_known_vectors():
    names = list(VECTORS)
    values = pa.array([bytes.fromhex(VECTORS[n][0]) for n in names], type=pa.binary())
    kinds = np.array([0 if VECTORS[n][1] == "buy" else 1 for n in names])
    out = pa.table(avro.decode_values(values, kinds, [BUY.wire, CLICK.wire])).to_pylist()
    for name, row in zip(names, out):
        _, kind, expected = VECTORS[name]
        layout = BUY.wire if kind == "buy" else CLICK.wire
        if expected is None:
            assert row["error"] == "undecodable" or row["error"] == "too_short", name
        else:
            assert row["error"] is None, name
            assert tuple(row[f] for f, _ in layout) == expected, name


def test_null_and_short_values():
    values = pa.array([None, b"", b"\x00", b"\x00\x00\x00\x00\x01"], type=pa.binary())
    out = avro.decode_values(values, np.zeros(4, dtype=int), [BUY.wire])
    assert out["error"].to_pylist() == ["null_value", "too_short", "too_short", "too_short"]


def test_decoder_matches_brute_force_over_log(spark, sf001):
    log = pq.read_table(f"{sf001}/topic_messages.parquet").to_pylist()
    expected_buy, expected_click = {}, {}
    for row in log:
        if row["topic"] not in ("buy_events", "click_events"):
            continue
        layout = BUY.wire if row["topic"] == "buy_events" else CLICK.wire
        fields, _ = reference_decode(row["value"], layout)
        if fields is not None:
            target = expected_buy if row["topic"] == "buy_events" else expected_click
            target[(row["partition"], row["offset"])] = tuple(fields[f] for f, _ in layout)
    got = messages.decode_buy_messages_job(spark, sf001).collect()
    assert len(got) == len(expected_buy)
    for r in got:
        assert tuple(r[f] for f in BUY.wire_names) == expected_buy[(r["partition"], r["offset"])]
    got = messages.decode_click_messages_job(spark, sf001).collect()
    assert len(got) == len(expected_click)
    for r in got:
        assert tuple(r[f] for f in CLICK.wire_names) == expected_click[(r["partition"], r["offset"])]


def test_quarantine_covers_the_rest(spark, sf001):
    log = pq.read_table(f"{sf001}/topic_messages.parquet").to_pylist()
    expected = {}
    for row in log:
        if row["topic"] not in ("buy_events", "click_events"):
            continue
        layout = BUY.wire if row["topic"] == "buy_events" else CLICK.wire
        _, reason = reference_decode(row["value"], layout)
        if reason:
            expected[(row["topic"], row["partition"], row["offset"])] = reason
    got = {(r.topic, r.partition, r.offset): r.reason
           for r in messages.quarantine_malformed_messages_job(spark, sf001).collect()}
    assert got == expected


def test_encoder_round_trip(spark):
    rows = [("buy", "7", "2024-03-01T10:05:00Z", "100001", 250, 2),
            (None, "7", "", None, None, -1),
            ("buy", "é" * 200, " ", "x" * 70, 2147483647, -2147483648)]
    df = spark.createDataFrame(rows, "event string, sessionId string, timestamp string, itemId string, "
                                     "price int, quantity int")
    enc = df.select("*", avro.encode_record("buy", F.lit(1)).alias("value"))
    first = enc.first()
    assert first["value"].hex() == VECTORS["b1"][0]
    dec = avro.decode_column(enc.select("value"), "buy").collect()
    for src, out in zip(rows, dec):
        assert out["decode_error"] is None
        assert (out.event, out.sessionId, out.timestamp, out.itemId) == src[:4]
        assert (out.price, out.quantity) == (src[4] or 0, src[5])


def test_click_encoding_matches_vector(spark):
    df = spark.createDataFrame([("click", "7", "2024-03-01T10:05:00Z", "S", "100001")],
                               "event string, sessionId string, timestamp string, category string, itemId string")
    value = df.select(avro.encode_record("click", F.lit(2)).alias("v")).first()["v"]
    assert value.hex() == VECTORS["c1"][0]


def test_quarantine_trend_counts_every_set_aside_message(spark, sf001):
    from pyspark.sql import functions as F
    trend = messages.quarantine_reason_trend_job(spark, sf001)
    bad = messages.quarantine_malformed_messages_job(spark, sf001).count()
    too_long = messages.width_violation_report_job(spark, sf001).select("topic", "partition", "offset").distinct().count()
    assert trend.agg(F.sum("messages")).first()[0] == bad + too_long
