"""Fan-out, raw source streams, lateness without a watermark and the store's update path."""

from __future__ import annotations

import datetime as dt

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from avro_reference import decode as reference_decode
from eventide.functions import eventtime
from eventide.schemas import BUY, CLICK
from eventide.session import new_run_dir
from eventide.sinks.archive import STORE_SCHEMA, EventStore
from eventide.streaming import flows
from test_profiles import iso_time


def _kept_positions(log_path):
    out, seen = {}, set()
    for row in pq.read_table(log_path).to_pylist():
        kind = {"buy_events": BUY, "click_events": CLICK}.get(row["topic"])
        key = (row["topic"], row["partition"], row["offset"])
        if kind is None or key in seen:
            continue
        seen.add(key)
        fields, _ = reference_decode(row["value"], kind.wire)
        if fields is None or fields["sessionId"] in (None, ""):
            continue
        if any(len((fields.get(f) or "").rstrip(" ")) > 255 for f in ("sessionId", "timestamp", "itemId", "category")):
            continue
        out[key] = (row["timestamp"], fields["timestamp"])
    return out


def test_fan_out_gives_every_kept_message_to_each_sink_once(spark, sf0001):
    want = set(_kept_positions(f"{sf0001}/topic_messages.parquet"))
    rows = [tuple(r) for r in flows.stream_fan_out_job(spark, sf0001).collect()]
    assert len(rows) == len(set(rows)) == 2 * len(want)
    for sink in ("console", "table"):
        assert {r[1:] for r in rows if r[0] == sink} == want


@pytest.mark.parametrize("topic, job", [("buy_events", flows.source_buy_stream_job), ("click_events", flows.source_click_stream_job)])
def test_source_stream_keeps_bytes_as_they_are(spark, sf0001, topic, job):
    want = {}
    for row in pq.read_table(f"{sf0001}/topic_messages.parquet").to_pylist():
        if row["topic"] == topic:
            want[(row["partition"], row["offset"])] = row["value"]
    got = {(r.partition, r.offset): (bytes(r.value) if r.value is not None else None)
           for r in job(spark, sf0001).collect()}
    assert got == want


def test_lateness_without_watermark(spark, sf0001):
    kept = _kept_positions(f"{sf0001}/topic_messages.parquet")
    got = {(r.topic, r.partition, r.offset): r.lateness_seconds
           for r in flows.stream_no_watermark_job(spark, sf0001).collect()}
    assert set(got) == set(kept)
    for key, (broker, text) in kept.items():
        t = iso_time(text if text != "" else None)
        want = None if t is None else (broker - t) // dt.timedelta(seconds=1)
        assert got[key] == want, key


def test_store_updates_changed_positions(spark):
    run_dir = new_run_dir(spark, "store-update")
    store = EventStore(spark, f"{run_dir}/store")
    store.ensure()
    schema = ("topic string, partition int, offset long, session_id string, timestamp string, item_id string, "
              "category string, price int, quantity int, broker_time timestamp")
    now = dt.datetime(2024, 1, 1)
    first = spark.createDataFrame([("buy_events", 0, 1, "s", None, "i", None, 5, 1, now),
                                   ("buy_events", 0, 2, "s", None, "j", None, 6, 1, now)], schema)
    store.write(first, "b1")
    second = spark.createDataFrame([("buy_events", 0, 2, "s", None, "j", None, 7, 1, now),
                                    ("buy_events", 0, 3, "t", None, "k", None, 8, 2, now)], schema)
    store.write(second, "b2")
    store.write(second, "b2")
    got = {r.offset: r.price for r in store.read().collect()}
    assert got == {1: 5, 2: 7, 3: 8}
    assert store.read().where(F.col("offset") == 2).count() == 1


def test_store_without_updates_is_read_as_it_is(spark):
    """Made-up rows: new positions, some of them twice and again in the next batch, then an update."""
    store = EventStore(spark, new_run_dir(spark, "store-read"))
    store.ensure()
    row = lambda offset, price: ("click_events", 0, offset, "s", None, "i", None, price, None, None)
    write = lambda key, *rows: store.write(spark.createDataFrame(rows, STORE_SCHEMA), key)
    read = lambda: sorted((r.offset, r.price) for r in store.read().collect())
    assert read() == []
    write("b1", row(1, 5), row(2, None), row(2, None))
    write("b2", row(1, 5), row(2, None), row(3, 7))
    assert "Aggregate" not in store.read()._jdf.queryExecution().optimizedPlan().toString()
    assert read() == [(1, 5), (2, None), (3, 7)]
    write("b3", row(2, 6), row(4, 8))
    assert read() == [(1, 5), (2, 6), (3, 7), (4, 8)]


def test_store_reads_rows_without_marks(spark):
    """Made-up rows as stored before updates were marked."""
    store = EventStore(spark, new_run_dir(spark, "store-unmarked"))
    store.ensure()
    for n, price in enumerate((5, 6)):
        rows = spark.createDataFrame([("buy_events", 0, 1, "s", None, "i", None, price, 1, None)], STORE_SCHEMA)
        store.table.commit(rows.selectExpr("*", f"'{n}' as version", "cast(null as boolean) as replaces"), f"b{n}")
    assert [r.price for r in store.read().collect()] == [6]


def test_event_hour_reads_the_time_once(spark):
    times = {"2024-02-29T23:59:59.999999Z": dt.datetime(2024, 2, 29, 23), "1969-12-31T23:30:00Z": dt.datetime(1969, 12, 31, 23), "0001-01-01T00:00:01Z": dt.datetime(1, 1, 1),
             "2023-02-29T10:00:00Z": None, "2024-01-01T10:00:60Z": None, "2024-01-01 10:00:00": None, "": None, None: None}
    hours = spark.createDataFrame([(t,) for t in times], "t string").select("t", eventtime.event_hour(F.col("t")).alias("hour"))
    assert hours._jdf.queryExecution().optimizedPlan().toString().count("RLIKE") == 1
    assert {r.t: r.hour for r in hours.selectExpr("t", "date_format(hour, 'yyyy-MM-dd HH:mm:ss') as hour").collect()} == {
        t: h and h.isoformat(" ").rjust(19, "0") for t, h in times.items()}


def test_hourly_counts_match_brute_force(spark, sf0001):
    events, sessions = {}, {}
    seen = set()
    for row in pq.read_table(f"{sf0001}/topic_messages.parquet").to_pylist():
        kind = {"buy_events": BUY, "click_events": CLICK}.get(row["topic"])
        key = (row["topic"], row["partition"], row["offset"])
        if kind is None or key in seen:
            continue
        seen.add(key)
        fields, _ = reference_decode(row["value"], kind.wire)
        if fields is None or fields["sessionId"] in (None, ""):
            continue
        if any(len((fields.get(f) or "").rstrip(" ")) > 255 for f in ("sessionId", "timestamp", "itemId", "category")):
            continue
        t = iso_time(fields["timestamp"] or None)
        if t is None:
            continue
        hour = t.replace(minute=0, second=0, microsecond=0, tzinfo=None)
        k = (row["topic"], hour)
        events[k] = events.get(k, 0) + 1
        sid = fields["sessionId"]
        sessions.setdefault(k, set()).add(sid[:255] if len(sid) > 255 else sid)
    got = {}
    for r in flows.hourly_event_counts_stream_job(spark, sf0001).collect():
        h = r.hour_start
        if h.tzinfo is not None:
            h = h.astimezone(dt.timezone.utc).replace(tzinfo=None)
        got[(r.topic, h)] = (r.events, r.sessions)
    assert got == {k: (events[k], len(sessions[k])) for k in events}


def test_store_holds_the_ingested_values(spark, sf0001):
    store = {tuple(r) for r in flows.upsert_events_by_offset_job(spark, sf0001).drop("broker_time").collect()}
    t = flows.run_kinds(spark, f"{sf0001}/topic_messages.parquet", new_run_dir(spark, "store-compare"))
    want = set()
    for kind, cols in (("buy", ("session_id", "timestamp", "item_id")), ("click", ("session_id", "timestamp", "item_id"))):
        for r in t[kind].table.read().collect():
            want.add((r.src_topic, r.src_partition, r.src_offset, r.session_id, r.timestamp, r.item_id,
                      r["category"] if kind == "click" else None,
                      r["price"] if kind == "buy" else None, r["quantity"] if kind == "buy" else None))
    assert store == want


def test_json_ingest_values(spark, sf001):
    from eventide.plans import jsonevents
    dec = jsonevents.decode_json(jsonevents._json_log(spark, sf001))
    kept = dec.where(jsonevents.json_kept(dec) & (F.col("kind") == "click")).collect()

    def fit(v):
        v = None if v == "" else v
        return v[:255] if v is not None and len(v) > 255 else v

    from collections import Counter
    want = Counter((fit(r.sessionId), fit(r.timestamp), fit(r.itemId), fit(r.category)) for r in kept)
    got = Counter(tuple(r)[1:] for r in flows.ingest_json_click_topic_job(spark, sf001).collect())
    assert got == want


def test_archive_dates_and_values(spark, sf0001):
    kept = _kept_positions(f"{sf0001}/topic_messages.parquet")
    rows = flows.archive_decoded_events_by_day_job(spark, sf0001).collect()
    assert {(r.topic, r.partition, r.offset) for r in rows} == set(kept)
    for r in rows:
        _, text = kept[(r.topic, r.partition, r.offset)]
        t = iso_time(text if text != "" else None)
        assert r.event_date == (t.date() if t is not None else None)
        stored = None if text in (None, "") else (text[:255] if len(text) > 255 else text)
        assert r.timestamp == stored
