"""Hourly counts that drop events of closed hours, against a plain loop and a small stream."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from eventide.functions import avro
from eventide.plans import latecomers
from eventide.session import new_run_dir
from eventide.streaming import windows

TIMES = ["11:30", "11:31", "10:45", "10:15", "15:00", "15:01"]


def plain_counts(events, delay=dt.timedelta(hours=1)):
    seen, counts = None, Counter()
    for e in sorted(events, key=lambda e: (e.broker_time, e.topic, e.partition, e.offset)):
        hour = e.t.replace(minute=0, second=0, microsecond=0)
        late = seen is not None and hour + dt.timedelta(hours=1) <= seen - delay
        counts[e.topic, hour, late] += 1
        seen = e.t if seen is None else max(seen, e.t)
    return counts


def test_equals_a_plain_loop(spark, sf001):
    events = latecomers.kept_event_times(spark, sf001).collect()
    want, got = plain_counts(events), Counter()
    for r in latecomers.watermark_dropped_late_events_job(spark, sf001).collect():
        got[r.topic, r.hour_start, False], got[r.topic, r.hour_start, True] = r.events, r.dropped
    assert +got == want
    assert sum(n for (_, _, late), n in want.items() if late) > 100


def test_events_of_an_open_hour_count(spark):
    rows = [("buy_events", 0, i, dt.datetime(2024, 3, 2, 0, i), dt.datetime.fromisoformat(f"2024-03-01T{t}"))
            for i, t in enumerate(TIMES)]
    df = spark.createDataFrame(rows, "topic string, partition int, offset long, broker_time timestamp, t timestamp")
    got = {r.hour_start.hour: (r.events, r.dropped) for r in latecomers.hourly_counts_in_time(df).collect()}
    assert got == {10: (2, 0), 11: (2, 0), 15: (2, 0)}


def test_stream_keeps_events_of_an_open_hour(spark):
    folder = new_run_dir(spark, "arrivals")
    for i, t in enumerate(TIMES):
        event = spark.createDataFrame([("buy", "7", f"2024-03-01T{t}:00Z", "100001", 5, 1)],
                                      "event string, sessionId string, timestamp string, itemId string, price int, quantity int")
        value = avro.encode_record("buy", F.lit(1))
        (event.select(F.lit(None).cast("binary").alias("key"), value.alias("value"), F.lit("buy_events").alias("topic"),
                      F.lit(0).alias("partition"), F.lit(i).cast("long").alias("offset"),
                      F.current_timestamp().alias("timestamp"), F.lit(0).alias("timestampType"))
         .coalesce(1).write.mode("append").parquet(folder))
    got = {r.hour_start.hour: r.events for r in windows.run_watermarked_hourly(spark, folder, new_run_dir(spark, "hours")).collect()}
    assert got == {10: 2, 11: 2}
