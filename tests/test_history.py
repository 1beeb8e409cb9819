"""The event history against a plain reading of every stored row and of every way to write a time."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from eventide.functions import eventtime
from eventide.plans import history, sessions
from eventide.session import new_run_dir

UTC = dt.timezone.utc
SHAPE = re.compile(r"(\d{4}-\d\d-\d\d)[T ](\d\d:\d\d:\d\d)(?:\.(\d{1,6}))?(Z|[+-]\d\d:\d\d)?", re.ASCII)


def plain_time(text: str | None) -> dt.datetime | None:
    if text is None:
        return None
    if re.fullmatch(r"\d{13}", text, re.ASCII):
        return dt.datetime(1970, 1, 1, tzinfo=UTC) + dt.timedelta(milliseconds=int(text))
    m = SHAPE.fullmatch(text)
    if not m:
        return None
    try:
        t = dt.datetime.strptime(f"{m[1]} {m[2]}", "%Y-%m-%d %H:%M:%S").replace(tzinfo=UTC, microsecond=int((m[3] or "0").ljust(6, "0")))
    except ValueError:
        return None
    if m[4] in (None, "Z"):
        return t
    hours, minutes = int(m[4][1:3]), int(m[4][4:])
    if minutes > 59 or hours * 60 + minutes > 840:
        return None
    return t - dt.timedelta(hours=hours, minutes=minutes) * (1 if m[4][0] == "+" else -1)


TIMES = [None, "", " ", "junk", "2024-03-01T10:05:00Z", "2024-03-01T10:05:00.1Z", "2024-03-01 10:05:00.123456", "2024-03-01T10:05:00.1234567Z",
         "2024-03-01T10:05:00+07:00", "2024-03-01 00:05:00.5-14:00", "2024-03-01T10:05:00+14:00", "2024-03-01T10:05:00+14:01", "2024-03-01T10:05:00+07:60",
         "2024-03-01T10:05:00-00:30", "2024-03-01t10:05:00Z", "2024-03-01T10:05:00z", " 2024-03-01T10:05:00Z", "2024-03-01T10:05:00Z\n", "2024-03-01  10:05:00",
         "2024-02-30T10:05:00Z", "2024-02-29T23:59:59.999999Z", "2023-02-29T00:00:00Z", "2024-03-01T24:00:00Z", "2024-03-01T10:60:00Z", "2024-03-01T10:05:60Z",
         "1709287500123", "170928750012", "17092875001234", "0000000000001", "2024-03-01T10:05:00.Z", "2024-03-01", "２０２４-03-01T10:05:00Z"]


@pytest.mark.parametrize("zone", ["UTC", "Asia/Tokyo"])
def test_every_way_to_write_a_time(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        rows = spark.createDataFrame([(t,) for t in TIMES], "t string").select("t", F.unix_micros(eventtime.any_time(F.col("t"))).alias("at")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    micros = lambda t: None if t is None else (t - dt.datetime(1970, 1, 1, tzinfo=UTC)) // dt.timedelta(microseconds=1)
    assert {r.t: r["at"] for r in rows} == {t: micros(plain_time(t)) for t in TIMES}


def test_history_holds_every_readable_row_once(spark, sf001):
    buys, clicks = (spark.read.parquet(f"{sf001}/stored_{k}_rows.parquet") for k in ("buy", "click"))
    repeated = {(r.table_name.split("_")[0], r.idx) for r in sessions.duplicate_rows(buys, clicks).collect()}
    want, unreadable = {}, {}
    for kind, rows in (("buy", buys), ("click", clicks)):
        for r in rows.collect():
            if (kind, r.idx) not in repeated:
                values = (r.session_id, r.item_id, getattr(r, "category", None), getattr(r, "price", None), getattr(r, "quantity", None))
                t = plain_time(r.timestamp)
                (unreadable if t is None else want)[(kind, r.idx)] = (r.timestamp if t is None else t, *values)
    run_dir = new_run_dir(spark, "history-test")
    history.write_history(history.stored_events(buys, clicks), f"{run_dir}/a", f"{run_dir}/b")
    got = spark.read.parquet(f"{run_dir}/a").withColumn("micros", F.unix_micros("event_time")).collect()
    at = lambda r: dt.datetime(1970, 1, 1, tzinfo=UTC) + dt.timedelta(microseconds=r.micros)
    assert {(r.kind, r.idx): (at(r), r.session_id, r.item_id, r.category, r.price, r.quantity) for r in got} == want and len(got) == len(want)
    assert all(r.event_date == at(r).date() for r in got)
    aside = spark.read.parquet(f"{run_dir}/b").collect()
    assert {(r.kind, r.idx): (r.timestamp, r.session_id, r.item_id, r.category, r.price, r.quantity) for r in aside} == unreadable and unreadable
    assert history.build_event_history_job(spark, sf001).count() == len(want)
