"""Message profiles against Python over the byte-at-a-time decoder."""

from __future__ import annotations

import datetime as dt
import json
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from avro_reference import decode as reference_decode
from eventide.plans import messages
from eventide.schemas import BUY, CLICK

ISO = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?Z")


def iso_time(s):
    if s is None or not ISO.fullmatch(s):
        return None
    try:
        base = dt.datetime.strptime(s[:19], "%Y-%m-%dT%H:%M:%S").replace(tzinfo=dt.timezone.utc)
    except ValueError:
        return None
    frac = s[20:-1] if len(s) > 20 else ""
    return base + dt.timedelta(microseconds=int(frac.ljust(6, "0")) if frac else 0)


def form(v):
    if v is None:
        return "null"
    if v == "":
        return "empty"
    if v.rstrip(" ") == "":
        return "blank"
    if len(v.rstrip(" ")) > 255:
        return "too_long"
    if v.startswith(" ") or v.endswith(" "):
        return "padded"
    return "plain"


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def base(request):
    import os
    from conftest import data_root
    path = os.path.join(data_root(), request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


@pytest.fixture(scope="module")
def decoded_log(base):
    out, seen = [], set()
    for row in pq.read_table(f"{base}/topic_messages.parquet").to_pylist():
        kind = {"buy_events": BUY, "click_events": CLICK}.get(row["topic"])
        key = (row["topic"], row["partition"], row["offset"])
        if kind is None or key in seen:
            continue
        seen.add(key)
        fields, _ = reference_decode(row["value"], kind.wire)
        if fields is not None:
            out.append((row, kind, fields))
    return out


def _kept(fields):
    sid = fields["sessionId"]
    fits = all(len((fields.get(f) or "").rstrip(" ")) <= 255 for f in ("sessionId", "timestamp", "itemId", "category"))
    return sid not in (None, "") and fits


def test_text_field_quality(spark, base, decoded_log):
    want = Counter()
    for row, kind, fields in decoded_log:
        for f in kind.text_fields:
            want[(row["topic"], f, form(fields[f]))] += 1
    got = {(r.topic, r.field, r.form): r.messages for r in messages.text_field_quality_profile_job(spark, base).collect()}
    assert got == dict(want)


def test_event_field_and_time_forms(spark, base, decoded_log):
    events, times = Counter(), Counter()
    for row, _, fields in decoded_log:
        events[(row["topic"], fields["event"])] += 1
        t = fields["timestamp"]
        f = ("null" if t is None else "empty" if t == "" else "iso" if iso_time(t) else
             "digits" if re.fullmatch(r"[0-9]+", t) else "other")
        times[(row["topic"], f)] += 1
    got = {(r.topic, r.event): r.messages for r in messages.event_field_by_topic_job(spark, base).collect()}
    assert got == dict(events)
    got = {(r.topic, r.form): r.messages for r in messages.event_time_parse_quality_job(spark, base).collect()}
    assert got == dict(times)


def test_width_violations_and_console_lines(spark, base, decoded_log):
    want_width, want_lines = set(), {}
    for row, kind, fields in decoded_log:
        key = (row["topic"], row["partition"], row["offset"])
        if fields["sessionId"] in (None, ""):
            continue
        for f in ("sessionId", "timestamp", "itemId", "category"):
            v = fields.get(f)
            if f in kind.text_fields and v is not None and len(v.rstrip(" ")) > 255:
                want_width.add((*key, f, len(v)))
        if fields.get("sessionId"):
            want_lines[key] = json.dumps({f: fields[f] for f in kind.wire_names}, ensure_ascii=False,
                                         separators=(",", ":"))
    got = {(r.topic, r.partition, r.offset, r.field, r.length)
           for r in messages.width_violation_report_job(spark, base).collect()}
    assert got == want_width
    got = {(r.topic, r.partition, r.offset): r.line for r in messages.console_event_lines_job(spark, base).collect()}
    assert got == want_lines


def test_misrouted_messages(spark, base):
    subjects = {r["schema_id"]: r["subject"] for r in
                sorted(pq.read_table(f"{base}/schema_subjects.parquet").to_pylist(), key=lambda r: r["subject"],
                       reverse=True)}
    own = {"buy_events": 1, "click_events": 2}
    for r in pq.read_table(f"{base}/schema_subjects.parquet").to_pylist():
        if r["subject"].endswith("-value"):
            own[r["subject"][:-6]] = r["schema_id"]
    want, seen = {}, set()
    for row in pq.read_table(f"{base}/topic_messages.parquet").to_pylist():
        key = (row["topic"], row["partition"], row["offset"])
        v = row["value"]
        if key in seen or v is None or len(v) < 5:
            continue
        seen.add(key)
        sid = int.from_bytes(v[1:5], "big", signed=True)
        if sid == own.get(row["topic"]):
            continue
        want[key] = (sid, subjects.get(sid), reference_decode(v, BUY.wire)[0] is not None,
                     reference_decode(v, CLICK.wire)[0] is not None)
    got = {(r.topic, r.partition, r.offset): (r.schema_id, r.header_subject, r.decodes_as_buy, r.decodes_as_click)
           for r in messages.misrouted_message_report_job(spark, base).collect()}
    assert got == want


def test_late_arrivals(spark, base, decoded_log):
    buckets = {}
    for row, _, fields in decoded_log:
        t = iso_time(fields["timestamp"])
        if t is None or not _kept(fields):
            continue
        delay = row["timestamp"] - t
        micros = delay // dt.timedelta(microseconds=1)
        b = ("early" if micros < 0 else "under_1m" if micros < 60e6 else "under_1h" if micros < 3600e6
             else "under_1d" if micros < 86400e6 else "over_1d")
        n, m = buckets.get((row["topic"], b), (0, None))
        secs = micros // 1_000_000
        buckets[(row["topic"], b)] = (n + 1, secs if m is None else max(m, secs))
    got = {(r.topic, r.bucket): (r.events, r.max_delay_seconds)
           for r in messages.late_arrival_report_job(spark, base).collect()}
    assert got == buckets
