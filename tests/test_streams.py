"""Streaming windows and the extra sinks of the ingest flows."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from compare import assert_same_rows
from eventide.session import new_run_dir
from eventide.sinks.archive import ArchiveSink, EventStore
from eventide.streaming import flows, windows
from test_ingest import expected_rows


def test_sliding_windows_match_reference_sql(spark, sf001, duck):
    assert_same_rows(windows.sliding_window_item_clicks_job(spark, sf001), duck,
                     windows.SLIDING_WINDOW_ITEM_CLICKS_SQL)


def test_small_files_share_a_batch(spark, monkeypatch):
    """Made-up clicks in six files: one batch takes them all, and smaller batches give the same counts."""
    folder = new_run_dir(spark, "clicks")
    clicks = spark.range(600).selectExpr("id as idx", "'s' as session_id", "concat('2024-03-01T1', id % 10, ':05:00Z') as timestamp", "cast(id % 3 as string) as item_id", "'S' as category")
    clicks.repartition(6).write.parquet(folder)
    found = []
    for size, batches in ((windows.BATCH_BYTES, 1), (1, 6)):
        monkeypatch.setattr(windows, "BATCH_BYTES", size)
        run_dir = new_run_dir(spark, "sliding")
        found.append(sorted(windows.run_sliding_item_clicks(spark, folder, run_dir).collect()))
        assert spark.read.parquet(f"{run_dir}/windows").select("version").distinct().count() == batches
    assert found[0] == found[1] and sum(r.clicks for r in found[0]) == 4 * 600


def test_hourly_counts_cover_every_timed_event(spark, sf001):
    got = flows.hourly_event_counts_stream_job(spark, sf001)
    events = flows.stream_no_watermark_job(spark, sf001)
    timed = events.where(F.col("lateness_seconds").isNotNull()).count()
    assert got.agg(F.sum("events")).first()[0] == timed


def test_upsert_rerun_changes_nothing(spark, sf0001):
    run_dir = new_run_dir(spark, "upsert-test")
    path = f"{sf0001}/topic_messages.parquet"
    store = EventStore(spark, f"{run_dir}/store")
    for attempt in range(2):
        targets = {k: flows.event_targets(spark, f"{run_dir}/{attempt}", k) for k in ("buy", "click")}
        for t in targets.values():
            t.extra.append(store)
        flows.run_kinds(spark, path, f"{run_dir}/{attempt}", targets=targets)
        if attempt == 0:
            first = sorted(tuple(r) for r in store.read().collect())
    assert sorted(tuple(r) for r in store.read().collect()) == first
    want = expected_rows(path)
    assert len(first) == sum(want.values())


def test_archive_holds_kept_events_once(spark, sf0001):
    run_dir = new_run_dir(spark, "archive-test")
    path = f"{sf0001}/topic_messages.parquet"
    archive = ArchiveSink(spark, f"{run_dir}/archive")
    targets = {k: flows.event_targets(spark, run_dir, k) for k in ("buy", "click")}
    for t in targets.values():
        t.extra.append(archive)
    for _ in range(2):
        flows.run_kinds(spark, path, run_dir, targets=targets)
    rows = archive.read().collect()
    got = Counter((r.topic, r.partition, r.offset) for r in rows)
    assert max(got.values()) == 1
    assert len(rows) == sum(expected_rows(path).values())
