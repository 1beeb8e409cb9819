"""Ingest flows: stored rows against a brute-force pipeline, replays, strict mode, resume."""

from __future__ import annotations

from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from avro_reference import decode as reference_decode
from eventide.schemas import BUY, CLICK
from eventide.session import new_run_dir
from eventide.streaming import flows
from eventide.streaming.ingest import BadMessageError, Targets, ingest_batch, start_flow, run_flows
from eventide.sinks.tables import EventTable, quarantine_table


def _fit(v):
    if v is None or len(v) <= 255:
        return v, True
    if v[255:].strip(" ") == "":
        return v[:255], True
    return v, False


def expected_rows(log_path, start=None):
    """(table_name, session_id, timestamp, item_id, category, price, quantity) per kept message."""
    seen = set()
    out = Counter()
    for row in pq.read_table(log_path).to_pylist():
        kind = {"buy_events": BUY, "click_events": CLICK}.get(row["topic"])
        key = (row["topic"], row["partition"], row["offset"])
        if kind is None or key in seen:
            continue
        seen.add(key)
        if start is not None:
            s = start.get((row["topic"], row["partition"]))
            if s is not None and row["offset"] < s:
                continue
        fields, _ = reference_decode(row["value"], kind.wire)
        if fields is None or fields["sessionId"] in (None, ""):
            continue
        vals, ok = {}, True
        for f in ("sessionId", "timestamp", "itemId", "category"):
            v = fields.get(f)
            v = None if v == "" else v
            v, fits = _fit(v)
            ok &= fits
            vals[f] = v
        if not ok:
            continue
        out[(kind.table, vals["sessionId"], vals["timestamp"], vals["itemId"],
             vals["category"] if kind is CLICK else None,
             fields.get("price"), fields.get("quantity"))] += 1
    return out


def test_ingest_both_topics_matches_brute_force(spark, sf001):
    got_df = flows.ingest_both_topics_job(spark, sf001)
    rows = got_df.collect()
    got = Counter((r.table_name, r.session_id, r.timestamp, r.item_id, r.category, r.price, r.quantity)
                  for r in rows)
    assert got == expected_rows(f"{sf001}/topic_messages.parquet")
    for table in ("buy_events", "click_events"):
        ids = [r.idx for r in rows if r.table_name == table]
        assert len(ids) == len(set(ids)) and min(ids) >= 1


def test_resume_reads_from_committed_positions(spark, sf001, duck):
    starts = {}
    for group, topic, part, off in duck.execute("""
            SELECT group_id, topic, "partition", arg_max(committed_offset, (committed_at, committed_offset))
            FROM consumer_offsets GROUP BY ALL""").fetchall():
        if (group, topic) in (("Buy-group", "buy_events"), ("Click-group", "click_events")):
            starts[(topic, part)] = off
    got = Counter((r.table_name, r.session_id, r.timestamp, r.item_id, r.category, r.price, r.quantity)
                  for r in flows.resume_ingest_after_stop_job(spark, sf001).collect())
    assert got == expected_rows(f"{sf001}/topic_messages.parquet", starts)


def test_append_after_stored_keeps_old_rows(spark, sf001, duck):
    got = flows.append_buys_after_stored_job(spark, sf001).collect()
    stored = duck.execute("SELECT idx, session_id, \"timestamp\", item_id, price, quantity FROM stored_buy_rows").fetchall()
    top = max(r[0] for r in stored)
    old = sorted(tuple(r) for r in got if r.idx <= top)
    assert old == sorted(stored)
    new = [r for r in got if r.idx > top]
    assert len(new) == sum(n for k, n in expected_rows(f"{sf001}/topic_messages.parquet").items()
                           if k[0] == "buy_events")
    assert len({r.idx for r in got}) == len(got)


def test_replayed_batch_adds_nothing(spark, sf0001):
    run_dir = new_run_dir(spark, "replay-test")
    table = EventTable(spark, f"{run_dir}/buy", "buy")
    targets = Targets(table=table, quarantine=quarantine_table(spark, f"{run_dir}/q"))
    targets.ensure()
    batch = flows.topics.read_log(spark, f"{sf0001}/topic_messages.parquet", ["buy_events"], flows.SOURCE_COLUMNS)
    ingest_batch(batch, "b-000001", "buy", targets)
    first = table.read().count()
    ingest_batch(batch, "b-000001", "buy", targets)
    assert table.read().count() == first
    ingest_batch(batch, "b-000002", "buy", targets)
    assert table.read().count() == 2 * first
    ids = [r.idx for r in table.read().select("idx").collect()]
    assert sorted(ids) == list(range(1, 2 * first + 1))


def test_restart_on_same_checkpoint_adds_nothing(spark, sf0001):
    run_dir = new_run_dir(spark, "restart-test")
    targets = flows.event_targets(spark, run_dir, "buy")
    path = f"{sf0001}/topic_messages.parquet"
    for _ in range(2):
        q = start_flow(flows.log_source(spark, path, "buy_events"), "buy", targets, f"{run_dir}/ck", "ingest-buy",
                       available_now=True)
        run_flows(spark, [q])
    n = targets.table.read().count()
    assert n == sum(v for k, v in expected_rows(path).items() if k[0] == "buy_events")


def test_strict_mode_fails_on_bad_message(spark, sf0001):
    run_dir = new_run_dir(spark, "strict-test")
    targets = flows.event_targets(spark, run_dir, "buy", strict=True)
    targets.ensure()
    batch = flows.topics.read_log(spark, f"{sf0001}/topic_messages.parquet", ["buy_events"], flows.SOURCE_COLUMNS)
    with pytest.raises(BadMessageError):
        ingest_batch(batch, "b-000001", "buy", targets)
    assert targets.table.read().count() == 0


def test_json_ingest_keeps_ok_rows(spark, sf001):
    from eventide.plans import jsonevents
    dec = jsonevents.decode_json(jsonevents._json_log(spark, sf001))
    want = dec.where(jsonevents.json_kept(dec) & (F.col("kind") == "buy")).count()
    got = flows.ingest_json_buy_topic_job(spark, sf001)
    assert got.count() == want
    assert got.where(F.col("session_id").isNull()).count() == 0


def test_ingest_on_odd_tables_matches_brute_force(spark):
    import os
    from conftest import data_root
    odd = os.path.join(data_root(), "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd copy of the tables")
    rows = flows.ingest_both_topics_job(spark, odd).collect()
    got = Counter((r.table_name, r.session_id, r.timestamp, r.item_id, r.category, r.price, r.quantity)
                  for r in rows)
    assert got == expected_rows(f"{odd}/topic_messages.parquet")


def test_kafka_start_positions_from_commits(spark, sf001, duck):
    import json
    from eventide.plans import delivery
    from eventide.session import read_table
    positions = delivery.committed_positions(read_table(spark, sf001, "consumer_offsets"), "Buy-group", "buy_events")
    starts = json.loads(flows.kafka_starting_offsets(positions, "buy_events"))["buy_events"]
    want = dict(duck.execute("""
        SELECT "partition"::VARCHAR, arg_max(committed_offset, (committed_at, committed_offset))
        FROM consumer_offsets WHERE group_id = 'Buy-group' AND topic = 'buy_events' GROUP BY 1""").fetchall())
    assert starts == want


def test_segment_listed_again_in_a_later_file_adds_nothing(spark, sf0001):
    """The log arrives in three files: its first part, the same part with all that follows, and all of it again."""
    run_dir = new_run_dir(spark, "replayed-file")
    log = spark.read.parquet(f"{sf0001}/topic_messages.parquet").where("topic = 'buy_events'")
    middle = log.approxQuantile("offset", [0.5], 0)[0]
    want = sum(v for k, v in expected_rows(f"{sf0001}/topic_messages.parquet").items() if k[0] == "buy_events")
    for part in (log.where(F.col("offset") <= middle), log, log):
        part.coalesce(1).write.mode("append").parquet(f"{run_dir}/log")
        # a new object each time, as after a restart of the application
        targets = flows.run_kinds(spark, f"{run_dir}/log", run_dir, [BUY])["buy"]
        rows = targets.table.read().select("idx", "src_partition", "src_offset").collect()
        assert len({r[1:] for r in rows}) == len({r.idx for r in rows}) == len(rows)
    assert len(rows) == want
