"""Restart positions, the audit of stored tables, delivery reports and shared tables."""

from __future__ import annotations

import json
from collections import Counter

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows
from eventide.plans import audit, delivery, outbox
from eventide.session import new_run_dir, read_table
from eventide.sinks.archive import STORE_SCHEMA, EventStore
from eventide.sinks.tables import BatchTable
from eventide.streaming import flows


def test_restart_positions(spark, sf001, duck):
    assert_same_rows(delivery.restart_positions_job(spark, sf001), duck, delivery.RESTART_POSITIONS_SQL)


def test_kafka_is_given_every_partition(spark):
    positions = spark.createDataFrame([(1, 70), (2, 5)], "partition int, start long")
    assert json.loads(flows.kafka_starting_offsets(positions, "buy_events", 4)) == {"buy_events": {"0": -2, "1": 70, "2": 5, "3": -2}}


def test_audit_counts_both_sides(spark, sf001):
    sent = Counter(tuple(r) for r in flows.ingest_both_topics_job(spark, sf001).drop("idx").collect())
    stored = Counter()
    for r in read_table(spark, sf001, "stored_buy_rows").collect():
        stored["buy_events", r.session_id, r.timestamp, r.item_id, None, r.price, r.quantity] += 1
    for r in read_table(spark, sf001, "stored_click_rows").collect():
        stored["click_events", r.session_id, r.timestamp, r.item_id, r.category, None, None] += 1
    want = {k: (sent[k], stored[k]) for k in sent | stored if sent[k] != stored[k]}
    got = {tuple(r)[:7]: tuple(r)[7:] for r in audit.audit_tables_against_topics_job(spark, sf001).collect()}
    assert got == want


def test_every_message_has_its_report(spark, sf001):
    got = outbox.publish_with_delivery_reports_job(spark, sf001).collect()
    want = {r.event_id: (r.topic, bytes(r.value)) for r in outbox.encode_event_messages_job(spark, sf001).collect()}
    assert {r.event_id: (r.topic, bytes(r.value)) for r in got} == want
    assert len({(r.topic, r.partition, r.offset) for r in got}) == len(got) == len(want)


def test_refused_event_is_reported_and_fails_the_job(spark):
    folder = new_run_dir(spark, "refused")
    encoded = spark.createDataFrame([(1, "buy_events", b"x"), (2, "click_events", None)], "event_id long, topic string, value binary")
    with pytest.raises(ValueError, match="refused"):
        outbox.publish_with_reports(encoded, f"{folder}/topics", f"{folder}/reports")
    assert [(r.event_id, r.error is None) for r in spark.read.parquet(f"{folder}/reports").collect()] == [(2, False)]


def test_all_topics_share_the_tables(spark, sf0001):
    rows = flows.ingest_all_topics_job(spark, sf0001).cache()
    assert rows.select("table_name", "idx").distinct().count() == rows.count()
    parts = [flows.ingest_both_topics_job(spark, sf0001).drop("idx")]
    for name, job in (("buy_events", flows.ingest_json_buy_topic_job), ("click_events", flows.ingest_json_click_topic_job)):
        parts.append(job(spark, sf0001).withColumn("table_name", F.lit(name)))
    want = parts[0].unionByName(parts[1], allowMissingColumns=True).unionByName(parts[2], allowMissingColumns=True)
    count = lambda df: Counter(tuple(r) for r in df.select(*parts[0].columns).collect())
    assert count(rows) == count(want)


def test_lookup_of_stored_events_is_bounded_in_the_scan(spark, capsys):
    store = EventStore(spark, new_run_dir(spark, "store"))
    store.ensure()
    row = lambda offset: ("buy_events", 3, offset, "7", None, None, None, 1, 1, None)
    store.write(spark.createDataFrame([row(o) for o in range(50)], STORE_SCHEMA), "first")
    incoming = spark.createDataFrame([row(o) for o in range(40, 60)], STORE_SCHEMA)
    near = store.stored_near(incoming)
    near.explain("formatted")
    plan = capsys.readouterr().out
    pushed = plan[plan.index("PushedFilters"):]
    assert "GreaterThanOrEqual(offset,40)" in pushed and "LessThanOrEqual(offset,59)" in pushed
    assert near.count() == 10
    store.write(incoming, "second")
    assert store.read().count() == 60


def test_replayed_batches_add_nothing(spark):
    table = BatchTable(spark, new_run_dir(spark, "batches"), spark.range(1).schema)
    table.ensure()
    assert table.read().count() == 0
    table.commit(spark.range(0), "none")
    assert table.commit(spark.range(3), "rows")
    assert not table.commit(spark.range(3), "rows")
    other = BatchTable(spark, table.path, table.schema)
    assert other.committed("rows") and not other.commit(spark.range(3), "rows") and other.read().count() == 3


def test_merged_batches_read_the_same(spark):
    table = BatchTable(spark, new_run_dir(spark, "merge"), spark.range(1).schema)
    table.ensure()
    assert not table.merge()
    for i in range(12):
        table.commit(spark.range(10 * i, 10 * i + 10, numPartitions=1), f"b{i}")
    early = table.read()
    assert len(early.inputFiles()) == 12 and table.merge()
    merged = table.read()
    assert len(table.superseded()) == 12 and not table.merge()
    table.commit(spark.range(120, 130, numPartitions=1), "late")
    # a reader from before the merge, one from after it, and one that also sees the batch after that
    for rows, n in ((early, 120), (merged, 120), (table.read(), 130)):
        assert sorted(r.id for r in rows.collect()) == list(range(n))
    assert not BatchTable(spark, table.path, table.schema).commit(spark.range(3), "b3")
    files = table.read().select(F.input_file_name().alias("f")).distinct().count()
    assert files == 2 and table.merge() and table.read().count() == 130
