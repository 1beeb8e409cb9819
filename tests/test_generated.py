"""Synthetic events and table definitions against their reference SQL; generators
give the same rows under any partitioning."""

from __future__ import annotations

import uuid
from pathlib import Path

import pytest

from compare import assert_same_rows
from eventide.plans import generated, jsonevents
from eventide.session import new_run_dir
from eventide.sinks.tables import EventTable
from eventide.sources import synthetic

CASES = [
    (generated.generate_click_events_job, generated.GENERATE_CLICK_EVENTS_SQL),
    (generated.generate_buy_events_job, generated.GENERATE_BUY_EVENTS_SQL),
    (generated.generate_event_mix_job, generated.GENERATE_EVENT_MIX_SQL),
    (generated.ensure_event_tables_job, generated.ENSURE_EVENT_TABLES_SQL),
    (jsonevents.json_outcome_summary_job, jsonevents.JSON_OUTCOME_SUMMARY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, duck, job, sql):
    assert_same_rows(job(spark, sf001), duck, sql)


def test_same_rows_for_any_partitioning(spark):
    a = synthetic.generate_kind(spark, "click", 3000, 7).collect()
    b = synthetic.generate_events(spark.range(0, 3000, 1, 13), "click", 7, ["event", "sessionId", "timestamp",
                                                                           "category", "itemId"]).collect()
    assert sorted(a) == sorted(b)
    c = synthetic.generate_kind(spark, "click", 3000, 8).collect()
    assert sorted(a) != sorted(c)


def test_ranges_and_forms(spark):
    rows = synthetic.generate_kind(spark, "buy", 20000, 3).collect()
    assert all(0 <= int(r.sessionId) <= 1000 and 100000 <= int(r.itemId) <= 999999 for r in rows)
    assert all(1 <= r.price <= 2000 and 1 <= r.quantity <= 30 for r in rows)
    assert all("2024-01-01" <= r.timestamp[:10] <= "2025-02-01" and r.timestamp.endswith("Z") for r in rows)
    clicks = synthetic.generate_kind(spark, "click", 20000, 3).collect()
    forms = {"S": 0, "0": 0, "small": 0, "brand": 0}
    for r in clicks:
        if r.category in ("S", "0"):
            forms[r.category] += 1
        elif len(r.category) == 9:
            forms["brand"] += 1
        else:
            assert 1 <= int(r.category) <= 50
            forms["small"] += 1
    assert all(4500 < v < 5500 for v in forms.values())


@pytest.fixture
def database(spark):
    name = f"tables_test_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {name} LOCATION '{new_run_dir(spark, name)}'")
    yield name
    spark.sql(f"DROP DATABASE {name} CASCADE")


def test_tables_step_keeps_existing_rows(spark, sf001, database):
    root = new_run_dir(spark, "tables-test")
    existing = {"buy": f"{sf001}/stored_buy_rows.parquet"}
    generated.ensure_event_tables(spark, root, database, existing)
    generated.ensure_event_tables(spark, root, database, existing)
    table = EventTable(spark, f"{root}/buy_events", "buy")
    stored = spark.read.parquet(existing["buy"])
    assert table.read().count() == stored.count() == spark.table(f"{database}.buy_events").count()
    assert table.table_rows().exceptAll(stored).isEmpty()
    assert EventTable(spark, f"{root}/click_events", "click").read().count() == 0


def test_catalog_table_refuses_long_text_and_other_columns(spark, database):
    root = new_run_dir(spark, "tables-test")
    generated.ensure_event_tables(spark, root, database)
    insert = f"INSERT INTO {database}.buy_events (idx, session_id, upto, batch) VALUES (1, repeat('x', {{}}), 1, 'sql')"
    spark.sql(insert.format(255))
    with pytest.raises(Exception, match="EXCEED_LIMIT_LENGTH"):
        spark.sql(insert.format(256))
    assert EventTable(spark, f"{root}/buy_events", "buy").read().count() == 1
    spark.sql(f"DROP TABLE {database}.click_events")
    spark.sql(f"CREATE TABLE {database}.click_events (idx BIGINT, upto BIGINT, batch STRING) USING parquet PARTITIONED BY (upto, batch)")
    with pytest.raises(ValueError, match="other columns"):
        generated.ensure_event_tables(spark, root, database)


def test_mix_encodes_to_decodable_messages(spark, sf0001):
    from eventide.functions import avro
    from eventide.session import read_table
    subjects = read_table(spark, sf0001, "schema_subjects")
    mix = synthetic.event_mix(spark.range(500), 11, subjects)
    enc = synthetic.encode_mix(mix, subjects)
    kind = __import__("pyspark.sql.functions", fromlist=["when"]).when(
        enc.topic == "buy_events", "buy").otherwise("click")
    dec = avro.decode_column(enc.withColumn("k", kind), "k").collect()
    want = {r.id: r for r in mix.collect()}
    assert len(dec) == 500
    for r in dec:
        w = want[r.id]
        assert r.decode_error is None
        assert (r.sessionId, r.timestamp, r.itemId, r.category, r.price, r.quantity) == (
            w.sessionId, w.timestamp, w.itemId, w.category, w.price, w.quantity)


def test_mix_stream_equals_the_table(spark, sf0001):
    import time
    from eventide.session import new_run_dir, read_table
    subjects = read_table(spark, sf0001, "schema_subjects")
    run_dir = new_run_dir(spark, "mix-stream")
    q = synthetic.publish_mix_stream(spark, 200, 11, subjects, f"{run_dir}/log", f"{run_dir}/ck", total=300)
    deadline = time.time() + 120
    try:
        while time.time() < deadline:
            time.sleep(2)
            files = list(Path(f"{run_dir}/log/_spark_metadata").glob("[0-9]*"))   # one for each committed batch
            if files and spark.read.schema("id long").parquet(f"{run_dir}/log").count() >= 300:
                break
    finally:
        q.stop()
    streamed = {(r.id, r.topic, bytes(r.value)) for r in spark.read.parquet(f"{run_dir}/log").collect()}
    table = {(r.id, r.topic, bytes(r.value))
             for r in synthetic.encode_mix(synthetic.event_mix(spark.range(300), 11, subjects), subjects).collect()}
    assert streamed == table
