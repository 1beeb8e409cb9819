"""Outbox steps against their reference SQL, plus the strict width mode."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.utils import CapturedException

from compare import assert_same_rows
from eventide.operators import cleaning
from eventide.plans import outbox

CASES = [
    (outbox.filter_valid_session_job, outbox.FILTER_VALID_SESSION_SQL),
    (outbox.blank_to_null_job, outbox.BLANK_TO_NULL_SQL),
    (outbox.default_missing_ints_job, outbox.DEFAULT_MISSING_INTS_SQL),
    (outbox.project_buy_rows_job, outbox.PROJECT_BUY_ROWS_SQL),
    (outbox.project_click_rows_job, outbox.PROJECT_CLICK_ROWS_SQL),
    (outbox.enforce_column_width_job, outbox.ENFORCE_COLUMN_WIDTH_SQL),
    (outbox.assign_row_id_job, outbox.ASSIGN_ROW_ID_SQL),
    (outbox.encode_event_messages_job, outbox.ENCODE_EVENT_MESSAGES_SQL),
    (outbox.publish_outbox_events_job, outbox.PUBLISH_OUTBOX_EVENTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, duck, job, sql):
    assert_same_rows(job(spark, sf001), duck, sql)


def test_strict_width_fails_on_long_value(spark):
    rows = [("a" * 255 + "   ",), ("b" * 256,)]
    df = spark.createDataFrame(rows, "itemId string")
    ok = cleaning.enforce_column_width(df.limit(1), ["itemId"], strict=True).collect()
    assert ok[0].itemId == "a" * 255
    with pytest.raises((PySparkException, CapturedException, Exception)):
        cleaning.enforce_column_width(df, ["itemId"], strict=True).collect()


def test_width_rule_edges(spark):
    rows = [("x" * 255,), ("x" * 255 + " " * 10,), ("x" * 256,), ("x" * 250 + " " * 10 + "y",), (None,), ("é" * 300,)]
    df = spark.createDataFrame(rows, "itemId string")
    got = cleaning.enforce_column_width(df, ["itemId"]).collect()
    assert [(len(r.itemId) if r.itemId else None, r.too_long) for r in got] == [
        (255, False), (255, False), (256, True), (261, True), (None, False), (300, True)]


def test_sends_into_filled_topics_continue_their_offsets(spark, sf0001):
    """Two sends and a retry of the first one, which had stopped halfway, into a log with messages of the buy topic only."""
    from eventide.session import new_run_dir, read_table
    from eventide.streaming import flows
    run_dir = new_run_dir(spark, "filled-test")
    log, sends = f"{run_dir}/log", f"{run_dir}/sends"
    read_table(spark, sf0001, "topic_messages").where("topic = 'buy_events'").write.parquet(log)
    before = {(r.topic, r.partition, r.offset) for r in spark.read.parquet(log).collect()}
    encoded = outbox.encode_events(read_table(spark, sf0001, "outbox_events"), read_table(spark, sf0001, "schema_subjects"))
    first = outbox.publish_to_filled_topics(encoded, log, sends, "first").collect()
    outbox.publish_to_filled_topics(encoded, log, sends, "first")
    # a run that stopped halfway: its positions are planned and part of its messages are written
    plan = outbox.assign_log_positions(encoded, ends=outbox.log_ends(spark.read.parquet(log)))
    plan.write.parquet(f"{sends}/planned")
    spark.createDataFrame([(f"{sends}/planned",)], "v string").coalesce(1).write.text(f"{sends}/second.ready")
    outbox.as_log(spark.read.parquet(f"{sends}/planned").where("event_id % 3 = 0")).write.mode("append").parquet(log)
    second = outbox.publish_to_filled_topics(encoded, log, sends, "second").collect()
    place = lambda r: (r.topic, r.partition, r.offset)
    assert len(first) == len(second) == encoded.count()
    after = [place(r) for r in spark.read.parquet(log).where("timestamp > current_date() - interval 2 days").collect()]
    assert sorted(after) == sorted(map(place, first + second)) and not set(after) & before
    parts = {p[1] for p in before}
    ends = {p: max(o for _, q, o in before if q == p) for p in parts}
    assert all(r.partition in parts and r.offset > ends[r.partition] for r in first if r.topic == "buy_events")
    # a flow reads the old and the new messages
    assert flows.run_kinds(spark, log, new_run_dir(spark, "filled-ingest"))["click"].table.read().count() > 0
