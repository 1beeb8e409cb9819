"""The ingest application over a Parquet topic log, with its command-line options."""

from __future__ import annotations

from eventide.session import new_run_dir
from eventide.sinks.tables import EventTable
from eventide.streaming import app
from test_ingest import expected_rows


def test_app_runs_both_flows(spark, sf0001):
    run_dir = new_run_dir(spark, "app-test")
    log = f"{sf0001}/topic_messages.parquet"
    cfg = app.parse_args(["--log", log, "--tables", f"{run_dir}/tables", "--checkpoints", f"{run_dir}/ck",
                          "--console-lines", "2", "--available-now"])
    app.run(spark, cfg)
    app.run(spark, cfg)   # a restart with nothing new adds nothing
    want = expected_rows(log)
    for kind, table in (("buy", "buy_events"), ("click", "click_events")):
        got = EventTable(spark, f"{run_dir}/tables/{table}", kind).read().count()
        assert got == sum(v for k, v in want.items() if k[0] == table)


def test_kafka_flow_flushes_by_rows_or_time(spark, monkeypatch):
    """The Kafka source itself is not run here; these are the options that it gets."""
    given = {}
    monkeypatch.setattr(app.topics, "kafka_stream", lambda spark, servers, names, group, start, columns, **options: given.update(options))
    cfg = app.parse_args(["--servers", "broker:9092", "--tables", "/t", "--checkpoints", "/c", "--flush-rows", "500", "--max-offsets-per-trigger", "9000"])
    app._source(spark, cfg, "buy_events", "Buy-group")
    assert given == {"minOffsetsPerTrigger": "500", "maxTriggerDelay": "200ms", "maxOffsetsPerTrigger": "9000"}
