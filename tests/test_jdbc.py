"""JDBC sinks on an embedded database: rows, nulls, retries and replays."""

from __future__ import annotations

from collections import Counter

import pytest
from eventide.streaming import flows
from test_ingest import expected_rows


@pytest.mark.parametrize("table, job", [("buy_events", flows.sink_jdbc_buy_job), ("click_events", flows.sink_jdbc_click_job)])
def test_jdbc_rows_match_brute_force(spark, sf001, table, job):
    rows = [r.asDict() for r in job(spark, sf001).collect()]
    got = Counter((table, *[r.get(c) for c in ("session_id", "timestamp", "item_id", "category", "price", "quantity")]) for r in rows)
    want = Counter({k: v for k, v in expected_rows(f"{sf001}/topic_messages.parquet").items() if k[0] == table})
    assert got == want
    assert len({r["idx"] for r in rows}) == len(rows) and min(r["idx"] for r in rows) >= 1
    assert any(r["timestamp"] is None for r in rows)


def test_ledger_lists_every_flush(spark, sf0001):
    flushes = flows.sink_batched_retry_job(spark, sf0001).collect()
    added = Counter()
    for r in flushes:
        added[r.table_name] += r.rows_added
    want = Counter()
    for k, v in expected_rows(f"{sf0001}/topic_messages.parquet").items():
        want[k[0]] += v
    assert added == want and len({r.batch_key for r in flushes}) == len(flushes) and all(1 <= r.attempts <= 6 for r in flushes)
