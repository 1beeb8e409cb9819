"""Log and delivery audits against their reference SQL."""

from __future__ import annotations

import pytest

from compare import assert_same_rows
from eventide.plans import delivery, messages

CASES = [
    (delivery.replayed_offset_dedup_job, delivery.REPLAYED_OFFSET_DEDUP_SQL),
    (delivery.delivery_audit_job, delivery.DELIVERY_AUDIT_SQL),
    (delivery.offset_gap_report_job, delivery.OFFSET_GAP_REPORT_SQL),
    (delivery.producer_retry_duplicates_job, delivery.PRODUCER_RETRY_DUPLICATES_SQL),
    (delivery.reconcile_delivery_reports_job, delivery.RECONCILE_DELIVERY_REPORTS_SQL),
    (delivery.delivery_failure_summary_job, delivery.DELIVERY_FAILURE_SUMMARY_SQL),
    (delivery.latest_committed_offsets_job, delivery.LATEST_COMMITTED_OFFSETS_SQL),
    (delivery.consumer_lag_by_partition_job, delivery.CONSUMER_LAG_BY_PARTITION_SQL),
    (messages.header_schema_id_profile_job, messages.HEADER_SCHEMA_ID_PROFILE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, duck, job, sql):
    assert_same_rows(job(spark, sf001), duck, sql)


def test_offset_gaps_with_one_huge_partition(spark):
    # made-up offsets: one partition far larger than the rest, spread over many segments
    rows = [("t", 0, o) for o in list(range(0, 5000)) + list(range(5003, 9000)) + [9100]]
    rows += [("t", 1, 5), ("t", 1, 7), ("u", 0, 1)]
    df = spark.createDataFrame(rows, "topic string, partition int, offset long")
    from pyspark.sql import functions as F
    df = df.withColumn("broker_time", F.current_timestamp())
    got = sorted(tuple(r) for r in delivery.offset_gaps(df).collect())
    assert got == [("t", 0, 4999, 5003, 3), ("t", 0, 8999, 9100, 100), ("t", 1, 5, 7, 1)]
