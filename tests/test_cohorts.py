"""Cohort queries against their reference SQL, and text that only looks like a time or a category."""

from __future__ import annotations

import pytest
from compare import assert_same_rows
from pyspark.sql import functions as F

from eventide.functions import eventtime
from eventide.plans import cohorts, stored


@pytest.mark.parametrize("job, sql", [
    (cohorts.session_first_touch_job, cohorts.SESSION_FIRST_TOUCH_SQL),
    (cohorts.revenue_by_category_job, cohorts.REVENUE_BY_CATEGORY_SQL),
    (cohorts.weekly_session_retention_job, cohorts.WEEKLY_SESSION_RETENTION_SQL),
])
def test_matches_reference_sql(spark, duck, sf001, job, sql):
    assert_same_rows(job(spark, sf001), duck, sql)


def test_a_final_line_break_is_part_of_the_text(spark):
    rows = spark.createDataFrame([("2024-03-01T10:05:00Z\n",), ("12\n",), ("123456789\n",)], "t string")
    got = rows.select(eventtime.event_time(F.col("t")).alias("at"), stored.category_form(F.col("t")).alias("form")).collect()
    assert [tuple(r) for r in got] == [(None, "other")] * 3
