"""Compare the stored event tables with the topics they were filled from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import decoding
from ..schemas import KINDS
from ..session import read_table, table_path
from ..sources import topics

CONTENT = ("table_name", *decoding.STORED_COLUMNS)


def count_differences(expected: DataFrame, stored: DataFrame) -> DataFrame:
    """Contents that occur a different number of times in ``expected`` and ``stored`` rows.

    A missing event shows as ``in_topic`` over ``in_table``, a row stored too often the other way.
    """
    both = (expected.select(*CONTENT, F.lit(1).alias("sent"))
            .unionByName(stored.select(*CONTENT, F.lit(0).alias("sent"))))
    counts = both.groupBy(*CONTENT).agg(F.count_if(F.col("sent") == 1).alias("in_topic"),
                                        F.count_if(F.col("sent") == 0).alias("in_table"))
    return counts.where("in_topic <> in_table")


def audit_tables_against_topics_job(spark: SparkSession, base: str) -> DataFrame:
    listed = topics.read_log(spark, table_path(base, "topic_messages"), [k.topic for k in KINDS],
                             (*topics.MESSAGE_KEY, "value"))
    sent = decoding.kept_rows(decoding.decoded_events(topics.distinct_messages(listed)))
    names = F.create_map(*[F.lit(x) for k in KINDS for x in (k.topic, k.table)])
    buys, clicks = read_table(spark, base, "stored_buy_rows"), read_table(spark, base, "stored_click_rows")
    stored = buys.withColumn("table_name", F.lit("buy_events")).unionByName(
        clicks.withColumn("table_name", F.lit("click_events")), allowMissingColumns=True)
    return count_differences(sent.withColumn("table_name", names[F.col("topic")]), stored)
