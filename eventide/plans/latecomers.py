"""Hourly event counts as a reader with a watermark would have made them.

Taking the messages in the order the broker stored them, an hour closes once an event
later than its end by the allowed delay has been seen. Events of a closed hour are dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import eventtime
from ..operators import decoding, ordered
from ..schemas import KINDS
from ..session import table_path
from ..sources import topics
from .messages import once_per_message

DELAY_SECONDS = 3600


def hourly_counts_in_time(events: DataFrame, delay_seconds: int = DELAY_SECONDS) -> DataFrame:
    """Per topic and event hour: the events that came before the hour closed, and those dropped.

    ``events`` has topic, partition, offset, broker_time and the event time ``t``.
    """
    hour = F.floor(F.unix_seconds("t") / 3600) * 3600
    closed = F.coalesce(F.unix_micros("seen") - delay_seconds * 1_000_000 >= (hour + 3600) * 1_000_000, F.lit(False))
    stored = ordered.highest_before(events, ["broker_time", *topics.MESSAGE_KEY], "t", "seen")
    return (stored.groupBy("topic", F.timestamp_seconds(hour).alias("hour_start"))
            .agg(F.count_if(~closed).alias("events"), F.count_if(closed).alias("dropped")))


def kept_event_times(spark: SparkSession, base: str) -> DataFrame:
    """Broker time and event time ``t`` of every kept event that has a readable time."""
    listed = topics.read_log(spark, table_path(base, "topic_messages"), [k.topic for k in KINDS],
                             ("topic", "partition", "offset", "value", "broker_time"))
    rows = decoding.kept_rows(decoding.decoded_events(listed), keep=(*topics.MESSAGE_KEY, "broker_time"))
    return once_per_message(rows, "broker_time", eventtime.event_time(F.col("timestamp")).alias("t")).where("t is not null")


def watermark_dropped_late_events_job(spark: SparkSession, base: str) -> DataFrame:
    return hourly_counts_in_time(kept_event_times(spark, base))
