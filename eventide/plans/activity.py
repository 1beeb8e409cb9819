"""Distinct sessions over any range of days, from stored daily summaries.

A day's summary is a sketch of its session ids. Sketches of several days merge into one that counts a session
once, so any range is answered without reading events again, and events that come later add summaries of their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import eventtime
from ..session import new_run_dir, read_table
from ..sinks.tables import BatchTable

#: A sketch has 2**PRECISION counters, which keeps estimates within 1% or so.
PRECISION = 14
SCHEMA = T.StructType([T.StructField("day", T.DateType(), True), T.StructField("sessions", T.BinaryType(), True)])


def summaries(spark: SparkSession, path: str) -> BatchTable:
    """The table of daily summaries at ``path``. A day can have several, from different batches of events."""
    return BatchTable(spark, path, SCHEMA, "daily_sessions")


def add_events(table: BatchTable, events: DataFrame, key: str) -> None:
    """Add the summaries of some events (session_id, timestamp), once for each batch ``key``."""
    days = events.select("session_id", eventtime.event_date(F.col("timestamp")).alias("day")).where("day is not null")
    table.commit(days.groupBy("day").agg(F.hll_sketch_agg("session_id", PRECISION).alias("sessions")), key)


def active_sessions(table: BatchTable, spans: tuple[int, ...] = (7, 28)) -> DataFrame:
    """For each day with events and each number of days in ``spans``, about how many sessions the range ending that day has."""
    days = table.read().groupBy("day").agg(F.hll_union_agg("sessions").alias("sessions"))
    reach = F.explode(F.array(*[F.lit(n) for n in spans])).alias("days")
    # a day counts in the ranges that end on it or up to days - 1 later
    counted = days.select("day", "sessions", reach).select(F.explode(F.sequence("day", F.date_add("day", F.col("days") - 1))).alias("last_day"), "days", "sessions")
    ranges = counted.join(days.select(F.col("day").alias("last_day")), "last_day", "left_semi").groupBy("last_day", "days").agg(F.hll_union_agg("sessions").alias("sessions"))
    return ranges.select("last_day", "days", F.hll_sketch_estimate("sessions").cast("double").alias("estimated_sessions"))


def active_sessions_by_range_job(spark: SparkSession, base: str) -> DataFrame:
    """Weekly and four-weekly sessions, after both stored tables were summarised one after the other."""
    table = summaries(spark, new_run_dir(spark, "daily-sessions"))
    table.ensure()
    for name in ("stored_buy_rows", "stored_click_rows"):
        add_events(table, read_table(spark, base, name), name)
    return active_sessions(table)
