"""One history of all stored events, with real times, for analysis.

Both event tables hold their time as the text that the producer sent. The history reads every usual way
of writing a time, leaves out rows that a retried flush wrote twice, and is split by UTC date, so that a
question about some days reads only those. Rows whose time can't be read are kept beside it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import eventtime
from ..session import materialize, new_run_dir, read_table
from .sessions import with_repeats

COLUMNS = ("kind", "idx", "event_time", "session_id", "item_id", "category", "price", "quantity")


def stored_events(buys: DataFrame, clicks: DataFrame) -> DataFrame:
    """Rows of both tables with their kind, less those that a retried flush wrote again."""
    kinds = [with_repeats(rows, kind).where(~F.col("repeats")).drop("repeats", "prev_idx").withColumnRenamed("table_name", "kind")
             for kind, rows in (("buy", buys), ("click", clicks))]
    return kinds[0].unionByName(kinds[1], allowMissingColumns=True)


def write_history(events: DataFrame, history: str, unreadable: str) -> None:
    """Write events to the Parquet tables ``history``, split by ``event_date``, and ``unreadable``, with their time as text."""
    timed = materialize(events.withColumn("event_time", eventtime.any_time(F.col("timestamp"))), "timed-events")
    # the date in UTC, whatever the session's time zone
    date = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_micros("event_time") / 86_400_000_000).cast("int"))
    dated = timed.where("event_time is not null").select(*COLUMNS, date.alias("event_date"))
    # about one file a day; a day with a large share of the events gets several
    dated.hint("rebalance", "event_date").write.partitionBy("event_date").parquet(history)
    timed.where("event_time is null").select(*[c for c in COLUMNS if c != "event_time"], "timestamp").write.parquet(unreadable)


def build_event_history_job(spark: SparkSession, base: str) -> DataFrame:
    """The history of both stored tables, as written."""
    run_dir = new_run_dir(spark, "event-history")
    events = stored_events(read_table(spark, base, "stored_buy_rows"), read_table(spark, base, "stored_click_rows"))
    write_history(events, f"{run_dir}/history", f"{run_dir}/unreadable")
    schema = "kind string, idx long, event_time timestamp, session_id string, item_id string, category string, price int, quantity int, event_date date"
    return spark.read.schema(schema).parquet(f"{run_dir}/history").select(*COLUMNS)
