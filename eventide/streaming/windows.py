"""Event-time windows over streams: sliding item-click windows kept in state, and
hourly counts behind a watermark that drops events arriving after their window
closed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import eventtime
from ..operators import decoding
from ..plans import sqlparts as S
from ..session import new_run_dir, table_path
from ..sinks.tables import BatchTable
from ..sources import topics
from .ingest import run_flows

CLICK_ROWS_SCHEMA = T.StructType([
    T.StructField("idx", T.LongType(), True),
    T.StructField("session_id", T.StringType(), True),
    T.StructField("timestamp", T.StringType(), True),
    T.StructField("item_id", T.StringType(), True),
    T.StructField("category", T.StringType(), True),
])

WINDOW_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampType(), True),
    T.StructField("item_id", T.StringType(), True),
    T.StructField("clicks", T.LongType(), True),
    T.StructField("version", T.StringType(), True),
])

BATCH_BYTES = 1 << 30


def stream_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A Parquet table (a folder or one file) read as a stream, so many bytes of new files per trigger.

    Every batch has the same costs for each partition of the state, however few rows it brings, so small files share one.
    """
    from ..sinks import fs
    reader = spark.readStream.schema(schema).option("maxBytesPerTrigger", BATCH_BYTES)
    if not fs.is_dir(spark, path) and "/" in path:
        folder, name = path.rstrip("/").rsplit("/", 1)
        reader = reader.option("pathGlobFilter", name)
        path = folder
    return reader.parquet(path)


def sliding_item_clicks(clicks: DataFrame, size: str = "1 hour", slide: str = "15 minutes") -> DataFrame:
    """Streaming counts of clicks per item in sliding event-time windows.

    No watermark: a late click still updates its windows, whose counts live in the
    query's state store (and so in its checkpoint).
    """
    t = eventtime.event_time(F.col("timestamp"))
    timed = clicks.where(F.col("item_id").isNotNull()).withColumn("t", t).where(F.col("t").isNotNull())
    return (timed.groupBy(F.window("t", size, slide).alias("w"), "item_id")
            .agg(F.count(F.lit(1)).alias("clicks"))
            .select(F.col("w.start").alias("window_start"), "item_id", "clicks"))


def run_sliding_item_clicks(spark: SparkSession, clicks_path: str, run_dir: str) -> DataFrame:
    """Run the sliding-window count over a click table read as a stream; every
    batch's updated windows are committed once, and the newest count per window
    and item is the result."""
    out = BatchTable(spark, f"{run_dir}/windows", WINDOW_SCHEMA, "item_click_windows")
    out.ensure()
    counts = sliding_item_clicks(stream_table(spark, clicks_path, CLICK_ROWS_SCHEMA))

    def per_batch(df: DataFrame, batch_id: int) -> None:
        version = f"{batch_id:012d}"
        out.commit(df.withColumn("version", F.lit(version)), f"windows-{version}")

    q = (counts.writeStream.outputMode("update").foreachBatch(per_batch)
         .option("checkpointLocation", f"{run_dir}/checkpoint").trigger(availableNow=True).start())
    run_flows(spark, [q])
    latest = F.max_by("clicks", "version")
    return out.read().groupBy("window_start", "item_id").agg(latest.alias("clicks"))


def sliding_window_item_clicks_job(spark: SparkSession, base: str) -> DataFrame:
    return run_sliding_item_clicks(spark, table_path(base, "stored_click_rows"), new_run_dir(spark, "sliding"))


SLIDING_WINDOW_ITEM_CLICKS_SQL = f"""
WITH c AS (SELECT item_id, {S.event_time('"timestamp"')} AS t FROM stored_click_rows WHERE item_id IS NOT NULL),
w AS (SELECT item_id, to_timestamp(floor(epoch_us(t) / 900000000) * 900 - k * 900) AS window_start
      FROM c, range(4) r(k) WHERE t IS NOT NULL)
SELECT window_start, item_id, count(*)::BIGINT AS clicks FROM w GROUP BY ALL
"""


HOURLY_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType(), True),
    T.StructField("hour_start", T.TimestampType(), True),
    T.StructField("events", T.LongType(), True),
])


def watermarked_hourly_counts(messages: DataFrame, delay: str = "1 hour") -> DataFrame:
    """Hourly counts of kept events per topic behind an event-time watermark.

    Windows are emitted once, when the watermark passes their end; only events that
    arrive after that are dropped. Messages are first counted once each within their
    hour, so copies do not count and the state ends with the hour.
    """
    events = decoding.decoded_events(messages)
    rows = decoding.kept_rows(events, keep=("topic", "partition", "offset"))
    timed = rows.withColumn("t", eventtime.event_time(F.col("timestamp"))).where(F.col("t").isNotNull())
    once = (timed.withWatermark("t", delay).groupBy(F.window("t", "1 hour").alias("hour"), *topics.MESSAGE_KEY)
            .agg(F.count(F.lit(1)).alias("copies")))
    return (once.groupBy("topic", F.window("hour", "1 hour").alias("w"))
            .agg(F.count(F.lit(1)).alias("events"))
            .select("topic", F.col("w.start").alias("hour_start"), "events"))


def run_watermarked_hourly(spark: SparkSession, log_path: str, run_dir: str) -> DataFrame:
    """Run the watermarked hourly counts over a topic log; returns the hours emitted once closed."""
    out = BatchTable(spark, f"{run_dir}/hourly", HOURLY_SCHEMA, "hourly_closed")
    out.ensure()
    # one file per batch: files arriving in broker-time order close hours as they go
    src = topics.stream_log(spark, log_path, ["buy_events", "click_events"],
                            ("topic", "partition", "offset", "value"), max_files_per_trigger=1)
    counts = watermarked_hourly_counts(src)

    def per_batch(df: DataFrame, batch_id: int) -> None:
        out.commit(df, f"closed-{batch_id:012d}")

    q = (counts.writeStream.outputMode("append").foreachBatch(per_batch)
         .option("checkpointLocation", f"{run_dir}/checkpoint").trigger(availableNow=True).start())
    run_flows(spark, [q])
    return out.read()
