"""Extra sinks for the ingest flows: a day-partitioned archive, an event store
merged on log position, and hourly partial counts.

Each takes the stored rows of one micro-batch (``rows``: topic, partition, offset,
broker_time, kind and the table columns) and a batch key, and commits the batch
at most once.
"""

from __future__ import annotations

import functools
import operator
import threading
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import eventtime
from . import fs
from .tables import BatchTable

ARCHIVE_SCHEMA = T.StructType([
    T.StructField("partition", T.IntegerType(), True),
    T.StructField("offset", T.LongType(), True),
    T.StructField("session_id", T.StringType(), True),
    T.StructField("timestamp", T.StringType(), True),
    T.StructField("item_id", T.StringType(), True),
    T.StructField("category", T.StringType(), True),
    T.StructField("price", T.IntegerType(), True),
    T.StructField("quantity", T.IntegerType(), True),
    T.StructField("topic", T.StringType(), True),
    T.StructField("event_date", T.DateType(), True),
    T.StructField("batch", T.StringType(), True),
])


class ArchiveSink:
    """Kept events in Parquet folders ``topic=…/event_date=…/batch=…``.

    Each attempt at a batch writes its rows under its own ``batch=<key>-<attempt>``
    folders through Spark's commit protocol (in a staging folder of its own, moved
    into place on commit), and a commit marker naming the attempt is written last. Readers keep only committed attempts, so a failed or
    repeated attempt is never seen, and a batch already committed is skipped.
    Nothing is moved or deleted.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def ensure(self) -> None:
        fs.mkdirs(self.spark, f"{self.path}/_commits")

    def committed(self) -> list[str]:
        return fs.list_names(self.spark, f"{self.path}/_commits")

    def write(self, rows: DataFrame, key: str) -> None:
        if key in self.committed():
            return
        attempt = f"{key}-{uuid.uuid4().hex[:12]}"
        staged = rows.select(
            "partition", "offset", "session_id", "timestamp", "item_id", "category", "price", "quantity",
            "topic", eventtime.event_date(F.col("timestamp")).alias("event_date"),
            F.lit(attempt).alias("batch"))
        # about one file per (topic, day); AQE splits a day that holds a large share of the batch
        staged = staged.hint("rebalance", "topic", "event_date")
        # dynamic partition overwrite gives every write job its own staging folder, so the
        # flows of both topics can commit into the archive at the same time; the only
        # partitions it writes are this attempt's new batch folders
        (staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("topic", "event_date", "batch").parquet(self.path))
        fs.write_text(self.spark, f"{self.path}/_commits/{key}", attempt)

    def read(self) -> DataFrame:
        if not self.committed() or not any(n.startswith("topic=") for n in fs.list_names(self.spark, self.path)):
            return self.spark.createDataFrame([], ARCHIVE_SCHEMA).drop("batch")
        done = (self.spark.read.text(f"{self.path}/_commits")
                .select(F.trim(F.col("value")).alias("batch")).where(F.col("batch") != ""))
        data = self.spark.read.schema(ARCHIVE_SCHEMA).parquet(self.path)
        return data.join(done, "batch", "left_semi").drop("batch")


STORE_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType(), True),
    T.StructField("partition", T.IntegerType(), True),
    T.StructField("offset", T.LongType(), True),
    T.StructField("session_id", T.StringType(), True),
    T.StructField("timestamp", T.StringType(), True),
    T.StructField("item_id", T.StringType(), True),
    T.StructField("category", T.StringType(), True),
    T.StructField("price", T.IntegerType(), True),
    T.StructField("quantity", T.IntegerType(), True),
    T.StructField("broker_time", T.TimestampType(), True),
])
STORE_KEY = ["topic", "partition", "offset"]
_VALUES = [f.name for f in STORE_SCHEMA.fields if f.name not in STORE_KEY]


class EventStore:
    """Events keyed by (topic, partition, offset), merged batch by batch.

    Each batch adds the positions not stored yet and, as an update, the positions
    whose stored values differ; re-reading the same messages adds nothing. The
    lookup of stored positions only reads the batch's topics and partitions within
    its offset range, which the Parquet scan prunes by row-group statistics.
    Readers take the newest version of each position. Updates are rare, and marked with
    ``replaces``: without any, each position is there once, and readers need no grouping.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = T.StructType(STORE_SCHEMA.fields + [T.StructField("version", T.StringType(), True), T.StructField("replaces", T.BooleanType(), True)])
        self.table = BatchTable(spark, path, schema, "events_by_offset")
        self._lock = threading.Lock()

    def ensure(self) -> None:
        self.table.ensure()

    def write(self, rows: DataFrame, key: str) -> None:
        # one batch at a time, so that flows that share the store see each other's positions
        with self._lock:
            if not self.table.committed(key):
                self._write(rows, key)

    def _write(self, rows: DataFrame, key: str) -> None:
        incoming = rows.select(*[f.name for f in STORE_SCHEMA.fields]).dropDuplicates(STORE_KEY)
        near = self.stored_near(incoming).withColumn("hit", F.lit(True))
        same = F.lit(True)
        for c in _VALUES:
            same = same & F.col(f"n.{c}").eqNullSafe(F.col(f"o.{c}"))
        joined = incoming.alias("n").join(near.alias("o"), STORE_KEY, "left")
        changed = joined.where(F.col("o.hit").isNull() | ~same)
        # versions rise with commit time, so readers can pick the newest
        version = f"{time.time_ns():020d}-{key}"
        out = changed.select(*STORE_KEY, *[F.col(f"n.{c}").alias(c) for c in _VALUES],
                             F.lit(version).alias("version"), F.col("o.hit").isNotNull().alias("replaces"))
        self.table.commit(out, key)

    def stored_near(self, incoming: DataFrame) -> DataFrame:
        """The stored events within the offset range of each topic partition in ``incoming``.

        The ranges, one per partition, are collected and written into the filter, so the
        scan skips row groups outside them."""
        ranges = incoming.groupBy("topic", "partition").agg(F.min("offset"), F.max("offset")).collect()
        near = [(F.col("topic") == t) & (F.col("partition") == p) & F.col("offset").between(lo, hi)
                for t, p, lo, hi in ranges]
        return self._newest(self.table.read().where(functools.reduce(operator.or_, near, F.lit(False))))

    def read(self) -> DataFrame:
        stored = self.table.read()
        # rows written before updates were marked may be updates, too
        if stored.where("replaces or replaces is null").isEmpty():
            return stored.drop("version", "replaces")
        return self._newest(stored)

    @staticmethod
    def _newest(data: DataFrame) -> DataFrame:
        latest = F.max_by(F.struct(*_VALUES), F.col("version"))
        return data.groupBy(*STORE_KEY).agg(latest.alias("v")).select(*STORE_KEY, "v.*")


class HourlyPartials:
    """Per batch, kept events counted per (topic, event hour, session id)."""

    SCHEMA = T.StructType([
        T.StructField("topic", T.StringType(), True),
        T.StructField("hour_start", T.TimestampType(), True),
        T.StructField("session_id", T.StringType(), True),
        T.StructField("events", T.LongType(), True),
    ])

    def __init__(self, spark: SparkSession, path: str):
        self.table = BatchTable(spark, path, self.SCHEMA, "hourly_partials")

    def ensure(self) -> None:
        self.table.ensure()

    def write(self, rows: DataFrame, key: str) -> None:
        hour = eventtime.event_hour(F.col("timestamp"))
        part = (rows.where(hour.isNotNull())
                .groupBy("topic", hour.alias("hour_start"), "session_id")
                .agg(F.count(F.lit(1)).alias("events")))
        self.table.commit(part, key)

    def totals(self) -> DataFrame:
        """Events and distinct sessions per (topic, hour), over all batches so far."""
        per_session = (self.table.read().groupBy("topic", "hour_start", "session_id")
                       .agg(F.sum("events").alias("events")))
        return (per_session.groupBy("topic", "hour_start")
                .agg(F.sum("events").cast("long").alias("events"), F.count(F.lit(1)).alias("sessions")))
