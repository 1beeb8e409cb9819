"""Topic logs as DataFrames: Kafka topics, or Parquet copies of a topic log.

Both give the columns of Spark's Kafka source (``key``, ``value``, ``topic``,
``partition``, ``offset``, ``timestamp``, ``timestampType``), so everything after
the source is the same code. The source's ``timestamp`` (broker append time) is
renamed to ``broker_time`` on the way in, because the events carry a field of
the same name.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..schemas import MESSAGE_SCHEMA

MESSAGE_KEY = ("topic", "partition", "offset")


def _select(df: DataFrame, topics: Iterable[str] | None, columns: Iterable[str] | None) -> DataFrame:
    if topics is not None:
        df = df.where(F.col("topic").isin(list(topics)))
    df = df.withColumnRenamed("timestamp", "broker_time")
    if columns is not None:
        df = df.select(*columns)
    return df


def read_log(spark: SparkSession, path: str, topics: Iterable[str] | None = None,
             columns: Iterable[str] | None = None) -> DataFrame:
    """Batch read of a Parquet topic log, optionally restricted to some topics.

    The topic filter and the column list reach the Parquet scan.
    """
    return _select(spark.read.schema(MESSAGE_SCHEMA).parquet(path), topics, columns)


def stream_log(spark: SparkSession, path: str, topics: Iterable[str] | None = None,
               columns: Iterable[str] | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet topic log read as an unbounded stream (new files are new messages).

    ``path`` is a folder of log files or a single file. A file is never split
    between micro-batches, so a segment it lists twice is removed within its
    batch. By default each batch takes every new file; ``max_files_per_trigger``
    bounds the batch instead.
    """
    from ..sinks import fs
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if not fs.is_dir(spark, path) and "/" in path:
        folder, name = path.rstrip("/").rsplit("/", 1)
        reader = reader.option("pathGlobFilter", name)
        path = folder
    return _select(reader.parquet(path), topics, columns)


def kafka_stream(spark: SparkSession, servers: str, topics: Iterable[str], group: str,
                 starting_offsets: str = "latest", columns: Iterable[str] | None = None,
                 **options: str) -> DataFrame:
    """Subscribe to Kafka topics as a stream; values only are used downstream.

    ``group`` becomes the consumer group id prefix. ``starting_offsets`` applies to
    a new query only; a restarted query resumes from its checkpoint.
    Needs the ``spark-sql-kafka`` package on the cluster.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", servers)
              .option("subscribe", ",".join(topics))
              .option("startingOffsets", starting_offsets)
              .option("groupIdPrefix", group))
    for k, v in options.items():
        reader = reader.option(k, v)
    return _select(reader.load(), None, columns)


def kafka_batch(spark: SparkSession, servers: str, topics: Iterable[str],
                columns: Iterable[str] | None = None, **options: str) -> DataFrame:
    """Batch read of Kafka topics from the earliest to the latest offsets."""
    reader = (spark.read.format("kafka")
              .option("kafka.bootstrap.servers", servers)
              .option("subscribe", ",".join(topics))
              .option("startingOffsets", "earliest")
              .option("endingOffsets", "latest"))
    for k, v in options.items():
        reader = reader.option(k, v)
    return _select(reader.load(), None, columns)


def distinct_messages(df: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset).

    A replayed log segment can list a message twice; such rows are identical in
    every column, so a whole-row distinct keeps each message once. It runs as a
    hash aggregation (a key-only de-duplication would have to carry the binary
    value through a sort-based aggregation). Equal bytes at other offsets are
    separate messages and stay. The shuffle is hashed on the whole row, which
    spreads evenly even when one topic partition is much larger than the others.
    """
    return df.distinct()
