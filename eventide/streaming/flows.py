"""Runnable ingest flows over a topic log: one topic, both topics, resumed, JSON.

Each ``*_job(spark, base)`` function reads the tables under ``base``, runs the
flow(s) over the log as a stream until the available messages are processed, and
returns what the flow wrote, read back from its sinks. The flows themselves are
the same whether the source is a Kafka topic or a Parquet log.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import eventtime
from ..operators.offsets import SeenOffsets
from ..plans import delivery
from ..schemas import BUY, BY_NAME, CLICK, KINDS
from ..session import new_run_dir, read_table, table_path
from ..sinks.console import LINE_SCHEMA, ConsoleSink
from ..sinks.tables import BatchTable, EventTable, quarantine_table
from ..sources import topics
from .ingest import Targets, run_flows, start_flow

LOG = "topic_messages"
JSON_LOG = "json_messages"
SOURCE_COLUMNS = ("topic", "partition", "offset", "value", "broker_time")


def log_source(spark: SparkSession, path: str, topic: str, positions: DataFrame | None = None) -> DataFrame:
    """Stream of one topic's messages from a Parquet log; with ``positions``
    (partition, start) only offsets at or after each partition's start are read."""
    src = topics.stream_log(spark, path, [topic], SOURCE_COLUMNS)
    if positions is not None:
        src = (src.join(F.broadcast(positions), "partition", "left")
               .where(F.col("start").isNull() | (F.col("offset") >= F.col("start"))).drop("start"))
    return src


def kafka_starting_offsets(positions: DataFrame, topic: str, partitions: int = 0) -> str:
    """``startingOffsets`` JSON for Kafka from (partition, start) rows: one row per
    partition, so the collected size is bounded by the partition count. Kafka wants every
    partition named; those of the topic's ``partitions`` without a row start at their first message."""
    per = {str(p): delivery.FROM_START for p in range(partitions)}
    per |= {str(r["partition"]): int(r["start"]) for r in positions.collect()}
    return json.dumps({topic: per})


def event_targets(spark: SparkSession, run_dir: str, kind: str, console_log: bool = False,
                  console_limit: int = 0, strict: bool = False) -> Targets:
    """Event table, quarantine and (optionally) console sinks for one kind under ``run_dir``."""
    k = BY_NAME[kind]
    log = BatchTable(spark, f"{run_dir}/console_{k.name}", LINE_SCHEMA, "console") if console_log else None
    return Targets(table=EventTable(spark, f"{run_dir}/tables/{k.table}", kind),
                   quarantine=quarantine_table(spark, f"{run_dir}/quarantine/{k.name}"),
                   console=ConsoleSink(console_limit, log) if (console_log or console_limit) else None,
                   strict=strict, seen=SeenOffsets(spark, f"{run_dir}/seen/{k.name}"))


def run_kinds(spark: SparkSession, log_path: str, run_dir: str, kinds=KINDS, encoding: str = "avro",
              positions: dict | None = None, targets: dict | None = None) -> dict:
    """Run one flow per kind over ``log_path`` until caught up; returns the targets."""
    targets = targets or {k.name: event_targets(spark, run_dir, k.name) for k in kinds}
    queries = []
    for k in kinds:
        topic = k.topic if encoding == "avro" else k.json_topic
        src = log_source(spark, log_path, topic, (positions or {}).get(k.name))
        queries.append(start_flow(src, k.name, targets[k.name], f"{run_dir}/checkpoints/{k.name}",
                                  f"ingest-{k.name}", encoding, available_now=True))
    run_flows(spark, queries)
    return targets


def union_rows(tables: dict) -> DataFrame:
    """Rows of both event tables in one frame, tagged with their table name."""
    parts = []
    for k in KINDS:
        if k.name not in tables:
            continue
        rows = tables[k.name].table.read()
        parts.append(rows.select(
            F.lit(k.table).alias("table_name"), "idx", "session_id", "timestamp", "item_id",
            (F.col("category") if "category" in rows.columns else F.lit(None).cast("string")).alias("category"),
            (F.col("price") if "price" in rows.columns else F.lit(None).cast("int")).alias("price"),
            (F.col("quantity") if "quantity" in rows.columns else F.lit(None).cast("int")).alias("quantity")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ------------------------------------------------------------------ jobs

def ingest_buy_topic_job(spark: SparkSession, base: str) -> DataFrame:
    t = run_kinds(spark, table_path(base, LOG), new_run_dir(spark, "ingest-buy"), [BUY])
    return t["buy"].table.table_rows()


def ingest_click_topic_job(spark: SparkSession, base: str) -> DataFrame:
    t = run_kinds(spark, table_path(base, LOG), new_run_dir(spark, "ingest-click"), [CLICK])
    return t["click"].table.table_rows()


def ingest_both_topics_job(spark: SparkSession, base: str) -> DataFrame:
    t = run_kinds(spark, table_path(base, LOG), new_run_dir(spark, "ingest-both"))
    return union_rows(t)


def ingest_all_topics_job(spark: SparkSession, base: str) -> DataFrame:
    """Four flows, Avro and JSON topics of both kinds, into the two shared tables."""
    run_dir = new_run_dir(spark, "ingest-all")
    targets = {k.name: event_targets(spark, run_dir, k.name) for k in KINDS}
    for t in targets.values():
        t.ensure()
    queries = []
    for encoding, log in (("avro", LOG), ("json", JSON_LOG)):
        for k in KINDS:
            src = log_source(spark, table_path(base, log), k.topic if encoding == "avro" else k.json_topic)
            queries.append(start_flow(src, k.name, targets[k.name], f"{run_dir}/checkpoints/{encoding}-{k.name}",
                                      f"ingest-{encoding}-{k.name}", encoding, available_now=True))
    run_flows(spark, queries)
    return union_rows(targets)


def resume_positions(commits: DataFrame) -> dict:
    """Per kind: (partition, start) of its ingest group's latest commits."""
    return {k.name: delivery.committed_positions(commits, k.group, k.topic) for k in KINDS}


def resume_ingest_after_stop_job(spark: SparkSession, base: str) -> DataFrame:
    positions = resume_positions(read_table(spark, base, "consumer_offsets"))
    t = run_kinds(spark, table_path(base, LOG), new_run_dir(spark, "resume"), positions=positions)
    return union_rows(t)


def append_after_stored(spark: SparkSession, base: str, kind: str) -> DataFrame:
    """Run one kind's flow into a table that continues the stored rows left by earlier runs."""
    k = BY_NAME[kind]
    run_dir = new_run_dir(spark, f"append-{kind}")
    targets = event_targets(spark, run_dir, kind)
    stored = "stored_buy_rows" if kind == "buy" else "stored_click_rows"
    targets.table.adopt(table_path(base, stored))
    run_kinds(spark, table_path(base, LOG), run_dir, [k], targets={kind: targets})
    return targets.table.table_rows()


def append_buys_after_stored_job(spark: SparkSession, base: str) -> DataFrame:
    return append_after_stored(spark, base, "buy")


def append_clicks_after_stored_job(spark: SparkSession, base: str) -> DataFrame:
    return append_after_stored(spark, base, "click")


def ingest_json_buy_topic_job(spark: SparkSession, base: str) -> DataFrame:
    t = run_kinds(spark, table_path(base, JSON_LOG), new_run_dir(spark, "json-buy"), [BUY], encoding="json")
    return t["buy"].table.table_rows()


def ingest_json_click_topic_job(spark: SparkSession, base: str) -> DataFrame:
    t = run_kinds(spark, table_path(base, JSON_LOG), new_run_dir(spark, "json-click"), [CLICK], encoding="json")
    return t["click"].table.table_rows()


def stream_fan_out_job(spark: SparkSession, base: str) -> DataFrame:
    """Both flows with the console and the table sinks fed from one decode per batch;
    returns (sink, topic, partition, offset) of everything each sink received."""
    run_dir = new_run_dir(spark, "fan-out")
    targets = {k.name: event_targets(spark, run_dir, k.name, console_log=True) for k in KINDS}
    run_kinds(spark, table_path(base, LOG), run_dir, targets=targets)
    parts = []
    for k in KINDS:
        t = targets[k.name]
        parts.append(t.console.log.read().select(F.lit("console").alias("sink"), "topic", "partition", "offset"))
        parts.append(t.table.read().select(F.lit("table").alias("sink"), F.col("src_topic").alias("topic"),
                                           F.col("src_partition").alias("partition"),
                                           F.col("src_offset").alias("offset")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def lateness(rows: DataFrame) -> DataFrame:
    """Broker time minus event time in whole seconds (null without a readable time)."""
    t = eventtime.event_time(F.col("timestamp"))
    return rows.select(F.col("src_topic").alias("topic"), F.col("src_partition").alias("partition"),
                       F.col("src_offset").alias("offset"),
                       eventtime.whole_seconds_between(F.col("src_broker_time"), t).alias("lateness_seconds"))


def stream_no_watermark_job(spark: SparkSession, base: str) -> DataFrame:
    t = run_kinds(spark, table_path(base, LOG), new_run_dir(spark, "no-watermark"))
    return lateness(t["buy"].table.read()).unionByName(lateness(t["click"].table.read()))


# ------------------------------------------------------------------ raw sources

RAW_COLUMNS = ("partition", "offset", "value")


def source_stream_job(spark: SparkSession, base: str, kind: str) -> DataFrame:
    """Read one topic as a stream of raw values under the flow's consumer group and
    keep what was read, one row per (partition, offset), in a table."""
    from pyspark.sql import types as T
    k = BY_NAME[kind]
    run_dir = new_run_dir(spark, f"source-{kind}")
    schema = T.StructType([T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType()),
                           T.StructField("value", T.BinaryType())])
    table = BatchTable(spark, f"{run_dir}/raw_{k.name}", schema, f"raw_{k.name}")
    table.ensure()
    src = log_source(spark, table_path(base, LOG), k.topic)

    def per_batch(df: DataFrame, batch_id: int) -> None:
        table.commit(topics.distinct_messages(df).select(*RAW_COLUMNS), f"{k.group}-{batch_id:012d}")

    q = (src.writeStream.queryName(f"source-{k.name}").foreachBatch(per_batch)
         .option("checkpointLocation", f"{run_dir}/checkpoints/{k.group}").trigger(availableNow=True).start())
    run_flows(spark, [q])
    return table.read().dropDuplicates(["partition", "offset"])


def source_buy_stream_job(spark: SparkSession, base: str) -> DataFrame:
    return source_stream_job(spark, base, "buy")


def source_click_stream_job(spark: SparkSession, base: str) -> DataFrame:
    return source_stream_job(spark, base, "click")


# ------------------------------------------------------------------ extra sinks

def _with_extra(spark: SparkSession, run_dir: str, make) -> tuple[dict, object]:
    sink = make(spark, f"{run_dir}/out")
    targets = {k.name: event_targets(spark, run_dir, k.name) for k in KINDS}
    for t in targets.values():
        t.extra.append(sink)
    return targets, sink


def upsert_events_by_offset_job(spark: SparkSession, base: str) -> DataFrame:
    from ..sinks.archive import EventStore
    run_dir = new_run_dir(spark, "upsert")
    targets, store = _with_extra(spark, run_dir, EventStore)
    run_kinds(spark, table_path(base, LOG), run_dir, targets=targets)
    return store.read()


def archive_decoded_events_by_day_job(spark: SparkSession, base: str) -> DataFrame:
    from ..sinks.archive import ArchiveSink
    run_dir = new_run_dir(spark, "archive")
    targets, archive = _with_extra(spark, run_dir, ArchiveSink)
    run_kinds(spark, table_path(base, LOG), run_dir, targets=targets)
    return archive.read().select("topic", "event_date", "partition", "offset", "session_id", "timestamp",
                                 "item_id", "category", "price", "quantity")


def hourly_event_counts_stream_job(spark: SparkSession, base: str) -> DataFrame:
    from ..sinks.archive import HourlyPartials
    run_dir = new_run_dir(spark, "hourly")
    targets, partials = _with_extra(spark, run_dir, HourlyPartials)
    run_kinds(spark, table_path(base, LOG), run_dir, targets=targets)
    return partials.totals()


def live_visits_job(spark: SparkSession, base: str) -> DataFrame:
    """Both flows with their visits followed live; returns every visit after the last event."""
    from ..sinks.visits import VisitStore
    run_dir = new_run_dir(spark, "visits")
    targets, store = _with_extra(spark, run_dir, VisitStore)
    run_kinds(spark, table_path(base, LOG), run_dir, targets=targets)
    return store.read()


# ------------------------------------------------------------------ JDBC tables

def _local_folder(path: str) -> str:
    if path.startswith("file:"):
        path = path[len("file:"):]
        while path.startswith("//"):
            path = path[1:]
        return path
    if "://" in path:
        raise ValueError("an embedded database needs a local folder; pass a JDBC URL of a database server")
    return path


def jdbc_targets(spark: SparkSession, run_dir: str, url: str, kind: str, **options) -> Targets:
    """Database table and quarantine sinks for one kind."""
    from ..sinks.jdbc import JdbcEventSink
    return Targets(jdbc=JdbcEventSink(spark, url, kind, **options),
                   quarantine=quarantine_table(spark, f"{run_dir}/quarantine/{kind}"),
                   seen=SeenOffsets(spark, f"{run_dir}/seen/{kind}"))


def run_jdbc(spark: SparkSession, base: str, name: str, kinds=KINDS) -> dict:
    """Both (or some) flows into an embedded Derby database under the run folder."""
    from ..sinks.jdbc import DERBY_DRIVER, embedded_derby_url
    run_dir = new_run_dir(spark, name)
    url = embedded_derby_url(_local_folder(run_dir) + "/db")
    targets = {k.name: jdbc_targets(spark, run_dir, url, k.name, driver=DERBY_DRIVER) for k in kinds}
    run_kinds(spark, table_path(base, LOG), run_dir, kinds, targets=targets)
    return targets


def sink_jdbc_buy_job(spark: SparkSession, base: str) -> DataFrame:
    return run_jdbc(spark, base, "jdbc-buy", [BUY])["buy"].jdbc.read()


def sink_jdbc_click_job(spark: SparkSession, base: str) -> DataFrame:
    return run_jdbc(spark, base, "jdbc-click", [CLICK])["click"].jdbc.read()


def sink_batched_retry_job(spark: SparkSession, base: str) -> DataFrame:
    """Both flows into database tables under the flush policy (1000-row JDBC
    batches, a flush every 200 ms while running, up to 5 retries per flush);
    returns the ledger of committed flushes: rows added and attempts used."""
    targets = run_jdbc(spark, base, "jdbc-both")
    ledger = targets["buy"].jdbc.ledger()
    return ledger.select(F.col("table_name"), F.col("batch_key"), F.col("rows_added"), F.col("attempts"))
