"""The ingest flows: topic messages in, event table rows out.

Each flow reads one topic as a stream and handles every micro-batch in one
``foreachBatch`` call:

1. one row per message (a segment listed twice counts once, also when it comes again in a later batch);
2. decode with the topic's schema (Avro, or the JSON rules for JSON topics);
3. keep events with a session id, print them to the console as decoded;
4. turn exactly ``''`` into null and apply the 255-character rule;
5. set aside bad messages (undecodable, or text that does not fit) in a
   quarantine table with the reason, or fail the batch in strict mode;
6. append the kept rows to the event table (and/or a JDBC table).

The batch is decoded once and persisted for all sinks. Every sink commits the
batch under a key made of the flow name, a token of its checkpoint and the batch
id, so a batch that is retried or replayed after a restart adds nothing twice.
The checkpoint records the read positions; a restart resumes from them.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions import jsonrules
from ..operators import decoding
from ..operators.offsets import SeenOffsets
from ..plans import jsonevents
from ..schemas import BY_NAME
from ..sinks.console import ConsoleSink
from ..sinks.tables import BatchTable, EventTable
from ..sources import topics

KEEP = ("topic", "partition", "offset", "broker_time")
TOO_LONG = "too_long"
BAD_JSON = "bad_json"

# Flush interval of the table sinks.
FLUSH_INTERVAL = "200 milliseconds"


class BadMessageError(RuntimeError):
    """Raised in strict mode for the first message that cannot be stored."""


@dataclass
class Targets:
    """Where one flow's batches go."""
    table: EventTable | None = None
    jdbc: object | None = None            # a sinks.jdbc.JdbcEventSink
    quarantine: BatchTable | None = None
    console: ConsoleSink | None = None
    strict: bool = False
    extra: list = field(default_factory=list)   # sinks with write(rows, key) and ensure()
    seen: SeenOffsets | None = None       # offsets of earlier batches, to leave out what a log lists again

    def ensure(self) -> None:
        """Create the tables before any event is read, even if none arrives."""
        if self.table is not None:
            self.table.ensure()
        if self.quarantine is not None:
            self.quarantine.ensure()
        if self.console is not None and self.console.log is not None:
            self.console.log.ensure()
        if self.jdbc is not None:
            self.jdbc.ensure()
        if self.seen is not None:
            self.seen.ensure()
        for sink in self.extra:
            sink.ensure()


def decode_batch(messages: DataFrame, kind: str, encoding: str = "avro", dedupe: bool = True) -> DataFrame:
    """Decoded messages of one kind with ``error`` (null when fine) and wire fields.

    With ``dedupe`` a message listed twice (a replayed log segment) counts once;
    a Kafka source never delivers one offset twice to a checkpointed query, so
    flows reading Kafka skip that shuffle. JSON messages holding the text
    ``null`` are dropped here: no row, no error.
    """
    msgs = messages.select("topic", "partition", "offset", "value", "broker_time")
    if dedupe:
        msgs = topics.distinct_messages(msgs)
    if encoding == "avro":
        out = decoding.decode_messages(msgs, kind)
        return out.withColumnRenamed("decode_error", "error")
    dec = jsonevents.decode_json(msgs, keep=("topic", "partition", "offset", "value", "broker_time"))
    dec = dec.withColumn("kind", F.lit(kind)).where(F.col("status") != jsonrules.NULL_LITERAL)
    return dec.withColumn("error", F.when(F.col("status") == jsonrules.BAD, F.lit(BAD_JSON))).drop("status")


def split_batch(decoded: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(kept events as decoded, rows to store, bad messages).

    Kept events pass the session filter and the width rule: exactly the messages
    that reach the table, as the console prints them before ``''`` becomes null.
    """
    ok = decoded.where(F.col("error").isNull())
    kept = ok.where(decoding.is_kept(ok))
    rows = decoding.stored_rows(ok, keep=(*KEEP, "value"))
    good = rows.where(~F.col(TOO_LONG)).drop(TOO_LONG, "value")
    too_long = rows.where(F.col(TOO_LONG)).select("topic", "partition", "offset",
                                                  F.lit(TOO_LONG).alias("reason"), "value")
    failed = decoded.where(F.col("error").isNotNull()).select(
        "topic", "partition", "offset", F.col("error").alias("reason"), "value")
    return kept, good, failed.unionByName(too_long)


def table_frame(rows: DataFrame, kind: str) -> DataFrame:
    """Stored rows in a kind's table layout plus lineage columns (no idx yet)."""
    k = BY_NAME[kind]
    return rows.select(*[c for c, _ in k.columns],
                       F.col("topic").alias("src_topic"), F.col("partition").alias("src_partition"),
                       F.col("offset").alias("src_offset"), F.col("broker_time").alias("src_broker_time"))


def ingest_batch(batch: DataFrame, key: str, kind: str, targets: Targets, encoding: str = "avro",
                 dedupe: bool = True) -> None:
    """Handle one micro-batch of raw messages of ``kind``'s topic."""
    fresh = targets.seen.unseen(batch) if targets.seen is not None else batch
    decoded = decode_batch(fresh, kind, encoding, dedupe).persist()
    try:
        kept, good, bad = split_batch(decoded)
        if targets.strict:
            first = bad.select("topic", "partition", "offset", "reason").limit(1).collect()
            if first:
                r = first[0]
                raise BadMessageError(f"{r.topic}/{r.partition}@{r.offset}: {r.reason}")
        if targets.console is not None:
            targets.console.write(kept, key)
        frame = table_frame(good, kind)
        if targets.table is not None:
            # its counting pass reads every partition once and fills the cache
            targets.table.append(frame, key)
        if targets.quarantine is not None:
            targets.quarantine.commit(bad, key)
        if targets.jdbc is not None:
            targets.jdbc.append(frame.select(*[c for c, _ in BY_NAME[kind].columns]), key)
        for sink in targets.extra:
            sink.write(good, key)
        if targets.seen is not None:
            targets.seen.add(decoded, key)
    finally:
        decoded.unpersist()


def flow_token(checkpoint: str) -> str:
    """A short, stable token for a checkpoint location."""
    return hashlib.sha1(checkpoint.encode("utf-8")).hexdigest()[:10]


def start_flow(source: DataFrame, kind: str, targets: Targets, checkpoint: str, name: str,
               encoding: str = "avro", available_now: bool = False,
               interval: str = FLUSH_INTERVAL, dedupe: bool = True) -> StreamingQuery:
    """Start one ingest flow over a stream of raw messages of ``kind``'s topic.

    Tables are created first. ``available_now`` processes what is there and
    stops; otherwise the flow flushes every ``interval`` until stopped.
    """
    targets.ensure()
    token = flow_token(checkpoint)

    def per_batch(df: DataFrame, batch_id: int) -> None:
        ingest_batch(df, f"{name}-{token}-{batch_id:012d}", kind, targets, encoding, dedupe)

    writer = (source.writeStream.queryName(f"{name}-{token}").foreachBatch(per_batch)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def run_flows(spark: SparkSession, queries: list[StreamingQuery]) -> None:
    """Wait for the flows; when one stops with an error, stop the others and raise."""
    try:
        pending = list(queries)
        while pending:
            spark.streams.awaitAnyTermination()
            spark.streams.resetTerminated()
            for q in list(pending):
                if not q.isActive:
                    pending.remove(q)
                    if q.exception() is not None:
                        raise q.exception()
    finally:
        for q in queries:
            if q.isActive:
                q.stop()
