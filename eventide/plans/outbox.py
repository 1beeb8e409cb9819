"""Typed events waiting in the outbox: the cleaning steps, row numbering, encoding
and publishing to the topics.

The outbox holds both kinds in one table: ``topic`` names the target topic,
buys have a null ``category`` and clicks null ``price`` and ``quantity``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import avro
from ..operators import cleaning, rowid
from ..schemas import BUY, CLICK, KINDS, MESSAGE_SCHEMA
from ..session import materialize, new_run_dir, read_table
from ..sinks import fs
from . import messages as M

OUTBOX = "outbox_events"
TEXT = ("event", "sessionId", "timestamp", "itemId", "category")


def _outbox(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, OUTBOX)


def filter_valid_session_job(spark: SparkSession, base: str) -> DataFrame:
    return cleaning.filter_valid_session(_outbox(spark, base))


FILTER_VALID_SESSION_SQL = """
SELECT * FROM outbox_events WHERE "sessionId" IS NOT NULL AND "sessionId" <> ''
"""


def blank_to_null_job(spark: SparkSession, base: str) -> DataFrame:
    return cleaning.blank_to_null(_outbox(spark, base), TEXT)


BLANK_TO_NULL_SQL = """
SELECT event_id, topic, nullif(event, '') AS event, nullif("sessionId", '') AS "sessionId",
       nullif("timestamp", '') AS "timestamp", nullif("itemId", '') AS "itemId",
       nullif(category, '') AS category, price, quantity, created_at
FROM outbox_events
"""


def default_missing_ints_job(spark: SparkSession, base: str) -> DataFrame:
    buys = _outbox(spark, base).where(F.col("topic") == BUY.topic)
    return cleaning.default_missing_ints(buys).select("event_id", "price", "quantity")


DEFAULT_MISSING_INTS_SQL = """
SELECT event_id, coalesce(price, 0) AS price, coalesce(quantity, 0) AS quantity
FROM outbox_events WHERE topic = 'buy_events'
"""


def project_buy_rows_job(spark: SparkSession, base: str) -> DataFrame:
    buys = _outbox(spark, base).where(F.col("topic") == BUY.topic)
    return cleaning.project_rows(buys, "buy", keep=["event_id"])


PROJECT_BUY_ROWS_SQL = """
SELECT event_id, "sessionId" AS session_id, "timestamp", "itemId" AS item_id, price, quantity
FROM outbox_events WHERE topic = 'buy_events'
"""


def project_click_rows_job(spark: SparkSession, base: str) -> DataFrame:
    clicks = _outbox(spark, base).where(F.col("topic") == CLICK.topic)
    return cleaning.project_rows(clicks, "click", keep=["event_id"])


PROJECT_CLICK_ROWS_SQL = """
SELECT event_id, "sessionId" AS session_id, "timestamp", "itemId" AS item_id, category
FROM outbox_events WHERE topic = 'click_events'
"""


def enforce_column_width_job(spark: SparkSession, base: str) -> DataFrame:
    cols = ["sessionId", "timestamp", "itemId", "category"]
    out = cleaning.enforce_column_width(_outbox(spark, base).select("event_id", *cols), cols)
    return out.select("event_id", *cols, "too_long")


def _width_sql(c: str) -> str:
    return (f"CASE WHEN length({c}) > 255 AND length(rtrim({c}, ' ')) <= 255 "
            f"THEN substr({c}, 1, 255) ELSE {c} END AS {c}")


ENFORCE_COLUMN_WIDTH_SQL = f"""
SELECT event_id, {_width_sql('"sessionId"')}, {_width_sql('"timestamp"')}, {_width_sql('"itemId"')},
       {_width_sql('category')},
       coalesce(length(rtrim("sessionId", ' ')) > 255, false) OR coalesce(length(rtrim("timestamp", ' ')) > 255, false)
       OR coalesce(length(rtrim("itemId", ' ')) > 255, false) OR coalesce(length(rtrim(category, ' ')) > 255, false)
       AS too_long
FROM outbox_events
"""


def assign_row_ids(rows: DataFrame, order=("created_at", "event_id"), start: int = 1) -> DataFrame:
    """Number rows in arrival order ``start, start + 1, ...``; append after an
    existing table by passing its largest id + 1 as ``start``."""
    return rowid.with_dense_index(rows, list(order), "idx", start)


def assign_row_id_job(spark: SparkSession, base: str) -> DataFrame:
    return assign_row_ids(_outbox(spark, base).select("event_id", "created_at")) \
        .select("idx", "event_id", "created_at")


ASSIGN_ROW_ID_SQL = """
SELECT row_number() OVER (ORDER BY created_at, event_id)::BIGINT AS idx, event_id, created_at
FROM outbox_events
"""


# ------------------------------------------------------------------ encoding and publishing

def encode_events(outbox: DataFrame, subjects: DataFrame) -> DataFrame:
    """One framed Avro message per distinct event_id, for its topic.

    The header carries the registry id of subject ``<topic>-value``. Encoding is
    plain Spark SQL; nothing leaves the JVM.
    """
    events = outbox.where(F.col("topic").isin([k.topic for k in KINDS])).dropDuplicates(["event_id"])
    own = M.own_schema_ids(subjects)
    staged = events.join(own, "topic", "left")
    kind = None
    for k in KINDS:
        cond = F.col("topic") == k.topic
        kind = F.when(cond, F.lit(k.name)) if kind is None else kind.when(cond, F.lit(k.name))
    return avro.encode_frame(staged, kind, F.col("own_id")).select("event_id", "topic", "value")


def encode_event_messages_job(spark: SparkSession, base: str) -> DataFrame:
    return encode_events(_outbox(spark, base), read_table(spark, base, "schema_subjects"))


def _varint_sql(z: str) -> str:
    """DuckDB: Avro varint bytes of a non-negative BIGINT expression."""
    parts = []
    for k in range(5):
        parts.append(f"lpad(to_hex(((({z}) >> {7 * k}) & 127) | (CASE WHEN {k} < nb - 1 THEN 128 ELSE 0 END)), 2, '0')")
    return parts


def _union_sql(c: str) -> str:
    z = f"(octet_length(encode({c})) * 2)"
    nb = f"(1 + ({z} >= 128)::INT + ({z} >= 16384)::INT + ({z} >= 2097152)::INT + ({z} >= 268435456)::INT)"
    hx = " || ".join(p.replace("nb", nb) for p in _varint_sql(z))
    return (f"CASE WHEN {c} IS NULL THEN '00' ELSE '02' || substr({hx}, 1, 2 * {nb}) || hex(encode({c})) END")


def _int_sql(c: str) -> str:
    v = f"CAST(coalesce({c}, 0) AS BIGINT)"
    z = f"(CASE WHEN {v} >= 0 THEN 2 * {v} ELSE -2 * {v} - 1 END)"
    nb = f"(1 + ({z} >= 128)::INT + ({z} >= 16384)::INT + ({z} >= 2097152)::INT + ({z} >= 268435456)::INT)"
    hx = " || ".join(p.replace("nb", nb) for p in _varint_sql(z))
    return f"substr({hx}, 1, 2 * {nb})"


ENCODE_EVENT_MESSAGES_SQL = f"""
WITH ev AS (SELECT DISTINCT ON (event_id) * FROM outbox_events
            WHERE topic IN ('buy_events', 'click_events') ORDER BY event_id),
own AS (SELECT regexp_replace(subject, '-value$', '') AS topic, arg_max(schema_id, version) AS own_id
        FROM schema_subjects WHERE subject LIKE '%-value' GROUP BY subject)
SELECT event_id, ev.topic, unhex(
  '00' || lpad(to_hex(own_id), 8, '0') ||
  CASE WHEN ev.topic = 'buy_events' THEN
    {_union_sql('event')} || {_union_sql('"sessionId"')} || {_union_sql('"timestamp"')} || {_union_sql('"itemId"')}
    || {_int_sql('price')} || {_int_sql('quantity')}
  ELSE
    {_union_sql('event')} || {_union_sql('"sessionId"')} || {_union_sql('"timestamp"')} || {_union_sql('category')}
    || {_union_sql('"itemId"')}
  END) AS value
FROM ev LEFT JOIN own ON ev.topic = own.topic
"""


def log_ends(log: DataFrame) -> DataFrame:
    """The offset that each topic partition of a log would give its next message: topic, partition, next."""
    return log.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("next"))


def assign_log_positions(encoded: DataFrame, partitions: int = 6, ends: DataFrame | None = None) -> DataFrame:
    """Give each encoded message a partition and an offset, dense within it, as a
    broker appending the messages would. Messages without a key are spread by a
    hash of their id, over the topic's partitions in ``ends`` (see :func:`log_ends`), where its
    offsets go on, or over ``partitions`` new ones."""
    place = F.xxhash64("event_id")
    if ends is None:
        staged = encoded.withColumn("partition", F.pmod(place, F.lit(partitions)).cast("int"))
    else:
        # both small frames have a row per topic or topic partition
        known = ends.groupBy("topic").agg(F.array_sort(F.collect_list("partition")).alias("known"))
        staged = (encoded.join(F.broadcast(known), "topic", "left")
                  .withColumn("partition", F.coalesce(F.get("known", F.pmod(place, F.size("known"))), F.pmod(place, F.lit(partitions))).cast("int")).drop("known"))
    numbered = rowid.with_dense_index(staged, ["topic", "partition", "event_id"], "__n", 0)
    first = numbered.groupBy("topic", "partition").agg(F.min("__n").alias("__first"))
    if ends is not None:
        first = first.join(ends, ["topic", "partition"], "left").withColumn("__first", F.col("__first") - F.coalesce("next", F.lit(0))).drop("next")
    # one row per topic partition
    return (numbered.join(F.broadcast(first), ["topic", "partition"])
            .withColumn("offset", F.col("__n") - F.col("__first")).drop("__n", "__first"))


def as_log(placed: DataFrame) -> DataFrame:
    """Messages with their positions as rows of a topic log."""
    return placed.select(F.lit(None).cast("binary").alias("key"), "value", "topic", "partition", "offset",
                         F.current_timestamp().alias("timestamp"), F.lit(0).alias("timestampType"))


def publish_to_filled_topics(encoded: DataFrame, log_path: str, sends: str, send: str) -> DataFrame:
    """Append encoded messages to the topic log at ``log_path`` once, and return them with their positions.

    ``send`` names this send. Its messages' positions, which continue those in the log, are stored under
    ``sends`` before any message is written. A retry with the same name finds them there and adds only what
    is missing from the log; a new name sends all messages again. One send runs at a time.
    """
    spark = encoded.sparkSession
    plan = f"{sends}/{send}"
    log = spark.read.schema(MESSAGE_SCHEMA).parquet(log_path)
    if not fs.exists(spark, f"{plan}.ready"):
        encoded = materialize(encoded.select("event_id", "topic", "value"), "encoded")
        refuse_unencoded(encoded)
        attempt = f"{plan}-{uuid.uuid4().hex[:12]}"
        assign_log_positions(encoded, ends=log_ends(log)).select("event_id", "topic", "partition", "offset", "value").write.parquet(attempt)
        fs.write_text(spark, f"{plan}.ready", attempt)
    placed = spark.read.parquet(spark.read.text(f"{plan}.ready").first()[0])
    # only the part of the log behind the first planned offset can hold messages of this send
    first = placed.groupBy("topic", "partition").agg(F.min("offset").alias("first"))
    there = log.join(F.broadcast(first), ["topic", "partition"]).where("offset >= first").select("topic", "partition", "offset")
    as_log(placed.join(there, ["topic", "partition", "offset"], "left_anti")).write.mode("append").parquet(log_path)
    return placed


def publish_to_folder(encoded: DataFrame, path: str, partitions: int = 6) -> DataFrame:
    """Publish encoded messages to a Parquet topic log at ``path``, one folder per
    topic, and return the delivery report (topic, partition, offset per message).

    A failed write fails the job: no message is dropped silently.
    """
    placed = assign_log_positions(encoded, partitions)
    as_log(placed).write.mode("append").partitionBy("topic").parquet(path)
    return placed.select("event_id", "topic", "partition", "offset")


def refuse_unencoded(encoded: DataFrame) -> None:
    """Fail if a message has no value, because its topic has no registered schema."""
    if not encoded.where(F.col("value").isNull()).isEmpty():
        raise ValueError("no schema is registered for the topic of some events")


def publish_with_reports(encoded: DataFrame, log_path: str, report_path: str) -> DataFrame:
    """Publish encoded messages to the log at ``log_path`` and store the delivery reports.

    The reports (event_id, topic, partition, offset, error) are a Parquet table at
    ``report_path``. An event whose topic has no registered schema cannot be sent: its
    report holds the error, nothing is published, and the job fails.
    """
    encoded = materialize(encoded.select("event_id", "topic", "value"), "encoded")
    refused = encoded.where(F.col("value").isNull()).select(
        "event_id", "topic", F.lit(None).cast("int").alias("partition"), F.lit(None).cast("long").alias("offset"),
        F.lit("no schema is registered for the topic").alias("error"))
    if not refused.isEmpty():
        refused.write.mode("append").parquet(report_path)
        raise ValueError(f"events were refused; their reports are in {report_path}")
    sent = publish_to_folder(encoded, log_path)
    sent.withColumn("error", F.lit(None).cast("string")).write.mode("append").parquet(report_path)
    return encoded.sparkSession.read.parquet(report_path)


def publish_to_kafka(encoded: DataFrame, servers: str, linger_ms: int = 100, batch_size: int = 16384,
                     **options: str) -> None:
    """Publish each message to its topic on Kafka, without a key.

    The producer lingers ``linger_ms`` to fill batches of ``batch_size`` bytes. Spark's
    Kafka writer fails the job when a send fails, so no event is dropped silently.
    Needs the ``spark-sql-kafka`` package on the cluster.
    """
    writer = (encoded.select("topic", "value").write.format("kafka")
              .option("kafka.bootstrap.servers", servers)
              .option("kafka.linger.ms", str(linger_ms))
              .option("kafka.batch.size", str(batch_size))
              .option("kafka.acks", "all"))
    for k, v in options.items():
        writer = writer.option(k, v)
    writer.save()


def publish_outbox_events_job(spark: SparkSession, base: str) -> DataFrame:
    path, _ = _publish_outbox(spark, base)
    return spark.read.parquet(path).select("topic", "key", "value")


def _publish_outbox(spark: SparkSession, base: str) -> tuple[str, DataFrame]:
    """Publish the outbox into a new log; its path and the delivery reports."""
    encoded = encode_events(_outbox(spark, base), read_table(spark, base, "schema_subjects"))
    run_dir = new_run_dir(spark, "publish")
    return f"{run_dir}/topics", publish_with_reports(encoded, f"{run_dir}/topics", f"{run_dir}/reports")


def publish_with_delivery_reports_job(spark: SparkSession, base: str) -> DataFrame:
    """Where each outbox event arrived, with the message found there."""
    path, reports = _publish_outbox(spark, base)
    log = spark.read.parquet(path).select("topic", "partition", "offset", "value")
    return (reports.where("error is null").join(log, ["topic", "partition", "offset"], "left")
            .select("event_id", "topic", "partition", "offset", "value"))


PUBLISH_OUTBOX_EVENTS_SQL = ("SELECT topic, NULL::BLOB AS key, value FROM ("
                             + ENCODE_EVENT_MESSAGES_SQL.strip() + ")")
