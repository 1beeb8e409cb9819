"""Queries over the Avro topic log: decoding jobs, quarantine and message profiles.

A message is one (topic, partition, offset): a replayed segment that lists messages
twice does not count them twice. The profiles first reduce each message to the few
values they count and remove the repeats then, so that message bytes are not shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import bytes as B
from ..functions import eventtime, text
from ..operators import decoding
from ..schemas import BUY, CLICK, KINDS
from ..session import new_run_dir, read_table, table_path
from ..sources import topics

LOG = "topic_messages"
AVRO_TOPICS = [k.topic for k in KINDS]


def _log(spark: SparkSession, base: str, topic_names=None, columns=("topic", "partition", "offset", "value")):
    msgs = topics.read_log(spark, table_path(base, LOG), topic_names, columns)
    return topics.distinct_messages(msgs)


# ------------------------------------------------------------------ decoding jobs

def decode_topic(messages: DataFrame, kind: str) -> DataFrame:
    """Every decodable message of one kind's topic, fields exactly as decoded."""
    k = BUY if kind == "buy" else CLICK
    events = decoding.decoded_events(messages.where(F.col("topic") == k.topic), kind)
    return events.select("partition", "offset", *k.wire_names)


def decode_buy_messages_job(spark: SparkSession, base: str) -> DataFrame:
    return decode_topic(_log(spark, base, [BUY.topic]), "buy")


def decode_click_messages_job(spark: SparkSession, base: str) -> DataFrame:
    return decode_topic(_log(spark, base, [CLICK.topic]), "click")


def quarantine_malformed(messages: DataFrame) -> DataFrame:
    """Messages that cannot be decoded with their topic's schema, with reason and bytes.

    ``null_value`` for a null value, ``too_short`` for 5 bytes or fewer,
    ``undecodable`` for a record cut short or a bad union index.
    """
    decoded = decoding.decode_messages(messages.select("topic", "partition", "offset", "value"))
    return decoding.malformed_messages(decoded).select("topic", "partition", "offset", "reason", "value")


def write_quarantine(bad: DataFrame, path: str) -> None:
    """Append quarantined messages, bytes included, to the Parquet table at ``path``."""
    bad.write.mode("append").parquet(path)


def quarantine_malformed_messages_job(spark: SparkSession, base: str) -> DataFrame:
    bad = quarantine_malformed(_log(spark, base, AVRO_TOPICS))
    path = new_run_dir(spark, "quarantine") + "/quarantine"
    write_quarantine(bad, path)
    return spark.read.parquet(path).select("topic", "partition", "offset", "reason")


# ------------------------------------------------------------------ profiles

def _listed(spark: SparkSession, base: str, topic_names=None, extra=()) -> DataFrame:
    """The log as listed: messages of a replayed segment come twice."""
    return topics.read_log(spark, table_path(base, LOG), topic_names, ("topic", "partition", "offset", "value", *extra))


def _decoded_both(spark: SparkSession, base: str, extra=()) -> DataFrame:
    return decoding.decoded_events(_listed(spark, base, AVRO_TOPICS, extra))


def once_per_message(rows: DataFrame, *values: Column | str) -> DataFrame:
    """``values`` of each message, once however often the log lists it."""
    return rows.select(*topics.MESSAGE_KEY, *values).distinct()


def text_field_quality(events: DataFrame) -> DataFrame:
    """Counts per (topic, field, form) of the decoded text fields."""
    fields = ["event", "sessionId", "timestamp", "itemId", "category"]
    forms = once_per_message(events, "kind", *[text.text_form(F.col(f)).alias(f) for f in fields])
    long = forms.select("topic", "kind", F.explode(F.array(*[
        F.struct(F.lit(f).alias("field"), F.col(f).alias("form")) for f in fields])).alias("x"))
    long = long.where((F.col("x.field") != "category") | (F.col("kind") == "click"))
    return (long.groupBy("topic", "x.field", "x.form")
            .agg(F.count(F.lit(1)).alias("messages")))


def text_field_quality_profile_job(spark: SparkSession, base: str) -> DataFrame:
    return text_field_quality(_decoded_both(spark, base))


def event_field_counts(events: DataFrame) -> DataFrame:
    """Decoded messages per topic and exact ``event`` value (null is its own group)."""
    return once_per_message(events, "event").groupBy("topic", "event").agg(F.count(F.lit(1)).alias("messages"))


def event_field_by_topic_job(spark: SparkSession, base: str) -> DataFrame:
    return event_field_counts(_decoded_both(spark, base))


def event_time_quality(events: DataFrame) -> DataFrame:
    """Decoded messages per topic and form of their timestamp text."""
    return (once_per_message(events, eventtime.timestamp_form(F.col("timestamp")).alias("form")).groupBy("topic", "form")
            .agg(F.count(F.lit(1)).alias("messages")))


def event_time_parse_quality_job(spark: SparkSession, base: str) -> DataFrame:
    return event_time_quality(_decoded_both(spark, base))


# ------------------------------------------------------------------ headers

def registered_ids(subjects: DataFrame) -> DataFrame:
    """The schema ids the registry knows, once each."""
    return subjects.select("schema_id").distinct()


def header_profile(messages: DataFrame, subjects: DataFrame) -> DataFrame:
    """Message counts per (topic, magic byte, header schema id), flagging unknown ids."""
    framed = messages.where(F.octet_length("value") >= 5)
    headers = once_per_message(framed, B.magic_byte(F.col("value")).alias("magic"),
                               B.header_schema_id(F.col("value")).alias("schema_id"))
    counts = (headers.groupBy("topic", "magic", "schema_id")
              .agg(F.count(F.lit(1)).alias("messages")))
    known = registered_ids(subjects).withColumn("registered", F.lit(True))
    return (counts.join(known, "schema_id", "left")
            .select("topic", "magic", "schema_id", "messages",
                    F.coalesce(F.col("registered"), F.lit(False)).alias("registered")))


def header_schema_id_profile_job(spark: SparkSession, base: str) -> DataFrame:
    return header_profile(_listed(spark, base), read_table(spark, base, "schema_subjects"))


HEADER_SCHEMA_ID_PROFILE_SQL = """
WITH m AS (SELECT DISTINCT ON (topic, "partition", "offset") topic, value FROM topic_messages
           WHERE octet_length(value) >= 5),
h AS (SELECT topic, CAST(('0x' || substr(hex(value), 1, 2)) AS INTEGER) AS magic,
             CAST(CAST(('0x' || substr(hex(value), 3, 8)) AS UBIGINT) AS BIGINT) AS u FROM m)
SELECT topic, magic, CAST(CASE WHEN u >= 2147483648 THEN u - 4294967296 ELSE u END AS INTEGER) AS schema_id,
       count(*)::BIGINT AS messages,
       CASE WHEN u >= 2147483648 THEN u - 4294967296 ELSE u END IN (SELECT schema_id FROM schema_subjects) AS registered
FROM h GROUP BY topic, magic, u
"""


def own_schema_ids(subjects: DataFrame) -> DataFrame:
    """(topic, own_id): the id of the latest version of subject ``<topic>-value``."""
    latest = (subjects.where(F.col("subject").endswith("-value"))
              .groupBy("subject").agg(F.max_by("schema_id", "version").alias("own_id")))
    return latest.select(F.regexp_replace("subject", "-value$", "").alias("topic"), "own_id")


def misrouted_messages(messages: DataFrame, subjects: DataFrame) -> DataFrame:
    """Messages whose header names another schema than their topic's own, with
    whether the body decodes as a buy and as a click."""
    framed = (messages.where(F.col("topic").isin(AVRO_TOPICS) & (F.octet_length("value") >= 5))
              .withColumn("schema_id", B.header_schema_id(F.col("value"))))
    own = own_schema_ids(subjects)
    odd = framed.join(own, "topic", "left").where(~F.col("schema_id").eqNullSafe(F.col("own_id")))
    names = subjects.groupBy("schema_id").agg(F.min("subject").alias("header_subject"))
    odd = odd.join(names, "schema_id", "left").select(
        "topic", "partition", "offset", "schema_id", "header_subject", "value")
    as_buy = (decoding.decode_messages(odd, "buy")
              .select("topic", "partition", "offset", "schema_id", "header_subject", "value",
                      F.col("decode_error").isNull().alias("decodes_as_buy")))
    as_click = decoding.decode_messages(as_buy, "click")
    return as_click.select("topic", "partition", "offset", "schema_id", "header_subject",
                           "decodes_as_buy", F.col("decode_error").isNull().alias("decodes_as_click"))


def misrouted_message_report_job(spark: SparkSession, base: str) -> DataFrame:
    return misrouted_messages(_log(spark, base, AVRO_TOPICS), read_table(spark, base, "schema_subjects"))


# ------------------------------------------------------------------ kept events

def console_lines(events: DataFrame) -> DataFrame:
    """The console line of each event with a session id, also of those too long for the tables: compact JSON of the wire fields in wire order, nulls written, ``''``
    kept, as decoded."""
    opts = {"ignoreNullFields": "false"}
    kept = events.where(F.col("sessionId") != "")
    line = F.when(F.col("kind") == "buy", F.to_json(F.struct(*BUY.wire_names), opts)) \
        .otherwise(F.to_json(F.struct(*CLICK.wire_names), opts))
    return kept.select("topic", "partition", "offset", line.alias("line"))


def console_event_lines_job(spark: SparkSession, base: str) -> DataFrame:
    return console_lines(decoding.decoded_events(_log(spark, base, AVRO_TOPICS)))


def width_violations(events: DataFrame) -> DataFrame:
    """(message, field) pairs of kept events whose text would not fit the tables."""
    kept = events.where(F.col("sessionId").isNotNull() & (F.col("sessionId") != ""))
    fields = ["sessionId", "timestamp", "itemId", "category"]
    long = kept.select("topic", "partition", "offset", "kind", F.explode(F.array(*[
        F.struct(F.lit(f).alias("field"), F.col(f).alias("v")) for f in fields])).alias("x"))
    long = long.where((F.col("x.field") != "category") | (F.col("kind") == "click"))
    return (long.where(text.overflows(F.col("x.v")))
            .select("topic", "partition", "offset", F.col("x.field").alias("field"),
                    F.char_length("x.v").cast("int").alias("length")).distinct())


def width_violation_report_job(spark: SparkSession, base: str) -> DataFrame:
    return width_violations(_decoded_both(spark, base))


def late_arrivals(rows: DataFrame) -> DataFrame:
    """Counts of kept events per (topic, delay bucket) with the largest delay."""
    t = eventtime.event_time(F.col("timestamp"))
    micros = F.unix_micros(F.col("broker_time")) - F.unix_micros(t)
    timed = once_per_message(rows.where(t.isNotNull()), micros.alias("delay"))
    bucket = (F.when(F.col("delay") < 0, "early")
              .when(F.col("delay") < 60 * 1_000_000, "under_1m")
              .when(F.col("delay") < 3600 * 1_000_000, "under_1h")
              .when(F.col("delay") < 86400 * 1_000_000, "under_1d")
              .otherwise("over_1d"))
    return (timed.groupBy("topic", bucket.alias("bucket"))
            .agg(F.count(F.lit(1)).alias("events"),
                 F.floor(F.max("delay") / F.lit(1_000_000)).cast("long").alias("max_delay_seconds")))


def late_arrival_report_job(spark: SparkSession, base: str) -> DataFrame:
    events = _decoded_both(spark, base, extra=("broker_time",))
    return late_arrivals(decoding.kept_rows(events, keep=("topic", "partition", "offset", "broker_time")))


def quarantine_trend(messages: DataFrame) -> DataFrame:
    """Messages the ingest flows set aside, per topic, reason and broker day (UTC):
    undecodable ones and those whose text does not fit the tables."""
    decoded = decoding.decode_messages(messages)
    failed = decoded.where(F.col("decode_error").isNotNull()).select(
        *topics.MESSAGE_KEY, "broker_time", F.col("decode_error").alias("reason"))
    ok = decoded.where(F.col("decode_error").isNull())
    rows = decoding.stored_rows(ok, keep=(*topics.MESSAGE_KEY, "broker_time"))
    too_long = rows.where(F.col("too_long")).select(*topics.MESSAGE_KEY, "broker_time", F.lit("too_long").alias("reason"))
    day = F.date_from_unix_date(F.floor(F.unix_seconds(F.col("broker_time")) / F.lit(86400)).cast("int"))
    return (once_per_message(failed.unionByName(too_long), "broker_time", "reason")
            .groupBy("topic", day.alias("broker_day"), "reason").agg(F.count(F.lit(1)).alias("messages")))


def quarantine_reason_trend_job(spark: SparkSession, base: str) -> DataFrame:
    return quarantine_trend(_listed(spark, base, AVRO_TOPICS, ("broker_time",)))
