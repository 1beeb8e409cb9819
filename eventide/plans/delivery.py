"""Audits of the topic log, the producer's delivery reports and consumer positions.

These read only message coordinates (topic, partition, offset, broker time) except
where bytes are compared, so the Parquet scan reads a few narrow columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import offsets
from ..schemas import KINDS
from ..session import read_table, table_path
from ..sources import topics

LOG = "topic_messages"


def _coords(spark: SparkSession, base: str, extra=()) -> DataFrame:
    return topics.read_log(spark, table_path(base, LOG), None,
                           ("topic", "partition", "offset", "broker_time", *extra))


# ------------------------------------------------------------------ the log itself

def replayed_offset_dedup(log: DataFrame) -> DataFrame:
    """Each topic message once: rows sharing (topic, partition, offset) are copies."""
    return topics.distinct_messages(log)


def replayed_offset_dedup_job(spark: SparkSession, base: str) -> DataFrame:
    return replayed_offset_dedup(read_table(spark, base, LOG))


REPLAYED_OFFSET_DEDUP_SQL = """
SELECT DISTINCT ON (topic, "partition", "offset") key, value, topic, "partition", "offset", "timestamp", "timestampType"
FROM topic_messages
"""


def delivery_audit(coords: DataFrame) -> DataFrame:
    """Per (topic, partition): distinct messages, offset range and broker time range."""
    blocks = (coords.groupBy("topic", "partition", offsets.block_of(F.col("offset")).alias("block"))
              .agg(F.bitmap_count(offsets.bitmap(F.col("offset"))).alias("messages"),
                   F.min("offset").alias("first"), F.max("offset").alias("last"),
                   F.min("broker_time").alias("early"), F.max("broker_time").alias("late")))
    return (blocks.groupBy("topic", "partition")
            .agg(F.sum("messages").alias("messages"),
                 F.min("first").alias("first_offset"), F.max("last").alias("last_offset"),
                 F.min("early").alias("first_time"), F.max("late").alias("last_time")))


def delivery_audit_job(spark: SparkSession, base: str) -> DataFrame:
    return delivery_audit(_coords(spark, base))


DELIVERY_AUDIT_SQL = """
SELECT topic, "partition", count(DISTINCT "offset")::BIGINT AS messages, min("offset") AS first_offset,
       max("offset") AS last_offset, min("timestamp") AS first_time, max("timestamp") AS last_time
FROM topic_messages GROUP BY topic, "partition"
"""


def offset_gaps(coords: DataFrame) -> DataFrame:
    """Gaps between consecutive distinct offsets of each topic partition."""
    return (offsets.gaps(coords, ["topic", "partition"])
            .withColumn("missing", F.col("before_offset") - F.col("after_offset") - 1))


def offset_gap_report_job(spark: SparkSession, base: str) -> DataFrame:
    return offset_gaps(_coords(spark, base))


OFFSET_GAP_REPORT_SQL = """
SELECT topic, "partition", prev AS after_offset, "offset" AS before_offset, "offset" - prev - 1 AS missing
FROM (SELECT topic, "partition", "offset",
             lag("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS prev
      FROM (SELECT DISTINCT topic, "partition", "offset" FROM topic_messages))
WHERE "offset" - prev > 1
"""


def producer_retries(log: DataFrame) -> DataFrame:
    """Values held by two or more distinct messages of one topic (producer retries).

    Two passes keep the shuffle small: messages are first grouped by a 64-bit hash
    and the length of their value, which moves a few bytes per message; only the
    candidates sharing a hash are then grouped by their full bytes, so a hash
    collision cannot merge different values.
    """
    msgs = (log.where(F.octet_length("value") > 5)
            .select("topic", "partition", "offset", "broker_time", "value",
                    F.xxhash64("value").alias("h"), F.octet_length("value").alias("n")))
    candidates = (msgs.groupBy("topic", "h", "n")
                  .agg(F.countDistinct("partition", "offset").alias("c"))
                  .where(F.col("c") >= 2).select("topic", "h", "n"))
    suspects = msgs.join(candidates, ["topic", "h", "n"], "left_semi")
    distinct = topics.distinct_messages(suspects)
    first = F.min_by(F.struct("partition", "offset"), F.struct("broker_time", "partition", "offset"))
    grouped = (distinct.groupBy("topic", "value")
               .agg(F.count(F.lit(1)).alias("copies"), first.alias("first")))
    return (grouped.where(F.col("copies") >= 2)
            .select("topic", F.col("first.partition").alias("first_partition"),
                    F.col("first.offset").alias("first_offset"), "copies"))


def producer_retry_duplicates_job(spark: SparkSession, base: str) -> DataFrame:
    return producer_retries(_coords(spark, base, ("value",)))


PRODUCER_RETRY_DUPLICATES_SQL = """
WITH m AS (SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", "timestamp", value
           FROM topic_messages WHERE octet_length(value) > 5)
SELECT topic, arg_min("partition", ("timestamp", "partition", "offset")) AS first_partition,
       arg_min("offset", ("timestamp", "partition", "offset")) AS first_offset, count(*)::BIGINT AS copies
FROM m GROUP BY topic, value HAVING count(*) >= 2
"""


# ------------------------------------------------------------------ delivery reports

def reconcile(reports: DataFrame, coords: DataFrame) -> DataFrame:
    """Per topic: ok and failed reports, ok reports naming no stored message, and
    stored messages that no ok report names."""
    msgs = coords.select("topic", "partition", "offset")
    ok = reports.where(F.col("error").isNull())
    per_report = (reports.groupBy("topic")
                  .agg(F.sum(F.col("error").isNull().cast("long")).alias("ok_reports"),
                       F.sum(F.col("error").isNotNull().cast("long")).alias("failed_reports")))
    missing = (ok.join(msgs, ["topic", "partition", "offset"], "left_anti")
               .groupBy("topic").agg(F.count(F.lit(1)).alias("ok_missing")))
    # what the messages add to the reported offsets
    both = msgs.withColumn("named", F.lit(None).cast("long")).union(
        ok.select("topic", "partition", "offset", F.col("offset").alias("named")).where("partition is not null and offset is not null"))
    unreported = (both.groupBy("topic", "partition", offsets.block_of(F.col("offset")).alias("block"))
                  .agg((F.bitmap_count(offsets.bitmap(F.col("offset"))) - F.bitmap_count(offsets.bitmap(F.col("named")))).alias("n"))
                  .groupBy("topic").agg(F.sum("n").alias("unreported")))
    topics_all = reports.select("topic").union(msgs.select("topic")).distinct()
    out = (topics_all.join(per_report, "topic", "left").join(missing, "topic", "left")
           .join(unreported, "topic", "left"))
    return out.select("topic", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                                 for c in ("ok_reports", "failed_reports", "ok_missing", "unreported")])


def reconcile_delivery_reports_job(spark: SparkSession, base: str) -> DataFrame:
    return reconcile(read_table(spark, base, "delivery_reports"), _coords(spark, base))


RECONCILE_DELIVERY_REPORTS_SQL = """
WITH msgs AS (SELECT DISTINCT topic, "partition", "offset" FROM topic_messages),
ok AS (SELECT * FROM delivery_reports WHERE error IS NULL),
t AS (SELECT topic FROM delivery_reports UNION SELECT topic FROM msgs)
SELECT t.topic,
  (SELECT count(*) FROM ok WHERE ok.topic = t.topic)::BIGINT AS ok_reports,
  (SELECT count(*) FROM delivery_reports d WHERE d.topic = t.topic AND d.error IS NOT NULL)::BIGINT AS failed_reports,
  (SELECT count(*) FROM ok WHERE ok.topic = t.topic AND NOT EXISTS (
      SELECT 1 FROM msgs m WHERE m.topic = ok.topic AND m."partition" = ok."partition" AND m."offset" = ok."offset"))::BIGINT
      AS ok_missing,
  (SELECT count(*) FROM msgs m WHERE m.topic = t.topic AND NOT EXISTS (
      SELECT 1 FROM ok WHERE m.topic = ok.topic AND m."partition" = ok."partition" AND m."offset" = ok."offset"))::BIGINT
      AS unreported
FROM t
"""


def delivery_failures(reports: DataFrame) -> DataFrame:
    """Failed sends per topic and error text: count, first and last time, and how many had no partition."""
    failed = reports.where(F.col("error").isNotNull())
    return (failed.groupBy("topic", "error")
            .agg(F.count(F.lit(1)).alias("failures"), F.min("reported_at").alias("first_at"),
                 F.max("reported_at").alias("last_at"),
                 F.sum(F.col("partition").isNull().cast("long")).alias("no_partition")))


def delivery_failure_summary_job(spark: SparkSession, base: str) -> DataFrame:
    return delivery_failures(read_table(spark, base, "delivery_reports"))


DELIVERY_FAILURE_SUMMARY_SQL = """
SELECT topic, error, count(*)::BIGINT AS failures, min(reported_at) AS first_at, max(reported_at) AS last_at,
       count(*) FILTER (WHERE "partition" IS NULL)::BIGINT AS no_partition
FROM delivery_reports WHERE error IS NOT NULL GROUP BY topic, error
"""


# ------------------------------------------------------------------ consumer positions

def latest_commits(commits: DataFrame) -> DataFrame:
    """Each group's position per topic partition: the latest commit (ties: the larger
    offset), even when it moved backwards after a reset."""
    best = F.max_by(F.struct("committed_offset", "committed_at", "metadata"),
                    F.struct("committed_at", "committed_offset"))
    return (commits.groupBy("group_id", "topic", "partition").agg(best.alias("c"))
            .select("group_id", "topic", "partition", "c.committed_offset", "c.committed_at", "c.metadata"))


def latest_committed_offsets_job(spark: SparkSession, base: str) -> DataFrame:
    return latest_commits(read_table(spark, base, "consumer_offsets"))


LATEST_COMMITTED_OFFSETS_SQL = """
SELECT group_id, topic, "partition", committed_offset, committed_at, metadata
FROM (SELECT *, row_number() OVER (PARTITION BY group_id, topic, "partition"
                                   ORDER BY committed_at DESC, committed_offset DESC) AS rn
      FROM consumer_offsets) WHERE rn = 1
"""


def consumer_lag(commits: DataFrame, coords: DataFrame) -> DataFrame:
    """How far each group's position trails the end of each partition, in offsets."""
    ends = coords.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("log_end_offset"))
    pos = latest_commits(commits)
    return (pos.join(ends, ["topic", "partition"], "left")
            .select("group_id", "topic", "partition", "committed_offset", "log_end_offset",
                    (F.col("log_end_offset") - F.col("committed_offset")).alias("lag")))


def consumer_lag_by_partition_job(spark: SparkSession, base: str) -> DataFrame:
    return consumer_lag(read_table(spark, base, "consumer_offsets"), _coords(spark, base))


CONSUMER_LAG_BY_PARTITION_SQL = f"""
WITH pos AS ({LATEST_COMMITTED_OFFSETS_SQL.strip()}),
ends AS (SELECT topic, "partition", max("offset") + 1 AS log_end_offset FROM topic_messages GROUP BY ALL)
SELECT group_id, pos.topic, pos."partition", committed_offset, log_end_offset, log_end_offset - committed_offset AS lag
FROM pos LEFT JOIN ends ON pos.topic = ends.topic AND pos."partition" = ends."partition"
"""


def committed_positions(commits: DataFrame, group: str, topic: str) -> DataFrame:
    """(partition, start): where ``group`` resumes reading ``topic``."""
    latest = latest_commits(commits.where((F.col("group_id") == group) & (F.col("topic") == topic)))
    return latest.select("partition", F.col("committed_offset").alias("start"))


FROM_START = -2


def restart_positions(commits: DataFrame, coords: DataFrame) -> DataFrame:
    """Where each ingest group resumes every partition of its topic, and how many messages wait there.

    ``coords`` has the (topic, partition, offset) of every message once. A partition that the
    group never committed on starts at -2, which is Kafka's name for the first message.
    """
    groups = F.create_map(*[F.lit(x) for k in KINDS for x in (k.topic, k.group)])
    own = commits.where(F.col("group_id") == groups[F.col("topic")])
    start = latest_commits(own).select("topic", "partition", "committed_offset")
    place = ["topic", "partition"]
    # one row per topic partition
    ahead = F.col("offset") >= F.coalesce("committed_offset", F.lit(FROM_START))
    seen = (coords.where(F.col("topic").isin([k.topic for k in KINDS])).join(F.broadcast(start), place, "left")
            .groupBy(*place).agg(F.count_if(ahead).alias("waiting")))
    return (seen.join(start, place, "full")
            .select(groups[F.col("topic")].alias("group_id"), *place,
                    F.coalesce("committed_offset", F.lit(FROM_START)).cast("long").alias("start_offset"),
                    F.coalesce("waiting", F.lit(0)).cast("long").alias("waiting")))


def restart_positions_job(spark: SparkSession, base: str) -> DataFrame:
    return restart_positions(read_table(spark, base, "consumer_offsets"),
                             _coords(spark, base).select(*topics.MESSAGE_KEY).distinct())


RESTART_POSITIONS_SQL = f"""
WITH g(group_id, topic) AS (VALUES ('Buy-group', 'buy_events'), ('Click-group', 'click_events')),
m AS (SELECT DISTINCT topic, "partition", "offset" FROM topic_messages),
c AS ({LATEST_COMMITTED_OFFSETS_SQL.strip()}),
p AS (SELECT group_id, topic, "partition" FROM m JOIN g USING (topic)
      UNION SELECT group_id, topic, "partition" FROM c JOIN g USING (group_id, topic)),
s AS (SELECT p.*, coalesce(c.committed_offset, -2) AS start_offset
      FROM p LEFT JOIN c ON p.group_id = c.group_id AND p.topic = c.topic AND p."partition" = c."partition")
SELECT s.group_id, s.topic, s."partition", s.start_offset, count(m."offset")::BIGINT AS waiting
FROM s LEFT JOIN m ON m.topic = s.topic AND m."partition" = s."partition" AND m."offset" >= s.start_offset
GROUP BY ALL
"""
