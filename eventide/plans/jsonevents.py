"""Queries over the JSON topics: decoding with the JSON rules and outcome counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import jsonrules, text
from ..schemas import KINDS
from ..session import table_path
from ..sources import topics

JSON_LOG = "json_messages"
JSON_TOPICS = [k.json_topic for k in KINDS]


def json_kind(topic: F.Column | None = None) -> F.Column:
    """Record kind for a JSON topic name: ``buy``, ``click``, or null for other topics."""
    topic = F.col("topic") if topic is None else topic
    expr = None
    for k in KINDS:
        cond = topic == F.lit(k.json_topic)
        expr = F.when(cond, F.lit(k.name)) if expr is None else expr.when(cond, F.lit(k.name))
    return expr


def decode_json(messages: DataFrame, keep=("topic", "partition", "offset")) -> DataFrame:
    """Every JSON message of the two JSON topics with ``status``, ``kind`` and the
    typed fields (all null unless the status is ok)."""
    staged = (messages.where(F.col("topic").isin(JSON_TOPICS))
              .withColumn("kind", json_kind()).withColumn("__text", F.col("value").cast("string")))
    return jsonrules.parse_frame(staged, "__text", "kind", list(keep))


def _json_log(spark: SparkSession, base: str, extra=()) -> DataFrame:
    msgs = topics.read_log(spark, table_path(base, JSON_LOG), JSON_TOPICS,
                           ("topic", "partition", "offset", "value", *extra))
    return topics.distinct_messages(msgs)


def decode_json_events_job(spark: SparkSession, base: str) -> DataFrame:
    out = decode_json(_json_log(spark, base))
    return out.select("topic", "partition", "offset", "status", "event", "sessionId", "timestamp",
                      "itemId", "category", "price", "quantity")


def json_kept(decoded: DataFrame) -> F.Column:
    """ok, with a session id, and every stored text field fits the tables."""
    fits = F.lit(True)
    for f in ("sessionId", "timestamp", "itemId", "category"):
        fits = fits & ~text.overflows(F.col(f))
    return ((F.col("status") == jsonrules.OK) & F.col("sessionId").isNotNull()
            & (F.col("sessionId") != F.lit("")) & fits)


def json_outcomes(decoded: DataFrame) -> DataFrame:
    """JSON messages per topic, decoding status and whether the ingest flow keeps them."""
    return (decoded.groupBy("topic", "status", json_kept(decoded).alias("kept"))
            .agg(F.count(F.lit(1)).alias("messages")))


def json_outcome_summary_job(spark: SparkSession, base: str) -> DataFrame:
    return json_outcomes(decode_json(_json_log(spark, base)))


def _int_sql(f: str) -> str:
    raw = f"json_extract_string(j, '$.{f}')"
    return (f"CASE WHEN {raw} IS NULL OR {raw} = '' THEN 0 "
            f"WHEN regexp_full_match({raw}, '-?[0-9]+') THEN TRY_CAST({raw} AS INTEGER) "
            f"WHEN json_type(j, '$.{f}') <> 'VARCHAR' AND regexp_full_match({raw}, '-?[0-9]+([.][0-9]+)?([eE][+-]?[0-9]+)?') "
            f"THEN TRY_CAST(trunc(TRY_CAST({raw} AS DOUBLE)) AS INTEGER) END")


DECODE_JSON_EVENTS_SQL = f"""
WITH m AS (SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", decode(value) AS t
           FROM json_messages WHERE topic IN ('buy_events_json', 'click_events_json')),
p AS (SELECT *, topic = 'buy_events_json' AS is_buy,
        coalesce(regexp_full_match(t, '[ \t\r\n]*null[ \t\r\n]*'), false) AS is_null,
        CASE WHEN t IS NOT NULL AND t <> '' AND json_valid(t) AND json_type(t) = 'OBJECT' THEN t END AS j
      FROM m),
q AS (SELECT *, {_int_sql('price')} AS p_int, {_int_sql('quantity')} AS q_int,
        list_has_all(CASE WHEN is_buy
            THEN ['event', 'sessionId', 'timestamp', 'itemId', 'price', 'quantity']
            ELSE ['event', 'sessionId', 'timestamp', 'category', 'itemId'] END,
          json_keys(j)) AS keys_ok
      FROM p),
s AS (SELECT *, CASE WHEN t IS NULL THEN 'bad' WHEN is_null THEN 'null_literal'
                     WHEN j IS NULL OR NOT keys_ok THEN 'bad'
                     WHEN is_buy AND (p_int IS NULL OR q_int IS NULL) THEN 'bad'
                     ELSE 'ok' END AS status FROM q)
SELECT topic, "partition", "offset", status,
  CASE WHEN status = 'ok' THEN json_extract_string(j, '$.event') END AS event,
  CASE WHEN status = 'ok' THEN json_extract_string(j, '$.sessionId') END AS "sessionId",
  CASE WHEN status = 'ok' THEN json_extract_string(j, '$.timestamp') END AS "timestamp",
  CASE WHEN status = 'ok' THEN json_extract_string(j, '$.itemId') END AS "itemId",
  CASE WHEN status = 'ok' AND NOT is_buy THEN json_extract_string(j, '$.category') END AS category,
  CASE WHEN status = 'ok' AND is_buy THEN p_int END AS price,
  CASE WHEN status = 'ok' AND is_buy THEN q_int END AS quantity
FROM s
"""


def _fits_sql(c: str) -> str:
    return f"coalesce(length(rtrim({c}, ' ')) <= 255, true)"


JSON_OUTCOME_SUMMARY_SQL = f"""
SELECT topic, status,
       status = 'ok' AND "sessionId" IS NOT NULL AND "sessionId" <> '' AND {_fits_sql('"sessionId"')}
       AND {_fits_sql('"timestamp"')} AND {_fits_sql('"itemId"')} AND {_fits_sql('category')} AS kept,
       count(*)::BIGINT AS messages
FROM ({DECODE_JSON_EVENTS_SQL.strip()}) GROUP BY ALL
"""
