"""Session-level analysis of the stored tables: duplicate flushes, visits and attribution.

All three walk events in order within a key (a table, a session, a session and
item). They use the segmented ordered scans of ``operators.ordered``, so a session
holding a large share of all events is still spread across many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import eventtime
from ..operators import ordered
from ..session import read_table
from . import sqlparts as S
from .stored import all_events, line_total

VISIT_GAP_SECONDS = 30 * 60


def with_repeats(rows: DataFrame, name: str) -> DataFrame:
    """The rows of one table with its ``table_name``, the row id before each (``prev_idx``), and ``repeats``: true for a row
    equal in every column but ``idx`` to the row just before it, as a retried flush writes it. Nulls count as equal."""
    cols = [c for c in rows.columns if c != "idx"]
    prev = ordered.previous_in_order(rows.withColumn("table_name", F.lit(name)), ["table_name"], ["idx"], ["idx", *cols])
    same = F.col("prev_exists")
    for c in cols:
        same = same & F.col(c).eqNullSafe(F.col(f"prev_{c}"))
    return prev.select("table_name", *rows.columns, "prev_idx", same.alias("repeats"))


def duplicate_rows(buys: DataFrame, clicks: DataFrame) -> DataFrame:
    """Rows that a retried flush wrote twice, in both tables."""
    found = [with_repeats(rows, name).where("repeats").select("table_name", "idx", F.col("prev_idx").alias("previous_idx"))
             for name, rows in (("buy_events", buys), ("click_events", clicks))]
    return found[0].unionByName(found[1])


def duplicate_stored_rows_report_job(spark: SparkSession, base: str) -> DataFrame:
    return duplicate_rows(read_table(spark, base, "stored_buy_rows"), read_table(spark, base, "stored_click_rows"))


DUPLICATE_STORED_ROWS_REPORT_SQL = """
SELECT 'buy_events' AS table_name, idx, pidx AS previous_idx FROM (
  SELECT idx, lag(idx) OVER w AS pidx,
         (lag(idx) OVER w) IS NOT NULL
         AND session_id IS NOT DISTINCT FROM lag(session_id) OVER w
         AND "timestamp" IS NOT DISTINCT FROM lag("timestamp") OVER w
         AND item_id IS NOT DISTINCT FROM lag(item_id) OVER w
         AND price IS NOT DISTINCT FROM lag(price) OVER w
         AND quantity IS NOT DISTINCT FROM lag(quantity) OVER w AS same
  FROM stored_buy_rows WINDOW w AS (ORDER BY idx)) WHERE same
UNION ALL
SELECT 'click_events', idx, pidx FROM (
  SELECT idx, lag(idx) OVER w AS pidx,
         (lag(idx) OVER w) IS NOT NULL
         AND session_id IS NOT DISTINCT FROM lag(session_id) OVER w
         AND "timestamp" IS NOT DISTINCT FROM lag("timestamp") OVER w
         AND item_id IS NOT DISTINCT FROM lag(item_id) OVER w
         AND category IS NOT DISTINCT FROM lag(category) OVER w AS same
  FROM stored_click_rows WINDOW w AS (ORDER BY idx)) WHERE same
"""


def visits(buys: DataFrame, clicks: DataFrame, gap_seconds: int = VISIT_GAP_SECONDS) -> DataFrame:
    """Split each session id's timed events into visits separated by more than
    ``gap_seconds`` of inactivity (exactly the gap continues the visit)."""
    ev = all_events(buys, clicks).withColumn("t", eventtime.event_time(F.col("timestamp"))) \
        .where(F.col("t").isNotNull()) \
        .select("session_id", "t", "kind", "idx", "price", "quantity")
    tagged = ordered.split_by_gap(ev, ["session_id"], "t", ["t", "kind", "idx"], gap_seconds * 1_000_000,
                                  "visit_start")
    is_buy = F.col("kind") == "buy"
    return (tagged.groupBy("session_id", "visit_start")
            .agg(F.max("t").alias("visit_end"),
                 F.sum((~is_buy).cast("long")).alias("clicks"),
                 F.sum(is_buy.cast("long")).alias("buys"),
                 F.coalesce(F.sum(F.when(is_buy, line_total())), F.lit(0)).cast("long").alias("revenue")))


def sessionize_by_inactivity_job(spark: SparkSession, base: str) -> DataFrame:
    return visits(read_table(spark, base, "stored_buy_rows"), read_table(spark, base, "stored_click_rows"))


SESSIONIZE_BY_INACTIVITY_SQL = f"""
WITH ev AS (
  SELECT session_id, {S.event_time('"timestamp"')} AS t, 1 AS b, price::BIGINT * quantity AS r FROM stored_buy_rows
  UNION ALL
  SELECT session_id, {S.event_time('"timestamp"')}, 0, NULL FROM stored_click_rows),
g AS (SELECT *, CASE WHEN lag(t) OVER w IS NULL OR t - lag(t) OVER w > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS s
      FROM ev WHERE t IS NOT NULL WINDOW w AS (PARTITION BY session_id ORDER BY t)),
v AS (SELECT *, sum(s) OVER (PARTITION BY session_id ORDER BY t, s DESC ROWS UNBOUNDED PRECEDING) AS vn FROM g)
SELECT session_id, min(t) AS visit_start, max(t) AS visit_end, (count(*) - sum(b))::BIGINT AS clicks,
       sum(b)::BIGINT AS buys, coalesce(sum(r), 0)::BIGINT AS revenue
FROM v GROUP BY session_id, vn
"""


def last_click_attribution(buys: DataFrame, clicks: DataFrame) -> DataFrame:
    """For each timed buy with an item, the latest click on the same item in the
    same session at or before it (ties at one time: the largest click idx).

    An as-of join expressed as a forward fill over the merged, ordered events of
    each (session, item); clicks sort before buys at equal times.
    """
    t = eventtime.event_time(F.col("timestamp"))
    b = buys.select("session_id", "item_id", t.alias("t"), F.lit(1).alias("k"), "idx")
    c = clicks.select("session_id", "item_id", t.alias("t"), F.lit(0).alias("k"), "idx")
    ev = b.unionByName(c).where(F.col("t").isNotNull() & F.col("item_id").isNotNull())
    click = F.when(F.col("k") == 0, F.struct(F.col("t").alias("t"), F.col("idx").alias("idx")))
    filled = ordered.fill_forward(ev, ["session_id", "item_id"], ["t", "k", "idx"], click, "last_click")
    return (filled.where(F.col("k") == 1)
            .select(F.col("idx").alias("buy_idx"), F.col("last_click.idx").alias("click_idx"),
                    eventtime.seconds_between(F.col("t"), F.col("last_click.t")).alias("gap_seconds")))


def last_click_attribution_job(spark: SparkSession, base: str) -> DataFrame:
    return last_click_attribution(read_table(spark, base, "stored_buy_rows"),
                                  read_table(spark, base, "stored_click_rows"))


LAST_CLICK_ATTRIBUTION_SQL = f"""
WITH b AS (SELECT idx, session_id, item_id, {S.event_time('"timestamp"')} AS t FROM stored_buy_rows),
c AS (SELECT idx, session_id, item_id, {S.event_time('"timestamp"')} AS t FROM stored_click_rows
      WHERE item_id IS NOT NULL)
SELECT b.idx AS buy_idx,
       (SELECT c.idx FROM c WHERE c.session_id = b.session_id AND c.item_id = b.item_id AND c.t <= b.t
        ORDER BY c.t DESC, c.idx DESC LIMIT 1) AS click_idx,
       (SELECT epoch_us(b.t) - epoch_us(c.t) FROM c WHERE c.session_id = b.session_id AND c.item_id = b.item_id
        AND c.t <= b.t ORDER BY c.t DESC, c.idx DESC LIMIT 1) / 1000000.0 AS gap_seconds
FROM b WHERE b.t IS NOT NULL AND b.item_id IS NOT NULL
"""


def visit_length_band(events: F.Column) -> F.Column:
    """Band of a visit's length in events: 1, 2, 3-5, 6-10 or 11+."""
    return (F.when(events == 1, F.lit("1")).when(events == 2, F.lit("2"))
            .when(events <= 5, F.lit("3-5")).when(events <= 10, F.lit("6-10")).otherwise(F.lit("11+")))


def visit_conversion(buys: DataFrame, clicks: DataFrame) -> DataFrame:
    """Share of visits (30-minute inactivity split) that include a buy, per visit
    length in events."""
    v = visits(buys, clicks).withColumn("events", F.col("clicks") + F.col("buys"))
    return (v.groupBy(visit_length_band(F.col("events")).alias("length_band"))
            .agg(F.count(F.lit(1)).alias("visits"),
                 F.sum((F.col("buys") > 0).cast("long")).alias("visits_with_buy"))
            .withColumn("conversion", F.col("visits_with_buy") / F.col("visits")))


def visit_conversion_job(spark: SparkSession, base: str) -> DataFrame:
    return visit_conversion(read_table(spark, base, "stored_buy_rows"), read_table(spark, base, "stored_click_rows"))


VISIT_CONVERSION_SQL = f"""
WITH v AS ({SESSIONIZE_BY_INACTIVITY_SQL.strip()})
SELECT CASE WHEN clicks + buys = 1 THEN '1' WHEN clicks + buys = 2 THEN '2' WHEN clicks + buys <= 5 THEN '3-5'
            WHEN clicks + buys <= 10 THEN '6-10' ELSE '11+' END AS length_band,
       count(*)::BIGINT AS visits, count(*) FILTER (WHERE buys > 0)::BIGINT AS visits_with_buy,
       count(*) FILTER (WHERE buys > 0) / count(*)::DOUBLE AS conversion
FROM v GROUP BY 1
"""
