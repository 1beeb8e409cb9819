"""How sessions begin and come back, and what each product category earns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import eventtime
from ..session import read_table
from . import sqlparts as S


def _stored(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, base, "stored_click_rows"), read_table(spark, base, "stored_buy_rows")


def session_first_touch(clicks: DataFrame, buys: DataFrame) -> DataFrame:
    """Per session: the item and category that it clicked first, and whether it later bought that item.

    Clicks and buys without an item or a readable time are left out.
    """
    at = eventtime.event_time(F.col("timestamp"))
    clicks = clicks.select("session_id", "item_id", "category", "idx", at.alias("at")).where("at is not null and item_id is not null")
    first = clicks.groupBy("session_id").agg(F.min(F.struct("at", "idx", "item_id", "category")).alias("f")).select("session_id", "f.*")
    bought = (buys.select("session_id", "item_id", at.alias("bought_at")).where("bought_at is not null and item_id is not null")
              .groupBy("session_id", "item_id").agg(F.max("bought_at").alias("bought_at")))
    return (first.join(bought, ["session_id", "item_id"], "left")
            .select("session_id", "item_id", "category", F.coalesce(F.col("bought_at") > F.col("at"), F.lit(False)).alias("bought_later")))


def session_first_touch_job(spark: SparkSession, base: str) -> DataFrame:
    return session_first_touch(*_stored(spark, base))


SESSION_FIRST_TOUCH_SQL = f"""
WITH c AS (SELECT session_id, item_id, category, idx, {S.event_time('"timestamp"')} AS clicked_at FROM stored_click_rows WHERE item_id IS NOT NULL),
f AS (SELECT * FROM c WHERE clicked_at IS NOT NULL QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY clicked_at, idx) = 1)
SELECT session_id, item_id, category, EXISTS (
  SELECT 1 FROM stored_buy_rows b WHERE b.session_id = f.session_id AND b.item_id = f.item_id AND {S.event_time('b."timestamp"')} > f.clicked_at) AS bought_later
FROM f
"""


def revenue_by_category(clicks: DataFrame, buys: DataFrame) -> DataFrame:
    """Buys, items, units and revenue per category number (1 to 50), where an item has the number on most of its clicks.

    Buys of items without a number make up the row with a null category.
    """
    numbered = clicks.where(F.col("category").isin([str(n) for n in range(1, 51)]) & F.col("item_id").isNotNull())
    votes = numbered.groupBy("item_id", F.col("category").cast("int").alias("category")).agg(F.count("*").alias("n"))
    owner = votes.groupBy("item_id").agg(F.max(F.struct("n", (-F.col("category")).alias("low"))).alias("v")).select("item_id", (-F.col("v.low")).alias("category"))
    per_item = buys.groupBy("item_id").agg(
        F.count("*").alias("buys"), F.sum(F.col("quantity").cast("long")).alias("units"), F.sum(F.col("price").cast("long") * F.col("quantity")).alias("revenue"))
    return (per_item.join(owner, "item_id", "left").groupBy("category")
            .agg(F.sum("buys").alias("buys"), F.count("item_id").alias("items"), F.sum("units").alias("units"), F.sum("revenue").alias("revenue")))


def revenue_by_category_job(spark: SparkSession, base: str) -> DataFrame:
    return revenue_by_category(*_stored(spark, base))


REVENUE_BY_CATEGORY_SQL = """
WITH v AS (SELECT item_id, category::INTEGER AS category, count(*) AS n FROM stored_click_rows
           WHERE item_id IS NOT NULL AND category IN (SELECT i::VARCHAR FROM range(1, 51) t(i)) GROUP BY 1, 2),
o AS (SELECT * FROM v QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY n DESC, category) = 1)
SELECT category, count(*)::BIGINT AS buys, count(DISTINCT item_id)::BIGINT AS items, sum(quantity)::BIGINT AS units,
       sum(price::BIGINT * quantity)::BIGINT AS revenue
FROM stored_buy_rows LEFT JOIN o USING (item_id) GROUP BY 1
"""


def weekly_session_retention(clicks: DataFrame, buys: DataFrame) -> DataFrame:
    """Per week in which sessions began (its Monday) and weeks since: how many of them, and what share, had an event."""
    day = eventtime.event_date(F.col("timestamp"))
    events = clicks.select("session_id", day.alias("day")).union(buys.select("session_id", day)).where("day is not null")
    weeks = events.select("session_id", F.date_sub("day", F.weekday("day")).alias("week")).distinct()
    began = weeks.groupBy("session_id").agg(F.min("week").alias("cohort_week"))
    counts = (weeks.join(began, "session_id")
              .groupBy("cohort_week", (F.date_diff("week", "cohort_week") / 7).cast("int").alias("weeks_later")).agg(F.count("*").alias("sessions")))
    sizes = began.groupBy("cohort_week").agg(F.count("*").alias("cohort_size"))
    return (counts.join(sizes, "cohort_week")
            .select("cohort_week", "weeks_later", "sessions", "cohort_size", (F.col("sessions") / F.col("cohort_size")).alias("share")))


def weekly_session_retention_job(spark: SparkSession, base: str) -> DataFrame:
    return weekly_session_retention(*_stored(spark, base))


WEEKLY_SESSION_RETENTION_SQL = f"""
WITH e AS (SELECT session_id, {S.event_date('"timestamp"')} AS d FROM stored_click_rows
           UNION ALL SELECT session_id, {S.event_date('"timestamp"')} FROM stored_buy_rows),
w AS (SELECT DISTINCT session_id, date_trunc('week', d)::DATE AS week FROM e WHERE d IS NOT NULL),
c AS (SELECT session_id, week, min(week) OVER (PARTITION BY session_id) AS cohort_week FROM w),
n AS (SELECT cohort_week, ((week - cohort_week) // 7)::INTEGER AS weeks_later, count(*)::BIGINT AS sessions FROM c GROUP BY 1, 2)
SELECT *, max(sessions) FILTER (weeks_later = 0) OVER (PARTITION BY cohort_week) AS cohort_size, sessions / max(sessions) FILTER (weeks_later = 0) OVER (PARTITION BY cohort_week) AS share
FROM n
"""
