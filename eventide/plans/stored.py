"""Analysis of the stored buy and click tables.

Every stored row is one event: rows with equal content are separate events.
Text is compared exactly (case, white space and Unicode form matter). Event time
is the ``timestamp`` text when it is ISO-8601 UTC (see ``functions.eventtime``).

Aggregations group on their keys with map-side partial aggregation, so a hot key
(such as a load-test session holding a tenth of all events) is combined inside
each task before the shuffle. Totals that a query divides by are scalar
subqueries, not windows over the whole result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import eventtime
from ..session import read_table
from . import sqlparts as S

BUYS = "stored_buy_rows"
CLICKS = "stored_click_rows"


def _buys(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, BUYS)


def _clicks(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, CLICKS)


def line_total() -> F.Column:
    """Price times quantity as a 64-bit integer."""
    return F.col("price").cast("long") * F.col("quantity").cast("long")


def _scalar(df: DataFrame) -> F.Column:
    """A one-row, one-column frame used as a scalar subquery."""
    return df.scalar()


# ------------------------------------------------------------------ revenue

def daily_buy_revenue(buys: DataFrame) -> DataFrame:
    """Buys, units and revenue per UTC event date (rows without a readable event time are left out)."""
    day = eventtime.event_date(F.col("timestamp"))
    return (buys.select(day.alias("event_date"), "price", "quantity")
            .where(F.col("event_date").isNotNull())
            .groupBy("event_date")
            .agg(F.count(F.lit(1)).alias("buys"),
                 F.sum(F.col("quantity").cast("long")).alias("units"),
                 F.sum(line_total()).alias("revenue")))


def daily_buy_revenue_job(spark: SparkSession, base: str) -> DataFrame:
    return daily_buy_revenue(_buys(spark, base))


DAILY_BUY_REVENUE_SQL = f"""
SELECT {S.event_date('"timestamp"')} AS event_date, count(*)::BIGINT AS buys,
       sum(quantity)::BIGINT AS units, sum(price::BIGINT * quantity)::BIGINT AS revenue
FROM stored_buy_rows WHERE {S.iso_ok('"timestamp"')}
GROUP BY 1
"""


def revenue_by_item(buys: DataFrame) -> DataFrame:
    """Buys, units, revenue and distinct buying sessions per non-null item id."""
    return (buys.where(F.col("item_id").isNotNull())
            .groupBy("item_id")
            .agg(F.count(F.lit(1)).alias("buys"),
                 F.sum(F.col("quantity").cast("long")).alias("units"),
                 F.sum(line_total()).alias("revenue"),
                 F.countDistinct("session_id").alias("sessions")))


def revenue_by_item_job(spark: SparkSession, base: str) -> DataFrame:
    return revenue_by_item(_buys(spark, base))


REVENUE_BY_ITEM_SQL = """
SELECT item_id, count(*)::BIGINT AS buys, sum(quantity)::BIGINT AS units,
       sum(price::BIGINT * quantity)::BIGINT AS revenue, count(DISTINCT session_id)::BIGINT AS sessions
FROM stored_buy_rows WHERE item_id IS NOT NULL GROUP BY item_id
"""


def _ranked(df: DataFrame, n: int, *order) -> DataFrame:
    """The first ``n`` rows in ``order`` with their rank 1..n (a top-k report)."""
    top = df.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_items_by_revenue(buys: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` items with the most revenue, ties broken by item id, ranked from 1."""
    per_item = (buys.where(F.col("item_id").isNotNull()).groupBy("item_id")
                .agg(F.sum(line_total()).alias("revenue"), F.count(F.lit(1)).alias("buys")))
    return _ranked(per_item, n, F.col("revenue").desc(), F.col("item_id").asc()) \
        .select("rank", "item_id", "revenue", "buys")


def top_items_by_revenue_job(spark: SparkSession, base: str) -> DataFrame:
    return top_items_by_revenue(_buys(spark, base))


TOP_ITEMS_BY_REVENUE_SQL = """
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, item_id) AS INTEGER) AS rank, item_id, revenue, buys
FROM (SELECT item_id, sum(price::BIGINT * quantity)::BIGINT AS revenue, count(*)::BIGINT AS buys
      FROM stored_buy_rows WHERE item_id IS NOT NULL GROUP BY item_id)
ORDER BY revenue DESC, item_id LIMIT 20
"""


def top_clicked_items(clicks: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` most clicked items with their distinct sessions, ties broken by item id."""
    per_item = (clicks.where(F.col("item_id").isNotNull()).groupBy("item_id")
                .agg(F.count(F.lit(1)).alias("clicks"), F.countDistinct("session_id").alias("sessions")))
    return _ranked(per_item, n, F.col("clicks").desc(), F.col("item_id").asc()) \
        .select("rank", "item_id", "clicks", "sessions")


def top_clicked_items_job(spark: SparkSession, base: str) -> DataFrame:
    return top_clicked_items(_clicks(spark, base))


TOP_CLICKED_ITEMS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY clicks DESC, item_id) AS INTEGER) AS rank, item_id, clicks, sessions
FROM (SELECT item_id, count(*)::BIGINT AS clicks, count(DISTINCT session_id)::BIGINT AS sessions
      FROM stored_click_rows WHERE item_id IS NOT NULL GROUP BY item_id)
ORDER BY clicks DESC, item_id LIMIT 20
"""


# ------------------------------------------------------------------ categories

def category_form(c: F.Column) -> F.Column:
    """S, zero, category (1-50, no leading zero), brand (9 digits, no leading zero), null, other."""
    return (F.when(c.isNull(), F.lit("null"))
            .when(c == F.lit("S"), F.lit("S"))
            .when(c == F.lit("0"), F.lit("zero"))
            .when(c.rlike(r"^[1-9][0-9]?\z") & (c.try_cast("int") <= 50), F.lit("category"))
            .when(c.rlike(r"^[1-9][0-9]{8}\z"), F.lit("brand"))
            .otherwise(F.lit("other")))


def category_form_mix(clicks: DataFrame) -> DataFrame:
    """Clicks and their share per form of the category code."""
    total = _scalar(clicks.agg(F.count(F.lit(1))))
    return (clicks.groupBy(category_form(F.col("category")).alias("form"))
            .agg(F.count(F.lit(1)).alias("clicks"))
            .withColumn("share", F.col("clicks").cast("double") / total))


def category_form_mix_job(spark: SparkSession, base: str) -> DataFrame:
    return category_form_mix(_clicks(spark, base))


CATEGORY_FORM_MIX_SQL = """
SELECT form, count(*)::BIGINT AS clicks, count(*) / (SELECT count(*) FROM stored_click_rows)::DOUBLE AS share
FROM (SELECT CASE WHEN category IS NULL THEN 'null'
                  WHEN category = 'S' THEN 'S'
                  WHEN category = '0' THEN 'zero'
                  WHEN regexp_full_match(category, '[1-9][0-9]?') AND CAST(category AS INT) <= 50 THEN 'category'
                  WHEN regexp_full_match(category, '[1-9][0-9]{8}') THEN 'brand'
                  ELSE 'other' END AS form
      FROM stored_click_rows)
GROUP BY form
"""


def clicks_by_category(clicks: DataFrame) -> DataFrame:
    """Clicks, distinct sessions and distinct items per category value (null is its own group)."""
    return (clicks.groupBy("category")
            .agg(F.count(F.lit(1)).alias("clicks"),
                 F.countDistinct("session_id").alias("sessions"),
                 F.countDistinct("item_id").alias("items")))


def clicks_by_category_job(spark: SparkSession, base: str) -> DataFrame:
    return clicks_by_category(_clicks(spark, base))


CLICKS_BY_CATEGORY_SQL = """
SELECT category, count(*)::BIGINT AS clicks, count(DISTINCT session_id)::BIGINT AS sessions,
       count(DISTINCT item_id)::BIGINT AS items
FROM stored_click_rows GROUP BY category
"""


# ------------------------------------------------------------------ sessions

def all_events(buys: DataFrame, clicks: DataFrame) -> DataFrame:
    """Both tables as one frame of events: kind, idx, session_id, timestamp, item_id,
    category, price, quantity (nulls where a kind has no such column)."""
    b = buys.select(F.lit("buy").alias("kind"), "idx", "session_id", "timestamp", "item_id",
                    F.lit(None).cast("string").alias("category"), "price", "quantity")
    c = clicks.select(F.lit("click").alias("kind"), "idx", "session_id", "timestamp", "item_id",
                      "category", F.lit(None).cast("int").alias("price"),
                      F.lit(None).cast("int").alias("quantity"))
    return b.unionByName(c)


def session_activity(buys: DataFrame, clicks: DataFrame) -> DataFrame:
    """Per session: clicks, buys, units, revenue and the first and last event time over both tables."""
    ev = all_events(buys, clicks).withColumn("t", eventtime.event_time(F.col("timestamp")))
    is_buy = F.col("kind") == "buy"
    return (ev.groupBy("session_id")
            .agg(F.sum((~is_buy).cast("long")).alias("clicks"),
                 F.sum(is_buy.cast("long")).alias("buys"),
                 F.coalesce(F.sum(F.when(is_buy, F.col("quantity").cast("long"))), F.lit(0)).cast("long")
                 .alias("units"),
                 F.coalesce(F.sum(F.when(is_buy, line_total())), F.lit(0)).cast("long").alias("revenue"),
                 F.min("t").alias("first_time"), F.max("t").alias("last_time")))


def session_activity_summary_job(spark: SparkSession, base: str) -> DataFrame:
    return session_activity(_buys(spark, base), _clicks(spark, base))


SESSION_ACTIVITY_SUMMARY_SQL = f"""
WITH ev AS (
  SELECT session_id, 0 AS c, 1 AS b, quantity::BIGINT AS q, price::BIGINT * quantity AS r,
         {S.event_time('"timestamp"')} AS t FROM stored_buy_rows
  UNION ALL
  SELECT session_id, 1, 0, NULL, NULL, {S.event_time('"timestamp"')} FROM stored_click_rows)
SELECT session_id, sum(c)::BIGINT AS clicks, sum(b)::BIGINT AS buys,
       coalesce(sum(q), 0)::BIGINT AS units, coalesce(sum(r), 0)::BIGINT AS revenue,
       min(t) AS first_time, max(t) AS last_time
FROM ev GROUP BY session_id
"""


def click_to_buy_conversion(buys: DataFrame, clicks: DataFrame) -> DataFrame:
    """Per clicked item: clicks, sessions that clicked, and those that also bought it.

    Both sides are reduced to distinct (item, session) pairs before the join, so
    the join moves one row per pair however many events a pair has.
    """
    clicked = (clicks.where(F.col("item_id").isNotNull())
               .groupBy("item_id", "session_id").agg(F.count(F.lit(1)).alias("n")))
    bought = (buys.where(F.col("item_id").isNotNull()).select("item_id", "session_id").distinct()
              .withColumn("bought", F.lit(1)))
    joined = clicked.join(bought, ["item_id", "session_id"], "left")
    return (joined.groupBy("item_id")
            .agg(F.sum("n").cast("long").alias("clicks"),
                 F.count(F.lit(1)).alias("click_sessions"),
                 F.coalesce(F.sum("bought"), F.lit(0)).cast("long").alias("buy_sessions"))
            .withColumn("conversion", F.col("buy_sessions") / F.col("click_sessions")))


def click_to_buy_conversion_by_item_job(spark: SparkSession, base: str) -> DataFrame:
    return click_to_buy_conversion(_buys(spark, base), _clicks(spark, base))


CLICK_TO_BUY_CONVERSION_BY_ITEM_SQL = """
WITH c AS (SELECT item_id, session_id, count(*) AS n FROM stored_click_rows
           WHERE item_id IS NOT NULL GROUP BY ALL),
     b AS (SELECT DISTINCT item_id, session_id FROM stored_buy_rows WHERE item_id IS NOT NULL)
SELECT c.item_id, sum(n)::BIGINT AS clicks, count(*)::BIGINT AS click_sessions,
       count(b.item_id)::BIGINT AS buy_sessions, count(b.item_id) / count(*)::DOUBLE AS conversion
FROM c LEFT JOIN b ON c.item_id = b.item_id AND c.session_id = b.session_id
GROUP BY c.item_id
"""


def _per_session_counts(buys: DataFrame, clicks: DataFrame) -> DataFrame:
    b = buys.select("session_id", F.lit(0).alias("c"), F.lit(1).alias("b"))
    c = clicks.select("session_id", F.lit(1).alias("c"), F.lit(0).alias("b"))
    return (b.unionByName(c).groupBy("session_id")
            .agg(F.sum("c").cast("long").alias("clicks"), F.sum("b").cast("long").alias("buys")))


def session_funnel(buys: DataFrame, clicks: DataFrame) -> DataFrame:
    """Sessions and their events per stage: click only, buy only, or both."""
    per = _per_session_counts(buys, clicks)
    stage = (F.when((F.col("clicks") > 0) & (F.col("buys") > 0), F.lit("click_and_buy"))
             .when(F.col("clicks") > 0, F.lit("click_only")).otherwise(F.lit("buy_only")))
    return (per.groupBy(stage.alias("stage"))
            .agg(F.count(F.lit(1)).alias("sessions"),
                 F.sum(F.col("clicks") + F.col("buys")).cast("long").alias("events")))


def session_funnel_stages_job(spark: SparkSession, base: str) -> DataFrame:
    return session_funnel(_buys(spark, base), _clicks(spark, base))


SESSION_FUNNEL_STAGES_SQL = """
WITH per AS (
  SELECT session_id, sum(c) AS clicks, sum(b) AS buys FROM (
    SELECT session_id, 0 AS c, 1 AS b FROM stored_buy_rows
    UNION ALL SELECT session_id, 1, 0 FROM stored_click_rows) GROUP BY session_id)
SELECT CASE WHEN clicks > 0 AND buys > 0 THEN 'click_and_buy'
            WHEN clicks > 0 THEN 'click_only' ELSE 'buy_only' END AS stage,
       count(*)::BIGINT AS sessions, sum(clicks + buys)::BIGINT AS events
FROM per GROUP BY 1
"""


def hot_sessions(buys: DataFrame, clicks: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Sessions holding at least ``min_share`` of all stored events."""
    per = _per_session_counts(buys, clicks).withColumn("events", F.col("clicks") + F.col("buys"))
    # every row is one event: the total is a plain row count of both tables
    total = _scalar(buys.select(F.lit(1).alias("one")).unionByName(clicks.select(F.lit(1).alias("one")))
                    .agg(F.count(F.lit(1))))
    share = F.col("events").cast("double") / total
    return (per.withColumn("share", share).where(F.col("share") >= F.lit(min_share))
            .select("session_id", "events", "clicks", "buys", "share"))


def hot_session_detection_job(spark: SparkSession, base: str) -> DataFrame:
    return hot_sessions(_buys(spark, base), _clicks(spark, base))


HOT_SESSION_DETECTION_SQL = """
WITH per AS (
  SELECT session_id, sum(c)::BIGINT AS clicks, sum(b)::BIGINT AS buys FROM (
    SELECT session_id, 0 AS c, 1 AS b FROM stored_buy_rows
    UNION ALL SELECT session_id, 1, 0 FROM stored_click_rows) GROUP BY session_id),
tot AS (SELECT (SELECT count(*) FROM stored_buy_rows) + (SELECT count(*) FROM stored_click_rows) AS n)
SELECT session_id, (clicks + buys)::BIGINT AS events, clicks, buys, (clicks + buys) / n::DOUBLE AS share
FROM per, tot WHERE (clicks + buys) / n::DOUBLE >= 0.01
"""


def out_of_range_buys(buys: DataFrame) -> DataFrame:
    """Buys whose price (1-2000) or quantity (1-30) lies outside the producer's ranges, with the reason."""
    bad_price = ~F.col("price").between(1, 2000)
    bad_qty = ~F.col("quantity").between(1, 30)
    reason = (F.when(bad_price & bad_qty, F.lit("both")).when(bad_price, F.lit("price"))
              .otherwise(F.lit("quantity")))
    return buys.where(bad_price | bad_qty).select("idx", "price", "quantity", reason.alias("reason"))


def out_of_range_buy_values_job(spark: SparkSession, base: str) -> DataFrame:
    return out_of_range_buys(_buys(spark, base))


OUT_OF_RANGE_BUY_VALUES_SQL = """
SELECT idx, price, quantity,
       CASE WHEN price NOT BETWEEN 1 AND 2000 AND quantity NOT BETWEEN 1 AND 30 THEN 'both'
            WHEN price NOT BETWEEN 1 AND 2000 THEN 'price' ELSE 'quantity' END AS reason
FROM stored_buy_rows WHERE price NOT BETWEEN 1 AND 2000 OR quantity NOT BETWEEN 1 AND 30
"""


# ------------------------------------------------------------------ estimates

def approx_distinct_sessions(buys: DataFrame, clicks: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct sessions per (event date, kind).

    With ``rsd`` = 1% the estimate stays well inside a 5% relative error; each
    task keeps one fixed-size sketch per group, so memory does not grow with rows.
    """
    b = buys.select(F.lit("buy").alias("kind"), "session_id", "timestamp")
    c = clicks.select(F.lit("click").alias("kind"), "session_id", "timestamp")
    ev = b.unionByName(c).withColumn("event_date", eventtime.event_date(F.col("timestamp")))
    return (ev.where(F.col("event_date").isNotNull())
            .groupBy("event_date", "kind")
            .agg(F.approx_count_distinct("session_id", rsd).cast("double").alias("estimated_sessions")))


def approx_distinct_sessions_per_day_job(spark: SparkSession, base: str) -> DataFrame:
    return approx_distinct_sessions(_buys(spark, base), _clicks(spark, base))


def approx_price_quantiles(buys: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of price and line total (rank error 1/accuracy)."""
    long = buys.select(F.explode(F.array(
        F.struct(F.lit("price").alias("measure"), F.col("price").cast("long").alias("v")),
        F.struct(F.lit("line_total").alias("measure"), line_total().alias("v")))).alias("x"))
    q = F.percentile_approx("x.v", [0.5, 0.9, 0.99], accuracy)
    return (long.groupBy(F.col("x.measure").alias("measure")).agg(q.alias("q"))
            .select("measure", F.col("q")[0].cast("long").alias("p50"),
                    F.col("q")[1].cast("long").alias("p90"), F.col("q")[2].cast("long").alias("p99")))


def approx_price_quantiles_job(spark: SparkSession, base: str) -> DataFrame:
    return approx_price_quantiles(_buys(spark, base))


def heavy_hitter_items(clicks: DataFrame, report_share: float = 0.005, floor_share: float = 0.0025) -> DataFrame:
    """Items with a large share of clicks, with their click counts.

    Counts are combined map-side per task, so the shuffle carries one partial
    count per item and task. The cut-off sits midway between the share that must
    be reported and the share that must not, and the counts are exact.
    """
    items = clicks.where(F.col("item_id").isNotNull())
    n = _scalar(items.agg(F.count(F.lit(1))))
    cut = (report_share + floor_share) / 2
    per = items.groupBy("item_id").agg(F.count(F.lit(1)).alias("c"))
    return per.where(F.col("c") >= F.lit(cut) * n).select(
        "item_id", F.col("c").cast("double").alias("estimated_clicks"))


def approx_heavy_hitter_items_job(spark: SparkSession, base: str) -> DataFrame:
    return heavy_hitter_items(_clicks(spark, base))


def item_price_drift(buys: DataFrame) -> DataFrame:
    """Per item: first and last stored price (by row id), their change, and the
    lowest and highest price seen. All parts combine map-side per item."""
    return (buys.where(F.col("item_id").isNotNull()).groupBy("item_id")
            .agg(F.count(F.lit(1)).alias("buys"),
                 F.min_by("price", "idx").alias("first_price"), F.max_by("price", "idx").alias("last_price"),
                 F.min("price").alias("min_price"), F.max("price").alias("max_price"))
            .withColumn("change", (F.col("last_price").cast("long") - F.col("first_price").cast("long"))))


def item_price_drift_job(spark: SparkSession, base: str) -> DataFrame:
    return item_price_drift(_buys(spark, base))


ITEM_PRICE_DRIFT_SQL = """
SELECT item_id, count(*)::BIGINT AS buys, arg_min(price, idx) AS first_price, arg_max(price, idx) AS last_price,
       min(price) AS min_price, max(price) AS max_price,
       arg_max(price, idx)::BIGINT - arg_min(price, idx)::BIGINT AS change
FROM stored_buy_rows WHERE item_id IS NOT NULL GROUP BY item_id
"""
