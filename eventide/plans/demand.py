"""Forecast how many units of each item will sell in the next four weeks.

An item's forecast is its mean weekly sales so far, in which recent weeks count more, drawn towards the mean of all items by as
much as ``PRIOR_WEEKS`` weeks of sales would. Items with a short history so get a careful forecast. The same forecast is also made for
the last four weeks from what came before, to compare it with what was sold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import eventtime
from ..session import materialize, read_table

WEEKS = 4
#: Each week counts this share of the week after it.
FADE = 0.98
PRIOR_WEEKS = 4.0


def forecast(weekly: DataFrame, weeks_before: int) -> DataFrame:
    """Expected units per item (item_id, expected_units) in the ``WEEKS`` weeks that follow.

    ``weekly`` has units per item_id and ``age``, the whole weeks before the last day. Only ages from ``weeks_before`` on are read.
    """
    past = weekly.where(F.col("age") >= weeks_before).withColumn("weight", F.pow(F.lit(FADE), F.col("age") - weeks_before))
    items = past.groupBy("item_id").agg(F.sum(F.col("weight") * F.col("units")).alias("sold"))
    # few numbers: the age of the oldest week, and the items and units together
    oldest, = past.agg(F.max("age")).first()
    n, total = items.agg(F.count("*"), F.sum("sold")).first()
    length = sum(FADE**k for k in range((oldest or 0) - weeks_before + 1))
    mean = (total or 0.0) / max(1, n) / max(1.0, length)
    expected = WEEKS * (F.col("sold") + PRIOR_WEEKS * mean) / (length + PRIOR_WEEKS)
    return items.select("item_id", F.greatest(expected, F.lit(0.0)).alias("expected_units"))


def item_demand_forecast(buys: DataFrame) -> DataFrame:
    """Per item with an earlier buy: its expected units in the last four weeks (period ``test``) and in the ``next`` ones."""
    dated = buys.select("item_id", "quantity", eventtime.event_date(F.col("timestamp")).alias("day")).where("day is not null and item_id is not null")
    last = dated.agg(F.max("day")).first()[0]
    age = F.floor(F.datediff(F.lit(last), "day") / 7).cast("int").alias("age")
    weekly = materialize(dated.groupBy("item_id", age).agg(F.sum("quantity").alias("units")), "weekly-units")
    periods = [forecast(weekly, before).select(F.lit(name).alias("period"), F.date_add(F.lit(last), 1 - 7 * before).alias("first_day"), "item_id", "expected_units")
               for name, before in (("test", WEEKS), ("next", 0))]
    return periods[0].union(periods[1])


def item_demand_forecast_job(spark: SparkSession, base: str) -> DataFrame:
    return item_demand_forecast(read_table(spark, base, "shop_buy_rows"))
