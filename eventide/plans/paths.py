"""Sequences of items that many shoppers click in the same order within a visit."""

from __future__ import annotations

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import eventtime
from ..operators import ordered
from ..session import materialize, read_table
from .sessions import VISIT_GAP_SECONDS

LEAST_VISITS, LEAST_SHARE = 3, 1000


def visit_steps(clicks: DataFrame) -> DataFrame:
    """Per visit, its items in the order of the clicks, the same item in a row once: ``steps``."""
    timed = clicks.select("session_id", "idx", "item_id", eventtime.event_time(F.col("timestamp")).alias("t")).where("t is not null and item_id is not null")
    visits = ordered.split_by_gap(timed, ["session_id"], "t", ["t", "idx"], VISIT_GAP_SECONDS * 1_000_000, "visit_start")
    clicked = visits.groupBy("session_id", "visit_start").agg(F.array_sort(F.collect_list(F.struct("t", "idx", "item_id"))).alias("clicks"))
    moved = F.filter("clicks", lambda c, i: (i == 0) | (c["item_id"] != F.get("clicks", i - 1)["item_id"]))
    return clicked.select(F.transform(moved, lambda c: c["item_id"]).alias("steps"))


def frequent_click_paths(clicks: DataFrame) -> DataFrame:
    """Paths of two or more items that at least 3 visits and a thousandth of all visits contain: path, visits.

    Other clicks may lie between those of a path. A visit must fit into one row.
    """
    visits = materialize(visit_steps(clicks), "visit-steps")
    n = visits.count()
    least = max(LEAST_VISITS, -(-n // LEAST_SHARE))
    if n < least:
        return visits.select(F.col("steps").alias("path"), F.lit(0).cast("long").alias("visits")).limit(0)
    # half a visit less than the limit, so that rounding of the share can't move it
    search = PrefixSpan(minSupport=(least - 0.5) / n, maxPatternLength=2**31 - 1, sequenceCol="steps")
    found = search.findFrequentSequentialPatterns(visits.select(F.transform("steps", lambda s: F.array(s)).alias("steps")))
    return found.where(F.size("sequence") > 1).select(F.flatten("sequence").alias("path"), F.col("freq").alias("visits"))


def frequent_click_paths_job(spark: SparkSession, base: str) -> DataFrame:
    return frequent_click_paths(read_table(spark, base, "shop_click_rows"))
