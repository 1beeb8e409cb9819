"""Score buyers by how recently, how often and for how much they bought."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import eventtime
from ..operators import rowid
from ..session import materialize, read_table
from . import sqlparts as S
from .stored import line_total

LEVELS = 5


def level_starts(values: DataFrame, levels: int = LEVELS) -> list[int]:
    """The values above which the second and each further of ``levels`` equal shares begins.

    ``values`` has one column of longs. The rows are numbered in order, spread over all tasks, and only these few are fetched.
    """
    name = values.columns[0]
    numbered, n = rowid.dense_index(values, [name], "place")
    if not n:
        return []
    places = [-(-n * k // levels) for k in range(1, levels)]
    found = {r["place"]: r[name] for r in numbered.where(F.col("place").isin(places)).collect()}
    return [found[p] for p in places]


def score(value: Column, starts: list[int]) -> Column:
    """1 for the lowest share to the number of shares for the highest; equal values score the same."""
    return sum(((value > s).cast("int") for s in starts), F.lit(1))


def buyer_value_scores(buys: DataFrame) -> DataFrame:
    """Per buyer: last_buy, buys, revenue and a score from 1 to 5 for each, by the share of buyers with less."""
    timed = buys.withColumn("t", eventtime.event_time(F.col("timestamp"))).where("t is not null")
    buyers = materialize(timed.groupBy("session_id").agg(F.max("t").alias("last_buy"), F.count("*").alias("buys"), F.sum(line_total()).alias("revenue")), "buyers")
    measures = {"recency_score": F.unix_micros("last_buy"), "frequency_score": F.col("buys"), "revenue_score": F.col("revenue")}
    scores = {name: score(m, level_starts(buyers.select(m.alias("value")))) for name, m in measures.items()}
    return buyers.withColumns(scores)


def buyer_value_scores_job(spark: SparkSession, base: str) -> DataFrame:
    return buyer_value_scores(read_table(spark, base, "shop_buy_rows"))


BUYER_VALUE_SCORES_SQL = f"""
WITH b AS (SELECT session_id, max({S.event_time('"timestamp"')}) AS last_buy, count(*) AS buys, sum(price::BIGINT * quantity)::BIGINT AS revenue
           FROM shop_buy_rows WHERE {S.event_time('"timestamp"')} IS NOT NULL GROUP BY session_id)
SELECT session_id, last_buy, buys, revenue,
       (1 + 5 * (rank() OVER (ORDER BY last_buy) - 1) // count(*) OVER ())::INTEGER AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY buys) - 1) // count(*) OVER ())::INTEGER AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY revenue) - 1) // count(*) OVER ())::INTEGER AS revenue_score
FROM b
"""
