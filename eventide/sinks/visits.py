"""Visits followed live over the event flows.

A visit is a session's events with at most 30 minutes between them, clicks and buys together. Every
batch of events changes only the visits near it in time: new events start visits, extend them, or join two into
one, however late they arrive. So the store holds one row per visit, and a batch adds the rows that it changed.

A visit is delivered once it is closed, which is when an event of any session is more than 30 minutes past
its end. When late events change a delivered visit, it is delivered again, and one that is no more (or open
again) is delivered as ``gone``. Applied in order by session and start, deliveries always give the closed visits.
"""

from __future__ import annotations

import datetime as dt
import threading

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import eventtime
from ..operators import ordered
from ..session import materialize
from .tables import BatchTable

GAP = dt.timedelta(minutes=30)
GAP_MICROS = GAP // dt.timedelta(microseconds=1)
KEY = ["session_id", "visit_start"]
VALUES = ["visit_end", "clicks", "buys", "revenue"]
SCHEMA = T.StructType([
    T.StructField("session_id", T.StringType(), True),
    T.StructField("visit_start", T.TimestampType(), True),
    T.StructField("visit_end", T.TimestampType(), True),
    T.StructField("clicks", T.LongType(), True),
    T.StructField("buys", T.LongType(), True),
    T.StructField("revenue", T.LongType(), True),
    T.StructField("gone", T.BooleanType(), True),
    T.StructField("version", T.LongType(), True),
])


def as_visits(rows: DataFrame) -> DataFrame:
    """Each event with a readable time as a visit of its own."""
    buy = F.col("kind") == "buy"
    t = eventtime.event_time(F.col("timestamp"))
    revenue = F.when(buy, F.col("price").cast("long") * F.col("quantity")).otherwise(0)
    return rows.select("session_id", t.alias("visit_start"), t.alias("visit_end"), (~buy).cast("long").alias("clicks"), buy.cast("long").alias("buys"),
                       revenue.alias("revenue")).where("visit_start is not null")


def joined(visits: DataFrame) -> DataFrame:
    """Visits of a session that lie within the gap of each other as one. A busy session spreads over many tasks."""
    runs = ordered.split_by_gap(visits, ["session_id"], "visit_start", ["visit_start", "visit_end"], GAP_MICROS, "run", end="visit_end")
    sums = [F.sum(c).alias(c) for c in VALUES[1:]]
    return runs.groupBy("session_id", F.col("run").alias("start")).agg(F.max("visit_end").alias("visit_end"), *sums).withColumnRenamed("start", "visit_start")


def latest_end(visits: DataFrame) -> int:
    """The latest event time, in microseconds since 1970 (0 without visits). Rows of visits that have changed since do no harm: they end with an event too."""
    return visits.agg(F.max(F.unix_micros("visit_end"))).first()[0] or 0


def closed(clock: int, end: str = "visit_end") -> Column:
    """Whether a visit ended more than the gap before the clock."""
    return F.unix_micros(end) < clock - GAP_MICROS


class VisitStore:
    """All visits so far, and the deliveries of closed ones. Flows may share it."""

    def __init__(self, spark: SparkSession, path: str):
        self.visits = BatchTable(spark, f"{path}/visits", SCHEMA, "visits")
        self.deliveries = BatchTable(spark, f"{path}/deliveries", SCHEMA, "visit_deliveries")
        self._lock = threading.Lock()

    def ensure(self) -> None:
        self.visits.ensure()
        self.deliveries.ensure()

    @staticmethod
    def latest(rows: DataFrame) -> DataFrame:
        """What is left after all changes are applied in order."""
        last = F.max_by(F.struct(*VALUES, "gone"), "version").alias("last")
        return rows.groupBy(*KEY).agg(last).where("not last.gone").select(*KEY, *[f"last.{c}" for c in VALUES])

    def write(self, rows: DataFrame, key: str) -> None:
        with self._lock:
            if not self.visits.committed(key):
                self._write(rows, key)

    def _write(self, rows: DataFrame, key: str) -> None:
        version = F.lit(self.visits.top() + 1).cast("long").alias("version")
        events = materialize(as_visits(rows), "visit-events")
        stored = self.visits.read()
        before = latest_end(stored)
        spans = events.groupBy("session_id").agg(F.min("visit_start").alias("low"), F.max("visit_end").alias("high"))
        # a visit's end only moves on, so rows that end too early can go before the latest ones are found
        near = stored.join(spans, "session_id").where((F.col("visit_end") >= F.col("low") - F.lit(GAP)) & (F.col("visit_start") <= F.col("high") + F.lit(GAP)))
        near = materialize(self.latest(near), "visits-near")
        now = joined(events.unionByName(near))
        # each visit near the batch as it was and as it is now, compared once for both tables
        as_one = lambda visits, name: visits.select(*KEY, F.struct(*VALUES).alias(name))
        both = materialize(as_one(near, "old").join(as_one(now, "new"), KEY, "full"), "visits-now")
        old, new = F.col("old"), F.col("new")
        changed = ~old.eqNullSafe(new)
        change = lambda df, values, gone: df.withColumn("v", values).select(*KEY, *[f"v.{c}" for c in VALUES], gone.alias("gone"), version)

        after = max(before, latest_end(events))
        was_closed, is_closed = (F.coalesce(closed(clock, end), F.lit(False)) for clock, end in ((before, "old.visit_end"), (after, "new.visit_end")))
        due = change(both.where((was_closed != is_closed) | (is_closed & changed)), F.when(is_closed, new).otherwise(old), ~is_closed)
        # visits away from the batch close as time goes on
        away = self.latest(stored.where(~closed(before))).where(closed(after)).join(near.where(~closed(before)), KEY, "left_anti")
        # deliveries first: if the job stops between the two, the next attempt finds the visits as they were
        self.deliveries.commit(due.unionByName(away.select(*KEY, *VALUES, F.lit(False).alias("gone"), version)), key)
        self.visits.commit(change(both.where(changed), F.coalesce(new, old), new.isNull()), key)

    def read(self) -> DataFrame:
        """Every visit so far, and whether it is closed."""
        rows = self.visits.read()
        return self.latest(rows).withColumn("closed", closed(latest_end(rows)))
