"""Segmented ordered scans against plain windows, with one key holding most rows."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from eventide.operators import ordered, rowid


def _events(spark):
    # made-up events: key "hot" holds about three quarters of all rows
    rng = random.Random(9)
    rows = []
    for i in range(6000):
        key = "hot" if rng.random() < 0.75 else f"k{rng.randint(0, 40)}"
        t = 1_700_000_000 + rng.randint(0, 200_000)
        value = rng.choice([None, i])
        rows.append((key, t, i, value))
    df = spark.createDataFrame(rows, "k string, ts long, i long, v long")
    return df.withColumn("t", F.timestamp_seconds("ts"))


def test_previous_matches_lag(spark):
    df = _events(spark)
    got = ordered.previous_in_order(df, ["k"], ["t", "i"], ["i"], segments=16)
    w = Window.partitionBy("k").orderBy("t", "i")
    want = df.withColumn("want", F.lag("i").over(w))
    bad = got.join(want, ["k", "t", "i"]).where(~F.col("prev_i").eqNullSafe(F.col("want")))
    assert bad.count() == 0 and got.count() == df.count()


def test_fill_forward_matches_last_non_null(spark):
    df = _events(spark)
    got = ordered.fill_forward(df, ["k"], ["t", "i"], "v", "filled", segments=16)
    w = Window.partitionBy("k").orderBy("t", "i").rowsBetween(Window.unboundedPreceding, 0)
    want = df.withColumn("want", F.last("v", ignorenulls=True).over(w))
    bad = got.join(want.select("k", "t", "i", "want"), ["k", "t", "i"]).where(~F.col("filled").eqNullSafe(F.col("want")))
    assert bad.count() == 0


def test_split_by_gap_matches_two_pass_windows(spark):
    df = _events(spark)
    gap = 600 * 1_000_000
    got = ordered.split_by_gap(df, ["k"], "t", ["t", "i"], gap, "start", segments=16)
    w = Window.partitionBy("k").orderBy("t", "i")
    flagged = df.withColumn("p", F.lag("t").over(w)).withColumn(
        "s", F.when(F.col("p").isNull() | (F.unix_micros("t") - F.unix_micros("p") > gap), F.col("t")))
    want = flagged.withColumn("want", F.last("s", ignorenulls=True).over(
        w.rowsBetween(Window.unboundedPreceding, 0)))
    bad = got.join(want.select("k", "t", "i", "want"), ["k", "t", "i"]).where(F.col("start") != F.col("want"))
    assert bad.count() == 0 and got.count() == df.count()


def test_split_by_gap_joins_spans_across_segments(spark):
    """Made-up spans, some longer than several segments and some without times."""
    rng, gap, rows = random.Random(4), 600, []
    for i in range(3000):
        start = None if i % 200 == 0 else rng.randint(0, 2_000_000)
        length = rng.choice([0, 0, 0, 30, 900] + [30_000] * (i % 10 == 0))
        rows.append((rng.choice(["hot", "hot", "hot", "k"]), start, None if start is None else start + length, i))
    want, key, latest, run = {}, None, None, None
    for k, start, end, i in sorted(rows, key=lambda r: (r[0], r[1] is not None, r[1], r[3])):
        if k != key:
            key, latest, run = k, None, None
        if latest is None or start - latest > gap:
            run = start
        latest, want[i] = end if latest is None else max(latest, end), run
    df = spark.createDataFrame(rows, "k string, s long, e long, i long").select("k", "i", F.timestamp_seconds("s").alias("s"), F.timestamp_seconds("e").alias("e"))
    got = ordered.split_by_gap(df, ["k"], "s", ["s", "i"], gap * 1_000_000, "run", segments=40, end="e")
    assert {r.i: r.run for r in got.select("i", F.unix_seconds("run").alias("run")).collect()} == want
    # written once, the rows are read for the result and for the summary of the segments, and only the summary is sorted
    plan = got._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation") == 2 and plan.count("Window") <= 2


def test_dense_ids_have_no_gaps(spark):
    df = _events(spark)
    got = rowid.with_dense_index(df, ["t", "i"], "n", 5)
    ids = sorted(r.n for r in got.select("n").collect())
    assert ids == list(range(5, 5 + df.count()))
    w = Window.orderBy("t", "i")
    check = got.withColumn("want", F.row_number().over(w) + 4).where(F.col("n") != F.col("want"))
    assert check.count() == 0
