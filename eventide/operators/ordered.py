"""Ordered scans within key groups that stay balanced when one key is huge.

A window ``partitionBy(key).orderBy(t)`` puts every row of a key into one task;
when one session or one topic partition holds a third of all rows, that task
holds a third of the data. These operators split the work in segments instead:

1. Range-partition the rows by ``(key, order)``: a hot key spreads over many
   contiguous segments, and each task holds one segment.
2. Scan each (key, segment) with a window, which is now bounded by the segment.
3. Summarise each (key, segment) in one row and pass the carry between
   consecutive segments of a key with a small window over the summaries
   (at most one row per segment and key).
4. Join the carry back on (key, segment); the large side is already hashed on
   those columns by step 2, so only the summaries move.

The segmented rows are written once to the shared folder so every later step
sees the same segments, also after an executor is lost.

The order must be total within a key for :func:`previous_in_order` to be
deterministic; :func:`fill_forward` only needs ties to agree on the value.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize

SEG = "__seg"


def _segments(df: DataFrame, keys: Sequence[str], order: Sequence[str], segments: int | None,
              within: Callable[[DataFrame], DataFrame] = lambda seg: seg) -> DataFrame:
    """Range-partition and tag each row with its segment number. ``within`` can add
    columns that need no other segment, so that they are computed once.

    The tagged frame is written once to the shared folder: the scan and the
    summaries both read it, and a range partitioner evaluated twice may draw its
    bounds from different samples, which would disagree on the segments.
    """
    n = segments or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return materialize(within(df.repartitionByRange(n, *keys, *order).withColumn(SEG, F.spark_partition_id())),
                       "segments")


def previous_in_order(df: DataFrame, keys: Sequence[str], order: Sequence[str], carry: Sequence[str],
                      prefix: str = "prev_", segments: int | None = None) -> DataFrame:
    """Add ``prefix + c`` for each ``c`` in ``carry``: the value on the previous row of
    the same key in ``order`` (null on a key's first row). Also adds
    ``prefix + "exists"``, true when there is a previous row."""
    seg = _segments(df, keys, order, segments)
    w = Window.partitionBy(*keys, SEG).orderBy(*order)
    packed = F.struct(*[F.col(c).alias(c) for c in carry])
    local = seg.withColumn("__prev", F.lag(packed).over(w)).withColumn("__last", packed)
    summary = (local.groupBy(*keys, SEG)
               .agg(F.max_by("__last", F.struct(*order)).alias("__seg_last")))
    ws = Window.partitionBy(*keys).orderBy(SEG)
    carry_in = summary.select(*keys, SEG, F.lag("__seg_last").over(ws).alias("__carry"))
    joined = local.join(carry_in, [*keys, SEG], "left")
    prev = F.coalesce(F.col("__prev"), F.col("__carry"))
    out = joined.withColumns({f"{prefix}{c}": prev[c] for c in carry})
    out = out.withColumn(f"{prefix}exists", prev.isNotNull())
    return out.drop("__prev", "__last", "__carry", SEG)


def fill_forward(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: Column | str,
                 out: str, segments: int | None = None) -> DataFrame:
    """Add ``out``: the last non-null ``value`` at or before each row of the same key,
    in ``order`` (an as-of lookup within the key)."""
    value = F.col(value) if isinstance(value, str) else value
    seg = _segments(df.withColumn("__v", value), keys, order, segments)
    w = Window.partitionBy(*keys, SEG).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = seg.withColumn("__local", F.last("__v", ignorenulls=True).over(w))
    # one summary row per non-empty (key, segment), null when it holds no value
    ordering = F.when(F.col("__v").isNotNull(), F.struct(*order))
    summary = local.groupBy(*keys, SEG).agg(F.max_by("__v", ordering).alias("__seg_last"))
    ws = Window.partitionBy(*keys).orderBy(SEG).rowsBetween(Window.unboundedPreceding, -1)
    carry_in = summary.select(*keys, SEG, F.last("__seg_last", ignorenulls=True).over(ws).alias("__carry"))
    joined = local.join(carry_in, [*keys, SEG], "left")
    return joined.withColumn(out, F.coalesce(F.col("__local"), F.col("__carry"))) \
        .drop("__v", "__local", "__carry", SEG)


def highest_before(df: DataFrame, order: Sequence[str], value: str, out: str, segments: int | None = None) -> DataFrame:
    """Add ``out``: the highest ``value`` on all rows before each one, in the ``order`` of the whole table."""
    seg = _segments(df, [], order, segments)
    ahead = lambda w: w.rowsBetween(Window.unboundedPreceding, -1)
    local = seg.withColumn("__local", F.max(value).over(ahead(Window.partitionBy(SEG).orderBy(*order))))
    # one row per segment
    peaks = seg.groupBy(SEG).agg(F.max(value).alias("__peak"))
    carry = peaks.select(SEG, F.max("__peak").over(ahead(Window.orderBy(SEG))).alias("__carry"))
    return local.join(F.broadcast(carry), SEG).withColumn(out, F.greatest("__local", "__carry")).drop("__local", "__carry", SEG)


def split_by_gap(df: DataFrame, keys: Sequence[str], t: str, order: Sequence[str], gap_micros: int,
                 out: str = "run_start", segments: int | None = None, end: str | None = None) -> DataFrame:
    """Add ``out``: the time ``t`` of the first row of each row's run, where a run of
    a key breaks when ``t`` moves on by more than ``gap_micros`` from all rows before
    it (``order`` must sort by ``t`` first). Rows can be spans from ``t`` to ``end``.

    Each segment finds its own runs before it is written. A run that begins within the
    gap of an earlier segment's latest time goes on from there, and so has that
    segment's last run start. Only a key that crosses into a segment needs to know
    these two times, so there is at most one such row per segment.
    """
    w = Window.partitionBy(*keys, SEG).orderBy(*order)
    before = lambda window: window.rowsBetween(Window.unboundedPreceding, -1)
    far = lambda start, latest: latest.isNull() | (F.unix_micros(start) - F.unix_micros(latest) > F.lit(gap_micros))

    def own_runs(seg: DataFrame) -> DataFrame:
        starts = seg.withColumn("__latest", F.max(end or t).over(before(w)))
        starts = starts.withColumn("__start", F.when(far(F.col(t), F.col("__latest")), F.col(t)))
        filled = F.last("__start", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
        return starts.withColumn("__run", filled).drop("__latest", "__start")

    seg = _segments(df, keys, order, segments, own_runs)
    ws = before(Window.partitionBy(*keys).orderBy(SEG))
    carry = (seg.groupBy(*keys, SEG).agg(F.max(end or t).alias("__end"), F.max("__run").alias("__last"))
             .withColumn("__carry_t", F.max("__end").over(ws))
             .withColumn("__carry_s", F.max(F.when(far(F.col("__last"), F.col("__carry_t")), F.col("__last"))).over(ws))
             .where(F.col("__carry_t").isNotNull()).select(*keys, SEG, "__carry_t", "__carry_s"))
    own = far(F.col("__run"), F.col("__carry_t"))
    return (seg.join(F.broadcast(carry), [*keys, SEG], "left")
            .withColumn(out, F.when(own, F.col("__run")).otherwise(F.col("__carry_s")))
            .drop("__run", "__carry_t", "__carry_s", SEG))
