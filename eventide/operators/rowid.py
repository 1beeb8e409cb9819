"""Dense row numbering in a global order, without sending all rows to one task.

``row_number()`` over an unpartitioned window moves every row into a single task.
Instead the rows are range-partitioned and sorted by the order (one shuffle), each
task numbers its own rows, and the only data that reaches the driver is one count
per partition, from which each partition's starting number follows. The numbering
is 1..n (plus ``start - 1``) without gaps. The sorted, tagged rows are
written once to the shared folder so the count and the numbering pass see one
partitioning.

Rows tied on the whole order may swap numbers between runs. A row is tied only
with rows equal on every order column, which the callers treat as interchangeable.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import materialize

_PID_SHIFT = 33  # monotonically_increasing_id puts the partition index above bit 33


def with_dense_index(df: DataFrame, order: Sequence[Column | str], name: str = "idx",
                     start: int = 1) -> DataFrame:
    """Add ``name`` numbering the rows ``start, start + 1, ...`` in ``order``."""
    return dense_index(df, order, name, start)[0]


def dense_index(df: DataFrame, order: Sequence[Column | str], name: str = "idx",
                start: int = 1) -> tuple[DataFrame, int]:
    """As :func:`with_dense_index`, also returning the number of rows."""
    spark = df.sparkSession
    # written once: the counts and the numbering must see the same partitioning,
    # and a re-run range partitioner may sample other bounds
    tagged = materialize(df.orderBy(*order).withColumn("__mid", F.monotonically_increasing_id()), "row-ids")
    part = F.shiftright(F.col("__mid"), _PID_SHIFT)
    counts = tagged.groupBy(part.alias("__pid")).agg(F.count(F.lit(1)).alias("n")).collect()
    bases, running = [], start
    for row in sorted(counts, key=lambda r: r["__pid"]):
        bases.append((int(row["__pid"]), running))
        running += int(row["n"])
    if not bases:
        return tagged.drop("__mid").withColumn(name, F.lit(None).cast("long")).where(F.lit(False)), 0
    # one row per partition: its size is bounded by the partition count, not the data
    base_df = spark.createDataFrame(bases, "__pid long, __base long")
    local = F.col("__mid") - F.shiftleft(F.col("__pid"), _PID_SHIFT)
    out = (tagged.withColumn("__pid", part)
           .join(F.broadcast(base_df), "__pid")
           .withColumn(name, (F.col("__base") + local).cast("long")))
    return out.drop("__mid", "__pid", "__base"), running - start


def dense_index_in_place(df: DataFrame, name: str = "idx", start: int = 1) -> tuple[DataFrame, int]:
    """Number rows ``start, start + 1, ...`` in their current partition order,
    without a sort; returns the frame and its row count.

    Meant for a persisted frame (such as one micro-batch): its partitions keep
    their rows, so the per-partition counts taken first match the numbering
    pass. Were a partition recomputed, its rows might come in another order but
    would still fill the same id range, so ids stay unique and gap-free.
    """
    spark = df.sparkSession
    tagged = df.withColumn("__mid", F.monotonically_increasing_id())
    part = F.shiftright(F.col("__mid"), _PID_SHIFT)
    counts = tagged.groupBy(part.alias("__pid")).agg(F.count(F.lit(1)).alias("n")).collect()
    bases, running = [], start
    for row in sorted(counts, key=lambda r: r["__pid"]):
        bases.append((int(row["__pid"]), running))
        running += int(row["n"])
    if not bases:
        return tagged.drop("__mid").withColumn(name, F.lit(None).cast("long")).where(F.lit(False)), 0
    base_df = spark.createDataFrame(bases, "__pid long, __base long")
    local = F.col("__mid") - F.shiftleft(F.col("__pid"), _PID_SHIFT)
    out = (tagged.withColumn("__pid", part)
           .join(F.broadcast(base_df), "__pid")
           .withColumn(name, (F.col("__base") + local).cast("long")))
    return out.drop("__mid", "__pid", "__base"), running - start


def max_id(df: DataFrame, col: str = "idx") -> int:
    """Largest id in ``df`` (0 when empty)."""
    v = df.agg(F.max(col)).first()[0]
    return int(v) if v is not None else 0
