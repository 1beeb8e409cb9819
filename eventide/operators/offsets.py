"""Sets of message offsets as bitmaps: one bit per offset, in blocks of 32,768.

Tasks build the bitmaps before anything is shuffled, so a block moves as 4 KB however many messages
it has and however often they are listed. Counts, gaps and differences follow from
the bitmaps, without a sort of the offsets.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..sinks.tables import BatchTable

BLOCK = 1 << 15
_SHIFT = 15


def block_of(offset: Column) -> Column:
    return F.shiftright(offset, _SHIFT)


def place_of(offset: Column) -> Column:
    """The offset's bit in its block."""
    return offset.bitwiseAND(BLOCK - 1)


def bitmap(offset: Column) -> Column:
    """Aggregate: the offsets of one block, nulls left out."""
    return F.bitmap_construct_agg(place_of(offset))


def holds(bits: Column, offset: Column) -> Column:
    """True where a block's bitmap has the bit of ``offset`` (which must lie in that block)."""
    place = place_of(offset)
    byte = F.conv(F.hex(F.substring(bits, F.shiftright(place, 3) + 1, F.lit(1))), 16, 10).cast("long")
    return F.getbit(byte, place.bitwiseAND(7)) == 1


def _gaps_inside(blocks: pa.Array) -> pa.Array:
    """For each bitmap, the pairs of neighbouring set bits with others between them."""
    starts, before, after = [0], [], []
    for bits in blocks:
        places = np.flatnonzero(np.unpackbits(np.frombuffer(bits.as_buffer(), np.uint8), bitorder="little"))
        wide = np.flatnonzero(np.diff(places) > 1)
        before.append(places[wide])
        after.append(places[wide + 1])
        starts.append(starts[-1] + len(wide))
    join = lambda parts: pa.array(np.concatenate([np.zeros(0, np.int64), *parts]), pa.int64())
    pairs = pa.StructArray.from_arrays([join(before), join(after)], ["after", "before"])
    return pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pairs)


def gaps(messages: DataFrame, keys: list[str]) -> DataFrame:
    """Neighbouring offsets of each key with missing ones between them: keys, after_offset, before_offset."""
    blocks = (messages.groupBy(*keys, block_of(F.col("offset")).alias("block"))
              .agg(bitmap(F.col("offset")).alias("bits"), F.min("offset").alias("first"), F.max("offset").alias("last")))
    inside = F.arrow_udf(_gaps_inside, "array<struct<after:long,before:long>>")
    start = F.shiftleft(F.col("block"), _SHIFT)
    # one row per block and key remains for the steps between blocks
    earlier = F.lag("last").over(Window.partitionBy(*keys).orderBy("block"))
    between = F.when(F.col("first") - F.col("earlier") > 1, F.array(F.struct(F.col("earlier").alias("after"), F.col("first").alias("before"))))
    within = F.transform("inside", lambda g: F.struct((g["after"] + start).alias("after"), (g["before"] + start).alias("before")))
    found = (blocks.withColumn("inside", inside("bits")).drop("bits").withColumn("earlier", earlier)
             .select(*keys, F.explode(F.concat(F.coalesce(between, F.array().cast("array<struct<after:long,before:long>>")), within)).alias("gap")))
    return found.select(*keys, F.col("gap.after").alias("after_offset"), F.col("gap.before").alias("before_offset"))


class SeenOffsets:
    """The offsets that a flow has handled, so that a log segment listed again in a later batch adds nothing.

    Each batch adds its bitmaps to a table when all its sinks are done. A batch that is run again before that
    passes whole, and its sinks skip what they have by the batch's key.
    """

    SCHEMA = T.StructType([
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("block", T.LongType(), True),
        T.StructField("bits", T.BinaryType(), True),
    ])
    _KEYS = ["topic", "partition", "block"]

    def __init__(self, spark, path: str):
        self.table = BatchTable(spark, path, self.SCHEMA, "seen_offsets")

    def ensure(self) -> None:
        self.table.ensure()

    def unseen(self, messages: DataFrame) -> DataFrame:
        """The messages whose offsets no earlier batch had."""
        if self.table.top() == 0:
            return messages
        seen = self.table.read().groupBy(*self._KEYS).agg(F.bitmap_or_agg("bits").alias("bits"))
        joined = messages.withColumn("block", block_of(F.col("offset"))).join(seen, self._KEYS, "left")
        return joined.where(F.col("bits").isNull() | ~holds(F.col("bits"), F.col("offset"))).select(*messages.columns)

    def add(self, messages: DataFrame, key: str) -> None:
        blocks = messages.groupBy("topic", "partition", block_of(F.col("offset")).alias("block"))
        self.table.commit(blocks.agg(bitmap(F.col("offset")).alias("bits")), key)
