"""A set of 64-bit keys as a bit table of fixed size, to drop most rows before an exact join.

The table's size does not depend on the number of keys, so it can be sent to every
task. It answers "maybe" for some keys that are not in the set, never "no" for one that is.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 25
_PROBES = (0, 31)


def bit_table(keys: DataFrame) -> np.ndarray:
    """The bits of all keys in the only column of ``keys``: at most 2**BITS bits (4 MB), whatever the number of keys."""
    key = F.col(keys.columns[0])
    places = F.explode(F.array(*[F.shiftrightunsigned(key, p).bitwiseAND((1 << BITS) - 1) for p in _PROBES]))
    words = (keys.where(key.isNotNull()).select(places.alias("at"))
             .groupBy(F.shiftright("at", 5).alias("word")).agg(F.bit_or(F.expr("shiftleft(1L, cast(at & 31 as int))")).alias("bits")))
    table = np.zeros(1 << (BITS - 5), np.uint32)
    found = words.toArrow()
    table[found["word"].to_numpy()] = found["bits"].to_numpy().astype(np.uint32)
    return table


def maybe_in(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """For each uint64 key, false if it is certainly not in the set."""
    out = np.ones(len(keys), bool)
    for p in _PROBES:
        at = (keys >> np.uint64(p)) & np.uint64((1 << BITS) - 1)
        out &= (table[at >> np.uint64(5)] >> (at & np.uint64(31)).astype(np.uint32)) & np.uint32(1) != 0
    return out


def maybe_member(keys: DataFrame, key: Column) -> Column:
    """True where ``key`` (a long) may be among ``keys``; null counts as not a member."""
    table = keys.sparkSession.sparkContext.broadcast(bit_table(keys))

    def look(column: pa.Array) -> pa.Array:
        found = maybe_in(table.value, column.fill_null(0).to_numpy(zero_copy_only=False).view(np.uint64))
        return pa.array(found & ~column.is_null().to_numpy(zero_copy_only=False))

    return F.arrow_udf(look, "boolean")(key)
