"""Byte-level columns over message values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def unsigned_at(value: Column, pos: int, length: int) -> Column:
    """Big-endian unsigned integer of ``length`` bytes starting at 1-based ``pos``."""
    return F.conv(F.hex(F.substring(value, pos, length)), 16, 10).cast("long")


def magic_byte(value: Column) -> Column:
    """The first byte of a framed message, 0 to 255."""
    return unsigned_at(value, 1, 1).cast("int")


def header_schema_id(value: Column) -> Column:
    """Bytes 2-5 of a framed message as a big-endian signed 32-bit int."""
    u = unsigned_at(value, 2, 4)
    return F.when(u >= F.lit(1 << 31), u - F.lit(1 << 32)).otherwise(u).cast("int")
