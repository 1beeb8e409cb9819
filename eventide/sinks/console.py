"""The console sink: one compact JSON line per kept event, as decoded."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from ..plans.messages import console_lines
from .tables import BatchTable

LINE_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType(), True),
    T.StructField("partition", T.IntegerType(), True),
    T.StructField("offset", T.LongType(), True),
    T.StructField("line", T.StringType(), True),
])


class ConsoleSink:
    """Prints at most ``limit`` lines per batch to the driver's standard output.

    With ``log`` set, every line of every batch is also kept in that table, so the
    console's full output can be audited; printing stays bounded.
    """

    def __init__(self, limit: int = 20, log: BatchTable | None = None, printer=print):
        self.limit = limit
        self.log = log
        self.printer = printer

    def write(self, events: DataFrame, key: str) -> None:
        lines = console_lines(events)
        if self.limit:
            for row in lines.limit(self.limit).collect():
                self.printer(row["line"])
        if self.log is not None:
            self.log.commit(lines, key)
