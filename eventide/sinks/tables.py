"""Append-only Parquet tables whose batches Spark commits once.

A table is a partitioned Parquet folder: each batch is a partition of its own, named by the batch's key.
A batch is written with dynamic partition overwrite, which moves it into place when all its
tasks are done, so readers never see half a batch and a repeated write replaces the partition by
the same rows. A batch whose key is already there is skipped.

Batches carry a rising number, ``upto``. In event tables it is the batch's largest row id, so new
ids continue after it without a look at the data.

Flows that flush often leave many small files. :meth:`BatchTable.merge` writes all batches since the last
merge again as one partition with few large files. Its number tells readers which small
batches it stands for, so they see each row once at any moment, and a merge that stops halfway changes nothing.
"""

from __future__ import annotations

import re
import threading
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators import rowid
from ..schemas import BY_NAME, TEXT_WIDTH
from . import fs

MERGED = "merged"
STORED = "stored"
_PARTITION = re.compile(r"/upto=(\d+)/batch=([^/,}]+)")
_KEY = re.compile(r"[\w.-]+")
PARTITION_COLUMNS = T.StructType([T.StructField("upto", T.LongType(), True), T.StructField("batch", T.StringType(), True)])

# Source coordinates kept with every stored event (lineage), after the table columns.
LINEAGE = T.StructType([
    T.StructField("src_topic", T.StringType(), True),
    T.StructField("src_partition", T.IntegerType(), True),
    T.StructField("src_offset", T.LongType(), True),
    T.StructField("src_broker_time", T.TimestampType(), True),
])


class BatchTable:
    """An append-only Parquet table of batches that are committed once.

    One process writes to a table; its flows may share the table object, and commit one at a time.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, name: str | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.name = name or self.path.rsplit("/", 1)[-1]
        self._keys: set[str] | None = None   # committed batches, kept current by commit()
        self._top = self._merged = 0         # the largest number, and that of the last merge
        self._lock = threading.RLock()

    def ensure(self) -> bool:
        """Create the table's folder if it is missing (True) or leave it alone (False)."""
        if fs.exists(self.spark, self.path):
            return False
        fs.mkdirs(self.spark, self.path)
        return True

    # ---------------------------------------------------------------- batches
    def _note(self, upto: int, key: str) -> None:
        self._keys.add(key)
        self._top = max(self._top, upto)
        if key == MERGED:
            self._merged = max(self._merged, upto)

    def _known(self) -> set[str]:
        """Keys of the committed batches. The folder is listed once per table object;
        commits made through it are added as they happen, so a commit costs the same
        however many came before. Call :meth:`refresh` to see batches written by others."""
        with self._lock:
            if self._keys is None:
                self._keys, self._top, self._merged = set(), 0, 0
                for upto, key in _PARTITION.findall(fs.matching(self.spark, f"{self.path}/upto=*/batch=*")):
                    self._note(int(upto), key)
            return self._keys

    def refresh(self) -> None:
        with self._lock:
            self._keys = None

    def committed(self, key: str) -> bool:
        return key in self._known()

    def top(self) -> int:
        """The largest number of a batch so far."""
        with self._lock:
            self._known()
            return self._top

    def commit(self, df: DataFrame, key: str, upto: int | None = None) -> bool:
        """Write ``df`` as batch ``key`` unless that batch is already committed. A batch without rows leaves no trace."""
        if not _KEY.fullmatch(key) or key == MERGED:
            raise ValueError(f"bad batch key {key!r}")
        with self._lock:
            if self.committed(key):
                return False
            upto = self.top() + 1 if upto is None else upto
            self._write(df, key, upto)
            return True

    def _write(self, df: DataFrame, key: str, upto: int) -> None:
        columns = [F.col(f.name).cast(f.dataType) for f in self.schema.fields]
        (df.select(*columns, F.lit(upto).cast("long").alias("upto"), F.lit(key).alias("batch"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("upto", "batch").parquet(self.path))
        with self._lock:
            if self._keys is not None:
                self._note(upto, key)

    def merge(self) -> bool:
        """Write the batches since the last merge again as few large files; False when there is nothing to merge.

        Writers and readers go on meanwhile. The small batches stay on disk for readers that began
        earlier; :meth:`superseded` lists them for removal. Run one merge of a table at a time.
        """
        self.refresh()
        with self._lock:
            upto, start = self.top(), self._merged
        if upto == start:
            return False
        small = self._files().where((F.col("batch") != MERGED) & (F.col("upto") > start) & (F.col("upto") <= upto))
        # Spark cuts rebalanced rows into files of its advisory partition size
        self._write(small.hint("rebalance"), MERGED, upto)
        return True

    def superseded(self) -> list[str]:
        """Folders of batches that a merge has replaced. They may go once no reader from before that merge is left."""
        self.refresh()
        self._known()
        found = _PARTITION.findall(fs.matching(self.spark, f"{self.path}/upto=*/batch=*"))
        return [f"{self.path}/upto={n}/batch={k}" for n, k in found if k != MERGED and int(n) <= self._merged]

    # ---------------------------------------------------------------- reading
    def _files(self) -> DataFrame:
        return self.spark.read.schema(T.StructType(self.schema.fields + PARTITION_COLUMNS.fields)).parquet(self.path)

    def read(self) -> DataFrame:
        """All committed rows, each once: merged files up to the last merge, and the batches after it."""
        if not fs.exists(self.spark, self.path):
            return self.spark.createDataFrame([], self.schema)
        self.refresh()
        self._known()
        merged = F.col("batch") == MERGED
        last = F.lit(self._merged)
        return self._files().where((merged & (F.col("upto") <= last)) | (~merged & (F.col("upto") > last))).drop("upto", "batch")


class EventTable(BatchTable):
    """A stored event table of one kind: ``idx`` plus the table columns, and the
    source coordinates of each row (``src_*``)."""

    def __init__(self, spark: SparkSession, path: str, kind: str, lineage: bool = True):
        k = BY_NAME[kind]
        schema = T.StructType(k.table_schema().fields + (LINEAGE.fields if lineage else []))
        super().__init__(spark, path, schema, k.table)
        self.kind = k

    def adopt(self, existing_path: str) -> bool:
        """Create the table with the rows that earlier runs left at ``existing_path``, if it has no rows yet.

        They keep their ids, and new ids continue after the largest of them."""
        self.ensure()
        if self._known():
            return False
        rows = self.spark.read.parquet(existing_path)
        top = rowid.max_id(rows.select("idx"))
        for f in self.schema.fields:
            if f.name not in rows.columns:
                rows = rows.withColumn(f.name, F.lit(None).cast(f.dataType))
        return top > 0 and self.commit(rows, STORED, top)

    def append(self, rows: DataFrame, key: str, order: Sequence[Column | str] | None = None) -> bool:
        """Number ``rows`` after the largest stored id and commit them as batch ``key``
        (skipped when already committed).

        With ``order`` the ids follow it (a sort); without, they follow the rows'
        current partition order, which is cheaper and meant for persisted batches.
        """
        with self._lock:
            if self.committed(key):
                return False
            start = self.top() + 1
            if order is None:
                numbered, n = rowid.dense_index_in_place(rows, "idx", start)
            else:
                numbered, n = rowid.dense_index(rows, order, "idx", start)
            return n > 0 and self.commit(numbered, key, start + n - 1)

    def register(self, database: str) -> str:
        """List the table in a catalog database, if it isn't there, with text columns of limited width; returns its name.

        The catalog then knows all batches so far, and Spark refuses inserts of longer text.
        """
        name = f"`{database}`.`{self.name}`"
        lineage = [(f.name, f.dataType.simpleString(), None) for f in self.schema.fields if f.name.startswith("src_")]
        columns = [(c, t, width) for _, c, t, width in table_definition(self.kind.name)] + lineage + [("upto", "BIGINT", None), ("batch", "STRING", None)]
        listed = ", ".join(f"`{c}` {f'VARCHAR({width})' if width else t}" for c, t, width in columns)
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({listed}) USING parquet PARTITIONED BY (upto, batch) LOCATION '{self.path}'")
        self.spark.catalog.recoverPartitions(name)
        return name

    def table_rows(self) -> DataFrame:
        """The rows as the table's columns (without lineage)."""
        return self.read().select(*self.kind.table_columns)


QUARANTINE_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType(), True),
    T.StructField("partition", T.IntegerType(), True),
    T.StructField("offset", T.LongType(), True),
    T.StructField("reason", T.StringType(), True),
    T.StructField("value", T.BinaryType(), True),
])


def quarantine_table(spark: SparkSession, path: str) -> BatchTable:
    """The table of messages set aside: topic, partition, offset, reason and the message bytes."""
    return BatchTable(spark, path, QUARANTINE_SCHEMA, "quarantine")


def table_definition(kind: str) -> list[tuple[int, str, str, int | None]]:
    """(ordinal, column, type, max length) of a kind's stored table."""
    k = BY_NAME[kind]
    out = [(1, "idx", "BIGINT", None)]
    for i, (col, src) in enumerate(k.columns, start=2):
        if src in k.int_fields:
            out.append((i, col, "INT", None))
        else:
            out.append((i, col, "STRING", TEXT_WIDTH))
    return out
