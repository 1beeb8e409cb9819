"""Seeded synthetic shop events, generated by Spark at any size.

Every field of row ``id`` is drawn from its own 60-bit number: the first 15 hex
digits of ``md5('<seed>:<id>:<field>')``. Draws are uniform, independent across
fields and rows, and depend only on (seed, id, field), so the same (n, seed)
gives the same rows however the work is split. The same arithmetic is plain SQL
in other engines, which makes the tables reproducible outside Spark.

Ranges follow the shop's event producer: session ids 0-1000, item ids
100000-999999, times uniform over [start, end) in UTC with microseconds (written
without a fraction when it is zero), prices 1-2000, quantities 1-30, and a
category that is, with a quarter chance each, ``S``, ``0``, 1-50 or a 9-digit
brand code 100000000-999999999.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..schemas import BY_NAME, fields_from_registry_schema

START, END = "2024-01-01", "2025-02-02"


def draw(seed: int, field: str, id_col: Column | None = None) -> Column:
    """A uniform 60-bit non-negative number for (seed, row id, field)."""
    id_col = F.col("id") if id_col is None else id_col
    key = F.concat_ws(":", F.lit(str(seed)), id_col.cast("string"), F.lit(field))
    return F.conv(F.substring(F.md5(key), 1, 15), 16, 10).cast("long")


def uniform_int(seed: int, field: str, lo: int, hi: int) -> Column:
    """A uniform integer in [lo, hi] for (seed, row id, field)."""
    return (F.lit(lo) + F.pmod(draw(seed, field), F.lit(hi - lo + 1))).cast("long")


def span_micros(start: str, end: str) -> int:
    """Microseconds from midnight of ``start`` to midnight of ``end``."""
    a = dt.datetime.fromisoformat(start)
    b = dt.datetime.fromisoformat(end)
    return int((b - a).total_seconds()) * 1_000_000


def event_time_text(seed: int, start: str = START, end: str = END) -> Column:
    """ISO-8601 UTC text of a uniform time in [start, end), computed without time zones."""
    off = F.pmod(draw(seed, "timestamp"), F.lit(span_micros(start, end)))
    base = F.to_timestamp_ntz(F.lit(f"{start} 00:00:00"))
    t = F.timestamp_add("MICROSECOND", off, base)
    frac = F.pmod(off, F.lit(1_000_000))
    tail = F.when(frac == 0, F.lit("")).otherwise(F.concat(F.lit("."), F.lpad(frac.cast("string"), 6, "0")))
    return F.concat(F.date_format(t, "yyyy-MM-dd'T'HH:mm:ss"), tail, F.lit("Z"))


def category_text(seed: int) -> Column:
    """A category code: 'S', '0', 1-50 or a 9-digit brand code, a quarter chance each."""
    form = F.pmod(draw(seed, "category_form"), F.lit(4))
    return (F.when(form == 0, F.lit("S"))
            .when(form == 1, F.lit("0"))
            .when(form == 2, uniform_int(seed, "category_small", 1, 50).cast("string"))
            .otherwise(uniform_int(seed, "category_brand", 100000000, 999999999).cast("string")))


def _field(kind: str, name: str, seed: int) -> Column:
    if name == "event":
        return F.lit(kind)
    if name == "sessionId":
        return uniform_int(seed, "sessionId", 0, 1000).cast("string")
    if name == "itemId":
        return uniform_int(seed, "itemId", 100000, 999999).cast("string")
    if name == "timestamp":
        return event_time_text(seed)
    if name == "category":
        return category_text(seed)
    if name == "price":
        return uniform_int(seed, "price", 1, 2000).cast("int")
    if name == "quantity":
        return uniform_int(seed, "quantity", 1, 30).cast("int")
    raise ValueError(f"no generator for field {name}")


def registry_fields(subjects: DataFrame, kind: str) -> list[str]:
    """Field names, in order, of the latest registered schema of the kind's topic."""
    subject = f"{BY_NAME[kind].topic}-value"
    row = (subjects.where(F.col("subject") == subject).orderBy(F.col("version").desc())
           .select("schema").first())
    if row is None:
        return BY_NAME[kind].wire_names
    return [f for f, _ in fields_from_registry_schema(row["schema"])]


def generate_events(ids: DataFrame, kind: str, seed: int, fields: list[str]) -> DataFrame:
    """One synthetic event of ``kind`` per row of ``ids`` (a column ``id``)."""
    return ids.select("id", *[_field(kind, f, seed).alias(f) for f in fields])


def generate_kind(spark: SparkSession, kind: str, n: int, seed: int, subjects: DataFrame | None = None) -> DataFrame:
    """``n`` seeded synthetic events of ``kind``, fields in the registered schema's order."""
    fields = registry_fields(subjects, kind) if subjects is not None else BY_NAME[kind].wire_names
    return generate_events(spark.range(n), kind, seed, fields)


def event_mix(ids: DataFrame, seed: int, subjects: DataFrame | None = None) -> DataFrame:
    """Each row a buy or a click with equal, independent chance, tagged with its topic;
    fields a kind does not have are null. Works on a stream of ids as well."""
    is_buy = F.pmod(draw(seed, "topic"), F.lit(2)) == 0
    cols = ["event", "sessionId", "timestamp", "itemId", "category", "price", "quantity"]
    names = {k: (registry_fields(subjects, k) if subjects is not None else BY_NAME[k].wire_names)
             for k in ("buy", "click")}
    out = [F.when(is_buy, F.lit("buy_events")).otherwise(F.lit("click_events")).alias("topic")]
    for c in cols:
        b = _field("buy", c, seed) if c in names["buy"] else F.lit(None)
        k = _field("click", c, seed) if c in names["click"] else F.lit(None)
        typ = "int" if c in ("price", "quantity") else "string"
        out.append(F.when(is_buy, b).otherwise(k).cast(typ).alias(c))
    return ids.select("id", *out)


def rate_ids(spark: SparkSession, rows_per_second: int) -> DataFrame:
    """A stream of ids 0, 1, 2, ... at a chosen rate."""
    return (spark.readStream.format("rate").option("rowsPerSecond", rows_per_second).load()
            .select(F.col("value").alias("id")))


def encode_mix(mix: DataFrame, subjects: DataFrame) -> DataFrame:
    """Framed Avro messages (id, topic, value) for rows of :func:`event_mix`, each with
    the registry id of its topic's schema; works on a stream of rows as well."""
    from ..functions import avro
    from ..plans.messages import own_schema_ids
    staged = mix.join(F.broadcast(own_schema_ids(subjects)), "topic", "left")
    kind = F.when(F.col("topic") == F.lit(BY_NAME["buy"].topic), F.lit("buy")).otherwise(F.lit("click"))
    return avro.encode_frame(staged, kind, F.col("own_id")).select("id", "topic", "value")


def publish_mix_stream(spark: SparkSession, rows_per_second: int, seed: int, subjects: DataFrame,
                       path: str, checkpoint: str, total: int | None = None):
    """Start a stream that generates events at a chosen rate, encodes them and appends
    them to a Parquet topic log at ``path`` (one folder per topic). With ``total`` the
    stream keeps only ids below it, so its output equals the table of that size."""
    ids = rate_ids(spark, rows_per_second)
    if total is not None:
        ids = ids.where(F.col("id") < F.lit(total))
    encoded = encode_mix(event_mix(ids, seed, subjects), subjects)
    log = encoded.select(F.lit(None).cast("binary").alias("key"), "value", "topic", "id")
    return (log.writeStream.format("parquet").partitionBy("topic").option("path", path)
            .option("checkpointLocation", checkpoint).start())
