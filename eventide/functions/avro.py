"""Avro binary codec for the event records, as Spark column work.

Messages are framed: one magic byte, a 4-byte big-endian schema id, then one Avro
binary record. The consumer skips the 5 header bytes unchecked and reads one
record of its topic's schema; trailing bytes are ignored.

Record encoding (Avro 1.x binary): a ``["null", "string"]`` union is a zigzag
varint branch index (0 null, 1 string) followed, for strings, by a zigzag varint
byte length and the UTF-8 bytes; an ``int`` is a bare zigzag varint of at most
five bytes.

Decoding runs in Spark tasks through ``mapInArrow``. Each Arrow batch of message
values is decoded column-wise with numpy: all rows of the batch advance through
the record's fields together, each with its own read position, so the per-row
Python cost is nil. This is the fallback for clusters without the ``spark-avro``
module; the output is identical whichever batch boundaries Spark chooses.

Encoding needs no Python at all: it is plain Spark SQL over the typed columns
(see :func:`encode_record`).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..schemas import BY_NAME, EVENT_FIELDS, INT_FIELDS

HEADER_BYTES = 5

# Reasons a message cannot be decoded.
NULL_VALUE = "null_value"
TOO_SHORT = "too_short"
UNDECODABLE = "undecodable"


# --------------------------------------------------------------------------- decoding

def _read_int(data: np.ndarray, pos: np.ndarray, end: np.ndarray, mask: np.ndarray):
    """Read one Avro ``int`` at ``pos`` for the rows in ``mask``.

    Returns (value int32, position after it, rows that failed). A varint running
    past ``end`` or needing a sixth byte fails, as in the Java decoder; bits above
    32 of a fifth byte are dropped the same way.
    """
    n = len(pos)
    acc = np.zeros(n, dtype=np.uint64)
    newpos = pos.copy()
    more = mask.copy()
    failed = np.zeros(n, dtype=bool)
    for k in range(5):
        p = pos + k
        inside = p < end
        failed |= more & ~inside
        more &= inside
        rows = np.nonzero(more)[0]
        b = np.zeros(n, dtype=np.uint64)
        if rows.size:
            b[rows] = data[p[rows]]
        acc |= np.where(more, (b & np.uint64(0x7F)) << np.uint64(7 * k), np.uint64(0))
        newpos = np.where(more, p + 1, newpos)
        more &= b > 0x7F
    failed |= more
    u = (acc & np.uint64(0xFFFFFFFF)).astype(np.uint32)
    value = ((u >> np.uint32(1)) ^ (np.uint32(0) - (u & np.uint32(1)))).view(np.int32)
    return value, newpos, failed


def _strings(data: np.ndarray, start: np.ndarray, length: np.ndarray, present: np.ndarray) -> pa.Array:
    """Gather the UTF-8 slices of the present rows into an Arrow string array."""
    n = len(start)
    lens = np.where(present, length, 0).astype(np.int64)
    offsets = np.zeros(n + 1, dtype=np.int64)
    np.cumsum(lens, out=offsets[1:])
    total = int(offsets[-1])
    if total:
        gather = np.repeat(start.astype(np.int64) - offsets[:-1], lens) + np.arange(total, dtype=np.int64)
        body = data[gather]
    else:
        body = np.zeros(0, dtype=np.uint8)
    validity = pa.py_buffer(np.packbits(present, bitorder="little"))
    raw = pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), n, [validity, pa.py_buffer(offsets), pa.py_buffer(body)])
    try:
        return raw.cast(pa.string())
    except pa.ArrowInvalid:
        # Malformed UTF-8: replace bad sequences with U+FFFD, as Java's decoder does.
        fixed = [None if v is None else v.decode("utf-8", errors="replace") for v in raw.to_pylist()]
        return pa.array(fixed, type=pa.string())


def decode_values(values: pa.Array, kinds: np.ndarray, layouts: Sequence[Sequence[tuple[str, str]]]):
    """Decode framed Avro messages column-wise.

    ``kinds[i]`` indexes ``layouts`` (or is -1: not decoded, reported as ``None``).
    Returns a dict of Arrow arrays for every field in :data:`EVENT_FIELDS` and an
    ``error`` array (null when the row decoded).
    """
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    if pa.types.is_large_binary(values.type):
        values = values.cast(pa.binary())
    n = len(values)
    bufs = values.buffers()
    offsets = np.frombuffer(bufs[1], dtype=np.int32, count=n + 1, offset=values.offset * 4).astype(np.int64) \
        if bufs[1] is not None else np.zeros(n + 1, dtype=np.int64)
    data = np.frombuffer(bufs[2], dtype=np.uint8) if len(bufs) > 2 and bufs[2] is not None \
        else np.zeros(0, dtype=np.uint8)
    valid = values.is_valid().to_numpy(zero_copy_only=False) if n else np.zeros(0, dtype=bool)
    begin, end = offsets[:-1], offsets[1:]
    size = end - begin

    error = np.full(n, None, dtype=object)
    error[~valid] = NULL_VALUE
    short = valid & (size <= HEADER_BYTES)
    error[short] = TOO_SHORT

    str_cols = {f: (np.zeros(n, np.int64), np.zeros(n, np.int64), np.zeros(n, bool))
                for f in EVENT_FIELDS if f not in INT_FIELDS}
    int_cols = {f: (np.zeros(n, np.int32), np.zeros(n, bool)) for f in INT_FIELDS}
    ok_all = np.zeros(n, dtype=bool)

    for code, layout in enumerate(layouts):
        live = valid & ~short & (kinds == code)
        if not live.any():
            continue
        pos = begin + HEADER_BYTES
        for name, typ in layout:
            if typ == "int":
                val, pos2, failed = _read_int(data, pos, end, live)
                live &= ~failed
                pos = np.where(live, pos2, pos)
                v, p = int_cols[name]
                v[live] = val[live]
                p[live] = True
                continue
            branch, pos2, failed = _read_int(data, pos, end, live)
            live &= ~failed
            live &= (branch == 0) | (branch == 1)
            pos = np.where(live, pos2, pos)
            present = live & (branch == 1)
            length, pos3, failed = _read_int(data, pos, end, present)
            live &= ~failed
            present &= ~failed
            bad = present & ((length < 0) | (pos3 + length.astype(np.int64) > end))
            live &= ~bad
            present &= ~bad
            s, ln, p = str_cols[name]
            s[present] = pos3[present]
            ln[present] = length[present]
            p[present] = True
            pos = np.where(present, pos3 + length.astype(np.int64), pos)
        ok_all |= live
        tried = valid & ~short & (kinds == code)
        error[tried & ~live] = UNDECODABLE

    out = {}
    for f in EVENT_FIELDS:
        if f in INT_FIELDS:
            v, p = int_cols[f]
            mask = p & ok_all
            out[f] = pa.array(v, type=pa.int32(), mask=~mask)
        else:
            s, ln, p = str_cols[f]
            out[f] = _strings(data, s, ln, p & ok_all)
    out["error"] = pa.array(error, type=pa.string())
    return out


def decode_column(df: DataFrame, kind: Column | str, value_col: str = "value",
                  error_col: str = "decode_error") -> DataFrame:
    """Decode the framed Avro ``value_col`` of every row of ``df``.

    ``kind`` is the record kind per row, ``"buy"`` or ``"click"`` (a literal or a
    column); rows whose kind is null are not decoded and get a null error.
    Appends the columns of :data:`EVENT_FIELDS` (fields absent from a kind are null)
    and ``error_col``: null when the row decoded, else ``null_value``,
    ``too_short`` or ``undecodable``. All input columns pass through unchanged.

    Select only the columns you need before calling: the Python stage is a
    barrier to column pruning.
    """
    kind_expr = F.lit(kind) if isinstance(kind, str) and kind in BY_NAME else \
        (F.col(kind) if isinstance(kind, str) else kind)
    names = list(BY_NAME)
    layouts = [BY_NAME[k].wire for k in names]
    code = F.coalesce(F.array_position(F.array(*[F.lit(k) for k in names]), kind_expr).cast("int") - 1,
                      F.lit(-1))
    kind_tmp = "__eventide_kind"
    staged = df.withColumn(kind_tmp, code)
    in_fields = [f for f in staged.schema.fields]
    clash = {f.name for f in in_fields} & set(EVENT_FIELDS + (error_col,))
    if clash:
        raise ValueError(f"decoded field names collide with input columns: {sorted(clash)}")
    out_schema = T.StructType(
        [f for f in in_fields if f.name != kind_tmp]
        + [T.StructField(f, T.IntegerType() if f in INT_FIELDS else T.StringType(), True)
           for f in EVENT_FIELDS]
        + [T.StructField(error_col, T.StringType(), True)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kinds = batch.column(kind_tmp).fill_null(-1).to_numpy(zero_copy_only=False)
            dec = decode_values(batch.column(value_col), kinds, layouts)
            undecided = kinds < 0
            if undecided.any():
                err = dec["error"].to_numpy(zero_copy_only=False)
                err[undecided] = None
                dec["error"] = pa.array(err, type=pa.string())
            cols = [batch.column(f.name) for f in in_fields if f.name != kind_tmp]
            cols += [dec[f] for f in EVENT_FIELDS] + [dec["error"]]
            yield pa.RecordBatch.from_arrays(cols, schema=_arrow_schema(out_schema))

    return staged.mapInArrow(run, out_schema)


def _arrow_schema(schema: T.StructType) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_schema
    return to_arrow_schema(schema)


# --------------------------------------------------------------------------- encoding

def _hex_byte(v: Column) -> Column:
    return F.lpad(F.hex(v), 2, "0")


def varint(z: Column) -> Column:
    """Avro varint bytes of a non-negative long below 2**35 (the zigzag of an int).

    The bytes (7 bits each, low group first, high bit set on all but the last)
    are packed big-endian into one long and turned into bytes in one step.
    """
    z = z.cast("long")
    nbytes = (F.lit(1)
              + (z >= F.lit(1 << 7)).cast("int") + (z >= F.lit(1 << 14)).cast("int")
              + (z >= F.lit(1 << 21)).cast("int") + (z >= F.lit(1 << 28)).cast("int"))
    groups = [F.shiftright(z, 7 * k).bitwiseAND(F.lit(0x7F)) for k in range(5)]
    packed = None
    for n in range(1, 6):
        value = F.lit(0).cast("long")
        for k in range(n):
            byte = groups[k].bitwiseOR(F.lit(0x80)) if k < n - 1 else groups[k]
            value = value + F.shiftleft(byte, 8 * (n - 1 - k))
        packed = F.when(nbytes == n, value) if packed is None else packed.when(nbytes == n, value)
    return F.unhex(F.lpad(F.hex(packed), nbytes * 2, "0"))


def zigzag(v: Column) -> Column:
    """Zigzag mapping of a 32-bit int to a non-negative long."""
    v = v.cast("long")
    return F.shiftleft(v, 1).bitwiseXOR(F.shiftright(v, 63))


def encode_string_union(s: Column) -> Column:
    """A ``["null", "string"]`` union value: index 0 for null, else 1, length, bytes."""
    body = F.encode(s, "UTF-8")
    return F.when(s.isNull(), F.unhex(F.lit("00"))).otherwise(
        F.concat(F.unhex(F.lit("02")), varint(zigzag(F.octet_length(s))), body))


def encode_int(v: Column) -> Column:
    """An Avro ``int``; a missing value is written as 0."""
    return varint(zigzag(F.coalesce(v, F.lit(0))))


def header(schema_id: Column, magic: int = 0) -> Column:
    """Five header bytes: the magic byte and the big-endian 4-byte schema id."""
    word = F.lpad(F.hex(schema_id.cast("long").bitwiseAND(F.lit(0xFFFFFFFF))), 8, "0")
    return F.unhex(F.concat(F.lit(f"{magic:02X}"), word))


def encode_record(kind_name: str, schema_id: Column) -> Column:
    """The framed Avro message of one event of ``kind_name``, from its wire columns.

    A single expression; for large frames prefer :func:`encode_frame`, which stages
    the intermediate values so the generated code stays small.
    """
    kind = BY_NAME[kind_name]
    parts = [header(schema_id)]
    for name, typ in kind.wire:
        parts.append(encode_int(F.col(name)) if typ == "int" else encode_string_union(F.col(name)))
    return F.concat(*parts)


def encode_frame(df: DataFrame, kind: Column, schema_id: Column, out: str = "value") -> DataFrame:
    """Append ``out``: the framed Avro message of each row's event, encoded with the
    schema of ``kind`` (``"buy"`` or ``"click"``) and ``schema_id`` in the header.

    Work is staged in three projections (zigzag values, field pieces, message) so
    every expression refers to the previous stage's columns instead of repeating
    whole subexpressions.
    """
    fields = sorted({f for k in BY_NAME.values() for f, _ in k.wire})
    types = {f: t for k in BY_NAME.values() for f, t in k.wire}
    z = {}
    for f in fields:
        if types[f] == "int":
            z[f"__z_{f}"] = zigzag(F.coalesce(F.col(f), F.lit(0)))
        else:
            z[f"__z_{f}"] = zigzag(F.octet_length(F.col(f)))
    staged = df.withColumns({"__kind": kind, "__hdr": header(schema_id), **z})
    pieces = {}
    for f in fields:
        zc = F.col(f"__z_{f}")
        if types[f] == "int":
            pieces[f"__p_{f}"] = varint(zc)
        else:
            pieces[f"__p_{f}"] = F.when(F.col(f).isNull(), F.unhex(F.lit("00"))).otherwise(
                F.concat(F.unhex(F.lit("02")), varint(zc), F.encode(F.col(f), "UTF-8")))
    staged = staged.withColumns(pieces)
    value = None
    for k in BY_NAME.values():
        msg = F.concat(F.col("__hdr"), *[F.col(f"__p_{f}") for f, _ in k.wire])
        cond = F.col("__kind") == F.lit(k.name)
        value = F.when(cond, msg) if value is None else value.when(cond, msg)
    helper = ["__kind", "__hdr"] + list(z) + list(pieces)
    return staged.withColumn(out, value).drop(*helper)
