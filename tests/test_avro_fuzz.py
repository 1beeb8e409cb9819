"""Property test: the column-wise decoder agrees with the byte-at-a-time reader on
random and mutated messages (made-up bytes, including corrupt ones)."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from avro_reference import decode as reference_decode
from eventide.functions.avro import decode_values
from eventide.schemas import BUY, CLICK


def _varint(n: int) -> bytes:
    z = (n << 1) ^ (n >> 63)
    z &= (1 << 64) - 1
    out = bytearray()
    while True:
        b = z & 0x7F
        z >>= 7
        if z:
            out.append(b | 0x80)
        else:
            out.append(b)
            return bytes(out)


def _encode(layout, values) -> bytes:
    out = bytearray(b"\x00\x00\x00\x00\x01")
    for (name, typ), v in zip(layout, values):
        if typ == "int":
            out += _varint(v)
        elif v is None:
            out += b"\x00"
        else:
            raw = v.encode("utf-8")
            out += b"\x02" + _varint(len(raw)) + raw
    return bytes(out)


text = st.one_of(st.none(), st.text(max_size=40))
ints = st.integers(min_value=-2**31, max_value=2**31 - 1)
buy_record = st.tuples(text, text, text, text, ints, ints)
click_record = st.tuples(text, text, text, text, text)


@st.composite
def messages(draw):
    kind = draw(st.sampled_from([0, 1]))
    layout = BUY.wire if kind == 0 else CLICK.wire
    choice = draw(st.integers(0, 3))
    if choice == 0:
        value = draw(st.one_of(st.none(), st.binary(max_size=60)))
    else:
        value = _encode(layout, draw(buy_record if kind == 0 else click_record))
        if choice == 2 and len(value) > 6:
            cut = draw(st.integers(5, len(value) - 1))
            value = value[:cut]
        elif choice == 3:
            pos = draw(st.integers(5, len(value) - 1))
            value = value[:pos] + bytes([draw(st.integers(0, 255))]) + value[pos + 1:]
    return kind, value


@settings(max_examples=200, deadline=None)
@given(st.lists(messages(), min_size=1, max_size=40))
def test_column_decoder_matches_reader(batch):
    kinds = np.array([k for k, _ in batch])
    values = pa.array([v for _, v in batch], type=pa.binary())
    out = decode_values(values, kinds, [BUY.wire, CLICK.wire])
    rows = pa.table(out).to_pylist()
    for (kind, value), row in zip(batch, rows):
        layout = BUY.wire if kind == 0 else CLICK.wire
        fields, reason = reference_decode(value, layout)
        assert row["error"] == reason
        if fields is not None:
            assert {f: row[f] for f, _ in layout} == fields


def test_sql_encoder_matches_python_encoder(spark):
    from hypothesis import HealthCheck
    from pyspark.sql import functions as F
    from eventide.functions import avro

    @settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
    @given(st.lists(buy_record, min_size=1, max_size=30), st.lists(click_record, min_size=1, max_size=30))
    def check(buys, clicks):
        rows = [(i, "buy", b[0], b[1], b[2], b[3], None, b[4], b[5]) for i, b in enumerate(buys)]
        rows += [(1000 + i, "click", c[0], c[1], c[2], c[4], c[3], None, None) for i, c in enumerate(clicks)]
        df = spark.createDataFrame(rows, "id long, k string, event string, sessionId string, timestamp string, "
                                         "itemId string, category string, price int, quantity int")
        got = {r.id: bytes(r.value) for r in avro.encode_frame(df, F.col("k"), F.lit(1)).collect()}
        for i, b in enumerate(buys):
            assert got[i] == _encode(BUY.wire, b)
        for i, c in enumerate(clicks):
            want = _encode(CLICK.wire, c)
            assert got[1000 + i] == want
    check()
