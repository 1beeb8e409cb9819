"""A plain, byte-at-a-time Avro reader used only to check the column-wise decoder."""

from __future__ import annotations


class Truncated(Exception):
    pass


def _read_int(buf: bytes, pos: int) -> tuple[int, int]:
    n = 0
    for k in range(5):
        if pos >= len(buf):
            raise Truncated("end of data inside an int")
        b = buf[pos]
        pos += 1
        n |= (b & 0x7F) << (7 * k)
        if b < 0x80:
            n &= 0xFFFFFFFF
            v = (n >> 1) ^ -(n & 1)
            return v, pos
    raise Truncated("int longer than five bytes")


def decode(value: bytes | None, layout) -> tuple[dict | None, str | None]:
    """Decode one framed message with ``layout`` [(field, "string"|"int")].

    Returns (fields, None) or (None, reason)."""
    if value is None:
        return None, "null_value"
    if len(value) <= 5:
        return None, "too_short"
    pos = 5
    out = {}
    try:
        for name, typ in layout:
            if typ == "int":
                out[name], pos = _read_int(value, pos)
                continue
            branch, pos = _read_int(value, pos)
            if branch == 0:
                out[name] = None
            elif branch == 1:
                length, pos = _read_int(value, pos)
                if length < 0 or pos + length > len(value):
                    raise Truncated("string runs past the end")
                out[name] = value[pos:pos + length].decode("utf-8", errors="replace")
                pos += length
            else:
                raise Truncated("bad union index")
    except Truncated:
        return None, "undecodable"
    return out, None
