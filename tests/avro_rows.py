"""A plain Avro codec, one value at a time, which the tests compare the library's columnar one with."""

from __future__ import annotations

import struct

from fulfilment.sources.avro import MAGIC, AvroError


def _read_long(buf: bytes, pos: int) -> tuple[int, int]:
    shift = 0
    acc = 0
    for _ in range(10):
        if pos >= len(buf):
            raise AvroError("truncated varint")
        b = buf[pos]
        pos += 1
        acc |= (b & 0x7F) << shift
        if not b & 0x80:
            if acc >> 64:
                raise AvroError("integer beyond 64 bits")
            return (acc >> 1) ^ -(acc & 1), pos
        shift += 7
    raise AvroError("varint too long")


def _read(t, buf: bytes, pos: int):
    if isinstance(t, list):
        idx, pos = _read_long(buf, pos)
        if not 0 <= idx < len(t):
            raise AvroError("union index out of range")
        return _read(t[idx], buf, pos)
    if isinstance(t, dict):
        kind = t["type"]
        if kind == "enum":
            idx, pos = _read_long(buf, pos)
            if not 0 <= idx < len(t["symbols"]):
                raise AvroError("enum index out of range")
            return t["symbols"][idx], pos
        return _read(kind, buf, pos)
    if t == "null":
        return None, pos
    if t in ("int", "long"):
        v, pos = _read_long(buf, pos)
        if t == "int" and not -(2**31) <= v < 2**31:
            raise AvroError("int out of range")
        return v, pos
    if t in ("string", "bytes"):
        n, pos = _read_long(buf, pos)
        if n < 0 or pos + n > len(buf):
            raise AvroError("truncated string")
        raw = buf[pos:pos + n]
        try:
            return (raw.decode("utf-8") if t == "string" else raw), pos + n
        except UnicodeDecodeError as e:
            raise AvroError("invalid utf-8") from e
    if t == "float":
        if pos + 4 > len(buf):
            raise AvroError("truncated float")
        return struct.unpack_from("<f", buf, pos)[0], pos + 4
    if t == "double":
        if pos + 8 > len(buf):
            raise AvroError("truncated double")
        return struct.unpack_from("<d", buf, pos)[0], pos + 8
    if t == "boolean":
        if pos >= len(buf) or buf[pos] > 1:
            raise AvroError("bad boolean")
        return buf[pos] == 1, pos + 1
    raise AvroError(f"unsupported type {t}")


def decode_record(fields, body: bytes) -> dict:
    """Decode exactly one record; leftover bytes are an error."""
    out = {}
    pos = 0
    for name, t, _ in fields:
        out[name], pos = _read(t, body, pos)
    if pos != len(body):
        raise AvroError("trailing bytes")
    return out


def _write_long(v: int, out: bytearray) -> None:
    z = (v << 1) ^ (v >> 63)
    z &= (1 << 64) - 1
    while True:
        b = z & 0x7F
        z >>= 7
        if z:
            out.append(b | 0x80)
        else:
            out.append(b)
            return


def _write(t, v, out: bytearray) -> None:
    if isinstance(t, list):
        for i, branch in enumerate(t):
            if (v is None) == (branch == "null"):
                _write_long(i, out)
                _write(branch, v, out)
                return
        raise AvroError("no union branch for value")
    if isinstance(t, dict):
        if t["type"] == "enum":
            _write_long(t["symbols"].index(v), out)
            return
        _write(t["type"], v, out)
        return
    if t == "null":
        return
    if v is None:
        raise AvroError("NULL in a non-nullable field")
    if t in ("int", "long"):
        _write_long(int(v), out)
    elif t == "string":
        raw = v.encode("utf-8")
        _write_long(len(raw), out)
        out += raw
    elif t == "float":
        out += struct.pack("<f", v)
    elif t == "double":
        out += struct.pack("<d", v)
    elif t == "boolean":
        out.append(1 if v else 0)
    else:
        raise AvroError(f"unsupported type {t}")


def frame(schema_id: int, body: bytes) -> bytes:
    return bytes([MAGIC]) + struct.pack(">I", schema_id) + body


def encode_record(fields, row: dict) -> bytes:
    out = bytearray()
    for name, t, _ in fields:
        _write(t, row[name], out)
    return bytes(out)
