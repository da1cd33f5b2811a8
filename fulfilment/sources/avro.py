"""Avro I/O: whole tables as Avro files, and registry-framed Avro values of topic records.

Tables are read and written by Spark's Avro file format with an explicit schema, so
enum symbols and NOT NULL fields are enforced on write and defaults are filled on
read. Single message values (a 0 magic byte, a 4-byte big-endian schema id, then
one Avro binary record) are encoded and decoded in Arrow batches, a whole column at a
time: the lengths of all fields give every byte its place, and numpy moves them there.
"""

from __future__ import annotations

import json
import struct
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

# Fully qualified name of Spark's Avro file format, which works where the short name "avro" is not registered.
AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"
MAGIC = 0
HEADER_BYTES = 5


def write_avro(df: DataFrame, path: str, schema_json: str, mode: str = "errorifexists") -> None:
    """Write ``df`` as Avro files under ``schema_json``; a value outside an enum or a NULL in a
    non-union field fails the write."""
    df.write.mode(mode).format(AVRO_FORMAT).option("avroSchema", schema_json).save(path)


def read_avro(spark: SparkSession, path: str, schema_json: str) -> DataFrame:
    """Read Avro files with ``schema_json`` as the reader schema (defaults fill missing fields)."""
    return spark.read.format(AVRO_FORMAT).option("avroSchema", schema_json).load(path)


class AvroError(ValueError):
    pass


def _fields(schema_json: str):
    """Flat record schema -> list of (name, type descriptor, default)."""
    schema = json.loads(schema_json)
    if schema.get("type") != "record":
        raise AvroError("only flat records are supported")
    return [(f["name"], f["type"], f.get("default", _NO_DEFAULT)) for f in schema["fields"]]


_NO_DEFAULT = object()
reader_fields = _fields


Part = tuple[np.ndarray, np.ndarray]  # the bytes of all rows one after another, and how many each row has


def _varints(values: np.ndarray) -> Part:
    """Longs as Avro writes them: zigzag, seven bits a byte, the lowest first."""
    zigzag = ((values << 1) ^ (values >> 63)).view(np.uint64)
    size = 1 + sum((zigzag >= np.uint64(1 << 7 * k)).astype(np.int64) for k in range(1, 10))
    places = np.arange(size.max(initial=1))
    groups = (zigzag[:, None] >> (7 * places).astype(np.uint64)).astype(np.uint8) & 0x7F
    groups |= ((places < size[:, None] - 1) * 0x80).astype(np.uint8)
    return groups[places < size[:, None]], size


def _buffers(column) -> tuple[np.ndarray, np.ndarray]:
    """Offsets and bytes of a column of strings or binaries."""
    import pyarrow as pa

    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    return offsets, np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)


def _encode(t, column) -> list[Part]:
    """A column's bytes in one part or two."""
    import pyarrow as pa
    import pyarrow.compute as pc

    if isinstance(t, list):
        null_at, missing = t.index("null"), np.asarray(column.is_null())
        out = [_varints(np.where(missing, null_at, 1 - null_at))]
        for data, size in _encode(t[1 - null_at], column.drop_null()):
            sizes = np.zeros(len(column), np.int64)
            sizes[~missing] = size
            out.append((data, sizes))
        return out
    if column.null_count:
        raise AvroError("NULL in a non-nullable field")
    if isinstance(t, dict):
        if t["type"] != "enum":
            return _encode(t["type"], column)
        column, t = pc.index_in(column, pa.array(t["symbols"])), "int"
        if column.null_count:
            raise AvroError("value outside the enum")
    if t in ("int", "long"):
        return [_varints(column.cast(pa.int64()).to_numpy(zero_copy_only=False))]
    if t in ("string", "bytes"):
        offsets, data = _buffers(column)
        return [_varints(np.diff(offsets)), (data[offsets[0]:offsets[-1]], np.diff(offsets))]
    kind = {"float": "<f4", "double": "<f8", "boolean": "u1"}.get(t)
    if kind is None:
        raise AvroError(f"unsupported type {t}")
    values = column.to_numpy(zero_copy_only=False).astype(kind)
    return [(values.view(np.uint8), np.full(len(values), values.itemsize))]


def _places(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The positions of each row's ``sizes`` bytes from its start on."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def encode_frames(columns: list, fields, schema_id: int):
    """Framed values of a batch, whose columns are those of ``fields``."""
    import pyarrow as pa

    rows = len(columns[0])
    header = np.frombuffer(bytes([MAGIC]) + struct.pack(">I", schema_id), np.uint8)
    parts = [(np.tile(header, rows), np.full(rows, HEADER_BYTES))]
    for (_, t, _), column in zip(fields, columns):
        parts += _encode(t, column)
    offsets = np.concatenate([[0], np.cumsum(sum(size for _, size in parts))])
    out, at = np.zeros(offsets[-1], np.uint8), offsets[:-1].copy()
    for data, size in parts:
        out[_places(at, size)] = data
        at += size
    return pa.Array.from_buffers(pa.large_binary(), rows, [None, pa.py_buffer(offsets), pa.py_buffer(out)]).cast(pa.binary())


class _Reader:
    """Reads the same field of many values at once; a value that breaks the format gets an ``error`` and is left alone."""

    def __init__(self, data: np.ndarray, at: np.ndarray, end: np.ndarray):
        self.data, self.at, self.end = data, at.copy(), end
        self.good, self.error = np.ones(len(at), bool), np.full(len(at), None, object)

    def fail(self, rows: np.ndarray, why: str) -> None:
        self.error[rows & self.good] = f"malformed: {why}"
        self.good &= ~rows

    def take(self, rows: np.ndarray, size: int, kind: str) -> np.ndarray:
        """The next ``size`` bytes of these rows as one number each."""
        self.fail(rows & (self.at + size > self.end), f"truncated {size}-byte value")
        rows = rows & self.good
        places = np.where(rows, self.at, 0)[:, None] + np.arange(size)
        self.at += size * rows
        return np.ascontiguousarray(self.data[places]).view(kind)[:, 0]

    def long(self, rows: np.ndarray) -> np.ndarray:
        value, more = np.zeros(len(rows), np.uint64), rows & self.good
        for k in range(10):
            self.fail(more & (self.at >= self.end), "truncated varint")
            more &= self.good
            if not more.any():
                break
            byte = np.where(more, self.data[np.where(more, self.at, 0)], 0)
            if k == 9:
                self.fail(byte > 1, "integer beyond 64 bits")
            value |= (byte & 0x7F).astype(np.uint64) << np.uint64(7 * k)
            self.at += more
            more &= byte > 0x7F
        return (value >> np.uint64(1)).view(np.int64) ^ -(value & np.uint64(1)).astype(np.int64)

    def read(self, t, rows: np.ndarray) -> pd.Series:
        """The field's values; those of other or broken rows are missing."""
        if isinstance(t, list):
            branch = self.long(rows)
            self.fail(rows & ((branch < 0) | (branch >= len(t))), "union index out of range")
            return self.read(t[1 - t.index("null")], rows & self.good & (branch != t.index("null")))
        if isinstance(t, dict):
            if t["type"] != "enum":
                return self.read(t["type"], rows)
            index, symbols = self.long(rows), np.array(t["symbols"], object)
            self.fail(rows & ((index < 0) | (index >= len(symbols))), "enum index out of range")
            values = symbols[np.where(rows & self.good, index, 0)]
        elif t in ("int", "long"):
            values = self.long(rows)
            if t == "int":
                self.fail(rows & (values != values.astype(np.int32)), "int out of range")
        elif t in ("string", "bytes"):
            values = self.text(rows, t == "string")
        elif t in ("float", "double"):
            values = self.take(rows, 4 if t == "float" else 8, "<f4" if t == "float" else "<f8")
        elif t == "boolean":
            values = self.take(rows, 1, "u1")
            self.fail(rows & (values > 1), "bad boolean")
            values = values == 1
        else:
            raise AvroError(f"unsupported type {t}")
        column = pd.Series(values)
        if values.dtype != object:  # else missing values would turn numbers into floats
            column = column.convert_dtypes(convert_integer=False, convert_floating=False) if values.dtype.kind == "f" else column.astype(
                {"i": "Int64", "b": "boolean"}[values.dtype.kind])
        return column.where(rows & self.good, None if values.dtype == object else pd.NA if values.dtype.kind != "f" else np.nan)

    def text(self, rows: np.ndarray, decode: bool) -> np.ndarray:
        import pyarrow as pa

        size = self.long(rows)
        self.fail(rows & ((size < 0) | (size > self.end - self.at)), "truncated string")
        size = np.where(rows & self.good, size, 0)
        offsets, data = np.concatenate([[0], np.cumsum(size)]), self.data[_places(self.at, size)]
        self.at += size
        column = pa.Array.from_buffers(pa.large_binary(), len(size), [None, pa.py_buffer(offsets), pa.py_buffer(data)])
        if not decode:
            return column.to_numpy(zero_copy_only=False)
        try:
            return column.cast(pa.large_string()).to_numpy(zero_copy_only=False)
        except pa.ArrowInvalid:  # some text is no UTF-8
            texts = [value.decode("utf-8", "replace") for value in column.to_pylist()]
            self.fail(np.array([text.encode() != value for text, value in zip(texts, column.to_pylist())]), "invalid utf-8")
            return np.array(texts, object)


def decode_frames(values: pd.Series, writers: dict, reader_fields) -> pd.DataFrame:
    """Decode a batch of framed values.

    ``writers`` maps schema id -> (version, writer fields). Reader fields missing from
    the writer take the reader's default. Returns the reader columns, ``schema_version``
    and ``reason`` (NULL when the value decoded).
    """
    import pyarrow as pa

    offsets, data = _buffers(pa.array(values, pa.binary()).fill_null(b""))
    start, end, data = offsets[:-1], offsets[1:], np.append(data, np.zeros(8, np.uint8))  # reads may go beyond the last value
    reason = np.full(len(values), None, object)
    frame = data[start[:, None] + np.arange(HEADER_BYTES)]
    ids = np.ascontiguousarray(frame[:, 1:]).view(">u4")[:, 0].astype(np.int64)
    reason[~np.isin(ids, list(writers))] = "unknown_schema_id"
    reason[frame[:, 0] != MAGIC] = "bad_magic"
    reason[end - start < HEADER_BYTES] = "short_frame"
    decoded = []
    for schema_id, (version, fields) in writers.items():
        rows = np.flatnonzero((ids == schema_id) & pd.isna(reason))
        reader = _Reader(data, start[rows] + HEADER_BYTES, end[rows])
        columns = {name: reader.read(t, reader.good.copy()) for name, t, _ in fields}
        reader.fail(reader.at != reader.end, "trailing bytes")
        reason[rows] = reader.error
        good = reader.good
        out = {name: columns[name][good] if name in columns else pd.Series(
            None if default is _NO_DEFAULT else default, index=np.flatnonzero(good), dtype=object) for name, _, default in reader_fields}
        decoded.append(pd.DataFrame(out | {"schema_version": version}).set_index(rows[good]))
    out = pd.concat([x for x in decoded if len(x)] or decoded).reindex(range(len(values)))
    out["schema_version"] = out["schema_version"].astype("Int32")
    out["reason"] = reason
    return out


def registry_writers(registry: DataFrame) -> dict:
    """Schema id -> (version, fields) from a schema-registry table (a handful of rows)."""
    return {int(r.schema_id): (int(r.version), _fields(r.schema_text))
            for r in registry.select("schema_id", "version", "schema_text").collect()}


def _ship_by_value() -> None:
    """Serialise this module's functions with the task, so Python workers need only pandas."""
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


def decode_messages(records: DataFrame, writers: dict, reader_schema_json: str, reader_spark_schema) -> DataFrame:
    """Decode framed ``msg_value`` of each record; keeps topic, partition, offset and rowtime, adds
    ``schema_version`` and ``reason`` (NULL when decoded).

    Record times pass through Python as microseconds, which no session time zone can shift.
    """
    from pyspark.sql import functions as F

    _ship_by_value()
    reader_fields = _fields(reader_schema_json)
    passthrough = ["topic", "kafka_partition", "kafka_offset", "rowtime"]
    out_schema = (reader_spark_schema.simpleString()[len("struct<"):-1]
                  + ",schema_version:int,reason:string,topic:string,kafka_partition:int,kafka_offset:bigint,rowtime:bigint")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            dec = decode_frames(pdf["msg_value"], writers, reader_fields)
            for c in passthrough:
                dec[c] = pdf[c].values
            yield dec

    framed = records.withColumn("rowtime", F.unix_micros("rowtime")).select("msg_value", *passthrough)
    return framed.mapInPandas(run, out_schema.replace(":", " ")).withColumn("rowtime", F.timestamp_micros("rowtime"))


def encode_rows(df: DataFrame, schema_json: str, schema_id: int, keep: tuple[str, ...] = ()) -> DataFrame:
    """The columns ``keep`` and each row's framed ``value``, which holds the fields of the schema in their order."""
    import pyarrow as pa
    from pyspark.sql import functions as F
    from pyspark.sql import types as T

    fields = _fields(schema_json)
    schema = T.StructType([*(df.schema[name] for name in keep), T.StructField("value", T.BinaryType())])

    def encode(batches):
        for batch in batches:
            if batch.num_rows:
                columns = batch.columns
                yield pa.RecordBatch.from_arrays([*columns[:len(keep)], encode_frames(columns[len(keep):], fields, schema_id)],
                                                 names=[f.name for f in schema])

    _ship_by_value()
    return df.select(*keep, *[F.col(name).alias(f"_{i}") for i, (name, _, _) in enumerate(fields)]).mapInArrow(encode, schema)
