"""Avro codec and file round trips, including corrupted frames (made up for the test)."""

from __future__ import annotations

import struct

import pytest
from pyspark.sql import functions as F

from fulfilment import schemas as S
from fulfilment.operators import enrich as E
from fulfilment.plans import messages as M
from fulfilment.sources import avro
from fulfilment.sources.tables import read_table
from tests import avro_rows as rows
from tests.helpers import at, event, frame

V1, V2 = S.avro_order_event_schema(1), S.avro_order_event_schema(2)


def _record(version=2, **over):
    r = dict(order_id="ORD-0000000A", facility_id="FAC-001", facility_type="WAREHOUSE", region="us-west",
             order_state="PROCESSING", customer_id="CUST-00000A", item_count=3, order_value=123.5,
             event_timestamp=1_772_400_000_123, previous_state=None, priority_tier="EXPRESS")
    if version == 1:
        r.pop("priority_tier")
    r.update(over)
    return r


def test_codec_round_trip_both_versions():
    for version, schema in ((1, V1), (2, V2)):
        fields = avro._fields(schema)
        for prev in (None, "FACILITY_ASSIGNED"):
            rec = _record(version, previous_state=prev)
            assert rows.decode_record(fields, rows.encode_record(fields, rec)) == rec


def test_decode_frames_reasons_and_defaults():
    writers = {7: (1, avro._fields(V1)), 8: (2, avro._fields(V2))}
    good1 = rows.frame(7, rows.encode_record(avro._fields(V1), _record(1)))
    good2 = rows.frame(8, rows.encode_record(avro._fields(V2), _record(2)))
    # Made-up corrupt values: truncated body, trailing byte, JSON text without a frame, unknown id, bad enum.
    truncated = good2[:-3]
    trailing = good2 + b"\x00"
    json_text = b'{"order_id": "ORD-1"}'
    unknown = rows.frame(99, rows.encode_record(avro._fields(V2), _record(2)))
    bad_enum = bytearray(good2)
    body = rows.encode_record(avro._fields(V2), _record(2))
    idx = len(rows.encode_record([f for f in avro._fields(V2)[:2]], _record(2)))
    bad_enum = rows.frame(8, body[:idx] + b"\x7e" + body[idx + 1:])
    import pandas as pd

    out = avro.decode_frames(pd.Series([good1, good2, truncated, trailing, json_text, unknown, bad_enum, b"\x00"]),
                             writers, avro._fields(V2))
    assert out["priority_tier"].tolist()[:2] == ["STANDARD", "EXPRESS"]
    assert out["schema_version"].tolist()[:2] == [1, 2]
    reasons = out["reason"].tolist()
    assert reasons[0] is None and reasons[1] is None
    assert reasons[2].startswith("malformed") and reasons[3] == "malformed: trailing bytes"
    assert reasons[4] == "bad_magic" and reasons[5] == "unknown_schema_id"
    assert reasons[6].startswith("malformed") and reasons[7] == "short_frame"


def test_decoded_messages_are_distinct_records(spark, odd):
    records = read_table(spark, odd, "event_messages")
    decoded = M.decode(records, read_table(spark, odd, "schema_registry"))
    distinct = records.dropDuplicates(M.RECORD_KEY).count()
    assert decoded.count() == distinct
    good = decoded.where(F.col("reason").isNull())
    assert good.groupBy("kafka_partition", "kafka_offset").count().where("count > 1").count() == 0
    assert good.where(F.col("order_id").isNull() | F.col("priority_tier").isNull()).count() == 0


def test_published_values_decode_to_their_rows(spark, sf001):
    enriched = E.enrich(read_table(spark, sf001, "order_events"))
    records = M.to_records(enriched, schema_id=42)
    fields = avro._fields(S.avro_enriched_event_schema())
    sample = records.collect()
    assert len(sample) == enriched.count()
    partitions = {}
    for r in sample:
        v = bytes(r.value)
        assert v[0] == 0 and struct.unpack(">I", v[1:5])[0] == 42
        rec = rows.decode_record(fields, v[5:])
        assert bytes(r.key).decode() == rec["facility_id"] == rec["key"]
        assert 0 <= r.partition < 6
        partitions.setdefault(rec["key"], set()).add(r.partition)
    assert all(len(p) == 1 for p in partitions.values())


def test_columnar_encoding_equals_the_plain_codec_byte_for_byte(spark, odd):
    enriched = E.enrich(read_table(spark, odd, "order_events")).withColumn(
        "processing_time", F.unix_millis("processing_time"))
    schema = S.avro_enriched_event_schema()
    fields = avro._fields(schema)
    names = tuple(enriched.columns)
    for r in avro.encode_rows(enriched, schema, 9, names).collect():
        d = r.asDict()
        assert bytes(d["value"]) == rows.frame(9, rows.encode_record(fields, d))
        assert rows.decode_record(fields, bytes(d["value"])[5:]) == {n: d[n] for n, _, _ in fields}


def test_avro_file_write_rejects_unknown_symbol(spark, tmp_path):
    bad = frame(spark, [event("A", "FAC-001", None, "processing", 10.0, at(0))]).select(*S.V2_FIELDS)
    with pytest.raises(Exception):
        avro.write_avro(bad, str(tmp_path / "bad"), V2)


def test_avro_files_v1_read_with_v2_schema_get_default_tier(spark, tmp_path):
    rows = frame(spark, [event("A", "FAC-001", None, "ORDER_CREATED", 10.0, at(0))])
    avro.write_avro(rows.select(*S.V1_FIELDS), str(tmp_path / "v1"), V1)
    back = avro.read_avro(spark, str(tmp_path / "v1"), V2).collect()
    assert back[0].priority_tier == "STANDARD"


def test_decode_job_lands_events_and_quarantine_once(spark, odd):
    from fulfilment.session import new_run_dir

    run = new_run_dir(spark, "decode_test")
    records = read_table(spark, odd, "event_messages")
    M.land_decoded(M.decode(records, read_table(spark, odd, "schema_registry")), run)
    events, quarantine = M.read_decoded(spark, run), M.read_decoded(spark, run, "quarantine")
    assert events.count() + quarantine.count() == records.dropDuplicates(M.RECORD_KEY).count()
    assert quarantine.where(F.col("reason").isNull()).count() == 0 and quarantine.count() > 0


def test_corrupted_values_are_judged_like_by_the_plain_codec():
    """Values with made-up damage: changed, cut and added bytes."""
    import random

    import pandas as pd

    random.seed(4)
    fields, writers = avro._fields(V2), {7: (1, avro._fields(V1)), 8: (2, avro._fields(V2))}
    values = []
    for i in range(4000):
        version = 1 + i % 2
        value = bytearray(rows.frame(6 + version, rows.encode_record(writers[6 + version][1], _record(
            version, order_id="é" * (i % 90), event_timestamp=random.choice([-1, 2**62, i]), item_count=random.choice([0, -(2**31), 2**31 - 1]),
            previous_state=random.choice([None, "", "PROCESSING"])))))
        for _ in range(i % 3):
            value[random.randrange(5, len(value))] = random.randrange(256)
        values.append(bytes(value[:random.choice([len(value), len(value), random.randrange(len(value))])]) + b"x" * (i % 50 == 7))
    out = avro.decode_frames(pd.Series([*values, None]), writers, fields)
    broken = 0
    for value, found in zip(values, out.astype(object).to_dict("records")):
        try:
            if len(value) < 5:
                raise avro.AvroError
            expected = {"priority_tier": "STANDARD"} | rows.decode_record(writers[value[4]][1], value[5:])
        except avro.AvroError:
            broken += 1
            assert found["reason"] is not None and found["order_id"] is None or pd.isna(found["order_id"])
            continue
        assert found["reason"] is None
        for name, x in expected.items():
            y = found[name]
            assert x == y or x != x and pd.isna(y) or x is None and pd.isna(y), (name, x, y)
    assert 1000 < broken < 3500 and out["reason"].iloc[-1] == "short_frame"
    assert len(avro.decode_frames(pd.Series([], dtype=object), writers, fields)) == 0
