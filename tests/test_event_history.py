"""The event history: the same table whatever is loaded first or again."""

from __future__ import annotations

import os

from fulfilment.plans import event_history as H
from fulfilment.plans import messages as M
from fulfilment.plans.quality import _violations_sql
from fulfilment.schemas import V2_FIELDS
from tests.conftest import assert_frames_match, duck
from tests.helpers import at, event, frame

DAY = 24 * 60


def rows_of(df):
    return sorted(map(repr, df.collect()))


def files(folder):
    return {f"{d}/{f}" for d, _, names in os.walk(folder) for f in names if f.endswith(".parquet")}


def test_all_sources_make_one_table(spark, odd):
    con = duck(odd)
    con.register("decoded", M.decode_event_messages(spark, odd).toPandas())
    fields = ", ".join(V2_FIELDS)
    legacy = fields.replace("priority_tier", "'STANDARD' AS priority_tier")
    expected = con.execute(f"""
        SELECT {fields}, min(rowtime) AS rowtime, CAST(min(rowtime) AS DATE) AS day FROM (
          SELECT {legacy}, rowtime FROM order_events_v1 UNION ALL SELECT {fields}, rowtime FROM order_events
          UNION ALL SELECT {fields}, rowtime FROM order_events_peak
          UNION ALL SELECT {fields}, timezone('UTC', rowtime) FROM decoded)
        WHERE {_violations_sql()} = '' GROUP BY {fields}""").fetchdf()
    assert_frames_match(H.load_event_history(spark, odd).toPandas(), expected)


def test_order_of_loading_and_loading_again_make_no_difference(spark, tmp_path):
    created = [event(f"O{i}", "FAC-001", None, "ORDER_CREATED", 10.0, at(i)) for i in range(3)]
    late = [dict(r, rowtime=at(DAY + i)) for i, r in enumerate(created)]  # copies that arrived a day later
    broken = [event("X", "FAC-001", None, "created", 10.0, at(5)), event(None, "FAC-001", None, "ORDER_CREATED", 10.0, at(5))]
    sources = {"a": frame(spark, late + broken), "b": frame(spark, created[:2] + broken), "c": frame(spark, created[2:])}
    unreadable = spark.createDataFrame([(0, 7, at(3), "unknown schema")], "kafka_partition int, kafka_offset long, rowtime timestamp, reason string")
    results = []
    for i, order in enumerate(("abc", "cba", "bac")):
        out = str(tmp_path / str(i))
        for name in order:
            H.load_sources(spark, {name: sources[name]}, out, unreadable)
        before = files(out)
        H.load_sources(spark, sources, out, unreadable)
        assert files(out) == before != set()
        events, quarantine = (H.read_landed(spark, f"{out}/{t}", s) for t, s in (("events", H.HISTORY), ("quarantine", H.QUARANTINE)))
        results.append((rows_of(events), rows_of(quarantine)))
    assert results[0] == results[1] == results[2]
    assert [r.rowtime for r in events.orderBy("order_id").collect()] == [r["rowtime"].replace(tzinfo=None) for r in created]
    assert sorted((r.source, r.violations) for r in quarantine.collect()) == [
        ("a", "order_id"), ("a", "order_state"), ("b", "order_id"), ("b", "order_state"), ("event_messages", "unknown schema")]
