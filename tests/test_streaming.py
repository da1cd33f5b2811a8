"""Streaming behaviour: late rows per micro-batch, restart from checkpoints, stream equals batch."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from fulfilment import schemas as S
from fulfilment.operators import enrich as E
from fulfilment.operators import windows as W
from fulfilment.plans import messages as M
from fulfilment.sources.tables import read_stream_folder, read_table
from fulfilment.streaming import queries as Q
from tests.helpers import at, event, frame


def _write_batches(folder: str, batches: list[list[dict]], schema) -> None:
    """One Parquet file per micro-batch, with increasing modification times."""
    os.makedirs(folder, exist_ok=True)
    arrow_schema = pa.schema([(f.name, {"string": pa.string(), "int": pa.int32(), "float": pa.float32(),
                                         "bigint": pa.int64(), "timestamp": pa.timestamp("us", tz="UTC"),
                                         "binary": pa.binary()}[f.dataType.simpleString()])
                              for f in schema.fields])
    for i, rows in enumerate(batches):
        path = f"{folder}/part-{i:04d}.parquet"
        pq.write_table(pa.Table.from_pylist(rows, schema=arrow_schema), path)
        os.utime(path, (1_000_000 + i * 10, 1_000_000 + i * 10))


def _late_script():
    times = [[at(1), at(5.49)], [at(4)], [at(5.5)], [at(5.5) + dt.timedelta(seconds=1)], [at(4.5)], [at(5)], [at(60)]]
    return [[event(f"O{i}{j}", "FAC-001", None, "ORDER_CREATED", 10.0, t) for j, t in enumerate(b)]
            for i, b in enumerate(times)]


def test_late_rows_per_micro_batch_tumbling(spark, tmp_path):
    folder = str(tmp_path / "in")
    _write_batches(folder, _late_script(), S.ORDER_EVENT)
    stream = read_stream_folder(spark, folder, S.ORDER_EVENT, max_files_per_trigger=1)
    q = Q.start_facility_metrics(E.enrich(stream), str(tmp_path / "out"))
    Q.await_all([q])
    got = {r.window_start.strftime("%H:%M"): r.total_orders
           for r in spark.read.parquet(str(tmp_path / "out/facility_metrics")).collect()}
    assert got == {"00:00": 2, "00:05": 4}
    assert Q.dropped_by_watermark(q) == 1


def test_dropped_rows_are_counted_over_restarts(spark, tmp_path):
    import time

    dropped = Q.DroppedRows(spark, str(tmp_path / "dropped"))
    spark.streams.addListener(dropped)
    try:
        for minutes in ([1], [60], [2, 7], [120], [4]):  # late from the third file on, but for minute 120
            frame(spark, [event(f"O{m}", "FAC-001", None, "ORDER_CREATED", 10.0, at(m)) for m in minutes]).coalesce(1).write.mode(
                "append").parquet(str(tmp_path / "in"))
            stream = read_stream_folder(spark, str(tmp_path / "in"), S.ORDER_EVENT)
            Q.await_all([Q.start_facility_metrics(E.enrich(stream), str(tmp_path / "out"))])
        for _ in range(60):  # reports reach listeners a little later
            if [r.dropped for r in dropped.totals().collect()] == [3]:
                return
            time.sleep(0.5)
        raise AssertionError(dropped.totals().collect())
    finally:
        spark.streams.removeListener(dropped)


def test_late_rows_per_micro_batch_sliding(spark, tmp_path):
    folder = str(tmp_path / "in")
    _write_batches(folder, _late_script(), S.ORDER_EVENT)
    stream = read_stream_folder(spark, folder, S.ORDER_EVENT, max_files_per_trigger=1)
    q = Q.start_ml_features(E.enrich(stream), str(tmp_path / "out"))
    Q.await_all([q])
    got = {r.window_start.strftime("%H:%M"): r.rolling_order_volume
           for r in spark.read.parquet(str(tmp_path / "out/ml_features")).collect()}
    assert got == {"23:50": 2, "23:55": 7, "00:00": 7, "00:05": 4}
    assert Q.dropped_by_watermark(q) == 1


def _split_by_rowtime(spark, source_dir, name, parts):
    df = read_table(spark, source_dir, name).toPandas().sort_values("rowtime", kind="mergesort")
    n = len(df)
    return [df.iloc[i * n // parts:(i + 1) * n // parts].to_dict("records") for i in range(parts)]


def test_enrichment_restart_neither_loses_nor_repeats(spark, sf001, tmp_path):
    batches = _split_by_rowtime(spark, sf001, "order_events", 4)
    folder, out = str(tmp_path / "in"), str(tmp_path / "out")
    _write_batches(folder, batches[:2], S.ORDER_EVENT)
    Q.await_all(Q.start_enrichment(read_stream_folder(spark, folder, S.ORDER_EVENT, 1), out))
    _write_batches(folder + "_more", batches[2:], S.ORDER_EVENT)
    for i, f in enumerate(sorted(os.listdir(folder + "_more"))):
        os.rename(f"{folder}_more/{f}", f"{folder}/late-{i:04d}.parquet")
        os.utime(f"{folder}/late-{i:04d}.parquet", (2_000_000 + i, 2_000_000 + i))
    Q.await_all(Q.start_enrichment(read_stream_folder(spark, folder, S.ORDER_EVENT, 1), out))
    streamed = Q.read_enrichment(spark, out).drop("processing_time")
    quarantined = Q.read_enrichment(spark, out, "quarantine")
    assert quarantined.count() == E.quarantined(read_table(spark, sf001, "order_events")).count()
    batch = E.enrich(read_table(spark, sf001, "order_events")).drop("processing_time")
    assert streamed.count() == batch.count()
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0


def test_metrics_stream_equals_batch_closed_windows_after_restart(spark, sf001, tmp_path):
    batches = _split_by_rowtime(spark, sf001, "order_events", 3)
    folder, out = str(tmp_path / "in"), str(tmp_path / "out")
    _write_batches(folder, batches[:1], S.ORDER_EVENT)
    Q.await_all([Q.start_facility_metrics(E.enrich(read_stream_folder(spark, folder, S.ORDER_EVENT, 1)), out)])
    more = str(tmp_path / "more")
    _write_batches(more, batches[1:], S.ORDER_EVENT)
    for i, f in enumerate(sorted(os.listdir(more))):
        os.rename(f"{more}/{f}", f"{folder}/late-{i:04d}.parquet")
        os.utime(f"{folder}/late-{i:04d}.parquet", (2_000_000 + i, 2_000_000 + i))
    Q.await_all([Q.start_facility_metrics(E.enrich(read_stream_folder(spark, folder, S.ORDER_EVENT, 1)), out)])
    streamed = spark.read.parquet(f"{out}/facility_metrics")
    events = E.enrich(read_table(spark, sf001, "order_events"))
    cut = events.agg(F.max("rowtime")).first()[0] - dt.timedelta(seconds=30)
    batch = W.facility_metrics(events).where(F.col("window_end") <= F.lit(cut))
    assert streamed.count() == batch.count()
    assert streamed.exceptAll(batch).count() == 0


def test_decode_stream_drops_redeliveries_across_batches(spark, sf001, tmp_path):
    batches = _split_by_rowtime(spark, sf001, "event_messages", 3)
    # Redeliver a few records of the first batch in the last one.
    batches[2] = batches[2] + batches[0][:5]
    folder, out = str(tmp_path / "in"), str(tmp_path / "out")
    _write_batches(folder, batches, S.EVENT_MESSAGE)
    registry = read_table(spark, sf001, "schema_registry")
    Q.await_all([Q.start_decode(read_stream_folder(spark, folder, S.EVENT_MESSAGE, 1), registry, out)])
    streamed = spark.read.parquet(f"{out}/events").select(*M.DECODED_COLUMNS)
    batch = M.decode(read_table(spark, sf001, "event_messages"), registry).where(
        F.col("reason").isNull()).select(*M.DECODED_COLUMNS)
    assert streamed.count() == batch.count()
    assert streamed.exceptAll(batch).count() == 0


def test_decode_stream_keeps_partitions_that_arrive_far_apart_in_time(spark, sf001, tmp_path):
    records = read_table(spark, sf001, "event_messages")
    rows = records.toPandas().sort_values("kafka_partition", ascending=False)
    batches = [part.to_dict("records") for _, part in rows.groupby("kafka_partition", sort=False)]
    folder, out = str(tmp_path / "in"), str(tmp_path / "out")
    _write_batches(folder, [*batches, batches[0]], S.EVENT_MESSAGE)  # the first partition is delivered again at last
    registry = read_table(spark, sf001, "schema_registry")
    Q.await_all([Q.start_decode(read_stream_folder(spark, folder, S.EVENT_MESSAGE, 1), registry, out)])
    batch = M.decode(records, registry)
    assert spark.read.parquet(f"{out}/quarantine").count() == batch.where("reason is not null").count()
    streamed = spark.read.parquet(f"{out}/events").select(*M.DECODED_COLUMNS)
    batch = batch.where("reason is null").select(*M.DECODED_COLUMNS)
    assert streamed.count() == batch.count()
    assert streamed.exceptAll(batch).count() == 0


def test_order_tracker_counts_late_copies_once_and_keeps_orders_closed(spark, tmp_path):
    from fulfilment.streaming import order_tracker as OT

    first = event("A", "FAC-001", None, "ORDER_CREATED", 10.0, at(0))
    end = event("A", "FAC-001", "ORDER_CREATED", "CANCELLED", 10.0, at(5))
    late = event("A", "FAC-001", "ORDER_CREATED", "FACILITY_ASSIGNED", 10.0, at(2), rowtime=at(300))
    folder, store = str(tmp_path / "in"), str(tmp_path / "store")
    _write_batches(folder, [[first], [end], [dict(first, rowtime=at(200))], [late]], S.ORDER_EVENT)
    Q.await_all([OT.start_order_tracker(read_stream_folder(spark, folder, S.ORDER_EVENT, 1), store)])
    assert [(r.events, r.is_open, r.timed_out) for r in OT.read_tracked_status(spark, store).collect()] == [(3, False, False)]


def test_distinct_orders_stream_equals_batch_for_closed_windows(spark, sf001, tmp_path):
    from fulfilment.operators import sketches as K

    folder, out = str(tmp_path / "in"), str(tmp_path / "out")
    _write_batches(folder, _split_by_rowtime(spark, sf001, "order_events", 2), S.ORDER_EVENT)
    stream = E.enrich(read_stream_folder(spark, folder, S.ORDER_EVENT, 1))
    Q.await_all([Q.write_files(K.distinct_orders(stream), out, str(tmp_path / "ck"))])
    streamed = spark.read.parquet(out)
    events = E.enrich(read_table(spark, sf001, "order_events"))
    cut = events.agg(F.max("rowtime")).first()[0] - dt.timedelta(seconds=30 + 300)
    batch = K.distinct_orders(events).where(F.col("window_start") <= F.lit(cut))
    assert streamed.count() == batch.count()
    assert streamed.exceptAll(batch).count() == 0


def test_event_time_metrics_stream_drops_rows_behind_the_watermark(spark, tmp_path):
    # Made-up arrivals: batch 1 moves event time to 00:06, so a later 00:02 event is too late.
    batches = [[event("A", "FAC-001", None, "ORDER_CREATED", 10.0, at(1)),
                event("B", "FAC-001", None, "ORDER_CREATED", 10.0, at(6))],
               [event("C", "FAC-001", None, "ORDER_CREATED", 10.0, at(7))],
               [event("D", "FAC-001", None, "ORDER_CREATED", 10.0, at(7), event_timestamp=int(at(2).timestamp() * 1000))],
               [event("E", "FAC-001", None, "ORDER_CREATED", 10.0, at(30))]]
    folder, out = str(tmp_path / "in"), str(tmp_path / "out")
    _write_batches(folder, batches, S.ORDER_EVENT)
    stream = E.enrich(read_stream_folder(spark, folder, S.ORDER_EVENT, 1))
    q = Q.start_facility_metrics(stream, out, time_col="event_timestamp")
    Q.await_all([q])
    got = {r.window_start.strftime("%H:%M"): r.total_orders
           for r in spark.read.parquet(f"{out}/facility_metrics").collect()}
    assert got == {"00:00": 1, "00:05": 2}
    assert Q.dropped_by_watermark(q) == 1


def test_stall_episodes_stream_emits_closed_episodes(spark, tmp_path):
    from fulfilment.streaming.jobs import stall_episodes_stream

    stall = [event("S", "FAC-003", "PROCESSING", "PROCESSING", 10.0, at(m)) for m in (3, 4, 12)]
    later = [event("S", "FAC-003", "PROCESSING", "PROCESSING", 10.0, at(40))]
    tail = [event("T", "FAC-001", None, "ORDER_CREATED", 10.0, at(120))]
    folder, out = str(tmp_path / "in"), str(tmp_path / "out")
    _write_batches(folder, [stall, stall[:1], later, tail], S.ORDER_EVENT)
    stream = read_stream_folder(spark, folder, S.ORDER_EVENT, 1)
    Q.await_all([Q.write_files(stall_episodes_stream(stream), out, str(tmp_path / "ck"))])
    eps = sorted((r.stall_events, r.minutes_stuck, r.breached) for r in spark.read.parquet(out).collect())
    assert eps == [(1, 0.0, False), (3, 9.0, True)]


def test_order_tracker_resumes_to_the_full_status(spark, sf001, tmp_path):
    from fulfilment.operators import lifecycle as L
    from fulfilment.streaming import order_tracker as OT

    batches = _split_by_rowtime(spark, sf001, "order_events", 3)
    folder, store = str(tmp_path / "in"), str(tmp_path / "store")
    _write_batches(folder, batches[:1], S.ORDER_EVENT)
    Q.await_all([OT.start_order_tracker(read_stream_folder(spark, folder, S.ORDER_EVENT, 1), store)])
    more = str(tmp_path / "more")
    _write_batches(more, batches[1:], S.ORDER_EVENT)
    for i, f in enumerate(sorted(os.listdir(more))):
        os.rename(f"{more}/{f}", f"{folder}/late-{i:04d}.parquet")
        os.utime(f"{folder}/late-{i:04d}.parquet", (2_000_000 + i, 2_000_000 + i))
    Q.await_all([OT.start_order_tracker(read_stream_folder(spark, folder, S.ORDER_EVENT, 1), store)])
    tracked = OT.read_tracked_status(spark, store).drop("timed_out")
    full = L.order_status(L.lifecycle_events(read_table(spark, sf001, "order_events")))
    assert tracked.exceptAll(full).count() == 0 and full.exceptAll(tracked).count() == 0


def test_pipeline_rerun_leaves_sink_counts_unchanged(spark, sf001, tmp_path):
    from fulfilment.streaming import jobs as J

    out = str(tmp_path / "pipeline")
    J.run_pipeline(spark, Q.read_events_stream(spark, sf001), out)
    first = {r.sink: r.rows for r in J.sink_counts(spark, out, ("enriched_events", "facility_metrics",
                                                                 "ml_features")).collect()}
    J.run_pipeline(spark, Q.read_events_stream(spark, sf001), out)
    second = {r.sink: r.rows for r in J.sink_counts(spark, out, ("enriched_events", "facility_metrics",
                                                                  "ml_features")).collect()}
    assert first == second and first["enriched_events"] > 0


def test_contract_split_accounts_for_every_row_once(spark, odd, tmp_path):
    out = str(tmp_path / "split")
    Q.await_all(Q.start_contract_split(Q.read_events_stream(spark, odd), out))
    valid, quarantine = Q.read_checked(spark, out, "valid"), Q.read_checked(spark, out, "quarantine")
    raw = read_table(spark, odd, "order_events")
    assert valid.count() + quarantine.count() == raw.count()
    labelled = E.contract_violations(raw)
    assert valid.exceptAll(labelled.where("violations = ''").drop("violations")).count() == 0
    assert quarantine.where("violations = ''").count() == 0


def test_pipeline_started_before_any_event_delivers_closed_windows(spark, tmp_path):
    """All queries run side by side from an empty folder, stop and resume."""
    import time

    from fulfilment.streaming import jobs as J

    source, out = str(tmp_path / "in"), str(tmp_path / "out")
    os.makedirs(source)
    os.makedirs(f"{out}/landing")
    batches = [[event(f"O{i}", "FAC-001", None, "ORDER_CREATED", 10.0, at(i))] for i in range(0, 60, 4)]

    def run_until(enough):
        queries = J.run_pipeline(spark, read_stream_folder(spark, source, S.ORDER_EVENT), out, trigger="1 second")
        try:
            for _ in range(60):
                counts = {r.sink: r.rows for r in J.sink_counts(
                    spark, out, ("enriched_events", "facility_metrics", "ml_features")).collect()}
                if enough(counts):
                    return counts
                time.sleep(1)
            raise AssertionError((counts, [(q.exception(), q.lastProgress and q.lastProgress["eventTime"]) for q in queries]))
        finally:
            Q.stop_when_caught_up(queries)

    run_until(lambda n: n["enriched_events"] == 0)
    _write_batches(source, batches, S.ORDER_EVENT)
    run_until(lambda n: n["enriched_events"] == len(batches))
    closed = W.facility_metrics(E.enrich(spark.read.schema(S.ORDER_EVENT).parquet(source))).count() - 1
    counts = run_until(lambda n: n["facility_metrics"] == closed and n["ml_features"] > 0)
    assert counts["enriched_events"] == len(batches)


def test_order_tracker_releases_the_state_of_ended_and_idle_orders(spark, tmp_path):
    """Copies are dropped while their order runs; later ones land again, which shows that its state is gone."""
    from fulfilment.streaming import order_tracker as OT

    created = [event(o, "FAC-001", None, "ORDER_CREATED", 10.0, at(i)) for i, o in enumerate(("open", "ended", "idle"))]
    ended, much_later = event("ended", "FAC-001", "ORDER_CREATED", "CANCELLED", 10.0, at(5)), 2 * 1440
    newest = [event("open", "FAC-001", "ORDER_CREATED", "FACILITY_ASSIGNED", 10.0, at(much_later))]
    source, store = str(tmp_path / "in"), str(tmp_path / "store")
    before, OT.GROUPS = OT.GROUPS, 1  # the orders share a clock
    try:
        landed = []
        for rows in (created, [*created[:2], ended], newest, [*created, ended, *newest]):
            frame(spark, rows).coalesce(1).write.mode("append").parquet(source)
            Q.await_all([OT.start_order_tracker(read_stream_folder(spark, source, S.ORDER_EVENT), store)])
            landed.append(spark.read.schema(S.ORDER_EVENT).parquet(f"{store}/events").count())
    finally:
        OT.GROUPS = before
    assert landed == [3, 4, 5, 8]  # in the end the two events of the ended order and the idle one's land again
    status = {r["order_id"]: (r["events"], r["is_open"], r["timed_out"]) for r in OT.read_tracked_status(spark, store).collect()}
    assert status == {"open": (2, True, False), "ended": (2, False, False), "idle": (1, True, True)}
