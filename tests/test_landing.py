"""Landing jobs: backfills replace only their range and are idempotent; warehouse reruns add nothing."""

from __future__ import annotations

import glob
import os
from collections import Counter

from pyspark.sql import functions as F

from fulfilment import schemas as S
from fulfilment.operators import enrich as E
from fulfilment.operators import windows as W
from fulfilment.plans import landing
from fulfilment.session import new_run_dir
from fulfilment.sources.tables import read_order_events, read_stream_folder
from fulfilment.streaming import queries as Q
from tests.helpers import at, event, frame


OUTPUTS = {"enriched_events": (S.ENRICHED_EVENT, "rowtime"), "facility_metrics": (S.FACILITY_METRICS, "window_start"),
           "ml_features": (S.ML_FEATURES, "window_start")}


def _rows(spark, path, schema, where="true"):
    rows = spark.read.schema(schema).parquet(path).where(where)
    return Counter(map(repr, rows.drop("processing_time", "day").collect()))


def test_backfill_mends_its_range_only_and_is_idempotent(spark, odd):
    run = new_run_dir(spark, "backfill_test")
    events = read_order_events(spark, odd)
    start, end = landing.replay_range(spark, odd)
    lo, hi = F.lit(start).cast("timestamp"), F.lit(end).cast("timestamp")
    # Made-up fault: half of the events were missing when the outputs of the range were written first.
    inside = (F.col("rowtime") >= lo) & (F.col("rowtime") < hi)
    landing.land_outputs_by_day(events.where(~inside | (F.col("item_count") % 2 == 0)), f"{run}/mended")
    landing.land_outputs_by_day(events, f"{run}/right")
    untouched = {p for p in glob.glob(f"{run.removeprefix('file:')}/mended/*/day=*/*.parquet") if f"day={start:%Y-%m-%d}" not in p}
    for _ in range(2):
        landing.backfill(spark, events, f"{run}/mended", start, end)
        for name, (schema, _) in OUTPUTS.items():
            assert _rows(spark, f"{run}/mended/{name}", schema) == _rows(spark, f"{run}/right/{name}", schema)
    assert untouched and all(map(os.path.exists, untouched))


def test_backfill_keeps_stored_rows_outside_its_range(spark, tmp_path):
    rows = [event(f"O{m}", "FAC-001", None, "ORDER_CREATED", 10.0, at(m)) for m in range(0, 60, 5)]
    landing.land_outputs_by_day(frame(spark, rows), str(tmp_path))
    landing.backfill(spark, frame(spark, []), str(tmp_path), at(15), at(30))
    for name, kept in (("enriched_events", 9), ("facility_metrics", 9)):
        assert sum(_rows(spark, f"{tmp_path}/{name}", OUTPUTS[name][0]).values()) == kept


def test_warehouse_rerun_from_checkpoints_adds_no_rows(spark, sf001):
    run = new_run_dir(spark, "warehouse_test")
    db = "warehouse_rerun_test"
    written = []
    for _ in range(2):
        landing.land_warehouse(spark, Q.read_events_stream(spark, sf001), db, f"{run}/warehouse")
        folder = f"{run}/warehouse".removeprefix("file:")
        written.append({f"{d}/{f}" for d, _, files in os.walk(folder) for f in files if f.endswith(".parquet")})
    assert written[0] == written[1] != set()  # nothing new, nothing written
    enriched = spark.table(f"{db}.enriched_events").count()
    metrics = spark.table(f"{db}.facility_metrics").drop("segment")
    assert enriched == E.enrich(read_order_events(spark, sf001)).count()
    batch = W.facility_metrics(E.enrich(read_order_events(spark, sf001)))
    assert metrics.count() == batch.count()
    assert metrics.exceptAll(E.conform(batch, S.FACILITY_METRICS)).count() == 0


def test_warehouse_follows_newer_events_and_keeps_closed_windows(spark, tmp_path):
    source, db = str(tmp_path / "in"), "warehouse_newer_events_test"
    schema = S.FACILITY_METRICS.fieldNames()
    closed = []
    for minutes in ([1, 3, 6], [7, 8, 16], [16.2], [40, 41]):
        rows = [event(f"O{m}", "FAC-001", None, "ORDER_CREATED", 10.0, at(m)) for m in minutes]
        frame(spark, rows).repartition(len(rows)).write.mode("append").parquet(source)
        stream = read_stream_folder(spark, source, S.ORDER_EVENT, 1)  # a file at a time, in any order
        landing.land_warehouse(spark, stream, db, str(tmp_path / "warehouse"))
        events = E.enrich(spark.read.schema(S.ORDER_EVENT).parquet(source))
        stored = spark.table(f"{db}.facility_metrics")
        expected = E.conform(W.facility_metrics(events), S.FACILITY_METRICS)
        assert sorted(stored.select(*schema).collect()) == sorted(expected.collect())
        assert spark.table(f"{db}.enriched_events").count() == events.count()
        now_closed = stored.where("segment != 'open'").collect()
        assert set(closed) <= set(now_closed)
        closed = now_closed
    assert len(closed) == 3


def test_warehouse_corrects_closed_windows_for_late_files(spark, tmp_path):
    source, db = str(tmp_path / "in"), "warehouse_late_files_test"
    for minutes in ([1, 6, 20], [40], [2, 11, 21, 41]):
        frame(spark, [event(f"O{m}", "FAC-001", None, "ORDER_CREATED", 10.0, at(m)) for m in minutes]).write.mode("append").parquet(source)
        landing.land_warehouse(spark, read_stream_folder(spark, source, S.ORDER_EVENT, 1), db, str(tmp_path / "warehouse"))
        expected = E.conform(W.facility_metrics(E.enrich(spark.read.schema(S.ORDER_EVENT).parquet(source))), S.FACILITY_METRICS)
        assert sorted(spark.table(f"{db}.facility_metrics").drop("segment").collect()) == sorted(expected.collect())


def test_backfill_empties_days_that_recompute_to_nothing(spark, tmp_path):
    day = 24 * 60
    rows = [event(f"O{m}", "FAC-001", None, "ORDER_CREATED", 10.0, at(m)) for m in (1, day + 1, 2 * day + 1)]
    landing.land_outputs_by_day(frame(spark, rows), str(tmp_path))
    landing.backfill(spark, frame(spark, [rows[0], rows[2]]), str(tmp_path), at(day), at(2 * day))
    for name, (schema, time) in OUTPUTS.items():
        assert {r[0].day for r in spark.read.schema(schema).parquet(f"{tmp_path}/{name}").select(
            F.timestamp_seconds(F.unix_seconds(time) + 600)).collect()} == {1, 3}


def test_restating_adds_late_events_to_streamed_metrics(spark, tmp_path):
    def created(minute, value=10.0):
        return event(f"O{minute}", "FAC-001", None, "ORDER_CREATED", value, at(minute), rowtime=at(max(minute, 12)))

    path, day = str(tmp_path), 24 * 60
    in_time, late = [created(1), created(6), created(day + 1)], [created(2, 30.0), created(11), created(day + 9)]
    streamed = W.facility_metrics(E.enrich(frame(spark, in_time)), time_col="event_timestamp")
    landing.land_by_day(E.conform(streamed, S.FACILITY_METRICS), path)
    events = frame(spark, in_time + late)
    restated = landing.restate_metrics(spark, events, path).orderBy("window_start").collect()
    assert [(r.window_start.minute, r.total_orders, r.avg_order_value, r.late_events, r.streamed_orders) for r in restated] == [
        (0, 2, 20.0, 1, 1), (10, 1, 10.0, 1, 0)]  # the last window is still open
    stored = _rows(spark, path, S.FACILITY_METRICS)
    complete = E.conform(W.facility_metrics(E.enrich(events), time_col="event_timestamp"), S.FACILITY_METRICS)
    assert stored == Counter(map(repr, complete.where(F.col("window_start") < at(day + 5)).collect()))
    assert landing.restate_metrics(spark, events, path).count() == 0 and _rows(spark, path, S.FACILITY_METRICS) == stored
