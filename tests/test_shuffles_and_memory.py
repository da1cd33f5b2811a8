"""Jobs over all events shuffle their rows once, and hold few of them in memory."""

from __future__ import annotations

import math
import re

import pytest

from fulfilment import session
from fulfilment.operators import lifecycle as L
from fulfilment.operators import quality as Q
from fulfilment.operators import reports as R
from fulfilment.operators import status_table as ST
from fulfilment.plans import core, landing, reports
from fulfilment.sources import sinks
from fulfilment.streaming import jobs as streaming
from fulfilment.streaming import order_tracker as OT
from fulfilment.streaming import queries as SQ
from tests.helpers import at, event, frame, golden_rows


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _one_order(days: int) -> list[dict]:
    """Made-up events: an order that spends a day in each of two states by turns, every event twice."""
    states = ["ORDER_CREATED", *["PROCESSING", "FACILITY_ASSIGNED"] * days][:days]
    events = [event("A", "FAC-001" if i == 0 else "FAC-003", None, s, 1.0, at(1440 * i)) for i, s in enumerate(states)]
    return events + [e | {"rowtime": at(99_999)} for e in events]


def test_time_in_state_over_many_slices(spark):
    got = {r.order_state: (r.facility_id, r.orders, r.mean_minutes)
           for r in L.time_in_state(L.lifecycle_events(frame(spark, _one_order(6)))).collect()}
    assert got == {"ORDER_CREATED": ("FAC-001", 1, 1440.0), "PROCESSING": ("FAC-001", 1, 2880.0),
                   "FACILITY_ASSIGNED": ("FAC-001", 1, 2880.0)}


def test_neighbours_and_status_need_no_further_shuffle_of_events(spark):
    """Events are shuffled by order and slice; what is shuffled after that is smaller."""
    events = L.lifecycle_events(frame(spark, golden_rows()))
    assert len(re.findall(r"Exchange hashpartitioning\(order_id#\d+, slice#\d+L", _plan(events))) == 1
    assert _plan(events).count("Exchange") == 1
    assert _plan(L.order_status(events)).count("Exchange") == 2


def test_merging_a_batch_shuffles_nothing(spark, tmp_path):
    tracker = spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup("merge", "merge a batch")
    try:
        ST.merge_order_events(str(tmp_path), frame(spark, golden_rows() * 2), 0)
        stages = [s for job in tracker.getJobIdsForGroup("merge") for s in tracker.getJobInfo(job).stageIds]
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(stages) == 1
    expected = L.order_status(L.lifecycle_events(frame(spark, golden_rows())))
    assert sorted(ST.read_status(spark, str(tmp_path)).collect()) == sorted(expected.collect())


def test_copies_are_counted_without_a_hash_table(spark):
    twice = [event("A", "FAC-001", None, "ORDER_CREATED", 1.0, at(0), rowtime=at(m)) for m in (7, 3, 5)]
    found = Q.dedupe_events(frame(spark, [*twice, event("B", None, None, None, 1.0, at(0))]))
    assert "HashAggregate" not in _plan(found)
    assert {(r.order_id, r.rowtime.minute, r.copies) for r in found.collect()} == {("A", 3, 3), ("B", 0, 1)}


def _shuffled_rows(spark, action) -> int:
    """Rows that the jobs of ``action`` wrote to shuffles."""
    context = spark.sparkContext
    context.setJobGroup("counted", "count shuffled rows")
    try:
        action()
        context._jsc.sc().listenerBus().waitUntilEmpty()
        tracker, store = context.statusTracker(), context._jsc.sc().statusStore()
        stages = {s for job in tracker.getJobIdsForGroup("counted") for s in tracker.getJobInfo(job).stageIds}
        return sum(store.lastStageAttempt(s).shuffleWriteRecords() for s in stages)
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)


def test_latencies_are_summed_up_before_they_are_shuffled(spark):
    """Made-up events, each an hour later after its event time than the one before, so that no two latencies agree."""
    hours = [event("A", "FAC-001", None, "ORDER_CREATED", 1.0, at(0), rowtime=at(60 * i)) for i in range(3000)]
    found = []
    shuffled = _shuffled_rows(spark, lambda: found.extend(R.latency_summary(frame(spark, hours), "rowtime").collect()))
    (row,) = found
    hour = 3_600_000
    assert (row.events, row.mean_ms, row.max_ms) == (3000, 1499.5 * hour, 2999 * hour)
    assert row.p95_ms == pytest.approx(2849.05 * hour)
    assert shuffled < 1500


@pytest.fixture
def default_files(spark):
    """The session as it is before any job has run."""
    spark.conf.unset("spark.sql.maxConcurrentOutputFileWriters")


JOBS = [
    core.enrich_events,
    reports.processing_latency,
    streaming.run_streaming_jobs,
    streaming.stream_enrich,
    landing.replay_backfill,
    streaming.stream_contract_check,
    landing.bucketed_write,
]


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_partitions_and_buckets_are_written_unsorted(spark, sf001, default_files, job):
    job(spark, sf001)
    assert int(spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")) == sinks.OPEN_FILES


def test_a_year_by_day_is_written_unsorted(spark, default_files, tmp_path):
    year = [event("A", "FAC-001", None, "ORDER_CREATED", 1.0, at(1440 * i)) for i in range(366)]
    landing.land_by_day(frame(spark, year).coalesce(1), str(tmp_path / "events"), "rowtime")
    assert len(list((tmp_path / "events").glob("day=*/*.parquet"))) == 366
    assert int(spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")) >= 366


def test_a_session_may_allow_more_open_files(spark, default_files):
    spark.conf.set("spark.sql.maxConcurrentOutputFileWriters", 100)
    sinks.write_unsorted(spark)
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "100"
    spark.conf.unset("spark.sql.maxConcurrentOutputFileWriters")


def test_the_tracker_shuffles_no_hashes(spark, sf001):
    query = OT.new_events(SQ.read_events_stream(spark, sf001))
    plan = query._jdf.queryExecution().analyzed().toString()
    shuffled = plan[plan.index("RepartitionByExpression"):]
    assert "event_hash" in plan and "event_hash" not in shuffled and "order_hash" not in shuffled


def test_streamed_windows_are_kept_in_more_partitions_for_more_events(spark, sf001, monkeypatch, tmp_path):
    monkeypatch.setattr(session, "EVENTS_PER_TASK", 250)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    queries = streaming.run_pipeline(spark, SQ.read_events_stream(spark, sf001), str(tmp_path))
    expected = math.ceil(SQ.read_enrichment(spark, str(tmp_path)).count() / 250)
    assert expected > int(before)
    assert [q.lastProgress["stateOperators"][0]["numShufflePartitions"] for q in queries[1:]] == [expected] * 2
    assert spark.conf.get("spark.sql.shuffle.partitions") == before


def test_metrics_and_features_are_written_from_more_partitions_for_more_events(spark, sf001, monkeypatch):
    monkeypatch.setattr(session, "EVENTS_PER_TASK", 250)
    before, found, write = spark.conf.get("spark.sql.shuffle.partitions"), {}, sinks.write_bucketed

    def spy(df, table, path, *args, **kwargs):
        found[path.rsplit("/", 1)[1]] = int(spark.conf.get("spark.sql.shuffle.partitions"))
        write(df, table, path, *args, **kwargs)

    monkeypatch.setattr(sinks, "write_bucketed", spy)
    report = landing.bucketed_write(spark, sf001)
    events = report.where("output = 'enriched_events'").selectExpr("sum(rows)").first()[0]
    expected = math.ceil(events / 250)
    assert expected > int(before)
    assert found == {"enriched_events": int(before), "facility_metrics": expected, "ml_features": expected}
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
