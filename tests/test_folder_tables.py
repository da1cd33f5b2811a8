"""Streaming jobs read a table that is a folder of part files like one that is a single file."""

from __future__ import annotations

import pytest

from fulfilment.plans import landing
from fulfilment.sources.tables import read_table
from fulfilment.streaming import jobs
from tests.conftest import assert_frames_match, check_against_sql
from tests.test_against_sql import CASES

STREAMS = [name for name in CASES if name.startswith(("stream_", "run_streaming", "warehouse_sink"))]
OTHERS = {"stream_enrich": jobs.stream_enrich, "stream_decode_messages": jobs.stream_decode_messages,
          "stream_stall_episodes": jobs.stream_stall_episodes,
          "stream_facility_metrics_event_time": jobs.stream_facility_metrics_event_time}


@pytest.fixture(scope="module")
def folders(spark, odd, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("folders"))
    for name in ("order_events", "event_messages", "schema_registry"):
        read_table(spark, odd, name).repartition(3).write.parquet(f"{root}/{name}.parquet")
    return root


@pytest.mark.parametrize("name", STREAMS)
def test_same_as_expected_sql(spark, odd, folders, name):
    fn, sql = CASES[name]
    check_against_sql(fn(spark, folders), sql, odd)


@pytest.mark.parametrize("name", OTHERS)
def test_same_as_single_file(spark, odd, folders, name):
    one, many = (OTHERS[name](spark, source).drop("processing_time").toPandas() for source in (odd, folders))
    assert len(one) > 0
    assert_frames_match(many, one)


def test_warehouse_tables_are_read_from_folders(spark, folders):
    assert landing.warehouse_sink(spark, folders).where("name = 'enriched_events'").first()["rows"] > 0
