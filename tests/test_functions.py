"""Column helpers and the typed-output guard."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fulfilment import schemas as S
from fulfilment.functions import columns as C
from fulfilment.operators import enrich as E
from tests.helpers import at, event, frame


def test_state_position_orders_known_states_and_puts_unknown_last(spark):
    df = spark.createDataFrame([(s,) for s in list(S.ORDER_STATES) + ["processing", "MICRO_HUB", None]],
                               "order_state string")
    got = {r.order_state: r.p for r in df.select("order_state", C.state_position().alias("p")).collect()}
    assert [got[s] for s in S.ORDER_STATES] == [0, 1, 2, 3, 4, 4]
    assert got["processing"] == got["MICRO_HUB"] == got[None] == 5


def test_utc_day_and_window_floor(spark):
    t = dt.datetime(2026, 3, 2, 23, 59, 59, 999000, tzinfo=dt.timezone.utc)
    r = spark.createDataFrame([(t,)], "t timestamp").select(
        C.utc_day("t").alias("d"), C.window_floor(C.epoch_ms("t"), 300_000).alias("w")).first()
    assert r.d == dt.date(2026, 3, 2)
    assert r.w == int(dt.datetime(2026, 3, 2, 23, 55, tzinfo=dt.timezone.utc).timestamp() * 1000)


def test_stall_and_entry_predicates_never_null(spark):
    df = frame(spark, [event("A", "FAC-001", None, "PROCESSING", 1.0, at(0)),
                       event("A", "FAC-001", "PROCESSING", "PROCESSING", 1.0, at(1)),
                       event("A", "FAC-001", "FACILITY_ASSIGNED", "PROCESSING", 1.0, at(2))])
    got = [(r.s, r.e) for r in df.select(C.is_stalled().alias("s"), C.entered_processing().alias("e")).collect()]
    assert got == [(False, False), (True, False), (False, True)]


def test_conform_fails_on_null_in_not_null_column(spark):
    enriched = E.enrich(frame(spark, [event("A", "FAC-001", None, "ORDER_CREATED", 1.0, at(0))])).withColumn(
        "region", F.lit(None).cast("string"))
    with pytest.raises(Exception):
        E.conform(enriched, S.ENRICHED_EVENT).collect()


def test_contract_violations_in_schema_order(spark):
    df = frame(spark, [event(None, "FAC-001", None, "processing", 1.0, at(0), facility_type="MICRO_HUB",
                             priority_tier=None),
                       event("A", "FAC-001", None, "ORDER_CREATED", 1.0, at(0))])
    got = [r.violations for r in E.contract_violations(df).collect()]
    assert got == ["order_id,facility_type,order_state,priority_tier", ""]
