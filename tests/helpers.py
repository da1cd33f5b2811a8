"""Builders for small hand-made event tables used by the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from fulfilment import schemas as S

DAY = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)

_TYPES = {"FAC-001": ("WAREHOUSE", "us-central"), "FAC-003": ("DARK_KITCHEN", "us-east")}


def at(minutes: float = 0.0) -> dt.datetime:
    return DAY + dt.timedelta(minutes=minutes)


def event(order_id, facility_id, previous_state, order_state, order_value, when: dt.datetime, **over) -> dict:
    ftype, region = _TYPES.get(facility_id, ("WAREHOUSE", "us-west"))
    ms = int(when.timestamp() * 1000)
    row = dict(order_id=order_id, facility_id=facility_id, facility_type=ftype, region=region,
               order_state=order_state, customer_id="CUST-000001", item_count=1, order_value=order_value,
               event_timestamp=ms, previous_state=previous_state, priority_tier="STANDARD", rowtime=when)
    row.update(over)
    return row


def frame(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(rows, S.ORDER_EVENT)


def golden_rows() -> list[dict]:
    """Window edges, the 200 boundary, stalls and the null gate (made-up events)."""
    return [
        event("A", "FAC-001", None, "ORDER_CREATED", 200.0, at(0)),
        event("A", "FAC-001", "ORDER_CREATED", "FACILITY_ASSIGNED", 200.0, at(1)),
        event("A", "FAC-001", "FACILITY_ASSIGNED", "PROCESSING", 200.0, at(5) - dt.timedelta(milliseconds=1)),
        event("A", "FAC-001", "PROCESSING", "IN_TRANSIT", 200.0, at(5)),
        event("A", "FAC-001", "IN_TRANSIT", "DELIVERED", 200.0, at(16)),
        event("B", "FAC-001", None, "ORDER_CREATED", 200.25, at(2)),
        event("B", "FAC-001", "ORDER_CREATED", "CANCELLED", 200.25, at(6)),
        event("C", "FAC-003", None, "ORDER_CREATED", 50.0, at(0.5)),
        event("C", "FAC-003", "ORDER_CREATED", "FACILITY_ASSIGNED", 50.0, at(1.5)),
        event("C", "FAC-003", "PROCESSING", "PROCESSING", 50.0, at(3)),
        event("C", "FAC-003", "PROCESSING", "PROCESSING", 50.0, at(4)),
        event("C", "FAC-003", "PROCESSING", "PROCESSING", 50.0, at(12)),
        event(None, "FAC-001", None, "ORDER_CREATED", 400.0, at(1)),
        event("D", None, None, "ORDER_CREATED", 400.0, at(1)),
        event("E", "FAC-001", None, None, 400.0, at(1)),
    ]
