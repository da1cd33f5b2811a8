"""Hand-computed expectations for enrichment, metrics and features on the golden rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fulfilment.operators import enrich as E
from fulfilment.operators import windows as W
from tests.helpers import at, event, frame, golden_rows


@pytest.fixture(scope="module")
def enriched(spark):
    return E.enrich(frame(spark, golden_rows())).cache()


def test_gate_drops_rows_missing_critical_fields(enriched):
    assert enriched.count() == 12
    assert enriched.where(F.col("order_id").isNull() | F.col("facility_id").isNull()
                          | F.col("order_state").isNull()).count() == 0


def test_high_value_is_strictly_above_200(enriched):
    flags = {(r.order_id, r.order_value): r.is_high_value for r in enriched.select(
        "order_id", "order_value", "is_high_value").distinct().collect()}
    assert flags[("A", 200.0)] is False
    assert flags[("B", 200.25)] is True


def test_empty_strings_pass_the_gate(spark):
    rows = [event("", "", None, "", 10.0, at(0))]
    assert E.enrich(frame(spark, rows)).count() == 1


def test_quarantine_takes_rows_missing_region_or_customer(spark):
    rows = [event("A", "FAC-001", None, "ORDER_CREATED", 10.0, at(0), region=None),
            event("B", "FAC-001", None, "ORDER_CREATED", 10.0, at(0), customer_id=None),
            event("C", "FAC-001", None, "ORDER_CREATED", 10.0, at(0))]
    df = frame(spark, rows)
    assert E.enrich(df).count() == 1
    q = {r.order_id: r.reason for r in E.quarantined(df).collect()}
    assert q == {"A": "null:region", "B": "null:customer_id"}


def test_facility_metrics(enriched):
    got = {(r.facility_id, r.window_start.strftime("%H:%M")): (r.total_orders, r.avg_order_value,
                                                                r.cancellation_count, r.high_value_count,
                                                                r.sla_breach_count)
           for r in W.facility_metrics(enriched).collect()}
    assert got == {
        ("FAC-001", "00:00"): (4, 200.0625, 0, 1, 0),
        ("FAC-001", "00:05"): (2, 200.125, 1, 1, 0),
        ("FAC-001", "00:15"): (1, 200.0, 0, 0, 0),
        ("FAC-003", "00:00"): (4, 50.0, 0, 0, 2),
        ("FAC-003", "00:10"): (1, 50.0, 0, 0, 1),
    }


def test_ml_features_both_flag_rules(enriched):
    entered = {(r.facility_id, r.window_start.strftime("%H:%M")): r for r in W.ml_features(enriched).collect()}
    stalled = {(r.facility_id, r.window_start.strftime("%H:%M")): r.sla_breach_flag
               for r in W.ml_features(enriched, breach="stalled").collect()}
    expected = {
        ("FAC-001", "23:50"): (4, 0.0, 200.0625, True, False),
        ("FAC-001", "23:55"): (6, 1 / 6, 1200.5 / 6, True, False),
        ("FAC-001", "00:00"): (6, 1 / 6, 1200.5 / 6, True, False),
        ("FAC-001", "00:05"): (3, 1 / 3, 600.25 / 3, False, False),
        ("FAC-001", "00:10"): (1, 0.0, 200.0, False, False),
        ("FAC-001", "00:15"): (1, 0.0, 200.0, False, False),
        ("FAC-003", "23:50"): (4, 0.0, 50.0, False, True),
        ("FAC-003", "23:55"): (4, 0.0, 50.0, False, True),
        ("FAC-003", "00:00"): (5, 0.0, 50.0, False, True),
        ("FAC-003", "00:05"): (1, 0.0, 50.0, False, True),
        ("FAC-003", "00:10"): (1, 0.0, 50.0, False, True),
    }
    assert set(entered) == set(expected)
    for k, (vol, rate, avg, flag_entered, flag_stalled) in expected.items():
        r = entered[k]
        assert r.rolling_order_volume == vol
        assert r.rolling_cancel_rate == pytest.approx(rate)
        assert r.rolling_avg_value == pytest.approx(avg)
        assert r.sla_breach_flag is flag_entered
        assert stalled[k] is flag_stalled


def test_metric_counts_add_up(enriched):
    m = W.facility_metrics(enriched).agg(F.sum("total_orders")).first()[0]
    f = W.ml_features(enriched).agg(F.sum("rolling_order_volume")).first()[0]
    assert m == enriched.count()
    assert f == 3 * enriched.count()
