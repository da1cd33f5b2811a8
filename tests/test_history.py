"""Revenue, features and customer history on hand-computed rows with ties, copies and late events (all made up)."""

from __future__ import annotations

from fulfilment.operators import enrich as E
from fulfilment.operators import history as H
from fulfilment.operators import windows as W
from tests.helpers import at, event, frame


def ms(minutes: float) -> int:
    return int(at(minutes).timestamp() * 1000)


def test_revenue_counts_an_order_once_at_its_first_delivery(spark):
    rows = [event("A", "FAC-003", "IN_TRANSIT", "DELIVERED", 10.0, at(5)), event("A", "FAC-001", "IN_TRANSIT", "DELIVERED", 30.0, at(5)),
            event("A", "FAC-001", "IN_TRANSIT", "DELIVERED", 20.0, at(5)), event("A", "FAC-001", "IN_TRANSIT", "DELIVERED", 20.0, at(5)),
            event("B", "FAC-001", "IN_TRANSIT", "DELIVERED", 5.5, at(1439), rowtime=at(9000)),
            event("C", "FAC-001", "IN_TRANSIT", "DELIVERED", 1.0, at(1440)), event("D", "FAC-001", None, "ORDER_CREATED", 9.0, at(1))]
    found = sorted(map(tuple, H.delivered_revenue(frame(spark, rows)).collect()))
    assert found == [("FAC-001", at(0).date(), 2, 25.5, 12.75), ("FAC-001", at(1440).date(), 1, 1.0, 1.0)]


def test_features_are_the_newest_closed_ones_however_old(spark):
    rows = [event("A", "FAC-001", None, "ORDER_CREATED", 10.0, at(2)),
            event("B", "FAC-001", None, "ORDER_CREATED", 10.0, at(5.4)),  # the window closes at 5.5
            event("C", "FAC-001", None, "ORDER_CREATED", 10.0, at(5.5)),
            event("D", "FAC-001", None, "ORDER_CREATED", 10.0, at(3 * 1440)),  # nothing happened for days
            event("E", "fac-001", None, "ORDER_CREATED", 10.0, at(3 * 1440)),
            event("F", "FAC-001", None, "ORDER_CREATED", 10.0, at(6), rowtime=at(3 * 1440))]
    events = frame(spark, rows)
    found = {r["order_id"]: (r["window_end"] and r["window_end"].timestamp() * 1000, r["rolling_order_volume"])
             for r in H.features_at_creation(events, W.ml_features(E.enrich(events))).collect()}
    assert found == {"A": (None, None), "B": (None, None), "C": (ms(5), 1), "D": (ms(20), 2), "E": (None, None), "F": (ms(5), 1)}


def test_customer_history_counts_what_was_known(spark):
    rows = [event("A", "FAC-001", None, "ORDER_CREATED", 10.0, at(0)), event("A", "FAC-001", "IN_TRANSIT", "DELIVERED", 10.0, at(60)),
            event("B", "FAC-001", None, "ORDER_CREATED", 20.0, at(60)), event("B", "FAC-001", "ORDER_CREATED", "CANCELLED", 20.0, at(50)),
            event("C", "FAC-001", None, "ORDER_CREATED", 30.0, at(60)), event("D", "FAC-001", None, "ORDER_CREATED", 40.0, at(2 * 1440)),
            event("D", "FAC-001", None, "ORDER_CREATED", 40.0, at(2 * 1440), rowtime=at(9000)),
            event("E", "FAC-001", None, "ORDER_CREATED", 50.0, at(2 * 1440), customer_id="CUST-2")]
    found = {r["order_id"]: tuple(r)[3:] for r in H.customer_history_at_creation(frame(spark, rows)).collect()}
    assert found == {"A": (0, 0, 0, 0.0, None), "B": (1, 0, 0, 0.0, ms(0)), "C": (1, 0, 0, 0.0, ms(0)),
                     "D": (3, 1, 1, 10.0, ms(60)), "E": (0, 0, 0, 0.0, None)}
