"""Alerts for orders stuck in processing: the first arrival that shows it, whatever the micro-batches are."""

from __future__ import annotations

import random

import pandas as pd

from fulfilment import schemas as S
from fulfilment.sources.tables import read_stream_folder
from fulfilment.streaming import queries as Q
from fulfilment.streaming import stall_alerts as A
from tests.helpers import at, event, frame

GAP, LONG = 15, 8


def plain_alert(stalls):
    """(start, facility, arrival) of an order's first alert, trying one arrival after the other."""
    for now in sorted({arrived for _, _, arrived in stalls}):
        known, episode = sorted((t, f) for t, f, arrived in stalls if arrived <= now), []
        for t, facility in known:
            if episode and t - episode[-1][0] >= GAP:
                episode = []
            episode.append((t, facility))
            if t - episode[0][0] >= LONG:
                return *episode[0], now
    return None


def test_first_breaches_match_a_plain_search():
    rng = random.Random(5)
    orders = {f"O{i}": [(rng.randrange(60), rng.choice("ab"), rng.randrange(20)) for _ in range(rng.randrange(1, 9))] for i in range(400)}
    rows = pd.DataFrame([(o, f, t, arrived) for o, stalls in orders.items() for t, f, arrived in stalls], columns=A.STALL)
    expected = {o: alert for o, stalls in orders.items() if (alert := plain_alert(stalls))}
    for stalls in (rows, A.still_relevant(rows, GAP, LONG)):
        alerts, quiet = A.first_breaches(stalls, GAP, LONG)
        found = {r.order_id: (r.stuck_since_ms, r.facility_id, r.alerted_us) for r in alerts.itertuples()}
        assert found == expected and 100 < len(found) < 400
        assert set(quiet["order_id"]) == set(orders) - set(expected)


def test_restarts_and_late_events_alert_each_order_once(spark, tmp_path):
    def stall(order, minute, arrived, **over):
        return event(order, "FAC-001", "PROCESSING", "PROCESSING", 10.0, at(minute), rowtime=at(arrived), **over)

    runs = [
        [stall("A", 0, 0), stall("A", 5, 5), stall("", 0, 0), stall("joined", 0, 1), stall("joined", 20, 6), stall("short", 0, 1)],
        [stall("A", 5, 6), stall("A", 8, 8), stall("A", 9, 9), stall("", 8, 8), stall("short", 7.9, 8), stall("joined", 10, 9)],
        [stall("A", 8, 30), stall("A", 40, 40), stall("A", 50, 50), stall("short", 30, 30), stall("none", 1, 50, region=None)],
    ]
    out = str(tmp_path / "out")
    for rows in runs:
        frame(spark, rows).coalesce(1).write.mode("append").parquet(str(tmp_path / "in"))
        alerts = A.stall_alerts(read_stream_folder(spark, str(tmp_path / "in"), S.ORDER_EVENT))
        Q.await_all([Q.write_files(alerts, out, str(tmp_path / "checkpoint"))])
    start = int(at(0).timestamp() * 1000)
    found = spark.read.schema(S.STALL_ALERT).parquet(out).selectExpr("order_id", f"stuck_since_ms - {start}", "unix_millis(alerted_at)")
    assert sorted(map(tuple, found.collect())) == [("", 0, start + 480_000), ("A", 0, start + 480_000), ("joined", 0, start + 540_000)]
