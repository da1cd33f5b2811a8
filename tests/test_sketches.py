"""Approximate quantiles and distinct counts against brute force on the odd-rows tables."""

from __future__ import annotations

import math

import pandas as pd

from fulfilment.plans import lifecycle, reports


def _rank_ok(values: list, estimate, q: float) -> bool:
    n = len(values)
    exact = math.ceil(q * n)
    ranks = [i + 1 for i, v in enumerate(sorted(values)) if v == estimate]
    return bool(ranks) and min(abs(r - exact) for r in ranks) <= 0.01 * n + 1e-9


def test_lag_quantiles_within_rank_tolerance(spark, odd):
    from fulfilment.plans.core import enriched_events

    est = reports.lag_quantiles_approx(spark, odd).toPandas().set_index("facility_id")
    ev = enriched_events(spark, odd).selectExpr("facility_id", "unix_millis(rowtime) - event_timestamp AS lag").toPandas()
    for fac, g in ev.groupby("facility_id"):
        lags = g["lag"].tolist()
        assert est.loc[fac, "events"] == len(lags)
        for q, col in ((0.5, "p50_ms"), (0.95, "p95_ms"), (0.99, "p99_ms")):
            assert _rank_ok(lags, est.loc[fac, col], q), (fac, col)


def test_cycle_time_quantiles_within_rank_tolerance(spark, odd):
    est = reports.cycle_time_quantiles_approx(spark, odd).toPandas().set_index("facility_id")
    cyc = lifecycle.order_cycle_times(spark, odd).toPandas()
    for fac, g in cyc.groupby("facility_id"):
        vals = g["cycle_minutes"].tolist()
        assert est.loc[fac, "orders"] == len(vals)
        assert _rank_ok(vals, est.loc[fac, "p50_minutes"], 0.5)
        assert _rank_ok(vals, est.loc[fac, "p90_minutes"], 0.9)


def _share_within(est: pd.Series, exact: pd.Series, rel: float = 0.05) -> float:
    err = (est - exact).abs() / exact
    return float((err <= rel).mean())


def test_distinct_orders_approx(spark, odd):
    from tests.conftest import duck

    est = reports.distinct_orders_approx(spark, odd).toPandas()
    exact = duck(odd).execute("""
      SELECT facility_id, epoch_ms(to_timestamp(floor(epoch_ms(rowtime) / 300000) * 300)) AS ws,
             count(*) AS events, count(DISTINCT order_id) AS orders
      FROM order_events WHERE order_id IS NOT NULL AND facility_id IS NOT NULL AND order_state IS NOT NULL
        AND region IS NOT NULL AND customer_id IS NOT NULL GROUP BY 1, 2""").fetchdf()
    est["ws"] = est["window_start"].astype("datetime64[ms]").astype("int64")
    j = exact.merge(est, on=["facility_id", "ws"], how="outer", indicator=True)
    assert (j["_merge"] == "both").all()
    assert (j["events_x"] == j["events_y"]).all()
    assert _share_within(j["orders_approx"], j["orders"]) >= 0.95


def test_distinct_customers_approx(spark, odd):
    from tests.conftest import duck

    est = reports.distinct_customers_approx(spark, odd).toPandas()
    exact = duck(odd).execute("""
      SELECT facility_id, (DATE '1970-01-01' + CAST(floor(epoch_ms(rowtime) / 86400000) AS INTEGER)) AS day,
             count(DISTINCT customer_id) AS customers
      FROM order_events WHERE order_id IS NOT NULL AND facility_id IS NOT NULL AND order_state IS NOT NULL
        AND region IS NOT NULL AND customer_id IS NOT NULL GROUP BY 1, 2""").fetchdf()
    est["day"] = pd.to_datetime(est["day"])
    exact["day"] = pd.to_datetime(exact["day"])
    j = exact.merge(est, on=["facility_id", "day"], how="outer", indicator=True)
    assert (j["_merge"] == "both").all()
    assert _share_within(j["customers_approx"], j["customers"]) >= 0.95
