"""Held-out accuracy of the delivery-time model and detection of an injected anomaly."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from fulfilment import schemas as S
from fulfilment.operators import models as M
from fulfilment.plans import models as P


def test_delivery_model_beats_the_mean_on_held_out_orders(spark, odd):
    pred = P.delivery_time_model(spark, odd).cache()
    train_mean = pred.where("split = 'train'").agg(F.avg("cycle_minutes")).first()[0]
    test = pred.where("split = 'test'")
    rmse_model, rmse_mean = test.agg(
        F.sqrt(F.avg((F.col("predicted_minutes") - F.col("cycle_minutes")) ** 2)),
        F.sqrt(F.avg((F.lit(train_mean) - F.col("cycle_minutes")) ** 2)),
    ).first()
    assert test.count() > 0 and pred.where("split = 'train'").count() > test.count()
    assert rmse_model < rmse_mean


def test_anomaly_scores_flag_an_injected_spike(spark):
    t0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    rows = []
    for i in range(60):
        vol = 10 + (i % 3)
        if i == 30:
            vol = 400  # made-up volume spike
        rows.append(dict(key="FAC-001", facility_id="FAC-001", facility_type="WAREHOUSE", region="us-west",
                         window_start=t0 + dt.timedelta(minutes=5 * i),
                         window_end=t0 + dt.timedelta(minutes=5 * i + 15), rolling_order_volume=vol,
                         rolling_cancel_rate=0.1, rolling_avg_value=100.0 + (i % 2), sla_breach_flag=False))
    feats = spark.createDataFrame(rows, S.ML_FEATURES)
    flagged = M.score_anomalies(feats).where("is_anomaly").select("window_start").collect()
    assert [r.window_start.replace(tzinfo=None) for r in flagged] == [(t0 + dt.timedelta(minutes=150)).replace(tzinfo=None)]


def test_cancellation_surge_is_flagged(spark):
    from fulfilment.operators import models as M

    rows = [("FAC-001", k, 40 + k % 3, 0.0 if k != 50 else 0.5, 100.0 + k % 5, False) for k in range(100)]
    features = spark.createDataFrame(rows, "facility_id string, k int, rolling_order_volume long, rolling_cancel_rate double, "
                                           "rolling_avg_value double, sla_breach_flag boolean")
    assert [r["k"] for r in M.score_anomalies(features).where("is_anomaly").collect()] == [50]
