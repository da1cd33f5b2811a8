"""Models over the rolling facility features: delivery-time regression and window anomaly scores.

Training and scoring are Spark MLlib and DataFrame work, distributed over the
feature rows; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor, LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURE_COLUMNS = ["rolling_order_volume", "rolling_cancel_rate", "rolling_avg_value", "sla_breach_flag"]


def features_at(orders: DataFrame, features: DataFrame, time_col: str = "dispatched_ms", slide_ms: int = 300_000
                ) -> DataFrame:
    """Each order with the rolling features of its facility's latest window closed by ``time_col``.

    That window ends at the last slide boundary at or before the instant, so the lookup is an
    equi-join on (facility, window end) rather than a range join. Facility groups whose type
    or region drifted are folded into the one with the most events.
    """
    per_facility = features.groupBy("facility_id", "window_end").agg(
        F.max_by(F.struct(*FEATURE_COLUMNS), F.col("rolling_order_volume")).alias("f"))
    keyed = orders.withColumn("window_end", F.timestamp_millis(F.floor(F.col(time_col) / slide_ms) * slide_ms))
    joined = keyed.join(per_facility, ["facility_id", "window_end"], "left")
    return joined.select(
        *orders.columns,
        F.col("f").isNotNull().alias("has_features"),
        *[F.coalesce(F.col(f"f.{c}").cast("double"), F.lit(0.0)).alias(c) for c in FEATURE_COLUMNS],
    )


def held_out(col: str = "order_id", percent: int = 20):
    """Deterministic split: about ``percent`` % of keys are held out for evaluation."""
    return F.pmod(F.xxhash64(F.col(col)), F.lit(100)) < F.lit(percent)


def train_delivery_time(examples: DataFrame, label: str = "cycle_minutes", kind: str = "linear", seed: int = 7
                        ) -> DataFrame:
    """Fit a regressor of delivery minutes on the training split and predict every order.

    Inputs are the facility features at dispatch, the minutes the order already took to be
    dispatched, and its item count and value. ``kind`` is ``linear`` (one pass over the
    data) or ``gbt`` (boosted trees). Returns each order with ``split`` and ``predicted_minutes``.
    """
    inputs = FEATURE_COLUMNS + ["has_features_d", "elapsed_minutes", "item_count_d", "order_value_d"]
    prepared = examples.select(
        "*",
        F.col("has_features").cast("double").alias("has_features_d"),
        ((F.col("dispatched_ms") - F.col("created_ms")) / F.lit(60_000.0)).alias("elapsed_minutes"),
        F.col("item_count").cast("double").alias("item_count_d"),
        F.col("order_value").cast("double").alias("order_value_d"),
        F.when(held_out(), F.lit("test")).otherwise(F.lit("train")).alias("split"),
    )
    if kind == "gbt":
        regressor = GBTRegressor(featuresCol="x", labelCol=label, predictionCol="predicted_minutes", maxIter=20,
                                 maxDepth=4, seed=seed)
    else:
        regressor = LinearRegression(featuresCol="x", labelCol=label, predictionCol="predicted_minutes",
                                     regParam=0.01, solver="normal")
    pipeline = Pipeline(stages=[VectorAssembler(inputCols=inputs, outputCol="x", handleInvalid="keep"), regressor])
    # Fitting and scoring both read the examples: a reliable checkpoint computes them once,
    # holds no executor memory, and survives the loss of an executor.
    prepared = prepared.checkpoint()
    train = prepared.where(F.col("split") == "train")
    if train.limit(1).count() == 0:
        return prepared.select(*examples.columns, "split", F.lit(None).cast("double").alias("predicted_minutes"))
    model = pipeline.fit(train)
    return model.transform(prepared).select(*examples.columns, "split", "predicted_minutes")


def score_anomalies(features: DataFrame, threshold: float = 5.0, accuracy: int = 10_000) -> DataFrame:
    """Score each feature window against its facility's own history, robustly.

    Per facility the median and the median absolute deviation (MAD) of volume and average
    value are learned with mergeable quantile sketches, and the rates of cancellations and of
    SLA-flagged windows with means. A window's score is its largest absolute z-score (deviation
    over 1.4826 x MAD, or over the binomial spread for the rates), and it is anomalous above
    ``threshold``. Most windows have no cancellation, so a MAD would be 0 there and hide a surge.
    """
    numeric = ["rolling_order_volume", "rolling_avg_value"]
    cancelled = F.col("rolling_cancel_rate") * F.col("rolling_order_volume")
    med = features.groupBy("facility_id").agg(
        *[F.percentile_approx(F.col(c).cast("double"), 0.5, accuracy).alias(f"{c}_med") for c in numeric],
        F.avg(F.col("sla_breach_flag").cast("double")).alias("flag_rate"),
        # Half a cancellation more than seen, so that a facility without any still has a spread.
        ((F.sum(cancelled) + 0.5) / (F.sum("rolling_order_volume") + 1)).alias("cancel_rate"),
    )
    j = features.join(med, "facility_id", "left")
    mad = j.groupBy("facility_id").agg(
        *[F.percentile_approx(F.abs(F.col(c).cast("double") - F.col(f"{c}_med")), 0.5, accuracy).alias(f"{c}_mad")
          for c in numeric])
    j = j.join(mad, "facility_id", "left")
    zs = []
    for c in numeric:
        spread = F.col(f"{c}_mad") * F.lit(1.4826)
        zs.append(F.when(spread > 0, (F.col(c).cast("double") - F.col(f"{c}_med")) / spread)
                  .otherwise(F.lit(0.0)).alias(f"{c}_z"))
    usual = F.col("cancel_rate")
    zs.append(((F.col("rolling_cancel_rate") - usual) / F.sqrt(usual * (1 - usual) / F.col("rolling_order_volume")))
              .alias("rolling_cancel_rate_z"))
    p = F.col("flag_rate")
    flag_sd = F.sqrt(p * (F.lit(1.0) - p))
    zs.append(F.when(flag_sd > 0, (F.col("sla_breach_flag").cast("double") - p) / flag_sd)
              .otherwise(F.lit(0.0)).alias("sla_breach_flag_z"))
    scored = j.select(*features.columns, *zs)
    score = F.greatest(*[F.abs(F.col(f"{c}_z")) for c in FEATURE_COLUMNS])
    return scored.withColumn("anomaly_score", score).withColumn("is_anomaly", F.col("anomaly_score") > threshold)
