"""Model jobs over the rolling per-facility features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fulfilment.operators import lifecycle as L
from fulfilment.operators import models as M
from fulfilment.operators import windows as W
from fulfilment.plans.core import enriched_events
from fulfilment.sources.tables import read_order_events


def delivery_examples(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivered orders that went through dispatch (IN_TRANSIT), with their cycle time, order
    attributes and their facility's rolling features at dispatch."""
    events = L.lifecycle_events(read_order_events(spark, source_dir))
    attrs = events.groupBy("order_id").agg(F.min_by("item_count", "seq").alias("item_count"),
                                           F.min_by("order_value", "seq").alias("order_value"))
    cycles = L.order_cycle_times(events).where(F.col("transit_minutes").isNotNull()).join(attrs, "order_id")
    cycles = cycles.withColumn("dispatched_ms", (F.col("delivered_ms") - F.col("transit_minutes") * 60_000).cast("long"))
    return M.features_at(cycles, W.ml_features(enriched_events(spark, source_dir)))


def delivery_time_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted creation-to-delivery minutes per delivered order, made at dispatch, with the split."""
    return M.train_delivery_time(delivery_examples(spark, source_dir))


def facility_anomaly_detection(spark: SparkSession, source_dir: str) -> DataFrame:
    return M.score_anomalies(W.ml_features(enriched_events(spark, source_dir)))
