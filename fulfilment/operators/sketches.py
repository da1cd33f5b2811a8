"""Approximate quantiles and distinct counts for monitoring at scale.

These use Spark's mergeable sketches (a Greenwald-Khanna style quantile summary and
HyperLogLog++), which aggregate partially in every task and merge after the
shuffle: memory per group is bounded by the sketch, not by the group's size, so a
facility holding a large share of the events costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fulfilment.functions import columns as C

# Rank error of the quantile sketch is about 1 / accuracy of the group size.
QUANTILE_ACCURACY = 10_000
# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.02


def lag_quantiles(enriched: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate 50th, 95th and 99th percentile of arrival lag (ms) per facility."""
    q = F.percentile_approx(C.arrival_lag_ms("rowtime"), [0.5, 0.95, 0.99], accuracy)
    agg = enriched.groupBy("facility_id").agg(F.count(F.lit(1)).alias("events"), q.alias("q"))
    return agg.select("facility_id", "events", *[F.col("q")[i].cast("long").alias(n)
                                                 for i, n in enumerate(["p50_ms", "p95_ms", "p99_ms"])])


def cycle_time_quantiles(cycles: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median and 90th percentile of order cycle minutes per facility."""
    q = F.percentile_approx(F.col("cycle_minutes"), [0.5, 0.9], accuracy)
    agg = cycles.groupBy("facility_id").agg(F.count(F.lit(1)).alias("orders"), q.alias("q"))
    return agg.select("facility_id", "orders", F.col("q")[0].alias("p50_minutes"), F.col("q")[1].alias("p90_minutes"))


def distinct_orders(enriched: DataFrame, size: str = "5 minutes", watermark: str | None = "30 seconds",
                    rsd: float = DISTINCT_RSD) -> DataFrame:
    """Events and approximate distinct orders per facility and arrival-time window; streams with a watermark."""
    if watermark and enriched.isStreaming:
        enriched = enriched.withWatermark("rowtime", watermark)
    agg = enriched.groupBy("facility_id", F.window("rowtime", size).alias("w")).agg(
        F.count(F.lit(1)).alias("events"), F.approx_count_distinct("order_id", rsd).alias("orders_approx")
    )
    return agg.select("facility_id", F.col("w.start").alias("window_start"), "events", "orders_approx")


def distinct_customers(enriched: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Approximate distinct customers per facility and UTC day of arrival."""
    return enriched.groupBy("facility_id", C.utc_day("rowtime").alias("day")).agg(
        F.approx_count_distinct("customer_id", rsd).alias("customers_approx")
    )
