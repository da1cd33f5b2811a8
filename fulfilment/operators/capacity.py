"""Facility capacity and status checks against the facility lookup.

Events are pre-aggregated per facility and hour before the lookup join, so the
join sees one row per facility-hour however many events a facility handles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fulfilment.operators.quality import checked_broadcast


def capacity_utilization(enriched: DataFrame, facilities: DataFrame) -> DataFrame:
    """Orders created per facility and UTC hour of business time, against planned hourly capacity.

    ``utilization`` is created orders over ``capacity_per_hour``; NULL when the lookup has no
    capacity or does not know the facility.
    """
    created = enriched.where(F.col("order_state") == F.lit("ORDER_CREATED"))
    hour_ms = 3_600_000
    hourly = created.groupBy(
        "facility_id", (F.floor(F.col("event_timestamp") / hour_ms) * hour_ms).alias("hour_ms")
    ).agg(F.count(F.lit(1)).alias("created_orders"))
    dim = facilities.select("facility_id", "capacity_per_hour")
    j = hourly.join(checked_broadcast(dim), "facility_id", "left")
    return j.select(
        "facility_id",
        F.timestamp_millis(F.col("hour_ms").cast("long")).alias("hour"),
        "created_orders",
        "capacity_per_hour",
        (F.col("created_orders") / F.col("capacity_per_hour")).alias("utilization"),
    )


def closed_facility_activity(events: DataFrame, facilities: DataFrame) -> DataFrame:
    """Facilities marked inactive in the lookup that still receive events: counts, orders and time span."""
    per_facility = events.where(F.col("facility_id").isNotNull()).groupBy("facility_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("order_id").alias("orders"),
        F.min("rowtime").alias("first_rowtime"),
        F.max("rowtime").alias("last_rowtime"),
    )
    closed = facilities.where(~F.col("is_active")).select("facility_id", "facility_name")
    return per_facility.join(checked_broadcast(closed), "facility_id", "inner").select(
        "facility_id", "facility_name", "events", "orders", "first_rowtime", "last_rowtime")
