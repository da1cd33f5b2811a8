"""Data-quality operators: redelivery removal, attribute drift, facility lookup checks and lateness.

Joins with the facility lookup pre-aggregate the events first where the output
allows it, so only one row per distinct key crosses the join; the per-event
lookup join broadcasts the lookup only after its row count is checked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fulfilment import schemas as S
from fulfilment.functions import columns as C

# A lookup table at most this many rows is broadcast to every task; above it the join shuffles.
BROADCAST_MAX_ROWS = 1_000_000


def checked_broadcast(dim: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``dim`` with a broadcast hint when its row count is within ``max_rows``, else unchanged."""
    return F.broadcast(dim) if dim.limit(max_rows + 1).count() <= max_rows else dim


def dedupe_events(df: DataFrame) -> DataFrame:
    """One row per distinct event (all columns but rowtime, NULLs equal), with its first arrival and copy count.

    Copies are put next to each other by a sort after the shuffle. As most events have no copy, a grouped aggregate
    would hold nearly every row in memory before the shuffle, and again after it.
    """
    keys = list(S.V2_FIELDS)
    same = Window.partitionBy(*keys)
    arrivals = df.select(*keys, "rowtime", F.row_number().over(same.orderBy("rowtime")).alias("arrival"),
                         F.count(F.lit(1)).over(same).alias("copies"))
    return arrivals.where(F.col("arrival") == 1).drop("arrival")


def order_attribute_conflicts(df: DataFrame) -> DataFrame:
    """Orders whose events disagree on facility, customer, item count or order value."""
    counts = df.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.count_distinct("facility_id").alias("facility_ids"),
        F.count_distinct("customer_id").alias("customer_ids"),
        F.count_distinct("item_count").alias("item_counts"),
        F.count_distinct("order_value").alias("order_values"),
    )
    return counts.where(
        (F.col("facility_ids") > 1) | (F.col("customer_ids") > 1) | (F.col("item_counts") > 1)
        | (F.col("order_values") > 1)
    )


def attach_facility(df: DataFrame, facilities: DataFrame) -> DataFrame:
    """Each event with the lookup's name, type, region and active flag; unknown or NULL ids keep NULLs."""
    dim = facilities.select(
        "facility_id",
        "facility_name",
        F.col("facility_type").alias("dim_facility_type"),
        F.col("region").alias("dim_region"),
        "is_active",
    )
    return df.select("order_id", "facility_id", "order_state", "event_timestamp", "rowtime").join(
        checked_broadcast(dim), "facility_id", "left"
    ).select("order_id", "facility_id", "order_state", "event_timestamp", "rowtime", "facility_name",
             "dim_facility_type", "dim_region", "is_active")


def facility_attribute_mismatch(df: DataFrame, facilities: DataFrame) -> DataFrame:
    """Event facility ids missing from the lookup, or whose events carry another type or region."""
    combos = df.where(F.col("facility_id").isNotNull()).groupBy("facility_id", "facility_type", "region").agg(
        F.count(F.lit(1)).alias("n")
    )
    dim = facilities.select("facility_id", F.col("facility_type").alias("d_type"), F.col("region").alias("d_region"),
                            F.lit(True).alias("known"))
    j = combos.join(checked_broadcast(dim), "facility_id", "left")
    known = F.coalesce(F.col("known"), F.lit(False))
    type_bad = known & ~F.coalesce(F.col("facility_type") == F.col("d_type"), F.lit(False))
    region_bad = known & ~F.coalesce(F.col("region") == F.col("d_region"), F.lit(False))
    out = j.groupBy("facility_id").agg(
        F.bool_or(known).alias("known"),
        F.sum("n").cast("long").alias("events"),
        F.sum(F.when(type_bad, F.col("n")).otherwise(0)).cast("long").alias("type_mismatches"),
        F.sum(F.when(region_bad, F.col("n")).otherwise(0)).cast("long").alias("region_mismatches"),
    )
    return out.where(~F.col("known") | (F.col("type_mismatches") > 0) | (F.col("region_mismatches") > 0))


DAY_US = 86_400_000_000


def with_watermark_seen(enriched: DataFrame, delay_ms: int = 30_000, size_ms: int = 300_000,
                        bucket_ms: int = 1_000) -> DataFrame:
    """Adds ``wm``, the watermark that each event meets when events are read in arrival order, and ``is_late``.

    W of an event is the greatest event_timestamp among events that arrived strictly
    earlier, minus the delay; the event is late if its event-time window ends at or
    before W. Events that arrive at the same instant share W, so the running maximum runs
    over distinct arrival instants (a partial aggregate first, however many rows share an
    instant), split in three so no task sees every instant: a prefix maximum over
    days, one over each day's ``bucket_ms`` arrival buckets, and a running maximum inside
    each bucket, which holds at most ``bucket_ms`` distinct millisecond instants. Each event then looks up W by its
    arrival instant.
    """
    ev = enriched.withColumn("arr_us", F.unix_micros("rowtime"))
    instants = ev.groupBy("arr_us").agg(F.max("event_timestamp").alias("t_max")).withColumn(
        "bucket", C.window_floor("arr_us", bucket_ms * 1000))
    per_bucket = instants.groupBy("bucket").agg(F.max("t_max").alias("bucket_max"))
    per_bucket = per_bucket.withColumn("day", F.floor(F.col("bucket") / DAY_US))
    days = per_bucket.groupBy("day").agg(F.max("bucket_max").alias("day_max")).select(
        "day", F.max("day_max").over(Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)).alias("days_max"))
    earlier = Window.partitionBy("day").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    prefix = per_bucket.withColumn("same_day_max", F.max("bucket_max").over(earlier)).join(days, "day").select(
        "bucket", F.greatest("days_max", "same_day_max").alias("before_max"))
    inner = Window.partitionBy("bucket").orderBy("arr_us").rowsBetween(Window.unboundedPreceding, -1)
    marks = instants.withColumn("inner_max", F.max("t_max").over(inner)).join(prefix, "bucket", "left").select(
        "arr_us", (F.greatest(F.col("before_max"), F.col("inner_max")) - F.lit(delay_ms)).alias("wm"))
    window_end = C.window_floor("event_timestamp", size_ms) + F.lit(size_ms)
    return ev.join(marks, "arr_us").drop("arr_us").withColumn("is_late", F.coalesce(window_end <= F.col("wm"), F.lit(False)))


def late_data_report(enriched: DataFrame, delay_ms: int = 30_000, size_ms: int = 300_000) -> DataFrame:
    """Events per facility that a ``delay_ms`` event-time watermark would drop (see :func:`with_watermark_seen`)."""
    needed = enriched.select("facility_id", "event_timestamp", "rowtime")
    return with_watermark_seen(needed, delay_ms, size_ms).where("is_late").groupBy("facility_id").agg(
        F.count(F.lit(1)).alias("late_events"),
        F.max(F.col("wm") - F.col("event_timestamp")).alias("max_lateness_ms"),
    )


def canonical_facility_id(col: str = "facility_id"):
    """The lookup form of a facility id: trimmed, upper case, '-' as separator."""
    return F.upper(F.trim(F.regexp_replace(F.col(col), "_", "-")))


def facility_id_variants(events: DataFrame, facilities: DataFrame) -> DataFrame:
    """Event facility ids missing from the lookup, each with the lookup id it normalises to.

    ``canonical_id`` is NULL when even the normalised id is unknown. Events are counted per
    distinct id first, so both joins see one row per id.
    """
    ids = events.where(F.col("facility_id").isNotNull()).groupBy("facility_id").agg(
        F.count(F.lit(1)).alias("events"))
    dim = checked_broadcast(facilities.select("facility_id"))
    unknown = ids.join(dim, "facility_id", "left_anti")
    canon = dim.select(F.col("facility_id").alias("canonical_id"))
    return unknown.withColumn("_c", canonical_facility_id()).join(
        canon, F.col("_c") == F.col("canonical_id"), "left").select("facility_id", "canonical_id", "events")
