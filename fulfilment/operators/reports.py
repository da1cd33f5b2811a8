"""Dashboard tiles, latency monitoring and trend reports over enriched events and facility metrics.

All of these are grouped aggregates with partial (map-side) aggregation, so the
shuffle carries one row per group per task regardless of how many events a
facility, region or day holds. Shares and rankings are computed afterwards, over
the already-aggregated rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fulfilment.functions import columns as C


def _with_share(counts: DataFrame, count_col: str, partition: list[str], share_col: str = "share") -> DataFrame:
    """Share of each row's count within its partition (the whole frame when ``partition`` is empty).

    A window sum over the already-aggregated counts: the input is one row per group,
    so the frame holding a partition stays small.
    """
    w = Window.partitionBy(*partition) if partition else Window.partitionBy(F.lit(0))
    return counts.withColumn(share_col, F.col(count_col) / F.sum(count_col).over(w))


def facility_throughput(enriched: DataFrame) -> DataFrame:
    """Events handled per facility over the whole history."""
    return enriched.groupBy("facility_id").agg(F.count(F.lit(1)).alias("total_orders"))


def facility_throughput_from_metrics(metrics: DataFrame) -> DataFrame:
    """The same tile read off the landed metrics table."""
    return metrics.groupBy("facility_id").agg(F.sum("total_orders").cast("long").alias("total_orders"))


def sla_breach_trend(enriched: DataFrame, size: str = "5 minutes") -> DataFrame:
    """Stall events across all facilities per arrival-time window (0 for windows without one)."""
    return enriched.groupBy(F.window("rowtime", size).alias("w")).agg(
        F.count_if(C.is_stalled()).alias("sla_breach_count")
    ).select(F.col("w.start").alias("window_start"), "sla_breach_count")


def sla_breach_trend_from_metrics(metrics: DataFrame) -> DataFrame:
    return metrics.groupBy("window_start").agg(F.sum("sla_breach_count").cast("long").alias("sla_breach_count"))


def state_distribution(enriched: DataFrame) -> DataFrame:
    """Events and share of all events per order-state text."""
    counts = enriched.groupBy("order_state").agg(F.count(F.lit(1)).alias("events"))
    return _with_share(counts, "events", [])


def average_order_value(enriched: DataFrame) -> DataFrame:
    """Mean order value per facility over its events; never a mean of window means."""
    return enriched.groupBy("facility_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.avg(F.col("order_value").cast("double")).alias("avg_order_value"),
    )


#: Lags are counted by day, then by minute and then one by one, in milliseconds.
LAG_RANGES_MS = (86_400_000, 60_000, 1)


def percentile_by_rank(rows: DataFrame, key: str, value: str, share: float, widths: tuple[int, ...]) -> DataFrame:
    """The exact percentile of the whole numbers ``value`` per ``key`` (linear interpolation) as ``percentile``.

    Values are counted by ranges of the first of ``widths``; only the ranges that hold the wanted ranks are counted by the
    next width, and so on down to 1. So no task holds all values of a key, or more counts than a range has parts.
    Each width reads ``rows`` once more. Every width must be a multiple of the next.
    """
    wanted = rows.groupBy(key).agg((share * (F.count("*") - 1)).alias("rank")).select(
        key, F.lit(0).cast("long").alias("within"), F.lit(0).cast("long").alias("before"), "rank")
    within = F.lit(0).cast("long")
    earlier = Window.partitionBy(key, "within").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    for width in widths:
        start = F.col(value) - F.pmod(F.col(value), F.lit(width))
        # One or two ranges per key are wanted, few enough for every task to hold.
        counts = rows.select(key, within.alias("within"), start.alias("range")).join(F.broadcast(wanted), [key, "within"]).groupBy(
            key, "within", "before", "rank", "range").agg(F.count("*").alias("n"))
        wanted = counts.withColumn("before", F.col("before") + F.coalesce(F.sum("n").over(earlier), F.lit(0))).where(
            (F.col("before") <= F.ceil("rank")) & (F.col("before") + F.col("n") > F.floor("rank"))).select(
            key, F.col("range").alias("within"), "before", "rank", "n")
        within = start

    def at(rank: Column) -> Column:
        return F.min(F.when(F.col("before") + F.col("n") > rank, F.col("within")))

    return wanted.groupBy(key).agg(at(F.floor("rank")).alias("low"), at(F.ceil("rank")).alias("high"), F.first("rank").alias("rank")).select(
        key, (F.col("low") + (F.col("high") - F.col("low")) * (F.col("rank") - F.floor("rank"))).alias("percentile"))


def _lag_summary(enriched: DataFrame, observed: str, *more: Column) -> DataFrame:
    """Events, mean, 95th percentile and maximum of the lag per facility, and ``more`` aggregates of ``lag_ms``."""
    lags = enriched.select("facility_id", C.arrival_lag_ms(observed).alias("lag_ms"))
    summed = lags.groupBy("facility_id").agg(
        F.count("*").alias("events"), (F.sum("lag_ms") / F.count("*")).alias("mean_ms"), F.max("lag_ms").alias("max_ms"), *more)
    p95 = percentile_by_rank(lags, "facility_id", "lag_ms", 0.95, LAG_RANGES_MS).withColumnRenamed("percentile", "p95_ms")
    return summed.join(p95, "facility_id").select("facility_id", "events", "mean_ms", "p95_ms", *summed.columns[3:])


def latency_summary(enriched: DataFrame, observed: str = "processing_time") -> DataFrame:
    """Mean, exact 95th percentile (linear interpolation) and maximum of ``observed`` minus event time, per facility."""
    return _lag_summary(enriched, observed)


def arrival_lag_by_facility(enriched: DataFrame, late_ms: int = 30_000) -> DataFrame:
    """Arrival lag per facility, with counts of late (over ``late_ms``) and early (negative) arrivals."""
    return _lag_summary(enriched, "rowtime", F.count_if(F.col("lag_ms") > late_ms).alias("late_events"),
                        F.count_if(F.col("lag_ms") < 0).alias("early_events"))


def region_rollup(enriched: DataFrame, size: str = "5 minutes") -> DataFrame:
    """Facility metrics rolled up to the region written on each event, with event-weighted means."""
    return enriched.groupBy("region", F.window("rowtime", size).alias("w")).agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.avg(F.col("order_value").cast("double")).alias("avg_order_value"),
        F.count_if(C.is_cancelled()).alias("cancellation_count"),
        F.count_if(C.high_value()).alias("high_value_count"),
        F.count_if(C.is_stalled()).alias("sla_breach_count"),
        F.count_distinct("facility_id").alias("facilities"),
    ).select("region", F.col("w.start").alias("window_start"), "total_orders", "avg_order_value",
             "cancellation_count", "high_value_count", "sla_breach_count", "facilities")


def daily_facility_summary(enriched: DataFrame) -> DataFrame:
    """Per facility and UTC day of arrival: events, distinct orders, mean value and the three signal counts."""
    return enriched.groupBy("facility_id", C.utc_day("rowtime").alias("day")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("order_id").alias("orders"),
        F.avg(F.col("order_value").cast("double")).alias("avg_order_value"),
        F.count_if(C.is_cancelled()).alias("cancellation_count"),
        F.count_if(C.high_value()).alias("high_value_count"),
        F.count_if(C.is_stalled()).alias("sla_breach_count"),
    )


def state_mix_by_window(enriched: DataFrame, size: str = "5 minutes") -> DataFrame:
    """Events per facility, arrival-time window and order-state text."""
    return enriched.groupBy("facility_id", F.window("rowtime", size).alias("w"), "order_state").agg(
        F.count(F.lit(1)).alias("events")
    ).select("facility_id", F.col("w.start").alias("window_start"), "order_state", "events")


def tier_mix(events: DataFrame) -> DataFrame:
    """Events and share per facility and priority-tier text (NULL its own group)."""
    counts = events.groupBy("facility_id", "priority_tier").agg(F.count(F.lit(1)).alias("events"))
    return _with_share(counts, "events", ["facility_id"])


def top_breach_facilities(enriched: DataFrame, k: int = 5) -> DataFrame:
    """Per UTC day, the ``k`` facilities with the most stall events (ties by facility id, byte order).

    The ranking window runs over the per-day, per-facility counts, not over events.
    """
    counts = enriched.where(C.is_stalled()).groupBy(C.utc_day("rowtime").alias("day"), "facility_id").agg(
        F.count(F.lit(1)).alias("stall_events")
    )
    w = Window.partitionBy("day").orderBy(F.col("stall_events").desc(), F.col("facility_id").asc())
    return counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k).select(
        "day", "rank", "facility_id", "stall_events"
    )


def latest_features(features: DataFrame) -> DataFrame:
    """The most recent rolling-feature row of every facility group, for online scoring.

    ``max_by`` over the group is a partial aggregate: no window sort over all feature rows.
    """
    cols = ["window_start", "window_end", "rolling_order_volume", "rolling_cancel_rate", "rolling_avg_value",
            "sla_breach_flag"]
    latest = features.groupBy("facility_id", "facility_type", "region").agg(
        F.max_by(F.struct(*cols), F.col("window_start")).alias("r")
    )
    return latest.select("facility_id", "facility_type", "region", *[F.col(f"r.{c}").alias(c) for c in cols])


def metrics_feature_reconciliation(metrics: DataFrame, features: DataFrame, size: str = "15 minutes",
                                   slide: str = "5 minutes") -> DataFrame:
    """Feature rows whose volume or cancel count disagrees with the tumbling windows they cover.

    Each metric row is fanned out to the (size / slide) feature windows that contain it and
    joined on the group and window start, an equi-join instead of a range join.
    """
    slide_ms = C.interval_seconds(slide) * 1000
    fw = features.select("facility_id", "facility_type", "region", "window_start", "window_end",
                         "rolling_order_volume", "rolling_cancel_rate")
    mw = metrics.select("facility_id", "facility_type", "region", F.unix_millis("window_start").alias("m_start"),
                        "total_orders", "cancellation_count")
    # Each metric window belongs to the feature windows starting at m_start - i * slide, i in [0, n).
    n_max = -(-C.interval_seconds(size) * 1000 // slide_ms)
    fanned = mw.withColumn("i", F.explode(F.sequence(F.lit(0), F.lit(n_max - 1)))).withColumn(
        "f_start_ms", F.col("m_start") - F.col("i") * F.lit(slide_ms)
    )
    expected = fanned.groupBy("facility_id", "facility_type", "region", "f_start_ms").agg(
        F.sum("total_orders").alias("expected_volume"), F.sum("cancellation_count").alias("expected_cancels")
    )
    joined = fw.withColumn("f_start_ms", F.unix_millis("window_start")).join(
        expected, ["facility_id", "facility_type", "region", "f_start_ms"], "left"
    )
    bad = joined.where(
        (F.col("rolling_order_volume") != F.coalesce(F.col("expected_volume"), F.lit(0)))
        | (F.round(F.col("rolling_cancel_rate") * F.col("rolling_order_volume")).cast("long")
           != F.coalesce(F.col("expected_cancels"), F.lit(0)))
    )
    return bad.select("facility_id", "facility_type", "region", "window_start", "rolling_order_volume",
                      F.coalesce(F.col("expected_volume"), F.lit(0)).cast("long").alias("expected_volume"))
