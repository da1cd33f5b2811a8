"""Windowed facility metrics and rolling ML features.

Both group enriched events by facility id, type, region and an epoch-aligned
half-open window. Counts, means and rates are over *events*, not orders.
Aggregation is one ``agg`` call with filtered counts, so Spark computes partial
aggregates map-side and shuffles only one small row per group and window per task;
a facility that carries a large share of the events does not concentrate raw rows
in one task. With a watermark the same functions run as append-mode streams that
emit each window once when it closes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fulfilment.functions import columns as C

GROUP_COLUMNS = ("facility_id", "facility_type", "region")


def tumble(time_col: str | Column, size: str) -> Column:
    c = F.col(time_col) if isinstance(time_col, str) else time_col
    return F.window(c, size)


def hop(time_col: str | Column, size: str, slide: str) -> Column:
    """Sliding window; note Spark lists the size before the slide."""
    c = F.col(time_col) if isinstance(time_col, str) else time_col
    return F.window(c, size, slide)


def _windowed(df: DataFrame, time_col: str, watermark: str | None) -> DataFrame:
    if time_col not in df.columns:
        raise ValueError(f"no time column {time_col}")
    if watermark and df.isStreaming:
        df = df.withWatermark(time_col, watermark)
    return df


def _with_event_time(df: DataFrame, time_col: str) -> tuple[DataFrame, str]:
    """Windows on business time use event_timestamp (epoch ms) as a timestamp column."""
    if time_col == "event_timestamp":
        return df.withColumn("event_time", C.event_time()), "event_time"
    return df, time_col


def _flatten(agg: DataFrame, measures: list[str]) -> DataFrame:
    return agg.select(
        F.col("facility_id").alias("key"),
        *GROUP_COLUMNS,
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        *measures,
    )


def facility_metrics(df: DataFrame, size: str = "5 minutes", time_col: str = "rowtime",
                     watermark: str | None = "30 seconds") -> DataFrame:
    """Five measures per facility and tumbling window over enriched events.

    ``time_col="event_timestamp"`` windows on business time instead of arrival time.
    The watermark only applies to streaming input.
    """
    df, tcol = _with_event_time(df, time_col)
    df = _windowed(df, tcol, watermark)
    agg = df.groupBy(tumble(tcol, size).alias("window"), *GROUP_COLUMNS).agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.avg(F.col("order_value").cast("double")).alias("avg_order_value"),
        F.count_if(C.is_cancelled()).alias("cancellation_count"),
        F.count_if(F.col("is_high_value")).alias("high_value_count"),
        F.count_if(C.is_stalled()).alias("sla_breach_count"),
    )
    return _flatten(agg, ["total_orders", "avg_order_value", "cancellation_count", "high_value_count",
                          "sla_breach_count"])


def ml_features(df: DataFrame, size: str = "15 minutes", slide: str = "5 minutes", time_col: str = "rowtime",
                watermark: str | None = "30 seconds", breach: str = "entered") -> DataFrame:
    """Four rolling features per facility and sliding window over enriched events.

    ``breach="entered"`` (the default feature definition) flags a window holding a healthy
    FACILITY_ASSIGNED -> PROCESSING entry; ``breach="stalled"`` flags a window holding a
    stall event (PROCESSING after PROCESSING), which is what an SLA breach means in the
    metrics job. The flag is a count test, so it is never NULL.
    """
    if breach not in ("entered", "stalled"):
        raise ValueError("breach must be 'entered' or 'stalled'")
    flag = C.entered_processing() if breach == "entered" else C.is_stalled()
    df, tcol = _with_event_time(df, time_col)
    size_s, slide_s = C.interval_seconds(size), C.interval_seconds(slide)
    if not df.isStreaming and size_s % slide_s == 0:
        return _features_from_slides(df, tcol, size_s, slide_s, flag)
    df = _windowed(df, tcol, watermark)
    agg = df.groupBy(hop(tcol, size, slide).alias("window"), *GROUP_COLUMNS).agg(
        F.count(F.lit(1)).alias("rolling_order_volume"),
        (F.count_if(C.is_cancelled()).cast("double") / F.count(F.lit(1)).cast("double")).alias("rolling_cancel_rate"),
        F.avg(F.col("order_value").cast("double")).alias("rolling_avg_value"),
        (F.count_if(flag) > 0).alias("sla_breach_flag"),
    )
    return _flatten(agg, ["rolling_order_volume", "rolling_cancel_rate", "rolling_avg_value", "sla_breach_flag"])


def _features_from_slides(df: DataFrame, tcol: str, size_s: int, slide_s: int, flag: Column) -> DataFrame:
    """Batch sliding windows in two steps: aggregate each slide-long tumbling window once, then
    fan the (much smaller) partials out to the ``size / slide`` sliding windows holding them.

    Every event is aggregated once instead of once per overlapping window, and the second
    shuffle carries one row per group and slide. Only exact in batch: on a stream, an event
    too late for its slide can still belong to open sliding windows.
    """
    slide_us = slide_s * 1_000_000
    part = df.groupBy(F.window(tcol, f"{slide_s} seconds").alias("w"), *GROUP_COLUMNS).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.col("order_value").cast("double")).alias("v"),
        F.count_if(C.is_cancelled()).alias("c"),
        F.count_if(flag).alias("f"),
    )
    fanned = part.withColumn("i", F.explode(F.sequence(F.lit(0), F.lit(size_s // slide_s - 1)))).withColumn(
        "start_us", F.unix_micros(F.col("w.start")) - F.col("i") * F.lit(slide_us))
    agg = fanned.groupBy("start_us", *GROUP_COLUMNS).agg(
        F.sum("n").alias("n"), F.sum("v").alias("v"), F.sum("c").alias("c"), F.sum("f").alias("f"))
    start = F.timestamp_micros(F.col("start_us"))
    return agg.select(
        F.col("facility_id").alias("key"), *GROUP_COLUMNS,
        start.alias("window_start"),
        F.timestamp_micros(F.col("start_us") + F.lit(size_s * 1_000_000)).alias("window_end"),
        F.col("n").alias("rolling_order_volume"),
        (F.col("c").cast("double") / F.col("n").cast("double")).alias("rolling_cancel_rate"),
        (F.col("v") / F.col("n").cast("double")).alias("rolling_avg_value"),
        (F.col("f") > 0).alias("sla_breach_flag"),
    )
