"""Landing jobs: bucketed outputs, warehouse tables, range backfills and the merged status table."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fulfilment import schemas as S
from fulfilment.functions import columns as C
from fulfilment.operators import enrich as E
from fulfilment.operators import status_table as ST
from fulfilment.operators import windows as W
from fulfilment.plans.core import (
    ENRICHED_BUCKETS,
    ENRICHED_CTE,
    FACILITY_METRICS_SQL,
    FEATURES_BUCKETS,
    METRICS_BUCKETS,
    ML_FEATURES_SQL,
)
from fulfilment.session import new_run_dir, tasks_by_size
from fulfilment.sources import sinks
from fulfilment.sources.tables import read_landed, read_order_events
from fulfilment.streaming import queries as Q


def bucketed_write(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land enriched events, metrics and features in 6, 3 and 3 key buckets and report, per output
    and key, how many buckets hold the key (always one) and its rows.

    The enriched table is landed first and both aggregates read it back, so the raw
    scan and enrichment run once.
    """
    run = new_run_dir(spark, "bucketed_write")
    outputs = {"enriched_events": ENRICHED_BUCKETS, "facility_metrics": METRICS_BUCKETS,
               "ml_features": FEATURES_BUCKETS}
    enriched = E.conform(E.enrich(read_order_events(spark, source_dir)), S.ENRICHED_EVENT)
    sinks.write_bucketed(enriched, sinks.table_name("enriched_events", run), f"{run}/enriched_events",
                         outputs["enriched_events"])
    landed = read_landed(spark, f"{run}/enriched_events", S.ENRICHED_EVENT)
    with tasks_by_size(landed):
        sinks.write_bucketed(E.conform(W.facility_metrics(landed), S.FACILITY_METRICS),
                             sinks.table_name("facility_metrics", run), f"{run}/facility_metrics",
                             outputs["facility_metrics"])
        sinks.write_bucketed(E.conform(W.ml_features(landed), S.ML_FEATURES), sinks.table_name("ml_features", run),
                             f"{run}/ml_features", outputs["ml_features"])
    schemas = {"enriched_events": S.ENRICHED_EVENT, "facility_metrics": S.FACILITY_METRICS,
               "ml_features": S.ML_FEATURES}
    reports = []
    for name in outputs:
        rows = read_landed(spark, f"{run}/{name}", schemas[name]).select("key", sinks.bucket_id().alias("bucket"))
        reports.append(rows.groupBy("key").agg(
            F.count_distinct("bucket").cast("int").alias("buckets"), F.count(F.lit(1)).alias("rows")
        ).select(F.lit(name).alias("output"), "key", "buckets", "rows"))
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out


BUCKETED_WRITE_SQL = f"""
SELECT 'enriched_events' AS output, key, 1 AS buckets, count(*)::BIGINT AS rows
FROM ({ENRICHED_CTE} SELECT facility_id AS key FROM enriched) GROUP BY key
UNION ALL
SELECT 'facility_metrics', key, 1, count(*)::BIGINT FROM ({FACILITY_METRICS_SQL}) GROUP BY key
UNION ALL
SELECT 'ml_features', key, 1, count(*)::BIGINT FROM ({ML_FEATURES_SQL}) GROUP BY key
"""


def land_warehouse(spark: SparkSession, events: DataFrame, database: str, location: str) -> None:
    """Bring two managed tables, created if absent, up to date with a stream of order events.

    Enriched events are appended by a streaming query with its own checkpoint, so a rerun after
    a stop adds no row twice. Metrics follow from the enriched table, see :func:`land_metrics`.
    """
    sinks.ensure_database(spark, database, location)
    enriched = E.conform(E.enrich(events), S.ENRICHED_EVENT)
    Q.await_all([enriched.writeStream.outputMode("append").option(
        "checkpointLocation", f"{location}/_checkpoints/enriched_events").trigger(
        availableNow=True).toTable(f"{database}.enriched_events")])
    spark.catalog.refreshTable(f"{database}.enriched_events")
    land_metrics(spark, spark.table(f"{database}.enriched_events"), f"{database}.facility_metrics")


#: A window is closed once its end lies this long before the newest arrival.
CLOSING_DELAY_SECONDS = 30
METRICS_WINDOW_SECONDS = 300


def land_metrics(spark: SparkSession, enriched: DataFrame, table: str) -> None:
    """Append the metrics of windows closed since the last run, and replace those of windows still open.

    Of older events only those in newly written files are looked at: the closed windows they fall
    into are computed anew, see :func:`_correct_closed`. The table is partitioned by ``segment``: ``open``, or the second from which a run
    closed windows. The table's property ``closed_until`` moves on last, so a run after a failure
    starts from the same second and replaces what the failed one wrote.
    """
    spark.createDataFrame([], S.with_field(S.FACILITY_METRICS, "segment", T.StringType())).write.mode(
        "ignore").partitionBy("segment").saveAsTable(table)
    properties = {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {table}").collect()}
    since = int(properties.get("closed_until", 0))
    written = enriched.agg(F.unix_millis(F.max("_metadata.file_modification_time"))).first()[0]
    if written is None or written <= int(properties.get("files_until", -1)):
        return  # nothing new
    if since:
        _correct_closed(spark, enriched, table, since, int(properties["files_until"]))
    recent = enriched.where(F.col("rowtime") >= F.timestamp_seconds(F.lit(since))) if since else enriched
    newest = recent.agg(F.unix_micros(F.max("rowtime"))).first()[0]
    if newest is None:
        return
    until = (newest // 1_000_000 - CLOSING_DELAY_SECONDS) // METRICS_WINDOW_SECONDS * METRICS_WINDOW_SECONDS
    until = max(until, since)
    fresh = E.conform(W.facility_metrics(recent), S.FACILITY_METRICS).checkpoint()
    closed = F.col("window_end") <= F.timestamp_seconds(F.lit(until))
    for segment, rows in ((str(since), fresh.where(closed)), ("open", fresh.where(~closed))):
        if segment == "open" or until > since:
            spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION (segment = '{segment}') SELECT * FROM {{rows}}", rows=rows)
    spark.sql(f"ALTER TABLE {table} SET TBLPROPERTIES ('closed_until' = '{until}', 'files_until' = '{written}')")


def _correct_closed(spark: SparkSession, enriched: DataFrame, table: str, since: int, files_since: int) -> None:
    """Replace the metrics of windows closed before ``since`` that hold events of files written after ``files_since`` (ms)."""
    second = F.unix_seconds("rowtime")
    older = enriched.where(F.col("rowtime") < F.timestamp_seconds(F.lit(since))).withColumn(
        "_start", F.timestamp_seconds(second - F.pmod(second, F.lit(METRICS_WINDOW_SECONDS))))
    names = [r[0].split("=")[1] for r in spark.sql(f"SHOW PARTITIONS {table}").collect()]
    starts = F.array(*[F.lit(int(x)).cast("long") for x in {"0", *names} - {"open"}])
    segment = F.coalesce(F.array_max(F.filter(starts, lambda s: s <= F.unix_seconds("_start"))), F.lit(0).cast("long"))
    late = older.where(F.col("_metadata.file_modification_time") > F.timestamp_millis(F.lit(files_since))).select(
        "_start", segment.alias("_segment")).distinct().checkpoint()
    for (name,) in late.select("_segment").distinct().collect():
        windows = late.where(F.col("_segment") == name).select("_start")
        stored = spark.table(table).where(F.col("segment") == str(name)).drop("segment")
        kept = stored.join(windows, F.col("window_start") == F.col("_start"), "left_anti")
        fresh = W.facility_metrics(older.join(windows, "_start", "left_semi").drop("_start"))
        rows = kept.unionByName(E.conform(fresh, S.FACILITY_METRICS)).checkpoint()
        spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION (segment = '{name}') SELECT * FROM {{rows}}", rows=rows)


def warehouse_sink(spark: SparkSession, source_dir: str) -> DataFrame:
    run = new_run_dir(spark, "warehouse_sink")
    database = sinks.table_name("warehouse", run)
    land_warehouse(spark, Q.read_events_stream(spark, source_dir), database, f"{run}/warehouse")
    frames = [spark.table(f"{database}.{t}").agg(F.count(F.lit(1)).alias("rows")).select(F.lit(t).alias("name"), "rows")
              for t in ("enriched_events", "facility_metrics")]
    return frames[0].unionByName(frames[1])


WAREHOUSE_SINK_SQL = f"""
SELECT 'enriched_events' AS name, count(*)::BIGINT AS rows FROM ({ENRICHED_CTE} SELECT * FROM enriched)
UNION ALL
SELECT 'facility_metrics', count(*)::BIGINT FROM ({FACILITY_METRICS_SQL})
"""


def land_by_day(rows: DataFrame, path: str, time_column: str = "window_start", mode: str = "overwrite") -> None:
    """A table partitioned by the UTC day of ``time_column``, so a backfill rewrites only the days it touches."""
    sinks.write_unsorted(rows.sparkSession)
    rows.withColumn("day", C.utc_day(time_column)).write.mode(mode).option(
        "partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path)


#: Ranges are replayed in whole multiples of the longest window.
REPLAY_STEP_SECONDS = 900
#: How far a sliding feature window may reach over the start or the end of a range.
FEATURE_OVERLAP = _dt.timedelta(minutes=10)


def replace_range(spark: SparkSession, fresh: DataFrame, path: str, schema: T.StructType, time_column: str,
                  start: _dt.datetime, end: _dt.datetime) -> None:
    """Put ``fresh`` in place of the rows whose ``time_column`` lies in ``[start, end)``.

    Only the days holding the range are rewritten, with their other rows as they were. The new rows are cut from the
    table's lineage by a checkpoint, since the same days are read and overwritten.
    """
    lo, hi = F.lit(start).cast("timestamp"), F.lit(end).cast("timestamp")
    days = spark.range(1).select(F.explode(F.sequence(C.utc_day(lo), C.utc_day(hi))).alias("day"))
    stored = read_landed(spark, path, S.with_field(schema, "day", T.DateType()))
    kept = stored.join(F.broadcast(days), "day", "left_semi").where(
        (F.col(time_column) < lo) | (F.col(time_column) >= hi)).drop("day")
    merged = kept.unionByName(fresh).checkpoint()
    # A day left without rows is not among those written, so it is replaced by an empty one.
    emptied = stored.select("day").join(F.broadcast(days), "day", "left_semi").distinct().join(
        merged.select(C.utc_day(time_column).alias("day")).distinct(), "day", "left_anti").collect()
    land_by_day(merged, path, time_column)
    for row in emptied:
        merged.limit(0).write.mode("overwrite").parquet(f"{path}/day={row['day']}")


def _between(rows: DataFrame, start: _dt.datetime, end: _dt.datetime, time_column: str = "rowtime") -> DataFrame:
    lo, hi = F.lit(start).cast("timestamp"), F.lit(end).cast("timestamp")
    return rows.where((F.col(time_column) >= lo) & (F.col(time_column) < hi))


def land_outputs_by_day(events: DataFrame, out_dir: str) -> None:
    """Enriched events, metrics and features of all events, as :func:`backfill` expects them."""
    enriched = E.enrich(events)
    land_by_day(E.conform(enriched, S.ENRICHED_EVENT), f"{out_dir}/enriched_events", "rowtime")
    land_by_day(E.conform(W.facility_metrics(enriched), S.FACILITY_METRICS), f"{out_dir}/facility_metrics")
    land_by_day(E.conform(W.ml_features(enriched), S.ML_FEATURES), f"{out_dir}/ml_features")


def backfill(spark: SparkSession, events: DataFrame, out_dir: str, start: _dt.datetime, end: _dt.datetime) -> DataFrame:
    """Rebuild the outputs under ``out_dir`` from the events that arrived in ``[start, end)``; returns the new metrics.

    The range must start and end on quarter hours, as part of a metrics window would otherwise replace the whole.
    Feature windows slide over its edges: all that touch the range are rebuilt, from the events on both sides.
    Running twice gives the same tables, but for the time of processing.
    """
    if any(t.timestamp() % REPLAY_STEP_SECONDS for t in (start, end)):
        raise ValueError("the range must start and end on a quarter hour")
    enriched = E.enrich(_between(events, start, end))
    replace_range(spark, E.conform(enriched, S.ENRICHED_EVENT), f"{out_dir}/enriched_events", S.ENRICHED_EVENT, "rowtime", start, end)
    metrics = E.conform(W.facility_metrics(enriched), S.FACILITY_METRICS)
    replace_range(spark, metrics, f"{out_dir}/facility_metrics", S.FACILITY_METRICS, "window_start", start, end)
    first = start - FEATURE_OVERLAP
    around = E.enrich(_between(events, first, end + FEATURE_OVERLAP))
    features = _between(W.ml_features(around), first, end, "window_start")
    replace_range(spark, E.conform(features, S.ML_FEATURES), f"{out_dir}/ml_features", S.ML_FEATURES, "window_start", first, end)
    return metrics


def restate_metrics(spark: SparkSession, events: DataFrame, path: str) -> DataFrame:
    """Bring event-time metrics that a stream wrote up to date with the events it dropped as late.

    ``path`` holds the streamed metrics by UTC day of window start. Windows that ended ``CLOSING_DELAY_SECONDS`` before the
    newest arrival are compared with all their events; those that lack some are replaced or added, and the others of
    the same days kept as they were. Returns the corrected windows with the number of events they lacked
    (``late_events``) and had (``streamed_orders``). Once corrected, nothing is written or returned. To look at some days
    only, pass all events of those days.
    """
    enriched = E.enrich(events)
    window = [*W.GROUP_COLUMNS, "window_start"]
    until = enriched.agg(F.max("rowtime") - F.expr(f"INTERVAL {CLOSING_DELAY_SECONDS} SECONDS")).scalar()
    stored = read_landed(spark, path, S.with_field(S.FACILITY_METRICS, "day", T.DateType()), missing_ok=True)
    complete = E.conform(W.facility_metrics(enriched, time_col="event_timestamp"), S.FACILITY_METRICS)
    streamed = F.coalesce("streamed_orders", F.lit(0).cast("long"))
    corrected = complete.where(F.col("window_end") <= until).join(
        stored.select(*window, F.col("total_orders").alias("streamed_orders")), window, "left").withColumn(
        "late_events", F.col("total_orders") - streamed).withColumn("streamed_orders", streamed).where("late_events > 0").checkpoint()
    days = [r.day for r in corrected.select(C.utc_day("window_start").alias("day")).distinct().collect()]
    if days:
        kept = stored.where(F.col("day").isin(days)).drop("day").join(corrected.select(*window), window, "left_anti")
        land_by_day(kept.unionByName(corrected.select(*S.FACILITY_METRICS.fieldNames())).checkpoint(), path)
    measures = [f.name for f in S.FACILITY_METRICS.fields[6:]]
    return corrected.select(*window, "window_end", *measures, "late_events", "streamed_orders")


def replay_range(spark: SparkSession, source_dir: str) -> tuple[_dt.datetime, _dt.datetime]:
    """The range the registered backfill replays: 06:00 to 12:00 UTC of the second day of arrivals."""
    first_ms = read_order_events(spark, source_dir).agg(F.unix_millis(F.min("rowtime"))).first()[0] or 0
    day0 = _dt.datetime.fromtimestamp(first_ms // 86_400_000 * 86_400, tz=_dt.timezone.utc)
    return day0 + _dt.timedelta(days=1, hours=6), day0 + _dt.timedelta(days=1, hours=12)


def replay_backfill(spark: SparkSession, source_dir: str) -> DataFrame:
    run = new_run_dir(spark, "replay_backfill")
    events = read_order_events(spark, source_dir)
    with tasks_by_size(events):
        land_outputs_by_day(events, run)
        return backfill(spark, events, run, *replay_range(spark, source_dir))


REPLAY_BACKFILL_SQL = FACILITY_METRICS_SQL.replace(
    "AND region IS NOT NULL AND customer_id IS NOT NULL",
    "AND region IS NOT NULL AND customer_id IS NOT NULL\n"
    "    AND rowtime >= (SELECT date_trunc('day', min(rowtime)) + INTERVAL 30 HOUR FROM order_events)\n"
    "    AND rowtime < (SELECT date_trunc('day', min(rowtime)) + INTERVAL 36 HOUR FROM order_events)", 1)


def merge_status_batches(spark: SparkSession, store: str, batches: list[DataFrame]) -> DataFrame:
    """Merge event batches, in order, into the status table under ``store`` and return the table."""
    for i, b in enumerate(batches):
        ST.merge_order_events(store, b, i)
    return ST.read_status(spark, store)
