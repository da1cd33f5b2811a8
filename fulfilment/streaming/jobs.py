"""Runnable streaming jobs, each taking ``(spark, source_dir)``.

Each job reads its landed table as a file stream, runs to the end of the available
input (``availableNow``) under a fresh folder of the shared checkpoint root and
returns what its sinks hold; a sink that got no micro-batch has no folder (``missing_ok``). The same builders run continuously when given a
processing-time trigger.
"""

from __future__ import annotations

from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fulfilment import schemas as S
from fulfilment.functions import columns as C
from fulfilment.operators import enrich as E
from fulfilment.operators import lifecycle as L
from fulfilment.operators import windows as W
from fulfilment.session import new_run_dir, tasks_by_size
from fulfilment.sources import sinks
from fulfilment.sources.tables import as_topic_records, read_landed, read_order_events, read_stream_table, read_table
from fulfilment.streaming import order_tracker as OT
from fulfilment.streaming import queries as Q
from fulfilment.streaming import stall_alerts as SA
from fulfilment.streaming import warehouse as WH


def stream_enrich(spark: SparkSession, source_dir: str) -> DataFrame:
    run = new_run_dir(spark, "stream_enrich")
    Q.await_all(Q.start_enrichment(Q.read_events_stream(spark, source_dir), run))
    return Q.read_enrichment(spark, run)


def stream_facility_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    run = new_run_dir(spark, "stream_facility_metrics")
    enriched = E.enrich(Q.read_events_stream(spark, source_dir))
    with tasks_by_size(read_order_events(spark, source_dir)):
        Q.await_all([Q.start_facility_metrics(enriched, run)])
    return read_landed(spark, f"{run}/facility_metrics", S.FACILITY_METRICS)


def stream_ml_features(spark: SparkSession, source_dir: str) -> DataFrame:
    run = new_run_dir(spark, "stream_ml_features")
    enriched = E.enrich(Q.read_events_stream(spark, source_dir))
    with tasks_by_size(read_order_events(spark, source_dir)):
        Q.await_all([Q.start_ml_features(enriched, run)])
    return read_landed(spark, f"{run}/ml_features", S.ML_FEATURES)


def run_pipeline(spark: SparkSession, events: DataFrame, out_dir: str, trigger: str | None = "availableNow"):
    """Enrichment lands the enriched table once; metrics and features each stream from it independently.

    With ``availableNow`` the enrichment finishes before its readers start, so they see
    all of it; with a processing-time trigger all queries run side by side.
    """
    enrich_queries = Q.start_enrichment(events, out_dir, trigger)
    bounded = trigger in (None, "availableNow")
    if bounded:
        Q.await_all(enrich_queries)
    enriched = Q.stream_enriched(spark, out_dir)
    with tasks_by_size(Q.read_enrichment(spark, out_dir)) if bounded else nullcontext():
        downstream = [Q.start_facility_metrics(enriched, out_dir, trigger), Q.start_ml_features(enriched, out_dir, trigger)]
        if bounded:
            Q.await_all(downstream)
    return enrich_queries + downstream


def sink_counts(spark: SparkSession, out_dir: str, sinks: tuple[str, ...], column: str = "sink") -> DataFrame:
    """One row per sink folder with its row count."""
    def rows(sink: str) -> DataFrame:
        if sink == "enriched_events":
            return Q.read_enrichment(spark, out_dir)
        schemas = {"facility_metrics": S.FACILITY_METRICS, "ml_features": S.ML_FEATURES}
        return read_landed(spark, f"{out_dir}/{sink}", schemas[sink])

    frames = [rows(s).agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(s).alias(column), "rows") for s in sinks]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def run_streaming_jobs(spark: SparkSession, source_dir: str) -> DataFrame:
    run = new_run_dir(spark, "run_streaming_jobs")
    run_pipeline(spark, Q.read_events_stream(spark, source_dir), run)
    return sink_counts(spark, run, ("enriched_events", "facility_metrics", "ml_features"))


def stream_contract_check(spark: SparkSession, source_dir: str) -> DataFrame:
    run = new_run_dir(spark, "stream_contract_check")
    Q.await_all(Q.start_contract_split(Q.read_events_stream(spark, source_dir), run))
    return Q.read_checked(spark, run, "quarantine")


def stream_decode_messages(spark: SparkSession, source_dir: str) -> DataFrame:
    from fulfilment.plans.messages import DECODED_COLUMNS

    run = new_run_dir(spark, "stream_decode_messages")
    records = read_stream_table(spark, source_dir, "event_messages")
    Q.await_all([Q.start_decode(records, read_table(spark, source_dir, "schema_registry"), run)])
    return read_landed(spark, f"{run}/events", S.DECODED_EVENT, missing_ok=True).select(*DECODED_COLUMNS)


def publish_outputs(spark: SparkSession, events: DataFrame, out_dir: str, trigger: str | None = "availableNow", **options):
    """Start or resume publishing enriched events, closed metrics and closed features, each to its own topic."""
    enriched = E.enrich(events)
    outputs = {"enriched-events": enriched, "facility-metrics": W.facility_metrics(enriched), "ml-features": W.ml_features(enriched)}
    return [Q.start_publishing(rows, topic, out_dir, trigger=trigger, **options) for topic, rows in outputs.items()]


def stream_publish_outputs(spark: SparkSession, source_dir: str) -> DataFrame:
    """All records published from the order events, as keyed topic records."""
    run = new_run_dir(spark, "stream_publish_outputs")
    Q.await_all(publish_outputs(spark, Q.read_events_stream(spark, source_dir), run))
    topics = [read_landed(spark, f"{run}/topics/{topic}", S.PUBLISHED_RECORD, missing_ok=True) for topic in Q.TOPICS]
    return topics[0].unionByName(topics[1]).unionByName(topics[2])


def topic_to_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw topic records to warehouse tables by a chain of jobs; returns the warehouse's facility metrics."""
    run = new_run_dir(spark, "topic_to_warehouse")
    database = sinks.table_name("topic_warehouse", run)
    records = as_topic_records(read_stream_table(spark, source_dir, "event_messages"))
    WH.start_flow(spark, records, read_table(spark, source_dir, "schema_registry"), run, database)
    return WH.read_metrics(spark, database)


def stream_order_status(spark: SparkSession, source_dir: str) -> DataFrame:
    run = new_run_dir(spark, "stream_order_status")
    Q.await_all([OT.start_order_tracker(Q.read_events_stream(spark, source_dir), run)])
    return OT.read_tracked_status(spark, run, missing_ok=True)


def stall_episodes_stream(events: DataFrame, watermark: str = "30 seconds", gap_ms: int = L.EPISODE_GAP_MS,
                          threshold_minutes: float = L.BREACH_MINUTES) -> DataFrame:
    """Stall episodes on event time from a stream: copies within the watermark count once, and
    each episode is emitted when the watermark passes its end (late stall events are dropped)."""
    # The watermark is taken over all events, so event time advances without stall events too.
    # Catalyst pushes filters that do not use the event-time column below the watermark, so the
    # stall test is phrased through that column to stay above it.
    timed = events.where(C.enriched_ok()).withColumn("t", C.event_time()).withWatermark("t", watermark)
    stalls = timed.where(F.when(F.col("t").isNotNull(), C.is_stalled()).otherwise(F.lit(False)))
    stalls = stalls.dropDuplicatesWithinWatermark(list(S.V2_FIELDS)).withColumn(
        "seq", C.lifecycle_sequence())
    return L.stall_episodes(stalls, gap_ms=gap_ms, threshold_minutes=threshold_minutes)


def stream_stall_episodes(spark: SparkSession, source_dir: str) -> DataFrame:
    run = new_run_dir(spark, "stream_stall_episodes")
    episodes = stall_episodes_stream(Q.read_events_stream(spark, source_dir))
    Q.await_all([Q.write_files(episodes, f"{run}/stall_episodes", f"{run}/_checkpoints/stall_episodes")])
    return read_landed(spark, f"{run}/stall_episodes", S.STALL_EPISODE)


def stream_stall_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders reported while stuck in processing, each once."""
    run = new_run_dir(spark, "stream_stall_alerts")
    alerts = SA.stall_alerts(Q.read_events_stream(spark, source_dir))
    Q.await_all([Q.write_files(alerts, f"{run}/stall_alerts", f"{run}/_checkpoints/stall_alerts")])
    return read_landed(spark, f"{run}/stall_alerts", S.STALL_ALERT, missing_ok=True)


def stream_facility_metrics_event_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """Metrics on business time from a stream; a 30-second watermark closes windows and drops late rows."""
    run = new_run_dir(spark, "stream_facility_metrics_event_time")
    enriched = E.enrich(Q.read_events_stream(spark, source_dir))
    Q.await_all([Q.start_facility_metrics(enriched, run, time_col="event_timestamp")])
    return read_landed(spark, f"{run}/facility_metrics", S.FACILITY_METRICS)


def _closed_by_watermark(sql: str) -> str:
    """Rows of a windowed result whose window the 30-second arrival watermark has closed."""
    return f"""
SELECT * FROM ({sql}) AS r
WHERE r.window_end <= (
  SELECT max(rowtime) - INTERVAL 30 SECOND FROM order_events
  WHERE order_id IS NOT NULL AND facility_id IS NOT NULL AND order_state IS NOT NULL
    AND region IS NOT NULL AND customer_id IS NOT NULL)
"""


def _expected_sql():
    from fulfilment.plans import core, lifecycle, quality

    metrics = _closed_by_watermark(core.FACILITY_METRICS_SQL)
    features = _closed_by_watermark(core.ML_FEATURES_SQL)
    counts = f"""
SELECT 'enriched_events' AS sink, count(*)::BIGINT AS rows FROM order_events
WHERE order_id IS NOT NULL AND facility_id IS NOT NULL AND order_state IS NOT NULL
  AND region IS NOT NULL AND customer_id IS NOT NULL
UNION ALL SELECT 'facility_metrics', count(*)::BIGINT FROM ({metrics})
UNION ALL SELECT 'ml_features', count(*)::BIGINT FROM ({features})
"""
    status = f"""
SELECT *, is_open AND last_event_ms < max(last_event_ms) OVER () - 30000 - 86400000 AS timed_out
FROM ({lifecycle.ORDER_STATUS_SQL})
"""
    quarantine = f"SELECT * FROM ({quality.CONTRACT_CHECK_SQL}) WHERE violations <> ''"
    return metrics, features, counts, status, quarantine


(STREAM_FACILITY_METRICS_SQL, STREAM_ML_FEATURES_SQL, RUN_STREAMING_JOBS_SQL, STREAM_ORDER_STATUS_SQL,
 STREAM_CONTRACT_CHECK_SQL) = _expected_sql()


FEATURE_GROUP = ["facility_id", "facility_type", "region"]
_SNAPSHOT_COLUMNS = ["window_start", "window_end", "rolling_order_volume", "rolling_cancel_rate",
                     "rolling_avg_value", "sla_breach_flag"]


def start_feature_snapshot(features: DataFrame, store: str, trigger: str | None = "availableNow"):
    """Keep the newest closed feature row of every facility group up to date for online scoring.

    Each micro-batch of closed windows is reduced to one row per group and appended to a
    versioned log (its own partition, replaced on replay); the snapshot is the row with the
    greatest window start per group across the log.
    """
    def append(batch: DataFrame, batch_id: int) -> None:
        newest = batch.groupBy(*FEATURE_GROUP).agg(
            F.max_by(F.struct(*_SNAPSHOT_COLUMNS), F.col("window_start")).alias("r")).select(
            *FEATURE_GROUP, "r.*")
        (newest.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(f"{store}/snapshot"))

    w = features.writeStream.outputMode("append").option("checkpointLocation", f"{store}/_checkpoints/snapshot") \
        .foreachBatch(append)
    w = w.trigger(availableNow=True) if trigger in (None, "availableNow") else w.trigger(processingTime=trigger)
    return w.start()


def read_feature_snapshot(spark: SparkSession, store: str, missing_ok: bool = False) -> DataFrame:
    from fulfilment.operators.reports import latest_features

    schema = S.with_field(T.StructType([f for f in S.ML_FEATURES.fields if f.name != "key"]), "batch_id",
                          T.IntegerType())
    return latest_features(read_landed(spark, f"{store}/snapshot", schema, missing_ok).drop("batch_id"))


def stream_latest_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """The serving snapshot kept by a stream: newest closed rolling-feature row per facility group."""
    run = new_run_dir(spark, "stream_latest_features")
    features = W.ml_features(E.enrich(Q.read_events_stream(spark, source_dir)))
    Q.await_all([start_feature_snapshot(features, run)])
    return read_feature_snapshot(spark, run, missing_ok=True)


def _snapshot_sql():
    from fulfilment.plans import reports

    return reports.LATEST_FEATURES_SQL.replace(") f\nQUALIFY", ") f\nWHERE f.window_end <= (\n  SELECT max(rowtime) - INTERVAL 30 SECOND FROM order_events\n  WHERE order_id IS NOT NULL AND facility_id IS NOT NULL AND order_state IS NOT NULL\n    AND region IS NOT NULL AND customer_id IS NOT NULL)\nQUALIFY")


STREAM_LATEST_FEATURES_SQL = _snapshot_sql()
