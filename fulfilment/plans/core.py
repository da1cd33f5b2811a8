"""Core jobs: enrichment, 5-minute facility metrics and 15/5-minute rolling features.

Each job reads ``order_events`` from the source folder with its declared schema.
The jobs that land a table write it bucketed by key (6 buckets for enriched
events, 3 for metrics and features) under a fresh folder of the shared
checkpoint root and return the landed rows.

The ``*_SQL`` constants state each result in DuckDB SQL over the same tables; the
tests compare the jobs with them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fulfilment import schemas as S
from fulfilment.operators import enrich as E
from fulfilment.operators import windows as W
from fulfilment.session import new_run_dir, tasks_by_size
from fulfilment.sources import sinks
from fulfilment.sources.tables import read_landed, read_order_events

ENRICHED_BUCKETS = 6
METRICS_BUCKETS = 3
FEATURES_BUCKETS = 3

# Enriched events in DuckDB: the gate plus the NOT NULL text columns of the enriched table.
ENRICHED_CTE = """
WITH enriched AS (
  SELECT *, order_value > 200 AS is_high_value
  FROM order_events
  WHERE order_id IS NOT NULL AND facility_id IS NOT NULL AND order_state IS NOT NULL
    AND region IS NOT NULL AND customer_id IS NOT NULL
)
"""


def enriched_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Enriched events computed from the landed order events (not landed)."""
    return E.enrich(read_order_events(spark, source_dir))


def enrich_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gate, enrich and land the enriched-events table in 6 key buckets; quarantine the rest.

    One scan and one write: the landing table is partitioned by ``output``, so the enriched
    table is its ``output=enriched_events`` partition and the quarantine its
    ``output=quarantine`` partition. Output rows + quarantined rows + gate drops equal the
    input rows.
    """
    run = new_run_dir(spark, "enrich_events")
    landed = E.split_outputs(read_order_events(spark, source_dir))
    sinks.write_bucketed(landed, sinks.table_name("enriched_events", run), f"{run}/landing", ENRICHED_BUCKETS,
                         partition_by=("output",))
    return read_landed(spark, f"{run}/landing/output=enriched_events", S.ENRICHED_EVENT, missing_ok=True)


FACILITY_METRICS_SQL = ENRICHED_CTE + """
SELECT facility_id AS key, facility_id, facility_type, region,
       to_timestamp(floor(epoch_ms(rowtime) / 300000) * 300) AS window_start,
       to_timestamp(floor(epoch_ms(rowtime) / 300000) * 300 + 300) AS window_end,
       count(*)::BIGINT AS total_orders,
       avg(order_value::DOUBLE) AS avg_order_value,
       count(*) FILTER (WHERE order_state = 'CANCELLED')::BIGINT AS cancellation_count,
       count(*) FILTER (WHERE is_high_value)::BIGINT AS high_value_count,
       count(*) FILTER (WHERE order_state = 'PROCESSING' AND previous_state = 'PROCESSING')::BIGINT
         AS sla_breach_count
FROM enriched
GROUP BY ALL
"""


def facility_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Facility metrics per 5-minute arrival window, landed in 3 key buckets."""
    run = new_run_dir(spark, "facility_metrics")
    metrics = E.conform(W.facility_metrics(enriched_events(spark, source_dir)), S.FACILITY_METRICS)
    with tasks_by_size(read_order_events(spark, source_dir)):
        sinks.write_bucketed(metrics, sinks.table_name("facility_metrics", run), f"{run}/facility_metrics",
                             METRICS_BUCKETS)
    return read_landed(spark, f"{run}/facility_metrics", S.FACILITY_METRICS)


FACILITY_METRICS_EVENT_TIME_SQL = FACILITY_METRICS_SQL.replace(
    "epoch_ms(rowtime)", "event_timestamp")


def facility_metrics_event_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """Facility metrics per 5-minute window of business event time (batch)."""
    return W.facility_metrics(enriched_events(spark, source_dir), time_col="event_timestamp")


def _features_sql(flag: str, time_ms: str = "epoch_ms(rowtime)") -> str:
    return ENRICHED_CTE.replace("FROM order_events", f", unnest([0, 1, 2]) AS hop_i FROM order_events") + f"""
, hopped AS (
  SELECT *, (floor({time_ms} / 300000)::BIGINT - hop_i) * 300000 AS ws FROM enriched
)
SELECT facility_id AS key, facility_id, facility_type, region,
       to_timestamp(ws / 1000) AS window_start, to_timestamp((ws + 900000) / 1000) AS window_end,
       count(*)::BIGINT AS rolling_order_volume,
       (count(*) FILTER (WHERE order_state = 'CANCELLED'))::DOUBLE / count(*)::DOUBLE AS rolling_cancel_rate,
       avg(order_value::DOUBLE) AS rolling_avg_value,
       count(*) FILTER (WHERE order_state = 'PROCESSING' AND previous_state = '{flag}') > 0 AS sla_breach_flag
FROM hopped
GROUP BY facility_id, facility_type, region, ws
"""


ML_FEATURES_SQL = _features_sql("FACILITY_ASSIGNED")
ML_FEATURES_STALLED_SQL = _features_sql("PROCESSING")
ML_FEATURES_EVENT_TIME_SQL = _features_sql("FACILITY_ASSIGNED", "event_timestamp")


def ml_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rolling features per 15-minute window sliding every 5, flag raised by a healthy entry into processing; landed in 3 buckets."""
    run = new_run_dir(spark, "ml_features")
    feats = E.conform(W.ml_features(enriched_events(spark, source_dir)), S.ML_FEATURES)
    with tasks_by_size(read_order_events(spark, source_dir)):
        sinks.write_bucketed(feats, sinks.table_name("ml_features", run), f"{run}/ml_features", FEATURES_BUCKETS)
    return read_landed(spark, f"{run}/ml_features", S.ML_FEATURES)


def ml_features_stalled(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rolling features with the SLA flag raised by stall events."""
    return W.ml_features(enriched_events(spark, source_dir), breach="stalled")


def ml_features_event_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rolling features on business event time (batch)."""
    return W.ml_features(enriched_events(spark, source_dir), time_col="event_timestamp")
