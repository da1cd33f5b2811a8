"""Dashboard tiles, latency monitoring, rollups and sketches over enriched events.

Each job computes enriched events from ``order_events`` on the fly; Catalyst prunes
the scan to the columns the report uses and pushes the null gate into it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fulfilment.operators import enrich as E
from fulfilment.operators import lifecycle as L
from fulfilment.operators import reports as R
from fulfilment.operators import sketches as K
from fulfilment.operators import windows as W
from fulfilment.plans.core import ENRICHED_CTE, FACILITY_METRICS_SQL, ML_FEATURES_SQL, enrich_events, enriched_events
from fulfilment.sources.tables import read_order_events, read_table

_WINDOW_START = "to_timestamp(floor(epoch_ms(rowtime) / 300000) * 300)"
_UTC_DAY = "(DATE '1970-01-01' + CAST(floor(epoch_ms(rowtime) / 86400000) AS INTEGER))"
_STALL = "order_state = 'PROCESSING' AND previous_state = 'PROCESSING'"

FACILITY_THROUGHPUT_SQL = ENRICHED_CTE + """
SELECT facility_id, count(*)::BIGINT AS total_orders FROM enriched GROUP BY facility_id
"""


def facility_throughput(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.facility_throughput(enriched_events(spark, source_dir))


SLA_BREACH_TREND_SQL = ENRICHED_CTE + f"""
SELECT {_WINDOW_START} AS window_start, count(*) FILTER (WHERE {_STALL})::BIGINT AS sla_breach_count
FROM enriched GROUP BY 1
"""


def sla_breach_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.sla_breach_trend(enriched_events(spark, source_dir))


STATE_DISTRIBUTION_SQL = ENRICHED_CTE + """
SELECT order_state, count(*)::BIGINT AS events, count(*) / sum(count(*)) OVER () AS share
FROM enriched GROUP BY order_state
"""


def state_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.state_distribution(enriched_events(spark, source_dir))


AVERAGE_ORDER_VALUE_SQL = ENRICHED_CTE + """
SELECT facility_id, count(*)::BIGINT AS events, avg(order_value::DOUBLE) AS avg_order_value
FROM enriched GROUP BY facility_id
"""


def average_order_value(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.average_order_value(enriched_events(spark, source_dir))


def processing_latency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Event time to enrichment time per facility, over the landed enriched table."""
    return R.latency_summary(enrich_events(spark, source_dir), observed="processing_time")


ARRIVAL_LAG_BY_FACILITY_SQL = ENRICHED_CTE + """
, lagged AS (SELECT facility_id, epoch_ms(rowtime) - event_timestamp AS lag_ms FROM enriched)
SELECT facility_id, count(*)::BIGINT AS events, avg(lag_ms::DOUBLE) AS mean_ms,
       quantile_cont(lag_ms, 0.95) AS p95_ms, max(lag_ms)::BIGINT AS max_ms,
       count(*) FILTER (WHERE lag_ms > 30000)::BIGINT AS late_events,
       count(*) FILTER (WHERE lag_ms < 0)::BIGINT AS early_events
FROM lagged GROUP BY facility_id
"""


def arrival_lag_by_facility(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.arrival_lag_by_facility(enriched_events(spark, source_dir))


REGION_ROLLUP_SQL = ENRICHED_CTE + f"""
SELECT region, {_WINDOW_START} AS window_start, count(*)::BIGINT AS total_orders,
       avg(order_value::DOUBLE) AS avg_order_value,
       count(*) FILTER (WHERE order_state = 'CANCELLED')::BIGINT AS cancellation_count,
       count(*) FILTER (WHERE is_high_value)::BIGINT AS high_value_count,
       count(*) FILTER (WHERE {_STALL})::BIGINT AS sla_breach_count,
       count(DISTINCT facility_id)::BIGINT AS facilities
FROM enriched GROUP BY 1, 2
"""


def region_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.region_rollup(enriched_events(spark, source_dir))


DAILY_FACILITY_SUMMARY_SQL = ENRICHED_CTE + f"""
SELECT facility_id, {_UTC_DAY} AS day, count(*)::BIGINT AS events, count(DISTINCT order_id)::BIGINT AS orders,
       avg(order_value::DOUBLE) AS avg_order_value,
       count(*) FILTER (WHERE order_state = 'CANCELLED')::BIGINT AS cancellation_count,
       count(*) FILTER (WHERE is_high_value)::BIGINT AS high_value_count,
       count(*) FILTER (WHERE {_STALL})::BIGINT AS sla_breach_count
FROM enriched GROUP BY 1, 2
"""


def daily_facility_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.daily_facility_summary(enriched_events(spark, source_dir))


STATE_MIX_BY_WINDOW_SQL = ENRICHED_CTE + f"""
SELECT facility_id, {_WINDOW_START} AS window_start, order_state, count(*)::BIGINT AS events
FROM enriched GROUP BY 1, 2, 3
"""


def state_mix_by_window(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.state_mix_by_window(enriched_events(spark, source_dir))


TIER_MIX_SQL = """
WITH events AS (
  SELECT facility_id, priority_tier FROM order_events
  WHERE order_id IS NOT NULL AND facility_id IS NOT NULL AND order_state IS NOT NULL
    AND region IS NOT NULL AND customer_id IS NOT NULL
  UNION ALL
  SELECT facility_id, 'STANDARD' FROM order_events_v1
  WHERE order_id IS NOT NULL AND facility_id IS NOT NULL AND order_state IS NOT NULL
    AND region IS NOT NULL AND customer_id IS NOT NULL
)
SELECT facility_id, priority_tier, count(*)::BIGINT AS events,
       count(*) / sum(count(*)) OVER (PARTITION BY facility_id) AS share
FROM events GROUP BY 1, 2
"""


def tier_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tier mix over current and legacy enriched events; legacy events count as STANDARD."""
    both = E.upgrade_events(read_table(spark, source_dir, "order_events_v1"), read_order_events(spark, source_dir))
    return R.tier_mix(E.enrich(both, keep=("priority_tier",)))


TOP_BREACH_FACILITIES_SQL = ENRICHED_CTE + f"""
, counts AS (
  SELECT {_UTC_DAY} AS day, facility_id, count(*)::BIGINT AS stall_events
  FROM enriched WHERE {_STALL} GROUP BY 1, 2
), ranked AS (
  SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY stall_events DESC, facility_id) AS INTEGER) AS rank,
         facility_id, stall_events
  FROM counts
)
SELECT * FROM ranked WHERE rank <= 5
"""


def top_breach_facilities(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.top_breach_facilities(enriched_events(spark, source_dir))


LATEST_FEATURES_SQL = """
SELECT facility_id, facility_type, region, window_start, window_end, rolling_order_volume,
       rolling_cancel_rate, rolling_avg_value, sla_breach_flag
FROM (""" + ML_FEATURES_SQL + """) f
QUALIFY row_number() OVER (PARTITION BY facility_id, facility_type, region ORDER BY window_start DESC) = 1
"""


def latest_features(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.latest_features(W.ml_features(enriched_events(spark, source_dir)))


METRICS_FEATURE_RECONCILIATION_SQL = """
WITH m AS (""" + FACILITY_METRICS_SQL + """), f AS (""" + ML_FEATURES_SQL + """)
SELECT f.facility_id, f.facility_type, f.region, f.window_start, f.rolling_order_volume,
       coalesce(sum(m.total_orders), 0)::BIGINT AS expected_volume
FROM f LEFT JOIN m ON m.facility_id = f.facility_id AND m.facility_type = f.facility_type
  AND m.region = f.region AND m.window_start >= f.window_start AND m.window_start < f.window_end
GROUP BY f.facility_id, f.facility_type, f.region, f.window_start, f.rolling_order_volume, f.rolling_cancel_rate
HAVING f.rolling_order_volume <> coalesce(sum(m.total_orders), 0)
    OR round(f.rolling_cancel_rate * f.rolling_order_volume) <> coalesce(sum(m.cancellation_count), 0)
"""


def metrics_feature_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Feature rows that disagree with the metric windows they cover; correct jobs give none."""
    enriched = enriched_events(spark, source_dir)
    return R.metrics_feature_reconciliation(W.facility_metrics(enriched), W.ml_features(enriched))


def lag_quantiles_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    return K.lag_quantiles(enriched_events(spark, source_dir))


def cycle_time_quantiles_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    return K.cycle_time_quantiles(L.order_cycle_times(L.lifecycle_events(read_order_events(spark, source_dir))))


def distinct_orders_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    return K.distinct_orders(enriched_events(spark, source_dir))


def distinct_customers_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    return K.distinct_customers(enriched_events(spark, source_dir))
