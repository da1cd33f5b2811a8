"""Jobs on whole orders: revenue, and what was known when an order was created, for models that score it then."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fulfilment.operators import enrich as E
from fulfilment.operators import history as H
from fulfilment.operators import windows as W
from fulfilment.plans.core import ENRICHED_CTE, ML_FEATURES_SQL
from fulfilment.sources.tables import read_order_events


def delivered_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivered orders and their revenue per facility and UTC day, each order counted once."""
    return H.delivered_revenue(read_order_events(spark, source_dir))


def features_at_creation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every new order with the newest closed feature row of its facility at that moment."""
    events = read_order_events(spark, source_dir)
    return H.features_at_creation(events, W.ml_features(E.enrich(events)))


def customer_history_at_creation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every new order with its customer's earlier orders, cancellations, deliveries and spend."""
    return H.customer_history_at_creation(read_order_events(spark, source_dir))


DELIVERED_REVENUE_SQL = ENRICHED_CTE + """
, delivered AS (
  SELECT facility_id, order_value::DOUBLE AS v, (to_timestamp(event_timestamp / 1000) AT TIME ZONE 'UTC')::DATE AS day
  FROM enriched WHERE order_state = 'DELIVERED'
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY event_timestamp, facility_id, order_value) = 1
)
SELECT facility_id, day, count(*)::BIGINT AS orders, sum(v) AS revenue, sum(v) / count(*) AS avg_order_value
FROM delivered GROUP BY ALL
"""

FEATURES_AT_CREATION_SQL = f"""
WITH features AS ({ML_FEATURES_SQL}),
created AS (
  SELECT order_id, facility_id, facility_type, region, event_timestamp AS created_ms
  FROM ({ENRICHED_CTE} SELECT * FROM enriched) WHERE order_state = 'ORDER_CREATED'
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY event_timestamp, facility_id, facility_type, region) = 1
)
SELECT c.order_id, c.facility_id, c.facility_type, c.region, c.created_ms, f.window_end,
       f.rolling_order_volume, f.rolling_cancel_rate, f.rolling_avg_value, f.sla_breach_flag
FROM created c ASOF LEFT JOIN features f
  ON c.facility_id = f.facility_id AND c.facility_type = f.facility_type AND c.region = f.region
  AND to_timestamp((c.created_ms - 30000) / 1000) >= f.window_end
"""

CUSTOMER_HISTORY_AT_CREATION_SQL = f"""
WITH enriched_rows AS ({ENRICHED_CTE} SELECT * FROM enriched),
created AS (
  SELECT order_id, customer_id, order_value::DOUBLE AS v, event_timestamp AS created_ms
  FROM enriched_rows WHERE order_state = 'ORDER_CREATED'
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY event_timestamp, customer_id, order_value) = 1
),
ends AS (
  SELECT order_id, min(event_timestamp) FILTER (WHERE order_state = 'CANCELLED') AS cancelled,
         min(event_timestamp) FILTER (WHERE order_state = 'DELIVERED') AS delivered
  FROM enriched_rows GROUP BY order_id
)
SELECT o.order_id, o.customer_id, o.created_ms, count(p.order_id)::BIGINT AS prior_orders,
       count(*) FILTER (WHERE e.cancelled < o.created_ms)::BIGINT AS prior_cancelled,
       count(*) FILTER (WHERE e.delivered < o.created_ms)::BIGINT AS prior_delivered,
       coalesce(sum(p.v) FILTER (WHERE e.delivered < o.created_ms), 0) AS prior_spend,
       max(p.created_ms) AS last_order_ms
FROM created o
LEFT JOIN created p ON p.customer_id = o.customer_id AND p.created_ms < o.created_ms
LEFT JOIN ends e ON e.order_id = p.order_id
GROUP BY o.order_id, o.customer_id, o.created_ms
"""
