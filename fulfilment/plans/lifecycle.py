"""Order-lifecycle jobs over ``order_events``: audit, status, stalls, outcomes, cycle and backlog views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fulfilment.operators import lifecycle as L
from fulfilment.sources.tables import read_order_events

_SEQ = ("event_timestamp, pos, previous_state NULLS FIRST, facility_id NULLS FIRST, facility_type NULLS FIRST, "
        "region NULLS FIRST, customer_id NULLS FIRST, item_count NULLS FIRST, order_value NULLS FIRST, "
        "priority_tier NULLS FIRST")
_SEQ_DESC = ", ".join(
    (p.replace(" NULLS FIRST", "") + " DESC NULLS LAST") for p in _SEQ.split(", "))

# Lifecycle events in DuckDB: enriched rows, copies equal but for rowtime kept once, ranked per order.
LIFECYCLE_CTE = f"""
WITH lc AS (
  SELECT DISTINCT order_id, facility_id, facility_type, region, order_state, customer_id, item_count,
         order_value, event_timestamp, previous_state, priority_tier
  FROM order_events
  WHERE order_id IS NOT NULL AND facility_id IS NOT NULL AND order_state IS NOT NULL
    AND region IS NOT NULL AND customer_id IS NOT NULL
), positioned AS (
  SELECT *, CASE order_state WHEN 'ORDER_CREATED' THEN 0 WHEN 'FACILITY_ASSIGNED' THEN 1
                             WHEN 'PROCESSING' THEN 2 WHEN 'IN_TRANSIT' THEN 3
                             WHEN 'DELIVERED' THEN 4 WHEN 'CANCELLED' THEN 4 ELSE 5 END AS pos
  FROM lc
), ordered AS (
  SELECT *,
         row_number() OVER (PARTITION BY order_id ORDER BY {_SEQ}) AS rn,
         row_number() OVER (PARTITION BY order_id ORDER BY {_SEQ_DESC}) AS rn_desc,
         lag(order_state) OVER (PARTITION BY order_id ORDER BY {_SEQ}) AS prior_state,
         lead(event_timestamp) OVER (PARTITION BY order_id ORDER BY {_SEQ}) AS next_ms,
         first_value(facility_id) OVER (PARTITION BY order_id ORDER BY {_SEQ}) AS first_facility
  FROM positioned
)
"""

_STALL = "order_state = 'PROCESSING' AND previous_state = 'PROCESSING'"

_EPISODES_CTE = f"""
, st AS (
  SELECT *, event_timestamp - lag(event_timestamp) OVER (PARTITION BY order_id ORDER BY event_timestamp, rn) AS gap
  FROM ordered WHERE {_STALL}
), ep AS (
  SELECT *, sum(CASE WHEN gap IS NULL OR gap >= 900000 THEN 1 ELSE 0 END)
              OVER (PARTITION BY order_id ORDER BY event_timestamp, rn ROWS UNBOUNDED PRECEDING) AS ep_no
  FROM st
), episodes AS (
  SELECT order_id, arg_min(facility_id, rn) AS facility_id, min(event_timestamp) AS stuck_since_ms,
         max(event_timestamp) AS last_stall_ms, count(*)::BIGINT AS stall_events,
         (max(event_timestamp) - min(event_timestamp)) / 60000.0 AS minutes_stuck
  FROM ep GROUP BY order_id, ep_no
)
"""

AUDIT_TRANSITIONS_SQL = LIFECYCLE_CTE + f"""
SELECT order_id, event_timestamp, previous_state, order_state, prior_state,
  CASE WHEN NOT coalesce((previous_state IS NULL AND order_state = 'ORDER_CREATED')
                 OR (previous_state = 'ORDER_CREATED' AND order_state IN ('FACILITY_ASSIGNED', 'CANCELLED'))
                 OR (previous_state = 'FACILITY_ASSIGNED' AND order_state IN ('PROCESSING', 'CANCELLED'))
                 OR (previous_state = 'PROCESSING' AND order_state IN ('PROCESSING', 'IN_TRANSIT'))
                 OR (previous_state = 'IN_TRANSIT' AND order_state = 'DELIVERED'), false)
         THEN 'illegal_edge'
       WHEN previous_state IS DISTINCT FROM prior_state
            AND NOT ({_STALL} AND prior_state IS NOT DISTINCT FROM 'FACILITY_ASSIGNED')
         THEN 'broken_chain'
       ELSE 'ok' END AS verdict
FROM ordered
"""


def audit_transitions(spark: SparkSession, source_dir: str) -> DataFrame:
    return L.audit_transitions(L.lifecycle_events(read_order_events(spark, source_dir)))


ORDER_STATUS_SQL = LIFECYCLE_CTE + """
SELECT order_id, any_value(facility_id) FILTER (WHERE rn = 1) AS facility_id,
       any_value(order_state) FILTER (WHERE rn_desc = 1) AS latest_state,
       min(event_timestamp) AS first_event_ms, max(event_timestamp) AS last_event_ms,
       count(*)::BIGINT AS events, NOT bool_or(order_state IN ('DELIVERED', 'CANCELLED')) AS is_open
FROM ordered GROUP BY order_id
"""


def order_status(spark: SparkSession, source_dir: str) -> DataFrame:
    return L.order_status(L.status_events(read_order_events(spark, source_dir)))


STALL_EPISODES_SQL = LIFECYCLE_CTE + _EPISODES_CTE + """
SELECT order_id, facility_id, stuck_since_ms, last_stall_ms, stall_events, minutes_stuck,
       minutes_stuck >= 8 AS breached
FROM episodes
"""


def stall_episodes(spark: SparkSession, source_dir: str) -> DataFrame:
    return L.stall_episodes(L.lifecycle_events(read_order_events(spark, source_dir)))


OUTCOME_MIX_SQL = LIFECYCLE_CTE + f"""
, per_order AS (
  SELECT order_id, any_value(facility_id) FILTER (WHERE rn = 1) AS facility_id,
         CASE WHEN bool_or({_STALL}) THEN 'sla_breach'
              WHEN bool_or(order_state = 'CANCELLED') THEN 'cancel'
              WHEN bool_or(order_state = 'DELIVERED') THEN 'complete' ELSE 'open' END AS outcome
  FROM ordered GROUP BY order_id
)
SELECT facility_id, outcome, count(*)::BIGINT AS orders,
       count(*) / sum(count(*)) OVER (PARTITION BY facility_id) AS share
FROM per_order GROUP BY 1, 2
"""


def outcome_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    return L.outcome_mix(L.lifecycle_events(read_order_events(spark, source_dir)))


ORDER_CYCLE_TIMES_SQL = LIFECYCLE_CTE + """
, per_order AS (
  SELECT order_id, any_value(facility_id) FILTER (WHERE rn = 1) AS facility_id,
         min(event_timestamp) FILTER (WHERE order_state = 'ORDER_CREATED') AS created_ms,
         min(event_timestamp) FILTER (WHERE order_state = 'DELIVERED') AS delivered_ms,
         min(event_timestamp) FILTER (WHERE order_state = 'IN_TRANSIT') AS transit_ms
  FROM ordered GROUP BY order_id
)
SELECT order_id, facility_id, created_ms, delivered_ms, (delivered_ms - created_ms) / 60000.0 AS cycle_minutes,
       (delivered_ms - transit_ms) / 60000.0 AS transit_minutes
FROM per_order WHERE created_ms IS NOT NULL AND delivered_ms IS NOT NULL
"""


def order_cycle_times(spark: SparkSession, source_dir: str) -> DataFrame:
    return L.order_cycle_times(L.lifecycle_events(read_order_events(spark, source_dir)))


TIME_IN_STATE_SQL = LIFECYCLE_CTE + """
, spans AS (
  SELECT order_id, first_facility, order_state, sum(next_ms - event_timestamp) AS ms
  FROM ordered WHERE next_ms IS NOT NULL GROUP BY 1, 2, 3
)
SELECT first_facility AS facility_id, order_state, count(*)::BIGINT AS orders, avg(ms) / 60000.0 AS mean_minutes
FROM spans GROUP BY 1, 2
"""


def time_in_state(spark: SparkSession, source_dir: str) -> DataFrame:
    return L.time_in_state(L.lifecycle_events(read_order_events(spark, source_dir)))


CANCEL_STAGE_MIX_SQL = LIFECYCLE_CTE + """
SELECT facility_id, previous_state, count(*)::BIGINT AS cancellations,
       count(*) / sum(count(*)) OVER (PARTITION BY facility_id) AS share
FROM ordered WHERE order_state = 'CANCELLED' GROUP BY 1, 2
"""


def cancel_stage_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    return L.cancel_stage_mix(L.lifecycle_events(read_order_events(spark, source_dir)))


OPEN_BACKLOG_BY_WINDOW_SQL = LIFECYCLE_CTE + """
, per_order AS (
  SELECT order_id, any_value(facility_id) FILTER (WHERE rn = 1) AS facility_id, min(event_timestamp) AS first_ms,
         min(event_timestamp) FILTER (WHERE order_state IN ('DELIVERED', 'CANCELLED')) AS end_ms
  FROM ordered GROUP BY order_id
), bounds AS (
  SELECT (floor(min(event_timestamp) / 300000)::BIGINT + 1) * 300000 AS lo,
         floor(max(event_timestamp) / 300000)::BIGINT * 300000 AS hi
  FROM lc
), grid AS (SELECT unnest(range(lo, hi + 1, 300000)) AS b FROM bounds)
SELECT facility_id, to_timestamp(b / 1000) AS at, count(*)::BIGINT AS open_orders
FROM per_order JOIN grid ON first_ms < b AND (end_ms IS NULL OR end_ms >= b)
GROUP BY facility_id, b
"""


def open_backlog_by_window(spark: SparkSession, source_dir: str) -> DataFrame:
    return L.open_backlog_by_window(L.lifecycle_events(read_order_events(spark, source_dir)))


OPEN_STALLS_SQL = LIFECYCLE_CTE + _EPISODES_CTE + f"""
, last_stall AS (SELECT order_id, first_facility FROM ordered WHERE rn_desc = 1 AND {_STALL})
, cur AS (SELECT order_id, max(stuck_since_ms) AS stuck_since_ms FROM episodes GROUP BY order_id)
, now AS (SELECT max(event_timestamp) AS now_ms FROM lc)
SELECT l.order_id, l.first_facility AS facility_id, c.stuck_since_ms,
       (now.now_ms - c.stuck_since_ms) / 60000.0 AS minutes_stuck
FROM last_stall l JOIN cur c USING (order_id), now
WHERE (now.now_ms - c.stuck_since_ms) / 60000.0 >= 8
"""


def open_stalls(spark: SparkSession, source_dir: str) -> DataFrame:
    return L.open_stalls(L.lifecycle_events(read_order_events(spark, source_dir)))
