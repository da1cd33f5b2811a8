"""Data-quality jobs: contract labelling, schema upgrade, redelivery removal, drift and lateness reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fulfilment import schemas as S
from fulfilment.operators import enrich as E
from fulfilment.operators import quality as Q
from fulfilment.operators import windows as W
from fulfilment.plans.core import FACILITY_METRICS_SQL
from fulfilment.session import new_run_dir
from fulfilment.sources import avro
from fulfilment.sources.sinks import write_folder
from fulfilment.sources.tables import read_order_events, read_table

_ENUM_SQL = {
    "facility_type": S.FACILITY_TYPES,
    "order_state": S.ORDER_STATES,
    "priority_tier": S.PRIORITY_TIERS,
}


def _violations_sql() -> str:
    parts = []
    for n in S.V2_FIELDS:
        if n == "previous_state":
            continue
        cond = f"{n} IS NULL"
        if n in _ENUM_SQL:
            cond += f" OR {n} NOT IN ({', '.join(repr(v) for v in _ENUM_SQL[n])})"
        parts.append(f"CASE WHEN {cond} THEN '{n}' END")
    return "concat_ws(',', " + ", ".join(parts) + ")"


CONTRACT_CHECK_SQL = f"SELECT *, {_violations_sql()} AS violations FROM order_events"


def contract_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every event labelled with the contract fields it breaks; violating rows also land in quarantine."""
    labelled = E.contract_violations(read_order_events(spark, source_dir))
    run = new_run_dir(spark, "contract_check")
    write_folder(labelled.where(F.col("violations") != ""), f"{run}/quarantine")
    return labelled


_V2_COLS = ", ".join(S.ORDER_EVENT.fieldNames())
_V1_AS_V2 = ", ".join("'STANDARD' AS priority_tier" if c == "priority_tier" else c for c in S.ORDER_EVENT.fieldNames())
SCHEMA_EVOLUTION_SQL = f"SELECT {_V1_AS_V2} FROM order_events_v1 UNION ALL SELECT {_V2_COLS} FROM order_events"


def schema_evolution(spark: SparkSession, source_dir: str) -> DataFrame:
    return E.upgrade_events(read_table(spark, source_dir, "order_events_v1"), read_order_events(spark, source_dir))


FACILITY_METRICS_LEGACY_AND_CURRENT_SQL = FACILITY_METRICS_SQL.replace(
    "FROM order_events", f"FROM ({SCHEMA_EVOLUTION_SQL}) AS both_versions")


def facility_metrics_legacy_and_current(spark: SparkSession, source_dir: str) -> DataFrame:
    return W.facility_metrics(E.enrich(schema_evolution(spark, source_dir)))


ATTACH_FACILITY_SQL = """
SELECT e.order_id, e.facility_id, e.order_state, e.event_timestamp, e.rowtime, f.facility_name,
       f.facility_type AS dim_facility_type, f.region AS dim_region, f.is_active
FROM order_events e LEFT JOIN facilities f ON e.facility_id = f.facility_id
"""


def attach_facility(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.attach_facility(read_order_events(spark, source_dir), read_table(spark, source_dir, "facilities"))


DEDUPE_EVENTS_SQL = f"""
SELECT {", ".join(S.V2_FIELDS)}, min(rowtime) AS rowtime, count(*)::BIGINT AS copies
FROM order_events GROUP BY ALL
"""


def dedupe_events(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.dedupe_events(read_order_events(spark, source_dir))


ORDER_ATTRIBUTE_CONFLICTS_SQL = """
SELECT order_id, count(DISTINCT facility_id)::BIGINT AS facility_ids, count(DISTINCT customer_id)::BIGINT AS customer_ids,
       count(DISTINCT item_count)::BIGINT AS item_counts, count(DISTINCT order_value)::BIGINT AS order_values
FROM order_events WHERE order_id IS NOT NULL GROUP BY order_id
HAVING count(DISTINCT facility_id) > 1 OR count(DISTINCT customer_id) > 1 OR count(DISTINCT item_count) > 1
    OR count(DISTINCT order_value) > 1
"""


def order_attribute_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.order_attribute_conflicts(read_order_events(spark, source_dir))


FACILITY_ATTRIBUTE_MISMATCH_SQL = """
SELECT e.facility_id, bool_or(f.facility_id IS NOT NULL) AS known, count(*)::BIGINT AS events,
       count(*) FILTER (WHERE f.facility_id IS NOT NULL AND e.facility_type IS DISTINCT FROM f.facility_type)::BIGINT
         AS type_mismatches,
       count(*) FILTER (WHERE f.facility_id IS NOT NULL AND e.region IS DISTINCT FROM f.region)::BIGINT
         AS region_mismatches
FROM order_events e LEFT JOIN facilities f ON e.facility_id = f.facility_id
WHERE e.facility_id IS NOT NULL
GROUP BY e.facility_id
HAVING NOT bool_or(f.facility_id IS NOT NULL) OR type_mismatches > 0 OR region_mismatches > 0
"""


def facility_attribute_mismatch(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.facility_attribute_mismatch(read_order_events(spark, source_dir), read_table(spark, source_dir, "facilities"))


LATE_DATA_REPORT_SQL = """
WITH enriched AS (
  SELECT * FROM order_events
  WHERE order_id IS NOT NULL AND facility_id IS NOT NULL AND order_state IS NOT NULL
    AND region IS NOT NULL AND customer_id IS NOT NULL
), marked AS (
  SELECT facility_id, event_timestamp,
         max(event_timestamp) OVER (ORDER BY epoch_us(rowtime) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
           - 30000 AS wm
  FROM enriched
)
SELECT facility_id, count(*)::BIGINT AS late_events, max(wm - event_timestamp)::BIGINT AS max_lateness_ms
FROM marked WHERE wm IS NOT NULL AND floor(event_timestamp / 300000) * 300000 + 300000 <= wm
GROUP BY facility_id
"""


def late_data_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.late_data_report(E.enrich(read_order_events(spark, source_dir)))


def avro_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Contract-valid events written as version 2 Avro files and read back with that schema."""
    schema = S.avro_order_event_schema(2)
    valid = E.contract_violations(read_order_events(spark, source_dir)).where(F.col("violations") == "")
    run = new_run_dir(spark, "avro_round_trip")
    avro.write_avro(valid.select(*S.V2_FIELDS), f"{run}/events", schema)
    return avro.read_avro(spark, f"{run}/events", schema).select(*S.V2_FIELDS)


AVRO_ROUND_TRIP_SQL = f"SELECT {', '.join(S.V2_FIELDS)} FROM ({CONTRACT_CHECK_SQL}) WHERE violations = ''"


FACILITY_CAPACITY_UTILIZATION_SQL = """
WITH created AS (
  SELECT facility_id, floor(event_timestamp / 3600000)::BIGINT * 3600000 AS hour_ms
  FROM order_events
  WHERE order_id IS NOT NULL AND facility_id IS NOT NULL AND order_state IS NOT NULL
    AND region IS NOT NULL AND customer_id IS NOT NULL AND order_state = 'ORDER_CREATED'
), hourly AS (SELECT facility_id, hour_ms, count(*)::BIGINT AS created_orders FROM created GROUP BY 1, 2)
SELECT h.facility_id, to_timestamp(h.hour_ms / 1000) AS hour, h.created_orders, f.capacity_per_hour,
       h.created_orders / f.capacity_per_hour AS utilization
FROM hourly h LEFT JOIN facilities f ON h.facility_id = f.facility_id
"""


def facility_capacity_utilization(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders created per facility and hour against the facility's planned hourly capacity."""
    from fulfilment.operators.capacity import capacity_utilization

    return capacity_utilization(E.enrich(read_order_events(spark, source_dir)), read_table(spark, source_dir, "facilities"))


CLOSED_FACILITY_ACTIVITY_SQL = """
SELECT e.facility_id, f.facility_name, count(*)::BIGINT AS events, count(DISTINCT e.order_id)::BIGINT AS orders,
       min(e.rowtime) AS first_rowtime, max(e.rowtime) AS last_rowtime
FROM order_events e JOIN facilities f ON e.facility_id = f.facility_id
WHERE NOT f.is_active
GROUP BY e.facility_id, f.facility_name
"""


def closed_facility_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Facilities the lookup marks closed that still receive events."""
    from fulfilment.operators.capacity import closed_facility_activity as activity

    return activity(read_order_events(spark, source_dir), read_table(spark, source_dir, "facilities"))


FACILITY_ID_VARIANTS_SQL = """
WITH ids AS (
  SELECT facility_id, count(*)::BIGINT AS events FROM order_events WHERE facility_id IS NOT NULL GROUP BY 1
), unknown AS (
  SELECT * FROM ids WHERE facility_id NOT IN (SELECT facility_id FROM facilities)
)
SELECT u.facility_id, f.facility_id AS canonical_id, u.events
FROM unknown u LEFT JOIN facilities f ON upper(trim(replace(u.facility_id, '_', '-'))) = f.facility_id
"""


def facility_id_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Unknown event facility ids and the lookup id each one normalises to."""
    return Q.facility_id_variants(read_order_events(spark, source_dir), read_table(spark, source_dir, "facilities"))
