"""Each job that has expected-result SQL must return the same rows as DuckDB over the same tables."""

from __future__ import annotations

import pytest

from fulfilment.plans import core, landing, lifecycle, orders, quality, reports
from fulfilment.streaming import jobs as streaming
from fulfilment.streaming import stall_alerts
from tests.conftest import check_against_sql

CASES = {
    "facility_metrics": (core.facility_metrics, core.FACILITY_METRICS_SQL),
    "facility_metrics_event_time": (core.facility_metrics_event_time, core.FACILITY_METRICS_EVENT_TIME_SQL),
    "ml_features": (core.ml_features, core.ML_FEATURES_SQL),
    "ml_features_stalled": (core.ml_features_stalled, core.ML_FEATURES_STALLED_SQL),
    "ml_features_event_time": (core.ml_features_event_time, core.ML_FEATURES_EVENT_TIME_SQL),
    "facility_throughput": (reports.facility_throughput, reports.FACILITY_THROUGHPUT_SQL),
    "sla_breach_trend": (reports.sla_breach_trend, reports.SLA_BREACH_TREND_SQL),
    "state_distribution": (reports.state_distribution, reports.STATE_DISTRIBUTION_SQL),
    "average_order_value": (reports.average_order_value, reports.AVERAGE_ORDER_VALUE_SQL),
    "arrival_lag_by_facility": (reports.arrival_lag_by_facility, reports.ARRIVAL_LAG_BY_FACILITY_SQL),
    "region_rollup": (reports.region_rollup, reports.REGION_ROLLUP_SQL),
    "daily_facility_summary": (reports.daily_facility_summary, reports.DAILY_FACILITY_SUMMARY_SQL),
    "state_mix_by_window": (reports.state_mix_by_window, reports.STATE_MIX_BY_WINDOW_SQL),
    "tier_mix": (reports.tier_mix, reports.TIER_MIX_SQL),
    "top_breach_facilities": (reports.top_breach_facilities, reports.TOP_BREACH_FACILITIES_SQL),
    "latest_features": (reports.latest_features, reports.LATEST_FEATURES_SQL),
    "metrics_feature_reconciliation": (reports.metrics_feature_reconciliation,
                                       reports.METRICS_FEATURE_RECONCILIATION_SQL),
    "audit_transitions": (lifecycle.audit_transitions, lifecycle.AUDIT_TRANSITIONS_SQL),
    "order_status": (lifecycle.order_status, lifecycle.ORDER_STATUS_SQL),
    "stall_episodes": (lifecycle.stall_episodes, lifecycle.STALL_EPISODES_SQL),
    "outcome_mix": (lifecycle.outcome_mix, lifecycle.OUTCOME_MIX_SQL),
    "order_cycle_times": (lifecycle.order_cycle_times, lifecycle.ORDER_CYCLE_TIMES_SQL),
    "time_in_state": (lifecycle.time_in_state, lifecycle.TIME_IN_STATE_SQL),
    "cancel_stage_mix": (lifecycle.cancel_stage_mix, lifecycle.CANCEL_STAGE_MIX_SQL),
    "open_backlog_by_window": (lifecycle.open_backlog_by_window, lifecycle.OPEN_BACKLOG_BY_WINDOW_SQL),
    "open_stalls": (lifecycle.open_stalls, lifecycle.OPEN_STALLS_SQL),
    "delivered_revenue": (orders.delivered_revenue, orders.DELIVERED_REVENUE_SQL),
    "features_at_creation": (orders.features_at_creation, orders.FEATURES_AT_CREATION_SQL),
    "customer_history_at_creation": (orders.customer_history_at_creation, orders.CUSTOMER_HISTORY_AT_CREATION_SQL),
    "contract_check": (quality.contract_check, quality.CONTRACT_CHECK_SQL),
    "schema_evolution": (quality.schema_evolution, quality.SCHEMA_EVOLUTION_SQL),
    "facility_metrics_legacy_and_current": (quality.facility_metrics_legacy_and_current,
                                            quality.FACILITY_METRICS_LEGACY_AND_CURRENT_SQL),
    "attach_facility": (quality.attach_facility, quality.ATTACH_FACILITY_SQL),
    "dedupe_events": (quality.dedupe_events, quality.DEDUPE_EVENTS_SQL),
    "order_attribute_conflicts": (quality.order_attribute_conflicts, quality.ORDER_ATTRIBUTE_CONFLICTS_SQL),
    "facility_attribute_mismatch": (quality.facility_attribute_mismatch, quality.FACILITY_ATTRIBUTE_MISMATCH_SQL),
    "late_data_report": (quality.late_data_report, quality.LATE_DATA_REPORT_SQL),
    "avro_round_trip": (quality.avro_round_trip, quality.AVRO_ROUND_TRIP_SQL),
    "facility_capacity_utilization": (quality.facility_capacity_utilization,
                                      quality.FACILITY_CAPACITY_UTILIZATION_SQL),
    "closed_facility_activity": (quality.closed_facility_activity, quality.CLOSED_FACILITY_ACTIVITY_SQL),
    "facility_id_variants": (quality.facility_id_variants, quality.FACILITY_ID_VARIANTS_SQL),
    "bucketed_write": (landing.bucketed_write, landing.BUCKETED_WRITE_SQL),
    "warehouse_sink": (landing.warehouse_sink, landing.WAREHOUSE_SINK_SQL),
    "replay_backfill": (landing.replay_backfill, landing.REPLAY_BACKFILL_SQL),
    "stream_facility_metrics": (streaming.stream_facility_metrics, streaming.STREAM_FACILITY_METRICS_SQL),
    "stream_ml_features": (streaming.stream_ml_features, streaming.STREAM_ML_FEATURES_SQL),
    "run_streaming_jobs": (streaming.run_streaming_jobs, streaming.RUN_STREAMING_JOBS_SQL),
    "stream_order_status": (streaming.stream_order_status, streaming.STREAM_ORDER_STATUS_SQL),
    "stream_contract_check": (streaming.stream_contract_check, streaming.STREAM_CONTRACT_CHECK_SQL),
    "stream_stall_alerts": (streaming.stream_stall_alerts, stall_alerts.STALL_ALERTS_SQL),
    "stream_latest_features": (streaming.stream_latest_features, streaming.STREAM_LATEST_FEATURES_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_expected_sql(spark, name, folder):
    from tests.conftest import data_root

    fn, sql = CASES[name]
    source = f"{data_root()}/{folder}"
    check_against_sql(fn(spark, source), sql, source)
