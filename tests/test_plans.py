"""Physical plan shape: pushdown and pruning reach the scan, enrichment does not shuffle,
windowed aggregates shuffle once, and no row-at-a-time Python runs in the SQL jobs."""

from __future__ import annotations

from fulfilment.operators import windows as W
from fulfilment.plans import core, lifecycle, reports


def _plan(df) -> str:
    import contextlib
    import io

    spark = df.sparkSession
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_enrichment_is_narrow_and_pushes_the_gate(spark, sf001):
    plan = _plan(core.enriched_events(spark, sf001))
    assert "Exchange" not in plan
    assert "PythonUDF" not in plan and "EvalPython" not in plan
    for col in ("order_id", "facility_id", "order_state", "region", "customer_id"):
        assert f"IsNotNull({col})" in plan


def test_facility_metrics_shuffles_once_with_partial_aggregation(spark, sf001):
    plan = _plan(W.facility_metrics(core.enriched_events(spark, sf001)))
    assert plan.count("Exchange (") == 1
    assert "partial_count" in plan and "hashpartitioning" in plan
    assert "EvalPython" not in plan


def test_batch_ml_features_aggregate_slides_before_fanning_out(spark, sf001):
    plan = _plan(W.ml_features(core.enriched_events(spark, sf001)))
    assert "Expand" not in plan
    assert "Generate" in plan and plan.count("Exchange (") == 2


def test_report_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(reports.facility_throughput(spark, sf001))
    read = plan[plan.index("ReadSchema"):].split("\n")[0]
    assert "PushedFilters" in plan
    assert "facility_id" in read and "order_value" not in read and "previous_state" not in read


def test_order_status_aggregates_without_window_sort(spark, sf001):
    plan = _plan(lifecycle.order_status(spark, sf001))
    assert "Window" not in plan
    assert "EvalPython" not in plan
