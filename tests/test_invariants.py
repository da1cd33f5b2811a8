"""Batch invariants and schema-evolution laws on the odd-rows tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from fulfilment import schemas as S
from fulfilment.operators import enrich as E
from fulfilment.operators import windows as W
from fulfilment.sources import avro
from fulfilment.sources.tables import read_order_events, read_table


def test_metric_and_feature_totals(spark, odd):
    enriched = E.enrich(read_order_events(spark, odd)).cache()
    n = enriched.count()
    assert W.facility_metrics(enriched).agg(F.sum("total_orders")).first()[0] == n
    feats = W.ml_features(enriched)
    assert feats.agg(F.sum("rolling_order_volume")).first()[0] == 3 * n
    lo, hi = feats.agg(F.min("rolling_cancel_rate"), F.max("rolling_cancel_rate")).first()
    assert 0.0 <= lo <= hi <= 1.0
    assert feats.where(F.col("sla_breach_flag").isNull()).count() == 0


def test_enrichment_accounts_for_every_row(spark, odd):
    raw = read_order_events(spark, odd)
    kept, quarantined = E.enrich(raw).count(), E.quarantined(raw).count()
    dropped = raw.where(~F.coalesce(
        F.col("order_id").isNotNull() & F.col("facility_id").isNotNull() & F.col("order_state").isNotNull(),
        F.lit(False))).count()
    assert kept + quarantined + dropped == raw.count()


def test_v1_rows_give_same_metrics_and_features_read_either_way(spark, odd):
    v1 = read_table(spark, odd, "order_events_v1")
    upgraded = E.upgrade_v1(v1)
    for fn in (W.facility_metrics, W.ml_features):
        a, b = fn(E.enrich(v1)), fn(E.enrich(upgraded))
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_schema_evolution_keeps_v2_nulls_and_defaults_v1(spark, odd):
    both = E.upgrade_events(read_table(spark, odd, "order_events_v1"), read_order_events(spark, odd))
    v1n = read_table(spark, odd, "order_events_v1").count()
    v2 = read_order_events(spark, odd)
    assert both.count() == v1n + v2.count()
    assert both.where(F.col("priority_tier").isNull()).count() == v2.where(F.col("priority_tier").isNull()).count()


def test_mixed_avro_files_under_either_reader(spark, odd, tmp_path):
    def valid(df):
        return E.contract_violations(df.withColumn("priority_tier", F.coalesce("priority_tier", F.lit("STANDARD")))
                                     if "priority_tier" in df.columns else E.upgrade_v1(df)).where(
            F.col("violations") == "")

    v1 = valid(read_table(spark, odd, "order_events_v1")).select(*S.V1_FIELDS)
    v2 = valid(read_order_events(spark, odd)).select(*S.V2_FIELDS)
    avro.write_avro(v1, str(tmp_path / "events/v1"), S.avro_order_event_schema(1))
    avro.write_avro(v2, str(tmp_path / "events/v2"), S.avro_order_event_schema(2))
    as_v2 = avro.read_avro(spark, str(tmp_path / "events/*"), S.avro_order_event_schema(2))
    assert as_v2.count() == v1.count() + v2.count()
    assert as_v2.where(F.col("priority_tier").isNull()).count() == 0
    v1_as_v2 = avro.read_avro(spark, str(tmp_path / "events/v1"), S.avro_order_event_schema(2))
    assert v1_as_v2.where(F.col("priority_tier") != "STANDARD").count() == 0
    v2_back = avro.read_avro(spark, str(tmp_path / "events/v2"), S.avro_order_event_schema(2)).select(*S.V2_FIELDS)
    assert v2_back.exceptAll(v2).count() == 0 and v2.exceptAll(v2_back).count() == 0
    as_v1 = avro.read_avro(spark, str(tmp_path / "events/*"), S.avro_order_event_schema(1))
    assert as_v1.count() == v1.count() + v2.count() and "priority_tier" not in as_v1.columns


def test_split_outputs_matches_enrich_and_quarantine(spark, odd):
    raw = read_order_events(spark, odd)
    split = E.split_outputs(raw).cache()
    enriched = split.where("output = 'enriched_events'").select(*S.ENRICHED_EVENT.fieldNames()).drop(
        "processing_time")
    expected = E.enrich(raw).drop("processing_time")
    assert enriched.exceptAll(expected).count() == 0 and expected.exceptAll(enriched).count() == 0
    q = split.where("output = 'quarantine'").select("order_id", "event_timestamp", "reason")
    eq = E.quarantined(raw).select("order_id", "event_timestamp", "reason")
    assert q.exceptAll(eq).count() == 0 and eq.exceptAll(q).count() == 0
