"""The chain from topic records to the warehouse: restarts, replays and redelivered records change nothing."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from fulfilment import schemas as S
from fulfilment.operators import enrich as E
from fulfilment.operators import windows as W
from fulfilment.plans import messages
from fulfilment.sources.tables import as_topic_records, read_stream_folder, read_table
from fulfilment.streaming import jobs, queries
from fulfilment.streaming import warehouse as WH
from tests.conftest import assert_frames_match

JOBS = ("enrichment", "facility_metrics", "ml_features", "land_events", "land_metrics")


def forget_last_commit(out: str) -> None:
    """Leaves every job as if it was killed after writing its last micro-batch, but before noting that."""
    for job in JOBS:
        commits = f"{out}/_checkpoints/{job}/commits"
        last = max(int(f) for f in os.listdir(commits) if f.isdigit())
        for name in (f"{commits}/{last}", f"{commits}/.{last}.crc"):
            if os.path.exists(name):
                os.remove(name)


def data_files(folder: str) -> set[str]:
    return {f"{d}/{f}" for d, _, files in os.walk(folder) for f in files if f.endswith(".parquet")}


def test_killed_jobs_and_late_copies(spark, sf001, tmp_path):
    records, registry = read_table(spark, sf001, "event_messages"), read_table(spark, sf001, "schema_registry")
    source, out, database = str(tmp_path / "in"), str(tmp_path / "out"), "flow_restarts"
    cuts = records.approxQuantile("kafka_offset", [0.3, 0.6], 0.01)
    parts = [records.where(F.col("kafka_offset") <= cuts[0]),
             records.where((F.col("kafka_offset") > cuts[0] / 2) & (F.col("kafka_offset") <= cuts[1])),  # half of them again
             records.where((F.col("kafka_offset") > cuts[1]) | (F.col("kafka_offset") % 7 == 0))]
    for part in parts:
        part.repartition(2).write.mode("append").parquet(source)
        stream = as_topic_records(read_stream_folder(spark, source, S.EVENT_MESSAGE))
        WH.start_flow(spark, stream, registry, out, database)
        forget_last_commit(out)
    WH.start_flow(spark, stream, registry, out, database)

    decoded = messages.decode(records, registry)
    events = E.enrich(decoded.where("reason is null"))
    metrics = WH.read_metrics(spark, database)
    assert_frames_match(metrics.toPandas(), W.facility_metrics(events).toPandas())
    spark.catalog.refreshTable(f"{database}.enriched_events")
    landed = spark.table(f"{database}.enriched_events")
    assert landed.count() == events.count() == metrics.agg(F.sum("total_orders")).first()[0]
    quarantine = queries.read_enrichment(spark, out, "quarantine")
    assert quarantine.count() == decoded.where("reason is not null").count() > 0
    assert quarantine.where("reason not like '% in order-events:%:%'").count() == 0
    assert spark.read.schema(S.ML_FEATURES).parquet(f"{out}/ml_features").count() > 0

    before = data_files(f"{out}/warehouse")
    WH.start_flow(spark, stream, registry, out, database)
    assert data_files(f"{out}/warehouse") == before  # nothing new, nothing written


def test_job_equals_batch_metrics(spark, odd):
    assert_frames_match(jobs.topic_to_warehouse(spark, odd).toPandas(), messages.decoded_facility_metrics(spark, odd).toPandas())
