"""Published records decode back to the rows of the three outputs, also after a stop in between."""

from __future__ import annotations

import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fulfilment import schemas as S
from fulfilment.operators import windows as W
from fulfilment.sources import avro
from fulfilment.sources.tables import read_order_events, read_stream_folder
from fulfilment.streaming import jobs
from fulfilment.streaming import queries as Q
from tests.conftest import assert_frames_match

SOURCES = {"enriched-events": jobs.stream_enrich, "facility-metrics": jobs.stream_facility_metrics, "ml-features": jobs.stream_ml_features}


def decoded(records: pd.DataFrame, topic: str) -> pd.DataFrame:
    """The rows in a topic's values, with times in epoch milliseconds."""
    schema, schema_id, _ = Q.TOPICS[topic]
    fields = avro._fields(S.avro_value_schema("Row", schema))
    out = avro.decode_frames(records["value"], {schema_id: (1, fields)}, fields)
    assert out["reason"].isna().all()
    return out.drop(columns=["reason", "schema_version"])


@pytest.fixture(scope="module")
def published(spark, odd):
    return jobs.stream_publish_outputs(spark, odd).toPandas()


@pytest.mark.parametrize("topic", SOURCES)
def test_values_decode_to_their_rows(spark, odd, published, topic):
    records = published[published["topic"] == topic]
    rows = SOURCES[topic](spark, odd).drop("rowtime")
    times = [f.name for f in rows.schema if isinstance(f.dataType, T.TimestampType)]
    expected = rows.withColumns({name: F.unix_millis(name) for name in times}).toPandas()
    found = decoded(records, topic)
    assert (records["key"].map(bytes).map(bytes.decode).to_numpy() == found["facility_id"].to_numpy()).all()
    assert records.groupby(records["key"].map(bytes))["partition"].nunique().max() == 1
    assert records["partition"].between(0, Q.TOPICS[topic][2] - 1).all()
    if topic == "enriched-events":  # the wall clock
        found, expected = found.drop(columns="processing_time"), expected.drop(columns="processing_time")
    assert len(found) > 0
    assert_frames_match(found.astype(expected.dtypes), expected)


def test_stop_and_resume(spark, sf001, tmp_path):
    events, source, out = read_order_events(spark, sf001), str(tmp_path / "in"), str(tmp_path / "out")
    half = events.approxQuantile("event_timestamp", [0.5], 0.01)[0]
    middle = F.timestamp_millis(F.lit(int(half)))
    for part in (events.where(F.col("rowtime") < middle), events.where(F.col("rowtime") >= middle)):
        part.coalesce(1).write.mode("append").parquet(source)
        Q.await_all(jobs.publish_outputs(spark, read_stream_folder(spark, source, S.ORDER_EVENT), out))
    enriched = jobs.E.enrich(events)
    end = enriched.agg(F.max("rowtime") - F.expr("interval 30 seconds")).first()[0]
    for topic, rows in (("enriched-events", enriched), ("facility-metrics", W.facility_metrics(enriched).where(F.col("window_end") <= end)),
                        ("ml-features", W.ml_features(enriched).where(F.col("window_end") <= end))):
        assert spark.read.schema(S.PUBLISHED_RECORD).parquet(f"{out}/topics/{topic}").count() == rows.count()
