"""Readers and sinks: declared-schema reads, record time, key distribution and bucket ids."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from fulfilment import schemas as S
from fulfilment.sources import sinks
from fulfilment.sources.tables import read_events, read_landed, read_order_events, with_rowtime


def test_generic_reader_uses_the_declared_schema(spark, sf001):
    df = read_events(spark, "parquet", f"{sf001}/order_events.parquet")
    assert df.schema == S.ORDER_EVENT
    assert df.count() == read_order_events(spark, sf001).count()


def test_with_rowtime_from_epoch_millis_and_timestamps(spark):
    ms = int(dt.datetime(2026, 3, 2, 1, 2, 3, tzinfo=dt.timezone.utc).timestamp() * 1000)
    df = spark.createDataFrame([(ms,)], "timestamp long")
    r = with_rowtime(df).select(F.unix_millis("rowtime").alias("m")).first()
    assert r.m == ms
    ts = spark.createDataFrame([(dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc),)], "timestamp timestamp")
    assert with_rowtime(ts).schema["rowtime"].dataType.simpleString() == "timestamp"


def test_distribute_keeps_each_key_in_one_partition(spark, sf001):
    df = read_order_events(spark, sf001).where(F.col("facility_id").isNotNull()).withColumn(
        "key", F.col("facility_id"))
    spread = sinks.distribute(df, 6).select("key", F.spark_partition_id().alias("p")).distinct()
    assert spread.groupBy("key").count().where("count > 1").count() == 0
    assert spread.select("p").distinct().count() <= 6


def test_bucketed_write_puts_each_key_in_one_bucket(spark, sf001, tmp_path):
    df = read_order_events(spark, sf001).where(F.col("facility_id").isNotNull()).withColumn(
        "key", F.col("facility_id")).repartition(4)
    path = str(tmp_path / "bucketed")
    sinks.write_bucketed(df, "bucketed_source_test", path, 3)
    back = spark.read.parquet(path).select("key", sinks.bucket_id().alias("b"))
    assert back.where(F.col("b").isNull()).count() == 0
    assert back.groupBy("key").agg(F.count_distinct("b").alias("n")).where("n > 1").count() == 0
    assert back.count() == df.count()


def test_read_landed_of_a_missing_folder_is_empty_only_where_expected(spark, tmp_path):
    path = str(tmp_path / "never_written")
    df = read_landed(spark, path, S.FACILITY_METRICS, missing_ok=True)
    assert df.count() == 0 and df.schema == S.FACILITY_METRICS
    with pytest.raises(AnalysisException):
        read_landed(spark, path, S.FACILITY_METRICS)
