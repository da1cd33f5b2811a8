"""Topic-record jobs: decode registry-framed records, metrics from them, and keyed publishing.

Records that share topic, partition and offset are one record delivered more than
once; they are dropped before decoding (a partial aggregate, so a partition of
copies of one record costs the same as any other). Decoding runs in Arrow batches
per task, and one write lands decoded events and quarantined records together,
partitioned by ``output`` and then by UTC date of arrival, so each record is decoded
once and nothing is cached.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fulfilment import schemas as S
from fulfilment.functions import columns as C
from fulfilment.operators import enrich as E
from fulfilment.operators import windows as W
from fulfilment.session import new_run_dir
from fulfilment.sources import avro
from fulfilment.sources.sinks import write_unsorted
from fulfilment.sources.tables import read_landed, read_table

RECORD_KEY = ["topic", "kafka_partition", "kafka_offset"]
DECODED_COLUMNS = list(S.V2_FIELDS) + ["schema_version", "kafka_partition", "kafka_offset", "rowtime"]
# Registry id under which the enriched-event schema is published; pass the id your registry assigned.
ENRICHED_SCHEMA_ID = 200001
TOPIC_PARTITIONS = 6


def decode(records: DataFrame, registry: DataFrame) -> DataFrame:
    """Distinct records decoded under the version 2 reader schema, with ``reason`` NULL when decodable."""
    writers = avro.registry_writers(registry)
    distinct = records.dropDuplicates(RECORD_KEY)
    return avro.decode_messages(distinct, writers, S.avro_order_event_schema(2), S.ORDER_EVENT_RECORD)


def land_decoded(decoded: DataFrame, out_dir: str) -> None:
    """Land decodable records (``output=events``) and undecodable ones with their reason
    (``output=quarantine``) in one write under ``out_dir/landing``, each by UTC date of rowtime."""
    write_unsorted(decoded.sparkSession)
    out = F.when(F.col("reason").isNull(), F.lit("events")).otherwise(F.lit("quarantine"))
    (decoded.select(*DECODED_COLUMNS, "reason", out.alias("output"), C.utc_day("rowtime").alias("event_date"))
     .write.mode("append").partitionBy("output", "event_date").parquet(f"{out_dir}/landing"))


LANDING_SCHEMA = T.StructType(
    list(S.DECODED_EVENT.fields)
    + [T.StructField("reason", T.StringType(), True), T.StructField("output", T.StringType(), True),
       T.StructField("event_date", T.DateType(), True)])


def read_decoded(spark: SparkSession, out_dir: str, output: str = "events") -> DataFrame:
    """Decoded events, or (``output="quarantine"``) the undecodable records with partition, offset and reason."""
    rows = read_landed(spark, f"{out_dir}/landing", LANDING_SCHEMA).where(F.col("output") == F.lit(output))
    if output == "events":
        return rows.select(*DECODED_COLUMNS)
    return rows.select("kafka_partition", "kafka_offset", "rowtime", "reason")


def decode_event_messages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Decode the raw topic records into typed events (landed by date) and quarantine the undecodable."""
    run = new_run_dir(spark, "decode_event_messages")
    decoded = decode(read_table(spark, source_dir, "event_messages"), read_table(spark, source_dir, "schema_registry"))
    land_decoded(decoded, run)
    return read_decoded(spark, run)


def decoded_facility_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Facility metrics straight from the topic records; both schema versions count alike."""
    return W.facility_metrics(E.enrich(decode_event_messages(spark, source_dir)))


def to_records(rows: DataFrame, schema_id: int = ENRICHED_SCHEMA_ID, partitions: int = TOPIC_PARTITIONS,
               value_schema: str | None = None) -> DataFrame:
    """Rows as keyed topic records: UTF-8 facility key, framed Avro value, target partition.

    By default the rows are enriched events. Timestamps are written as epoch milliseconds.
    """
    times = [F.unix_millis(f.name).alias(f.name) if isinstance(f.dataType, T.TimestampType) else F.col(f.name) for f in rows.schema]
    records = rows.select(
        *times, F.encode(F.col("facility_id"), "UTF-8").alias("_key"),
        F.pmod(F.hash(F.col("facility_id")), F.lit(partitions)).cast("int").alias("partition"))
    encoded = avro.encode_rows(records, value_schema or S.avro_enriched_event_schema(), schema_id, ("_key", "partition"))
    return encoded.select(F.col("_key").alias("key"), "value", "partition")


def publish_keyed_records(spark: SparkSession, source_dir: str) -> DataFrame:
    return to_records(E.enrich(read_table(spark, source_dir, "order_events")))


def write_topic(records: DataFrame, bootstrap_servers: str, topic: str) -> None:
    """Publish framed records to a topic (needs Spark's Kafka connector on the cluster)."""
    (records.select("key", "value", "partition").write.format("kafka")
     .option("kafka.bootstrap.servers", bootstrap_servers).option("topic", topic).save())
