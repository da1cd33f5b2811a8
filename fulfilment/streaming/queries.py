"""Streaming queries over order events and topic records.

Every query keeps its own checkpoint folder and writes through Spark's file sink,
whose commit log makes the output exactly-once: a query stopped after any
micro-batch and restarted from its checkpoint neither loses nor repeats rows.
Windowed aggregates run in append mode behind a watermark, so each window is
emitted once, when the watermark passes its end, and its state is then dropped.

Enrichment reads its source once and lands enriched and quarantined rows through one
file sink partitioned by ``output``; readers go through the sink's root, so they see
only committed files. The contract split runs as two stateless queries over the same
source; the decode query, whose per-record work is expensive, writes both its outputs
from one ``foreachBatch`` with idempotent per-batch partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener

from fulfilment import schemas as S
from fulfilment.functions import columns as C
from fulfilment.operators import enrich as E
from fulfilment.operators import windows as W
from fulfilment.sources.sinks import ROWS_PER_FILE, write_unsorted

WATERMARK = "30 seconds"


def _trigger(writer, trigger: str | None):
    if trigger is None or trigger == "availableNow":
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=trigger)


def write_files(df: DataFrame, path: str, checkpoint: str, trigger: str | None = "availableNow",
                partition_by: tuple[str, ...] = (), name: str | None = None) -> StreamingQuery:
    """Append a stream to a Parquet folder through the exactly-once file sink."""
    w = df.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint).option(
        "maxRecordsPerFile", ROWS_PER_FILE)
    if partition_by:
        w = w.partitionBy(*partition_by)
    if name:
        w = w.queryName(name)
    write_unsorted(df.sparkSession)
    return _trigger(w, trigger).start(path)


def start_enrichment(events: DataFrame, out_dir: str, trigger: str | None = "availableNow") -> list[StreamingQuery]:
    """Enriched events and quarantined rows (gated, but missing region or customer) from one read
    of the source, landed under ``out_dir/landing`` partitioned by ``output``."""
    q = write_files(E.split_outputs(events), f"{out_dir}/landing", f"{out_dir}/_checkpoints/enrichment", trigger,
                    partition_by=("output",))
    return [q]


def read_enrichment(spark: SparkSession, out_dir: str, output: str = "enriched_events") -> DataFrame:
    """Committed rows of one enrichment output (``enriched_events`` or ``quarantine``)."""
    from fulfilment.sources.tables import read_landed

    landed = read_landed(spark, f"{out_dir}/landing", S.ENRICHMENT_LANDING).where(F.col("output") == F.lit(output))
    if output == "enriched_events":
        return landed.select(*S.ENRICHED_EVENT.fieldNames())
    return landed.drop("output")


def stream_enriched(spark: SparkSession, out_dir: str) -> DataFrame:
    """The enriched output as a stream, for jobs downstream of enrichment."""
    from fulfilment.sources.tables import read_stream_folder

    landed = read_stream_folder(spark, f"{out_dir}/landing", S.ENRICHMENT_LANDING)
    return landed.where(F.col("output") == F.lit("enriched_events")).select(*S.ENRICHED_EVENT.fieldNames())


def start_facility_metrics(enriched: DataFrame, out_dir: str, trigger: str | None = "availableNow",
                           time_col: str = "rowtime", watermark: str = WATERMARK) -> StreamingQuery:
    metrics = E.conform(W.facility_metrics(enriched, time_col=time_col, watermark=watermark), S.FACILITY_METRICS)
    return write_files(metrics, f"{out_dir}/facility_metrics", f"{out_dir}/_checkpoints/facility_metrics", trigger)


def start_ml_features(enriched: DataFrame, out_dir: str, trigger: str | None = "availableNow",
                      breach: str = "entered", watermark: str = WATERMARK) -> StreamingQuery:
    feats = E.conform(W.ml_features(enriched, watermark=watermark, breach=breach), S.ML_FEATURES)
    return write_files(feats, f"{out_dir}/ml_features", f"{out_dir}/_checkpoints/ml_features", trigger)


#: The topics that outputs are published to: the rows' schema, the id of their value schema, and the number of partitions.
#: Pass the ids that your registry assigned.
TOPICS = {"enriched-events": (S.ENRICHED_EVENT, 200001, 6), "facility-metrics": (S.FACILITY_METRICS, 200002, 3),
          "ml-features": (S.ML_FEATURES, 200003, 3)}


def start_publishing(rows: DataFrame, topic: str, out_dir: str, schema_id: int | None = None, trigger: str | None = "availableNow",
                     brokers: str | None = None) -> StreamingQuery:
    """Publish a stream of output rows to its topic as keyed records with framed Avro values.

    With ``brokers`` the records go to that Kafka cluster, which may see those of one micro-batch again after a
    failure; without, they are appended under ``out_dir/topics``, exactly once. Every topic has its own checkpoint.
    """
    from fulfilment.plans.messages import to_records

    schema, default_id, partitions = TOPICS[topic]
    records = to_records(E.conform(rows, schema), schema_id or default_id, partitions, S.avro_value_schema(
        topic.title().replace("-", ""), schema)).withColumn("topic", F.lit(topic))
    checkpoint = f"{out_dir}/_checkpoints/publish-{topic}"
    if brokers is None:
        return write_files(records, f"{out_dir}/topics/{topic}", checkpoint, trigger)
    return _trigger(records.writeStream.format("kafka").option("kafka.bootstrap.servers", brokers).option(
        "checkpointLocation", checkpoint), trigger).start()


def start_contract_split(events: DataFrame, out_dir: str, trigger: str | None = "availableNow"
                         ) -> list[StreamingQuery]:
    """Each arriving row labelled with its contract violations, landed under ``out_dir/checked``
    in the ``output=valid`` or ``output=quarantine`` folder, from one read of the source."""
    labelled = E.contract_violations(events).withColumn(
        "output", F.when(F.col("violations") == "", F.lit("valid")).otherwise(F.lit("quarantine")))
    return [write_files(labelled, f"{out_dir}/checked", f"{out_dir}/_checkpoints/contract", trigger,
                        partition_by=("output",))]


def read_checked(spark: SparkSession, out_dir: str, output: str = "quarantine") -> DataFrame:
    """Committed rows of the contract split: ``valid`` rows (without labels) or ``quarantine`` rows."""
    from fulfilment.sources.tables import read_landed

    schema = S.with_field(S.LABELLED_EVENT, "output", T.StringType())
    rows = read_landed(spark, f"{out_dir}/checked", schema).where(F.col("output") == F.lit(output)).drop("output")
    return rows.drop("violations") if output == "valid" else rows


def _landed_records(spark: SparkSession, out_dir: str, days: list, batch_id: int) -> DataFrame:
    """Keys of the records of these days that other micro-batches landed, decoded or quarantined."""
    from fulfilment.plans import messages as M
    from fulfilment.sources.tables import read_landed

    schema = T.StructType([f for f in S.EVENT_MESSAGE.fields if f.name in M.RECORD_KEY]
                          + [T.StructField("event_date", T.DateType()), T.StructField("batch_id", T.LongType())])
    events, quarantine = (read_landed(spark, f"{out_dir}/{x}", schema, missing_ok=True) for x in ("events", "quarantine"))
    landed = events.unionByName(quarantine)
    return landed.where(F.col("event_date").isin(days) & (F.col("batch_id") != batch_id)).select(*M.RECORD_KEY)


def start_decode(records: DataFrame, registry: DataFrame, out_dir: str, trigger: str | None = "availableNow"
                 ) -> StreamingQuery:
    """Decode topic records as they arrive into date-partitioned events plus a quarantine.

    A record keeps its record time when it is delivered again, so each micro-batch drops the
    records that are already landed under the same dates, however long ago they arrived; only
    the keys of those dates are read. Each micro-batch writes its rows into partitions tagged
    with the batch id, replacing them on replay, so a restart neither loses nor repeats a record.
    """
    from fulfilment.plans import messages as M
    from fulfilment.sources import avro

    writers = avro.registry_writers(registry)

    def write(batch: DataFrame, batch_id: int) -> None:
        dated = batch.withColumn("event_date", C.utc_day("rowtime"))
        days = [r["event_date"] for r in dated.select("event_date").where("event_date is not null").distinct().collect()]
        # Null-safe, as a record may lack a part of its key.
        landed = _landed_records(batch.sparkSession, out_dir, days, batch_id).toDF(*[f"_{k}" for k in M.RECORD_KEY])
        same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in M.RECORD_KEY]
        new = dated.dropDuplicates(M.RECORD_KEY).join(landed, same, "left_anti")
        batch = avro.decode_messages(new, writers, S.avro_order_event_schema(2), S.ORDER_EVENT_RECORD).withColumn(
            "event_date", C.utc_day("rowtime")).persist()
        try:
            good = batch.where(F.col("reason").isNull()).select(*M.DECODED_COLUMNS, "topic", "event_date").withColumn(
                "batch_id", F.lit(batch_id))
            (good.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("event_date", "batch_id").parquet(f"{out_dir}/events"))
            bad = batch.where(F.col("reason").isNotNull()).select(
                "topic", "kafka_partition", "kafka_offset", "rowtime", "reason", "event_date").withColumn(
                "batch_id", F.lit(batch_id))
            (bad.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("event_date", "batch_id").parquet(f"{out_dir}/quarantine"))
        finally:
            batch.unpersist()

    w = records.writeStream.option("checkpointLocation", f"{out_dir}/_checkpoints/decode").foreachBatch(write)
    return _trigger(w, trigger).start()


def stop_when_caught_up(queries: list[StreamingQuery]) -> None:
    """Stop running queries without withholding closed windows; name those first that others read from.

    A window is emitted by the micro-batch after the one that moved the watermark past its end. A query
    that is killed between the two emits it once the next event arrives after its restart.
    """
    for q in queries:
        q.processAllAvailable()
        q.stop()


def await_all(queries: list[StreamingQuery]) -> None:
    for q in queries:
        q.awaitTermination()
        if q.exception():
            raise q.exception()


def dropped_by_watermark(query: StreamingQuery) -> int:
    """Rows a stateful query dropped as too late, summed over its recent progress reports (see also :class:`DroppedRows`)."""
    return sum(op.get("numRowsDroppedByWatermark", 0) for p in query.recentProgress for op in p.get("stateOperators", []))


class DroppedRows(StreamingQueryListener):
    """Writes down how many rows each query drops as too late, for counts that outlast progress reports and restarts.

    Register one with ``spark.streams.addListener(DroppedRows(spark, folder))``. A micro-batch that dropped rows adds
    one row to the folder; one that ran again after a failure counts once. Windowed queries add events up before they
    look at the watermark, so late events of one task, group and window count as one row.
    """

    SCHEMA = "query_id string, name string, batch_id long, dropped long"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        p = event.progress
        dropped = sum(op.numRowsDroppedByWatermark for op in p.stateOperators)
        if dropped:
            row = (str(p.id), p.name, p.batchId, dropped)
            self.spark.createDataFrame([row], self.SCHEMA).coalesce(1).write.mode("append").parquet(self.folder)

    def totals(self) -> DataFrame:
        """Dropped rows of every query that dropped any."""
        from fulfilment.sources.tables import read_landed

        batches = read_landed(self.spark, self.folder, self.SCHEMA, missing_ok=True).groupBy("query_id", "batch_id").agg(
            F.max("name").alias("name"), F.max("dropped").alias("dropped"))
        return batches.groupBy("query_id").agg(F.max("name").alias("name"), F.sum("dropped").alias("dropped"))


def read_events_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    from fulfilment.sources.tables import read_stream_table

    return read_stream_table(spark, source_dir, "order_events", max_files_per_trigger)
