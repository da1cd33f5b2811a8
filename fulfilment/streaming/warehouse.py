"""From topic records to the warehouse: a chain of streaming jobs, each landing exactly once what the one before committed.

1. Enrichment drops redelivered records, decodes the others and writes enriched events and the quarantine once.
2. The metrics job adds up the enriched events of every task by window and appends these partial counts.
3. The feature job writes the rolling features of closed windows.
4. Two landing jobs append enriched events and partial counts to warehouse tables, created on first use.

Every job has its own checkpoint and writes through the file sink, whose log readers follow; so any of them can stop
at any point and go on later without losing or repeating a row. Partial counts have no deadline: an event counts in its
window however late it arrives, and windows still open are there as counted so far. Readers add the partial counts up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fulfilment import schemas as S
from fulfilment.functions import columns as C
from fulfilment.operators import enrich as E
from fulfilment.sources import avro, sinks
from fulfilment.sources.tables import read_stream_folder
from fulfilment.streaming import queries as Q

#: Offsets are remembered in blocks of so many; the state of a block is a compressed bitmap of those seen.
BLOCK = 1 << 16
WINDOW_SECONDS = 300
GROUP = ("facility_id", "facility_type", "region")
SUMS = ("total_orders", "order_value", "cancellation_count", "high_value_count", "sla_breach_count")
#: Rows of partial counts that a task holds before it passes them on.
HELD = 100_000

RECORD = "topic string, partition int, offset bigint, rowtime_us bigint, reason string"
PARTIAL_COUNTS = "facility_id string, facility_type string, region string, window_us bigint, " + ", ".join(
    f"{name} {'double' if name == 'order_value' else 'bigint'}" for name in SUMS)


def first_deliveries(records: DataFrame, registry: DataFrame) -> DataFrame:
    """Each record of a topic once, decoded, however often and late it is delivered again.

    ``records`` has a topic source's columns. ``reason`` tells why a record could not be decoded. A record without
    an offset has no identity and always counts.
    """
    writers, fields = avro.registry_writers(registry), avro.reader_fields(S.avro_order_event_schema(2))

    def decode_new(key, frames, state):
        import zlib

        import numpy as np
        import pandas as pd

        seen = (np.unpackbits(np.frombuffer(zlib.decompress(state.get[0]), np.uint8)) if state.exists
                else np.zeros(BLOCK, np.uint8)).astype(bool)
        for frame in frames:
            if not pd.isna(key[2]):
                frame = frame.drop_duplicates("offset")
                at = (frame["offset"] % BLOCK).to_numpy(np.int64)
                frame = frame[~seen[at]]
                seen[at] = True
            out = avro.decode_frames(frame["value"], writers, fields)
            for name in ("topic", "partition", "offset", "rowtime_us"):
                out[name] = frame[name].to_numpy()
            yield out.drop(columns="schema_version")
        state.update((zlib.compress(np.packbits(seen).tobytes()),))

    rows = records.select("value", "topic", "partition", "offset", F.unix_micros("timestamp").alias("rowtime_us"),
                          F.floor(F.col("offset") / BLOCK).alias("block"))
    events = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in S.ORDER_EVENT_RECORD.fields)
    decoded = rows.groupBy("topic", "partition", "block").applyInPandasWithState(
        decode_new, f"{events}, {RECORD}", "seen binary", "append", "NoTimeout")
    return decoded.withColumn("rowtime", F.timestamp_micros("rowtime_us")).drop("rowtime_us")


def start_topic_enrichment(records: DataFrame, registry: DataFrame, out_dir: str, trigger: str | None = "availableNow"
                           ) -> StreamingQuery:
    """Enriched events and the quarantine, with reasons, from topic records."""
    place = F.concat_ws(":", "topic", "partition", "offset")
    landing = E.split_outputs(first_deliveries(records, registry), undecodable=F.concat("reason", F.lit(" in "), place))
    return Q.write_files(landing, f"{out_dir}/landing", f"{out_dir}/_checkpoints/enrichment", trigger, ("output",))


def partial_counts(enriched: DataFrame) -> DataFrame:
    """What the facility metrics of each window add up to, summed within every task, without a shuffle or state."""
    start = F.floor(F.unix_micros("rowtime") / (WINDOW_SECONDS * 1_000_000)) * (WINDOW_SECONDS * 1_000_000)
    rows = enriched.select(
        *GROUP, start.cast("long").alias("window_us"), F.lit(1).cast("long").alias("total_orders"),
        F.col("order_value").cast("double").alias("order_value"), C.is_cancelled().cast("long").alias("cancellation_count"),
        F.col("is_high_value").cast("long").alias("high_value_count"), C.is_stalled().cast("long").alias("sla_breach_count"))

    def add_up(batches):
        import pyarrow as pa

        def added(tables):
            table = pa.concat_tables(tables)
            summed = table.group_by([*GROUP, "window_us"]).aggregate([(name, "sum") for name in SUMS])
            return summed.rename_columns([c.removesuffix("_sum") for c in summed.column_names]).select(table.column_names)

        held = []
        for batch in batches:
            held.append(added([pa.Table.from_batches([batch])]))
            if sum(t.num_rows for t in held) > HELD:
                held = [added(held)]
                if held[0].num_rows > HELD // 2:
                    yield from held.pop().to_batches()
        if held:
            yield from added(held).to_batches()

    return rows.mapInArrow(add_up, PARTIAL_COUNTS)


def add_partial_counts(counts: DataFrame) -> DataFrame:
    """Facility metrics from partial counts."""
    start = F.timestamp_micros("window_us")
    return counts.groupBy(*GROUP, "window_us").agg(*[F.sum(name).alias(name) for name in SUMS]).select(
        F.col("facility_id").alias("key"), *GROUP, start.alias("window_start"),
        F.timestamp_micros(F.col("window_us") + WINDOW_SECONDS * 1_000_000).alias("window_end"), "total_orders",
        (F.col("order_value") / F.col("total_orders")).alias("avg_order_value"), *SUMS[2:])


def _start_landing(rows: DataFrame, table: str, checkpoint: str, trigger: str | None) -> StreamingQuery:
    writer = rows.writeStream.outputMode("append").option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if trigger in (None, "availableNow") else writer.trigger(processingTime=trigger)
    return writer.toTable(table)


def start_flow(spark: SparkSession, records: DataFrame, registry: DataFrame, out_dir: str, database: str,
               trigger: str | None = "availableNow") -> list[StreamingQuery]:
    """Start or resume all jobs, in the order in which they read from each other.

    With ``availableNow`` every job runs to the end of its input before its readers start.
    """
    sinks.ensure_database(spark, database, f"{out_dir}/warehouse")
    queries: list[StreamingQuery] = []

    def run(*started: StreamingQuery) -> None:
        queries.extend(started)
        if trigger in (None, "availableNow"):
            Q.await_all(list(started))

    checkpoints = f"{out_dir}/_checkpoints"
    run(start_topic_enrichment(records, registry, out_dir, trigger))
    run(Q.write_files(partial_counts(Q.stream_enriched(spark, out_dir)), f"{out_dir}/facility_metrics",
                      f"{checkpoints}/facility_metrics", trigger),
        Q.start_ml_features(Q.stream_enriched(spark, out_dir), out_dir, trigger),
        _start_landing(Q.stream_enriched(spark, out_dir), f"{database}.enriched_events", f"{checkpoints}/land_events", trigger))
    counts = read_stream_folder(spark, f"{out_dir}/facility_metrics", PARTIAL_COUNTS)
    run(_start_landing(counts, f"{database}.facility_metric_counts", f"{checkpoints}/land_metrics", trigger))
    return queries


def read_metrics(spark: SparkSession, database: str) -> DataFrame:
    """The warehouse's facility metrics, windows still open included as counted so far."""
    spark.catalog.refreshTable(f"{database}.facility_metric_counts")
    return add_partial_counts(spark.table(f"{database}.facility_metric_counts"))
