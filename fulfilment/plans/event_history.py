"""The event history: every valid order event of all sources once, in one table by UTC day of its first arrival."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fulfilment import schemas as S
from fulfilment.functions import columns as C
from fulfilment.operators import enrich as E
from fulfilment.plans import messages as M
from fulfilment.session import new_run_dir
from fulfilment.sources.sinks import write_folder, write_unsorted
from fulfilment.sources.tables import read_landed, read_order_events, read_table

HISTORY = S.with_field(S.ORDER_EVENT, "day", T.DateType())
#: Rejected events with their source and the contract fields they violate; of undecodable records, their place and the reason.
QUARANTINE = T.StructType([*S.LABELLED_EVENT.fields, T.StructField("kafka_partition", T.IntegerType()),
                           T.StructField("kafka_offset", T.LongType()), T.StructField("source", T.StringType())])


def _first_arrivals(events: DataFrame) -> DataFrame:
    return events.groupBy(*S.V2_FIELDS).agg(F.min("rowtime").alias("rowtime"))


def _write_days(events: DataFrame, path: str) -> None:
    write_unsorted(events.sparkSession)
    events.withColumn("day", C.utc_day("rowtime")).write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path)


def add_to_history(spark: SparkSession, events: DataFrame, path: str) -> None:
    """Merge valid events into the table at ``path``, in which each distinct event has its earliest ``rowtime``.

    Only days with new events, or with events now known to have arrived earlier, are written. A run that was cut off
    is mended by the next one.
    """
    stored = read_landed(spark, path, HISTORY, missing_ok=True)
    if stored.isEmpty():
        return _write_days(_first_arrivals(events), path)
    both = events.select(*S.V2_FIELDS, "rowtime", F.lit(None).cast("timestamp").alias("stored")).unionByName(
        stored.select(*S.V2_FIELDS, "rowtime", F.col("rowtime").alias("stored")))
    merged = both.groupBy(*S.V2_FIELDS).agg(F.min("rowtime").alias("rowtime"), F.max("stored").alias("stored"),
                                            F.count("stored").alias("copies"))
    changed = merged.where((F.col("copies") != 1) | (F.col("rowtime") < F.col("stored"))).checkpoint()
    days = [r.day for r in changed.select(F.explode(F.array(C.utc_day("rowtime"), C.utc_day("stored"))).alias("day"))
            .where("day is not null").distinct().collect()]
    if not days:
        return
    touched = stored.where(F.col("day").isin(days)).select(*S.ORDER_EVENT.fieldNames())
    rows = _first_arrivals(touched.unionByName(changed.select(*S.ORDER_EVENT.fieldNames()))).checkpoint()
    filled = {r.day for r in rows.select(C.utc_day("rowtime").alias("day")).distinct().collect()}
    _write_days(rows, path)
    for day in set(days) - filled:  # all its events turned out to have arrived on earlier days
        rows.limit(0).write.mode("overwrite").parquet(f"{path}/day={day}")


def add_to_quarantine(spark: SparkSession, rejected: DataFrame, path: str) -> None:
    """Append the rejected rows that are not in quarantine yet; equal rows of one source are kept once."""
    rejected = E.conform(rejected, QUARANTINE)
    write_folder(rejected.subtract(read_landed(spark, path, QUARANTINE, missing_ok=True)), path, partition_by=("source",))


def load_sources(spark: SparkSession, sources: dict[str, DataFrame], out_dir: str, undecodable: DataFrame | None = None) -> None:
    """Load order events, by name of their source, into ``out_dir/events`` and ``out_dir/quarantine``.

    Neither the order of the sources nor loading them again makes a difference. ``undecodable`` holds topic
    records without a readable event, with their ``reason``.
    """
    labelled = None
    for name, events in sources.items():
        rows = E.contract_violations(events.select(*S.ORDER_EVENT.fieldNames())).withColumn("source", F.lit(name))
        labelled = rows if labelled is None else labelled.unionByName(rows)
    rejected = labelled.where(F.col("violations") != "")
    if undecodable is not None:
        rejected = rejected.unionByName(undecodable.select(
            "kafka_partition", "kafka_offset", "rowtime", F.col("reason").alias("violations"),
            F.lit("event_messages").alias("source")), allowMissingColumns=True)
    else:
        rejected = rejected.withColumns({"kafka_partition": F.lit(None), "kafka_offset": F.lit(None)})
    add_to_quarantine(spark, rejected, f"{out_dir}/quarantine")
    add_to_history(spark, labelled.where(F.col("violations") == ""), f"{out_dir}/events")


def load_event_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """The history of legacy, current and sale-day events and of the raw topic records, decoded once."""
    run = new_run_dir(spark, "load_event_history")
    M.land_decoded(M.decode(read_table(spark, source_dir, "event_messages"), read_table(spark, source_dir, "schema_registry")), run)
    load_sources(spark, {
        "order_events_v1": E.upgrade_v1(read_table(spark, source_dir, "order_events_v1")),
        "order_events": read_order_events(spark, source_dir),
        "order_events_peak": read_table(spark, source_dir, "order_events_peak"),
        "event_messages": M.read_decoded(spark, run),
    }, run, M.read_decoded(spark, run, "quarantine"))
    return read_landed(spark, f"{run}/events", HISTORY)
