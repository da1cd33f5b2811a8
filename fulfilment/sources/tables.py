"""Batch and streaming scans of the landed tables, always with their declared schemas.

A table is a Parquet file or folder named ``<name>.parquet`` under a source folder.
Scans never infer schemas, so a streaming read and a batch read of the same
folder produce the same columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fulfilment import schemas as S

DECLARED = {
    "order_events": S.ORDER_EVENT,
    "order_events_v1": S.ORDER_EVENT_V1,
    "order_events_peak": S.ORDER_EVENT,
    "event_messages": S.EVENT_MESSAGE,
    "facilities": S.FACILITY,
    "schema_registry": S.SCHEMA_REGISTRY,
}


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Batch read of one landed table with its declared schema."""
    return spark.read.schema(DECLARED[name]).parquet(table_path(source_dir, name))


def read_stream_table(spark: SparkSession, source_dir: str, name: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of one landed table, which may be a single file or a folder of part files.

    New files are picked up in arrival order. By default a micro-batch takes all files that are there: files
    written side by side are in no order of time, and a watermark moved by some of them would
    drop rows of the others as late. Limit the files only where their order is known.
    """
    reader = spark.readStream.schema(DECLARED[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # File streams take folders and patterns, but no single file; so the name is written as a pattern.
    return reader.parquet(f"{table_path(source_dir, name)[:-1]}[t]")


def as_topic_records(messages: DataFrame) -> DataFrame:
    """Landed topic records under the column names of a topic source, so that one job reads either."""
    from pyspark.sql import functions as F

    names = {"key": "msg_key", "value": "msg_value", "topic": "topic", "partition": "kafka_partition",
             "offset": "kafka_offset", "timestamp": "rowtime"}
    return messages.select(*[F.col(landed).alias(name) for name, landed in names.items()])


def read_order_events(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "order_events")


def read_stream_folder(spark: SparkSession, path: str, schema,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of a folder of Parquet files (e.g. another job's file sink), all new files at a time."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def read_events(spark: SparkSession, fmt: str, path: str | None = None, options: dict | None = None,
                streaming: bool = False, schema=S.ORDER_EVENT) -> DataFrame:
    """Order events from any file format or a topic, batch or streaming, never inferring a schema.

    For ``fmt="kafka"`` the options name the brokers and topic; records come back raw (key,
    value, timestamp) for :func:`fulfilment.plans.messages.decode` to frame-decode. File
    formats get ``schema``.
    """
    reader = spark.readStream if streaming else spark.read
    reader = reader.format(fmt).options(**(options or {}))
    if fmt != "kafka":
        reader = reader.schema(schema)
    return reader.load(path) if path else reader.load()


def with_rowtime(df: DataFrame, col: str = "timestamp") -> DataFrame:
    """Expose the record time as ``rowtime``: a topic's ``timestamp`` column, or epoch milliseconds."""
    from pyspark.sql import functions as F
    from pyspark.sql import types as T

    dtype = df.schema[col].dataType
    c = F.col(col) if isinstance(dtype, T.TimestampType) else F.timestamp_millis(F.col(col).cast("long"))
    return df.withColumn("rowtime", c)


def read_landed(spark: SparkSession, path: str, schema, missing_ok: bool = False) -> DataFrame:
    """Read an output folder with its declared schema; a folder without data files gives no rows.

    A folder that does not exist is an error, as a mistyped path would else read as "no rows".
    With ``missing_ok`` it gives no rows: for folders that the calling job creates with its first row.
    """
    from pyspark.errors import AnalysisException

    try:
        df = spark.read.schema(schema).parquet(path)
        df.schema  # resolves the path now, so a missing folder surfaces here
        return df
    except AnalysisException as e:
        if missing_ok and e.getCondition() == "PATH_NOT_FOUND":
            return spark.createDataFrame([], schema)
        raise
