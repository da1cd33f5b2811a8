"""Batch sinks: bucketed tables, plain folders, and managed warehouse tables.

Bucketing is done by ``bucketBy``: every write task hashes its own rows into the
buckets and writes one file per bucket it holds, so a key always lands in the
same bucket without funnelling all rows through ``n`` tasks, and a hot key spreads
its writing over all tasks instead of one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


#: A task keeps at most this many files open; rows for further ones are sorted first. Enough for a year written by day.
OPEN_FILES = 400

#: Rows of one landed file. A file's rows are read by one task, whatever the size of the pieces that files are read in.
ROWS_PER_FILE = 500_000


def write_unsorted(spark: SparkSession) -> None:
    """Let the session write to partitions and buckets without sorting: a task keeps the files open that its rows go to.

    By default a task sorts all its rows by partition and bucket, to have one file open at a time. That takes many
    times the memory of the input it reads. The setting stays, as a running stream looks it up at every micro-batch;
    a number of files that the session already allows is kept.
    """
    name = "spark.sql.maxConcurrentOutputFileWriters"
    if int(spark.conf.get(name)) <= 0:
        spark.conf.set(name, OPEN_FILES)


def write_bucketed(df: DataFrame, table: str, path: str, buckets: int, key: str = "key",
                   mode: str = "append", partition_by: tuple[str, ...] = ()) -> None:
    """Write ``df`` as a Parquet table at ``path`` with ``buckets`` hash buckets on ``key``,
    optionally partitioned (each partition bucketed the same way)."""
    w = df.write.mode(mode).format("parquet").option("maxRecordsPerFile", ROWS_PER_FILE)
    if partition_by:
        w = w.partitionBy(*partition_by)
    write_unsorted(df.sparkSession)
    w.bucketBy(buckets, key).option("path", path).saveAsTable(table)


def write_folder(df: DataFrame, path: str, mode: str = "append", partition_by: tuple[str, ...] = ()) -> None:
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    write_unsorted(df.sparkSession)
    w.parquet(path)


def bucket_id() -> Column:
    """Bucket number of the file a row was read from (bucketed files end in ``_<bucket>.c<n>``)."""
    return F.regexp_extract(F.input_file_name(), r"_(\d{5})(\.c\d{3})?(\.[a-z0-9]+)*$", 1).cast("int")


def table_name(prefix: str, path: str) -> str:
    """A catalog name unique to the folder, so repeated runs never collide in one session."""
    import hashlib

    return f"{prefix}_{hashlib.sha1(path.encode()).hexdigest()[:10]}"


def ensure_database(spark: SparkSession, name: str, location: str) -> None:
    """Create a database whose managed tables live under ``location`` (a shared folder)."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} LOCATION '{location}'")


def distribute(df: DataFrame, buckets: int, key: str = "key") -> DataFrame:
    """Hash-partition rows into ``buckets`` by key, the layout of a keyed topic with that many partitions.

    Use it only where the consumer needs exactly ``buckets`` partitions (a topic write); for
    tables prefer :func:`write_bucketed`, which keeps the write spread over all tasks.
    """
    return df.repartition(buckets, F.col(key))
