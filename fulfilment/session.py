"""Session settings and the shared output folder jobs write under.

Jobs that land tables, checkpoints or quarantine folders put them below the
cluster's shared checkpoint folder (``spark.checkpoint.dir``), so every executor
and a restarted driver see the same files.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are tuned for on a large cluster; callers building their own session may apply them.
# Shuffles start wide and AQE coalesces them to ~256 MB partitions, so one setting serves any scale;
# streaming state (windows, deduplication) lives in RocksDB so it is not bounded by executor heap.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "8000",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.streaming.noDataMicroBatches.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def shared_root(spark: SparkSession) -> str:
    """The cluster-wide checkpoint folder named by ``spark.checkpoint.dir``."""
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared folder for their outputs")
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared root."""
    return f"{shared_root(spark)}/{job}/run-{uuid.uuid4().hex[:12]}"


#: Events whose windows one task adds up after a shuffle.
EVENTS_PER_TASK = 250_000


@contextmanager
def tasks_by_size(events: DataFrame) -> Iterator[None]:
    """Within, jobs that add up ``events`` by window get more tasks for more events, not larger ones.

    A task holds every group and window it meets, so a fixed number of tasks would need memory in proportion to the
    history. Streams must start and end within; one that resumes keeps the number of partitions it first started with.
    """
    conf, partitions = events.sparkSession.conf, "spark.sql.shuffle.partitions"
    settings = {
        partitions: str(max(int(conf.get(partitions)), math.ceil(events.count() / EVENTS_PER_TASK))),
        "spark.sql.files.maxPartitionBytes": "16m",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
    }
    before = {name: conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            conf.set(name, value)


def apply_recommended_conf(spark: SparkSession) -> None:
    for k, v in RECOMMENDED_CONF.items():
        spark.conf.set(k, v)
