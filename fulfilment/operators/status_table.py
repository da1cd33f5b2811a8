"""A table of every order's status, fed with batches of events.

The table keeps the events, one partition for each batch, and derives the status when it is read: an order's status
depends on the set of its events alone. So a merge only appends, whatever the size of the table; merging a batch again
replaces its partition by the same rows; batches may come in any order, and copies of an event count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fulfilment import schemas as S
from fulfilment.functions import columns as C
from fulfilment.operators import lifecycle as L
from fulfilment.sources.tables import read_landed


def merge_order_events(store: str, batch: DataFrame, batch_id: int) -> None:
    """Merge one batch of raw order events into the table under ``store``."""
    events = batch.where(C.enriched_ok()).select(*S.ORDER_EVENT.fieldNames(), F.lit(batch_id).alias("batch_id"))
    events.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(f"{store}/events")


def read_status(spark: SparkSession, store: str, missing_ok: bool = False) -> DataFrame:
    """The status of every order: one partial aggregate over the stored events."""
    stored = read_landed(spark, f"{store}/events", S.with_field(S.ORDER_EVENT, "batch_id", T.IntegerType()), missing_ok)
    return L.order_status(L.lifecycle_events(stored.drop("batch_id")))
