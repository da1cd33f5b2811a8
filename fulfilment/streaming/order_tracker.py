"""Order tracker: keeps the status of every order up to date from a stream of order events.

A stateful operator passes every event of a running order on once. It remembers which events it has seen until the
order ends or has been idle for a day; then the order's state is released. What it passes on lands in the table of
events, from which the status is derived when it is read. Copies that arrive after their order's state was released
are in that table twice and count once, so a copy changes nothing however late it arrives, and a late event counts
once without reopening an order that has ended.

Orders are tracked in groups, by a hash of their id, because calling Python for each order of each micro-batch would
take longer than the work itself. An open order whose last event lies more than the timeout before the newest event
time (minus the watermark delay) is reported as timed out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fulfilment import schemas as S
from fulfilment.functions import columns as C
from fulfilment.operators import lifecycle as L
from fulfilment.sources.tables import read_landed
from fulfilment.streaming import queries as Q

DAY_MS = 86_400_000
WATERMARK_MS = 30_000
#: Groups of orders whose state is kept together.
GROUPS = 256


def new_events(events: DataFrame, timeout_ms: int = DAY_MS) -> DataFrame:
    """Every event of the running orders once; the state of an order goes when it ends or is idle for ``timeout_ms``.

    Idle time is measured by the newest event of the order's group. A watermark would drop late events instead.
    """
    rows = events.where(C.enriched_ok()).select(
        *S.V2_FIELDS, F.unix_micros("rowtime").alias("rowtime_us"), F.pmod(F.xxhash64("order_id"), F.lit(GROUPS)).alias("orders"))
    # Hashes do not compress, so they are computed after the shuffle.
    grouped = rows.repartition("orders").select(
        "*", C.is_terminal().alias("ends"), F.xxhash64("order_id").alias("order_hash"),
        F.xxhash64(*S.V2_FIELDS, F.lit(1)).alias("event_hash")).groupBy("orders")

    def pass_on(key, frames, state):
        import numpy as np
        import pandas as pd

        columns = ["order_hash", "event_hash", "event_timestamp", "ends"]
        before = state.get if state.exists else [b""] * len(columns)
        seen = pd.DataFrame({c: np.frombuffer(x, np.int64) for c, x in zip(columns, before)})
        for frame in frames:
            frame = frame.drop_duplicates(["order_hash", "event_hash"])
            known = pd.MultiIndex.from_frame(seen[["order_hash", "event_hash"]])
            frame = frame[~pd.MultiIndex.from_frame(frame[["order_hash", "event_hash"]]).isin(known)]
            seen = pd.concat([seen, frame[columns].astype(np.int64)])
            yield frame[[*S.V2_FIELDS, "rowtime_us"]]
        orders = seen.groupby("order_hash")
        idle = orders["event_timestamp"].transform("max") < seen["event_timestamp"].max() - timeout_ms
        seen = seen[(orders["ends"].transform("max") == 0) & ~idle]
        state.update(tuple(seen[c].to_numpy(np.int64).tobytes() for c in columns))

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in S.ORDER_EVENT_RECORD.fields)
    passed = grouped.applyInPandasWithState(
        pass_on, f"{fields}, rowtime_us long", "orders binary, events binary, times binary, ends binary", "append", "NoTimeout")
    return passed.select(*S.V2_FIELDS, F.timestamp_micros("rowtime_us").alias("rowtime"))


def start_order_tracker(events: DataFrame, store: str, trigger: str | None = "availableNow"):
    """Run or resume the tracker on the table under ``store``."""
    return Q.write_files(new_events(events), f"{store}/events", f"{store}/_checkpoints/tracker", trigger)


def read_tracked_status(spark: SparkSession, store: str, timeout_ms: int = DAY_MS, watermark_ms: int = WATERMARK_MS,
                        missing_ok: bool = False) -> DataFrame:
    """The status of every order, with ``timed_out`` for open orders that have been idle for longer than the timeout."""
    status = L.order_status(L.lifecycle_events(read_landed(spark, f"{store}/events", S.ORDER_EVENT, missing_ok)))
    newest = status.agg(F.max("last_event_ms")).scalar()
    idle = F.col("last_event_ms") < newest - F.lit(watermark_ms + timeout_ms)
    return status.select("*", (F.col("is_open") & idle).alias("timed_out"))
