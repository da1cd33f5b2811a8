"""Live alerts: each order once, as soon as the events received show it stuck in processing for too long.

Only stall events reach the stateful step. Of an order without an alert its state keeps the first and last stall of
every episode, which is all that later events can extend or join; of an order with one it keeps the id, so the order is
never reported again. Copies of an event change nothing.

Alerts go by arrival time, not by the cut into micro-batches. Events that arrived at the same instant should be in the
same micro-batch, as they are in files written one after the other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fulfilment.functions import columns as C
from fulfilment.operators import lifecycle as L

#: Groups of orders whose state is kept together; choose more for more orders, before the first start.
GROUPS = 256
#: Stalls that a group holds before it drops those that cannot matter any more.
HELD = 200_000
STALL = ["order_id", "facility_id", "stalled_ms", "arrived_us"]


def first_breaches(stalls, gap_ms: int, threshold_ms: float):
    """The first alert of every order in a pandas frame of stalls, and for each other order the ends of its episodes.

    Episodes only grow as events arrive. So the arrival that completes an order's first long episode is found by
    bisection, for all orders at once.
    """
    import numpy as np

    stalls = stalls.sort_values(["order_id", "stalled_ms", "facility_id", "arrived_us"], ignore_index=True)
    if stalls.empty:
        return stalls.rename(columns={"stalled_ms": "stuck_since_ms", "arrived_us": "alerted_us"}), stalls
    order = stalls.groupby("order_id", sort=True).ngroup().to_numpy()
    time = stalls["stalled_ms"].to_numpy(np.int64)
    instants, arrival = np.unique(stalls["arrived_us"].to_numpy(np.int64), return_inverse=True)

    def episodes(received):
        at = np.flatnonzero(received)
        if not len(at):
            return at, at
        apart = (np.diff(order[at]) != 0) | (np.diff(time[at]) >= gap_ms)
        return at[np.concatenate([[True], apart])], at[np.concatenate([apart, [True]])]

    def long_episodes(received):
        first, last = episodes(received)
        return first[time[last] - time[first] >= threshold_ms]

    def orders_at(rows):
        return np.isin(np.arange(order[-1] + 1), order[rows])

    alerted = orders_at(long_episodes(np.ones(len(time), bool)))
    low, high = np.zeros(len(alerted), np.int64), np.full(len(alerted), len(instants) - 1)
    while (low < high)[alerted].any():
        middle = (low + high) // 2
        reached = orders_at(long_episodes(arrival <= middle[order]))
        low, high = np.where(reached, low, middle + 1), np.where(reached, middle, high)
    starts = long_episodes((arrival <= high[order]) & alerted[order])
    starts = starts[np.unique(order[starts], return_index=True)[1]]
    alerts = stalls.loc[starts, ["order_id", "facility_id"]].assign(
        stuck_since_ms=time[starts], alerted_us=instants[high[order[starts]]])
    quiet = np.union1d(*episodes(~alerted[order]))
    return alerts, stalls.loc[quiet]


def still_relevant(stalls, gap_ms: int, threshold_ms: float):
    """Stalls that can still change an alert: the first copy of each, up to the arrival that completes an episode so far."""
    alerts, _ = first_breaches(stalls, gap_ms, threshold_ms)
    until = stalls["order_id"].map(alerts.set_index("order_id")["alerted_us"])
    stalls = stalls[until.isna() | (stalls["arrived_us"] <= until)]
    return stalls.sort_values("arrived_us").drop_duplicates(["order_id", "facility_id", "stalled_ms"])


def stall_alerts(events: DataFrame, gap_ms: int = L.EPISODE_GAP_MS, threshold_minutes: float = L.BREACH_MINUTES,
                 groups: int = GROUPS) -> DataFrame:
    """One row per order whose stalls lasted ``threshold_minutes``, with the arrival time that showed it.

    ``stuck_since_ms`` is the start of the episode as known then, ``facility_id`` that of the event at that time (the
    smallest, if there are several). Works on a stream and, as one micro-batch, on a stream's whole past.
    """
    threshold_ms = threshold_minutes * 60_000

    def alert(key, frames, state):
        import pandas as pd
        import pyarrow as pa

        def packed(frame):
            table = pa.Table.from_pandas(frame, preserve_index=False)
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, table.schema) as writer:
                writer.write_table(table)
            return sink.getvalue().to_pybytes()

        def unpacked(data):
            return pa.ipc.open_stream(data).read_all().to_pandas()

        held, alerted = [unpacked(x) for x in state.get] if state.exists else (None, pd.DataFrame({"order_id": []}, dtype=object))
        limit = HELD
        for frame in frames:
            frame = frame.loc[~frame["order_id"].isin(alerted["order_id"]), STALL]
            held = frame if held is None else pd.concat([held, frame])
            if len(held) > limit:
                held = still_relevant(held, gap_ms, threshold_ms)
                limit = max(HELD, 2 * len(held))
        alerts, quiet = first_breaches(held, gap_ms, threshold_ms)
        state.update((packed(quiet), packed(pd.concat([alerted, alerts[["order_id"]]]))))
        yield alerts

    stalls = events.where(C.enriched_ok() & C.is_stalled() & F.col("event_timestamp").isNotNull()).select(
        "order_id", "facility_id", F.col("event_timestamp").alias("stalled_ms"), F.unix_micros("rowtime").alias("arrived_us"),
        F.pmod(F.xxhash64("order_id"), F.lit(groups)).alias("orders"))
    alerts = stalls.groupBy("orders").applyInPandasWithState(
        alert, "order_id string, facility_id string, stuck_since_ms long, alerted_us long", "quiet binary, alerted binary",
        "append", "NoTimeout")
    return alerts.select("order_id", "facility_id", "stuck_since_ms", F.timestamp_micros("alerted_us").alias("alerted_at"))


STALL_ALERTS_SQL = f"""
WITH stalls AS (
  SELECT order_id, facility_id, event_timestamp AS t, min(rowtime) AS rowtime FROM order_events
  WHERE order_state = 'PROCESSING' AND previous_state = 'PROCESSING' AND order_id IS NOT NULL AND facility_id IS NOT NULL
    AND region IS NOT NULL AND customer_id IS NOT NULL
  GROUP BY ALL
), received AS (
  SELECT a.order_id, a.rowtime AS seen_at, s.t, min(s.facility_id) AS facility_id
  FROM (SELECT DISTINCT order_id, rowtime FROM stalls) a JOIN stalls s ON s.order_id = a.order_id AND s.rowtime <= a.rowtime
  GROUP BY ALL
), marked AS (
  SELECT *, t - lag(t) OVER (PARTITION BY order_id, seen_at ORDER BY t) < {L.EPISODE_GAP_MS} AS goes_on FROM received
), numbered AS (
  SELECT *, count(*) FILTER (WHERE goes_on IS NOT TRUE) OVER (PARTITION BY order_id, seen_at ORDER BY t) AS episode FROM marked
), breached AS (
  SELECT order_id, seen_at, min_by(facility_id, t) AS facility_id, min(t) AS since FROM numbered
  GROUP BY order_id, seen_at, episode HAVING max(t) - min(t) >= {L.BREACH_MINUTES * 60_000}
)
SELECT order_id, facility_id, since AS stuck_since_ms, seen_at AS alerted_at FROM breached
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY seen_at, since) = 1
"""
