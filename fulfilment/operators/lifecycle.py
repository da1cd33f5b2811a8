"""Order-lifecycle operators: sequencing, transition audit, order status, stalls and outcomes.

Lifecycle events are enriched events with copies that agree in every column but
rowtime kept once. An order's events are sequenced by event time, then lifecycle
position (so a tie keeps CREATED before ASSIGNED), then previous state.

Per-order results that only need the first or last event (status, outcomes, cycle
times) are ``groupBy`` aggregates with ``min_by`` / ``max_by`` on the sequence key:
they aggregate partially before the shuffle, so an order id with very many events
never gathers its rows in one task. Operators that need each event's neighbour
(the audit and time in state) use :func:`with_neighbours`, which splits a large
order over several tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fulfilment import schemas as S
from fulfilment.functions import columns as C
from fulfilment.operators.sequence import with_neighbours

# Stall episodes split when consecutive stall events are this far apart or more.
EPISODE_GAP_MS = 15 * 60_000
BREACH_MINUTES = 8
# Events of an order are processed together within spans of event time this long.
SLICE_MS = 4 * 3_600_000


def _in_slices(df: DataFrame) -> DataFrame:
    """Enriched rows with ``seq``, those of an order within a ``slice`` of event time in one task."""
    return df.where(C.enriched_ok()).withColumn("slice", F.floor(F.col("event_timestamp") / F.lit(SLICE_MS))).repartition(
        "order_id", "slice").withColumn("seq", C.lifecycle_sequence())


def status_events(df: DataFrame) -> DataFrame:
    """What :func:`order_status` reads of every enriched event, copies kept once without sorting the events."""
    return _in_slices(df).select("order_id", "slice", "seq", "order_state", "facility_id", "event_timestamp").distinct()


def lifecycle_events(df: DataFrame) -> DataFrame:
    """Enriched rows with redelivered and retried copies (equal but for rowtime) kept once.

    One shuffle brings the events of an order within a ``slice`` of event time together, and one sort puts copies
    next to each other. What follows finds most orders whole and in sequence: aggregates per order send few rows on,
    neighbours need no further shuffle. An order with very many events is spread over as many tasks as it has slices.
    """
    sliced = _in_slices(df)
    # With the order id, these two hold all columns but rowtime.
    event = ("seq", "order_state")
    in_sequence = Window.partitionBy("order_id", "slice").orderBy(*event)
    before = sliced.select("*", *[F.lag(c).over(in_sequence).alias(f"{c}_before") for c in event])
    return before.where(~(F.col("seq").eqNullSafe(F.col("seq_before")) & F.col("order_state").eqNullSafe(
        F.col("order_state_before")))).drop(*[f"{c}_before" for c in event])


def audit_transitions(events: DataFrame) -> DataFrame:
    """Each lifecycle event with the state of the order's prior event and a verdict.

    ``illegal_edge`` if the (previous_state, order_state) pair is not in the lifecycle;
    else ``broken_chain`` if previous_state differs from the prior event's state (NULL for
    the first event), except a stall event right after FACILITY_ASSIGNED; else ``ok``.
    """
    legal = None
    for prev, cur in S.LEGAL_TRANSITIONS:
        p = F.col("previous_state").isNull() if prev is None else F.col("previous_state") == F.lit(prev)
        c = p & (F.col("order_state") == F.lit(cur))
        legal = c if legal is None else legal | c
    needed = events.select("order_id", "slice", "seq", "event_timestamp", "previous_state", "order_state")
    e = with_neighbours(needed, "order_id", "seq", {"order_state": "prior_state"}, {}, slice_column="slice")
    exempt = C.is_stalled() & F.coalesce(F.col("prior_state") == F.lit("FACILITY_ASSIGNED"), F.lit(False))
    verdict = (F.when(~F.coalesce(legal, F.lit(False)), F.lit("illegal_edge"))
               .when(~F.col("previous_state").eqNullSafe(F.col("prior_state")) & ~exempt, F.lit("broken_chain"))
               .otherwise(F.lit("ok")))
    return e.select("order_id", "event_timestamp", "previous_state", "order_state", "prior_state",
                    verdict.alias("verdict"))


def order_status(events: DataFrame) -> DataFrame:
    """Latest state, first and last event times, event count and open flag of every order."""
    return events.groupBy("order_id").agg(
        F.min_by("facility_id", "seq").alias("facility_id"),
        F.max_by("order_state", "seq").alias("latest_state"),
        F.min("event_timestamp").alias("first_event_ms"),
        F.max("event_timestamp").alias("last_event_ms"),
        F.count(F.lit(1)).alias("events"),
        (~F.bool_or(C.is_terminal())).alias("is_open"),
    )


def stall_episodes(events: DataFrame, gap_ms: int = EPISODE_GAP_MS, threshold_minutes: float = BREACH_MINUTES
                   ) -> DataFrame:
    """Runs of stall events per order; a gap of ``gap_ms`` or more starts a new episode.

    Spark's session window merges sessions that touch, so the gap is one microsecond
    short of ``gap_ms``: events exactly ``gap_ms`` apart then fall in separate episodes.
    In batch, episodes are first built within each hour and joined where they touch, so no
    task holds all stall events of an order.
    """
    stalls = events.where(C.is_stalled())
    if "t" not in stalls.columns:
        stalls = stalls.withColumn("t", C.event_time())
    gap = f"{gap_ms * 1000 - 1} microseconds"
    hour = [] if events.isStreaming else [F.floor(F.col("event_timestamp") / 3_600_000).alias("hour")]
    ep = stalls.groupBy("order_id", *hour, F.session_window("t", gap).alias("s")).agg(
        F.min_by("facility_id", "seq").alias("facility_id"),
        F.min("event_timestamp").alias("stuck_since_ms"),
        F.max("event_timestamp").alias("last_stall_ms"),
        F.count(F.lit(1)).alias("stall_events"),
    )
    if hour:
        parts = Window.partitionBy("order_id").orderBy("stuck_since_ms")
        apart = F.col("stuck_since_ms") - F.lag("last_stall_ms").over(parts) >= gap_ms
        ep = ep.withColumn("starts", F.coalesce(apart, F.lit(True)).cast("int")).withColumn(
            "episode", F.sum("starts").over(parts)).groupBy("order_id", "episode").agg(
            F.min_by("facility_id", "stuck_since_ms").alias("facility_id"), F.min("stuck_since_ms").alias("stuck_since_ms"),
            F.max("last_stall_ms").alias("last_stall_ms"), F.sum("stall_events").alias("stall_events"))
    minutes = (F.col("last_stall_ms") - F.col("stuck_since_ms")) / F.lit(60_000.0)
    return ep.select("order_id", "facility_id", "stuck_since_ms", "last_stall_ms", "stall_events",
                     minutes.alias("minutes_stuck"), (minutes >= F.lit(threshold_minutes)).alias("breached"))


def outcome_mix(events: DataFrame) -> DataFrame:
    """Orders and share per facility (of the first event) and outcome; first match wins:
    sla_breach (any stall event), cancel, complete (delivered), else open."""
    per_order = events.groupBy("order_id").agg(
        F.min_by("facility_id", "seq").alias("facility_id"),
        F.bool_or(C.is_stalled()).alias("stalled"),
        F.bool_or(C.is_cancelled()).alias("cancelled"),
        F.bool_or(F.col("order_state") == F.lit("DELIVERED")).alias("delivered"),
    )
    outcome = (F.when(F.col("stalled"), F.lit("sla_breach")).when(F.col("cancelled"), F.lit("cancel"))
               .when(F.col("delivered"), F.lit("complete")).otherwise(F.lit("open")))
    counts = per_order.groupBy("facility_id", outcome.alias("outcome")).agg(F.count(F.lit(1)).alias("orders"))
    return counts.withColumn("share", F.col("orders") / F.sum("orders").over(Window.partitionBy("facility_id")))


def order_cycle_times(events: DataFrame) -> DataFrame:
    """Creation-to-delivery time of each delivered order, and the part spent in transit."""
    def first_ts(state):
        return F.min(F.when(F.col("order_state") == F.lit(state), F.col("event_timestamp")))

    per_order = events.groupBy("order_id").agg(
        F.min_by("facility_id", "seq").alias("facility_id"),
        first_ts("ORDER_CREATED").alias("created_ms"),
        first_ts("DELIVERED").alias("delivered_ms"),
        first_ts("IN_TRANSIT").alias("transit_ms"),
    ).where(F.col("created_ms").isNotNull() & F.col("delivered_ms").isNotNull())
    return per_order.select(
        "order_id", "facility_id", "created_ms", "delivered_ms",
        ((F.col("delivered_ms") - F.col("created_ms")) / F.lit(60_000.0)).alias("cycle_minutes"),
        ((F.col("delivered_ms") - F.col("transit_ms")) / F.lit(60_000.0)).alias("transit_minutes"),
    )


def time_in_state(events: DataFrame) -> DataFrame:
    """Mean per-order minutes spent in each state, per facility of the order's first event."""
    needed = events.select("order_id", "slice", "seq", "event_timestamp", "order_state", "facility_id")
    e = with_neighbours(needed, "order_id", "seq", {"event_timestamp": "previous_ms"}, {"event_timestamp": "next_ms"},
                        slice_column="slice")
    first_facility = F.max(F.when(F.col("previous_ms").isNull(), F.col("facility_id")))
    spans = e.where(F.col("next_ms").isNotNull()).groupBy("order_id", "order_state").agg(
        F.sum(F.col("next_ms") - F.col("event_timestamp")).alias("ms"), first_facility.alias("facility_id"))
    # Only the state of the order's first event knows the facility; an order has few states.
    facility = F.max("facility_id").over(Window.partitionBy("order_id"))
    return spans.withColumn("facility_id", facility).groupBy("facility_id", "order_state").agg(
        F.count(F.lit(1)).alias("orders"), (F.avg("ms") / F.lit(60_000.0)).alias("mean_minutes")
    )


def cancel_stage_mix(events: DataFrame) -> DataFrame:
    """Cancellations per facility by the state they were cancelled from (NULL its own group)."""
    counts = events.where(C.is_cancelled()).groupBy("facility_id", "previous_state").agg(
        F.count(F.lit(1)).alias("cancellations")
    )
    return counts.withColumn("share", F.col("cancellations") / F.sum("cancellations").over(
        Window.partitionBy("facility_id")))


def open_backlog_by_window(events: DataFrame, step_ms: int = 300_000) -> DataFrame:
    """Open orders per facility at every epoch-aligned boundary of business time.

    An order is open at boundary b when its first event is before b and it has no
    terminal event before b. Rather than expanding each order over the boundaries it
    is open at, each order adds +1 at its first open boundary and -1 at its first closed
    one; a running sum over the boundaries of each facility then gives the backlog, so
    the work grows with orders plus facilities x boundaries, not their product.
    """
    per_order = events.groupBy("order_id").agg(
        F.min_by("facility_id", "seq").alias("facility_id"),
        F.min("event_timestamp").alias("first_ms"),
        F.min(F.when(C.is_terminal(), F.col("event_timestamp"))).alias("end_ms"),
    )
    lo = events.agg(F.min("event_timestamp")).scalar()
    hi = events.agg(F.max("event_timestamp")).scalar()
    # First boundary strictly after x.
    def after(x):
        return C.window_floor(x, step_ms) + F.lit(step_ms)

    opens = per_order.select("facility_id", after(F.col("first_ms")).alias("b"), F.lit(1).alias("d"))
    closes = per_order.where(F.col("end_ms").isNotNull()).select(
        "facility_id", after(F.col("end_ms")).alias("b"), F.lit(-1).alias("d"))
    deltas = opens.unionByName(closes).groupBy("facility_id", "b").agg(F.sum("d").alias("d"))
    span = deltas.groupBy("facility_id").agg(F.min("b").alias("b0")).where(
        F.col("b0") <= C.window_floor(hi, step_ms))
    # Each facility's boundaries, from its first open boundary to the last boundary of the data.
    grid = span.select(
        "facility_id",
        F.explode(F.sequence(F.greatest(F.col("b0"), after(lo)), C.window_floor(hi, step_ms),
                             F.lit(step_ms))).alias("b"),
    )
    running = grid.join(deltas, ["facility_id", "b"], "left").withColumn(
        "open_orders",
        F.sum(F.coalesce(F.col("d"), F.lit(0))).over(
            Window.partitionBy("facility_id").orderBy("b").rowsBetween(Window.unboundedPreceding, 0)),
    )
    return running.where(F.col("open_orders") > 0).select(
        "facility_id", F.timestamp_millis(F.col("b")).alias("at"), F.col("open_orders").cast("long"))


def open_stalls(events: DataFrame, threshold_minutes: float = BREACH_MINUTES, gap_ms: int = EPISODE_GAP_MS
                ) -> DataFrame:
    """Orders whose last event is a stall event and whose current episode has lasted ``threshold_minutes``
    by the end of the data (the greatest event time of all lifecycle events)."""
    last = events.groupBy("order_id").agg(
        F.min_by("facility_id", "seq").alias("facility_id"),
        F.max_by(C.is_stalled(), "seq").alias("last_is_stall"),
    ).where(F.col("last_is_stall"))
    episodes = stall_episodes(events, gap_ms=gap_ms).groupBy("order_id").agg(
        F.max("stuck_since_ms").alias("stuck_since_ms"))
    now_ms = events.agg(F.max("event_timestamp")).scalar()
    j = last.join(episodes, "order_id")
    minutes = (now_ms - F.col("stuck_since_ms")) / F.lit(60_000.0)
    return j.select("order_id", "facility_id", "stuck_since_ms", minutes.alias("minutes_stuck")).where(
        F.col("minutes_stuck") >= F.lit(threshold_minutes))
