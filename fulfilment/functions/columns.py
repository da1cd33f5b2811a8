"""Built-in Spark column expressions for the order-event rules.

Everything here stays JVM-side (no Python UDFs), so it compiles into whole-stage
code generation and pushes down where Catalyst can push it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fulfilment.schemas import (
    ENRICHED_REQUIRED,
    GATE_COLUMNS,
    STATE_POSITION,
    TERMINAL_STATES,
    UNKNOWN_STATE_POSITION,
)

HIGH_VALUE_THRESHOLD = 200.0


def _all_not_null(names) -> Column:
    cond = None
    for n in names:
        c = F.col(n).isNotNull()
        cond = c if cond is None else cond & c
    return cond


def gate_ok() -> Column:
    """The enrichment gate: order_id, facility_id and order_state present. Empty strings pass."""
    return _all_not_null(GATE_COLUMNS)


def enriched_ok() -> Column:
    """Rows that pass the gate and also fill every NOT NULL text column of the enriched table."""
    return _all_not_null(GATE_COLUMNS + ENRICHED_REQUIRED)


def high_value(threshold: float = HIGH_VALUE_THRESHOLD) -> Column:
    """Strictly above the threshold; exactly 200.00 is not high value."""
    return F.col("order_value") > F.lit(threshold)


def is_terminal() -> Column:
    return F.col("order_state").isin(*TERMINAL_STATES)


def is_cancelled() -> Column:
    return F.col("order_state") == F.lit("CANCELLED")


def is_stalled() -> Column:
    """A stall event: PROCESSING after PROCESSING. NULL previous_state is not one."""
    return F.coalesce(
        (F.col("order_state") == F.lit("PROCESSING")) & (F.col("previous_state") == F.lit("PROCESSING")),
        F.lit(False),
    )


def entered_processing() -> Column:
    """The healthy entry into processing: PROCESSING straight after FACILITY_ASSIGNED."""
    return F.coalesce(
        (F.col("order_state") == F.lit("PROCESSING")) & (F.col("previous_state") == F.lit("FACILITY_ASSIGNED")),
        F.lit(False),
    )


def epoch_ms(col: str | Column) -> Column:
    """Timestamp to epoch milliseconds."""
    c = F.col(col) if isinstance(col, str) else col
    return F.unix_millis(c)


def event_time(col: str = "event_timestamp") -> Column:
    """Business event time (epoch ms) as a timestamp."""
    return F.timestamp_millis(F.col(col))


def arrival_lag_ms(observed: str = "rowtime") -> Column:
    """Observed instant in epoch ms minus the business event time; negative when the producer clock runs ahead."""
    return F.unix_millis(F.col(observed)) - F.col("event_timestamp")


def utc_day(col: str | Column = "rowtime") -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    c = F.col(col) if isinstance(col, str) else col
    return F.date_from_unix_date(F.floor(F.unix_millis(c) / F.lit(86_400_000)).cast("int"))


def window_floor(ms: str | Column, size_ms: int) -> Column:
    """Epoch-aligned start (epoch ms) of the window of ``size_ms`` holding ``ms``."""
    c = F.col(ms) if isinstance(ms, str) else ms
    return F.floor(c / F.lit(size_ms)).cast("long") * F.lit(size_ms)


def interval_seconds(text: str) -> int:
    """Seconds in a duration string such as ``"5 minutes"`` or ``"30 seconds"``."""
    num, unit = text.split()
    return int(num) * {"second": 1, "minute": 60, "hour": 3600, "day": 86400}[unit.rstrip("s")]


def state_position(col: str = "order_state") -> Column:
    """Lifecycle position of a state, breaking timestamp ties; unknown states come last."""
    expr = None
    for state, pos in STATE_POSITION.items():
        expr = (F.when(F.col(col) == F.lit(state), F.lit(pos)) if expr is None
                else expr.when(F.col(col) == F.lit(state), F.lit(pos)))
    return expr.otherwise(F.lit(UNKNOWN_STATE_POSITION))


def lifecycle_sequence() -> Column:
    """Sort key of an order's events: event time, then lifecycle position, then previous state (NULL first).

    The trailing fields only make the order total for events that tie on the first three.
    """
    return F.struct(
        F.col("event_timestamp"),
        state_position(),
        F.col("previous_state"),
        F.col("facility_id"),
        F.col("facility_type"),
        F.col("region"),
        F.col("customer_id"),
        F.col("item_count"),
        F.col("order_value"),
        F.col("priority_tier"),
    )
