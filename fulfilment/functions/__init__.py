"""Column expressions shared by the jobs: predicates, flags, time conversions and sequencing keys."""

from fulfilment.functions.columns import (
    arrival_lag_ms,
    enriched_ok,
    entered_processing,
    epoch_ms,
    event_time,
    gate_ok,
    high_value,
    interval_seconds,
    is_cancelled,
    is_stalled,
    is_terminal,
    lifecycle_sequence,
    state_position,
    utc_day,
    window_floor,
)

__all__ = [
    "arrival_lag_ms",
    "enriched_ok",
    "entered_processing",
    "epoch_ms",
    "event_time",
    "gate_ok",
    "high_value",
    "interval_seconds",
    "is_cancelled",
    "is_stalled",
    "is_terminal",
    "lifecycle_sequence",
    "state_position",
    "utc_day",
    "window_floor",
]
