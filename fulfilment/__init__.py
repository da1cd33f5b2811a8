"""Order-fulfilment event analytics on Spark.

Validates and enriches order lifecycle events, computes per-facility metrics and
SLA breach counts in tumbling windows, rolling ML features in sliding windows,
order-level lifecycle views, and the dashboard and monitoring reports built on them.
Every transform is a plain DataFrame -> DataFrame function, so the same code runs
as a batch backfill or inside a Structured Streaming query.
"""

__version__ = "0.1.0"
