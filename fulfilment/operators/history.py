"""What was known when an order was created: its facility's newest features and its customer's history.

Both look back in time without a range join. Times are cut into days, so that a busy facility or customer is
spread over many tasks: within a day a window carries values forward, and what earlier days add is computed
from one row per key and day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fulfilment.functions import columns as C

DAY_MS = 86_400_000
GROUP = ["facility_id", "facility_type", "region"]
#: Feature windows end on multiples of this.
SLIDE_MS = 300_000
#: How long after its end a window is closed.
CLOSING_DELAY_MS = 30_000


def _day(ms: str) -> Column:
    return F.floor(F.col(ms) / DAY_MS)


def first_event(df: DataFrame, state: str, *fields: str) -> DataFrame:
    """``at`` and ``fields`` of each order's earliest event with this state; ties go to the smallest fields, in their order."""
    first = F.min(F.struct(F.col("event_timestamp").alias("at"), *fields)).alias("first")
    return df.where(C.enriched_ok() & (F.col("order_state") == state)).groupBy("order_id").agg(first).select("order_id", "first.*")


def delivered_revenue(events: DataFrame) -> DataFrame:
    """Orders delivered, their value and its mean per facility and UTC day; every order counts at its first delivery."""
    delivered = first_event(events, "DELIVERED", "facility_id", "order_value")
    revenue = F.sum(F.col("order_value").cast("double"))
    return delivered.groupBy("facility_id", C.utc_day(F.timestamp_millis("at")).alias("day")).agg(
        F.count("*").alias("orders"), revenue.alias("revenue"), (revenue / F.count("*")).alias("avg_order_value"))


def newest_before(rows: DataFrame, asked: DataFrame, keys: list[str], value: str) -> DataFrame:
    """For every row of ``asked`` (``keys`` and ``at``) the ``value`` of the newest of ``rows`` with equal keys and no later ``at``.

    ``asked`` has no row twice; keys are not null. Rows without an earlier one get null.
    """
    both = rows.select(*keys, "at", value, F.lit(False).alias("asked")).unionByName(
        asked.select(*keys, "at", F.lit(None).cast(rows.schema[value].dataType).alias(value), F.lit(True).alias("asked")))
    both = both.withColumn("day", _day("at"))
    earlier = Window.partitionBy(*keys).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = both.groupBy(*keys, "day").agg(F.max_by(value, F.when(~F.col("asked"), F.col("at"))).alias("last")).select(
        *keys, "day", F.last("last", ignorenulls=True).over(earlier).alias("carried"))
    so_far = Window.partitionBy(*keys, "day").orderBy("at", "asked").rowsBetween(Window.unboundedPreceding, 0)
    filled = both.withColumn("known", F.last(value, ignorenulls=True).over(so_far)).where("asked")
    return filled.join(days, [*keys, "day"]).select(*keys, "at", F.coalesce("known", "carried").alias(value))


def features_at_creation(events: DataFrame, features: DataFrame) -> DataFrame:
    """Every created order with the newest feature row that its facility group had closed by then, however old.

    Orders created between two window ends see the same row, so rows are looked up once for each group and
    window end that is asked for.
    """
    created = first_event(events, "ORDER_CREATED", *GROUP).withColumnRenamed("at", "created_ms")
    newest_end = F.floor((F.col("created_ms") - CLOSING_DELAY_MS) / SLIDE_MS) * SLIDE_MS
    created = created.withColumn("at", newest_end)
    row = F.struct("window_end", "rolling_order_volume", "rolling_cancel_rate", "rolling_avg_value", "sla_breach_flag")
    closed = features.select(*GROUP, F.unix_millis("window_end").alias("at"), row.alias("features"))
    seen = newest_before(closed, created.select(*GROUP, "at").distinct(), GROUP, "features")
    return created.join(seen, [*GROUP, "at"], "left").select("order_id", *GROUP, "created_ms", "features.*")


def customer_history_at_creation(events: DataFrame) -> DataFrame:
    """Every created order with what its customer had ordered, cancelled, received and spent before.

    A prior order counts as cancelled or delivered once both its creation and that event lie before the new order.
    """
    orders = first_event(events, "ORDER_CREATED", "customer_id", "order_value").withColumnRenamed("at", "created_ms")
    ends = events.where(C.enriched_ok() & F.col("order_state").isin("CANCELLED", "DELIVERED")).groupBy("order_id").agg(
        *[F.min(F.when(F.col("order_state") == state, F.col("event_timestamp"))).alias(state) for state in ("CANCELLED", "DELIVERED")])
    value, none = F.col("order_value").cast("double"), F.lit(None)

    def change(at: Column, order_id: Column, orders: int, cancelled: int, delivered: int, spend: Column, created: Column) -> Column:
        return F.struct(
            at.alias("at"), order_id.cast("string").alias("order_id"), *[F.lit(n).cast("long").alias(name) for name, n in (
                ("prior_orders", orders), ("prior_cancelled", cancelled), ("prior_delivered", delivered))],
            spend.cast("double").alias("prior_spend"), created.cast("long").alias("last_order_ms"), F.col("order_value"))

    changes = orders.join(ends, "order_id", "left").select("customer_id", F.inline(F.array(
        change(F.col("created_ms"), F.col("order_id"), 1, 0, 0, F.lit(0.0), F.col("created_ms")),
        change(F.when(F.col("CANCELLED").isNotNull(), F.greatest("created_ms", "CANCELLED")), none, 0, 1, 0, F.lit(0.0), none),
        change(F.when(F.col("DELIVERED").isNotNull(), F.greatest("created_ms", "DELIVERED")), none, 0, 0, 1, value, none)))).where("at is not null")
    changes = changes.withColumn("day", _day("at"))
    sums = ["prior_orders", "prior_cancelled", "prior_delivered", "prior_spend"]
    totals = [*[F.sum(name).alias(name) for name in sums], F.max("last_order_ms").alias("last_order_ms")]
    earlier = Window.partitionBy("customer_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = changes.groupBy("customer_id", "day").agg(*totals).select(
        "customer_id", "day", *[F.sum(name).over(earlier).alias(f"{name}_carried") for name in sums],
        F.max("last_order_ms").over(earlier).alias("last_order_ms_carried"))
    before = Window.partitionBy("customer_id", "day").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    known = changes.select("customer_id", "day", "order_id", "at", *[F.sum(name).over(before).alias(name) for name in sums],
                           F.max("last_order_ms").over(before).alias("last_order_ms")).where("order_id is not null")
    return known.join(days, ["customer_id", "day"]).select(
        "order_id", "customer_id", F.col("at").alias("created_ms"),
        *[(F.coalesce(name, F.lit(0)) + F.coalesce(f"{name}_carried", F.lit(0))).alias(name) for name in sums],
        F.greatest("last_order_ms", "last_order_ms_carried").alias("last_order_ms"))
