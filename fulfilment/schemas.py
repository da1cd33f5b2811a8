"""Table schemas, enum domains and lifecycle rules of the order-event contract."""

from __future__ import annotations

import json

from pyspark.sql import types as T

# Enum symbols of the order-event contract, in declaration order.
FACILITY_TYPES = ("WAREHOUSE", "FULFILLMENT_CENTER", "DARK_KITCHEN")
ORDER_STATES = ("ORDER_CREATED", "FACILITY_ASSIGNED", "PROCESSING", "IN_TRANSIT", "DELIVERED", "CANCELLED")
PRIORITY_TIERS = ("STANDARD", "EXPRESS", "PRIORITY")
DEFAULT_TIER = "STANDARD"
TERMINAL_STATES = ("DELIVERED", "CANCELLED")

# Lifecycle position of each state, used to order events that share a timestamp.
# Unknown or mis-cased states sort after all known ones.
STATE_POSITION = {
    "ORDER_CREATED": 0,
    "FACILITY_ASSIGNED": 1,
    "PROCESSING": 2,
    "IN_TRANSIT": 3,
    "DELIVERED": 4,
    "CANCELLED": 4,
}
UNKNOWN_STATE_POSITION = 5

# The only (previous_state, order_state) pairs the lifecycle allows; None is "no previous state".
LEGAL_TRANSITIONS = (
    (None, "ORDER_CREATED"),
    ("ORDER_CREATED", "FACILITY_ASSIGNED"),
    ("FACILITY_ASSIGNED", "PROCESSING"),
    ("PROCESSING", "PROCESSING"),
    ("PROCESSING", "IN_TRANSIT"),
    ("IN_TRANSIT", "DELIVERED"),
    ("ORDER_CREATED", "CANCELLED"),
    ("FACILITY_ASSIGNED", "CANCELLED"),
)

# Version 1 event fields, in contract order.
V1_FIELDS = (
    "order_id",
    "facility_id",
    "facility_type",
    "region",
    "order_state",
    "customer_id",
    "item_count",
    "order_value",
    "event_timestamp",
    "previous_state",
)
V2_FIELDS = V1_FIELDS + ("priority_tier",)

# Columns the enrichment gate requires, and the further columns the enriched table declares NOT NULL.
GATE_COLUMNS = ("order_id", "facility_id", "order_state")
ENRICHED_REQUIRED = ("region", "customer_id")

_V1_TYPES = {
    "order_id": T.StringType(),
    "facility_id": T.StringType(),
    "facility_type": T.StringType(),
    "region": T.StringType(),
    "order_state": T.StringType(),
    "customer_id": T.StringType(),
    "item_count": T.IntegerType(),
    "order_value": T.FloatType(),
    "event_timestamp": T.LongType(),
    "previous_state": T.StringType(),
    "priority_tier": T.StringType(),
}


def _struct(names, extra=()):
    fields = [T.StructField(n, _V1_TYPES[n], True) for n in names]
    fields += [T.StructField(n, t, True) for n, t in extra]
    return T.StructType(fields)


ORDER_EVENT_V1 = _struct(V1_FIELDS, [("rowtime", T.TimestampType())])
ORDER_EVENT = _struct(V2_FIELDS, [("rowtime", T.TimestampType())])
# The fields of one version 2 record, as a topic value carries them (no arrival time).
ORDER_EVENT_RECORD = _struct(V2_FIELDS)

EVENT_MESSAGE = T.StructType(
    [
        T.StructField("topic", T.StringType(), True),
        T.StructField("kafka_partition", T.IntegerType(), True),
        T.StructField("kafka_offset", T.LongType(), True),
        T.StructField("msg_key", T.BinaryType(), True),
        T.StructField("msg_value", T.BinaryType(), True),
        T.StructField("rowtime", T.TimestampType(), True),
    ]
)

FACILITY = T.StructType(
    [
        T.StructField("facility_id", T.StringType(), True),
        T.StructField("facility_type", T.StringType(), True),
        T.StructField("region", T.StringType(), True),
        T.StructField("facility_name", T.StringType(), True),
        T.StructField("capacity_per_hour", T.IntegerType(), True),
        T.StructField("opened_at", T.TimestampType(), True),
        T.StructField("is_active", T.BooleanType(), True),
    ]
)

SCHEMA_REGISTRY = T.StructType(
    [
        T.StructField("schema_id", T.IntegerType(), True),
        T.StructField("subject", T.StringType(), True),
        T.StructField("version", T.IntegerType(), True),
        T.StructField("schema_text", T.StringType(), True),
        T.StructField("registered_at", T.TimestampType(), True),
    ]
)


def _nn(name, dtype, nullable=False):
    return T.StructField(name, dtype, nullable)


ENRICHED_EVENT = T.StructType(
    [_nn("key", T.StringType())]
    + [_nn(n, _V1_TYPES[n], n == "previous_state") for n in V1_FIELDS]
    + [
        _nn("is_high_value", T.BooleanType()),
        _nn("is_terminal", T.BooleanType()),
        _nn("processing_time", T.TimestampType()),
        _nn("rowtime", T.TimestampType()),
    ]
)

_GROUP = [
    _nn("key", T.StringType()),
    _nn("facility_id", T.StringType()),
    _nn("facility_type", T.StringType()),
    _nn("region", T.StringType()),
    _nn("window_start", T.TimestampType()),
    _nn("window_end", T.TimestampType()),
]

FACILITY_METRICS = T.StructType(
    _GROUP
    + [
        _nn("total_orders", T.LongType()),
        _nn("avg_order_value", T.DoubleType()),
        _nn("cancellation_count", T.LongType()),
        _nn("high_value_count", T.LongType()),
        _nn("sla_breach_count", T.LongType()),
    ]
)

ML_FEATURES = T.StructType(
    _GROUP
    + [
        _nn("rolling_order_volume", T.LongType()),
        _nn("rolling_cancel_rate", T.DoubleType()),
        _nn("rolling_avg_value", T.DoubleType()),
        _nn("sla_breach_flag", T.BooleanType()),
    ]
)


def avro_order_event_schema(version: int = 2, namespace: str = "fulfilment.events") -> str:
    """Avro record schema of an order event as JSON text.

    Version 2 adds ``priority_tier`` with default ``STANDARD``; readers of version 2
    fill that default into version 1 records.
    """
    fields = [
        {"name": "order_id", "type": "string"},
        {"name": "facility_id", "type": "string"},
        {"name": "facility_type", "type": {"type": "enum", "name": "FacilityType", "symbols": list(FACILITY_TYPES)}},
        {"name": "region", "type": "string"},
        {"name": "order_state", "type": {"type": "enum", "name": "OrderState", "symbols": list(ORDER_STATES)}},
        {"name": "customer_id", "type": "string"},
        {"name": "item_count", "type": "int"},
        {"name": "order_value", "type": "float"},
        {"name": "event_timestamp", "type": "long", "logicalType": "timestamp-millis"},
        {"name": "previous_state", "type": ["null", "string"], "default": None},
    ]
    if version >= 2:
        fields.append(
            {
                "name": "priority_tier",
                "type": {"type": "enum", "name": "PriorityTier", "symbols": list(PRIORITY_TIERS)},
                "default": DEFAULT_TIER,
            }
        )
    return json.dumps({"type": "record", "name": "OrderEvent", "namespace": namespace, "fields": fields})


def avro_enriched_event_schema(namespace: str = "fulfilment.events") -> str:
    """Avro record schema of an enriched event; every text column is a plain string."""
    fields = [{"name": "key", "type": "string"}]
    for n in V1_FIELDS:
        t = {"IntegerType": "int", "FloatType": "float", "LongType": "long"}.get(type(_V1_TYPES[n]).__name__, "string")
        fields.append({"name": n, "type": ["null", "string"] if n == "previous_state" else t})
    fields += [
        {"name": "is_high_value", "type": "boolean"},
        {"name": "is_terminal", "type": "boolean"},
        {"name": "processing_time", "type": {"type": "long", "logicalType": "timestamp-millis"}},
    ]
    return json.dumps({"type": "record", "name": "EnrichedEvent", "namespace": namespace, "fields": fields})


def avro_value_schema(name: str, rows: T.StructType, namespace: str = "fulfilment.events") -> str:
    """Avro record schema for rows of an output table; ``previous_state`` may be null, timestamps are epoch milliseconds."""
    kinds = {"string": "string", "int": "int", "bigint": "long", "float": "float", "double": "double", "boolean": "boolean",
             "timestamp": {"type": "long", "logicalType": "timestamp-millis"}}
    fields = [{"name": f.name, "type": ["null", "string"] if f.name == "previous_state" else kinds[f.dataType.simpleString()]}
              for f in rows.fields if f.name != "rowtime"]
    return json.dumps({"type": "record", "name": name, "namespace": namespace, "fields": fields})


DECODED_EVENT = T.StructType(
    list(ORDER_EVENT_RECORD.fields)
    + [
        T.StructField("schema_version", T.IntegerType(), True),
        T.StructField("kafka_partition", T.IntegerType(), True),
        T.StructField("kafka_offset", T.LongType(), True),
        T.StructField("rowtime", T.TimestampType(), True),
    ]
)

PUBLISHED_RECORD = T.StructType([
    T.StructField("topic", T.StringType()), T.StructField("key", T.BinaryType()), T.StructField("value", T.BinaryType()),
    T.StructField("partition", T.IntegerType())])

LABELLED_EVENT = T.StructType(list(ORDER_EVENT.fields) + [T.StructField("violations", T.StringType(), True)])

STALL_EPISODE = T.StructType(
    [
        T.StructField("order_id", T.StringType(), True),
        T.StructField("facility_id", T.StringType(), True),
        T.StructField("stuck_since_ms", T.LongType(), True),
        T.StructField("last_stall_ms", T.LongType(), True),
        T.StructField("stall_events", T.LongType(), True),
        T.StructField("minutes_stuck", T.DoubleType(), True),
        T.StructField("breached", T.BooleanType(), True),
    ]
)

STALL_ALERT = T.StructType([
    T.StructField("order_id", T.StringType()), T.StructField("facility_id", T.StringType()),
    T.StructField("stuck_since_ms", T.LongType()), T.StructField("alerted_at", T.TimestampType())])

ORDER_STATUS = T.StructType(
    [
        T.StructField("order_id", T.StringType(), True),
        T.StructField("facility_id", T.StringType(), True),
        T.StructField("latest_state", T.StringType(), True),
        T.StructField("first_event_ms", T.LongType(), True),
        T.StructField("last_event_ms", T.LongType(), True),
        T.StructField("events", T.LongType(), True),
        T.StructField("is_open", T.BooleanType(), True),
    ]
)


# One pass of enrichment lands enriched and quarantined rows together, told apart by ``output``. It comes last,
# where file streams put partition columns: a stream that starts before the first partition exists reads the same columns.
ENRICHMENT_LANDING = T.StructType(
    [T.StructField(f.name, f.dataType, True) for f in ENRICHED_EVENT.fields]
    + [T.StructField("priority_tier", T.StringType(), True), T.StructField("reason", T.StringType(), True),
       T.StructField("output", T.StringType(), True)]
)


def with_field(schema: T.StructType, name: str, dtype) -> T.StructType:
    """A copy of ``schema`` with one more nullable field (``StructType.add`` changes it in place)."""
    return T.StructType(list(schema.fields) + [T.StructField(name, dtype, True)])
