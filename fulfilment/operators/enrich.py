"""Enrichment: the data-quality gate, derived flags, and the typed enriched-events table.

The gate keeps events whose order_id, facility_id and order_state are present
(empty strings pass; nothing is trimmed or case-folded). Gated events that still
miss a NOT NULL column of the enriched table (region or customer_id) are not
dropped silently: they go to a quarantine output instead. The transform is a
narrow filter + projection, so it needs no shuffle and streams as-is.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fulfilment import schemas as S
from fulfilment.functions import columns as C


def drop_invalid(df: DataFrame) -> DataFrame:
    """The three-field null gate."""
    return df.where(C.gate_ok())


def processing_time(now: _dt.datetime | None = None) -> Column:
    """Wall-clock enrichment time, truncated to milliseconds; ``now`` pins it for reproducible runs."""
    ts = F.current_timestamp() if now is None else F.lit(now).cast("timestamp")
    return F.timestamp_millis(F.unix_millis(ts))


def enrich(df: DataFrame, high_value: float = C.HIGH_VALUE_THRESHOLD, now: _dt.datetime | None = None,
           keep: tuple[str, ...] = ()) -> DataFrame:
    """Enriched events: key, the ten version 1 columns, flags, processing time and rowtime.

    Only rows fit for the NOT NULL output are kept (see :func:`quarantined` for the rest).
    ``priority_tier`` is not carried; name it in ``keep`` to pass extra columns through.
    """
    out = df.where(C.enriched_ok()).select(
        F.col("facility_id").alias("key"),
        *[F.col(n) for n in S.V1_FIELDS],
        C.high_value(high_value).alias("is_high_value"),
        C.is_terminal().alias("is_terminal"),
        processing_time(now).alias("processing_time"),
        F.col("rowtime"),
        *[F.col(n) for n in keep],
    )
    return out


def quarantined(df: DataFrame) -> DataFrame:
    """Gated events that cannot enter the enriched table, with the reason."""
    reason = F.concat_ws(",", *[F.when(F.col(n).isNull(), F.lit(n)) for n in S.ENRICHED_REQUIRED])
    return df.where(C.gate_ok() & ~C.enriched_ok()).withColumn("reason", F.concat(F.lit("null:"), reason))


def conform(df: DataFrame, schema) -> DataFrame:
    """Select ``schema``'s columns in order and type, failing the job on a NULL in a NOT NULL column."""
    cols = []
    for f in schema.fields:
        c = F.col(f.name).cast(f.dataType)
        if not f.nullable:
            c = F.when(c.isNull(), F.raise_error(F.lit(f"NULL in NOT NULL column {f.name}"))).otherwise(c)
        cols.append(c.alias(f.name))
    return df.select(*cols)


def contract_violations(df: DataFrame) -> DataFrame:
    """Adds ``violations``: the comma-joined fields, in schema order, that break the version 2 contract.

    A field is listed when it is NULL though required (all but previous_state), or when an
    enum field holds a symbol outside its domain (exact match; case and spaces matter).
    Valid rows get the empty string.
    """
    enums = {"facility_type": S.FACILITY_TYPES, "order_state": S.ORDER_STATES, "priority_tier": S.PRIORITY_TIERS}
    parts = []
    for name in S.V2_FIELDS:
        if name == "previous_state":
            continue
        bad = F.col(name).isNull()
        if name in enums:
            bad = bad | ~F.col(name).isin(*enums[name])
        parts.append(F.when(bad, F.lit(name)))
    return df.withColumn("violations", F.concat_ws(",", *parts))


def upgrade_v1(v1: DataFrame) -> DataFrame:
    """Version 1 events under the version 2 schema: the missing tier takes its default."""
    return v1.withColumn("priority_tier", F.lit(S.DEFAULT_TIER)).select(*S.ORDER_EVENT.fieldNames())


def upgrade_events(v1: DataFrame, v2: DataFrame) -> DataFrame:
    """Legacy and current events together under version 2, matched by name.

    Only version 1 rows get the default tier; a NULL tier on a version 2 row stays NULL.
    """
    return upgrade_v1(v1).unionByName(v2.select(*S.ORDER_EVENT.fieldNames()))


def split_outputs(df: DataFrame, high_value: float = C.HIGH_VALUE_THRESHOLD, now: _dt.datetime | None = None,
                  undecodable: Column | None = None) -> DataFrame:
    """Enriched and quarantined rows from one pass, told apart by ``output``.

    ``output`` is ``enriched_events`` for rows fit for the enriched table and ``quarantine``
    for gated rows missing region or customer (with ``reason``). Enriched rows are guarded
    against NULLs in NOT NULL columns; quarantined rows keep their NULLs and their tier.
    Rows with an ``undecodable`` reason, which come from topic records, go to ``quarantine`` with it.
    """
    undecodable = F.lit(None).cast("string") if undecodable is None else undecodable
    gated = df.where(C.gate_ok() | undecodable.isNotNull())
    ok = C.enriched_ok() & undecodable.isNull()
    reason = F.concat(F.lit("null:"), F.concat_ws(",", *[F.when(F.col(n).isNull(), F.lit(n))
                                                          for n in S.ENRICHED_REQUIRED]))
    cols = [F.when(ok, F.lit("enriched_events")).otherwise(F.lit("quarantine")).alias("output")]
    for f in S.ENRICHED_EVENT.fields:
        if f.name == "key":
            c = F.col("facility_id")
        elif f.name == "is_high_value":
            c = C.high_value(high_value)
        elif f.name == "is_terminal":
            c = C.is_terminal()
        elif f.name == "processing_time":
            c = processing_time(now)
        else:
            c = F.col(f.name)
        if not f.nullable:
            c = F.when(ok & c.isNull(), F.raise_error(F.lit(f"NULL in NOT NULL column {f.name}"))).otherwise(c)
        cols.append(c.cast(f.dataType).alias(f.name))
    cols += [F.col("priority_tier"), F.when(~ok, F.coalesce(undecodable, reason)).alias("reason")]
    return gated.select(*cols)
