"""Results are instants and UTC dates whatever the session time zone."""

from __future__ import annotations

from pyspark.sql import functions as F

from fulfilment.plans import core, reports


def _rows(df):
    cols = [F.unix_millis(c).alias(c) if t == "timestamp" else F.col(c) for c, t in df.dtypes]
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_windows_and_days_ignore_the_session_time_zone(spark, sf001):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = [_rows(f(spark, sf001)) for f in (core.facility_metrics_event_time, reports.daily_facility_summary,
                                                 reports.top_breach_facilities)]
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        local = [_rows(f(spark, sf001)) for f in (core.facility_metrics_event_time, reports.daily_facility_summary,
                                                   reports.top_breach_facilities)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert utc == local
