"""Every job runs on a source folder whose event tables are empty."""

from __future__ import annotations

import inspect

import pytest

from fulfilment import schemas as S
from fulfilment.plans import core, event_history, landing, lifecycle, messages, models, orders, quality, reports
from fulfilment.sources.tables import read_table
from fulfilment.streaming import jobs as streaming


def _jobs():
    out = []
    for mod in (core, event_history, landing, lifecycle, messages, models, orders, quality, reports, streaming):
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if fn.__module__ == mod.__name__ and not name.startswith("_") and \
                    list(inspect.signature(fn).parameters) == ["spark", "source_dir"] and \
                    inspect.signature(fn).return_annotation == "DataFrame":
                out.append((f"{mod.__name__.rsplit('.', 1)[1]}.{name}", fn))
    return out


@pytest.fixture(scope="module")
def empty_source(spark, sf001, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("empty"))
    for name, schema in (("order_events", S.ORDER_EVENT), ("order_events_v1", S.ORDER_EVENT_V1), ("order_events_peak", S.ORDER_EVENT),
                         ("event_messages", S.EVENT_MESSAGE)):
        spark.createDataFrame([], schema).write.parquet(f"{root}/{name}.parquet")
    for name in ("facilities", "schema_registry"):
        read_table(spark, sf001, name).write.parquet(f"{root}/{name}.parquet")
    return root


@pytest.mark.parametrize("name,fn", _jobs(), ids=[n for n, _ in _jobs()])
def test_job_runs_on_empty_events(spark, empty_source, name, fn):
    df = fn(spark, empty_source)
    n = df.count()
    if name.endswith(("run_streaming_jobs", "warehouse_sink")):
        return
    assert n == 0
