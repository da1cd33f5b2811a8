"""Neighbour lookup must be exact even when one order is split over many slices."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import functions as F

from fulfilment.operators.sequence import with_neighbours


def test_hot_order_split_over_slices_matches_pandas(spark):
    # Made-up rows: one order with 5000 events and fifty small orders.
    rows = [("HOT", i * 7 % 5003, f"s{i % 5}") for i in range(5000)]
    rows += [(f"O{j}", t, f"s{t}") for j in range(50) for t in range(j % 4 + 1)]
    df = spark.createDataFrame(rows, "order_id string, ts long, state string")
    got = with_neighbours(df, "order_id", "ts", {"state": "prev_state"}, {"ts": "next_ts"}, slices=16).toPandas()
    pdf = pd.DataFrame(rows, columns=["order_id", "ts", "state"]).sort_values(["order_id", "ts"])
    pdf["prev_state"] = pdf.groupby("order_id")["state"].shift(1)
    pdf["next_ts"] = pdf.groupby("order_id")["ts"].shift(-1)
    key = ["order_id", "ts"]
    merged = pdf.merge(got, on=key, suffixes=("", "_got"))
    assert len(merged) == len(pdf) == len(got)
    assert (merged["prev_state"].fillna("-") == merged["prev_state_got"].fillna("-")).all()
    assert (merged["next_ts"].fillna(-1).astype("int64") == merged["next_ts_got"].fillna(-1).astype("int64")).all()


def test_hot_order_is_cut_into_several_slices(spark):
    df = spark.createDataFrame([("HOT", i) for i in range(4000)], "order_id string, ts long")
    slices = df.repartitionByRange(8, F.col("order_id"), F.col("ts")).select(F.spark_partition_id().alias("p"))
    assert slices.distinct().count() > 4
