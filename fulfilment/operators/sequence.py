"""Previous and next event of each row within its order, without gathering an order in one task.

A window partitioned by order id puts every event of an order into one task, so an
order id that carries a large share of all rows (a junk or default id) would make one
task process that share alone. Here the rows of an order are cut into slices along the
sequence key, which land in different tasks. The neighbours are found inside each slice
by a window over (order id, slice); only the first and last row of every slice are then
brought together by order id, to take their missing neighbour from the adjacent slice.

Rows that come with a slice of their own, such as a span of event time, are sliced by it.
Others are range-partitioned on (order id, sequence key) and checkpointed once, so a lost
executor or a second read cannot re-slice them differently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_neighbours(events: DataFrame, key: str, seq: str, prev: dict[str, str], next_: dict[str, str],
                    slices: int | None = None, slice_column: str | None = None) -> DataFrame:
    """Add, per row, columns of the previous (``prev``: source -> new name) and next (``next_``)
    row of the same ``key`` in ``seq`` order; NULL where there is none.

    ``slice_column`` must never fall as ``seq`` rises; it is left out of the result."""
    if slice_column:
        sliced = events.withColumnRenamed(slice_column, "_slice")
    else:
        # Range bounds come from a sample whose rows depend on shuffle fetch order, so the slice
        # ids are written once (a reliable checkpoint) and both uses below read the same slices.
        n = slices or int(events.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        sliced = events.repartitionByRange(n, F.col(key), F.col(seq)).withColumn(
            "_slice", F.spark_partition_id()).checkpoint()
    w = Window.partitionBy(key, "_slice").orderBy(seq)
    local = sliced.select(
        "*", *[F.lag(src).over(w).alias(name) for src, name in prev.items()],
        *[F.lead(src).over(w).alias(name) for src, name in next_.items()],
        F.lag(F.lit(1)).over(w).isNull().alias("_first"), F.lead(F.lit(1)).over(w).isNull().alias("_last"))
    cols = [c for c in local.columns if c not in ("_slice", "_first", "_last")]
    # A slice has at most two such rows, the first before the last.
    across = Window.partitionBy(key).orderBy("_slice", "_last")
    found = {name: F.when(F.col("_first"), F.lag(src).over(across)).otherwise(F.col(name)) for src, name in prev.items()}
    found |= {name: F.when(F.col("_last"), F.lead(src).over(across)).otherwise(F.col(name)) for src, name in next_.items()}
    edges = local.where(F.col("_first") | F.col("_last")).select(*[found.get(c, F.col(c)).alias(c) for c in cols])
    inner = local.where(~(F.col("_first") | F.col("_last"))).select(*cols)
    return inner.unionByName(edges)
