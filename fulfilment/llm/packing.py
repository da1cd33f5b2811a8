"""Packs token sequences of a fixed size with as little slack as possible.

Texts longer than a sequence are cut into full ones, the remainder first. The rest is a bin
packing over the counts of pieces by length, so its work does not depend on how many pieces
there are: for one bin at a time, subset sums over the lengths still available (bitsets) give
the fullest combination that holds the longest of them; it is used as often as its lengths
last. Every piece then takes its place by its number among the pieces of its length.

A null or empty text is its end token alone. Repeated rows are packed each time, and the ids of
documents need not be unique. An empty table gives no rows.
"""

from __future__ import annotations

from collections import Counter

from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fulfilment.llm.batches import in_slices
from fulfilment.llm.tokens import Encoder, read_tokenizer
from fulfilment.session import new_run_dir

#: The tasks' piece counts are broadcast up to this many rows (about 30 MB), else joined by a shuffle.
BROADCAST_COUNTS = 1_000_000


def cut_pieces(docs: DataFrame, size: int, end_id: int, tokenizer: str | None, id_col: str, text_col: str) -> DataFrame:
    """The pieces of every text with their ids (little-endian, 4 bytes each), numbered by length within each task."""
    import pyarrow as pa

    definition = read_tokenizer(tokenizer)
    schema = T.StructType([
        T.StructField(id_col, docs.schema[id_col].dataType), T.StructField("piece", T.IntegerType()),
        T.StructField("start", T.LongType()), T.StructField("length", T.LongType()),
        T.StructField("ids", T.BinaryType()), T.StructField("task", T.IntegerType()), T.StructField("nth", T.LongType())])

    def cut(batches):
        import numpy as np

        encoder, seen, task = Encoder(definition), Counter(), TaskContext.get().partitionId()
        for batch in batches:
            at, piece, start, length, ids, nth = [], [], [], [], [], []
            for k, text in enumerate(batch.column(1).to_pylist()):
                tokens = np.append(encoder.encode(text or ""), np.uint32(end_id)).astype("<u4")
                first = len(tokens) % size or size
                for p, end in enumerate(range(first, len(tokens) + 1, size)):
                    begin = max(0, end - size)
                    at.append(k)
                    piece.append(p)
                    start.append(begin)
                    length.append(end - begin)
                    ids.append(tokens[begin:end].tobytes())
                    nth.append(seen[end - begin])
                    seen[end - begin] += 1
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(at, pa.int64())), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                 pa.array(length, pa.int64()), pa.array(ids, pa.binary()), pa.array([task] * len(at), pa.int32()),
                 pa.array(nth, pa.int64())], names=[f.name for f in schema])

    return docs.select(id_col, text_col).mapInArrow(in_slices(cut), schema)


def fullest(counts: dict[int, int], size: int) -> dict[int, int]:
    """The lengths, longest included, that fill a bin of ``size`` best, with how often each is taken."""
    longest = max(counts)
    room = size - longest
    sums, steps, mask = 1, [], (1 << (room + 1)) - 1
    for length in sorted(counts, reverse=True):
        left = counts[length] - (length == longest)
        if length > room or not left:
            continue
        steps.append((length, sums))
        for _ in range(min(left, room // length)):
            more = (sums | sums << length) & mask
            if more == sums:
                break
            sums = more
        if sums >> room:
            break
    total, taken = sums.bit_length() - 1, {longest: 1}
    for length, before in reversed(steps):
        while not before >> total & 1:
            total -= length
            taken[length] = taken.get(length, 0) + 1
    return taken


def plan_bins(counts: dict[int, int], size: int) -> list[tuple[int, dict[int, int]]]:
    """Combinations of lengths with the number of bins that each fills, using up all counts."""
    counts, plan = dict(counts), []
    while counts:
        taken = fullest(counts, size)
        times = min(counts[length] // n for length, n in taken.items())
        plan.append((times, taken))
        for length, n in taken.items():
            counts[length] -= times * n
            if not counts[length]:
                del counts[length]
    return plan


def places(plan: list[tuple[int, dict[int, int]]]) -> list[tuple[int, int, int, int, int, int]]:
    """Rows (length, from, to, first sequence, pieces a sequence, offset): where the pieces so numbered go."""
    out, used, sequence = [], Counter(), 0
    for times, taken in plan:
        offset = 0
        for length, n in sorted(taken.items(), reverse=True):
            out.append((length, used[length], used[length] + times * n, sequence, n, offset))
            used[length] += times * n
            offset += length * n
        sequence += times
    return out


def pack_sequences(docs: DataFrame, size: int = 1024, end_id: int = 2, tokenizer: str | None = None,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece: its document, place in it, ids, and its sequence and offset there.

    The sequences' numbers are gapless from 0, and so are the offsets within each.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "packing")
    cut_pieces(docs, size, end_id, tokenizer, id_col, text_col).write.parquet(folder)
    pieces = spark.read.parquet(folder)
    by_task = pieces.groupBy("task", "length").agg(F.count("*").alias("n"))
    counts = {r["length"]: r["n"] for r in by_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = by_task.select("task", "length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    if by_task.count() <= BROADCAST_COUNTS:
        before = F.broadcast(before)
    where = spark.createDataFrame(places(plan_bins(counts, size)),
                                  "length long, first long, end long, sequence long, each long, offset long")
    rank = F.col("before") + F.col("nth")
    numbered = pieces.join(before, ["task", "length"]).withColumn("rank", rank)
    placed = numbered.join(F.broadcast(where), "length").where(  # at most a few thousand rows, whatever the input
        (F.col("rank") >= F.col("first")) & (F.col("rank") < F.col("end")))
    within = F.col("rank") - F.col("first")
    return placed.select(
        id_col, "piece", "start", "length", "ids",
        (F.col("sequence") + F.floor(within / F.col("each"))).cast("long").alias("sequence_id"),
        (F.col("offset") + within % F.col("each") * F.col("length")).cast("long").alias("offset"))
