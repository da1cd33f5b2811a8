"""Exact token totals for every context limit, from one histogram of encoded lengths.

Documents are counted by encoded length; sums from the longest length down then tell, for any
limit, how many documents fit, how many are longer and how many tokens remain after truncation.

A null or empty text has length 0. Repeated rows count each time. An empty table gives no rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fulfilment.llm.batches import in_slices
from fulfilment.llm.tokens import Encoder, read_tokenizer

#: Lengths are summed within ranges of this many, then across the ranges.
RANGE = 1024


def token_lengths(docs: DataFrame, tokenizer: str | None = None, text_col: str = "text") -> DataFrame:
    """The encoded length of every text, in no particular order."""
    import pyarrow as pa

    definition = read_tokenizer(tokenizer)

    def encode(batches):
        encoder = Encoder(definition)
        for batch in batches:
            lengths = [encoder.count(t) if t else 0 for t in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(lengths, pa.int64())], names=["length"])

    return docs.select(text_col).mapInArrow(in_slices(encode), T.StructType([T.StructField("length", T.LongType())]))


def length_histogram(docs: DataFrame, tokenizer: str | None = None, text_col: str = "text") -> DataFrame:
    """Documents by encoded length."""
    return token_lengths(docs, tokenizer, text_col).groupBy("length").agg(F.count("*").alias("documents"))


def context_totals(histogram: DataFrame) -> DataFrame:
    """For every length that occurs, taken as a context limit: what fits, what is cut and what remains.

    ``documents`` and ``tokens`` are those of exactly this length, ``documents_longer`` and
    ``tokens_longer`` those beyond it, ``truncated_tokens`` all tokens left when each text is cut
    to the limit, and ``share_fitting`` the limit's quantile: the share of documents it holds whole.
    """
    rows = histogram.withColumn("tokens", F.col("length") * F.col("documents")).withColumn(
        "range", F.floor(F.col("length") / RANGE))
    sums = [F.sum(c).alias(c) for c in ("documents", "tokens")]
    beyond = Window.orderBy(F.desc("range")).rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy()
    ranges = rows.groupBy("range").agg(*sums).select(
        "range", *[F.coalesce(F.sum(c).over(beyond), F.lit(0)).alias(f"{c}_beyond") for c in ("documents", "tokens")],
        *[F.sum(c).over(every).alias(f"{c}_all") for c in ("documents", "tokens")])
    longer = Window.partitionBy("range").orderBy(F.desc("length")).rowsBetween(Window.unboundedPreceding, -1)
    return rows.join(ranges, "range").select(
        "length", "documents", "tokens",
        *[(F.col(f"{c}_beyond") + F.coalesce(F.sum(c).over(longer), F.lit(0))).alias(f"{c}_longer")
          for c in ("documents", "tokens")], "documents_all", "tokens_all").select(
        "length", "documents", "tokens", "documents_longer", "tokens_longer",
        (F.col("tokens_all") - F.col("tokens_longer") + F.col("length") * F.col("documents_longer")).alias(
            "truncated_tokens"),
        (1 - F.col("documents_longer") / F.col("documents_all")).alias("share_fitting"))


def totals_at(histogram: DataFrame, limits: list[int]) -> DataFrame:
    """The totals for any given context limits, whether or not a text has that length."""
    spark = histogram.sparkSession
    asked = spark.createDataFrame([(int(n),) for n in limits], "length long").withColumn("documents", F.lit(0).cast("long"))
    both = histogram.unionByName(asked).groupBy("length").agg(F.sum("documents").alias("documents"))
    return context_totals(both).where(F.col("length").isin([int(n) for n in limits]))
