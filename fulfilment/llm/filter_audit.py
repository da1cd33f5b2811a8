"""Shows how the filters of a corpus interact: what each removes, alone and after others, in every order.

Every document gets one bit for each filter that it fails. Four filters look at its own text. The fifth
fails copies: a left-semi join on the text's hash, the text itself and a smaller id finds every document
that repeats an earlier one. The ids found are put together with the others' failures and the labels, and
added up by id in one shuffle of small rows. What remains is the number of documents for each part and
combination of bits (32 at most), from which the counts of all orders and steps follow.

Words are runs of anything but ASCII white space, compared as they are written. A null text is empty.
Rows with the same id are one document, which fails what any of them fails. A row without an id is a
document of its own and no copy. Labels without a document are ignored; so are null ones.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The filters in the order of their bits. What a document must not be: short, repetitive, loud, full of symbols, a copy.
FILTERS = "ABCDE"
SHORT, REPETITIVE, LOUD, SYMBOLS, COPY = (1 << i for i in range(5))
MIN_WORDS = 200
MIN_DISTINCT_PERCENT = 50
MAX_CAPITALS_PERCENT = 3
#: Up to so many repeated texts, their hashes (about 60 bytes each) are broadcast.
BROADCAST_HASHES = 1_000_000


def failures(text: str | None) -> int:
    """The bits of the filters that look at the text alone."""
    import re

    raw = (text or "").encode("utf-8", "replace")
    words = raw.split()  # at ASCII white space
    capitals = len(raw) - len(raw.translate(None, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"))
    return ((len(words) < MIN_WORDS) * SHORT + (100 * len(set(words)) < MIN_DISTINCT_PERCENT * len(words)) * REPETITIVE
            + (100 * capitals > MAX_CAPITALS_PERCENT * len(text or "")) * LOUD + bool(re.search(rb"[#$%&*|]", raw)) * SYMBOLS)


def copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The ids of documents whose whole text equals that of a document with a smaller id.

    Only hashes that occur more than once take part, each with its first document; so a text with very
    many copies is looked up once for each copy, and compared with one text.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("id"), text.alias("text"), F.unhex(F.sha2(text, 256)).alias("hash"))
    first = rows.groupBy("hash").agg(F.min("id").alias("id"), F.max("id").alias("last")).where("id < last").drop("last").checkpoint()
    if first.count() <= BROADCAST_HASHES:  # spares shuffling the texts that occur once
        first = F.broadcast(first)
    earlier = rows.join(first, ["hash", "id"], "left_semi").dropDuplicates(["hash"]).alias("earlier")
    later = rows.join(first.withColumnRenamed("id", "first"), "hash").where("id > first").drop("first").alias("later")
    return later.join(earlier, (F.col("later.hash") == F.col("earlier.hash")) & (F.col("later.text") == F.col("earlier.text"))
                      & (F.col("earlier.id") < F.col("later.id")), "left_semi").select(F.col("id").alias(id_col))


def count_combinations(docs: DataFrame, labels: DataFrame, part_col: str = "lang", id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """Documents (``n``), good and toxic ones for each part and combination of failed filters (``bits``)."""
    import pyarrow as pa

    def judge(batches):
        for batch in batches:
            bits = pa.array([failures(text.as_py()) for text in batch.column(3)], pa.int32())
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], bits], names=["id", "alone", "part", "bits"])

    # Nothing tells rows without an id apart, so they are numbered.
    alone = F.when(F.col(id_col).isNull(), F.monotonically_increasing_id())
    rows = docs.select(F.col(id_col).alias("id"), alone.alias("alone"), F.coalesce(part_col, F.lit("")).alias("part"), F.col(text_col).alias("text"))
    own = rows.mapInArrow(judge, f"id {docs.schema[id_col].dataType.simpleString()}, alone long, part string, bits int")
    found = own.unionByName(copies(docs, id_col, text_col).select(F.col(id_col).alias("id"), F.lit(COPY).alias("bits")), True).unionByName(
        labels.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").alias("id"), "quality", "toxic"), True)
    documents = found.groupBy("id", "alone").agg(
        F.min("part").alias("part"), F.bit_or("bits").alias("bits"), F.max(F.col("quality") == 1).alias("good"),
        F.max(F.col("toxic") == 1).alias("toxic")).where("part is not null")
    return documents.groupBy("part", "bits").agg(F.count("*").alias("n"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic"))


def audit(combinations: DataFrame) -> DataFrame:
    """One row per part, order of the filters and step: what the filter at this step does there.

    ``shapley`` adds up what the filter removes over all orders. A document that fails ``k`` filters is
    removed by each of them in one of ``k`` orders.
    """
    orders = list(permutations(range(len(FILTERS))))
    steps = ", ".join(f"('{''.join(FILTERS[i] for i in order)}', {at + 1}, {1 << order[at]}, {sum(1 << i for i in order[:at])})"
                      for order in orders for at in range(len(order)))
    rows = combinations.select("*", F.inline(F.expr(f"array({steps})")).alias("filter_order", "step", "bit", "before"))
    fails, earlier = F.col("bits").bitwiseAND(F.col("bit")) != 0, F.col("bits").bitwiseAND(F.col("before")) != 0

    def total(condition, of="n"):
        return F.sum(F.when(condition, F.col(of)).otherwise(0))

    return rows.groupBy("part", "filter_order", "step").agg(
        total(~fails & ~earlier).alias("kept"), total(fails & ~earlier).alias("removed"), total(fails & earlier).alias("redundant"),
        total(F.col("bits") == F.col("bit")).alias("unique_fails"), total(fails & ~earlier, "good").alias("good_lost"),
        total(fails & ~earlier, "toxic").alias("toxic_lost"),
        F.sum(F.when(fails, F.col("n") * len(orders) / F.bit_count("bits")).otherwise(0)).cast("long").alias("shapley"))
