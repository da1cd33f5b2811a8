"""Turns a table of documents into packed training sequences.

Every stage takes (spark, docs, source folder) and works on all rows that the stage before kept;
all but the last return the columns of ``documents``. ``run`` writes each stage's rows as Parquet
below the shared checkpoint folder, so that a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fulfilment.llm import decontamination, language_id, near_duplicates, packing, personal_data
from fulfilment.session import new_run_dir

#: A text stays if its likeliest language has at least this probability.
MIN_LANGUAGE_SCORE = 0.5


def _measured(docs: DataFrame) -> DataFrame:
    """``docs`` with the length of the texts as they are now."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def keep_known_languages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drops texts without a letter, and those that are in no language for certain."""
    found = language_id.identify(docs, language_id.learn_pieces(docs), lang="_lang", score="_score")
    return found.where((F.col("_lang") != language_id.UNDETERMINED) & (F.col("_score") >= MIN_LANGUAGE_SCORE)).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keeps one text of every group that shares 80 % of its five-word shingles."""
    return near_duplicates.keep_one_each(docs, n=5, percent=80)


def remove_benchmark(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Cuts benchmark passages out of the texts, and drops texts that are mostly that."""
    return _measured(decontamination.remove_passages(docs, spark.read.parquet(f"{source_dir}/benchmark.parquet")))


def redact_personal_data(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Replaces addresses, card and phone numbers by their kind."""
    return _measured(personal_data.redact(docs, personal_data.learn_personal_data(docs)))


def pack(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The token ids of all texts, and their places in sequences of 1024."""
    return packing.pack_sequences(docs)


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", drop_near_duplicates),
    ("benchmark", remove_benchmark),
    ("personal data", redact_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Applies all stages to the ``documents`` of the source folder."""
    folder = new_run_dir(spark, "corpus_pipeline")
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, source_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
