"""The corpus operators applied to whole tables: each takes (spark, source folder) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fulfilment.llm import (
    decontamination,
    filter_audit,
    language_id,
    licenses,
    near_duplicates,
    packing,
    personal_data,
    quality_rules,
    secret_scan,
    token_counts,
    toxicity,
    url_filter,
)


def _read(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{table}.parquet")


def benchmark_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of every document repeats passages of ten words or more from the benchmark, and which items."""
    docs = _read(spark, source_dir, "documents").select("doc_id", "text")
    found = decontamination.match_passages(docs, _read(spark, source_dir, "benchmark")).drop("text")
    items = F.col("match")["items"]
    hit = decontamination.hit_words()
    return found.select(
        "doc_id", F.col("match")["n_words"].alias("n_words"), hit.alias("n_hit"),
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort(items), ","), 256).alias("items_sha256"), (hit > 0).alias("contaminated"))


def context_token_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Document and token totals for every context limit that equals some document's encoded length."""
    histogram = token_counts.length_histogram(_read(spark, source_dir, "documents")).checkpoint()  # read twice
    return token_counts.context_totals(histogram)


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The predicted language of every document; a quarter of the documents teaches nothing and stays held out."""
    docs = _read(spark, source_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(language_id.bucket("doc_id", 4) == 2, F.lit(False))
    counts = language_id.learn_pieces(docs.where(~held_out))
    return language_id.identify(docs.select("doc_id", held_out.alias("held_out"), "text"), counts).drop("text")


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where every piece of every document goes among training sequences of 1024 tokens."""
    pieces = packing.pack_sequences(_read(spark, source_dir, "documents"))
    return pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def quality_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts of every document, and whether base rules and the risk-controlled rules of its language keep it."""
    docs = _read(spark, source_dir, "documents").select("doc_id", "lang", "text")
    counted = quality_rules.count_features(docs).checkpoint()  # a few numbers a text, read twice
    base_failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    labels = _read(spark, source_dir, "labels").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    labelled = counted.where(~base_failed).join(labels, "doc_id").withColumn("good", F.col("quality") == 1)
    judged = quality_rules.judge(counted, quality_rules.choose_cutoffs(labelled, "lang"), "lang")
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", base_failed.alias("base_failed"),
        (~base_failed & (F.size("rejected_by") == 0)).alias("kept"), "rejected_by")


#: Rules on hosts and the start of paths; they hold for subdomains too.
URL_RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
             ("net", "/es/", "block"), ("net", "/fr/", "block")]


def url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether to keep every page by its url: the longest rule that fits, else whether its host is notorious."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_filter.judge_urls(_read(spark, source_dir, "pages"), rules)


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The near-duplicate group of every document: 85 % of their four-word shingles in common, directly or by others."""
    return near_duplicates.near_duplicates(_read(spark, source_dir, "documents"), n=4, percent=85)


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """The toxicity of every document; the labels of a fifth of the documents teach nothing and stay held out."""
    docs = _read(spark, source_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(language_id.bucket("doc_id", 5) == 0, F.lit(False))
    classifier = toxicity.learn_toxicity(docs, _read(spark, source_dir, "labels").where(~held_out))
    scored = toxicity.score_toxicity(docs.select("doc_id", held_out.alias("held_out"), "text"), classifier)
    return scored.drop("text").withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_licenses(spark: SparkSession, source_dir: str) -> DataFrame:
    """The licences that documents carry as a notice, or are."""
    return licenses.find_licenses(_read(spark, source_dir, "documents"))


def document_personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """The personal data in every document: counts and digest of the strict spans, and all spans."""
    docs = _read(spark, source_dir, "documents").select("doc_id", "text")
    found = personal_data.find_personal_data(docs, personal_data.learn_personal_data(docs))
    strict = F.filter("spans", lambda s: s["strict"])

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter(strict, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    counts = [count(kind) for kind in personal_data.KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(strict), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def _joined(spans: Column) -> Column:
    """kind:start:end of all spans, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """The secrets in every document: counts and digest of those in known notations, and all spans."""
    found = secret_scan.find_secrets(_read(spark, source_dir, "documents"))
    known = F.filter("spans", lambda s: s["kind"] != "random")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    counts = [count(kind) for kind in secret_scan.KINDS[:-1]]
    return found.select("doc_id", *counts, F.sha2(_joined(known), 256).alias("base_sha256"), _joined(F.col("spans")).alias("spans"))


def filter_interactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """What each of five filters removes in every language and order of the filters."""
    return filter_audit.audit(filter_audit.count_combinations(
        _read(spark, source_dir, "documents"), _read(spark, source_dir, "labels")))
