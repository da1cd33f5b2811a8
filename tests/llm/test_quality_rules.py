"""Counts equal a plain count; cutoffs keep their promise on labels drawn at random."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from fulfilment.llm import quality_rules as R
from fulfilment.llm import queries
from pyspark.sql import functions as F


def plain_counts(text):
    text = text or ""
    words = re.findall("[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    twice = {w for w, n in Counter(windows).items() if n > 1}
    covered = {i + k for i, w in enumerate(windows) if w in twice for k in range(3)}
    lines = [x for x in text.split("\n") if re.search("[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))


ODD = [None, "", " \n\t", "a a a a", "a b c a b c", "x\ny\nx\n\n\n x", "one", "a b", "é# 　 %%\x0b|", "\na b c d\n" * 3,
       "w " * 30_000, "a b c x a b c a b c"]


def test_counts_equal_plain_counts(spark, odd):
    rng = random.Random(4)
    texts = ODD + [" ".join(rng.choice("abc") for _ in range(rng.randint(0, 14))) for _ in range(300)]
    texts += [r[0] for r in spark.read.parquet(f"{odd}/documents.parquet").select("text").collect()]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in R.count_features(docs).collect():
        assert plain_counts(texts[r["doc_id"]]) == (
            r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]), texts[r["doc_id"]]


def test_binomial_tail_is_exact(spark):
    cases = [(k, n, p) for n in (1, 30, 700, 5000) for p in (0.01, 0.05) for k in {0, int(n * p / 2), int(n * p * 0.9)} if k < n * p]
    for k, n, p in cases:
        exact = sum(math.exp(math.lgamma(n + 1) - math.lgamma(i + 1) - math.lgamma(n - i + 1)
                             + i * math.log(p) + (n - i) * math.log(1 - p)) for i in range(k + 1))
        got = spark.range(1).select(R.binomial_tail(F.lit(k).cast("long"), F.lit(n).cast("long"), p)).first()[0]
        assert math.isclose(got, exact, rel_tol=1e-8), (k, n, p)


def test_cutoffs_reject_few_good_texts(spark):
    rng = random.Random(1)
    rows = [(k, "s" if k % 3 else None, True, 100, 500, min(500, int(rng.expovariate(1 / 20))), 0, 10, 0, 20) for k in range(6000)]
    columns = "doc_id long, kind string, good boolean, n_words long, word_chars long, n_symbols long, n_repeat_words long, n_lines long, n_dup_lines long, n_capitals long"
    labelled = spark.createDataFrame(rows, columns)
    cutoffs = R.choose_cutoffs(labelled, "kind")
    judged = R.judge(labelled, cutoffs, "kind").groupBy("kind").agg(F.avg((F.size("rejected_by") > 0).cast("int")).alias("r")).collect()
    assert {r["kind"] for r in judged} == {"s", None} and all(0 < r["r"] < R.MAX_FALSE_REJECTION for r in judged)
    few = R.choose_cutoffs(labelled.limit(20), "kind")
    assert few.count() == 0 and R.judge(labelled, few, "kind").where("size(rejected_by) > 0").count() == 0


def test_query_on_odd_rows(spark, odd):
    rows = queries.quality_verdicts(spark, odd).collect()
    assert len(rows) == spark.read.parquet(f"{odd}/documents.parquet").count()
    for r in rows:
        assert r["base_failed"] == (r["n_words"] < 50 or 100 * r["n_repeat_words"] > 50 * r["n_words"])
        assert not (r["base_failed"] and r["kept"])
