"""Quality rules whose cutoffs keep the share of wrongly rejected texts under a guaranteed limit.

A rule rejects texts of which a measure exceeds its cutoff. Labelled good texts show how many a
cutoff would wrongly reject; an exact binomial test tells whether, at the chosen confidence, the
true share is below the limit. Each stratum takes the strictest cutoff that passes, with the
confidence split over all the tests it makes, so that the guarantee holds for all of them together.

Words are runs of anything but ASCII white space. A null or empty text has no words and all counts
are 0. A stratum without enough labelled texts to prove any cutoff rejects nothing by these rules.
Repeated rows count each time; a null id has no label.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = "[#*$%&|<>]"

#: The share of good texts that the rules together may reject, and how sure that must be.
MAX_FALSE_REJECTION = 0.05
CONFIDENCE = 0.95
#: The cutoffs of up to so many strata (about 200 bytes each) are broadcast.
BROADCAST_STRATA = 100_000
#: Cutoffs tried per rule: a measure is a share from 0 to 1, tried in steps of this size.
STEPS = 50

COUNTS = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_capitals", "n_repeat_words")
#: What the rules measure, as shares computed from the counts.
MEASURES = {
    "symbol_share": "n_symbols / greatest(word_chars, 1)",
    "repeat_share": "n_repeat_words / greatest(n_words, 1)",
    "duplicate_line_share": "n_dup_lines / greatest(n_lines, 1)",
    "capital_share": "n_capitals / greatest(word_chars, 1)",
}


def _may_repeat(hashes: Column) -> Column:
    """Whether the hashes of the text's windows of three words hold an equal pair; without one nothing repeats."""
    pairs = F.zip_with(hashes, F.slice(hashes, 2, 1 << 30), lambda a, b: a.bitwiseXOR(F.shiftleft(b, 1)))
    windows = F.array_compact(F.zip_with(pairs, F.slice(hashes, 3, 1 << 30), lambda a, b: a.bitwiseXOR(F.shiftleft(b, 2))))
    return F.size(F.array_distinct(windows)) < F.size(hashes) - 2


def _windows(words: Column) -> Column:
    """The text's windows of three words with their places, equal ones side by side."""
    pairs = F.zip_with(words, F.slice(words, 2, 1 << 30), lambda a, b: F.concat(a, F.lit(" "), b))
    windows = F.zip_with(pairs, F.slice(words, 3, 1 << 30), lambda a, b: F.concat(a, F.lit(" "), b))
    # The hash comes first so that sorting seldom compares the strings.
    return F.sort_array(F.transform(windows, lambda w, i: F.struct(F.xxhash64(w).alias("h"), w.alias("w"), i.alias("i"))))


def _covered(windows: Column) -> Column:
    """How many words lie in a window that is found twice or more."""
    twins = F.zip_with(windows, F.slice(windows, 2, 1 << 30),
                       lambda a, b: F.when(a["w"] == b["w"], F.array(a["i"], b["i"])))
    starts = F.sort_array(F.array_distinct(F.flatten(F.array_compact(twins))))
    return F.aggregate(
        starts, F.struct(F.lit(0).cast("long").alias("n"), F.lit(-3).alias("last")),
        lambda acc, i: F.struct((acc["n"] + F.least(F.lit(3), i - acc["last"])).alias("n"), i.alias("last")),
        lambda acc: acc["n"])


def count_features(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with the text replaced by its counts: words, their characters, symbols, capitals and repeats.

    Columns of ``docs`` that are named like a count are replaced.
    """
    others = [c for c in docs.columns if c not in (text_col, *COUNTS)]
    text = F.coalesce(F.col(text_col), F.lit(""))
    split = docs.select(*others, text.alias("_text"), F.array_remove(F.split(text, SPACE), "").alias("_words"),
                        F.filter(F.split(text, "\n"), lambda x: x.rlike("[^\\x20\\x09-\\x0D]")).alias("_lines"))
    counted = split.withColumn("_hashes", F.transform("_words", lambda w: F.xxhash64(w))).select(
        *others, F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        F.regexp_count("_text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        F.size("_lines").cast("long").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.regexp_count("_text", F.lit("\\p{Lu}")).cast("long").alias("n_capitals"),
        F.when(_may_repeat(F.col("_hashes")), _windows(F.col("_words"))).alias("_windows"))
    return counted.withColumn(
        "n_repeat_words", F.coalesce(_covered(F.col("_windows")), F.lit(0).cast("long"))).drop("_windows")


def _step(share: str) -> Column:
    """The first step of cutoffs that a measure doesn't exceed."""
    return F.ceil(F.expr(share) * STEPS)


def _log_factorial(n: Column) -> Column:
    """ln n!, by Stirling's series beyond 20, where its error is under 1e-12."""
    x = F.greatest(n, F.lit(1)).cast("double")
    series = (x * F.log(x) - x + 0.5 * F.log(2 * 3.141592653589793 * x) + 1 / (12 * x) - 1 / (360 * x * x * x)
              + 1 / (1260 * F.pow(x, 5)))
    return F.when(n <= 20, F.log(F.factorial(F.least(n, F.lit(20)).cast("int")).cast("double"))).otherwise(series)


def binomial_tail(rejected: Column, good: Column, share: float) -> Column:
    """The chance of at most ``rejected`` among ``good`` if each were rejected with probability ``share``.

    Terms are summed from the largest down, over a width beyond which they add less than 1e-15.
    """
    k = rejected.cast("long")
    top = F.exp(_log_factorial(good) - _log_factorial(k) - _log_factorial(good - k)
                + k * F.log(F.lit(share)) + (good - k) * F.log(F.lit(1 - share)))
    width = F.least(k, F.ceil(40 * F.sqrt(good * share * (1 - share))) + 40)
    steps = F.when(width > 0, F.sequence(F.lit(0).cast("long"), width - 1)).otherwise(F.array().cast("array<bigint>"))
    odds = (1 - share) / share
    summed = F.aggregate(
        steps, F.struct(top.alias("term"), top.alias("sum")),
        lambda acc, i: F.struct((acc["term"] * (k - i) / (good - k + i + 1) * odds).alias("term"),
                                (acc["sum"] + acc["term"] * (k - i) / (good - k + i + 1) * odds).alias("sum")),
        lambda acc: acc["sum"])
    return F.when(k >= good * share, F.lit(1.0)).otherwise(F.least(summed, F.lit(1.0)))  # above the mean no cutoff passes


def choose_cutoffs(labelled: DataFrame, stratum: str, good_col: str = "good", max_false_rejection: float = MAX_FALSE_REJECTION,
                   confidence: float = CONFIDENCE) -> DataFrame:
    """The strictest proven cutoff of every stratum and measure.

    ``labelled`` has the counts, the stratum and whether the text is good. The limit is shared
    equally between the measures; the remaining doubt between all tests of the stratum.
    """
    step = [F.struct(F.lit(name).alias("measure"), F.least(_step(share), F.lit(STEPS)).cast("int").alias("step"))
            for name, share in MEASURES.items()]
    counts = labelled.where(good_col).select(F.col(stratum).alias("stratum"), F.inline(F.array(*step))).groupBy(
        "stratum", "measure", "step").agg(F.count("*").alias("n"))
    # A text at step s is rejected by every cutoff below s.
    tried = counts.groupBy("stratum", "measure").agg(
        F.sum("n").alias("good"), F.collect_list(F.struct("step", "n")).alias("steps")).select(
        "*", F.explode(F.sequence(F.lit(0), F.lit(STEPS - 1))).alias("cutoff"))
    tried = tried.withColumn("rejected", F.aggregate(
        "steps", F.lit(0).cast("long"), lambda n, s: n + F.when(s["step"] > F.col("cutoff"), s["n"]).otherwise(0)))
    doubt = (1 - confidence) / (len(MEASURES) * STEPS)
    proven = binomial_tail(F.col("rejected"), F.col("good"), max_false_rejection / len(MEASURES)) <= doubt
    return tried.where(proven).groupBy("stratum", "measure").agg((F.min("cutoff") / STEPS).alias("cutoff"))


def judge(counted: DataFrame, cutoffs: DataFrame, stratum: str) -> DataFrame:
    """``counted`` with the names of the rules that reject each text in ``rejected_by``."""
    by_stratum = cutoffs.groupBy(F.col("stratum").alias("_stratum")).agg(
        F.map_from_entries(F.collect_list(F.struct("measure", "cutoff"))).alias("_cutoffs"))
    by_stratum = by_stratum.checkpoint()
    if by_stratum.count() <= BROADCAST_STRATA:  # else the texts of a large stratum would meet in one task
        by_stratum = F.broadcast(by_stratum)
    joined = counted.join(by_stratum, F.col(stratum).eqNullSafe(F.col("_stratum")), "left")
    broken = [F.when(_step(share) > F.round(F.col("_cutoffs")[name] * STEPS), F.lit(name))
              for name, share in MEASURES.items()]
    return joined.withColumn("rejected_by", F.array_compact(F.array(*broken))).drop("_stratum", "_cutoffs")
