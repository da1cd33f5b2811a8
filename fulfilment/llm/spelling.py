"""Groups spelling variants: words that differ by one character, and the common word each rare one stands for.

Every word is cut into grams of variable length. A dictionary holds the grams that many words share;
a gram grows until it is not in the dictionary, so that few words share it, or until it has
``LONGEST`` characters. One inserted, deleted or replaced character affects only the grams that cover
its place. If at most ``k`` grams of a word cover one place, its near words share one of its ``k + 1``
rarest grams, so no other list needs to be merged. The grams between an unaffected gram and the end of
the word on its side are unaffected too, so words are listed by all of that side. Words found in one
list are compared exactly.

Words are runs of letters, in lower case for A-Z only. Texts that are null, empty or without letters
have none. Repeated rows count each time.
"""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LETTERS = "a-zÀ-ÿ"
#: The lengths of grams, in characters.
SHORTEST, LONGEST = 2, 5
#: The most grams that the dictionary may hold; every task gets all of them.
DICTIONARY = 1 << 17
#: Distinct words or grams that a task counts before it passes the counts on.
HELD = 300_000
#: Mark the two ends of a word, so that grams tell them apart.
START, END = "\x02", "\x03"


def _count_in_tasks(rows: DataFrame, found, name: str) -> DataFrame:
    """How often ``found`` yields each string over all rows; every task adds up before it shuffles."""
    import pyarrow as pa

    def count(batches):
        counts: Counter = Counter()

        def rows_of():
            return pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())],
                                              names=[name, "n"])

        for batch in batches:
            for value in batch.column(0):
                counts.update(found(value.as_py() or ""))
                if len(counts) > HELD:
                    yield rows_of()
                    counts.clear()
        yield rows_of()

    return rows.mapInArrow(count, f"{name} string, n long").groupBy(name).agg(F.sum("n").alias("n"))


def count_words(docs: DataFrame, text_col: str = "text", shortest: int = 7) -> DataFrame:
    """``word`` and ``n``, how often it occurs, for words of at least ``shortest`` characters."""
    import re

    words = re.compile(f"[{LETTERS}]{{{shortest},}}")

    def found(text: str) -> list[str]:
        return words.findall(text.encode("utf-8", "replace").lower().decode())  # bytes.lower changes A-Z only

    return _count_in_tasks(docs.select(text_col), found, "word")


def frequent_grams(words: DataFrame, most: int = DICTIONARY) -> dict[str, int]:
    """The grams that more than one in ``most`` of all grams is, with their counts; at most ``most`` grams."""
    def found(word: str) -> list[str]:
        word = START + word + END
        return [word[i:i + size] for size in range(SHORTEST, LONGEST + 1) for i in range(len(word) - size + 1)]

    counts = _count_in_tasks(words.select("word"), found, "gram").checkpoint()
    total = counts.agg(F.sum("n")).first()[0] or 0
    return {r["gram"]: r["n"] for r in counts.where(F.col("n") > max(total // most, 1)).collect()}


def decompose(word: str, frequent: dict[str, int]) -> list[tuple[int, str]]:
    """The grams of a word that has its end marks, with their places: one from every character on."""
    grams = []
    for i in range(len(word) - SHORTEST + 1):
        end = i + SHORTEST
        while end < len(word) and end - i < LONGEST and word[i:end] in frequent:
            end += 1
        grams.append((i, word[i:end]))
    return grams


def affected(grams: list[tuple[int, str]]) -> int:
    """The most grams that one changed character can affect: those that cover one place."""
    cover = Counter(at for i, gram in grams for at in range(i, i + len(gram)))
    return max(cover.values())


def sides(word: str, frequent: dict[str, int]) -> set[str]:
    """What a word is listed under: the parts that reach from its rarest grams to either end."""
    word = START + word + END
    grams = decompose(word, frequent)
    rarest = sorted(grams, key=lambda g: (frequent.get(g[1], 0), g[1], g[0]))[:affected(grams) + 1]
    return {word[:i + len(gram)] for i, gram in rarest} | {word[i:] for i, _ in rarest}


def near_words(words: DataFrame) -> DataFrame:
    """The pairs of ``words`` (columns ``word`` and ``n``) that differ by one character, each once in both orders.

    Words must have at least ``LONGEST`` characters: shorter ones may have no unaffected gram.
    """
    import pyarrow as pa

    frequent = words.sparkSession.sparkContext.broadcast(frequent_grams(words))  # DICTIONARY grams at most

    def listed(batches):
        from xxhash import xxh3_64_intdigest

        for batch in batches:
            keys, at = [], []
            for row, word in enumerate(batch.column(0)):
                found = sides(word.as_py(), frequent.value)
                keys += [xxh3_64_intdigest(side) - (1 << 63) for side in found]
                at += [row] * len(found)
            rows = batch.take(pa.array(at, pa.int64()))
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), *rows.columns], names=["side", "word", "n"])

    lists = words.select("word", "n").mapInArrow(listed, "side long, word string, n long")
    a, b = lists.alias("a"), lists.alias("b")
    near = a.join(b, F.col("a.side") == F.col("b.side")).where(
        (F.col("a.word") < F.col("b.word")) & (F.abs(F.length("a.word") - F.length("b.word")) <= 1)
        & (F.levenshtein("a.word", "b.word", 1) == 1))
    pairs = near.select(F.col("a.word").alias("word"), F.col("a.n").alias("n"), F.col("b.word").alias("near"),
                        F.col("b.n").alias("near_n")).distinct().checkpoint()
    return pairs.unionByName(pairs.select(F.col("near").alias("word"), F.col("near_n").alias("n"),
                                          F.col("word").alias("near"), F.col("n").alias("near_n")))


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and the last form that it leads to, its ``root``. Every step at least doubles how far forms are followed."""
    roots = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        on = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        ahead = roots.join(on, "root", "left").select("word", F.coalesce("further", "root").alias("root"), "further").checkpoint()
        if ahead.where("further is not null").isEmpty():
            return ahead.drop("further")
        roots = ahead.drop("further")


def spelling_variants(words: DataFrame, times: int = 10) -> DataFrame:
    """Every word of ``words`` (columns ``word`` and ``n``) with its number of near words, form and root.

    A word's form is the most frequent word near it (of equally frequent ones the first in code point
    order), if that occurs at least ``times`` as often. Its root is the last word that forms lead to from
    it, or the word itself. A word without near words has ``n_near`` 0 and no form.
    """
    words = words.select("word", "n").checkpoint()
    best = F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("word")))
    around = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), F.first("n").alias("n"), best.alias("best"))
    fits = -F.col("best.less") >= times * F.col("n")
    around = around.select("word", "n_near", F.when(fits, F.col("best.word")).alias("form"),
                           F.when(fits, -F.col("best.less")).alias("form_n")).checkpoint()
    roots = _roots(around.where("form is not null"))
    return words.join(around.join(roots, "word", "left"), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n",
        F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"), "form_n")
