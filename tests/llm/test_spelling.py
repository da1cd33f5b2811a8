"""Spelling variants against a search through all pairs of words (the words are made up)."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from fulfilment.llm import spelling


def one_edit_apart(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def expected(counts: dict[str, int], times: int = 10) -> dict[str, tuple]:
    form, near_count = {}, {}
    for word, n in counts.items():
        near = [x for x in counts if one_edit_apart(word, x)]
        near_count[word] = len(near)
        best = min(near, key=lambda x: (-counts[x], x), default=None)
        form[word] = best if best is not None and counts[best] >= times * n else None
    out = {}
    for word in counts:
        root = word
        while form[root]:
            root = form[root]
        out[word] = (form[word], root, counts[word], near_count[word], counts.get(form[word]))
    return out


def found(words) -> dict[str, tuple]:
    return {r["word"]: (r["form"], r["root"], r["n"], r["n_near"], r["form_n"]) for r in spelling.spelling_variants(words).collect()}


def test_finds_all_near_words_forms_and_roots(spark):
    random.seed(5)
    counts = {}
    for _ in range(60):  # families of words that are a few edits apart; few letters, so that grams are frequent
        word = "".join(random.choices("abé", k=random.randint(7, 12)))
        n = 20_000
        for _ in range(12):
            counts.setdefault(word, n)
            i = random.randrange(len(word))
            word = random.choice([word[:i] + word[i + 1:], word[:i] + random.choice("abé") + word[i:], word[:i] + "b" + word[i + 1:]])
            n = max(2, n // random.choice([1, 5, 10, 11]))
    counts = {word: n for word, n in counts.items() if len(word) >= 7}
    assert len(counts) > 400
    words = spark.createDataFrame(list(counts.items()), "word string, n long").repartition(5)
    result = found(words)
    assert result == expected(counts)
    assert max(n_near for _, _, _, n_near, _ in result.values()) > 3
    assert any(root not in (word, form) for word, (form, root, *_) in result.items())  # forms of forms


def test_ties_go_to_the_first_word_and_rare_forms_do_not_count(spark):
    counts = {"example": 2, "exbmple": 40, "examplé": 40, "exampler": 19, "standard": 9, "standarde": 89}
    result = found(spark.createDataFrame(list(counts.items()), "word string, n long"))
    assert result["example"] == ("examplé", "examplé", 2, 3, 40)
    assert result["standard"] == (None, "standard", 9, 1, None)


def test_counts_words_of_odd_texts(spark):
    texts = ["Letters LETTERS letters", None, "", "12345678 short", "ÉTUDIERA étudiera", "letters", "letters", "x" * 100_000]
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, word int")
    counts = {r["word"]: r["n"] for r in spelling.count_words(docs).collect()}
    assert counts == Counter({"letters": 5, "Étudiera": 1, "étudiera": 1, "x" * 100_000: 1})


def test_grams_are_affected_only_where_they_cover_the_change():
    frequent = {"an": 9, "na": 9, "ana": 9, "nan": 9}
    word = spelling.START + "ananas" + spelling.END
    grams = spelling.decompose(word, frequent)
    assert [g for _, g in grams] == ["\x02a", "anan", "nana", "anas", "nas", "as", "s\x03"]
    assert spelling.affected(grams) == 4


@pytest.mark.parametrize("rows", [[], [("singleton", 3)]])
def test_few_words(spark, rows):
    words = spark.createDataFrame(rows, "word string, n long")
    assert found(words) == {word: (None, word, n, 0, None) for word, n in rows}
