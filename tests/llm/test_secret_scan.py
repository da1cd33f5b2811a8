"""The secret scan on made-up texts; every credential in them is random and was made for the test."""

from __future__ import annotations

import random
import string

from fulfilment.llm import secret_scan

WORDS = "the order left our second warehouse before noon while customers waited for news about delivery dates and prices".split()


def prose(n: int) -> str:
    return " ".join(random.choice(WORDS) for _ in range(n))


def test_finds_random_strings_but_not_ordinary_ones(spark):
    random.seed(3)
    rows, planted = [], {}
    for i in range(400):
        secret = "".join(random.choices(string.ascii_letters + string.digits, k=random.choice([32, 40, 64])))
        some = random.sample(WORDS, 6)
        ordinary = random.choice(["".join(map(str.capitalize, some)), "/".join(some), "-".join(some), "a" * 40, "0123456789" * 4])
        before = f"{prose(random.randint(1800, 2200))} é {ordinary} "
        rows.append((i, f"{before}{secret} {prose(50)}"))
        planted[i] = (len(before), len(before) + len(secret))
    found = secret_scan.find_secrets(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    spans = [(r["doc_id"], s["start"], s["end"]) for r in found for s in r["spans"] if s["kind"] == "random"]
    right = [s for s in spans if planted[s[0]] == s[1:]]
    assert len(right) >= 0.95 * len(planted)
    assert len(spans) - len(right) <= 0.05 * len(spans)


def test_known_notations():
    def found(text: str) -> list[tuple]:
        return [(secret_scan.KINDS[kind], text[start:end]) for start, kind, end in secret_scan.known_spans(text)]

    key = "AKIA" + "Q7" * 8
    assert found(f"x {key}y AKIASHORT") == [("access", key)]
    assert found('API_KEY": "abc-12" token=short Passwd:  longer=') == [("assign", 'API_KEY": "abc-12'), ("assign", "Passwd:  longer=")]
    assert found("secret = " + "0a" * 12) == [("assign", "secret = " + "0a" * 12), ("hex", "0a" * 12)]
    assert found("f" * 23 + " " + "F" * 30) == []
    assert found("toKen = abcdefg") == []  # a Kelvin sign is no k


def test_odd_texts_and_columns(spark):
    docs = spark.createDataFrame(
        [(1, None, 0), (2, "", 0), (None, "password: hunter22", 0), (2, "x" * 200_000, 0), (3, "password: hunter22", 0)],
        "doc_id long, text string, spans int")
    found = [(r["doc_id"], [tuple(s) for s in r["spans"]]) for r in secret_scan.find_secrets(docs).collect()]
    known = [("assign", 0, 18)]
    assert sorted(found, key=str) == sorted([(1, []), (2, []), (None, known), (2, []), (3, known)], key=str)
    assert secret_scan.find_secrets(docs.limit(0)).collect() == []


def test_random_strings_have_evenly_spread_probabilities():
    random.seed(1)
    for symbols in ("0123456789abcdef", string.ascii_letters + string.digits):
        strings = ["".join(random.choices(symbols, k=40)) for _ in range(2000)]
        p = [secret_scan.randomness(s, secret_scan.encoding_of(s)) for s in strings]
        assert 0.05 < sum(x < 0.1 for x in p) / len(p) < 0.2
        assert sum(x < 0.001 for x in p) / len(p) < 0.02


def test_a_group_without_ordinary_strings_accepts_nothing():
    assert secret_scan.accepted_steps({0: 5}, {}) == -1
    assert secret_scan.accepted_steps({0: 50, 3: 40}, {70: 1000}) == 69
    assert secret_scan.accepted_steps({0: 50, 60: 50}, {55: 500, 70: 500}) == 54
