"""Components equal those of comparing every pair of texts."""

from __future__ import annotations

import random
import re
import sys

import pytest
from fulfilment.llm import near_duplicates as N
from fulfilment.llm.components import connected_components


def plain(rows, n, percent):
    """Component (smallest id) by id, from all pairs."""
    sets = {}
    for i, text in rows:
        words = re.findall("[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[k:k + n]) for k in range(max(1, len(words) - n + 1))} if words else set()
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(sets)
    for k, a in enumerate(ids):
        for b in ids[k + 1:]:
            both = len(sets[a] & sets[b])
            if both and 100 * both >= percent * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {i: (len(sets[i]), find(i)) for i in ids}


def texts(rng):
    out = []
    for _ in range(12):
        base = [str(rng.randint(0, 300)) for _ in range(rng.randint(1, 120))]
        for _ in range(rng.choice([1, 2, 3, 40])):
            copy = list(base)
            for _ in range(rng.choice([0, 0, 1, 1, 2, 3, 5])):
                copy[rng.randrange(len(copy))] = f"w{rng.randint(0, 10**6)}"
            out.append(" ".join(copy))
    passage = " ".join(f"p{i}" for i in range(30))
    out += [passage + " " + " ".join(str(rng.randint(0, 999)) for _ in range(k % 9)) for k in range(60)]
    return out + ["", None, "", "a", "A", "a b", "x " * 30_000, "x " * 30_001]


@pytest.mark.parametrize("n, percent", [(4, 85), (5, 80)])
def test_components_equal_all_pairs(spark, monkeypatch, n, percent):
    monkeypatch.setattr(N, "LIST", 7)  # long lists are split here too
    rows = list(enumerate(texts(random.Random(n))))
    random.Random(1).shuffle(rows)
    got = N.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), n, percent).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got} == plain(rows, n, percent)


def test_sample_table(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    got = N.near_duplicates(docs, 4, 85).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got} == plain(
        docs.select("doc_id", "text").collect(), 4, 85)


def test_odd_ids_and_empty_table(spark):
    docs = spark.createDataFrame([(None, "a b c d e f", "k"), (7, "a b c d e f", "l"), (7, "a b c d e f", "l"), (None, None, "m")],
                                 "doc_id long, text string, key string")
    assert sorted(map(str, [r["component_id"] for r in N.near_duplicates(docs).collect()])) == ["7", "7", "7", "None"]
    assert N.near_duplicates(docs.limit(0)).count() == 0


def test_components_of_long_chains(spark):
    links = [(i, i + 1) for i in range(200)] + [(500, i) for i in range(501, 560)] + [(None, 1), (9, 9)]
    roots = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r["node"]: r["root"] for r in roots} == {i: 0 for i in range(201)} | {i: 500 for i in range(500, 560)}
    assert len(roots) == 201 + 60


def test_text_with_many_copies_keeps_its_near_duplicates(spark):
    rows = []
    for group in range(8):
        words = [f"g{group}w{i}" for i in range(60)]
        rows += [" ".join(words)] * (N.LIST + 500) + [" ".join([*words, "more"])]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    assert N.near_duplicates(docs).select("component_id").distinct().count() == 8


def test_hashes_tell_shingles_apart():
    odd = [b"", b" ", b"a", b"a\0", b"a\0\0 a", b"c\0", b"`", b"x" * 64, b"x" * 65, b"x" * 65 + b" " + b"x" * 64 + b"y", b"a b c",
           b"a b c d e a b c d e", b"\x1c\x85 \x0b\xa0z", b"", "é ü".encode()]
    for n in (1, 2, 4):
        sets = [N.shingles(text.split(), n) for text in odd]
        hashes, counts = N.distinct(*N.shingle_hashes(odd, n))
        assert counts.tolist() == [len(x) for x in sets]
        assert len(set(hashes.tolist())) == len(set().union(*sets))


def test_hashing_takes_no_python_step_per_word():
    def calls(words):
        text, seen = " ".join(f"w{i:05}" for i in range(words)).encode(), []
        sys.setprofile(lambda frame, event, arg: seen.append(event))
        try:
            N.distinct(*N.shingle_hashes([text], 4))
        finally:
            sys.setprofile(None)
        return len(seen)

    calls(10)  # imports
    assert calls(20_000) == calls(20)
