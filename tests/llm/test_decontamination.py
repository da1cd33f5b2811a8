"""Passage matching agrees with a search for every window, on texts made up from a few words."""

from __future__ import annotations

import random
import re

from fulfilment.llm import decontamination as D
from fulfilment.llm import queries

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def split(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def by_search(text, items, window):
    """Hit word positions and item ids, looking for every window at every place."""
    ws, hit, found = split(text), set(), set()
    for item, item_text in items:
        iw = split(item_text)
        size = min(window, len(iw))
        windows = {tuple(iw[i:i + size]) for i in range(len(iw) - size + 1)} if iw else set()
        for i in range(len(ws) - size + 1):
            if tuple(ws[i:i + size]) in windows:
                hit.update(range(i, i + size))
                found.add(item)
    return hit, found


def test_automaton_finds_what_a_search_finds():
    rng = random.Random(5)
    for _ in range(400):
        def text(n):
            return " ".join(rng.choice("ab" if n % 2 else "abcd") for _ in range(n))

        items = [(str(k), text(rng.randint(0, 9))) for k in range(rng.randint(0, 6))]
        window, doc = rng.randint(1, 5), text(rng.randint(0, 40))
        spans, found = D.Passages([(k, D.words(t)) for k, t in items], window).read(D.words(doc))
        hit, expected = by_search(doc, items, window)
        assert {i for a, b, _ in spans for i in range(a, b)} == hit and found == expected, (doc, items, window)
        assert spans == sorted(spans) and all(a < b for a, b, _ in spans)


def test_query_equals_search(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").collect()
    items = [(str(r["item_id"]), r["text"]) for r in spark.read.parquet(f"{odd}/benchmark.parquet").collect()]
    got = queries.benchmark_contamination(spark, odd).collect()
    assert len(got) == len(docs)
    texts = dict(docs)
    for r in got[::9] + [r for r in got if r["contaminated"]]:
        hit, found = by_search(texts[r["doc_id"]], items, 10)
        assert (r["n_hit"], r["n_items"], r["n_words"]) == (len(hit), len(found), len(split(texts[r["doc_id"]])))


def test_odd_rows_blocks_and_removal(spark, monkeypatch):
    passage = "one two three four five six seven eight nine ten eleven twelve"
    docs = spark.createDataFrame(
        [(1, None, "x"), (2, "", None), (None, f"Before, {passage.upper()}; and after it come many more words of its own here", "y"),
         (3, passage, "z"), (3, passage, "z"), (4, "clean text", "w"), (5, "word " * 50_000, "v")],
        "doc_id long, text string, `match words` string")
    items = spark.createDataFrame([("a", passage), ("a", passage), (None, "clean text extra"), ("b", None), ("c", "")],
                                  "item_id string, text string")
    kept = D.remove_passages(docs, items).collect()
    assert len(kept) == 5 and {r["doc_id"] for r in kept} == {1, 2, None, 4, 5}
    assert next(r["text"] for r in kept if r["doc_id"] is None) == (
        "Before, ; and after it come many more words of its own here")
    def matches():
        return {(r["doc_id"], tuple(r["match"]["items"]), sum(s["end"] - s["first"] for s in r["match"]["spans"]))
                for r in D.match_passages(docs, items).collect()}

    whole = matches()
    assert (3, ("a",), 12) in whole and (4, (), 0) in whole
    monkeypatch.setattr(D, "BLOCK_WORDS", 11)  # the passage continues in a second block
    assert matches() == whole
    assert D.match_passages(docs.limit(0), items).count() == 0
    assert {r["match"]["n_words"] for r in D.match_passages(docs, items.limit(0)).collect()} >= {0, 12}
