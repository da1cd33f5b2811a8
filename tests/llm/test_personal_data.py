"""Strict spans equal the plain patterns; looser notations are found, other numbers left alone.

All addresses and numbers here are made up for the test.
"""

from __future__ import annotations

import random
import re

from fulfilment.llm import personal_data as P
from fulfilment.llm import queries


def plain(text):
    out = []
    for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text):
        out.append(("email", *m.span()))
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        if all(int(x) <= 255 for x in m[0].split(".")):
            out.append(("ip", *m.span()))
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        d = [int(c) for c in m[0] if c.isdigit()]
        if 12 <= len(d) <= 19 and sum(x if i % 2 == 0 else sum(divmod(2 * x, 10)) for i, x in enumerate(d[::-1])) % 10 == 0:
            out.append(("card", *m.span()))
    for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
        if 9 <= len(re.sub("[^0-9]", "", m[0])) <= 15:
            out.append(("phone", *m.span()))
    return sorted(out, key=lambda s: (s[1], P.KINDS.index(s[0])))


def test_strict_spans_equal_plain_patterns(spark, odd):
    rng = random.Random(3)
    texts = ["".join(rng.choice("ab1239..@@+- (é") for _ in range(60)) for _ in range(4000)]
    texts += ["".join(rng.choice("0123456789 -") for _ in range(40)) for _ in range(2000)]
    texts += [r[0] or "" for r in spark.read.parquet(f"{odd}/documents.parquet").select("text").collect()]
    for text in texts:
        assert P.strict_spans(text) == plain(text), text
    assert P.strict_spans("1" * 200_000 + "@" * 50_000 + "." * 1000) == []


def test_looser_notations(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/../sf0.1/documents.parquet")
    trees = P.learn_personal_data(docs)
    for number in ("212-555-0147", "(212) 555-0147"):
        found = {k for k, *_ in trees.spans(f"please call {number} or write to jane.doe (at) example.org")[1]}
        assert found == {"phone", "email"}
    assert trees.spans("In 2019 and 1999-2004 version 12.4 sold 1000000 units at 12/11/2020")[1] == []
    rows = [(1, None), (2, ""), (None, "call +1 (212) 555-0147 now, a.b@c.org"), (None, "call +1 (212) 555-0147 now, a.b@c.org")]
    texts = [r["text"] for r in P.redact(spark.createDataFrame(rows, "spans long, text string"), trees).collect()]
    assert texts == [None, "", "call [PHONE] now, [EMAIL]", "call [PHONE] now, [EMAIL]"]
    assert P.learn_personal_data(docs.limit(0)) == P.Trees()


def test_looser_notations_in_the_corpus_are_no_counterexamples():
    for kind, found in (("phone", "+1 212 555 0147"), ("card", "4111 1111 1111 1111"), ("email", "jane.doe@example.org")):
        for how in range(3):
            loose = P.loosen(kind, found, how)
            text = f"see {loose} there"
            assert (kind, 4, 4 + len(loose)) in P.propose(text)
            assert not [x for x, _ in P.examples(text) if P.KINDS[int(x[0])] == kind], loose
    assert [y for x, y in P.examples("see 4111.1111.1111.1112 there") if P.KINDS[int(x[0])] == "card"] == [0.0]


def test_thresholds_count_all_texts(spark):
    """Cards are in one text of forty, too few in the texts that the trees learn from to set a threshold there."""
    def card(i):
        digits = f"4{i:014}"
        return next(f"{digits}{c}" for c in range(10) if P.luhn(f"{digits}{c}"))

    rows = [(f"pay by card {card(i * 7919)} today",) if i % 40 == 0 else (f"row {i}: call +1 212 555 {i % 9000 + 1000} now",) for i in range(8000)]
    assert "card" in P.learn_personal_data(spark.createDataFrame(rows, "text string"), texts=1000).thresholds


def test_query(spark, odd):
    texts = dict(spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").collect())
    rows = queries.document_personal_data(spark, odd).collect()
    assert len(rows) == len(texts) and sum(r["n_email"] for r in rows) > 0
    for r in rows:
        base = plain(texts[r["doc_id"]] or "")
        assert [r[f"n_{k}"] for k in P.KINDS] == [sum(s[0] == k for s in base) for k in P.KINDS]
        assert {":".join(map(str, s)) for s in base} <= set(r["spans"].split(","))
