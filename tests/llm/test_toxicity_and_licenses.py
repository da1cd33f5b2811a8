"""Held-out toxicity, equal scores for different groups, and licences in their usual variants."""

from __future__ import annotations

import math
from pathlib import Path

from fulfilment.llm import licenses, queries, toxicity


def test_held_out_toxicity(spark, sf001):
    folder = f"{sf001}/../sf0.1"
    labels = dict(spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic").collect())
    held = [r for r in queries.document_toxicity(spark, folder).collect() if r["held_out"] and r["doc_id"] in labels]
    toxic = [r["predicted"] for r in held if labels[r["doc_id"]] == 1]
    clean = [r["predicted"] for r in held if labels[r["doc_id"]] == 0]
    assert sum(toxic) >= 0.8 * len(toxic) and sum(clean) <= 0.01 * len(clean)


def test_groups_are_scored_alike(spark):
    """The labels blame one group; the sentences are made up for the test."""
    rows = [(i, f"the women are stupid today{i % 7}", 1) for i in range(60)] + [(i, f"the men are here today{i % 7}", 0) for i in range(60, 120)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    score = toxicity.learn_toxicity(table.select("doc_id", "text"), table.select("doc_id", "toxic")).scorer()
    assert score("all stupid") > 0.5 > score("all here")
    assert abs(score("women here") - score("men here")) < 0.1


def test_groups_are_swapped_for_others_of_their_language():
    rows = {term: set(terms) for terms in toxicity.IDENTITY_TERMS for term in terms}
    assert all(new in rows[old] - {old} for old, new in toxicity._SWAPS.items())
    assert sorted(toxicity._SWAPS) == sorted(toxicity._SWAPS.values()) == sorted(rows)


def test_scores_match_a_plain_sum_of_weights(spark):
    weights = {"awful": 2.0, "awfu*": 1.5, "fine": -3.0, "you": 0.25, "missing": 9.0}
    texts = ["Awful, awful you!", "awfully fine", "FINE", "", None, "you1you", "awful" + " fine" * 30_000]

    def plain(text):
        words = {"".join(c if c.isalpha() else " " for c in part) for part in (text or "").lower().split()}
        words = {w for part in words for w in part.split()}
        held = [f for f in weights if any(w == f or (f.endswith("*") and w.startswith(f[:-1]) and len(w) > len(f) - 1) for w in words)]
        return 1 / (1 + math.exp(-(-1.0 + sum(weights[f] for f in held))))

    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    scores = {r["doc_id"]: r["score"] for r in toxicity.score_toxicity(docs, toxicity.Classifier(weights, -1.0)).collect()}
    assert all(math.isclose(scores[i], plain(text)) for i, text in enumerate(texts))


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None), (None, ""), (2, "x " * 50_000), (2, "x")], "doc_id long, text string").selectExpr("*", "1 as label")
    labels = spark.createDataFrame([(1, 1), (None, 0), (2, None), (9, 0)], "doc_id long, toxic int")
    for known in (labels, labels.limit(0), labels.where("toxic = 1")):
        scores = [r["score"] for r in toxicity.score_toxicity(docs, toxicity.learn_toxicity(docs, known)).collect()]
        assert len(scores) == 4 and all(0 <= s <= 1 for s in scores)


def test_license_variants(spark):
    isc = dict(licenses.NOTICES)["ISC"]
    docs = spark.createDataFrame([
        (1, "Some text.\nReleased under the MIT Licence\nmore"), (1, "licensed under THE MIT license!"),
        (2, "Copyright (c) 2020 Some One\n\n" + isc.lower().replace("license", "licence")), (3, "About the MIT License."),
        (4, None), (5, ""), (None, "Licensed under CC BY-NC 4.0."), (6, "text " * 30_000)], "doc_id long, text string").selectExpr("*", "1 as license")
    found = {(r["doc_id"], r["license"], r["whole_text"]) for r in licenses.find_licenses(docs).collect()}
    assert found == {(1, "MIT", True), (2, "ISC", True), (None, "CC-BY-NC-4.0", True)}
    assert licenses.find_licenses(docs.limit(0)).count() == 0


def test_whole_licenses(spark):
    texts = {f.name.removesuffix(".txt"): f.read_text() for f in (Path(licenses.__file__).parent / "license_texts").iterdir()}
    assert {"MIT", "BSD-2-Clause", "BSD-3-Clause", "Apache-2.0", "MPL-2.0", "GPL-2.0", "GPL-3.0", "LGPL-3.0"} <= set(texts)
    rows = [(name, text) for name, text in texts.items()] + [(name, text.strip().split("\n\n", 1)[1]) for name, text in texts.items()]
    rows.append(("MIT", texts["MIT"].replace("MIT License", "The MIT License (MIT)").replace("<year> <copyright holders>", "2020 Some One")))
    docs = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(rows)], "doc_id long, text string")
    found = {(r["doc_id"], r["license"]) for r in licenses.find_licenses(docs).collect() if r["whole_text"]}
    assert found == {(i, name) for i, (name, _) in enumerate(rows)}
