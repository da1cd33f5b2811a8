"""Extra columns named like the operators' own neither break them nor appear twice."""

from __future__ import annotations

from fulfilment.llm import decontamination, language_id, near_duplicates, personal_data, quality_rules, toxicity

ROWS = [(1, "a b c d e f g x²", 0, 0, 0, 0, 0, 0), (2, "the½", 0, 0, 0, 0, 0, 0), (3, None, 0, 0, 0, 0, 0, 0)]


def test_columns_named_like_results(spark):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string, match int, _id int, n_words int, score int, spans int, lang_pred int")
    items = spark.createDataFrame([("q", "c d e")], "item_id string, text string")
    assert decontamination.remove_passages(docs, items).where("doc_id = 1").first()["text"] == "a b  f g x²"
    assert decontamination.match_passages(docs, items).columns.count("match") == 1
    assert near_duplicates.keep_one_each(docs).count() == 3
    counts = {"en": {"▁the": 3}, "de": {"▁der": 3}}
    languages = {r["doc_id"]: r["lang_pred"] for r in language_id.identify(docs, counts).collect()}
    assert languages[2] == "en" and languages[1] != "und" and languages[3] == "und"  # letters beside signs count
    for out, name in ((quality_rules.count_features(docs), "n_words"), (toxicity.score_toxicity(docs, toxicity.Classifier()), "score"),
                      (personal_data.find_personal_data(docs, personal_data.Trees()), "spans")):
        assert out.columns.count(name) == 1 and out.count() == 3
