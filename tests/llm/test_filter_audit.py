"""The filter audit against applying the filters one by one in every order (texts and labels are made up)."""

from __future__ import annotations

from itertools import permutations

from fulfilment.llm import filter_audit

COLUMNS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]


def fails(doc, docs) -> set[str]:
    i, text, _ = doc
    text = text or ""
    words = [w for w in text.replace("\t", " ").replace("\n", " ").split(" ") if w]
    tests = {"A": len(words) < 200, "B": len(set(words)) * 100 < 50 * len(words),
             "C": 100 * sum("A" <= c <= "Z" for c in text) > 3 * len(text), "D": any(c in text for c in "#$%&*|"),
             "E": i is not None and any(j is not None and j < i and (other or "") == text for j, other, _ in docs)}
    return {name for name, failed in tests.items() if failed}


def expected(docs, labels) -> dict:
    failed = [(i, part or "", fails((i, text, part), docs)) for i, text, part in docs]
    out = {}
    for part in {part for _, part, _ in failed}:
        mine, removed_by = [(i, f) for i, p, f in failed if p == part], dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = mine
            for step, name in enumerate(order, 1):
                gone = [(i, f) for i, f in left if name in f]
                left = [(i, f) for i, f in left if name not in f]
                removed_by[name] += len(gone)
                out[part, "".join(order), step] = [
                    len(left), len(gone), sum(name in f for _, f in mine) - len(gone), sum(f == {name} for _, f in mine),
                    sum(labels.get(i, (0, 0))[0] == 1 for i, _ in gone), sum(labels.get(i, (0, 0))[1] == 1 for i, _ in gone), name]
        for (p, _, _), row in out.items():
            if p == part:
                row[6] = removed_by[row[6]]
    return out


def test_all_orders(spark):
    long = " ".join(f"word{i}" for i in range(250))
    texts = [long, long, None, "", "short", "short", "LOUD " * 210, "# " + long, "again " * 300, long + " end", "short", "ümlaut one",
             "a\tb\nc", "A" + "b" * 30, long, None, "short"]
    docs = [(i, text, ("en", "de", None, "")[i % 4]) for i, text in enumerate(texts)] + [(None, long, "en"), (None, None, "en")]
    labels = {i: (i % 2, i % 3 % 2) for i in range(12)}
    frame = spark.createDataFrame([(*d, 1, 2) for d in docs], "doc_id long, text string, lang string, bits int, part int").repartition(4)
    marks = spark.createDataFrame([(i, *x) for i, x in labels.items()] + [(99, 1, 1), (None, 1, 1)], "doc_id long, quality int, toxic int")
    found = filter_audit.audit(filter_audit.count_combinations(frame, marks)).collect()
    result = {(r["part"], r["filter_order"], r["step"]): [r[c] for c in COLUMNS] for r in found}
    assert len(found) == len(result) == 3 * 600
    assert result == expected(docs, labels)


def test_rows_with_one_id_are_one_document_and_no_copies_of_each_other(spark):
    frame = spark.createDataFrame([(1, "same", "en"), (1, "same", "en"), (2, "same", "de")], "doc_id long, text string, lang string")
    assert [r["doc_id"] for r in filter_audit.copies(frame).collect()] == [2]
    counts = filter_audit.count_combinations(frame, spark.createDataFrame([], "doc_id long, quality int, toxic int")).collect()
    assert sorted((r["part"], r["n"]) for r in counts) == [("de", 1), ("en", 1)]


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.audit(filter_audit.count_combinations(docs, labels)).collect() == []
