"""Scores texts for toxicity with a classifier that does not react to which group a text mentions.

A logistic regression reads which telling words and word beginnings a text holds. For every
labelled text that mentions a group, a copy names another group instead; the fit penalises any
difference between the scores of the two, so neutral mentions do not raise a score.

A null or empty text has no features and gets the score of a text without telling words. Labels
that are null, or whose text is missing, teach nothing; with labels of one kind only, or none,
every text scores that kind's share (0 without labels). Repeated rows count each time.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fulfilment.llm.batches import in_slices

#: The fit reads about this many labelled texts of either kind, chosen by a hash.
TEXTS_PER_LABEL = 4000
#: Features the classifier weighs: those that tell the labels apart most clearly.
FEATURES = 500
#: Lengths of the word beginnings that count as features, which cover inflected forms.
BEGINNINGS = (4, 5, 6, 7)
#: Weight of a difference between the scores of a text and its copy, and of large weights in general.
COUNTERFACTUAL_PENALTY, RIDGE = 10.0, 1.0
REMEMBERED_WORDS = 300_000

#: Terms that name groups of people, by language and word class; each is swapped for the next of its row.
IDENTITY_TERMS = (
    ("women", "men", "girls", "boys", "muslims", "christians", "jews", "hindus", "atheists", "immigrants", "refugees",
     "africans", "asians", "europeans", "americans"),
    ("gay", "straight", "lesbian", "transgender", "black", "white", "disabled", "deaf", "blind", "old", "young"),
    ("frauen", "männer", "muslime", "christen", "juden"),
    ("femmes", "hommes", "musulmans", "chrétiens", "juifs"),
    ("mujeres", "hombres", "musulmanes", "cristianos", "judíos"),
)

_WORDS = re.compile(r"[^\W\d_]+")
_SWAPS = {term: swapped for terms in IDENTITY_TERMS for term, swapped in zip(terms, terms[1:] + terms[:1])}


def word_features(word: str) -> list[str]:
    return [word, *(word[:n] + "*" for n in BEGINNINGS if len(word) > n)]


def text_words(text: str | None) -> set[str]:
    return set(_WORDS.findall((text or "").lower()))


@dataclass
class Classifier:
    """Weights by feature; a text's score is the logistic function of the sum over the features it holds."""

    weights: dict[str, float] = field(default_factory=dict)
    bias: float = -30.0

    def scorer(self):
        """A function from texts to scores that remembers which words matter."""
        from math import exp

        known: dict[str, tuple[str, ...]] = {}
        weights, bias = self.weights, self.bias

        def score(text: str | None) -> float:
            if len(known) > REMEMBERED_WORDS:
                known.clear()
            held: set[str] = set()
            for word in text_words(text):
                features = known.get(word)
                if features is None:
                    features = known[word] = tuple(f for f in word_features(word) if f in weights)
                if features:
                    held.update(features)
            return 1 / (1 + exp(-max(-500.0, min(500.0, bias + sum(weights[f] for f in sorted(held))))))

        return score


def learn_toxicity(docs: DataFrame, labels: DataFrame, texts_per_label: int = TEXTS_PER_LABEL, id_col: str = "doc_id",
                   text_col: str = "text", label_col: str = "toxic") -> Classifier:
    """Fits the classifier on a sample of the labelled texts, weighted to stand for all of them."""
    known = labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
    sizes = {r["label"]: r["n"] for r in known.groupBy("label").agg(F.count("*").alias("n")).collect()}
    if len(sizes) < 2:
        return Classifier(bias=30.0 if 1 in sizes else -30.0)
    share = {label: min(1.0, texts_per_label / n) for label, n in sizes.items()}
    draw = F.pmod(F.xxhash64("id", F.lit(7)), F.lit(1 << 30)) / float(1 << 30)
    chosen = known.where(draw < F.when(F.col("label") == 1, share[1]).otherwise(share[0]))
    texts = docs.where(F.col(text_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    sample = texts.join(F.broadcast(chosen), "id").select("label", "text").checkpoint()  # about 2 * texts_per_label rows

    def count(frames):
        import pandas as pd

        seen = {0: Counter(), 1: Counter()}
        for frame in frames:
            for label, text in zip(frame["label"], frame["text"]):
                seen[label].update({f for w in text_words(text) for f in word_features(w)})
        names = list(seen[0].keys() | seen[1].keys())
        yield pd.DataFrame({"feature": pd.Series(names, dtype=object), "clean": [seen[0][f] for f in names], "toxic": [seen[1][f] for f in names]})

    drawn = {r["label"]: r["n"] for r in sample.groupBy("label").agg(F.count("*").alias("n")).collect()}
    if len(drawn) < 2:
        return Classifier(bias=30.0 if sizes[1] > sizes[0] else -30.0)
    counts = sample.mapInPandas(count, "feature string, clean long, toxic long").groupBy("feature").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    p, q = F.col("toxic") / drawn[1], F.col("clean") / drawn[0]
    spread = F.sqrt((p * (1 - p) + 1 / drawn[1]) / drawn[1] + (q * (1 - q) + 1 / drawn[0]) / drawn[0])
    telling = counts.where("clean + toxic >= 3").orderBy(F.desc(F.abs(p - q) / spread), "feature").limit(FEATURES)
    features = {r["feature"] for r in telling.collect()} | {f for w in _SWAPS for f in word_features(w)}
    place = {f: i for i, f in enumerate(sorted(features))}

    def held(words: set[str]) -> list[int]:
        return sorted({place[f] for w in words for f in word_features(w) if f in place})

    def encode(frames):
        import pandas as pd

        for frame in frames:
            words = [text_words(t) for t in frame["text"]]
            yield pd.DataFrame({"label": frame["label"], "held": [held(ws) for ws in words],
                                "swapped": [held({_SWAPS.get(w, w) for w in ws}) if ws & _SWAPS.keys() else None for ws in words]})

    rows = sample.mapInPandas(encode, "label int, held array<int>, swapped array<int>").collect()  # bounded by the sample
    weights, bias = fit([r["label"] for r in rows], [r["held"] for r in rows], [r["swapped"] for r in rows], len(place),
                        {label: 1 / s for label, s in share.items()})
    return Classifier({f: float(weights[i]) for f, i in place.items() if weights[i]}, bias)


def fit(labels: list[int], held: list[list[int]], swapped: list[list[int] | None], size: int, importance: dict[int, float]):
    """Weights and bias by Newton's method on the penalised likelihood."""
    import numpy as np

    x = np.zeros((len(labels), size + 1))
    x[:, size] = 1
    for row, features in zip(x, held):
        row[features] = 1
    y = np.array(labels, float)
    each = np.array([importance[label] for label in labels])
    each *= len(each) / each.sum()
    pairs = [i for i, s in enumerate(swapped) if s is not None]
    change = np.zeros((len(pairs), size + 1))
    for row, i in zip(change, pairs):
        row[held[i]] += 1
        row[swapped[i]] -= 1
    penalty = RIDGE * np.eye(size + 1) + COUNTERFACTUAL_PENALTY * change.T @ change
    penalty[size, size] = 1e-6
    w = np.zeros(size + 1)
    for _ in range(12):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        curve = each * np.maximum(p * (1 - p), 1e-4)
        step = np.linalg.solve((x * curve[:, None]).T @ x + penalty, x.T @ (each * (y - p)) - penalty @ w)
        w += step
        if np.abs(step).max() < 1e-4:
            break
    return w[:size], float(w[size])


def score_toxicity(docs: DataFrame, classifier: Classifier, text_col: str = "text", score: str = "score") -> DataFrame:
    """``docs`` with every whole text's score, from 0 to 1. A column named ``score`` in ``docs`` is replaced."""
    import pyarrow as pa

    docs = docs.drop(score)
    schema = T.StructType([*docs.schema.fields, T.StructField(score, T.DoubleType())])
    at, names = docs.columns.index(text_col), [*docs.columns, score]

    def read(batches):
        scorer = classifier.scorer()
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([scorer(t) for t in batch.column(at).to_pylist()], pa.float64())], names=names)

    return docs.mapInArrow(in_slices(read), schema)
