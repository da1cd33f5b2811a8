"""Identifies the language of texts with unigram models over a fixed vocabulary of word pieces.

Each language has a probability for every piece of a public vocabulary. A word's likelihood is
the sum over all ways to segment it into pieces, computed left to right; a text's is the product
over its words, and the languages' likelihoods, taken as equally common, give the prediction.

A null text, or one without a letter, is ``und`` with score 0. Languages are learnt from labelled
rows; rows without a label or text teach nothing, and without any labelled row all is ``und``.
"""

from __future__ import annotations

import os
import re
from collections import Counter, defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fulfilment.llm.batches import in_slices

PIECES_FILE = "piece_bpe_32k.model"
UNDETERMINED = "und"
#: About how many texts of each language a model is learnt from.
TEXTS_PER_LANGUAGE = 1000
#: Words whose likelihoods one Python worker remembers.
REMEMBERED_WORDS = 200_000
#: Texts whose new words are scored together, which bounds the memory that takes.
TEXTS_AT_ONCE = 50
#: Letters scored in one go; a longer run of letters is scored in slices, which keeps its likelihood above zero.
SLICE = 32
#: Added to each piece's count, so that no piece is impossible.
SMOOTHING = 0.1

_WORDS = re.compile(r"[^\W\d_]+")


def read_pieces(path: str | None = None) -> bytes:
    """The vocabulary's model. ``path`` is its file; by default the one in the folder TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], PIECES_FILE), "rb") as f:
        return f.read()


def learn_pieces(labelled: DataFrame, vocabulary: str | None = None, texts_per_language: int = TEXTS_PER_LANGUAGE,
                 text_col: str = "text", lang_col: str = "lang") -> dict[str, dict[str, int]]:
    """Counts of pieces by language, from about ``texts_per_language`` texts of each, chosen by a hash of the text."""
    model = read_pieces(vocabulary)
    rows = labelled.where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull()).select(
        F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
    sizes = rows.groupBy("lang").agg(F.count("*").alias("n"))
    draw = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / float(1 << 30)
    sample = rows.join(F.broadcast(sizes), "lang").where(draw * F.col("n") < texts_per_language)

    def count(frames):
        import pandas as pd
        import sentencepiece

        pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        words: dict[str, Counter] = defaultdict(Counter)
        for frame in frames:
            for lang, text in zip(frame["lang"], frame["text"]):
                words[lang].update(_WORDS.findall(text.lower()))
        for lang, found in words.items():
            seen: Counter = Counter()
            for (_, n), parts in zip(found.items(), pieces.encode(list(found), out_type=str, num_threads=1)):
                for part in parts:
                    seen[part] += n
            yield pd.DataFrame({"lang": lang, "piece": pd.Series(list(seen), dtype=object), "n": list(seen.values())})

    counted = sample.select("lang", "text").mapInPandas(count, "lang string, piece string, n long")
    out: dict[str, dict[str, int]] = {}
    for lang, piece, n in counted.groupBy("lang", "piece").agg(F.sum("n")).collect():  # the vocabulary bounds it
        out.setdefault(lang, {})[piece] = n
    return out


class WordLikelihoods:
    """Log likelihoods of words in every language, summed over all segmentations."""

    def __init__(self, counts: dict[str, dict[str, int]], remembered: int = REMEMBERED_WORDS):
        import numpy as np

        self.langs = sorted(counts)
        pieces = sorted({p for c in counts.values() for p in c if not p.startswith("<0x")})
        table = np.array([[counts[lang].get(p, 0) for lang in self.langs] for p in pieces], float).reshape(len(pieces), len(self.langs))
        table += SMOOTHING
        total = table.sum(axis=0) + SMOOTHING
        self.pieces = dict.fromkeys((p[:n] for p in pieces for n in range(1, len(p))), -1)  # how pieces begin
        self.pieces.update((p, i) for i, p in enumerate(pieces))
        self.chance = table / total
        self.unknown = SMOOTHING / total  # of a letter that no piece holds
        self.row: dict[str, int] = {}
        self.scores = np.zeros((1024, len(self.langs)))
        self.remembered = remembered

    def learn(self, words: list[str]) -> None:
        """Runs the forward sums of new words, all words a letter at a time."""
        import numpy as np

        slices = [(k, s) for k, w in enumerate(words) for s in _slices(w)]
        # By end, one number for each piece found: the piece, the slice it is in and where it starts there.
        ends: dict[int, list[int]] = defaultdict(list)
        known, places = self.pieces.get, SLICE + 1
        for n, (_, s) in enumerate(slices):
            for i in range(len(s)):
                for j in range(i + 1, len(s) + 1):
                    piece = known(s[i:j])
                    if piece is None:
                        break
                    if piece >= 0:
                        ends[j].append((piece * len(slices) + n) * places + i)
        size = max((len(s) for _, s in slices), default=0)
        lengths = np.array([len(s) for _, s in slices], int)
        sums = np.zeros((len(slices), size + 1, len(self.langs)))
        sums[:, 0] = 1
        for j in range(1, size + 1):
            sums[:, j] = sums[:, j - 1] * self.unknown
            if ends[j]:
                rest, starts = np.divmod(np.array(ends[j]), places)
                pieces, which = np.divmod(rest, len(slices))
                np.add.at(sums[:, j], which, sums[which, starts] * self.chance[pieces])
        logs = np.zeros((len(words), len(self.langs)))
        if slices:
            np.add.at(logs, [k for k, _ in slices], np.log(sums[np.arange(len(slices)), lengths]))
        first = len(self.row)
        if first + len(words) > len(self.scores):
            self.scores = np.concatenate([self.scores, np.zeros((first + len(words), len(self.langs)))])
        self.scores[first:first + len(words)] = logs
        self.row.update(zip(words, range(first, first + len(words))))

    def predict(self, texts: list[str | None]) -> list[tuple[str, float]]:
        """The likeliest language of every text and its probability among the languages."""
        import numpy as np

        found = [_WORDS.findall(t.lower()) if t else [] for t in texts]
        if len(self.row) > self.remembered:
            self.row.clear()
        self.learn(list(set().union(*found).difference(self.row)))
        out = []
        for ws in found:
            if not self.langs or not any(any(map(str.isalpha, w)) for w in ws):
                out.append((UNDETERMINED, 0.0))
                continue
            logs = self.scores[[self.row[w] for w in ws]].sum(axis=0)
            best = int(logs.argmax())
            out.append((self.langs[best], float(1 / np.exp(np.minimum(logs - logs[best], 0)).sum())))
        return out


def _slices(word: str) -> list[str]:
    """The word after the mark that begins one, in slices of bounded length."""
    marked = "▁" + word
    return [marked[i:i + SLICE] for i in range(0, len(marked), SLICE)]


def identify(docs: DataFrame, counts: dict[str, dict[str, int]], text_col: str = "text",
             lang: str = "lang_pred", score: str = "score") -> DataFrame:
    """``docs`` with the predicted language and its probability in two columns, which replace any of the same names."""
    import pyarrow as pa

    docs = docs.drop(lang, score)
    schema = T.StructType([*docs.schema.fields, T.StructField(lang, T.StringType()), T.StructField(score, T.DoubleType())])
    at = docs.columns.index(text_col)
    shared = docs.sparkSession.sparkContext.broadcast(counts)  # languages times vocabulary, at most

    def predict(batches):
        words = WordLikelihoods(shared.value)
        for batch in batches:
            found = words.predict(batch.column(at).to_pylist())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([x for x, _ in found], pa.string()), pa.array([x for _, x in found], pa.float64())],
                names=[f.name for f in schema])

    return docs.mapInArrow(in_slices(predict, TEXTS_AT_ONCE), schema)


def bucket(id_col: str, buckets: int) -> Column:
    """A row's fixed bucket by its id, for splitting labelled rows; a null id is in none."""
    return F.pmod(F.crc32(F.col(id_col).cast("string")), F.lit(buckets))
