"""Finds and redacts e-mail addresses, IP addresses, card and phone numbers.

Generous patterns propose spans that may overlap. What they look like and what stands before them
are features of boosted trees, which tell personal data from other numbers and names; a threshold
for each kind, set on texts the trees have not seen, decides. Spans in strict notation always
count; the trees add looser notations, such as a phone number without ``+`` or ``name (at) site.org``.

The trees learn from the corpus itself: strict spans as they are, and rewritten in looser
notations, are examples of personal data; all other proposals, cards with a wrong check digit,
and dates and amounts put in the same places, are not. Proposals that are already in such a looser
notation may be either, so they are no examples.
A null or empty text has no spans. Repeated rows are read each time. With too few
examples of either sort in the corpus, only strict spans count.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fulfilment.llm.batches import in_slices

KINDS = ("email", "ip", "card", "phone")
#: The trees are learnt from about this many texts that hold a digit group or an @, chosen by a hash.
TEXTS = 5000
#: Of the looser spans that count, at least this share must be right on texts not learnt from.
PRECISION = 0.99
FEWEST_EXAMPLES = 30
#: Thresholds are set from counts of examples in score ranges of this part of 1.
STEPS = 1024

Span = tuple[str, int, int]

_LOCAL = re.compile(r"[A-Za-z0-9._%+-]+\Z")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_LOOSE_EMAIL = re.compile(r"[\w.%+-]{1,64}\s?(?:@|[(\[]at[)\]])\s?[\w-]{1,64}(?:\s?(?:\.|[(\[]dot[)\]])\s?[\w-]{1,64}){1,8}", re.I)
_LOOSE_NUMBER = re.compile(r"[+(]?[0-9][0-9 ().\-/]{5,30}[0-9]")


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    total = sum(map(int, digits[-1::-2])) + sum(int("0246813579"[int(d)]) for d in digits[-2::-2])
    return total % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    end = 0
    at = text.find("@")
    while at >= 0:
        begin = at
        while begin > end and (text[begin - 1].isascii() and text[begin - 1].isalnum() or text[begin - 1] in "._%+-"):
            begin -= 1
        domain = _DOMAIN.match(text, at + 1) if begin < at else None
        if domain:
            end = domain.end()
            yield begin, end
        at = text.find("@", max(at + 1, end))


def strict_spans(text: str) -> list[Span]:
    """Spans in strict notation: leftmost and not overlapping within a kind, by start and kind."""
    out = [("email", a, b) for a, b in _emails(text)]
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
            out.append(("ip", *m.span()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 12:
            digits = re.sub("[^0-9]", "", m[0])
            if 12 <= len(digits) <= 19 and luhn(digits):
                out.append(("card", *m.span()))
    for m in _PHONE.finditer(text):
        if 9 <= sum(c in "0123456789" for c in m[0]) <= 15:
            out.append(("phone", *m.span()))
    return sorted(out, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def propose(text: str) -> list[Span]:
    """Spans that may be personal data of a kind; one place may be proposed for several kinds."""
    out: list[Span] = []
    if "@" in text or re.search(r"[(\[]at[)\]]", text, re.I):
        for at in re.finditer(r"@|[(\[]at[)\]]", text, re.I):
            begin = max(0, at.start() - 66)
            for m in _LOOSE_EMAIL.finditer(text, begin, min(len(text), at.end() + 300)):
                if m.start() <= at.start() < m.end():
                    out.append(("email", *m.span()))
    for m in _LOOSE_NUMBER.finditer(text):
        out += [(kind, *m.span()) for kind in KINDS[1:]]
    return list(dict.fromkeys(out))


#: Words that announce a kind of personal data.
CUES = (("mail", "contact", "write"), ("ip", "host", "server", "address"), ("card", "visa", "payment", "credit"),
        ("phone", "tel", "call", "mobile", "fax"))


def describe(text: str, span: Span) -> list[float]:
    """What the trees know of a proposed span: its notation and what surrounds it, never which digits it has."""
    kind, begin, end = span
    found = text[begin:end]
    groups = re.findall("[0-9]+", found) if kind != "email" else []  # names may have digits or not
    digits = "".join(groups)
    before = text[max(0, begin - 24):begin].lower()
    around = text[max(0, begin - 1):begin] + text[end:end + 1]
    k = KINDS.index(kind)
    return [float(x) for x in (
        k, len(digits), len(groups), max(map(len, groups), default=0), min(map(len, groups), default=0),
        12 <= len(digits) <= 19 and luhn(digits), len(groups) == 4 and all(len(g) <= 3 and int(g) < 256 for g in groups),
        found.count(".") if kind != "email" else 0, found.count("-") + found.count("/"), found.count(" "), found.count("("), found.startswith("+"),
        found.count("@"), "at)" in found.lower() or "at]" in found.lower(), sum(c.isalpha() for c in around), any(c in before for c in CUES[k]),
        len(found) if kind != "email" else 0)]


def loosen(kind: str, found: str, how: int) -> str:
    """A strict span in a looser notation of its kind."""
    if kind == "email":
        name, site = found.split("@", 1)
        return (f"{name} (at) {site}", f"{name}[at]{site}", f"{name} @ {site}")[how % 3]
    if kind == "phone":
        digits = re.sub("[^0-9]", "", found)
        a, b, c = digits[-10:-7], digits[-7:-4], digits[-4:]
        return (f"({a}) {b}-{c}", f"{a}-{b}-{c}", f"{a}.{b}.{c}")[how % 3]
    if kind == "card":
        digits = re.sub("[^0-9]", "", found)
        return (".", "/", " - ")[how % 3].join(digits[i:i + 4] for i in range(0, len(digits), 4))
    return found


_LOOSENED = {"phone": re.compile(r"(?<![0-9])(?:\([0-9]{3}\) [0-9]{3}-[0-9]{4}|[0-9]{3}([-.])[0-9]{3}\1[0-9]{4})(?![0-9])"),
             "card": re.compile(r"(?<![0-9])[0-9]{4}(\.|/| - )[0-9]{4}(?:\1[0-9]{4})*\1[0-9]{1,4}(?![0-9])")}


def may_be_loosened(kind: str, found: str) -> bool:
    """Whether a proposed span holds what :func:`loosen` may have made of a strict one."""
    if kind == "email":  # the trees do not see how dots are written, nor that the next sentence was taken for a domain
        plain = re.sub(r"\s?(?:@|[(\[]at[)\]])\s?", "@", found, count=1, flags=re.I)
        return any(True for _ in _emails(re.sub(r"\s?[(\[]dot[)\]]\s?", ".", plain, flags=re.I)))
    numbers = [re.sub("[^0-9]", "", m[0]) for m in _LOOSENED[kind].finditer(found)] if kind in _LOOSENED else []
    return any(kind != "card" or 12 <= len(digits) <= 19 and luhn(digits) for digits in numbers)


def lookalikes(n: int) -> list[str]:
    """Dates, ranges and amounts, which loose patterns also propose."""
    year, month, day = 1950 + n % 90, n % 12 + 1, n % 28 + 1
    return [f"{day:02}/{month:02}/{year}", f"{year}-{month:02}-{day:02}", f"{year}-{year + n % 9}", f"{day}.{month}.{year}",
            f"{n % 900 + 100}.{n % 899 + 100}.{n % 997:03}", f"{n % 90 + 10} {n % 899 + 100} {n % 997:03}",
            f"{year}-{month:02}-{day:02} {n % 24:02}"]


def examples(text: str, strict_too: bool = True) -> list[tuple[list[float], float]]:
    """Features and label of the text's proposals, and of spans put where its strict ones are.

    Without ``strict_too`` the strict spans themselves, which always count, are left out.
    """
    strict = strict_spans(text)
    places = {(k, a, b) for k, a, b in strict}
    out = []
    for span in propose(text):
        near = any(k == span[0] and a < span[2] and span[1] < b for k, a, b in places)
        if span in places and strict_too or not near and not may_be_loosened(span[0], text[span[1]:span[2]]):
            out.append((describe(text, span), float(span in places)))
    for n, (kind, a, b) in enumerate(strict):
        loose = loosen(kind, text[a:b], n + a)
        around = (text[max(0, a - 30):a], text[b:b + 2])
        changed = re.sub("[0-9]$", lambda m: str((int(m[0]) + 1) % 10), loose)
        rewritten = [(other, loose, float(other == kind)) for other in KINDS] + [(kind, changed, 0.0)] * (kind == "card")
        rewritten += [(other, found, 0.0) for found in lookalikes(a + n) for other in KINDS[1:]]
        for other, found, label in rewritten:
            span = (other, len(around[0]), len(around[0]) + len(found))
            out.append((describe(around[0] + found + around[1], span), label))
    return out


@dataclass
class Trees:
    """Boosted trees as nested tuples (feature, threshold, left, right) with numbers as leaves, and a threshold by kind."""

    trees: list = field(default_factory=list)
    weights: list[float] = field(default_factory=list)
    thresholds: dict[str, float] = field(default_factory=dict)

    def score(self, features: list[float]) -> float:
        total = 0.0
        for weight, node in zip(self.weights, self.trees):
            while isinstance(node, tuple):
                node = node[2] if features[node[0]] <= node[1] else node[3]
            total += weight * node
        return total

    def spans(self, text: str | None) -> tuple[list[Span], list[Span]]:
        """Strict spans, and all spans that count; of looser ones, those that overlap no other span."""
        if not text:
            return [], []
        strict = strict_spans(text)
        added = []
        if self.thresholds:
            taken = [(a, b) for _, a, b in strict]
            scored = [(self.score(describe(text, s)), s) for s in propose(text)
                      if s[0] in self.thresholds and not any(a < s[2] and s[1] < b for a, b in taken)]
            for score, span in sorted(scored, key=lambda x: (-x[0], x[1])):
                if score >= self.thresholds[span[0]] and not any(a < span[2] and span[1] < b for _, a, b in added):
                    added.append(span)
        return strict, sorted(strict + added, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def learn_personal_data(docs: DataFrame, texts: int = TEXTS, precision: float = PRECISION, text_col: str = "text") -> Trees:
    """Grows the trees on sampled texts, and sets the thresholds on a third of all texts, which the trees never see."""
    from pyspark.ml.classification import GBTClassifier
    from pyspark.ml.functions import array_to_vector

    likely = docs.where(F.col(text_col).rlike("@|[0-9][0-9 ().-]{5}")).select(F.col(text_col).alias("text"))
    total = likely.count()
    draw = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / float(1 << 30)
    held_out = F.crc32("text") % 3 == 2

    def read(frames):
        import pandas as pd

        for frame in frames:
            yield pd.DataFrame([row for text in frame["text"] for row in examples(text)], columns=["x", "label"])

    grown = likely.where((draw * total < texts) & ~held_out).mapInPandas(read, "x array<double>, label double")
    grown = grown.withColumn("features", array_to_vector("x")).checkpoint()
    counts = {r["label"]: r["n"] for r in grown.groupBy("label").agg(F.count("*").alias("n")).collect()}
    if min(counts.get(0.0, 0), counts.get(1.0, 0)) < FEWEST_EXAMPLES:
        return Trees()
    model = GBTClassifier(maxIter=15, maxDepth=5, seed=1, stepSize=0.3).fit(grown)
    out = Trees([_nodes(t._call_java("rootNode")) for t in model.trees], list(model.treeWeights))
    out.thresholds = _thresholds(likely.where(held_out), out, precision)
    return out


def _thresholds(texts: DataFrame, trees: Trees, precision: float) -> dict[str, float]:
    """By kind, the lowest score from which on enough examples in ``texts`` are right, in steps of ``1 / STEPS``."""
    def read(frames):
        import pandas as pd

        n, right = Counter(), Counter()
        for frame in frames:
            for text in frame["text"]:
                for x, label in examples(text, strict_too=False):
                    place = int(x[0]), math.floor(trees.score(x) * STEPS)
                    n[place] += 1
                    right[place] += int(label)
        yield pd.DataFrame([(*place, n[place], right[place]) for place in n], columns=["kind", "step", "n", "right"])

    counts = texts.mapInPandas(read, "kind int, step int, n long, right long").groupBy("kind", "step").agg(
        F.sum("n").alias("n"), F.sum("right").alias("right"))
    out: dict[str, float] = {}
    n, right = Counter(), Counter()
    for row in sorted(counts.collect(), key=lambda r: -r["step"]):  # scores have a small range, whatever the number of texts
        kind = KINDS[row["kind"]]
        n[kind] += row["n"]
        right[kind] += row["right"]
        if right[kind] >= precision * n[kind] and n[kind] >= FEWEST_EXAMPLES:
            out[kind] = row["step"] / STEPS
    return out


def _nodes(node):
    """A tree of the fitted model as nested tuples."""
    if node.subtreeDepth() == 0:
        return node.prediction()
    split = node.split()
    return split.featureIndex(), split.threshold(), _nodes(node.leftChild()), _nodes(node.rightChild())


FOUND = T.ArrayType(T.StructType([
    T.StructField("kind", T.StringType()), T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType()),
    T.StructField("strict", T.BooleanType())]), False)


def find_personal_data(docs: DataFrame, trees: Trees, text_col: str = "text", spans: str = "spans") -> DataFrame:
    """``docs`` with the spans found in each text, in code points, the end exclusive. A column named ``spans`` in ``docs`` is replaced."""
    import pyarrow as pa

    docs = docs.drop(spans)
    schema = T.StructType([*docs.schema.fields, T.StructField(spans, FOUND)])
    at, names = docs.columns.index(text_col), [*docs.columns, spans]

    def read(batches):
        from pyspark.sql.pandas.types import to_arrow_type

        kind = to_arrow_type(FOUND)
        for batch in batches:
            found = []
            for text in batch.column(at).to_pylist():
                strict, every = trees.spans(text)
                found.append([{"kind": k, "start": a, "end": b, "strict": (k, a, b) in strict} for k, a, b in every])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, kind)], names=names)

    return docs.mapInArrow(in_slices(read), schema)


def redact(docs: DataFrame, trees: Trees, text_col: str = "text") -> DataFrame:
    """``docs`` with every span replaced by its kind, such as ``[EMAIL]``; texts without any stay as they are."""
    import pyarrow as pa

    at, names = docs.columns.index(text_col), docs.columns

    def read(batches):
        for batch in batches:
            texts = [replaced(t, trees.spans(t)[1]) if t else t for t in batch.column(at).to_pylist()]
            arrays = list(batch.columns)
            arrays[at] = pa.array(texts, arrays[at].type)
            yield pa.RecordBatch.from_arrays(arrays, names=names)

    return docs.mapInArrow(in_slices(read), docs.schema)


def replaced(text: str, spans: list[Span]) -> str:
    """The text with spans replaced; of overlapping ones, the whole stretch by the first kind."""
    out, at = [], 0
    for kind, begin, end in spans:
        if begin >= at:
            out += [text[at:begin], f"[{kind.upper()}]"]
        at = max(at, end)
    return "".join([*out, text[at:]])
