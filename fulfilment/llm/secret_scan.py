"""Finds secrets: known notations, and strings too random to be anything else.

A run of letters, digits and the marks of Base64 is a candidate if a random string like it would have at
least ``MIN_BITS`` bits. Its characters tell the encoding. Three tests ask whether it is a random string of
that encoding: whether all symbols are equally frequent (chi-squared), whether high and low ones alternate
often enough (runs), and whether neighbours are unrelated (serial correlation). Fisher's method makes
one probability of the three.

Ordinary strings pass such tests by chance, the shorter the more often. How often is measured with the
corpus itself: words of every text are written as one string, in ways that are usual for identifiers,
paths and bytes. For each encoding and class of length, the least random string accepted is the one
at which the ordinary strings expected to pass are still at most ``FALSE_SHARE`` of all accepted ones
(Benjamini-Hochberg, with measured instead of assumed probabilities).

A text that is null or empty has no spans. Repeated rows are treated alike and count each time.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Notations of secrets that always count; the parts of a match that must have a minimum length are its groups ``value``.
ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?(?P<value>[A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
KINDS = ("assign", "access", "hex", "random")
MIN_VALUE = 6

CANDIDATE = re.compile(r"[A-Za-z0-9+/_-]{16,}")
MIN_BITS = 80
#: The share of ordinary strings among the accepted ones that is tolerated.
FALSE_SHARE = 0.05
#: One ordinary string is made for so many words of every text.
WORDS_PER_STRING = 100
#: Classes of length, in characters.
LENGTHS = (16, 20, 28, 40, 64)
#: Probabilities are counted by their decimal logarithm, in steps of a tenth down to 10^-8.
STEPS = 80

DIGITS, LOWER = "0123456789", "abcdefghijklmnopqrstuvwxyz"
#: Encodings, the one with the fewest symbols first.
ENCODINGS = {
    "hex": DIGITS + "abcdef", "HEX": DIGITS + "ABCDEF", "base32": LOWER.upper() + "234567", "base36": DIGITS + LOWER,
    "BASE36": DIGITS + LOWER.upper(), "base62": DIGITS + LOWER.upper() + LOWER,
    "base64": LOWER.upper() + LOWER + DIGITS + "+/", "base64url": LOWER.upper() + LOWER + DIGITS + "-_",
}
VALUES = {name: {c: i for i, c in enumerate(symbols)} for name, symbols in ENCODINGS.items()}


def encoding_of(string: str) -> str | None:
    """The smallest encoding that has all characters of the string; None for digits alone, and if there is no such encoding."""
    used = set(string)
    if used <= set(DIGITS):
        return None
    return next((name for name, values in VALUES.items() if used <= values.keys()), None)


def _beyond(z: float) -> float:
    """The probability of a standard normal value further from 0."""
    return math.erfc(abs(z) / math.sqrt(2))


def uniformity(counts: list[int], symbols: int) -> float:
    """The probability of symbol counts at least as uneven, if all are equally likely."""
    n = sum(counts)
    mean, variance = symbols - 1, 2 * (symbols - 1) * (n - 1) / n
    # Few characters for many symbols: a scaled chi-squared with the statistic's true mean and variance.
    scale, degrees = variance / (2 * mean), 2 * mean * mean / variance
    x = (sum(c * c for c in counts) * symbols / n - n) / scale
    cube, spread = (x / degrees) ** (1 / 3), 2 / (9 * degrees)
    return 0.5 * math.erfc((cube - 1 + spread) / math.sqrt(2 * spread))


def alternation(high: list[bool]) -> float:
    """The probability of a number of runs of high and low symbols at least as unusual, if their order is random."""
    n, ones = len(high), sum(high)
    expected = 2 * ones * (n - ones) / n + 1
    variance = (expected - 1) * (expected - 2) / (n - 1)
    if variance <= 0:  # all high or all low
        return 2.0 ** (1 - n)
    runs = 1 + sum(a != b for a, b in zip(high, high[1:]))
    return _beyond((runs - expected) / math.sqrt(variance))


def independence(values: list[int]) -> float:
    """The probability of a correlation of neighbours at least as strong, if they are unrelated."""
    n, mean = len(values), sum(values) / len(values)
    off = [v - mean for v in values]
    square = sum(x * x for x in off)
    if not square:
        return 0.0
    return _beyond((sum(a * b for a, b in zip(off, off[1:])) / square + 1 / n) * math.sqrt(n))


def randomness(string: str, encoding: str) -> float:
    """The probability that a random string of the encoding looks at most as random as this one."""
    values = [VALUES[encoding][c] for c in string]
    symbols = len(ENCODINGS[encoding])
    tests = (uniformity([string.count(c) for c in set(string)], symbols), alternation([2 * v >= symbols for v in values]),
             independence(values))
    half = -sum(math.log(max(p, 1e-300)) for p in tests)
    return math.exp(-half) * (1 + half + half * half / 2)


def judge(string: str) -> tuple[str, int] | None:
    """The string's group (encoding and class of length) and step of probability; None if it is no candidate."""
    encoding = encoding_of(string)
    if encoding is None or len(string) < LENGTHS[0] or len(string) * math.log2(len(ENCODINGS[encoding])) < MIN_BITS:
        return None
    p = max(randomness(string, encoding), 1e-300)
    return f"{encoding} {max(x for x in LENGTHS if x <= len(string))}", min(int(-10 * math.log10(p)), STEPS)


def ordinary_strings(text: str):
    """Strings that hold nothing but neighbouring words of the text, written in turn in different ways and lengths."""
    words = re.findall(r"[A-Za-z0-9]+", text)
    for turn, at in enumerate(range(0, len(words), WORDS_PER_STRING), len(words)):  # short texts differ too
        size, way = LENGTHS[turn % 5] + turn % 4, turn % 6
        some = words[at:at + size]
        if way == 5:
            string = " ".join(some).encode().hex()
        elif way == 4:
            string = "".join(word.capitalize() for word in some)
        else:
            string = ("", "-", "_", "/")[way].join(some)
        yield string[:size]


def known_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, place of the kind in ``KINDS``, end) of the known notations."""
    spans = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m["value"]) >= MIN_VALUE]
    spans += [(m.start(), kind, m.end()) for kind, pattern in ((1, ACCESS), (2, HEX)) for m in pattern.finditer(text)]
    return sorted(spans)


def _scan(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Every document's known spans, its candidates, and how random its ordinary strings look."""
    import pyarrow as pa

    found = "array<struct<start:int,rank:int,end:int,in:string,step:int>>"

    def scan(batches):
        from pyspark.sql.pandas.types import to_arrow_schema

        arrow = to_arrow_schema(schema)
        for batch in batches:
            spans, strings = [], []
            for value in batch.column(1):
                text = value.as_py() or ""
                known = known_spans(text)
                rows = [(start, kind, end, None, None) for start, kind, end in known]
                for m in CANDIDATE.finditer(text):
                    if not any(start < m.end() and m.start() < end for start, _, end in known):
                        judged = judge(m[0])
                        if judged:
                            rows.append((m.start(), KINDS.index("random"), m.end(), *judged))
                spans.append([dict(zip(("start", "rank", "end", "in", "step"), row)) for row in sorted(rows, key=lambda r: r[:3])])
                strings.append([{"in": x[0], "step": x[1]} for x in map(judge, ordinary_strings(text)) if x])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, arrow.types[1]), pa.array(strings, arrow.types[2])], schema=arrow)

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col))
    schema = rows.limit(0).select("id", F.lit(None).cast(found).alias("spans"),
                                  F.lit(None).cast("array<struct<in:string,step:int>>").alias("ordinary")).schema
    return rows.mapInArrow(scan, schema)


def accepted_steps(candidates: dict[int, int], ordinary: dict[int, int], share: float = FALSE_SHARE) -> int:
    """The largest step at which enough candidates pass for the ordinary ones expected among them; -1 if there is none."""
    total, known, passed, by_chance, last = sum(candidates.values()), sum(ordinary.values()), 0, 0, -1
    for step in range(STEPS):
        passed += candidates.get(step, 0)
        by_chance += ordinary.get(step, 0)
        if passed and total * (1 + by_chance) / (1 + known) <= share * passed:
            last = step
    return last


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The ``spans`` of every document by start: kind, start and end in characters.

    Spans of known notations always count. Those of kind ``random`` were accepted by the tests and overlap none of them.
    """
    scanned = _scan(docs, id_col, text_col).checkpoint()  # a few numbers a text, read twice
    counted = scanned.select(F.explode("spans").alias("x"), F.lit(True).alias("candidate")).unionByName(
        scanned.select(F.explode("ordinary").alias("x"), F.lit(False).alias("candidate")).select(
            F.struct(*[F.lit(None).cast("int").alias(c) for c in ("start", "rank", "end")], "x.in", "x.step").alias("x"), "candidate"))
    counts: dict[str, tuple[dict, dict]] = {}
    rows = counted.where("x.in is not null").groupBy("x.in", "x.step", "candidate").agg(F.count("*").alias("n"))
    for row in rows.collect():  # at most two numbers for each encoding, class of length and step
        counts.setdefault(row["in"], ({}, {}))[0 if row["candidate"] else 1][row["step"]] = row["n"]
    limits = [(group, accepted_steps(*both)) for group, both in counts.items()]
    limit = F.create_map(*[F.lit(x) for pair in limits for x in pair]) if limits else F.lit(None).cast("map<string,int>")
    passed = F.filter("spans", lambda s: s["in"].isNull() | (s["step"] <= limit[s["in"]]))
    kinds = F.array(*map(F.lit, KINDS))
    return scanned.select(F.col("id").alias(id_col), F.transform(passed, lambda s: F.struct(
        kinds[s["rank"]].alias("kind"), s["start"].alias("start"), s["end"].alias("end"))).alias("spans"))
