"""Removes benchmark passages from training texts.

A generalised suffix automaton of the benchmark items reads every text once, word by word, and
knows at each word the longest passage of any item that ends there. Passages of ``window`` words
or more count as leaked; an item shorter than that counts when it occurs as a whole.

Words are runs of ASCII letters, digits and non-ASCII characters, compared in lower case (A-Z).
A null or empty text has no words and no matches; items without words match nothing; repeated
items count once by id. Rows stay as they are, repeated ones too, and need no unique id.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fulfilment.llm.batches import in_slices, unused

#: Benchmark words one automaton holds (about 100 MB in a Python worker); larger sets are read in several blocks.
BLOCK_WORDS = 100_000

_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")

MATCHES = T.StructType([
    T.StructField("n_words", T.LongType(), False),
    T.StructField("spans", T.ArrayType(T.StructType([
        T.StructField("first", T.IntegerType()), T.StructField("end", T.IntegerType()),
        T.StructField("longest", T.IntegerType())])), False),
    T.StructField("items", T.ArrayType(T.StringType()), False),
])


def words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").translate(_FOLD).split()


class Passages:
    """The automaton: every state stands for passages that end at the same places of the items."""

    def __init__(self, items: list[tuple[str | None, list[bytes]]], window: int):
        self.window = window
        self.next: list[dict[bytes, int]] = [{}]
        self.link = [-1]
        self.length = [0]
        for _, ws in items:
            last = 0
            for w in ws:
                last = self._extend(last, w)
        self.items: dict[int, set] = {}  # by state: the items that hold its passage of window words, or are it
        whole = set()
        for item, ws in items:
            if ws:
                for end, state in self._windows(ws):
                    self.items.setdefault(state, set()).add(item)
                    if end < window:
                        whole.add(state)
        # The least match length at which a state completes a window.
        self.least = [0] * len(self.next)
        self.below = [0] * len(self.next)  # the nearest linked state that is a whole short item
        for s in sorted(range(1, len(self.next)), key=self.length.__getitem__):
            up = self.link[s]
            self.below[s] = up if up in whole else self.below[up]
            self.least[s] = (1 if self.below[s] else self.length[s] if s in whole
                             else window if self.length[s] >= window else 1 << 60)

    def _extend(self, last: int, w: bytes) -> int:
        nxt, link, length = self.next, self.link, self.length
        known = nxt[last].get(w)
        if known is not None and length[known] == length[last] + 1:
            return known
        if known is not None:
            return self._split(last, w, known)
        new = len(nxt)
        nxt.append({})
        link.append(0)
        length.append(length[last] + 1)
        p = last
        while p >= 0 and w not in nxt[p]:
            nxt[p][w] = new
            p = link[p]
        if p >= 0:
            q = nxt[p][w]
            link[new] = q if length[q] == length[p] + 1 else self._split(p, w, q)
        return new

    def _split(self, p: int, w: bytes, q: int) -> int:
        """A state of its own for the passages of ``q`` that also end elsewhere."""
        nxt, link, length = self.next, self.link, self.length
        copy = len(nxt)
        nxt.append(dict(nxt[q]))
        link.append(link[q])
        length.append(length[p] + 1)
        link[q] = copy
        while p >= 0 and nxt[p].get(w) == q:
            nxt[p][w] = copy
            p = link[p]
        return copy

    def _windows(self, ws: list[bytes]) -> Iterator[tuple[int, int]]:
        """The states of an item's windows: of the whole item if it is shorter than one."""
        size, state = min(self.window, len(ws)), 0
        for i, w in enumerate(ws, 1):
            state = self.next[state][w]
            while self.length[self.link[state]] >= size:
                state = self.link[state]
            if i >= size:
                yield size, state

    def read(self, ws: list[bytes]) -> tuple[list[tuple[int, int, int]], set]:
        """Hit word ranges (first, end, longest match) in order, and the ids of the items that occur."""
        nxt, link, length, least, window = self.next, self.link, self.length, self.least, self.window
        spans: list[tuple[int, int, int]] = []
        items: set = set()
        state, match = 0, 0
        for i, w in enumerate(ws):
            to = nxt[state].get(w)
            if to is None:
                if not state:
                    continue
                while to is None and state:
                    state = link[state]
                    to = nxt[state].get(w)
                match = length[state]
                if to is None:
                    continue
            state = to
            match += 1
            if match < least[state]:
                continue
            found, size = state, 0
            if match >= window:
                while length[link[found]] >= window:
                    found = link[found]
                size = window
                items |= self.items.get(found, set())
            elif match == length[found] and found in self.items:
                size = match
                items |= self.items[found]
            found = self.below[found]
            while found:
                size = max(size, length[found])
                items |= self.items[found]
                found = self.below[found]
            first = i + 1 - size
            longest = match
            while spans and spans[-1][1] >= first:
                before, _, longest_before = spans.pop()
                first, longest = min(first, before), max(longest, longest_before)
            spans.append((first, i + 1, longest))
        return spans, items


def item_blocks(items: DataFrame, window: int, item_col: str, text_col: str) -> Iterator[list[tuple[str | None, list[bytes]]]]:
    """The items' words in blocks of at most BLOCK_WORDS; a longer item continues in the next, no window lost."""
    block, held = [], 0
    for item, text in items.select(F.col(item_col).cast("string"), text_col).toLocalIterator():
        ws = words(text)
        while ws:
            part, rest = ws[:BLOCK_WORDS], ws[BLOCK_WORDS - window + 1:] if len(ws) > BLOCK_WORDS else []
            if held and held + len(part) > BLOCK_WORDS:
                yield block
                block, held = [], 0
            block.append((item, part))
            held += len(part)
            ws = rest
    if block:
        yield block


def _merged(spans: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    out: list[tuple[int, int, int]] = []
    for first, end, longest in sorted(spans):
        if out and first <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]), max(longest, out[-1][2]))
        else:
            out.append((first, end, longest))
    return out


def match_passages(docs: DataFrame, items: DataFrame, window: int = 10, text_col: str = "text",
                   item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """``docs`` with a column ``match``: the words of the text, the hit word ranges and the items that occur.

    A column of that name in ``docs`` is replaced.
    """
    return _read_passages(docs.drop("match"), items, window, text_col, item_col, item_text_col, "match")


def _read_passages(docs: DataFrame, items: DataFrame, window: int, text_col: str, item_col: str, item_text_col: str,
                   match: str, finish=None) -> DataFrame:
    """``docs`` with the matches in a column named ``match``, or what ``finish`` makes of the columns and matches of some rows.

    The benchmark is read in blocks of bounded size, each against every document; one block,
    the usual case, takes a single pass without a shuffle. ``finish`` runs in the last one.
    """
    import pyarrow as pa

    schema = T.StructType([*docs.schema.fields, T.StructField(match, MATCHES)])
    at = docs.columns.index(text_col)

    def reading(block, again: bool, last: bool):
        def read(batches):
            from pyspark.sql.pandas.types import to_arrow_schema

            passages, kind = Passages(block, window), to_arrow_schema(schema).field(match).type
            for batch in batches:
                before = batch.column(len(schema) - 1).to_pylist() if again else None
                rows = []
                for k, text in enumerate(batch.column(at).to_pylist()):
                    ws = words(text)
                    spans, found = passages.read(ws)
                    found.discard(None)
                    if again:
                        spans = _merged(spans + [(s["first"], s["end"], s["longest"]) for s in before[k]["spans"]])
                        found |= set(before[k]["items"])
                    rows.append({"n_words": len(ws), "items": sorted(found), "spans": [
                        {"first": a, "end": b, "longest": n} for a, b, n in spans]})
                own = batch.columns[:len(schema) - 1]
                yield finish(own, rows) if last and finish else pa.RecordBatch.from_arrays(
                    [*own, pa.array(rows, kind)], names=[f.name for f in schema])
        return in_slices(read)

    blocks = item_blocks(items, window, item_col, item_text_col)
    block, again = next(blocks, []), False
    for following in blocks:
        docs = docs.mapInArrow(reading(block, again, False), schema).checkpoint()
        block, again = following, True
    return docs.mapInArrow(reading(block, again, True), T.StructType(schema.fields[:-1]) if finish else schema)


def hit_words(match: str = "match"):
    """How many of a text's words lie in matched passages."""
    return F.aggregate(F.col(match)["spans"], F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["first"])


def remove_passages(docs: DataFrame, items: DataFrame, window: int = 10, max_share: float = 0.5, text_col: str = "text",
                    item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """``docs`` without the matched passages; texts of which more than ``max_share`` matched go altogether.

    Clean texts stay as they are, null ones too.
    """
    import pyarrow as pa

    names, at = docs.columns, docs.columns.index(text_col)

    def cut(columns: list, matches: list[dict]):
        texts, kept = columns[at].to_pylist(), []
        for k, match in enumerate(matches):
            if match["spans"]:
                texts[k] = without(texts[k], [(s["first"], s["end"]) for s in match["spans"]])
            kept.append(sum(s["end"] - s["first"] for s in match["spans"]) <= max_share * match["n_words"])
        columns = [*columns[:at], pa.array(texts, columns[at].type), *columns[at + 1:]]
        return pa.RecordBatch.from_arrays(columns, names=names).filter(pa.array(kept, pa.bool_()))

    return _read_passages(docs, items, window, text_col, item_col, item_text_col, unused("match", names), cut)


def without(text: str, spans: list[tuple[int, int]]) -> str:
    """The text without the characters from each span's first word to its last."""
    places = [m.span() for m in _WORD.finditer(text)]
    kept, at = [], 0
    for first, end in spans:
        kept.append(text[at:places[first][0]])
        at = places[end - 1][1]
    return "".join([*kept, text[at:]])
