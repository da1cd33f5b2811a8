"""Finds near-duplicate texts: all that reach each other by links of high word n-gram Jaccard similarity.

Shingles are ordered from rare to frequent, the same way for all texts. Two similar texts must
share one shingle among the first few of each, their prefixes; if both prefixes are longer by
``m - 1`` shingles, they must share ``m``. Every text picks the ``m`` with the least estimated
number of candidates: one where its prefix is rare, more where it holds frequent shingles. Only
texts that share enough are compared, and they are compared exactly, word by word.

Texts with the same words form one class from the start, so copies cost nothing. The classes that
share a prefix shingle are first compared with one of them; most links of a large group show here.
Then only pairs in different components remain, and all of these that share enough are compared.

Words are runs of anything but ASCII white space, compared in lower case (A-Z); a text with fewer
words than a shingle has one shingle of all its words. A null or empty text has none, is linked
with nothing and is a component of its own. Repeated rows are copies. Ids may be null or repeated.
"""

from __future__ import annotations

import zlib

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fulfilment.llm.batches import in_slices, unused
from fulfilment.llm.components import connected_components

#: Counters that estimate how many texts hold a shingle (4 MB, whatever the number of texts), in rows of so many.
COUNTERS, ROW = 1 << 20, 1 << 14
#: Bytes of text that are hashed together.
PIECE = 1 << 19
#: Words of more bytes are hashed one by one.
LONG_WORD = 64
#: The most shingles that two prefixes may have to share.
MOST_SHARED = 4
#: What comparing two texts adds to the cost of listing them together: few of the listed pairs are compared.
COMPARING = 0.1
#: Texts listed together under one shingle; a longer list is split over several tasks.
LIST = 1000
#: The part of a list that is not split.
WHOLE = -1
#: Up to so many texts to compare, their keys (about 50 bytes each) are broadcast, which spares shuffling all texts.
BROADCAST_KEYS = 1_000_000

KEY = "struct<hi:long,lo:long>"


def lower_case(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "replace").lower()


def split_words(text: str | None) -> list[bytes]:
    return lower_case(text).split()


def text_keys(texts: list[bytes]):
    """A row of two 64-bit numbers for each lower-cased text, which stand for its words in order."""
    from hashlib import md5

    import numpy as np

    digests = [md5(b" ".join(text.split()), usedforsecurity=False).digest() for text in texts]
    return np.frombuffer(b"".join(digests), "<i8").reshape(-1, 2)


def _pieces(batches, column: int):
    """Slices of Arrow batches with their lower-cased texts: ``PIECE`` bytes of them, beside the first text."""
    import numpy as np

    for batch in batches:
        texts = [lower_case(text) for text in batch.column(column).to_pylist()]
        piece = np.cumsum([len(text) for text in texts]) // PIECE
        starts = [0, *(np.flatnonzero(np.diff(piece)) + 1).tolist(), len(texts)]
        for start, end in zip(starts, starts[1:]):
            if start < end:
                yield batch.slice(start, end - start), texts[start:end]


def mixed(values):
    """Spreads every bit of 64-bit numbers over all bits, one to one."""
    import numpy as np

    for factor in (0xFF51AFD7ED558CCD, 0xC4CEB9FE1A85EC53):
        values = (values ^ (values >> np.uint64(33))) * np.uint64(factor)
    return values ^ (values >> np.uint64(33))


def ranges(starts, sizes):
    """The positions ``start`` to ``start + size - 1`` of every range, one range after the other."""
    import numpy as np

    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def word_hashes(texts: list[bytes]):
    """The words of lower-cased texts as 64-bit hashes, and the number of words in each text."""
    import numpy as np
    from xxhash import xxh3_64_intdigest

    joined = b" ".join([*texts, b" " * 8])  # eight bytes can be read from any place in a word
    spaces = np.zeros(256, bool)
    spaces[list(b" \t\n\r\v\f")] = True
    outside = np.concatenate([[True], spaces[np.frombuffer(joined, np.uint8)]])
    edges = np.flatnonzero(outside[1:] != outside[:-1])
    starts, sizes = edges[::2], edges[1::2] - edges[::2]

    eight = np.ndarray(len(joined) - 7, "<u8", joined, strides=(1,))
    masks = np.array([(1 << 8 * k) - 1 for k in range(9)], np.uint64)
    hashes = sizes.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    for at in range(0, LONG_WORD, 8):
        more = np.flatnonzero(sizes > at)
        if not len(more):
            break
        hashes[more] = mixed(hashes[more] ^ (eight[starts[more] + at] & masks[np.minimum(sizes[more] - at, 8)]))
    for i in np.flatnonzero(sizes > LONG_WORD):
        hashes[i] = xxh3_64_intdigest(joined[starts[i]:starts[i] + sizes[i]])
    ends = np.searchsorted(starts, np.cumsum([len(text) + 1 for text in texts]))
    return hashes, np.diff(ends, prepend=0)


def shingle_hashes(texts: list[bytes], n: int):
    """The shingles of lower-cased texts as 64-bit hashes, repeats included, and their number in each text."""
    import numpy as np

    words, counts = word_hashes(texts)
    found = np.where(counts > 0, np.maximum(counts - n + 1, 1), 0)
    at, sizes = ranges(np.cumsum(counts) - counts, found), np.repeat(np.minimum(counts, n), found)
    words, out = np.append(words, np.zeros(n, np.uint64)), np.zeros(len(at), np.uint64)
    for i in range(min(n, counts.max(initial=0))):  # mixes after every word, so that their order matters
        longer = (out ^ words[at + i]) * np.uint64(0x9E3779B97F4A7C15)
        longer ^= longer >> np.uint64(29)
        out = np.where(i < sizes, longer, out)
    return out, found


def distinct(values, counts):
    """The distinct values of each text in ascending order, and their number in each text."""
    import numpy as np

    ends = np.cumsum(counts)
    for start, end in zip((ends - counts).tolist(), ends.tolist()):
        values[start:end].sort()
    new = np.append(True, values[1:] != values[:-1])[:len(values)]
    new[(ends - counts)[counts > 0]] = True
    before = np.append(0, np.cumsum(new))
    return values[new], before[ends] - before[ends - counts]


def shingles(words: list[bytes], n: int) -> set:
    return set(zip(*[words[i:] for i in range(n)])) if len(words) >= n else {tuple(words)} if words else set()


def _survey(docs: DataFrame, n: int) -> DataFrame:
    """A row per text with its key and number of shingles; and rows of shingle counters from every task."""
    import pyarrow as pa

    schema = T.StructType.fromDDL(f"key {KEY}, n_shingles long, row int, counters binary")
    schema = T.StructType([*(T.StructField(f.name, f.dataType) for f in docs.schema.fields[:2]), *schema.fields])

    def survey(batches):
        import numpy as np
        from pyspark.sql.pandas.types import to_arrow_schema

        arrow, counters = to_arrow_schema(schema), np.zeros(COUNTERS, np.uint32)
        for batch, texts in _pieces(batches, 2):
            found, sizes = distinct(*shingle_hashes(texts, n))
            np.add.at(counters, (found % np.uint64(COUNTERS)).astype(np.int64), np.uint32(1))
            keys = pa.StructArray.from_arrays([pa.array(x) for x in text_keys(texts).T], fields=list(arrow.field("key").type))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), keys, pa.array(sizes, pa.int64()),
                                              pa.nulls(len(texts), pa.int32()), pa.nulls(len(texts), pa.binary())], schema=arrow)
        parts = [(i, part) for i, part in enumerate(counters.reshape(-1, ROW)) if part.any()]
        yield pa.RecordBatch.from_arrays(
            [pa.nulls(len(parts), t) for t in arrow.types[:4]]
            + [pa.array([i for i, _ in parts], pa.int32()), pa.array([zlib.compress(x.tobytes(), 1) for _, x in parts], pa.binary())],
            schema=arrow)

    return docs.mapInArrow(in_slices(survey), schema)


def _sum_counters(rows: DataFrame) -> dict[int, bytes]:
    """The counters of all tasks added up, row by row of the table."""
    def add(frames):
        import numpy as np
        import pandas as pd

        sums: dict[int, np.ndarray] = {}
        for frame in frames:
            for row, packed in zip(frame["row"], frame["counters"]):
                part = np.frombuffer(zlib.decompress(packed), np.uint32)
                sums[row] = sums[row] + part if row in sums else part.astype(np.uint64)
        yield pd.DataFrame({"row": list(sums), "counters": [s.astype(np.uint64).tobytes() for s in sums.values()]})

    added = rows.select("row", "counters").repartition("row").mapInPandas(add, "row int, counters binary")
    return {r["row"]: bytes(r["counters"]) for r in added.collect()}


def _by_rarity(counters: dict[int, bytes]):
    """The place of each counter among all, from low to high, and the counters in that order."""
    import numpy as np

    table, place = np.zeros(COUNTERS, np.int64), np.zeros(COUNTERS, np.uint32)
    for row, part in counters.items():
        table[row * ROW:(row + 1) * ROW] = np.frombuffer(part, np.int64)
    order = np.argsort(table, kind="stable")
    place[order] = np.arange(COUNTERS)
    return place, table[order]


def _prefixes(texts: DataFrame, n: int, percent: int, counters: dict[int, bytes]) -> DataFrame:
    """A row per prefix shingle: the text's key, number of shingles, the shingle's place and how many must be shared."""
    import pyarrow as pa

    shared = texts.sparkSession.sparkContext.broadcast(counters)  # COUNTERS numbers at most
    schema = T.StructType.fromDDL(f"shingle long, part int, entry struct<key:{KEY},n:int,i:int,m:int>")

    def prefixes(batches):
        import numpy as np
        from pyspark.sql.pandas.types import to_arrow_schema

        arrow, (place, table) = to_arrow_schema(schema), _by_rarity(shared.value)
        usual = int(table.mean())  # what a counter holds anyway, from shingles that share it
        rest = np.uint64(2**64 // COUNTERS)  # hashes that share a counter
        entry = arrow.field("entry").type
        for _, texts in _pieces(batches, 0):
            found, counts = shingle_hashes(texts, n)
            # The counter's place among all, then the rest of the hash: as numbers, these run from rare to frequent.
            found, counts = distinct(place[(found % np.uint64(COUNTERS)).astype(np.int64)] * rest + found // np.uint64(COUNTERS), counts)
            often = table[(found // rest).astype(np.int64)]
            cost = np.append(0, np.cumsum(np.maximum(often - usual, 0)))
            starts, least = np.cumsum(counts) - counts, -(-percent * counts // 100)
            first = counts - least
            # Every listed text is looked at; about one in m of them shares m shingles and is compared.
            costs = [(cost[starts + first + np.minimum(k + 1, least)] - cost[starts]) * (1 + COMPARING / (k + 1))
                     for k in range(MOST_SHARED)]
            m = 1 + np.argmin([np.where(k < least, c, np.inf) for k, c in enumerate(costs)], axis=0)
            sizes = np.where(counts > 0, first + m, 0)
            at, text = ranges(starts, sizes), np.repeat(np.arange(len(texts)), sizes)
            keys, lists = text_keys(texts)[text], np.maximum(1, -(-(often[at] - 2 * usual) // LIST))
            key = pa.StructArray.from_arrays([pa.array(x) for x in keys.T], fields=list(entry.field("key").type))
            entries = pa.StructArray.from_arrays(
                [key, *(pa.array(x.astype(np.int32)) for x in (counts[text], at - starts[text], m[text]))], fields=list(entry))
            parts = np.where(lists > 1, keys[:, 1] % lists, WHOLE).astype(np.int32)
            yield from pa.Table.from_arrays(
                [pa.array(found[at].view(np.int64)), pa.array(parts), entries], schema=arrow).to_batches(100_000)

    return texts.mapInArrow(in_slices(prefixes), schema)


def _texts(pairs: DataFrame, rows: DataFrame, found: DataFrame) -> DataFrame:
    """One text for each key among the pairs."""
    keys = pairs.select(F.explode(F.array("a", "b")).alias("key")).distinct()
    wanted = found.join(keys, "key", "left_semi").groupBy("key").agg(F.min("hash").alias("hash")).checkpoint()
    few = F.broadcast(wanted) if wanted.count() <= BROADCAST_KEYS else wanted
    return rows.join(few, "hash").groupBy("hash").agg(F.first("key").alias("key"), F.first("text").alias("text")).checkpoint()


def _may_match(n, i, m, other_n, other_i, other_m, percent: int):
    """Whether two texts that share a shingle at these places leave room for all shingles that they must share."""
    needed = F.ceil(percent * (n + other_n) / F.lit(100.0 + percent) - 1e-9)
    spare = F.least(m, other_m) - 1  # the shingle may be the last of so many more
    return (n - i + spare >= needed) & (other_n - other_i + spare >= needed) & (F.least(n, other_n) >= needed)


def _links(pairs: DataFrame, rows: DataFrame, found: DataFrame, n: int, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) of keys whose texts are similar enough, compared word by word."""
    pairs = pairs.checkpoint()
    texts = _texts(pairs, rows, found)

    def compare(frames):
        for frame in frames:
            last, one, keep = None, set(), []
            for a, b in zip(frame["text_a"], frame["text_b"]):
                if a != last:
                    last, one = a, shingles(split_words(a), n)
                other = shingles(split_words(b), n)
                both = len(one & other)
                keep.append(100 * both >= percent * (len(one) + len(other) - both))
            yield frame.loc[keep, ["a_hi", "a_lo", "b_hi", "b_lo"]]

    joined = pairs.join(texts.select(F.col("key").alias("b"), F.col("text").alias("text_b")), "b").join(
        texts.select(F.col("key").alias("a"), F.col("text").alias("text_a")), "a")
    flat = joined.select("a.hi", "a.lo", "b.hi", "b.lo", "text_a", "text_b").toDF("a_hi", "a_lo", "b_hi", "b_lo", "text_a", "text_b")
    found = flat.mapInPandas(compare, "a_hi long, a_lo long, b_hi long, b_lo long")
    return found.select(*[F.struct(F.col(f"{x}_hi").alias("hi"), F.col(f"{x}_lo").alias("lo")).alias(x) for x in "ab"])


def near_duplicates(docs: DataFrame, n: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id, number of shingles and component of every text.

    ``component_id`` is the smallest id among the texts it reaches by links of at least
    ``percent`` % Jaccard similarity between sets of word ``n``-grams. Counts and candidates use
    64-bit shingle hashes, of which two in one text coincide about once in 10^12 texts.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("hash"), F.col(text_col).alias("text"))
    survey = _survey(rows, n).checkpoint()
    found = survey.where("row is null").select("id", "hash", "key", "n_shingles")
    counters = _sum_counters(survey.where("row is not null"))

    lists = _prefixes(rows.select("text"), n, percent, counters).groupBy("shingle", "part").agg(F.collect_set("entry").alias("entries"))
    # A text alone in its list has no partner, unless the list is split: then they may be in other parts.
    entries = lists.where((F.col("part") != WHOLE) | (F.size("entries") > 1)).select("shingle", F.explode("entries").alias("e")).select("shingle", "e.*")
    entries = entries.checkpoint()

    first = F.min(F.struct("i", "n", "key", "m"))
    leaders = entries.groupBy("shingle").agg(first.alias("leader"))
    near = entries.join(leaders, "shingle").where(F.col("key") != F.col("leader.key")).where(
        _may_match(*[F.col(x) for x in ("n", "i", "m", "leader.n", "leader.i", "leader.m")], percent))
    near = near.groupBy("key", F.col("leader.key").alias("leader")).agg(F.count("*").alias("shared"), F.min("leader.i").alias("i"))
    near = near.groupBy("key").agg(  # the one that shares most, and the one with the fewest shingles of its own
        F.array_distinct(F.array(F.max(F.struct("shared", "leader"))["leader"], F.min(F.struct("i", "leader"))["leader"])).alias("leaders"))
    near = near.select("key", F.explode("leaders").alias("leader"))
    links = _links(near.select(F.col("leader").alias("a"), F.col("key").alias("b")), rows, found, n, percent).checkpoint()

    links = links.unionByName(_links(_open_pairs(entries, connected_components(links), percent), rows, found, n, percent)).checkpoint()
    roots = connected_components(links)

    classes = found.where("n_shingles > 0").groupBy("key").agg(F.min("id").alias("id")).join(
        roots.withColumnRenamed("node", "key"), "key", "left").withColumn("root", F.coalesce("root", "key"))
    smallest = classes.groupBy("root").agg(F.min("id").alias("component_id"))
    members = classes.join(smallest, "root").select("key", "component_id")
    return found.join(members, "key", "left").select(
        F.col("id").alias(id_col), "n_shingles",
        F.when(F.col("n_shingles") == 0, F.col("id")).otherwise(F.col("component_id")).alias("component_id"))


def _open_pairs(entries: DataFrame, roots: DataFrame, percent: int) -> DataFrame:
    """The pairs of different components that share enough prefix shingles to be similar."""
    placed = entries.join(roots.withColumnRenamed("node", "key"), "key", "left").withColumn("root", F.coalesce("root", "key"))
    mixed = placed.groupBy("shingle").agg(F.min("root").alias("low"), F.max("root").alias("high"),
                                          F.min(F.struct("i", "n", "root"))["root"].alias("main")).where("low != high")
    placed = placed.join(mixed.select("shingle", "main"), "shingle").checkpoint()
    # Of two components under one shingle, at least one is not the main one there.
    a, b = placed.where("root != main").alias("a"), placed.alias("b")
    places = [F.col(f"{side}.{x}") for side in "ab" for x in "nim"]
    pairs = a.join(b, F.col("a.shingle") == F.col("b.shingle")).where(
        (F.col("a.root") != F.col("b.root")) & ((F.col("b.root") == F.col("b.main")) | (F.col("a.key") < F.col("b.key")))
        & _may_match(*places, percent))
    m = F.least("a.m", "b.m")
    return pairs.select(F.least("a.key", "b.key").alias("a"), F.greatest("a.key", "b.key").alias("b"), m.alias("m")).groupBy(
        "a", "b").agg(F.count("*").alias("shared"), F.min("m").alias("m")).where("shared >= m").select("a", "b")


def keep_one_each(docs: DataFrame, n: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one text of every near-duplicate component: the one with the smallest id.

    Of rows with the same id one stays. Rows without an id all stay, as nothing tells them apart.
    """
    key = unused("id", docs.columns)
    found = near_duplicates(docs, n, percent, id_col, text_col).select(F.col(id_col).alias(key), "component_id").checkpoint()
    gone = found.where(F.col(key) != F.col("component_id")).select(key).distinct()
    twice = found.where(F.col(key) == F.col("component_id")).groupBy(key).agg(F.count("*").alias("n")).where("n > 1").select(key)
    gone, twice = (F.broadcast(x) if x.count() <= BROADCAST_KEYS else x for x in (gone, twice))
    kept = docs.join(gone, F.col(id_col) == F.col(key), "left_anti")
    again = kept.join(twice, F.col(id_col) == F.col(key), "left_semi").dropDuplicates([id_col])
    return kept.join(twice, F.col(id_col) == F.col(key), "left_anti").unionByName(again)
