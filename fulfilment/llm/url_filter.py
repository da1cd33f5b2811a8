"""Judges urls by rules on host and path, looked up in cascades of Bloom filters instead of joins.

A cascade knows every key that will ever be asked for. Its first filter encodes the listed keys;
the second those other keys that the first wrongly holds; the third the listed keys that the
second holds, and so on until none is left. A key is listed exactly when the first filter that
lacks it is an even one, so the answer has no errors although the filters are small.

A null url, or one without ``://``, has an empty host and path and fits no rule. Rules with a null
part are ignored; if a key is both allowed and blocked, it is blocked. Repeated rows stay.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

BITS_PER_KEY, HASHES = 10, 4
#: Bits a filter may have (1 MB) to travel within the query; longer lists are looked up by a join.
MAX_BITS = 1 << 23
#: Bits of the pieces in which Spark's bitmap functions build a filter.
PIECE = 32768


def _positions(key: Column, level: int, bits: int) -> list[Column]:
    return [F.pmod(F.xxhash64(key, F.lit(level * HASHES + i)), F.lit(bits)) for i in range(HASHES)]


def _encode(keys: DataFrame, level: int, bits: int) -> bytes:
    """The filter of all ``keys``: at most ``MAX_BITS``, whatever their number."""
    pieces = keys.select(F.explode(F.array(*_positions(F.col("key"), level, bits))).alias("at")).groupBy(
        F.floor(F.col("at") / PIECE).cast("int").alias("piece")).agg(
        F.bitmap_construct_agg(F.col("at") % PIECE).alias("bitmap")).collect()
    held = {r["piece"]: bytes(r["bitmap"]) for r in pieces}
    return b"".join(held.get(i, bytes(PIECE // 8)) for i in range(-(-bits // PIECE)))


def _holds(key: Column, level: int, filter_bytes: bytes, bits: int) -> Column:
    held = F.lit(bytearray(filter_bytes))

    def bit(at: Column) -> Column:
        byte = F.conv(F.hex(F.substring(held, F.floor(at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
        return F.getbit(byte, (at % 8).cast("int")) == 1

    return reduce(Column.__and__, [bit(at) for at in _positions(key, level, bits)])


class Cascade:
    """Exact membership of ``listed`` among ``universe``, two frames with one column ``key`` of strings."""

    def __init__(self, listed: DataFrame, universe: DataFrame):
        keys = listed.select("key", F.lit(True).alias("listed")).unionByName(universe.select("key", F.lit(False).alias("listed")))
        alive = keys.where(F.col("key").isNotNull()).groupBy("key").agg(F.max("listed").alias("listed")).checkpoint()
        self.levels: list[tuple[bytes, int]] = []
        self.listed: DataFrame | None = None
        side = True
        while (count := alive.where(F.col("listed") == side).count()):
            bits = max(64, -(-count * BITS_PER_KEY // 8) * 8)
            if bits > MAX_BITS:
                self.listed, self.levels = keys.where("listed").select("key").distinct(), []
                return
            level = len(self.levels)
            self.levels.append((_encode(alive.where(F.col("listed") == side), level, bits), bits))
            alive = alive.where((F.col("listed") == side) | _holds(F.col("key"), level, *self.levels[-1]))
            side = not side

    def contains(self, key: Column) -> Column:
        """Whether a key of the universe is listed; needs no join, and no more than ``MAX_BITS`` a level."""
        answer = F.lit(len(self.levels) % 2 == 1)
        for level in reversed(range(len(self.levels))):
            answer = F.when(~_holds(key, level, *self.levels[level]), F.lit(level % 2 == 1)).otherwise(answer)
        return answer

    def mark(self, frame: DataFrame, key_col: str, name: str) -> DataFrame:
        """``frame`` with a column telling whether its key is listed."""
        if self.listed is None:
            return frame.withColumn(name, F.coalesce(self.contains(F.col(key_col)), F.lit(False)))
        found = self.listed.select(F.col("key").alias("_key"), F.lit(True).alias(name))
        return frame.join(found, F.col(key_col) == F.col("_key"), "left").drop("_key").withColumn(
            name, F.coalesce(name, F.lit(False)))


def host_and_path(url: Column) -> tuple[Column, Column]:
    rest = F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + 3, F.length(url)))
    rest = F.coalesce(rest, F.lit(""))
    host = F.regexp_extract(rest, "^[^/?#]*", 0)
    path = F.regexp_extract(F.substring(rest, F.length(host) + 1, F.length(rest)), "^[^?#]*", 0)
    return F.translate(host, UPPER, LOWER), path


def judge_urls(pages: DataFrame, rules: DataFrame, url_col: str = "url", id_col: str = "page_id") -> DataFrame:
    """The host, path, longest fitting rule and verdict of every url.

    ``rules`` has ``host``, ``path`` and ``verdict`` (allow or block). A url that no rule fits is
    blocked if its host is notorious: if rules block at least half of all urls there.
    """
    rules = rules.dropna(subset=["host", "path", "verdict"]).select(
        F.concat("host", "path").alias("key"), "verdict", F.size(F.split("host", "\\.")).alias("labels"),
        F.length("path").alias("size"))
    labels = rules.agg(F.max("labels")).first()[0] or 0
    sizes = [r[0] for r in rules.select("size").distinct().collect()]  # at most as many as a url has characters
    host, path = host_and_path(F.col(url_col))
    parsed = pages.select(F.col(id_col), host.alias("host"), path.alias("path"))
    parts = F.split("host", "\\.")
    ends = F.transform(F.sequence(F.lit(1), F.least(F.size(parts), F.lit(max(labels, 1)))),
                       lambda n: F.array_join(F.slice(parts, -n, n), "."))
    starts = F.array_compact(F.array(*[F.when(F.length("path") >= n, F.substring("path", 1, n)) for n in sizes]).cast("array<string>"))
    keys = F.flatten(F.transform(ends, lambda e: F.transform(starts, lambda p: F.concat(e, p))))
    longest = F.expr("array_sort(_keys, (a, b) -> length(b) - length(a))")
    asked = parsed.withColumn("_keys", F.when(F.col("host") != "", keys).otherwise(F.array().cast("array<string>"))).withColumn(
        "_keys", longest)
    universe = asked.select(F.explode("_keys").alias("key"))
    listed, blocked = Cascade(rules, universe), Cascade(rules.where("verdict = 'block'"), rules)
    if listed.listed is None:
        asked = asked.withColumn("rule", F.get(F.filter("_keys", listed.contains), F.lit(0))).drop("_keys")
    else:  # more rules than a filter may hold
        numbered = asked.withColumn("_row", F.monotonically_increasing_id()).checkpoint()
        fits = listed.mark(numbered.select("_row", F.explode("_keys").alias("key")), "key", "fits").where("fits")
        best = fits.groupBy("_row").agg(F.max_by("key", F.length("key")).alias("rule"))
        asked = numbered.join(best, "_row", "left").drop("_row", "_keys")
    judged = blocked.mark(asked, "rule", "_blocked")
    hosts = judged.where("host != ''").groupBy(F.col("host").alias("key")).agg(
        (2 * F.sum(F.col("_blocked").cast("int")) >= F.count("*")).alias("notorious"))
    judged = Cascade(hosts.where("notorious"), hosts).mark(judged, "host", "_notorious")
    verdict = F.when(F.col("rule").isNotNull(), F.col("_blocked")).otherwise((F.col("host") != "") & F.col("_notorious"))
    return judged.select(id_col, "host", "path", "rule", F.when(verdict, "block").otherwise("allow").alias("verdict"))
