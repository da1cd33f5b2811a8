"""Encoding equals the tokenizer's own; packing is gapless, complete and nearly full."""

from __future__ import annotations

import random
import zlib
from collections import defaultdict

import numpy as np
from fulfilment.llm import packing, queries, token_counts
from fulfilment.llm.tokens import Encoder, read_tokenizer

ODD_TEXTS = ["", " ", "a  b", " x ", "it 's <|endoftext|> ok", "a\n\n b \t c", "　 é\x00 x", "don't STOP 123", "\U0001f600 ‍"]


def test_encoder_equals_tokenizers(spark, odd):
    encoder = Encoder(read_tokenizer())
    texts = ODD_TEXTS + [r[0] for r in spark.read.parquet(f"{odd}/documents.parquet").select("text").collect() if r[0]]
    for text in texts:
        assert list(encoder.encode(text)) == list(encoder.plain(text)) and encoder.count(text) == len(encoder.plain(text))


def test_bins_use_every_piece_and_leave_little_slack():
    rng = random.Random(2)
    for size in (10, 64, 1024):
        counts = defaultdict(int)
        for _ in range(3000):
            counts[rng.randint(1, size)] += 1
        plan, used = packing.plan_bins(counts, size), defaultdict(int)
        for times, taken in plan:
            assert sum(length * n for length, n in taken.items()) <= size
            for length, n in taken.items():
                used[length] += times * n
        total = sum(length * n for length, n in counts.items())
        assert used == counts and sum(t for t, _ in plan) <= 1.02 * total / size + 1
    assert packing.plan_bins({}, 8) == []


def test_fullest_finds_the_best_sum():
    from itertools import product

    rng = random.Random(3)
    for _ in range(200):
        counts = {length: rng.randint(1, 2) for length in rng.sample(range(1, 20), 4)}
        longest, taken = max(counts), packing.fullest(counts, 24)
        best = max(s for ns in product(*[range(n + 1) for n in counts.values()])
                   if ns[list(counts).index(longest)] and (s := sum(n * k for n, k in zip(ns, counts))) <= 24)
        assert sum(k * n for k, n in taken.items()) == best and all(n <= counts[k] for k, n in taken.items())


def test_packed_query(spark, odd):
    docs = dict(spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").collect())
    rows, encoder = queries.packed_sequences(spark, odd).collect(), Encoder(read_tokenizer())
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r["doc_id"]].append(r)
        by_sequence[r["sequence_id"]].append((r["offset"], r["length"]))
    for doc_id, text in docs.items():
        ids = np.append(encoder.plain(text or ""), np.uint32(2)).astype("<u4")
        pieces = sorted(by_doc[doc_id], key=lambda r: r["piece"])
        assert [r["piece"] for r in pieces] == list(range(-(-len(ids) // 1024)))
        assert all(r["length"] == 1024 for r in pieces[1:]) and sum(r["length"] for r in pieces) == len(ids)
        for r in pieces:
            assert zlib.crc32(ids[r["start"]:r["start"] + r["length"]].tobytes()) == r["ids_crc32"]
    for spans in by_sequence.values():
        at = 0
        for offset, length in sorted(spans):
            assert offset == at
            at += length
        assert at <= 1024
    assert len(by_sequence) <= sum(r["length"] for r in rows) / 1024 * 1.02 + 1


def test_odd_rows_are_packed(spark):
    docs = spark.createDataFrame([(None, None, 1), (1, "", 2), (1, "", 2), (2, "long words " * 3000, 3)],
                                 "doc_id long, text string, length int")
    rows = packing.pack_sequences(docs).collect()
    assert sorted(r["length"] for r in rows)[:3] == [1, 1, 1] and sum(r["piece"] == 0 for r in rows) == 4
    assert packing.pack_sequences(docs.limit(0)).count() == 0


def test_totals_for_every_limit(spark, monkeypatch):
    monkeypatch.setattr(token_counts, "RANGE", 4)
    lengths = [0, 0, 1, 3, 3, 4, 7, 8, 9, 30]
    histogram = spark.createDataFrame([(n, lengths.count(n)) for n in set(lengths)], "length long, documents long")
    for rows in (token_counts.context_totals(histogram).collect(), token_counts.totals_at(histogram, [5, 8, 100]).collect()):
        for r in rows:
            limit = r["length"]
            assert r["documents_longer"] == sum(n > limit for n in lengths)
            assert r["tokens_longer"] == sum(n for n in lengths if n > limit)
            assert r["truncated_tokens"] == sum(min(n, limit) for n in lengths)
            assert abs(r["share_fitting"] - sum(n <= limit for n in lengths) / len(lengths)) < 1e-12
    texts = spark.createDataFrame([(None,), ("",), ("a b",), ("a b",)], "text string")
    assert {(r["length"], r["documents"]) for r in token_counts.length_histogram(texts).collect()} == {(0, 2), (2, 2)}
    assert token_counts.context_totals(token_counts.length_histogram(texts.limit(0))).count() == 0
