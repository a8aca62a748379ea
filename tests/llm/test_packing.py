"""Packing: every token once, no gaps, near the lower bound, and ids equal to those of the tokenizer file."""

from __future__ import annotations

import math
import os
import random
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from revlens.llm.packing import best_fit_decreasing, fewest_bins, pack, pack_documents
from revlens.llm.token_ids import TokenIds


def check_layout(rows, capacity):
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for pieces in sequences.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= capacity
    return len(sequences)


def test_pieces_hold_the_ids_of_whole_texts(spark, documents):
    odd = [(-1, None), (-2, ""), (-3, "x" * 100_000), (-4, "日本語 <|endoftext|>   it's\r\n\t 12 "), (None, "no id")]
    docs = documents.select("doc_id", "text").union(spark.createDataFrame(odd, "doc_id long, text string"))
    rows = pack_documents(docs).collect()
    assert check_layout(rows, 2048) <= math.ceil(sum(r.length for r in rows) / 2048) + 2
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces = defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append(r)
    for doc, text in docs.collect():
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        own = sorted(pieces[doc], key=lambda r: r.piece)
        assert [r.piece for r in own] == list(range(math.ceil(len(ids) / 2048)))
        assert all(r.length == 2048 for r in own[1:])
        assert [r.start for r in own] == [sum(r.length for r in own[:i]) for i in range(len(own))]
        assert [r.ids_crc32 for r in own] == [zlib.crc32(ids[r.start:r.start + r.length].tobytes()) for r in own]


def test_long_runs_of_spaces_and_written_special_tokens(spark):
    docs = spark.createDataFrame([(1, " " * 1_000_000), (2, "<|endoftext|>")], "doc_id long, text string")
    rows = pack_documents(docs).collect()
    assert sum(r.length for r in rows if r.doc_id == 1) == 1_000_001
    assert [(r.length, r.ids_crc32) for r in rows if r.doc_id == 2] == [(2, zlib.crc32(np.array([50256, 0], "<u4")))]


def test_remembered_words_give_the_ids_of_whole_texts():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    codec, tokenizer, rng = TokenIds(path), Tokenizer.from_file(path), random.Random(1)
    alphabet = [*"aZ09_'’ \t\n\r\x1c\x1f\x85\xa0-.,!é½²Ⅷ一ñжЯ日本ًˈ😀\u200b\u3000\ufeff", "'s", "'re", "  ", "it's", "<|endoftext|>", "x" * 70]
    texts = ["".join(rng.choices(alphabet, k=rng.randint(0, 25))) for _ in range(20_000)] + [chr(c) + " a" + chr(c) for c in range(0x3100) if c]
    assert [ids.tolist() for ids in codec.encode(texts)] == [e.ids for e in tokenizer.encode_batch(texts, add_special_tokens=False)]


def test_many_partitions_exchange_pieces(spark):
    rng = np.random.default_rng(3)
    rows = [(i, 0, 0, int(n), 0) for i, n in enumerate(rng.integers(1, 101, 3000))] + [(7, 0, 0, 60, 0)] * 50
    pieces = spark.createDataFrame(rows, "doc_id long, piece int, start long, length long, ids_crc32 long")
    packed = pack(pieces, 100, per_partition=200).collect()
    assert sorted(r[:5] for r in map(tuple, packed)) == sorted(rows)
    assert check_layout(packed, 100) <= 1.01 * fewest_bins(np.array([r[3] for r in rows]), 100)
    assert pack(pieces.limit(0), 100).count() == 0
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string, piece string")).count() == 0


def fewest_by_search(sizes, capacity):
    """The true number of bins, by trying every item in every bin."""
    best = len(sizes)

    def place(i, bins):
        nonlocal best
        if len(bins) >= best:
            return
        if i == len(sizes):
            best = len(bins)
            return
        for b in range(len(bins)):
            if bins[b] + sizes[i] <= capacity:
                place(i + 1, bins[:b] + [bins[b] + sizes[i]] + bins[b + 1:])
        place(i + 1, [*bins, sizes[i]])
    place(0, [])
    return best


def test_lower_bound_never_exceeds_the_optimum():
    rng = np.random.default_rng(5)
    tight = 0
    for _ in range(150):
        sizes = rng.integers(1, 21, 8)
        best = fewest_by_search(sorted(sizes.tolist(), reverse=True), 20)
        used = best_fit_decreasing(sizes, 20)[2]
        assert fewest_bins(sizes, 20) <= best <= used
        tight += fewest_bins(sizes, 20) == best
    assert tight > 120
    assert fewest_bins(np.array([11] * 6), 20) == 6
