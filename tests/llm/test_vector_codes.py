"""Vector codes against a plain search of all entries in whole numbers."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import numpy as np
import pytest

from revlens.llm import vector_codes
from revlens.llm.vector_codes import compress_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, code string"


def searched(rows, entries=256, rounds=4):
    """vec_id -> result, by comparing every part with every entry."""
    kept = sorted((r for r in rows if r[1] is not None and all(x is not None and np.isfinite(x) for x in r[1])), key=lambda r: r[0])
    points = np.floor(np.array([r[1] for r in kept], np.float32).astype(float) * 1024).astype(np.int64)
    parts = np.split(points, 4, axis=1)
    codes, error, text = [], 0, []
    for part in parts:
        book = part[:entries].copy()
        for turn in range(rounds + 1):
            distance = ((part[:, None] - book) ** 2).sum(axis=2)
            code = distance.argmin(axis=1)
            if turn < rounds:
                for k in np.unique(code):
                    book[k] = part[code == k].sum(axis=0) // (code == k).sum()
        codes.append(code)
        error = error + distance.min(axis=1)
        text += map(str, book.reshape(-1).tolist())
    by_label = defaultdict(int)
    for r, e in zip(kept, error.tolist()):
        by_label[r[2]] += e
    digest = hashlib.sha256(",".join(text).encode()).hexdigest()
    return sorted((r[0], "".join(f"{c[i]:02x}" for c in codes), int(error[i]), by_label[r[2]], digest) for i, r in enumerate(kept))


def made_up(n, dimensions, seed=2):
    """Made-up vectors around a few centres, with copies and ties."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(40, dimensions))
    vectors = (centres[rng.integers(0, 40, n)] + rng.normal(size=(n, dimensions)) * 0.3) / np.sqrt(dimensions)
    vectors[::7] = vectors[0]
    vectors[1::11] = np.round(vectors[1::11] * 4) / 4
    return [(i * 3 % (7 * n), v.tolist(), None if i % 9 == 0 else i % 4, "clashing name") for i, v in enumerate(vectors)]


@pytest.mark.parametrize("closest", [32, 2])
def test_codes_equal_a_plain_search(spark, monkeypatch, closest):
    monkeypatch.setattr(vector_codes, "CLOSEST", closest)
    rows = made_up(3000, 16)
    odd = [None, [float("nan")] * 16, [None] + [0.5] * 15, [float("-inf")] + [0.0] * 15]
    rows += [(-5 - i, v, 1, "") for i, v in enumerate(odd)]
    assert sorted(map(tuple, compress_vectors(spark.createDataFrame(rows, SCHEMA)).collect())) == searched(rows)


def test_few_vectors_other_lengths_and_empty_tables(spark):
    rows = made_up(20, 8)
    other = [(1000 + i, [0.25 * i] * 4, 7, "") for i in range(3)] + [(2000, [], 8, "")]
    found = sorted(map(tuple, compress_vectors(spark.createDataFrame(rows + other, SCHEMA)).collect()))
    assert found[:20] == searched(rows)
    assert [r[:4] for r in found[20:]] == [(1000, "00000000", 0, 0), (1001, "01010101", 0, 0), (1002, "02020202", 0, 0), (2000, "00000000", 0, 0)]
    assert compress_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
    nameless = compress_vectors(spark.createDataFrame([(None, [0.5] * 4, None, ""), (None, [0.5] * 4, None, "")], SCHEMA))
    assert [tuple(r)[:4] for r in nameless.collect()] == [(None, "00000000", 0, 0)] * 2


def test_bounds_spare_most_comparisons():
    rng = np.random.default_rng(1)
    points = rng.integers(-300, 300, (2000, 16))
    entries = points[:256].copy()
    state, _ = vector_codes.search_all(points, entries, 32)
    moved = entries + rng.integers(-4, 5, entries.shape)
    distance = np.sqrt(((moved - entries) ** 2).sum(axis=1))
    fresh, error, depth = vector_codes.search_bounded(points, moved, distance, state, 32)
    exact = ((points[:, None] - moved) ** 2).sum(axis=2)
    assert (fresh["code"] == exact.argmin(axis=1)).all() and (error == exact.min(axis=1)).all()
    assert np.median(depth) < 64 and (depth <= 32).mean() > 0.5
