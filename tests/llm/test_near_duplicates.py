"""Near-duplicate documents against a brute-force comparison of all pairs."""

from __future__ import annotations

import re

import pytest

from revlens.llm import near_duplicates as module
from revlens.llm.near_duplicates import near_duplicates

DOCUMENTS = "doc_id long, text string, component_id string"


def brute_force(rows, width, percent):
    """doc_id -> (set size, smallest linked id), by comparing every pair of word-shingle sets."""
    sets = {}
    for doc, text, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc] = {tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()
    part = {doc: doc for doc in sets}
    ids = sorted(sets)
    for i, a in enumerate(ids):
        for b in ids[:i]:
            shared = len(sets[a] & sets[b])
            if shared and 100 * shared >= percent * (len(sets[a]) + len(sets[b]) - shared) and part[a] != part[b]:
                low, high = sorted((part[a], part[b]))
                part = {d: low if p == high else p for d, p in part.items()}
    return {doc: (len(sets[doc]), part[doc], part[doc] == doc) for doc in sets}


def found(df):
    return {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in df.collect()}


@pytest.mark.parametrize("width, block", [(4, 512), (5, 3)])
def test_groups_equal_brute_force(documents, monkeypatch, width, block):
    monkeypatch.setattr(module, "BLOCK", block)
    rows = [(r.doc_id, r.text) for r in documents.select("doc_id", "text").collect()]
    assert found(near_duplicates(documents, width=width)) == brute_force(rows, width, 80)


def test_chains_copies_and_odd_texts(spark):
    base = [f"w{i}" for i in range(100)]
    changed = lambda k: " ".join(base[:k] + [f"x{k}"] + base[k + 1:])
    rows = [(9, " ".join(base)), (3, " ".join(base).upper()), (5, changed(99)), (7, changed(0)), (2, "  "), (1, None), (4, ""),
            (11, "One two"), (12, "one\ttwo"), (13, "one"), (14, "é"), (15, "É"), (20, " ".join(base * 400)),
            (21, "x" * 3_000_000), (22, "x" * 3_000_000 + " y"), *((100 + i, changed(i)) for i in range(90))]
    df = spark.createDataFrame([(i, t, "clashing name") for i, t in rows], DOCUMENTS)
    expected = brute_force(rows, 5, 80)
    assert expected[5][1] == 3 and expected[12][1] == 11 and expected[15][2]
    assert found(near_duplicates(df)) == expected


def test_rows_without_id_and_empty_tables(spark):
    rows = [(None, "a b c", ""), (1, "a b c", ""), (2, "a b c", ""), (2, "a b c", "")]
    result = sorted(map(tuple, near_duplicates(spark.createDataFrame(rows, DOCUMENTS)).collect()), key=repr)
    assert result == [(1, 1, 1, True), (2, 1, 1, False), (2, 1, 1, False), (None, 1, None, True)]
    assert near_duplicates(spark.createDataFrame([], DOCUMENTS)).count() == 0
