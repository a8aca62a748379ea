"""Near-duplicate embeddings and nearest neighbours against brute force."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from revlens.llm import nearest, vector_duplicates
from revlens.llm.nearest import footrule, inverted_files, nearest_neighbours
from revlens.llm.vector_duplicates import decoded, product_codes, vector_near_duplicates, widest_cap

SCHEMA = "vec_id long, embedding array<float>, label int, component string"


def clustered(seed=1, groups=60, dimensions=64):
    """Made-up vectors: groups around random centres, some tight and some loose, and odd rows."""
    rng = np.random.default_rng(seed)
    rows = []
    for g in range(groups):
        centre = rng.normal(size=dimensions)
        for _ in range(rng.integers(1, 12)):
            rows.append((len(rows), (centre + rng.normal(size=dimensions) * rng.choice([0.05, 0.2, 0.3])).tolist(), g % 3 if g % 10 else None, ""))
    rows += [(len(rows) + i, rows[5][1], rows[5][2], "") for i in range(40)]
    odd = [None, [0.0] * dimensions, [float("nan")] * dimensions, [1.0, None] * (dimensions // 2), [float("inf")] + [1.0] * (dimensions - 1), [1.0], []]
    return rows + [(1000 + i, v, 1, "") for i, v in enumerate(odd)]


def cosines(rows):
    usable = [r for r in rows if r[0] < 1000]
    unit = np.array([r[1] for r in usable], np.float32).astype(float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    return usable, unit @ unit.T


@pytest.mark.parametrize("block", [1024, 16])
def test_links_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(vector_duplicates, "BLOCK", block)
    rows = clustered()
    usable, cosine = cosines(rows)
    labels = np.array([np.nan if r[2] is None else r[2] for r in usable])
    links = (cosine >= 0.93) & (labels[:, None] == labels)
    np.fill_diagonal(links, False)
    part = np.arange(len(usable))
    for _ in usable:
        part = np.minimum(part, np.where(links, part, 10**6).min(axis=1))
    expected = {i: (int(n), int(p), int(p) == i) for i, (n, p) in enumerate(zip(links.sum(axis=1), part))}
    expected |= {r[0]: (0, r[0], True) for r in rows if r[0] >= 1000}
    found = vector_near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in found} == expected


@pytest.mark.parametrize("dimensions, cosine", [(64, 0.93), (128, 0.93), (384, 0.93), (128, 0.8)])
def test_close_pairs_share_a_filter_at_any_width(dimensions, cosine):
    rng = np.random.default_rng(8)
    one, other = (np.linalg.qr(rng.normal(size=(5000, dimensions, 2)))[0]).transpose(2, 0, 1)
    codes = product_codes(dimensions)
    cap = widest_cap(codes, cosine)
    filters = []
    for rows in (one, cosine * one + np.sqrt(1 - cosine ** 2) * other):
        row, filter_ = decoded(rows, codes, cap)
        filters.append(np.zeros((5000, 24 * 64), bool))
        filters[-1][row, filter_] = True
    assert (~(filters[0] & filters[1]).any(axis=1)).sum() <= 5
    assert filters[0].sum(axis=1).mean() < (40 if cosine > 0.9 else 150)


def test_neighbours_equal_brute_force_on_small_tables(spark):
    rows = clustered(2)
    usable, cosine = cosines(rows)
    np.fill_diagonal(cosine, -2)
    found = nearest_neighbours(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 50 == 0, k=5)
    by_query = {}
    for r in found.orderBy("query_id", "rank").collect():
        by_query.setdefault(r.query_id, []).append((r.rank, r.vec_id, round(r.score, 9)))
    assert set(by_query) == {i for i in range(len(usable)) if i % 50 == 0}
    for query, answers in by_query.items():
        best = np.lexsort((np.arange(len(usable)), -cosine[query].round(12)))[:5]
        assert [a[2] for a in answers] == [round(cosine[query, b], 9) for b in best]
        assert [a[0] for a in answers] == [1, 2, 3, 4, 5]


def test_recall_on_given_embeddings(spark):
    vectors = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1", "embeddings.parquet"))
    rows = [(r.vec_id, r.embedding, r.label, "") for r in vectors.collect()]
    unit = np.array([r[1] for r in rows], float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    ids = np.array([r[0] for r in rows])
    hits = total = 0
    found = nearest_neighbours(vectors, F.col("vec_id") % 50 == 0).groupBy("query_id").agg(F.collect_set("vec_id")).collect()
    for query, answers in found:
        cosine = unit @ unit[ids == query][0]
        cosine[ids == query] = -2
        hits += len(set(ids[np.argsort(-cosine)[:5]].tolist()) & set(answers))
        total += 5
    assert total == 200 and hits / total >= 0.9


def test_queries_reach_all_segments_without_a_broadcast(spark, monkeypatch):
    rows = clustered(3)
    usable, cosine = cosines(rows)
    np.fill_diagonal(cosine, -2)
    monkeypatch.setattr(nearest, "SEGMENT", 8)
    monkeypatch.setattr(nearest, "QUERY_BLOCK", 4)
    searches, saved = [], nearest.saved
    monkeypatch.setattr(nearest, "saved", lambda df: searches.append(df) or saved(df))
    found = nearest_neighbours(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0).collect()
    assert len(found) == 5 * sum(i % 10 == 0 for i in range(len(usable)))
    for r in found:
        assert r.score == pytest.approx(np.sort(cosine[r.query_id])[-r.rank], abs=1e-9)
    searches[-1].collect()
    assert "Broadcast" not in searches[-1]._jdf.queryExecution().executedPlan().toString()


def test_few_vectors_and_empty_tables(spark):
    rows = [(0, [1.0, 0.0], 1, ""), (1, [1.0, 0.1], 1, ""), (2, [0.0, 1.0], 1, "")]
    df = spark.createDataFrame(rows, SCHEMA)
    assert [tuple(r)[:3] for r in nearest_neighbours(df, F.col("vec_id") == 0).orderBy("rank").collect()] == [(0, 1, 1), (0, 2, 2)]
    assert nearest_neighbours(df.limit(0), F.col("vec_id") == 0).count() == 0
    assert vector_near_duplicates(df.limit(0)).count() == 0


def test_vectors_of_each_length_are_compared(spark):
    rows = [(i, [1.0, 0.0, 0.1 * i], 1, "") for i in range(3)] + [(10 + i, [0.5, 1.0], 1, "") for i in range(2)]
    df = spark.createDataFrame(rows, SCHEMA)
    found = {r.vec_id: (r.n_links, r.component_id) for r in vector_near_duplicates(df).collect()}
    assert found == {0: (2, 0), 1: (2, 0), 2: (2, 0), 10: (1, 10), 11: (1, 10)}
    assert {(r.query_id, r.vec_id) for r in nearest_neighbours(df, F.col("vec_id").isin(0, 10)).collect()} == {(0, 1), (0, 2), (10, 11)}


def test_footrule_adds_up_over_inverted_files():
    rng = np.random.default_rng(4)
    orders = np.array([rng.permutation(12)[:5] for _ in range(30)])
    rank = lambda order, pivot: list(order).index(pivot) if pivot in order else 5
    expected = [sum(abs(rank(orders[0], p) - rank(o, p)) for p in range(12)) for o in orders]
    found = footrule(orders[0], inverted_files(orders, 12), 30)
    assert (found - found[0] == np.array(expected) - expected[0]).all()
