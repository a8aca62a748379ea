"""Language identification and document quality on held-out documents and odd texts."""

from __future__ import annotations

import os
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from revlens.llm.language import document_languages, fit_languages, identify_languages, keep_languages
from revlens.llm.quality import document_quality, fit_additive, fit_quality, keep_quality, score_quality, text_features
from revlens.llm.words import slices

ROWS = [(1, None, "en", "x"), (None, "", "en", "x"), (3, "12 + 7 = 19", "fr", "x"), (3, "12 + 7 = 19", "fr", "x"), (4, "the end " * 200_000, None, "x")]
SCHEMA = "doc_id long, text string, lang string, score string"


@pytest.fixture(scope="module")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


def test_languages_of_held_out_documents(spark, folder):
    truth = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang").where("lang is not null")
    rows = document_languages(spark, folder).where("held_out").join(truth, "doc_id").collect()
    assert len(rows) > 3000
    assert np.mean([r.lang == r.lang_pred for r in rows]) > 0.99
    assert all(0 < r.score <= 1 for r in rows)


def test_languages_of_odd_texts(spark, documents):
    net = fit_languages(documents)
    odd = spark.createDataFrame(ROWS, SCHEMA)
    found = sorted(((r.doc_id, r.lang_pred, r.score > 0.9) for r in identify_languages(odd, net).collect()), key=str)
    assert found == [(1, "und", False), (3, "und", False), (3, "und", False), (4, "en", True), (None, "und", False)]
    assert [r.doc_id for r in keep_languages(odd, net).collect()] == [4]
    empty = documents.limit(0)
    assert identify_languages(documents.limit(3), fit_languages(empty)).where("lang_pred = 'und' and score = 0").count() == 3
    assert identify_languages(empty, net).count() == 0


def test_quality_of_held_out_documents(spark, folder):
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "quality")
    rows = document_quality(spark, folder).where("held_out").join(labels, "doc_id").collect()
    low = [r.predicted == 0 for r in rows if r.quality == 0]
    good = [r.predicted == 1 for r in rows if r.quality == 1]
    assert len(low) > 50 and np.mean(low) > 0.9
    assert np.mean(good) > 0.995


def test_quality_of_odd_texts(spark, documents):
    labels = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "odd", "labels.parquet"))
    model = fit_quality(labels, documents)
    odd = spark.createDataFrame(ROWS, SCHEMA)
    scores = score_quality(odd, model).collect()
    assert len(scores) == len(ROWS) and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in scores)
    assert next(r.predicted for r in scores if r.doc_id == 4) == 0
    assert keep_quality(odd, model).columns == odd.columns
    assert score_quality(documents.limit(2), fit_quality(labels.limit(0), documents)).count() == 2


def test_additive_model_learns_an_interaction():
    rng = np.random.default_rng(0)
    features = rng.random((4000, 3))
    labels = ((features[:, 0] > 0.5) ^ (features[:, 1] > 0.5)).astype(float)
    model = fit_additive(features[:3000], labels[:3000], rounds=60)
    assert (0, 1) in model.pairs
    assert np.mean((model.scores(features[3000:]) > 0.5) == labels[3000:]) > 0.95


def test_memory_for_features_is_bounded():
    batch = pa.RecordBatch.from_arrays([pa.array([f"the {i} fan is quiet and the desk is {i * i} cm wide " * 20 for i in range(8000)])], ["text"])
    tracemalloc.start()
    rows = sum(len(text_features(part.column(0))) for part in slices(iter([batch]), 0))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert rows == 8000 and batch.nbytes > 6_000_000
    assert peak < 64_000_000
