"""Piece encoding: exact round trips and the best segmentation by brute force."""

from __future__ import annotations

import os

import numpy as np
import pytest

from revlens.llm.pieces import SPACE, PieceCodec, decode_ids, document_pieces, encode_texts, model_path

ODD = [(1, None), (2, ""), (3, " "), (4, "  two  spaces \n\t"), (5, "a ▁ sign ▁▁"), (6, "日本語 ☃ 🙂 é\x00"), (7, "x" * 300_000), (7, "again"), (None, "no id")]


@pytest.fixture(scope="module")
def codec():
    return PieceCodec(model_path(None))


def best_score(codec, word):
    """The highest total score of any segmentation, trying every piece at every place."""
    pieces = {codec.text[i]: score for i, score in codec.scores.items()}
    best = [0.0] + [-np.inf] * len(word)
    for end in range(1, len(word) + 1):
        for start in range(end):
            best[end] = max(best[end], best[start] + pieces.get(word[start:end], -np.inf))
    return best[-1]


def test_decoding_restores_every_text(spark, documents):
    texts = documents.select("doc_id", "text").union(spark.createDataFrame(ODD, "doc_id long, text string"))
    restored = decode_ids(encode_texts(texts))
    wanted = sorted(((doc, text or "") for doc, text in texts.collect()), key=str)
    assert sorted(map(tuple, restored.collect()), key=str) == wanted
    assert encode_texts(texts.limit(0)).count() == 0


def test_segmentations_are_optimal(codec, documents):
    words = {SPACE + w for r in documents.limit(40).collect() for w in (r.text or "").split()[:60]}
    assert len(words) > 300
    for word in words:
        ids = codec.segment(word)
        assert "".join(codec.text[i] for i in ids) == word
        assert sum(codec.scores[i] for i in ids) == pytest.approx(best_score(codec, word))


def test_all_documents_are_restored_from_their_ids(spark, documents):
    rows = document_pieces(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")).collect()
    assert all(r.n_ids == len(r.ids) for r in rows)
    assert {r.doc_id: r.text for r in rows} == {r.doc_id: r.text or "" for r in documents.collect()}
