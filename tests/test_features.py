"""N-grams, TF-IDF vocabulary and weights against a plain-Python computation."""

from __future__ import annotations

import math
import re
import unicodedata
from collections import Counter

import pyarrow as pa
from pyspark.sql import functions as F

from revlens.operators import features, splits
from revlens.plans import queries



def _terms(text):
    folded = "".join(c for c in unicodedata.normalize("NFKD", text.lower()) if not unicodedata.combining(c))
    toks = re.findall(r"(?u)\b\w\w+\b", folded)
    return toks + [f"{a} {b}" for a, b in zip(toks, toks[1:])]


def test_ngrams_fold_accents_and_drop_single_letters(spark):
    df = spark.createDataFrame([("r1", "Café au lait, a B c! café"), ("r2", "x")], "review_id string, review_text string")
    got = {(r["term"]): r["tf"] for r in features.ngram_counts(df, "review_id", "review_text").collect()}
    assert got == {"cafe": 2, "au": 1, "lait": 1, "cafe au": 1, "au lait": 1, "lait cafe": 1}


def test_vocabulary_and_weights_match_python(spark, root):
    training = queries.model_training_extract(spark, root)
    rows = [(r["review_id"], r["review_text"], r["split_name"]) for r in training.collect()]
    train = [(i, t) for i, t, s in rows if s == "train"]
    df_count, total = Counter(), Counter()
    for _, t in train:
        c = Counter(_terms(t))
        total.update(c)
        df_count.update(c.keys())
    kept = sorted((t for t in df_count if df_count[t] >= 2), key=lambda t: (-total[t], t))[:50000]
    n = len(train)
    idf = {t: math.log((1 + n) / (1 + df_count[t])) + 1 for t in kept}
    vocab = {r["term"]: r for r in queries.tfidf_vocabulary(spark, root).collect()}
    assert set(vocab) == set(kept)
    for i, t in enumerate(sorted(kept)):
        assert vocab[t]["term_index"] == i
        assert abs(vocab[t]["idf"] - idf[t]) < 1e-12
    weights = {}
    for r in queries.tfidf_weights(spark, root).collect():
        weights.setdefault(r["review_id"], {})[r["term"]] = r["weight"]
    for review_id, text, _ in rows[:200]:
        raw = {t: (1 + math.log(c)) * idf[t] for t, c in Counter(_terms(text)).items() if t in idf}
        norm = math.sqrt(sum(v * v for v in raw.values()))
        want = {t: v / norm for t, v in raw.items()} if norm else {}
        got = weights.get(review_id, {})
        assert set(got) == set(want)
        assert all(abs(got[t] - want[t]) < 1e-12 for t in want)


def test_class_weights_balance(spark, root):
    rows = queries.balanced_class_weights(spark, root).collect()
    n = sum(r["rows"] for r in rows)
    assert all(abs(r["rows"] * r["weight"] - n / 2) < 1e-9 for r in rows)


def test_stratified_split_laws(spark):
    data = [(f"id{i}", 1 + (i % 7 % 5)) for i in range(1003)]
    df = spark.createDataFrame(data, "review_id string, rating int")
    out = splits.stratified_split(df, "rating").collect()
    assert len(out) == len(data)
    test = [r for r in out if r["split"] == "test"]
    assert len(test) == math.ceil(0.2 * len(data))
    per_class = Counter(r["rating"] for r in data for r in [dict(rating=r[1])])
    test_class = Counter(r["rating"] for r in test)
    for k, n in per_class.items():
        assert abs(test_class[k] - 0.2 * n) <= 1
    again = splits.stratified_split(df.repartition(7), "rating").collect()
    assert {r["review_id"] for r in again if r["split"] == "test"} == {r["review_id"] for r in test}


def test_texts_are_tokenised_in_parts_of_bounded_size(monkeypatch):
    texts = pa.array(["ab cd ab", None, "", "ef gh", "x" * 100, "cd ab"] * 20)
    whole = features._Counts.of(texts)
    monkeypatch.setattr(features, "CHARACTERS", 40)
    parts = list(features._parts(texts))
    assert pa.concat_arrays(parts).equals(texts) and len(parts) > 20
    assert all(sum(len(t or "") for t in part.to_pylist()[1:]) <= 40 for part in parts)
    assert sum(features._Counts.of(part).tf.sum() for part in parts) == whole.tf.sum()


def test_vocabulary_and_vectors_straight_from_texts(spark):
    rows = [(i, text) for i, text in enumerate(["quiet fan quiet fan", "loud fan", None, "", "quiet desk fan", "nothing known"])]
    df = spark.createDataFrame(rows, "review_id long, review_text string")
    direct = features.vocabulary_of(features.term_statistics(df, "review_text"), len(rows))
    exploded = features.fit_vocabulary(features.ngram_counts(df, "review_id", "review_text"), len(rows), "review_id")
    assert sorted(direct.collect()) == sorted(exploded.collect()) and direct.count() == 2
    weights = features.Weights.of(direct)
    vectors = df.select(weights.text_vectors(F.col("review_text")).alias("a"), weights.vectors(features.term_counts(F.col("review_text"))).alias("b")).collect()
    assert all(r.a == r.b for r in vectors) and vectors[0].a.numNonzeros() == 2 and vectors[5].a.numNonzeros() == 0
