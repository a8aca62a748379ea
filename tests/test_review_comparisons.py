"""Complaint terms, arrival drift and the split by reviewer against plain computations."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from revlens.operators import features, reviews, splits
from revlens.operators.drift import FEATURES, arrival_drift
from revlens.plans import queries
from revlens.sources import tables

from test_features import _terms


def test_complaint_terms(spark, root):
    low = queries.model_training_extract(spark, root).filter("low_rating = 1")
    sizes, own, general = Counter(), Counter(), Counter()
    for r in low.select("parent_asin", "review_text").collect():
        terms = set(_terms(r.review_text))
        sizes[r.parent_asin] += 1
        own.update((r.parent_asin, t) for t in terms)
        general.update(terms)
    n = sum(sizes.values())
    expected = {(p, t): (k, sizes[p], general[t], n, k * n / (general[t] * sizes[p])) for (p, t), k in own.items() if k >= 3 and k * n > general[t] * sizes[p]}
    assert {(r[0], r[1]): tuple(r)[2:] for r in queries.product_complaint_terms(spark, root).collect()} == expected and expected


def test_equal_shares_are_no_complaint(spark):
    # Made-up reviews: one product has all reviews, so none of its terms stands out.
    rows = spark.createDataFrame([("p", "bad cable")] * 7 + [("p", None)], "parent_asin string, review_text string")
    assert features.complaint_terms(rows).isEmpty()


@pytest.mark.parametrize("scale", ["root", "odd_root"])
def test_arrival_drift(spark, request, scale):
    folder = request.getfixturevalue(scale)
    vocabulary = queries.tfidf_vocabulary(spark, folder)
    known = {r.term for r in vocabulary.collect()}

    def counts(raw, month):
        found = defaultdict(Counter)
        for r in reviews.clean_reviews(raw).select(month.alias("month"), "is_valid", "rating", "verified_purchase", "text_length", "review_text").collect():
            found[r.month, "valid"][r.is_valid] += 1
            if r.is_valid:
                found[r.month, "rating"][r.rating] += 1
                found[r.month, "verified_purchase"][r.verified_purchase] += 1
                found[r.month, "text_length"][sum(r.text_length >= b for b in (100, 200, 400))] += 1
                found[r.month, "new_words"][any(" " not in t and t not in known for t in _terms(r.review_text))] += 1
        return found
    baseline, arrivals = tables.read_raw_reviews(spark, folder), tables.read_review_updates(spark, folder)
    before, now = counts(baseline, F.lit("")), counts(arrivals, F.date_format("arrived_at", "yyyy-MM"))
    found = {(r.arrival_month, r.feature): r for r in arrival_drift(baseline, arrivals, vocabulary).collect()}
    assert set(found) == {(month, feature) for month, _ in now for feature in FEATURES}
    for (month, feature), r in found.items():
        b, c = before["", feature], now[month, feature]
        values = set(b) | set(c)
        share = lambda x, v: (x[v] + 0.5) / (sum(x.values()) + 0.5 * len(values))
        drift = sum((share(c, v) - share(b, v)) * math.log(share(c, v) / share(b, v)) for v in values)
        assert r.current_rows == sum(c.values()) and abs(r.drift - drift) < 1e-9 and r.alarm == (r.drift > 0.2)


@pytest.mark.parametrize("group", [50, splits.GROUP_SIZE])
def test_split_keeps_reviewers_together(spark, root, monkeypatch, group):
    monkeypatch.setattr(splits, "GROUP_SIZE", group)
    rows = queries.fact_review_build_nfkc(spark, root).select("review_id", "user_id", "rating").persist()
    found = splits.stratified_split_by_user(rows).collect()
    assert len(found) == rows.count() and {r.split for r in found} == {"train", "test"}
    assert len({(r.user_id, r.split) for r in found}) == len({r.user_id for r in found})
    for rating in range(1, 6):
        users = Counter(r.user_id for r in found if r.rating == rating)
        test = sum(r.split == "test" for r in found if r.rating == rating)
        assert abs(test - 0.2 * users.total()) <= max(users.values())
    again = splits.stratified_split_by_user(rows.repartition(5, "rating")).collect()
    assert {(r.review_id, r.split) for r in again} == {(r.review_id, r.split) for r in found}
    rows.unpersist()


def test_split_of_an_empty_table(spark):
    assert splits.stratified_split_by_user(spark.createDataFrame([], "review_id string, user_id string, rating tinyint")).isEmpty()
