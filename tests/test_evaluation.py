"""Threshold search, binary metrics, AUC, confusion matrices and reports on fixed scores."""

from __future__ import annotations

import itertools
import random

from revlens.operators import evaluation


def _scored(spark, labels, scores):
    return spark.createDataFrame(list(zip(labels, scores)), "label int, score double")


def test_threshold_tie_prefers_near_half(spark):
    sweep = evaluation.threshold_sweep(_scored(spark, [0, 1, 0, 1, 0], [0.31, 0.66, 0.05, 0.93, 0.42]))
    assert evaluation.select_threshold(sweep).first()["threshold"] == 0.5


def test_perfect_metrics(spark):
    row = evaluation.binary_metrics(_scored(spark, [1, 0, 0, 1, 0], [0.71, 0.02, 0.48, 0.64, 0.33]), 0.6).first()
    assert (row["true_negative"], row["true_positive"]) == (3, 2)
    assert row["accuracy"] == row["precision"] == row["recall"] == row["f1"] == row["roc_auc"] == 1.0
    assert row["baseline_accuracy"] == 0.6


def test_published_confusion_counts(spark):
    row = evaluation.metrics_from_cells(5018, 272, 147, 999, spark).first()
    assert (row["accuracy"], row["precision"], row["recall"], row["f1"], row["baseline_accuracy"]) == \
        (0.934897, 0.785995, 0.871728, 0.826645, 0.821939)


def test_sweep_matches_brute_force_with_ties(spark):
    rng = random.Random(7)
    labels = [rng.randint(0, 1) for _ in range(300)]
    scores = [rng.randint(0, 1000) / 1000 for _ in range(300)]
    sweep = {r["threshold"]: r for r in evaluation.threshold_report(
        evaluation.threshold_sweep(_scored(spark, labels, scores))).collect()}
    assert len(sweep) == 91
    for j in range(5, 96):
        t = j / 100
        tp = sum(1 for y, s in zip(labels, scores) if y == 1 and s >= t)
        fp = sum(1 for y, s in zip(labels, scores) if y == 0 and s >= t)
        assert (sweep[t]["tp"], sweep[t]["fp"]) == (tp, fp), t


def test_exact_auc_with_ties_matches_pairs(spark):
    rng = random.Random(3)
    labels = [rng.randint(0, 1) for _ in range(200)]
    scores = [rng.randint(0, 20) / 20 for _ in range(200)]
    pos = [s for y, s in zip(labels, scores) if y == 1]
    neg = [s for y, s in zip(labels, scores) if y == 0]
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p, n in itertools.product(pos, neg))
    df = _scored(spark, labels, scores)
    exact = evaluation.roc_auc(df).first()["roc_auc"]
    assert abs(exact - wins / (len(pos) * len(neg))) < 1e-12
    binned = evaluation.roc_auc_binned(df).first()["roc_auc_approx"]
    assert abs(binned - exact) < 1e-3


def test_auc_is_null_for_one_class(spark):
    assert evaluation.roc_auc(_scored(spark, [1, 1], [0.2, 0.3])).first()["roc_auc"] is None


def test_confusion_matrix_keeps_zeros_and_report(spark):
    pred = spark.createDataFrame([(1, 1), (1, 2), (2, 2), (5, 5), (5, 5)], "actual int, predicted int")
    cm = evaluation.confusion_matrix(pred, "actual", "predicted", [1, 2, 3, 4, 5], "rating").collect()
    assert len(cm) == 25 and sum(r["count"] for r in cm) == 5
    report = {r["label"]: r for r in evaluation.classification_report(pred, "actual", "predicted",
                                                                       [1, 2, 3, 4, 5]).collect()}
    assert report["1"]["precision"] == 1.0 and report["1"]["recall"] == 0.5
    assert report["2"]["precision"] == 0.5 and report["3"]["support"] == 0 and report["3"]["f1"] == 0.0
    assert report["accuracy"]["f1"] == 0.8 and report["macro avg"]["support"] == 5
    summary = evaluation.accuracy_and_macro_f1(pred, "actual", "predicted").first()
    assert summary["accuracy"] == 0.8 and summary["macro_f1"] == round((2 / 3 + 2 / 3 + 1.0) / 3, 4)


def test_prediction_reconciliation(spark):
    pred = spark.createDataFrame([("a", "u", "p", 5.0, 0, 0, 0.1), ("b", "u", "p", 1.0, 1, 1, 0.9),
                                  ("c", "u", "p", 2.0, 1, 0, 0.45)],
                                 "review_id string, user_id string, parent_asin string, rating double, "
                                 "actual_low_rating int, predicted_low_rating int, probability_low_rating double")
    row = evaluation.prediction_reconciliation(pred).first()
    assert (row["prediction_rows"], row["true_positive"], row["false_negative"], row["confusion_total"]) == (3, 1, 1, 3)
    assert row["average_probability"] == 0.483333
