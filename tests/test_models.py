"""The low-rating model clears its quality floor and its bundle round-trips exactly."""

from __future__ import annotations

from pyspark.sql import functions as F

from revlens.operators import models
from revlens.plans import queries
from revlens.session import work_dir


def test_low_rating_model_quality_and_round_trip(spark, root):
    training = queries.model_training_extract(spark, root)
    run = models.train_low_rating_model(training)
    report = run.report.first()
    assert report["test_roc_auc"] >= 0.80
    assert report["test_accuracy"] >= report["test_baseline_accuracy"]
    assert 0.05 <= report["threshold"] <= 0.95 and round(report["threshold"] * 100) == report["threshold"] * 100
    assert report["vocabulary_size"] == run.model.vocabulary.count()
    path = work_dir(spark, "model-test")
    run.model.save(path)
    loaded = models.LowRatingModel.load(spark, path)
    assert loaded.threshold == run.model.threshold and loaded.target == "low_rating"
    test = training.filter(F.col("split_name") == "test").select("review_id", "review_text", "low_rating")
    again = {r["review_id"]: r["probability"] for r in loaded.probabilities(test).collect()}
    before = {r["review_id"]: r["probability"] for r in run.test.collect()}
    assert again.keys() == before.keys()
    assert max(abs(again[k] - before[k]) for k in before) <= 1e-12


def test_solver_partitions_follow_the_length_of_texts():
    assert models.solver_partitions_for(0, 12) == models.solver_partitions_for(1000, 12) == 1
    assert models.solver_partitions_for(200_000_000, 12) == 12
    # A task's share stays bounded, however long the texts are.
    assert models.solver_partitions_for(10 ** 11, 12) >= 10 ** 11 / models.MOST
