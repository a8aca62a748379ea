"""Jobs around the low-rating model: corrected probabilities, releases, triage, the watchlist and the five-class model."""

from __future__ import annotations

import math

import pytest
from pyspark.ml.regression import IsotonicRegressionModel
from pyspark.sql import functions as F

from revlens.operators import calibration, evaluation, models
from revlens.plans import jobs, queries
from revlens.session import work_dir
from revlens.sinks.model_store import ModelStore


@pytest.fixture(scope="module")
def training(spark, root):
    return queries.model_training_extract(spark, root)


def test_corrected_probabilities(spark, training):
    out = work_dir(spark, "calibration-test")
    scored = jobs.run_probability_calibration(spark, training, out)
    rows = sorted((r.raw_probability, r.calibrated_probability, r.actual_low_rating) for r in scored.collect())
    assert len(rows) == training.filter("split_name = 'test'").count() >= 200
    assert all(a[1] <= b[1] and (a[0] != b[0] or a[1] == b[1]) for a, b in zip(rows, rows[1:]))
    error = lambda i: sum((r[i] - r[2]) ** 2 for r in rows)
    assert error(1) <= error(0) and abs(sum(r[1] - r[2] for r in rows)) <= 0.1 * len(rows)
    again = calibration.calibrate(IsotonicRegressionModel.load(out + "/model/calibration"), scored, "raw_probability", "again")
    assert again.filter("again != calibrated_probability").isEmpty()
    bands = spark.read.option("header", True).csv(out + "/reliability").groupBy("probability").agg(F.sum("rows").cast("long").alias("n")).collect()
    assert {r.probability: r.n for r in bands} == {"raw_probability": len(rows), "calibrated_probability": len(rows)}


def test_releases_and_return_to_an_earlier_version(spark, training):
    store = ModelStore(spark, work_dir(spark, "store-test"))
    with pytest.raises(LookupError):
        store.current()
    # The earlier extract holds few reviews, so that its model is worse.
    report = jobs.run_model_release(spark, training.filter("split_name != 'train' or crc32(review_id) % 8 = 0"), training, store).orderBy("model_version").collect()
    assert [r.released for r in report] == [False, True] and report[0].f1 <= report[1].f1 and report[1].roc_auc >= 0.8
    assert report[0].test_rows == report[1].test_rows and report[0].train_rows < report[1].train_rows == store.training(2).filter("split_name = 'train'").count()
    assert store.releases() == [1, 2] and store.load().threshold == report[1].threshold
    assert store.roll_back() == 1 == store.current() and store.releases() == [1, 2, 1] and store.versions() == [1, 2]
    with pytest.raises(LookupError):
        store.release(3)


def test_new_reviews_are_ranked_by_text_alone(spark, root):
    ranked = queries.new_review_triage_job(spark, root)
    rows = ranked.orderBy("priority_rank").collect()
    assert [r.priority_rank for r in rows] == list(range(1, len(rows) + 1))
    assert [(-r.probability_low_rating, r.review_id) for r in rows] == sorted((-r.probability_low_rating, r.review_id) for r in rows)
    assert len({(r.review_text, r.probability_low_rating) for r in rows}) == len({r.review_text for r in rows})
    fact = queries.fact_with_arrivals(spark, root)
    assert ranked.join(queries.fact_review_build(spark, root), "review_id").isEmpty()
    judged = ranked.join(fact.select("review_id", (F.col("rating") <= 2).cast("int").alias("low")), "review_id")
    assert judged.count() == len(rows) >= 200
    assert evaluation.roc_auc(judged, "low", "probability_low_rating").first()["roc_auc"] >= 0.8


def test_five_class_model_clears_its_floors(spark, root):
    pred = queries.rating_model_job(spark, root)
    assert evaluation.accuracy_and_macro_f1(pred, "rating", "predicted_rating").first()["macro_f1"] >= 0.30
    low = pred.filter("rating <= 2")
    assert low.filter("predicted_rating <= 2").count() >= 0.6 * low.count()


def test_texts_are_tokenised_in_one_step(spark, training):
    weights = models.features.Weights.of(queries.features.fit_vocabulary(models.features.ngram_counts(training, "review_id", "review_text"), 10, "review_id"))
    vectors = training.select(weights.vectors(models.features.term_counts(F.col("review_text"))).alias("features"))
    plan = vectors._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1 and "BatchEvalPython" not in plan and "Exchange" not in plan


def _counted(spark, rows):
    """The same rows, and a counter of how many of them Spark computes."""
    seen = spark.sparkContext.accumulator(0)

    def run(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch
    return rows.mapInArrow(run, rows.schema), seen


def _reviews(spark):
    """Reviews made up for the test: 600 short texts whose words tell their rating."""
    words = F.element_at(F.array(*[F.lit(w) for w in ("broken refund", "weak noisy", "average plain", "solid quiet", "perfect love")]), F.col("rating").cast("int"))
    return spark.range(600).select(
        F.concat(F.lit("r"), "id").alias("review_id"), F.concat(F.lit("u"), "id").alias("user_id"), F.lit("B0FAN00001").alias("parent_asin"),
        (F.col("id") % 5 + 1).cast("tinyint").alias("rating"), F.timestamp_seconds("id").alias("review_ts"), F.lit(1970).cast("smallint").alias("review_year"),
    ).withColumn("review_text", F.concat_ws(" ", words, F.lit("fan"), "review_id"))


def test_five_class_job_computes_the_reviews_once(spark):
    fact, seen = _counted(spark, _reviews(spark))
    pred = jobs.run_rating_model(spark, fact, work_dir(spark, "rating-once"))
    assert pred.count() == pred.filter("rating = predicted_rating").count() == 120
    assert seen.value == 600


def test_low_rating_jobs_compute_the_extract_once(spark):
    training, seen = _counted(spark, queries.splits.model_training_extract(_reviews(spark)))
    scored = jobs.run_probability_calibration(spark, training, work_dir(spark, "calibration-once"))
    assert scored.count() == training.filter("split_name = 'test'").count() > 0
    assert seen.value == 2 * 600
