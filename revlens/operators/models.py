"""Text classifiers on Spark MLlib.

The low-rating model is TF-IDF (1-2 grams) plus class-balanced L2 logistic
regression with inverse strength ``C``; MLlib's objective matches it with
``regParam = 1 / (C * n)`` and no standardisation.  The threshold is chosen on
validation rows only and the model is evaluated once on test rows.  The
fitted bundle (vocabulary, classifier, threshold and target) saves and loads
as one folder.
"""

from __future__ import annotations

import json
import math
import os
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml.classification import LinearSVC, LogisticRegression, LogisticRegressionModel, OneVsRest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.operators import evaluation, features

TARGET = "low_rating"
#: Characters of text whose vectors are worth a partition of their own, and the most that one holds: about 250 MB of vectors.
WORTHWHILE, MOST = 1 << 23, 1 << 26


@dataclass
class LowRatingModel:
    vocabulary: DataFrame
    classifier: LogisticRegressionModel
    threshold: float
    target: str = TARGET
    id_col: str = "review_id"
    text_col: str = "review_text"

    def probabilities(self, rows: DataFrame) -> DataFrame:
        """Rows with ``probability`` (of the positive class) as a double; they depend on the text alone."""
        vectors = features.Weights.of(self.vocabulary).text_vectors(F.col(self.text_col))
        return _scored(self.classifier, rows.withColumn("features", vectors)).drop("features")

    def save(self, path: str) -> None:
        """Vocabulary (Parquet), classifier (MLlib format) and threshold/target (JSON) in one folder."""
        spark = self.vocabulary.sparkSession
        self.vocabulary.write.mode("errorifexists").parquet(os.path.join(path, "vocabulary"))
        self.classifier.write().save(os.path.join(path, "classifier"))
        meta = {"threshold": self.threshold, "target": self.target, "id_col": self.id_col, "text_col": self.text_col}
        spark.createDataFrame([(json.dumps(meta),)], "value string").coalesce(1).write.text(os.path.join(path, "bundle"))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LowRatingModel":
        meta = json.loads(spark.read.text(os.path.join(path, "bundle")).first()["value"])
        vocabulary = spark.read.parquet(os.path.join(path, "vocabulary"))
        classifier = LogisticRegressionModel.load(os.path.join(path, "classifier"))
        return cls(vocabulary, classifier, float(meta["threshold"]), meta["target"], meta["id_col"], meta["text_col"])


@dataclass
class TrainingRun:
    model: LowRatingModel
    report: DataFrame
    validation: DataFrame
    test: DataFrame


def _scored(classifier: LogisticRegressionModel, vectors: DataFrame) -> DataFrame:
    return (classifier.transform(vectors).withColumn("probability", vector_to_array("probability")[1])
            .drop("rawPrediction", "prediction"))


def solver_partitions_for(characters: int, cores: int) -> int:
    """Partitions for the vectors of so much text.

    Every solver iteration pays for each partition, so there are no more than cores until
    partitions would grow too large for a task.
    """
    return max(1, min(cores, math.ceil(characters / WORTHWHILE)), math.ceil(characters / MOST))


def train_low_rating_model(training: DataFrame, min_df: int = 2, max_features: int = 50000, c: float = 1.0,
                           max_iter: int = 300, id_col: str = "review_id", text_col: str = "review_text",
                           label: str = TARGET, split_col: str = "split_name",
                           solver_partitions: int | None = None, carry: Sequence[str] = ()) -> TrainingRun:
    """Fit on train rows, choose the threshold on validation rows, evaluate once on test rows.

    ``carry`` names columns that the scored validation and test rows keep.

    ``training`` is read once.  The vocabulary and class weights see train rows only, and test rows
    play no part in the threshold.  Texts and vectors wait on disk; memory is left to the solver's own copy.
    """
    rows = training.select(id_col, label, split_col, *carry, text_col).persist(StorageLevel.DISK_ONLY)
    is_train = F.col(split_col) == "train"
    sizes = rows.agg(*[F.count_if(F.col(split_col) == s).alias(f"{s}_rows") for s in ("train", "validation", "test")],
                     F.sum(F.when(is_train, F.length(text_col))).alias("characters")).first()
    n = sizes["train_rows"]
    vocabulary = features.vocabulary_of(features.term_statistics(rows.filter(is_train), text_col), n, min_df, max_features).persist()
    weights = features.Weights.of(vocabulary)
    vectors = rows.withColumn("features", weights.text_vectors(F.col(text_col))).drop(text_col).persist(StorageLevel.DISK_ONLY)
    class_w = features.class_weights(rows.filter(is_train), label, classes=2).select(
        F.col("label").alias(label), F.col("weight").alias("_w"))
    train = (vectors.filter(is_train).join(F.broadcast(class_w), label)
             .select("features", F.col(label).cast("double").alias("_y"), "_w"))
    cores = training.sparkSession.sparkContext.defaultParallelism
    train = train.coalesce(solver_partitions or solver_partitions_for(sizes["characters"] or 0, cores))
    lr = LogisticRegression(featuresCol="features", labelCol="_y", weightCol="_w", regParam=1.0 / (c * n),
                            elasticNetParam=0.0, standardization=False, maxIter=max_iter, tol=1e-4, family="binomial")
    classifier = lr.fit(train)
    scored = _scored(classifier, vectors.filter(~is_train)).select(id_col, label, split_col, *carry, "probability").persist()
    scored.count()
    vectors.unpersist()
    rows.unpersist()
    validation, test = (scored.filter(F.col(split_col) == s) for s in ("validation", "test"))
    chosen = evaluation.select_threshold(evaluation.threshold_sweep(validation, label, "probability")).first()
    model = LowRatingModel(vocabulary, classifier, float(chosen["threshold"]), label, id_col, text_col)
    report = evaluation.binary_metrics(test, model.threshold, label, "probability").select(
        *[F.lit(sizes[name]).cast("bigint").alias(name) for name in ("train_rows", "validation_rows", "test_rows")],
        F.lit(len(weights.terms)).cast("bigint").alias("vocabulary_size"),
        F.lit(model.threshold).alias("threshold"), F.lit(float(chosen["f1"])).alias("validation_f1"),
        F.col("accuracy").alias("test_accuracy"), F.col("precision").alias("test_precision"),
        F.col("recall").alias("test_recall"), F.col("f1").alias("test_f1"),
        F.col("roc_auc").alias("test_roc_auc"), F.col("baseline_accuracy").alias("test_baseline_accuracy"))
    return TrainingRun(model, report, validation, test)


def prediction_table(scored: DataFrame, model: LowRatingModel) -> DataFrame:
    """Prediction table of scored rows: ids, rating as double, actual label, 8-decimal probability, thresholded label."""
    return scored.select(
        "review_id", "user_id", "parent_asin", F.col("rating").cast("double").alias("rating"),
        F.col(model.target).cast("int").alias("actual_low_rating"),
        F.when(F.col("probability") >= model.threshold, 1).otherwise(0).cast("int").alias("predicted_low_rating"),
        F.round("probability", 8).alias("probability_low_rating"))


def train_rating_model(train: DataFrame, min_df: int = 2, max_features: int = 30000, id_col: str = "review_id",
                       text_col: str = "review_text", label: str = "rating", max_iter: int = 100):
    """Five-class TF-IDF plus class-weighted one-vs-rest linear SVM; returns (predict function, fitted model, vocabulary)."""
    rows = train.select(label, text_col).persist(StorageLevel.DISK_ONLY)
    n, characters = rows.agg(F.count(F.lit(1)), F.sum(F.length(text_col))).first()
    vocabulary = features.vocabulary_of(features.term_statistics(rows, text_col), n, min_df, max_features).persist()
    weights = features.Weights.of(vocabulary)
    class_w = features.class_weights(rows, label, classes=5).select(F.col("label").alias("_label"), F.col("weight").alias("_w"))
    vectors = rows.withColumn("features", weights.text_vectors(F.col(text_col))).drop(text_col).persist(StorageLevel.DISK_ONLY)
    cores = train.sparkSession.sparkContext.defaultParallelism
    partitions = solver_partitions_for(characters or 0, cores)
    labelled = (vectors.join(F.broadcast(class_w), F.col(label).cast("int") == F.col("_label"))
                .select("features", (F.col(label).cast("int") - 1).cast("double").alias("_y"), "_w")
                .coalesce(partitions).persist(StorageLevel.DISK_ONLY))
    # The solver copies the vectors to memory for each class that it fits; side by side only while one class leaves cores idle.
    ovr = OneVsRest(classifier=LinearSVC(maxIter=max_iter, regParam=1.0 / max(n, 1), standardization=False, tol=1e-4),
                    featuresCol="features", labelCol="_y", weightCol="_w",
                    parallelism=max(1, min(5, cores // partitions)))
    fitted = ovr.fit(labelled)
    labelled.unpersist()
    vectors.unpersist()
    rows.unpersist()

    def predict(rows: DataFrame) -> DataFrame:
        out = fitted.transform(rows.withColumn("features", weights.text_vectors(F.col(text_col))))
        return out.withColumn("predicted_rating", (F.col("prediction") + 1).cast("tinyint")).drop(
            "features", "rawPrediction", "prediction")

    return predict, fitted, vocabulary
