"""End-to-end jobs that read raw inputs and write tables.

Each job takes its input folder and an output folder; jobs never delete
anything they did not create.  Expensive intermediate results that feed
several actions (a gate, then a write) are persisted so they are computed
once; persisted blocks lost with an executor are recomputed from lineage.
"""

from __future__ import annotations

import os
from dataclasses import dataclass
from typing import TYPE_CHECKING

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens import schemas
from revlens.operators import analytics, jsonl, products, quality, reviews, splits
from revlens.operators.ordering import global_position
from revlens.operators.rows import side_by_side
from revlens.sinks import catalog, files
from revlens.sinks.model_store import ModelStore
from revlens.sources import reports, tables

if TYPE_CHECKING:
    from revlens.operators.models import TrainingRun


@dataclass
class SilverResult:
    database: str
    fact_path: str
    dim_path: str
    fact_rows: int
    dim_rows: int


def run_silver(spark: SparkSession, raw_root: str, out_root: str, database: str = "silver") -> SilverResult:
    """Clean raw reviews and products, gate on coverage, write and register both Silver tables.

    The gate runs before any write: a review whose product is missing from
    the dimension aborts the job with nothing written.  Both tables are
    overwritten, so a rerun after a stop leaves the same tables.
    """
    fact = reviews.build_fact_review(tables.read_raw_reviews(spark, raw_root)).persist(StorageLevel.MEMORY_AND_DISK)
    dim = products.build_dim_product(tables.read_raw_products(spark, raw_root)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        quality.require_coverage(fact, dim)
        fact_path, dim_path = os.path.join(out_root, "fact_review"), os.path.join(out_root, "dim_product")
        fact_rows = files.write_fact(fact, fact_path)
        dim_rows = files.write_dim(dim, dim_path)
    finally:
        fact.unpersist()
        dim.unpersist()
    register_silver(spark, database, fact_path, dim_path)
    return SilverResult(database, fact_path, dim_path, fact_rows, dim_rows)


def register_silver(spark: SparkSession, database: str, fact_path: str, dim_path: str) -> None:
    """Register fact_review (partitioned by category, review_year) and dim_product; idempotent."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    catalog.register_parquet_table(spark, f"{database}.fact_review", fact_path, schemas.FACT_REVIEW,
                                   ["category", "review_year"])
    catalog.register_parquet_table(spark, f"{database}.dim_product", dim_path, schemas.DIM_PRODUCT)


def silver_tables(spark: SparkSession, database: str) -> tuple[DataFrame, DataFrame]:
    fact = spark.table(f"{database}.fact_review").select(*schemas.FACT_COLUMNS)
    dim = spark.table(f"{database}.dim_product").select(*schemas.DIM_COLUMNS)
    return fact, dim


def registration_report(spark: SparkSession, database: str) -> DataFrame:
    """Per registered Silver table: partitions and rows as read through the catalog."""
    fact, dim = silver_tables(spark, database)
    f = fact.agg(F.lit("fact_review").alias("table_name"),
                 F.count_distinct("category", "review_year").alias("partition_count"),
                 F.count(F.lit(1)).alias("row_count"))
    d = dim.agg(F.lit("dim_product").alias("table_name"), F.lit(0).cast("bigint").alias("partition_count"),
                F.count(F.lit(1)).alias("row_count"))
    return f.unionByName(d)


@dataclass
class GoldResult:
    database: str
    paths: dict


def run_gold(spark: SparkSession, silver_database: str, out_root: str, database: str = "gold",
             category: str = "Electronics", rating_features: DataFrame | None = None) -> GoldResult:
    """Materialise the monthly, product-by-month and training tables from Silver (write once each).

    Exports the monthly summary and the features of the five-class rating model: ``rating_features``
    when given (they use text normalised before cleaning, which Silver doesn't hold), else
    those of every category in Silver.
    """
    fact, dim = silver_tables(spark, silver_database)
    if rating_features is None:
        rating_features = splits.rating_model_features(fact)
    fact = reviews.in_category(fact, category)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    paths = {name: os.path.join(out_root, name) for name in
             ["agg_rating_monthly", "agg_product_monthly", "model_training", "exports"]}
    files.write_once_table(analytics.agg_rating_monthly(fact), f"{database}.agg_rating_monthly",
                           paths["agg_rating_monthly"])
    files.write_once_table(analytics.agg_product_monthly(fact, dim), f"{database}.agg_product_monthly",
                           paths["agg_product_monthly"])
    files.write_once_table(splits.model_training_extract(fact), f"{database}.model_training",
                           paths["model_training"], partition_by=["split_name"])
    exports = paths["exports"]
    files.write_report_csv(analytics.monthly_rating_summary(fact), os.path.join(exports, "monthly_rating_summary"))
    rating_features.write.mode("errorifexists").parquet(os.path.join(exports, "rating_model_features"))
    return GoldResult(database, paths)


def gold_reconciliation_of(spark: SparkSession, silver_database: str, gold_database: str,
                           category: str = "Electronics") -> DataFrame:
    fact, _ = silver_tables(spark, silver_database)
    training = spark.table(f"{gold_database}.model_training").select(*schemas.TRAINING_COLUMNS)
    return quality.gold_reconciliation(reviews.in_category(fact, category),
                                       spark.table(f"{gold_database}.agg_rating_monthly"),
                                       spark.table(f"{gold_database}.agg_product_monthly"), training)


def run_product_subset(spark: SparkSession, raw_root: str, out_root: str) -> DataFrame:
    """Publish the reviewed-product subset as sorted JSON lines with its manifest and profiles.

    Returns the subset (one sanitised record per product some review names).
    """
    raw_products = tables.read_raw_products(spark, raw_root)
    keys = products.review_keys(tables.read_raw_reviews(spark, raw_root))
    subset = products.product_subset(raw_products, keys)
    files.write_sorted_jsonl(subset, "parent_asin", os.path.join(out_root, "products.jsonl"))
    reports_dir = os.path.join(out_root, "reports")
    files.write_report_json(products.duplicate_conflicts(raw_products, keys), os.path.join(reports_dir, "manifest"))
    files.write_report_json(products.key_coverage(keys, raw_products), os.path.join(reports_dir, "coverage"))
    files.write_report_json(products.missing_field_profile(subset), os.path.join(reports_dir, "missing_fields"))
    files.write_report_json(products.product_value_profile(subset), os.path.join(reports_dir, "value_profile"))
    return subset


SAMPLE_PARAMETERS = "ranges={ranges}; range_bytes={range_bytes}; seed={seed}; dedup=canonical-json"


def run_review_sample(spark: SparkSession, lines: DataFrame, out_root: str, ranges: int, range_bytes: int,
                      seed: int) -> DataFrame:
    """Seeded byte-window sample, fragments and canonical duplicates dropped, published as JSONL + manifest."""
    sampled = jsonl.segment_sample(lines, ranges, range_bytes, seed)
    parsed = jsonl.parsed_lines(sampled)
    kept = jsonl.canonical_dedup(parsed)
    kept_lines = kept.join(sampled.select("line_id", "byte_offset"), "line_id")
    ordered = kept_lines.repartitionByRange(spark.sparkContext.defaultParallelism, "file_name", "byte_offset") \
        .sortWithinPartitions("file_name", "byte_offset").select("line")
    files.publish_atomically(spark, lambda p: ordered.write.text(p), os.path.join(out_root, "reviews.jsonl"))
    params = SAMPLE_PARAMETERS.format(ranges=ranges, range_bytes=range_bytes, seed=seed)
    files.write_report_json(jsonl.sample_manifest(parsed, kept, params), os.path.join(out_root, "manifest"))
    return kept_lines.select("line_id", "file_name", "byte_offset", "line")


def run_local_clean(spark: SparkSession, lines: DataFrame, out_root: str, category: str = "Electronics") -> DataFrame:
    """Tolerant JSONL ingest with Unicode normalisation; writes cleaned rows, report and summaries."""
    parsed = jsonl.parsed_lines(lines)
    files.write_report_json(jsonl.tolerant_read_stats(parsed), os.path.join(out_root, "malformed_lines"))
    records = jsonl.review_records(parsed).withColumn("category", F.lit(category))
    present = records.agg(*[F.count(c).alias(c) for c in schemas.REVIEW_TEXT_FIELDS]).first()
    absent = [c for c in schemas.REVIEW_TEXT_FIELDS if not present[c]]
    if absent:
        raise ValueError(f"required review fields missing from every record: {', '.join(absent)}")
    built = reviews.build_fact_review(records, order=("line_id",), unicode=True, keep_millis=True)
    (built.repartitionByRange(spark.sparkContext.defaultParallelism, "review_ts", "review_id")
     .sortWithinPartitions("review_ts", "review_id").write.mode("errorifexists")
     .parquet(os.path.join(out_root, "reviews")))
    fact = spark.read.schema(schemas.FACT_REVIEW).parquet(os.path.join(out_root, "reviews"))
    cleaned = reviews.clean_reviews(records, unicode=True, keep_millis=True)
    files.write_report_json(quality.ingest_quality_report(cleaned, fact), os.path.join(out_root, "quality_report"))
    files.write_report_csv(analytics.monthly_rating_summary(fact), os.path.join(out_root, "monthly_rating_summary"))
    splits.rating_model_features(fact).write.mode("errorifexists").parquet(os.path.join(out_root, "rating_model_features"))
    files.write_report_csv(analytics.rating_distribution(fact).select("rating", "review_count"),
                           os.path.join(out_root, "rating_distribution"))
    return fact


def read_fact_back(spark: SparkSession, path: str) -> DataFrame:
    return reports.read_partitioned(spark, path, schemas.FACT_REVIEW).select(*schemas.FACT_COLUMNS)


def _fit_checked(training: DataFrame, carry: tuple[str, ...] = ()) -> TrainingRun:
    """Check the training input and fit the low-rating model, both from one computation of the input."""
    from revlens.operators import models
    training = training.persist(StorageLevel.DISK_ONLY)
    quality.require_trainable(training)
    run = models.train_low_rating_model(training, carry=carry)
    training.unpersist()
    return run


def run_low_rating_model(spark: SparkSession, training: DataFrame, dim: DataFrame, out_root: str) -> DataFrame:
    """Check the input, fit and tune the low-rating model, publish bundle, predictions and reports."""
    from revlens.operators import evaluation, models, risk
    quality.require_columns(training, quality.TRAINING_REQUIRED, "training input")
    run = _fit_checked(training, ("user_id", "parent_asin", "rating"))
    run.model.save(os.path.join(out_root, "model"))
    pred = models.prediction_table(run.test, run.model)
    files.write_predictions_csv(pred, os.path.join(out_root, "model_predictions"))
    stored = reports.read_predictions_csv(spark, os.path.join(out_root, "model_predictions"))
    files.write_report_json(run.report, os.path.join(out_root, "metrics"))
    matrix = evaluation.confusion_matrix(stored, "actual_low_rating", "predicted_low_rating", [0, 1], "binary")
    files.write_report_csv(matrix, os.path.join(out_root, "confusion_matrix"))
    files.write_report_json(evaluation.prediction_reconciliation(stored), os.path.join(out_root, "reconciliation"))
    files.write_report_csv(risk.product_model_risk(stored, dim), os.path.join(out_root, "product_model_risk"))
    return stored


def run_probability_calibration(spark: SparkSession, training: DataFrame, out_root: str) -> DataFrame:
    """Fit the low-rating model and a correction of its probabilities; publish both in one bundle.

    The correction sees validation rows only.  Returns the test rows with both probabilities, as
    written; ``reliability`` compares each with the actual low-rating share by band.
    """
    from revlens.operators import calibration
    run = _fit_checked(training, ("parent_asin",))
    run.model.save(os.path.join(out_root, "model"))
    stored = F.round("probability", 8).alias("raw_probability")
    correction = calibration.fit_calibration(run.validation.select("low_rating", stored), "low_rating", "raw_probability")
    correction.write().save(os.path.join(out_root, "model", "calibration"))
    test = run.test.select("review_id", "parent_asin", F.col("low_rating").cast("int").alias("actual_low_rating"), stored)
    path = os.path.join(out_root, "calibrated_predictions")
    calibration.calibrate(correction, test, "raw_probability", "calibrated_probability").write.parquet(path)
    scored = spark.read.parquet(path)
    files.write_report_csv(calibration.reliability(scored, "actual_low_rating", ["raw_probability", "calibrated_probability"]),
                           os.path.join(out_root, "reliability"))
    return scored


def run_model_release(spark: SparkSession, before: DataFrame, after: DataFrame, store: ModelStore) -> DataFrame:
    """Fit a model on each of two training extracts and release the later one if it is no worse.

    Both models are stored with their training data.  The earlier one is current until both were
    evaluated on the test rows of ``after``; the later one needs at least its F1.
    """
    from revlens.operators import evaluation, models
    reports, released = [], []
    # Each extract is checked, fitted and stored from one computation of it.
    before, after = (extract.persist(StorageLevel.DISK_ONLY) for extract in (before, after))
    # What influences no fit and no threshold: the reviewers held out of the later extract.
    held_out = after.filter(F.col("split_name") == "test").select("review_id", "review_text", "low_rating").persist()
    for extract in (before, after):
        quality.require_trainable(extract)
        version = store.add(models.train_low_rating_model(extract).model, extract)
        if not released:
            store.release(version)
        model = store.load(version)
        sizes = store.training(version).agg(*[F.count_if(F.col("split_name") == s).alias(f"{s}_rows") for s in ("train", "validation")])
        metrics = evaluation.binary_metrics(model.probabilities(held_out), model.threshold, "low_rating", "probability")
        row = side_by_side(sizes, metrics.withColumnRenamed("rows", "test_rows")).first()
        reports.append((version, row["train_rows"], row["validation_rows"], row["test_rows"], model.threshold, row["precision"], row["recall"], row["f1"], row["roc_auc"]))
        released.append(version)
        if extract is before:
            before.unpersist()
    held_out.unpersist()
    after.unpersist()
    if reports[1][7] >= reports[0][7]:
        store.release(released[1])
    current = store.current()
    return spark.createDataFrame([(i + 1, *report[1:], report[0] == current) for i, report in enumerate(reports)],
                                 "model_version int, train_rows bigint, validation_rows bigint, test_rows bigint, threshold double, "
                                 "precision double, recall double, f1 double, roc_auc double, released boolean")


def run_new_review_triage(spark: SparkSession, training: DataFrame, fact: DataFrame, known: DataFrame, out_root: str) -> DataFrame:
    """Score the reviews of ``fact`` that ``known`` lacks, with a saved and reloaded model, and rank them for follow-up."""
    from revlens.operators import models
    _fit_checked(training).model.save(os.path.join(out_root, "model"))
    model = models.LowRatingModel.load(spark, os.path.join(out_root, "model"))
    new = fact.join(known.select("review_id"), "review_id", "left_anti").select("review_id", "parent_asin", "user_id", "review_ts", "review_text")
    scored = model.probabilities(new).select(
        *new.columns, F.round("probability", 8).alias("probability_low_rating"),
        F.when(F.col("probability") >= model.threshold, 1).otherwise(0).cast("int").alias("predicted_low_rating"))
    ranked = global_position(scored, [F.desc("probability_low_rating"), F.asc("review_id")], "priority_rank")
    path = os.path.join(out_root, "triage")
    ranked.select(*scored.columns, "priority_rank").write.parquet(path)
    return spark.read.parquet(path)


def run_rating_model(spark: SparkSession, fact: DataFrame, out_root: str) -> DataFrame:
    """Stratified 80/20 split of a review fact, five-class model, per-class report, confusion matrix and run summary."""
    from revlens.operators import evaluation, models
    # The split and the summary read the cleaned reviews several times.  They wait on disk; memory is left to the solver.
    fact = fact.drop("text_clean").persist(StorageLevel.DISK_ONLY)
    split = splits.stratified_split(splits.rating_model_features(fact), "rating").persist(StorageLevel.DISK_ONLY)
    train = split.filter(F.col("split") == "train")
    test = split.filter(F.col("split") == "test")
    predict, fitted, vocabulary = models.train_rating_model(train)
    fitted.write().save(os.path.join(out_root, "model", "classifier"))
    vocabulary.write.parquet(os.path.join(out_root, "model", "vocabulary"))
    pred = predict(test.select("review_id", "review_text", "rating")).select("review_id", "rating", "predicted_rating")
    pred.write.mode("errorifexists").parquet(os.path.join(out_root, "predictions"))
    stored = spark.read.parquet(os.path.join(out_root, "predictions"))
    files.write_report_csv(evaluation.classification_report(stored, "rating", "predicted_rating", [1, 2, 3, 4, 5]),
                           os.path.join(out_root, "classification_report"))
    files.write_report_csv(evaluation.confusion_matrix(stored, "rating", "predicted_rating", [1, 2, 3, 4, 5], "rating"),
                           os.path.join(out_root, "confusion_matrix"))
    summary = quality.fact_integrity(fact).select("review_rows", "distinct_review_ids", "missing_parent_asin", "empty_review_text")
    summary = side_by_side(summary, evaluation.accuracy_and_macro_f1(stored, "rating", "predicted_rating"))
    files.write_report_json(summary, os.path.join(out_root, "run_summary"))
    split.unpersist()
    fact.unpersist()
    return stored


def run_document_quality(spark: SparkSession, labelled: DataFrame, test_size: float = 0.2) -> DataFrame:
    """Quality classifier over labelled documents: stratified split, TF-IDF + balanced logistic model.

    The model looks for low quality, the rarer label; documents without a label are left out.
    A further stratified fifth of the training documents serves as validation
    for the threshold; the test documents are scored once.
    """
    from revlens.operators import models
    docs = labelled.select(F.col("doc_id").cast("string").alias("review_id"), F.col("text").alias("review_text"),
                           (1 - F.col("quality").cast("int")).alias("low_rating")).filter(F.col("low_rating").isin(0, 1))
    first = splits.stratified_split(docs, "low_rating", test_size=test_size, seed=42)
    rest = first.filter(F.col("split") == "train").drop("split")
    second = splits.stratified_split(rest, "low_rating", test_size=0.2, seed=43)
    training = (second.select("review_id", "review_text", "low_rating",
                              F.when(F.col("split") == "test", "validation").otherwise("train").alias("split_name"))
                .unionByName(first.filter(F.col("split") == "test").select(
                    "review_id", "review_text", "low_rating", F.lit("test").alias("split_name"))))
    training = training.persist(StorageLevel.MEMORY_AND_DISK)
    run = models.train_low_rating_model(training)
    training.unpersist()
    scored = run.test.select(F.col("review_id").alias("doc_id"), (1 - F.col("low_rating")).alias("quality"),
                             F.round(1 - F.col("probability"), 8).alias("probability_quality"),
                             F.when(F.col("probability") >= run.model.threshold, 0).otherwise(1).cast("int")
                             .alias("predicted_quality"))
    return scored


@dataclass
class BronzeResult:
    sample: DataFrame
    products: DataFrame
    out_root: str


def run_bronze(spark: SparkSession, lines: DataFrame, raw_root: str, out_root: str, ranges: int = 32,
               range_bytes: int = 1 << 20, seed: int = 59990) -> BronzeResult:
    """Bronze layer: a seeded, deduplicated review sample and the reviewed-product subset.

    ``lines`` is the review line table (see ``sources.jsonl_files.read_line_table``);
    products come from ``raw_root``.  Both are published with their manifests
    and profiles under ``out_root``.
    """
    sample = run_review_sample(spark, lines, os.path.join(out_root, "reviews"), ranges, range_bytes, seed)
    subset = run_product_subset(spark, raw_root, os.path.join(out_root, "products"))
    return BronzeResult(sample, subset, out_root)
