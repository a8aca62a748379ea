"""Named queries over a folder of raw input tables.

Every function takes ``(spark, root)``, where ``root`` is a folder holding
``raw_reviews.parquet``, ``raw_products.parquet``, ``review_jsonl.parquet``
and ``review_updates.parquet``, and returns a DataFrame.  They are thin
compositions of the operators; jobs that write tables live in
:mod:`revlens.plans.jobs`.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens import schemas
from revlens.operators import analytics, drift, features, jsonl, models, ordering, products, quality, reviews, splits
from revlens.plans import jobs
from revlens.session import work_dir
from revlens.streaming import arrivals
from revlens.sinks import files
from revlens.sinks.model_store import ModelStore
from revlens.sources import jsonl_files, reports, tables

DEFAULT_CATEGORY = "Electronics"


# --- Silver -----------------------------------------------------------------

def fact_review_build(spark: SparkSession, root: str) -> DataFrame:
    """Review fact over every category: cleaned, validated, one row per review_id."""
    return reviews.build_fact_review(tables.read_raw_reviews(spark, root))


def fact_review_build_nfkc(spark: SparkSession, root: str) -> DataFrame:
    """Review fact with NFKC text, Unicode white space and millisecond times."""
    return reviews.build_fact_review(tables.read_raw_reviews(spark, root), unicode=True, keep_millis=True)


def dim_product_build(spark: SparkSession, root: str) -> DataFrame:
    """Product dimension: trimmed attributes and parsed price, one row per product."""
    return products.build_dim_product(tables.read_raw_products(spark, root))


def _fact(spark: SparkSession, root: str, category: str | None = DEFAULT_CATEGORY) -> DataFrame:
    return reviews.in_category(fact_review_build(spark, root), category)


# Product attributes that the review tables carry.
PRODUCT_ATTRIBUTES = ["parent_asin", "product_title", "main_category", "store", "price", "price_status"]


def _dim(spark: SparkSession, root: str, columns: list[str] | None = None) -> DataFrame:
    return products.build_dim_product(tables.read_raw_products(spark, root), columns)


# --- Analytics and Gold -------------------------------------------------------

def rating_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Per star rating: count, share, mean text length and verified share (Electronics)."""
    return analytics.rating_distribution(_fact(spark, root))


def monthly_trend(spark: SparkSession, root: str) -> DataFrame:
    """Per month: count, mean rating, low-rating count and share, verified share."""
    return analytics.monthly_trend(_fact(spark, root))


def product_summary(spark: SparkSession, root: str) -> DataFrame:
    """Products with at least five reviews ranked by low-rating share."""
    dim = _dim(spark, root, ["parent_asin", "product_title", "main_category", "price"])
    return analytics.product_summary(_fact(spark, root), dim)


def agg_rating_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Gold monthly rating table."""
    return analytics.agg_rating_monthly(_fact(spark, root))


def agg_product_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Gold product-by-month table with product attributes."""
    return analytics.agg_product_monthly(_fact(spark, root), _dim(spark, root, PRODUCT_ATTRIBUTES))


def monthly_rating_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per month and rating: counts and unrounded means."""
    return analytics.monthly_rating_summary(_fact(spark, root))


def _training_rows(spark: SparkSession, root: str) -> DataFrame:
    return splits.model_training_extract(_fact(spark, root))


def model_training_extract(spark: SparkSession, root: str) -> DataFrame:
    """Low-rating training extract with the user-hash split, written partitioned by split and read back."""
    path = work_dir(spark, "model-training")
    rows = _training_rows(spark, root)
    rows.write.partitionBy("split_name").parquet(path)
    return spark.read.schema(rows.schema).parquet(path).select(*rows.columns)


def rating_model_features(spark: SparkSession, root: str) -> DataFrame:
    """Five-class model features over the NFKC fact, all categories."""
    return splits.rating_model_features(fact_review_build_nfkc(spark, root))


def stratified_split(spark: SparkSession, root: str) -> DataFrame:
    """Seeded 80/20 split of the rating features keeping each rating's share."""
    feats = rating_model_features(spark, root)
    return splits.stratified_split(feats, "rating").select("review_id", "rating", "split")


def stratified_split_by_user(spark: SparkSession, root: str) -> DataFrame:
    """Seeded 80/20 split of the rating features that keeps each rating's share and each reviewer on one side."""
    rows = fact_review_build_nfkc(spark, root).select("review_id", "user_id", "rating")
    return splits.stratified_split_by_user(rows).select("review_id", "user_id", "rating", "split")


def reviews_with_product(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned reviews with their product attributes; reviews without a product drop out."""
    return analytics.reviews_with_product(fact_review_build(spark, root), _dim(spark, root, PRODUCT_ATTRIBUTES))


def product_low_rating_change(spark: SparkSession, root: str) -> DataFrame:
    """Month-over-month change of each product's low-rating share."""
    return analytics.product_low_rating_change(agg_product_monthly(spark, root))


def sorted_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Every cleaned review with its 1-based position by review time, then id."""
    fact = fact_review_build(spark, root).select("review_id", "review_ts")
    return ordering.global_position(fact, ["review_ts", "review_id"]).select("review_id", "review_ts", "position")


def approx_monthly_reviewers(spark: SparkSession, root: str) -> DataFrame:
    """Per month: exact review count and approximate distinct reviewers."""
    return analytics.approx_monthly_reviewers(_fact(spark, root))


def approx_text_length_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Per rating: approximate median and 90th percentile of text length."""
    return analytics.approx_text_length_quantiles(_fact(spark, root))


# --- Quality ------------------------------------------------------------------

def fact_integrity(spark: SparkSession, root: str) -> DataFrame:
    """One-row integrity check of the Electronics review fact."""
    return quality.fact_integrity(_fact(spark, root))


def dim_integrity(spark: SparkSession, root: str) -> DataFrame:
    """One-row integrity check of the product dimension."""
    return quality.dim_integrity(_dim(spark, root))


def ingest_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """One-row report of the review clean: inputs, rule rejects, duplicates, output stats."""
    raw = tables.read_raw_reviews(spark, root)
    return quality.ingest_quality_report(reviews.clean_reviews(raw), reviews.build_fact_review(raw))


def review_duplicate_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Review ids carried by several valid lines, and whether the copies disagree."""
    return quality.review_duplicate_conflicts(reviews.valid_reviews(tables.read_raw_reviews(spark, root)))


def split_leakage(spark: SparkSession, root: str) -> DataFrame:
    """Reviewers found in more than one model split."""
    return quality.split_leakage(_training_rows(spark, root))


def gold_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """One row reconciling the fact with the Gold tables and the training extract."""
    fact, dim = _fact(spark, root), _dim(spark, root, PRODUCT_ATTRIBUTES)
    return quality.gold_reconciliation(fact, analytics.agg_rating_monthly(fact),
                                       analytics.agg_product_monthly(fact, dim),
                                       splits.model_training_extract(fact))


def training_input_check(spark: SparkSession, root: str) -> DataFrame:
    """Per-split validation of the training input."""
    return quality.training_input_check(_training_rows(spark, root))


def sample_and_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Raw sample lines followed by the later arrivals, with a total order (source, position)."""
    sample = tables.read_raw_reviews(spark, root).select(
        F.lit(0).alias("source_rank"), F.col("line_no").alias("source_row"), "category", *schemas.REVIEW_TEXT_FIELDS)
    updates = tables.read_review_updates(spark, root).select(
        F.lit(1).alias("source_rank"), F.col("seq").alias("source_row"), "category", *schemas.REVIEW_TEXT_FIELDS)
    return sample.unionByName(updates)


def fact_with_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """The review fact over the sample and the arrivals together (arrivals count as later lines)."""
    return reviews.build_fact_review(sample_and_arrivals(spark, root), order=("source_rank", "source_row"))


def orphan_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned reviews (sample and arrivals) whose product is not in the dimension."""
    return quality.orphan_reviews(fact_with_arrivals(spark, root), _dim(spark, root, ["parent_asin"]))


def review_join_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Share of Electronics reviews (sample and arrivals) that find their product."""
    fact = reviews.in_category(fact_with_arrivals(spark, root), DEFAULT_CATEGORY)
    return quality.review_join_coverage(fact, _dim(spark, root, ["parent_asin"]))


def review_source_union(spark: SparkSession, root: str) -> DataFrame:
    """Sample lines and arrivals appended into one raw set, every row kept with its origin."""
    both = sample_and_arrivals(spark, root)
    return both.select(F.when(F.col("source_rank") == 0, F.lit("sample")).otherwise(F.lit("update")).alias("source"),
                       "source_row", "category", *schemas.REVIEW_TEXT_FIELDS)


# --- Bronze: review source lines ---------------------------------------------

HEAD_SAMPLE_BYTES = 65536


def _parsed_lines(spark: SparkSession, root: str) -> DataFrame:
    return jsonl.parsed_lines(tables.read_review_lines(spark, root))


def jsonl_review_read(spark: SparkSession, root: str) -> DataFrame:
    """Review data lines that are JSON objects, with the nine fields as text."""
    return jsonl.review_records(_parsed_lines(spark, root))


def jsonl_tolerant_read(spark: SparkSession, root: str, strict: bool = False) -> DataFrame:
    """Per data file: lines, JSON-object lines and malformed lines; ``strict`` fails on any malformed line."""
    parsed = _parsed_lines(spark, root)
    if strict:
        jsonl.require_well_formed(parsed)
    return jsonl.tolerant_read_stats(parsed)


def head_byte_sample(spark: SparkSession, root: str, byte_count: int = HEAD_SAMPLE_BYTES) -> DataFrame:
    """Complete lines inside the first 64 KiB of each data file; fails when a file keeps none."""
    lines = tables.read_review_lines(spark, root)
    sample = jsonl.head_byte_sample(lines, byte_count)
    jsonl.require_every_file_sampled(lines, sample)
    return sample


def canonical_json_dedup(spark: SparkSession, root: str) -> DataFrame:
    """JSON-object lines with canonical duplicates removed, the lowest line_id kept."""
    return jsonl.canonical_dedup(_parsed_lines(spark, root))


def sample_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Provenance row of the deduplicated review lines."""
    parsed = _parsed_lines(spark, root)
    return jsonl.sample_manifest(parsed, jsonl.canonical_dedup(parsed),
                                 "files=*.jsonl; dedup=canonical-json; keep=lowest line_id")


def review_key_counts(spark: SparkSession, root: str) -> DataFrame:
    """Reviews per trimmed product key in the review source lines; the line totals go to a report beside them."""
    parsed = _parsed_lines(spark, root)
    files.write_report_json(jsonl.review_key_totals(parsed), work_dir(spark, "review-key-totals"))
    return jsonl.review_key_counts(parsed)


# --- Bronze: product metadata --------------------------------------------------

def _review_keys(spark: SparkSession, root: str) -> DataFrame:
    return products.review_keys(tables.read_raw_reviews(spark, root))


def _product_subset(spark: SparkSession, root: str) -> DataFrame:
    return products.product_subset(tables.read_raw_products(spark, root), _review_keys(spark, root))


def bronze_product_subset(spark: SparkSession, root: str) -> DataFrame:
    """Products some review names, one sanitised record each, published as sorted JSON lines
    with a manifest, key coverage and field profiles."""
    return jobs.run_product_subset(spark, root, work_dir(spark, "bronze-products"))


def product_missing_profile(spark: SparkSession, root: str) -> DataFrame:
    """Missing values per product field over the product subset."""
    return products.missing_field_profile(_product_subset(spark, root))


def product_value_profile(spark: SparkSession, root: str) -> DataFrame:
    """Price statuses and main categories over the product subset."""
    return products.product_value_profile(_product_subset(spark, root))


def product_duplicate_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Repeated product records among those reviews name, and how many differ from the first."""
    return products.duplicate_conflicts(tables.read_raw_products(spark, root), _review_keys(spark, root))


def product_key_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Coverage of trimmed review keys by raw product keys."""
    return products.key_coverage(_review_keys(spark, root), tables.read_raw_products(spark, root))


def unmatched_product_keys(spark: SparkSession, root: str) -> DataFrame:
    """Trimmed review keys that match no raw product record."""
    keys = products.key_counts(_review_keys(spark, root))
    return products.unmatched_keys(keys, tables.read_raw_products(spark, root))


def shard_scan_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per product shard: rows scanned and rows a review key names; totals over all shards go to a report."""
    keys = jsonl.review_key_counts(_parsed_lines(spark, root)).select("parent_asin")
    stats = products.shard_scan_stats(tables.read_raw_products(spark, root), keys)
    files.write_report_json(products.shard_scan_totals(stats), work_dir(spark, "shard-scan-totals"))
    return stats


# --- Jobs that write ----------------------------------------------------------

def partitioned_fact_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """The fact written partitioned by category and year, read back with typed partition columns."""
    path = work_dir(spark, "fact-review")
    files.write_fact(fact_review_build(spark, root), path)
    return jobs.read_fact_back(spark, path)


def _run_silver(spark: SparkSession, root: str) -> jobs.SilverResult:
    out = work_dir(spark, "silver")
    database = "silver_" + out.rsplit("-", 1)[-1]
    return jobs.run_silver(spark, root, out, database)


def silver_build(spark: SparkSession, root: str) -> DataFrame:
    """Silver job: gate on coverage, write and register fact and dimension; returns the fact as catalogued."""
    result = _run_silver(spark, root)
    return jobs.silver_tables(spark, result.database)[0]


def silver_table_registration(spark: SparkSession, root: str) -> DataFrame:
    """Silver tables registered twice (idempotent), with partitions and rows read through the catalog."""
    result = _run_silver(spark, root)
    jobs.register_silver(spark, result.database, result.fact_path, result.dim_path)
    return jobs.registration_report(spark, result.database)


def gold_write_once(spark: SparkSession, root: str) -> DataFrame:
    """Create the monthly Gold table once; a second attempt fails and leaves it unchanged."""
    out = work_dir(spark, "gold-once")
    database = "gold_" + out.rsplit("-", 1)[-1]
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    table = f"{database}.agg_rating_monthly"
    rows = agg_rating_monthly(spark, root)
    files.write_once_table(rows, table, out)
    try:
        files.write_once_table(rows, table, out)
    except FileExistsError:
        pass
    else:
        raise AssertionError("a second create of an existing Gold table must fail")
    return spark.table(table)


def gold_build(spark: SparkSession, root: str) -> DataFrame:
    """Silver, then the Gold tables, then one reconciliation row over what was written."""
    silver = _run_silver(spark, root)
    out = work_dir(spark, "gold")
    gold = jobs.run_gold(spark, silver.database, out, "gold_" + out.rsplit("-", 1)[-1],
                         rating_features=rating_model_features(spark, root))
    return jobs.gold_reconciliation_of(spark, silver.database, gold.database)


def sorted_jsonl_write(spark: SparkSession, root: str) -> DataFrame:
    """The product subset published as sorted-key JSON lines; key and line read back, numbered as they stand in the files."""
    path = work_dir(spark, "products-jsonl")
    files.write_sorted_jsonl(_product_subset(spark, root), "parent_asin", path)
    return jsonl_files.read_line_table(spark, path).select(
        (F.col("line_id") + 1).alias("position"), F.get_json_object("line", "$.parent_asin").alias("parent_asin"), "line")


def report_export(spark: SparkSession, root: str) -> DataFrame:
    """The rating distribution exported as CSV and JSON lines; the CSV read back with its types."""
    dist = rating_distribution(spark, root)
    out = work_dir(spark, "report")
    files.write_report_csv(dist, out + "/csv")
    files.write_report_json(dist, out + "/json")
    return reports.read_report_csv(spark, out + "/csv", dist.schema)


def bronze_review_sample(spark: SparkSession, root: str, ranges: int = 8, range_bytes: int = 1024,
                         seed: int = 59990) -> DataFrame:
    """Seeded byte-window sample of the review files, deduplicated and published with a manifest.

    Takes the lines that begin in one window of ``range_bytes`` in each of ``ranges`` segments of a
    file, and fails when a file is too small for them.
    """
    lines = tables.read_review_lines(spark, root)
    return jobs.run_review_sample(spark, lines, work_dir(spark, "review-sample"), ranges, range_bytes, seed)


def local_review_clean_job(spark: SparkSession, root: str) -> DataFrame:
    """Tolerant JSONL ingest with NFKC cleaning; writes reviews, report and summaries."""
    return jobs.run_local_clean(spark, tables.read_review_lines(spark, root), work_dir(spark, "local-clean"))


# --- Text features and models ---------------------------------------------------

def review_ngrams(spark: SparkSession, root: str) -> DataFrame:
    """Per review of the training extract: each unigram and bigram with its count."""
    return features.ngram_counts(_training_rows(spark, root), "review_id", "review_text")


def _train_rows(spark: SparkSession, root: str) -> DataFrame:
    return _training_rows(spark, root).filter(F.col("split_name") == "train")


def _train_vocabulary(terms: DataFrame) -> DataFrame:
    train = terms.filter(F.col("split_name") == "train")
    return features.fit_vocabulary(features.exploded_terms(train, "terms", "review_id"), train.agg(F.count(F.lit(1)).alias("n")), "review_id")


def _review_terms(spark: SparkSession, root: str) -> DataFrame:
    """Terms of the extract's reviews, tokenised once for the vocabulary, its size and the weights."""
    terms = features.term_counts(F.col("review_text")).alias("terms")
    return ordering.materialize(_training_rows(spark, root).select("review_id", "split_name", terms))


def tfidf_vocabulary(spark: SparkSession, root: str) -> DataFrame:
    """Vocabulary and inverse document frequencies fitted on train reviews only."""
    return _train_vocabulary(_review_terms(spark, root))


def tfidf_weights(spark: SparkSession, root: str) -> DataFrame:
    """Sublinear, L2-normalised TF-IDF weights of every review over the fitted vocabulary."""
    terms = _review_terms(spark, root)
    return features.tfidf_weights(terms, _train_vocabulary(terms), "review_id")


def balanced_class_weights(spark: SparkSession, root: str) -> DataFrame:
    """Weights balancing the low-rating label on the train split."""
    return features.class_weights(_train_rows(spark, root), "low_rating", classes=2)


def low_rating_training_report(spark: SparkSession, root: str) -> DataFrame:
    """Fit, tune and evaluate the low-rating classifier; one summary row."""
    return models.train_low_rating_model(_training_rows(spark, root)).report


def model_roundtrip_scoring(spark: SparkSession, root: str) -> DataFrame:
    """Save the fitted bundle, load it back and score the test split with the loaded model.

    Fails unless every loaded probability equals the in-memory one within
    1e-12 and every thresholded label is identical.
    """
    training = _training_rows(spark, root)
    run = models.train_low_rating_model(training)
    path = work_dir(spark, "low-rating-model")
    run.model.save(path)
    loaded = models.LowRatingModel.load(spark, path)
    test = training.filter(F.col("split_name") == "test")
    scored = loaded.probabilities(test.select("review_id", "review_text", "low_rating"))
    out = scored.select(
        "review_id", F.col("probability").alias("_p"), F.round("probability", 8).alias("probability_low_rating"),
        F.when(F.col("probability") >= loaded.threshold, 1).otherwise(0).cast("int").alias("predicted_low_rating"))
    out = out.persist()
    before = run.test.select("review_id", F.col("probability").alias("_q"))
    check = out.join(before, "review_id", "full_outer").agg(
        F.max(F.abs(F.col("_p") - F.col("_q"))).alias("diff"),
        F.count_if(F.col("_p").isNull() | F.col("_q").isNull()).alias("unmatched"),
        F.count_if((F.col("_p") >= loaded.threshold) != (F.col("_q") >= run.model.threshold)).alias("flips")).first()
    if check["unmatched"] or check["flips"] or (check["diff"] or 0.0) > 1e-12 or loaded.threshold != run.model.threshold:
        raise AssertionError(f"loaded model scores differ from the fitted model: {check.asDict()}")
    return out.drop("_p")


def low_rating_model_job(spark: SparkSession, root: str) -> DataFrame:
    """Train, tune, evaluate and publish the low-rating model and its test predictions."""
    training = _training_rows(spark, root)
    return jobs.run_low_rating_model(spark, training, dim_product_build(spark, root), work_dir(spark, "low-rating-job"))


def rating_model_job(spark: SparkSession, root: str) -> DataFrame:
    """Five-class star-rating classifier on a stratified split of the cleaned reviews."""
    return jobs.run_rating_model(spark, fact_review_build_nfkc(spark, root), work_dir(spark, "rating-job"))


def probability_calibration_job(spark: SparkSession, root: str) -> DataFrame:
    """Test reviews with the low-rating model's probability, and the same corrected to read as a share."""
    return jobs.run_probability_calibration(spark, _training_rows(spark, root), work_dir(spark, "calibration"))


def _fact_with_updates(spark: SparkSession, root: str) -> DataFrame:
    """The Electronics fact after all arrivals, as the streaming upsert leaves it."""
    fact = arrivals.fact_after(fact_review_build(spark, root), tables.read_review_updates(spark, root), _dim(spark, root, ["parent_asin"]))
    return reviews.in_category(fact, DEFAULT_CATEGORY)


def model_release_job(spark: SparkSession, root: str) -> DataFrame:
    """The low-rating model before and after the arrivals, compared on the same reviewers; the better one is released."""
    later = splits.model_training_extract(_fact_with_updates(spark, root))
    return jobs.run_model_release(spark, _training_rows(spark, root), later, ModelStore(spark, work_dir(spark, "model-store")))


def new_review_triage_job(spark: SparkSession, root: str) -> DataFrame:
    """Reviews that the arrivals added, ranked by how likely they are complaints."""
    return jobs.run_new_review_triage(spark, _training_rows(spark, root), _fact_with_updates(spark, root), fact_review_build(spark, root),
                                      work_dir(spark, "triage"))


def product_complaint_terms(spark: SparkSession, root: str) -> DataFrame:
    """Per product, the terms that set its low-rated reviews apart from low-rated reviews in general."""
    return features.complaint_terms(_training_rows(spark, root).filter(F.col("low_rating") == 1))


def arrival_drift_report(spark: SparkSession, root: str) -> DataFrame:
    """Per arrival month: how far quality, ratings, flags, lengths and wording moved from the sampled reviews."""
    return drift.arrival_drift(tables.read_raw_reviews(spark, root), tables.read_review_updates(spark, root), tfidf_vocabulary(spark, root))


def document_quality_classifier(spark: SparkSession, root: str) -> DataFrame:
    """The TF-IDF plus logistic classifier trained on labelled documents to predict quality."""
    docs = tables.read_table(spark, root, "documents").select("doc_id", "text")
    labels = tables.read_table(spark, root, "labels").select("doc_id", "quality")
    return jobs.run_document_quality(spark, docs.join(labels, "doc_id"))


# --- Arrivals -----------------------------------------------------------------

def late_review_report(spark: SparkSession, root: str) -> DataFrame:
    """Per review month of valid arrivals: how many came over 7 days late and the largest lateness."""
    return arrivals.late_review_report(tables.read_review_updates(spark, root))


# --- Further review analytics -------------------------------------------------------

def reviewer_activity_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per Electronics reviewer: volume, low-rating and verified shares, products and active period."""
    return analytics.reviewer_activity_profile(_fact(spark, root))


def product_review_velocity(spark: SparkSession, root: str) -> DataFrame:
    """Per Electronics product-month: reviews, rolling three-month mean and a burst flag."""
    return analytics.product_review_velocity(_fact(spark, root))
