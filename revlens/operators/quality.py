"""Data-quality checks: integrity counts, reconciliations, ingest reports.

Each check is a single aggregate over its input (many conditional counts in
one scan); reports over several tables put such aggregates together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.functions.numeric import pct, round_ratio
from revlens.operators import analytics
from revlens.operators.rows import side_by_side
from revlens.operators.splits import SPLIT_NAMES


def _missing(col: str):
    return F.col(col).isNull() | (F.col(col) == "")


def fact_integrity(fact: DataFrame) -> DataFrame:
    """One-row integrity check of the review fact; every check count is 0 on a correct fact."""
    return fact.agg(
        F.count(F.lit(1)).alias("review_rows"),
        F.count_distinct("review_id").alias("distinct_review_ids"),
        F.count_if(_missing("review_id")).alias("missing_review_id"),
        F.count_if(_missing("parent_asin")).alias("missing_parent_asin"),
        F.count_if(_missing("user_id")).alias("missing_user_id"),
        F.count_if(F.col("review_text").isNull() | (F.length("review_text") == 0)).alias("empty_review_text"),
        F.count_if(~F.col("rating").between(1, 5)).alias("invalid_rating"),
        F.count_if(F.col("review_ts").isNull()).alias("missing_review_ts"),
        F.min("review_ts").alias("earliest_review"),
        F.max("review_ts").alias("latest_review"))


def dim_integrity(dim: DataFrame) -> DataFrame:
    """One-row integrity check of the product dimension."""
    return dim.agg(
        F.count(F.lit(1)).alias("product_rows"),
        F.count_distinct("parent_asin").alias("distinct_parent_asins"),
        F.count_if(_missing("parent_asin")).alias("missing_parent_asin"),
        F.count_if(_missing("product_title")).alias("missing_product_title"),
        F.count_if(_missing("main_category")).alias("missing_main_category"),
        F.count_if(F.col("price_status") == "valid").alias("valid_price_rows"),
        F.count_if(F.col("price_status") == "missing").alias("missing_price_rows"),
        F.count_if(F.col("price_status") == "invalid").alias("invalid_price_rows"),
        F.count_if(F.col("price") < 0).alias("negative_price_rows"))


def ingest_quality_report(cleaned: DataFrame, fact: DataFrame) -> DataFrame:
    """One-row report of a review clean.

    ``cleaned`` is every input row with its rule flags (see
    ``reviews.clean_reviews``); ``fact`` is the deduplicated output.  Reject
    counts are taken independently per rule, so they overlap.
    """
    inputs = cleaned.agg(
        F.count(F.lit(1)).alias("input_rows"),
        F.count_if(F.col("is_valid")).alias("valid_rows_before_deduplication"),
        F.count_if(~F.col("valid_rating")).alias("invalid_rating_rows"),
        F.count_if(~F.col("has_text")).alias("empty_text_rows"),
        F.count_if(~F.col("has_parent_asin")).alias("missing_parent_asin_rows"),
        F.count_if(~F.col("has_user_id")).alias("missing_user_id_rows"),
        F.count_if(~F.col("valid_timestamp")).alias("invalid_timestamp_rows"))
    outputs = fact.agg(
        F.count(F.lit(1)).alias("output_rows"),
        F.count_if(F.col("verified_purchase")).alias("_ver_true"),
        F.count(F.col("verified_purchase")).alias("_ver_known"),
        F.median("text_length").alias("_median"),
        F.min("review_ts").alias("min_review_ts"),
        F.max("review_ts").alias("max_review_ts"))
    histogram = (fact.groupBy("rating").agg(F.count(F.lit(1)).alias("n"))
                 .agg(F.map_from_entries(F.array_sort(F.collect_list(
                     F.struct(F.col("rating").cast("string"), F.col("n"))))).alias("rating_distribution")))
    return side_by_side(inputs, outputs, histogram).select(
        "input_rows", "valid_rows_before_deduplication", "output_rows",
        "invalid_rating_rows", "empty_text_rows", "missing_parent_asin_rows", "missing_user_id_rows",
        "invalid_timestamp_rows",
        (F.col("valid_rows_before_deduplication") - F.col("output_rows")).alias("duplicate_rows_removed"),
        round_ratio(F.col("_ver_true"), F.col("_ver_known"), 4).alias("verified_purchase_rate"),
        F.col("_median").cast("bigint").alias("median_text_length"),
        F.coalesce(F.col("rating_distribution"),
                   F.create_map().cast("map<string,bigint>")).alias("rating_distribution"),
        "min_review_ts", "max_review_ts")


def review_duplicate_conflicts(valid: DataFrame) -> DataFrame:
    """Per review id with two or more valid rows: copies, distinct ratings, disagreement flag.

    Copies conflict when they differ in rating, helpful votes, verified flag
    (NULL equal to NULL), asin or category.
    """
    payload = F.struct("rating", "helpful_vote", "verified_purchase", "asin", "category")
    return (valid.groupBy("review_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct("rating").alias("distinct_ratings"),
        F.count_distinct(payload).alias("_versions"))
        .filter(F.col("copies") >= 2)
        .select("review_id", "copies", "distinct_ratings", (F.col("_versions") > 1).alias("conflicting")))


def split_leakage(training: DataFrame) -> DataFrame:
    """Users stored under two or more split names."""
    return (training.groupBy("user_id").agg(F.count_distinct("split_name").alias("split_count"))
            .filter(F.col("split_count") > 1))


def gold_reconciliation(fact: DataFrame, rating_monthly: DataFrame, product_monthly: DataFrame,
                        training: DataFrame) -> DataFrame:
    """One row reconciling the fact with both Gold aggregates and the training extract."""
    zero = F.lit(0).cast("bigint")
    f = fact.agg(F.count(F.lit(1)).alias("fact_rows"))
    stars = None
    for c in analytics.STAR_COLUMNS:
        stars = F.col(c) if stars is None else stars + F.col(c)
    r = rating_monthly.agg(
        F.coalesce(F.sum("review_count"), zero).cast("bigint").alias("rating_aggregate_review_rows"),
        F.coalesce(F.sum(stars), zero).cast("bigint").alias("rating_star_count_rows"))
    p = product_monthly.agg(
        F.coalesce(F.sum("review_count"), zero).cast("bigint").alias("product_aggregate_review_rows"))
    bad_field = (_missing("review_id") | _missing("user_id") | _missing("parent_asin") | _missing("review_text")
                 | F.col("rating").isNull() | ~F.col("rating").between(1, 5)
                 | F.col("low_rating").isNull() | ~F.col("low_rating").isin(0, 1)
                 | F.col("split_name").isNull() | ~F.col("split_name").isin(*SPLIT_NAMES))
    expected_label = F.when(F.col("rating") <= 2, 1).otherwise(0)
    t = training.agg(
        F.count(F.lit(1)).alias("training_rows"),
        F.count_distinct("review_id").alias("distinct_training_review_ids"),
        F.count_if(bad_field).alias("missing_training_fields"),
        F.count_if(~F.col("low_rating").eqNullSafe(expected_label)).alias("invalid_low_rating_labels"),
        F.count_if(F.col("split_name") == "train").alias("train_rows"),
        F.count_if(F.col("split_name") == "validation").alias("validation_rows"),
        F.count_if(F.col("split_name") == "test").alias("test_rows"))
    leak = split_leakage(training).agg(F.count(F.lit(1)).alias("users_in_multiple_splits"))
    return side_by_side(f, r, p, t, leak).select(
        "fact_rows", "rating_aggregate_review_rows", "rating_star_count_rows", "product_aggregate_review_rows",
        "training_rows", "distinct_training_review_ids", "missing_training_fields", "invalid_low_rating_labels",
        "users_in_multiple_splits", "train_rows", "validation_rows", "test_rows")


TRAINING_REQUIRED = ["review_id", "user_id", "parent_asin", "review_text", "rating", "low_rating"]


def require_columns(df: DataFrame, required: list[str], what: str = "input") -> None:
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise ValueError(f"{what} lacks required columns: {', '.join(missing)}")


def training_input_check(training: DataFrame) -> DataFrame:
    """Per split (all three, even if empty): counts and whether the split can train a model."""
    require_columns(training, TRAINING_REQUIRED + ["split_name"], "training input")
    spark = training.sparkSession
    names = spark.createDataFrame([(n,) for n in SPLIT_NAMES], "split_name string")
    blank = F.col("review_text").isNull() | (F.length(F.regexp_replace(
        "review_text", r"^[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{1C}-\x{1F}]+", "")) == 0)
    stats = training.groupBy("split_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(blank).alias("blank_text_rows"),
        F.count_if(F.col("low_rating").isNull() | ~F.col("low_rating").isin(0, 1)).alias("bad_label_rows"),
        F.count_if(F.col("low_rating") == 1).alias("positive_rows"),
        F.count_if(F.col("low_rating") == 0).alias("negative_rows"))
    zero = F.lit(0).cast("bigint")
    out = names.join(F.broadcast(stats), "split_name", "left").select(
        "split_name", *[F.coalesce(F.col(c), zero).alias(c) for c in
                        ["rows", "blank_text_rows", "bad_label_rows", "positive_rows", "negative_rows"]])
    passes = ((F.col("rows") >= 1) & (F.col("blank_text_rows") == 0) & (F.col("bad_label_rows") == 0)
              & (F.col("positive_rows") > 0) & (F.col("negative_rows") > 0))
    return out.withColumn("passes", passes)


def require_trainable(training: DataFrame) -> None:
    """Raise unless every split passes ``training_input_check``."""
    failing = [r["split_name"] for r in training_input_check(training).filter(~F.col("passes")).collect()]
    if failing:
        raise ValueError(f"training input fails its checks in split(s): {', '.join(failing)}")


def orphan_reviews(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Reviews whose product is not in the dimension (anti join)."""
    return fact.select("review_id", "parent_asin").join(dim.select("parent_asin"), "parent_asin", "left_anti") \
        .select("review_id", "parent_asin")


def require_coverage(fact: DataFrame, dim: DataFrame) -> None:
    """Coverage gate: raise when any review lacks its product."""
    sample = orphan_reviews(fact, dim).limit(5).collect()
    if sample:
        ids = ", ".join(r["review_id"] for r in sample)
        raise ValueError(f"reviews without a product in the dimension (first: {ids})")


def review_join_coverage(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """One row: reviews, how many find their product, and the matched share in percent."""
    keys = dim.select("parent_asin").withColumn("_matched", F.lit(True))
    joined = fact.select("parent_asin").join(keys, "parent_asin", "left")
    agg = joined.agg(F.count(F.lit(1)).alias("review_rows"),
                     F.count_if(F.col("_matched").isNotNull()).alias("matched_review_rows"))
    return agg.select(
        "review_rows", "matched_review_rows",
        (F.col("review_rows") - F.col("matched_review_rows")).alias("unmatched_review_rows"),
        pct(F.col("matched_review_rows"), F.col("review_rows"), 2).alias("metadata_join_coverage_pct"))
