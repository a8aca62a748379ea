"""Declared schemas of the raw inputs and the tables the jobs write."""

from __future__ import annotations

from pyspark.sql import types as T

S, L, D, I, B = T.StringType(), T.LongType(), T.DoubleType(), T.IntegerType(), T.BooleanType()

REVIEW_TEXT_FIELDS = ["rating", "title", "text", "asin", "parent_asin", "user_id",
                      "timestamp", "helpful_vote", "verified_purchase"]

RAW_REVIEWS = T.StructType(
    [T.StructField("line_no", L, False), T.StructField("category", S, False)]
    + [T.StructField(c, S) for c in REVIEW_TEXT_FIELDS])

REVIEW_UPDATES = T.StructType(
    [T.StructField("seq", L, False), T.StructField("arrived_at", T.TimestampType(), False),
     T.StructField("category", S, False)]
    + [T.StructField(c, S) for c in REVIEW_TEXT_FIELDS])

REVIEW_JSONL = T.StructType([
    T.StructField("line_id", L, False), T.StructField("file_name", S, False),
    T.StructField("byte_offset", L, False), T.StructField("line", S, False)])

URL_LIST = T.ArrayType(T.StructType([T.StructField("url", S)]))
PRODUCT_FIELDS = T.StructType([
    T.StructField("parent_asin", S), T.StructField("title", S), T.StructField("main_category", S),
    T.StructField("store", S), T.StructField("price", S), T.StructField("average_rating", D),
    T.StructField("rating_number", L), T.StructField("features", T.ArrayType(S)),
    T.StructField("description", T.ArrayType(S)), T.StructField("categories", T.ArrayType(S)),
    T.StructField("images", URL_LIST), T.StructField("videos", URL_LIST),
    T.StructField("details", T.MapType(S, S)), T.StructField("bought_together", T.ArrayType(S))])
PRODUCT_FIELD_NAMES = [f.name for f in PRODUCT_FIELDS.fields]

RAW_PRODUCTS = T.StructType(PRODUCT_FIELDS.fields + [
    T.StructField("shard", S, False), T.StructField("shard_row", L, False)])

FACT_REVIEW = T.StructType([
    T.StructField("review_id", S), T.StructField("rating", T.ByteType()),
    T.StructField("title_clean", S), T.StructField("text_clean", S), T.StructField("review_text", S),
    T.StructField("asin", S), T.StructField("parent_asin", S), T.StructField("user_id", S),
    T.StructField("review_ts", T.TimestampType()), T.StructField("review_month", S),
    T.StructField("helpful_vote", L), T.StructField("verified_purchase", B),
    T.StructField("text_length", I), T.StructField("category", S),
    T.StructField("review_year", T.ShortType())])
FACT_COLUMNS = [f.name for f in FACT_REVIEW.fields]

DIM_PRODUCT = T.StructType([
    T.StructField("parent_asin", S), T.StructField("product_title", S),
    T.StructField("main_category", S), T.StructField("price", D), T.StructField("price_status", S),
    T.StructField("average_rating", D), T.StructField("rating_number", L), T.StructField("store", S)])
DIM_COLUMNS = [f.name for f in DIM_PRODUCT.fields]

MODEL_TRAINING = T.StructType([
    T.StructField("review_id", S), T.StructField("user_id", S), T.StructField("parent_asin", S),
    T.StructField("review_text", S), T.StructField("rating", T.ByteType()),
    T.StructField("low_rating", I), T.StructField("user_split_bucket", L),
    T.StructField("review_year", T.ShortType()), T.StructField("split_name", S)])
TRAINING_COLUMNS = [f.name for f in MODEL_TRAINING.fields]

MODEL_PREDICTIONS = T.StructType([
    T.StructField("review_id", S), T.StructField("user_id", S), T.StructField("parent_asin", S),
    T.StructField("rating", D), T.StructField("actual_low_rating", I),
    T.StructField("predicted_low_rating", I), T.StructField("probability_low_rating", D)])
PREDICTION_COLUMNS = [f.name for f in MODEL_PREDICTIONS.fields]
