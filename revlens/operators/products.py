"""Product dimension and product-metadata profiling."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revlens.functions import parse, text
from revlens.functions.numeric import safe_fraction
from revlens.operators.dedup import keep_first
from revlens.operators.rows import side_by_side
from revlens.schemas import DIM_COLUMNS, PRODUCT_FIELD_NAMES

SCAN_ORDER = ["shard", "shard_row"]


def build_dim_product(raw_products: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per trimmed ``parent_asin``: trimmed attributes and a parsed price.

    Only plain spaces are trimmed; inner white space and NULLs stay.  Rows
    whose trimmed key is empty are dropped and the copy first in scan order
    (lowest shard, then shard_row) wins.  ``columns`` (default: all eight)
    limits what is carried through the dedup, so unused raw columns are not read.
    """
    wanted = ["parent_asin"] + [c for c in (columns or DIM_COLUMNS) if c != "parent_asin"]
    derived = {
        "product_title": F.trim("title"),
        "main_category": F.trim("main_category"),
        "price": parse.parse_price(F.col("price")),
        "price_status": parse.price_status(F.col("price")),
        "average_rating": F.col("average_rating"),
        "rating_number": F.col("rating_number"),
        "store": F.trim("store"),
    }
    df = raw_products.select(F.trim("parent_asin").alias("parent_asin"),
                             *[derived[c].alias(c) for c in wanted[1:]], *SCAN_ORDER) \
        .filter(F.length("parent_asin") > 0)
    return keep_first(df, ["parent_asin"], SCAN_ORDER, wanted).select(*[c for c in DIM_COLUMNS if c in wanted])


# --- Bronze: the product subset that reviews refer to -------------------------

def review_keys(raw_reviews: DataFrame, key: str = "parent_asin") -> DataFrame:
    """Review product keys with white space stripped at both ends; blank keys become NULL."""
    stripped = text.strip_whitespace(F.col(key), unicode=True)
    return raw_reviews.select(F.when(F.length(stripped) > 0, stripped).alias("parent_asin"))


def key_counts(keys: DataFrame) -> DataFrame:
    """Reviews per non-missing key (partial aggregation absorbs hot keys)."""
    return keys.filter(F.col("parent_asin").isNotNull()).groupBy("parent_asin").agg(
        F.count(F.lit(1)).alias("review_count"))


def sanitize_value(col, dtype: T.DataType):
    """NaN and infinities become NULL at any depth; bytes become UTF-8 text; map keys text."""
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return F.when(F.isnan(col) | (F.abs(col) == F.lit(float("inf"))), F.lit(None).cast(dtype)).otherwise(col)
    if isinstance(dtype, T.BinaryType):
        return F.call_function("make_valid_utf8", col.cast("string"))
    if isinstance(dtype, T.ArrayType):
        return F.transform(col, lambda x: sanitize_value(x, dtype.elementType))
    if isinstance(dtype, T.StructType):
        return F.when(col.isNull(), F.lit(None)).otherwise(
            F.struct(*[sanitize_value(col[f.name], f.dataType).alias(f.name) for f in dtype.fields]))
    if isinstance(dtype, T.MapType):
        keyed = col if isinstance(dtype.keyType, T.StringType) else F.transform_keys(col, lambda k, v: k.cast("string"))
        return F.transform_values(keyed, lambda k, v: sanitize_value(v, dtype.valueType))
    return col


def sanitize_nested(df: DataFrame) -> DataFrame:
    """Apply :func:`sanitize_value` to every column, driven by the schema."""
    return df.select(*[sanitize_value(F.col(f.name), f.dataType).alias(f.name) for f in df.schema.fields])


def matching_products(raw_products: DataFrame, keys: DataFrame) -> DataFrame:
    """Raw product rows whose untrimmed key equals some review key (a semi join)."""
    distinct_keys = keys.filter(F.col("parent_asin").isNotNull()).select("parent_asin").distinct()
    return raw_products.join(distinct_keys, "parent_asin", "left_semi")


def product_subset(raw_products: DataFrame, keys: DataFrame) -> DataFrame:
    """One sanitised record per product that some review names, first in scan order."""
    first = keep_first(matching_products(raw_products, keys), ["parent_asin"], SCAN_ORDER, PRODUCT_FIELD_NAMES)
    return sanitize_nested(first.select(*PRODUCT_FIELD_NAMES))


def _missing_value(col, dtype: T.DataType):
    if isinstance(dtype, T.StringType):
        s = text.strip_whitespace(col, unicode=True)
        return col.isNull() | (F.length(s) == 0) | F.lower(s).isin("none", "null", "nan")
    if isinstance(dtype, (T.ArrayType, T.MapType)):
        return col.isNull() | (F.size(col) == 0)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return col.isNull() | F.isnan(col) | (F.abs(col) == F.lit(float("inf")))
    return col.isNull()


def missing_field_profile(subset: DataFrame) -> DataFrame:
    """Missing count for each product field (one row per field, zeros kept)."""
    fields = [f for f in subset.schema.fields if f.name in PRODUCT_FIELD_NAMES]
    counts = subset.agg(*[F.count_if(_missing_value(F.col(f.name), f.dataType)).alias(f.name) for f in fields])
    return counts.unpivot([], [f.name for f in fields], "field", "missing_count")


PRICE_STATUSES = ["valid", "missing", "invalid"]


def product_value_profile(subset: DataFrame) -> DataFrame:
    """Counts per price status (all three kept) and per non-missing main category."""
    status = parse.price_status(F.col("price"))
    prices = subset.agg(*[F.count_if(status == s).alias(s) for s in PRICE_STATUSES]).unpivot(
        [], PRICE_STATUSES, "value", "row_count").select(F.lit("price_status").alias("profile"), "value", "row_count")
    cats = (subset.filter(~_missing_value(F.col("main_category"), T.StringType()))
            .groupBy(F.col("main_category").alias("value")).agg(F.count(F.lit(1)).alias("row_count"))
            .select(F.lit("main_category").alias("profile"), "value", "row_count"))
    return prices.unionByName(cats).orderBy(F.desc("row_count"), "profile", "value")


def _comparable(df: DataFrame):
    """A digest of the product fields compared as values (NaN = NULL, maps as entry sets)."""
    parts = []
    for f in df.schema.fields:
        if f.name not in PRODUCT_FIELD_NAMES:
            continue
        col = sanitize_value(F.col(f.name), f.dataType)
        if isinstance(f.dataType, T.MapType):
            col = F.array_sort(F.map_entries(col))
        parts.append(col.alias(f.name))
    return F.sha2(F.to_json(F.struct(*parts), {"ignoreNullFields": "false"}), 256)


def duplicate_conflicts(raw_products: DataFrame, keys: DataFrame) -> DataFrame:
    """One row: source rows, matched rows, repeats after the first and repeats that differ from it.

    The first copy's digest per key comes from an aggregate (``min_by``), then
    is joined back, so a key with very many copies is never sorted in one task.
    """
    matched = matching_products(raw_products, keys).withColumn("_digest", _comparable(raw_products))
    first = matched.groupBy("parent_asin").agg(
        F.min_by(F.struct("_digest", *SCAN_ORDER), F.struct(*SCAN_ORDER)).alias("_first"))
    tagged = matched.join(first, "parent_asin")
    is_first = (F.col("shard") == F.col("_first.shard")) & (F.col("shard_row") == F.col("_first.shard_row"))
    stats = tagged.agg(
        F.count(F.lit(1)).alias("matched_rows"),
        F.count_if(~is_first).alias("duplicate_keys"),
        F.count_if(~is_first & (F.col("_digest") != F.col("_first._digest"))).alias("conflicting_duplicates"))
    source = raw_products.agg(F.count(F.lit(1)).alias("source_rows"))
    return side_by_side(source, stats).select("source_rows", "matched_rows", "duplicate_keys", "conflicting_duplicates")


def key_coverage(keys: DataFrame, raw_products: DataFrame) -> DataFrame:
    """Coverage of review keys by raw product keys, by distinct key and weighted by reviews.

    ``keys`` holds one (possibly NULL) trimmed key per review row; the NULL
    group of the per-key counts gives the rows without a usable key.
    """
    counts = keys.groupBy("parent_asin").agg(F.count(F.lit(1)).alias("review_count"))
    product_keys = raw_products.select("parent_asin").distinct().withColumn("_matched", F.lit(True))
    joined = counts.join(product_keys, "parent_asin", "left")
    has_key = F.col("parent_asin").isNotNull()
    matched = has_key & F.col("_matched").isNotNull()
    agg = joined.agg(
        F.count_if(has_key).alias("distinct_review_keys"),
        F.count_if(matched).alias("matched_keys"),
        F.coalesce(F.sum(F.when(has_key, F.col("review_count"))), F.lit(0)).cast("bigint").alias("review_rows_with_key"),
        F.coalesce(F.sum(F.when(matched, F.col("review_count"))), F.lit(0)).cast("bigint").alias("matched_review_rows"),
        F.coalesce(F.sum(F.when(~has_key, F.col("review_count"))), F.lit(0)).cast("bigint").alias("missing_key_rows"))
    return agg.select(
        "distinct_review_keys", "matched_keys",
        (F.col("distinct_review_keys") - F.col("matched_keys")).alias("unmatched_keys"),
        "review_rows_with_key", "matched_review_rows", "missing_key_rows",
        safe_fraction(F.col("matched_keys"), F.col("distinct_review_keys")).alias("key_coverage"),
        safe_fraction(F.col("matched_review_rows"), F.col("review_rows_with_key")).alias("review_weighted_coverage"))


def unmatched_keys(counts: DataFrame, raw_products: DataFrame) -> DataFrame:
    """Distinct review keys that equal no raw product key, sorted by code point."""
    return (counts.select("parent_asin").join(raw_products.select("parent_asin"), "parent_asin", "left_anti")
            .orderBy("parent_asin"))


def shard_scan_stats(raw_products: DataFrame, keys: DataFrame) -> DataFrame:
    """Per product shard: rows scanned and rows whose untrimmed key some review names."""
    distinct_keys = keys.select("parent_asin").distinct().withColumn("_hit", F.lit(True))
    joined = raw_products.select("shard", "parent_asin").join(distinct_keys, "parent_asin", "left")
    return joined.groupBy("shard").agg(
        F.count(F.lit(1)).alias("source_rows"),
        F.count_if(F.col("_hit").isNotNull()).alias("matching_rows"))


def shard_scan_totals(stats: DataFrame) -> DataFrame:
    """Totals of :func:`shard_scan_stats` over all shards."""
    return stats.agg(F.count(F.lit(1)).alias("shards"),
                     F.coalesce(F.sum("source_rows"), F.lit(0)).cast("bigint").alias("source_rows"),
                     F.coalesce(F.sum("matching_rows"), F.lit(0)).cast("bigint").alias("matching_rows"))
