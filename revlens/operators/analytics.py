"""Rating analytics over the review fact: distributions, monthly trends,
per-product summaries and the Gold aggregates.

Aggregates that carry product attributes group the fact by product first and
join the (much smaller) grouped rows to the dimension afterwards.  This is
exact because the dimension holds one row per ``parent_asin``, and it keeps
the wide attribute strings out of the big shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlens.functions.numeric import pct, round_ratio

LOW_RATING_MAX = 2


def _is_low(max_rating: int = LOW_RATING_MAX):
    return F.col("rating") <= max_rating


def _verified():
    return F.coalesce(F.col("verified_purchase"), F.lit(False))


def _base_sums(max_rating: int = LOW_RATING_MAX) -> list:
    return [
        F.count(F.lit(1)).alias("review_count"),
        F.sum(F.col("rating").cast("bigint")).alias("rating_sum"),
        F.count_if(_is_low(max_rating)).alias("low_rating_count"),
        F.count_if(_verified()).alias("verified_purchase_count"),
        F.sum("helpful_vote").alias("helpful_vote_count"),
        F.sum(F.col("text_length").cast("bigint")).alias("text_length_sum"),
    ]


def rating_distribution(fact: DataFrame) -> DataFrame:
    """Per rating: count, share of all reviews, mean text length and verified share."""
    grouped = fact.groupBy("rating").agg(*_base_sums())
    total = F.sum("review_count").over(Window.partitionBy())
    return (grouped.select(
        "rating", "review_count",
        pct(F.col("review_count"), total, 2).alias("pct_reviews"),
        round_ratio(F.col("text_length_sum"), F.col("review_count"), 1).alias("avg_text_length"),
        pct(F.col("verified_purchase_count"), F.col("review_count"), 2).alias("pct_verified"))
        .orderBy("rating"))


def monthly_trend(fact: DataFrame) -> DataFrame:
    """Per calendar month: count, mean rating, low-rating count and share, verified share."""
    grouped = fact.groupBy("review_month").agg(*_base_sums())
    return (grouped.select(
        "review_month", "review_count",
        round_ratio(F.col("rating_sum"), F.col("review_count"), 2).alias("average_rating"),
        "low_rating_count",
        pct(F.col("low_rating_count"), F.col("review_count"), 2).alias("low_rating_pct"),
        pct(F.col("verified_purchase_count"), F.col("review_count"), 2).alias("verified_purchase_pct"))
        .orderBy("review_month"))


def product_summary(fact: DataFrame, dim: DataFrame, min_reviews: int = 5) -> DataFrame:
    """Products with at least ``min_reviews`` reviews ranked by low-rating share."""
    grouped = (fact.groupBy("parent_asin").agg(*_base_sums())
               .filter(F.col("review_count") >= min_reviews))
    joined = grouped.join(dim.select("parent_asin", "product_title", "main_category", "price"),
                          "parent_asin", "inner")
    return (joined.select(
        "parent_asin", "product_title", "main_category", "price", "review_count",
        round_ratio(F.col("rating_sum"), F.col("review_count"), 2).alias("sampled_average_rating"),
        pct(F.col("low_rating_count"), F.col("review_count"), 2).alias("low_rating_pct"),
        round_ratio(F.col("helpful_vote_count"), F.col("review_count"), 2).alias("average_helpful_votes"))
        .orderBy(F.desc("low_rating_pct"), F.desc("review_count"), F.asc("parent_asin")))


STAR_COLUMNS = ["one_star_count", "two_star_count", "three_star_count", "four_star_count", "five_star_count"]


MONTHLY_SUM_COLUMNS = ["review_count", "rating_sum", "low_rating_count", "verified_purchase_count",
                       "helpful_vote_count", "text_length_sum"] + STAR_COLUMNS


def rating_monthly_sums(fact: DataFrame, keys: tuple[str, ...] = ("review_month", "review_year")) -> DataFrame:
    """Additive monthly sums (counts and sums only), from which the Gold ratios follow.

    Being additive, they can be maintained incrementally: add the sums of new
    rows, subtract those of replaced rows.
    """
    stars = [F.count_if(F.col("rating") == i + 1).alias(name) for i, name in enumerate(STAR_COLUMNS)]
    return fact.groupBy(*keys).agg(*_base_sums(), *stars).select(
        *keys, *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in MONTHLY_SUM_COLUMNS])


def agg_rating_monthly(fact: DataFrame) -> DataFrame:
    """Gold monthly rating table (ratios to 4 decimals)."""
    return rating_monthly_from_sums(rating_monthly_sums(fact))


def rating_monthly_from_sums(grouped: DataFrame) -> DataFrame:
    """The Gold monthly columns from :func:`rating_monthly_sums` rows."""
    return grouped.select(
        "review_month", "review_year", "review_count",
        round_ratio(F.col("rating_sum"), F.col("review_count"), 4).alias("average_rating"),
        "low_rating_count",
        pct(F.col("low_rating_count"), F.col("review_count"), 4).alias("low_rating_pct"),
        *STAR_COLUMNS,
        "verified_purchase_count",
        pct(F.col("verified_purchase_count"), F.col("review_count"), 4).alias("verified_purchase_pct"),
        F.coalesce(F.col("helpful_vote_count"), F.lit(0)).cast("bigint").alias("helpful_vote_count"))


def agg_product_monthly(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Gold product-by-month table; review_count sums to the fact rows with a product."""
    grouped = fact.groupBy("review_month", "review_year", "parent_asin").agg(*_base_sums())
    attrs = dim.select("parent_asin", "product_title", "main_category", "store", "price", "price_status")
    joined = grouped.join(attrs, "parent_asin", "inner")
    return joined.select(
        "review_month", "review_year", "parent_asin", "product_title", "main_category", "store",
        "price", "price_status", "review_count",
        round_ratio(F.col("rating_sum"), F.col("review_count"), 4).alias("average_rating"),
        "low_rating_count",
        pct(F.col("low_rating_count"), F.col("review_count"), 4).alias("low_rating_pct"),
        "verified_purchase_count",
        round_ratio(F.col("helpful_vote_count"), F.col("review_count"), 4).alias("average_helpful_votes"),
        F.col("helpful_vote_count").cast("bigint").alias("helpful_vote_count"))


def monthly_rating_summary(fact: DataFrame) -> DataFrame:
    """Per month and rating: counts and unrounded means of helpful votes and text length."""
    return fact.groupBy("review_month", "rating").agg(
        F.count(F.lit(1)).alias("review_count"),
        F.count_if(F.col("verified_purchase")).alias("verified_review_count"),
        F.avg("helpful_vote").alias("average_helpful_votes"),
        F.avg("text_length").alias("average_text_length"))


def with_product(df: DataFrame, dim: DataFrame, columns: list[str]) -> DataFrame:
    """Attach product attributes; rows without a product drop out (inner join).

    No broadcast is forced: the dimension grows with the data, and adaptive
    execution switches to a broadcast join only when its measured size is small.
    """
    return df.join(dim.select("parent_asin", *columns), "parent_asin", "inner")


def reviews_with_product(fact: DataFrame, dim: DataFrame) -> DataFrame:
    attrs = ["product_title", "main_category", "store", "price", "price_status"]
    return with_product(fact.select("review_id", "parent_asin", "rating", "review_month"), dim, attrs).select(
        "review_id", "parent_asin", "rating", "review_month", *attrs)


def product_low_rating_change(product_monthly: DataFrame) -> DataFrame:
    """Change of each product's low-rating share against its previous month present.

    The window partitions the already aggregated product-month rows, so a
    product's group is bounded by its number of months, not its reviews.
    """
    w = Window.partitionBy("parent_asin").orderBy("review_month")
    df = product_monthly.select(
        "parent_asin", "review_month", "review_count", "low_rating_pct",
        F.lag("review_month").over(w).alias("previous_month"),
        F.lag("low_rating_pct").over(w).alias("previous_low_rating_pct"))
    return df.withColumn(
        "low_rating_pct_change",
        F.round(F.col("low_rating_pct") - F.col("previous_low_rating_pct"), 4))


def approx_monthly_reviewers(fact: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Per month: exact review count and a HyperLogLog++ estimate of distinct reviewers."""
    return fact.groupBy("review_month").agg(
        F.count(F.lit(1)).alias("review_count"),
        F.approx_count_distinct("user_id", rsd=relative_error).cast("bigint").alias("approx_reviewers"))


def approx_text_length_quantiles(fact: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per rating: exact count and approximate median and 90th percentile of text length.

    ``percentile_approx`` returns values present in the data with a rank
    error of at most ``n / accuracy``.
    """
    q = F.percentile_approx("text_length", [0.5, 0.9], accuracy)
    return (fact.groupBy("rating").agg(F.count(F.lit(1)).alias("review_count"), q.alias("q"))
            .select("rating", "review_count",
                    F.col("q")[0].cast("int").alias("p50_text_length"),
                    F.col("q")[1].cast("int").alias("p90_text_length")))


def reviewer_activity_profile(fact: DataFrame) -> DataFrame:
    """Per reviewer: reviews, low-rating share, verified share, distinct products and active period.

    A reviewer with very many reviews is combined map-side like any other key;
    the distinct-product count aggregates (reviewer, product) pairs first.
    """
    grouped = fact.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("review_count"),
        F.count_if(_is_low()).alias("low_rating_count"),
        F.count_if(_verified()).alias("verified_count"),
        F.count_distinct("parent_asin").alias("distinct_products"),
        F.min("review_ts").alias("first_review_ts"),
        F.max("review_ts").alias("last_review_ts"))
    return grouped.select(
        "user_id", "review_count", "low_rating_count",
        pct(F.col("low_rating_count"), F.col("review_count"), 2).alias("low_rating_pct"),
        pct(F.col("verified_count"), F.col("review_count"), 2).alias("verified_pct"),
        "distinct_products", "first_review_ts", "last_review_ts")


# Fewest reviews of a month that can be a burst.
BURST_REVIEWS = 5


def product_review_velocity(fact: DataFrame) -> DataFrame:
    """Per product and month with reviews: the month's reviews and the mean over it and the two
    calendar months before (months without reviews count as zero).  A month is a burst when it has
    at least ``BURST_REVIEWS`` reviews and more than twice the mean of the two months before it.

    The window runs over already aggregated product-month rows.
    """
    monthly = fact.groupBy("parent_asin", "review_month").agg(F.count(F.lit(1)).alias("review_count"))
    month_index = (F.substring("review_month", 1, 4).cast("int") * 12 + F.substring("review_month", 6, 2).cast("int"))
    w = Window.partitionBy("parent_asin").orderBy("_m").rangeBetween(-2, 0)
    return (monthly.withColumn("_m", month_index)
            .select("parent_asin", "review_month", "review_count",
                    F.sum("review_count").over(w).alias("_three"))
            .select("parent_asin", "review_month", "review_count",
                    round_ratio(F.col("_three"), F.lit(3), 4).alias("rolling_3m_mean"),
                    ((F.col("review_count") >= BURST_REVIEWS)
                     & (F.col("review_count") > F.col("_three") - F.col("review_count"))).alias("burst")))
