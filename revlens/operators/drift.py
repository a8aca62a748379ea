"""Comparison of arriving reviews with the earlier ones that a model learned from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.operators.features import Weights, term_counts
from revlens.operators.reviews import clean_reviews

FEATURES = ("valid", "rating", "verified_purchase", "text_length", "new_words")


def _observed(raw: DataFrame, weights: Weights, *keys: Column) -> DataFrame:
    """Per key, feature and value: the number of rows; all features but "valid" are taken from valid rows only."""
    cleaned = clean_reviews(raw)
    length = F.col("text_length")
    band = F.when(length < 100, "1-99").when(length < 200, "100-199").when(length < 400, "200-399").otherwise("400-")
    new = weights.new_words(term_counts(F.when(F.col("is_valid"), F.col("review_text"))))
    values = {"rating": F.col("rating"), "verified_purchase": F.coalesce(F.col("verified_purchase").cast("string"), F.lit("unknown")), "text_length": band, "new_words": F.col("new")}
    pair = lambda name, value: F.struct(F.lit(name).alias("feature"), value.cast("string").alias("value"))
    observed = F.when(F.col("is_valid"), F.array(pair("valid", F.lit(True)), *[pair(n, v) for n, v in values.items()])).otherwise(F.array(pair("valid", F.lit(False))))
    return (cleaned.withColumn("new", new).select(*keys, F.explode(observed).alias("o")).select("*", "o.*").drop("o")
            .groupBy(*[k for k in ("arrival_month",) if keys], "feature", "value").count())


def arrival_drift(baseline: DataFrame, arrivals: DataFrame, vocabulary: DataFrame, alarm_above: float = 0.2) -> DataFrame:
    """Per arrival month and feature: how far the month's reviews lie from the baseline, and whether that is an alarm.

    Drift is the symmetric divergence of the two distributions over the values that occur in either,
    with half a row added to each count.
    """
    weights = Weights.of(vocabulary)
    counts = lambda rows, *keys: rows.groupBy(*keys).agg(F.map_from_entries(F.collect_list(F.struct("value", "count"))).alias("counts"))
    month = F.date_format("arrived_at", "yyyy-MM").alias("arrival_month")
    current = counts(_observed(arrivals, weights, month), "arrival_month", "feature")
    earlier = counts(_observed(baseline, weights), "feature").withColumnRenamed("counts", "earlier")
    none = F.create_map().cast("map<string,bigint>")
    wanted = arrivals.select(month).distinct().withColumn("feature", F.explode(F.array(*map(F.lit, FEATURES))))
    both = (wanted.join(current, ["arrival_month", "feature"], "left").join(F.broadcast(earlier), "feature", "left")
            .select("arrival_month", "feature", F.coalesce("counts", none).alias("now"), F.coalesce("earlier", none).alias("before")))
    total = lambda counts: F.aggregate(F.map_values(counts), F.lit(0).cast("bigint"), lambda a, x: a + x)
    both = both.withColumns({"values": F.array_sort(F.array_union(F.map_keys("now"), F.map_keys("before"))), "rows_now": total("now"), "rows_before": total("before")})

    def share(counts: str, rows: str, value: Column) -> Column:
        return (F.coalesce(F.try_element_at(F.col(counts), value), F.lit(0)) + 0.5) / (F.col(rows) + 0.5 * F.size("values"))

    def term(value: Column) -> Column:
        now, before = share("now", "rows_now", value), share("before", "rows_before", value)
        return (now - before) * F.log(now / before)
    drift = F.aggregate(F.transform("values", term), F.lit(0.0), lambda a, x: a + x)
    return (both.select("arrival_month", "feature", F.col("rows_now").alias("current_rows"), drift.alias("drift"))
            .withColumn("alarm", F.col("drift") > alarm_above))
