"""The arriving-review upsert: batch-size independence, restart safety and maintained sums."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from revlens.operators import analytics, reviews
from revlens.plans import queries
from revlens.session import work_dir
from revlens.sources import tables
from revlens.streaming import arrivals

from conftest import spark_rows


def _stage(spark, root, landing, chunks):
    updates = tables.read_review_updates(spark, root)
    lo, hi = updates.agg(F.min("seq"), F.max("seq")).first()
    width = (hi - lo) // chunks + 1
    for i in range(chunks):
        updates.filter((F.col("seq") >= lo + i * width) & (F.col("seq") < lo + (i + 1) * width)) \
            .coalesce(1).write.mode("append").parquet(landing)


def _run(spark, root, chunks, stop_after=None):
    base = work_dir(spark, "stream-test")
    landing, state = os.path.join(base, "landing"), os.path.join(base, "state")
    _stage(spark, root, landing, chunks)
    arrivals.prepare_state(spark, queries.fact_review_build(spark, root), queries.dim_product_build(spark, root), state)
    if stop_after is not None:
        arrivals.run_fact_upsert(spark, landing, state, stop_after_batches=stop_after)
    arrivals.run_fact_upsert(spark, landing, state)
    return state


def _expected_final(spark, root):
    """Brute force: highest-seq valid arrival with a known product, else the initial row."""
    initial = queries.fact_review_build(spark, root).withColumn("seq", F.lit(-1).cast("bigint"))
    cleaned = reviews.clean_reviews(tables.read_review_updates(spark, root)).filter("is_valid")
    dim = queries.dim_product_build(spark, root).select("parent_asin")
    accepted = cleaned.join(dim, "parent_asin", "left_semi").select(*initial.columns)
    both = initial.unionByName(accepted)
    best = both.groupBy("review_id").agg(F.max("seq").alias("seq"))
    return both.join(best, ["review_id", "seq"]).drop("seq")


def test_final_table_independent_of_batches_and_restart(spark, root):
    one = _run(spark, root, chunks=1)
    many = _run(spark, root, chunks=5, stop_after=2)
    want = spark_rows(_expected_final(spark, root).select(*queries.fact_review_build(spark, root).columns))
    assert spark_rows(arrivals.current_fact(spark, one)) == want
    assert spark_rows(arrivals.current_fact(spark, many)) == want
    maintained = spark_rows(arrivals.monthly_ratings(spark, many))
    recomputed = spark_rows(analytics.agg_rating_monthly(
        reviews.in_category(arrivals.current_fact(spark, many), "Electronics")))
    assert maintained == recomputed
    fates = arrivals.arrival_quality(arrivals.arrival_fates(spark, many)).agg(
        *[F.sum(c).alias(c) for c in ["arrivals", "invalid_rows", "orphan_rows", "redelivered_rows", "new_rows"]]).first()
    assert fates["arrivals"] == tables.read_review_updates(spark, root).count()
    assert fates["arrivals"] == fates["invalid_rows"] + fates["orphan_rows"] + fates["redelivered_rows"] + fates["new_rows"]
    quarantine = spark.read.parquet(os.path.join(many, "quarantine"))
    assert quarantine.filter(F.size("failed_rules") == 0).count() == 0
