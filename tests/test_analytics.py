"""Approximate aggregates stay within their stated error; ordering helpers are exact."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from revlens.operators import analytics, ordering, reviews
from revlens.plans import queries


def test_approx_reviewers_within_five_percent(spark, root):
    fact = reviews.in_category(queries.fact_review_build(spark, root), "Electronics")
    exact = {r["review_month"]: r["n"] for r in fact.groupBy("review_month").agg(
        F.count_distinct("user_id").alias("n")).collect()}
    for r in queries.approx_monthly_reviewers(spark, root).collect():
        assert abs(r["approx_reviewers"] - exact[r["review_month"]]) <= 0.05 * exact[r["review_month"]]


def test_approx_quantiles_rank_bounds(spark, root):
    fact = reviews.in_category(queries.fact_review_build(spark, root), "Electronics")
    lengths = {}
    for r in fact.select("rating", "text_length").collect():
        lengths.setdefault(r["rating"], []).append(r["text_length"])
    for r in queries.approx_text_length_quantiles(spark, root).collect():
        values = sorted(lengths[r["rating"]])
        n = len(values)
        assert r["review_count"] == n and r["p50_text_length"] <= r["p90_text_length"]
        for q, got in [(0.5, r["p50_text_length"]), (0.9, r["p90_text_length"])]:
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1


def test_global_position_and_top_k_are_exact(spark):
    rows = [(i % 7, f"id{i:04d}", (i * 37) % 11) for i in range(500)]
    df = spark.createDataFrame(rows, "g int, id string, v int")
    pos = {r["id"]: r["position"] for r in ordering.global_position(df, ["v", "id"], partitions=5).collect()}
    want = {r[1]: i + 1 for i, r in enumerate(sorted(rows, key=lambda r: (r[2], r[1])))}
    assert pos == want
    top = ordering.top_k_per_group(df, ["g"], [F.desc("v"), F.asc("id")], 3, salt_col="id", salt_buckets=4).collect()
    for g in range(7):
        expect = sorted((r for r in rows if r[0] == g), key=lambda r: (-r[2], r[1]))[:3]
        got = sorted((r for r in top if r["g"] == g), key=lambda r: r["rank"])
        assert [r["id"] for r in got] == [r[1] for r in expect]


def test_prefix_sums_match_running_total(spark):
    df = spark.createDataFrame([(i, i % 5) for i in range(300)], "k int, x int")
    got = {r["k"]: r["x_before"] for r in ordering.prefix_sums(df, ["k"], ["x"], partitions=6).collect()}
    running = 0
    for k in range(300):
        assert got[k] == running
        running += k % 5


def test_no_text_is_shuffled_for_rating_counts(spark, root):
    from revlens.plans import queries
    plan = queries.rating_distribution(spark, root)._jdf.queryExecution().executedPlan().toString()
    shuffled = [line for line in plan.splitlines() if "partial_min_by" in line]
    assert shuffled and not any("partial_min_by(review_text" in line or "text_clean" in line.split("Aggregate")[-1] for line in shuffled)


def test_a_lone_review_is_no_burst(spark):
    rows = [("p", "2020-01", 1), ("p", "2020-02", 4), ("p", "2020-03", 6), ("p", "2020-04", 9), ("p", "2021-01", 5), ("p", "2021-06", 4)]
    fact = spark.createDataFrame([(p, m) for p, m, n in rows for _ in range(n)], "parent_asin string, review_month string")
    found = {r["review_month"]: r["burst"] for r in analytics.product_review_velocity(fact).collect()}
    assert found == {"2020-01": False, "2020-02": False, "2020-03": True, "2020-04": False, "2021-01": True, "2021-06": False}
