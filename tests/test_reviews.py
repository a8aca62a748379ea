"""Review cleaning, validation, identity and deduplication."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from revlens.functions import text
from revlens.operators import quality, reviews

from conftest import RAW_REVIEW_COLUMNS, raw_review


def _raw(spark, rows):
    return spark.createDataFrame(rows, RAW_REVIEW_COLUMNS)


def test_whitespace_runs_collapse(spark):
    df = spark.createDataFrame([("\r\n one  two\tthree ",), (None,), ("a b",)], "s string")
    out = [r[0] for r in df.select(text.collapse_whitespace(F.col("s"))).collect()]
    assert out == ["one two three", "", "a b"]
    uni = [r[0] for r in df.select(text.collapse_whitespace(F.col("s"), unicode=True)).collect()]
    assert uni == ["one two three", "", "a b"]


def test_example_review_dedup_and_rejects(spark):
    rows = [raw_review(0), raw_review(1), raw_review(2, rating="9", user_id="USER2")]
    raw = _raw(spark, rows)
    fact = reviews.build_fact_review(raw).collect()
    assert len(fact) == 1
    assert fact[0]["review_text"] == "Quiet fan. Cools my desk"
    key = "READER42|B0FAN00001|1580515200000|Quiet fan. Cools my desk"
    assert fact[0]["review_id"] == hashlib.sha256(key.encode()).hexdigest()[:24]
    report = quality.ingest_quality_report(reviews.clean_reviews(raw), reviews.build_fact_review(raw)).first()
    assert report["duplicate_rows_removed"] == 1
    assert report["invalid_rating_rows"] == 1
    assert report["output_rows"] == 1
    assert report["rating_distribution"] == {"5": 1}


def test_rules_on_odd_values(spark):
    rows = [
        raw_review(0, rating="4.5"),                       # not a whole star
        raw_review(1, title=None, text=" . . "),           # text of only dots
        raw_review(2, user_id="   "),                      # blank user
        raw_review(3, timestamp="99999999999999999999"),   # overflows 64 bits
        raw_review(4, timestamp="-62135596800001"),        # one ms before year 1
        raw_review(5, timestamp="1.7e12"),                 # not integer text
        raw_review(6, rating=" 3 ", helpful_vote="2.7", verified="YES"),
        raw_review(7, rating="5.00", helpful_vote="-1", verified="maybe", timestamp="-1500"),
    ]
    cleaned = {r["line_no"]: r for r in reviews.clean_reviews(_raw(spark, rows)).collect()}
    assert [cleaned[i]["is_valid"] for i in range(8)] == [False, False, False, False, False, False, True, True]
    assert not cleaned[1]["has_text"] and not cleaned[2]["has_user_id"] and not cleaned[3]["valid_timestamp"]
    assert cleaned[6]["rating"] == 3 and cleaned[6]["helpful_vote"] == 0 and cleaned[6]["verified_purchase"] is True
    assert cleaned[7]["rating"] == 5 and cleaned[7]["helpful_vote"] == -1 and cleaned[7]["verified_purchase"] is None
    ts = reviews.clean_reviews(_raw(spark, [rows[7]])).select(F.col("review_ts").cast("string")).first()[0]
    assert ts == "1969-12-31 23:59:58"


def test_lowest_line_survives_and_category_is_copied(spark):
    rows = [raw_review(5, helpful_vote="9", category="Home_Audio"), raw_review(3, helpful_vote="1")]
    fact = reviews.build_fact_review(_raw(spark, rows)).first()
    assert fact["helpful_vote"] == 1 and fact["category"] == "Electronics"


def test_nfkc_variant_changes_text_and_id(spark):
    # A ligature, a full-width letter and a no-break space (made up for the test).
    rows = [raw_review(0, title="ﬁne  day", text="Ａok")]
    plain = reviews.build_fact_review(_raw(spark, rows)).first()
    nfkc = reviews.build_fact_review(_raw(spark, rows), unicode=True, keep_millis=True).first()
    assert plain["review_text"] == "ﬁne  day. Ａok"
    assert nfkc["review_text"] == "fine day. Aok"
    assert plain["review_id"] != nfkc["review_id"]


def test_empty_input_gives_zero_counts(spark):
    raw = spark.createDataFrame([], RAW_REVIEW_COLUMNS)
    fact = reviews.build_fact_review(raw)
    row = quality.fact_integrity(fact).first()
    assert row["review_rows"] == 0 and row["invalid_rating"] == 0 and row["earliest_review"] is None
