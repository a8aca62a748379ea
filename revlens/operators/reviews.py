"""Cleaning, validation, identity and deduplication of raw review records.

The raw review fields all arrive as text.  ``clean_reviews`` derives every
typed column and one boolean flag per validation rule without dropping rows,
so that quality reports can count rejects rule by rule;
``build_fact_review`` keeps the valid rows and one row per ``review_id``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.functions import hashing, parse, text
from revlens.operators.dedup import keep_first
from revlens.schemas import FACT_COLUMNS

RULE_FLAGS = ["valid_rating", "valid_timestamp", "has_text", "has_parent_asin", "has_user_id"]


def clean_reviews(raw: DataFrame, unicode: bool = False, keep_millis: bool = False) -> DataFrame:
    """Add the cleaned fact columns, the rule flags and ``is_valid`` to raw review rows.

    ``unicode=True`` puts title and text in NFKC form first and treats all
    Unicode white space as white space; ``keep_millis=True`` keeps the
    milliseconds of ``review_ts``.  The epoch milliseconds always feed the id.
    Three projections: parsed fields, then the composed text, then flags and id.
    """
    title, body = F.col("title"), F.col("text")
    if unicode:
        title, body = text.nfkc(title), text.nfkc(body)
    ms = parse.parse_epoch_ms(F.col("timestamp"))
    instant = F.timestamp_millis(ms)
    review_ts = instant if keep_millis else F.date_trunc("second", instant)
    replaced = {"asin", "parent_asin", "user_id", "rating", "helpful_vote", "verified_purchase"}
    passthrough = [c for c in raw.columns if c not in replaced]
    parsed = raw.select(
        *passthrough,
        text.collapse_whitespace(title, unicode).alias("title_clean"),
        text.collapse_whitespace(body, unicode).alias("text_clean"),
        F.trim("asin").alias("asin"),
        F.trim("parent_asin").alias("parent_asin"),
        F.trim("user_id").alias("user_id"),
        parse.parse_rating(F.col("rating")).alias("rating"),
        ms.alias("epoch_ms"),
        review_ts.alias("review_ts"),
        parse.parse_helpful_vote(F.col("helpful_vote")).alias("helpful_vote"),
        parse.parse_flag(F.col("verified_purchase")).alias("verified_purchase"),
    )
    composed = parsed.select("*", text.compose_review_text(F.col("title_clean"), F.col("text_clean")).alias("review_text"))
    flags = {
        "valid_rating": F.col("rating").isNotNull(),
        "valid_timestamp": F.col("epoch_ms").isNotNull(),
        "has_text": F.length("review_text") > 0,
        "has_parent_asin": F.coalesce(F.length("parent_asin") > 0, F.lit(False)),
        "has_user_id": F.coalesce(F.length("user_id") > 0, F.lit(False)),
    }
    is_valid = flags["valid_rating"]
    for flag in RULE_FLAGS[1:]:
        is_valid = is_valid & flags[flag]
    rid = hashing.review_id(F.col("user_id"), F.col("parent_asin"), F.col("epoch_ms"), F.col("review_text"))
    return composed.select(
        "*",
        F.date_format("review_ts", "yyyy-MM").alias("review_month"),
        F.year("review_ts").cast("smallint").alias("review_year"),
        F.length("review_text").cast("int").alias("text_length"),
        *[expr.alias(name) for name, expr in flags.items()],
        is_valid.alias("is_valid"),
        F.when(is_valid, rid).alias("review_id"),
    )


def valid_reviews(raw: DataFrame, unicode: bool = False, keep_millis: bool = False) -> DataFrame:
    """Cleaned rows that pass every rule, before deduplication."""
    return clean_reviews(raw, unicode, keep_millis).filter(F.col("is_valid"))


def build_fact_review(raw: DataFrame, order: Sequence[str] = ("line_no",), unicode: bool = False,
                      keep_millis: bool = False, extra_columns: Sequence[str] = ()) -> DataFrame:
    """The review fact: valid rows, one per ``review_id``, the first by ``order``.

    Rows of ``raw`` need the ten raw review fields plus the ``order`` columns.
    Returns the fifteen fact columns (plus ``extra_columns`` when asked).
    """
    valid = valid_reviews(raw, unicode, keep_millis)
    keep = [c for c in FACT_COLUMNS if c != "review_id"] + [c for c in extra_columns if c not in FACT_COLUMNS]
    fact = keep_first(valid, ["review_id"], list(order), keep)
    return fact.select(*FACT_COLUMNS, *[c for c in extra_columns if c not in FACT_COLUMNS])


def in_category(fact: DataFrame, category: str | None) -> DataFrame:
    """Fact rows of one category; all rows when ``category`` is None."""
    return fact if category is None else fact.filter(F.col("category") == category)
