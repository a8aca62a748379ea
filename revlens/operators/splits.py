"""Training extracts and data splits."""

from __future__ import annotations

from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlens.functions import hashing
from revlens.operators.ordering import materialize

# Bucket of the user-hash split: 0-7 train, 8 validation, 9 test.
SPLIT_NAMES = ["train", "validation", "test"]


def label_low_rating(rating, max_rating: int = 2):
    return F.when(rating <= max_rating, F.lit(1)).otherwise(F.lit(0)).cast("int")


def split_of_bucket(bucket):
    return (F.when(bucket <= 7, F.lit("train")).when(bucket == 8, F.lit("validation"))
            .otherwise(F.lit("test")))


def model_training_extract(fact: DataFrame) -> DataFrame:
    """Binary label and a CRC-32 user-hash split, so no reviewer spans splits."""
    bucket = hashing.user_split_bucket(F.col("user_id"))
    return fact.select(
        "review_id", "user_id", "parent_asin", "review_text", "rating",
        label_low_rating(F.col("rating")).alias("low_rating"),
        bucket.alias("user_split_bucket"), "review_year",
        split_of_bucket(bucket).alias("split_name"))


def rating_model_features(fact: DataFrame) -> DataFrame:
    """Feature extract for the five-class rating model."""
    return fact.select("review_id", "review_text", "rating", "review_year")


def stratified_split(df: DataFrame, label: str, key: str = "review_id", test_size: float = 0.2,
                     seed: int = 42, buckets: int = 256) -> DataFrame:
    """Seeded row-level split that keeps each class's share in the test set.

    Rows are ordered within their class by a seeded hash of ``key``.  The
    order is computed without a per-class window over all rows: each class is
    cut into ``buckets`` hash buckets, every bucket is numbered by its own
    window, and bucket offsets come from a small per-bucket count table.
    Class quotas are largest-remainder shares of ``ceil(test_size * n)``, so the
    total is exact and each class is within one row of its share.
    """
    h = F.xxhash64(F.lit(seed), F.col(key))
    ranked = df.withColumns({"_h": h, "_b": F.pmod(h, F.lit(buckets))})
    counts = ranked.groupBy(label, "_b").agg(F.count(F.lit(1)).alias("_bn"))
    wb = Window.partitionBy(label).orderBy("_b")
    offsets = counts.withColumns({
        "_off": F.sum("_bn").over(wb) - F.col("_bn"),
        "_class_n": F.sum("_bn").over(Window.partitionBy(label))})
    within = Window.partitionBy(label, "_b").orderBy("_h", key)
    numbered = ranked.withColumn("_r", F.row_number().over(within))
    classes = offsets.select(label, "_class_n").distinct()
    quota = _largest_remainder_quotas(classes, label, test_size)
    joined = (numbered.join(F.broadcast(offsets.select(label, "_b", "_off")), [label, "_b"])
              .join(F.broadcast(quota), label))
    pos = F.col("_off") + F.col("_r")
    return joined.withColumn("split", F.when(pos <= F.col("_quota"), F.lit("test")).otherwise(F.lit("train"))) \
        .drop("_h", "_b", "_off", "_r", "_quota")


def _largest_remainder_quotas(classes: DataFrame, label: str, test_size: float) -> DataFrame:
    """Per class an integer test quota summing to ceil(test_size * n).

    ``classes`` has one row per class (a handful of rows), so its windows are cheap.
    """
    scale = 1_000_000
    frac = int(round(test_size * scale))
    total = F.sum("_class_n").over(Window.partitionBy())
    target = F.call_function("div", total * frac + (scale - 1), F.lit(scale))
    base = F.call_function("div", F.col("_class_n") * frac, F.lit(scale))
    rem = F.col("_class_n") * frac - base * scale
    df = classes.withColumns({"_base": base, "_rem": rem, "_target": target})
    df = df.withColumn("_left", F.col("_target") - F.sum("_base").over(Window.partitionBy()))
    order = Window.partitionBy().orderBy(F.desc("_rem"), label)
    df = df.withColumn("_extra", (F.row_number().over(order) <= F.col("_left")).cast("int"))
    return df.select(label, (F.col("_base") + F.col("_extra")).alias("_quota"))


# Reviewers that one task balances.
GROUP_SIZE = 20_000


def _balanced(counts: np.ndarray, share: np.ndarray) -> np.ndarray:
    """Move shares to 0 or 1 without changing the total of any column of ``share @ counts``.

    Among one more open row than there are columns, some combination of shares can change without
    effect on the totals; it changes until one of them is 0 or 1.  At most as many rows as columns
    stay open, and they are the last ones.
    """
    share, open_ = share.copy(), []
    for row in range(len(share)):
        open_.append(row)
        if len(open_) <= counts.shape[1]:
            continue
        move = np.linalg.svd(counts[open_].T.astype(float))[2][-1]
        move = move * np.sign(move[np.abs(move).argmax()])
        now = share[open_]
        with np.errstate(divide="ignore"):
            steps = np.where(move > 1e-12, (1 - now) / move, np.where(move < -1e-12, -now / move, np.inf))
        at = int(steps.argmin())
        share[open_] = np.clip(now + steps[at] * move, 0, 1)
        share[open_[at]] = round(share[open_[at]])
        open_ = [r for r in open_ if 1e-9 < share[r] < 1 - 1e-9]
    return share


def stratified_split_by_user(df: DataFrame, label: str = "rating", labels: tuple = (1, 2, 3, 4, 5), user: str = "user_id",
                             test_size: float = 0.2, seed: int = 42) -> DataFrame:
    """Add ``split`` so that each user has one split and the test set holds its share of every label.

    Users become rows of counts, one for each label.  Groups of users are balanced in parallel, each
    down to a few users whose split is open; those of all groups are balanced together, and the
    last few are rounded to the least error.  Users with many rows are placed first, so the open
    ones have few.  Equal input and seed give the same split at any partitioning.
    """
    names = [f"n{i}" for i in range(len(labels))]
    counts = df.groupBy(user).agg(*[F.count_if(F.col(label) == value).alias(name) for name, value in zip(names, labels)])
    groups = -(-counts.count() // GROUP_SIZE)
    ranked = counts.withColumns({"hash": F.xxhash64(F.lit(seed), user), "share": F.lit(float(test_size))})
    ranked = ranked.withColumn("part", F.pmod("hash", F.lit(max(groups, 1))))

    columns = ranked.columns

    def balance(rows: pd.DataFrame, last: bool) -> pd.DataFrame:
        rows = rows.assign(size=rows[names].sum(axis=1)).sort_values(["size", "hash", user], ascending=[False, True, True])
        sizes = rows[names].to_numpy()
        share = _balanced(sizes, rows["share"].to_numpy())
        open_ = np.flatnonzero((share > 1e-9) & (share < 1 - 1e-9))
        if last and len(open_):
            ways = np.array(list(product((0, 1), repeat=len(open_))))
            error = np.abs((ways - share[open_]) @ sizes[open_]) / np.maximum(sizes.max(axis=0), 1)
            share[open_] = ways[error.max(axis=1).argmin()]
        return rows.assign(share=share)[columns]

    placed = materialize(ranked.groupBy("part").applyInPandas(lambda rows: balance(rows, False), ranked.schema))
    undecided = (F.col("share") > 1e-9) & (F.col("share") < 1 - 1e-9)
    rest = placed.filter(undecided).withColumn("part", F.lit(0).cast("bigint"))
    rest = rest.groupBy("part").applyInPandas(lambda rows: balance(rows, True), ranked.schema)
    users = placed.filter(~undecided).unionByName(rest).select(user, F.when(F.col("share") > 0.5, "test").otherwise("train").alias("split"))
    return df.join(users, user)
