"""Readers of the raw Parquet inputs, always with a declared schema.

A folder of raw inputs holds one Parquet dataset per table, named
``<table>.parquet``.  Declared schemas keep a bad file from silently changing
types and let Spark skip schema inference.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from revlens import schemas


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def _utc(spark: SparkSession) -> SparkSession:
    """Calendar fields (year, month, arrival day) are defined in UTC; pin the session zone."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def read_raw_reviews(spark: SparkSession, root: str) -> DataFrame:
    return _utc(spark).read.schema(schemas.RAW_REVIEWS).parquet(table_path(root, "raw_reviews"))


def read_review_updates(spark: SparkSession, root: str) -> DataFrame:
    return _utc(spark).read.schema(schemas.REVIEW_UPDATES).parquet(table_path(root, "review_updates"))


def read_raw_products(spark: SparkSession, root: str) -> DataFrame:
    return _utc(spark).read.schema(schemas.RAW_PRODUCTS).parquet(table_path(root, "raw_products"))


def read_review_lines(spark: SparkSession, root: str) -> DataFrame:
    return _utc(spark).read.schema(schemas.REVIEW_JSONL).parquet(table_path(root, "review_jsonl"))


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Any other input table, with its stored schema."""
    return _utc(spark).read.parquet(table_path(root, name))
