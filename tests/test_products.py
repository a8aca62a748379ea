"""Product dimension, price parsing, sanitising and Bronze product statistics."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from revlens import schemas
from revlens.functions import parse
from revlens.operators import products


def test_price_status(spark):
    cases = {"0": "valid", "19.99": "valid", " 12.50 ": "valid", None: "missing", "None": "missing",
             "nan": "missing", "": "missing", "—": "invalid", "from 24.48": "invalid", "-1": "invalid",
             "inf": "invalid", "1d": "invalid", "0x1p3": "invalid", "1,299.00": "invalid", "$15.00": "invalid",
             "1e400": "invalid"}
    df = spark.createDataFrame([(k,) for k in cases], "price string")
    got = {r[0]: (r[1], r[2]) for r in df.select("price", parse.price_status(F.col("price")),
                                                 parse.parse_price(F.col("price"))).collect()}
    for k, status in cases.items():
        assert got[k][0] == status, k
        assert (got[k][1] is not None) == (status == "valid"), k


def test_nested_non_finite_values_become_null(spark):
    df = spark.createDataFrame([([0.25, float("-inf"), 8.5, float("nan")], {"k": float("inf"), "z": 3.0})],
                               "values array<double>, m map<string,double>")
    row = products.sanitize_nested(df).first()
    assert row["values"] == [0.25, None, 8.5, None] and row["m"] == {"k": None, "z": 3.0}


def _product(key, shard="s0", row=0, price="1.00", rating=4.0, details=None):
    return (key, "T", "Cat", "Store", price, rating, 1, ["f"], [], None, [], None, details, None, shard, row)


def test_subset_and_duplicates(spark):
    raw = spark.createDataFrame([
        _product("P1", "s0", 0), _product("P1", "s1", 0, price="2.00"),   # conflicting copy
        _product("P2", "s0", 1, details={"b": "1", "a": "2"}), _product("P2", "s0", 2, details={"a": "2", "b": "1"}),
        _product(" P3", "s0", 3), _product("P4", "s0", 4, rating=float("nan")),
    ], schemas.RAW_PRODUCTS)
    reviews = spark.createDataFrame([(" P1 ",), ("P2",), ("P3",), ("P4",), ("  ",), (None,)], "parent_asin string")
    keys = products.review_keys(reviews)
    subset = {r["parent_asin"]: r for r in products.product_subset(raw, keys).collect()}
    assert sorted(subset) == ["P1", "P2", "P4"]          # padded product key " P3" does not match
    assert subset["P1"]["price"] == "1.00" and subset["P4"]["average_rating"] is None
    stats = products.duplicate_conflicts(raw, keys).first()
    assert (stats["source_rows"], stats["matched_rows"], stats["duplicate_keys"], stats["conflicting_duplicates"]) \
        == (6, 5, 2, 1)
    missing = {r["field"]: r["missing_count"] for r in products.missing_field_profile(
        products.product_subset(raw, keys)).collect()}
    assert len(missing) == 14 and missing["average_rating"] == 1 and missing["description"] == 3


def test_dimension_trims_and_keeps_first(spark):
    raw = spark.createDataFrame([_product(" P1 ", "s1", 0, price="5"), _product("P1", "s0", 9, price="x"),
                                 _product("   ", "s0", 1)], schemas.RAW_PRODUCTS)
    dim = products.build_dim_product(raw).collect()
    assert len(dim) == 1 and dim[0]["price_status"] == "invalid" and dim[0]["parent_asin"] == "P1"
    assert not math.isnan(dim[0]["average_rating"])
