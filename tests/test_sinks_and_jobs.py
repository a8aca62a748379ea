"""Writers, readers, catalog registration and the Silver/Gold jobs."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from revlens import schemas
from revlens.operators import quality
from revlens.plans import jobs, queries
from revlens.session import work_dir
from revlens.sinks import files
from revlens.sources import reports

from conftest import spark_rows


def test_predictions_csv_round_trip_with_awkward_text(spark):
    # Ids with commas, quotes, backslashes and newlines (made up for the test).
    rows = [("a,b", 'u"1', "p\\", 5.0, 0, 0, 0.12345678), ("line\nbreak", "u2", "p2\\\"", 1.0, 1, 1, 1.0),
            ("c", None, "", 2.0, 1, 0, 0.5)]
    pred = spark.createDataFrame(rows, schemas.MODEL_PREDICTIONS)
    path = work_dir(spark, "csv-test")
    files.write_predictions_csv(pred, path)
    back = reports.read_predictions_csv(spark, path)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(rows, key=repr)


def test_partitioned_fact_round_trip(spark, root):
    fact = queries.fact_review_build(spark, root)
    back = queries.partitioned_fact_roundtrip(spark, root)
    assert back.schema == fact.schema
    assert spark_rows(back) == spark_rows(fact)
    one = back.filter((F.col("category") == "Electronics") & (F.col("review_year") == 2020))
    assert spark_rows(one) == spark_rows(fact.filter((F.col("category") == "Electronics") & (F.col("review_year") == 2020)))


def test_silver_gate_writes_nothing_on_orphans(spark, root, tmp_path):
    raw = os.path.join(str(tmp_path), "raw")
    spark.read.parquet(os.path.join(root, "raw_reviews.parquet")).write.parquet(os.path.join(raw, "raw_reviews.parquet"))
    products = spark.read.parquet(os.path.join(root, "raw_products.parquet"))
    products.filter(F.col("parent_asin") != "B00000063Z").write.parquet(os.path.join(raw, "raw_products.parquet"))
    out = os.path.join(str(tmp_path), "silver")
    with pytest.raises(ValueError):
        jobs.run_silver(spark, raw, out, "gate_test")
    assert not os.path.exists(out)


def test_silver_registration_is_idempotent_and_gold_reconciles(spark, root):
    silver = queries.silver_table_registration(spark, root).collect()
    counts = {r["table_name"]: r for r in silver}
    assert counts["fact_review"]["row_count"] == queries.fact_review_build(spark, root).count()
    assert counts["dim_product"]["partition_count"] == 0
    rec = queries.gold_build(spark, root).first()
    assert rec["fact_rows"] == rec["rating_aggregate_review_rows"] == rec["rating_star_count_rows"] \
        == rec["product_aggregate_review_rows"] == rec["training_rows"] == rec["distinct_training_review_ids"]
    assert rec["missing_training_fields"] == rec["invalid_low_rating_labels"] == rec["users_in_multiple_splits"] == 0
    assert min(rec["train_rows"], rec["validation_rows"], rec["test_rows"]) > 0


def test_gold_write_once_refuses_second_write(spark, root):
    table = queries.gold_write_once(spark, root)
    assert spark_rows(table) == spark_rows(queries.agg_rating_monthly(spark, root))


def test_sorted_jsonl_is_ordered_across_files(spark, root):
    path = work_dir(spark, "jsonl-test")
    subset = queries.bronze_product_subset(spark, root)
    files.write_sorted_jsonl(subset, "parent_asin", path, partitions=4)
    import json
    keys = []
    for name in sorted(n for n in os.listdir(path) if n.startswith("part-")):
        with open(os.path.join(path, name), encoding="utf-8") as fh:
            for line in fh:
                obj = json.loads(line)
                assert list(obj) == sorted(obj)
                keys.append(obj["parent_asin"])
    assert keys == sorted(keys) and len(keys) == subset.count()


def test_published_json_lines_are_numbered_in_file_order(spark, root, monkeypatch):
    def write_backwards(df, key, path):
        df.orderBy(F.desc(key)).select(F.to_json(F.struct(key)).alias("value")).write.text(path)

    rows = queries.sorted_jsonl_write(spark, root).orderBy("position").collect()
    keys = [r["parent_asin"] for r in rows]
    assert keys == sorted(keys) and [r["position"] for r in rows] == list(range(1, len(rows) + 1))
    monkeypatch.setattr(files, "write_sorted_jsonl", write_backwards)
    backwards = queries.sorted_jsonl_write(spark, root).orderBy("position").collect()
    assert [r["parent_asin"] for r in backwards] == keys[::-1]


def test_split_reader_skips_markers_and_fails_when_empty(spark, tmp_path):
    root = str(tmp_path / "training")
    df = spark.createDataFrame([("r1", "u", "p", "t", 1, 1, 9, 2020, "test")], schemas.MODEL_TRAINING)
    df.write.partitionBy("split_name").parquet(root)
    for marker in ["_SUCCESS", "part.manifest", "part.metadata"]:
        (tmp_path / "training" / "split_name=test" / marker).write_text("x")
    assert reports.read_split(spark, root, "test").count() == 1
    with pytest.raises(FileNotFoundError):
        reports.read_split(spark, root, "validation")


def test_training_check_flags_one_class_split(spark):
    df = spark.createDataFrame([("r1", "u", "p", "text", 5, 0, 1, 2020, "train"),
                                ("r2", "u2", "p", "  ", 1, 1, 1, 2020, "train")], schemas.MODEL_TRAINING)
    rows = {r["split_name"]: r for r in quality.training_input_check(df).collect()}
    assert rows["train"]["blank_text_rows"] == 1 and not rows["train"]["passes"]
    assert rows["test"]["rows"] == 0 and not rows["test"]["passes"]
    with pytest.raises(ValueError):
        quality.require_trainable(df)
    with pytest.raises(ValueError):
        quality.training_input_check(df.drop("low_rating"))


def test_split_leakage_finds_users_in_two_splits(spark):
    df = spark.createDataFrame([("r1", "u1", "p", "t", 5, 0, 1, 2020, "train"),
                                ("r2", "u1", "p", "t", 5, 0, 1, 2020, "test")], schemas.MODEL_TRAINING)
    assert [tuple(r) for r in quality.split_leakage(df).collect()] == [("u1", 2)]


def test_bronze_job_publishes_sample_and_products(spark, root):
    from revlens.sources import tables
    out = work_dir(spark, "bronze-test")
    result = jobs.run_bronze(spark, tables.read_review_lines(spark, root), root, out, ranges=4, range_bytes=4096, seed=7)
    sample = result.sample.collect()
    assert sample and len({r["line_id"] for r in sample}) == len(sample)
    assert os.path.isdir(os.path.join(out, "reviews", "reviews.jsonl"))
    assert os.path.isdir(os.path.join(out, "products", "products.jsonl"))
    manifest = spark.read.json(os.path.join(out, "reviews", "manifest")).first()
    assert manifest["saved_rows"] == len(sample)
    again = jobs.run_review_sample(spark, tables.read_review_lines(spark, root).repartition(3),
                                   work_dir(spark, "bronze-again"), 4, 4096, 7)
    assert sorted(r["line_id"] for r in again.collect()) == sorted(r["line_id"] for r in sample)


def test_clean_job_writes_every_output(spark, root):
    from revlens.sources import tables
    out = work_dir(spark, "clean-test")
    fact = jobs.run_local_clean(spark, tables.read_review_lines(spark, root), out)
    rows = fact.count()
    assert rows and spark.read.json(os.path.join(out, "quality_report")).count() == 1
    features = spark.read.parquet(os.path.join(out, "rating_model_features"))
    assert spark_rows(features) == spark_rows(fact.select("review_id", "review_text", "rating", "review_year"))
    distribution = spark.read.csv(os.path.join(out, "rating_distribution"), header=True, inferSchema=True)
    assert sum(r["review_count"] for r in distribution.collect()) == rows
    for name in ("malformed_lines", "monthly_rating_summary"):
        assert os.listdir(os.path.join(out, name))


def test_predictions_csv_keeps_white_space(spark, tmp_path):
    from revlens.sources import reports
    from revlens.sinks import files
    rows = [("r1", "\tU1 ", "P1\n", 0.25), ("r2", " ", "", 0.5)]
    df = spark.createDataFrame(rows, "review_id string, user_id string, parent_asin string, score double")
    files.write_report_csv(df, str(tmp_path / "csv"))
    assert sorted(map(tuple, reports.read_report_csv(spark, str(tmp_path / "csv"), df.schema).collect())) == rows


def test_written_extract_and_document_quality(spark, root):
    from revlens.plans import queries
    extract = queries.model_training_extract(spark, root)
    assert "split_name=train" in " ".join(extract.inputFiles())
    rows = queries.document_quality_classifier(spark, root).collect()
    share = lambda label: [r["predicted_quality"] == label for r in rows if r["quality"] == label]
    low, good = share(0), share(1)
    assert (sum(low) / len(low) + sum(good) / len(good)) / 2 > 0.5
