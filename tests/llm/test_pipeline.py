"""The corpus pipeline as a whole: each stage keeps the columns of documents and clean documents stay."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_stages(spark, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    good = spark.read.parquet(f"{folder}/labels.parquet").where("quality = 1").select("doc_id").distinct().join(docs.where("text is not null"), "doc_id")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        columns, before = docs.dtypes, docs.count()
        docs = spark.createDataFrame(stage(spark, docs, folder).toPandas(), docs.schema)
        assert docs.dtypes == columns and docs.count() <= before
        if name in ("quality", "language"):
            assert good.join(docs, "doc_id", "left_anti").count() <= 0.01 * good.count()
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert packed.where("piece = 0").count() == docs.count()


def test_run_keeps_one_of_each_group(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    packed = corpus_pipeline.run(spark, folder)
    text = spark.read.parquet(f"{folder}/documents.parquet").join(packed.select("doc_id").distinct(), "doc_id")
    assert text.count() > 100 and text.groupBy("text").count().agg(F.max("count")).first()[0] == 1
