"""From raw documents to packed training sequences.

Documents of low quality and those in no known language go, one document of each group of near
duplicates stays, personal data and secrets get surrogates, and what is left is packed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm.language import fit_languages, keep_languages
from revlens.llm.near_duplicates import near_duplicates
from revlens.llm.packing import pack_documents
from revlens.llm.quality import fit_quality, keep_quality
from revlens.llm.sampling import fold
from revlens.llm.surrogates import replace_entities
from revlens.llm.tables import only_ids, saved, table
from revlens.session import checkpoint_dir


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that a classifier learned from ``labels`` takes for good ones."""
    labels = table(spark, folder, "labels").where(fold("doc_id", 5) != 0)
    return keep_quality(docs, fit_quality(labels, docs))


def known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in one of the languages that the corpus names."""
    return keep_languages(docs, fit_languages(docs.where(fold("doc_id", 3) != 1)))


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates, and all others."""
    repeats = near_duplicates(docs).where(~F.col("kept")).select("doc_id").distinct()
    return only_ids(docs, saved(repeats), "doc_id", "left_anti")


def without_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The same documents with surrogates for personal data and secrets, and their new lengths."""
    return (replace_entities(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
            .select(docs.columns))


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of the documents' token ids and their places in training sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality", good_documents),
    ("language", known_languages),
    ("near_duplicates", one_of_each),
    ("personal_data", without_personal_data),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each stage's result is written before the next reads it."""
    docs, work = table(spark, folder, "documents"), f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{work}/{name}")
        docs = spark.read.parquet(f"{work}/{name}")
    return docs
