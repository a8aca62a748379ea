"""Readers for tables and reports the jobs wrote."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from revlens import schemas
from revlens.sinks.files import CSV_NULL, list_file_names

IGNORED_PREFIXES = ("_", ".")
IGNORED_SUFFIXES = (".manifest", ".metadata", ".crc")


def read_predictions_csv(spark: SparkSession, path: str) -> DataFrame:
    """The typed prediction table from CSV written by ``write_predictions_csv``."""
    return (spark.read.schema(schemas.MODEL_PREDICTIONS).option("header", True).option("sep", ",")
            .option("quote", '"').option("escape", "\\").option("multiLine", True)
            .option("nullValue", CSV_NULL).csv(path))


def read_report_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return (spark.read.schema(schema).option("header", True).option("escape", "\\")
            .option("multiLine", True).option("nullValue", CSV_NULL).csv(path))


def read_report_json(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).json(path)


def read_partitioned(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A partitioned Parquet folder; partition columns come back typed from directory names."""
    return spark.read.schema(schema).option("basePath", path).parquet(path)


def split_data_files(spark: SparkSession, root: str, split_name: str) -> list[str]:
    """Data files of one split folder, skipping markers, manifests and metadata files."""
    folder = f"{root.rstrip('/')}/split_name={split_name}"
    names = [n for n in list_file_names(spark, folder)
             if not n.startswith(IGNORED_PREFIXES) and not n.endswith(IGNORED_SUFFIXES)]
    return [f"{folder}/{n}" for n in names]


def read_split(spark: SparkSession, root: str, split_name: str,
               schema: T.StructType | None = None) -> DataFrame:
    """All data files of one training split (data files need no extension); fails when none exist."""
    paths = split_data_files(spark, root, split_name)
    if not paths:
        raise FileNotFoundError(f"split {split_name!r} under {root} has no data file")
    fields = schema or T.StructType([f for f in schemas.MODEL_TRAINING.fields if f.name != "split_name"])
    return spark.read.schema(fields).parquet(*paths)
