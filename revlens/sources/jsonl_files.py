"""Readers for JSON-lines files on storage.

``read_jsonl`` reads review records of ``*.jsonl`` files under a prefix with
a declared schema (manifests beside them are skipped by name).
``read_line_table`` turns the same files into the line table the Bronze jobs
use, ``(line_id, file_name, byte_offset, line)``, with exact byte offsets:
Spark's text reader hands each line to the split in which it starts and keeps
lines in order inside a split, so ordering by (file, split start, position in
split) restores file order, and a two-level prefix sum of line lengths gives
the offsets.  Lines must end in a single ``\\n``.  The scanned lines are
checkpointed once, since their in-split positions come from a
non-deterministic id that must not be recomputed differently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revlens.operators.ordering import global_position, materialize, prefix_sums

DATA_GLOB = "*.jsonl"


def read_jsonl(spark: SparkSession, path: str, schema: T.StructType, glob: str = DATA_GLOB) -> DataFrame:
    """Records of the data files under ``path`` parsed with ``schema`` (fields as declared)."""
    return spark.read.schema(schema).option("pathGlobFilter", glob).option("allowSingleQuotes", "false") \
        .option("allowNonNumericNumbers", "false").json(path)


def read_line_table(spark: SparkSession, path: str, glob: str | None = None) -> DataFrame:
    """Every physical line of the files under ``path`` with file name, byte offset and a file-order id.

    Only a narrow key table (file, split start, position, length) goes through
    the prefix sum and the numbering; the lines join back to it once.
    """
    reader = spark.read
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    raw = reader.text(path).select(
        F.col("_metadata.file_path").alias("file_path"), F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_block"), F.monotonically_increasing_id().alias("_seq"),
        F.col("value").alias("line"))
    raw = materialize(raw)
    order = ["file_path", "_block", "_seq"]
    keys = raw.select(*order, (F.octet_length("line") + 1).alias("_bytes"))
    summed = prefix_sums(keys, order, ["_bytes"])
    starts = summed.groupBy("file_path").agg(F.min("_bytes_before").alias("_file_start"))
    with_offsets = summed.join(F.broadcast(starts), "file_path").withColumn(
        "byte_offset", (F.col("_bytes_before") - F.col("_file_start")).cast("bigint"))
    numbered = global_position(with_offsets.select(*order, "byte_offset"), order, name="line_id")
    return numbered.join(raw, order).select((F.col("line_id") - 1).alias("line_id"), "file_name", "byte_offset", "line")
