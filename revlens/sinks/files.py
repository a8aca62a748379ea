"""Writers for tables and reports.

Every writer takes its target path from the caller.  Writers that must not
expose partial output write into a hidden sibling folder and rename it into
place when the job has committed.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revlens.operators.products import sanitize_value


def _jvm_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = _jvm_path(spark, path)
    return bool(fs.exists(p))


def list_file_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the plain files directly inside ``folder`` (metadata only, no data read)."""
    p, fs = _jvm_path(spark, folder)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isFile())


def list_folder_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the folders directly inside ``folder``."""
    p, fs = _jvm_path(spark, folder)
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()) if fs.exists(p) else []


def publish_atomically(spark: SparkSession, write, final_path: str) -> str:
    """Run ``write(tmp_path)`` into a hidden sibling folder, then rename it to ``final_path``.

    Readers never see a half-written folder: it appears only once complete.
    """
    if path_exists(spark, final_path):
        raise FileExistsError(f"{final_path} already exists")
    parent = final_path.rstrip("/").rsplit("/", 1)
    tmp = f"{parent[0]}/._incoming-{parent[1]}-{uuid.uuid4().hex[:8]}" if len(parent) == 2 else f"._incoming-{uuid.uuid4().hex[:8]}"
    write(tmp)
    src, fs = _jvm_path(spark, tmp)
    dst, _ = _jvm_path(spark, final_path)
    fs.mkdirs(dst.getParent())
    if not fs.rename(src, dst):
        raise OSError(f"could not publish {final_path}")
    return final_path


def write_fact(fact: DataFrame, path: str, mode: str = "overwrite") -> int:
    """The review fact as Parquet partitioned by category and review_year; returns rows written.

    The count reads only Parquet footers of what was written.
    """
    fact.write.mode(mode).partitionBy("category", "review_year").parquet(path)
    return fact.sparkSession.read.parquet(path).count()


def write_dim(dim: DataFrame, path: str, mode: str = "overwrite") -> int:
    """The product dimension as one unpartitioned Parquet table; returns rows written."""
    dim.write.mode(mode).parquet(path)
    return dim.sparkSession.read.parquet(path).count()


def write_once_table(df: DataFrame, table: str, path: str, partition_by: Sequence[str] = ()) -> None:
    """Create ``table`` at ``path`` from ``df`` as Parquet; fail, touching nothing, if it exists."""
    spark = df.sparkSession
    if spark.catalog.tableExists(table) or path_exists(spark, path):
        raise FileExistsError(f"target {table} at {path} already exists")
    writer = df.write.mode("errorifexists").format("parquet").option("path", path)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(table)


def sorted_json_value(col, dtype: T.DataType):
    """Value prepared for canonical JSON: NaN/inf as NULL, map entries sorted by key."""
    if isinstance(dtype, T.MapType):
        inner = F.transform_values(col, lambda k, v: sorted_json_value(v, dtype.valueType))
        return F.map_from_entries(F.array_sort(F.map_entries(inner)))
    if isinstance(dtype, T.ArrayType):
        return F.transform(col, lambda x: sorted_json_value(x, dtype.elementType))
    if isinstance(dtype, T.StructType):
        fields = sorted(dtype.fields, key=lambda f: f.name)
        return F.when(col.isNull(), F.lit(None)).otherwise(
            F.struct(*[sorted_json_value(col[f.name], f.dataType).alias(f.name) for f in fields]))
    return sanitize_value(col, dtype)


def canonical_json_lines(df: DataFrame) -> DataFrame:
    """One compact JSON object per row, keys sorted at every depth, NULL fields written as null."""
    fields = sorted(df.schema.fields, key=lambda f: f.name)
    body = F.struct(*[sorted_json_value(F.col(f.name), f.dataType).alias(f.name) for f in fields])
    return df.select(F.to_json(body, {"ignoreNullFields": "false"}).alias("value"), *df.columns)


def write_sorted_jsonl(df: DataFrame, key: str, path: str, partitions: int | None = None) -> str:
    """Compact sorted-key JSON lines ordered by ``key`` across output files (in name order).

    Range partitioning puts lower keys in lower-numbered part files and the
    in-partition sort orders each file; the folder is published atomically.
    """
    n = partitions or df.sparkSession.sparkContext.defaultParallelism
    lines = canonical_json_lines(df).repartitionByRange(n, key).sortWithinPartitions(key).select("value")
    return publish_atomically(df.sparkSession, lambda p: lines.write.text(p), path)


# CSV marker for NULL, so that NULL and the empty string both survive a round trip.
CSV_NULL = "\\N"


def write_predictions_csv(pred: DataFrame, path: str) -> None:
    """Prediction table as CSV: header, comma, double-quote quoting, backslash escape, 8-decimal probability."""
    out = pred.withColumn("probability_low_rating", F.format_string("%.8f", F.col("probability_low_rating")))
    (out.write.mode("errorifexists").option("header", True).option("sep", ",").option("quote", '"')
     .option("escape", "\\").option("quoteAll", True).option("nullValue", CSV_NULL)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))


def write_report_csv(df: DataFrame, path: str) -> None:
    """A report as CSV with a header row."""
    (df.write.mode("errorifexists").option("header", True).option("escape", "\\").option("quoteAll", True)
     .option("nullValue", CSV_NULL).option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(path))


def write_report_json(df: DataFrame, path: str) -> None:
    """A report as JSON lines (NULL fields kept)."""
    df.write.mode("errorifexists").option("ignoreNullFields", False).json(path)
