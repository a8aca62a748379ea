"""Idempotent registration of written tables in the session catalog."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql import types as T


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def register_parquet_table(spark: SparkSession, table: str, path: str, schema: T.StructType,
                           partition_by: Sequence[str] = ()) -> None:
    """Register an external Parquet table if absent, then discover its partitions.

    Running it again changes nothing and does not fail.
    """
    parts = f" PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({_ddl(schema)}) USING parquet{parts} LOCATION '{path}'")
    if partition_by:
        spark.catalog.recoverPartitions(table)
    else:
        spark.catalog.refreshTable(table)
