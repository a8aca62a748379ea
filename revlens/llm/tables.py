"""Small helpers that the training-data operators share: tables, saved intermediate rows, bounded broadcasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.session import checkpoint_dir

#: Rows of ids that a broadcast may carry: about 60 MB in each executor.
BROADCAST_IDS = 2_000_000
#: Whether Spark deletes a query's shuffle files as soon as the query has ended.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def saved(df: DataFrame) -> DataFrame:
    """The same rows, written to the shared checkpoint folder, so that a lost executor costs no recomputation.

    Nothing reads the shuffle files behind saved rows again, so those go at once; otherwise the
    files of many small steps pile up until the driver's next garbage collection.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    before = spark.conf.get(FREE_SHUFFLES, "false")
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        return df.checkpoint()
    finally:
        spark.conf.set(FREE_SHUFFLES, before)


def only_ids(df: DataFrame, ids: DataFrame, column: str, how: str = "left_semi") -> DataFrame:
    """Rows of ``df`` whose ``column`` is among ``ids`` (saved, distinct), or with ``left_anti`` those whose isn't.

    The ids are broadcast while they are few enough, so that the wide rows stay where they
    were read; beyond that both sides are shuffled.
    """
    few = ids.count() <= BROADCAST_IDS
    return df.join(F.broadcast(ids) if few else ids, column, how)
