"""Global ordering and per-group top-k without funnelling rows into one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlens.session import checkpoint_dir

_LOCAL_BITS = 33  # monotonically_increasing_id puts the partition index above bit 33


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared checkpoint folder.

    The range-partitioned rows feed two branches (per-partition totals and
    the rows themselves).  Re-evaluating the range exchange per branch could
    sample different range bounds and number partitions differently, so the
    partitioned rows are written once and both branches read them.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def global_position(df: DataFrame, order: Sequence[Column | str], name: str = "position",
                    partitions: int | None = None) -> DataFrame:
    """Add the 1-based rank of every row in ``order`` (which must be a total order).

    The rows are range-partitioned and sorted within partitions; each row's
    index inside its partition comes from ``monotonically_increasing_id`` and
    the partition offsets from a per-partition count table (one row per
    partition, broadcast).  No window sees all rows.  The numbered rows are
    checkpointed once so that counts and rows come from the same partitioning.
    """
    cols = [F.col(c) if isinstance(c, str) else c for c in order]
    n = partitions or df.sparkSession.sparkContext.defaultParallelism
    sorted_df = df.repartitionByRange(n, *cols).sortWithinPartitions(*cols)
    mid = F.monotonically_increasing_id()
    tagged = materialize(sorted_df.withColumn("_mid", mid).withColumns({
        "_part": F.shiftright(F.col("_mid"), _LOCAL_BITS),
        "_local": F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))}))
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select("_part", (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_off"))
    return (tagged.join(F.broadcast(offsets), "_part")
            .withColumn(name, (F.col("_off") + F.col("_local") + 1).cast("bigint"))
            .drop("_mid", "_part", "_local", "_off"))


def top_k_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int,
                    rank_name: str = "rank", salt_col: str | None = None, salt_buckets: int = 32) -> DataFrame:
    """The first ``k`` rows of each group by ``order`` (a total order), with their rank.

    A hot group is first split into ``salt_buckets`` sub-groups by a hash of
    ``salt_col``; each sub-group keeps its own top ``k`` and the final ranking
    sees at most ``k * salt_buckets`` candidates per group.
    """
    keys = list(keys)
    if salt_col is not None:
        salted = df.withColumn("_salt", F.pmod(F.xxhash64(F.col(salt_col)), F.lit(salt_buckets)))
        w1 = Window.partitionBy(*keys, "_salt").orderBy(*order)
        df = salted.withColumn("_r1", F.row_number().over(w1)).filter(F.col("_r1") <= k).drop("_r1", "_salt")
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_name, F.row_number().over(w)).filter(F.col(rank_name) <= k)


def prefix_sums(df: DataFrame, order: Sequence[str], columns: Sequence[str], partitions: int | None = None,
                suffix: str = "_before") -> DataFrame:
    """Add, for each row, the sums of ``columns`` over all rows strictly earlier in ``order``.

    Two levels, so no window holds all rows: rows are range-partitioned by
    ``order``; a window inside each range partition gives the running sums and
    a per-partition total table (one row per partition, broadcast) gives the
    offsets.  ``order`` must be unique per row.
    """
    n = partitions or df.sparkSession.sparkContext.defaultParallelism
    ranged = materialize(df.repartitionByRange(n, *order).withColumn("_pid", F.spark_partition_id()))
    totals = ranged.groupBy("_pid").agg(*[F.sum(c).alias(f"_t_{c}") for c in columns])
    w_tot = Window.orderBy("_pid")
    offsets = totals.select("_pid", *[(F.sum(f"_t_{c}").over(w_tot) - F.col(f"_t_{c}")).alias(f"_o_{c}")
                                      for c in columns])
    w = Window.partitionBy("_pid").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumns({f"_l_{c}": F.coalesce(F.sum(c).over(w), F.lit(0)) for c in columns})
    out = local.join(F.broadcast(offsets), "_pid")
    out = out.withColumns({f"{c}{suffix}": F.col(f"_o_{c}") + F.col(f"_l_{c}") for c in columns})
    return out.drop("_pid", *[f"_l_{c}" for c in columns], *[f"_o_{c}" for c in columns])
