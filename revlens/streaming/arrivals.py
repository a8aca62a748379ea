"""Keep the review fact current as reviews arrive.

Arrival files landing in a folder are read with Structured Streaming.  Each
micro-batch is cleaned and validated with the fact rules; invalid arrivals
and arrivals whose product is unknown go to quarantine (with the failed
rules); accepted arrivals go to an append-only log.  Every batch writes only
folders named after its batch id, overwriting them on replay, and the
stream's checkpoint records which files were consumed, so a restart after a
stop neither loses nor repeats an arrival.

The current fact is the initial fact merged with the log: per review_id the
highest-seq accepted arrival wins, else the initial row.  Because the winner
is chosen by seq, the result does not depend on batch sizes or on the order
in which batches are processed.  Monthly rating sums are maintained per batch
by adding the winning rows of the touched ids and subtracting the rows they
replace.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revlens import schemas
from revlens.operators import analytics, reviews
from revlens.operators.dedup import keep_first
from revlens.operators.reviews import RULE_FLAGS
from revlens.sinks import files

INITIAL_SEQ = -1
ARRIVAL_COLUMNS = ["seq", "arrived_at"]


def _paths(state_root: str) -> dict:
    return {name: os.path.join(state_root, name) for name in
            ["initial", "dim_keys", "accepted", "quarantine", "monthly", "checkpoint", "fact_review"]}


def failed_rules():
    """Names of the fact rules a cleaned row fails."""
    return F.filter(F.array(*[F.when(~F.col(flag), F.lit(flag)) for flag in RULE_FLAGS]), lambda x: x.isNotNull())


def classify_batch(batch: DataFrame, dim_keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a batch of raw arrivals into accepted rows (fact columns + seq) and quarantined rows."""
    cleaned = reviews.clean_reviews(batch)
    known = dim_keys.select("parent_asin").withColumn("_known", F.lit(True))
    tagged = cleaned.join(known, "parent_asin", "left")
    orphan = F.col("is_valid") & F.col("_known").isNull()
    accepted = tagged.filter(F.col("is_valid") & F.col("_known").isNotNull()).select(*schemas.FACT_COLUMNS, *ARRIVAL_COLUMNS)
    reason = F.when(~F.col("is_valid"), F.lit("invalid")).otherwise(F.lit("orphan"))
    rules = F.when(orphan, F.array(F.lit("unknown_product"))).otherwise(failed_rules())
    quarantined = tagged.filter(~F.col("is_valid") | orphan).select(
        *ARRIVAL_COLUMNS, "category", reason.alias("reason"), rules.alias("failed_rules"), "review_id",
        *[F.col(c) for c in ["parent_asin", "user_id"]])
    return accepted, quarantined


def _accepted_log(spark: SparkSession, state_root: str) -> DataFrame:
    path = _paths(state_root)["accepted"]
    schema = T.StructType(list(schemas.FACT_REVIEW.fields) + [
        T.StructField("seq", T.LongType()), T.StructField("arrived_at", T.TimestampType()),
        T.StructField("batch_id", T.LongType())])
    if not files.path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", path).parquet(path)


def _initial(spark: SparkSession, state_root: str) -> DataFrame:
    return spark.read.schema(schemas.FACT_REVIEW).option("basePath", _paths(state_root)["initial"]) \
        .parquet(_paths(state_root)["initial"])


def versions(spark: SparkSession, state_root: str, before_batch: int | None = None,
             years: list[int] | None = None) -> DataFrame:
    """Initial rows (seq -1) and accepted arrivals (optionally only batches before one).

    ``years`` restricts both to those review years; since the initial fact
    and the log are partitioned by review_year, only those folders are read.
    """
    log = _accepted_log(spark, state_root)
    initial = _initial(spark, state_root)
    if before_batch is not None:
        log = log.filter(F.col("batch_id") < before_batch)
    if years is not None:
        log = log.filter(F.col("review_year").isin(years))
        initial = initial.filter(F.col("review_year").isin(years))
    initial = initial.withColumn("seq", F.lit(INITIAL_SEQ).cast("bigint"))
    return initial.unionByName(log.select(*schemas.FACT_COLUMNS, "seq"))


def latest(rows: DataFrame) -> DataFrame:
    """Per review_id the row with the highest seq (an aggregate, so hot ids stay map-side)."""
    return keep_first(rows.withColumn("_order", -F.col("seq")), ["review_id"], ["_order"],
                      [*schemas.FACT_COLUMNS, "seq"])


def fact_after(initial_fact: DataFrame, arrivals: DataFrame, dim: DataFrame) -> DataFrame:
    """The fact that the stream arrives at once it has processed all ``arrivals``, computed as one batch."""
    accepted, _ = classify_batch(arrivals, dim.select("parent_asin"))
    initial = initial_fact.select(*schemas.FACT_COLUMNS, F.lit(INITIAL_SEQ).cast("bigint").alias("seq"))
    return latest(initial.unionByName(accepted.select(*schemas.FACT_COLUMNS, "seq"))).select(*schemas.FACT_COLUMNS)


def current_fact(spark: SparkSession, state_root: str) -> DataFrame:
    """The fact as of every processed batch (merge on read)."""
    return latest(versions(spark, state_root)).select(*schemas.FACT_COLUMNS)


def _write_monthly(sums: DataFrame, path: str) -> None:
    sums.write.mode("overwrite").parquet(path)


def _monthly_version_path(state_root: str, batch_id: int | str) -> str:
    return os.path.join(_paths(state_root)["monthly"], f"version={batch_id}")


MONTHLY_KEYS = ("category", "review_month", "review_year")


def _signed(sums: DataFrame, sign: int) -> DataFrame:
    return sums.select(*MONTHLY_KEYS, *[(F.col(c) * sign).alias(c) for c in analytics.MONTHLY_SUM_COLUMNS])


def _apply_delta(old: DataFrame, plus: DataFrame, minus: DataFrame) -> DataFrame:
    both = old.unionByName(_signed(plus, 1)).unionByName(_signed(minus, -1))
    return (both.groupBy(*MONTHLY_KEYS).agg(*[F.sum(c).cast("bigint").alias(c) for c in analytics.MONTHLY_SUM_COLUMNS])
            .filter(F.col("review_count") != 0))


def _latest_monthly_version(spark: SparkSession, state_root: str, before_batch: int) -> str:
    root = _paths(state_root)["monthly"]
    names = [n for n in files.list_folder_names(spark, root) if n.startswith("version=")]
    done = sorted(int(n.split("=", 1)[1]) for n in names if n != "version=initial" and int(n.split("=", 1)[1]) < before_batch)
    return _monthly_version_path(state_root, done[-1]) if done else _monthly_version_path(state_root, "initial")


def process_batch(spark: SparkSession, state_root: str, batch: DataFrame, batch_id: int, dim_keys: DataFrame) -> None:
    """Quarantine, log and fold one micro-batch into the monthly sums; idempotent per batch id."""
    paths = _paths(state_root)
    batch = batch.persist()
    accepted, quarantined = classify_batch(batch, dim_keys)
    quarantined.write.mode("overwrite").parquet(os.path.join(paths["quarantine"], f"batch_id={batch_id}"))
    batch_path = os.path.join(paths["accepted"], f"batch_id={batch_id}")
    accepted.write.mode("overwrite").partitionBy("review_year").parquet(batch_path)
    # Monthly sums: previous winners of the touched ids against the new winners,
    # both taken from what this batch wrote.  An id fixes its epoch ms and so its
    # review year: earlier versions live only in the years this batch touches.
    log_schema = T.StructType(list(schemas.FACT_REVIEW.fields) + [
        T.StructField("seq", T.LongType()), T.StructField("arrived_at", T.TimestampType())])
    written = spark.read.schema(log_schema).option("basePath", batch_path).parquet(batch_path).select(
        *schemas.FACT_COLUMNS, "seq")
    years = [r[0] for r in written.select("review_year").distinct().collect()]
    touched = written.select("review_id").distinct()
    before = latest(versions(spark, state_root, before_batch=batch_id, years=years)
                    .join(touched, "review_id", "left_semi"))
    after = latest(before.unionByName(written))
    old = spark.read.parquet(_latest_monthly_version(spark, state_root, batch_id))
    new = _apply_delta(old, analytics.rating_monthly_sums(after, MONTHLY_KEYS),
                       analytics.rating_monthly_sums(before, MONTHLY_KEYS))
    _write_monthly(new, _monthly_version_path(state_root, batch_id))
    batch.unpersist()


def prepare_state(spark: SparkSession, initial_fact: DataFrame, dim: DataFrame, state_root: str) -> None:
    """Write the initial fact, the product keys and the initial monthly sums (once)."""
    paths = _paths(state_root)
    if files.path_exists(spark, paths["initial"]):
        return
    files.write_fact(initial_fact, paths["initial"])
    dim.select("parent_asin").write.mode("overwrite").parquet(paths["dim_keys"])
    _write_monthly(analytics.rating_monthly_sums(_initial(spark, state_root), MONTHLY_KEYS),
                   _monthly_version_path(state_root, "initial"))


def run_fact_upsert(spark: SparkSession, source_path: str, state_root: str, max_files_per_trigger: int = 1,
                    stop_after_batches: int | None = None) -> None:
    """Apply every arrival file in ``source_path`` to the state in ``state_root`` (see module doc).

    ``stop_after_batches`` stops the stream early (as a stop or crash would),
    leaving progress in the checkpoint for the next run to resume from.
    """
    paths = _paths(state_root)
    dim_keys = spark.read.parquet(paths["dim_keys"]).persist()
    stream = (spark.readStream.schema(schemas.REVIEW_UPDATES).option("maxFilesPerTrigger", max_files_per_trigger)
              .parquet(source_path))
    seen = {"batches": 0}

    def handle(batch_df: DataFrame, batch_id: int) -> None:
        process_batch(spark, state_root, batch_df, batch_id, dim_keys)
        seen["batches"] += 1

    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", paths["checkpoint"])
    if stop_after_batches is None:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
    else:
        query = writer.trigger(processingTime="0 seconds").start()
        while seen["batches"] < stop_after_batches and query.isActive:
            query.awaitTermination(0.2)
        query.stop()
    dim_keys.unpersist()


def compact(spark: SparkSession, state_root: str) -> str:
    """Write the current fact as a snapshot partitioned by category and review_year."""
    out = os.path.join(_paths(state_root)["fact_review"], f"snapshot={os.urandom(4).hex()}")
    files.write_fact(current_fact(spark, state_root), out)
    return out


def monthly_ratings(spark: SparkSession, state_root: str, category: str | None = "Electronics") -> DataFrame:
    """The Gold monthly table from the latest maintained sums."""
    sums = spark.read.parquet(_latest_monthly_version(spark, state_root, 1 << 62))
    if category is not None:
        sums = sums.filter(F.col("category") == category)
    grouped = sums.groupBy("review_month", "review_year").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in analytics.MONTHLY_SUM_COLUMNS])
    return analytics.rating_monthly_from_sums(grouped)


def arrival_fates(spark: SparkSession, state_root: str) -> DataFrame:
    """Every arrival with its fate: invalid, orphan, redelivered (id stored earlier) or new.

    Computed from the logs by seq, so it does not depend on batch boundaries.
    """
    paths = _paths(state_root)
    q = spark.read.parquet(paths["quarantine"]).select("seq", "arrived_at", F.col("reason").alias("fate"))
    acc = _accepted_log(spark, state_root).select("review_id", "seq", "arrived_at")
    first_seq = acc.groupBy("review_id").agg(F.min("seq").alias("_first"))
    initial_ids = _initial(spark, state_root).select("review_id").withColumn("_initial", F.lit(True))
    tagged = acc.join(first_seq, "review_id").join(initial_ids, "review_id", "left")
    fate = F.when(F.col("_initial").isNotNull() | (F.col("seq") > F.col("_first")), F.lit("redelivered")) \
        .otherwise(F.lit("new"))
    return q.unionByName(tagged.select("seq", "arrived_at", fate.alias("fate")))


def arrival_quality(fates: DataFrame) -> DataFrame:
    """Per UTC arrival day: arrivals and their counts by fate."""
    d = fates.groupBy(F.to_date("arrived_at").alias("arrival_date")).agg(
        F.count(F.lit(1)).alias("arrivals"),
        *[F.count_if(F.col("fate") == f).alias(f"{f}_rows") for f in ["invalid", "orphan", "redelivered", "new"]])
    return d


def late_review_report(arrivals: DataFrame, late_after_days: int = 7) -> DataFrame:
    """Per review month of valid arrivals: count, late count and the largest lateness in whole days."""
    valid = reviews.valid_reviews(arrivals)
    lateness = F.unix_micros("arrived_at") - F.unix_micros("review_ts")
    day = 86_400_000_000
    return valid.groupBy("review_month").agg(
        F.count(F.lit(1)).alias("valid_arrivals"),
        F.count_if(lateness > late_after_days * day).alias("late_arrivals"),
        F.floor(F.max(lateness) / F.lit(day)).cast("bigint").alias("max_lateness_days"))
