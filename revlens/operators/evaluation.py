"""Evaluation of scored predictions: threshold search, binary metrics,
ROC AUC, confusion matrices and per-class reports.

Inputs are DataFrames with a 0/1 (or class) label column and a score column;
every metric is an aggregate, so the scored rows never leave the executors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlens.functions.numeric import round_ratio
from revlens.operators.ordering import prefix_sums
from revlens.operators.rows import side_by_side

GRID_LOW, GRID_HIGH = 5, 95  # candidate thresholds 0.05 .. 0.95 in steps of 0.01


def _grid_index(score: Column) -> Column:
    """Largest j in 0..100 with score >= j/100 (as doubles), clamped to the grid.

    Rows below the lowest candidate get ``GRID_LOW - 1`` and count as negative
    at every threshold; rows above the highest get ``GRID_HIGH``.
    """
    s = score.cast("double")
    c = F.floor(s * 100)
    j = (c + F.when(s >= (c + 1) / 100.0, 1).otherwise(0) - F.when(s < c / 100.0, 1).otherwise(0))
    return F.greatest(F.least(j, F.lit(GRID_HIGH)), F.lit(GRID_LOW - 1)).cast("int")


def _f1_key(tp: Column, fp: Column, fn: Column) -> Column:
    """floor(F1 * 1e18) as an exact integer, a total order for F1 values."""
    den = (2 * tp + fp + fn).cast("decimal(38,0)")
    num = (2 * tp).cast("decimal(38,0)") * F.lit(10 ** 18).cast("decimal(38,0)")
    return F.when(den == 0, F.lit(0).cast("decimal(38,0)")).otherwise(F.call_function("div", num, den))


def threshold_sweep(scored: DataFrame, label: str = "label", score: str = "score") -> DataFrame:
    """Confusion counts, precision, recall and F1 at each of the 91 grid thresholds.

    One pass: each row falls into the bucket of the highest threshold it
    clears; a grid-sized histogram then yields every threshold's counts.
    """
    hist = (scored.select(_grid_index(F.col(score)).alias("k"), F.col(label).cast("int").alias("y"))
            .groupBy("k").agg(F.count_if(F.col("y") == 1).alias("pos"), F.count_if(F.col("y") != 1).alias("neg")))
    # Buckets GRID_LOW - 1 .. GRID_HIGH; a threshold's positives are the rows of its bucket and above,
    # a suffix sum over this grid-sized table.
    buckets = scored.sparkSession.range(GRID_LOW - 1, GRID_HIGH + 1).select(F.col("id").cast("int").alias("k"))
    full = buckets.join(F.broadcast(hist), "k", "left").select(
        "k", F.coalesce("pos", F.lit(0)).alias("pos"), F.coalesce("neg", F.lit(0)).alias("neg"))
    above = Window.orderBy(F.desc("k")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    every = Window.partitionBy()
    full = full.select(
        F.col("k").alias("j"), F.sum("pos").over(above).cast("bigint").alias("tp"),
        F.sum("neg").over(above).cast("bigint").alias("fp"),
        F.sum("pos").over(every).alias("P"), F.sum("neg").over(every).alias("N")).filter(F.col("j") >= GRID_LOW)
    out = full.select(
        (F.col("j").cast("decimal(5,2)") / 100).cast("decimal(3,2)").alias("threshold_exact"),
        "tp", "fp", (F.col("P") - F.col("tp")).cast("bigint").alias("fn"),
        (F.col("N") - F.col("fp")).cast("bigint").alias("tn"))
    zero = F.lit(0.0)
    return out.select(
        F.col("threshold_exact").cast("double").alias("threshold"), "tp", "fp", "fn", "tn",
        F.coalesce(round_ratio(F.col("tp"), F.col("tp") + F.col("fp"), 6), zero).alias("precision"),
        F.coalesce(round_ratio(F.col("tp"), F.col("tp") + F.col("fn"), 6), zero).alias("recall"),
        F.coalesce(round_ratio(2 * F.col("tp"), 2 * F.col("tp") + F.col("fp") + F.col("fn"), 6), zero).alias("f1"),
        _f1_key(F.col("tp"), F.col("fp"), F.col("fn")).alias("_f1_key"),
        "threshold_exact")


def select_threshold(sweep: DataFrame) -> DataFrame:
    """The best threshold: highest F1, then nearest to 0.5 (exact decimal distance), then lowest."""
    dist = F.abs(F.col("threshold_exact") - F.lit(0.5).cast("decimal(3,2)"))
    return (sweep.orderBy(F.desc("_f1_key"), dist.asc(), F.col("threshold_exact").asc()).limit(1)
            .select("threshold", "f1", "tp", "fp", "fn"))


def threshold_report(sweep: DataFrame) -> DataFrame:
    """The sweep without its internal ordering columns, by threshold."""
    return sweep.select("threshold", "tp", "fp", "fn", "tn", "precision", "recall", "f1").orderBy("threshold")


def confusion_cells(scored: DataFrame, label: str, predicted: Column) -> DataFrame:
    y = F.col(label).cast("int")
    return scored.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(y == 1).alias("actual_positive_rows"),
        F.count_if(predicted == 1).alias("predicted_positive_rows"),
        F.count_if((y == 0) & (predicted == 0)).alias("true_negative"),
        F.count_if((y == 0) & (predicted == 1)).alias("false_positive"),
        F.count_if((y == 1) & (predicted == 0)).alias("false_negative"),
        F.count_if((y == 1) & (predicted == 1)).alias("true_positive"))


def roc_auc(scored: DataFrame, label: str = "label", score: str = "score") -> DataFrame:
    """Exact ROC AUC: share of (positive, negative) pairs ranked correctly, ties counting half.

    Scores are grouped first; the count of negatives below each score comes
    from a distributed two-level prefix sum.  NULL when a class is absent.
    """
    by_score = scored.groupBy(F.col(score).cast("double").alias("s")).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) != 1).alias("neg"))
    ranked = prefix_sums(by_score, ["s"], ["neg"])
    wins = (F.col("pos").cast("decimal(38,0)") * (2 * F.col("neg_before") + F.col("neg")).cast("decimal(38,0)"))
    agg = ranked.agg(F.sum(wins).alias("w2"), F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    return agg.select(F.when((F.col("P") > 0) & (F.col("N") > 0),
                             (F.col("w2").cast("double") / 2.0) / (F.col("P").cast("double") * F.col("N").cast("double")))
                      .alias("roc_auc"), "w2", "P", "N")


def roc_auc_binned(scored: DataFrame, label: str = "label", score: str = "score", bins: int = 10000) -> DataFrame:
    """ROC AUC over ``bins`` equal-width score bins on [0, 1]; pairs in one bin count half.

    The histogram has at most ``bins + 1`` rows whatever the data size, so its
    ordered prefix sum runs in one small task.
    """
    b = F.least(F.greatest(F.floor(F.col(score).cast("double") * bins), F.lit(0)), F.lit(bins)).cast("int")
    hist = scored.groupBy(b.alias("b")).agg(F.count_if(F.col(label) == 1).alias("pos"),
                                            F.count_if(F.col(label) != 1).alias("neg"))
    w = Window.orderBy("b").rowsBetween(Window.unboundedPreceding, -1)
    ranked = hist.withColumn("neg_before", F.coalesce(F.sum("neg").over(w), F.lit(0)))
    agg = ranked.agg(F.sum(F.col("pos") * (2 * F.col("neg_before") + F.col("neg"))).alias("w2"),
                     F.sum("pos").alias("P"), F.sum("neg").alias("N"), F.sum(F.col("pos") + F.col("neg")).alias("rows"))
    return agg.select(F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
                      F.when((F.col("P") > 0) & (F.col("N") > 0),
                             (F.col("w2").cast("double") / 2.0) / (F.col("P").cast("double") * F.col("N").cast("double")))
                      .alias("roc_auc_approx"))


def binary_metrics(scored: DataFrame, threshold: float | Column, label: str = "label",
                   score: str = "score") -> DataFrame:
    """One row of binary metrics at ``threshold`` (predict positive when score >= threshold)."""
    t = threshold if isinstance(threshold, Column) else F.lit(float(threshold))
    predicted = F.when(F.col(score).cast("double") >= t, 1).otherwise(0)
    cells = confusion_cells(scored, label, predicted)
    auc = roc_auc(scored, label, score).select(
        round_ratio(F.col("w2"), 2 * F.col("P").cast("decimal(38,0)") * F.col("N").cast("decimal(38,0)"), 6)
        .alias("roc_auc"))
    zero = F.lit(0.0)
    tp, fp, fn, tn = (F.col(c) for c in ["true_positive", "false_positive", "false_negative", "true_negative"])
    rows = F.col("rows")
    majority = F.greatest(F.col("actual_positive_rows"), rows - F.col("actual_positive_rows"))
    return side_by_side(cells, auc).select(
        "rows", "actual_positive_rows", "predicted_positive_rows",
        round_ratio(tp + tn, rows, 6).alias("accuracy"),
        F.coalesce(round_ratio(tp, tp + fp, 6), zero).alias("precision"),
        F.coalesce(round_ratio(tp, tp + fn, 6), zero).alias("recall"),
        F.coalesce(round_ratio(2 * tp, 2 * tp + fp + fn, 6), zero).alias("f1"),
        "roc_auc",
        round_ratio(majority, rows, 6).alias("baseline_accuracy"),
        "true_negative", "false_positive", "false_negative", "true_positive")


def metrics_from_cells(tn: int, fp: int, fn: int, tp: int, spark) -> DataFrame:
    """Binary metrics of given confusion cells (no scores, so no AUC)."""
    cells = spark.createDataFrame([(tn, fp, fn, tp)], "true_negative long, false_positive long, "
                                                      "false_negative long, true_positive long")
    tn_, fp_, fn_, tp_ = (F.col(c) for c in ["true_negative", "false_positive", "false_negative", "true_positive"])
    rows = tn_ + fp_ + fn_ + tp_
    zero = F.lit(0.0)
    return cells.select(
        round_ratio(tp_ + tn_, rows, 6).alias("accuracy"),
        F.coalesce(round_ratio(tp_, tp_ + fp_, 6), zero).alias("precision"),
        F.coalesce(round_ratio(tp_, tp_ + fn_, 6), zero).alias("recall"),
        F.coalesce(round_ratio(2 * tp_, 2 * tp_ + fp_ + fn_, 6), zero).alias("f1"),
        round_ratio(F.greatest(tp_ + fn_, tn_ + fp_), rows, 6).alias("baseline_accuracy"))


def confusion_matrix(pred: DataFrame, actual: str, predicted: str, labels: Sequence[int], matrix: str) -> DataFrame:
    """Dense confusion counts: one row per (actual, predicted) label pair, zeros kept."""
    spark = pred.sparkSession
    pairs = spark.createDataFrame([(a, p) for a in labels for p in labels], "actual int, predicted int")
    counts = pred.groupBy(F.col(actual).cast("int").alias("actual"), F.col(predicted).cast("int").alias("predicted")) \
        .agg(F.count(F.lit(1)).alias("count"))
    return (pairs.join(counts, ["actual", "predicted"], "left")
            .select(F.lit(matrix).alias("matrix"), "actual", "predicted",
                    F.coalesce("count", F.lit(0)).cast("bigint").alias("count")))


def _class_stats(pred: DataFrame, actual: str, predicted: str, labels: Sequence[int]) -> DataFrame:
    cm = confusion_matrix(pred, actual, predicted, labels, "m")
    per_actual = cm.groupBy(F.col("actual").alias("label")).agg(
        F.sum("count").alias("support"),
        F.sum(F.when(F.col("actual") == F.col("predicted"), F.col("count"))).alias("correct"))
    per_pred = cm.groupBy(F.col("predicted").alias("label")).agg(F.sum("count").alias("predicted_n"))
    return per_actual.join(per_pred, "label")


def classification_report(pred: DataFrame, actual: str, predicted: str, labels: Sequence[int]) -> DataFrame:
    """Per-class precision, recall, F1 and support, macro and weighted averages and accuracy (4 decimals)."""
    stats = _class_stats(pred, actual, predicted, labels)
    zero = F.lit(0.0)
    exact = stats.select(
        F.col("label").cast("string").alias("label"), "support", "correct", "predicted_n",
        F.coalesce(F.try_divide(F.col("correct"), F.col("predicted_n")), zero).alias("p"),
        F.coalesce(F.try_divide(F.col("correct"), F.col("support")), zero).alias("r"),
        F.coalesce(F.try_divide(2 * F.col("correct"), F.col("predicted_n") + F.col("support")), zero).alias("f"))
    per_class = exact.select(
        "label",
        F.coalesce(round_ratio(F.col("correct"), F.col("predicted_n"), 4), zero).alias("precision"),
        F.coalesce(round_ratio(F.col("correct"), F.col("support"), 4), zero).alias("recall"),
        F.coalesce(round_ratio(2 * F.col("correct"), F.col("predicted_n") + F.col("support"), 4), zero).alias("f1"),
        F.col("support").cast("bigint").alias("support"))
    totals = exact.agg(
        F.avg("p").alias("mp"), F.avg("r").alias("mr"), F.avg("f").alias("mf"),
        F.sum("support").alias("n"), F.sum("correct").alias("c"),
        F.sum(F.col("p") * F.col("support")).alias("wp"), F.sum(F.col("r") * F.col("support")).alias("wr"),
        F.sum(F.col("f") * F.col("support")).alias("wf"))
    n = F.col("n")
    macro = totals.select(F.lit("macro avg").alias("label"), F.round("mp", 4).alias("precision"),
                          F.round("mr", 4).alias("recall"), F.round("mf", 4).alias("f1"), n.cast("bigint").alias("support"))
    weighted = totals.select(F.lit("weighted avg").alias("label"),
                             F.round(F.try_divide(F.col("wp"), n), 4).alias("precision"),
                             F.round(F.try_divide(F.col("wr"), n), 4).alias("recall"),
                             F.round(F.try_divide(F.col("wf"), n), 4).alias("f1"), n.cast("bigint").alias("support"))
    acc = round_ratio(F.col("c"), n, 4)
    accuracy = totals.select(F.lit("accuracy").alias("label"), acc.alias("precision"), acc.alias("recall"),
                             acc.alias("f1"), n.cast("bigint").alias("support"))
    return per_class.unionByName(macro).unionByName(weighted).unionByName(accuracy)


def accuracy_and_macro_f1(pred: DataFrame, actual: str, predicted: str) -> DataFrame:
    """Accuracy and macro F1 over the labels occurring among actual or predicted values (4 decimals)."""
    a = pred.select(F.col(actual).cast("int").alias("a"), F.col(predicted).cast("int").alias("p"))
    labels = a.select(F.col("a").alias("label")).union(a.select(F.col("p").alias("label"))).distinct()
    per_actual = a.groupBy(F.col("a").alias("label")).agg(F.count(F.lit(1)).alias("support"),
                                                          F.count_if(F.col("a") == F.col("p")).alias("correct"))
    per_pred = a.groupBy(F.col("p").alias("label")).agg(F.count(F.lit(1)).alias("predicted_n"))
    zero = F.lit(0)
    stats = labels.join(per_actual, "label", "left").join(per_pred, "label", "left").select(
        "label", F.coalesce("support", zero).alias("support"), F.coalesce("correct", zero).alias("correct"),
        F.coalesce("predicted_n", zero).alias("predicted_n"))
    f1 = F.coalesce(F.try_divide(2 * F.col("correct"), F.col("predicted_n") + F.col("support")), F.lit(0.0))
    agg = stats.agg(F.avg(f1).alias("mf"), F.sum("correct").alias("c"), F.sum("support").alias("n"))
    return agg.select(round_ratio(F.col("c"), F.col("n"), 4).alias("accuracy"), F.round("mf", 4).alias("macro_f1"))


def prediction_reconciliation(pred: DataFrame) -> DataFrame:
    """One row: prediction rows, confusion cells, their total and the mean probability (6 decimals).

    Probabilities are summed as exact decimals of 8 places, so the mean does
    not depend on partitioning.
    """
    a, p = F.col("actual_low_rating"), F.col("predicted_low_rating")
    units = (F.col("probability_low_rating").cast("decimal(18,8)") * F.lit(10 ** 8)).cast("decimal(38,0)")
    agg = pred.agg(
        F.count(F.lit(1)).alias("prediction_rows"),
        F.count_if((a == 0) & (p == 0)).alias("true_negative"),
        F.count_if((a == 0) & (p == 1)).alias("false_positive"),
        F.count_if((a == 1) & (p == 0)).alias("false_negative"),
        F.count_if((a == 1) & (p == 1)).alias("true_positive"),
        F.count_if(a.isin(0, 1) & p.isin(0, 1)).alias("confusion_total"),
        F.sum(units).alias("_units"), F.count("probability_low_rating").alias("_n"))
    return agg.select(
        "prediction_rows", "true_negative", "false_positive", "false_negative", "true_positive", "confusion_total",
        round_ratio(F.col("_units"), F.col("_n").cast("decimal(38,0)") * F.lit(10 ** 8), 6).alias("average_probability"))
