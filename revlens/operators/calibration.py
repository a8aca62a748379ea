"""Correction of model probabilities.

Balanced class weights make a classifier see more low ratings than there are.  Isotonic regression
on validation rows maps its probabilities to observed shares without changing their order.
"""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Steps of the probability scale that the correction is fitted on; so its input is small at any number of rows.
STEPS = 10_000


def fit_calibration(scored: DataFrame, label: str, probability: str) -> IsotonicRegressionModel:
    """Fit the correction on scored rows, grouped by probability to four decimals."""
    grouped = (scored.groupBy(F.round(F.col(probability) * STEPS).alias("step"))
               .agg(F.avg(F.col(label).cast("double")).alias("share"), F.avg(probability).alias("predicted"), F.count(F.lit(1)).cast("double").alias("rows")))
    return IsotonicRegression(featuresCol="predicted", labelCol="share", weightCol="rows", predictionCol="calibrated").fit(grouped.coalesce(1))


def calibrate(model: IsotonicRegressionModel, scored: DataFrame, probability: str, name: str) -> DataFrame:
    """Add the corrected probability, in [0, 1] with 8 decimals; it never falls as ``probability`` rises."""
    out = model.setFeaturesCol(probability).setPredictionCol("_calibrated").transform(scored)
    return out.withColumn(name, F.round(F.least(F.greatest(F.col("_calibrated"), F.lit(0.0)), F.lit(1.0)), 8)).drop("_calibrated")


def reliability(scored: DataFrame, label: str, probabilities: list[str], bands: int = 10) -> DataFrame:
    """Per probability column and band of it: rows, mean probability and actual share of the label."""
    each = F.explode(F.array(*[F.struct(F.lit(name).alias("probability"), F.col(name).alias("value")) for name in probabilities]))
    band = F.least(F.floor(F.col("p.value") * bands), F.lit(bands - 1)).cast("int")
    return (scored.select(F.col(label).alias("label"), each.alias("p")).groupBy(F.col("p.probability").alias("probability"), band.alias("band"))
            .agg(F.count(F.lit(1)).alias("rows"), F.avg("p.value").alias("predicted_share"), F.avg(F.col("label").cast("double")).alias("actual_share")))
