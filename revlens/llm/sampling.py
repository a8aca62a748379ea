"""Bounded, repeatable samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlens.llm.tables import only_ids, saved


#: Groups that each class is first ranked in, so that no task ranks a whole class.
GROUPS = 64


def fold(id_column: str, folds: int) -> Column:
    """The fold of a row: CRC-32 of its id as text, modulo ``folds``; null without id."""
    return F.pmod(F.crc32(F.col(id_column).cast("string").cast("binary")), F.lit(folds))


def labelled_sample(labels: DataFrame, texts: DataFrame, most: int) -> DataFrame:
    """Texts of at most ``most`` rows of each class, those whose ids hash lowest.

    ``labels`` has ``id`` and ``label``, ``texts`` has ``id`` and ``text``; rows without id or
    label are left out.  The ranking reads ids and labels only: first in GROUPS parts of each
    class, then over the ``most`` lowest of each part.
    """
    hashed = (labels.where("id is not null and label is not null").select("id", "label").distinct()
              .withColumn("hash", F.xxhash64("id")).withColumn("part", F.pmod("hash", F.lit(GROUPS))))
    lowest = lambda rows, *keys: (rows.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy("hash", "id")))
                                  .where(F.col("rank") <= most).drop("rank"))
    chosen = saved(lowest(lowest(hashed, "label", "part"), "label").select("id", "label"))
    return only_ids(texts, saved(chosen.select("id").distinct()), "id").join(F.broadcast(chosen), "id")
