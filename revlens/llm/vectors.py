"""Helpers for tables of embeddings: rows that take part in a comparison, and Arrow lists as matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def comparable(vectors: DataFrame, id_column: str, vector_column: str, *others: Column) -> DataFrame:
    """Columns ``id``, ``vector`` and ``others`` of rows with an id and a finite vector that is not zero."""
    single = vectors.schema[vector_column].dataType.simpleString() == "array<float>"
    vector = F.col(vector_column) if single else F.col(vector_column).cast("array<double>")
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return (vectors.select(F.col(id_column).cast("long").alias("id"), vector.alias("vector"), *others)
            .where(F.col("id").isNotNull() & finite & F.exists("vector", lambda x: x != 0)))


def lengths(rows: DataFrame) -> list[int]:
    """The lengths that the column ``vector`` has; only vectors of one length can be compared."""
    return sorted(r["length"] for r in rows.select(F.size("vector").alias("length")).distinct().collect())


def matrix(lists: pa.Array) -> np.ndarray:
    """Lists of one length as the rows of a matrix of doubles."""
    values = lists.flatten().to_numpy(zero_copy_only=False)
    return values.astype(np.float64).reshape(len(lists), -1)


def normalised(rows: np.ndarray) -> np.ndarray:
    """Rows at length 1; scaled first, so that huge and tiny components neither overflow nor vanish."""
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))
