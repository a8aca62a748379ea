"""Combining one-row summaries without joins.

Reports that put aggregates of several inputs side by side compute each
aggregate as a one-row DataFrame with its own columns, append them (missing
columns become NULL) and fold the result with one global aggregate that
takes, per column, the single non-NULL value.  No join, hence no cross join,
is involved.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def side_by_side(*one_row_frames: DataFrame) -> DataFrame:
    """One row holding the columns of every one-row input (column names must be distinct)."""
    names = [c for df in one_row_frames for c in df.columns]
    if len(names) != len(set(names)):
        raise ValueError("one-row summaries to combine must not share column names")
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), one_row_frames)
    return stacked.agg(*[F.first(c, ignorenulls=True).alias(c) for c in names])
