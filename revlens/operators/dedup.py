"""Keep one row per key, chosen by a total order.

Each column is taken by its own ``min_by``, a plain aggregate.  So Spark
combines rows map-side before the shuffle, a key that holds a large share of
the rows never lands in one task as a whole group, and columns that a query
doesn't use drop out before they are shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[str],
               columns: Sequence[str] | None = None) -> DataFrame:
    """One row per ``keys``: the row with the smallest ``order`` (which must be unique per key).

    Returns ``keys`` followed by ``columns`` (default: every other column),
    ``order`` columns included only when listed in ``columns``.
    """
    keys = list(keys)
    columns = [c for c in (columns or df.columns) if c not in keys]
    if not columns:
        return df.select(*keys).distinct()
    order_key = F.struct(*order) if len(order) > 1 else F.col(order[0])
    return df.groupBy(*keys).agg(*[F.min_by(c, order_key).alias(c) for c in columns])
