"""Exact rounding of ratios.

Reports round half away from zero from the exact ratio of two integers.
Rounding a double (or a decimal quotient already cut to a fixed scale) can
land on the wrong side of a half, so the ratio ``scale * num / den`` is
rounded with integer arithmetic: ``(2*|n| + den) div (2*den)``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _int_div(a: Column, b: Column) -> Column:
    return F.call_function("div", a, b)


def round_ratio(num: Column, den: Column, digits: int, scale: int = 1) -> Column:
    """``round(scale * num / den, digits)`` half away from zero; NULL when den is 0 or NULL.

    ``num`` and ``den`` must be integral.  Work is done in decimal(38,0) so that
    large sums cannot overflow.
    """
    p = 10 ** digits
    n = num.cast("decimal(38,0)") * F.lit(scale * p).cast("decimal(38,0)")
    d = den.cast("decimal(38,0)")
    q = _int_div(F.lit(2).cast("decimal(38,0)") * F.abs(n) + d, F.lit(2).cast("decimal(38,0)") * d)
    value = (F.signum(n) * q.cast("double")) / F.lit(float(p))
    return F.when(den.isNull() | (den == 0), F.lit(None).cast("double")).otherwise(value)


def pct(num: Column, den: Column, digits: int) -> Column:
    """Percentage ``100 * num / den`` rounded half up to ``digits`` places."""
    return round_ratio(num, den, digits, scale=100)


def safe_fraction(num: Column, den: Column) -> Column:
    """Unrounded ``num / den`` as a double, 0.0 when the denominator is 0."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))
