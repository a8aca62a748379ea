"""Parsing of raw text fields into typed values; bad values become NULL.

ANSI mode makes ``cast`` throw on bad input, so every conversion is guarded by
a pattern and uses ``try_cast``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optionally signed decimal number with an optional fraction and exponent.
DECIMAL_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# An optionally signed integer.
INTEGER_NUMBER = r"^[+-]?[0-9]+\z"

# Epoch milliseconds of 0001-01-01T00:00:00Z and 9999-12-31T23:59:59.999Z.
MIN_EPOCH_MS = -62135596800000
MAX_EPOCH_MS = 253402300799999

# Text accepted for a true and a false verified-purchase flag (case-insensitive).
TRUE_WORDS = ["true", "t", "yes", "y", "1"]
FALSE_WORDS = ["false", "f", "no", "n", "0"]

# Price texts (trimmed, lower-cased) that mean "no price".
MISSING_PRICE_WORDS = ["", "none", "null", "nan"]


def parse_decimal(text: Column) -> Column:
    """A plain decimal number as a double, else NULL (rejects 'inf', '1d', '0x1p3')."""
    return F.when(text.rlike(DECIMAL_NUMBER), text.try_cast("double"))


def parse_rating(raw: Column) -> Column:
    """Rating as a tinyint when the trimmed text is a number exactly 1..5, else NULL."""
    value = parse_decimal(F.trim(raw))
    return F.when(value.isin(1.0, 2.0, 3.0, 4.0, 5.0), value.cast("tinyint"))


def parse_epoch_ms(raw: Column) -> Column:
    """Epoch milliseconds from signed integer text within years 1..9999, else NULL."""
    t = F.trim(raw)
    ms = F.when(t.rlike(INTEGER_NUMBER), t.try_cast("bigint"))
    return F.when(ms.between(MIN_EPOCH_MS, MAX_EPOCH_MS), ms)


def parse_helpful_vote(raw: Column) -> Column:
    """Helpful votes from integer text, 0 for anything else."""
    t = F.trim(raw)
    return F.coalesce(F.when(t.rlike(INTEGER_NUMBER), t.try_cast("bigint")), F.lit(0).cast("bigint"))


def parse_flag(raw: Column) -> Column:
    """Boolean from true/t/yes/y/1 and false/f/no/n/0 (any case), else NULL."""
    t = F.lower(F.trim(raw))
    return (F.when(t.isin(*TRUE_WORDS), F.lit(True))
            .when(t.isin(*FALSE_WORDS), F.lit(False))
            .otherwise(F.lit(None).cast("boolean")))


def price_status(raw: Column) -> Column:
    """'missing', 'valid' (finite decimal number >= 0) or 'invalid'."""
    t = F.trim(raw)
    value = parse_decimal(t)
    finite = value.isNotNull() & ~F.isnan(value) & (F.abs(value) != F.lit(float("inf")))
    return (F.when(raw.isNull() | F.lower(t).isin(*MISSING_PRICE_WORDS), F.lit("missing"))
            .when(finite & (value >= 0), F.lit("valid"))
            .otherwise(F.lit("invalid")))


def parse_price(raw: Column) -> Column:
    """The price as a double when its status is 'valid', else NULL."""
    t = F.trim(raw)
    return F.when(price_status(raw) == "valid", t.try_cast("double"))
