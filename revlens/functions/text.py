"""Text cleaning expressions.

Whitespace handling comes in two flavours.  The default treats only the six
ASCII whitespace characters as white space; the Unicode flavour also folds
every character with the Unicode White_Space property plus the four
information separators U+001C to U+001F, which is what Python's ``str.split``
treats as white space.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Space, tab, line feed, carriage return, form feed and vertical tab.
ASCII_WHITESPACE = r"[ \t\n\r\f\x{0B}]"

# Unicode White_Space (U+0009-U+000D, U+0020, U+0085, U+00A0, U+1680,
# U+2000-U+200A, U+2028, U+2029, U+202F, U+205F, U+3000) plus U+001C-U+001F.
UNICODE_WHITESPACE = (r"[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
                      r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]")


def whitespace_class(unicode: bool = False) -> str:
    return UNICODE_WHITESPACE if unicode else ASCII_WHITESPACE


def collapse_whitespace(col: Column, unicode: bool = False) -> Column:
    """NULL becomes '', every white-space run one space, both ends trimmed.

    After the runs collapse, an end can hold at most one plain space, so a
    plain space trim finishes the job for either flavour.
    """
    collapsed = F.regexp_replace(F.coalesce(col, F.lit("")), whitespace_class(unicode) + "+", " ")
    return F.trim(collapsed)


def strip_whitespace(col: Column, unicode: bool = True) -> Column:
    """Remove white space at both ends, keeping inner white space."""
    ws = whitespace_class(unicode)
    return F.regexp_replace(col, f"^{ws}+|{ws}+$", "")


def is_blank(col: Column, unicode: bool = True) -> Column:
    """True for NULL or text made only of white space."""
    return col.isNull() | (F.length(strip_whitespace(col, unicode)) == 0)


def compose_review_text(title: Column, text: Column) -> Column:
    """``title + '. ' + text`` with every leading and trailing '.' and ' ' removed."""
    return F.btrim(F.concat(title, F.lit(". "), text), F.lit(". "))


@F.pandas_udf(StringType())
def nfkc(values: pd.Series) -> pd.Series:
    """Unicode NFKC normal form (Spark has no built-in normaliser)."""
    return values.map(lambda v: unicodedata.normalize("NFKC", v) if isinstance(v, str) else v)


# Marked so, Spark normalises a text once; otherwise it repeats the call for a filter on the result.
nfkc = nfkc.asNondeterministic()


_COMBINING: dict[int, None] | None = None


def _combining_marks() -> dict[int, None]:
    """Translation table deleting every character with a non-zero combining class (built once per worker)."""
    global _COMBINING
    if _COMBINING is None:
        _COMBINING = {cp: None for cp in range(0x300, 0x110000) if unicodedata.combining(chr(cp))}
    return _COMBINING


def _fold(value: str) -> str:
    """Lower-case, NFKD-decompose and drop every combining character.

    ASCII text has nothing to decompose, so it is only lower-cased.
    """
    lowered = value.lower()
    if lowered.isascii():
        return lowered
    return unicodedata.normalize("NFKD", lowered).translate(_combining_marks())
