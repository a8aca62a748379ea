"""Strict parsing of JSON review lines.

Spark's JSON readers rewrite number literals (``5.00`` becomes ``5.0``),
accept trailing text after an object and cannot tell a JSON string from a
number, so each line is parsed once by a small Arrow-batched Python helper
that returns everything the review jobs need: whether the line is a JSON
object, the nine review fields as text (numbers as written), the trimmed
product key when it is a JSON string, and a digest of the record's canonical
form.  The canonical form sorts keys at every depth, decodes strings, tells
integers from decimals and compares numbers of one kind by value.
"""

from __future__ import annotations

import hashlib
import json

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revlens.schemas import REVIEW_TEXT_FIELDS

PARSED_LINE = T.StructType(
    [T.StructField("is_object", T.BooleanType(), False)]
    + [T.StructField(c, T.StringType()) for c in REVIEW_TEXT_FIELDS]
    + [T.StructField("product_key", T.StringType()), T.StructField("canonical_digest", T.StringType())])


class _Int(str):
    """An integer literal as written."""


class _Dec(str):
    """A decimal (fraction or exponent) literal as written."""


def _reject_constant(name: str):
    raise ValueError(f"not JSON: {name}")


def _loads(line: str):
    return json.loads(line, parse_int=_Int, parse_float=_Dec, parse_constant=_reject_constant)


def _safe_text(s: str) -> str:
    try:
        s.encode("utf-8")
        return s
    except UnicodeEncodeError:
        return s.encode("utf-16", "surrogatepass").decode("utf-16", "replace")


def _exact_decimal(literal: str) -> str:
    """A decimal literal as its digits without outer zeros and a power of ten, so that equal values give equal text."""
    mantissa, _, exponent = literal.lower().partition("e")
    sign, mantissa = ("-", mantissa[1:]) if mantissa[0] == "-" else ("", mantissa)
    whole, _, fraction = mantissa.partition(".")
    digits = (whole + fraction).rstrip("0")
    shift = len(whole) - len(digits)
    digits = digits.lstrip("0")
    if not digits:
        return "d0"
    # Python reads no integers of over 4,300 digits; such an exponent stands as written.
    power = str(int(exponent or 0) + shift) if len(exponent) < 4000 else f"{exponent}{shift:+d}"
    return f"d{sign}{digits}e{power}"


def _written(value, scalar, sort: bool) -> str:
    """Compact JSON text of a value, ``scalar`` writing what is neither list nor object; nesting may have any depth."""
    out, open_ = [], [(False, value)]
    while open_:
        ready, item = open_.pop()
        if ready:
            out.append(item)
        elif isinstance(item, list):
            parts = [part for v in item for part in ((True, ","), (False, v))][1:]
            open_ += [(True, "]"), *reversed(parts), (True, "[")]
        elif isinstance(item, dict):
            pairs = sorted(item.items()) if sort else item.items()
            parts = [part for k, v in pairs for part in ((True, ","), (True, json.dumps(_safe_text(k), ensure_ascii=False) + ":"), (False, v))][1:]
            open_ += [(True, "}"), *reversed(parts), (True, "{")]
        else:
            out.append(scalar(item))
    return "".join(out)


def _canonical_scalar(value) -> str:
    if isinstance(value, _Int):
        return "i0" if value == "-0" else "i" + str.__str__(value)
    if isinstance(value, _Dec):
        return _exact_decimal(str.__str__(value))
    return json.dumps(_safe_text(value) if isinstance(value, str) else value, ensure_ascii=False)


def _literal_scalar(value) -> str:
    if isinstance(value, (_Int, _Dec)):
        return str.__str__(value)
    return json.dumps(_safe_text(value) if isinstance(value, str) else value, ensure_ascii=False)


def _field_text(value):
    if value is None:
        return None
    if value is True:
        return "true"
    if value is False:
        return "false"
    if isinstance(value, (_Int, _Dec)):
        return str.__str__(value)
    if isinstance(value, str):
        return _safe_text(value)
    return _written(value, _literal_scalar, sort=False)


_EMPTY = {"is_object": False, **{c: None for c in REVIEW_TEXT_FIELDS}, "product_key": None, "canonical_digest": None}


def parse_line(line: str | None) -> dict:
    """Parse one line; non-objects (blank, truncated, arrays, scalars) give ``is_object`` False."""
    if line is None:
        return dict(_EMPTY)
    try:
        record = _loads(line)
    except (ValueError, RecursionError):
        return dict(_EMPTY)
    if not isinstance(record, dict):
        return dict(_EMPTY)
    out = {"is_object": True}
    for c in REVIEW_TEXT_FIELDS:
        out[c] = _field_text(record.get(c))
    key = record.get("parent_asin")
    if isinstance(key, str) and not isinstance(key, (_Int, _Dec)):
        stripped = _safe_text(key).strip()
        out["product_key"] = stripped or None
    else:
        out["product_key"] = None
    canonical = _written(record, _canonical_scalar, sort=True)
    out["canonical_digest"] = hashlib.sha256(canonical.encode("utf-8", "surrogatepass")).hexdigest()
    return out


@F.pandas_udf(PARSED_LINE)
def parse_review_line(lines: pd.Series) -> pd.DataFrame:
    """Arrow-batched :func:`parse_line` over a column of lines."""
    return pd.DataFrame([parse_line(v) for v in lines], columns=PARSED_LINE.fieldNames())


# Marked so, Spark parses a line once; otherwise it repeats the call for a filter on the result.
parse_review_line = parse_review_line.asNondeterministic()
