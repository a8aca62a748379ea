"""Identity and split hashes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

REVIEW_ID_HEX_DIGITS = 24


def review_id(user_id: Column, parent_asin: Column, epoch_ms: Column, review_text: Column) -> Column:
    """First 24 lowercase hex digits of SHA-256 over ``user|product|ms|text`` (UTF-8).

    ``concat_ws`` skips NULL parts, so callers only hash rows that passed
    validation, where all four parts are present.
    """
    key = F.concat_ws("|", user_id, parent_asin, epoch_ms.cast("string"), review_text)
    return F.substring(F.sha2(key, 256), 1, REVIEW_ID_HEX_DIGITS)


def user_split_bucket(user_id: Column, buckets: int = 10) -> Column:
    """CRC-32 (IEEE, as in zip files) of the UTF-8 id, unsigned, modulo ``buckets``."""
    return (F.crc32(user_id) % buckets).cast("bigint")
