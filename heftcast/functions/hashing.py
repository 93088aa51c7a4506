"""Deterministic hashing for dataset splits, row caps and request routing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import concat, conv, lit, md5, substring

_HEX_DIGITS = 15
SAMPLING_HASH_RANGE = 16**_HEX_DIGITS


def md5_draw(text: Column) -> Column:
    """Hash text uniformly into `[0, SAMPLING_HASH_RANGE)`, reproducibly on any engine with MD5."""
    return conv(substring(md5(text), 1, _HEX_DIGITS), 16, 10).cast("long")


def sampling_hash(salt: str, identifier: Column) -> Column:
    """Return a salted hash of a row identifier. Different salts give independent hashes."""
    return md5_draw(concat(lit(f"{salt}:"), identifier.cast("string")))
