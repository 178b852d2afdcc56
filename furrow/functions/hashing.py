"""Keyed uniform numbers that do not depend on partitioning, order or run.

``u(key, salt)`` takes the MD5 of the text ``'<key>:<salt>'``, reads its first
8 hex digits as an unsigned 32-bit integer and divides by 2^32, giving a
double in [0, 1).  Equal keys give equal numbers on every engine that has MD5,
so placeholders and splits can be recomputed by any later stage.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = 4294967296.0


def unit_hash(key: Column | str, salt: str) -> Column:
    key_col = F.col(key) if isinstance(key, str) else key
    text = F.concat(key_col.cast("string"), F.lit(":" + salt))
    digits = F.substring(F.md5(text), 1, 8)
    return F.conv(digits, 16, 10).cast("bigint") / F.lit(TWO_POW_32)


def is_test_row(key: Column | str, salt: str, train_fraction: float) -> Column:
    """True for the held-out side of a keyed split: ``u(key, salt) >= train_fraction``."""
    return unit_hash(key, salt) >= F.lit(float(train_fraction))
