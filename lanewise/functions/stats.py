"""Seeded hash draws and safe ratios."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def hash_unit(*parts: Column, salt: str) -> Column:
    """A uniform draw in [0, 1) from the row key: first 8 hex digits of md5 / 16^8.

    Depends only on the key, never on partitioning or task order, so balancing,
    shuffling and splitting give the same rows on any cluster layout.
    """
    pieces: list[Column] = []
    for i, p in enumerate(parts):
        if i:
            pieces.append(F.lit("|"))
        pieces.append(p.cast("string"))
    pieces.append(F.lit("|" + salt))
    digest = F.md5(F.concat(*pieces))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / F.lit(float(16**8))


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den, NULL when den is NULL or 0 (no ANSI divide-by-zero)."""
    return F.try_divide(num, den)
