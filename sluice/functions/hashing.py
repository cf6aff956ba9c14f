"""Reproducible pseudo-random ids derived from a seed and a row key."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def hashed_id(seed: int, key: Column, n: int = 1000) -> Column:
    """Integer value of the first 8 hex digits of md5('<seed>:<key>'), modulo ``n``.

    Depends only on the seed and the key, never on partitioning, order or retries
    (seed 42 and key 7 give 407).
    """
    text = F.concat(F.lit(f"{seed}:"), key.cast("string"))
    head = F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long")
    return F.pmod(head, F.lit(n)).cast("long")


def hashed_fraction(seed: int, key: Column, scale: float = 1.0) -> Column:
    """A reproducible pseudo-random double in ``[0, scale)`` from a seed and a row key: the
    first 8 hex digits of md5('<seed>:<key>') divided by 16**8."""
    text = F.concat(F.lit(f"{seed}:"), key.cast("string"))
    head = F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("double")
    return head / F.lit(float(16**8)) * F.lit(scale)
