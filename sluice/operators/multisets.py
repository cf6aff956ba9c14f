"""Differences between tables in which rows may repeat."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Copies of one row that are put out at once.
_COPIES = 10_000


def _signed(rows: DataFrame, keys: list[str], sign: int) -> DataFrame:
    return rows.groupBy(*keys).agg((F.count(F.lit(1)) * sign).alias("copies"))


def differences(before: DataFrame, after: DataFrame, keys: list[str]) -> DataFrame:
    """The rows to add to ``before``, and those to remove from it, that make it equal to ``after``: ``keys``,
    ``action`` (add or remove) and ``copies``. Nulls equal each other. Each side is counted before the shuffle."""
    both = _signed(before, keys, -1).unionByName(_signed(after, keys, 1))
    left = both.groupBy(*keys).agg(F.sum("copies").alias("copies")).where("copies <> 0")
    return left.select(*keys, F.when(F.col("copies") > 0, "add").otherwise("remove").alias("action"), F.abs("copies").alias("copies"))


def applied(before: DataFrame, changes: DataFrame, keys: list[str]) -> DataFrame:
    """``before`` (of the columns ``keys``) with ``changes`` made to it."""
    signed = changes.select(*keys, F.when(F.col("action") == "add", F.col("copies")).otherwise(-F.col("copies")).alias("copies"))
    left = _signed(before, keys, 1).unionByName(signed).groupBy(*keys).agg(F.sum("copies").alias("copies")).where("copies > 0")
    # A row with very many copies is put out in parts, never as one long array.
    parts = left.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.expr(f"(copies - 1) div {_COPIES}"))))
    size = F.least(F.lit(_COPIES), F.col("copies") - F.col("part") * _COPIES).cast("int")
    return parts.withColumn("copy", F.explode(F.array_repeat(F.lit(1), size))).select(*keys)
