"""Input tables stored as one Parquet dataset per name under a base folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sluice.session import use_utc


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``base_dir``; pins the session to UTC, which every job needs."""
    use_utc(spark)
    return spark.read.parquet(table_path(base_dir, name))
