"""Appends into day-partitioned tables, by a named day, by window or by load date."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.functions.time import MICROS_PER_SECOND, floor_to_micros, partition_id
from sluice.sinks import tables


def window_day(ts: str, window_seconds: int) -> F.Column:
    """UTC day of the last instant of the epoch-aligned window holding ``ts``."""
    step = window_seconds * MICROS_PER_SECOND
    last = floor_to_micros(F.unix_micros(F.col(ts)), step) + F.lit(step - 1)
    return F.to_date(F.timestamp_micros(last))


def append_named_partition(df: DataFrame, table: tables.Table, day: str) -> None:
    """Append every row into one named day."""
    rows = df.withColumn("day", F.lit(day).cast("date"))
    tables.append(rows, table, create_schema=rows.schema, partition_by=["day"])


def append_window_partition(
    df: DataFrame, table: tables.Table, ts: str, window_seconds: int, table_label: str
) -> None:
    """Route every row to the UTC day of its window's last instant, with its
    ``<table>$yyyyMMdd`` partition id. Rows are rebalanced by day before writing: each day is
    written by few tasks, and adaptive execution splits a day holding a large share of the
    rows over several tasks instead of one."""
    day = window_day(ts, window_seconds)
    rows = df.withColumn("partition_id", partition_id(table_label, day)).withColumn("day", day)
    tables.append(rows.hint("rebalance", "day"), table, create_schema=rows.schema, partition_by=["day"])


def append_ingestion_partition(
    df: DataFrame, table: tables.Table, run_ts: str | datetime | None = None
) -> None:
    """Append every row to the partition of the load date, read once from the clock (or
    given), whatever the rows' own times."""
    if run_ts is None:
        run_ts = datetime.now(timezone.utc)
    stamp = run_ts if isinstance(run_ts, datetime) else datetime.fromisoformat(run_ts.replace("Z", "+00:00"))
    day = stamp.astimezone(timezone.utc).date().isoformat()
    append_named_partition(df, table, day)
