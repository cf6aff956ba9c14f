"""Jobs over wide-column writes (``cell_puts``) and the message fan-out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.operators import cells
from sluice.plans.messages import message_cells, stamped_rows
from sluice.session import fresh_location
from sluice.sinks import fanout, tables
from sluice.sources.tables import read_table


def _puts(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "cell_puts")


def wide_column_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """All writes merged into the cell table, read back as the current cells."""
    location = fresh_location(spark, "cells")
    cells.merge_writes(_puts(spark, base_dir), location)
    return cells.stored_cells(spark, location)


WIDE_COLUMN_UPSERT_SQL = """
SELECT row_key, family, qualifier, arg_max(value, (cell_ts, seq)) AS value,
       max(cell_ts) AS cell_ts, arg_max(seq, (cell_ts, seq)) AS seq
FROM cell_puts GROUP BY row_key, family, qualifier
"""


def cell_table_compaction(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge the writes into the cell table week by week, fold them into its base, and report per column
    how many cells it holds and how many outdated writes were dropped."""
    puts, location = _puts(spark, base_dir), fresh_location(spark, "cells")
    week = F.date_trunc("week", "cell_ts")
    for (start,) in sorted(puts.select(week).distinct().collect()) or [(None,)]:
        cells.merge_writes(puts.where(week.eqNullSafe(F.lit(start))), location)
    return cells.compact(spark, location)


CELL_TABLE_COMPACTION_SQL = """
WITH ranked AS (
  SELECT family, qualifier, octet_length(value) AS n,
         row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY cell_ts DESC, seq DESC) = 1 AS live
  FROM (SELECT DISTINCT ON (seq) * FROM cell_puts))
SELECT family, qualifier, count(*) FILTER (live) AS cells, coalesce(sum(n) FILTER (live), 0) AS live_bytes,
       count(*) FILTER (NOT live) AS dropped, coalesce(sum(n) FILTER (NOT live), 0) AS dropped_bytes
FROM ranked GROUP BY family, qualifier
"""


def cell_rows_pivot(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per row key with its current cells."""
    return cells.cell_rows(cells.current_cells(_puts(spark, base_dir)))


CELL_ROWS_PIVOT_SQL = """
SELECT row_key, count(*) AS cells, max(cell_ts) AS last_write,
       list({'family': family, 'qualifier': qualifier, 'value': value} ORDER BY family, qualifier, value) AS columns
FROM (SELECT row_key, family, qualifier, arg_max(value, (cell_ts, seq)) AS value, max(cell_ts) AS cell_ts
      FROM cell_puts GROUP BY row_key, family, qualifier)
GROUP BY row_key
"""


def fan_out_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """One read of the messages written to the warehouse table and to the cell table."""
    m = read_table(spark, base_dir, "pub_messages")
    warehouse = tables.new_table(spark, "warehouse_events")
    tables.create(spark, warehouse, stamped_rows(m).schema)
    cell_table = tables.new_table(spark, "message_cells")
    report = fanout.write_both(
        m,
        warehouse_rows=stamped_rows,
        warehouse=warehouse,
        cell_rows=lambda df: message_cells(df.where(F.col("payload").isNotNull())),
        cell_table=cell_table,
    )
    return report


FAN_OUT_MESSAGES_SQL = """
SELECT 'warehouse' AS sink, count(*) AS rows,
       count(DISTINCT ('0x' || substr(md5('42:' || msg_id::VARCHAR), 1, 8))::BIGINT % 1000) AS keys
FROM pub_messages
UNION ALL
SELECT 'cells', count(DISTINCT payload), count(DISTINCT payload) FROM pub_messages WHERE payload IS NOT NULL
"""
