"""One input, several sinks, no shared commit.

The input is persisted once and each sink writes its own projection of it. A failure in one
sink does not undo the other; the report says which sink failed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.operators import cells
from sluice.sinks import tables


class SinkFailed(RuntimeError):
    def __init__(self, sink: str, cause: Exception):
        super().__init__(f"sink {sink} failed: {cause}")
        self.sink = sink
        self.cause = cause


def write_both(
    source: DataFrame,
    warehouse_rows: Callable[[DataFrame], DataFrame],
    warehouse: tables.Table,
    cell_rows: Callable[[DataFrame], DataFrame],
    cell_table: tables.Table,
) -> DataFrame:
    """Append to the existing warehouse table (missing fails) and to the cell table (created
    when missing); return ``sink, rows, keys`` read back from each."""
    spark = source.sparkSession
    shared = source.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        try:
            tables.append(warehouse_rows(shared), warehouse)
        except Exception as e:
            raise SinkFailed("warehouse", e) from e
        try:
            writes = cell_rows(shared).select(*cells.CELL_COLUMNS)
            tables.append(writes, cell_table, create_schema=writes.schema)
        except Exception as e:
            raise SinkFailed("cells", e) from e
    finally:
        shared.unpersist()
    wh = tables.read(spark, warehouse).agg(
        F.lit("warehouse").alias("sink"),
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("event_id").alias("keys"),
    )
    current = cells.current_cells(tables.read(spark, cell_table))
    ce = current.agg(
        F.lit("cells").alias("sink"),
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("row_key").alias("keys"),
    )
    return wh.unionByName(ce)
