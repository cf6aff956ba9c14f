"""Wide-column cells kept as a table that writes are merged into.

A write is ``(row_key, family, qualifier, value, cell_ts, seq)``; a cell is
``(row_key, family, qualifier)`` compared byte for byte. Reading the cells keeps, per cell, the
write with the largest ``(cell_ts, seq)``, so writes may be applied in any order and more than
once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.sinks import keyed

CELL_KEY = ["row_key", "family", "qualifier"]
CELL_COLUMNS = ["row_key", "family", "qualifier", "value", "cell_ts", "seq"]


def utf8(c: Column) -> Column:
    return F.encode(c, "UTF-8")


def to_cell_mutations(
    df: DataFrame,
    row_key: Column,
    family: str | Column,
    qualifier: str | Column,
    value: Column,
    cell_ts: Column,
    seq: Column,
    keep: list[str] | None = None,
) -> DataFrame:
    """Rows to cell writes whose key, qualifier and value are bytes.

    ``row_key`` and ``value`` are binary columns (see ``utf8``); a text qualifier is UTF-8
    encoded."""
    fam = F.lit(family) if isinstance(family, str) else family
    qual = utf8(F.lit(qualifier)) if isinstance(qualifier, str) else qualifier
    return df.select(
        row_key.alias("row_key"),
        fam.alias("family"),
        qual.alias("qualifier"),
        value.alias("value"),
        cell_ts.alias("cell_ts"),
        seq.cast("long").alias("seq"),
        *(keep or []),
    )


def current_cells(writes: DataFrame) -> DataFrame:
    """Newest write per cell, by ``(cell_ts, seq)``; combined map-side, so a hot row key is
    reduced before the shuffle."""
    return writes.groupBy(*CELL_KEY).agg(
        F.max_by(F.struct("value", "cell_ts", "seq"), F.struct("cell_ts", "seq")).alias("w")
    ).select(*CELL_KEY, "w.value", "w.cell_ts", "w.seq")


def cell_table(location: str) -> keyed.KeyedTable:
    return keyed.KeyedTable(location, tuple(CELL_KEY), ("cell_ts", "seq"), totals=("writes", "write_bytes"))


def merge_writes(writes: DataFrame, location: str) -> None:
    """Merge a batch of writes into the cell table at ``location``. Beside its newest write each cell
    keeps the number and bytes of all; writes with equal ``seq`` in one batch are one."""
    counted = writes.select(*CELL_COLUMNS).dropDuplicates(["seq"])
    size = F.coalesce(F.octet_length("value"), F.lit(0)).cast("long")
    keyed.merge(counted.select("*", F.lit(1).cast("long").alias("writes"), size.alias("write_bytes")), cell_table(location))


def stored_cells(spark: SparkSession, location: str) -> DataFrame:
    """The current cells of the cell table at ``location``."""
    return keyed.read(spark, cell_table(location)).select(*CELL_COLUMNS)


def compact(spark: SparkSession, location: str) -> DataFrame:
    """Fold all writes merged so far into the table's base, and count per column the current ``cells``,
    their ``live_bytes``, and the outdated writes ``dropped`` since the table began, with their bytes."""
    keyed.fold(spark, cell_table(location))
    live = F.coalesce(F.octet_length("value"), F.lit(0)).cast("long")
    return keyed.read(spark, cell_table(location)).groupBy("family", "qualifier").agg(
        F.count("*").alias("cells"),
        F.sum(live).alias("live_bytes"),
        F.sum(F.col("writes") - 1).alias("dropped"),
        F.sum(F.col("write_bytes") - live).alias("dropped_bytes"),
    )


def cell_rows(cells: DataFrame) -> DataFrame:
    """One row per row key: number of cells, last write and the cells sorted by family then
    qualifier bytes."""
    return cells.groupBy("row_key").agg(
        F.count(F.lit(1)).alias("cells"),
        F.max("cell_ts").alias("last_write"),
        F.array_sort(F.collect_list(F.struct("family", "qualifier", "value"))).alias("columns"),
    )
