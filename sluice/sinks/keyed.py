"""A table with one row per key that changes are merged into.

Each key keeps its newest change, a delete as well as an upsert, so an older change that arrives
later does nothing and a repeated merge leaves the keys as they are.

A merge writes only its own changes, into a folder beside the table's base; reading takes the
newest of both. When the changes outweigh a share of the base, they are folded into a new one. So
over time a merge costs in proportion to its changes, and a read little more than the table's size.

Folders are never altered, and one that isn't finished doesn't count: a merge or a fold that fails
halfway changes nothing. Folders that a newer base replaces stay until the storage's own retention
removes them. Merges into one table must follow each other; reads and folds may run beside them.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Changes are folded into the base once they take more than this share of its bytes.
FOLD_SHARE = 0.5


@dataclass(frozen=True)
class KeyedTable:
    """``order``: columns, never null, of which the largest values are a key's newest change.
    ``totals``: columns that are summed over all changes of a key instead."""

    location: str
    keys: tuple[str, ...]
    order: tuple[str, ...]
    totals: tuple[str, ...] = ()


def _folders(spark: SparkSession, location: str) -> list[str]:
    """The names of all finished folders, in the order of their merges."""
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{location}/*/_SUCCESS")
    found = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path) or []
    return sorted(f.getPath().getParent().getName() for f in found)


def _number(folder: str) -> int:
    return int(folder.split("-")[0])


def _parts(spark: SparkSession, location: str) -> list[str]:
    """The folders that make up the table: its newest base and the changes merged since."""
    folders = _folders(spark, location)
    base = max((f for f in folders if "-base-" in f), default=None)
    if base is None:
        return folders
    return [base, *(f for f in folders if "-changes-" in f and _number(f) > _number(base))]


def _bytes(spark: SparkSession, location: str, folders: list[str]) -> int:
    paths = [spark._jvm.org.apache.hadoop.fs.Path(f"{location}/{f}") for f in folders]
    return sum(p.getFileSystem(spark._jsc.hadoopConfiguration()).getContentSummary(p).getLength() for p in paths)


def _newest(rows: DataFrame, table: KeyedTable) -> DataFrame:
    """One row per key, combined before the shuffle."""
    rest = [c for c in rows.columns if c not in (*table.keys, *table.totals)]
    newest = F.max_by(F.struct(*rest), F.struct(*table.order)).alias("newest")
    grouped = rows.groupBy(*table.keys).agg(newest, *(F.sum(c).alias(c) for c in table.totals))
    return grouped.select(*table.keys, "newest.*", *table.totals)


def merge(changes: DataFrame, table: KeyedTable) -> str:
    """Merge ``changes`` into the table; returns the name of the folder that holds them."""
    spark = changes.sparkSession
    folders = _folders(spark, table.location)
    number = 1 + max(map(_number, folders), default=0)
    # The first changes are the whole table.
    name = f"{number:010d}-{'changes' if folders else 'base'}-{uuid.uuid4().hex[:12]}"
    _newest(changes, table).write.parquet(f"{table.location}/{name}")
    base, *since = _parts(spark, table.location)
    if since and _bytes(spark, table.location, since) > FOLD_SHARE * _bytes(spark, table.location, [base]):
        fold(spark, table)
    return name


def fold(spark: SparkSession, table: KeyedTable) -> None:
    """Write a new base that holds all changes merged so far."""
    parts = _parts(spark, table.location)
    if len(parts) > 1:
        rows = _newest(read_merges(spark, table, parts).drop("merge"), table)
        rows.write.parquet(f"{table.location}/{_number(parts[-1]):010d}-base-{uuid.uuid4().hex[:12]}")


def read(spark: SparkSession, table: KeyedTable) -> DataFrame:
    """Each key's newest change, deletes included."""
    parts = _parts(spark, table.location)
    rows = read_merges(spark, table, parts).drop("merge")
    return rows if len(parts) == 1 else _newest(rows, table)


def read_merges(spark: SparkSession, table: KeyedTable, names: list[str]) -> DataFrame:
    """The changes of several merges, one row per merge and key, with the ``merge``'s name."""
    rows = spark.read.parquet(*(f"{table.location}/{n}" for n in names))
    return rows.withColumn("merge", F.element_at(F.split("_metadata.file_path", "/"), -2))
