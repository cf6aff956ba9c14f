"""Parquet tables registered in the session catalog.

A table has a name and a location in the shared folder. Appends conform the input to the
table's schema first: unknown columns are rejected, columns are matched by name, missing
nullable columns become null and a value that cannot be cast fails the write. Day partitions
are replaced with static ``INSERT OVERWRITE ... PARTITION`` statements, which also empty a day
when no rows arrive for it.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.session import fresh_location


@dataclass(frozen=True)
class Table:
    name: str
    location: str


def new_table(spark: SparkSession, name: str) -> Table:
    """A table name and location unused by any earlier run."""
    suffix = uuid.uuid4().hex[:12]
    return Table(f"{name}_{suffix}", fresh_location(spark, name))


def exists(spark: SparkSession, table: Table) -> bool:
    return spark.catalog.tableExists(table.name)


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def _has_files(spark: SparkSession, location: str) -> bool:
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path)


def create(
    spark: SparkSession,
    table: Table,
    schema: T.StructType,
    partition_by: list[str] | None = None,
) -> None:
    """Create the table (Parquet, at its location) when it does not exist. Partitions that are
    at the location already, from before the catalog was lost, belong to it."""
    if exists(spark, table):
        return
    parts = f" PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table.name} ({_ddl(schema)}) USING parquet{parts} "
        f"LOCATION '{table.location}'"
    )
    if partition_by and _has_files(spark, table.location):
        spark.catalog.recoverPartitions(table.name)


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Reorder, cast and fill ``df`` to ``schema``; unknown columns are an error, since
    ``DataFrame.to`` would drop them silently."""
    known = {f.name for f in schema.fields}
    unknown = [c for c in df.columns if c not in known]
    if unknown:
        raise ValueError(f"columns not in the table schema: {unknown}")
    return df.to(schema)


def append(
    df: DataFrame,
    table: Table,
    create_schema: T.StructType | None = None,
    partition_by: list[str] | None = None,
) -> None:
    """Append rows. With ``create_schema`` a missing table is created from it; without, a
    missing table fails the write."""
    spark = df.sparkSession
    if not exists(spark, table):
        if create_schema is None:
            raise ValueError(f"table {table.name} does not exist")
        create(spark, table, create_schema, partition_by)
    target = spark.table(table.name).schema
    conform(df, target).write.insertInto(table.name)


def read(spark: SparkSession, table: Table) -> DataFrame:
    spark.catalog.refreshTable(table.name)
    return spark.table(table.name)


def overwrite_days(
    df: DataFrame,
    table: Table,
    days: list[date],
    day_col: str = "day",
) -> None:
    """Replace each listed day partition with the rows of ``df`` for that day.

    Days that receive rows are replaced together in one dynamic-partition write; listed days
    that receive none are emptied with a static partition overwrite. Unlisted days are
    untouched, and rows for an unlisted day (or a null day) are an error raised before
    anything is written.
    """
    spark = df.sparkSession
    target = spark.table(table.name).schema
    present = [r[0] for r in df.select(day_col).distinct().collect()]
    stray = [d for d in present if d is None or d not in set(days)]
    if stray:
        raise ValueError(f"rows for days outside the listed partitions: {stray[:5]}")
    data_cols = ", ".join(f"`{f.name}`" for f in target.fields if f.name != day_col)
    view = f"__overwrite_{uuid.uuid4().hex[:12]}"
    conform(df, target).createOrReplaceTempView(view)
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode", "static")
    try:
        if present:
            spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
            spark.sql(
                f"INSERT OVERWRITE TABLE {table.name} PARTITION ({day_col}) "
                f"SELECT {data_cols}, `{day_col}` FROM {view}"
            )
            spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)
        for d in sorted(set(days) - set(present)):
            spark.sql(
                f"INSERT OVERWRITE TABLE {table.name} PARTITION ({day_col} = DATE'{d.isoformat()}') "
                f"SELECT {data_cols} FROM {view} WHERE false"
            )
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)
        spark.catalog.dropTempView(view)


def replace_partition(df: DataFrame, table: Table, values: dict[str, str]) -> None:
    """Replace one partition, named by the text ``values`` of all partition columns, with the rows of ``df``;
    without rows it is emptied."""
    spark = df.sparkSession
    columns = ", ".join(f"`{f.name}`" for f in spark.table(table.name).schema.fields if f.name not in values)
    named = ", ".join(f"`{name}` = '{value}'" for name, value in values.items())
    spark.sql(f"INSERT OVERWRITE TABLE {table.name} PARTITION ({named}) SELECT {columns} FROM {{rows}}", rows=df)


def write_text(df: DataFrame, location: str, column: str, line_sep: str = "\n") -> None:
    """One line per row, in sharded text files, each line ended by ``line_sep``."""
    df.select(F.col(column).alias("value")).write.mode("errorifexists").option("lineSep", line_sep).text(location)


def write_parquet(df: DataFrame, location: str, schema: T.StructType | None = None, partition_by: list[str] | None = None) -> None:
    out = df.to(schema) if schema is not None else df
    writer = out.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(location)


def write_partitioned(df: DataFrame, location: str, partition_by: list[str], replace: bool = False) -> None:
    """Write Parquet files under ``location`` partitioned by ``partition_by`` without catalog
    partition bookkeeping, for tables with very many partitions. ``replace`` rewrites exactly
    the partitions present in ``df`` (a replayed write replaces its own partitions); otherwise
    rows are appended. Rows are gathered by the partition columns first, so small
    partitions get one file and large ones are split over tasks: meant for tables such as one
    complete snapshot per tick."""
    writer = df.hint("rebalance", *partition_by).write.partitionBy(*partition_by)
    if replace:
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    else:
        writer = writer.mode("append")
    writer.parquet(location)
