"""Bulk loads of listed files into day-partitioned tables.

A manifest lists files (``file_uri``) and where to read them (``path``). All listed files are
read in one scan, each row tagged with the file it came from; a file listed several times is
read once. The day of a row comes from its own time (appends) or from the day the file is
listed for (overwrites, after validation).
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.operators import plays
from sluice.sinks import tables
from sluice.sources import csvrecords
from sluice.sources.files import read_avro

# Avro reader schema of a play record; dateTime is a timestamp in microseconds.
PLAY_RECORD_AVRO_SCHEMA = (
    '{"type": "record", "name": "PlayRecord", "fields": ['
    '{"name": "play_id", "type": ["null", "string"], "default": null}, '
    '{"name": "dateTime", "type": ["null", {"type": "long", "logicalType": "timestamp-micros"}], "default": null}, '
    '{"name": "event", "type": ["null", "string"], "default": null}]}'
)

PLAY_TABLE_SCHEMA = T.StructType(
    [
        T.StructField("play_id", T.StringType()),
        T.StructField("dateTime", T.TimestampType()),
        T.StructField("event", T.StringType()),
        T.StructField("file_uri", T.StringType()),
        T.StructField("day", T.DateType()),
    ]
)


def _bare(path: F.Column) -> F.Column:
    """A file location without a ``file:`` scheme, for matching listed paths with the paths
    Spark reports for scanned files."""
    return F.regexp_replace(path, r"^file:(//)?(?=/)", "")


def _scanned() -> F.Column:
    """The location of the file that a row was read from, as it is listed: Spark reports it
    percent-encoded. ``url_decode`` would turn ``+`` into a space, so it is encoded first."""
    return _bare(F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))))


def read_listed_files(
    spark: SparkSession, files: DataFrame, reader_schema: str = PLAY_RECORD_AVRO_SCHEMA
) -> DataFrame:
    """Rows of every listed Avro file, each with the ``file_uri`` it was listed under.

    Only the list of distinct paths reaches the driver (to plan one scan); rows are matched
    back to their listing by an equi-join on the path. A row that matches no listing is an error.
    """
    listed = files.select("file_uri", "path").distinct()
    paths = [r.path for r in listed.select("path").distinct().collect()]
    if not paths:
        return spark.createDataFrame([], T.StructType(PLAY_TABLE_SCHEMA.fields[0:4]))
    rows = read_avro(spark, paths, reader_schema).withColumn("__path", _scanned())
    named = listed.select("file_uri", _bare(F.col("path")).alias("__path"))
    unlisted = F.raise_error(F.concat(F.lit("rows from a file that is not listed: "), "__path")).cast("string")
    return rows.join(named, "__path", "left").withColumn("file_uri", F.coalesce("file_uri", unlisted)).drop("__path")


def append_listed_files(spark: SparkSession, files: DataFrame, table: tables.Table) -> None:
    """Append every row of every listed file once, into the UTC day of its own time."""
    rows = read_listed_files(spark, files.select("file_uri", "path"))
    rows = rows.withColumn("day", F.to_date("dateTime"))
    tables.append(rows, table, create_schema=PLAY_TABLE_SCHEMA, partition_by=["day"])


def overwrite_listed_days(
    spark: SparkSession,
    manifest: DataFrame,
    table: tables.Table,
    quarantine: tables.Table,
    strict: bool = False,
) -> None:
    """Replace each listed day with the valid rows of the files listed for it.

    Rows whose time is null or falls on another day are written to ``quarantine`` and kept
    out. In ``strict`` mode a day with any rejected row is left unchanged and the load fails
    after the other days are written. The table is created partitioned by day when missing.
    """
    listed = manifest.select("target_day", "file_uri", "path").distinct()
    rows = read_listed_files(spark, listed.select("file_uri", "path"))
    checked = listed.select("target_day", "file_uri").join(rows, "file_uri").withColumn(
        "reason", plays.rejection_reason()
    )
    checked = checked.persist()
    try:
        rejected = checked.where(F.col("reason").isNotNull())
        tables.append(
            rejected.select("target_day", "file_uri", *plays.RECORD_FIELDS, "reason"),
            quarantine,
            create_schema=T.StructType(
                [T.StructField("target_day", T.DateType()), T.StructField("file_uri", T.StringType())]
                + list(PLAY_TABLE_SCHEMA.fields[0:3])
                + [T.StructField("reason", T.StringType())]
            ),
        )
        days = sorted({r.target_day for r in listed.select("target_day").distinct().collect()})
        failed_days: list = []
        if strict:
            failed_days = sorted({r.target_day for r in rejected.select("target_day").distinct().collect()})
        good_days = [d for d in days if d not in set(failed_days)]
        good = checked.where(F.col("reason").isNull() & F.col("target_day").isin(good_days))
        load = good.select(*plays.RECORD_FIELDS, "file_uri", F.col("target_day").alias("day"))
        tables.create(spark, table, PLAY_TABLE_SCHEMA, partition_by=["day"])
        if good_days:
            tables.overwrite_days(load, table, good_days)
    finally:
        checked.unpersist()
    if failed_days:
        raise ValueError(f"rejected rows kept these days unchanged: {[d.isoformat() for d in failed_days]}")


def convert_avro_to_parquet(
    spark: SparkSession,
    avro_paths: list[str],
    out: str,
    reader_schema: str = PLAY_RECORD_AVRO_SCHEMA,
    partition_by: list[str] | None = None,
) -> DataFrame:
    """Read Avro through the reader schema, put ``DATE_FOR_PARTITIONING`` first, write
    Parquet with that schema and return what is read back."""
    converted = plays.add_partition_date(read_avro(spark, avro_paths, reader_schema))
    tables.write_parquet(converted, out, partition_by=partition_by)
    back = spark.read.parquet(out)
    return back.select(*converted.columns)


def load_csv_records(
    records: DataFrame, table: tables.Table, quarantine: tables.Table, strict: bool = False
) -> None:
    """Append the good records of CSV files to ``table`` and the bad ones to ``quarantine``; both tables are
    created when missing. ``strict``: a file with a bad record is not loaded at all."""
    records = records.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        good, bad = csvrecords.good_rows(records, strict), csvrecords.bad_records(records)
        tables.append(good, table, create_schema=good.schema)
        tables.append(bad, quarantine, create_schema=bad.schema)
    finally:
        records.unpersist()
