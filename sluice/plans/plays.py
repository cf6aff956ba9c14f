"""Jobs over play records (``play_records``) and their load manifest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.operators import plays
from sluice.session import fresh_location
from sluice.sinks import tables
from sluice.sources.tables import read_table


def _records(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "play_records")


def play_epoch_conversions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Event instants as epoch micros, floored millis, timestamp and UTC date."""
    return plays.epoch_conversions(_records(spark, base_dir))


PLAY_EPOCH_CONVERSIONS_SQL = """
SELECT play_id, epoch_us("dateTime") AS micros, floor(epoch_us("dateTime") / 1000)::BIGINT AS millis,
       "dateTime" AS ts, "dateTime"::DATE AS date
FROM play_records
"""


def day_partition_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """``plays$yyyyMMdd`` partition of every record, with row counts."""
    return plays.rows_per_partition(_records(spark, base_dir), "plays")


DAY_PARTITION_IDS_SQL = """
SELECT "dateTime"::DATE AS day, 'plays$' || strftime("dateTime"::DATE, '%Y%m%d') AS partition_id,
       count(*) AS rows
FROM play_records GROUP BY 1, 2
"""


def play_event_daily_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily records and distinct plays per normalised event kind."""
    return plays.daily_event_counts(_records(spark, base_dir))


PLAY_EVENT_DAILY_COUNTS_SQL = """
SELECT "dateTime"::DATE AS day, lower(regexp_replace(event, '^\\s+|\\s+$', '', 'g')) AS event_kind,
       count(*) AS records, count(DISTINCT play_id) AS plays
FROM play_records WHERE "dateTime" IS NOT NULL AND event IS NOT NULL GROUP BY 1, 2
"""


def remap_play_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Play records reshaped into the quarterly sales row."""
    return plays.remap(_records(spark, base_dir))


REMAP_PLAY_RECORDS_SQL = """
SELECT play_id AS qtr, 11::BIGINT AS sales,
       CASE WHEN "dateTime" IS NOT NULL THEN
         strftime(make_timestamp(floor(epoch_us("dateTime") / 1000)::BIGINT * 1000), '%Y-%m-%d %H:%M:%S') || '.' ||
         coalesce(nullif(rtrim(lpad((floor(epoch_us("dateTime") / 1000)::BIGINT % 1000 + 1000) % 1000 || '', 3, '0'), '0'), ''), '0')
       END AS year
FROM play_records
"""


def play_records_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows a day-partition load would reject, with the reason, written to a quarantine
    table and read back."""
    rejected = plays.quarantine(read_table(spark, base_dir, "load_manifest"), _records(spark, base_dir))
    table = tables.new_table(spark, "play_quarantine")
    tables.append(rejected, table, create_schema=rejected.schema)
    return tables.read(spark, table)


PLAY_RECORDS_QUARANTINE_SQL = """
SELECT m.target_day, r.file_uri, r.play_id, r."dateTime", r.event,
       CASE WHEN r."dateTime" IS NULL THEN 'null_time' ELSE 'wrong_day' END AS reason
FROM (SELECT DISTINCT target_day, file_uri FROM load_manifest) m
JOIN play_records r ON r.file_uri = m.file_uri
WHERE r."dateTime" IS NULL OR r."dateTime"::DATE <> m.target_day
"""


_PLAYS = "file_uri string, play_id string, dateTime timestamp, event string, day date, load string"


def load_days(manifest: DataFrame, records: DataFrame, location: str, quarantine: tables.Table, load: str) -> None:
    """Load the listed files' rows of each listed day into the plays at ``location``, and put the others into
    quarantine. A load writes partitions of its own name, so running it again replaces them."""
    checked = plays.check_listed_rows(manifest, records)
    good = checked.where("reason IS NULL").withColumnRenamed("target_day", "day").drop("reason")
    tables.write_partitioned(good.withColumn("load", F.lit(load)), location, ["day", "load"], replace=True)
    bad = checked.where("reason IS NOT NULL").select("target_day", "file_uri", *plays.RECORD_FIELDS, F.lit(load).alias("load"), "reason")
    tables.create(records.sparkSession, quarantine, bad.schema, ["load", "reason"])
    for reason in ("null_time", "wrong_day"):
        tables.replace_partition(bad.where(F.col("reason") == reason), quarantine, {"load": load, "reason": reason})


def reload_rejected(manifest: DataFrame, location: str, quarantine: tables.Table, load: str) -> None:
    """Bring the rows that a load rejected for their day into the partitions of their own days.

    The rows are added first, in partitions that a repeated run replaces, and leave the quarantine
    then. So a stop in between neither loses nor repeats any, and a second run finds nothing to do.
    """
    spark = manifest.sparkSession
    rejected = tables.read(spark, quarantine).where((F.col("load") == load) & (F.col("reason") == "wrong_day"))
    rows = plays.misplaced(manifest, rejected).withColumn("load", F.lit(f"{load}-reloaded"))
    tables.write_partitioned(rows, location, ["day", "load"], replace=True)
    tables.replace_partition(spark.createDataFrame([], rejected.schema), quarantine, {"load": load, "reason": "wrong_day"})


def play_quarantine_reload(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load the listed days, then the rows that stood in another day's file; how many of both each day has."""
    manifest, records = read_table(spark, base_dir, "load_manifest"), _records(spark, base_dir)
    location, quarantine = fresh_location(spark, "plays"), tables.new_table(spark, "plays_rejected")
    load_days(manifest, records, location, quarantine, "listed")
    reload_rejected(manifest, location, quarantine, "listed")
    return read_plays(spark, location).groupBy("day").agg(
        F.count_if(F.col("load") == "listed").alias("loaded"), F.count_if(F.col("load") != "listed").alias("reloaded")
    )


def read_plays(spark: SparkSession, location: str) -> DataFrame:
    return spark.read.schema(_PLAYS).parquet(location)


PLAY_QUARANTINE_RELOAD_SQL = """
WITH listed AS (SELECT DISTINCT file_uri, target_day FROM load_manifest),
rows AS (
  SELECT r."dateTime"::DATE AS day, (r.file_uri, r."dateTime"::DATE) IN (SELECT (file_uri, target_day) FROM listed) AS own
  FROM play_records r WHERE r."dateTime" IS NOT NULL AND r.file_uri IN (SELECT file_uri FROM listed))
SELECT day, count(*) FILTER (own) AS loaded, count(*) FILTER (NOT own) AS reloaded FROM rows GROUP BY day
"""


def play_active_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """When each playback was active, with the number of events and errors."""
    return plays.active_spans(_records(spark, base_dir))


PLAY_ACTIVE_SPANS_SQL = """
WITH rows AS (SELECT DISTINCT * FROM play_records WHERE play_id IS NOT NULL AND "dateTime" IS NOT NULL),
pauses AS (
  SELECT *, "dateTime" - lag("dateTime") OVER (PARTITION BY play_id ORDER BY "dateTime") > INTERVAL 30 MINUTE AS starts
  FROM rows),
spans AS (
  SELECT *, count(*) FILTER (starts) OVER (PARTITION BY play_id ORDER BY "dateTime") AS span FROM pauses)
SELECT play_id, min("dateTime") AS span_start, max("dateTime") AS span_end, count(*) AS events,
       count(*) FILTER (regexp_full_match(event, '(?i)\\s*error\\s*')) AS errors,
       (epoch_us(max("dateTime")) - epoch_us(min("dateTime"))) / 1e6 AS duration_s
FROM spans GROUP BY play_id, span
"""
