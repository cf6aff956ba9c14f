"""Play records (``play_id, dateTime, event``) as loaded from Avro files."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sluice.functions.time import (
    epoch_micros,
    epoch_millis_floor,
    millis_text,
    partition_id,
    utc_date,
)

RECORD_FIELDS = ["play_id", "dateTime", "event"]
PARTITION_DATE = "DATE_FOR_PARTITIONING"


def add_partition_date(records: DataFrame, ts: str = "dateTime", name: str = PARTITION_DATE) -> DataFrame:
    """Put the UTC date of ``ts`` first, followed by every existing column; null in, null out."""
    return records.select(utc_date(ts).alias(name), "*")


def epoch_conversions(records: DataFrame) -> DataFrame:
    """The event instant as epoch microseconds, floored milliseconds, timestamp and date."""
    micros = epoch_micros("dateTime")
    ts = F.timestamp_micros(micros)
    return records.select(
        "play_id",
        micros.alias("micros"),
        epoch_millis_floor(micros).alias("millis"),
        ts.alias("ts"),
        utc_date(ts).alias("date"),
    )


def remap(records: DataFrame, sales: int = 11) -> DataFrame:
    """The quarterly sales row: ``qtr = play_id``, a fixed ``sales`` and ``year`` as text."""
    return records.select(
        F.col("play_id").alias("qtr"),
        F.lit(sales).cast("long").alias("sales"),
        millis_text("dateTime").alias("year"),
    )


def rows_per_partition(records: DataFrame, table: str = "plays") -> DataFrame:
    day = utc_date("dateTime")
    return records.groupBy(day.alias("day"), partition_id(table, day).alias("partition_id")).agg(
        F.count(F.lit(1)).alias("rows")
    )


def event_kind(event: str = "event") -> F.Column:
    """Event name with surrounding white space removed and lower-cased."""
    return F.lower(F.regexp_replace(F.col(event), r"^\s+|\s+$", ""))


def daily_event_counts(records: DataFrame) -> DataFrame:
    valid = records.where(F.col("dateTime").isNotNull() & F.col("event").isNotNull())
    return valid.groupBy(utc_date("dateTime").alias("day"), event_kind().alias("event_kind")).agg(
        F.count(F.lit(1)).alias("records"), F.count_distinct("play_id").alias("plays")
    )


def rejection_reason(target_day: str = "target_day", ts: str = "dateTime") -> F.Column:
    """Why a row may not load into ``target_day``: ``null_time``, ``wrong_day`` or null."""
    return F.when(F.col(ts).isNull(), F.lit("null_time")).when(
        utc_date(ts) != F.col(target_day), F.lit("wrong_day")
    )


def listed_files(manifest: DataFrame) -> DataFrame:
    """Distinct ``(target_day, file_uri)`` of a load manifest."""
    return manifest.select("target_day", "file_uri").distinct()


def check_listed_rows(manifest: DataFrame, records: DataFrame) -> DataFrame:
    """Rows of listed files checked against their listed day; adds ``reason``.

    The manifest is one row per listed file, so the join is planned as a broadcast when its
    measured size allows and as a shuffle join otherwise.
    """
    joined = listed_files(manifest).join(records, "file_uri")
    return joined.select(
        "target_day", "file_uri", *RECORD_FIELDS, rejection_reason().alias("reason")
    )


def quarantine(manifest: DataFrame, records: DataFrame) -> DataFrame:
    return check_listed_rows(manifest, records).where(F.col("reason").isNotNull())


def misplaced(manifest: DataFrame, rejected: DataFrame) -> DataFrame:
    """The rejected rows that no listed day of their file takes, each once, with their own ``day``.

    A row is rejected for every listed day but its own. So one of the days, the first, has all rows that
    fit none, as often as the file holds them.
    """
    listed = listed_files(manifest)
    first = listed.groupBy("file_uri").agg(F.min("target_day").alias("target_day"))
    own_day = listed.withColumnRenamed("target_day", "day")
    return (
        rejected.where("dateTime IS NOT NULL")
        .join(first, ["file_uri", "target_day"])
        .withColumn("day", utc_date("dateTime"))
        .join(own_day, ["file_uri", "day"], "left_anti")
        .select("file_uri", *RECORD_FIELDS, "day")
    )


def active_spans(records: DataFrame, max_gap: timedelta = timedelta(minutes=30)) -> DataFrame:
    """Each play's events in spans without a break longer than ``max_gap``; repeated rows count once.

    Events are first reduced to time slots as long as the gap: a slot's events are always in one
    span. So only a play's slots are put in order, however many events it has.
    """
    gap = max_gap // timedelta(microseconds=1)
    at = F.unix_micros("dateTime")
    slots = (
        records.where("play_id IS NOT NULL AND dateTime IS NOT NULL")
        .distinct()
        .groupBy("play_id", (at - F.pmod(at, F.lit(gap))).alias("slot"))
        .agg(
            F.min("dateTime").alias("first"),
            F.max("dateTime").alias("last"),
            F.count("*").alias("events"),
            F.count_if(F.col("event").rlike(r"(?i)^\s*error\s*\z")).alias("errors"),
        )
    )
    order = Window.partitionBy("play_id").orderBy("slot")
    pause = F.unix_micros("first") - F.unix_micros(F.lag("last").over(order))
    starts = slots.withColumn("starts", F.when(pause > gap, 1).otherwise(0))
    return (
        starts.withColumn("span", F.sum("starts").over(order))
        .groupBy("play_id", "span")
        .agg(
            F.min("first").alias("span_start"),
            F.max("last").alias("span_end"),
            F.sum("events").alias("events"),
            F.sum("errors").alias("errors"),
        )
        .drop("span")
        .withColumn("duration_s", (F.unix_micros("span_end") - F.unix_micros("span_start")) / 1e6)
    )
