"""Jobs over rows enriched over HTTP (``http_calls``) against a recorded service
(``service_replies``)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.functions.hashing import hashed_id
from sluice.operators import http, ids
from sluice.session import fresh_location
from sluice.sinks import tables
from sluice.sources.tables import read_table

ENRICHED_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("call_id", T.LongType()),
        T.StructField("event_id", T.LongType()),
        T.StructField("url", T.StringType()),
        T.StructField("message", T.StringType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("error", T.StringType()),
    ]
)


def _calls(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "http_calls")


def with_recorded_replies(calls: DataFrame, replies: DataFrame) -> DataFrame:
    """Attach the recorded reply of each exact URL for ``RecordedTransport`` to replay."""
    rec = replies.select(
        "url",
        F.lit(True).alias("rec_found"),
        F.col("status").alias("rec_status"),
        F.col("body").alias("rec_body"),
        F.col("error").alias("rec_error"),
    )
    return calls.join(rec, "url", "left")


def enrich_calls(
    calls: DataFrame, transport_factory, table: tables.Table
) -> DataFrame:
    """Number the calls by ``call_id``, fetch each URL once and append the replies to the
    existing ``table`` (a missing table fails). Returns the table read back: the fetched rows
    are kept there, so reusing the result never repeats a call, and replies are stored while
    tasks run, so neither does a task that runs again."""
    numbered = ids.dense_row_ids(calls, ["call_id"], id_col="id")
    keep = ["id", "call_id", "event_id", "url"]
    location = fresh_location(calls.sparkSession, "http_replies")
    if "://" not in location and not location.startswith("file:"):
        location = os.path.abspath(location)
    fetched = http.fetch(numbered, "url", transport_factory, keep, stored_in=location)
    rows = http.to_message(fetched).select(*[f.name for f in ENRICHED_SCHEMA.fields])
    tables.append(rows, table)
    return tables.read(calls.sparkSession, table)


def http_enrich_calls(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every call enriched with its reply from the recorded service."""
    calls = with_recorded_replies(_calls(spark, base_dir), read_table(spark, base_dir, "service_replies"))
    table = tables.new_table(spark, "http_enriched")
    tables.create(spark, table, ENRICHED_SCHEMA)
    return enrich_calls(calls, http.RecordedTransport, table)


HTTP_ENRICH_CALLS_SQL = """
SELECT row_number() OVER (ORDER BY c.call_id) AS id, c.call_id, c.event_id, c.url,
       CASE WHEN r.status IS NULL THEN 'Error' ELSE r.body END AS message,
       r.status,
       CASE WHEN c.url IS NULL THEN 'no URL'
            WHEN r.url IS NULL THEN 'no reply recorded for ' || c.url
            WHEN r.status IS NULL THEN coalesce(r.error, 'transport failed') END AS error
FROM http_calls c LEFT JOIN service_replies r ON r.url = c.url
"""


def http_status_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Calls and distinct URLs per reply status, transport failures as a null status."""
    replies = read_table(spark, base_dir, "service_replies").select("url", "status")
    outcome = _calls(spark, base_dir).join(replies, "url", "left")
    return outcome.groupBy("status").agg(
        F.count(F.lit(1)).alias("calls"), F.count_distinct("url").alias("urls")
    )


HTTP_STATUS_SUMMARY_SQL = """
SELECT r.status, count(*) AS calls, count(DISTINCT c.url) AS urls
FROM http_calls c LEFT JOIN service_replies r ON r.url = c.url GROUP BY r.status
"""


def http_latency_by_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Calls per hour and status with exact latency quantiles.

    Equal latencies are counted before they are put in order, so an hour's order holds at most one
    row per microsecond of the longest call.
    """
    replies = read_table(spark, base_dir, "service_replies").select("url", "status")
    timings = read_table(spark, base_dir, "reply_timings").select(
        "call_id", (F.unix_micros("ended_at") - F.unix_micros("sent_at")).alias("latency")
    )
    counted = (
        _calls(spark, base_dir)
        .join(replies, "url", "left")
        .join(timings.distinct(), "call_id", "left")
        .groupBy(F.date_trunc("hour", "requested_at").alias("hour"), "status", "latency")
        .agg(F.count("*").alias("calls"))
        .withColumn("timed", F.when(F.col("latency").isNotNull(), F.col("calls")).otherwise(0))
    )
    group = Window.partitionBy("hour", "status")
    ranked = counted.withColumn("rank", F.sum("timed").over(group.orderBy("latency"))).withColumn(
        "all_timed", F.sum("timed").over(group)
    )

    def quantile(percent: int) -> Column:
        reached = F.col("rank") * 100 >= F.col("all_timed") * percent
        return (F.min(F.when(reached, F.col("latency"))) / 1000).alias(f"p{percent}_ms")

    return ranked.groupBy("hour", "status").agg(
        F.sum("calls").alias("calls"), F.sum("timed").alias("timed"), quantile(50), quantile(95), quantile(99)
    )


HTTP_LATENCY_BY_STATUS_SQL = """
WITH timings AS (SELECT DISTINCT call_id, epoch_us(ended_at) - epoch_us(sent_at) AS latency FROM reply_timings),
calls AS (
  SELECT date_trunc('hour', c.requested_at) AS hour, r.status, t.latency
  FROM http_calls c LEFT JOIN service_replies r ON r.url = c.url LEFT JOIN timings t ON t.call_id = c.call_id),
ranked AS (
  SELECT *, count(latency) OVER (PARTITION BY hour, status ORDER BY latency NULLS LAST) AS rank,
         count(latency) OVER (PARTITION BY hour, status) AS timed
  FROM calls)
SELECT hour, status, count(*) AS calls, count(latency) AS timed,
       min(latency) FILTER (rank * 100 >= timed * 50) / 1000 AS p50_ms,
       min(latency) FILTER (rank * 100 >= timed * 95) / 1000 AS p95_ms,
       min(latency) FILTER (rank * 100 >= timed * 99) / 1000 AS p99_ms
FROM ranked GROUP BY hour, status
"""


def hashed_event_ids(spark: SparkSession, base_dir: str, seed: int = 42, n: int = 1000) -> DataFrame:
    """A reproducible pseudo-random id in ``[0, n)`` per call."""
    return _calls(spark, base_dir).select("call_id", hashed_id(seed, F.col("call_id"), n).alias("hashed_id"))


HASHED_EVENT_IDS_SQL = """
SELECT call_id, ('0x' || substr(md5('42:' || call_id::VARCHAR), 1, 8))::BIGINT % 1000 AS hashed_id
FROM http_calls
"""


def append_ingestion_day(
    spark: SparkSession, base_dir: str, run_ts: str = "2026-03-30T00:00:00Z"
) -> DataFrame:
    """Call rows appended to the partition of the load date, read once from the clock."""
    from sluice.sinks.partitioned import append_ingestion_partition

    table = tables.new_table(spark, "calls_by_load_day")
    append_ingestion_partition(_calls(spark, base_dir), table, run_ts)
    return tables.read(spark, table).select("call_id", "event_id", "url", "requested_at", "day")


APPEND_INGESTION_DAY_SQL = """
SELECT call_id, event_id, url, requested_at, DATE '2026-03-30' AS day FROM http_calls
"""
