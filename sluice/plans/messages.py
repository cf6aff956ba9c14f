"""Jobs over the message-topic export ``pub_messages``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.hashing import hashed_id
from sluice.functions.time import epoch_micros, iso_instant_text
from sluice.operators import cells, ids, messages
from sluice.sinks import tables
from sluice.sources.tables import read_table


def _messages(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "pub_messages")


def tumbling_window_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Messages, distinct ids and distinct payloads per 20-second event-time window."""
    return messages.tumbling_counts(_messages(spark, base_dir), 20)


TUMBLING_WINDOW_COUNTS_SQL = """
SELECT make_timestamp(epoch_us(publish_ts) // 20000000 * 20000000)::TIMESTAMPTZ AS window_start,
       make_timestamp(epoch_us(publish_ts) // 20000000 * 20000000 + 20000000)::TIMESTAMPTZ AS window_end,
       count(*) AS messages, count(DISTINCT msg_id) AS distinct_messages,
       count(DISTINCT payload) AS distinct_payloads
FROM pub_messages GROUP BY 1, 2
"""


def message_count_per_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """Messages per payload exactly as sent, exposing hot keys and junk."""
    return messages.count_per_key(_messages(spark, base_dir))


MESSAGE_COUNT_PER_KEY_SQL = """
SELECT payload, count(*) AS messages, count(DISTINCT msg_id) AS distinct_messages
FROM pub_messages GROUP BY payload
"""


def message_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """First delivery of each message id, written to a table and read back."""
    deduped = messages.first_deliveries(_messages(spark, base_dir))
    table = tables.new_table(spark, "messages_dedup")
    tables.append(deduped, table, create_schema=deduped.schema)
    return tables.read(spark, table)


MESSAGE_DEDUP_SQL = """
SELECT msg_id,
       arg_min_null(publish_ts, (received_at, attempt)) AS publish_ts,
       min(received_at) AS received_at,
       arg_min_null(payload, (received_at, attempt)) AS payload,
       arg_min_null(source, (received_at, attempt)) AS source,
       arg_min_null(attempt, (received_at, attempt)) AS attempt,
       count(*)::INTEGER AS deliveries
FROM pub_messages GROUP BY msg_id
"""


def late_message_quarantine(spark: SparkSession, base_dir: str, max_lag_seconds: int = 60) -> DataFrame:
    """Messages that landed more than ``max_lag_seconds`` after publishing, written to a
    quarantine table and read back."""
    late = messages.late_messages(_messages(spark, base_dir), max_lag_seconds)
    table = tables.new_table(spark, "late_messages")
    tables.append(late, table, create_schema=late.schema)
    return tables.read(spark, table)


LATE_MESSAGE_QUARANTINE_SQL = """
SELECT msg_id, attempt, publish_ts, received_at, payload,
       floor((epoch_us(received_at) - epoch_us(publish_ts)) / 1000)::BIGINT AS lag_ms
FROM pub_messages
WHERE epoch_us(received_at) - epoch_us(publish_ts) > 60000000
"""


def top_payloads_per_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten payloads with most distinct messages per day."""
    return messages.top_keys_per_day(_messages(spark, base_dir), 10)


TOP_PAYLOADS_PER_DAY_SQL = """
SELECT day, rank::INTEGER AS rank, payload, messages FROM (
  SELECT day, payload, messages,
         row_number() OVER (PARTITION BY day ORDER BY messages DESC, payload ASC) AS rank
  FROM (SELECT publish_ts::DATE AS day, payload, count(DISTINCT msg_id) AS messages
        FROM pub_messages WHERE payload IS NOT NULL GROUP BY 1, 2))
WHERE rank <= 10
"""


def dense_row_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row numbers 1..n in arrival order, without gaps, at any scale."""
    rows = _messages(spark, base_dir).select("msg_id", "attempt", "received_at")
    numbered = ids.dense_row_ids(rows, ["received_at", "msg_id", "attempt"])
    return numbered.select("row_id", "msg_id", "attempt", "received_at")


DENSE_ROW_IDS_SQL = """
SELECT row_number() OVER (ORDER BY received_at, msg_id, attempt) AS row_id, msg_id, attempt, received_at
FROM pub_messages
"""


def filter_above_min(spark: SparkSession, base_dir: str) -> DataFrame:
    """Messages published strictly after the first lookup deletion."""
    changes = read_table(spark, base_dir, "lookup_changes")
    threshold = changes.where(F.lower("op") == "delete").agg(F.min("changed_at")).scalar()
    return _messages(spark, base_dir).where(F.col("publish_ts") > threshold).select(
        "msg_id", "attempt", "received_at", "publish_ts", "payload"
    )


FILTER_ABOVE_MIN_SQL = """
SELECT msg_id, attempt, received_at, publish_ts, payload FROM pub_messages
WHERE publish_ts > (SELECT min(changed_at) FROM lookup_changes WHERE lower(op) = 'delete')
"""


def to_cell_mutations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Message rows as wide-column cell writes with byte keys and values."""
    m = _messages(spark, base_dir).where(F.col("payload").isNotNull())
    return message_cells(m, keep=["attempt"])


def message_cells(m: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Cell writes of messages: row key = payload, cf:source = source, time = publish_ts,
    sequence = msg_id."""
    return cells.to_cell_mutations(
        m,
        row_key=cells.utf8(F.col("payload")),
        family="cf",
        qualifier="source",
        value=cells.utf8(F.coalesce(F.col("source"), F.lit(""))),
        cell_ts=F.col("publish_ts"),
        seq=F.col("msg_id"),
        keep=keep,
    )


TO_CELL_MUTATIONS_SQL = """
SELECT encode(payload) AS row_key, 'cf' AS family, encode('source') AS qualifier,
       encode(coalesce(source, '')) AS value, publish_ts AS cell_ts, msg_id AS seq, attempt
FROM pub_messages WHERE payload IS NOT NULL
"""


def stamped_rows(m: DataFrame, seed: int = 42, n: int = 1000) -> DataFrame:
    """Warehouse event rows of messages: hashed event id, payload as message, ISO time."""
    return m.select(
        hashed_id(seed, F.col("msg_id"), n).alias("event_id"),
        F.col("payload").alias("message"),
        iso_instant_text("publish_ts").alias("event_ts"),
    )


def approx_distinct_keys_per_window(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct payloads per hour of event time."""
    return messages.approx_distinct_per_window(_messages(spark, base_dir), 3600)


def approx_top_payloads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payloads carrying at least 1% of all messages."""
    return messages.heavy_hitters(_messages(spark, base_dir), 0.01)


APPROX_TOP_PAYLOADS_SQL = """
SELECT payload, count(*)::DOUBLE AS approx_messages FROM pub_messages
WHERE payload IS NOT NULL GROUP BY payload
HAVING count(*) >= 0.01 * (SELECT count(*) FROM pub_messages)
"""


def approx_publish_delay_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate quantiles of the publish-to-landing delay in milliseconds."""
    m = _messages(spark, base_dir)
    delay = ((epoch_micros("received_at") - epoch_micros("publish_ts")) / 1000.0).cast("double")
    return messages.approx_quantiles(m, delay, [0.5, 0.9, 0.99, 0.999], "delay_ms")


def append_by_window_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """All messages appended to the day-partitioned table, each routed to the UTC day of the
    last instant of its 20-second window, read back."""
    from sluice.sinks.partitioned import append_window_partition

    m = _messages(spark, base_dir).select("msg_id", "attempt", "received_at", "publish_ts", "payload")
    table = tables.new_table(spark, "messages_by_day")
    append_window_partition(m, table, "publish_ts", 20, "messages")
    return tables.read(spark, table).select(
        "msg_id", "attempt", "received_at", "publish_ts", "payload", "day", "partition_id"
    )


APPEND_BY_WINDOW_DAY_SQL = """
SELECT msg_id, attempt, received_at, publish_ts, payload, publish_ts::DATE AS day,
       'messages$' || strftime(publish_ts::DATE, '%Y%m%d') AS partition_id
FROM pub_messages
"""


def late_message_share_per_day(spark: SparkSession, base_dir: str, max_lag_seconds: int = 60) -> DataFrame:
    """Per UTC day of publishing and publisher: messages, those landing more than
    ``max_lag_seconds`` late, and their share; a rising share flags a slow publisher or
    broker."""
    m = _messages(spark, base_dir)
    late = messages.lag_micros(m) > F.lit(max_lag_seconds * 1_000_000)
    return m.groupBy(F.to_date("publish_ts").alias("day"), "source").agg(
        F.count(F.lit(1)).alias("messages"), F.count_if(late).alias("late")
    ).withColumn("late_share", F.try_divide(F.col("late"), F.col("messages")))


LATE_MESSAGE_SHARE_PER_DAY_SQL = """
SELECT publish_ts::DATE AS day, source, count(*) AS messages,
       count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(publish_ts) > 60000000) AS late,
       count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(publish_ts) > 60000000) / count(*) AS late_share
FROM pub_messages GROUP BY 1, 2
"""


def redelivery_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per UTC day of publishing: distinct messages, messages delivered more than once, the
    highest attempt, and whole-row copies from replayed exports."""
    m = _messages(spark, base_dir)
    per_delivery = m.groupBy("msg_id", "attempt").agg(
        F.first("publish_ts").alias("publish_ts"), F.count(F.lit(1)).alias("copies")
    )
    per_message = per_delivery.groupBy("msg_id").agg(
        F.min("publish_ts").alias("publish_ts"),
        F.count(F.lit(1)).alias("deliveries"),
        F.max("attempt").alias("max_attempt"),
        F.sum(F.col("copies") - 1).alias("extra_copies"),
    )
    return per_message.groupBy(F.to_date("publish_ts").alias("day")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("deliveries") > 1).alias("redelivered"),
        F.max("max_attempt").alias("max_attempt"),
        F.sum("extra_copies").alias("replayed_copies"),
    )


REDELIVERY_SUMMARY_SQL = """
SELECT publish_ts::DATE AS day, count(*) AS messages, count(*) FILTER (WHERE deliveries > 1) AS redelivered,
       max(max_attempt) AS max_attempt, sum(extra_copies)::BIGINT AS replayed_copies
FROM (SELECT msg_id, min(publish_ts) AS publish_ts, count(*) AS deliveries, max(attempt) AS max_attempt,
             sum(copies - 1) AS extra_copies
      FROM (SELECT msg_id, attempt, min(publish_ts) AS publish_ts, count(*) AS copies
            FROM pub_messages GROUP BY 1, 2)
      GROUP BY msg_id)
GROUP BY 1
"""
