"""Jobs about events: enriched from a customer lookup, and seen across all stores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.time import window_start_seconds
from sluice.operators.lookup import CANONICAL_LONG_REGEX, is_delete
from sluice.sources.tables import read_table


def events_customer_enrich(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each event with its 20-second window and ``user_id, segment`` text, the segment taken
    from customers with a positive balance (a miss renders as ``null``; an event without a
    user has no text).

    Event times are wall times read as UTC. The customer side is filtered and projected to
    two columns before the join, and the join is left to adaptive execution: a broadcast
    when the filtered side is measured small, a shuffle join otherwise.
    """
    events = read_table(spark, base_dir, "events")
    customers = (
        read_table(spark, base_dir, "customer")
        .where(F.col("c_acctbal") > 0)
        .select(F.col("c_custkey").alias("user_id"), "c_mktsegment")
    )
    ts = F.col("ts").cast("timestamp")
    joined = events.select("event_id", "user_id", ts.alias("ts")).join(customers, "user_id", "left")
    return joined.select(
        "event_id",
        window_start_seconds("ts", 20).alias("window_start_s"),
        F.concat(
            F.col("user_id").cast("string"), F.lit(", "), F.coalesce("c_mktsegment", F.lit("null"))
        ).alias("enriched"),
    )


EVENTS_CUSTOMER_ENRICH_SQL = """
SELECT e.event_id, epoch_us(e.ts) // 20000000 * 20 AS window_start_s,
       CAST(e.user_id AS VARCHAR) || ', ' || coalesce(c.c_mktsegment, 'null') AS enriched
FROM events e LEFT JOIN customer c ON c.c_custkey = e.user_id AND c.c_acctbal > 0
"""


def event_overview(spark: SparkSession, base_dir: str) -> DataFrame:
    """What the lookup, the messages, the HTTP calls and the cells hold of each event id.

    Each store is reduced to one row per id first, so an id with very many rows costs the final
    grouping no more than others.
    """
    winners = (
        read_table(spark, base_dir, "lookup_changes")
        .groupBy("event_id")
        .agg(F.max_by(F.struct("op", "event_ts"), F.struct("changed_at", "change_id")).alias("w"))
        .select("event_id", (~is_delete(F.col("w.op"))).alias("in_lookup"), "w.event_ts")
        .withColumn("event_ts", F.when(F.col("in_lookup"), F.col("event_ts")))
    )
    messages = (
        read_table(spark, base_dir, "pub_messages")
        .where(F.col("payload").rlike(CANONICAL_LONG_REGEX))
        .groupBy(F.expr("try_cast(payload AS bigint)").alias("event_id"), "msg_id")
        .agg(F.max("publish_ts").alias("published"))
        .groupBy("event_id")
        .agg(F.count("*").alias("messages"), F.max("published").alias("last_published"))
    )
    calls = read_table(spark, base_dir, "http_calls").groupBy("event_id").agg(F.count("*").alias("calls"))
    row_key = F.col("row_key").cast("string")
    cells = (
        read_table(spark, base_dir, "cell_puts")
        .where(row_key.rlike(r"^evt#([0-9]{6}|[1-9][0-9]{6,})\z"))
        .select(F.substring(row_key, 5, 20).try_cast("bigint").alias("event_id"), "family", "qualifier")
        .distinct()
        .groupBy("event_id")
        .agg(F.count("*").alias("cells"))
    )
    stores = winners
    for store in (messages, calls, cells):
        stores = stores.unionByName(store, allowMissingColumns=True)
    return (
        stores.where("event_id >= 0")
        .groupBy("event_id")
        .agg(
            F.coalesce(F.max("in_lookup"), F.lit(False)).alias("in_lookup"),
            F.max("event_ts").alias("event_ts"),
            F.coalesce(F.max("messages"), F.lit(0)).alias("messages"),
            F.max("last_published").alias("last_published"),
            F.coalesce(F.max("calls"), F.lit(0)).alias("calls"),
            F.coalesce(F.max("cells"), F.lit(0)).alias("cells"),
        )
    )


EVENT_OVERVIEW_SQL = """
WITH winners AS (
  SELECT event_id, arg_max_null(lower(op), (changed_at, change_id)) <> 'delete' AS in_lookup,
         arg_max_null(event_ts, (changed_at, change_id)) AS event_ts
  FROM lookup_changes GROUP BY event_id),
messages AS (
  SELECT TRY_CAST(payload AS BIGINT) AS event_id, count(DISTINCT msg_id) AS messages, max(publish_ts) AS last_published
  FROM pub_messages WHERE regexp_full_match(payload, '0|[1-9][0-9]*') GROUP BY 1),
calls AS (SELECT event_id, count(*) AS calls FROM http_calls GROUP BY event_id),
cells AS (
  SELECT TRY_CAST(substr(row_key::VARCHAR, 5) AS BIGINT) AS event_id, count(DISTINCT (family, qualifier)) AS cells
  FROM cell_puts WHERE regexp_full_match(row_key::VARCHAR, 'evt#([0-9]{6}|[1-9][0-9]{6,})') GROUP BY 1),
ids AS (SELECT event_id FROM winners UNION SELECT event_id FROM messages UNION SELECT event_id FROM calls
        UNION SELECT event_id FROM cells)
SELECT event_id, coalesce(in_lookup, false) AS in_lookup, CASE WHEN in_lookup THEN event_ts END AS event_ts,
       coalesce(messages, 0) AS messages, last_published, coalesce(calls, 0) AS calls, coalesce(cells, 0) AS cells
FROM ids LEFT JOIN winners USING (event_id) LEFT JOIN messages USING (event_id) LEFT JOIN calls USING (event_id)
LEFT JOIN cells USING (event_id)
WHERE event_id >= 0
"""
