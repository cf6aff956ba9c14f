"""Jobs over the slowly changing lookup (``lookup_changes``) and the messages it enriches."""

from __future__ import annotations

from datetime import datetime

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.time import aligned_snapshot, parse_iso_instant, utc_date, window_start
from sluice.operators import lookup
from sluice.session import fresh_location
from sluice.sinks import tables
from sluice.sources.files import read_sql_query
from sluice.sources.tables import read_table
from sluice.streaming import jobs

DEFAULT_AS_OF = "2026-03-30T00:00:00Z"

# State of the lookup at an instant, as DuckDB SQL over the change feed (used by the SQL
# statements below): per key the change with the largest (changed_at, change_id).
_STATE_AT_SQL = """
(SELECT event_id, event_ts, changed_at, change_id FROM (
   SELECT event_id, arg_max_null(event_ts, (changed_at, change_id)) AS event_ts,
          arg_max_null(lower(op), (changed_at, change_id)) AS op,
          max(changed_at) AS changed_at, arg_max_null(change_id, (changed_at, change_id)) AS change_id
   FROM lookup_changes WHERE changed_at <= {as_of} GROUP BY event_id)
 WHERE op <> 'delete')
"""


def _state_sql(as_of: str) -> str:
    return _STATE_AT_SQL.format(as_of=as_of)


def _changes(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "lookup_changes")


def _messages(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "pub_messages")


def lookup_current_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge the whole change feed into the keyed lookup table and read its rows back."""
    location = fresh_location(spark, "lookup_current")
    lookup.merge_changes(_changes(spark, base_dir), location)
    return lookup.current_rows(spark, location)


LOOKUP_CURRENT_STATE_SQL = _STATE_AT_SQL.format(as_of="TIMESTAMPTZ '9999-12-31 00:00:00+00'")


def lookup_daily_merge(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge the change feed day by day into the keyed lookup table, with the numbers of keys that
    each day inserted, updated and deleted."""
    return lookup.merge_daily(_changes(spark, base_dir), fresh_location(spark, "lookup_daily"))


LOOKUP_DAILY_MERGE_SQL = """
WITH per_day AS (
  SELECT changed_at::DATE AS day, event_id,
         arg_max(lower(op), (changed_at, change_id)) <> 'delete' AS after
  FROM lookup_changes GROUP BY ALL),
steps AS (
  SELECT day, after, coalesce(lag(after) OVER (PARTITION BY event_id ORDER BY day), false) AS before FROM per_day),
merged AS (
  SELECT day, count(*) FILTER (NOT before AND after) AS inserted, count(*) FILTER (before AND after) AS updated,
         count(*) FILTER (before AND NOT after) AS deleted
  FROM steps GROUP BY day)
SELECT day, changes, inserted, updated, deleted, sum(inserted - deleted) OVER (ORDER BY day) AS rows_after
FROM merged JOIN (SELECT changed_at::DATE AS day, count(DISTINCT change_id) AS changes FROM lookup_changes GROUP BY 1) USING (day)
"""


def lookup_version_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validity intervals of every value of every key."""
    return lookup.version_history(_changes(spark, base_dir))


LOOKUP_VERSION_HISTORY_SQL = """
SELECT event_id, changed_at AS valid_from, valid_to, event_ts, change_id FROM (
  SELECT event_id, changed_at, op, event_ts, change_id,
         lead(changed_at) OVER (PARTITION BY event_id ORDER BY changed_at) AS valid_to
  FROM (SELECT event_id, changed_at, arg_max_null(lower(op), change_id) AS op,
               arg_max_null(event_ts, change_id) AS event_ts, max(change_id) AS change_id
        FROM lookup_changes GROUP BY event_id, changed_at))
WHERE op <> 'delete'
"""


def lookup_key_value_projection(
    spark: SparkSession, base_dir: str, as_of: str = DEFAULT_AS_OF
) -> DataFrame:
    """The lookup query ``SELECT event_id, event_ts`` over the lookup table as text
    key/value pairs; a failing query, or a null or repeated key, fails the job."""
    state = lookup.state_at(_changes(spark, base_dir), as_of)
    view = f"lookup_state_{uuid.uuid4().hex[:12]}"
    state.createOrReplaceTempView(view)
    rows = read_sql_query(spark, f"SELECT event_id, event_ts FROM {view}")
    return lookup.unique_key_value(rows, "event_id", "event_ts")


LOOKUP_KEY_VALUE_PROJECTION_SQL = (
    "SELECT event_id::VARCHAR AS key, event_ts AS value FROM "
    + _state_sql("TIMESTAMPTZ '2026-03-30 00:00:00+00'")
)


def parse_lookup_instants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lookup values parsed from ISO-8601 text with 0 to 9 fraction digits."""
    changes = _changes(spark, base_dir).dropDuplicates(["change_id"])
    parsed = parse_iso_instant("event_ts")
    return changes.select(
        "change_id", "event_ts", parsed.alias("parsed"), parsed.isNotNull().alias("valid")
    )


PARSE_LOOKUP_INSTANTS_SQL = """
SELECT change_id, event_ts, parsed, parsed IS NOT NULL AS valid FROM (
  SELECT DISTINCT change_id, event_ts,
    CASE WHEN regexp_matches(event_ts, '^\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}(\\.\\d{1,9})?Z$')
         THEN try_strptime(regexp_extract(event_ts, '^(\\d{4}-\\d{2}-\\d{2})T', 1) || ' ' ||
                           regexp_extract(event_ts, 'T(\\d{2}:\\d{2}:\\d{2})', 1) || '.' ||
                           rpad(substr(regexp_extract(event_ts, '\\.(\\d+)Z$', 1), 1, 6), 6, '0'),
                           '%Y-%m-%d %H:%M:%S.%f')::TIMESTAMPTZ END AS parsed
  FROM lookup_changes)
"""


def lookup_enrich_batch(spark: SparkSession, base_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Every message left-joined to the lookup at ``as_of`` on its exact payload text."""
    state = lookup.state_at(_changes(spark, base_dir), as_of)
    m = _messages(spark, base_dir).select("msg_id", "attempt", "received_at", "payload")
    enriched = lookup.enrich_by_text_key(m, "payload", state)
    return enriched.select(
        "msg_id",
        "attempt",
        "received_at",
        "payload",
        "found",
        "value",
        lookup.enriched_text(F.col("payload"), F.col("value")).alias("enriched"),
    )


LOOKUP_ENRICH_BATCH_SQL = (
    """
SELECT m.msg_id, m.attempt, m.received_at, m.payload, s.event_id IS NOT NULL AS found,
       s.event_ts AS value, coalesce(m.payload, 'null') || ', ' || coalesce(s.event_ts, 'null') AS enriched
FROM pub_messages m LEFT JOIN """
    + _state_sql("TIMESTAMPTZ '2026-03-30 00:00:00+00'")
    + " s ON s.event_id::VARCHAR = m.payload"
)


def _aligned(spark: SparkSession, base_dir: str, window_s: int, snapshot_s: int) -> DataFrame:
    m = _messages(spark, base_dir)
    return lookup.lookup_by_text_key_at(
        m.withColumn("window_start", window_start("publish_ts", window_s)),
        "payload",
        aligned_snapshot("publish_ts", window_s, snapshot_s),
        _changes(spark, base_dir),
        at_name="snapshot_ts",
    )


def window_aligned_lookup_batch(
    spark: SparkSession, base_dir: str, window_s: int = 20, snapshot_s: int = 10
) -> DataFrame:
    """Each message joined to the snapshot whose interval holds the last instant of its
    window."""
    return _aligned(spark, base_dir, window_s, snapshot_s).select(
        "msg_id", "attempt", "received_at", "payload", "window_start", "snapshot_ts", "value"
    )


_ALIGNED_SQL = """
WITH m AS (
  SELECT *, make_timestamp(epoch_us(publish_ts) // 20000000 * 20000000)::TIMESTAMPTZ AS window_start,
         make_timestamp((epoch_us(publish_ts) // 20000000 * 20000000 + 19999999) // 10000000 * 10000000)::TIMESTAMPTZ AS snapshot_ts
  FROM pub_messages),
r AS (
  SELECT DISTINCT m.payload, m.snapshot_ts, arg_max_null(lower(c.op), (c.changed_at, c.change_id)) AS op,
         arg_max_null(c.event_ts, (c.changed_at, c.change_id)) AS event_ts
  FROM m JOIN lookup_changes c ON c.event_id::VARCHAR = m.payload AND c.changed_at <= m.snapshot_ts
  GROUP BY m.payload, m.snapshot_ts)
SELECT m.*, r.op IS NOT NULL AND r.op <> 'delete' AS found,
       CASE WHEN r.op <> 'delete' THEN r.event_ts END AS value
FROM m LEFT JOIN r ON r.payload = m.payload AND r.snapshot_ts = m.snapshot_ts
"""

WINDOW_ALIGNED_LOOKUP_BATCH_SQL = (
    "SELECT msg_id, attempt, received_at, payload, window_start, snapshot_ts, value FROM ("
    + _ALIGNED_SQL
    + ")"
)


def enrichment_miss_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily hits and misses of the window-aligned lookup.

    Messages are first counted per ``(payload, snapshot)``: only those pairs are looked up,
    and a day is a function of the snapshot instant, since a 20-second window never spans
    midnight.
    """
    m = _messages(spark, base_dir)
    counted = m.groupBy(
        "payload", aligned_snapshot("publish_ts", 20, 10).alias("snapshot_ts")
    ).agg(F.count(F.lit(1)).alias("n"))
    looked = lookup.lookup_by_text_key_at(
        counted, "payload", F.col("snapshot_ts"), _changes(spark, base_dir), at_name="snapshot_ts"
    )
    null_payload = F.col("payload").isNull()
    return looked.groupBy(utc_date("snapshot_ts").alias("day")).agg(
        F.sum("n").alias("messages"),
        F.sum(F.when(F.col("found"), F.col("n")).otherwise(0)).alias("hits"),
        F.sum(F.when(~F.col("found") & ~null_payload, F.col("n")).otherwise(0)).alias("misses"),
        F.sum(F.when(null_payload, F.col("n")).otherwise(0)).alias("null_payloads"),
    )


ENRICHMENT_MISS_SUMMARY_SQL = (
    "SELECT publish_ts::DATE AS day, count(*) AS messages, count(*) FILTER (WHERE found) AS hits, "
    "count(*) FILTER (WHERE NOT found AND payload IS NOT NULL) AS misses, "
    "count(*) FILTER (WHERE payload IS NULL) AS null_payloads FROM ("
    + _ALIGNED_SQL
    + ") GROUP BY 1"
)


def periodic_lookup_snapshots(
    spark: SparkSession,
    base_dir: str,
    tick_start: str = "2026-03-02T00:00:00Z",
    tick_end: str = "2026-03-02T01:00:00Z",
    every_s: int = 10,
) -> DataFrame:
    """A complete key/value snapshot of the lookup on every tick of ``[tick_start, tick_end)``, taken by the
    snapshot stream and read back. All these ticks are past, so the stream makes up for them at once."""
    start, end = (datetime.fromisoformat(t) for t in (tick_start, tick_end))
    location, checkpoint = fresh_location(spark, "lookup_snapshots"), fresh_location(spark, "checkpoint-snapshots")
    jobs.run_periodic_snapshots(spark, lambda: _changes(spark, base_dir), location, checkpoint, every_s, start, end)
    return jobs.read_snapshots(spark, location)


PERIODIC_LOOKUP_SNAPSHOTS_SQL = """
WITH ticks AS (SELECT unnest(generate_series(TIMESTAMPTZ '2026-03-02 00:00:00+00',
                                             TIMESTAMPTZ '2026-03-02 00:59:50+00',
                                             INTERVAL 10 SECOND)) AS t)
SELECT t AS snapshot_ts, event_id::VARCHAR AS key, event_ts AS value FROM (
  SELECT t.t, c.event_id, arg_max_null(c.event_ts, (c.changed_at, c.change_id)) AS event_ts,
         arg_max_null(lower(c.op), (c.changed_at, c.change_id)) AS op
  FROM ticks t JOIN lookup_changes c ON c.changed_at <= t.t GROUP BY t.t, c.event_id)
WHERE op <> 'delete'
"""


def lookup_churn_per_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per hour of change time: changes, distinct keys changed and deletes; the churn of the
    lookup sets how often snapshots need refreshing."""
    c = _changes(spark, base_dir).dropDuplicates(["change_id"])
    return c.groupBy(window_start("changed_at", 3600).alias("hour")).agg(
        F.count(F.lit(1)).alias("changes"),
        F.count_distinct("event_id").alias("keys_changed"),
        F.count_if(lookup.is_delete(F.col("op"))).alias("deletes"),
    )


LOOKUP_CHURN_PER_HOUR_SQL = """
SELECT make_timestamp(epoch_us(changed_at) // 3600000000 * 3600000000)::TIMESTAMPTZ AS hour,
       count(*) AS changes, count(DISTINCT event_id) AS keys_changed,
       count(*) FILTER (WHERE lower(op) = 'delete') AS deletes
FROM (SELECT DISTINCT * FROM lookup_changes) GROUP BY 1
"""
