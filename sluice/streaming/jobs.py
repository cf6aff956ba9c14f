"""Streaming jobs. Each ``run_*`` function processes what is available in its source and
returns; its ``read_*`` partner returns the job's current result from the sink."""

from __future__ import annotations

import time
from collections.abc import Callable
from datetime import datetime

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sluice.functions.text import words
from sluice.functions.time import aligned_snapshot, partition_id, window_start
from sluice.operators import cells, csvdrops, lookup, stations
from sluice.plans.messages import message_cells, stamped_rows
from sluice.sinks import tables
from sluice.sinks.partitioned import window_day
from sluice.sources import csvrecords
from sluice.streaming import topic
from sluice.streaming.run import batch_partition_writer, open_state, replace_batch, run_available, to_files
from sluice.streaming.sources import tick_stream

MESSAGE_FIELDS = ["msg_id", "publish_ts", "received_at", "payload", "source", "attempt"]


def _latest_per(df: DataFrame, key: list[str]) -> DataFrame:
    """The row of the largest ``batch_id`` per key: the last update written for it."""
    others = [c for c in df.columns if c not in key and c != "batch_id"]
    return df.groupBy(*key).agg(
        F.max_by(F.struct(*others), F.col("batch_id")).alias("r")
    ).select(*key, *[F.col(f"r.{c}").alias(c) for c in others])


# Topic records decoded into messages ----------------------------------------------------


def run_topic_ingest(
    records: DataFrame, messages: tables.Table, quarantine: tables.Table, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Append the messages of a stream of topic records to their table, batch by batch; records that can't be
    decoded go to the quarantine table as they are, with the reason. Nothing is dropped as late or
    repeated. ``every`` keeps the stream running at that interval until it is stopped."""
    write_messages, write_bad = batch_partition_writer(messages), batch_partition_writer(quarantine)

    def each(batch: DataFrame, batch_id: int) -> None:
        decoded = topic.decode_messages(batch).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            write_messages(decoded.where("reason IS NULL").select(*MESSAGE_FIELDS), batch_id)
            write_bad(decoded.where("reason IS NOT NULL").select("reason", *batch.columns), batch_id)
        finally:
            decoded.unpersist()

    return run_available(records.writeStream.foreachBatch(each), checkpoint, every=every)


def read_messages(spark: SparkSession, messages: tables.Table) -> DataFrame:
    return tables.read(spark, messages).select(*MESSAGE_FIELDS)


# Messages appended by window day -------------------------------------------------------


def run_append_by_window_day(stream: DataFrame, path: str, checkpoint: str) -> None:
    """Append every message to the day partition of its 20-second window; late rows are
    kept. The file sink commits each batch exactly once."""
    day = window_day("publish_ts", 20)
    rows = stream.select("msg_id", "attempt", "received_at", "publish_ts", "payload").withColumn(
        "partition_id", partition_id("messages", day)
    ).withColumn("day", day)
    to_files(rows, path, checkpoint, partition_by=["day"])


def read_append_by_window_day(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select(
        "msg_id", "attempt", "received_at", "publish_ts", "payload", "day", "partition_id"
    )


# Station feed flattening ------------------------------------------------------------------


def run_station_flatten(
    stream: DataFrame, members: tables.Table, quarantine: tables.Table, checkpoint: str
) -> None:
    """Flatten each micro-batch of feed documents into member rows; bad lines go to the
    quarantine table. Both writes replace the batch's own partition."""
    write_members = batch_partition_writer(members)
    write_bad = batch_partition_writer(quarantine)

    def each(batch: DataFrame, batch_id: int) -> None:
        parsed = stations.parse_feed(batch).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            flat = stations.station_members(parsed).select(
                "feed_id", "fetched_at", "position", "key", F.col("v").cast("string").alias("value")
            )
            write_members(flat, batch_id)
            bad = parsed.where(F.col("reason").isNotNull()).select("feed_id", "fetched_at", "reason", "body")
            write_bad(bad, batch_id)
        finally:
            parsed.unpersist()

    run_available(stream.writeStream.foreachBatch(each), checkpoint)


def read_station_members(spark: SparkSession, members: tables.Table) -> DataFrame:
    return tables.read(spark, members).select("feed_id", "fetched_at", "position", "key", "value")


# Wide-column cells ------------------------------------------------------------------------


def run_cell_writes(stream: DataFrame, path: str, checkpoint: str) -> None:
    """Merge cell writes into the cell table at ``path``, batch by batch. Neither a replayed batch
    nor another order of writes alters the current cells."""

    def merge(batch: DataFrame, batch_id: int) -> None:
        cells.merge_writes(batch, path)

    run_available(stream.writeStream.foreachBatch(merge), checkpoint)


def read_current_cells(spark: SparkSession, path: str) -> DataFrame:
    return cells.stored_cells(spark, path)


# Lookup change feed -----------------------------------------------------------------------


def run_lookup_changes(stream: DataFrame, path: str, checkpoint: str) -> None:
    """Merge the change feed into the keyed lookup table at ``path``, batch by batch. Neither a
    replayed batch nor another order of changes alters the table."""

    def merge(batch: DataFrame, batch_id: int) -> None:
        lookup.merge_changes(batch, path)

    run_available(stream.writeStream.foreachBatch(merge), checkpoint)


def read_lookup_current(spark: SparkSession, path: str) -> DataFrame:
    return lookup.current_rows(spark, path)


# Fan-out ------------------------------------------------------------------------------------


def run_fan_out(
    stream: DataFrame, warehouse: tables.Table, cell_table: tables.Table, checkpoint: str
) -> None:
    """One read per micro-batch feeds both sinks; each replaces its batch partition."""
    write_wh = batch_partition_writer(warehouse)
    write_cells = batch_partition_writer(cell_table)

    def each(batch: DataFrame, batch_id: int) -> None:
        shared = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            write_wh(stamped_rows(shared), batch_id)
            write_cells(
                message_cells(shared.where(F.col("payload").isNotNull())).select(*cells.CELL_COLUMNS),
                batch_id,
            )
        finally:
            shared.unpersist()

    run_available(stream.writeStream.foreachBatch(each), checkpoint)


def read_fan_out(spark: SparkSession, warehouse: tables.Table, cell_table: tables.Table) -> DataFrame:
    wh = tables.read(spark, warehouse).agg(
        F.lit("warehouse").alias("sink"),
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("event_id").alias("keys"),
    )
    current = cells.current_cells(tables.read(spark, cell_table).drop("batch_id"))
    ce = current.agg(
        F.lit("cells").alias("sink"),
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("row_key").alias("keys"),
    )
    return wh.unionByName(ce)


# Window counts ------------------------------------------------------------------------------

WINDOW_COUNTS = "window_start timestamp, window_end timestamp, messages bigint, distinct_messages bigint"


def _per_window(counts: DataFrame) -> DataFrame:
    return counts.groupBy("window").agg(F.sum("n").alias("messages"), F.count(F.lit(1)).alias("distinct_messages"))


def _bounds(counts: DataFrame) -> DataFrame:
    start, end = F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end")
    return counts.select(start, end, "messages", "distinct_messages")


def run_window_counts(
    stream: DataFrame, path: str, checkpoint: str, seconds: int = 20, delay: str = "4 hours", every: str | None = None
) -> StreamingQuery:
    """Count messages, and distinct ones, per window of ``publish_ts``.

    A window is appended to the table at ``path`` once, with its final counts, when the watermark passes its
    end, while the stream goes on. Until then its counts are in Spark's state store, where ``read_window_counts``
    reads them. Rows behind the watermark are dropped.
    """
    counts = stream.withWatermark("publish_ts", delay).groupBy(F.window("publish_ts", f"{seconds} seconds"), "msg_id")
    return to_files(_bounds(_per_window(counts.agg(F.count(F.lit(1)).alias("n")))), path, checkpoint, every=every)


def read_closed_windows(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(WINDOW_COUNTS).parquet(path)


def read_window_counts(spark: SparkSession, path: str, checkpoint: str) -> DataFrame:
    """Every window counted so far: the closed ones, and the open ones as of the last finished batch."""
    # The first aggregation of the query, by window and message, has the higher number.
    still = open_state(spark, checkpoint, operator=1).select("key.window", "value.count")
    still = _bounds(_per_window(still.withColumnRenamed("count", "n")))
    # Listed after the state: a window that closes in between is in both, and counts as closed.
    done = read_closed_windows(spark, path)
    return done.unionByName(still.join(done.select("window_start"), "window_start", "left_anti"))


# Word counts --------------------------------------------------------------------------------


def run_word_counts(stream: DataFrame, table: tables.Table, checkpoint: str, line: str = "line") -> None:
    """Running case-sensitive word counts; each batch writes the counts it changed."""
    counts = stream.select(F.explode(words(line)).alias("word")).groupBy("word").agg(
        F.count(F.lit(1)).alias("count")
    )
    run_available(counts.writeStream.outputMode("update").foreachBatch(batch_partition_writer(table)), checkpoint)


def read_word_counts(spark: SparkSession, table: tables.Table) -> DataFrame:
    return _latest_per(tables.read(spark, table), ["word"]).select("word", "count")


# Deduplication ------------------------------------------------------------------------------


def run_dedup(stream: DataFrame, path: str, checkpoint: str, delay: str = "4 hours", every: str | None = None) -> StreamingQuery:
    """Pass each message once: its first row received (smallest attempt on a tie).

    A streaming aggregation keyed by ``(msg_id, publish_ts)`` holds the first delivery in Spark's state store
    until the watermark on ``publish_ts`` passes. Then no later copy can change it, and it is appended to
    the table at ``path``, while the stream goes on. A copy arriving after that is dropped as late.
    """
    first = F.min_by(F.struct("received_at", "payload", "source", "attempt"), F.struct("received_at", "attempt"))
    firsts = stream.withWatermark("publish_ts", delay).groupBy("msg_id", "publish_ts").agg(first.alias("first"))
    return to_files(firsts.select("msg_id", "publish_ts", "first.*"), path, checkpoint, every=every)


def read_dedup(spark: SparkSession, path: str, checkpoint: str) -> DataFrame:
    """One row per message: those already passed, and those still waiting as of the last finished batch."""
    waiting = open_state(spark, checkpoint).select("key.*", "value.valueWithExtremumOrdering.*")
    passed = spark.read.schema(waiting.schema).parquet(path)
    return passed.unionByName(waiting.join(passed.select("msg_id", "publish_ts"), ["msg_id", "publish_ts"], "left_anti"))


# Lookup enrichment ----------------------------------------------------------------------------


def _enrich_writer(
    table: tables.Table,
    changes_loader: Callable[[], DataFrame],
    at: Callable[[], F.Column],
    at_name: str,
    columns: list[str],
    refresh_s: float,
) -> Callable[[DataFrame, int], None]:
    cache: dict = {}

    def lookup_feed() -> DataFrame:
        if "df" not in cache or time.monotonic() - cache["t"] > refresh_s:
            cache["df"] = changes_loader()
            cache["t"] = time.monotonic()
        return cache["df"]

    def each(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn("window_start", window_start("publish_ts", 20))
        enriched = lookup.lookup_by_text_key_at(rows, "payload", at(), lookup_feed(), at_name=at_name)
        out = enriched.withColumn(
            "enriched", lookup.enriched_text(F.col("payload"), F.col("value"))
        ).select(*columns, F.lit(batch_id).cast("long").alias("batch_id"))
        spark = out.sparkSession
        if not tables.exists(spark, table):
            tables.create(spark, table, out.schema, partition_by=["batch_id"])
        replace_batch(out, table, batch_id)

    return each


LATEST_COLUMNS = ["msg_id", "attempt", "received_at", "payload", "refreshed_at", "value", "enriched"]
ALIGNED_COLUMNS = [
    "msg_id", "attempt", "received_at", "payload", "window_start", "snapshot_ts", "value", "enriched"
]


def run_enrich_latest(
    stream: DataFrame,
    changes_loader: Callable[[], DataFrame],
    table: tables.Table,
    checkpoint: str,
    refresh_s: int = 10,
) -> None:
    """Enrich each message from the lookup as refreshed at the last multiple of
    ``refresh_s`` of its arrival time. The lookup is re-read when older than ``refresh_s``;
    no join state is kept and nothing is dropped for lateness."""

    def at() -> F.Column:
        return window_start("received_at", refresh_s)

    each = _enrich_writer(table, changes_loader, at, "refreshed_at", LATEST_COLUMNS, refresh_s)
    run_available(stream.writeStream.foreachBatch(each), checkpoint)


def run_enrich_aligned(
    stream: DataFrame,
    changes_loader: Callable[[], DataFrame],
    table: tables.Table,
    checkpoint: str,
    window_s: int = 20,
    snapshot_s: int = 10,
) -> None:
    """Enrich each message from the snapshot aligned with its window: the snapshot interval
    holding the last instant of the message's window."""

    def at() -> F.Column:
        return aligned_snapshot("publish_ts", window_s, snapshot_s)

    each = _enrich_writer(table, changes_loader, at, "snapshot_ts", ALIGNED_COLUMNS, float(snapshot_s))
    run_available(stream.writeStream.foreachBatch(each), checkpoint)


def read_enriched(spark: SparkSession, table: tables.Table, columns: list[str]) -> DataFrame:
    return tables.read(spark, table).select(*columns)


# CSV arrival --------------------------------------------------------------------------------


def run_csv_arrival(
    lines: DataFrame,
    schema,
    good: tables.Table,
    bad: tables.Table,
    checkpoint: str,
    strict: bool = False,
) -> None:
    """Load each newly arrived CSV file once: good lines to the event table, bad lines to the
    quarantine table (``strict`` fails the batch instead)."""
    write_good = batch_partition_writer(good)
    write_bad = batch_partition_writer(bad)

    def each(batch: DataFrame, batch_id: int) -> None:
        parsed = csvdrops.parse_lines(batch, schema).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            write_good(csvdrops.good_rows(parsed, schema, strict=strict), batch_id)
            write_bad(csvdrops.bad_rows(parsed), batch_id)
        finally:
            parsed.unpersist()

    run_available(lines.writeStream.foreachBatch(each), checkpoint)


def run_csv_records(
    records: DataFrame, table: tables.Table, quarantine: tables.Table, checkpoint: str, strict: bool = False, every: str | None = None
) -> StreamingQuery:
    """Load CSV files of any schema as they arrive (``sources.csvrecords.stream_records``), each once."""
    write_good, write_bad = batch_partition_writer(table), batch_partition_writer(quarantine)

    def each(batch: DataFrame, batch_id: int) -> None:
        kept = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            write_good(csvrecords.good_rows(kept, strict), batch_id)
            write_bad(csvrecords.bad_records(kept), batch_id)
        finally:
            kept.unpersist()

    return run_available(records.writeStream.foreachBatch(each), checkpoint, every=every)


# Periodic lookup snapshots ----------------------------------------------------------------


def run_periodic_snapshots(
    spark: SparkSession,
    changes_loader: Callable[[], DataFrame],
    location: str,
    checkpoint: str,
    every_s: int,
    start: datetime,
    end: datetime | None = None,
) -> StreamingQuery:
    """On each tick from ``start``, re-read the lookup and write its complete snapshot at that tick under the tick's
    ``snapshot_ts`` partition of ``location``. No tick is written before its time; ticks missed while the job was
    down are made up for together.

    A null or repeated key fails the batch. A batch is committed once its snapshots are written, and replaces their
    partitions if it runs again; a restart goes on at the next tick. The job returns when all ticks before ``end``
    are written; without ``end``, it returns the running query.
    """

    def each(batch: DataFrame, batch_id: int) -> None:
        first, last = batch.agg(F.min(F.unix_micros("tick")), F.max(F.unix_micros("tick"))).first()
        if first is not None:
            rows = lookup.snapshots(changes_loader(), first, last, every_s)
            tables.write_partitioned(rows, location, ["snapshot_ts"], replace=True)

    ticks = tick_stream(spark, start, every_s, end)
    query = run_available(ticks.writeStream.foreachBatch(each), checkpoint, every="1 second")
    if end is not None:
        try:
            while query.isActive and time.time() < end.timestamp() - every_s:
                query.awaitTermination(1)
            query.processAllAvailable()
        finally:
            query.stop()
    return query


def read_snapshots(spark: SparkSession, location: str) -> DataFrame:
    return spark.read.schema("key string, value string, snapshot_ts timestamp").parquet(location).select(
        "snapshot_ts", "key", "value"
    )


def run_enrich_aligned_join(
    messages: DataFrame,
    snapshots: DataFrame,
    path: str,
    checkpoint: str,
    window_s: int = 20,
    snapshot_s: int = 10,
    delay: str = "4 hours",
) -> None:
    """Window-aligned enrichment as a stream-stream join of messages with a stream of lookup
    snapshots (``snapshot_ts, key, value``, as ``run_periodic_snapshots`` writes them).

    A message in window ``[E - M, E)`` sees the snapshot taken at ``E - S``, the last one of
    its window, so only those snapshots are kept and both streams are joined on
    ``(key, window)``. Both sides carry a watermark; a message without a match is written with
    a null value once both watermarks pass its window, and state older than the watermark is
    dropped. ``window_s`` must be a multiple of ``snapshot_s``.
    """
    if window_s % snapshot_s:
        raise ValueError("the message window must be a multiple of the snapshot interval")
    size = f"{window_s} seconds"
    last_of_window = F.pmod(F.unix_micros("snapshot_ts") + F.lit(snapshot_s * 1_000_000), F.lit(window_s * 1_000_000)) == 0
    side = (
        snapshots.withWatermark("snapshot_ts", delay)
        .where(last_of_window)
        .select(
            F.col("key").alias("s_key"),
            F.col("value").alias("s_value"),
            F.col("snapshot_ts").alias("s_snapshot_ts"),
            F.window("snapshot_ts", size).alias("s_window"),
        )
    )
    main = messages.withWatermark("publish_ts", delay).select(
        "msg_id", "attempt", "received_at", "payload", "publish_ts", F.window("publish_ts", size).alias("m_window")
    )
    joined = main.join(
        side,
        (F.col("payload") == F.col("s_key")) & (F.col("m_window") == F.col("s_window")),
        "leftOuter",
    )
    out = joined.select(
        "msg_id",
        "attempt",
        "received_at",
        "payload",
        F.col("m_window.start").alias("window_start"),
        (F.col("m_window.end") - F.expr(f"INTERVAL {snapshot_s} SECONDS")).alias("snapshot_ts"),
        F.col("s_value").alias("value"),
        lookup.enriched_text(F.col("payload"), F.col("s_value")).alias("enriched"),
    )
    to_files(out, path, checkpoint)
