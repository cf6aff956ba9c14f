"""Slowly changing lookup tables kept as a change feed.

A change feed row is ``(change_id, event_id, event_ts, op, changed_at)``: ``op`` is upsert or
delete (any case), ``event_ts`` the value. The state of the lookup at an instant ``s`` holds,
per key, the change with the largest ``(changed_at, change_id)`` among those with
``changed_at <= s``; a winning delete removes the key. Repeated rows are identical, so they
never change a winner.

Everything here is a grouped aggregate, a window over one key's changes, or an equi-join, so
the work is spread by key. The lookup feed itself is bounded (it does not grow with the message
volume); the message side is always pre-aggregated before it meets the lookup.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.functions.text import format_pair
from sluice.functions.time import utc_date
from sluice.sinks import keyed

# Canonical decimal text of a 64-bit integer: only such text can equal a key's text form.
CANONICAL_LONG_REGEX = r"^(0|-?[1-9][0-9]{0,18})\z"


def instant(value: str | datetime | Column) -> Column:
    """A timestamp literal from ISO text (``2026-03-30T00:00:00Z``), a datetime or a column."""
    if isinstance(value, Column):
        return value
    return F.lit(value).cast("timestamp")


def normalize_changes(changes: DataFrame) -> DataFrame:
    """Lower-case ``op`` so that comparisons ignore case."""
    return changes.select(
        "change_id", "event_id", "event_ts", F.lower("op").alias("op"), "changed_at"
    )


def is_delete(op: Column) -> Column:
    return F.lower(op) == "delete"


def state_at(changes: DataFrame, as_of: str | datetime | Column | None = None) -> DataFrame:
    """The lookup table at ``as_of`` (all changes when None): one row per present key,
    ``event_id, event_ts, changed_at, change_id``.

    One aggregation keyed by ``event_id``; ``max_by`` combines map-side, so a key that changes
    every minute costs no more than a quiet one.
    """
    c = changes
    if as_of is not None:
        c = c.where(F.col("changed_at") <= instant(as_of))
    winners = c.groupBy("event_id").agg(
        F.max_by(
            F.struct("event_ts", "op", "changed_at", "change_id"),
            F.struct("changed_at", "change_id"),
        ).alias("w")
    )
    return winners.where(~is_delete(F.col("w.op"))).select(
        "event_id", "w.event_ts", "w.changed_at", "w.change_id"
    )


def snapshots(changes: DataFrame, first_us: int, last_us: int, every_s: int) -> DataFrame:
    """The complete table at every tick from ``first_us`` to ``last_us`` (microseconds, a multiple of ``every_s``
    seconds apart): ``snapshot_ts, key, value``. A null key fails the job.

    Each version of each key is expanded to the ticks inside its validity interval, so the work is
    proportional to the output and independent of how keys are distributed. A key's versions never overlap,
    so no snapshot can hold a key twice.
    """
    step, us = every_s * 1_000_000, F.unix_micros
    to_tick = lambda t: t + F.pmod(F.lit(first_us) - t, F.lit(step))  # the first tick at or after t
    low = F.greatest(F.lit(first_us), to_tick(us("valid_from")))
    high = F.least(F.lit(last_us), F.coalesce(to_tick(us("valid_to")) - step, F.lit(last_us)))
    key = F.coalesce(F.col("event_id").cast("string"), F.raise_error(F.lit("the lookup holds a null key")))
    return (
        version_history(changes)
        .where(low <= high)
        .select(key.alias("key"), F.col("event_ts").alias("value"), F.explode(F.sequence(low, high, F.lit(step))).alias("tick"))
        .select(F.timestamp_micros("tick").alias("snapshot_ts"), "key", "value")
    )


def lookup_table(location: str) -> keyed.KeyedTable:
    return keyed.KeyedTable(location, ("event_id",), ("changed_at", "change_id"))


def merge_changes(changes: DataFrame, location: str) -> str:
    """Merge changes into the keyed lookup table at ``location``; returns the merge's name."""
    return keyed.merge(normalize_changes(changes), lookup_table(location))


def current_rows(spark: SparkSession, location: str) -> DataFrame:
    """The keyed lookup table without its deleted keys."""
    rows = keyed.read(spark, lookup_table(location))
    return rows.where(~is_delete(F.col("op"))).select("event_id", "event_ts", "changed_at", "change_id")


def merge_daily(changes: DataFrame, location: str) -> DataFrame:
    """Merge the changes into a new keyed lookup table, one UTC day after the other. Returns per day the
    number of ``changes``, of keys ``inserted``, ``updated`` and ``deleted``, and ``rows_after``.

    Days are merged in order, so each of a day's changes is the newest of its key when it is merged, and the
    report needs one pass over what the merges wrote, not over the tables they left.
    """
    spark = changes.sparkSession
    per_day = changes.groupBy(utc_date("changed_at").alias("day")).agg(F.count_distinct("change_id").alias("changes"))
    merges = []
    for day, count in sorted(tuple(r) for r in per_day.collect()):
        start = datetime(day.year, day.month, day.day, tzinfo=timezone.utc)
        at = F.col("changed_at")
        today = changes.where((at >= F.lit(start)) & (at < F.lit(start + timedelta(days=1))))
        merges.append((merge_changes(today, location), day, count))
    merged = spark.createDataFrame(merges, "merge string, day date, changes bigint")
    if not merges:
        return merged.selectExpr("day", "changes", "0L AS inserted", "0L AS updated", "0L AS deleted", "0L AS rows_after")
    touched = keyed.read_merges(spark, lookup_table(location), [m[0] for m in merges]).join(F.broadcast(merged), "merge")
    touched = touched.withColumn("after", ~is_delete(F.col("op")))
    touched = touched.withColumn("before", F.lag("after", 1, False).over(Window.partitionBy("event_id").orderBy("day")))
    moves = touched.groupBy("day", "changes").agg(
        F.count_if(F.expr("NOT before AND after")).alias("inserted"),
        F.count_if(F.expr("before AND after")).alias("updated"),
        F.count_if(F.expr("before AND NOT after")).alias("deleted"),
    )
    # One row per day by now.
    return moves.withColumn("rows_after", F.sum(F.col("inserted") - F.col("deleted")).over(Window.orderBy("day")))


def version_history(changes: DataFrame) -> DataFrame:
    """Validity intervals ``[valid_from, valid_to)`` of every upserted value.

    Per key and instant only the change with the largest ``change_id`` takes effect. Each
    effective upsert opens a version that the key's next effective change closes; the last
    version is open (``valid_to`` null). Deletes open nothing.
    """
    by_key = changes.repartition("event_id")
    effective = by_key.groupBy("event_id", "changed_at").agg(
        F.max_by(F.struct("op", "event_ts", "change_id"), F.col("change_id")).alias("e")
    )
    w = Window.partitionBy("event_id").orderBy("changed_at")
    return (
        effective.withColumn("valid_to", F.lead("changed_at").over(w))
        .where(~is_delete(F.col("e.op")))
        .select(
            "event_id",
            F.col("changed_at").alias("valid_from"),
            "valid_to",
            F.col("e.event_ts").alias("event_ts"),
            F.col("e.change_id").alias("change_id"),
        )
    )


def key_text_to_long(key: Column) -> Column:
    """The bigint whose decimal text is exactly ``key``; null for any other text (padded,
    signed with '+', non-digits, out of range), which can therefore match no key."""
    return F.when(key.rlike(CANONICAL_LONG_REGEX), key.try_cast("long"))


def resolve_as_of(requests: DataFrame, changes: DataFrame) -> DataFrame:
    """Look up ``(event_id, at)`` requests in the state at each request's own instant.

    ``requests`` must hold distinct ``(event_id, at)`` pairs; the result adds ``found`` (the
    key exists, even with a null value) and ``value``. Requests and changes are unioned and
    ordered per key by time, a change at an instant sorting before a request at that instant,
    and each request takes the last change before it. Per key the work is bounded by its
    changes plus its distinct request instants, never by the number of messages.
    """
    req = requests.select(
        "event_id",
        F.col("at").alias("t"),
        F.lit(1).alias("kind"),
        F.lit(None).cast("bigint").alias("change_id"),
        F.lit(None).cast("struct<op:string,event_ts:string>").alias("c"),
    )
    chg = changes.select(
        "event_id",
        F.col("changed_at").alias("t"),
        F.lit(0).alias("kind"),
        "change_id",
        F.struct(F.lower("op").alias("op"), F.col("event_ts")).alias("c"),
    )
    w = (
        Window.partitionBy("event_id")
        .orderBy("t", "kind", "change_id")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    last = F.last("c", ignorenulls=True).over(w)
    resolved = req.unionByName(chg).withColumn("last", last).where(F.col("kind") == 1)
    found = F.col("last").isNotNull() & (F.col("last.op") != "delete")
    return resolved.select(
        "event_id",
        F.col("t").alias("at"),
        found.alias("found"),
        F.when(found, F.col("last.event_ts")).alias("value"),
    )


def lookup_by_text_key_at(
    rows: DataFrame, key: str, at: Column, changes: DataFrame, at_name: str = "at"
) -> DataFrame:
    """Left-join each row to the lookup state at its own instant ``at``, matching the text
    ``key`` exactly against the keys' decimal text. Adds ``<at_name>``, ``found``, ``value``.

    The rows are reduced to their distinct ``(key, instant)`` pairs before the as-of step, and
    the answers are joined back on that pair, so a hot key spreads over its instants.
    """
    tagged = rows.withColumn(at_name, at).withColumn("__k", key_text_to_long(F.col(key)))
    pairs = (
        tagged.where(F.col("__k").isNotNull())
        .select(F.col("__k").alias("event_id"), F.col(at_name).alias("at"))
        .distinct()
    )
    answers = resolve_as_of(pairs, changes).select(
        F.col("event_id").alias("__k"), F.col("at").alias(at_name), "found", "value"
    )
    joined = tagged.where(F.col("__k").isNotNull()).join(answers, ["__k", at_name], "left")
    return _with_misses(joined, tagged)


def enrich_by_text_key(rows: DataFrame, key: str, state: DataFrame) -> DataFrame:
    """Left-join rows to a lookup state on the exact text of ``key``: one output per input,
    ``found`` and ``value`` added. Text that is not a canonical decimal can match nothing, so
    it bypasses the join."""
    lookup = state.select(
        F.col("event_id").alias("__k"), F.lit(True).alias("found"), F.col("event_ts").alias("value")
    )
    tagged = rows.withColumn("__k", key_text_to_long(F.col(key)))
    joined = tagged.where(F.col("__k").isNotNull()).join(lookup, "__k", "left")
    return _with_misses(joined, tagged)


def _with_misses(joined: DataFrame, tagged: DataFrame) -> DataFrame:
    """Joined rows plus the rows whose key text can match nothing. Those never enter the
    join: as null join keys they would all hash to one shuffle partition."""
    hits = joined.withColumn("found", F.coalesce("found", F.lit(False))).drop("__k")
    misses = (
        tagged.where(F.col("__k").isNull())
        .drop("__k")
        .withColumn("found", F.lit(False))
        .withColumn("value", F.lit(None).cast("string"))
    )
    return hits.unionByName(misses)


def enriched_text(key: Column, value: Column) -> Column:
    """``key, value`` with missing parts rendered as ``null``."""
    return format_pair(key, value)


def unique_key_value(df: DataFrame, key: str, value: str) -> DataFrame:
    """Project two columns as text ``key, value``; a null or repeated key fails the job.

    One aggregation by key both checks and projects; the guard is a filter, so pruning cannot
    remove it.
    """
    grouped = df.groupBy(F.col(key).alias("__key")).agg(
        F.count(F.lit(1)).alias("__n"), F.first(F.col(value)).alias("__v")
    )
    guard = (
        F.when(F.col("__key").isNull(), F.raise_error(F.lit(f"lookup query returned a null {key}")))
        .when(
            F.col("__n") > 1,
            F.raise_error(F.concat(F.lit(f"lookup key {key} repeated: "), F.col("__key").cast("string"))),
        )
        .otherwise(F.lit(True))
    )
    return grouped.where(guard).select(
        F.col("__key").cast("string").alias("key"), F.col("__v").cast("string").alias("value")
    )
