"""Message-stream analytics: deduplication, lateness, windows, hot keys and sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sluice.functions.time import epoch_micros, utc_date, window_start

MESSAGE_FIELDS = ["msg_id", "publish_ts", "received_at", "payload", "source", "attempt"]


def first_deliveries(messages: DataFrame) -> DataFrame:
    """One row per ``msg_id``: its row with the smallest ``(received_at, attempt)``, plus
    ``deliveries``, the number of rows with that id. ``min_by`` combines map-side, so a message
    delivered many times does not gather in one task."""
    fields = [c for c in MESSAGE_FIELDS if c != "msg_id"]
    agg = messages.groupBy("msg_id").agg(
        F.min_by(F.struct(*fields), F.struct("received_at", "attempt")).alias("m"),
        F.count(F.lit(1)).cast("int").alias("deliveries"),
    )
    return agg.select("msg_id", *[F.col(f"m.{c}").alias(c) for c in fields], "deliveries")


def lag_micros(messages: DataFrame) -> F.Column:
    return epoch_micros("received_at") - epoch_micros("publish_ts")


def late_messages(messages: DataFrame, max_lag_seconds: int = 60) -> DataFrame:
    """Messages that landed more than ``max_lag_seconds`` after publishing, with ``lag_ms``."""
    lag = lag_micros(messages)
    return messages.where(lag > F.lit(max_lag_seconds * 1_000_000)).select(
        "msg_id",
        "attempt",
        "publish_ts",
        "received_at",
        "payload",
        ((lag - F.pmod(lag, F.lit(1000))) / 1000).cast("long").alias("lag_ms"),
    )


def count_per_key(messages: DataFrame, key: str = "payload") -> DataFrame:
    """Rows and distinct message ids per key, the key compared exactly (null is a group)."""
    return messages.groupBy(key).agg(
        F.count(F.lit(1)).alias("messages"), F.count_distinct("msg_id").alias("distinct_messages")
    )


def tumbling_counts(messages: DataFrame, seconds: int = 20, ts: str = "publish_ts") -> DataFrame:
    """Rows, distinct ids and distinct non-null payloads per epoch-aligned window.

    Each distinct count is its own two-level aggregation (first by window and value, then by
    window), and the per-window results are joined. This shuffles only distinct pairs, where
    a single aggregation with two distinct counts would expand every row three times.
    """
    start = window_start(ts, seconds).alias("window_start")
    by_id = (
        messages.groupBy(start, "msg_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("window_start")
        .agg(F.sum("n").alias("messages"), F.count(F.lit(1)).alias("distinct_messages"))
    )
    by_payload = (
        messages.where(F.col("payload").isNotNull())
        .select(window_start(ts, seconds).alias("window_start"), "payload")
        .distinct()
        .groupBy("window_start")
        .agg(F.count(F.lit(1)).alias("distinct_payloads"))
    )
    joined = by_id.join(by_payload, "window_start", "left")
    return joined.select(
        "window_start",
        (F.col("window_start") + F.expr(f"INTERVAL {seconds} SECONDS")).alias("window_end"),
        "messages",
        "distinct_messages",
        F.coalesce("distinct_payloads", F.lit(0)).cast("long").alias("distinct_payloads"),
    )


def top_keys_per_day(messages: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` payloads with most distinct message ids per UTC day of publishing.

    The rank filter is planned as a window group limit, so each task keeps only its local top
    ``k`` per day before the rows meet in one partition per day.
    """
    counts = (
        messages.where(F.col("payload").isNotNull())
        .groupBy(utc_date("publish_ts").alias("day"), "payload")
        .agg(F.count_distinct("msg_id").alias("messages"))
    )
    w = Window.partitionBy("day").orderBy(F.col("messages").desc(), F.col("payload").asc())
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("day", F.col("rank").cast("int"), "payload", "messages")
    )


def heavy_hitters(messages: DataFrame, share: float = 0.01) -> DataFrame:
    """Payloads carrying at least ``share`` of all rows, with their counts.

    Counts are combined map-side; only keys above the threshold leave the final aggregation.
    """
    counts = (
        messages.where(F.col("payload").isNotNull())
        .groupBy("payload")
        .agg(F.count(F.lit(1)).alias("c"))
    )
    total = messages.agg(F.count(F.lit(1))).scalar()
    return counts.where(F.col("c") >= total * F.lit(share)).select(
        "payload", F.col("c").cast("double").alias("approx_messages")
    )


def distinct_estimate(c: str, lg_nominal_entries: int = 14) -> F.Column:
    """Estimated number of distinct non-null values: a Theta sketch, exact up to
    ``2**lg_nominal_entries`` values and within about ``1/sqrt(2**lg)`` relative error above.
    Sketches merge map-side, so a group of any size costs bounded memory. Values get a fixed
    prefix because the sketch skips empty strings, which are values here."""
    value = F.concat(F.lit("v:"), F.col(c).cast("string"))
    return F.theta_sketch_estimate(F.theta_sketch_agg(value, lg_nominal_entries)).cast("double")


def approx_distinct_per_window(messages: DataFrame, seconds: int = 3600) -> DataFrame:
    """Estimated distinct non-null payloads per window."""
    return messages.groupBy(window_start("publish_ts", seconds).alias("window_start")).agg(
        distinct_estimate("payload").alias("distinct_payloads")
    )


def approx_quantiles(df: DataFrame, value: F.Column, qs: list[float], name: str, accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of ``value``, one row per ``q``."""
    arr = df.agg(F.percentile_approx(value, qs, accuracy).alias("v"))
    return arr.select(
        F.posexplode("v").alias("i", name)
    ).select(
        F.element_at(F.array(*[F.lit(q) for q in qs]), F.col("i") + 1).alias("q"), name
    )
