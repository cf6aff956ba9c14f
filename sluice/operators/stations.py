"""Nested station feed: one JSON document per line, ``{"data":{"stations":[{...}, ...]}}``.

Bodies are parsed once into variants. A body is good when it is one JSON object whose
``data`` member is an object holding a ``stations`` array; station objects have keys that are
not known in advance, so their members are listed with ``variant_explode``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.functions import json as J
from sluice.functions.typed import from_json, misfit
from sluice.sinks import keyed

STATIONS_PATH = "$.data.stations"


def parse_feed(feed: DataFrame) -> DataFrame:
    """Adds ``doc`` (variant, null when the body is not one complete JSON value),
    ``stations`` (array of variants, null when missing) and ``reason`` (null for good rows,
    else ``malformed`` or ``missing_stations``)."""
    J.allow_repeated_names(feed.sparkSession)
    parsed = feed.withColumn("doc", J.parse("body"))
    with_stations = parsed.withColumn("stations", J.array_at(F.col("doc"), STATIONS_PATH))
    reason = (
        F.when(F.col("doc").isNull(), F.lit("malformed"))
        .when(F.col("stations").isNull(), F.lit("missing_stations"))
    )
    return with_stations.withColumn("reason", reason)


def bad_lines(feed: DataFrame) -> DataFrame:
    """Rows whose body is not a station document, with the reason."""
    return parse_feed(feed).where(F.col("reason").isNotNull()).select(
        "feed_id", "fetched_at", "reason", "body"
    )


def require_good(parsed: DataFrame) -> DataFrame:
    """Strict mode: fail the job on the first bad body. The check sits in a filter, so it runs
    whatever columns are later selected."""
    guard = F.when(
        F.col("reason").isNotNull(),
        F.raise_error(
            F.concat(F.lit("bad station document "), F.col("feed_id").cast("string"), F.lit(": "), F.col("reason"))
        ),
    ).otherwise(F.lit(True))
    return parsed.where(guard)


def station_id(element: F.Column) -> F.Column:
    """The station's ``id`` member when it is a JSON string, else null."""
    sid = F.try_variant_get(element, "$.id", "variant")
    return F.when(J.json_type(sid) == "string", F.try_variant_get(element, "$.id", "string"))


def station_members(parsed: DataFrame, keep: list[str] | None = None, with_id: bool = False) -> DataFrame:
    """One row per member of every object in ``stations``: ``position``, ``key`` and the
    member ``value`` as a variant (plus the object's ``station_id`` when asked). Non-object
    elements contribute nothing."""
    keep = keep or ["feed_id", "fetched_at"]
    # Bad bodies have no stations array. The outer explode keeps them as a row without a
    # position, dropped after the explode: a filter before it would be inlined into the scan
    # and parse every body a second time.
    elements = parsed.select(*keep, F.posexplode_outer("stations").alias("position", "element")).where(
        F.col("position").isNotNull()
    )
    if with_id:
        elements = elements.withColumn("station_id", station_id(F.col("element")))
        keep = keep + ["station_id"]
    spark = parsed.sparkSession
    members = elements.lateralJoin(spark.tvf.variant_explode(F.col("element").outer()))
    return members.where(F.col("key").isNotNull()).select(
        *keep, F.col("position").cast("int").alias("position"), "key", F.col("value").alias("v")
    )


def flatten(feed: DataFrame, strict: bool = False) -> DataFrame:
    """``feed_id, fetched_at, position, key, value`` rows for every station member; bad bodies
    give no rows (or fail the job when ``strict``)."""
    parsed = parse_feed(feed)
    if strict:
        parsed = require_good(parsed)
    return station_members(parsed).select(
        "feed_id", "fetched_at", "position", "key", J.value_text(F.col("v")).alias("value")
    )


def field_catalog(feed: DataFrame) -> DataFrame:
    """Per member name: how many station objects carry it and the sorted JSON types seen."""
    members = station_members(parse_feed(feed), keep=["feed_id"])
    return members.groupBy("key").agg(
        F.count(F.lit(1)).alias("objects"),
        F.array_sort(F.collect_set(J.json_type(F.col("v")))).alias("types"),
    )


def _values_table(location: str) -> keyed.KeyedTable:
    return keyed.KeyedTable(location, ("station_id", "key"), ("fetched_at", "feed_id", "position"))


def merge_latest_values(feed: DataFrame, location: str) -> None:
    """Merge the fields of every station into the table of current values at ``location``: the latest by
    ``(fetched_at, feed_id, position)`` stays, and a field that a later document lacks keeps its value.

    Only objects whose ``id`` member is a string take part. A station present in every document is
    reduced before the shuffle.
    """
    members = station_members(parse_feed(feed), with_id=True)
    fields = members.where(F.col("station_id").isNotNull() & (F.col("key") != "id"))
    values = fields.select("station_id", "key", J.value_text(F.col("v")).alias("value"), "feed_id", "fetched_at", "position")
    keyed.merge(values, _values_table(location))


def latest_values(spark: SparkSession, location: str) -> DataFrame:
    """The current value of every field of every station."""
    return keyed.read(spark, _values_table(location)).select("station_id", "key", "value", "feed_id", "fetched_at")


def first_station(feed: DataFrame) -> DataFrame:
    """Members of the first station of the first usable document (smallest ``feed_id`` whose
    stations array is non-empty and starts with an object)."""
    parsed = parse_feed(feed).where(F.col("reason").isNull())
    first = parsed.select(
        "feed_id",
        "fetched_at",
        F.array(F.get(F.col("stations"), 0)).alias("stations"),
        F.lit(None).cast("string").alias("reason"),
    ).where(J.json_type(F.get(F.col("stations"), 0)) == "object")
    chosen = first.orderBy("feed_id").limit(1)
    return station_members(chosen).select(
        "feed_id", "key", J.value_text(F.col("v")).alias("value")
    )


def station_objects(feed: DataFrame) -> DataFrame:
    """One row per station object of the good documents: ``feed_id, fetched_at, position,
    station_id`` and the object as a variant ``element``."""
    elements = parse_feed(feed).select(
        "feed_id", "fetched_at", F.posexplode_outer("stations").alias("position", "element")
    ).where(F.col("position").isNotNull())
    return elements.where(J.json_type(F.col("element")) == "object").withColumn(
        "station_id", station_id(F.col("element"))
    )


def _number(element: F.Column, path: str) -> F.Column:
    """A member as a double when it is a number or text holding a number, else null."""
    return F.try_variant_get(element, path, "double")


def hourly_status(feed: DataFrame) -> DataFrame:
    """Per station and hour of fetching: reports, share of reports saying ``ok`` among those
    that say either way, and mean bikes and docks (numbers given as text count)."""
    from sluice.functions.time import window_start

    objs = station_objects(feed).where(F.col("station_id").isNotNull())
    ok_v = F.try_variant_get(F.col("element"), "$.ok", "variant")
    ok = F.when(J.json_type(ok_v) == "boolean", F.try_variant_get(F.col("element"), "$.ok", "boolean"))
    return objs.groupBy("station_id", window_start("fetched_at", 3600).alias("hour")).agg(
        F.count(F.lit(1)).alias("reports"),
        F.try_divide(F.count_if(ok), F.count(ok)).alias("ok_share"),
        F.avg(_number(F.col("element"), "$.bikes")).alias("mean_bikes"),
        F.avg(_number(F.col("element"), "$.docks")).alias("mean_docks"),
    )


def unchanged_bikes_per_day(feed: DataFrame) -> DataFrame:
    """Per station and UTC day: reports carrying a bikes count, and how many repeat the
    station's previous count (a run of repeats hints at a stale sensor).

    Reports are ordered per station by ``(fetched_at, feed_id, position)``. The comparison
    with the previous report runs in windows per station and hour, so a station present in
    every document is split by hour; the first report of an hour is compared with the last
    report of the station's previous hour, taken from a per-hour summary (one row per station
    and hour).
    """
    from pyspark.sql import Window

    from sluice.functions.time import window_start

    objs = station_objects(feed).where(F.col("station_id").isNotNull())
    reports = objs.select(
        "station_id",
        "feed_id",
        "fetched_at",
        "position",
        _number(F.col("element"), "$.bikes").alias("bikes"),
        window_start("fetched_at", 3600).alias("hour"),
    ).where(F.col("bikes").isNotNull())
    order = F.struct("fetched_at", "feed_id", "position")
    in_hour = Window.partitionBy("station_id", "hour").orderBy("fetched_at", "feed_id", "position")
    with_prev = reports.withColumn("prev", F.lag("bikes").over(in_hour))
    last_per_hour = reports.groupBy("station_id", "hour").agg(F.max_by("bikes", order).alias("last"))
    hours = Window.partitionBy("station_id").orderBy("hour")
    carried = last_per_hour.select(
        "station_id", "hour", F.lag("last").over(hours).alias("carried")
    )
    compared = with_prev.join(carried, ["station_id", "hour"], "left").withColumn(
        "prev", F.coalesce("prev", "carried")
    )
    return compared.groupBy("station_id", F.to_date("fetched_at").alias("day")).agg(
        F.count(F.lit(1)).alias("reports"),
        F.count_if(F.col("bikes") == F.col("prev")).alias("unchanged"),
    ).withColumn("unchanged_share", F.try_divide(F.col("unchanged"), F.col("reports")))


def longest_unchanged_run(feed: DataFrame) -> DataFrame:
    """Per station: the longest run of consecutive reports repeating the previous bikes count.

    Runs are measured inside each (station, hour) first: leading and trailing runs, the best
    inner run and whether the whole hour repeats. The hours of a station (one small row each)
    are then folded in time order, joining a trailing run with the next hour's leading run.
    No step holds more than one station-hour of reports or one station's hourly summaries.
    """
    from pyspark.sql import Window

    from sluice.functions.time import window_start

    objs = station_objects(feed).where(F.col("station_id").isNotNull())
    reports = objs.select(
        "station_id",
        "feed_id",
        "fetched_at",
        "position",
        _number(F.col("element"), "$.bikes").alias("bikes"),
        window_start("fetched_at", 3600).alias("hour"),
    ).where(F.col("bikes").isNotNull())
    order = F.struct("fetched_at", "feed_id", "position")
    in_hour = Window.partitionBy("station_id", "hour").orderBy("fetched_at", "feed_id", "position")
    last_per_hour = reports.groupBy("station_id", "hour").agg(F.max_by("bikes", order).alias("last"))
    carried = last_per_hour.select(
        "station_id", "hour", F.lag("last").over(Window.partitionBy("station_id").orderBy("hour")).alias("carried")
    )
    flagged = (
        reports.withColumn("prev", F.lag("bikes").over(in_hour))
        .join(carried, ["station_id", "hour"], "left")
        .withColumn("same", F.coalesce(F.col("bikes") == F.coalesce("prev", "carried"), F.lit(False)))
        .withColumn("i", F.row_number().over(in_hour))
        .withColumn("breaks", F.sum(F.when(F.col("same"), 0).otherwise(1)).over(in_hour))
    )
    runs = flagged.where(F.col("same")).groupBy("station_id", "hour", "breaks").agg(F.count(F.lit(1)).alias("run"))
    sizes = flagged.groupBy("station_id", "hour").agg(
        F.count(F.lit(1)).alias("n"), F.max("breaks").alias("last_break")
    )
    per_hour = (
        sizes.join(runs, ["station_id", "hour"], "left")
        .groupBy("station_id", "hour", "n", "last_break")
        .agg(
            F.coalesce(F.max("run"), F.lit(0)).alias("best"),
            F.coalesce(F.max(F.when(F.col("breaks") == 0, F.col("run"))), F.lit(0)).alias("lead"),
            F.coalesce(F.max(F.when(F.col("breaks") == F.col("last_break"), F.col("run"))), F.lit(0)).alias("trail"),
        )
    )
    hours = per_hour.groupBy("station_id").agg(
        F.array_sort(F.collect_list(F.struct("hour", "n", "lead", "trail", "best"))).alias("hours")
    )
    zero = F.struct(F.lit(0).cast("long").alias("cur"), F.lit(0).cast("long").alias("best"))

    def step(acc, h):
        whole = h["lead"] == h["n"]
        joined = acc["cur"] + h["lead"]
        cur = F.when(whole, acc["cur"] + h["n"]).otherwise(h["trail"])
        best = F.greatest(acc["best"], joined, h["best"], cur)
        return F.struct(cur.cast("long").alias("cur"), best.cast("long").alias("best"))

    return hours.select("station_id", F.aggregate("hours", zero, step)["best"].alias("longest_run"))


def typed_stations(feed: DataFrame, schema: T.StructType) -> DataFrame:
    """One row per element of ``stations`` in good bodies: ``feed_id``, ``fetched_at``, ``position``, the ``element``,
    its ``row`` typed by ``schema``, and ``field`` and ``reason`` where it doesn't fit. A further array level
    or any other value in place of a station has the reason ``not_an_object``."""
    elements = parse_feed(feed).select(
        "feed_id", "fetched_at", F.posexplode_outer("stations").alias("position", "element")
    ).where(F.col("position").isNotNull())
    station = J.object_at(F.col("element"), "$")
    judged = elements.withColumn("field", F.when(station, misfit(F.col("element"), schema))).withColumn(
        "reason", F.when(~F.coalesce(station, F.lit(False)), "not_an_object").when(F.col("field").isNotNull(), "bad_value")
    )
    return judged.withColumn("row", F.when(F.col("reason").isNull(), from_json(F.col("element"), schema)))
