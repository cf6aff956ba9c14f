"""Jobs over the nested station feed (``station_feed``)."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.time import iso_instant_text
from sluice.operators import stations
from sluice.sinks import tables
from sluice.session import fresh_location
from sluice.sources.files import schema_from_json_fields
from sluice.sources.tables import read_table


def _feed(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "station_feed")


def station_feed_flatten(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every member of every station object as ``position, key, value`` rows, written to a
    table and read back; bad lines go to the quarantine table."""
    feed = _feed(spark, base_dir)
    flat = stations.flatten(feed)
    table = tables.new_table(spark, "station_members")
    tables.append(flat, table, create_schema=flat.schema)
    bad = stations.bad_lines(feed)
    quarantine = tables.new_table(spark, "station_quarantine")
    tables.append(bad, quarantine, create_schema=bad.schema)
    return tables.read(spark, table)


def station_bad_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feed lines that are not station documents, with the reason."""
    return stations.bad_lines(_feed(spark, base_dir))


STATION_BAD_LINES_SQL = """
SELECT feed_id, fetched_at,
       CASE WHEN NOT coalesce(json_valid(body), false) OR trim(body) = '' THEN 'malformed' ELSE 'missing_stations' END AS reason,
       body
FROM station_feed
WHERE NOT coalesce(json_valid(body), false) OR trim(body) = ''
   OR coalesce(json_type(body, '$.data.stations'), '') <> 'ARRAY'
   OR json_type(body) <> 'OBJECT' OR json_type(body, '$.data') <> 'OBJECT'
"""


#: The schema file of the typed station table.
STATION_SCHEMA_JSON = """[
  {"name": "id", "type": "STRING"}, {"name": "name", "type": "STRING"},
  {"name": "bikes", "type": "INT64"}, {"name": "docks", "type": "INT64"},
  {"name": "lat", "type": "FLOAT64"}, {"name": "lon", "type": "FLOAT64"},
  {"name": "ok", "type": "BOOL"}, {"name": "tags", "type": "STRING", "mode": "REPEATED"},
  {"name": "meta", "type": "RECORD", "fields": [{"name": "fw", "type": "STRING"}, {"name": "zone", "type": "INT64"}]}
]"""


def load_typed_stations(feed: DataFrame, schema_json: str, table: tables.Table, quarantine: tables.Table) -> None:
    """Append one row per station report, typed by a schema file, and set aside the stations that don't fit,
    with field and reason."""
    judged = stations.typed_stations(feed, schema_from_json_fields(schema_json)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        good = judged.where("reason IS NULL").select("feed_id", "fetched_at", F.col("position").cast("int"), "row.*")
        bad = judged.where("reason IS NOT NULL").select(
            "feed_id", "fetched_at", F.col("position").cast("int"), "field", "reason", F.to_json("element").alias("station")
        )
        tables.append(good, table, create_schema=good.schema)
        tables.append(bad, quarantine, create_schema=bad.schema)
    finally:
        judged.unpersist()


def station_typed_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """The station feed as a typed table with a repeated and a nested column."""
    table, quarantine = tables.new_table(spark, "typed_stations"), tables.new_table(spark, "station_misfits")
    load_typed_stations(_feed(spark, base_dir), STATION_SCHEMA_JSON, table, quarantine)
    return tables.read(spark, table)


def peek_first_station(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fields of the first station of the first usable document."""
    return stations.first_station(_feed(spark, base_dir))


def station_field_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    """Member names of station objects with their frequency and JSON types."""
    return stations.field_catalog(_feed(spark, base_dir))


def station_latest_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest known value of every field of every station, merged into a table keyed by
    station and field, read back."""
    location = fresh_location(spark, "station_values")
    stations.merge_latest_values(_feed(spark, base_dir), location)
    return stations.latest_values(spark, location)


def fetch_time_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fetch instants as ISO-8601 UTC text with six fraction digits."""
    return _feed(spark, base_dir).select("feed_id", iso_instant_text("fetched_at").alias("fetched_text"))


ISO_INSTANT_TEXT_SQL = """
SELECT feed_id, strftime(fetched_at, '%Y-%m-%dT%H:%M:%S.%fZ') AS fetched_text FROM station_feed
"""


def station_hourly_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per station and hour: reports, share reporting ok, mean bikes and docks."""
    return stations.hourly_status(_feed(spark, base_dir))


def station_unchanged_bikes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per station and day: reports with a bikes count and how many repeat the previous one."""
    return stations.unchanged_bikes_per_day(_feed(spark, base_dir))


def station_longest_unchanged_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per station: the longest run of consecutive reports repeating the bikes count."""
    return stations.longest_unchanged_run(_feed(spark, base_dir))
