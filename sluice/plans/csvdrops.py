"""Jobs over CSV drops (``csv_drops``): files of ``event_id,message`` lines that arrive and
are sometimes rewritten under the same name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.operators import csvdrops
from sluice.operators.multisets import applied, differences
from sluice.session import fresh_location
from sluice.sinks import tables
from sluice.sources.files import schema_from_json_fields
from sluice.sources.tables import read_table

EVENT_SCHEMA = schema_from_json_fields(csvdrops.EVENT_SCHEMA_JSON)

# The two-field line pattern and the event id rule, in DuckDB SQL.
_PARSED_SQL = """
(SELECT *, regexp_matches(raw_line, '^("(?:[^"]|"")*"|[^",][^,]*|),("(?:[^"]|"")*"|[^",][^,]*|)$') AS two,
        regexp_extract(raw_line, '^("(?:[^"]|"")*"|[^",][^,]*|),("(?:[^"]|"")*"|[^",][^,]*|)$', 1) AS f1,
        regexp_extract(raw_line, '^("(?:[^"]|"")*"|[^",][^,]*|),("(?:[^"]|"")*"|[^",][^,]*|)$', 2) AS f2
 FROM lines WHERE raw_line <> '')
"""
_TYPED_SQL = (
    """
(SELECT file_uri, arrived_at, line_no, raw_line,
        CASE WHEN NOT two THEN 'field_count'
             WHEN NOT regexp_matches(v1, '^-?[0-9]+$') OR TRY_CAST(v1 AS BIGINT) IS NULL THEN 'bad_event_id' END AS reason,
        TRY_CAST(v1 AS BIGINT) AS event_id, v2 AS message
 FROM (SELECT *,
         CASE WHEN f1 LIKE '"%' THEN replace(f1[2:-2], '""', '"') WHEN f1 = '' THEN NULL ELSE f1 END AS v1,
         CASE WHEN f2 LIKE '"%' THEN replace(f2[2:-2], '""', '"') WHEN f2 = '' THEN NULL ELSE f2 END AS v2
       FROM """
    + _PARSED_SQL
    + "))"
)


def _version_sql(first: bool) -> str:
    agg = "min" if first else "max"
    return (
        "WITH lines AS (SELECT d.* FROM csv_drops d JOIN (SELECT file_uri, "
        + agg
        + "(arrived_at) AS arrived_at FROM csv_drops GROUP BY file_uri) v "
        "USING (file_uri, arrived_at)) "
    )


def _drops(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "csv_drops")


def csv_bad_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines of the ingested (first) versions that do not fit the schema, with the reason,
    written to a quarantine table and read back."""
    parsed = csvdrops.parse_lines(csvdrops.pick_version(_drops(spark, base_dir), first=True), EVENT_SCHEMA)
    bad = csvdrops.bad_rows(parsed)
    table = tables.new_table(spark, "csv_quarantine")
    tables.append(bad, table, create_schema=bad.schema)
    return tables.read(spark, table)


CSV_BAD_ROWS_SQL = (
    _version_sql(True)
    + "SELECT file_uri, arrived_at, line_no, raw_line, reason FROM "
    + _TYPED_SQL
    + " WHERE reason IS NOT NULL"
)


def csv_rewritten_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Files that arrived again under the same name."""
    return csvdrops.rewritten_files(_drops(spark, base_dir))


CSV_REWRITTEN_FILES_SQL = """
SELECT file_uri, count(*)::INTEGER AS versions, min(arrived_at) AS first_arrival, max(arrived_at) AS last_arrival,
       arg_min(lines, arrived_at) AS first_lines, arg_max(lines, arrived_at) AS last_lines
FROM (SELECT file_uri, arrived_at, count(*) AS lines FROM csv_drops GROUP BY 1, 2)
GROUP BY file_uri HAVING count(*) >= 2
"""


def load_good_lines(lines: DataFrame, table: tables.Table, strict: bool = False) -> DataFrame:
    """Append the good lines, typed by the event schema, to ``table`` (created when
    missing)."""
    parsed = csvdrops.parse_lines(lines, EVENT_SCHEMA)
    good = csvdrops.good_rows(parsed, EVENT_SCHEMA, strict=strict)
    tables.append(good, table, create_schema=good.schema)
    return good


def csv_load_with_schema_file(spark: SparkSession, base_dir: str) -> DataFrame:
    """The files currently in the folder (each file's latest version) loaded into the event
    table, typed by the schema file; bad lines are left out."""
    table = tables.new_table(spark, "csv_events")
    load_good_lines(csvdrops.pick_version(_drops(spark, base_dir), first=False), table)
    return tables.read(spark, table)


EVENT_KEYS = ["day", "file_uri", "event_id", "message"]


def backfill_corrections(lines: DataFrame, table: tables.Table) -> DataFrame:
    """Bring the event table (``EVENT_KEYS``, partitioned by the ``day`` on which a file first arrived) in line with the last
    versions of files that were rewritten since, and return the changes made.

    The changes are those between the table and the files as they are, so a repeated run finds nothing to do.
    Only days with changes are written anew.
    """
    spark = lines.sparkSession
    rewritten = csvdrops.rewritten_files(lines).select("file_uri", "last_arrival", F.to_date("first_arrival").alias("day"))
    latest = lines.join(rewritten, "file_uri").where("arrived_at = last_arrival")
    parsed = csvdrops.parse_lines(latest, EVENT_SCHEMA)
    loaded = tables.read(spark, table).select(*EVENT_KEYS)
    before = loaded.join(rewritten.select("file_uri"), "file_uri", "left_semi")
    location = fresh_location(spark, "csv_corrections")
    differences(before, parsed.where("reason IS NULL"), EVENT_KEYS).write.parquet(location)
    changes = spark.read.parquet(location)
    days = [r["day"] for r in changes.select("day").distinct().collect()]
    if days:
        # A table can't be read while its days are replaced.
        after = fresh_location(spark, "csv_corrected_days")
        applied(loaded.where(F.col("day").isin(days)), changes, EVENT_KEYS).write.parquet(after)
        tables.overwrite_days(spark.read.parquet(after), table, days)
    return changes


def csv_correction_backfill(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load every file as it first arrived, then correct the table for files that arrived again with other
    lines. The result lists the rows added and removed."""
    lines = _drops(spark, base_dir)
    parsed = csvdrops.parse_lines(csvdrops.pick_version(lines, first=True), EVENT_SCHEMA).where("reason IS NULL")
    rows = parsed.select("file_uri", "event_id", "message", F.to_date("arrived_at").alias("day"))
    table = tables.new_table(spark, "csv_event_days")
    tables.append(rows.hint("rebalance", "day"), table, create_schema=rows.schema, partition_by=["day"])
    return backfill_corrections(lines, table).drop("day")


CSV_CORRECTION_BACKFILL_SQL = (
    "WITH lines AS (SELECT * FROM csv_drops), good AS (SELECT file_uri, arrived_at, event_id, message FROM "
    + _TYPED_SQL
    + """ WHERE reason IS NULL),
v AS (SELECT file_uri, min(arrived_at) AS first, max(arrived_at) AS last FROM csv_drops GROUP BY 1),
n AS (SELECT file_uri, event_id, message, (sum((arrived_at = last)::INT) - sum((arrived_at = first)::INT))::BIGINT AS n
      FROM good JOIN v USING (file_uri) WHERE first < last GROUP BY ALL)
SELECT file_uri, event_id, message, CASE WHEN n > 0 THEN 'add' ELSE 'remove' END AS action, abs(n) AS copies FROM n WHERE n <> 0
"""
)


CSV_LOAD_WITH_SCHEMA_FILE_SQL = (
    _version_sql(False)
    + "SELECT file_uri, line_no, event_id, message FROM "
    + _TYPED_SQL
    + " WHERE reason IS NULL"
)

CSV_ARRIVAL_INGEST_SQL = (
    _version_sql(True)
    + "SELECT file_uri, line_no, event_id, message FROM "
    + _TYPED_SQL
    + " WHERE reason IS NULL"
)
