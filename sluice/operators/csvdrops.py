"""CSV drops: files of ``event_id,message`` lines that arrive, and sometimes arrive again
under the same name. Lines are rows ``file_uri, arrived_at, line_no, raw_line``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.functions.csvline import field_value, has_two_fields, raw_field, strict_long

# The event table's CSV schema file: a JSON list of warehouse fields.
EVENT_SCHEMA_JSON = '[{"name": "event_id", "type": "INT64"}, {"name": "message", "type": "STRING"}]'


def versions(lines: DataFrame) -> DataFrame:
    """One row per version ``(file_uri, arrived_at)`` with its number of ``lines``."""
    return lines.groupBy("file_uri", "arrived_at").agg(F.count(F.lit(1)).alias("lines"))


def pick_version(lines: DataFrame, first: bool = True) -> DataFrame:
    """Lines of each file's first (or latest) version only.

    The version choice is an aggregate over the small per-version table, joined back on
    ``(file_uri, arrived_at)``.
    """
    pick = F.min("arrived_at") if first else F.max("arrived_at")
    chosen = versions(lines).groupBy("file_uri").agg(pick.alias("arrived_at"))
    return lines.join(chosen, ["file_uri", "arrived_at"], "left_semi")


def rewritten_files(lines: DataFrame) -> DataFrame:
    """Files that arrived under the same name more than once, with first and last versions."""
    v = versions(lines)
    return (
        v.groupBy("file_uri")
        .agg(
            F.count(F.lit(1)).cast("int").alias("versions"),
            F.min("arrived_at").alias("first_arrival"),
            F.max("arrived_at").alias("last_arrival"),
            F.min_by("lines", "arrived_at").alias("first_lines"),
            F.max_by("lines", "arrived_at").alias("last_lines"),
        )
        .where(F.col("versions") >= 2)
    )


def parse_lines(lines: DataFrame, schema: T.StructType, line: str = "raw_line") -> DataFrame:
    """Type two-field CSV lines by ``schema`` (integer then text, as in the schema file).

    Empty lines are skipped. Adds the schema's columns and ``reason``: ``field_count`` when the
    line does not have exactly two fields, ``bad_<field>`` when an integer field is not an
    optional '-' and digits within 64 bits, null for good lines.
    """
    if len(schema.fields) != 2:
        raise ValueError("CSV drops carry exactly two fields")
    raw = F.col(line)
    nonempty = lines.where(raw != "")
    two = has_two_fields(raw)
    typed = []
    reason = F.when(~two, F.lit("field_count"))
    for i, f in enumerate(schema.fields, start=1):
        text = field_value(raw_field(raw, i))
        if isinstance(f.dataType, T.LongType):
            value = strict_long(text)
            reason = reason.when(value.isNull(), F.lit(f"bad_{f.name}"))
        elif isinstance(f.dataType, T.StringType):
            value = text
        else:
            value = text.try_cast(f.dataType)
            reason = reason.when(text.isNotNull() & value.isNull(), F.lit(f"bad_{f.name}"))
        typed.append(F.when(two, value).alias(f.name))
    return nonempty.select("*", *typed, reason.alias("reason"))


def good_rows(parsed: DataFrame, schema: T.StructType, strict: bool = False) -> DataFrame:
    """Good lines only; ``strict`` fails the job on the first bad line instead."""
    if strict:
        guard = F.when(
            F.col("reason").isNotNull(),
            F.raise_error(
                F.concat(
                    F.lit("bad CSV line "),
                    F.col("file_uri"),
                    F.lit(":"),
                    F.col("line_no").cast("string"),
                    F.lit(" "),
                    F.col("reason"),
                )
            ),
        ).otherwise(F.lit(True))
        parsed = parsed.where(guard)
    else:
        parsed = parsed.where(F.col("reason").isNull())
    return parsed.select("file_uri", "line_no", *[f.name for f in schema.fields])


def bad_rows(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNotNull()).select(
        "file_uri", "arrived_at", "line_no", "raw_line", "reason"
    )
