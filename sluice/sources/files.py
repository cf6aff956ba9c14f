"""File, query and generated sources."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Spark's Avro data source class; the short name "avro" needs the spark-avro package to be
# registered, the class name works wherever the classes are on the class path.
AVRO_FORMAT_CLASS = "org.apache.spark.sql.avro.AvroFileFormat"

# Warehouse column type names of a JSON schema file and their Spark types.
SCHEMA_FILE_TYPES = {
    "INT64": T.LongType(),
    "INTEGER": T.LongType(),
    "INT": T.LongType(),
    "STRING": T.StringType(),
    "FLOAT64": T.DoubleType(),
    "FLOAT": T.DoubleType(),
    "BOOL": T.BooleanType(),
    "BOOLEAN": T.BooleanType(),
    "TIMESTAMP": T.TimestampType(),
    "DATE": T.DateType(),
    "BYTES": T.BinaryType(),
    "DATETIME": T.TimestampNTZType(),
    "NUMERIC": T.DecimalType(38, 9),
}


def _paths(paths: str | Sequence[str]) -> list[str]:
    return [paths] if isinstance(paths, str) else list(paths)


def read_text_lines(
    spark: SparkSession, paths: str | Sequence[str], line_sep: str | None = None
) -> DataFrame:
    """One ``value`` string per line of the files or globs. Lines end at ``\n``, ``\r`` or
    ``\r\n`` unless ``line_sep`` names the one separator."""
    reader = spark.read
    if line_sep is not None:
        reader = reader.option("lineSep", line_sep)
    return reader.text(_paths(paths))


def read_numbered_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Lines with their file and 1-based line number: ``file_uri, arrived_at, line_no, line``.

    Each file is read whole by one task, split on line breaks and numbered; ``arrived_at`` is
    the file's modification time. Meant for many small files such as CSV drops, where line
    numbers matter for quarantine reports.
    """
    raw = spark.read.text(_paths(paths), wholetext=True)
    return raw.select(
        F.col("_metadata.file_path").alias("file_uri"),
        F.col("_metadata.file_modification_time").alias("arrived_at"),
        F.posexplode(F.split(F.regexp_replace("value", "\n$", ""), "\n", -1)).alias("pos", "line"),
    ).select(
        "file_uri",
        "arrived_at",
        (F.col("pos") + 1).cast("int").alias("line_no"),
        F.regexp_replace("line", "\r$", "").alias("line"),
    )


def read_avro(
    spark: SparkSession, paths: str | Sequence[str], reader_schema: str | None = None
) -> DataFrame:
    """Avro container files, optionally through an Avro reader schema (JSON text)."""
    reader = spark.read.format(AVRO_FORMAT_CLASS)
    if reader_schema:
        reader = reader.option("avroSchema", reader_schema)
    return reader.load(_paths(paths))


def read_parquet(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    return spark.read.parquet(*_paths(paths))


def _schema_of_fields(fields: list[dict]) -> T.StructType:
    out = []
    for f in fields:
        kind, mode = f["type"].upper(), f.get("mode", "NULLABLE").upper()
        if kind in ("RECORD", "STRUCT"):
            own = _schema_of_fields(f["fields"])
        elif kind in SCHEMA_FILE_TYPES:
            own = SCHEMA_FILE_TYPES[kind]
        else:
            raise ValueError(f"unknown column type {f['type']!r} for {f['name']!r}")
        if mode == "REPEATED":
            own = T.ArrayType(own)
        out.append(T.StructField(f["name"], own, mode != "REQUIRED"))
    return T.StructType(out)


def schema_from_json_fields(text: str) -> T.StructType:
    """A ``StructType`` from a JSON list of ``{"name", "type"[, "mode"][, "fields"]}`` fields. A repeated
    field is an array, a record a struct of its own fields."""
    return _schema_of_fields(json.loads(text))


def read_schema_file(spark: SparkSession, path: str) -> T.StructType:
    """Read a JSON schema file (a small driver-side document) into a ``StructType``."""
    text = "\n".join(r.value for r in spark.read.text(path).collect())
    return schema_from_json_fields(text)


def read_csv_with_schema_file(
    spark: SparkSession,
    paths: str | Sequence[str],
    schema: T.StructType,
    strict: bool = True,
    header: bool = False,
) -> DataFrame:
    """CSV typed by a given schema; a given schema always wins over inference.

    ``strict`` fails the read on the first line that does not fit; otherwise such lines are
    dropped.
    """
    return (
        spark.read.schema(schema)
        .option("header", str(header).lower())
        .option("mode", "FAILFAST" if strict else "DROPMALFORMED")
        .csv(_paths(paths))
    )


def read_csv_inferred(
    spark: SparkSession, paths: str | Sequence[str], header: bool = False
) -> DataFrame:
    """CSV with column types detected from the data; integer columns widen to bigint."""
    df = spark.read.option("header", str(header).lower()).option("inferSchema", "true").csv(
        _paths(paths)
    )
    return df.select(
        [
            F.col(f.name).cast("long").alias(f.name)
            if isinstance(f.dataType, (T.IntegerType, T.ShortType, T.ByteType))
            else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def read_json_lines(
    spark: SparkSession, paths: str | Sequence[str], schema: T.StructType | str | None = None
) -> DataFrame:
    """One JSON document per line."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(_paths(paths))


def read_sql_query(spark: SparkSession, query: str) -> DataFrame:
    """Rows of a SQL query over the session catalog; a failing query raises at analysis."""
    return spark.sql(query)


def read_sequence(spark: SparkSession, start: int, end: int, partitions: int | None = None) -> DataFrame:
    """Longs in ``[start, end)`` as column ``id``, split across partitions."""
    return spark.range(start, end, numPartitions=partitions)


def read_inline_values(
    spark: SparkSession, rows: Iterable, schema: T.StructType | str
) -> DataFrame:
    """A small collection given in code."""
    return spark.createDataFrame(list(rows), schema)
