"""CSV files typed by a schema file, whatever its columns are.

Spark's CSV reader finds the records, so quoted fields may hold commas, quotes and line breaks. It
gives every field as text; the schema's types are then applied strictly, and a record with a field that
doesn't fit is set aside with the column and the reason. The same functions serve batch reads and
streams of arriving files.

An empty field is null, except that a quoted one is empty text in a text column. A quote opens a field
only as its first character; a quote that is never closed takes in the rest of its file.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.readwriter import DataFrameReader
from pyspark.sql.streaming import DataStreamReader

from sluice.functions.typed import from_text
from sluice.session import use_utc
from sluice.streaming.sources import MAX_FILE_AGE


def _texts(reader: DataFrameReader | DataStreamReader, paths: str | list[str], schema: T.StructType, header: bool, line_sep: str) -> DataFrame:
    """Every record's fields as text, typed and judged: ``file_uri``, ``row`` (a struct of the schema), ``column``
    and ``reason`` of the first field that doesn't fit, and the whole ``record``."""
    # Stands for a quoted empty field; no file can hold it by chance.
    empty = uuid.uuid4().hex
    names = [f"c{i}" for i in range(len(schema.fields))]
    texts = (
        reader.schema(T.StructType([T.StructField(n, T.StringType()) for n in [*names, "broken"]]))
        .option("multiLine", "true")
        .option("lineSep", line_sep)
        .option("header", str(header).lower())
        .option("enforceSchema", "true")
        .option("escape", '"')
        .option("nullValue", "")
        .option("emptyValue", empty)
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", "broken")
        .csv(paths)
    )
    values, reasons = [], [F.when(F.col("broken").isNotNull(), F.struct(F.lit(None).cast("string").alias("column"), F.lit("field_count").alias("reason")))]
    for name, field in zip(names, schema.fields, strict=True):
        if isinstance(field.dataType, T.StringType):
            text = F.when(F.col(name) == empty, "").otherwise(F.col(name))
        else:
            text = F.nullif(F.col(name), F.lit(empty))
        value = from_text(text, field.dataType)
        values.append(value.alias(field.name))
        wrong = F.when(text.isNotNull() & value.isNull(), F.lit("bad_value"))
        if not field.nullable:
            wrong = F.when(text.isNull(), F.lit("missing")).otherwise(wrong)
        reasons.append(F.when(wrong.isNotNull(), F.struct(F.lit(field.name).alias("column"), wrong.alias("reason"))))
    shown = F.to_json(F.array(*[F.when(F.col(n) == empty, "").otherwise(F.col(n)) for n in names]))
    return texts.select(
        F.col("_metadata.file_path").alias("file_uri"),
        F.struct(*values).alias("row"),
        F.coalesce(*reasons).alias("wrong"),
        F.coalesce("broken", shown).alias("record"),
    ).select("file_uri", "row", "wrong.column", "wrong.reason", "record")


def read_records(
    spark: SparkSession, paths: str | Sequence[str], schema: T.StructType, header: bool = False, line_sep: str = "\n"
) -> DataFrame:
    """The records of CSV files or folders, typed by ``schema``."""
    use_utc(spark)
    return _texts(spark.read, [paths] if isinstance(paths, str) else list(paths), schema, header, line_sep)


def stream_records(
    spark: SparkSession, path: str, schema: T.StructType, header: bool = False, line_sep: str = "\n", max_files_per_trigger: int = 1000
) -> DataFrame:
    """The records of CSV files as they arrive in a folder, each file once."""
    use_utc(spark)
    reader = spark.readStream.option("maxFileAge", MAX_FILE_AGE).option("maxFilesPerTrigger", max_files_per_trigger)
    return _texts(reader, path, schema, header, line_sep)


def good_rows(records: DataFrame, strict: bool = False) -> DataFrame:
    """The rows of good records, with the schema's columns only. ``strict``: a bad record fails its file, of
    which nothing is loaded then."""
    good = records.where("reason IS NULL")
    if strict:
        failed = records.where("reason IS NOT NULL").select("file_uri").distinct()
        good = good.join(failed, "file_uri", "left_anti")
    return good.select("row.*")


def bad_records(records: DataFrame) -> DataFrame:
    return records.where("reason IS NOT NULL").select("file_uri", "column", "reason", "record")
