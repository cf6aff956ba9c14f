"""Streaming sources."""

from __future__ import annotations

import math
import time
from collections.abc import Iterator
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from sluice.session import use_utc

#: Far beyond the age of any file: by default a stream skips files a week older than the newest,
#: and forgets which of them it has read.
MAX_FILE_AGE = "36500d"
#: Most tasks that look up the files of a batch. By default, each of up to 10,000 files has a task of its own, which takes longer
#: than reading it.
LISTING_TASKS = 64


def file_stream(
    spark: SparkSession,
    path: str,
    schema: T.StructType | str,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
    **options: str,
) -> DataFrame:
    """New files of ``path`` as a stream, oldest first. A file is read once: a later file
    with the same name is not read again. That holds for files of any age, for which the
    checkpoint remembers the path of every file read."""
    use_utc(spark)
    spark.conf.set("spark.sql.sources.parallelPartitionDiscovery.parallelism", str(LISTING_TASKS))
    reader = spark.readStream.format(fmt).schema(schema).option("maxFileAge", MAX_FILE_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load(path)


def text_file_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Whole text files as they arrive: ``file_uri, arrived_at, line_no, line`` per line.

    Each new file is read whole by one task, split on line breaks and numbered from 1;
    ``arrived_at`` is the file's modification time.
    """
    raw = file_stream(spark, path, "value string", "text", max_files_per_trigger, wholetext="true")
    lines = raw.select(
        F.col("_metadata.file_path").alias("file_uri"),
        F.col("_metadata.file_modification_time").alias("arrived_at"),
        F.posexplode(F.split(F.regexp_replace("value", "\n$", ""), "\n", -1)).alias("pos", "line"),
    )
    return lines.select(
        "file_uri",
        "arrived_at",
        (F.col("pos") + 1).cast("int").alias("line_no"),
        F.regexp_replace("line", "\r$", "").alias("raw_line"),
    )


class _Ticks(DataSourceStreamReader):
    """The offset is the number of ticks so far."""

    def __init__(self, start: float, every_s: int, count: int | None):
        self.start, self.every_s, self.count = start, every_s, count

    def initialOffset(self) -> dict:
        return {"ticks": 0}

    def latestOffset(self) -> dict:
        due = max(0, int((time.time() - self.start) // self.every_s) + 1)
        return {"ticks": due if self.count is None else min(due, self.count)}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        return [InputPartition((start["ticks"], end["ticks"]))] if start != end else []

    def read(self, partition: InputPartition) -> Iterator[tuple]:
        for i in range(*partition.value):
            yield (datetime.fromtimestamp(self.start + i * self.every_s, timezone.utc),)


def tick_stream(spark: SparkSession, start: datetime, every_s: int, end: datetime | None = None) -> DataFrame:
    """A row (``tick timestamp``) every ``every_s`` seconds from ``start``, each once its time has come, up to
    ``end`` without it."""
    use_utc(spark)
    count = None if end is None else max(0, math.ceil((end - start).total_seconds() / every_s))

    class Ticks(DataSource):
        @classmethod
        def name(cls) -> str:
            return "ticks"

        def schema(self) -> str:
            return "tick timestamp"

        def streamReader(self, schema) -> DataSourceStreamReader:
            return _Ticks(start.timestamp(), every_s, count)

    spark.dataSource.register(Ticks)
    return spark.readStream.format("ticks").load()
