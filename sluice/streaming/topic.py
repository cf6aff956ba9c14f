"""A message topic as a stream: its own records, by partition and offset.

``topic_records`` reads any topic that a ``Topic`` object can list and fetch. Spark keeps the offsets
of every partition in the query's checkpoint, so a restarted query goes on after the last record that
it has written. ``FolderTopic`` is a topic kept as files in shared storage, the form in which brokers
archive their logs; for a live broker, give ``Topic`` its client.

A record has the columns of Spark's Kafka source: ``partition``, ``offset``, ``value``, ``timestamp``
and ``headers``. ``decode_messages`` makes message rows of records from either.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from sluice.functions.csvline import strict_long
from sluice.functions.time import parse_iso_instant
from sluice.session import use_utc

RECORDS = "partition int, offset bigint, value binary, timestamp timestamp, headers array<struct<key:string,value:binary>>"
_ARROW_RECORDS = pa.schema(
    [
        ("partition", pa.int32()),
        ("offset", pa.int64()),
        ("value", pa.binary()),
        ("timestamp", pa.timestamp("us", tz="UTC")),
        ("headers", pa.list_(pa.struct([("key", pa.string()), ("value", pa.binary())]))),
    ]
)
#: Records that one task reads at most.
TASK_RECORDS = 500_000


class Topic(ABC):
    """What the stream needs to know of a topic. Objects are sent to the tasks that read."""

    @abstractmethod
    def ranges(self) -> dict[int, tuple[int, int]]:
        """Per partition, the first offset that is still kept and the one that comes next."""

    @abstractmethod
    def fetch(self, partition: int, start: int, end: int) -> Iterator[pa.RecordBatch]:
        """The records of offsets ``start`` to ``end``, without the last, as ``RECORDS``."""


class FolderTopic(Topic):
    """A topic as Parquet files: ``partition=<number>/segment=<first offset>/``, one file in each. Offsets
    have no gaps. A segment counts once all earlier ones are there."""

    def __init__(self, location: str):
        self.location = location
        self._sizes: dict[str, int] = {}

    def _segments(self) -> tuple[fs.FileSystem, dict[int, list[tuple[int, str]]]]:
        if "://" in self.location:
            files, root = fs.FileSystem.from_uri(self.location)
        else:
            files, root = fs.LocalFileSystem(), self.location.removeprefix("file:")
        found: dict[int, list[tuple[int, str]]] = {}
        for item in files.get_file_info(fs.FileSelector(root, allow_not_found=True, recursive=True)):
            names = dict(part.split("=", 1) for part in item.path.split("/")[-3:-1] if "=" in part)
            if item.path.endswith(".parquet") and names.keys() == {"partition", "segment"}:
                found.setdefault(int(names["partition"]), []).append((int(names["segment"]), item.path))
        return files, {partition: sorted(own) for partition, own in found.items()}

    def ranges(self) -> dict[int, tuple[int, int]]:
        files, segments = self._segments()
        out = {}
        for partition, own in segments.items():
            first = end = own[0][0]
            for start, path in own:
                if start != end:
                    break
                if path not in self._sizes:
                    self._sizes[path] = pq.read_metadata(path, filesystem=files).num_rows
                end += self._sizes[path]
            out[partition] = (first, end)
        return out

    def fetch(self, partition: int, start: int, end: int) -> Iterator[pa.RecordBatch]:
        files, segments = self._segments()
        own = segments.get(partition, [])
        for i, (first, path) in enumerate(own):
            if first < end and (i + 1 == len(own) or own[i + 1][0] > start):
                with files.open_input_file(path) as source:
                    for batch in pq.ParquetFile(source).iter_batches(10_000):
                        skip, count = max(0, start - first), min(end - first, batch.num_rows)
                        if count > skip:
                            yield batch.slice(skip, count - skip)
                        first += batch.num_rows


def write_segments(records: DataFrame, location: str, segment_records: int = 100_000) -> None:
    """Add records (``RECORDS``) to a topic kept in a folder. Offsets start at a multiple of
    ``segment_records`` there, and leave no gaps."""
    segment = F.col("offset") - F.col("offset") % segment_records
    (
        records.withColumn("segment", segment)
        .repartition("partition", "segment")
        .sortWithinPartitions("partition", "segment", "offset")
        .write.mode("append")
        .option("maxRecordsPerFile", 0)
        .partitionBy("partition", "segment")
        .parquet(location)
    )


@dataclass
class _Range(InputPartition):
    partition: int
    start: int
    end: int


class _TopicReader(DataSourceStreamReader):
    def __init__(self, topic: Topic, task_records: int):
        self.topic, self.task_records = topic, task_records

    def initialOffset(self) -> dict:
        return {str(p): first for p, (first, _) in self.topic.ranges().items()}

    def latestOffset(self) -> dict:
        return {str(p): end for p, (_, end) in self.topic.ranges().items()}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        kept, out = self.topic.ranges(), []
        for name, last in end.items():
            first = kept.get(int(name), (last, last))[0]
            at = start.get(name, first)
            if at < last and (at < first or int(name) not in kept) or at > last:
                raise RuntimeError(f"partition {name} of the topic no longer has its records from offset {at} to {last}")
            out += [_Range(int(name), s, min(last, s + self.task_records)) for s in range(at, last, self.task_records)]
        return out

    def read(self, partition: _Range) -> Iterator[pa.RecordBatch]:
        count = 0
        for batch in self.topic.fetch(partition.partition, partition.start, partition.end):
            columns = [pa.array([partition.partition] * batch.num_rows, pa.int32())]
            columns += [batch[field.name].cast(field.type) for field in list(_ARROW_RECORDS)[1:]]
            count += batch.num_rows
            yield pa.RecordBatch.from_arrays(columns, schema=_ARROW_RECORDS)
        if count != partition.end - partition.start:
            raise RuntimeError(f"{partition} gave {count} records")


def topic_records(spark: SparkSession, topic: Topic, task_records: int = TASK_RECORDS) -> DataFrame:
    """The records of ``topic`` as a stream, from the oldest that is kept. Records that were removed from
    the topic before the stream has read them stop it, instead of going missing."""
    use_utc(spark)

    class Records(DataSource):
        @classmethod
        def name(cls) -> str:
            return "topic_records"

        def schema(self) -> str:
            return RECORDS

        def streamReader(self, schema) -> DataSourceStreamReader:
            return _TopicReader(topic, task_records)

    spark.dataSource.register(Records)
    return spark.readStream.format("topic_records").load()


def header(name: str) -> Column:
    """The text of a record's header; of repeated ones, the last."""
    own = F.filter("headers", lambda h: h["key"] == name)
    return F.try_element_at(own, F.lit(-1))["value"].cast("string")


def decode_messages(records: DataFrame) -> DataFrame:
    """Message rows of topic records. The value is the payload; ``msg_id``, ``received_at`` (ISO-8601, UTC),
    ``attempt`` and ``source`` are headers. ``reason`` names what can't be decoded, else it is null."""
    payload, source = F.col("value").cast("string"), header("source")
    fields = {
        "msg_id": strict_long(header("msg_id")),
        "received_at": parse_iso_instant(header("received_at")),
        "attempt": strict_long(header("attempt")).try_cast("int"),
    }
    reason = F.when(~F.is_valid_utf8(payload), "value").when(~F.is_valid_utf8(source), "source")
    for name, value in fields.items():
        reason = reason.when(value.isNull(), name)
    return records.select(
        "*",
        fields["msg_id"].alias("msg_id"),
        F.col("timestamp").alias("publish_ts"),
        fields["received_at"].alias("received_at"),
        payload.alias("payload"),
        source.alias("source"),
        fields["attempt"].alias("attempt"),
        reason.alias("reason"),
    )
