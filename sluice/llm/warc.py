"""Web archives: pages written as compressed WARC records with an index, and read back by it.

The index is written with the records and comes first in every read: it says where each record
lies and what it holds, so a selection reads only the byte ranges that it needs, in order, and
ranges that lie close together in one go.

Defined results:

* of pages with equal payloads of at least ``revisit_from`` bytes, the one with the smallest
  ``page_id`` is a ``response`` with the payload, the others are ``revisit`` records that name it;
* a null html counts as empty; a null url leaves out the target header; rows whose ``page_id`` is
  null are responses;
* repeated rows get a record each, of the same kind;
* an empty table writes no record; further columns are ignored.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import os
import re
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.staging import staged
from sluice.session import fresh_location
from sluice.sources.tables import read_table

INDEX = "file string, offset bigint, length bigint, page_id bigint, url string, payload_digest string, record_type string"
RECORDS = (
    "page_id bigint, url string, record_type string, refers_to bigint, payload_digest string,"
    " payload_bytes bigint, payload binary"
)
#: Records of one file that begin in the same span are read by one task.
SPAN_BYTES = 8 << 20
#: Bytes of records for each task that reads, on average.
TASK_BYTES = 16 << 20
#: Ranges no further apart than this are read as one, up to READ_BYTES.
GAP_BYTES = 256 << 10
READ_BYTES = 8 << 20
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record, not yet compressed."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha1:{digest(payload)}",
        "Content-Type: application/http;msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if url is not None:
        # White space and control characters would end the header line.
        head.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f]", lambda m: quote(m[0]), url))
    if refers_to is not None:
        head += [f"WARC-Profile: {_REVISIT}", f"WARC-Refers-To: <urn:page:{refers_to}>"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _headers(lines: bytes) -> dict[str, str]:
    pairs = (line.split(": ", 1) for line in lines.decode().split("\r\n")[1:])
    return {p[0].lower(): p[1] for p in pairs if len(p) == 2}


def _page(name: str | None) -> int | None:
    number = (name or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def parse(data: bytes) -> tuple:
    """The fields of ``RECORDS`` of one record. A revisit has no payload; its size is that of the
    payload it stands for."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = _headers(head)
    http, _, payload = rest[: int(fields["content-length"])].partition(b"\r\n\r\n")
    kind = fields["warc-type"]
    return (
        _page(fields.get("warc-record-id")),
        fields.get("warc-target-uri"),
        kind,
        _page(fields.get("warc-refers-to")),
        fields["warc-payload-digest"].removeprefix("sha1:"),
        int(_headers(http)["content-length"]),
        payload if kind == "response" else None,
    )


def _batch(rows: list[tuple], kind: str) -> pa.RecordBatch:
    types = {"bigint": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    fields = [f.split() for f in kind.split(",")]
    columns = zip(*rows, strict=True)
    return pa.RecordBatch.from_arrays([pa.array(c, types[t]) for c, (_, t) in zip(columns, fields, strict=True)], names=[n for n, _ in fields])


def write_archives(pages: DataFrame, location: str, revisit_from: int = 0) -> DataFrame:
    """Write ``pages`` (``page_id``, ``url``, ``html``) as WARC files into the new folder
    ``location``, which all executors share, and return the index of their records.

    Every task writes a file of its own under a name that no other attempt uses, and only files of
    finished tasks are in the index; so a task that runs again leaves the archives right.
    """
    body = F.coalesce("html", F.lit(""))
    rows = pages.select(F.col("page_id").cast("long"), "url", body.alias("html"), F.sha2(body, 256).alias("same"))
    firsts = (
        rows.where(F.octet_length("html") >= revisit_from)
        .groupBy("same")
        .agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
        .where("n > 1")
        .select("same", "first")
    )
    rows = rows.join(firsts, "same", "left").select(
        "page_id", "url", "html", F.when(F.col("page_id") != F.col("first"), F.col("first")).alias("refers_to")
    )
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        store, folder = pa.fs.FileSystem.from_uri(location)
        store.create_dir(folder)
        name = f"pages-{task.partitionId():05d}-{task.taskAttemptId()}.warc.gz"
        file, offset = None, 0
        for batch in batches:
            index = []
            for page_id, url, html, refers_to in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                file = file or store.open_output_stream(f"{folder}/{name}", compression=None)
                payload = html.encode()
                data = gzip.compress(record(page_id, url, payload, refers_to, date), 6, mtime=0)
                file.write(data)
                kind = "response" if refers_to is None else "revisit"
                index.append((name, offset, len(data), page_id, url, digest(payload), kind))
                offset += len(data)
            if index:
                yield _batch(index, INDEX)
        if file:
            file.close()

    return staged(rows.mapInArrow(write, INDEX), "warc-index")


def read_records(index: DataFrame, location: str) -> DataFrame:
    """The records that ``index``, or a selection of its rows, points to."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = pa.fs.FileSystem.from_uri(location)
        name = file = None
        for batch in batches:
            ranges = list(zip(*(c.to_pylist() for c in batch.columns), strict=True))
            at = 0
            while at < len(ranges):
                first, end = at, ranges[at][1] + ranges[at][2]
                at += 1
                while (
                    at < len(ranges)
                    and ranges[at][0] == ranges[first][0]
                    and ranges[at][1] <= end + GAP_BYTES
                    and ranges[at][1] + ranges[at][2] <= ranges[first][1] + READ_BYTES
                ):
                    end = ranges[at][1] + ranges[at][2]
                    at += 1
                if ranges[first][0] != name:
                    if file:
                        file.close()
                    name = ranges[first][0]
                    file = store.open_input_file(f"{folder}/{name}")
                start = ranges[first][1]
                data = file.read_at(end - start, start)
                yield _batch([parse(gzip.decompress(data[o - start : o - start + n])) for _, o, n in ranges[first:at]], RECORDS)
        if file:
            file.close()

    spans = index.select("file", "offset", "length", F.floor(F.col("offset") / SPAN_BYTES).alias("span"))
    # The index is small whatever it points to, so the tasks are counted by the bytes to read.
    size = index.agg(F.sum("length")).first()[0] or 0
    ordered = spans.repartition(1 + size // TASK_BYTES, "file", "span").sortWithinPartitions("file", "offset")
    return ordered.select("file", "offset", "length").mapInArrow(read, RECORDS)


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all pages as web archives, read every record back, and say what each holds."""
    location = fresh_location(spark, "warc")
    if "://" not in location and not location.startswith("file:"):
        location = os.path.abspath(location)
    index = write_archives(read_table(spark, base_dir, "pages"), location)

    @F.udf("string", useArrow=True)
    def read_digest(payload):
        return None if payload is None else digest(bytes(payload))

    # A response's digest is computed anew from the bytes that were read.
    return read_records(index, location).select(
        "page_id",
        "payload_bytes",
        F.coalesce(read_digest("payload"), "payload_digest").alias("payload_digest"),
        "record_type",
        "refers_to",
    )
