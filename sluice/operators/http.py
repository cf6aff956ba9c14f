"""Row enrichment over HTTP.

Each partition opens one transport and issues one GET per row with a timeout; the reply body
becomes ``message``. Transport failures give ``message = 'Error'`` and the error text, and a
reply of any status keeps its body. Calls run in Arrow batches whose other columns pass through
untouched; the transport is injectable so that jobs can be run against a
recorded service. Replies can be stored as they come in, so that a task that runs again takes up where
the one before it stopped.
"""

from __future__ import annotations

import sys
import urllib.error
import urllib.request
import uuid
from collections.abc import Callable, Iterator
from typing import Protocol

import pyarrow as pa
import pyarrow.feather
import pyarrow.fs
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FAILED_MESSAGE = "Error"
REPLY_FIELDS = "status int, body string, error string"
#: Calls whose replies are stored together; a task that fails repeats at most so many.
STORED_TOGETHER = 256
_REPLIES = pa.schema([("id", pa.int64()), ("status", pa.int32()), ("body", pa.string()), ("error", pa.string())])


class Transport(Protocol):
    def get(self, url: str, row: dict) -> tuple[int | None, str | None, str | None]:
        """(status, body, error) for one GET; error is set only for transport failures."""


class UrllibTransport:
    """Plain HTTP GET with a timeout; one instance serves a whole partition."""

    def __init__(self, timeout_s: float = 5.0):
        self.timeout_s = timeout_s
        self.opener = urllib.request.build_opener()

    def get(self, url: str, row: dict) -> tuple[int | None, str | None, str | None]:
        try:
            with self.opener.open(url, timeout=self.timeout_s) as resp:
                return resp.status, resp.read().decode("utf-8", "replace"), None
        except urllib.error.HTTPError as e:
            return e.code, e.read().decode("utf-8", "replace"), None
        except Exception as e:
            return None, None, f"{type(e).__name__}: {e}"


class RecordedTransport:
    """Replays replies that a join attached to each row (columns ``rec_status``,
    ``rec_body``, ``rec_error``, ``rec_found``): the recorded service answers exactly the
    requests it has seen, and any other URL fails at the transport."""

    def get(self, url: str, row: dict) -> tuple[int | None, str | None, str | None]:
        found = row.get("rec_found")
        if not found:
            return None, None, f"no reply recorded for {url}"
        status = row.get("rec_status")
        if status is None:
            return None, None, row.get("rec_error") or "transport failed"
        return int(status), row.get("rec_body"), None


class StoredReplies:
    """The replies that all attempts at one task have received, in small files in a shared folder.

    Only the ids of stored calls are held in memory, with the file that has their reply. A file
    takes its final name when it is complete, so a lost executor leaves no half of one.
    """

    def __init__(self, location: str, task: int):
        self.store, folder = pa.fs.FileSystem.from_uri(location)
        self.folder = f"{folder}/task-{task}"
        self.store.create_dir(self.folder)
        self.files: dict[int, str] = {}
        self.last: tuple[str, dict] = ("", {})
        for info in self.store.get_file_info(pa.fs.FileSelector(self.folder)):
            if info.path.endswith(".arrow"):
                self.files |= dict.fromkeys(self._read(info.path), info.path)

    def _read(self, path: str) -> dict[int, tuple]:
        if self.last[0] != path:
            with self.store.open_input_file(path) as file:
                rows = pa.feather.read_table(file).to_pylist()
            self.last = path, {r["id"]: (r["status"], r["body"], r["error"]) for r in rows}
        return self.last[1]

    def get(self, call: int) -> tuple | None:
        return self._read(self.files[call])[call] if call in self.files else None

    def add(self, replies: dict[int, tuple]) -> None:
        rows = [pa.array(c, f.type) for c, f in zip(zip(*((k, *r) for k, r in replies.items()), strict=True), _REPLIES, strict=True)]
        path = f"{self.folder}/{uuid.uuid4().hex}"
        with self.store.open_output_stream(path) as file:
            pa.feather.write_feather(pa.table(rows, schema=_REPLIES), file)
        self.store.move(path, path + ".arrow")


def fetch(
    df: DataFrame,
    url: str,
    transport_factory: Callable[[], Transport],
    passthrough: list[str],
    concurrency: int = 8,
    stored_in: str | None = None,
    call_id: str = "id",
) -> DataFrame:
    """Adds ``status, body, error`` from one GET of ``url`` per row. A null URL fails without
    a call. Each partition shares one transport and keeps at most ``concurrency`` requests
    in flight, so the load on the service is bounded by partitions times ``concurrency``.

    With ``stored_in``, a new folder that all executors share, replies are kept there by ``call_id`` (a unique
    long integer), and a task that runs again doesn't repeat the calls that are answered already.

    The batch function and the transports are shipped by value, so Python workers need not
    have this package installed.
    """
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    schema = ", ".join(
        [f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields if f.name in passthrough]
        + [REPLY_FIELDS]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from concurrent.futures import ThreadPoolExecutor

        transport = transport_factory()

        def one(row: dict) -> tuple[int | None, str | None, str | None]:
            u = row[url]
            return (None, None, "no URL") if u is None else transport.get(u, row)

        pool = ThreadPoolExecutor(max_workers=max(1, concurrency))
        stored = StoredReplies(stored_in, TaskContext.get().partitionId()) if stored_in else None

        def answered(rows: list[dict]) -> list[tuple]:
            if stored is None:
                return list(pool.map(one, rows))
            known = {r[call_id]: stored.get(r[call_id]) for r in rows}
            missing = [r for r in rows if known[r[call_id]] is None]
            if missing:
                new = dict(zip([r[call_id] for r in missing], pool.map(one, missing), strict=True))
                stored.add(new)
                known |= new
            return [known[r[call_id]] for r in rows]

        for batch in batches:
            rows = batch.to_pylist()
            replies = [r for k in range(0, len(rows), STORED_TOGETHER) for r in answered(rows[k : k + STORED_TOGETHER])]
            kept = {n: batch.column(n) for n in batch.schema.names if n in passthrough}
            status, body, error = zip(*replies, strict=True) if replies else ((), (), ())
            kept |= {
                "status": pa.array(status, pa.int32()),
                "body": pa.array(body, pa.string()),
                "error": pa.array(error, pa.string()),
            }
            yield pa.RecordBatch.from_pydict(kept)
        pool.shutdown()

    return df.mapInArrow(run, schema)


def to_message(fetched: DataFrame) -> DataFrame:
    """``message`` = body for any reply with a status, ``'Error'`` for transport failures."""
    failed = F.col("status").isNull()
    return fetched.withColumn(
        "message", F.when(failed, F.lit(FAILED_MESSAGE)).otherwise(F.col("body"))
    ).withColumn("error", F.when(failed, F.coalesce("error", F.lit("transport failed"))))
