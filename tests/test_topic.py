"""A topic kept in a folder, read as a stream; its records are made up for these tests."""

import datetime as dt
import time

import pytest

from sluice.sinks import tables
from sluice.streaming import jobs, topic

TIME = dt.datetime(2026, 3, 2, 1, 2, 3, 456789)


def record(number, value=b"417", partition=0, **headers):
    own = {"msg_id": str(number).encode(), "received_at": b"2026-03-02T01:02:04.5Z", "attempt": b"1"} | headers
    return partition, number, value, TIME, [(k, v) for k, v in own.items() if v is not None]


def put(spark, location, records):
    topic.write_segments(spark.createDataFrame(records, topic.RECORDS), location, 10)


@pytest.fixture
def job(spark, tmp_path):
    good, bad = tables.new_table(spark, "topic_good"), tables.new_table(spark, "topic_bad")
    location = str(tmp_path / "topic")

    def run(every=None):
        stream = topic.topic_records(spark, topic.FolderTopic(location), task_records=4)
        return jobs.run_topic_ingest(stream, good, bad, str(tmp_path / "checkpoint"), every)

    return location, run, good, bad


def ids(spark, table):
    return sorted(r.msg_id for r in jobs.read_messages(spark, table).collect())


def test_restarts_neither_lose_nor_repeat_records(spark, job):
    location, run, good, _ = job
    put(spark, location, [record(i) for i in range(10)])
    run()
    run()
    assert ids(spark, good) == list(range(10))
    # A segment beyond a missing one waits for it; a new partition is read from its beginning.
    put(spark, location, [record(i) for i in range(20, 23)] + [record(i, partition=1) for i in range(3)])
    run()
    assert ids(spark, good) == sorted([*range(10), *range(3)])
    put(spark, location, [record(i) for i in range(10, 20)])
    run()
    assert ids(spark, good) == sorted([*range(23), *range(3)])


def test_values_and_headers_come_back_exactly(spark, job):
    location, run, good, bad = job
    values = [b" 417\n", "４".encode(), b"", None]
    rows = [record(i, v, source=None if i else b"") for i, v in enumerate(values)]
    odd = [
        record(4, b"\xff"), record(5, msg_id=b" 5"), record(6, attempt=None), record(7, received_at=b"today"),
        record(8, attempt=b"99999999999"), record(9, source=b"\xfe"),
    ]
    put(spark, location, rows + odd)
    run()
    got = {r.msg_id: r for r in jobs.read_messages(spark, good).collect()}
    assert [got[i].payload for i in range(4)] == [" 417\n", "４", "", None]
    assert (got[0].source, got[1].source, got[0].publish_ts, got[0].attempt) == ("", None, TIME, 1)
    assert got[0].received_at == dt.datetime(2026, 3, 2, 1, 2, 4, 500000)
    reasons = {r.offset: r.reason for r in tables.read(spark, bad).collect()}
    assert reasons == {4: "value", 5: "msg_id", 6: "attempt", 7: "received_at", 8: "attempt", 9: "source"}


def test_a_running_stream_takes_new_records(spark, job):
    location, run, good, _ = job
    put(spark, location, [record(i) for i in range(10)])
    query = run(every="1 second")
    try:
        query.processAllAvailable()
        put(spark, location, [record(i) for i in range(10, 14)])
        end = time.time() + 60
        while time.time() < end and len(ids(spark, good)) < 14:
            time.sleep(0.5)
        assert query.isActive
    finally:
        query.stop()
    assert ids(spark, good) == list(range(14))


def test_removed_records_stop_the_stream(spark):
    class Shrunk(topic.Topic):
        def ranges(self):
            return {0: (5, 9)}

        def fetch(self, partition, start, end):
            return iter(())

    reader = topic._TopicReader(Shrunk(), 100)
    assert reader.partitions({"0": 7}, {"0": 9}) == [topic._Range(0, 7, 9)]
    with pytest.raises(RuntimeError, match="no longer"):
        reader.partitions({"0": 3}, {"0": 9})
    with pytest.raises(RuntimeError, match="gave 0 records"):
        list(reader.read(topic._Range(0, 7, 9)))
