"""Loads, streams and tables in the situations that long-running jobs meet: odd file names, old
files, a lost catalog, clocks, and values at the edge of their type."""

import os
import time
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from sluice.functions import json as J
from sluice.operators import http
from sluice.operators.stations import parse_feed
from sluice.plans import plays
from sluice.sinks import loads, tables
from sluice.sources.files import AVRO_FORMAT_CLASS
from sluice.streaming import jobs
from sluice.streaming.run import run_available
from sluice.streaming.sources import file_stream


def test_listed_files_with_odd_names_load(spark, tmp_path):
    one = spark.sql("SELECT 'p' AS play_id, TIMESTAMP'2026-03-02 01:00:00' AS dateTime, 'start' AS event")
    names = ["day one.avro", "100%.avro", "a+b.avro"]
    one.coalesce(1).write.format(AVRO_FORMAT_CLASS).save(str(tmp_path / "w"))
    part = next((tmp_path / "w").glob("part-*.avro"))
    for name in names:
        (tmp_path / name).write_bytes(part.read_bytes())
    files = spark.createDataFrame([(n, str(tmp_path / n)) for n in names], "file_uri string, path string")
    assert sorted(r.file_uri for r in loads.read_listed_files(spark, files).collect()) == sorted(names)


def test_old_files_are_read_once(spark, tmp_path):
    source, out = tmp_path / "in", str(tmp_path / "out")
    source.mkdir()

    def land(name, line, days):
        (source / name).write_text(line)
        os.utime(source / name, (time.time() - days * 86400,) * 2)
        stream = file_stream(spark, str(source), "value string", "text").writeStream.format("parquet").option("path", out)
        run_available(stream, str(tmp_path / "checkpoint"))
        return sorted(r.value for r in spark.read.parquet(out).collect())

    assert land("a", "first", 20) == ["first"]
    assert land("b", "new", 0) == ["first", "new"]
    assert land("a", "rewritten", 0) == ["first", "new"]
    assert land("c", "late", 15) == ["first", "late", "new"]


def test_partitions_survive_a_lost_catalog(spark):
    table = tables.new_table(spark, "survivor")
    rows = lambda n: spark.range(n).selectExpr("id", "DATE'2026-03-02' + CAST(id % 2 AS INT) AS day")
    tables.append(rows(3), table, create_schema=rows(1).schema, partition_by=["day"])
    spark.sql(f"DROP TABLE {table.name}")  # the files of a table with a location of its own stay
    tables.append(rows(2), table, create_schema=rows(1).schema, partition_by=["day"])
    assert sorted(r.id for r in tables.read(spark, table).collect()) == [0, 0, 1, 1, 2]


def test_large_ids_pass_http_enrichment_unchanged(spark):
    calls = spark.createDataFrame([(2**53 + 1, None), (None, None)], "event_id bigint, url string").coalesce(1)
    got = http.fetch(calls, "url", http.RecordedTransport, ["event_id"]).collect()
    assert {r.event_id for r in got} == {2**53 + 1, None}


def test_a_task_that_runs_again_repeats_no_answered_call(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(http, "STORED_TOGETHER", 4)
    log, broken = str(tmp_path / "calls"), tmp_path / "broken"
    broken.touch()
    stops = str(broken)

    class Service:
        def get(self, url, row):
            if url == "u9" and os.path.exists(stops):
                raise RuntimeError("the executor is lost")
            with open(log, "a") as file:
                file.write(url + "\n")
            return 200, f"reply to {url}", None

    calls = spark.range(12).selectExpr("id", "concat('u', id) AS url").coalesce(1)
    fetched = http.fetch(calls, "url", Service, ["id"], concurrency=1, stored_in=str(tmp_path / "replies"))
    with pytest.raises(Exception, match="executor is lost"):
        fetched.collect()
    broken.unlink()
    assert [(r.id, r.status, r.body) for r in fetched.collect()] == [(i, 200, f"reply to u{i}") for i in range(12)]
    made = open(log).read().split()
    assert [made.count(f"u{i}") for i in range(8)] == [1] * 8 and set(made) == {f"u{i}" for i in range(12)}


def test_json_text_is_one_value(spark):
    texts = ['{"a":1}', ' {"a":1} ', '{"a":1} x', '{"a":1}{"a":2}', '{"a":1},2', '{"a":1}]', "", "7", '{"a":']
    rows = spark.createDataFrame([(t,) for t in texts], "body string")
    good = {r.body for r in rows.where(J.parse("body").isNotNull()).collect()}
    assert good == {'{"a":1}', ' {"a":1} ', "7"}


def test_repeated_member_names_keep_the_document(spark):
    feed = spark.createDataFrame([('{"data":{"stations":[{"id":"a","id":"b"}]}}',)], "body string")
    assert parse_feed(feed).select("reason", F.size("stations").alias("n")).first() == (None, 1)


def test_snapshots_wait_for_their_time(spark, tmp_path):
    changes = spark.createDataFrame([], "change_id bigint, event_id bigint, event_ts string, op string, changed_at timestamp")
    start = datetime.fromtimestamp(int(time.time()) + 4, timezone.utc)
    end = start + timedelta(seconds=4)
    jobs.run_periodic_snapshots(spark, lambda: changes, str(tmp_path / "s"), str(tmp_path / "c"), 2, start, end)
    assert time.time() >= start.timestamp() + 2


def test_rejected_plays_are_reloaded_once(spark, tmp_path):
    at = lambda day: datetime(2026, 3, day, 12, tzinfo=timezone.utc)
    manifest = spark.createDataFrame([("f", at(1).date()), ("f", at(2).date()), ("g", at(1).date())], "file_uri string, target_day date")
    rows = [("f", "a", at(1)), ("f", "b", at(3)), ("f", "b", at(3)), ("g", "c", at(2)), ("g", "d", None), ("h", "e", at(1))]
    records = spark.createDataFrame([(*r, "start") for r in rows], "file_uri string, play_id string, dateTime timestamp, event string")
    location, quarantine = str(tmp_path / "plays"), tables.new_table(spark, "rejected")
    plays.load_days(manifest, records, location, quarantine, "one")
    for _ in range(2):
        plays.reload_rejected(manifest, location, quarantine, "one")
        got = sorted((r.day.day, r.play_id, r.load) for r in plays.read_plays(spark, location).collect())
        assert got == [(1, "a", "one"), (2, "c", "one-reloaded"), (3, "b", "one-reloaded"), (3, "b", "one-reloaded")]
        assert [r.play_id for r in tables.read(spark, quarantine).collect()] == ["d"]
