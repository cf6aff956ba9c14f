"""Sinks written and read back: appends, overwrites, loads, fan-out, CSV files and HTTP."""

import datetime as dt
import os
import time

import pytest
from pyspark.sql import functions as F

from sluice.operators import http
from sluice.plans.csvdrops import EVENT_SCHEMA
from sluice.plans.http import ENRICHED_SCHEMA, enrich_calls
from sluice.sinks import loads, tables
from sluice.sinks.partitioned import append_ingestion_partition, append_window_partition
from sluice.sources.files import (
    AVRO_FORMAT_CLASS,
    read_csv_inferred,
    read_csv_with_schema_file,
    read_schema_file,
    schema_from_json_fields,
)
from sluice.streaming.jobs import run_csv_arrival
from sluice.streaming.sources import text_file_stream

SCHEMA_JSON = '[{"name": "event_id", "type": "INT64"}, {"name": "message", "type": "STRING"}]'


def test_append_creates_when_allowed_and_doubles(spark):
    df = spark.createDataFrame([(1, "x"), (2, "y")], "event_id long, message string")
    t = tables.new_table(spark, "t_append")
    tables.append(df, t, create_schema=df.schema)
    tables.append(df.select("message", "event_id"), t)
    assert sorted(tuple(r) for r in tables.read(spark, t).collect()) == [(1, "x"), (1, "x"), (2, "y"), (2, "y")]
    with pytest.raises(ValueError):
        tables.append(df.withColumn("extra", F.lit(1)), t)
    missing = tables.new_table(spark, "t_missing")
    with pytest.raises(ValueError):
        tables.append(df, missing)
    with pytest.raises(Exception):
        tables.append(spark.createDataFrame([("oops", "z")], "event_id string, message string"), t)


def _plays(spark, rows):
    return spark.createDataFrame(rows, "play_id string, us long, event string").select(
        "play_id", F.timestamp_micros("us").alias("dateTime"), "event"
    )


P1 = ("p1", 1543104000000000, "start")
P2 = ("p2", 1543190399999999, "pause")
P3 = ("p3", 1543190400000000, "stop")
P5 = ("p5", None, None)
DAY = dt.date(2018, 11, 25)


def _staged_manifest(spark, tmp_path, files):
    """Write each named file as one Avro file; return a manifest of (target_day, file_uri, path)."""
    rows = []
    for name, recs in files.items():
        out = str(tmp_path / f"{name}.dir")
        _plays(spark, recs).coalesce(1).write.format(AVRO_FORMAT_CLASS).save(out)
        part = [p for p in os.listdir(out) if p.startswith("part-")][0]
        path = str(tmp_path / f"{name}.avro")
        os.rename(os.path.join(out, part), path)
        rows.append((DAY, f"objstore://landing/{name}.avro", path))
    return spark.createDataFrame(rows, "target_day date, file_uri string, path string")


def _table_with_p1_p2_p3(spark, tmp_path):
    t = tables.new_table(spark, "plays_day")
    rows = _plays(spark, [P1, P2, P3]).withColumn("file_uri", F.lit("seed")).withColumn("day", F.to_date("dateTime"))
    tables.append(rows, t, create_schema=loads.PLAY_TABLE_SCHEMA, partition_by=["day"])
    return t


@pytest.mark.parametrize(
    "files,expected",
    [
        ({"a": [P1]}, ["p1", "p3"]),
        ({"a": [P1], "b": [P2]}, ["p1", "p2", "p3"]),
        ({"a": []}, ["p3"]),
    ],
)
def test_day_overwrite_replaces_only_the_listed_day(spark, tmp_path, files, expected):
    t = _table_with_p1_p2_p3(spark, tmp_path)
    q = tables.new_table(spark, "plays_q")
    manifest = _staged_manifest(spark, tmp_path, files)
    loads.overwrite_listed_days(spark, manifest.unionByName(manifest), t, q)
    assert sorted(r.play_id for r in tables.read(spark, t).collect()) == expected


@pytest.mark.parametrize("bad", [P3, P5])
def test_day_overwrite_rejects_rows_and_strict_mode_keeps_the_day(spark, tmp_path, bad):
    t = _table_with_p1_p2_p3(spark, tmp_path)
    q = tables.new_table(spark, "plays_q")
    manifest = _staged_manifest(spark, tmp_path, {"a": [P1, bad]})
    with pytest.raises(ValueError):
        loads.overwrite_listed_days(spark, manifest, t, q, strict=True)
    assert sorted(r.play_id for r in tables.read(spark, t).collect()) == ["p1", "p2", "p3"]
    loads.overwrite_listed_days(spark, manifest, t, q)
    assert sorted(r.play_id for r in tables.read(spark, t).collect()) == ["p1", "p3"]
    assert [r.reason for r in tables.read(spark, q).collect()] == ["wrong_day" if bad is P3 else "null_time"] * 2


def test_window_day_and_load_date_partitions(spark):
    df = spark.createDataFrame([(1, dt.datetime(2026, 3, 2, 23, 59, 59, 999999)), (2, dt.datetime(2026, 3, 3))], "id long, ts timestamp")
    t = tables.new_table(spark, "by_window")
    append_window_partition(df, t, "ts", 20, "messages")
    got = {r.id: (r.day, r.partition_id) for r in tables.read(spark, t).collect()}
    assert got == {1: (dt.date(2026, 3, 2), "messages$20260302"), 2: (dt.date(2026, 3, 3), "messages$20260303")}
    load = tables.new_table(spark, "by_load")
    append_ingestion_partition(df, load, "2026-03-30T00:00:00Z")
    append_ingestion_partition(df, load, "2026-03-31T12:00:00Z")
    days = sorted({r.day for r in tables.read(spark, load).collect()})
    assert days == [dt.date(2026, 3, 30), dt.date(2026, 3, 31)]


def test_csv_with_schema_file_and_inferred(spark, tmp_path):
    (tmp_path / "schema.json").write_text(SCHEMA_JSON)
    schema = read_schema_file(spark, str(tmp_path / "schema.json"))
    assert schema == schema_from_json_fields(SCHEMA_JSON) == EVENT_SCHEMA
    good = tmp_path / "good"
    good.mkdir()
    (good / "a.csv").write_text("1,x\n2,y\n")
    rows = read_csv_with_schema_file(spark, str(good), schema)
    assert sorted(tuple(r) for r in rows.collect()) == [(1, "x"), (2, "y")]
    (good / "b.csv").write_text("oops,z\n")
    with pytest.raises(Exception):
        read_csv_with_schema_file(spark, str(good), schema).collect()
    inferred = read_csv_inferred(spark, str(good / "a.csv"))
    assert [f.dataType.simpleString() for f in inferred.schema.fields] == ["bigint", "string"]


def test_csv_arrival_loads_each_file_once_across_runs(spark, tmp_path):
    folder = tmp_path / "landing"
    folder.mkdir()
    checkpoint = str(tmp_path / "checkpoint")
    good = tables.new_table(spark, "arrivals")
    bad = tables.new_table(spark, "arrivals_bad")

    def run():
        run_csv_arrival(text_file_stream(spark, str(folder)), EVENT_SCHEMA, good, bad, checkpoint)

    def count():
        return tables.read(spark, good).count() if tables.exists(spark, good) else 0

    run()
    assert count() == 0
    (folder / "a.csv").write_text('1,x\n2,"y, ""z"""\n')
    run()
    assert count() == 2
    run()
    assert count() == 2
    time.sleep(1.1)
    (folder / "a.csv").write_text("3,rewritten\n4,again\n5,more\n")
    run()
    assert count() == 2
    (folder / "b.csv").write_text("6,b\noops,bad\n")
    run()
    assert sorted((r.event_id, r.message) for r in tables.read(spark, good).collect()) == [
        (1, "x"), (2, 'y, "z"'), (6, "b")
    ]
    assert [r.reason for r in tables.read(spark, bad).collect()] == ["bad_event_id"]


class FakeTransport:
    """Made-up replies for the test: 200 for /ok, 404 for /missing, a failure otherwise."""

    def get(self, url, row):
        if url.endswith("/ok"):
            return 200, "ok", None
        if url.endswith("/missing"):
            return 404, "missing", None
        return None, None, "TimeoutError: timed out"


def test_http_enrichment_numbers_rows_and_keeps_failures(spark):
    urls = ["http://svc.invalid/ok", "http://svc.invalid/missing", "http://svc.invalid/slow", None]
    calls = spark.createDataFrame(
        [(100 + i, i, urls[i % 4], dt.datetime(2026, 3, 2)) for i in range(10)],
        "call_id long, event_id long, url string, requested_at timestamp",
    )
    t = tables.new_table(spark, "enriched")
    with pytest.raises(ValueError):
        enrich_calls(calls, FakeTransport, t)
    tables.create(spark, t, ENRICHED_SCHEMA)
    out = {r.call_id: r for r in enrich_calls(calls, FakeTransport, t).collect()}
    assert sorted(r.id for r in out.values()) == list(range(1, 11))
    assert (out[100].message, out[100].status, out[100].error) == ("ok", 200, None)
    assert (out[101].message, out[101].status, out[101].error) == ("missing", 404, None)
    assert out[102].message == "Error" and out[102].status is None and "timed out" in out[102].error
    assert out[103].message == "Error" and out[103].error == "no URL"
    assert http.FAILED_MESSAGE == "Error"


def test_fan_out_reports_which_sink_failed(spark):
    from sluice.plans.messages import message_cells, stamped_rows
    from sluice.sinks.fanout import SinkFailed, write_both

    msgs = spark.createDataFrame(
        [(1, dt.datetime(2026, 3, 2), dt.datetime(2026, 3, 2), "7", "edge", 1)],
        "msg_id long, publish_ts timestamp, received_at timestamp, payload string, source string, attempt int",
    )
    warehouse = tables.new_table(spark, "fan_wh")
    cell_table = tables.new_table(spark, "fan_cells")
    try:
        write_both(msgs, stamped_rows, warehouse, message_cells, cell_table)
        raise AssertionError("a missing warehouse table must fail")
    except SinkFailed as e:
        assert e.sink == "warehouse"
    tables.create(spark, warehouse, stamped_rows(msgs).schema)
    report = {r.sink: (r.rows, r.keys) for r in write_both(msgs, stamped_rows, warehouse, message_cells, cell_table).collect()}
    assert report == {"warehouse": (1, 1), "cells": (1, 1)}


def test_strict_csv_lines_fail_the_load(spark):
    from sluice.operators import csvdrops

    lines = spark.createDataFrame(
        [("f", dt.datetime(2026, 3, 2), 1, "1,x"), ("f", dt.datetime(2026, 3, 2), 2, "oops,y")],
        "file_uri string, arrived_at timestamp, line_no int, raw_line string",
    )
    parsed = csvdrops.parse_lines(lines, EVENT_SCHEMA)
    assert [tuple(r) for r in csvdrops.good_rows(parsed, EVENT_SCHEMA).collect()] == [("f", 1, 1, "x")]
    with pytest.raises(Exception):
        csvdrops.good_rows(parsed, EVENT_SCHEMA, strict=True).collect()


def test_text_copy_keeps_every_line_as_is(spark):
    from sluice.session import fresh_location
    from sluice.sources.files import read_text_lines

    lines = ["", " \t", "a\rb", "  trailing  ", "été", "x" * 5000]
    df = spark.createDataFrame([(v,) for v in lines], "line string")
    out = fresh_location(spark, "text_copy_test")
    tables.write_text(df, out, "line")
    back = [r.value for r in read_text_lines(spark, out, line_sep="\n").collect()]
    assert sorted(back) == sorted(lines)


def test_overwrite_rejects_rows_for_unlisted_days(spark):
    t = tables.new_table(spark, "days_guard")
    rows = _plays(spark, [P1]).withColumn("file_uri", F.lit("x")).withColumn("day", F.to_date("dateTime"))
    tables.append(rows, t, create_schema=loads.PLAY_TABLE_SCHEMA, partition_by=["day"])
    with pytest.raises(ValueError):
        tables.overwrite_days(rows, t, [dt.date(2018, 11, 26)])
    assert tables.read(spark, t).count() == 1
