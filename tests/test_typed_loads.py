"""Loads by schema files of any shape. The records are made up for these tests."""

import datetime as dt
import json
import math
import re
from decimal import Decimal

import pytest

from sluice.operators.stations import typed_stations
from sluice.plans import stations
from sluice.sinks import loads, tables
from sluice.sources import csvrecords
from sluice.sources.files import schema_from_json_fields
from sluice.streaming import jobs
from tests.oracle import data_dir

FIELDS = [
    ("n", "INT64"), ("day", "DATE"), ("at", "DATETIME"), ("utc", "TIMESTAMP"), ("text", "STRING"),
    ("sum", "NUMERIC"), ("x", "FLOAT64"), ("ok", "BOOL"), ("raw", "BYTES"),
]
SCHEMA = schema_from_json_fields(json.dumps([{"name": n, "type": t} for n, t in FIELDS]))
GOOD = '-5,2026-03-02,2026-03-02 01:02:03.5,2026-03-02T01:02:03Z,"a ""b"",\r\n c",-1.000000001,1.5e3,TRUE,YWI='
VALUES = (
    -5, dt.date(2026, 3, 2), dt.datetime(2026, 3, 2, 1, 2, 3, 500000), dt.datetime(2026, 3, 2, 1, 2, 3), 'a "b",\r\n c',
    Decimal("-1.000000001"), 1500.0, True, b"ab",
)


def records(spark, folder, text, schema=SCHEMA, name="a.csv", **options):
    folder.mkdir(exist_ok=True)
    (folder / name).write_bytes(text.encode())
    return csvrecords.read_records(spark, str(folder), schema, **options)


def test_every_type_is_read_exactly(spark, tmp_path):
    lines = [GOOD, ",,,,,,,,", '"","","","","","","","",""']
    got = csvrecords.good_rows(records(spark, tmp_path / "in", "\n".join(lines))).collect()
    assert [tuple(r) for r in got] == [VALUES, (None,) * 9, (None,) * 4 + ("",) + (None,) * 4]


@pytest.mark.parametrize(
    "column,values",
    [
        ("n", [" 1", "1 ", "1.0", "+1", "４", "9223372036854775808"]),
        ("day", ["2026-3-2", "2026-02-30", "2026-03-02 00:00:00"]),
        ("at", ["2026-03-02", "2026-03-02 01:02:03.1234567", "2026-03-02 01:02:03Z", "2026-03-02 25:00:00"]),
        ("sum", ["1.0000000001", "1e3", "1" * 30]),
        ("x", ["1,5", "one", "0x1"]),
        ("ok", ["yes", "1"]),
    ],
)
def test_fields_that_do_not_fit_name_their_column(spark, tmp_path, column, values):
    at = [n for n, _ in FIELDS].index(column)
    lines = [",".join(f'"{v}"' if i == at else "" for i in range(9)) for v in values]
    bad = csvrecords.bad_records(records(spark, tmp_path / "in", "\n".join(lines))).collect()
    assert [(r.column, r.reason, json.loads(r.record)[at]) for r in bad] == [(column, "bad_value", v) for v in values]


def test_bad_records_are_kept_out_and_may_fail_their_file(spark, tmp_path):
    schema = schema_from_json_fields('[{"name": "a", "type": "INT64", "mode": "REQUIRED"}, {"name": "reason", "type": "STRING"}]')
    records(spark, tmp_path / "in", "a,reason\n1,x\n2\n,y\n3,z,4\n", schema)
    found = records(spark, tmp_path / "in", "a,reason\n5,x\n", schema, "b.csv", header=True)
    for strict, want in ((False, [1, 5]), (True, [5])):
        table, quarantine = tables.new_table(spark, "typed_csv"), tables.new_table(spark, "typed_csv_bad")
        loads.load_csv_records(found, table, quarantine, strict)
        assert sorted(r.a for r in tables.read(spark, table).collect()) == want
        bad = {(r.column, r.reason, r.record) for r in tables.read(spark, quarantine).collect()}
        assert bad == {(None, "field_count", "2"), ("a", "missing", '[null,"y"]'), (None, "field_count", "3,z,4")}


def test_arriving_files_are_loaded_once(spark, tmp_path):
    table, quarantine = tables.new_table(spark, "arrived_csv"), tables.new_table(spark, "arrived_csv_bad")
    for name in ("a.csv", "b.csv"):
        records(spark, tmp_path / "in", GOOD + "\nx,,,,,,,,\n", name=name)
        stream = csvrecords.stream_records(spark, str(tmp_path / "in"), SCHEMA)
        jobs.run_csv_records(stream, table, quarantine, str(tmp_path / "checkpoint"))
    assert [tuple(r)[:9] for r in tables.read(spark, table).collect()] == [VALUES] * 2
    assert tables.read(spark, quarantine).count() == 2


def typed_station(station):
    """The station's fields, or None if one doesn't fit."""

    def whole(v):
        if isinstance(v, str) and re.fullmatch("-?[0-9]+", v) or isinstance(v, int) and not isinstance(v, bool):
            return int(v) if -(2**63) <= int(v) < 2**63 else ...
        return ...

    text = lambda v: v if isinstance(v, str) else ...
    number = lambda v: float(v) if isinstance(v, int | float) and not isinstance(v, bool) else ...
    kinds = dict(id=text, name=text, bikes=whole, docks=whole, lat=number, lon=number, ok=lambda v: v if isinstance(v, bool) else ...)
    out = [None if station.get(k) is None else kind(station[k]) for k, kind in kinds.items()]
    tags, meta = station.get("tags"), station.get("meta")
    out.append([] if tags is None else tags if isinstance(tags, list) and all(isinstance(t, str) for t in tags) else ...)
    if meta is not None:
        own = [None if meta.get(k) is None else kind(meta[k]) for k, kind in (("fw", text), ("zone", whole))] if isinstance(meta, dict) else [...]
        meta = ... if ... in own else tuple(own)
    out.append(meta)
    return None if ... in out else tuple(out)


def test_stations_of_the_feed_are_typed_like_plain_python(spark):
    base = data_dir("odd")
    want = {}
    for row in spark.read.parquet(f"{base}/station_feed.parquet").collect():
        try:
            found = json.loads(row.body)["data"]["stations"]
        except (ValueError, KeyError, TypeError):
            continue
        for i, station in enumerate(found if isinstance(found, list) else []):
            if isinstance(station, dict) and (typed := typed_station(station)):
                want[row.feed_id, i] = typed
    got = stations.station_typed_load(spark, base).collect()
    assert len(got) == len(want) > 100
    for r in got:
        assert tuple(r)[3:] == want[r.feed_id, r.position]


def test_stations_that_do_not_fit_name_the_field(spark):
    schema = schema_from_json_fields(
        '[{"name": "a b", "type": "INT64"}, {"name": "r", "type": "RECORD", "fields": [{"name": "x", "type": "FLOAT64"}]},'
        ' {"name": "many", "type": "RECORD", "mode": "REPEATED", "fields": [{"name": "y", "type": "STRING"}]}]'
    )
    elements = ['{"a b": "7", "r": {"x": 1}, "many": [{"y": "1"}, {}], "more": 1}', '{"a b": 7.0}', '{"r": {"x": "1"}}', '{"r": 1}', '{"many": [null]}', "[1]", "null", "{}"]
    body = '{"data": {"stations": [%s]}}' % ",".join(elements)
    feed = spark.createDataFrame([(1, None, body)], "feed_id bigint, fetched_at timestamp, body string")
    got = {r.position: r for r in typed_stations(feed, schema).collect()}
    assert [(got[i].field, got[i].reason) for i in range(8)] == [
        (None, None), ("a b", "bad_value"), ("r.x", "bad_value"), ("r", "bad_value"), ("many", "bad_value"),
        (None, "not_an_object"), (None, "not_an_object"), (None, None),
    ]
    first = got[0].row
    assert (first["a b"], first["r"]["x"], [m["y"] for m in first["many"]]) == (7, 1.0, ["1", None])
    assert math.isclose(first["r"]["x"], 1.0) and tuple(got[7].row) == (None, None, [])
