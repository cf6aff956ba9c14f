"""Operators on small rows built here, including odd rows (nulls, ties, repeats)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sluice.functions.hashing import hashed_fraction, hashed_id
from sluice.functions.text import format_pair
from sluice.functions.time import aligned_snapshot, iso_instant_text, parse_iso_instant, partition_day, partition_id
from sluice.operators import cells, ids, lookup, plays, stations, text
from sluice.operators.udfs import filter_above_scalar, flat_map_rows

UTC = dt.timezone.utc


def ts(seconds: float) -> dt.datetime:
    return dt.datetime(1970, 1, 1) + dt.timedelta(seconds=seconds)


def test_filter_above_minimum_of_other_collection(spark):
    main = spark.createDataFrame([(i,) for i in range(1, 7)], "value int")
    other = spark.createDataFrame([(2,), (50,), (20,)], "value int")
    kept = filter_above_scalar(main, "value", other, "value")
    assert sorted(r.value for r in kept.collect()) == [3, 4, 5, 6]
    empty = spark.createDataFrame([], "value int")
    assert filter_above_scalar(main, "value", empty, "value").count() == 0


def test_hashed_id_is_seeded_and_keyed(spark):
    df = spark.createDataFrame([(7,), (7,), (8,)], "k long")
    out = [r.h for r in df.select(hashed_id(42, F.col("k")).alias("h")).collect()]
    assert out[0] == 407 and out[1] == 407 and 0 <= out[2] < 1000
    frac = df.select(hashed_fraction(42, F.col("k"), 60.0).alias("f")).collect()
    assert all(0 <= r.f < 60 for r in frac)


def test_play_record_dates_and_conversions(spark):
    rows = [
        ("p1", 1543104000000000, "start"),
        ("p2", 1543190399999999, "pause"),
        ("p3", 1543190400000000, "stop"),
        ("p4", -1, "start"),
        ("p5", None, None),
    ]
    df = spark.createDataFrame(rows, "play_id string, us long, event string").select(
        "play_id", F.timestamp_micros("us").alias("dateTime"), "event"
    )
    dated = {r.play_id: r for r in plays.add_partition_date(df).collect()}
    assert plays.add_partition_date(df).columns[0] == "DATE_FOR_PARTITIONING"
    assert dated["p1"].DATE_FOR_PARTITIONING == dt.date(2018, 11, 25)
    assert dated["p2"].DATE_FOR_PARTITIONING == dt.date(2018, 11, 25)
    assert dated["p3"].DATE_FOR_PARTITIONING == dt.date(2018, 11, 26)
    assert dated["p4"].DATE_FOR_PARTITIONING == dt.date(1969, 12, 31)
    assert dated["p5"].DATE_FOR_PARTITIONING is None
    conv = {r.play_id: r for r in plays.epoch_conversions(df).collect()}
    assert conv["p4"].millis == -1 and conv["p4"].micros == -1
    assert conv["p5"].millis is None
    remapped = {r.qtr: r for r in plays.remap(df).collect()}
    assert remapped["p1"].year == "2018-11-25 00:00:00.0"
    assert remapped["p4"].year == "1969-12-31 23:59:59.999"
    assert remapped["p5"].year is None and remapped["p5"].sales == 11


def test_iso_text_partition_ids_and_parsing(spark):
    df = spark.createDataFrame([(ts(0.5),), (ts(86400 * 365 * 56 + 0.000001),)], "t timestamp")
    out = df.select(
        iso_instant_text("t").alias("iso"), partition_id("plays", F.to_date("t")).alias("pid")
    ).collect()
    assert out[0].iso == "1970-01-01T00:00:00.500000Z" and out[0].pid == "plays$19700101"
    back = spark.createDataFrame([("plays$20181125",)], "p string").select(partition_day("p").alias("d"))
    assert back.first().d == dt.date(2018, 11, 25)
    texts = spark.createDataFrame(
        [("2026-03-01T00:00:00Z",), ("2026-03-01T00:00:00.1Z",), ("2026-03-01T00:00:00.123456789Z",),
         ("2026-03-01 00:00:00Z",), ("2026-03-01T00:00:00.Z",), (None,), ("2026-03-01T00:00:00.5Z\n",)],
        "s string",
    )
    parsed = [r.p for r in texts.select(parse_iso_instant("s").alias("p")).collect()]
    assert parsed[0] == dt.datetime(2026, 3, 1)
    assert parsed[1] == dt.datetime(2026, 3, 1, 0, 0, 0, 100000)
    assert parsed[2] == dt.datetime(2026, 3, 1, 0, 0, 0, 123456)
    assert parsed[3:] == [None, None, None, None]


# Made-up feed lines for the test; lines 2 to 4 are deliberately broken or empty.
STATION_LINES = [
    (1, '{"data":{"stations":[{"id":"7","n":3,"b":true,"o":{"x":1},"l":[1,2],"z":null,"f":1.50},{"id":"8"}]}}'),
    (2, "{bad"),
    (3, '{"data":{}}'),
    (4, ""),
    (5, '{"data":{"stations":[]}}'),
    (6, '{"data":{"stations":[5, [1], {"id":"9"}]}}'),
]


def feed(spark, lines=STATION_LINES):
    return spark.createDataFrame(
        [(i, ts(i), b) for i, b in lines], "feed_id long, fetched_at timestamp, body string"
    )


def test_station_flatten_renders_values(spark):
    flat = stations.flatten(feed(spark)).collect()
    first = {(r.position, r.key): r.value for r in flat if r.feed_id == 1}
    assert len(first) == 8
    assert first[(0, "id")] == "7" and first[(0, "n")] == "3" and first[(0, "b")] == "true"
    assert first[(0, "o")] == '{"x":1}' and first[(0, "l")] == "[1,2]"
    assert first[(0, "z")] is None and float(first[(0, "f")]) == 1.5 and first[(1, "id")] == "8"
    assert {(r.feed_id, r.position, r.key) for r in flat if r.feed_id != 1} == {(6, 2, "id")}
    bad = {r.feed_id: r.reason for r in stations.bad_lines(feed(spark)).collect()}
    assert bad == {2: "malformed", 3: "missing_stations", 4: "malformed"}


def test_station_strict_mode_fails_on_bad_line(spark):
    with pytest.raises(Exception):
        stations.flatten(feed(spark), strict=True).collect()


def test_station_catalog_latest_and_peek(spark, tmp_path):
    cat = {r.key: (r.objects, list(r.types)) for r in stations.field_catalog(feed(spark)).collect()}
    assert cat["id"] == (3, ["string"]) and cat["z"] == (1, ["null"]) and cat["o"] == (1, ["object"])
    # The later document is merged first: order makes no difference.
    later = [(7, '{"data":{"stations":[{"id":"7","n":4,"z":1}]}}')]
    for lines in (later, STATION_LINES):
        stations.merge_latest_values(feed(spark, lines), str(tmp_path / "values"))
    latest = {(r.station_id, r.key): (r.value, r.feed_id) for r in stations.latest_values(spark, str(tmp_path / "values")).collect()}
    assert latest[("7", "n")] == ("4", 7) and latest[("7", "b")] == ("true", 1) and latest[("7", "z")] == ("1", 7)
    peek = {r.key: r.value for r in stations.first_station(feed(spark)).collect()}
    assert peek["id"] == "7" and len(peek) == 7


def changes_df(spark, rows):
    return spark.createDataFrame(
        rows, "change_id long, event_id long, event_ts string, op string, changed_at timestamp"
    )


def test_lookup_enrich_keeps_every_message_and_fails_on_repeated_keys(spark):
    state = changes_df(spark, [(1, 1, "x", "upsert", ts(0))])
    messages = spark.createDataFrame([("1",), ("1",), ("9",), (None,), (" 1",), ("01",)], "payload string")
    out = lookup.enrich_by_text_key(messages, "payload", lookup.state_at(state))
    texts = sorted(
        r.t for r in out.select(format_pair(F.col("payload"), F.col("value")).alias("t")).collect()
    )
    assert texts == sorted(["1, x", "1, x", "9, null", "null, null", " 1, null", "01, null"])
    doubled = spark.createDataFrame([("1", "x"), ("1", "y")], "k string, v string")
    with pytest.raises(Exception):
        lookup.unique_key_value(doubled, "k", "v").collect()


def test_state_at_ties_deletes_and_case(spark):
    ch = changes_df(
        spark,
        [
            (1, 1, "a", "upsert", ts(0)),
            (2, 1, None, "DELETE", ts(5)),
            (3, 2, "b", "upsert", ts(5)),
            (4, 2, "c", "Upsert", ts(5)),
            (4, 2, "c", "Upsert", ts(5)),
            (5, 3, None, "upsert", ts(1)),
        ],
    )
    now = {r.event_id: r.event_ts for r in lookup.state_at(ch).collect()}
    assert now == {2: "c", 3: None}
    before = {r.event_id: r.event_ts for r in lookup.state_at(ch, F.lit(ts(4))).collect()}
    assert before == {1: "a", 3: None}
    hist = sorted((r.event_id, r.valid_from, r.valid_to, r.event_ts) for r in lookup.version_history(ch).collect())
    assert hist == [(1, ts(0), ts(5), "a"), (2, ts(5), None, "c"), (3, ts(1), None, None)]


def test_window_aligned_lookup_sees_the_snapshot_of_its_window_end(spark):
    # snapshots at 0, 10, 20 and 30 s written as the changes between them
    ch = changes_df(
        spark,
        [
            (1, 1, "a0", "upsert", ts(0)), (2, 2, "b0", "upsert", ts(0)),
            (3, 1, "a1", "upsert", ts(10)), (4, 2, None, "delete", ts(10)),
            (5, 1, "a2", "upsert", ts(20)),
            (6, 1, "a3", "upsert", ts(30)), (7, 2, "b3", "upsert", ts(30)),
        ],
    )
    msgs = spark.createDataFrame(
        [(3, "1"), (7, "2"), (19, "1"), (20, "1"), (25, "2")], "s long, payload string"
    ).withColumn("publish_ts", F.timestamp_seconds("s"))
    out = lookup.lookup_by_text_key_at(msgs, "payload", aligned_snapshot("publish_ts", 20, 10), ch, "snapshot_ts")
    got = {r.s: r.value for r in out.collect()}
    assert got == {3: "a1", 7: None, 19: "a1", 20: "a3", 25: "b3"}


def test_words_blanks_and_lengths(spark):
    lines = spark.createDataFrame([("It's a cat, a CAT",), ("",), (" \t",), ("été 42 a",)], "line string")
    counts = {r.word: r["count"] for r in text.word_counts(lines).collect()}
    assert counts == {"a": 3, "It": 1, "s": 1, "cat": 1, "CAT": 1, "été": 1}
    b = text.blank_line_count(lines).first()
    assert (b.lines, b.blank_lines) == (4, 2)
    s = text.line_length_stats(lines).first()
    assert (s.lines, s.total_length, s.min_length, s.max_length) == (4, 27, 0, 17)
    nbsp = spark.createDataFrame([(" ",), ("\U0001F600x",)], "line string")
    assert text.blank_line_count(nbsp).first().blank_lines == 0
    assert text.line_length_stats(nbsp).first().max_length == 2


def test_newest_write_wins_per_cell(spark):
    t = ts(100)
    puts = spark.createDataFrame(
        [(b"r1", "cf", b"q", b"v1", ts(1), 1), (b"r1", "cf", b"q", b"v2", ts(2), 2),
         (b"r2", "cf", b"q", b"v3", ts(1), 3), (b"r3", "cf", b"q", b"old", t, 4),
         (b"r3", "cf", b"q", b"new", t, 5), (b"r3", "cf", b"q", b"new", t, 5), (b"r3", "cf", b"\xff", b"", t, 6)],
        "row_key binary, family string, qualifier binary, value binary, cell_ts timestamp, seq long",
    )
    current = {(bytes(r.row_key), bytes(r.qualifier)): bytes(r.value) for r in cells.current_cells(puts).collect()}
    assert current == {(b"r1", b"q"): b"v2", (b"r2", b"q"): b"v3", (b"r3", b"q"): b"new", (b"r3", b"\xff"): b""}
    rows = {bytes(r.row_key): r for r in cells.cell_rows(cells.current_cells(puts)).collect()}
    assert rows[b"r3"].cells == 2 and [bytes(c.qualifier) for c in rows[b"r3"].columns] == [b"q", b"\xff"]


@pytest.mark.parametrize("partitions", [1, 3, 7])
def test_dense_ids_do_not_depend_on_partitioning(spark, partitions):
    rows = [(i % 5, i) for i in range(200)] + [(2, 7)] * 30
    df = spark.createDataFrame(rows, "a int, b int").repartition(partitions)
    out = ids.dense_row_ids(df, ["a", "b"], partitions=partitions).collect()
    assert sorted(r.row_id for r in out) == list(range(1, len(rows) + 1))
    by_id = sorted(out, key=lambda r: r.row_id)
    assert [(r.a, r.b) for r in by_id] == sorted(rows)


def test_flat_map_rows_emits_zero_or_more_rows(spark):
    df = spark.createDataFrame([(0,), (2,), (3,)], "n long")
    out = flat_map_rows(df, lambda row: [{"n": row["n"], "i": i} for i in range(row["n"])], "n long, i long")
    assert sorted((r.n, r.i) for r in out.collect()) == [(2, 0), (2, 1), (3, 0), (3, 1), (3, 2)]


def test_line_metrics_are_observed_during_a_write(spark):
    from pyspark.sql import Observation

    from sluice.session import fresh_location

    lines = spark.createDataFrame([("It's a cat, a CAT",), ("",), (" \t",), ("été 42 a",)], "line string")
    obs = Observation("lines_test")
    text.observe_line_metrics(lines, obs).write.text(fresh_location(spark, "observed"))
    m = obs.get
    assert (m["lines"], m["blank_lines"], m["total_length"], m["min_length"], m["max_length"]) == (4, 2, 27, 0, 17)


def test_key_value_projection_fails_on_a_null_key(spark):
    rows = spark.createDataFrame([(None, "x"), ("2", "y")], "k string, v string")
    with pytest.raises(Exception):
        lookup.unique_key_value(rows, "k", "v").collect()
    ok = spark.createDataFrame([(1, None), (2, "y")], "k long, v string")
    assert sorted((r.key, r.value) for r in lookup.unique_key_value(ok, "k", "v").collect()) == [("1", None), ("2", "y")]
