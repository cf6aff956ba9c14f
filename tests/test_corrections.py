"""Rewritten files brought into the loaded table, and keywords; the rows are made up for these tests."""

import math
import random
from collections import Counter

from pyspark.sql import functions as F

from sluice.operators import text
from sluice.operators.multisets import applied, differences
from sluice.plans import csvdrops
from sluice.sinks import tables

LINES = "file_uri string, arrived_at timestamp, line_no int, raw_line string"


def test_changes_turn_one_table_into_the_other(spark):
    rng = random.Random(5)
    row = lambda: (rng.choice([1, 2, None]), rng.choice(["a", "", None]))
    before, after = [row() for _ in range(60)], [row() for _ in range(50)] + [(3, "many")] * 25_000
    old, new = (spark.createDataFrame(rows, "k int, v string") for rows in (before, after))
    changes = differences(old, new, ["k", "v"])
    want = Counter(after)
    want.subtract(Counter(before))
    got = {(r.k, r.v): r.copies if r.action == "add" else -r.copies for r in changes.collect()}
    assert got == {row: n for row, n in want.items() if n}
    assert Counter(tuple(r) for r in applied(old, changes, ["k", "v"]).collect()) == Counter(after)


def test_the_table_follows_rewritten_files(spark):
    def version(name, day, lines):
        return [(name, f"2026-03-{day:02d} 10:00:00", i, line) for i, line in enumerate(lines, 1)]

    rows = version("a", 2, ["1,x", "1,x", "2,y", "oops,z"]) + version("a", 5, ["1,x", '3,"q,"'])
    rows += version("b", 2, ["7,same"]) + version("c", 3, ["8,gone"]) + version("c", 4, ["bad,line"]) + version("c", 6, [""])
    lines = spark.createDataFrame(rows, "file_uri string, arrived string, line_no int, raw_line string").select(
        "file_uri", F.to_timestamp("arrived").alias("arrived_at"), "line_no", "raw_line"
    )
    table = tables.new_table(spark, "corrected")
    first = [("a", 1, "x", 2), ("a", 1, "x", 2), ("a", 2, "y", 2), ("b", 7, "same", 2), ("c", 8, "gone", 3)]
    loaded = spark.createDataFrame(first, "file_uri string, event_id bigint, message string, d int").select(
        "file_uri", "event_id", "message", F.make_date(F.lit(2026), F.lit(3), "d").alias("day")
    )
    tables.append(loaded, table, create_schema=loaded.schema, partition_by=["day"])
    changes = csvdrops.backfill_corrections(lines, table).drop("day")
    assert sorted(tuple(r) for r in changes.collect()) == [
        ("a", 1, "x", "remove", 1), ("a", 2, "y", "remove", 1), ("a", 3, "q,", "add", 1), ("c", 8, "gone", "remove", 1),
    ]
    now = sorted(tuple(r)[:3] for r in tables.read(spark, table).select("file_uri", "event_id", "message").collect())
    assert now == [("a", 1, "x"), ("a", 3, "q,"), ("b", 7, "same")]
    assert csvdrops.backfill_corrections(lines, table).isEmpty()


def test_keywords_score_rare_words_of_a_file(spark):
    files = {"a": "to be or not to be", "b": "To be. Be ölig! ölig", "c": "42 ...", "d": None}
    rows = [(name, line) for name, line in files.items()]
    got = [tuple(r) for r in text.keywords(spark.createDataFrame(rows, "file_uri string, line string"), 3).orderBy("file_uri", "rank").collect()]
    ln = lambda n, files: round(n * math.log(4 / files), 9)
    assert got == [
        ("a", 1, "to", 2, 1, ln(2, 1)), ("a", 2, "be", 2, 2, ln(2, 2)), ("a", 3, "not", 1, 1, ln(1, 1)),
        ("b", 1, "ölig", 2, 1, ln(2, 1)), ("b", 2, "Be", 1, 1, ln(1, 1)), ("b", 3, "To", 1, 1, ln(1, 1)),
    ]
