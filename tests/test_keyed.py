"""Merging changes into a keyed table."""

import pytest

from sluice.operators import lookup
from sluice.sinks import keyed


@pytest.fixture
def merge(spark, tmp_path):
    table = keyed.KeyedTable(str(tmp_path / "keyed"), ("id",), ("at",))

    def merged(*rows):
        changes = spark.createDataFrame(rows, "id int, value string, op string, at int")
        keyed.merge(changes, table)
        return sorted(tuple(r) for r in keyed.read(spark, table).collect())

    return merged


def test_newest_change_wins_whatever_the_order_of_merges(merge):
    assert merge((1, "b", "upsert", 2), (2, "x", "upsert", 1)) == [(1, "b", "upsert", 2), (2, "x", "upsert", 1)]
    assert merge((1, "a", "upsert", 1), (2, None, "delete", 5)) == [(1, "b", "upsert", 2), (2, None, "delete", 5)]
    # A change from before the delete arrives late.
    assert merge((2, "late", "upsert", 4))[1] == (2, None, "delete", 5)


def test_repeated_and_empty_merges_change_nothing(merge):
    once = merge((1, "a", "upsert", 1))
    assert merge((1, "a", "upsert", 1), (1, "a", "upsert", 1)) == once


def test_unfinished_merge_is_ignored(spark, merge, tmp_path):
    once = merge((1, "a", "upsert", 1))
    (tmp_path / "keyed" / "0000000002-unfinished").mkdir()
    assert merge((1, "a", "upsert", 1)) == once


def test_a_merge_writes_its_own_changes_until_they_are_folded(spark, tmp_path):
    table = keyed.KeyedTable(str(tmp_path / "keyed"), ("id",), ("at",), totals=("n",))
    rows = lambda ids, at: spark.range(ids).selectExpr("id", f"{at} AS at", "uuid() AS value", "1L AS n")
    keyed.merge(rows(5000, 1), table)
    small = keyed.merge(rows(3, 2), table)
    assert keyed.read_merges(spark, table, [small]).count() == 3
    bases = lambda: len(list((tmp_path / "keyed").glob("*-base-*")))
    before = sorted(tuple(r) for r in keyed.read(spark, table).collect())
    assert bases() == 1 and len(before) == 5000 and [r[-1] for r in before[:4]] == [2, 2, 2, 1]
    keyed.fold(spark, table)
    # A fold that was stopped halfway leaves a folder that doesn't count.
    (tmp_path / "keyed" / "0000000009-base-stopped").mkdir()
    assert sorted(tuple(r) for r in keyed.read(spark, table).collect()) == before
    keyed.merge(rows(5000, 0), table)
    assert bases() == 4, "as many changes as rows are folded at once"
    assert [r[:3] for r in sorted(tuple(r) for r in keyed.read(spark, table).collect())] == [r[:3] for r in before]


def test_daily_merge_of_an_empty_feed_reports_nothing(spark, tmp_path):
    changes = spark.createDataFrame([], "change_id long, event_id long, event_ts string, op string, changed_at timestamp")
    assert lookup.merge_daily(changes, str(tmp_path / "empty")).collect() == []
