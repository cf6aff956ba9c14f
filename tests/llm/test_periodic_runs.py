"""Periodic runs in small texts made up for these tests, compared with a plain search of every lag."""

import hashlib
import random

import numpy as np
import pytest

from sluice.llm import periodic_runs

SCHEMA = "doc_id bigint, text string, runs string, collapsed string"


def plain_runs(words: list) -> list[tuple[int, int, int]]:
    found = {}
    for lag in range(1, len(words) // 4 + 1):
        i = 0
        while i < len(words) - lag:
            start = i
            while i < len(words) - lag and words[i] == words[i + lag]:
                i += 1
            if i + lag - start >= max(6, 4 * lag):
                found.setdefault((start, i + lag), lag)
            i += 1
    return sorted((s, e - s, lag) for (s, e), lag in found.items())


def repetitive(seed: int) -> list[str]:
    rng = random.Random(seed)
    kinds, words = rng.choice([1, 2, 3, 5, 20]), []
    while len(words) < rng.choice([5, 30, 150]):
        period = [f"w{rng.randrange(kinds)}" for _ in range(rng.randint(1, 9))]
        words += (period * 9)[: rng.randint(1, 50)] + [f"x{rng.randrange(50)}" for _ in range(rng.randint(0, 3))]
    return words


def test_all_runs_are_found_with_their_smallest_period(spark):
    texts = [None, "", " \t\n", "one", "no no no no no", "no no no no no no", "A a " * 3000, "é é " * 8, *(" ".join(repetitive(i)) for i in range(300))]
    docs = spark.createDataFrame([(i, t, "x", None) for i, t in enumerate(texts)], SCHEMA)
    docs = docs.union(docs.where("doc_id = 5"))
    rows = periodic_runs.periodic_runs(docs).collect()
    assert len(rows) == len(texts) + 1
    for row in rows:
        words = (texts[row.doc_id] or "").encode().split()
        runs = plain_runs(words)
        assert [tuple(r) for r in row.runs] == runs
        gone = {i for s, length, period in runs for i in range(s + period, s + length)}
        assert row.collapsed.encode() == b" ".join(w for i, w in enumerate(words) if i not in gone)


def test_report_names_the_longest_run(spark):
    text = "a b " * 4 + "x " + "c d " * 4 + "y y y y y y"
    report = {r.doc_id: r for r in periodic_runs.run_report(spark.createDataFrame([(1, text, "", ""), (2, None, "", "")], SCHEMA)).collect()}
    assert report[1][1:6] == (3, 0, 8, 2, 4000)
    assert report[1].runs_sha256 == hashlib.sha256(b"0,8,2\n9,8,2\n17,6,1\n").hexdigest()
    assert report[1].collapsed_sha256 == hashlib.sha256(b"a b x c d y").hexdigest()
    empty = hashlib.sha256(b"").hexdigest()
    assert report[2][1:] == (0, None, None, None, None, empty, empty)
    assert periodic_runs.run_report(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("period", [1, 7, 12_500])
def test_long_repetitions_take_one_pass(period):
    words = np.tile(np.arange(period), 100_000 // period)
    assert periodic_runs.segment_runs(words) == [(0, len(words), period)]
