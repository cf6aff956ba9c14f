"""Periodic runs of words: places where a text says the same few words again and again.

A run repeats its period at least ``REPEATS`` times, so each of its words occurs that often in it. A
word that is rarer in a segment of the text can't be part of a run there and splits the segment;
the parts are counted and split again until every word that is left is frequent in its own
segment. Little more than the runs themselves survives. Those segments are scanned lag by lag:
for each lag, whole blocks of that length are compared with the next ones, and where three in a row
agree, the run is followed word by word to both ends.

Defined results:

* words are runs of bytes other than space, tab, line feed, vertical tab, form feed and carriage
  return, compared as they are, and numbered from 0 in each text;
* a run is as long as it can be, has at least ``SHORTEST`` words, and is listed once, with its smallest
  period; runs may overlap;
* the collapsed text keeps the first period of every run, and joins the kept words by one space;
* null texts and texts without words have no runs and an empty collapsed text;
* every row gives a row, repeated ones too; an empty table gives an empty result; further columns
  are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.shingles import mix
from sluice.llm.staging import bound_batches

#: How often a run holds its period at least.
REPEATS = 4
#: The fewest words of a run.
SHORTEST = 6
#: Blocks that are compared at once.
_BLOCKS = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)

RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"


def frequent_segments(words: np.ndarray, edges: np.ndarray) -> list[tuple[int, int]]:
    """The parts of all texts in which every word occurs at least ``REPEATS`` times. ``words``: a number
    for each word of all texts in a row; ``edges``: where the texts begin, and the end."""
    found = []
    start, end = edges[:-1], edges[1:]
    while True:
        long = end - start >= SHORTEST
        start, end = start[long], end[long]
        if not len(start):
            return sorted(found)
        length = end - start
        first = np.cumsum(length) - length
        segment = np.repeat(np.arange(len(start)), length)
        at = np.arange(len(segment)) + (start - first)[segment]
        keys, _ = pd.factorize(segment * (int(words.max()) + 1) + words[at])
        frequent = np.bincount(keys)[keys] >= REPEATS
        stable = np.logical_and.reduceat(frequent, first)
        found += zip(start[stable].tolist(), end[stable].tolist(), strict=True)
        # What is left between rare words is looked at again.
        inside = frequent & ~stable[segment]
        joined = inside[1:] & inside[:-1] & (segment[1:] == segment[:-1])
        start = at[inside & ~np.r_[False, joined]]
        end = at[inside & ~np.r_[joined, False]] + 1


def _agreeing(one: np.ndarray, other: np.ndarray) -> int:
    """How many elements agree before the first difference."""
    done, step = 0, 64
    while done < len(one):
        same = one[done : done + step] == other[done : done + step]
        if not same.all():
            return done + int(same.argmin())
        done, step = done + len(same), 2 * step
    return done


def _repeating_blocks(words: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """Lag, and first and last place, of chains of blocks that equal the next two blocks of that length, by
    rising lag. Every run has such a chain."""
    n = len(words)
    power = np.full(n + 1, _BASE, np.uint64)
    power[0] = 1
    power = np.multiply.accumulate(power)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(mix(words.astype(np.uint64) + np.uint64(1)) * power[:-1], out=sums[1:])
    low, most = 1, n // REPEATS
    while low <= most:
        high = min(most, low + max(0, _BLOCKS * low // n))
        lags = np.arange(low, high + 1)
        counts = n // lags - 1
        lag = np.repeat(lags, counts)
        at = (np.arange(len(lag)) - np.repeat(np.cumsum(counts) - counts, counts)) * lag
        same = (sums[at + lag] - sums[at]) * power[lag] == sums[at + 2 * lag] - sums[at + lag]
        three = same.copy()
        three[:-1] &= same[1:] & (lag[1:] == lag[:-1])
        three[-1:] = False
        joined = three[1:] & three[:-1] & (lag[1:] == lag[:-1])
        begins, ends = three & ~np.r_[False, joined], three & ~np.r_[joined, False]
        yield from zip(lag[begins].tolist(), at[begins].tolist(), at[ends].tolist(), strict=True)
        low = high + 1


def segment_runs(words: np.ndarray) -> list[tuple[int, int, int]]:
    """Start, end and smallest period of every run in one segment."""
    found: list[tuple[int, int, int]] = []
    # The last run found over each word. Two runs share fewer words than their periods have together,
    # so a run with a smaller period still shows in the middle of three blocks that it covers.
    over = np.full(len(words), -1)
    for lag, at, last in _repeating_blocks(words):
        while at <= last:
            known = int(over[at + 3 * lag // 2])
            if known >= 0:
                s, e, period = found[known]
                if lag % period == 0 and s <= at and at + 3 * lag <= e:
                    at += max(1, (e - 3 * lag - at) // lag + 1) * lag
                    continue
            s = at - _agreeing(words[:at][::-1], words[lag : at + lag][::-1])
            e = at + lag + _agreeing(words[at:-lag], words[at + lag :])
            if e - s >= max(SHORTEST, REPEATS * lag):
                over[s:e] = len(found)
                found.append((s, e, lag))
            # Blocks whose hashes agreed by chance end before the third one.
            at += max(1, (e - 3 * lag - at) // lag + 1) * lag
    return found


def _text_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [text.split() if text else [] for text in batch.column(1).cast(pa.large_binary()).to_pylist()]
        edges = np.cumsum([0, *map(len, texts)])
        every = np.empty(edges[-1], object)
        every[:] = [word for text in texts for word in text]
        words, _ = pd.factorize(every)
        runs: list[list[tuple[int, int, int]]] = [[] for _ in texts]
        for start, end in frequent_segments(words, edges):
            text = int(np.searchsorted(edges, start, "right")) - 1
            at = start - int(edges[text])
            runs[text] += [(at + s, at + e, period) for s, e, period in segment_runs(words[start:end])]
        collapsed = []
        for text, own in zip(texts, runs, strict=True):
            own.sort(key=lambda run: (run[0], run[2]))
            if own:
                kept = np.ones(len(text), bool)
                for s, e, period in own:
                    kept[s + period : e] = False
                text = [text[i] for i in np.flatnonzero(kept).tolist()]
            collapsed.append(b" ".join(text))
        listed = [[{"start": s, "length": e - s, "period": period} for s, e, period in own] for own in runs]
        kind = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))
        columns = [batch.column(0), pa.array(listed, kind), pa.array(collapsed, pa.binary()).cast(pa.string())]
        yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "runs", "collapsed"])


def periodic_runs(docs: DataFrame) -> DataFrame:
    """For each document (``doc_id``, ``text``): its ``runs``, by start and then period, and the text
    ``collapsed`` to one period of each."""
    bound_batches(docs.sparkSession)
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        _text_runs, f"doc_id bigint, runs {RUNS}, collapsed string"
    )


def run_report(docs: DataFrame) -> DataFrame:
    """Per document, how many runs it has, the longest one, and checksums of all runs and of the collapsed
    text. Of runs of one length the first counts, then the one with the smaller period."""
    longest = F.array_max(
        F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period")))
    )
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return (
        periodic_runs(docs)
        .select("doc_id", F.size("runs").cast("long").alias("n_runs"), longest.alias("longest"), F.array_join(lines, "").alias("lines"), "collapsed")
        .select(
            "doc_id",
            "n_runs",
            (-F.col("longest.start")).alias("start"),
            "longest.length",
            (-F.col("longest.period")).alias("period"),
            F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
            F.sha2("lines", 256).alias("runs_sha256"),
            F.sha2("collapsed", 256).alias("collapsed_sha256"),
        )
    )
