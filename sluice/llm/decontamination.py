"""Benchmark decontamination with spaced seeds.

A seed is a hash of some of the words in a short window; which words count is set by a fixed mask,
so a passage is still found when a word under a hole of the mask was changed. Seeds of the corpus
are joined with those of the benchmark, and around each hit the words of both texts are compared.

Defined results:

* a benchmark item is found in a document when at least ``SHARE`` of its words, or ``ENOUGH``
  words, stand there in place; words may be changed, left out or put in between;
* case and white space make no difference;
* an item of fewer than ``len(MASKS[0])`` words is found where all its words stand in a row, none
  changed; one of any more words is found with one word changed, whichever that is;
* an item without words is never found;
* null and empty texts hold nothing; repeated rows and repeated items give one finding each;
* an empty table on either side gives an empty result; further columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.shingles import mix, word_hashes
from sluice.llm.staging import row_key, staged, without
from sluice.sources.tables import read_table

#: 1: the word counts; 0: any word may stand there.
MASKS = ("11101011", "1101100101", "1011010011", "1100101101")
#: One changed word can spoil every window of the masks above in an item of up to this many words.
#: Such items have seeds of the shorter masks too, of which some window is always left whole.
SHORT_WORDS = 9
SHORT_MASKS = ("11111", "110111")
#: Items of fewer words are in many clean documents by chance; ``stage`` keeps those documents.
EVIDENCE_WORDS = 5
SHARE = 0.6
ENOUGH = 30
#: Words before the first and after the last hit of a region that are compared too.
MARGIN = 64
#: Bits of the table that says which seeds may be in the benchmark; 8 MB, however large that is.
FILTER_BITS = 26
_NEAR = 8


def seeds(words: np.ndarray, mask: str) -> np.ndarray:
    """The seed of each window of ``len(mask)`` words."""
    count = len(words) - len(mask) + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    total = np.full(count, int(mask, 2), np.uint64)
    for k, counts in enumerate(mask):
        if counts == "1":
            total = total * np.uint64(0xD6E8FEB86659FD93) + words[k : k + count]
    return mix(total)


def masks_of(count: int) -> tuple[str, ...]:
    """The masks whose seeds find an item of ``count`` words; one without holes for a short item,
    whose only seed then stands for all its words."""
    if count < len(MASKS[0]):
        return ("1" * count,) if count else ()
    return MASKS + SHORT_MASKS if count <= SHORT_WORDS else MASKS


def _item_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column(0).to_pylist()
        for first, words, at in word_hashes(batch.column(1)):
            for i, (s, e) in enumerate(zip(at[:-1].tolist(), at[1:].tolist(), strict=True)):
                found = [(seed, k) for m in masks_of(e - s) for k, seed in enumerate(seeds(words[s:e], m).view(np.int64).tolist())]
                if found:
                    yield pa.RecordBatch.from_pydict(
                        {
                            "item_id": pa.array([ids[first + i]], pa.int64()),
                            "item_words": pa.array([words[s:e].tobytes()], pa.binary()),
                            "item_seeds": pa.array([[{"seed": x, "item_at": k} for x, k in found]], pa.list_(pa.struct([("seed", pa.int64()), ("item_at", pa.int32())]))),
                        }
                    )


def _seed_filter(item_seeds: DataFrame) -> np.ndarray:
    """A table of bits, set at the last bits of each seed."""
    at = F.col("seed").bitwiseAND((1 << FILTER_BITS) - 1)
    words = (
        item_seeds.groupBy(F.shiftright(at, 6).alias("word"))
        .agg(F.bit_or(F.expr("shiftleft(1L, cast(seed & 63 as int))")).alias("bits"))
        .toPandas()
    )
    table = np.zeros(1 << (FILTER_BITS - 6), np.int64)
    table[words["word"].to_numpy(np.int64)] = words["bits"]
    return table.view(np.uint64)


def _regions(hits: np.ndarray, count: int) -> list[tuple[int, int]]:
    """Ranges of words around hits; hits that lie close together share one."""
    if not len(hits):
        return []
    gaps = np.flatnonzero(np.diff(hits) > 2 * MARGIN)
    starts, ends = hits[np.r_[0, gaps + 1]], hits[np.r_[gaps, len(hits) - 1]]
    return [(max(0, s - MARGIN), min(count, e + MARGIN)) for s, e in zip(starts.tolist(), ends.tolist(), strict=True)]


def _matched(item: bytes, region: bytes, shifts: list[int]) -> int:
    """Words of the item that stand in the region, at any of the shifts, among others that do."""
    a, b = np.frombuffer(item, np.uint64), np.frombuffer(region, np.uint64)
    found = np.zeros(len(a), bool)
    for shift in set(shifts):
        first, last = max(0, -shift), min(len(a), len(b) - shift)
        if last - first < _NEAR:
            continue
        same = a[first:last] == b[first + shift : last + shift]
        around = np.convolve(same, np.ones(2 * _NEAR + 1), "same")[: len(same)] if len(same) > 2 * _NEAR else np.full(len(same), same.sum())
        room = np.minimum(2 * _NEAR + 1, len(same))
        found[first:last] |= same & (around >= 0.4 * room)
    return int(found.sum())


def leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row for each document (``doc_id``, ``text``) and each benchmark item (``item_id``,
    ``text``) found in it: ``matched`` words of the item's ``item_words``."""
    spark = docs.sparkSession
    items = staged(
        benchmark.select(F.col("item_id").cast("long"), "text").distinct().mapInArrow(
            _item_seeds, "item_id bigint, item_words binary, item_seeds array<struct<seed: bigint, item_at: int>>"
        ),
        "benchmark-seeds",
    )
    words = (F.octet_length("item_words") / 8).cast("int")
    item_seeds = items.select("item_id", words.alias("item_words"), F.inline("item_seeds"))
    # Only masks that some item needs are tried on the documents.
    short = [n for (n,) in items.where(words <= SHORT_WORDS).select(words).distinct().collect()]
    whole = sorted(m for n in short if n < len(MASKS[0]) for m in masks_of(n))
    holed = sorted({*MASKS, *(m for n in short if n >= len(MASKS[0]) for m in masks_of(n))}, key=len)
    sent = spark.sparkContext.broadcast(_seed_filter(item_seeds))

    def hit_regions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = sent.value
        last = np.uint64((1 << FILTER_BITS) - 1)

        def hits_of(masks: list[str], words: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            """Place, end and value of the seeds that may be in the benchmark, and their texts."""
            hits = [np.zeros((3, 0), np.int64)]
            for m in masks:
                seed = seeds(words, m)
                where = np.flatnonzero((table[(seed & last) >> np.uint64(6)] >> (seed & np.uint64(63))) & np.uint64(1))
                hits.append(np.stack([where, where + len(m), seed[where].view(np.int64)]))
            hits = np.concatenate(hits, axis=1)
            hits = hits[:, np.argsort(hits[0], kind="stable")]
            text = np.searchsorted(at, hits[0], "right") - 1
            inside = at[text + 1] >= hits[1]  # not begun in one text and ended in the next
            return hits[:, inside], text[inside]

        for batch in batches:
            ids = batch.column(0).to_pylist()
            out: list[tuple] = []
            for first, words, at in word_hashes(batch.column(1)):
                hits, text = hits_of(whole, words, at)
                for i in np.unique(text).tolist():
                    found = [{"seed": x, "at": None} for x in np.unique(hits[2, text == i]).tolist()]
                    out.append((ids[first + i], None, None, found))
                hits, text = hits_of(holed, words, at)
                for i in np.unique(text).tolist():
                    own = hits[:, text == i]
                    for s, e in _regions(own[0] - at[i], int(at[i + 1] - at[i])):
                        here = (own[0] - at[i] >= s) & (own[0] - at[i] < e)
                        found = [{"seed": x, "at": k} for k, x in zip((own[0][here] - at[i] - s).tolist(), own[2][here].tolist(), strict=True)]
                        out.append((ids[first + i], s, words[at[i] + s : at[i] + e].tobytes(), found))
            if out:
                doc_id, start, region, found = zip(*out, strict=True)
                yield pa.RecordBatch.from_pydict(
                    {
                        "doc_id": pa.array(doc_id, pa.int64()),
                        "start": pa.array(start, pa.int64()),
                        "region": pa.array(region, pa.binary()),
                        "hits": pa.array(found, pa.list_(pa.struct([("seed", pa.int64()), ("at", pa.int32())]))),
                    }
                )

    regions = staged(
        docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
            hit_regions, "doc_id bigint, start bigint, region binary, hits array<struct<seed: bigint, at: int>>"
        ),
        "regions",
    )
    # A short item's seed is a hash of all its words: equal seeds are equal items.
    in_whole = (
        regions.where("region IS NULL")
        .select("doc_id", F.inline("hits"))
        .join(item_seeds, "seed")
        .select("doc_id", "item_id", F.col("item_words").alias("matched"), "item_words")
    )
    regions = regions.where("region IS NOT NULL").withColumn("place", F.xxhash64("doc_id", "start", "region"))
    shifts = (
        regions.select("place", F.inline("hits"))
        .join(item_seeds, "seed")
        .groupBy("place", "item_id")
        .agg(F.collect_set(F.col("at") - F.col("item_at")).alias("shifts"))
    )

    @F.udf("int", useArrow=True)
    def matched(item, region, shifts):
        return _matched(item, region, list(shifts))

    compared = (
        shifts.join(regions.select("place", "doc_id", "region"), "place")
        .join(items.select("item_id", "item_words"), "item_id")
        .select("doc_id", "item_id", matched("item_words", "region", "shifts").alias("matched"), words.alias("item_words"))
    )
    return (
        compared.where((F.col("matched") >= F.col("item_words") * SHARE) | (F.col("matched") >= ENOUGH))
        .unionByName(in_whole)
        .groupBy("doc_id", "item_id")
        .agg(F.max("matched").alias("matched"), F.max("item_words").alias("item_words"))
    )


def document_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item."""
    return leaks(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))


def stage(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The documents that hold no benchmark item of ``EVIDENCE_WORDS`` or more words."""
    keyed = docs.withColumn("__row", row_key())
    found = leaks(keyed.select(F.col("__row").alias("doc_id"), "text"), read_table(spark, base_dir, "benchmark"))
    gone = staged(found.where(F.col("item_words") >= EVIDENCE_WORDS).select(F.col("doc_id").alias("__row")).distinct(), "leaks")
    return without(keyed, gone, ["__row"]).select(*docs.columns)
