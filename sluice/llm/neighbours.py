"""Approximate nearest neighbours by a permutation index.

Every vector is represented by the pivots nearest to it, in order of distance. Near vectors see the
pivots in nearly the same order. The index is a set of inverted files, one for each block of vectors: per
pivot, the vectors that have it among their nearest and the place where they have it. A query adds
up, file by file, how well the places agree, which ranks all vectors of a block by the footrule
distance of their permutations to its own. The best ones are then compared by their true distance.

Defined results:

* vectors that are null, zero, or hold a null or non-finite component take no part, neither do those
  of another length than most vectors have, nor rows without an id;
* rows that share a ``vec_id`` count as one vector, the smallest of them by its components;
* a query is never its own neighbour; equal distances are ordered by ``vec_id``;
* where there are fewer candidates than neighbours wanted, all are listed; an empty table gives an
  empty result; further columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.llm.staging import bound_batches, shuffle_width, staged
from sluice.sources.tables import read_table

#: The most pivots. They are taken from a sample of at most ``SAMPLE`` vectors, chosen by a hash of the id.
PIVOTS = 256
SAMPLE = 1024
#: A vector is posted under this share of the pivots, the nearest ones.
POSTED = 1 / 4
#: Vectors compared by true distance for each query: this many times the square root of their number.
RERANKED = 12
#: Most vectors, and most queries, that a task holds at once.
BLOCK_VECTORS = 1 << 16
BLOCK_QUERIES = 1 << 14

VECTOR = "vec_id bigint, vector binary"


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``vector`` (doubles, as bytes) of the vectors that can be compared."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, out = [], []
            for vec_id, vector in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                values = vector.values
                if values is None or values.null_count:
                    continue
                values = values.to_numpy(zero_copy_only=False).astype("<f8")
                if np.isfinite(values).all() and values.any():
                    ids.append(vec_id)
                    out.append(values.tobytes())
            yield pa.RecordBatch.from_pydict({"vec_id": pa.array(ids, pa.int64()), "vector": pa.array(out, pa.binary())})

    bound_batches(vectors.sparkSession)
    return (
        vectors.where("vec_id IS NOT NULL AND embedding IS NOT NULL")
        .select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
        .mapInArrow(check, VECTOR)
    )


def choose_pivots(vectors: DataFrame) -> np.ndarray:
    """Vectors from a bounded sample, each as far as possible from those before it. So a crowd of similar
    vectors doesn't take all the pivots."""
    rows = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).collect()
    sample = np.stack([np.frombuffer(row["vector"], "<f8") for row in rows])
    scaled = sample / np.abs(sample).max()
    chosen, away = [0], ((scaled - scaled[0]) ** 2).sum(1)
    while len(chosen) < PIVOTS and away.max() > 0:
        chosen.append(int(away.argmax()))
        away = np.minimum(away, ((scaled - scaled[chosen[-1]]) ** 2).sum(1))
    return sample[chosen]


def permutations(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """For each vector, its nearest pivots in order; of equally near ones, the first pivot comes first."""
    posted = ceil(POSTED * len(pivots))
    # Scaled down, so that squares of large components stay finite.
    scale = max(np.abs(vectors).max(), np.abs(pivots).max())
    vectors, pivots = vectors / scale, pivots / scale
    distances = (pivots**2).sum(1) - 2 * vectors @ pivots.T
    return np.argsort(distances, axis=1, kind="stable")[:, :posted]


class InvertedFiles:
    """For each pivot, the vectors posted under it, and how much nearer than the last posted pivot it is."""

    def __init__(self, nearest: np.ndarray, pivots: int):
        self.size, self.posted = nearest.shape
        order = np.argsort(nearest, axis=None, kind="stable")
        self.members = order // self.posted
        self.weights = (self.posted - order % self.posted).astype(np.int32)
        self.edges = np.searchsorted(nearest.reshape(-1)[order], np.arange(pivots + 1))

    def best(self, nearest: np.ndarray, count: int) -> np.ndarray:
        """The vectors with the least footrule distance to a permutation; the first ones of equal ones.

        A pivot that only one permutation has counts as if it came after the last posted one there. So
        a shared pivot lowers the distance by twice the smaller of its two weights, and any other by nothing.
        """
        agreement = np.zeros(self.size, np.int64)
        for place, pivot in enumerate(nearest.tolist()):
            s, e = self.edges[pivot], self.edges[pivot + 1]
            agreement[self.members[s:e]] += np.minimum(self.weights[s:e], self.posted - place)
        if count >= self.size:
            return np.arange(self.size)
        rank = np.arange(self.size) - agreement * self.size
        return np.argpartition(rank, count)[:count]


def _unique(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Ids and vectors of a block, by id, each id once."""
    rows = sorted(zip(block["vec_id"].to_pylist(), block["vector"].to_pylist(), strict=True), key=lambda row: row[0])
    first: dict[int, bytes] = {}
    for vec_id, vector in rows:
        known = first.setdefault(vec_id, vector)
        if known != vector:
            first[vec_id] = min(known, vector, key=lambda v: np.frombuffer(v, "<f8").tolist())
    return np.fromiter(first, np.int64, len(first)), np.frombuffer(b"".join(first.values()), "<f8").reshape(len(first), -1)


def nearest_neighbours(vectors: DataFrame, is_query: Column, count: int = 10) -> DataFrame:
    """The ``count`` nearest vectors found for every row of ``vectors`` (``vec_id``, ``embedding``) that
    ``is_query`` holds for: ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the Euclidean distance.

    Vectors are dealt into blocks by a hash of their id, whatever their direction, so equal or similar
    vectors never crowd one block. Every query visits every block and takes its best ones from there.
    """
    spark = vectors.sparkSession
    good = staged(usable(vectors), "vectors")
    length = F.length("vector")
    lengths = good.groupBy(length.alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    if lengths is None:
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    good, total = good.where(length == lengths["length"]), lengths["count"]
    queries = good.where(is_query)
    blocks = max(shuffle_width(vectors), ceil(total / BLOCK_VECTORS))
    query_blocks = ceil(max(1, queries.count()) / BLOCK_QUERIES)
    sent = spark.sparkContext.broadcast(choose_pivots(good))
    share = RERANKED * sqrt(total) / blocks
    reranked = max(count + 1, ceil(share + 2 * sqrt(share)))

    def search(key: tuple, block: pa.Table, asked: pa.Table) -> pa.Table:
        found = []
        if len(block) and len(asked):
            ids, rows = _unique(block)
            files = InvertedFiles(permutations(rows, sent.value), len(sent.value))
            asked_ids, asked_rows = _unique(asked)
            for query, row, nearest in zip(asked_ids.tolist(), asked_rows, permutations(asked_rows, sent.value), strict=True):
                best = files.best(nearest, reranked)
                best = best[ids[best] != query]
                distances = np.sqrt(((rows[best] - row) ** 2).sum(axis=1))
                first = np.lexsort((ids[best], distances))[:count]
                found.append((np.full(len(first), query), ids[best][first], distances[first]))
        columns = [np.concatenate(c) for c in zip(*found, strict=True)] if found else [np.zeros(0, t) for t in ("i8", "i8", "f8")]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns, strict=True)))

    block = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")
    query_block = F.pmod(F.xxhash64("vec_id", F.lit("query")), F.lit(query_blocks)).cast("int")
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    indexed = good.select(block.alias("block"), each(query_blocks).alias("query_block"), "vec_id", "vector")
    asking = queries.select(each(blocks).alias("block"), query_block.alias("query_block"), "vec_id", "vector")
    keys = ["block", "query_block"]
    found = indexed.groupBy(*keys).cogroup(asking.groupBy(*keys)).applyInArrow(search, "query_id bigint, vec_id bigint, score double")
    by_distance = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(by_distance))
        .where(F.col("rank") <= count)
        .select("query_id", "rank", "vec_id", "score")
    )


def embedding_neighbours(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    return nearest_neighbours(read_table(spark, base_dir, "embeddings"), F.col("vec_id") % 100 == 0)
