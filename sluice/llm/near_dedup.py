"""Near-duplicate documents: an exact Jaccard join of word-shingle sets that uses relations
between sets.

Documents with one set are one entry. Each entry is listed under its rarest shingles, as many as
any similar set must share one of. Lists are kept in blocks by set size and position, and whole
blocks that can't hold a partner are skipped. In each list, sets are first compared with one leader
only: a set similar to it takes over the leader's answers, its component, and is not compared with
the others there. Only sets that no such answer covers are then compared one by one.
A passage that several texts share gives many lists of the same sets; one of these lists is enough.

Before two sets are compared, their outlines are: how many shingles each has in every part of the hash range. They
tell how many shingles differ at least, which rules out most pairs without their sets.

Defined results:

* two documents link when at least ``THRESHOLD`` of their joint shingles are common to both;
* a text of fewer words than a shingle has one shingle, its whole sequence of words;
* null texts and texts without words have none, and link with nothing, not even with each other;
* repeated rows are kept, and so are rows that share a ``doc_id``;
* an empty table gives an empty result; further columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.llm.components import components
from sluice.llm.shingles import mix, shingle_hashes, shingle_sets, word_hashes
from sluice.llm.staging import bound_batches, discard, no_rows, row_key, shuffle_width, staged, without
from sluice.sources.tables import read_table

WORDS = 5
#: The least similarity, as a fraction.
THRESHOLD = (3, 4)
#: Shingles are counted in so many buckets, to tell common ones from rare ones. The counts only
#: decide in which order shingles are looked at, never what is similar.
COUNTERS = 1 << 19
_SLICES = 64
#: The lists are made in so many parts, one after the other, so that only one part's shuffle is on disk at a time.
LIST_PARTS = 4
#: Parts of the hash range in a set's outline, a power of two; one byte each.
OUTLINE = 128
#: Pairs whose whole sets are joined at once, at least; beyond that, as many as there are sets.
PAIRS_AT_ONCE = 20_000
#: Leaders that a set is compared with in one round. Whatever they leave open is compared afterwards.
LEADERS = 8
#: A further round of leaders must have been worth it: one pair in so many was similar in the last one.
WORTH = 20
#: Earlier lists that an entry names, so that two sets with many lists in common are paired in the first one, not in each.
EARLIER = 8
#: Bits of the table that says which documents' sets are needed; 8 MB, however many there are.
_FILTER_BITS = 26


def _commonness(texts: DataFrame) -> np.ndarray:
    """How common the shingles of each bucket are, on a logarithmic scale, over all texts."""
    width = COUNTERS // _SLICES

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for _, words, _ in word_hashes(batch.column(0)):
                counts += np.bincount(shingle_hashes(words, WORDS) & np.uint64(COUNTERS - 1), minlength=COUNTERS)
        slices = [row.tobytes() for row in counts.reshape(_SLICES, width).astype("<i8")]
        yield pa.RecordBatch.from_pydict({"slice": pa.array(range(_SLICES), pa.int32()), "counts": pa.array(slices, pa.binary())})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for k, counts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                sums[k] = sums.get(k, 0) + np.frombuffer(counts, "<i8")
        levels = [np.round(4 * np.log2(1 + s)).astype(np.uint8).tobytes() for s in sums.values()]
        yield pa.RecordBatch.from_pydict({"slice": pa.array(sums, pa.int32()), "levels": pa.array(levels, pa.binary())})

    counted = texts.mapInArrow(count, "slice int, counts binary").repartition(_SLICES, "slice")
    out = np.zeros((_SLICES, width), np.uint8)
    for row in counted.mapInArrow(add, "slice int, levels binary").collect():
        out[row["slice"]] = np.frombuffer(row["levels"], np.uint8)
    return out.reshape(-1)


def _set_id(shingles: np.ndarray) -> int:
    """A number for a set; the sum of its scrambled members, so their order doesn't matter."""
    total = mix(shingles ^ np.uint64(0xA0761D6478BD642F)).sum(dtype=np.uint64) + np.uint64(len(shingles))
    return int(mix(np.array([total], np.uint64)).view(np.int64)[0])


def _outline(shingles: np.ndarray) -> bytes:
    """How many of the shingles lie in each part of the hash range, modulo 256."""
    part = (shingles >> np.uint64(65 - OUTLINE.bit_length())).astype(np.int64)
    return np.bincount(part, minlength=OUTLINE).astype(np.uint8).tobytes()


def _least_difference(one: list[bytes], other: list[bytes]) -> np.ndarray:
    """How many shingles at least are in only one of two sets, from their outlines."""
    one, other = (np.frombuffer(b"".join(x), np.uint8).reshape(-1, OUTLINE) for x in (one, other))
    # Counts are known modulo 256, so the shorter way round is the least that they can differ by.
    return np.minimum(one - other, other - one).sum(axis=1, dtype=np.int64)


def _document_sets(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``size``, ``set_id`` and ``outline`` of each document's set, and the rarest shingles of it,
    by rising commonness: a similar set has at least one of them among its own rarest."""
    levels = docs.sparkSession.sparkContext.broadcast(_commonness(docs.select("text")))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size, set_id, outline, rare = [], [], [], []
            for shingles in shingle_sets(batch.column(1), WORDS):
                n = len(shingles)
                level = levels.value[shingles & np.uint64(COUNTERS - 1)]
                kept = n - -(-THRESHOLD[0] * n // THRESHOLD[1]) + 1 if n else 0
                size.append(n)
                set_id.append(_set_id(shingles))
                outline.append(_outline(shingles))
                # Equal levels keep the order of the shingles themselves.
                rare.append(shingles[np.argsort(level, kind="stable")[:kept]].tobytes())
            columns = [batch.column(0), pa.array(size, pa.int64()), pa.array(set_id, pa.int64())]
            columns += [pa.array(outline, pa.binary()), pa.array(rare, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "size", "set_id", "outline", "rare"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        build, "doc_id bigint, size bigint, set_id bigint, outline binary, rare binary"
    )


def _entries(sets: DataFrame) -> DataFrame:
    """The lists: ``shingle``, ``set_id``, ``size`` and ``position`` among the set's shingles.
    Shingles that one set alone has are left out."""

    def explode(part: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rare = [np.frombuffer(x, np.int64) for x in batch.column(2).to_pylist()]
            lengths = [len(x) for x in rare]
            if sum(lengths):
                shingle = np.concatenate(rare)
                own = shingle.view(np.uint64) % np.uint64(LIST_PARTS) == part
                size, set_id = (np.repeat(batch.column(i).to_numpy(), lengths)[own] for i in (0, 1))
                position = np.concatenate([np.arange(n) for n in lengths])[own]
                yield pa.RecordBatch.from_pydict({"shingle": shingle[own], "set_id": set_id, "place": position << 32 | size})

    def shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Rows come sorted. The last one is held back until the next shows whether it is alone; at
        # a task's ends that can't be seen, so those rows stay.
        held, held_stays = None, True
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = np.stack([c.to_numpy() for c in batch.columns])
            rows = rows if held is None else np.concatenate([held, rows], axis=1)
            new = np.ones(rows.shape[1], bool)
            new[1:] = (rows[:2, 1:] != rows[:2, :-1]).any(axis=0)
            rows = rows[:, new]
            stays = np.zeros(rows.shape[1], bool)
            stays[0] = held_stays
            same = rows[0, 1:] == rows[0, :-1]
            stays[1:] |= same
            stays[:-1] |= same
            held, held_stays = rows[:, -1:], bool(stays[-1])
            out = rows[:, :-1][:, stays[:-1]]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in out], names=batch.schema.names)
        if held is not None:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in held], names=["shingle", "set_id", "place"])

    kind = "shingle bigint, set_id bigint, place bigint"
    rare = sets.where("size > 0").select("size", "set_id", "rare")
    width = -(-shuffle_width(sets) // LIST_PARTS)
    parts = []
    for part in range(LIST_PARTS):
        rows = rare.mapInArrow(partial(explode, part), kind)
        # Ties in the shingle are ordered by set, so that a very long list spreads over tasks.
        ordered = rows.repartitionByRange(width, "shingle", "set_id").sortWithinPartitions("shingle", "set_id")
        parts.append(staged(ordered.mapInArrow(shared, kind), "entries"))
    return reduce(DataFrame.union, parts).select(
        "shingle", "set_id", F.expr("place & 4294967295L").alias("size"), F.shiftright("place", 32).alias("position")
    )


def _possible(size: str, position: str, other_size: str, other_position: str) -> F.Column:
    """Whether two sets can be similar if the listed shingle is the first that they share."""
    a, b = THRESHOLD
    return F.expr(
        f"least({size} - {position}, {other_size} - {other_position}) * {a + b} >= {a} * ({size} + {other_size})"
    )


def _whole_sets(docs: DataFrame, members: DataFrame) -> DataFrame:
    """``set_id`` and ``shingles`` of the documents in ``members`` (``doc_id``). Some others, that
    share a bit of the table with one of these, may come along."""
    at = F.expr(f"xxhash64(doc_id) & {(1 << _FILTER_BITS) - 1}")
    bits = (
        members.groupBy(F.shiftright(at, 6).alias("word"))
        .agg(F.bit_or(F.expr("shiftleft(1L, cast(xxhash64(doc_id) & 63 as int))")).alias("bits"))
        .toPandas()
    )
    table = np.zeros(1 << (_FILTER_BITS - 6), np.int64)
    table[bits["word"].to_numpy(np.int64)] = bits["bits"]
    sent = docs.sparkSession.sparkContext.broadcast(table.view(np.uint64))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = batch.column(0).to_numpy().view(np.uint64)
            needed = (sent.value[place >> np.uint64(6)] >> (place & np.uint64(63))) & np.uint64(1) == 1
            found = list(shingle_sets(batch.column(1).filter(pa.array(needed)), WORDS))
            yield pa.RecordBatch.from_pydict(
                {
                    "set_id": pa.array([_set_id(x) for x in found], pa.int64()),
                    "shingles": pa.array([x.tobytes() for x in found], pa.binary()),
                }
            )

    return staged(docs.select(at.alias("place"), "text").mapInArrow(build, "set_id bigint, shingles binary"), "sets")


def _close(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (``a``, ``b``) whose outlines don't rule out that their sets are similar."""
    t, u = THRESHOLD

    def close(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b, size, one, other = batch.columns
            differ = _least_difference(one.to_pylist(), other.to_pylist())
            keep = pa.array((t + u) * differ <= (u - t) * size.to_numpy())
            yield pa.RecordBatch.from_arrays([a.filter(keep), b.filter(keep)], names=["a", "b"])

    one, other = (
        sets.select(F.col("set_id").alias(pair), F.col("size").alias(f"size_{pair}"), F.col("outline").alias(f"outline_{pair}"))
        for pair in ("a", "b")
    )
    both = pairs.select("a", "b").join(one, "a").join(other, "b")
    both = both.select("a", "b", F.expr("size_a + size_b").alias("size"), "outline_a", "outline_b")
    return staged(both.mapInArrow(close, "a bigint, b bigint"), "close")


def _similar(pairs: DataFrame, docs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (``a``, ``b``) of set ids whose whole sets are similar. ``sets`` has one row for each set. Each set is
    built anew from one document that has it, so only sets in doubt are ever written."""
    t, u = THRESHOLD

    @F.udf("boolean", useArrow=True)
    def similar(one, other):
        one, other = np.frombuffer(one, np.uint64), np.frombuffer(other, np.uint64)
        common = len(np.intersect1d(one, other, assume_unique=True))
        return u * common >= t * (len(one) + len(other) - common)

    close = _close(pairs, sets)
    listed = close.select(F.explode(F.array("a", "b")).alias("set_id")).distinct()
    whole = _whole_sets(docs, sets.join(listed, "set_id").select("doc_id"))
    # A pair takes both sets along, so no more pairs are joined at once than there are sets.
    parts = max(1, -(-close.count() // max(whole.count(), PAIRS_AT_ONCE)))
    found = []
    for part in range(parts):
        joined = (
            close.where(F.pmod(F.xxhash64("a", "b"), F.lit(parts)) == part)
            .join(whole.select(F.col("set_id").alias("a"), F.col("shingles").alias("one")), "a")
            .join(whole.select(F.col("set_id").alias("b"), F.col("shingles").alias("other")), "b")
        )
        found.append(staged(joined.where(similar("one", "other")).select("a", "b").distinct(), "similar"))
    discard(whole)
    discard(close)
    return reduce(DataFrame.union, found)


def _open_lists(entries: DataFrame, known: DataFrame, standing: DataFrame) -> DataFrame:
    """The lists whose sets are not all in one component yet, each entry with its ``component`` and the ``main`` one of
    its list. ``known``: the components so far; ``standing``: see ``_leader_pairs``.

    Of lists with the same sets only the one with the rarest shingle stays. It is the first of them in every set, so it
    still has the first shingle that two of its sets share.
    """
    placed = (
        entries.join(known.withColumnRenamed("id", "set_id"), "set_id", "left")
        .join(standing, "set_id", "left")
        .withColumn("component", F.coalesce("component", "set_id"))
        .withColumn("standing", F.coalesce("standing", F.lit(0)))
    )
    members = F.struct(F.count("*"), F.bit_xor(F.xxhash64("set_id")), F.bit_xor(F.xxhash64(F.lit(1), "set_id")))
    lists = (
        placed.groupBy("shingle")
        .agg(
            F.mode("component").alias("main"), F.min("component").alias("low"), F.max("component").alias("high"),
            members.alias("members"), F.min_by("position", "set_id").alias("place"),
        )
        .where("low <> high")
        .groupBy("members")
        .agg(F.min_by(F.struct("shingle", "main"), "place").alias("first"))
        .select("first.*")
    )
    return staged(placed.join(lists, "shingle"), "open-lists")


def _leader_pairs(lists: DataFrame, nth: int) -> DataFrame:
    """Each set with the leaders of its lists, up to ``LEADERS`` of them: pairs (``a``, ``b``) not in one component yet,
    and which of the two is the ``leader``.

    A list is led by one set of its main component and one other, never by one that has led before (``standing``
    -1). Those similar to the most leaders so far (``standing``) are chosen first: they are in the middle of their
    component, so that sets at its edge find it. Of equals the order is by hash. Lists are dealt into ``LEADERS``
    kinds with an order of their own, so sets with many common lists get several leaders, and get the same ones.
    """
    own = F.struct("set_id", "size", "position", "component")
    in_main = F.col("component") == F.col("main")
    order = F.struct(-F.col("standing"), F.xxhash64(F.lit(nth), F.pmod("shingle", F.lit(LEADERS)), "set_id"))
    leaders = lists.where("standing >= 0").groupBy("shingle").agg(
        F.array_compact(F.array(*[F.min_by(own, F.when(side, order)) for side in (in_main, ~in_main)])).alias("leaders")
    )
    chosen = (
        lists.join(leaders.select("shingle", F.explode("leaders").alias("leader")), "shingle")
        .where((F.col("component") != F.col("leader.component")) & _possible("size", "position", "leader.size", "leader.position"))
        .groupBy("set_id")
        .agg(F.array_sort(F.collect_set(F.struct(F.xxhash64("leader.set_id").alias("order"), "leader.set_id"))).alias("found"))
        .select("set_id", F.explode(F.slice("found", 1, LEADERS)).alias("leader"))
    )
    pair = F.col("set_id"), F.col("leader.set_id")
    pairs = chosen.select(F.least(*pair).alias("a"), F.greatest(*pair).alias("b"), pair[1].alias("leader"))
    return pairs.groupBy("a", "b").agg(F.min("leader").alias("leader"))


def _open_pairs(lists: DataFrame) -> DataFrame:
    """All pairs in one list that may be similar and are not in one component yet."""
    before = Window.partitionBy("set_id").orderBy("position").rowsBetween(-EARLIER, -1)
    # A block holds sets of a list whose sizes and positions are alike.
    placed = lists.withColumn("earlier", F.collect_list("shingle").over(before)).withColumn(
        "block", F.expr("cast(4 * log2(size) as int) * 64 + cast(32 * position / size as int)")
    )
    blocks = placed.groupBy("shingle", "block").agg(
        F.min("size").alias("least_size"), F.max("size").alias("most_size"), F.min("position").alias("first")
    )
    a, b = THRESHOLD
    reachable = F.expr(
        f"least(size - position, most_size - first) * {a + b} >= {a} * (size + least_size)"
    )
    seeking = (
        placed.where("component <> main")
        .select("shingle", "set_id", "size", "position", "component", "earlier")
        .join(blocks, "shingle")
        .where(reachable)
        .drop("least_size", "most_size", "first")
    )
    others = placed.select(
        "shingle", "block", "main",
        F.col("set_id").alias("other"), F.col("size").alias("other_size"),
        F.col("position").alias("other_position"), F.col("component").alias("other_component"), F.col("earlier").alias("other_earlier"),
    )
    return (
        seeking.join(others, ["shingle", "block"])
        .where("component <> other_component AND (other_component = main OR set_id < other)")
        .where(_possible("size", "position", "other_size", "other_position"))
        # An earlier list with both sets has paired them, if they may be similar at all.
        .where(~F.arrays_overlap("earlier", "other_earlier"))
        .select(F.least("set_id", "other").alias("a"), F.greatest("set_id", "other").alias("b"))
        .distinct()
    )


def _linked(entries: DataFrame, docs: DataFrame, sets: DataFrame) -> DataFrame:
    """``id`` and ``component`` of the sets that are similar to another one.

    Sets are compared with leaders in rounds, each of which makes pairs in proportion to the lists. Rounds go on
    as long as one pair in ``WORTH`` is similar; then what is still open is compared one by one.
    """
    spark = entries.sparkSession
    compared, links = no_rows(spark, "a", "b", "leader"), no_rows(spark, "a", "b")
    known, standing = no_rows(spark, "id", "component"), no_rows(spark, "set_id", "standing")
    lists = _open_lists(entries, known, standing)
    discard(entries)
    for nth in count():
        pairs = staged(_leader_pairs(lists, nth).join(compared.select("a", "b"), ["a", "b"], "left_anti"), "pairs")
        found = _similar(pairs, docs, sets)
        compared, links = compared.union(pairs), links.union(found)
        known = components(links)
        follower = F.when(F.col("a") == F.col("leader"), F.col("b")).otherwise(F.col("a"))
        stands = links.join(compared, ["a", "b"]).groupBy(follower.alias("set_id")).agg(F.count("*").alias("standing"))
        led = compared.select(F.col("leader").alias("set_id"), F.lit(-1).cast("long").alias("standing")).distinct()
        standing = stands.join(led, "set_id", "left_anti").union(led)
        before, lists = lists, _open_lists(lists.select("shingle", "set_id", "size", "position"), known, standing)
        discard(before)
        if WORTH * found.count() <= pairs.count():
            break
    rest = staged(_open_pairs(lists).join(compared, ["a", "b"], "left_anti"), "pairs")
    return components(links.union(_similar(rest, docs, sets)))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Per document (``doc_id``, ``text``): ``n_shingles``, ``component_id``, the smallest
    ``doc_id`` that links lead to, and ``set_id``, equal for documents with one set."""
    bound_batches(docs.sparkSession)
    # An id's hash depends on its type.
    docs = docs.withColumn("doc_id", F.col("doc_id").cast("long"))
    whole = staged(_document_sets(docs), "document-sets")
    entries = _entries(whole)
    sets = staged(whole.select("doc_id", "size", "set_id"), "set-sizes")
    each = whole.where("size > 0").groupBy("set_id", "size").agg(F.min("doc_id").alias("doc_id"), F.first("outline").alias("outline"))
    each = staged(each, "outlines")
    discard(whole)
    found = _linked(entries, docs, each).withColumnRenamed("id", "set_id")
    joined = sets.select("doc_id", "size", "set_id").join(found, "set_id", "left")
    joined = staged(joined.withColumn("component", F.coalesce("component", "set_id")), "joined")
    smallest = joined.where("size > 0").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return (
        joined.where("size > 0").join(smallest, "component").select("doc_id", F.col("size").alias("n_shingles"), "component_id", "set_id")
        .union(joined.where("size = 0").select("doc_id", "size", "doc_id", "set_id"))
    )


def document_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """The component of near-duplicates that each document belongs to."""
    return near_duplicates(read_table(spark, base_dir, "documents"))


def stage(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each component: the one with the smallest ``doc_id``; a null one comes last."""
    keyed = docs.withColumn("__row", row_key())
    found = near_duplicates(keyed.select(F.col("__row").alias("doc_id"), "text"))
    found = found.select(F.col("doc_id").alias("__row"), "component_id").distinct()
    members = staged(found.join(keyed.select("__row", "doc_id").distinct(), "__row"), "members")
    first = members.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "__row")).alias("first"))
    gone = members.join(first, "component_id").where("__row <> first.__row").select("__row")
    return without(keyed, staged(gone, "gone"), ["__row"]).select(*docs.columns)
