"""Removal of repeated passages, by sorting suffixes of the texts that may repeat.

A passage is ``LENGTH`` bytes. Each one is filed under its anchor, the lowest-hashed short string
in it, so equal passages have equal anchors and neighbours mostly share one: a stretch of text with
one anchor holds all passages filed there. Only stretches whose anchor several documents have are
looked at, and equal stretches once. Where an anchor has different stretches, their suffixes are sorted in
two ways: shallowly by a multikey sort, eight bytes at a time, which goes on only within groups that are
still tied, and where long prefixes are common by blind tries, which keep only the places where suffixes part. Suffixes that agree for ``LENGTH`` bytes are one passage, kept where it first occurs.

Defined results:

* a byte is removed when a passage over it also begins in a document with a smaller ``doc_id``;
* texts are compared as given, byte by byte; passages never cross documents;
* null counts as empty; texts shorter than a passage are kept whole, and so are rows without a
  ``doc_id``, which shorten no others either;
* rows that share a ``doc_id`` count as one document for this, so they don't shorten each other,
  and each keeps its own text; an empty table gives an empty result; further columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.shingles import mix, text_bytes
from sluice.llm.staging import shuffle_width, staged
from sluice.sources.tables import read_table

LENGTH = 50
ANCHOR = 20
#: Depth to which suffixes are sorted shallowly, in bytes; a multiple of 8.
SHALLOW = 32
#: A stretch is cut so that it holds at most so many passages. Its first and last one overlap.
STRETCH = 48
#: Bytes of stretches that a task sorts at once.
_SORTED_BYTES = 4 << 20
#: Anchors of more different stretches than this are resolved passage by passage, in a shuffle.
CROWDED = 20_000
#: Documents, about, from which the sizes of the tasks are planned.
SAMPLE = 2000
_CHUNK = 1 << 17
_MULTIPLIER = 0x9E3779B97F4A7C15


def _gram_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """A hash of the ``length`` bytes from each place, by doubling."""
    base = pow(_MULTIPLIER, 1, 1 << 64)
    power = lambda n: np.uint64(pow(base, n, 1 << 64))
    hashed, size = data.astype(np.uint64) + np.uint64(1), 1
    total, done = None, 0
    while length:
        if length & 1:
            total = hashed if total is None else total[: len(hashed) - done] * power(size) + hashed[done:]
            done += size
        length >>= 1
        if length:
            hashed = hashed[:-size] * power(size) + hashed[size:]
            size *= 2
    return mix(total)


def stretches(text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The stretches of one text: anchor, first passage, number of passages."""
    found = []
    for at in range(0, len(text) - LENGTH + 1, _CHUNK):
        part = text[at : at + _CHUNK + LENGTH - 1]
        grams = _gram_hashes(part, ANCHOR)
        width = LENGTH - ANCHOR + 1
        # The minimum over each window, by doubling.
        lowest, size = grams, 1
        while 2 * size <= width:
            lowest = np.minimum(lowest[:-size], lowest[size:])
            size *= 2
        rest = width - size
        lowest = np.minimum(lowest[: len(lowest) - rest], lowest[rest:]) if rest else lowest
        new = np.flatnonzero(np.r_[True, lowest[1:] != lowest[:-1]])
        counts = np.diff(np.r_[new, len(lowest)])
        found.append((lowest[new], new + at, counts))
    if not found:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    anchor, first, count = (np.concatenate(x) for x in zip(*found, strict=True))
    if len(count) and count.max() > STRETCH:  # text that repeats itself, such as one letter
        parts = -(-count // STRETCH)
        nth = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
        anchor, first, whole = (np.repeat(x, parts) for x in (anchor, first, count))
        first, count = first + nth * STRETCH, np.minimum(STRETCH, whole - nth * STRETCH)
    return anchor, first, count


def stretch_hashes(text: np.ndarray, first: np.ndarray, count: np.ndarray) -> np.ndarray:
    """A hash of each stretch's bytes, all of which are in its first or last passage."""
    total = count.astype(np.uint64)
    if len(first):
        words = np.ndarray(len(text) - 7, "<u8", text, strides=(1,))
        for passage in (first, first + count - 1):
            for at in (*range(0, LENGTH - 8, 8), LENGTH - 8):
                total = (total ^ (total >> np.uint64(32))) * np.uint64(_MULTIPLIER) + words[passage + at]
    return mix(total).view(np.int64)


class BlindTrie:
    """Orders different strings of equal length that have a long common beginning. A node is the depth at
    which strings part and a child for each byte there; a leaf is a string."""

    def __init__(self, first: bytes):
        self.root: list = [len(first), first]

    def add(self, string: bytes) -> None:
        # Down by the branching bytes alone, to any leaf; one comparison then shows where to part.
        node = self.root
        while isinstance(node[1], dict):
            node = node[1].get(string[node[0]]) or next(iter(node[1].values()))
        leaf = node[1]
        parting = next(i for i, (a, b) in enumerate(zip(leaf, string, strict=True)) if a != b)
        node = self.root
        while isinstance(node[1], dict) and node[0] < parting:
            node = node[1][string[node[0]]]
        new = [len(string), string]
        if isinstance(node[1], dict) and node[0] == parting:
            node[1][string[parting]] = new
        else:
            node[:] = [parting, {leaf[parting]: list(node), string[parting]: new}]

    def strings(self) -> Iterator[bytes]:
        """All strings in order."""
        waiting = [self.root]
        while waiting:
            node = waiting.pop()
            if isinstance(node[1], dict):
                waiting += [node[1][b] for b in sorted(node[1], reverse=True)]
            else:
                yield node[1]


def passage_classes(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A number for the passage at each start, equal for equal passages and rising with them.

    Suffixes are first sorted by eight bytes. After that, only groups that are still tied and that the next
    eight bytes part are sorted again, down to the shallow depth; then blind tries order what still differs.
    """
    words = np.ndarray(len(data) + 1, "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=(1,))
    key = lambda at: words[at].byteswap()  # big-endian numbers rise with the bytes
    keys = key(starts)
    order = np.argsort(keys)
    keys = keys[order]
    new = np.r_[True, keys[1:] != keys[:-1]]
    deep = np.zeros(0, np.int64)
    for depth in (*range(8, LENGTH - 8, 8), LENGTH - 8):
        tied = np.flatnonzero(~(new & np.r_[new[1:], True]))
        if not len(tied):
            break
        edges = np.flatnonzero(new[tied])
        sizes = np.diff(np.r_[edges, len(tied)])
        keys = key(starts[order[tied]] + depth)
        same = np.r_[True, keys[1:] == keys[:-1]]
        same[edges] = True
        parted = ~np.logical_and.reduceat(same, edges)
        if depth >= SHALLOW:
            deep = np.union1d(deep, tied[edges[parted]])
            continue
        at = np.flatnonzero(np.repeat(parted, sizes))
        group, keys = np.repeat(np.arange(len(edges)), sizes)[at], keys[at]
        by = np.lexsort((keys, group))
        order[tied[at]] = order[tied[at[by]]]
        keys = keys[by]
        new[tied[at]] = np.r_[True, (keys[1:] != keys[:-1]) | (group[1:] != group[:-1])][: len(at)]
    # Room for as many passages as there are between a group and the next one.
    classes = np.flatnonzero(new)[np.cumsum(new) - 1]
    ends = np.r_[np.flatnonzero(new), len(order)]
    ends = ends[np.searchsorted(ends, deep, "right")]
    inside = np.repeat(deep - np.r_[0, np.cumsum(ends - deep)[:-1]], ends - deep) + np.arange((ends - deep).sum())
    tails = data[starts[order[inside]][:, None] + np.arange(SHALLOW, LENGTH)].view(f"V{LENGTH - SHALLOW}")[:, 0].tolist()
    ranks, done = [], 0
    for size in (ends - deep).tolist():
        strings = tails[done : done + size]
        done += size
        first, *others = dict.fromkeys(strings)
        trie = BlindTrie(first)
        for string in others:
            trie.add(string)
        rank = {string: k for k, string in enumerate(trie.strings())}
        ranks += [rank[string] for string in strings]
    classes[inside] += np.array(ranks, np.int64)
    out = np.empty(len(order), np.int64)
    out[order] = classes
    return out


def _part_bounds(docs: DataFrame, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """Anchors and documents that divide all stretches into ``parts`` of about equal size, from those of at most some
    ``SAMPLE`` documents. They only decide which task reads what."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, at = text_bytes(batch.column(1))
            for doc_id, s, e in zip(batch.column(0).to_pylist(), at[:-1].tolist(), at[1:].tolist(), strict=True):
                anchor = stretches(data[s:e])[0].view(np.int64)
                anchor = anchor[:: 1 + len(anchor) // 64]
                yield pa.RecordBatch.from_pydict({"anchor": anchor, "doc_id": pa.array([doc_id] * len(anchor), pa.int64())})

    chosen = docs.sample(min(1.0, SAMPLE / max(1, docs.count())), seed=1)
    found = chosen.mapInArrow(cut, "anchor bigint, doc_id bigint").toPandas()
    order = np.lexsort((found["doc_id"], found["anchor"]))
    at = order[len(order) * np.arange(1, parts) // parts] if len(order) else order
    return found["anchor"].to_numpy(np.int64)[at], found["doc_id"].to_numpy(np.int64)[at]


def parts_of(anchor: np.ndarray, doc_id: np.ndarray, anchors: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    """The part that each stretch belongs to: how many bounds come before it, by anchor and then document."""
    part = np.searchsorted(anchors, anchor)
    last = np.searchsorted(anchors, anchor, "right")
    for i in np.flatnonzero(part < last).tolist():  # an anchor so common that bounds lie within it
        part[i] += np.searchsorted(doc_ids[part[i] : last[i]], doc_id[i])
    return part.astype(np.int32)


def _shared_stretches(docs: DataFrame) -> DataFrame:
    """``anchor``, ``doc_id``, ``same`` (a hash of the bytes) and ``place`` (first passage and count)
    of the stretches whose anchor several documents have."""
    names = ["anchor", "doc_id", "same", "place"]
    docs = docs.where("doc_id IS NOT NULL")
    width = shuffle_width(docs)
    bounds = docs.sparkSession.sparkContext.broadcast(_part_bounds(docs, width))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, at = text_bytes(batch.column(1))
            ids = batch.column(0).to_numpy()
            rows = []
            for i, (s, e) in enumerate(zip(at[:-1].tolist(), at[1:].tolist(), strict=True)):
                anchor, first, count = stretches(data[s:e])
                same = stretch_hashes(data[s:e], first, count)
                anchor, doc_id = anchor.view(np.int64), np.full(len(anchor), ids[i])
                rows.append((anchor, doc_id, same, first << 8 | count, parts_of(anchor, doc_id, *bounds.value)))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*rows, strict=True)], names=[*names, "part"])

    def shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Rows come sorted by anchor and document. An anchor stays if its first and last document
        # differ; at a task's ends that can't be seen, so there it stays as well.
        held, edge = None, True
        for batch in batches:
            rows = np.stack([c.to_numpy() for c in batch.columns])
            rows = rows if held is None else np.concatenate([held, rows], axis=1)
            if not rows.shape[1]:
                continue
            new = np.flatnonzero(np.r_[True, rows[0, 1:] != rows[0, :-1]])
            sizes = np.diff(np.r_[new, rows.shape[1]])
            stays = rows[1, new] != rows[1, new + sizes - 1]
            stays[0] |= edge
            last = int(new[-1])
            if stays[-1]:  # nothing to wait for: the rest of this anchor stays too
                held, edge, last = None, True, rows.shape[1]
            else:
                held, edge = rows[:, last:], False
            out = rows[:, :last][:, np.repeat(stays, sizes)[:last]]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in out], names=names)
        if held is not None:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in held], names=names)

    kind = "anchor bigint, doc_id bigint, same bigint, place bigint"
    ordered = docs.mapInArrow(cut, kind + ", part int").repartitionById(width, "part").drop("part").sortWithinPartitions("anchor", "doc_id")
    return staged(ordered.mapInArrow(shared, kind), "shared-stretches")


def _cut_out(docs: DataFrame, different: DataFrame) -> DataFrame:
    """``different`` with the ``bytes`` of each stretch, taken from its first document."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, (doc_id, text) in enumerate(zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True)):
                data = np.frombuffer(text.encode(), np.uint8)
                place, *others = (c[i].values.to_numpy() for c in batch.columns[2:])
                first, count = place >> 8, place & 255
                # Of rows that share an id, some may not have the stretch.
                fits = np.flatnonzero(first + count + LENGTH - 1 <= len(data))
                fits = fits[stretch_hashes(data, first[fits], count[fits]) == others[1][fits]]
                found = [data[f : f + c + LENGTH - 1].tobytes() for f, c in zip(first[fits].tolist(), count[fits].tolist(), strict=True)]
                anchor, same, last_doc, members = (pa.array(c[fits]) for c in others)
                yield pa.RecordBatch.from_pydict(
                    {
                        "anchor": anchor,
                        "same": same,
                        "bytes": pa.array(found, pa.binary()),
                        "first_doc": pa.array([doc_id] * len(found), pa.int64()),
                        "last_doc": last_doc,
                        "members": members,
                    }
                )

    columns = ["place", "anchor", "same", "last_doc", "members"]
    lists = different.groupBy(F.col("first_doc").alias("doc_id")).agg(F.collect_list(F.struct(*columns)).alias("at"))
    chosen = docs.join(lists, "doc_id").select("doc_id", "text", *[f"at.{c}" for c in columns])
    kind = "anchor bigint, same bigint, bytes binary, first_doc bigint, last_doc bigint, members bigint"
    return staged(chosen.mapInArrow(cut, kind), "stretches")


def _runs(firsts: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """Passages next to each other that first occur in one document: from, to, document."""
    cuts = np.flatnonzero(np.r_[True, firsts[1:] != firsts[:-1], True]).tolist()
    for s, e in zip(cuts[:-1], cuts[1:], strict=True):
        yield s, e - 1, int(firsts[s])


RUNS = "anchor bigint, same bigint, from int, to int, first_doc bigint"


def _sorted_firsts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The first document of every passage, from stretches sorted by anchor."""

    def resolve(rows: list[tuple]) -> pa.RecordBatch:
        anchor, same, text, first_doc, last_doc = zip(*rows, strict=True)
        sizes = np.array([len(x) for x in text])
        counts = sizes - LENGTH + 1
        nth = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        starts = np.repeat(np.cumsum(sizes) - sizes, counts) + nth
        classes = passage_classes(np.frombuffer(b"".join(text), np.uint8), starts)
        docs = np.repeat(np.array(first_doc), counts)
        order = np.lexsort((docs, classes))
        new = np.r_[True, classes[order][1:] != classes[order][:-1]]
        firsts = np.empty_like(docs)
        firsts[order] = docs[order][np.flatnonzero(new)[np.cumsum(new) - 1]]
        out = []
        for a, h, last, own in zip(anchor, same, last_doc, np.split(firsts, np.cumsum(counts)[:-1]), strict=True):
            out += [(a, h, s, e, d) for s, e, d in _runs(own) if d < last]
        columns = zip(*out, strict=True) if out else [[]] * 5
        types = (pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int64())
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=["anchor", "same", "from", "to", "first_doc"])

    waiting: list[tuple] = []
    size = 0
    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if size > _SORTED_BYTES and row[0] != waiting[-1][0]:
                yield resolve(waiting)
                waiting, size = [], 0
            waiting.append(row)
            size += len(row[2])
    if waiting:
        yield resolve(waiting)


def _first_documents(docs: DataFrame, different: DataFrame) -> DataFrame:
    """``RUNS`` of passages that first occur in an earlier document than some document that has the
    stretch. ``different``: each stretch once, with its first and last document and its place in
    the first."""
    members = different.groupBy("anchor").agg(F.count("*").alias("members"))
    counted = staged(different.join(members, "anchor"), "counted-stretches")
    # Without another stretch at its anchor, all passages of a stretch first occur where it does.
    alone = counted.where("members = 1 AND first_doc < last_doc").select(
        "anchor", "same", F.lit(0).alias("from"), F.expr("cast((place & 255) - 1 AS int)").alias("to"), "first_doc"
    )
    several = _cut_out(docs, counted.where("members > 1"))
    usual = several.where(F.col("members") <= CROWDED).select("anchor", "same", "bytes", "first_doc", "last_doc")
    found = usual.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(_sorted_firsts, RUNS)
    # Too many stretches for one task, such as the edges of a very common passage: every passage is
    # a key of its own here.
    single = (
        several.where(F.col("members") > CROWDED)
        .withColumn("from", F.explode(F.sequence(F.lit(0), F.octet_length("bytes") - LENGTH)))
        .withColumn("passage", F.expr(f"substring(bytes, from + 1, {LENGTH})"))
    )
    firsts = single.groupBy("passage").agg(F.min("first_doc").alias("first"), F.max("last_doc").alias("last")).where("first < last")
    by_passage = single.select("anchor", "same", "from", "passage", "last_doc").join(firsts, "passage").where("first < last_doc")
    return alone.union(found).union(by_passage.select("anchor", "same", "from", F.col("from").alias("to"), "first"))


def without_repeats(docs: DataFrame) -> DataFrame:
    """For each document (``doc_id``, ``text``): ``kept``, the bytes that stay, ``n_bytes``,
    ``n_removed`` and ``n_spans``, the number of separate pieces removed."""
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    found = _shared_stretches(texts)
    different = (
        found.groupBy("anchor", "same")
        .agg(F.min(F.struct("doc_id", "place")).alias("first"), F.max("doc_id").alias("last_doc"))
        .select("anchor", "same", F.col("first.doc_id").alias("first_doc"), "last_doc", "first.place")
    )
    firsts = staged(_first_documents(texts, staged(different, "different-stretches")), "first-documents")
    first = F.shiftright("place", 8)
    spans = (
        found.join(firsts, ["anchor", "same"])
        .where("first_doc < doc_id")
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct((first + F.col("from")).alias("s"), (first + F.col("to") + LENGTH).alias("e"))).alias("spans"))
    )
    spans = staged(spans, "spans")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for doc_id, text, own in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                data, kept, at, removed, pieces = text.encode(), [], 0, 0, 0
                for s, e in sorted((x["s"], x["e"]) for x in own or ()):
                    e = min(e, len(data))
                    if e <= at and pieces:
                        continue
                    if s > at or not pieces:
                        kept.append(data[at:s])
                        pieces += 1
                        at = s
                    removed += e - at
                    at = e
                kept.append(data[at:])
                out.append((doc_id, b"".join(kept), len(data), removed, pieces))
            if out:
                types = (pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64())
                names = ["doc_id", "kept", "n_bytes", "n_removed", "n_spans"]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out, strict=True), types, strict=True)], names=names)

    return texts.join(spans, "doc_id", "left").select("doc_id", "text", "spans").mapInArrow(
        remove, "doc_id bigint, kept binary, n_bytes bigint, n_removed bigint, n_spans bigint"
    )


def document_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of every document repeats an earlier one, and a checksum of what stays."""
    return without_repeats(read_table(spark, base_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )
