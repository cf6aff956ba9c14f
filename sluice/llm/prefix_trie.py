"""The prefix trie of conversations, many of which continue the beginning of another one.

A conversation may be stored as a fork: the first turns of a base conversation, then its own turns. Its
texts are never put together. A turn's code is a number; a sequence of turns has a fingerprint, the
value of the polynomial of its codes at fixed points, and the fingerprint of two sequences in a row
follows from theirs and the length of the first. So all prefixes of a fork get their fingerprints from
those of the stored conversations. The same rule joins the parts of a conversation that several tasks
have read.

Prefixes with one fingerprint are one node. Each prefix refers to its last turn by the turn's code, and
two facts are checked in every run: that different turns have different codes, and that all members of
a node refer to the same turn. Taking that turn off their common fingerprint leaves that of the node
above, so equal nodes are equal turn by turn. If a check fails, everything is done again with other codes.

Defined results:

* turns are ordered by ``turn``, null first, then by role and text; null role or text counts as empty;
* rows without a ``conv_id`` take no part; repeated rows are turns of their own;
* a fork whose base is absent, or shorter than the part taken from it, has only what there is;
* a conversation without turns is a member of the root; an empty table gives an empty result; further
  columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.staging import shuffle_width, staged

#: Fingerprints are values at four points modulo this prime, about 124 bits.
PRIME = (1 << 31) - 1
POINTS = np.array([[1_103_515_245], [1_327_217_885], [1_812_433_253], [69_069_069]], np.int64)
_PRINT = [f"f{i}" for i in range(4)]
PRINT = ", ".join(f"{name} bigint" for name in _PRINT)


def powers(exponents: np.ndarray) -> np.ndarray:
    """The points to the given powers; a negative one gives the inverse."""
    base = np.repeat(POINTS % PRIME, len(exponents), axis=1)
    # Fermat: exponents count modulo the prime less one.
    left, out = exponents % (PRIME - 1), np.ones_like(base)
    while left.any():
        out = np.where(left & 1, out * base % PRIME, out)
        base, left = base * base % PRIME, left >> 1
    return out


def turn_values(codes: np.ndarray) -> np.ndarray:
    """A turn's coefficients, from the halves of its two codes."""
    codes = codes.view(np.uint64)
    halves = np.concatenate([codes >> np.uint64(32), codes & np.uint64(0xFFFFFFFF)])
    return (halves % np.uint64(PRIME)).astype(np.int64)


def _columns(batch: pa.RecordBatch, names: list[str]) -> np.ndarray:
    return np.stack([batch[name].to_numpy() for name in names])


def _with(batch: pa.RecordBatch, **columns: np.ndarray) -> pa.RecordBatch:
    data = dict(zip(batch.schema.names, batch.columns, strict=True)) | {k: pa.array(v) for k, v in columns.items()}
    return pa.RecordBatch.from_pydict(data)


def _number_turns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each turn's place from 1, and the fingerprint up to it, as far as this task has seen the conversation."""
    conv, placed, before = None, 0, np.zeros(4, np.int64)
    for batch in batches:
        if not batch.num_rows:
            continue
        ids = batch["conv_id"].to_numpy()
        new = np.r_[ids[0] != conv, ids[1:] != ids[:-1]]
        first = np.maximum.accumulate(np.where(new, np.arange(len(ids)), -1))
        place = np.arange(len(ids)) - first + 1
        place[first < 0] = placed + 1 + np.arange((first < 0).sum())
        terms = turn_values(_columns(batch, ["code", "more"])) * powers(place) % PRIME
        sums = np.cumsum(np.concatenate([np.zeros((4, 1), np.int64), terms], axis=1), axis=1)
        start = np.where(first < 0, before[:, None], -sums[:, np.maximum(first, 0)])
        prints = (start + sums[:, 1:]) % PRIME
        conv, placed, before = ids[-1], int(place[-1]), prints[:, -1]
        yield _with(batch, place=place, **dict(zip(_PRINT, prints, strict=True)))


def _stored_prefixes(turns: DataFrame, seed: int) -> DataFrame:
    """``conv_id``, ``place`` and fingerprint of every prefix of the stored conversations, with the code and
    number of words of its last turn. A very long conversation may lie in several tasks."""
    order = ["conv_id", "turn", "role", "text"]
    narrow = "conv_id bigint, code bigint, more bigint, words bigint"
    read = (
        turns.repartitionByRange(shuffle_width(turns), *order)
        .sortWithinPartitions(*order)
        .select(
            "conv_id",
            F.xxhash64(F.lit(seed), "role", "text").alias("code"),
            F.xxhash64("text", "role", F.lit(seed)).alias("more"),
            F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words"),
        )
        .mapInArrow(_number_turns, f"{narrow}, place bigint, {PRINT}")
        .withColumn("part", F.spark_partition_id())
    )
    read = staged(read, "prefixes")
    # What a task has of its last conversation goes on in the next one: one row for each task.
    last = F.max_by(F.struct("conv_id", "place", *_PRINT), F.struct("conv_id", "place")).alias("last")
    carried, conv, placed, before = {}, None, 0, np.zeros((4, 1), np.int64)
    for row in sorted(read.groupBy("part").agg(F.min("conv_id").alias("first"), last).collect(), key=lambda r: r["part"]):
        goes_on = row["first"] == conv
        if goes_on:
            carried[row["part"]] = (conv, placed, before)
        own = np.array([[row["last"][name]] for name in _PRINT])
        if goes_on and row["last"]["conv_id"] == conv:
            before = (before + own * powers(np.array([placed]))) % PRIME
            placed += row["last"]["place"]
        else:
            conv, placed, before = row["last"]["conv_id"], row["last"]["place"], own
    if not carried:
        return read.drop("part")

    def go_on(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place, prints = batch["place"].to_numpy().copy(), _columns(batch, _PRINT)
            for part in np.unique(batch["part"].to_numpy()).tolist():
                conv, placed, before = carried.get(part, (None, 0, None))
                here = np.flatnonzero((batch["part"].to_numpy() == part) & (batch["conv_id"].to_numpy() == conv)) if placed else []
                if len(here):
                    prints[:, here] = (before + prints[:, here] * powers(np.array([placed]))) % PRIME
                    place[here] += placed
            yield _with(batch, place=place, **dict(zip(_PRINT, prints, strict=True)))

    return staged(read.mapInArrow(go_on, read.schema).drop("part"), "prefixes")


def _forked_prefixes(stored: DataFrame, forks: DataFrame) -> DataFrame:
    """All prefixes of the conversations that ``forks`` describes: ``conv_id``, ``depth``, the fingerprint, that
    of the prefix above (``above``), the last turn's code and words, and whether it is the whole conversation."""
    lengths = stored.groupBy("conv_id").agg(F.max("place").alias("length"))
    prints = lambda prefix: F.struct(*[F.col(name) for name in _PRINT]).alias(prefix)
    at = lambda conv, place, prefix: stored.select(F.col("conv_id").alias(conv), F.col("place").alias(place), prints(prefix))
    plan = (
        forks.join(lengths, "conv_id", "left")
        .join(lengths.select(F.col("conv_id").alias("base_id"), F.col("length").alias("base_length")), "base_id", "left")
        .select(
            "conv_id",
            "base_id",
            "head",
            F.least("head", F.coalesce("base_length", F.lit(0))).cast("long").alias("taken"),
            F.greatest(F.coalesce("length", F.lit(0)) - F.col("head"), F.lit(0)).cast("long").alias("own"),
        )
        .join(at("base_id", "taken", "base"), ["base_id", "taken"], "left")
        .join(at("conv_id", "head", "skipped"), ["conv_id", "head"], "left")
    )
    plan = staged(plan, "forks")
    heads = stored.withColumnRenamed("conv_id", "base_id").join(
        plan.where("taken > 0").select("conv_id", "base_id", "taken", "own"), "base_id"
    ).where("place <= taken")
    heads = heads.select(
        "conv_id", F.col("place").alias("depth"), "code", "more", "words", (F.expr("own = 0 AND place = taken")).alias("whole"),
        *_PRINT, F.lit(0).cast("long").alias("shift"), *[F.lit(0).cast("long").alias(f"{side}{i}") for side in ("b", "s") for i in range(4)],
    )
    part = lambda side, name: [F.coalesce(F.col(f"{side}.{p}"), F.lit(0)).cast("long").alias(f"{name}{i}") for i, p in enumerate(_PRINT)]
    tails = stored.join(plan.where("own > 0"), "conv_id").where("place > head").select(
        "conv_id", (F.expr("place - head + taken")).alias("depth"), "code", "more", "words", F.expr("place = head + own").alias("whole"),
        *_PRINT, F.expr("taken - head").cast("long").alias("shift"), *part("base", "b"), *part("skipped", "s"),
    )

    def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            base, skipped = (_columns(batch, [f"{side}{i}" for i in range(4)]) for side in ("b", "s"))
            own = (_columns(batch, _PRINT) - skipped) % PRIME
            prints = (base + own * powers(batch["shift"].to_numpy())) % PRIME
            last = turn_values(_columns(batch, ["code", "more"])) * powers(batch["depth"].to_numpy()) % PRIME
            above = (prints - last) % PRIME
            packed = {f"{name}{i}": pa.array(f[2 * i] << 31 | f[2 * i + 1]) for name, f in (("node", prints), ("above", above)) for i in (0, 1)}
            kept = {name: batch[name] for name in ("conv_id", "depth", "code", "more", "words", "whole")}
            yield pa.RecordBatch.from_pydict(kept | packed)

    kind = "conv_id bigint, depth bigint, code bigint, more bigint, words bigint, whole boolean, node0 bigint, node1 bigint, above0 bigint, above1 bigint"
    return staged(heads.union(tails).mapInArrow(combine, kind), "forked-prefixes")


def _joined_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the comma-joined ids of each node. Rows come sorted; however many ids a node has, only the
    state of the hash is kept."""
    node, state = None, None
    done = lambda: pa.RecordBatch.from_pylist([dict(zip(("depth", "node0", "node1", "ends_sha256"), (*node, state.hexdigest()), strict=True))], ENDS)
    for batch in batches:
        for *at, conv in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if at != node:
                if node:
                    yield done()
                node, state = at, hashlib.sha256(str(conv).encode())
            else:
                state.update(f",{conv}".encode())
    if node:
        yield done()


ENDS = pa.schema([("depth", pa.int64()), ("node0", pa.int64()), ("node1", pa.int64()), ("ends_sha256", pa.string())])


def _subtree_sums(nodes: DataFrame, deepest: int) -> DataFrame:
    """``leaves`` and ``saved`` of each node (``conv_id``, ``depth``) summed over its subtree. ``up``: the conversation
    that names the node above.

    Each round doubles the height that sums have come from and the distance that nodes look up, so a trie of
    a thousand levels takes ten.
    """
    step = 1
    while step <= deepest:
        sums = nodes.where("up IS NOT NULL").groupBy(F.col("up").alias("conv_id"), (F.col("depth") - step).alias("depth")).agg(
            F.sum("leaves").alias("more_leaves"), F.sum("saved").alias("more_saved")
        )
        higher = nodes.where("up IS NOT NULL").select(F.col("conv_id").alias("up"), (F.col("depth") + step).alias("depth"), F.col("up").alias("next"))
        nodes = nodes.join(sums, ["conv_id", "depth"], "left").join(higher, ["up", "depth"], "left").select(
            "conv_id",
            "depth",
            (F.col("leaves") + F.coalesce("more_leaves", F.lit(0))).alias("leaves"),
            (F.col("saved") + F.coalesce("more_saved", F.lit(0))).alias("saved"),
            F.col("next").alias("up"),
        )
        nodes = staged(nodes, "subtrees")
        step *= 2
    return nodes


def prefix_nodes(conversations: DataFrame, forks: DataFrame) -> DataFrame:
    """The nodes of the trie of all conversations in ``forks`` (``conv_id``, ``base_id``, ``head``): each is the first
    ``head`` turns of ``base_id``, then its own turns after as many.

    Per node: ``conv_id``, the smallest member; ``depth``; ``parent_conv_id``; ``n_convs``, ``n_children`` and ``n_leaves``;
    ``saved_tokens``, the words that need not be stored again below it; ``ends_sha256`` of the members that end there.
    """
    empty = lambda name: F.coalesce(F.col(name), F.lit("")).alias(name)
    turns = conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long"), "turn", empty("role"), empty("text"))
    forks = forks.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long"), F.col("base_id").cast("long"), F.col("head").cast("long")).distinct()
    for seed in count():
        stored = _stored_prefixes(turns, seed)
        prefixes = _forked_prefixes(stored, forks)
        at = ["depth", "node0", "node1"]
        nodes = prefixes.groupBy(*at).agg(
            F.min("conv_id").alias("conv_id"),
            F.count("*").alias("n_convs"),
            F.max("words").alias("words"),
            F.max("above0").alias("above0"),
            F.max("above1").alias("above1"),
            (F.min("code").eqNullSafe(F.max("code")) & F.min("more").eqNullSafe(F.max("more"))).alias("equal"),
        )
        root = forks.agg(
            F.lit(0).cast("long").alias("depth"), F.lit(0).cast("long").alias("node0"), F.lit(0).cast("long").alias("node1"),
            F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.lit(0).cast("long").alias("words"),
            F.lit(None).cast("long").alias("above0"), F.lit(None).cast("long").alias("above1"), F.lit(True).alias("equal"),
        ).where("n_convs > 0")
        nodes = staged(nodes.union(root), "nodes")
        codes = turns.select(F.xxhash64(F.lit(seed), "role", "text").alias("code"), F.xxhash64("text", "role", F.lit(seed)).alias("more"), "role", "text").distinct()
        shared = codes.groupBy("code", "more").count().where("count > 1")
        if nodes.where("NOT equal").isEmpty() and shared.isEmpty():
            break

    above = nodes.select((F.col("depth") + 1).alias("depth"), F.col("node0").alias("above0"), F.col("node1").alias("above1"), F.col("conv_id").alias("parent_conv_id"))
    placed = nodes.join(above, ["depth", "above0", "above1"], "left")
    children = placed.where("depth > 0").groupBy(F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth")).agg(F.count("*").alias("n_children"))
    placed = placed.join(children, ["conv_id", "depth"], "left").fillna(0, "n_children")
    turnless = forks.join(prefixes.where("whole").select("conv_id"), "conv_id", "left_anti")
    zero = F.lit(0).cast("long")
    ends = prefixes.where("whole").select(*at, "conv_id").union(turnless.select(zero, zero, zero, "conv_id"))
    ends = ends.repartition(*at).sortWithinPartitions(*at, "conv_id").mapInArrow(_joined_ids, "depth bigint, node0 bigint, node1 bigint, ends_sha256 string")
    placed = staged(placed.join(ends, at, "left"), "nodes")
    deepest = placed.agg(F.max("depth")).first()[0] or 0
    sums = _subtree_sums(
        placed.select(
            "conv_id", "depth", F.expr("cast(n_children = 0 AS bigint)").alias("leaves"), ((F.col("n_convs") - 1) * F.col("words")).alias("saved"),
            F.col("parent_conv_id").alias("up"),
        ),
        deepest,
    )
    return placed.join(sums, ["conv_id", "depth"]).select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", F.col("leaves").alias("n_leaves"), F.col("saved").alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
