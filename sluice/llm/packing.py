"""Packing token sequences of fixed length with a grouping genetic algorithm on islands.

Documents become pieces of at most ``capacity`` tokens, and pieces are put together so that as
few sequences as possible are needed. Pieces are dealt into groups of bounded size. Each group is
solved by several islands, each with a population of its own: a child takes over whole well-filled
sequences of one parent, drops the sequences of the other that hold the same pieces, and places
what is left by best fit. Between epochs each island's best packing moves to the next island.

Defined results:

* a null text counts as empty: its only token is the end token;
* only documents longer than ``capacity`` are cut, and only their last piece may be shorter;
* repeated rows are packed as often as they come;
* an empty table gives an empty result; further columns pass through untouched.
"""

from __future__ import annotations

import os
import random
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.staging import with_positions
from sluice.sources.tables import read_table

CAPACITY = 4096
#: Pieces that are packed together. A group ends within about one sequence of the least possible.
GROUP_PIECES = 8192
ISLANDS = 3
EPOCHS = 2
GENERATIONS = 6
POPULATION = 4
#: Words whose token ids a worker remembers before it starts anew (about 150 MB).
_REMEMBERED = 1_000_000
_END_MARKS = ".,;:!?"
_LONGEST_REMEMBERED = 64


class WordEncoder:
    """Token ids of texts, as little-endian 32-bit numbers, one word at a time.

    For tokenizers that ignore case, drop white space, and keep letters and digits apart from
    marks: then a word's ids don't depend on the words around it, nor on its first letter's case,
    and the marks at its end have ids of their own. So each word is looked up once.
    """

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.known: dict[str, bytes] = {"": b""}

    def _new(self, word: str) -> bytes:
        """The ids of a word that is not known as it stands."""
        core = word.rstrip(_END_MARKS)
        # Lower-casing may end other letters in a mark of their own, which belongs with the next ones.
        if core != word and core and core[-1].isascii() and core[-1].isalnum():
            return self.word(core) + self.word(word[len(core) :])
        if "A" <= word[0] <= "Z":
            return self.word(word[0].lower() + word[1:])
        return np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()

    def word(self, word: str) -> bytes:
        ids = self.known.get(word)
        if ids is None:
            ids = self._new(word)
            if len(word) <= _LONGEST_REMEMBERED:
                self.known[word] = ids
        return ids

    def __call__(self, text: str) -> bytes:
        for white in "\t\n\v\f\r":
            text = text.replace(white, " ")
        words = text.split(" ")
        known = self.known
        try:
            return b"".join([known[w] for w in words])
        except KeyError:
            if len(known) > _REMEMBERED:
                self.known = {"": b""}
            return b"".join([self.word(w) for w in words])


_encoders: dict[str, WordEncoder] = {}


def word_encoder(tokenizer_json: str) -> WordEncoder:
    """The encoder that this worker process has for the tokenizer; tasks that it runs one after
    another share what it remembers."""
    if tokenizer_json not in _encoders:
        _encoders[tokenizer_json] = WordEncoder(tokenizer_json)
    return _encoders[tokenizer_json]


def token_pieces(
    docs: DataFrame, tokenizer: str, end_id: int, capacity: int = CAPACITY, text: str = "text"
) -> DataFrame:
    """Each document's pieces: ``piece`` (from 0), ``start`` (its document's tokens before it),
    ``length`` and ``ids`` (little-endian unsigned 32-bit numbers). ``tokenizer`` is the path of
    a tokenizer file; only the caller reads it."""
    with open(tokenizer, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    own = [f for f in docs.drop(text).schema if f.name not in ("piece", "start", "length", "ids")]
    end = end_id.to_bytes(4, "little")
    limit = 4 * capacity

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = word_encoder(definition.value)
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                part = batch.slice(first, 500)
                row, piece, ids = [], [], []
                for i, value in enumerate(part.column(len(own)).to_pylist()):
                    all_ids = encode(value or "") + end
                    for k, at in enumerate(range(0, len(all_ids), limit)):
                        row.append(i)
                        piece.append(k)
                        ids.append(all_ids[at : at + limit])
                rows = pa.array(row, pa.int32())
                columns = [part.column(i).take(rows) for i in range(len(own))]
                columns += [
                    pa.array(piece, pa.int32()),
                    pa.array([k * capacity for k in piece], pa.int64()),
                    pa.array([len(x) // 4 for x in ids], pa.int64()),
                    pa.array(ids, pa.binary()),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=[*(f.name for f in own), "piece", "start", "length", "ids"])

    types = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in own)
    return docs.select(*(f.name for f in own), text).mapInArrow(
        cut, f"{types}piece int, start bigint, length bigint, ids binary"
    )


class Packing:
    """Sequences of pieces, with the free room of each; found by room for best fit."""

    def __init__(self, lengths: list[int], capacity: int):
        self.lengths, self.capacity = lengths, capacity
        self.sequences: list[list[int]] = []
        self.free: list[int] = []

    def add(self, pieces: list[int]) -> None:
        self.sequences.append(pieces)
        self.free.append(self.capacity - sum(self.lengths[i] for i in pieces))

    def best_fit(self, pieces: list[int]) -> None:
        """Place each piece, in the order given, where it leaves the least room."""
        by_room: dict[int, list[int]] = {}
        rooms = 0  # bit r is set when some sequence has room r
        for k, r in enumerate(self.free):
            by_room.setdefault(r, []).append(k)
            rooms |= 1 << r
        for i in pieces:
            size = self.lengths[i]
            fitting = rooms >> size
            if fitting:
                room = size + (fitting & -fitting).bit_length() - 1
                k = by_room[room].pop()
                if not by_room[room]:
                    rooms ^= 1 << room
                self.sequences[k].append(i)
            else:
                k, room = len(self.sequences), self.capacity
                self.sequences.append([i])
                self.free.append(room)
            left = self.free[k] = room - size
            if not by_room.get(left):
                by_room[left] = []
                rooms |= 1 << left
            by_room[left].append(k)

    def fitness(self) -> tuple[int, int]:
        """Fewer sequences first; then rather full and empty ones than many half-full."""
        return len(self.sequences), -sum((self.capacity - r) ** 2 for r in self.free)


def crossover(one: Packing, other: Packing, rng: random.Random) -> Packing:
    """A child with well-filled sequences of ``other`` put whole into ``one``."""
    full = sorted(range(len(other.free)), key=other.free.__getitem__)
    full = full[: max(1, len(full) // 2)]
    taken = rng.sample(full, max(1, len(full) // 2))
    child = Packing(one.lengths, one.capacity)
    for k in taken:
        child.add(list(other.sequences[k]))
    inside = {i for k in taken for i in other.sequences[k]}
    displaced = []
    for pieces in one.sequences:
        if inside.isdisjoint(pieces):
            child.add(list(pieces))
        else:
            displaced += [i for i in pieces if i not in inside]
    child.best_fit(sorted(displaced, key=lambda i: -one.lengths[i]))
    return child


def evolve(lengths: list[int], capacity: int, seed: int, arrived: list[list[int]]) -> list[int]:
    """The sequence of each piece in the best packing found. ``arrived``: packings from earlier
    epochs, in the same form. Stops as soon as no packing can be better."""
    rng = random.Random(seed)
    least = -(-sum(lengths) // capacity)
    population: list[Packing] = []
    for packing in arrived:
        sequences: dict[int, list[int]] = {}
        for i, k in enumerate(packing):
            sequences.setdefault(k, []).append(i)
        population.append(Packing(lengths, capacity))
        for pieces in sequences.values():
            population[-1].add(pieces)
    while len(population) < POPULATION and least not in [len(p.sequences) for p in population]:
        # The first packing takes the longest pieces first; others shuffle that order a little.
        blur = 0 if not population else capacity // 16
        order = sorted(range(len(lengths)), key=lambda i: -lengths[i] + rng.uniform(0, blur))
        population.append(Packing(lengths, capacity))
        population[-1].best_fit(order)
    for _ in range(GENERATIONS):
        population.sort(key=Packing.fitness)
        if len(population[0].sequences) <= least:
            break
        one, other = rng.sample(population[: max(2, POPULATION - 1)], 2)
        population[-1] = crossover(one, other, rng)
    best = min(population, key=Packing.fitness)
    out = [0] * len(lengths)
    for k, pieces in enumerate(best.sequences):
        for i in pieces:
            out[i] = k
    return out


def _offsets(lengths: list[int], sequence: list[int]) -> list[int]:
    filled: dict[int, int] = {}
    out = []
    for size, k in zip(lengths, sequence, strict=True):
        out.append(filled.get(k, 0))
        filled[k] = out[-1] + size
    return out


def pack(pieces: DataFrame, capacity: int = CAPACITY, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Add ``sequence_id`` and ``offset``, each piece's place, to pieces with a ``length`` of 1 to
    ``capacity``."""
    # In one column, so that theirs may have any names.
    own = pieces.select(F.struct(*pieces.columns).alias("own"), F.xxhash64("doc_id", "piece").alias("mix"), "doc_id", "piece", "length")
    rows = with_positions(own, ["mix", "doc_id", "piece"], "pieces", even=True)
    groups = F.ceil(F.col("total") / group_pieces)
    rows = rows.select(
        "own",
        "length",
        (F.col("position") % groups).alias("__group"),
        F.floor(F.col("position") / groups).cast("int").alias("__at"),
    )
    state = (
        rows.groupBy("__group")
        .agg(F.sort_array(F.collect_list(F.struct("__at", F.col("length").cast("int").alias("n")))).alias("all"))
        .select("__group", F.col("all.n").alias("lengths"), F.lit(None).cast("array<array<int>>").alias("arrived"))
        .withColumn("island", F.explode(F.array([F.lit(i) for i in range(ISLANDS)])))
    )

    @F.udf("array<int>", useArrow=True)
    def epoch(lengths, seed, arrived):
        return evolve(list(map(int, lengths)), capacity, int(seed), [list(map(int, a)) for a in arrived or []])

    state = state.repartition("__group", "island")
    for k in range(EPOCHS):
        found = state.select("__group", "island", "lengths", epoch("lengths", F.lit(k * ISLANDS) + F.col("island"), "arrived").alias("best"))
        if k < EPOCHS - 1:
            # The best packing of an island stays, and a copy of it moves to the next one.
            state = (
                found.select("*", F.explode(F.array("island", (F.col("island") + 1) % ISLANDS)).alias("to"))
                .groupBy("__group", F.col("to").alias("island"))
                .agg(F.first("lengths").alias("lengths"), F.collect_list("best").alias("arrived"))
            )
    best = found.groupBy("__group").agg(F.min_by(F.struct("lengths", "best"), F.struct(F.array_max("best"), "island")).alias("b"))

    @F.udf("array<int>", useArrow=True)
    def offsets(lengths, sequence):
        return _offsets(list(map(int, lengths)), list(map(int, sequence)))

    places = best.select(
        "__group", F.posexplode(F.arrays_zip("b.best", offsets("b.lengths", "b.best").alias("offset"))).alias("__at", "place")
    )
    return rows.join(places, ["__group", "__at"]).select(
        "own.*",
        (F.col("__group") * (1 << 20) + F.col("place.best")).alias("sequence_id"),
        F.col("place.offset").cast("long").alias("offset"),
    )


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where every document's tokens lie in sequences of 4096, with a checksum of each piece."""
    documents = read_table(spark, base_dir, "documents").select("doc_id", "text")
    pieces = token_pieces(documents, default_tokenizer(), end_id=1)
    return pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))


def stage(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The documents' tokens packed into sequences."""
    return pack(token_pieces(docs.select("doc_id", "text"), default_tokenizer(), end_id=1))
