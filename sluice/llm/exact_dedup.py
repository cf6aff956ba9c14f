"""Exact deduplication by deterministic naming of text blocks.

Every text is cut into blocks of fixed size. All blocks are sorted, and each distinct block gets
an integer name. Then pairs of adjacent names are named in the same way, again and again, until
each text has a single name. Names are given by comparing contents, never by hashes alone, so two
texts have the same name exactly when they are equal.

Defined results:

* a null text counts as empty, and all empty texts are equal;
* texts are equal after every run of white space is replaced by one space;
* of equal texts, the row with the smallest ``doc_id`` stays; a null ``doc_id`` comes last;
* rows that have both ``doc_id`` and text in common are one document, listed once;
* an empty table gives an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.staging import row_key, shuffle_width, staged, without
from sluice.sources.tables import read_table

BLOCK_BYTES = 4096
#: A name is the number of the task that gave it, shifted so far, plus a number in that task.
_TASK_SHIFT = 38


def normalised(text: str = "text") -> F.Column:
    return F.regexp_replace(F.coalesce(F.col(text), F.lit("")), "[\\x20\\x09-\\x0D]+", " ")


def name_values(rows: DataFrame, value: str = "value") -> DataFrame:
    """Replace the binary column ``value`` by ``name``: equal values get equal names, different
    values different ones.

    Rows are range-partitioned by a hash of the value and then by their other columns, so that
    copies of one value, however many, spread over tasks. A run of equal values is named where it
    begins. Only the first and last hash of a task can go on in another task; the values under
    those are kept beside the names, a few per task, and their names are made one.
    """
    keys = [c for c in rows.columns if c != value]
    sorted_rows = (
        rows.select(*keys, value, F.xxhash64(value).alias("__hash"))
        .repartitionByRange(shuffle_width(rows), "__hash", *keys)
        .sortWithinPartitions("__hash", value)
    )

    def name_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name = (TaskContext.get().partitionId() << _TASK_SHIFT) - 1
        value_before = first_hash = last_hash = None
        first: dict[bytes, int] = {}
        last: dict[bytes, int] = {}
        schema = None
        for batch in batches:
            if not batch.num_rows:
                continue
            values, hashes = batch.column(len(keys)), batch.column(len(keys) + 1).to_numpy()
            new = np.ones(len(values), bool)
            new[0] = values[0].as_py() != value_before
            new[1:] = pc.not_equal(values[1:], values[:-1]).to_numpy(zero_copy_only=False)
            names = name + np.cumsum(new)
            if first_hash is None:
                first_hash = hashes[0]
            if hashes[-1] != last_hash:
                last_hash, last = hashes[-1], {}
            for edge, at in ((first, first_hash), (last, last_hash)):
                for i in np.flatnonzero(new & (hashes == at)).tolist():
                    edge[values[i].as_py()] = int(names[i])
            name, value_before = int(names[-1]), values[-1].as_py()
            out = [*batch.columns[: len(keys)], pa.array(names, pa.int64()), pa.nulls(len(values), pa.binary())]
            schema = pa.schema([*list(batch.schema)[: len(keys)], ("name", pa.int64()), ("__edge", pa.binary())])
            yield pa.RecordBatch.from_arrays(out, schema=schema)
        if schema is not None:
            edges = {n: v for edge in (first, last) for v, n in edge.items()}
            nulls = [pa.nulls(len(edges), f.type) for f in list(schema)[: len(keys)]]
            columns = [*nulls, pa.array(edges, pa.int64()), pa.array(edges.values(), pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, schema=schema)

    key_types = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.select(*keys).schema)
    named = staged(sorted_rows.mapInArrow(name_runs, f"{key_types}, name bigint, __edge binary"), "names")
    edges = named.where(F.col("__edge").isNotNull())
    one = edges.groupBy("__edge").agg(F.min("name").alias("__one"), F.collect_set("name").alias("name"))
    moved = one.select("__one", F.explode("name").alias("name")).where("name <> __one")
    # At most a few rows for each task.
    return (
        named.where(F.col("__edge").isNull())
        .join(F.broadcast(moved), "name", "left")
        .select(*keys, F.coalesce("__one", "name").alias("name"))
    )


def _long_bytes(column: str) -> F.Column:
    return F.unhex(F.lpad(F.hex(F.coalesce(F.col(column), F.lit(-1))), 16, "0"))


def text_names(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``text_sha256`` and ``text_hash`` of the normalised text,
    the text's identity, ``level`` and ``name``, and ``copies``, how often the row comes."""
    body = docs.select(F.col(doc_id).alias("doc_id"), normalised(text).alias("t")).select(
        "doc_id", F.sha2("t", 256).alias("text_sha256"), F.xxhash64("t").alias("text_hash"), F.col("t").cast("binary").alias("t")
    )
    count = F.greatest(F.lit(1), F.ceil(F.octet_length("t") / BLOCK_BYTES)).cast("int")
    # Bytes, not characters, are cut: the place of a byte needs no walk through the text.
    blocks = body.select(
        "doc_id", "text_sha256", "text_hash", "t", count.alias("blocks"), F.explode(F.sequence(F.lit(0), count - 1)).alias("k")
    ).select(
        "doc_id", "text_sha256", "text_hash", "blocks", "k",
        F.expr(f"substring(t, k * {BLOCK_BYTES} + 1, {BLOCK_BYTES})").alias("value"),
    )
    named = name_values(blocks)
    levels = math.ceil(math.log2(named.agg(F.max("blocks")).first()[0] or 1))
    key = ["doc_id", "text_sha256", "text_hash"]
    copies = named.where("k = 0").groupBy(*key).agg(F.count("*").alias("copies"))
    done = named.where("blocks = 1").select(*key, F.lit(0).alias("level"), "name")
    for level in range(1, levels + 1):
        pairs = (
            named.where("blocks > 1")
            .groupBy(*key, F.ceil(F.col("blocks") / 2).cast("int").alias("blocks"), F.floor(F.col("k") / 2).cast("int").alias("k"))
            .agg(F.max(F.when(F.col("k") % 2 == 0, F.col("name"))).alias("a"), F.max(F.when(F.col("k") % 2 == 1, F.col("name"))).alias("b"))
        )
        named = name_values(pairs.select(*key, "blocks", "k", F.concat(_long_bytes("a"), _long_bytes("b")).alias("value")))
        done = done.union(named.where("blocks = 1").select(*key, F.lit(level).alias("level"), "name"))
    same = [F.col(f"d.{c}").eqNullSafe(F.col(f"c.{c}")) for c in key]
    return done.distinct().alias("d").join(copies.alias("c"), same).select("d.*", "copies")


def duplicate_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """For every document, dropped ones too, the one of its group that stays."""
    named = staged(text_names(docs, doc_id, text), "text-names")
    # Each group is first reduced within tasks; a group's own row then meets all of its rows in a
    # join that Spark can split.
    groups = named.groupBy("level", "name").agg(
        F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size")
    )
    return named.join(groups, ["level", "name"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256", "text_hash", "copies"
    )


def document_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """The group of equal texts of every document."""
    return duplicate_groups(read_table(spark, base_dir, "documents")).drop("text_hash")


def stage(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The first document of each group of equal texts, without repeats of its row."""
    found = staged(duplicate_groups(docs), "duplicates")
    gone = staged(found.where("NOT kept").select(row_key("text_hash").alias("__row")), "gone")
    kept = without(docs.withColumn("__row", row_key(F.xxhash64(normalised()))), gone, ["__row"])
    repeated = staged(found.where("kept AND copies > 1").select(row_key("text_hash").alias("__row")), "repeated")
    if not repeated.isEmpty():
        again = kept.join(repeated, ["__row"], "left_semi").dropDuplicates(["__row"])
        kept = without(kept, repeated, ["__row"]).unionByName(again)
    return kept.select(*docs.columns)
