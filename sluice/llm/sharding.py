"""Shards in the order of a Hilbert curve over several metadata columns.

Each column is cut into cells that hold about equally many rows, every row gets the place of its
cells on the curve, and rows sorted by that place are cut into runs. A run then spans a narrow range
of every column at once, so a filter on any of them skips most files by their minima and maxima.

Defined results:

* shards differ by one row at most (the law ``rows``), however rows cluster;
* nulls in a metadata column share its first cell; a column that is null throughout has one cell;
* rows on one place of the curve are ordered by a checksum of the text, then by ``doc_id``, so
  equal texts with equal metadata lie together;
* repeated rows are kept, each with a slot of its own; an empty table gives an empty result.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.llm.staging import with_positions
from sluice.sources.tables import read_table

DIMENSIONS = ("lang", "source", "n_chars", "doc_id")
SHARDS = 16
#: Each dimension has 2**BITS cells.
BITS = 6
#: Characters of a text column's smallest and largest value that are compared.
_COMPARED = 1024
_KEY_BYTES = 6


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """The place on the Hilbert curve of each row of ``cells`` (one column per dimension, values
    below ``2**bits``): neighbours on the curve differ by one step in one dimension."""
    axes = cells.astype(np.int64).T.copy()
    # From the coarsest bit to the finest, turn each half of the cube the way the curve enters it.
    for bit in range(bits - 1, 0, -1):
        low = (1 << bit) - 1
        for axis in axes:
            upper = (axis >> bit) & 1 == 1
            swapped = np.where(upper, 0, (axes[0] ^ axis) & low)
            axes[0] ^= np.where(upper, low, swapped)
            axis ^= swapped
    # The transposed bits are a Gray code of the place.
    place = np.zeros(axes.shape[1], np.int64)
    ones = np.zeros_like(place)
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            ones ^= (axis >> bit) & 1
            place = (place << 1) | ones
    return place


def _numeric_keys(df: DataFrame, columns: Sequence[str]) -> dict[str, F.Column]:
    """A number for each column that keeps its order. For text it is made of the first bytes after
    those that all values share."""
    text = [c for c in columns if isinstance(df.schema[c].dataType, T.StringType)]
    keys = {c: F.col(c).cast("double") for c in columns if c not in text}
    if text:
        ends = df.agg(*(f(F.substring(c, 1, _COMPARED)).alias(f"{f.__name__}_{c}") for c in text for f in (F.min, F.max))).first()
        for c in text:
            values = [(ends[f"{f}_{c}"] or "").encode() for f in ("min", "max")]
            shared = len(os.path.commonprefix(values))
            tail = F.hex(F.substring(F.col(c).cast("binary"), shared + 1, _KEY_BYTES))
            keys[c] = F.conv(F.rpad(tail, 2 * _KEY_BYTES, "0"), 16, 10).cast("double")
    return keys


def with_curve(df: DataFrame, dimensions: Sequence[str] = DIMENSIONS, bits: int = BITS) -> DataFrame:
    """Add ``curve``, each row's place on the Hilbert curve through the dimensions' cells."""
    keys = _numeric_keys(df, dimensions)
    shares = [k / (1 << bits) for k in range(1, 1 << bits)]
    found = df.agg(*(F.percentile_approx(keys[c], shares, 10_000).alias(f"cut_{i}") for i, c in enumerate(dimensions))).first()
    cuts = [np.unique(np.array(cut or [], float)) for cut in found]

    @F.pandas_udf("bigint")
    def place(*columns):
        import pandas as pd

        # A value equal to a cut lies above it; nulls lie below all.
        cells = [np.searchsorted(c, v.fillna(-np.inf), "right") for c, v in zip(cuts, columns, strict=True)]
        return pd.Series(hilbert_index(np.stack(cells, axis=1), bits))

    return df.withColumn("curve", place(*(keys[c] for c in dimensions)))


def shards(docs: DataFrame, count: int = SHARDS, dimensions: Sequence[str] = DIMENSIONS) -> DataFrame:
    """All rows with ``shard`` (0 to ``count - 1``), ``slot`` (the place in the shard, without
    gaps from 0), ``curve`` and ``text_crc32``."""
    own = [c for c in docs.columns if c not in ("curve", "text_crc32", "shard", "slot", "position", "total")]
    keyed = with_curve(docs.select(*own), dimensions).withColumn(
        "text_crc32", F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary"))
    )
    rows = with_positions(keyed, ["curve", "text_crc32", "doc_id"], "curve-order")
    first = F.expr(f"(shard * total + {count - 1}) div {count}")
    return (
        rows.withColumn("shard", F.expr(f"(position * {count}) div total"))
        .withColumn("slot", F.col("position") - first)
        .withColumn("shard", F.col("shard").cast("int"))
        .drop("position", "total")
    )


def write_shards(sharded: DataFrame, location: str) -> None:
    """Write a folder of Parquet files for each shard, rows in curve order; large shards become
    several files, each a run of the curve."""
    sharded.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(location)


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """The shard of every document, and its place there."""
    placed = shards(read_table(spark, base_dir, "documents"))
    return placed.select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "curve",
    )
