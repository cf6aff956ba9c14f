"""Intermediate results as Parquet under the shared folder, and row positions in a global order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.session import fresh_location


#: Bytes of a batch that a Python worker gets at once. Texts are long, and a batch counted in rows
#: alone would take several times the memory.
BATCH_BYTES = 4 << 20
#: Rows that are read from Parquet at once. By default they are 4096, and all their texts are in memory together.
READ_ROWS = 512


def bound_batches(spark: SparkSession) -> None:
    """Bound the batches of rows sent to Python workers by their size, and those read from Parquet by fewer rows."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    spark.conf.set("spark.sql.parquet.columnarReaderBatchSize", str(READ_ROWS))


def no_rows(spark: SparkSession, *columns: str) -> DataFrame:
    """An empty table of long integers. Unlike one made from an empty list, it starts no Python workers, which
    would stay in every executor's memory beside those that the work needs."""
    return spark.range(0).select(*[F.col("id").alias(c) for c in columns])


#: Makes Spark delete a query's shuffle files when the query ends.
_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared folder and read it back.

    This cuts the lineage at a copy that every executor can read: what follows may use the
    rows several times, and a lost executor neither recomputes nor changes them. The shuffle files
    behind the copy are of no more use and go at once.
    """
    spark = df.sparkSession
    bound_batches(spark)
    location = fresh_location(spark, name)
    before = spark.conf.get(_CLEANUP)
    spark.conf.set(_CLEANUP, "true")
    try:
        df.write.parquet(location)
    finally:
        spark.conf.set(_CLEANUP, before)
    _made.add(location.rsplit("/", 1)[-1])
    return spark.read.schema(df.schema).parquet(location)


#: The folders that ``staged`` has written in this run.
_made: set[str] = set()


def discard(rows: DataFrame) -> None:
    """Delete the folder of a staged result that nothing will read any more."""
    spark = rows.sparkSession
    for folder in {file.rsplit("/", 1)[0] for file in rows.inputFiles()}:
        if folder.rsplit("/", 1)[-1] in _made:
            path = spark._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def shuffle_width(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def with_positions(df: DataFrame, order: list[str], name: str, even: bool = False) -> DataFrame:
    """Sort all rows by ``order`` and add ``position`` (0, 1, 2, ... without gaps) and ``total``,
    the number of rows.

    Rows are range-partitioned, sorted in their partitions and staged; only one row per
    partition, its row count, is gathered to shift the partitions' own numbers. ``even``: the first column of
    ``order`` is a 64-bit hash. Its ranges are known, so the rows needn't be computed twice to find them.
    """
    width = shuffle_width(df)
    if even:
        share = F.col(order[0]).cast("double") / F.lit(2.0**64) + F.lit(0.5)
        ranged = df.repartitionById(width, F.least(F.floor(share * width), F.lit(width - 1)).cast("int"))
    else:
        ranged = df.repartitionByRange(width, *order)
    rows = staged(
        ranged
        .sortWithinPartitions(*order)
        .withColumn("__part", F.spark_partition_id())
        .withColumn("__row", F.monotonically_increasing_id()),
        name,
    )
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy("__part").agg(F.count("*").alias("__n"), F.min("__row").alias("__first"))
    shifts = parts.select(
        "__part",
        (F.coalesce(F.sum("__n").over(before), F.lit(0)) - F.col("__first")).alias("__shift"),
        F.sum("__n").over(Window.partitionBy()).alias("total"),
    )
    return (
        rows.join(F.broadcast(shifts), "__part")
        .withColumn("position", F.col("__row") + F.col("__shift"))
        .drop("__part", "__row", "__shift")
    )


def row_key(text: str | Column = "text") -> Column:
    """A number for a document, from its ``doc_id`` and text: it is never null, and different texts
    that share an id have different ones."""
    return F.xxhash64("doc_id", text)


#: Most rows that ``without`` sends to every executor; their keys are a few long integers.
SENT_ROWS = 1_000_000


def without(df: DataFrame, gone: DataFrame, keys: list[str]) -> DataFrame:
    """The rows of ``df`` whose ``keys`` are not in ``gone``, a staged table of few columns.

    Up to ``SENT_ROWS`` keys go to the rows, so that wide rows needn't be shuffled; beyond that
    both sides are joined by shuffle.
    """
    few = gone.count() <= SENT_ROWS
    return df.join(F.broadcast(gone) if few else gone.hint("merge"), keys, "left_anti")
