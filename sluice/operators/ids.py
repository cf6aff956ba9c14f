"""Dense row numbers at any scale.

``row_number()`` over an unpartitioned window runs in one task. Instead rows are
range-partitioned on the order, numbered inside each partition, and shifted by the row counts
of the partitions before them; those counts are one small row per partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sluice.session import ensure_checkpoint_dir


def dense_row_ids(
    df: DataFrame,
    order: list[str],
    id_col: str = "row_id",
    partitions: int | None = None,
    seed: int = 7,
) -> DataFrame:
    """Number rows 1..n by ``order`` without gaps; rows equal in ``order`` get consecutive
    numbers in some order. The numbering does not depend on how the input is partitioned.

    A seeded random tiebreak lets range partitioning split a run of equal keys, so a key held
    by a large share of the rows still spreads over many tasks. The numbered partitions are
    checkpointed to the shared checkpoint folder, so that the counts and the final numbers read
    the same partitions and a lost executor cannot renumber anything.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(c) for c in order] + [F.col("__tie")]
    ranged = (
        df.withColumn("__tie", F.rand(seed))
        .repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("__part", F.spark_partition_id())
        .withColumn("__local", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    offsets = (
        ranged.groupBy("__part")
        .agg(F.count(F.lit(1)).alias("__rows"), F.min("__local").alias("__first"))
        .withColumn(
            "__offset",
            F.coalesce(
                F.sum("__rows").over(
                    Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
                ),
                F.lit(0),
            ),
        )
        .select("__part", "__offset", "__first")
    )
    numbered = ranged.join(F.broadcast(offsets), "__part").withColumn(
        id_col, (F.col("__offset") + F.col("__local") - F.col("__first") + 1).cast("long")
    )
    return numbered.drop("__tie", "__part", "__local", "__offset", "__first")
