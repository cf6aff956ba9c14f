"""Connected components of a graph given by its links, in a few rounds of joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.staging import discard, staged


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``component``, the smallest id reachable from it, for every id in ``links``
    (columns ``a`` and ``b``; direction, order and repetition don't matter).

    Each round hangs every id's larger neighbours, then its smaller ones, onto the smallest that it
    knows, until nothing moves: then each id hangs on its component's smallest. A round needs joins
    and minima only, which spread an id with very many links over tasks.
    """
    tree = staged(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links"
    )
    state = None
    while True:
        after = tree.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if after == state:
            return tree.select(F.col("a").alias("id"), F.col("b").alias("component")).union(tree.select("b", "b")).distinct()
        state = after
        both = tree.union(tree.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        up = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = up.groupBy("a").agg(F.min("b").alias("m"))
        down = up.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        before, tree = tree, staged(down.union(least).distinct(), "links")
        discard(before)
