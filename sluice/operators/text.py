"""Text statistics over lines: words, counts, blanks and lengths."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sluice.functions.text import code_points, is_blank, words


def word_occurrences(lines: DataFrame, line: str = "line", keep: list[str] | None = None) -> DataFrame:
    """One row per word occurrence with its 0-based ``position`` in the line."""
    return lines.select(*(keep or []), F.posexplode(words(line)).alias("position", "word")).select(
        *(keep or []), F.col("position").cast("int"), "word"
    )


def word_counts(lines: DataFrame, line: str = "line") -> DataFrame:
    """Case-sensitive occurrences per word; counted map-side first, so frequent words are
    combined before the shuffle."""
    return (
        lines.select(F.explode(words(line)).alias("word"))
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def formatted_counts(counts: DataFrame, sep: str = ": ") -> DataFrame:
    """Adds ``formatted = word: count``."""
    return counts.withColumn(
        "formatted", F.concat(F.col("word"), F.lit(sep), F.col("count").cast("string"))
    )


def top_words(counts: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most frequent words, ties by word in code point order, ranked from 1.

    A global sort with a limit is planned as a per-partition top-k followed by one merge;
    the ranking window then sees only ``k`` rows.
    """
    order = [F.col("count").desc(), F.col("word").asc()]
    top = counts.orderBy(*order).limit(k)
    rank = F.row_number().over(Window.orderBy(*order)).cast("int")
    return top.select(rank.alias("rank"), "word", "count")


def blank_line_count(lines: DataFrame, line: str = "line") -> DataFrame:
    return lines.agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(is_blank(line)).alias("blank_lines")
    )


def line_length_stats(lines: DataFrame, line: str = "line") -> DataFrame:
    n = code_points(line)
    return lines.agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(n).cast("long").alias("total_length"),
        F.min(n).cast("int").alias("min_length"),
        F.max(n).cast("int").alias("max_length"),
    ).withColumn("mean_length", F.try_divide(F.col("total_length"), F.col("lines")))


def approx_distinct_words(lines: DataFrame, line: str = "line") -> DataFrame:
    """Estimated number of distinct words (Theta sketch, see ``distinct_estimate``)."""
    from sluice.operators.messages import distinct_estimate

    return lines.select(F.explode(words(line)).alias("word")).agg(
        distinct_estimate("word").alias("distinct_words")
    )


def observe_line_metrics(lines: DataFrame, observation, line: str = "line") -> DataFrame:
    """Attach side metrics to a pass over lines: count, blank lines and the length
    distribution (sum, min, max), filled in by whichever action runs the plan, so a copy or a
    load reports them without a second scan. ``observation`` is a
    ``pyspark.sql.Observation``; read ``observation.get`` after the action."""
    n = code_points(line)
    return lines.observe(
        observation,
        F.count(F.lit(1)).alias("lines"),
        F.count_if(is_blank(line)).alias("blank_lines"),
        F.sum(n).alias("total_length"),
        F.min(n).alias("min_length"),
        F.max(n).alias("max_length"),
    )


def keywords(lines: DataFrame, count: int = 10, line: str = "line") -> DataFrame:
    """The words that best tell each file from the others: ``file_uri, rank, word, occurrences, files, score``.

    A word scores its occurrences in the file times the logarithm of how many times rarer than the files it is,
    rounded to nine digits; equal scores are ordered by word. Occurrences are counted before the shuffle, and the best
    of each file are picked before the ranking gathers them.
    """
    own = lines.select("file_uri", F.explode(words(line)).alias("word")).groupBy("file_uri", "word").agg(F.count(F.lit(1)).alias("occurrences"))
    spread = own.groupBy("word").agg(F.count(F.lit(1)).alias("files"))
    total = lines.agg(F.count_distinct("file_uri").alias("total"))
    score = F.round(F.col("occurrences") * F.ln(F.col("total") / F.col("files")), 9)
    ranking = Window.partitionBy("file_uri").orderBy(F.desc("score"), "word")
    return (
        own.join(spread, "word")
        .join(F.broadcast(total))
        .withColumn("score", score)
        .withColumn("rank", F.row_number().over(ranking))
        .where(F.col("rank") <= count)
        .select("file_uri", "rank", "word", "occurrences", "files", "score")
    )
