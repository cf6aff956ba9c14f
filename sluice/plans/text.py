"""Jobs over lines of text files (``text_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.functions.hashing import hashed_id
from sluice.functions.text import code_points
from sluice.functions.time import iso_instant_text
from sluice.operators import messages, text
from sluice.session import fresh_location
from sluice.sinks import tables
from sluice.sources.files import read_text_lines
from sluice.sources.tables import read_table

# Words in DuckDB SQL: maximal runs of letters.
_WORDS_SQL = "unnest(regexp_extract_all(line, '\\p{L}+')) AS word"


def _lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "text_lines")


def word_count_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Case-sensitive word counts, also written as ``word: count`` text files."""
    counts = text.formatted_counts(text.word_counts(_lines(spark, base_dir)))
    out = fresh_location(spark, "word_counts")
    tables.write_text(counts, out, "formatted")
    return counts


WORD_COUNT_TEXT_SQL = f"""
SELECT word, count(*) AS count, word || ': ' || count(*) AS formatted
FROM (SELECT {_WORDS_SQL} FROM text_lines) GROUP BY word
"""


def tokenize_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per word occurrence with its position in the line."""
    return text.word_occurrences(_lines(spark, base_dir), keep=["file_uri", "line_no"])


TOKENIZE_WORDS_SQL = """
SELECT file_uri, line_no, (i - 1)::INTEGER AS position, w[i] AS word FROM (
  SELECT file_uri, line_no, w, unnest(range(1, len(w) + 1)) AS i
  FROM (SELECT file_uri, line_no, regexp_extract_all(line, '\\p{L}+') AS w FROM text_lines))
"""


def blank_line_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines, and lines that are blank once trimmed."""
    return text.blank_line_count(_lines(spark, base_dir))


BLANK_LINE_COUNT_SQL = """
SELECT count(*) AS lines,
       count(*) FILTER (WHERE regexp_full_match(line, '[\\x00-\\x20]*')) AS blank_lines
FROM text_lines
"""


def line_length_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count, sum, minimum, maximum and mean of line lengths in code points."""
    return text.line_length_stats(_lines(spark, base_dir))


LINE_LENGTH_STATS_SQL = """
SELECT count(*) AS lines, sum(length(line))::BIGINT AS total_length,
       min(length(line))::INTEGER AS min_length, max(length(line))::INTEGER AS max_length,
       sum(length(line)) / count(*) AS mean_length
FROM text_lines
"""


def top_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 100 most frequent words."""
    return text.top_words(text.word_counts(_lines(spark, base_dir)), 100)


TOP_WORDS_SQL = f"""
SELECT row_number() OVER (ORDER BY count DESC, word)::INTEGER AS rank, word, count FROM (
  SELECT word, count(*) AS count FROM (SELECT {_WORDS_SQL} FROM text_lines) GROUP BY word
  ORDER BY count DESC, word LIMIT 100)
"""


def approx_distinct_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated number of distinct words."""
    return text.approx_distinct_words(_lines(spark, base_dir))


def approx_line_length_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of line length."""
    q = messages.approx_quantiles(
        _lines(spark, base_dir), code_points("line"), [0.5, 0.9, 0.99], "length"
    )
    return q.select("q", F.col("length").cast("int"))


def copy_text_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines copied to a folder of text shards, read back. Lines are ended and split by
    ``\n`` only, so a carriage return inside a line survives the copy."""
    out = fresh_location(spark, "text_copy")
    tables.write_text(_lines(spark, base_dir), out, "line")
    return read_text_lines(spark, out, line_sep="\n").select(F.col("value").alias("line"))


COPY_TEXT_LINES_SQL = "SELECT line FROM text_lines"

# The event table's fixed schema; loads keep the line's file and number as well.
EVENT_TABLE_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("message", T.StringType()),
        T.StructField("event_ts", T.StringType()),
        T.StructField("file_uri", T.StringType()),
        T.StructField("line_no", T.LongType()),
    ]
)


def file_keywords(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten words that best tell each text file from the others."""
    return text.keywords(_lines(spark, base_dir))


FILE_KEYWORDS_SQL = (
    "WITH own AS (SELECT file_uri, word, count(*) AS occurrences FROM (SELECT file_uri, "
    + _WORDS_SQL
    + """ FROM text_lines) GROUP BY ALL),
scored AS (SELECT *, round(occurrences * ln((SELECT count(DISTINCT file_uri) FROM text_lines) / files), 9) AS score
           FROM own JOIN (SELECT word, count(*) AS files FROM own GROUP BY word) USING (word))
SELECT file_uri, (row_number() OVER (PARTITION BY file_uri ORDER BY score DESC, word))::INTEGER AS rank, word, occurrences, files, score
FROM scored QUALIFY rank <= 10
"""
)


def stamp_lines(
    lines: DataFrame, run_ts: str, seed: int = 42, message: str = "test"
) -> DataFrame:
    """One event row per line, whatever its content: an id hashed from the seed and the
    line's ``file_uri:line_no``, a fixed message and the run's clock as ISO text."""
    key = F.concat(F.col("file_uri"), F.lit(":"), F.col("line_no").cast("string"))
    return lines.select(
        "file_uri",
        "line_no",
        hashed_id(seed, key).alias("event_id"),
        F.lit(message).alias("message"),
        iso_instant_text(F.lit(run_ts).cast("timestamp")).alias("event_ts"),
    )


def text_lines_to_event_table(
    spark: SparkSession, base_dir: str, run_ts: str = "2026-03-30T00:00:00Z"
) -> DataFrame:
    """Text lines loaded as stamped event rows into a table created when missing."""
    rows = stamp_lines(_lines(spark, base_dir), run_ts)
    table = tables.new_table(spark, "event_table")
    tables.append(rows, table, create_schema=EVENT_TABLE_SCHEMA)
    return tables.read(spark, table).select("file_uri", "line_no", "event_id", "message", "event_ts")


TEXT_LINES_TO_EVENT_TABLE_SQL = """
SELECT file_uri, line_no,
       ('0x' || substr(md5('42:' || file_uri || ':' || line_no::VARCHAR), 1, 8))::BIGINT % 1000 AS event_id,
       'test' AS message, '2026-03-30T00:00:00.000000Z' AS event_ts
FROM text_lines
"""
