"""Text helpers: words, blank lines and lengths."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a maximal run of Unicode letters (general category L); every other character
# separates words.
WORD_REGEX = r"\p{L}+"
# A blank line holds only characters U+0000 to U+0020 (the set Java's String.trim strips).
BLANK_LINE_REGEX = r"^[\x00-\x20]*\z"


def words(line: str | Column, pattern: str = WORD_REGEX) -> Column:
    """Array of the words of a line, in order, case and Unicode kept."""
    c = F.col(line) if isinstance(line, str) else line
    return F.regexp_extract_all(c, F.lit(pattern), 0)


def split_words(line: str | Column, separator: str = r"[^\p{L}]+") -> Column:
    """Words by splitting on a separator pattern and dropping empty pieces."""
    c = F.col(line) if isinstance(line, str) else line
    return F.filter(F.split(c, separator, -1), lambda w: w != "")


def is_blank(line: str | Column) -> Column:
    c = F.col(line) if isinstance(line, str) else line
    return c.rlike(BLANK_LINE_REGEX)


def code_points(line: str | Column) -> Column:
    """Length in Unicode code points (Spark strings count characters, not UTF-16 units)."""
    c = F.col(line) if isinstance(line, str) else line
    return F.char_length(c)


def format_pair(key: Column, value: Column, separator: str = ", ") -> Column:
    """``key<sep>value`` with a missing side rendered as the text ``null``."""
    return F.concat(
        F.coalesce(key.cast("string"), F.lit("null")),
        F.lit(separator),
        F.coalesce(value.cast("string"), F.lit("null")),
    )
