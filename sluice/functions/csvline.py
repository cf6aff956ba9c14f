"""Fields of one CSV line, for lines already split out of their files.

A line holds comma-separated fields; a field that starts with a double quote runs to the
matching closing quote, a doubled quote inside standing for one quote. A quote elsewhere is an
ordinary character. The expressions below recognise lines of exactly two fields, the shape of
the event table's CSV drops (``event_id,message``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One field: quoted, or unquoted (empty, or not starting with a quote; no commas). The
# quantifiers are possessive so that long fields match without deep backtracking.
_FIELD = r'("(?:[^"]++|"")*+"|[^",][^,]*+|)'
# A whole line of exactly two fields.
TWO_FIELD_LINE_REGEX = "^" + _FIELD + "," + _FIELD + r"\z"
# An event id: an optional minus sign and digits, nothing else.
EVENT_ID_REGEX = r"^-?[0-9]+\z"


def has_two_fields(line: Column) -> Column:
    return line.rlike(TWO_FIELD_LINE_REGEX)


def raw_field(line: Column, index: int) -> Column:
    """The text of field ``index`` (1 or 2) of a two-field line, quotes still on."""
    return F.regexp_extract(line, TWO_FIELD_LINE_REGEX, index)


def field_value(field: Column) -> Column:
    """Value of a field: a quoted field loses its quotes and undoubles inner quotes; an empty
    unquoted field is null; other text is kept as is, spaces included."""
    quoted = field.startswith('"')
    inner = F.regexp_replace(F.substring(field, F.lit(2), F.length(field) - 2), '""', '"')
    return F.when(quoted, inner).when(field == "", F.lit(None).cast("string")).otherwise(field)


def strict_long(text: Column) -> Column:
    """An optional '-' and digits within the 64-bit range as bigint, else null (no spaces,
    no '+', no fraction)."""
    return F.when(text.rlike(EVENT_ID_REGEX), text.try_cast("long"))
