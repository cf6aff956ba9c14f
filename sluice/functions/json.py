"""JSON documents as Spark variants.

Documents are parsed once with ``try_parse_json`` (malformed or truncated text gives null) and
navigated with ``try_variant_get``; members of objects whose keys are not known in advance are
listed with the ``variant_explode`` table function.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


#: Stands after the document while it is parsed.
_END = '"end of the document"'


def parse(body: str | Column) -> Column:
    """The document, or null when the text is not exactly one JSON value.

    The parser alone would ignore whatever follows the first value, so the text is parsed as the
    first of two elements: with anything after the document there would be more, or none. The
    session decides on repeated member names (``allow_repeated_names``).
    """
    c = F.col(body) if isinstance(body, str) else body
    pair = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), c, F.lit(f"\n,{_END}]"))), "$", "array<variant>")
    whole = (F.size(pair) == 2) & (F.get(pair, F.lit(1)).cast("string") == _END.strip('"'))
    return F.when(whole, F.get(pair, F.lit(0)))


def allow_repeated_names(spark: SparkSession) -> None:
    """Let objects repeat a member name, the last one counting, instead of rejecting them."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def array_at(doc: Column, path: str) -> Column:
    """The array at ``path`` as ``array<variant>``; null when absent or not an array."""
    return F.try_variant_get(doc, path, "array<variant>")


def object_at(doc: Column, path: str) -> Column:
    """True when the value at ``path`` is a JSON object."""
    return F.schema_of_variant(F.try_variant_get(doc, path, "variant")).startswith("OBJECT")


def value_text(value: Column) -> Column:
    """A JSON value as text: strings unquoted, true/false, JSON null as SQL null, integers as
    decimal digits, other numbers as text reading back to the same double, objects and arrays
    as JSON text."""
    return value.cast("string")


def json_type(value: Column) -> Column:
    """JSON type name of a variant value: array, boolean, null, number, object or string."""
    t = F.schema_of_variant(value)
    return (
        F.when(t.startswith("OBJECT"), "object")
        .when(t.startswith("ARRAY"), "array")
        .when(t == "STRING", "string")
        .when(t == "BOOLEAN", "boolean")
        .when(t == "VOID", "null")
        .otherwise("number")
    )
