"""Strict conversion of CSV fields and JSON values to the types that a schema file names.

A value either fits its type or is reported; nothing is rounded, trimmed or guessed. Both kinds of
input give the same values: text follows ``from_text``, and JSON values that are strings do too.

| type | text that fits |
|---|---|
| bigint | an optional '-' and digits, within 64 bits |
| decimal | an optional '-', digits and a fraction, within its precision and scale |
| double | a decimal number, with or without an exponent |
| boolean | true or false, in any case |
| date | yyyy-MM-dd |
| timestamp, timestamp_ntz | date and time, up to six digits of a second; a zone only for timestamp, which is UTC without one |
| binary | base64 |
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.functions import json as J
from sluice.functions.csvline import strict_long

_DATE = r"\d{4}-\d{2}-\d{2}"
_TIME = _DATE + r"[T ]\d{2}:\d{2}:\d{2}(?:\.\d{1,6})?"
_NUMBER = r"-?\d+(?:\.\d+)?"


def from_text(text: Column, kind: T.DataType) -> Column:
    """``text`` as ``kind``; null where it doesn't fit."""
    if isinstance(kind, T.StringType):
        return text
    if isinstance(kind, T.LongType):
        return strict_long(text)
    if isinstance(kind, T.BinaryType):
        return F.try_to_binary(text, F.lit("base64"))
    if isinstance(kind, T.DecimalType):
        # A cast would round what has more digits than the scale.
        pattern = rf"^-?\d+(?:\.\d{{1,{kind.scale}}}0*)?\z" if kind.scale else r"^-?\d+\z"
    elif isinstance(kind, T.DoubleType):
        pattern = rf"^{_NUMBER}(?:[eE][+-]?\d+)?\z"
    elif isinstance(kind, T.BooleanType):
        pattern = r"^(?i:true|false)\z"
    elif isinstance(kind, T.DateType):
        pattern = rf"^{_DATE}\z"
    elif isinstance(kind, T.TimestampNTZType):
        pattern = rf"^{_TIME}\z"
    elif isinstance(kind, T.TimestampType):
        pattern = rf"^{_TIME}(?:Z|[+-]\d{{2}}:\d{{2}})?\z"
    else:
        raise ValueError(f"text can't hold a value of type {kind.simpleString()}")
    return F.when(text.rlike(pattern), text.try_cast(kind))


def _member(value: Column, name: str) -> Column:
    if "'" in name:
        raise ValueError(f"member name {name!r} holds a quote")
    return F.try_variant_get(value, f"$['{name}']", "variant")


def _absent(value: Column) -> Column:
    return value.isNull() | F.is_variant_null(value)


def _plain(value: Column, kind: T.DataType) -> Column:
    """A JSON value as a type without parts; null where it doesn't fit."""
    shape = F.schema_of_variant(value)
    text = F.when(shape == "STRING", F.try_variant_get(value, "$", "string"))
    if isinstance(kind, T.LongType):
        return F.when(shape == "BIGINT", F.try_variant_get(value, "$", "bigint")).otherwise(strict_long(text))
    if isinstance(kind, T.BooleanType):
        return F.when(shape == "BOOLEAN", F.try_variant_get(value, "$", "boolean"))
    if isinstance(kind, T.DoubleType):
        return F.when(shape.rlike("^(BIGINT|DECIMAL|DOUBLE|FLOAT)"), F.try_variant_get(value, "$", "double"))
    if isinstance(kind, T.DecimalType):
        return from_text(F.when(shape.rlike("^(STRING|BIGINT|DECIMAL)"), J.value_text(value)), kind)
    return from_text(text, kind)


def from_json(value: Column, kind: T.DataType) -> Column:
    """A JSON value (variant) as ``kind``, null where it is absent, null or doesn't fit.

    A repeated field takes an array and is an empty one when absent; a record takes an object, whose
    further members are ignored.
    """
    if isinstance(kind, T.ArrayType):
        items = F.try_variant_get(value, "$", "array<variant>")
        return F.coalesce(F.transform(items, lambda item: from_json(item, kind.elementType)), F.array().cast(kind))
    if isinstance(kind, T.StructType):
        parts = [from_json(_member(value, f.name), f.dataType).alias(f.name) for f in kind.fields]
        return F.when(J.object_at(value, "$"), F.struct(*parts))
    return _plain(value, kind)


def fits(value: Column, field: T.StructField) -> Column:
    """Whether a JSON value can be held by a field, all its parts included."""
    return F.when(_absent(value), F.lit(field.nullable)).otherwise(F.coalesce(_holds(value, field.dataType), F.lit(False)))


def _holds(value: Column, kind: T.DataType) -> Column:
    if isinstance(kind, T.ArrayType):
        items = F.try_variant_get(value, "$", "array<variant>")
        return F.forall(items, lambda item: ~_absent(item) & F.coalesce(_holds(item, kind.elementType), F.lit(False)))
    if isinstance(kind, T.StructType):
        whole = J.object_at(value, "$")
        for f in kind.fields:
            whole = whole & fits(_member(value, f.name), f)
        return whole
    return _plain(value, kind).isNotNull()


def misfit(value: Column, schema: T.StructType) -> Column:
    """The name of the first field of an object that doesn't fit, with its record's name before a dot;
    null if all fit."""

    def leaves(value: Column, schema: T.StructType, prefix: str) -> list[Column]:
        out = []
        for f in schema.fields:
            own, name = _member(value, f.name), prefix + f.name
            if isinstance(f.dataType, T.StructType):
                inner = [F.when(J.object_at(own, "$"), leaf) for leaf in leaves(own, f.dataType, name + ".")]
                out += inner
            out.append(F.when(~fits(own, f), F.lit(name)))
        return out

    return F.coalesce(*leaves(value, schema, ""))
