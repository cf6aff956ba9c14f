"""User functions over rows, for logic that column expressions cannot state.

Prefer column expressions: these run Python and cross the JVM boundary in Arrow batches.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def map_rows(fn: Callable[[pd.Series], pd.Series], return_type: T.DataType | str) -> Callable[..., Column]:
    """A vectorised one-in, one-out function usable as a column expression."""
    return F.pandas_udf(fn, return_type)


def flat_map_rows(
    df: DataFrame, fn: Callable[[dict], Iterable[dict]], schema: T.StructType | str
) -> DataFrame:
    """Zero, one or many output rows per input row, from a per-row Python function; rows
    travel in Arrow batches, one Python call per input row."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = [r for row in pdf.to_dict("records") for r in fn(row)]
            yield pd.DataFrame(out) if out else pd.DataFrame(columns=_names(schema))

    return df.mapInPandas(run, schema)


def _names(schema: T.StructType | str) -> list[str]:
    if isinstance(schema, T.StructType):
        return schema.fieldNames()
    return [part.strip().split()[0].strip("`") for part in schema.split(",")]


def filter_above_scalar(
    df: DataFrame, column: str, other: DataFrame, other_column: str, agg: Callable[[str], Column] = F.min
) -> DataFrame:
    """Rows of ``df`` strictly above a scalar aggregated from ``other`` (its minimum by
    default). An empty ``other`` gives a null scalar and so no rows. The scalar is an
    uncorrelated subquery, evaluated once."""
    return df.where(F.col(column) > other.agg(agg(other_column)).scalar())
