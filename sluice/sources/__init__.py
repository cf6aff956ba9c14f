"""Readers. Each returns a DataFrame and leaves column pruning and filter pushdown to Spark."""

from sluice.sources.files import (
    read_avro,
    read_csv_inferred,
    read_csv_with_schema_file,
    read_inline_values,
    read_json_lines,
    read_numbered_lines,
    read_parquet,
    read_sequence,
    read_sql_query,
    read_text_lines,
)
from sluice.sources.tables import read_table

__all__ = [
    "read_avro",
    "read_csv_inferred",
    "read_csv_with_schema_file",
    "read_inline_values",
    "read_json_lines",
    "read_numbered_lines",
    "read_parquet",
    "read_sequence",
    "read_sql_query",
    "read_table",
    "read_text_lines",
]
